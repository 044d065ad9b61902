"""Store the wide detail report as typed tables for analysis, one table per criteria layout.

An assignment's *layout* is the ordered list of its criterion column descriptions. Assignments with
the same layout share a table, regardless of course or maximum points::

    catalogue/                            table path and column metadata for each assignment
    tables/criteria=<n>/layout_id=<id>/   ids, state, names, total, points_1 ... points_<n>

Columns are named by position, so duplicate descriptions do not collide and all layouts of the same
width share a schema. Writing therefore takes one Spark job per width rather than one per layout.
"""

from functools import partial
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rubricate.execution import concurrently
from rubricate.keys import ASSIGNMENT
from rubricate.operators.skew import lookup
from rubricate.reports.detail import REVIEW_COLUMNS, detail_rows
from rubricate.reports.wide import detail_layouts, deduplicate_headers
from rubricate.sources.tables import Tables
from rubricate.storage.folders import Folder
from rubricate.storage.scratch import ScratchDirectory, write_table

_FIXED_COLUMNS = ["seq", "match_no", *REVIEW_COLUMNS, "total_score", "points_possible"]
_FIXED_TYPES = ["BIGINT"] * 6 + ["STRING"] * 3 + ["DOUBLE"] * 2
_TABLE_KEYS = ["criteria", "layout_id"]


class LayoutTables:
    """Per-layout tables under ``folder``. Use ``write`` to create and the constructor to read."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self.catalogue = spark.read.parquet(f"{folder}/catalogue")

    @classmethod
    def write(cls, tables: Tables, folder: str) -> Self:
        """Write the detail rows of all assignments with reviews. A table's id is its minimum seq.

        The catalog is written last, so its presence indicates that the output is complete.
        """
        spark = tables.peer_reviews.sparkSession
        Folder(spark, f"{folder}/tables").create()
        with ScratchDirectory(spark) as scratch:
            layouts = scratch.keep(_assign_layout_ids(tables, scratch))
            details = detail_rows(tables, layouts=layouts.drop("layout")).withColumn(
                "criteria", F.coalesce(F.array_size("criterion_ids"), F.lit(0))
            )
            # Partition by width so that each write job below reads only its own partition.
            staged = scratch.keep(
                details.select(*_FIXED_COLUMNS, "criterion_points", *_TABLE_KEYS),
                "criteria",
            )
            widths = layouts.select(F.size("layout")).distinct().collect()
            concurrently(
                spark,
                [
                    partial(_write_tables_for_width, staged, width, folder)
                    for (width,) in widths
                ],
            )
            write_table(_build_catalog(layouts), f"{folder}/catalogue")
        return cls(spark, folder)

    def table(self, layout_id: int) -> DataFrame:
        """Read one layout's table, using the criterion descriptions as column names.

        Duplicate names are disambiguated with their column number.
        """
        entry = self.catalogue.where(F.col("layout_id") == layout_id).first()
        if entry is None:
            raise KeyError(layout_id)
        descriptions = [column.description for column in entry.columns]
        column_names = deduplicate_headers(_FIXED_COLUMNS + descriptions, str.lower)
        return self.spark.read.parquet(f"{self.folder}/{entry.table}").toDF(
            *column_names
        )

    def rows(self) -> DataFrame:
        """Read all tables with a common schema, with ``layout`` and ``points`` as arrays."""
        max_width = self.catalogue.select(F.max(F.size("columns"))).first()[0] or 0
        columns = [
            *zip(_FIXED_COLUMNS, _FIXED_TYPES),
            *((name, "DOUBLE") for name in _points_column_names(max_width)),
        ]
        schema = ", ".join(
            [*map(" ".join, columns), "criteria INT", "layout_id BIGINT"]
        )
        points = F.slice(
            F.array(*_points_column_names(max_width)).cast("ARRAY<DOUBLE>"),
            1,
            F.col("criteria"),
        )
        stored_rows = self.spark.read.schema(schema).parquet(f"{self.folder}/tables")
        layouts = self.catalogue.select(
            "layout_id", F.col("columns.description").alias("layout")
        )
        details = stored_rows.select(
            *_FIXED_COLUMNS, "layout_id", points.alias("points")
        )
        return lookup(details, layouts.distinct(), ["layout_id"])


def _assign_layout_ids(tables: Tables, scratch: ScratchDirectory) -> DataFrame:
    """Return ``detail_layouts`` with each assignment's ``layout`` and ``layout_id`` added."""
    first_seqs = tables.peer_reviews.groupBy(*ASSIGNMENT).agg(
        F.min("seq").alias("first_seq")
    )
    layout = F.coalesce("criteria.description", F.array())
    layouts = (
        detail_layouts(tables, first_seqs)
        .join(first_seqs, ASSIGNMENT)
        .withColumn("layout", layout)
    )
    layouts = scratch.keep(layouts)
    layout_ids = layouts.groupBy("layout").agg(F.min("first_seq").alias("layout_id"))
    return lookup(layouts, layout_ids, ["layout"]).drop("first_seq")


def _write_tables_for_width(staged: DataFrame, width: int, folder: str) -> None:
    points = [
        F.get("criterion_points", index).alias(name)
        for index, name in enumerate(_points_column_names(width))
    ]
    rows = staged.where(F.col("criteria") == width).select(
        *_FIXED_COLUMNS, *points, "layout_id"
    )
    sorted_rows = rows.hint("rebalance", "layout_id").sortWithinPartitions(
        "layout_id", "seq", "match_no"
    )
    sorted_rows.write.partitionBy("layout_id").parquet(
        f"{folder}/tables/criteria={width}"
    )


def _build_catalog(layouts: DataFrame) -> DataFrame:
    def build_column_metadata(criterion: Column, index: Column) -> Column:
        return F.struct(
            F.format_string("points_%d", index + 1).alias("name"),
            criterion["id"].alias("criterion_id"),
            criterion["description"].alias("description"),
            criterion["max_points"].alias("max_points"),
        )

    table_path = F.format_string(
        "tables/criteria=%d/layout_id=%d", F.size("layout"), "layout_id"
    )
    columns = F.coalesce(F.transform("criteria", build_column_metadata), F.array())
    return layouts.select(
        *ASSIGNMENT, "layout_id", table_path.alias("table"), columns.alias("columns")
    )


def _points_column_names(width: int) -> list[str]:
    return [f"points_{number}" for number in range(1, width + 1)]
