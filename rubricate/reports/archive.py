"""Load archived detail reports with differing rubrics into a single long-format table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rubricate.functions.numbers import finite_or_null
from rubricate.keys import ASSIGNMENT
from rubricate.reports.wide import COMMENTS_HEADER, DETAIL_REPORT, DETAIL_HEADERS
from rubricate.storage.csv_files import read_archive
from rubricate.storage.scratch import write_table

_TOTAL_COLUMN_INDEX = len(DETAIL_HEADERS)
_POINTS_HEADER_PATTERN = r"(?s)\A(.*) \((.*)\)\z"
_NUMBER_PATTERN = r"\A[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"


def import_details(
    spark: SparkSession, archive_folder: str, output_folder: str
) -> DataFrame:
    """Unpivot archived detail reports to one row per record and criterion; write and return them.

    Each report's ids are parsed from its path and its layout is inferred from its header. Reports
    without criteria produce one row per record, with criterion_no 0. Empty cells become null.
    """
    records = read_archive(spark, archive_folder, DETAIL_REPORT, _infer_layouts)
    num_criteria = F.size("criteria")

    def with_points_and_comments(criterion: Column, index: Column) -> Column:
        comments = F.when(
            F.col("has_comments"),
            _cell_or_null(_TOTAL_COLUMN_INDEX + 1 + num_criteria + index),
        )
        points = _cell_or_null(_TOTAL_COLUMN_INDEX + 1 + index).try_cast("double")
        return criterion.withField("points", points).withField("comments", comments)

    unpivoted = records.where(F.col("row_no") > 0).select(
        *ASSIGNMENT,
        "row_no",
        _cell_or_null(0).cast("long").alias("user_id"),
        _cell_or_null(1).cast("long").alias("assessor_id"),
        _cell_or_null(2).alias("state"),
        F.when(F.col("has_scores"), _cell_or_null(_TOTAL_COLUMN_INDEX))
        .try_cast("double")
        .alias("total_score"),
        F.posexplode_outer(F.transform("criteria", with_points_and_comments)),
    )
    criterion_no = (
        F.coalesce(F.col("pos") + 1, F.lit(0)).cast("long").alias("criterion_no")
    )
    record_columns = ["user_id", "assessor_id", "state", "total_score"]
    details = unpivoted.select(
        *ASSIGNMENT, "row_no", criterion_no, *record_columns, "col.*"
    )
    return write_table(details, output_folder)


def _infer_layouts(files: DataFrame) -> DataFrame:
    """Infer each file's column layout from its header.

    The fixed columns are followed by a total and n points columns, then optionally by n comment
    columns and the submission comments.
    """
    has_comments = F.element_at("header", -1) == COMMENTS_HEADER
    num_rubric_columns = (
        F.size("header") - _TOTAL_COLUMN_INDEX - has_comments.cast("int")
    )
    num_criteria = (
        F.greatest(num_rubric_columns - 1, F.lit(0)) / (1 + has_comments.cast("int"))
    ).cast("int")
    return files.select(
        "*",
        has_comments.alias("has_comments"),
        (num_rubric_columns > 0).alias("has_scores"),
        F.transform(
            F.slice("header", _TOTAL_COLUMN_INDEX + 2, num_criteria),
            _parse_criterion_header,
        ).alias("criteria"),
    )


def _parse_criterion_header(header: Column) -> Column:
    description, max_points = (
        F.regexp_extract(header, _POINTS_HEADER_PATTERN, group) for group in (1, 2)
    )
    return F.struct(
        F.when(header.rlike(_POINTS_HEADER_PATTERN), description)
        .otherwise(header)
        .alias("description"),
        finite_or_null(
            F.when(max_points.rlike(_NUMBER_PATTERN), max_points).cast("double")
        ).alias("max_points"),
    )


def _cell_or_null(index: Column | int) -> Column:
    cell = F.get("cells", index)
    return F.when(cell != "", cell)
