"""Build the standard job input directory from saved responses or from an export that has no
sequence column. In both cases the output tables are organized by course.

Each saved response is a file containing only the response body, at a path such as::

    course-7/course/page-1.json
    course-7/users/page-10-fetch-5012.json
    course-7/assignment-31/peer_reviews/page-2-fetch-5013.json
    course-7/rubric-4/rubric/page-1.json

The parent directory names the endpoint. If a page has several valid files, the one with the highest
fetch ID is used.
"""

from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rubricate.execution import concurrently
from rubricate.keys import ASSIGNMENT, LISTING, RUBRIC
from rubricate.operators.assessments import FIRST_POSITION
from rubricate.operators.ordered import number_rows
from rubricate.operators.roster import with_name
from rubricate.sources import schemas
from rubricate.sources.order import add_sequence_column
from rubricate.sources.responses import (
    BODY_TYPES,
    get_current_responses,
    classify_fetch_problem,
    parse_tables,
)
from rubricate.sources.tables import Tables, write_input_table
from rubricate.storage.file_trees import read_large_tree, num_read_tasks
from rubricate.storage.folders import Folder
from rubricate.storage.scratch import ScratchDirectory

QUARANTINE = "quarantine"
UNKNOWN_PATH = "unknown_path"

_PAGE_PATH_PATTERN = (
    r"/course-(-?\d+)(?:/assignment-(-?\d+))?(?:/rubric-(-?\d+))?"
    rf"/({'|'.join(BODY_TYPES)})/page-(-?\d+)(?:-fetch-(-?\d+))?\.json$"
)
# Maps each table parsed from responses to (sort keys, sequence column), or None if it is unordered.
_SEQUENCE_SPECS = {
    "courses": None,
    "assignments": None,
    "rubrics": None,
    "assessment_pages": ([*RUBRIC, FIRST_POSITION], "page_id"),
    "course_users": (["course_id", "seq"], "seq"),
    "peer_reviews": ([*ASSIGNMENT, "seq"], "seq"),
    "submissions": ([*ASSIGNMENT, "seq"], "seq"),
}


def import_pages(spark: SparkSession, pages_folder: str, output_folder: str) -> Tables:
    """Load the latest valid response for each saved page into new tables and return them.

    ``seq`` orders each listing by page number and position. All listed users are treated as
    students. Courses, assignments and rubrics take their ID from the file path, and the ID in the
    body is kept as ``stated_id``. The ``quarantine`` table records the ``path`` and ``problem`` of
    each invalid file.
    """
    problem = (
        F.when(F.isnull("endpoint"), UNKNOWN_PATH)
        .otherwise(classify_fetch_problem())
        .alias("problem")
    )
    with ScratchDirectory(spark) as scratch:
        fetches_df = _read_saved_fetches(scratch, pages_folder)
        fetches_df.select("path", problem).dropna().write.parquet(
            f"{output_folder}/{QUARANTINE}"
        )
        parsed_tables = parse_tables(
            scratch.keep(get_current_responses(fetches_df.dropna(subset="endpoint")))
        )

        def write_table(table_name: str) -> None:
            df = parsed_tables.load(table_name)
            if _SEQUENCE_SPECS[table_name]:
                df = add_sequence_column(
                    scratch.keep(df), *_SEQUENCE_SPECS[table_name]
                ).drop(FIRST_POSITION)
            write_input_table(
                _add_missing_columns(df, table_name), output_folder, table_name
            )

        concurrently(spark, [partial(write_table, name) for name in _SEQUENCE_SPECS])
    return Tables.read(spark, output_folder)


def import_export(
    spark: SparkSession,
    export_folder: str,
    output_folder: str,
    file_format: str = "parquet",
) -> Tables:
    """Copy an export's tables, adding ``seq`` where it is missing, and return the new tables.

    Jobs can also read such an export directly, but each job then has to repeat the sort.
    """
    export = Tables.read(spark, export_folder, file_format)
    file_names = Folder(spark, export_folder).names()
    table_names = [
        name for name in schemas.TABLES if f"{name}.{file_format}" in file_names
    ]
    if not table_names:
        raise FileNotFoundError(
            f"{export_folder} holds no table in {file_format} format"
        )

    def write_table(table_name: str) -> None:
        write_input_table(export.load(table_name), output_folder, table_name)

    concurrently(spark, [partial(write_table, name) for name in table_names])
    return Tables.read(spark, output_folder)


def read_imported_records(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per record written by ``import_pages``, numbered within its listing."""

    def read_table(table_name: str) -> DataFrame:
        schema = f"{schemas.TABLES[table_name]}, stated_id BIGINT"
        return spark.read.schema(schema).parquet(f"{folder}/{table_name}.parquet")

    # Assessments are stored in a separate table, so union in their counts and aggregate by rubric.
    rubrics_df = read_table("rubrics").selectExpr(
        "course_id", "id AS rubric_id", "stated_id", "NULL AS n"
    )
    pages_df = read_table("assessment_pages").selectExpr(
        *RUBRIC, "NULL", "array_size(assessments)"
    )
    aggregations = F.max("stated_id").alias("record_id"), F.sum("n").alias(
        "nested_count"
    )
    review_fields = ["user_id", "assessor_id", "workflow_state"]
    records_df = _union_with_label(
        "endpoint",
        course=read_table("courses").selectExpr(
            "id AS course_id", "stated_id AS record_id", "name"
        ),
        assignment=read_table("assignments").selectExpr(
            "course_id", "id AS assignment_id", "stated_id AS record_id", "name"
        ),
        rubric=rubrics_df.union(pages_df).groupBy(*RUBRIC).agg(*aggregations),
        users=read_table("course_users").selectExpr(
            "seq", "course_id", "id AS record_id", "name"
        ),
        peer_reviews=read_table("peer_reviews").selectExpr(
            "seq", *ASSIGNMENT, "asset_id AS record_id", *review_fields
        ),
        submissions=read_table("submissions").selectExpr(
            *(
                "seq",
                *ASSIGNMENT,
                "id AS record_id",
                "submitter.name",
                "user_id",
                "workflow_state",
            ),
            "array_size(submission_comments) AS nested_count",
        ),
    )
    numbered_df = number_rows(records_df, LISTING, ["seq"], "row_no")
    return numbered_df.select(
        *LISTING, "row_no", "record_id", "name", *review_fields, "nested_count"
    )


def resolve_listed_people(tables: Tables) -> DataFrame:
    """Union the three ordered tables, number the rows in listing order and look up user names."""
    state_expr = "workflow_state AS state"
    combined_df = _union_with_label(
        "source",
        course_users=tables.course_users.selectExpr(
            "seq", "course_id", "id AS user_id", "enrollment_type AS state"
        ),
        peer_reviews=tables.peer_reviews.selectExpr(
            "seq", *ASSIGNMENT, "user_id", "assessor_id", "asset_id", state_expr
        ),
        submissions=tables.submissions.selectExpr(
            "seq", *ASSIGNMENT, "user_id", "id AS asset_id", state_expr
        ),
    )
    listing_keys = ["source", *ASSIGNMENT]
    numbered_df = number_rows(combined_df, listing_keys, ["seq"], "row_no")
    named_df = with_name(numbered_df, tables.course_users, "user_id", "name")
    return named_df.select(
        *listing_keys, "row_no", "user_id", "assessor_id", "asset_id", "state", "name"
    )


def _read_saved_fetches(scratch: ScratchDirectory, folder: str) -> DataFrame:
    """Read each file as a successful fetch with its ``path``. Unknown paths get a null endpoint."""
    course_id, assignment_id, rubric_id, endpoint, page_no, fetch_id = (
        F.nullif(F.regexp_extract("path", _PAGE_PATH_PATTERN, group), F.lit(""))
        for group in range(1, 7)
    )
    return _read_saved_bodies(scratch, folder).select(
        F.coalesce(fetch_id.cast("long"), F.lit(0)).alias("fetch_id"),
        endpoint.alias("endpoint"),
        course_id.cast("long").alias("course_id"),
        assignment_id.cast("long").alias("assignment_id"),
        rubric_id.cast("long").alias("rubric_id"),
        page_no.cast("int").alias("page_no"),
        F.lit(200).alias("status"),
        "body",
        "path",
    )


def _read_saved_bodies(scratch: ScratchDirectory, folder: str) -> DataFrame:
    """Return each file's ``path`` (as a URI) and ``body``, opening each file only once."""
    spark = scratch.spark
    if (files_df := read_large_tree(spark, folder)) is not None:
        body = F.col("content").cast("string").alias("body")
        return scratch.keep(files_df.select(_percent_encode_path(F.col("path")), body))
    files_df = spark.read.text(folder, wholetext=True, recursiveFileLookup=True)
    bodies_df = files_df.select(
        _normalize_file_uri("_metadata.file_path"), F.col("value").alias("body")
    )
    bodies_df = scratch.keep(bodies_df.coalesce(num_read_tasks(spark)))
    # Empty files appear in inputFiles() but produce no rows, so add them back.
    paths_df = spark.createDataFrame(
        pa.table({"path": pa.array(files_df.inputFiles(), "str")})
    )
    empty_files_df = paths_df.select(_normalize_file_uri("path"), F.lit("")).join(
        bodies_df, "path", "left_anti"
    )
    return bodies_df.union(empty_files_df)


def _percent_encode_path(path: Column) -> Column:
    """Percent-encode characters that are not allowed in a URI path."""
    for char in '% "#<>?[\\]^`{|}':
        path = F.replace(path, F.lit(char), F.lit(f"%{ord(char):02X}"))
    return path.alias("path")


def _normalize_file_uri(column_name: str) -> Column:
    """Normalize ``file:///a`` to ``file:/a``, since Spark uses both forms for hostless URIs."""
    return F.regexp_replace(column_name, r"^(\w+):///", "$1:/").alias("path")


def _add_missing_columns(df: DataFrame, table_name: str) -> DataFrame:
    schema = StructType.fromDDL(schemas.TABLES[table_name])
    missing_fields = [field for field in schema if field.name not in df.columns]
    return df.select(
        "*",
        *(
            F.lit(None).cast(field.dataType).alias(field.name)
            for field in missing_fields
        ),
    )


def _union_with_label(label_column: str, **tables: DataFrame) -> DataFrame:
    """Union tables by column name, labeling rows with their source. Missing columns are null."""
    result_df, *other_dfs = (
        df.withColumn(label_column, F.lit(name)) for name, df in tables.items()
    )
    for df in other_dfs:
        result_df = result_df.unionByName(df, allowMissingColumns=True)
    return result_df
