"""Jobs that flatten the exports' nested arrays into long-format tables."""

from pyspark.sql import DataFrame, SparkSession

from rubricate.functions.cells import list_cell
from rubricate.keys import ASSESSMENT_ORDER, RUBRIC
from rubricate.operators.assessments import (
    explode_assessments,
    item_count,
    resolve_item_criteria,
)
from rubricate.operators.comments import group_comments_by_author, explode_comments
from rubricate.operators.ordered import number_rows
from rubricate.sources.tables import Source, Tables


def flatten_assessments(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per assessment, numbered within its rubric across all pages."""
    pages = Tables.read(spark, source).assessment_pages_without_comments
    assessments = explode_assessments(pages, items=True).withColumn(
        "item_count", item_count()
    )
    numbered_df = number_rows(
        assessments.drop("items"), RUBRIC, ASSESSMENT_ORDER, "assessment_no"
    )
    value_cols = ["assessment_no", "assessor_id", "artifact_id", "score", "item_count"]
    return numbered_df.select(*ASSESSMENT_ORDER, *RUBRIC, *value_cols)


def flatten_assessment_items(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per criterion score and comment, resolved against its rubric."""
    tables = Tables.read(spark, source)
    id_cols = [*ASSESSMENT_ORDER, "item_pos", "rubric_id", "assessor_id", "artifact_id"]
    criterion_cols = ["criterion_id", "criterion_pos", "description", "max_points"]
    items = resolve_item_criteria(tables.assessment_pages, tables.rubrics)
    return items.select(*id_cols, *criterion_cols, "points", "comments", "superseded")


def flatten_submission_comments(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per submission comment, with its submission and the submission's owner."""
    return explode_comments(Tables.read(spark, source).submissions)


def collect_comment_lists(spark: SparkSession, source: Source) -> DataFrame:
    """Collect comments per submission and author, as an array and as a single CSV cell."""
    comment_lists = group_comments_by_author(Tables.read(spark, source).submissions)
    cell = list_cell("comments").alias("cell")
    return comment_lists.select(
        "submission_id", "author_id", "user_id", "comments", cell
    )
