"""Jobs that analyze written review feedback."""

from pyspark.sql import DataFrame, SparkSession

from rubricate.analytics import feedback
from rubricate.models import comment_points, topics
from rubricate.sources.tables import Source, Tables
from rubricate.storage.scratch import unique_scratch_path


def feedback_effort(spark: SparkSession, source: Source) -> DataFrame:
    """Count the words of feedback per reviewer and assignment."""
    return feedback.effort(Tables.read(spark, source))


def student_feedback_sheets(spark: SparkSession, source: Source) -> DataFrame:
    """Build one anonymized sheet of all received feedback per student and assignment."""
    return feedback.sheets(Tables.read(spark, source))


def pasted_comments(spark: SparkSession, source: Source) -> DataFrame:
    """Find comments that the same author duplicated across three or more submissions."""
    tables = Tables.read(spark, source)
    return feedback.pasted(tables.assessment_pages, tables.submissions)


def approx_stock_comments(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the most frequent boilerplate comments."""
    return feedback.stock_phrases(Tables.read(spark, source).assessment_pages)


def predict_points_from_comment(
    spark: SparkSession, source: Source, store: str | None = None
) -> DataFrame:
    """Predict points from comment text, flag contradictions and record the holdout error."""
    tables = Tables.read(spark, source)
    predictions = comment_points.predict_implied_points(
        tables.assessment_pages, tables.rubrics
    )
    return predictions.record(
        store or unique_scratch_path(spark, "comment-points-metrics")
    )


def feedback_topics(spark: SparkSession, source: Source) -> DataFrame:
    """Extract feedback topics, with their weight and points in each assignment."""
    return topics.extract_topics(
        topics.extract_peer_comments(Tables.read(spark, source))
    )
