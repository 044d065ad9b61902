"""Backfills that run a streaming job over a full stored table and return its final result."""

from pyspark.sql import DataFrame, SparkSession

from rubricate.sources.tables import Source, Tables
from rubricate.storage.scratch import unique_scratch_path
from rubricate.streaming.activity import HourlyActivity, ReviewerSittings
from rubricate.streaming.assessments import PeerGrades, ScoreAlerts
from rubricate.streaming.deadlines import OverdueReviews, ReviewTurnaround
from rubricate.streaming.pages import PageIngest
from rubricate.streaming.review_state import ReviewState, WorkloadCounts


def stream_page_ingest(
    spark: SparkSession, source: Source, store: str | None = None
) -> DataFrame:
    """Return the latest valid response for each API page."""
    job = PageIngest(spark, store or unique_scratch_path(spark, "page-ingest"))
    return job.backfill(Tables.read(spark, source).api_pages).result().drop("body")


def stream_review_state(
    spark: SparkSession, source: Source, store: str | None = None
) -> DataFrame:
    """Return the current state of each non-deleted review task."""
    job = ReviewState(spark, store or unique_scratch_path(spark, "review-state"))
    return job.backfill(Tables.read(spark, source).review_events).result()


def stream_workload_counts(
    spark: SparkSession, source: Source, store: str | None = None
) -> DataFrame:
    """Count assigned and completed reviews per student and assignment."""
    tables = Tables.read(spark, source)
    job = WorkloadCounts(
        spark, store or unique_scratch_path(spark, "workload-counts"), tables
    )
    return job.backfill(tables.review_events).result()


def stream_hourly_activity(
    spark: SparkSession, source: Source, store: str | None = None
) -> DataFrame:
    """Count deduplicated review events per course and hour, including late events."""
    job = HourlyActivity(spark, store or unique_scratch_path(spark, "hourly-activity"))
    return job.backfill(Tables.read(spark, source).review_events).result()


def stream_reviewer_sittings(
    spark: SparkSession, source: Source, store: str | None = None
) -> DataFrame:
    """Group each reviewer's completions into sessions and flag the rushed ones."""
    job = ReviewerSittings(
        spark, store or unique_scratch_path(spark, "reviewer-sittings")
    )
    return job.backfill(Tables.read(spark, source).review_events).result()


def stream_review_turnaround(
    spark: SparkSession, source: Source, store: str | None = None
) -> DataFrame:
    """Compute the time from assignment to completion for each completed review."""
    job = ReviewTurnaround(
        spark, store or unique_scratch_path(spark, "review-turnaround")
    )
    return job.backfill(Tables.read(spark, source).review_events).result()


def stream_overdue_reviews(
    spark: SparkSession, source: Source, store: str | None = None
) -> DataFrame:
    """Return the tasks that were neither completed nor deleted within a week of being assigned."""
    job = OverdueReviews(spark, store or unique_scratch_path(spark, "overdue-reviews"))
    return job.backfill(Tables.read(spark, source).review_events).result()


def stream_score_alerts(
    spark: SparkSession, source: Source, store: str | None = None
) -> DataFrame:
    """Return alerts for zero, missing, excessive and invalid scores."""
    tables = Tables.read(spark, source)
    job = ScoreAlerts(
        spark, store or unique_scratch_path(spark, "score-alerts"), tables
    )
    return job.backfill(tables.assessment_pages).result()


def stream_peer_grades(
    spark: SparkSession, source: Source, store: str | None = None
) -> DataFrame:
    """Compute each submission's mean, minimum and maximum peer score after all revisions."""
    tables = Tables.read(spark, source)
    job = PeerGrades(spark, store or unique_scratch_path(spark, "peer-grades"), tables)
    return job.backfill(tables.assessment_pages).result()
