"""Jobs that analyze review participation and timeliness."""

from pyspark.sql import DataFrame, SparkSession

from rubricate.analytics import allocation, participation, timeliness
from rubricate.models.completion import predict_completion_probabilities
from rubricate.sources.tables import Source, Tables
from rubricate.storage.scratch import unique_scratch_path, write_table


def completion_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up review completion per assignment, per course and overall."""
    return participation.completion_levels(Tables.read(spark, source).peer_reviews)


def missed_review_streaks(spark: SparkSession, source: Source) -> DataFrame:
    """Find runs of consecutive assignments in which a reviewer completed none of their reviews."""
    tables = Tables.read(spark, source)
    return participation.missed_streaks(tables.peer_reviews, tables.assignments)


def outstanding_reviews(spark: SparkSession, source: Source) -> DataFrame:
    """Build a reminder list of each student's incomplete reviews, earliest deadline first."""
    tables = Tables.read(spark, source)
    return participation.reminders(
        tables.peer_reviews, tables.assignments, tables.course_users
    )


def under_reviewed_submissions(spark: SparkSession, source: Source) -> DataFrame:
    """Find submitted work with fewer than two completed reviews, with a recommended action."""
    tables = Tables.read(spark, source)
    return participation.under_reviewed(tables.submissions, tables.peer_reviews)


def assign_missing_reviewers(spark: SparkSession, source: Source) -> DataFrame:
    """Generate review tasks so all submitted work has two reviewers, least-loaded students first."""
    tables = Tables.read(spark, source)
    return allocation.top_up(
        tables.submissions, tables.peer_reviews, tables.course_users
    )


def review_load_balance(spark: SparkSession, source: Source) -> DataFrame:
    """Measure how evenly each assignment's reviews are distributed among its students."""
    tables = Tables.read(spark, source)
    return participation.load_balance(tables.peer_reviews, tables.course_users)


def spot_check_sample(spark: SparkSession, source: Source) -> DataFrame:
    """Draw a reproducible 5% sample of each assignment's completed reviews for inspection."""
    return participation.spot_checks(Tables.read(spark, source).peer_reviews)


def state_at_deadline(spark: SparkSession, source: Source) -> DataFrame:
    """Return each reviewer's workload as of the deadline, for on-time credit."""
    tables = Tables.read(spark, source)
    return timeliness.deadline_credit(tables.review_events, tables.assignments)


def completion_curve(spark: SparkSession, source: Source) -> DataFrame:
    """Track daily review completion per assignment, for a week on either side of its deadline."""
    tables = Tables.read(spark, source)
    return timeliness.completion_by_day(tables.review_events, tables.assignments)


def approx_active_reviewers(
    spark: SparkSession, source: Source, store: str | None = None
) -> DataFrame:
    """Store a sketch per day, and estimate active reviewers per day, week, month and overall."""
    sketches = timeliness.daily_reviewer_sketches(
        Tables.read(spark, source).review_events
    )
    stored_sketches = write_table(
        sketches, store or unique_scratch_path(spark, "daily-sketches")
    )
    return timeliness.active_reviewers(stored_sketches)


def predict_review_completion(
    spark: SparkSession, source: Source, store: str | None = None
) -> DataFrame:
    """Predict each review's completion probability and record the holdout metrics."""
    tables = Tables.read(spark, source)
    predictions = predict_completion_probabilities(
        tables.peer_reviews, tables.assignments
    )
    return predictions.record(store or unique_scratch_path(spark, "completion-metrics"))
