"""Data-quality checks. Each returns the rows that need manual review."""

from pyspark.sql import DataFrame, SparkSession

from rubricate.analytics import link_checks, score_checks
from rubricate.keys import SUBMISSION
from rubricate.operators.reviews import reviews_with_rubric, compute_score_shares
from rubricate.reports import validation
from rubricate.sources.tables import Source, Tables
from rubricate.storage.scratch import materialize


def check_preconditions(spark: SparkSession, source: Source) -> DataFrame:
    """Find assignments that fail the reporting preconditions, with each failure reason."""
    return validation.precondition_faults(Tables.read(spark, source))


def check_invalid_points(spark: SparkSession, source: Source) -> DataFrame:
    """Find assessments that contain invalid points."""
    pages = Tables.read(spark, source).assessment_pages_without_comments
    return validation.invalid_point_assessments(pages)


def zero_score_reviews(spark: SparkSession, source: Source) -> DataFrame:
    """Find reviews with a total score of 0 and report the likely cause."""
    tables = Tables.read(spark, source)
    pages = tables.assessment_pages_without_comments
    return score_checks.zero_scores(reviews_with_rubric(tables), pages)


def inconsistent_peer_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Find submissions whose peer scores differ by more than 30% of the rubric's maximum."""
    return score_checks.wide_disagreements(
        compute_score_shares(Tables.read(spark, source))
    )


def outlier_ratings(spark: SparkSession, source: Source) -> DataFrame:
    """Find ratings that deviate from their submission's median by more than 25% of the maximum."""
    score_shares = compute_score_shares(Tables.read(spark, source)).select(
        *SUBMISSION, "assessor_id", "share"
    )
    return score_checks.outliers(materialize(score_shares))


def pivotal_ratings(spark: SparkSession, source: Source) -> DataFrame:
    """Find ratings that alone determine whether a submission's mean reaches 50% of the maximum."""
    return score_checks.pivotal(compute_score_shares(Tables.read(spark, source)))


def total_score_mismatches(spark: SparkSession, source: Source) -> DataFrame:
    """Find assessments whose stored total differs from the sum of their points."""
    pages = Tables.read(spark, source).assessment_pages_without_comments
    return score_checks.total_mismatches(pages)


def points_out_of_range(spark: SparkSession, source: Source) -> DataFrame:
    """Find criterion points below zero or above the criterion's maximum."""
    tables = Tables.read(spark, source)
    pages = tables.assessment_pages_without_comments
    return score_checks.out_of_range_points(pages, tables.rubrics)


def state_score_conflicts(spark: SparkSession, source: Source) -> DataFrame:
    """Find reviews marked completed without a score, or scored but not marked completed."""
    return link_checks.state_conflicts(Tables.read(spark, source))


def orphan_assessments(spark: SparkSession, source: Source) -> DataFrame:
    """Find assessments that match no review and so appear in no report, with the reason."""
    return link_checks.orphans(Tables.read(spark, source))


def off_roster_participants(spark: SparkSession, source: Source) -> DataFrame:
    """The people behind ``User Not Found``: they take part without being students."""
    tables = Tables.read(spark, source)
    return link_checks.off_roster(tables.peer_reviews, tables.course_users)


def review_link_faults(spark: SparkSession, source: Source) -> DataFrame:
    """Find self-reviews and reviews with missing users, mismatched owners or missing work."""
    tables = Tables.read(spark, source)
    return link_checks.link_faults(tables.peer_reviews, tables.submissions)


def repeated_reviews(spark: SparkSession, source: Source) -> DataFrame:
    """Find review tasks listed or assessed more than once, which inflate counts and detail rows."""
    return link_checks.repeated_tasks(Tables.read(spark, source))
