"""Jobs that compute submission and student grades, from simple means to fitted models."""

from pyspark.sql import DataFrame, SparkSession

from rubricate.analytics import grades
from rubricate.keys import SUBMISSION
from rubricate.models import calibration, grader_score, ranking, reliability
from rubricate.operators.reviews import ratings, compute_score_shares
from rubricate.sources.tables import Source, Tables
from rubricate.storage.scratch import unique_scratch_path, materialize


def peer_grades(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each submission's mean, median and trimmed peer score, with the grader's score."""
    tables = Tables.read(spark, source)
    scores = materialize(ratings(tables).select("asset_id", "score"))
    return grades.submission_grades(scores, tables.submissions)


def course_gradebook(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize participation, peer scores and grader scores per student and course."""
    tables = Tables.read(spark, source)
    return grades.gradebook(tables, compute_score_shares(tables))


def normalized_peer_grades(spark: SparkSession, source: Source) -> DataFrame:
    """Compute grades on a common scale from scores standardized per reviewer."""
    return grades.standardized_grades(compute_score_shares(Tables.read(spark, source)))


def class_standing(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each rated submission's rank and percentile within its assignment."""
    return grades.standings(ratings(Tables.read(spark, source)))


def student_progress(spark: SparkSession, source: Source) -> DataFrame:
    """Track each student's received scores across successive assignments."""
    tables = Tables.read(spark, source)
    return grades.progress(compute_score_shares(tables), tables.assignments)


def score_histogram(spark: SparkSession, source: Source) -> DataFrame:
    """Count each assignment's peer scores in bins of 10% of the rubric's maximum."""
    return grades.histogram(compute_score_shares(Tables.read(spark, source)))


def approx_score_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Compute approximate percentiles of peer scores, per course and overall."""
    return grades.quantiles(compute_score_shares(Tables.read(spark, source)))


def calibrated_peer_grades(spark: SparkSession, source: Source) -> DataFrame:
    """Jointly estimate submission quality and reviewer bias for each course."""
    return calibration.calibrate(compute_score_shares(Tables.read(spark, source)))


def reliability_weighted_grades(spark: SparkSession, source: Source) -> DataFrame:
    """Compute consensus grades, weighting reviewers by their agreement with the consensus."""
    return reliability.compute_weighted_grades(
        compute_score_shares(Tables.read(spark, source))
    )


def pairwise_ranking(spark: SparkSession, source: Source) -> DataFrame:
    """Fit Bradley-Terry strengths from reviewers' pairwise preferences, ignoring score scale."""
    return ranking.fit_strengths(ratings(Tables.read(spark, source)))


def predict_grader_score(
    spark: SparkSession, source: Source, store: str | None = None
) -> DataFrame:
    """Predict the grader's score for each rated submission and record the holdout errors."""
    tables = Tables.read(spark, source)
    score_shares = materialize(
        compute_score_shares(tables).select(*SUBMISSION, "assessor_id", "share")
    )
    labels = grades.grader_shares(tables.submissions, tables.assignments)
    predictions = grader_score.suggest_grades(score_shares, tables.submissions, labels)
    return predictions.record(
        store or unique_scratch_path(spark, "grader-score-metrics")
    )
