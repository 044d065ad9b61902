"""The detail, overview and given-score reports for all assignments, as fixed-schema tables."""

from pyspark.sql import DataFrame, SparkSession

from rubricate.reports import detail, given_score, overview, wide
from rubricate.sources.tables import Source, Tables


def report_detail(spark: SparkSession, source: Source) -> DataFrame:
    """Report each review's assessor, assessee, state, total score and per-criterion points."""
    return detail.detail(Tables.read(spark, source))


def report_detail_comments(spark: SparkSession, source: Source) -> DataFrame:
    """Build the detail report with criterion comments and the reviewer's submission comments."""
    return detail.detail_with_comments(Tables.read(spark, source))


def report_detail_unscored(spark: SparkSession, source: Source) -> DataFrame:
    """Build the short detail report for assignments with no rubric or no assessments yet."""
    return detail.unscored_detail(Tables.read(spark, source))


def report_overview(spark: SparkSession, source: Source) -> DataFrame:
    """Report assigned and completed reviews and received scores per student and assignment."""
    return overview.overview(Tables.read(spark, source))


def report_given_score(spark: SparkSession, source: Source) -> DataFrame:
    """Report the grader's score and grading state for every submission."""
    return given_score.given_scores(Tables.read(spark, source).submissions)


def number_received_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Number each student's received scores, both including and excluding unscored reviews."""
    return overview.numbered_scores(Tables.read(spark, source))


def detail_csv_headers(spark: SparkSession, source: Source) -> DataFrame:
    """List the columns of each assignment's wide-format detail report, including comments."""
    return wide.detail_columns(Tables.read(spark, source))
