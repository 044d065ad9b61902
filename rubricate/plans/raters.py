"""Jobs that analyze rater behavior: agreement, leniency, style and signs of collusion."""

from pyspark.sql import DataFrame, SparkSession

from rubricate.analytics import agreement, integrity
from rubricate.analytics.grades import grader_shares
from rubricate.models import components, severity, styles
from rubricate.operators.reviews import ratings, compute_score_shares
from rubricate.sources.tables import Source, Tables


def peer_grader_agreement(spark: SparkSession, source: Source) -> DataFrame:
    """Measure agreement between peer scores and grader scores for each assignment."""
    tables = Tables.read(spark, source)
    grader_shares_df = grader_shares(tables.submissions, tables.assignments)
    return agreement.grader_agreement(compute_score_shares(tables), grader_shares_df)


def inter_rater_reliability(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the intraclass correlation of peer scores for each assignment."""
    return agreement.intraclass_correlation(ratings(Tables.read(spark, source)))


def reviewer_leniency(spark: SparkSession, source: Source) -> DataFrame:
    """Measure each reviewer's scoring bias relative to other reviewers of the same submissions."""
    return agreement.leniency(compute_score_shares(Tables.read(spark, source)))


def straight_line_reviewers(spark: SparkSession, source: Source) -> DataFrame:
    """Find reviewers who gave the same total to every submission they rated in an assignment."""
    return integrity.straight_liners(ratings(Tables.read(spark, source)))


def reciprocal_reviews(spark: SparkSession, source: Source) -> DataFrame:
    """Find pairs who rated each other in an assignment, flagged if both gave high scores."""
    return integrity.mutual_ratings(compute_score_shares(Tables.read(spark, source)))


def full_mark_rings(spark: SparkSession, source: Source) -> DataFrame:
    """Find three-person cycles in a course in which each reviewer gave the next full marks."""
    return integrity.full_mark_circles(compute_score_shares(Tables.read(spark, source)))


def review_graph_components(spark: SparkSession, source: Source) -> DataFrame:
    """Find the connected components of each assignment's review graph.

    Scores cannot be calibrated across components.
    """
    return components.review_components(Tables.read(spark, source).peer_reviews)


def rater_severity_model(spark: SparkSession, source: Source) -> DataFrame:
    """Fit an ordinal model of quality, severity and difficulty, with misfit statistics."""
    return severity.fit_facet_measures(
        severity.compute_criterion_levels(Tables.read(spark, source))
    )


def reviewer_style_clusters(spark: SparkSession, source: Source) -> DataFrame:
    """Cluster reviewers into four styles by score level, score spread and written feedback."""
    return styles.cluster_styles(
        styles.build_reviewer_profiles(Tables.read(spark, source))
    )
