"""Inter-rater agreement among peer reviewers, and between reviewers and the grader."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rubricate.functions.numbers import correlation, snap_to_zero
from rubricate.keys import ASSIGNMENT, REVIEWER, SUBMISSION
from rubricate.operators.skew import lookup

_MIN_PAIRS_TO_CORRELATE = 3
_MIN_SHARE_VARIANCE = 1e-12
_MIN_SCORE_VARIANCE = 1e-9


def with_gaps(shares: DataFrame) -> DataFrame:
    """Add ``gap``, each rating's share minus the mean of the submission's other ratings.

    ``gap`` is null if the submission has only one rating.
    """
    totals = shares.groupBy(*SUBMISSION).agg(
        F.sum("share").alias("_sum"), F.count("*").alias("_n")
    )
    leave_one_out_mean = F.try_divide(F.col("_sum") - F.col("share"), F.col("_n") - 1)
    gaps = lookup(shares, totals, SUBMISSION).withColumn(
        "gap", F.col("share") - leave_one_out_mean
    )
    return gaps.drop("_sum", "_n")


def leniency(shares: DataFrame) -> DataFrame:
    """Compute how much higher each reviewer scores than others on the same work, per course."""
    return (
        with_gaps(shares)
        .groupBy(*REVIEWER)
        .agg(
            F.count("*").alias("ratings"),
            snap_to_zero(F.avg("share")).alias("mean_share"),
            F.count("gap").alias("compared"),
            snap_to_zero(F.avg("gap")).alias("leniency"),
            snap_to_zero(F.avg(F.abs("gap"))).alias("mean_abs_gap"),
        )
    )


def grader_agreement(shares: DataFrame, grader_shares: DataFrame) -> DataFrame:
    """Compute the mean gap and correlation between peer and grader shares for each assignment."""
    peer_means = shares.groupBy("asset_id").agg(F.avg("share").alias("peer_share"))
    gap = F.col("peer_share") - F.col("grader_share")
    pearson = correlation("peer_share", "grader_share", _MIN_SHARE_VARIANCE)
    return (
        grader_shares.join(peer_means, "asset_id")
        .groupBy(*ASSIGNMENT)
        .agg(
            F.count("*").alias("submissions"),
            snap_to_zero(F.avg(gap)).alias("mean_gap"),
            snap_to_zero(F.avg(F.abs(gap))).alias("mean_abs_gap"),
            F.when(F.count("*") >= _MIN_PAIRS_TO_CORRELATE, pearson).alias(
                "correlation"
            ),
        )
    )


def intraclass_correlation(ratings: DataFrame) -> DataFrame:
    """Compute the one-way intraclass correlation coefficient (ICC) for each assignment.

    Only submissions with at least two ratings are used, and an assignment needs two or more of them.
    """
    size, mean = F.col("size"), F.col("mean")
    submission_stats = (
        ratings.groupBy(*SUBMISSION)
        .agg(
            F.count("*").alias("size"),
            F.avg("score").alias("mean"),
            F.var_pop("score").alias("variance"),
        )
        .where(size >= 2)
    )
    k, n = F.count("*"), F.sum(size)
    grand_mean = F.sum(size * mean) / n
    # Computes sum(size * (mean - grand_mean) ** 2) in one pass, avoiding catastrophic cancellation.
    ss_between = k * (
        F.covar_pop(size * mean, mean) - grand_mean * F.covar_pop(size, mean)
    )
    mean_squares = submission_stats.groupBy(*ASSIGNMENT).agg(
        k.alias("submissions"),
        n.alias("ratings"),
        F.try_divide(ss_between, k - 1).alias("ms_between"),
        (F.sum(size * F.col("variance")) / (n - k)).alias("ms_within"),
        F.try_divide(n - F.sum(F.pow(size, 2)) / n, k - 1).alias("typical_size"),
    )
    ms_between = F.col("ms_between")
    ms_within = F.col("ms_within")
    denominator = ms_between + (F.col("typical_size") - 1) * ms_within
    icc = F.when(
        denominator >= _MIN_SCORE_VARIANCE, (ms_between - ms_within) / denominator
    )
    return mean_squares.where(F.col("submissions") >= 2).select(
        *ASSIGNMENT,
        "submissions",
        "ratings",
        snap_to_zero(ms_between).alias("ms_between"),
        snap_to_zero(ms_within).alias("ms_within"),
        snap_to_zero(icc).alias("icc"),
    )
