"""Grade calibration that corrects for harsh or lenient reviewers.

For each course, the model fits a quality per submission and a bias per reviewer that jointly
minimize ``sum((share - quality - bias) ** 2) + penalty * sum(bias ** 2)``. Given the biases, the
optimal quality is the mean of ``share - bias``, so only the biases are optimized iteratively.
"""

from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rubricate.keys import REVIEWER
from rubricate.models.fitting import GradientAscent, fit_by_group, factorize_keys
from rubricate.operators.skew import CachedJoinInput, lookup, disable_broadcast
from rubricate.storage.scratch import materialize

SCHEMA = (
    "course_id BIGINT, kind STRING, subject_id BIGINT, ratings BIGINT, mean_share DOUBLE, "
    "estimate DOUBLE"
)

_SUBMISSION_KEYS = ["course_id", "asset_id"]
# A course with a share above this is rescaled for fitting. The fit is linear in the shares, so the
# estimates can be scaled back afterwards.
_MAX_SHARE = 1e100


def calibrate(
    shares: DataFrame, penalty: float = 2.0, max_error: float = 5e-5
) -> DataFrame:
    """Estimate each submission's quality and each reviewer's bias, distinguished by ``kind``."""
    # Each estimate's distance from the optimum is bounded by the largest gradient over the penalty.
    ascent = GradientAscent(tolerance=max_error * penalty)
    return fit_by_group(
        shares.select(*_SUBMISSION_KEYS, "assessor_id", "share"),
        ["course_id"],
        partial(_fit_local, penalty=penalty, ascent=ascent),
        partial(_on_cluster, penalty=penalty, ascent=ascent),
        SCHEMA,
    )


def _fit_local(
    shares: pd.DataFrame, penalty: float, ascent: GradientAscent
) -> pd.DataFrame:
    submission_idx, submissions = factorize_keys(shares, _SUBMISSION_KEYS)
    reviewer_idx, reviewers = factorize_keys(shares, REVIEWER)
    max_abs_share = shares["share"].abs().groupby(shares["course_id"]).max()
    scale = max_abs_share.where(max_abs_share > _MAX_SHARE, 1.0)
    scaled_share = (shares["share"] / shares["course_id"].map(scale)).to_numpy()
    ratings_per_submission = np.bincount(submission_idx)
    curvature = (
        np.bincount(reviewer_idx, 1 - 1 / ratings_per_submission[submission_idx])
        + penalty
    )

    def estimate_quality(bias: np.ndarray) -> np.ndarray:
        return (
            np.bincount(submission_idx, scaled_share - bias[reviewer_idx])
            / ratings_per_submission
        )

    def compute_derivatives(bias: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        residual = (
            scaled_share - bias[reviewer_idx] - estimate_quality(bias)[submission_idx]
        )
        return np.bincount(reviewer_idx, residual) - penalty * bias, curvature

    def summarize(
        kind: str, index: np.ndarray, ids: pd.DataFrame, estimate: np.ndarray
    ):
        rating_counts = np.bincount(index)
        subjects = ids.set_axis(["course_id", "subject_id"], axis="columns")
        mean_share = np.bincount(index, shares["share"]) / rating_counts
        estimate = estimate * subjects["course_id"].map(scale)
        return subjects.assign(
            kind=kind, ratings=rating_counts, mean_share=mean_share, estimate=estimate
        )

    bias = ascent.in_task(
        factorize_keys(reviewers, ["course_id"])[0], compute_derivatives
    )
    submission_estimates = summarize(
        "submission", submission_idx, submissions, estimate_quality(bias)
    )
    return pd.concat(
        [submission_estimates, summarize("reviewer", reviewer_idx, reviewers, bias)]
    )


def _on_cluster(shares: DataFrame, penalty: float, ascent: GradientAscent) -> DataFrame:
    max_abs_share = F.max(F.abs("share"))
    scale = (
        F.when(max_abs_share > _MAX_SHARE, max_abs_share).otherwise(1.0).alias("unit")
    )
    shares = materialize(
        lookup(shares, shares.groupBy("course_id").agg(scale), ["course_id"])
    )
    scaled_share = F.col("share") / F.col("unit")
    debiased_share = scaled_share - F.col("estimate")
    bias = F.min("estimate")
    biases = _fit_biases_distributed(
        shares.select(*_SUBMISSION_KEYS, "assessor_id", scaled_share.alias("share")),
        penalty,
        ascent,
    )
    shares_with_bias = lookup(shares, biases, REVIEWER)

    def summarize(kind: str, id_column: str, estimate: Column) -> DataFrame:
        group_keys = [
            "course_id",
            F.lit(kind).alias("kind"),
            F.col(id_column).alias("subject_id"),
        ]
        return shares_with_bias.groupBy(*group_keys).agg(
            F.count("*").alias("ratings"),
            F.avg("share").alias("mean_share"),
            (estimate * F.min("unit")).alias("estimate"),
        )

    submission_estimates = summarize("submission", "asset_id", F.avg(debiased_share))
    return submission_estimates.unionByName(summarize("reviewer", "assessor_id", bias))


def _fit_biases_distributed(
    shares: DataFrame, penalty: float, ascent: GradientAscent
) -> DataFrame:
    """Fit reviewer biases on the cluster.

    The ratings are cached twice, by reviewer and by submission, so only aggregates are shuffled.
    """
    share = F.col("share")
    gradient = F.col("excess") - (F.col("given") + penalty) * F.col("estimate")

    with CachedJoinInput(shares, REVIEWER) as by_reviewer, CachedJoinInput(
        shares, _SUBMISSION_KEYS
    ) as by_submission:

        def compute_derivatives(biases: DataFrame) -> DataFrame:
            submission_stats = (
                by_reviewer.lookup(biases)
                .groupBy(*_SUBMISSION_KEYS)
                .agg(
                    F.avg(share - F.col("estimate")).alias("quality"),
                    F.count("*").alias("n"),
                )
            )
            reviewer_stats = (
                by_submission.lookup(submission_stats)
                .groupBy(*REVIEWER)
                .agg(
                    F.sum(share - F.col("quality")).alias("excess"),
                    F.count("*").alias("given"),
                    (F.sum(1 - 1 / F.col("n")) + penalty).alias("curvature"),
                )
            )
            joined = biases.join(disable_broadcast(reviewer_stats), REVIEWER)
            return joined.withColumn("gradient", gradient)

        return ascent.on_cluster(
            shares.select(*REVIEWER).distinct(), ["course_id"], compute_derivatives
        )
