"""Bradley-Terry strengths of submissions, fitted only from each reviewer's rank order.

A reviewer with n ratings in an assignment contributes all pairwise comparisons, each with weight
1 / (n - 1). A prior of one win and one loss against an opponent of strength 1 keeps every strength
finite.

The pairs are never materialized, because one reviewer may have rated an entire class. Wins are
derived from ranks. Expected wins require the sum of ``s / (s + other)`` over a reviewer's other
submissions. Approximating ``1 / x`` as a short sum of ``weight * exp(-rate * x)`` factors this into
a per-submission term and one total per reviewer and rate, so each iteration is linear in the number
of ratings.
"""

import math
from functools import cache, partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rubricate.keys import ASSIGNMENT, SUBMISSION
from rubricate.models.fitting import GradientAscent, fit_by_group, factorize_keys
from rubricate.operators.ordered import OrderedGroups
from rubricate.operators.skew import CachedJoinInput, lookup, disable_broadcast
from rubricate.session import max_group_rows
from rubricate.storage.scratch import materialize

SCHEMA = (
    "course_id BIGINT, assignment_id BIGINT, asset_id BIGINT, comparisons BIGINT, wins DOUBLE, "
    "strength DOUBLE"
)

ExponentialTerms = tuple[tuple[float, float], ...]

_RATER_KEYS = [*ASSIGNMENT, "assessor_id"]
_OPTIMIZER = GradientAscent(tolerance=5e-5, relative_tolerance=1e-6, max_step=1.0)

# Spacing and margin of the quadrature nodes; together they give a relative error below 1e-8.
_NODE_SPACING = 0.4
_NODE_MARGIN = 3.2


def fit_strengths(ratings: DataFrame) -> DataFrame:
    """Return comparisons, weighted wins and maximum-likelihood ``strength`` per compared submission."""
    scores = ratings.select(*SUBMISSION, "assessor_id", "score")
    return fit_by_group(scores, ASSIGNMENT, _fit_local, _on_cluster, SCHEMA)


def reciprocal_terms(
    min_log_strength: float, max_log_strength: float
) -> ExponentialTerms:
    """Return (weight, rate) pairs that approximate ``1 / x`` as a sum of ``weight * exp(-rate * x)``.

    Valid when x is the sum of two strengths whose logarithms lie within the given bounds. The terms
    come from integrating ``exp(-t * x)`` over t > 0 with double-exponential quadrature.
    """
    low = math.floor(min_log_strength)
    high = math.ceil(max_log_strength)
    nodes = np.arange(
        -_NODE_MARGIN, high - low + _NODE_MARGIN + _NODE_SPACING, _NODE_SPACING
    )
    rates = np.exp(nodes - np.exp(-nodes) - high) / 2
    weights = _NODE_SPACING * rates * (1 + np.exp(-nodes))
    return tuple(zip(weights.tolist(), rates.tolist(), strict=True))


def _gradient_and_curvature(wins, expected_wins, num_ratings, strength):
    """Return the gradient and curvature in log strength. Accepts NumPy arrays or Spark columns."""
    expected_wins = expected_wins + 2 * strength / (1 + strength)
    num_ratings = num_ratings + 2
    return (
        wins + 1 - expected_wins,
        expected_wins * (num_ratings - expected_wins) / num_ratings,
    )


def _fit_local(ratings: pd.DataFrame) -> pd.DataFrame:
    ratings = ratings[ratings.duplicated(_RATER_KEYS, keep=False)]
    if ratings.empty:
        return pd.DataFrame()
    submission_idx, submissions = factorize_keys(ratings, SUBMISSION)
    rater_idx, _ = factorize_keys(ratings, _RATER_KEYS)
    num_opponents = np.bincount(rater_idx)[rater_idx] - 1
    pairwise_wins = ratings["score"].groupby(rater_idx).rank().to_numpy() - 1
    wins = np.bincount(submission_idx, pairwise_wins / num_opponents)
    num_ratings = np.bincount(submission_idx)

    def compute_derivatives(log_strength: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        strength = np.exp(log_strength)
        reciprocal_sums = np.zeros(len(submission_idx))
        for weight, rate in reciprocal_terms(log_strength.min(), log_strength.max()):
            factor = np.exp(-rate * strength)[submission_idx]
            reciprocal_sums += (
                weight * factor * (np.bincount(rater_idx, factor)[rater_idx] - factor)
            )
        return _gradient_and_curvature(
            wins,
            strength * np.bincount(submission_idx, reciprocal_sums / num_opponents),
            num_ratings,
            strength,
        )

    return submissions.assign(
        comparisons=np.bincount(submission_idx, num_opponents).astype("int64"),
        wins=wins,
        strength=np.exp(
            _OPTIMIZER.in_task(
                factorize_keys(submissions, ASSIGNMENT)[0], compute_derivatives
            )
        ),
    )


def _on_cluster(ratings: DataFrame) -> DataFrame:
    """Fit strengths on the cluster.

    A reviewer's totals are dozens of values, far more than the few ratings most reviewers give, so
    the ratings are repartitioned by reviewer and the totals are computed with a window. Only hot
    keys (reviewers with too many ratings for one task) are aggregated separately and joined back.
    """
    outcomes = materialize(_with_wins(ratings))
    strength = F.exp("estimate")
    is_hot_key = F.col("rivals") >= max_group_rows(outcomes.sparkSession)
    has_hot_keys = not outcomes.where(is_hot_key).isEmpty()

    @cache
    def build_aggregates(
        terms: ExponentialTerms,
    ) -> tuple[Column, Column, list[Column]]:
        """Build grouped and windowed reviewer ``totals``, and the per-submission derivatives."""
        factors = [F.exp(-rate * strength) for _, rate in terms]
        reciprocal_sum = sum(
            weight * factor * (F.col("totals")[index] - factor)
            for index, ((weight, _), factor) in enumerate(
                zip(terms, factors, strict=True)
            )
        )
        expected_wins = F.sum(strength * reciprocal_sum / F.col("rivals"))
        gradient, curvature = _gradient_and_curvature(
            F.sum("won"), expected_wins, F.count("*"), F.min(strength)
        )
        grouped_totals = F.array(*map(F.sum, factors)).alias("totals")
        window_totals = F.array(
            *(
                F.sum(factor).over(Window.partitionBy(*_RATER_KEYS))
                for factor in factors
            )
        )
        return (
            grouped_totals,
            window_totals,
            [gradient.alias("gradient"), curvature.alias("curvature")],
        )

    def compute_derivatives(
        by_submission: CachedJoinInput, estimates: DataFrame
    ) -> DataFrame:
        bounds = estimates.agg(F.min("estimate"), F.max("estimate")).first()
        grouped_totals, window_totals, derivative_columns = build_aggregates(
            reciprocal_terms(*bounds)
        )
        joined = by_submission.lookup(estimates)
        regular_rows = (
            joined.where(~is_hot_key)
            .repartition(*_RATER_KEYS)
            .sortWithinPartitions(*_RATER_KEYS)
        )
        with_totals = regular_rows.withColumn("totals", window_totals)
        if has_hot_keys:
            hot_rows = joined.where(is_hot_key)
            with_totals = with_totals.unionByName(
                lookup(
                    hot_rows,
                    hot_rows.groupBy(*_RATER_KEYS).agg(grouped_totals),
                    _RATER_KEYS,
                )
            )
        derivatives = with_totals.groupBy(*SUBMISSION).agg(*derivative_columns)
        return estimates.join(disable_broadcast(derivatives), SUBMISSION)

    submission_stats = outcomes.groupBy(*SUBMISSION).agg(
        F.sum("rivals").alias("comparisons"), F.sum("won").alias("wins")
    )
    if outcomes.isEmpty():
        return submission_stats.withColumn("strength", F.lit(1.0))
    with CachedJoinInput(outcomes, SUBMISSION) as by_submission:
        submissions = submission_stats.select(*SUBMISSION)
        estimates = _OPTIMIZER.on_cluster(
            submissions, ASSIGNMENT, partial(compute_derivatives, by_submission)
        )
    return (
        submission_stats.join(estimates, SUBMISSION)
        .withColumn("strength", strength)
        .drop("estimate")
    )


def _with_wins(ratings: DataFrame) -> DataFrame:
    """Return each rating's opponent count (``rivals``) and win fraction (``won``); ties count half."""
    tie_count = F.col("count")
    num_opponents = F.col("rated") - 1
    score_counts = materialize(ratings.groupBy(*_RATER_KEYS, "score").count())
    ranks = OrderedGroups.of(score_counts, _RATER_KEYS, ["score"]).sum_before(
        "lower", tie_count
    )
    ranks = ranks.total("rated", tie_count).where(num_opponents > 0).rows()
    win_fraction = (F.col("lower") + (tie_count - 1) / 2) / num_opponents
    ranked = lookup(ratings, ranks, [*_RATER_KEYS, "score"], "inner")
    return ranked.select(
        *SUBMISSION,
        "assessor_id",
        num_opponents.alias("rivals"),
        win_fraction.alias("won")
    )
