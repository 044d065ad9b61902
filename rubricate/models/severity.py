"""A many-facet Rasch model (Linacre 1989) of the points given on rubric criteria.

Points are binned into five levels relative to their criterion's maximum. The log-odds of level k
versus k - 1 are ``quality - severity - difficulty - threshold[k]``, with one measure for each
submission, reviewer and criterion, and four thresholds per course. Normal priors keep the measures
finite for subjects that only gave or received full marks. Reviewer, criterion and threshold
measures are centered on zero within each course.

*Infit* and *outfit* compare a subject's squared residuals with their expected values, and are near
1 when the subject fits the model. Outfit is sensitive to a few outliers, infit to consistently
noisy ratings. With few ratings per submission the measures absorb part of the residuals, so both
statistics are biased low.
"""

from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rubricate.functions.numbers import clamp, share_of
from rubricate.functions.rows import collect_in_order
from rubricate.keys import CRITERION, REVIEWER, RUBRIC
from rubricate.models.fitting import GradientAscent, fit_by_group, factorize_keys
from rubricate.operators.assessments import (
    matchable_assessments,
    latest_criterion_points,
)
from rubricate.operators.assignments import explode_criteria
from rubricate.operators.reviews import get_latest_matches, reviews_with_rubric
from rubricate.operators.skew import CachedJoinInput, lookup, disable_broadcast
from rubricate.sources.tables import Tables
from rubricate.storage.scratch import materialize

MAX_LEVEL = 4

# Maps each facet to its id columns and the sign of its measure in the log-odds.
_FACETS = {
    "submission": (["asset_id"], 1),
    "reviewer": (["assessor_id"], -1),
    "criterion": (["rubric_id", "criterion_id"], -1),
}
_THRESHOLD = "threshold"
_CENTRED_FACETS = ["reviewer", "criterion", _THRESHOLD]
_SUBJECT_KEYS = ["course_id", "facet", "subject_id", "criterion_id"]
_SUM_COLUMNS = ["observations", "residual", "variance", "squared", "standardized"]
_FIT_SCHEMA = (
    "course_id BIGINT, facet STRING, subject_id BIGINT, criterion_id STRING, estimate DOUBLE, "
    + ", ".join(f"{name} DOUBLE" for name in _SUM_COLUMNS)
)

_PRIOR_PRECISION = 0.25
_MIN_VARIANCE = 1e-9
_OPTIMIZER = GradientAscent(
    tolerance=0.0, relative_tolerance=1e-3, max_step=1.0, first_rate=0.25
)


def compute_criterion_levels(tables: Tables) -> DataFrame:
    """Return the ``level`` (0-4) of each known criterion in each reviewer's latest assessment."""
    assessments = matchable_assessments(
        tables.assessment_pages_without_comments, items=True
    )
    points = latest_criterion_points(
        get_latest_matches(reviews_with_rubric(tables), assessments)
    )
    level = F.round(clamp(share_of("points", "max_points"), 0, 1) * MAX_LEVEL).cast(
        "int"
    )
    return (
        lookup(points, explode_criteria(tables.rubrics), CRITERION, "inner")
        .select(*CRITERION, "asset_id", "assessor_id", level.alias("level"))
        .where(F.isnotnull("level"))
    )


def fit_facet_measures(
    levels: DataFrame, max_fit: float = 1.5, min_observations: int = 8
) -> DataFrame:
    """Return one row per ``facet`` and subject, with its ``measure`` in logits and fit statistics.

    subject_id is the rubric id for a criterion and the level for a threshold. ``misfit`` flags
    subjects with at least ``min_observations`` whose infit or outfit exceeds ``max_fit``.
    """
    estimates = materialize(
        fit_by_group(levels, ["course_id"], _fit_local, _on_cluster, _FIT_SCHEMA)
    )
    infit = F.col("squared") / F.col("variance")
    outfit = F.col("standardized") / F.col("observations")
    is_misfit = (F.col("observations") >= min_observations) & (
        F.greatest(infit, outfit) > max_fit
    )
    return _center_estimates(estimates).select(
        "course_id",
        "facet",
        "subject_id",
        F.when(F.col("facet") == "criterion", F.col("criterion_id")).alias(
            "criterion_id"
        ),
        F.col("observations").cast("long"),
        "measure",
        (1 / F.sqrt(F.col("variance") + _PRIOR_PRECISION)).alias("standard_error"),
        infit.alias("infit"),
        outfit.alias("outfit"),
        is_misfit.alias("misfit"),
    )


def _center_estimates(estimates: DataFrame) -> DataFrame:
    """Add the centered ``measure``, shifting submissions to keep probabilities unchanged."""
    means = (
        estimates.groupBy("course_id")
        .pivot("facet", _CENTRED_FACETS)
        .agg(F.avg("estimate"))
        .withColumn("submission", sum(map(F.col, _CENTRED_FACETS)))
    )
    facet_offsets = [
        F.when(F.col("facet") == facet, F.col(facet)) for facet in means.columns[1:]
    ]
    measure = F.col("estimate") - F.coalesce(*facet_offsets)
    return lookup(estimates, means, ["course_id"]).withColumn("measure", measure)


def _observation_terms(residual, variance) -> list:
    """Return an observation's term for each of ``_SUM_COLUMNS``, from arrays or Spark columns."""
    variance = variance + _MIN_VARIANCE
    return [variance**0, residual, variance, residual**2, residual**2 / variance]


def _fit_local(levels: pd.DataFrame) -> pd.DataFrame:
    subject_idx, subjects = _index_subjects(levels)
    facet_idx, threshold_idx = np.split(subject_idx, [len(_FACETS)])
    signs = np.array([[sign] for _, sign in _FACETS.values()])
    level = levels["level"].to_numpy()
    steps = np.arange(1, MAX_LEVEL + 1)[:, None]
    cumsum_matrix = np.tri(MAX_LEVEL)

    def compute_residuals(estimate: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return residuals and variances, shaped like ``subject_idx``."""
        location = np.sum(signs * estimate[facet_idx], axis=0)
        odds = np.exp(cumsum_matrix @ (location - estimate[threshold_idx]))
        tail_probs = cumsum_matrix.T @ odds / (1 + odds.sum(axis=0))  # P(level >= step)
        mean = tail_probs.sum(axis=0)
        variance = np.sum((2 * steps - 1) * tail_probs, axis=0) - mean**2
        return (
            np.vstack([signs * (level - mean), tail_probs - (level >= steps)]),
            np.vstack([signs**2 * variance, tail_probs * (1 - tail_probs)]),
        )

    def sum_by_subject(values: np.ndarray) -> np.ndarray:
        return np.bincount(subject_idx.ravel(), values.ravel())

    def compute_derivatives(estimate: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        residual, variance = map(sum_by_subject, compute_residuals(estimate))
        return residual - _PRIOR_PRECISION * estimate, variance + _PRIOR_PRECISION

    estimate = _OPTIMIZER.in_task(
        factorize_keys(subjects, ["course_id"])[0], compute_derivatives
    )
    sums = map(sum_by_subject, _observation_terms(*compute_residuals(estimate)))
    return subjects.assign(
        estimate=estimate, **dict(zip(_SUM_COLUMNS, sums, strict=True))
    )


def _index_subjects(levels: pd.DataFrame) -> tuple[np.ndarray, pd.DataFrame]:
    """Return each observation's subject index per facet and threshold, and the subject table."""
    groups = []
    for facet, (id_cols, _) in _FACETS.items():
        index, subjects = factorize_keys(levels, ["course_id", *id_cols])
        groups.append(
            (
                index,
                subjects.rename(columns={id_cols[0]: "subject_id"}).assign(facet=facet),
            )
        )
    index, courses = factorize_keys(levels, ["course_id"])
    for step in range(1, MAX_LEVEL + 1):
        groups.append((index, courses.assign(facet=_THRESHOLD, subject_id=step)))
    indexes, tables = zip(*groups, strict=True)
    offsets = np.cumsum([0, *map(len, tables[:-1])])
    subjects = pd.concat(tables, ignore_index=True).fillna({"criterion_id": ""})
    return np.stack(indexes) + offsets[:, None], subjects


def _on_cluster(levels: DataFrame) -> DataFrame:
    # Aggregate to one row per assessment so that each iteration's joins shuffle far fewer rows.
    marks = F.collect_list(F.struct("criterion_id", "level")).alias("marks")
    assessments = materialize(
        levels.groupBy(*RUBRIC, "asset_id", "assessor_id").agg(marks)
    )
    tail_probs = _level_probabilities()
    residuals = F.inline(
        F.array(*_residual_columns([F.col(name) for name in tail_probs]))
    )
    terms = zip(
        _SUM_COLUMNS,
        _observation_terms(F.col("residual"), F.col("variance")),
        strict=True,
    )
    sums = [F.sum(term).alias(name) for name, term in terms]
    gradient = (F.col("residual") - _PRIOR_PRECISION * F.col("estimate")).alias(
        "gradient"
    )
    curvature = (F.col("variance") + _PRIOR_PRECISION).alias("curvature")
    by_submission = CachedJoinInput(assessments, ["course_id", "asset_id"])

    def sum_by_subject(estimates: DataFrame) -> DataFrame:
        return (
            _with_estimates(by_submission, estimates)
            .withColumns(tail_probs)
            .select("course_id", residuals)
            .select("*", "subject.*")
            .groupBy(*_SUBJECT_KEYS)
            .agg(F.min("estimate").alias("estimate"), *sums)
        )

    def compute_derivatives(estimates: DataFrame) -> DataFrame:
        derivatives = sum_by_subject(estimates).select(
            *_SUBJECT_KEYS, gradient, curvature
        )
        return estimates.join(disable_broadcast(derivatives), _SUBJECT_KEYS)

    subjects = levels.select(
        "course_id", F.inline(F.array(*_subject_columns()))
    ).distinct()
    with by_submission:
        return sum_by_subject(
            _OPTIMIZER.on_cluster(subjects, ["course_id"], compute_derivatives)
        )


def _subject_columns() -> list[Column]:
    """Return an observation's subject structs: one per facet, followed by one per threshold."""

    def build_subject(
        facet: str, subject_id: Column, criterion_id: Column | None = None
    ) -> Column:
        return F.struct(
            F.lit(facet).alias("facet"),
            subject_id.cast("long").alias("subject_id"),
            (F.lit("") if criterion_id is None else criterion_id).alias("criterion_id"),
        )

    facets = [
        build_subject(facet, *map(F.col, id_cols))
        for facet, (id_cols, _) in _FACETS.items()
    ]
    return facets + [
        build_subject(_THRESHOLD, F.lit(step)) for step in range(1, MAX_LEVEL + 1)
    ]


def _with_estimates(by_submission: CachedJoinInput, estimates: DataFrame) -> DataFrame:
    """Return one row per observation, with the estimate for each facet and ``thresholds``."""

    def select_facet(facet: str) -> DataFrame:
        keys = ["course_id", *_FACETS[facet][0]]
        facet_df = estimates.where(F.col("facet") == facet).withColumnRenamed(
            "subject_id", keys[1]
        )
        return facet_df.select(*keys, F.col("estimate").alias(facet))

    thresholds = (
        estimates.where(F.col("facet") == _THRESHOLD)
        .groupBy("course_id")
        .agg(collect_in_order("estimate", "subject_id").alias("thresholds"))
    )
    difficulties = F.map_from_entries(
        F.collect_list(F.struct("criterion_id", "estimate"))
    )
    rubrics = (
        estimates.where(F.col("facet") == "criterion")
        .groupBy("course_id", F.col("subject_id").alias("rubric_id"))
        .agg(difficulties.alias("difficulties"))
        .join(thresholds, "course_id")
    )
    # Per-student estimates scale with class size; a broadcast would collect them every iteration.
    joined = lookup(
        by_submission.lookup(select_facet("submission")),
        disable_broadcast(select_facet("reviewer")),
        REVIEWER,
    )
    return (
        lookup(joined, rubrics, RUBRIC)
        .select("*", F.inline("marks"))
        .withColumn("criterion", F.col("difficulties")[F.col("criterion_id")])
    )


def _level_probabilities() -> dict[str, Column]:
    """Return an observation's P(level >= k) for each level k from 1, keyed by column name."""
    location = sum(sign * F.col(facet) for facet, (_, sign) in _FACETS.items())
    step_logits = [location - F.col("thresholds")[index] for index in range(MAX_LEVEL)]
    odds = [F.exp(log_odds) for log_odds in accumulate(step_logits)]
    return {
        f"reach_{index + 1}": sum(odds[index:]) / (1 + sum(odds))
        for index in range(MAX_LEVEL)
    }


def _residual_columns(tail_probs: list[Column]) -> list[Column]:
    """Return a (subject, estimate, residual, variance) struct per subject of an observation."""
    level, mean = F.col("level"), sum(tail_probs)
    level_variance = (
        sum((2 * index + 1) * prob for index, prob in enumerate(tail_probs)) - mean**2
    )
    stats = [
        (F.col(name), sign * (level - mean), level_variance)
        for name, (_, sign) in _FACETS.items()
    ]
    for index, prob in enumerate(tail_probs):
        reached = (level > index).cast("int")
        stats.append((F.col("thresholds")[index], prob - reached, prob * (1 - prob)))
    return [
        F.struct(
            subject.alias("subject"),
            estimate.alias("estimate"),
            residual.alias("residual"),
            variance.alias("variance"),
        )
        for subject, (estimate, residual, variance) in zip(
            _subject_columns(), stats, strict=True
        )
    ]
