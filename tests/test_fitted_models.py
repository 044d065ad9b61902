"""Test in-task and distributed fits of the iterative models against brute-force solutions."""

import itertools
import random

import numpy as np
import pandas as pd
import pytest

from rubricate.models import calibration, components, ranking, reliability, severity
from rubricate.models.fitting import GradientAscent
from rubricate.plans import grading, raters
from rubricate.session import MAX_MODEL_ROWS_KEY
from tests.builders import values
from tests.comparison import assert_same_rows


@pytest.fixture(params=[10_000, 15], ids=["in tasks", "large group on the cluster"])
def either_way(request, configure):
    configure({MAX_MODEL_ROWS_KEY: request.param})


@pytest.fixture(scope="module")
def rated() -> pd.DataFrame:
    """Return ratings for three courses.

    The first has an assessor who rates every submission, the second is small, and the third has a
    single rating.
    """
    rng = random.Random(0)
    keys = [
        (1, assessor_id, asset_id)
        for assessor_id in range(12)
        for asset_id in rng.sample(range(14), 3)
    ]
    keys += [(1, 99, asset_id) for asset_id in range(15)]
    keys += [(2, 1, 50), (2, 1, 51), (2, 2, 51), (2, 3, 52), (3, 1, 60)]
    ratings = pd.DataFrame(keys, columns=["course_id", "assessor_id", "asset_id"])
    scores = [rng.choice([-1, 0, 4, 5, 7, 7, 9, 10, 14]) for _ in keys]
    ratings = ratings.assign(
        assignment_id=ratings.course_id + 2**60, score=np.array(scores, float)
    )
    return ratings.assign(share=ratings.score / 10)


def test_calibration_matches_least_squares_solution(spark, rated, either_way):
    fitted = calibration.calibrate(spark.createDataFrame(rated)).toPandas()
    for course_id, ratings in rated.groupby("course_id"):
        asset_dummies, assessor_dummies = (
            pd.get_dummies(ratings[name]) for name in ("asset_id", "assessor_id")
        )
        design = np.hstack([assessor_dummies, asset_dummies]).astype(float)
        penalty = np.diag(
            [2.0] * assessor_dummies.shape[1] + [0.0] * asset_dummies.shape[1]
        )
        expected = np.linalg.solve(
            design.T @ design + penalty, design.T @ ratings.share
        )
        actual = fitted[fitted.course_id == course_id].sort_values(
            ["kind", "subject_id"]
        )
        assert actual.estimate.to_numpy() == pytest.approx(expected, abs=5e-5)
        assert list(actual.ratings) == list(design.sum(axis=0))


@pytest.mark.parametrize("absurd", [1e15, 1e99, 1e200, np.inf])
def test_extreme_score_does_not_affect_other_courses(spark, configure, rated, absurd):
    configure({"spark.sql.shuffle.partitions": 1})
    with_outlier = rated.assign(share=rated.share.where(rated.index != 0, absurd))
    fits = [
        calibration.calibrate(spark.createDataFrame(ratings))
        for ratings in (rated, with_outlier)
    ]
    assert_same_rows(
        *(fit.where("course_id > 1").toArrow() for fit in fits), tolerance=0
    )


def test_weighted_grades_match_iterative_reference(spark, rated, either_way):
    def transform_by(keys: list[str], column: pd.Series, agg_func: str) -> pd.Series:
        return column.groupby([rated[key] for key in keys]).transform(agg_func)

    assessor_key = ["course_id", "assessor_id"]
    asset_key = ["asset_id"]
    grade = transform_by(asset_key, rated.share, "mean")
    for _ in range(10):
        error = (rated.share - grade) ** 2
        weight = (transform_by(assessor_key, error, "size") + 2) / (
            transform_by(assessor_key, error, "sum") + 0.04
        )
        grade = transform_by(asset_key, weight * rated.share, "sum") / transform_by(
            asset_key, weight, "sum"
        )
    fitted_df = reliability.compute_weighted_grades(spark.createDataFrame(rated))
    expected = dict(zip(rated.asset_id, grade))
    assert dict(values(fitted_df, "asset_id", "weighted_share")) == pytest.approx(
        expected
    )


def test_strengths_match_brute_force_pairwise_comparisons(spark, rated, either_way):
    wins = np.zeros((61, 61))
    comparisons = np.zeros(61, int)
    for _, ratings in rated.groupby(["assignment_id", "assessor_id"]):
        for left, right in itertools.permutations(ratings.itertuples(), 2):
            outcome = (np.sign(left.score - right.score) + 1) / 2
            wins[left.asset_id, right.asset_id] += outcome / (len(ratings) - 1)
            comparisons[left.asset_id] += 1
    strength = np.ones(61)
    for _ in range(2000):
        exposure = ((wins + wins.T) / np.add.outer(strength, strength)).sum(axis=1)
        strength = (wins.sum(axis=1) + 1) / (exposure + 2 / (strength + 1))

    fitted = (
        ranking.fit_strengths(spark.createDataFrame(rated))
        .toPandas()
        .sort_values("asset_id")
    )
    assert list(fitted.asset_id) == list(np.flatnonzero(comparisons))
    assert list(fitted.assignment_id - fitted.course_id) == [2**60] * len(fitted)
    assert list(fitted.comparisons) == list(comparisons[comparisons > 0])
    assert fitted.wins.to_numpy() == pytest.approx(wins.sum(axis=1)[comparisons > 0])
    assert fitted.strength.to_numpy() == pytest.approx(
        strength[comparisons > 0], rel=1e-3
    )


@pytest.mark.parametrize("reach", [0.0, 2.5, 15.0])
def test_exponential_sum_approximates_reciprocal(reach):
    x = 2 * np.exp(np.linspace(-reach, reach, 500))
    total = sum(
        w * np.exp(-rate * x) for w, rate in ranking.reciprocal_terms(-reach, reach)
    )
    assert total * x == pytest.approx(1, rel=1e-8)


def test_connected_components_of_long_chains_stars_and_isolated_nodes(
    spark, either_way
):
    chain = random.Random(0).sample(range(100, 160), 60)
    edges = [(1, a, b) for a, b in itertools.pairwise(chain)] * 2
    edges += [(1, 300, leaf) for leaf in range(200, 220)]
    edges += [(1, 7, 7), (1, None, 8), (1, None, None), (2, 101, 205), (2, 9, None)]
    reviews_df = spark.createDataFrame(
        [(1, *edge) for edge in edges],
        "course_id LONG, assignment_id LONG, assessor_id LONG, user_id LONG",
    )
    groups = [(1, chain), (1, [300, *range(200, 220)]), (1, [7]), (1, [8])]
    groups += [(2, [101, 205]), (2, [9])]
    expected = [
        (1, a, user_id, min(group), len(group))
        for a, group in groups
        for user_id in group
    ]
    assert values(components.review_components(reviews_df)) == sorted(expected)


def test_connected_components_deduplicate_repeated_edges(spark, configure, monkeypatch):
    configure({MAX_MODEL_ROWS_KEY: 10})
    monkeypatch.setattr(
        components, "_on_cluster", lambda _: pytest.fail("more than 10 links")
    )
    id_exprs = [
        "1L AS course_id",
        "1L AS assignment_id",
        "99L AS assessor_id",
        "id % 10 AS user_id",
    ]
    components_df = components.review_components(
        spark.range(30_000).selectExpr(*id_exprs)
    )
    assert values(components_df) == [
        (1, 1, user_id, 0, 11) for user_id in [*range(10), 99]
    ]


def test_fit_raises_if_not_converged():
    with pytest.raises(ArithmeticError):
        GradientAscent(tolerance=0.1, max_passes=3).in_task(
            np.zeros(1, int), lambda _: np.ones((2, 1))
        )


def simulate_rating_levels(people: int, works: int) -> tuple[pd.DataFrame, np.ndarray]:
    """Sample levels from the rating-scale model and return them with the true reviewer severities.

    Reviewer 0 does not follow the model and rates uniformly at random.
    """
    rng = np.random.default_rng(0)
    quality = rng.normal(0, 1.5, works)
    true_severity = rng.normal(0, 0.8, people)
    rows = []
    for assessor_id, asset_id, criterion in itertools.product(
        range(people), range(works), range(3)
    ):
        location = quality[asset_id] - true_severity[assessor_id] - (criterion - 1) / 2
        odds = np.exp(np.cumsum([0, *(location - np.array([-2, -0.7, 0.7, 2]))]))
        level = rng.choice(5, p=None if assessor_id == 0 else odds / odds.sum())
        rows.append((1, 100, f"_{criterion}", asset_id, assessor_id, level))
    columns = [
        "course_id",
        "rubric_id",
        "criterion_id",
        "asset_id",
        "assessor_id",
        "level",
    ]
    return pd.DataFrame(rows, columns=columns), true_severity


def test_severity_model_recovers_true_severity_and_flags_random_rater(spark):
    levels, true_severity = simulate_rating_levels(people=15, works=30)
    fitted = severity.fit_facet_measures(spark.createDataFrame(levels)).toPandas()
    facets = dict(
        list(fitted.sort_values(["subject_id", "criterion_id"]).groupby("facet"))
    )
    assert np.corrcoef(facets["reviewer"].measure[1:], true_severity[1:])[0, 1] > 0.95
    assert list(facets["reviewer"].query("misfit").subject_id) == [0]
    assert facets["reviewer"].measure.mean() == pytest.approx(0, abs=1e-9)
    assert facets["criterion"].measure.is_monotonic_increasing
    assert facets["threshold"].measure.is_monotonic_increasing


def test_severity_model_distributed_fit_matches_in_task_fit(spark, configure):
    levels_df = spark.createDataFrame(simulate_rating_levels(people=3, works=3)[0])
    in_task_fit = severity.fit_facet_measures(levels_df).toArrow()
    configure({MAX_MODEL_ROWS_KEY: 5})
    assert_same_rows(severity.fit_facet_measures(levels_df).toArrow(), in_task_fit)


@pytest.mark.parametrize(
    "job",
    [
        raters.rater_severity_model,
        grading.calibrated_peer_grades,
        grading.pairwise_ranking,
    ],
)
def test_fit_is_independent_of_partitioning_and_batch_size(
    spark, configure, small_dir, job
):
    fits = []
    for num_partitions, batch_size in ((1, 100_000), (13, 50)):
        configure({"spark.sql.shuffle.partitions": num_partitions})
        configure({"spark.sql.execution.arrow.maxRecordsPerBatch": batch_size})
        fits.append(job(spark, small_dir).toArrow())
    assert_same_rows(*fits)


def test_severity_model_is_finite_on_edge_case_data(spark, odd_dir):
    fitted = raters.rater_severity_model(spark, odd_dir).toPandas()
    assert set(fitted.facet) == {"submission", "reviewer", "criterion", "threshold"}
    assert np.isfinite(fitted[["measure", "standard_error", "infit", "outfit"]]).all(
        axis=None
    )
