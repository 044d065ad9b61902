"""Test that sketches and samples match exact results within their stated error bounds."""

import math
from datetime import timedelta

from rubricate.analytics.participation import spot_checks
from rubricate.keys import ASSIGNMENT, TASK
from rubricate.operators.reviews import compute_score_shares
from rubricate.plans import grading, participation
from rubricate.session import MAX_GROUP_ROWS_KEY
from rubricate.sources.tables import Tables
from tests.builders import values
from tests.comparison import run_sql


def test_approx_active_reviewers_within_error_bound(spark, medium_dir):
    completions = run_sql(
        "SELECT DISTINCT event_time::DATE AS day, assessor_id FROM review_events "
        "WHERE workflow_state = 'completed' AND assessor_id IS NOT NULL",
        medium_dir,
    ).to_pandas()
    truncate_by_grain = {
        "day": lambda day: day,
        "week": lambda day: day - timedelta(days=day.weekday()),
        "month": lambda day: day.replace(day=1),
    }
    exact_counts = {("all", completions.day.min()): completions.assessor_id.nunique()}
    for grain, truncate in truncate_by_grain.items():
        reviewer_counts = completions.groupby(
            completions.day.map(truncate)
        ).assessor_id.nunique()
        exact_counts.update(
            {(grain, period): count for period, count in reviewer_counts.items()}
        )

    estimates = values(participation.approx_active_reviewers(spark, medium_dir))
    assert [row[:2] for row in estimates] == sorted(exact_counts)
    for grain, period, estimate in estimates:
        assert math.isclose(
            estimate, exact_counts[grain, period], rel_tol=0.03, abs_tol=1
        )


def test_approx_score_quantiles_within_error_bound(spark, medium_dir):
    ratings = compute_score_shares(Tables.read(spark, medium_dir)).toPandas()
    estimates = grading.approx_score_quantiles(spark, medium_dir).collect()
    assert len(estimates) == 5 * (ratings.course_id.nunique() + 1)
    for row in estimates:
        shares = (
            ratings.share
            if row.level == "all"
            else ratings.share[ratings.course_id == row.course_id]
        )
        assert row.ratings == len(shares)
        assert (shares == row.share).any()
        assert (shares < row.share).mean() <= row.percent / 100 + 0.01
        assert (shares <= row.share).mean() >= row.percent / 100 - 0.01


def test_spot_checks_uniformly_sample_five_percent_per_assignment(spark, medium_dir):
    reviews_df = Tables.read(spark, medium_dir).peer_reviews
    tasks = (
        reviews_df.where("workflow_state = 'completed'")
        .select(*TASK)
        .dropna()
        .distinct()
    )
    tasks = tasks.toPandas().sort_values(TASK)
    sizes = tasks.groupby(ASSIGNMENT).asset_id.transform("size")
    tasks = tasks.assign(
        size=sizes, place=(tasks.groupby(ASSIGNMENT).cumcount() + 0.5) / sizes
    )

    sample = (
        spot_checks(reviews_df)
        .toPandas()
        .merge(tasks, "left", TASK, validate="one_to_one")
    )
    expected_sizes = -(-tasks.groupby(ASSIGNMENT).size() // 20)
    assert sample.groupby(ASSIGNMENT).size().equals(expected_sizes)
    assert sample.groupby(ASSIGNMENT).sample_size.min().equals(expected_sizes)
    assert sample.candidates.equals(sample["size"])
    assert abs(sample.place.mean() - 0.5) < 1.2 / math.sqrt(len(sample))


def test_spot_checks_depend_only_on_seed(spark, configure, small_dir):
    reviews_df = Tables.read(spark, small_dir).peer_reviews
    sample = values(spot_checks(reviews_df))
    assert values(spot_checks(reviews_df, seed=1)) != sample
    configure({MAX_GROUP_ROWS_KEY: 10})
    assert values(spot_checks(reviews_df.union(reviews_df).repartition(5))) == sample
