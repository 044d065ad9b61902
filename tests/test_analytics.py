"""Test statistics against published or hand-computed values and check their invariants."""

import collections

import numpy as np
import pytest

from rubricate.analytics import agreement, allocation, grades, integrity, score_checks
from rubricate.plans import participation, rubrics
from rubricate.sources.tables import Tables
from tests.builders import (
    make_assessment,
    assignment,
    make_timestamp,
    page,
    review,
    rubric,
    student,
    submission,
    values,
    get_submission_id,
)

# Six targets scored by four raters, from Shrout and Fleiss (1979): ICC(1,1) = 0.17, alpha = 0.91.
TEXTBOOK_SCORES = np.array(
    [
        [9, 2, 5, 8],
        [6, 1, 3, 2],
        [8, 4, 6, 8],
        [7, 1, 2, 6],
        [10, 5, 6, 9],
        [6, 2, 4, 7],
    ],
    float,
)


@pytest.fixture
def rated(spark):
    """Return a factory for ratings DataFrames.

    It takes (assessor, assessee, score) triples for a single assignment scored out of 10.
    """

    def make_ratings(triples):
        return spark.createDataFrame(
            [
                (1, 10, a, b, get_submission_id(b), float(s), float(s) / 10)
                for a, b, s in triples
            ],
            "course_id LONG, assignment_id LONG, assessor_id LONG, user_id LONG, asset_id LONG, "
            "score DOUBLE, share DOUBLE",
        )

    return make_ratings


def to_rating_triples(scores: np.ndarray) -> list[tuple]:
    return [(rater, target, score) for (target, rater), score in np.ndenumerate(scores)]


def test_intraclass_correlation_matches_textbook_example(rated):
    [row] = agreement.intraclass_correlation(
        rated(to_rating_triples(TEXTBOOK_SCORES))
    ).collect()
    assert (row.ms_between, row.ms_within, row.icc) == pytest.approx(
        (11.24, 6.26, 0.17), abs=0.005
    )


def test_intraclass_correlation_is_null_for_identical_large_scores(rated):
    [row] = agreement.intraclass_correlation(
        rated(to_rating_triples(np.full((7, 3), 98765.4)))
    ).collect()
    assert (row.ms_between, row.ms_within, row.icc) == (0, 0, None)


def test_alpha_and_correlations_match_textbook_example(spark, make_dir):
    assessments = [
        make_assessment(1, 2, 0.0, *zip("abcd", scores)) for scores in TEXTBOOK_SCORES
    ]
    input_dir = make_dir(
        rubrics=[rubric(*zip("abcde"))],
        assessment_pages=[
            page(*assessments, make_assessment(1, 2, 0.0, ("a", 99.0), ("z", 1.0)))
        ],
    )
    [consistency] = rubrics.rubric_internal_consistency(spark, input_dir).collect()
    assert consistency[1:] == pytest.approx((4, 6, 0.91), abs=0.005)
    correlations = [
        row[-1] for row in values(rubrics.criterion_correlations(spark, input_dir))
    ]
    assert correlations == pytest.approx(
        np.corrcoef(TEXTBOOK_SCORES.T)[np.triu_indices(4, 1)]
    )


def test_standardized_grades_are_invariant_to_constant_reviewer_offset(rated):
    baseline, shifted = (
        values(
            grades.standardized_grades(rated(to_rating_triples(scores))),
            "asset_id",
            "mean_z",
        )
        for scores in (TEXTBOOK_SCORES, TEXTBOOK_SCORES + [0, 4, 0, 0])
    )
    assert dict(shifted) == pytest.approx(dict(baseline))


def test_tied_submissions_share_rank_despite_floating_point_error(rated):
    scores = [(8, 1, 0.1), (9, 1, 0.2), (8, 2, 0.15), (8, 3, 9), (8, 4, 0)]
    ranked = values(grades.standings(rated(scores)), "asset_id", "place", "percentile")
    assert ranked == [(901, 2, 50.0), (902, 2, 50.0), (903, 1, 87.5), (904, 4, 12.5)]


def test_score_range_equal_to_threshold_is_not_a_disagreement(rated):
    scores = [(8, 1, 1), (9, 1, 4), (9, 2, 1), (8, 2, 4.5), (7, 2, 4.5)]
    disagreements_df = score_checks.wide_disagreements(rated(scores))
    assert values(
        disagreements_df, "asset_id", "low_assessor_id", "high_assessor_id"
    ) == [(902, 9, 7)]


def test_rating_is_pivotal_if_removing_it_changes_outcome(rated):
    scores = [(7, 1, 0), (8, 1, 6), (9, 1, 6), (7, 2, 5), (8, 2, 6), (7, 3, 1)]
    pivotal_df = score_checks.pivotal(rated(scores))
    assert values(pivotal_df, "asset_id", "assessor_id", "passes") == [(901, 7, False)]


def test_finds_full_mark_cycles_through_high_degree_reviewer(rated):
    reciprocal_ratings = [
        rating for peer in range(2, 20_000) for rating in ((1, peer, 10), (peer, 1, 10))
    ]
    other_ratings = [(5, 3, 10), (5, 3, 11), (6, 7, 10), (7, 6, 10), (8, 9, 9.9)]
    cycles = values(
        integrity.full_mark_circles(rated(reciprocal_ratings + other_ratings)).drop(
            "course_id"
        )
    )
    assert cycles == [(1, 5, 3, 4), (1, 6, 7, 3), (1, 7, 6, 3)]


def test_assignment_without_review_neither_extends_nor_breaks_streak(spark, make_dir):
    states = {11: None, 13: "Completed", 14: "completed", 15: "assigned", 5: "assigned"}
    input_dir = make_dir(
        assignments=[
            assignment(id=i, due_at=make_timestamp(days=i)) for i in range(11, 16)
        ],
        peer_reviews=[review(1, 2, states[i], assignment_id=i) for i in states],
    )
    streaks_df = participation.missed_review_streaks(spark, input_dir).drop(
        "course_id", "assessor_id"
    )
    assert values(streaks_df) == [(11, 13, 2, 2, False), (15, 5, 2, 2, True)]


def test_top_up_meets_reviewer_target_and_balances_load(spark, make_dir):
    user_ids = range(1, 9)
    existing_pairs = [(1, 2), (1, 3), (1, 4), (2, 3), (5, 5)]
    input_dir = make_dir(
        course_users=[student(user_id) for user_id in user_ids],
        submissions=[submission(user_id) for user_id in user_ids],
        peer_reviews=[review(*pair) for pair in existing_pairs],
    )
    tables = Tables.read(spark, input_dir)
    proposed_df = allocation.top_up(
        tables.submissions, tables.peer_reviews, tables.course_users, 3
    )
    new_pairs = values(proposed_df, "assessor_id", "user_id")
    valid_pairs = {
        (assessor, owner)
        for assessor, owner in existing_pairs + new_pairs
        if assessor != owner
    }
    assert len(valid_pairs) == len(existing_pairs) - 1 + len(new_pairs)
    assert collections.Counter(owner for _, owner in valid_pairs) == dict.fromkeys(
        user_ids, 3
    )
    assert max(collections.Counter(assessor for assessor, _ in new_pairs).values()) <= 4


def test_top_up_skips_overloaded_reviewer_while_others_have_fewer_tasks(
    spark, make_dir
):
    user_ids = range(1, 7)
    input_dir = make_dir(
        course_users=[student(user_id) for user_id in user_ids],
        submissions=[submission(user_id) for user_id in user_ids],
        peer_reviews=[review(1, 100 + offset) for offset in range(20)]
        + [review(2, 100)] * 2,
    )
    tables = Tables.read(spark, input_dir)
    proposed_df = allocation.top_up(
        tables.submissions, tables.peer_reviews, tables.course_users
    )
    new_task_counts = collections.Counter(
        assessor for (assessor,) in values(proposed_df, "assessor_id")
    )
    assert new_task_counts.total() == 12
    assert new_task_counts[1] == 0
    # A balanced load is 14 / 5 tasks; substituting for a submission's owner may add one more.
    assert max((new_task_counts + collections.Counter({2: 2})).values()) <= 4
