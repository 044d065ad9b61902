"""Tests for data quality checks and analytics on one small course, using hand-computed results.

Out of 10 points, student 1 gives 10 to students 2, 3 and 4. Student 1 receives 9 from student 2
(revised from 3), 8 from student 3 and 0 from student 4. Student 2's review of student 3 is still
outstanding.
"""

import pyarrow as pa
import pytest

from rubricate.plans import (
    checks,
    feedback,
    grading,
    loading,
    participation,
    raters,
    rubrics,
)
from tests.builders import (
    make_assessment,
    assignment,
    make_timestamp,
    event,
    make_fetch,
    page,
    review,
    make_course_tables,
    student,
    submission,
    write_tables,
)
from tests.comparison import assert_same_rows

DUPLICATE_COMMENT = "A fine piece of work indeed"

# Maps (job, space-separated columns to compare) to the expected rows.
EXPECTED = {
    (grading.peer_grades, "user_id ratings mean_score median_score"): [
        (1, 3, 17 / 3, 8.0),
        *[(user_id, 1, 10.0, 10.0) for user_id in (2, 3, 4)],
    ],
    (
        grading.course_gradebook,
        "user_id num_assigned num_completed peer_share grader_share",
    ): [
        (1, 3, 3, 17 / 30, 0.5),
        (2, 3, 1, 1.0, 0.9),
        (3, 1, 1, 1.0, None),
        (4, 1, 0, 1.0, None),
    ],
    (grading.student_progress, "user_id step share_change running_mean"): [
        (1, 1, None, 17 / 30),
        *[(user_id, 1, None, 1.0) for user_id in (2, 3, 4)],
    ],
    (grading.score_histogram, "bin ratings cumulative_share"): [
        *[(bin_idx, int(bin_idx == 0), 1 / 6) for bin_idx in range(8)],
        (8, 1, 2 / 6),
        (9, 4, 1.0),
    ],
    (
        rubrics.criterion_statistics,
        "criterion_id scored mean_points median_points full_marks",
    ): [
        ("a", 6, 20 / 6, 4.0, 4),
        ("b", 5, 23 / 5, 6.0, 4),
    ],
    (raters.peer_grader_agreement, "submissions mean_gap correlation"): [
        (2, 1 / 12, None)
    ],
    (raters.reviewer_leniency, "assessor_id compared leniency"): [
        (1, 0, None),
        (2, 1, 0.5),
        (3, 1, 0.35),
        (4, 1, -0.85),
    ],
    (raters.straight_line_reviewers, "assessor_id ratings kind"): [
        (1, 3, "full_marks")
    ],
    (raters.reciprocal_reviews, "person_a person_b b_to_a mutual_high"): [
        (1, 2, 0.9, True),
        (1, 3, 0.8, False),
        (1, 4, 0.0, False),
    ],
    (checks.zero_score_reviews, "assessor_id cause others_mean"): [
        (4, "all_zero", 20 / 3)
    ],
    (checks.outlier_ratings, "assessor_id median_share deviation"): [(4, 0.8, -0.8)],
    (checks.total_score_mismatches, "assessor_id item_sum difference"): [(3, 4.0, 4.0)],
    (checks.points_out_of_range, "points fault"): [
        (5.0, "over_maximum"),
        (-1.0, "negative"),
    ],
    (checks.state_score_conflicts, "assessor_id conflict"): [
        (4, "scored_not_completed"),
        (9, "completed_no_assessment"),
    ],
    (checks.orphan_assessments, "assessor_id reason"): [
        (None, "null_id"),
        (3, "no_review"),
        (9, "not_a_student"),
    ],
    (checks.off_roster_participants, "person_id as_assessor as_assessee other_role"): [
        (9, 1, 1, "ta")
    ],
    (checks.review_link_faults, "seq fault"): [
        (3, "not_handed_in"),
        (9, "self_review"),
        (9, "unknown_submission"),
    ],
    (
        checks.repeated_reviews,
        "asset_id listings assessments states_differ scores_differ",
    ): [
        (901, 1, 2, False, True),
        (903, 2, 0, True, False),
    ],
    (
        participation.completion_rollup,
        "level assigned completed reviewers finished_reviewers",
    ): [(level, 9, 6, 5, 3) for level in ("all", "assignment", "course")],
    (participation.outstanding_reviews, "assessor_id asset_ids"): [
        (2, [903]),
        (4, [901]),
    ],
    (participation.under_reviewed_submissions, "user_id assigned_reviewers remedy"): [
        (2, 1, "assign"),
        (3, 2, "remind"),
    ],
    (
        participation.review_load_balance,
        "direction min_load max_load mean_load usual_load",
    ): [
        ("given", 1, 3, 2.0, 1),
        ("received", 1, 3, 2.0, 1),
    ],
    (participation.state_at_deadline, "assessor_id owed on_time late missed"): [
        (1, 2, 1, 1, 0),
        (5, 1, 0, 0, 1),
    ],
    (participation.completion_curve, "day_offset tasks completed"): [
        (day, 4, (day >= 0) + (day >= 2)) for day in range(-7, 8)
    ],
    (feedback.student_feedback_sheets, "user_id sheet"): [
        (1, "Review 2: Better now\nReview 4: Sorry"),
        *[(user_id, f"Review 1: {DUPLICATE_COMMENT}") for user_id in (2, 3, 4)],
    ],
    (feedback.feedback_effort, "assessor_id rubric_words comment_words"): [
        (1, 18, 0),
        (2, 2, 0),
        (3, 0, 0),
        (4, 0, 1),
        (9, 0, 0),
    ],
    (feedback.pasted_comments, "author_id comment_text submissions"): [
        (1, DUPLICATE_COMMENT.lower(), 3)
    ],
    (feedback.approx_stock_comments, "comment_text uses total_comments"): [
        (DUPLICATE_COMMENT.lower(), 3, 4),
        ("better now", 1, 4),
    ],
    (loading.review_state_history, "assessor_id asset_id version workflow_state"): [
        *[
            (1, asset_id, *version_state)
            for asset_id in (902, 903)
            for version_state in ((1, "assigned"), (2, "completed"))
        ],
        (5, 902, 1, "assigned"),
        (6, 902, 1, "deleted"),
    ],
    (loading.stale_assignment_exports, "new_events new_completions"): [(1, 1)],
    (loading.refetched_review_changes, "assessor_id asset_id change"): [
        (1, 902, "updated"),
        (7, 902, "added"),
        *[(assessor, 901, "removed") for assessor in (2, 3, 4)],
        *[(*task_key, "removed") for task_key in ((1, 904), (2, 903), (9, 909))],
    ],
    (loading.reconcile_review_feed, "assessor_id feed_state mismatch"): [
        (1, "assigned", "state_differs"),
        (5, "assigned", "not_listed"),
        *[(assessor, None, "not_in_feed") for assessor in (1, 2, 2, 3, 4, 9)],
    ],
}

REFETCHED_BODY = """[
    {"assessor_id": 1, "asset_id": 902, "workflow_state": "assigned"},
    {"assessor_id": 1, "asset_id": 903, "workflow_state": "completed"},
    {"assessor_id": 7, "asset_id": 902, "workflow_state": "assigned"}]"""


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    assessments = [
        *[
            make_assessment(1, user_id, 10.0, ("a", 4.0, DUPLICATE_COMMENT), ("b", 6.0))
            for user_id in (2, 3, 4)
        ],
        make_assessment(2, 1, 3.0),
        make_assessment(2, 1, 9.0, ("a", 3.0, "Better now"), ("b", 6.0, " ")),
        make_assessment(3, 1, 8.0, ("a", 5.0), ("b", -1.0)),
        make_assessment(4, 1, 0.0, ("a", 0.0), ("b", None)),
        *[make_assessment(assessor, 4, 5.0) for assessor in (None, 3, 9)],
    ]
    tables = make_course_tables(
        assignments=[assignment(points_possible=20.0, due_at=make_timestamp(days=0))],
        course_users=[*map(student, (1, 2, 3, 4)), student(9, enrollment_type="ta")],
        peer_reviews=[
            *[review(*pair) for pair in ((1, 2), (1, 3), (1, 4), (2, 1), (3, 1))],
            review(4, 1, "Completed"),
            review(2, 3, "assigned"),
            review(2, 3, None),
            review(9, 9),
        ],
        assessment_pages=[page(*assessments)],
        submissions=[
            submission(
                1, (4, "Sorry"), (1, "Thanks"), score=10.0, workflow_state="graded"
            ),
            submission(2, score=18.0, workflow_state="graded"),
            submission(3),
            submission(4, workflow_state="unsubmitted"),
        ],
        review_events=[
            *[event(1, "assigned", make_timestamp(days=-3))] * 2,
            event(2, "completed", make_timestamp(days=0)),
            event(3, "assigned", make_timestamp(days=-3), assessee=3),
            event(4, "completed", make_timestamp(days=1, seconds=1), assessee=3),
            event(5, "assigned", make_timestamp(days=-3), assessor=5),
            event(6, "deleted", make_timestamp(days=-1), assessor=6),
        ],
        api_pages=[make_fetch(1, "peer_reviews", REFETCHED_BODY)],
    )
    return write_tables(tmp_path_factory.mktemp("class"), **tables)


@pytest.mark.parametrize(
    ("job", "columns"), EXPECTED, ids=[job.__name__ for job, _ in EXPECTED]
)
def test_job_returns_expected_rows(spark, folder, job, columns):
    expected = pa.table(list(zip(*EXPECTED[job, columns])), columns.split())
    assert_same_rows(job(spark, folder).select(*columns.split()).toArrow(), expected)
