"""Tests for intermediate report tables, using hand-computed results for one small course."""

import math

import pytest

from rubricate.plans import reports, steps
from rubricate.sources.choices import Choice
from tests.builders import (
    make_assessment,
    assignment,
    page,
    review,
    make_course_tables,
    student,
    submission,
    values,
    write_tables,
)

# Maps (step, space-separated columns to check) to the expected rows.
EXPECTED = {
    (steps.clean_points, "page_id item_pos points"): [
        (1, 0, 1.0),
        (1, 1, None),
        (1, 2, 3.0),
        (1, 3, 2.0),
        (2, 0, None),
    ],
    (steps.pivot_criterion_points, "page_id criterion_ids points"): [
        (1, ["a", "b", "z"], [2.0, None, 3.0]),
        (2, ["q"], [None]),
    ],
    (steps.pivot_criterion_comments, "page_id comments"): [
        (1, ["second", None, "stray"]),
        (2, ["lost"]),
    ],
    (steps.label_criterion_comment, "rubric_id header"): [
        (100, "Style comment"),
        (100, "Thesis comment"),
        (100, "z comment"),
        (999, "q comment"),
    ],
    (steps.label_criterion, "header"): [("Style (6.0)",), ("Thesis (4.0)",)],
    (steps.label_total, "header"): [("Total Score (10.0)",)],
    (steps.label_review, "assignment_id header score"): [
        (10, "Review: 1", None),
        (10, "Review: 2", 5.0),
    ],
    (steps.number_received_reviews, "user_id slot_no assessor_id"): [
        (2, 1, 3),
        (2, 2, 1),
    ],
    (steps.join_roster_received, "seq score"): [(1, None), (2, 5.0)],
    (steps.project_roster, "user_id name"): [
        (1, "Again"),
        (1, "Student 1"),
        (2, "Student 2"),
    ],
    (steps.filter_students, "roster_seq"): [(1,), (2,), (4,)],
    (steps.filter_completed, "seq"): [(2,), (4,)],
    (steps.unnest_comments, "comment_pos author_id"): [
        (0, 1),
        (1, None),
        (2, 3),
        (3, 1),
    ],
    (steps.collect_comments, "author_id comments"): [(1, ["z", None]), (3, ["m"])],
    (steps.render_comment_list, "cell"): [
        (None,),
        (None,),
        ('["m"]',),
        ('["z",null]',),
    ],
    (steps.join_assessor_name, "seq assessor"): [
        (1, "User Not Found"),
        *[(seq, "Student 1") for seq in (2, 3, 4)],
    ],
    (steps.join_review_assessment, "seq score"): [
        (1, None),
        (2, 5.0),
        (3, None),
        (4, None),
    ],
    (steps.join_assignment_rubric, "rubric_id has_assessments"): [
        (None, False),
        (100, True),
    ],
    (steps.join_roster_workload, "assignment_id user_id num_assigned num_completed"): [
        (10, 1, 2, 1),
        (10, 2, 0, 0),
        (11, 1, 1, 1),
        (11, 2, 0, 0),
    ],
    (steps.source_order, "seq row_no"): [(1, 1), (2, 2), (3, 3), (4, 1)],
    (steps.scan_rubrics, "criteria.id assessments.score"): [(["a", "b"], [5.0])],
    (steps.scan_peer_reviews, "seq asset_id"): [(1, 902), (2, 902), (3, 903), (4, 902)],
    (steps.scan_users, "id enrollment_type"): [
        *[(n, "student") for n in (1, 1, 2)],
        (3, "ta"),
    ],
    (steps.scan_submissions, "id name comments"): [
        (902, "Bo", ["z", "anonymous", "m", None])
    ],
    (steps.scan_assignments, "assignment_id course_name rubric_id"): [
        (10, "Writing", 100),
        (11, "Writing", None),
    ],
    (steps.project_reviews, "seq state"): [
        *enumerate(["assigned", "completed", "Completed", "completed"], 1)
    ],
    (steps.project_or_null, "user_id score grading_workflow_state"): [
        (2, None, "submitted")
    ],
    (steps.project_user_name, "submission_id name"): [(902, "Bo")],
    (steps.unnest_assessments, "rubric_id assessment_pos score"): [
        (100, 0, 5.0),
        (999, 0, 0.0),
    ],
    (steps.unnest_criteria, "criterion_pos criterion_id max_points"): [
        (0, "a", 4),
        (1, "b", 6),
    ],
    (steps.unnest_items, "criterion_id item_pos comments"): [
        ("a", 0, "first"),
        ("a", 3, "second"),
        ("b", 1, None),
        ("q", 0, "lost"),
        ("z", 2, "stray"),
    ],
    (steps.join_review_comments, "seq submission_comments"): [
        *enumerate([["m"], ["z", None], None, None], 1)
    ],
    (steps.join_assessee_name, "seq assessee"): [
        *enumerate(["Student 2", "Student 2", "User Not Found", "Student 2"], 1)
    ],
    (steps.join_criterion_label, "header"): [
        *zip(["Style (6.0)", "Thesis (4.0)", "Thesis (4.0)", "q", "z"])
    ],
    (steps.count_completed, "assignment_id user_id num_completed"): [
        (10, 1, 1),
        (10, 3, 0),
        (11, 1, 1),
    ],
    (steps.pivot_received_scores, "assignment_id user_id received_scores"): [
        (10, 2, [None, 5.0])
    ],
    (steps.label_run, "label"): [("Writing/2025-01-15 09 30 00 Essay",)] * 2,
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    items = [
        ("a", 1.0, "first"),
        ("b", math.nan),
        ("z", 3.0, "stray"),
        ("a", 2.0, "second"),
    ]
    unknown_rubric_page = page(
        make_assessment(1, 2, 0.0, ("q", None, "lost")), page_id=2, rubric_id=999
    )
    comments = [(1, "z"), (None, "anonymous"), (3, "m"), (1, None)]
    tables = make_course_tables(
        assignments=[assignment(), assignment(id=11, rubric_settings=None)],
        course_users=[
            student(1),
            student(2),
            student(3, enrollment_type="ta"),
            student(1, name="Again"),
        ],
        peer_reviews=[
            review(3, 2, "assigned"),
            review(1, 2),
            review(1, 3, "Completed"),
            review(1, 2, assignment_id=11),
        ],
        assessment_pages=[
            page(make_assessment(1, 2, 5.0, *items)),
            unknown_rubric_page,
        ],
        submissions=[submission(2, *comments, submitter={"name": "Bo"})],
    )
    return write_tables(tmp_path_factory.mktemp("class"), **tables)


@pytest.mark.parametrize(
    ("step", "columns"), EXPECTED, ids=[step.__name__ for step, _ in EXPECTED]
)
def test_step_returns_expected_rows(spark, folder, step, columns):
    assert values(step(spark, folder), *columns.split()) == EXPECTED[step, columns]


def test_filter_scope_keeps_only_selected_assignments(spark, folder):
    filtered_df = steps.filter_scope(spark, folder, [Choice(1, 11), Choice(2, 10)])
    assert values(filtered_df, "seq") == [(4,)]


def test_received_review_count_matches_overview_slots(spark, odd_dir):
    students_df = (
        reports.report_overview(spark, odd_dir).drop("roster_seq", "name").distinct()
    )
    slot_count = sum(len(row.received_scores) for row in students_df.collect())
    assert steps.number_received_reviews(spark, odd_dir).count() == slot_count
