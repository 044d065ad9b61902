"""Tests for report business rules, using cases small enough to verify by hand."""

import math

import pytest

from rubricate.plans import checks, reports
from rubricate.reports import wide
from rubricate.reports.overview import overview
from rubricate.sources.tables import Tables
from tests.builders import (
    make_assessment,
    assignment,
    page,
    review,
    rubric,
    make_course_tables,
    student,
    submission,
    values,
)


@pytest.fixture
def tables_of(spark, make_dir):
    return lambda **tables: Tables.read(spark, make_dir(**make_course_tables(**tables)))


def get_report_lines(report) -> list[str]:
    df = wide.report_to_dataframe(report)
    return ["|".join(cell or "" for cell in row) for row in [df.columns, *df.collect()]]


def test_wide_reports_for_a_small_course(tables_of):
    reviews = [
        review(3, 1, "assigned"),
        review(1, 2),
        review(2, 3, "assigned"),
        review(2, 1),
    ]
    tables = tables_of(
        course_users=[student(user_id) for user_id in (3, 1, 2, 4)],
        peer_reviews=reviews,
        assessment_pages=[
            page(
                make_assessment(1, 2, 10.0, ("b", 6.0, "lovely"), ("a", 4.0)),
                make_assessment(2, 3, 7.5, ("a", 2.5)),
                make_assessment(2, 1, 0.0),
            )
        ],
        submissions=[submission(2, (1, "see the margin"))],
    )
    assert get_report_lines(wide.wide_detail(tables, comments=True)) == [
        "user_id|assessor_id|State|Assessor|Assessee|Total Score (10.0)|Thesis (4.0)|Style (6.0)|"
        "Thesis comment|Style comment|Submission Comments",
        "1|3|assigned|Student 3|Student 1||||||",
        '2|1|completed|Student 1|Student 2|10.0|4.0|6.0||lovely|["see the margin"]',
        "3|2|assigned|Student 2|Student 3|7.5|2.5||||",
        "1|2|completed|Student 2|Student 1|0.0|||||",
    ]
    assert get_report_lines(wide.wide_overview(tables)) == [
        "user_id|Name|Num Assigned Peer Reviews|Num Completed Peer Reviews|Review: 1|Review: 2",
        "3|Student 3|1|0|7.5|",
        "1|Student 1|1|1||0.0",
        "2|Student 2|2|1|10.0|",
        "4|Student 4|0|0||",
    ]
    compact_df = overview(tables, skip_unscored=True)
    assert values(compact_df, "user_id", "received_scores")[0] == (1, [0.0])


def test_counts_use_review_state_and_scores_use_assessments(tables_of):
    states = {
        (7, 1): "assigned",
        (5, 2): "completed",
        (3, 4): "assigned",
        (1, 5): "completed",
    }
    tables = tables_of(
        course_users=[student(user_id) for user_id in (5, 4, 7, 3, 1, 2)],
        peer_reviews=[
            *(review(*pair, states[pair]) for pair in states),
            review(4, 7, "assigned"),
        ],
        assessment_pages=[
            page(
                make_assessment(5, 2, 45),
                make_assessment(1, 5, 30),
                make_assessment(4, 7, 35),
            )
        ],
    )
    assert get_report_lines(wide.wide_overview(tables))[1:] == [
        "5|Student 5|1|1|30.0",
        "4|Student 4|1|0|",
        "7|Student 7|1|0|35.0",
        "3|Student 3|1|0|",
        "1|Student 1|1|1|",
        "2|Student 2|0|0|45.0",
    ]


@pytest.mark.parametrize("link", [None, {"id": None}, {"id": 999}, {"id": 100}])
def test_omits_score_columns_without_rubric_or_assessments(tables_of, link):
    tables = tables_of(assignments=[assignment(rubric_settings=link)])
    assert (
        wide.report_to_dataframe(wide.wide_detail(tables)).columns
        == wide.DETAIL_HEADERS
    )
    assert (
        wide.report_to_dataframe(wide.wide_overview(tables)).columns
        == wide.OVERVIEW_HEADERS
    )


def test_headers_for_duplicate_missing_and_unknown_criteria(tables_of):
    tables = tables_of(
        rubrics=[
            rubric(
                ("a", "A.`b`", 1e7), ("b", "A.`b`", 1e7), ("c",), points_possible=None
            )
        ],
        assessment_pages=[
            page(make_assessment(1, 2, 1.0, ("z", 2.0), ("Z", 3.0), ("b", 4.0)))
        ],
    )
    header, record = (
        line.split("|")[5:] for line in get_report_lines(wide.wide_detail(tables))
    )
    assert header[:3] == [
        "Total Score (None)",
        "A.`b` (10000000.0)",
        "A.`b` (10000000.0) [8]",
    ]
    assert header[3:] == ["None (None)", "Z", "z"]
    assert record == ["1.0", "", "4.0", "", "3.0", "2.0"]


def test_names_come_from_the_first_student_enrolment(spark, make_dir):
    roster = [
        student(1, name="As teacher", enrollment_type="teacher"),
        student(1, name="First"),
        student(1, name="Second"),
        student(2, name=None),
        student(3, enrollment_type="ta"),
        student(4, course_id=2),
    ]
    reviews = [review(1, 2), review(3, 4), review(None, 1)]
    detail_df = reports.report_detail(
        spark, make_dir(course_users=roster, peer_reviews=reviews)
    )
    assert values(detail_df, "seq", "assessor", "assessee") == [
        (1, "First", None),
        (2, "User Not Found", "User Not Found"),
        (3, "User Not Found", "First"),
    ]


def test_duplicate_join_keys_fan_out_and_last_item_wins(spark, make_dir):
    pages = [
        page(
            make_assessment(1, 2, math.nan, ("a", 3.0), ("a", None), ("b", math.nan)),
            page_id=2,
        ),
        page(
            make_assessment(None, 2, 9.0),
            make_assessment(1, 2, 5.0, ("b", 1.0), ("b", 2.0)),
            page_id=1,
        ),
    ]
    reviews = [review(1, 2), review(None, 2), review(1, 2, "assigned")]
    input_dir = make_dir(
        **make_course_tables(assessment_pages=pages, peer_reviews=reviews)
    )
    detail_df = reports.report_detail(spark, input_dir)
    assert values(detail_df, "seq", "match_no", "total_score", "criterion_points") == [
        (1, 1, 5.0, [None, 2.0]),
        (1, 2, None, [None, None]),
        (2, 0, None, None),
        (3, 1, 5.0, [None, 2.0]),
        (3, 2, None, [None, None]),
    ]
    columns = ["user_id", "num_assigned", "num_completed", "received_scores"]
    assert values(reports.report_overview(spark, input_dir), *columns)[:2] == [
        (1, 2, 1, []),
        (2, 0, 0, [5.0, None, None, 5.0, None]),
    ]


def test_matched_review_has_empty_arrays_when_rubric_has_no_criteria(spark, make_dir):
    tables = make_course_tables(
        rubrics=[rubric(data=None)],
        peer_reviews=[review(1, 2), review(2, 1)],
        assessment_pages=[page(make_assessment(1, 2, 5.0, ("a", 5.0)))],
    )
    detail_df = reports.report_detail_comments(spark, make_dir(**tables))
    actual = values(detail_df, "seq", "criterion_points", "criterion_comments")
    assert actual == [(1, [], []), (2, None, None)]


def test_only_the_assessors_own_comments_are_attached(spark, make_dir):
    comments = [(1, "b"), (2, "thanks"), (1, None), (None, "?"), (1, "a"), (1, "a")]
    reviews = [review(1, 2), review(3, 2)]
    input_dir = make_dir(peer_reviews=reviews, submissions=[submission(2, *comments)])
    detail_df = reports.report_detail_comments(spark, input_dir)
    assert values(detail_df, "seq", "submission_comments") == [
        (1, ["b", None, "a", "a"]),
        (2, None),
    ]


def test_each_failed_precondition_is_reported_separately(spark, make_dir):
    tables = make_course_tables(
        assignments=[assignment(), assignment(id=11, rubric_settings=None)],
        assessment_pages=[{**page(), "assessments": None}],
        peer_reviews=[review(1, 2), review(1, 2, course_id=2)],
    )
    assert values(checks.check_preconditions(spark, make_dir(**tables))) == [
        (1, 10, "no_assessments_field"),
        (1, 11, "no_reviews"),
        (2, 10, "no_students"),
        (2, 10, "unknown_assignment"),
        (2, 10, "unknown_course"),
    ]


def test_null_points_are_invalid_but_nan_is_not(spark, make_dir):
    assessments = [
        make_assessment(1, 2, 1.0, ("a", None), ("a", 1.0)),
        make_assessment(1, 3, 1.0, ("a", math.nan)),
        make_assessment(1, 4, 1.0),
    ]
    invalid_df = checks.check_invalid_points(
        spark, make_dir(assessment_pages=[page(*assessments)])
    )
    assert values(invalid_df, "assessment_pos", "item_count", "invalid_criteria") == [
        (0, 2, ["a"])
    ]
