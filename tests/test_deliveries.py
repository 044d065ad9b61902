"""Test CSV deliverables: the run index, released grades and re-imported archives."""

import csv
from pathlib import Path

from rubricate.plans import scoped
from rubricate.reports.archive import import_details
from tests.builders import (
    assignment,
    page,
    review,
    make_course_tables,
    submission,
    values,
)


def records(csv_dir: Path) -> list[dict]:
    rows = []
    for path in sorted(csv_dir.glob("part-*")):
        with path.open(encoding="utf-8", newline="") as file:
            rows += csv.DictReader(file, strict=True)
    return rows


def test_archive_import_parses_each_file_by_its_own_header(spark, tmp_path):
    base_header = "user_id,assessor_id,State,Assessor,Assessee"
    score_header = f'{base_header},Total Score (9.0),"A (x) (4.0)",B (None),_7'
    comment_header = (
        f"{base_header},Total Score (1.0),A (1.0),A comment,Submission Comments"
    )
    files = {
        (1, 0): f"{score_header}\n2,1,completed,a,b,5.0,1.0,,inf\n",
        (2, 0): f'{comment_header}\n2,,,a,b,,0.5," None\r\n""x""",\n',
        (3, 0): f'{base_header},Submission Comments\n2,1,null,a,b,"[""7""]"\n',
        (3, 1): f"{base_header},Submission Comments\n3,1,assigned,a,b,\n",
        (4, 0): f"{base_header}\n",
    }
    for (assignment_id, part), text in files.items():
        report_dir = (
            tmp_path
            / f"old/course_id=1/assignment_id={assignment_id}/peer_review_assessments"
        )
        report_dir.mkdir(parents=True, exist_ok=True)
        (report_dir / f"part-{part:05d}.csv").write_bytes(text.encode())
    details_df = import_details(spark, f"{tmp_path}/old", f"{tmp_path}/new")
    assert values(details_df.drop("course_id")) == [
        (1, 1, 1, 2, 1, "completed", 5.0, "A (x)", 4.0, 1.0, None),
        (1, 1, 2, 2, 1, "completed", 5.0, "B", None, None, None),
        (1, 1, 3, 2, 1, "completed", 5.0, "_7", None, float("inf"), None),
        (2, 1, 1, 2, None, None, None, "A", 1.0, 0.5, ' None\r\n"x"'),
        (3, 1, 0, 2, 1, "null", None, None, None, None, None),
        (3, 2, 0, 3, 1, "assigned", None, None, None, None, None),
    ]


def test_scoped_run_covers_most_reviewed_course_and_one_extra_assignment(
    spark, make_dir
):
    other_course_reviews = [
        review(1, 2, course_id=course, assignment_id=20) for course in (3, 2)
    ]
    input_dir = make_dir(
        **make_course_tables(
            peer_reviews=[review(1, 2), review(3, 2), *other_course_reviews]
        )
    )
    assert values(scoped.run_for_scope(spark, input_dir)) == [
        ("report_detail", 1, 10, 2, 1),
        ("report_detail", 2, 20, 1, 1),
        ("report_overview", 1, 10, 4, 4),
    ]
    assert scoped.run_for_scope(spark, make_dir()).count() == 0
