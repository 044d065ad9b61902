"""Tests that report export and import avoid redundant computation without changing results."""

from unittest.mock import patch

import pytest
from pyspark.sql import DataFrame
from rubricate.reports import overview, wide
from rubricate.reports.archive import import_details
from rubricate.session import MAX_GROUP_ROWS_KEY
from rubricate.sources.tables import Tables
from tests.builders import (
    make_assessment,
    assignment,
    make_timestamp,
    event,
    page,
    review,
    make_course_tables,
    values,
)


def count_scans(df: DataFrame) -> int:
    return df._jdf.queryExecution().optimizedPlan().collectLeaves().size()


def test_detects_recipient_skew_caused_only_by_assessments(spark, configure, make_dir):
    configure({MAX_GROUP_ROWS_KEY: 4})
    tables = make_course_tables(
        assessment_pages=[page(*[make_assessment(1, 2, 7.0)] * 6)]
    )
    matched_reviews = wide.MatchedReviews(
        Tables.read(spark, make_dir(**tables)), None, comments=False, with_overview=True
    )
    with patch.object(overview, "_slots", wraps=overview._slots) as slots_spy:
        report = matched_reviews.overview()
    _, _, recipient_skew = slots_spy.call_args.args
    assert not recipient_skew.is_even
    assert values(report.records.where("cells[0] = '2'").selectExpr("size(cells)")) == [
        (10,)
    ]


@pytest.mark.parametrize(
    "driver_entries", [1, 32], ids=["listed by tasks", "listed by Spark"]
)
def test_import_does_not_materialize_intermediate_records(
    spark, configure, tmp_path, stored, driver_entries
):
    configure(
        {"spark.sql.sources.parallelPartitionDiscovery.threshold": driver_entries}
    )
    base_header = "user_id,assessor_id,State,Assessor,Assessee"
    scored_header = f'{base_header},Total Score (9.0),"A\nB (4.0)"'
    # Synthetic data: duplicates, blank lines, empty cells and files, and a changed header.
    files = {
        (1, "a"): f"\n{scored_header}\n" + "2,1,completed,a,b,5.0,1.0\n\n" * 8,
        (1, "b"): "",
        (1, "c"): f"{scored_header}\n",
        (1, "d"): f"{base_header},Total Score (9.0),C (2.0)\r\n,,,,,,2.0\r\n3\r\n",
        (2, "a"): f"{base_header}\n4,,None,a,b",
        (3, "a"): f"{base_header}\n",
        (4, "a"): "\n",
    }
    for (assignment_id, name), text in files.items():
        report_dir = (
            tmp_path
            / f"old/course_id=1/assignment_id={assignment_id}/{wide.DETAIL_REPORT}"
        )
        report_dir.mkdir(parents=True, exist_ok=True)
        (report_dir / f"{name}.csv").write_bytes(text.encode())

    details_df = import_details(spark, f"{tmp_path}/old", f"{tmp_path}/new")
    assert values(details_df.drop("course_id", "comments")) == [
        *[
            (1, row_no, 1, 2, 1, "completed", 5.0, "A\nB", 4.0, 1.0)
            for row_no in range(1, 9)
        ],
        (1, 9, 1, None, None, None, None, "A\nB", 4.0, 2.0),
        (1, 10, 1, 3, None, None, None, "A\nB", 4.0, None),
        (2, 1, 0, 4, None, "None", None, None, None, None),
    ]
    # Only metadata for the four files of the single multi-file report is materialized.
    assert max(df.count() for df in stored) <= 4


def test_header_only_first_file_does_not_duplicate_records(spark, tmp_path):
    header = "user_id,assessor_id,State,Assessor,Assessee\n"
    report_dir = tmp_path / f"old/course_id=1/assignment_id=1/{wide.DETAIL_REPORT}"
    report_dir.mkdir(parents=True)
    (report_dir / "a.csv").write_text(header)
    (report_dir / "b.csv").write_text(f"{header}2,1,completed,a,b\n")
    details_df = import_details(spark, f"{tmp_path}/old", f"{tmp_path}/new")
    assert values(details_df, "row_no", "user_id") == [(1, 2)]
