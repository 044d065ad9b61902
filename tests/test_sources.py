"""Tests for reading exports and raw API responses. All malformed payloads are synthetic."""

import json

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException
from rubricate.sources.ingest import PageIngestor
from rubricate.sources.responses import audit_listings, classify_fetch_problem
from rubricate.sources.schemas import TABLES
from rubricate.sources.tables import Tables
from tests.builders import make_assessment, make_fetch, page, values


@pytest.fixture
def fetches_of(spark, make_dir):
    return lambda *fetches: Tables.read(
        spark, make_dir(api_pages=list(fetches))
    ).api_pages


def test_string_points_read_as_null_without_affecting_other_fields(spark, tmp_path):
    input_row = page(make_assessment(1, 2, 3.0, ("a", "5", "kept"), ("b", 3)))
    (tmp_path / "assessment_pages.json").write_text(json.dumps(input_row) + "\n\n")
    [parsed_row] = Tables.read(spark, str(tmp_path), "json").assessment_pages.collect()
    assert list(map(tuple, parsed_row.assessments[0].data)) == [
        ("a", None, "kept"),
        ("b", 3.0, None),
    ]


def test_malformed_json_line_fails_the_job(spark, tmp_path):
    (tmp_path / "courses.json").write_text(
        '{"id": 1, "name": "Writing"}\n{"id": 2, "na\n'
    )
    with pytest.raises(SparkRuntimeException, match="not JSON"):
        Tables.read(spark, str(tmp_path), "json").courses.select("name").collect()


def test_missing_columns_read_as_null(spark, tmp_path):
    pq.write_table(
        pa.table({"id": [1], "extra": ["x"]}), tmp_path / "submissions.parquet"
    )
    submissions_df = Tables.read(spark, str(tmp_path)).submissions
    assert values(submissions_df, "id", "score", "submitter") == [(1, None, None)]


def test_classifies_valid_malformed_and_failed_fetches(fetches_of):
    valid_bodies = ["[]", ' \n[{"id": 1, "x": NaN}]\r\n']
    malformed_bodies = [
        None,
        "",
        "{}",
        "null",
        "[",
        "[]]",
        "[],[]",
        "[] x",
        "[{'id': 1}]",
        '[{"id":1},]',
    ]
    fetches = [
        make_fetch(i, "users", body)
        for i, body in enumerate(valid_bodies + malformed_bodies)
    ]
    fetches += [
        make_fetch(50, "users", "[]", status=500),
        make_fetch(51, "users", "[]", status=None),
    ]
    problems = values(
        fetches_of(*fetches).select(
            "fetch_id", classify_fetch_problem().alias("problem")
        )
    )
    assert [problem for _, problem in problems] == [None] * 2 + ["malformed"] * 10 + [
        "failed"
    ] * 2


@pytest.mark.parametrize("good", [[], [1, 2, 3, 4, 5, 6, 7], [2, 3, 5], [1, 7]])
def test_audit_reports_missing_pages(fetches_of, good):
    fetches = [make_fetch(page_no, "users", "[]", page_no=page_no) for page_no in good]
    audit_df = audit_listings(
        fetches_of(*fetches, make_fetch(99, "users", None, page_no=7, status=503))
    )
    missing_pages = [page_no for page_no in range(1, 8) if page_no not in good]
    assert values(audit_df, "fetches", "missing_pages") == [
        (len(good) + 1, missing_pages)
    ]


def test_retries_are_deduplicated_and_invalid_fetches_are_quarantined(
    spark, fetches_of, tmp_path
):
    fetches_df = fetches_of(
        make_fetch(1, "users", '[{"id": 9}]'),
        make_fetch(2, "users", '[{"id": 3, "sis_user_id": "007"}]', page_no=10),
        make_fetch(3, "users", '[{"id": 2}, {"id": 1}]'),
        make_fetch(4, "users", '[{"id": 8}, {"i'),
    )
    roster_df = PageIngestor(fetches_df, str(tmp_path)).roster()
    expected = [(1, 2, None), (2, 1, None), (3, 3, "007")]
    assert values(roster_df, "row_no", "user_id", "sis_user_id") == expected
    assert values(spark.read.parquet(f"{tmp_path}/quarantine/roster"), "fetch_id") == [
        (4,)
    ]


@pytest.mark.parametrize("rubric_id", [100, None])
def test_only_json_numbers_are_valid_points(fetches_of, tmp_path, rubric_id):
    points = ["5", "2.5e0", "NaN", '"5"', '"NaN"', "null", "true", "[1]"]
    items = ", ".join(f'{{"points": {value}, "comments": "kept"}}' for value in points)
    body = f'{{"assessments": [{{"data": [{items}, {{"comments": "kept"}}]}}, {{"score": 1}}]}}'
    fetches_df = fetches_of(make_fetch(1, "rubric", body, rubric_id=rubric_id))
    ingested_df = PageIngestor(fetches_df, str(tmp_path)).rubrics()
    assert values(ingested_df, "item_pos", "points", "invalid", "comments") == [
        (-1, None, False, None),
        (0, 5.0, False, "kept"),
        (1, 2.5, False, "kept"),
        (2, None, False, "kept"),
        *[(position, None, True, "kept") for position in range(3, 9)],
    ]
