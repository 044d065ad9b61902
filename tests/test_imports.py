"""Test importing saved API responses and unordered exports. The malformed files are synthetic."""

import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from rubricate.operators.assessments import explode_assessments
from rubricate.plans import reports, steps
from rubricate.session import MAX_GROUP_ROWS_KEY
from rubricate.sources.choices import Choice
from rubricate.sources.imports import (
    import_export,
    import_pages,
    read_imported_records,
    resolve_listed_people,
)
from rubricate.sources.order import SORT_KEYS, add_sequence_column
from rubricate.sources.responses import parse_tables
from rubricate.sources.schemas import TABLES
from rubricate.sources.tables import Tables, write_input_table
from tests.builders import (
    make_assessment,
    make_fetch,
    page,
    review,
    make_course_tables,
    student,
    submission,
    values,
)

REVIEWS_PATH = "course-1/assignment-10/peer_reviews"


def make_review_listing(*assessor_ids: int) -> list[dict]:
    return [review(assessor_id, 2, fetched_at=None) for assessor_id in assessor_ids]


def test_import_pages_builds_report_inputs_and_quarantines_invalid_files(
    spark, tmp_path
):
    assessments = [
        make_assessment(10, 2, 3.0, ("a", "5")),
        *[make_assessment(9, 2, n) for n in range(450)],
    ]
    valid_files = {
        "course-1/course/page-1.json": {"id": 1, "name": "Writing"},
        "course-1/assignment-10/assignment/page-1.json": {"rubric_settings": {"id": 4}},
        "course-1/rubric-4/rubric/page-1.json": {"id": 44, "assessments": assessments},
        "course-1/users/page-1.json": [{"id": 10, "name": "Zoë\n"}],
        f"{REVIEWS_PATH}/page-10-fetch-1.json": make_review_listing(10),
        f"{REVIEWS_PATH}/page-9-fetch-9.json": make_review_listing(99),
        f"{REVIEWS_PATH}/page-9-fetch-10.json": make_review_listing(9, 8),
        f"{REVIEWS_PATH}/page-2-fetch-3.json": [],
    }
    invalid_files = {
        f"{REVIEWS_PATH}/page-9-fetch-11.json": '[{"user_id": ',
        f"{REVIEWS_PATH}/page-10-fetch-12.json": "",
        "course-1/users/page-1-fetch-13.json": "<html>Busy</html>",
        "course-1/notes.json": "[]",
    }
    input_dir = tmp_path / "saved 100% é"
    for name, text in (
        {name: json.dumps(valid_files[name], indent=1) for name in valid_files}
        | invalid_files
    ).items():
        (input_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (input_dir / name).write_text(text)

    tables = import_pages(spark, str(input_dir), f"{tmp_path}/tables")
    assert values(tables.peer_reviews, "seq", "assessor_id") == [
        (1, 9),
        (2, 8),
        (3, 10),
    ]
    assert values(
        reports.report_detail(spark, tables), "seq", "match_no", "total_score"
    ) == [
        *((1, n + 1, n) for n in range(450)),
        (2, 0, None),
        (3, 1, 3.0),
    ]
    quarantined = values(spark.read.parquet(f"{tmp_path}/tables/quarantine"))
    assert {
        path[path.index("course-1") :]: reason for path, reason in quarantined
    } == dict(zip(invalid_files, ["malformed"] * 3 + ["unknown_path"]))
    records_df = read_imported_records(spark, f"{tmp_path}/tables").where(
        "endpoint != 'peer_reviews'"
    )
    assert values(records_df, "endpoint", "record_id", "name", "nested_count") == [
        ("assignment", None, None, None),
        ("course", 1, "Writing", None),
        ("rubric", 44, None, 451),
        ("users", 10, "Zoë\n", None),
    ]


@pytest.mark.parametrize("file_format", ["parquet", "json"])
def test_export_without_seq_resolves_names_and_has_deterministic_order(
    spark, make_dir, tmp_path, file_format
):
    rows_by_table = make_course_tables(
        course_users=[
            student(2, name=None),
            student(2, name="Zed"),
            student(2, name="Amy"),
        ],
        peer_reviews=[review(None, 2), review(3, 2), review(1, 2), review(3, 2)],
        assessment_pages=[page(make_assessment(3, 2, 3.0), make_assessment(1, 2, 1.0))],
        submissions=[submission(7), submission(2)],
    )
    ordered_tables = Tables.read(spark, make_dir(**rows_by_table))
    for name in rows_by_table:
        unordered_df = ordered_tables.load(name).drop("seq").repartition(2)
        unordered_df.write.format(file_format).save(
            f"{tmp_path}/export/{name}.{file_format}"
        )

    export_tables = Tables.read(spark, f"{tmp_path}/export", file_format)
    overview_df = reports.report_overview(spark, export_tables)
    assert values(overview_df, "roster_seq", "name", "received_scores") == [
        (seq, name, [1.0, 3.0, 3.0, None])
        for seq, name in enumerate(["Amy", "Zed", None], 1)
    ]
    imported_tables = import_export(
        spark, f"{tmp_path}/export", f"{tmp_path}/tables", file_format
    )
    people_df = resolve_listed_people(imported_tables).where("source != 'course_users'")
    assert values(people_df, "source", "row_no", "assessor_id", "name") == [
        *(
            ("peer_reviews", row_no, assessor_id, "Amy")
            for row_no, assessor_id in enumerate([1, 3, 3, None], 1)
        ),
        ("submissions", 1, None, "Amy"),
        ("submissions", 2, None, "User Not Found"),
    ]


def test_sequence_column_is_independent_of_row_order_and_partitioning(
    spark, configure, make_dir
):
    reviews = [review(n % 7 or None, n % 3, course_id=n % 2) for n in range(60)]
    reviews += [review(1, 2)] * 90
    df = Tables.read(spark, make_dir(peer_reviews=reviews)).peer_reviews.drop("seq")
    single_task_rows = values(
        add_sequence_column(df, SORT_KEYS["peer_reviews"]), "seq", *df.columns
    )
    assert [row[0] for row in single_task_rows] == list(range(1, 151))
    configure({MAX_GROUP_ROWS_KEY: 10})
    reversed_df = spark.createDataFrame(df.collect()[::-1], df.schema)
    distributed_df = add_sequence_column(reversed_df, SORT_KEYS["peer_reviews"])
    assert values(distributed_df, "seq", *df.columns) == single_task_rows


def test_single_course_scope_prunes_other_partitions(
    spark, configure, make_dir, tmp_path
):
    configure({"spark.sql.maxMetadataStringLength": 10_000})
    course_ids = [-1, 0, 63, 64, 700, 2**62 + 700]
    input_dir = make_dir(
        peer_reviews=[review(1, 2, course_id=course_id) for course_id in course_ids]
    )
    write_input_table(
        Tables.read(spark, input_dir).peer_reviews, str(tmp_path), "peer_reviews"
    )
    tables = Tables.read(spark, str(tmp_path))
    assert (
        tables.peer_reviews.schema
        == spark.createDataFrame([], TABLES["peer_reviews"]).schema
    )
    assert values(tables.for_courses(-1, 64).peer_reviews, "course_id") == list(
        zip(course_ids[:4])
    )
    assert tables.for_courses(-(2**63), 2**63 - 1).peer_reviews.count() == len(
        course_ids
    )
    assert tables.for_choices(
        list(map(Choice, course_ids))
    ).peer_reviews.count() == len(course_ids)

    for file in tmp_path.rglob("part-*"):
        if file.parent.name != "course_range=10":
            file.write_text("not Parquet")
    scoped_df = steps.filter_scope(spark, str(tmp_path), [Choice(700)])
    assert values(scoped_df, "course_id") == [(700,)]
    plan = scoped_df._jdf.queryExecution().executedPlan().toString()
    assert "= 10)" in plan.split("PartitionFilters: [")[1].split("]")[0]


def test_explode_assessments_spreads_skewed_rubric_across_partitions(
    spark, configure, make_dir
):
    configure({"spark.sql.shuffle.partitions": 16})
    assessments = [
        make_assessment(n, 2, n, ("a", 1.0, "A remark of some length. " * 4))
        for n in range(9000)
    ]
    sizes = {1: 9000, 2: 3, 3: 0}
    bodies = {
        n: json.dumps({"assessments": assessments[:size]}) for n, size in sizes.items()
    }
    input_dir = make_dir(
        api_pages=[make_fetch(n, "rubric", bodies[n], rubric_id=n) for n in sizes]
    )
    pages_df = parse_tables(Tables.read(spark, input_dir).api_pages).assessment_pages
    exploded_df = explode_assessments(pages_df, items=True).withColumn(
        "task", F.spark_partition_id()
    )
    rows = exploded_df.collect()
    assert Counter(row.rubric_id for row in rows) == Counter(sizes)
    assert all(row.assessment_pos == row.assessor_id for row in rows)
    assert max(Counter(row.task for row in rows).values()) < len(rows) / 4
