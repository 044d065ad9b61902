"""Tests for physical plan properties that matter at scale."""

import pytest
from pyspark.sql import DataFrame

from rubricate.plans import checks, grading, raters, reports, steps
from rubricate.reports.overview import overview
from rubricate.sources.tables import Tables


def get_executed_plan(df: DataFrame) -> str:
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def get_table_scans(df: DataFrame, table: str) -> list[str]:
    lines = get_executed_plan(df).splitlines()
    scans = [
        line for line in lines if "FileScan" in line and f"/{table}.parquet" in line
    ]
    assert scans
    return scans


@pytest.fixture(autouse=True)
def whole_plan_texts(configure):
    configure({"spark.sql.maxMetadataStringLength": 10_000})


@pytest.mark.parametrize("job", [reports.report_overview, grading.score_histogram])
def test_total_score_jobs_prune_item_columns(spark, small_dir, job):
    for scan in get_table_scans(job(spark, small_dir), "assessment_pages"):
        assert "criterion_id" not in scan


@pytest.mark.parametrize("job", [reports.report_detail, checks.total_score_mismatches])
def test_points_jobs_prune_comment_columns(spark, small_dir, job):
    for scan in get_table_scans(job(spark, small_dir), "assessment_pages"):
        assert "comments" not in scan


def test_criterion_comments_are_shuffled_once(spark, configure, small_dir):
    def get_shuffle_schemas(node) -> list[str]:
        node_schemas = (
            [node.schema().catalogString()] if node.nodeName() == "Exchange" else []
        )
        children = (
            node.children().apply(index) for index in range(node.children().size())
        )
        return node_schemas + [
            schema for child in children for schema in get_shuffle_schemas(child)
        ]

    configure(
        {
            "spark.sql.adaptive.enabled": False,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    )
    plan = (
        reports.report_detail_comments(spark, small_dir)
        ._jdf.queryExecution()
        .executedPlan()
    )
    assert sum("comments:string" in schema for schema in get_shuffle_schemas(plan)) == 1


def test_reviews_assessments_and_comments_are_joined_in_one_stage(
    spark, configure, small_dir
):
    configure(
        {
            "spark.sql.adaptive.enabled": False,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    )
    detail_df = reports.report_detail_comments(spark, small_dir)
    exchanges = [
        line
        for line in get_executed_plan(detail_df).splitlines()
        if "- Exchange hash" in line
    ]
    assert sum("asset_id" in line for line in exchanges) == 3
    assert (
        len(exchanges) <= 12
        and len(get_table_scans(detail_df, "assessment_pages")) == 1
    )


def test_submission_comments_are_grouped_without_a_shuffle(spark, small_dir):
    assert "Exchange" not in get_executed_plan(steps.collect_comments(spark, small_dir))


def test_assignment_filter_is_pushed_down_to_every_scan(spark, small_dir):
    report_df = overview(Tables.read(spark, small_dir).for_assignment(7, 8))
    for table in (
        "assignments",
        "rubrics",
        "assessment_pages",
        "course_users",
        "peer_reviews",
    ):
        assert all(
            "EqualTo(course_id,7)" in scan for scan in get_table_scans(report_df, table)
        )
    assert all(
        "EqualTo(assignment_id,8)" in scan
        for scan in get_table_scans(report_df, "peer_reviews")
    )


@pytest.mark.parametrize(
    "job", [raters.reviewer_leniency, grading.normalized_peer_grades]
)
def test_reused_ratings_are_computed_once(spark, small_dir, job):
    result_df = job(spark, small_dir)
    result_df.collect()
    assert len(get_table_scans(result_df, "assessment_pages")) == 1


@pytest.mark.parametrize(
    "job",
    [reports.report_detail_comments, reports.report_overview, grading.course_gradebook],
)
def test_reports_avoid_python_udfs_and_unscalable_operators(
    spark, configure, small_dir, job
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    plan = get_executed_plan(job(spark, small_dir))
    for operator in (
        "Python",
        "Cartesian",
        "NestedLoop",
        "SinglePartition",
        "Broadcast",
    ):
        assert operator not in plan
