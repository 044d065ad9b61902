"""Tests that skew handling preserves results and distributes hot keys across tasks."""

import collections
import json
import random
import subprocess
import sys
from pathlib import Path

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from rubricate.operators import skew
from rubricate.operators.assessments import matchable_assessments
from rubricate.operators.comments import (
    group_comments_by_review,
    with_submission_comments,
)
from rubricate.operators.matching import SkewAwareMatcher
from rubricate.operators.ordered import OrderedGroups, aggregate_with_median
from rubricate.operators.reviews import scored_reviews, with_rubric
from rubricate.operators.skew import (
    last_per_key,
    lookup,
    salted_lookup,
    split_by_group_size,
)
from rubricate.session import MAX_GROUP_ROWS_KEY
from rubricate.sources.tables import Tables
from tests.builders import (
    make_assessment,
    page,
    review,
    make_course_tables,
    submission,
    values,
)


@pytest.fixture(scope="module")
def rows(spark):
    """A skewed DataFrame in which half of the rows have key 1 and a quarter have a null key."""
    rng = random.Random(0)
    keys = [1] * 200 + [None] * 100 + [rng.randrange(2, 40) for _ in range(100)]
    sort_keys = rng.sample(range(-(2**61), 2**61), len(keys))
    amounts = [rng.choice([None] * 30 + [1, 2, 3]) for _ in keys]
    schema = "key LONG, place LONG, amount LONG"
    return spark.createDataFrame(list(zip(keys, sort_keys, amounts)), schema).cache()


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_matches_plain_join(spark, rows, how):
    labels = [(1, "a"), (1, "b"), (None, "c"), (5, None)]
    lookup_df = spark.createDataFrame(labels, "key INT, label STRING")
    assert values(lookup(rows, lookup_df, ["key"], how)) == values(
        rows.join(lookup_df, "key", how)
    )


@pytest.mark.parametrize("how", ["left", "left_semi"])
def test_salted_lookup_distributes_hot_keys_without_aqe(rows, configure, how):
    configure(
        {
            "spark.sql.adaptive.enabled": False,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    )
    configure({MAX_GROUP_ROWS_KEY: 50, "spark.sql.shuffle.partitions": 16})
    counts_df = rows.groupBy("key").count()
    joined_df = salted_lookup(rows, counts_df, ["key"], how)
    assert values(joined_df) == values(rows.join(counts_df, "key", how))
    partitioned_rows = joined_df.withColumn("task", F.spark_partition_id()).collect()
    assert max(collections.Counter(row.task for row in partitioned_rows).values()) <= 50


@pytest.mark.parametrize("how", ["left", "inner"])
def test_lookup_of_per_key_totals_triggers_aqe_skew_join(spark, configure, how):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.shuffle.partitions": 32,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 1000)
    facts_df = spark.range(60_000, numPartitions=6).withColumn("key", key)
    joined_df = lookup(facts_df, facts_df.groupBy("key").count(), ["key"], how)
    totals_df = joined_df.groupBy("key").agg(F.sum(F.col("id") / F.col("count")))
    totals_df.collect()
    assert "skew=true" in totals_df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("order", [["place"], ["place", "tie"]])
def test_last_per_key_keeps_trailing_null(spark, order):
    data = [(1, 1, 0, 5.0), (1, 2, 0, None), (None, 3, 0, 7.0)]
    df = spark.createDataFrame(data, "key INT, place INT, tie INT, points DOUBLE")
    assert values(last_per_key(df, ["key"], order), "key", "points") == [
        (None, 7.0),
        (1, None),
    ]


@pytest.mark.parametrize("max_broadcast_keys", [1, 100])
def test_split_by_group_size_keeps_groups_intact(rows, monkeypatch, max_broadcast_keys):
    monkeypatch.setattr(skew, "MAX_BROADCAST_KEYS", max_broadcast_keys)
    unskewed_df, skewed_df = split_by_group_size(rows, ["key"], 50)
    assert values(skewed_df.groupBy("key").count()) == [(None, 100), (1, 200)]
    assert unskewed_df.count() == 100


@pytest.mark.parametrize("max_rows", [2, 50, 1000])
def test_ordered_groups_match_window_functions(rows, configure, max_rows):
    configure({MAX_GROUP_ROWS_KEY: max_rows, "spark.sql.shuffle.partitions": 16})
    amount = F.col("amount")
    window = Window.partitionBy("key").orderBy("place")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    expected = rows.select(
        "*",
        F.row_number().over(window).alias("number"),
        F.coalesce(F.sum(amount).over(preceding_window), F.lit(0)).alias("before"),
        F.sum(amount).over(Window.partitionBy("key")).alias("total"),
        F.last(amount, ignorenulls=True).over(preceding_window).alias("last"),
        F.lead("place").over(window).alias("next"),
    )
    actual = (
        OrderedGroups.of(rows, ["key"], ["place"])
        .number("number")
        .sum_before("before", amount)
        .total("total", amount)
        .last_before("last", amount)
        .following("next", F.col("place"))
    )
    assert values(actual.rows()) == values(expected)


def test_skewed_groups_are_split_into_small_slices(rows, configure):
    configure({MAX_GROUP_ROWS_KEY: 50, "spark.sql.shuffle.partitions": 16})
    slice_sizes_df = (
        OrderedGroups.of(rows, ["key"], ["place"]).sliced.groupBy("_slice").count()
    )
    assert slice_sizes_df.agg(F.max("count")).first()[0] <= 25


@pytest.mark.parametrize("distinct_values", [2, 1000])
def test_medians_of_skewed_groups_are_exact(rows, configure, distinct_values):
    configure({MAX_GROUP_ROWS_KEY: 2})
    score = F.pmod("place", F.lit(distinct_values)).cast("double")
    scores_df = rows.where(F.isnotnull("key")).withColumn("score", score)
    count = F.count("*").alias("count")
    expected = scores_df.groupBy("key").agg(count, F.median("score").alias("median"))
    assert values(aggregate_with_median(scores_df, ["key"], "score", count)) == values(
        expected
    )


@pytest.mark.parametrize(
    ("reviews", "assessments"), [(1, 1), (60, 1), (1, 60), (40, 40), (60, 0)]
)
def test_matcher_equals_plain_join_with_hot_key_on_either_side(
    spark, configure, make_dir, reviews, assessments
):
    configure({MAX_GROUP_ROWS_KEY: 5})
    review_rows = [review(1, 2)] * reviews + [
        review(n, 3) for n in (None, *range(2, 12))
    ]
    assessment_rows = [make_assessment(1, 2, n) for n in range(assessments)] + [
        make_assessment(4, 3, 7.0)
    ] * 2
    pages = [
        page(*assessment_rows),
        page(make_assessment(5, 3, 1.0), page_id=2, rubric_id=7),
    ]
    submissions = [submission(2, (1, "good")), submission(3, (6, "fair"), (4, "fine"))]
    input_dir = make_dir(
        **make_course_tables(
            peer_reviews=review_rows, assessment_pages=pages, submissions=submissions
        )
    )
    tables = Tables.read(spark, input_dir)
    matcher = SkewAwareMatcher.of(tables)
    unskewed_flags = matcher.of_reviews.is_even, matcher.of_assessments.is_even
    assert unskewed_flags == (reviews == 1, assessments <= 1)
    join_inputs = matchable_assessments(
        tables.assessment_pages
    ), group_comments_by_review(tables.submissions)
    actual = matcher.match(with_rubric(tables.peer_reviews, tables), *join_inputs)
    expected = with_submission_comments(
        scored_reviews(tables), tables.submissions
    ).withColumn(
        "match_no",
        F.count("page_id").over(Window.partitionBy("seq").orderBy("assessment_pos")),
    )
    columns = ["seq", "match_no", "assessment_pos", "score", "submission_comments"]
    assert values(actual, *columns) == values(expected, *columns)


def test_overview_shuffle_reads_are_balanced_across_tasks(tmp_path):
    """Run the report in a separate Spark application, since event logs are per application."""
    command = [sys.executable, "-m", "tests.hot_overviews", str(tmp_path)]
    subprocess.run(command, cwd=Path(__file__).parents[1], check=True, timeout=600)
    case_by_stage = {}
    rows_read_by_stage = collections.defaultdict(list)
    for event in map(
        json.loads, next(tmp_path.glob("local-*")).read_text().splitlines()
    ):
        if event["Event"] == "SparkListenerStageSubmitted":
            case_by_stage[event["Stage Info"]["Stage ID"]] = event["Properties"].get(
                "hot"
            )
        elif event["Event"] == "SparkListenerTaskEnd":
            rows_read = event["Task Metrics"]["Shuffle Read Metrics"][
                "Total Records Read"
            ]
            rows_read_by_stage[event["Stage ID"]].append(rows_read)
    large_stages = {
        stage: counts
        for stage, counts in rows_read_by_stage.items()
        if sum(counts) >= 20_000
    }
    assert {case_by_stage[stage] for stage in large_stages} == {
        "pair",
        "assignment",
        "recipient",
    }
    assert [
        case_by_stage[stage]
        for stage, counts in large_stages.items()
        if max(counts) > sum(counts) / 4
    ] == []


@pytest.mark.parametrize("hot_above", [50, 1000], ids=["salted", "even"])
def test_cached_join_input_is_not_reshuffled(spark, rows, configure, hot_above):
    configure(
        {MAX_GROUP_ROWS_KEY: hot_above, "spark.sql.autoBroadcastJoinThreshold": -1}
    )
    configure({"spark.sql.shuffle.partitions": 16})
    lookup_df = spark.range(30).select(
        F.col("id").alias("key"), (F.col("id") * 2).alias("double")
    )
    expected = values(rows.join(lookup_df, "key", "left"))
    with skew.CachedJoinInput(rows, ["key"]) as cached_input:
        joined_df = cached_input.lookup(lookup_df)
        assert values(joined_df) == expected
        assert (
            joined_df._jdf.queryExecution()
            .executedPlan()
            .toString()
            .count("ENSURE_REQUIRE")
            == 1
        )
        partition_sizes = values(
            joined_df.groupBy(F.spark_partition_id()).count(), "count"
        )
        assert (max(partition_sizes)[0] < len(expected) / 4) == (hot_above == 50)
    assert values(cached_input.lookup(lookup_df)) == expected


def test_join_keys_are_broadcast_only_within_size_limit(spark, monkeypatch):
    monkeypatch.setattr(skew, "MAX_BROADCAST_KEYS", 5)
    assert skew.prepare_join_keys(spark.range(0)) is None
    for size in (5, 6):
        keys_df = skew.prepare_join_keys(spark.range(size))
        assert values(keys_df) == [(key,) for key in range(size)]
        assert ("broadcast" in keys_df._jdf.queryExecution().analyzed().toString()) == (
            size == 5
        )
