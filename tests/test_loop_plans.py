"""Tests for the shuffles and broadcasts that iterative models repeat on every iteration."""

import itertools
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import DataFrame

from rubricate.models import ranking, severity, topics
from rubricate.session import MAX_GROUP_ROWS_KEY, MAX_MODEL_ROWS_KEY
from rubricate.storage.scratch import IterationCheckpoint
from tests.comparison import assert_same_rows


class FirstPassReached(Exception):
    """Raised to abort a fit once the plan of its first iteration has been captured."""


@pytest.fixture
def first_pass(monkeypatch) -> Callable[[Callable, str], list]:
    """Return a function that captures the plan nodes of a fit's first checkpoint with a given column."""
    original_advance = IterationCheckpoint.advance

    def walk_plan(node) -> Iterator:
        yield node
        for index in range(node.children().size()):
            yield from walk_plan(node.children().apply(index))

    def capture_plan(fit: Callable, column: str) -> list:
        def intercept_advance(checkpoint: IterationCheckpoint, df: DataFrame) -> None:
            if column in df.columns:
                raise FirstPassReached(
                    *walk_plan(df._jdf.queryExecution().executedPlan().initialPlan())
                )
            original_advance(checkpoint, df)

        monkeypatch.setattr(IterationCheckpoint, "advance", intercept_advance)
        with pytest.raises(FirstPassReached) as exc_info:
            fit()
        return list(exc_info.value.args)

    return capture_plan


def schemas(plan: list, node_name: str) -> list[str]:
    return [
        node.schema().catalogString() for node in plan if node.nodeName() == node_name
    ]


def test_only_rubric_estimates_are_broadcast(spark, configure, first_pass):
    configure({MAX_MODEL_ROWS_KEY: 5})
    review_pairs = itertools.product(range(3), repeat=2)
    levels_df = spark.createDataFrame(
        [
            (1, 100, "a", asset_id, assessor_id, asset_id + assessor_id)
            for asset_id, assessor_id in review_pairs
        ],
        ["course_id", "rubric_id", "criterion_id", "asset_id", "assessor_id", "level"],
    )
    plan = first_pass(lambda: severity.fit_facet_measures(levels_df), "gradient")
    for schema in schemas(plan, "BroadcastExchange"):
        assert "thresholds" in schema or "difficulties" in schema


@pytest.fixture
def ratings(spark) -> DataFrame:
    """Ratings from two reviewers, who score three and two submissions respectively."""
    scores = [(1, 1, 5.0), (1, 2, 3.0), (1, 3, 3.0), (2, 2, 4.0), (2, 3, 4.0)]
    columns = ["course_id", "assignment_id", "assessor_id", "asset_id", "score"]
    return spark.createDataFrame([(1, 1, *score) for score in scores], columns)


def test_unskewed_reviewer_totals_are_not_shuffled_or_broadcast(
    configure, first_pass, ratings
):
    configure({MAX_MODEL_ROWS_KEY: 2})
    plan = first_pass(lambda: ranking.fit_strengths(ratings), "gradient")
    column_counts = [
        node.schema().size() for node in plan if node.nodeName() == "Exchange"
    ]
    assert max(column_counts) < 10
    assert "totals" not in "".join(
        schemas(plan, "Exchange") + schemas(plan, "BroadcastExchange")
    )


def test_mixed_skewed_and_unskewed_reviewers_match_single_task_fit(configure, ratings):
    expected = ranking.fit_strengths(ratings).toArrow()
    configure({MAX_MODEL_ROWS_KEY: 2, MAX_GROUP_ROWS_KEY: 2})
    assert_same_rows(ranking.fit_strengths(ratings).toArrow(), expected)


@pytest.fixture
def comments(spark) -> DataFrame:
    # Synthetic comments: three pools of different sizes, each with two unique nouns.
    pools = {"a": ("thesis claim", 4), "b": ("chart axis", 7), None: ("tone voice", 8)}
    rows = [
        (1, 1, criterion_id, 0.5, text)
        for criterion_id, (nouns, size) in pools.items()
        for text in [None, *(nouns + "!" * i for i in range(size))]
    ]
    schema = "course_id LONG, assignment_id LONG, criterion_id STRING, share DOUBLE, text STRING"
    return spark.createDataFrame(rows, schema)


def test_topic_iteration_does_not_shuffle_pools(configure, first_pass, comments):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    shuffle_schemas = schemas(
        first_pass(lambda: topics.extract_topics(comments), "support"), "Exchange"
    )
    assert shuffle_schemas and not [
        schema for schema in shuffle_schemas if "pool" in schema
    ]


def test_skewed_pools_yield_the_same_topics(configure, comments):
    expected = topics.extract_topics(comments).toArrow()
    configure({MAX_GROUP_ROWS_KEY: 5})
    assert_same_rows(topics.extract_topics(comments).toArrow(), expected)
    assert sorted(expected["mentions"].to_pylist()) == [8, 14, 16]
