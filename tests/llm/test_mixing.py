import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from rubricate.llm.mixing import (
    cyclic_weights,
    mix,
    named_weights,
    plan_mix,
    symbol_free_share,
)
from rubricate.session import MAX_GROUP_ROWS_KEY
from tests.llm.corpora import sort_rows, make_edge_case_rows, make_edge_case_df, table


def make_documents(spark, counts: dict, size=lambda doc_id: 10):
    sources = [source for source, count in counts.items() for _ in range(count)]
    return table(
        spark, [(n, "w " * size(n), "aa", source) for n, source in enumerate(sources)]
    )


@pytest.mark.parametrize("max_group_rows", [2, 1000])
def test_budget_above_three_epoch_cap_is_fully_redistributed(
    spark, configure, max_group_rows
):
    configure({MAX_GROUP_ROWS_KEY: max_group_rows})
    docs = make_documents(spark, {"B": 1, "a": 7, "é": 62, None: 30})
    plan = plan_mix(docs, cyclic_weights([5, 2, 1]), F.lit(1)).collect()
    # "B" is capped first; "a" exceeds its cap only after B's excess is redistributed.
    # The remaining 760 words are split 1:5.
    targets = {"B": 30, "a": 210, "é": 760 / 6, None: 760 * 5 / 6}
    assert {row.row.source: row.target for row in plan} == pytest.approx(targets)
    copies = Counter((row.row.source, row.copies) for row in plan)
    capped = {("B", 3): 1, ("a", 3): 7}
    assert copies == capped | {("é", 0): 49, ("é", 1): 13, (None, 2): 27, (None, 3): 3}


def test_mix_selects_prefix_of_sorted_sampling_keys_regardless_of_partitioning(spark):
    docs = make_documents(spark, {"web": 3000}, size=lambda doc_id: 1 + doc_id % 17)
    quality = F.when(F.col("doc_id") % 2 == 0, 4.0).otherwise(1.0)
    draws = docs.select(
        "doc_id", F.xxhash64(F.lit(0), "doc_id", "text"), quality
    ).collect()
    keys = {
        n: -math.log((draw % 2**64 // 2**12 + 0.5) / 2**52) / weight
        for n, draw, weight in draws
    }
    budget = round(0.2 * sum(1 + n % 17 for n in keys))
    expected = []
    for doc_id in sorted(keys, key=keys.get):
        if 2 * budget < 1 + doc_id % 17:
            break
        budget -= 1 + doc_id % 17
        expected.append(doc_id)
    mixed = mix(
        docs.repartition(5), named_weights({"web": 1}), quality, total_share=0.2
    )
    assert sort_rows(mixed.select("doc_id")) == sort_rows(zip(expected))
    assert sum(doc_id % 2 == 0 for doc_id in expected) > 0.7 * len(expected)


@pytest.mark.parametrize("max_group_rows", [10, 1000])
def test_budget_cutoff_among_duplicate_rows_is_deterministic(
    spark, configure, max_group_rows
):
    configure({MAX_GROUP_ROWS_KEY: max_group_rows})
    docs = table(
        spark, [(1, "w " * 10, f"l{n % 7}", name) for name in "ab" for n in range(100)]
    )
    baseline, repartitioned = (
        sort_rows(
            mix(df, cyclic_weights([5, 2]), F.lit(1)).select("source", "lang", "epoch")
        )
        for df in (docs, docs.repartition(5))
    )
    assert Counter(source for source, _, _ in baseline) == {"a": 143, "b": 57}
    assert baseline == repartitioned


def test_excludes_unlisted_sources_and_numbers_epochs(spark):
    mixed = mix(
        make_documents(spark, {"a": 1, "b": 9}), named_weights({"a": 1}), F.lit(None)
    )
    assert sort_rows(mixed.select("doc_id", "epoch")) == [(0, 1), (0, 2), (0, 3)]


def test_handles_edge_case_rows(spark):
    docs = make_edge_case_df(spark)
    plan = plan_mix(
        docs, cyclic_weights([5, 2, 1]), symbol_free_share(F.col("text"))
    ).collect()
    assert sort_rows(row.row for row in plan) == sort_rows(docs)
    assert sorted(row.size for row in plan) == sorted(
        len((r[1] or "").split()) for r in make_edge_case_rows()
    )
    assert all(0 <= row.copies <= (3 if row.size else 0) for row in plan)
