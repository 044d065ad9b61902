import random
import re
from itertools import combinations

import pytest
import xxhash

from rubricate.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicates,
    link_fingerprints,
)
from tests.llm.corpora import (
    sort_rows,
    make_edge_case_rows,
    make_edge_case_df,
    generate_text,
    table,
)


def reference_simhash(text: str | None) -> int:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}


def test_fingerprints_and_components_match_brute_force(spark):
    texts = ["", None, "One", "one  TWO", "É é a\x1cb c\x0bd", "a b c a b c"]
    for seed in range(12):
        words = generate_text(seed, 900).split()
        for edit in range(8):
            words[edit * 100] = "changed"
            texts.append(" ".join(words))
    fingerprints = [reference_simhash(text) for text in texts]
    pairs = combinations(range(len(texts)), 2)
    edges = [
        (i, j) for i, j in pairs if (fingerprints[i] ^ fingerprints[j]).bit_count() <= 3
    ]
    actual = (
        find_near_duplicates(table(spark, list(enumerate(texts))))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.fingerprint % 2**64 for row in actual] == fingerprints
    assert {
        row.doc_id: row.component_id for row in actual
    } == reference_connected_components(range(len(texts)), edges)
    assert len(edges) > 50


@pytest.mark.parametrize(
    ("distance", "segment_bits", "max_cell"), [(3, 2, 1024), (2, 8, 4)]
)
def test_grid_join_preserves_connectivity_with_skewed_cells(
    spark, distance, segment_bits, max_cell
):
    rng, fingerprints = random.Random(distance), set()
    for _ in range(20):
        value = rng.getrandbits(63)
        for _ in range(25):
            for bit in rng.sample(range(63), rng.randint(1, 5)):
                value ^= 1 << bit
            fingerprints.add(value)
    expected_edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (a ^ b).bit_count() <= distance
    ]
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint BIGINT"
    )
    edges = link_fingerprints(
        fingerprints_df, distance, segment_bits, max_cell
    ).collect()
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(fingerprints, expected_edges)


def test_handles_edge_case_rows(spark):
    actual = (
        find_near_duplicates(make_edge_case_df(spark))
        .select("doc_id", "component_id")
        .collect()
    )
    assert len(actual) == len(make_edge_case_rows())
    duplicates = [row for row in actual if row.doc_id != row.component_id]
    assert sort_rows(duplicates) == sort_rows(
        [(11, 10), (12, 10), (None, 10), (None, 1)]
    )


def test_keeps_exactly_one_row_per_component(spark):
    docs = make_edge_case_df(spark)
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert sort_rows(deduped_df.select("doc_id")) == sort_rows(
        zip([*range(8), 10, 13, 14, 15, 16, 16, None])
    )
