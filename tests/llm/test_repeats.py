import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rubricate.llm import repeats
from rubricate.llm.repeats import find_repeats, strip_repeats
from rubricate.llm.suffix_arrays import sort_by_lyndon_groups, sort_to_depth
from tests.llm.corpora import (
    make_edge_case_rows,
    make_edge_case_df,
    generate_text,
    table,
)

short_byte_strings = st.lists(st.sampled_from(b"\x00ab\xff"), max_size=40).map(bytes)


def deduplicate_brute_force(rows: list[tuple], length: int) -> dict[int, bytes]:
    seen, deduped = set(), {}
    for doc_id, text in sorted(rows):
        data, removed = text.encode(), set()
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                removed.update(range(start, start + length))
            seen.add(data[start : start + length])
        deduped[doc_id] = bytes(byte for i, byte in enumerate(data) if i not in removed)
    return deduped


@settings(deadline=None)
@given(st.lists(short_byte_strings, min_size=1, max_size=5))
def test_lyndon_grouping_sorts_suffixes_of_each_string(strings):
    expected, offset = [], 0
    for string in strings:
        expected += [
            offset + i for i in sorted(range(len(string)), key=lambda i: string[i:])
        ]
        offset += len(string)
    data = np.frombuffer(b"".join(strings), np.uint8)
    sizes = np.array(list(map(len, strings)))
    assert sort_by_lyndon_groups(data, sizes).tolist() == expected


@settings(deadline=None)
@given(short_byte_strings, st.integers(1, 7))
def test_prefix_doubling_sorts_to_given_depth(string, depth):
    order, is_group_start = sort_to_depth(np.frombuffer(string, np.uint8), depth)
    prefixes = [string[i : i + depth] for i in order]
    assert prefixes == sorted(string[i : i + depth] for i in range(len(string)))
    assert is_group_start.tolist() == [
        curr != prev for curr, prev in zip(prefixes, [None, *prefixes])
    ]


@pytest.mark.parametrize("max_shard_pieces", [2, 10_000])
def test_dense_overlapping_repeats_match_brute_force(spark, max_shard_pieces):
    rng = random.Random(1)
    rows = [
        (-5 + n, "".join(rng.choices("aé", k=rng.randrange(120)))) for n in range(60)
    ]
    actual = find_repeats(table(spark, rows), 15, max_shard_pieces).collect()
    assert {row.doc_id: bytes(row.kept) for row in actual} == deduplicate_brute_force(
        rows, 15
    )


def test_shared_passages_duplicates_and_edits_match_brute_force(spark):
    passage = generate_text(100, 60)
    line = generate_text(101, 10)
    rows = [
        (
            n,
            f"{generate_text(n, 30)} {passage if n % 2 else line} {generate_text(-n, 30)}",
        )
        for n in range(200)
    ]
    rows += [
        (300, rows[4][1]),
        (301, rows[6][1].replace("e", "E", 3)),
        (302, "ab " * 500),
    ]
    rows += [
        (303, generate_text(7, 20_000)),
        (304, "Preface. " + generate_text(7, 15_000)),
    ]
    actual = find_repeats(table(spark, rows).repartition(3)).collect()
    assert {row.doc_id: bytes(row.kept) for row in actual} == deduplicate_brute_force(
        rows, 100
    )


def test_skewed_shards_are_still_deduplicated_by_suffix_array_search(
    spark, monkeypatch
):
    line = generate_text(101, 12)[:75]
    passages = [
        f"{generate_text(n, 9)[-15:]}{line}{generate_text(-n - 1, 9)[:15]}"
        for n in range(100)
    ]
    rows = [(n, f"{n % 2}{passages[n // 2]}{n % 2}") for n in range(200)]

    def deduplicate() -> dict[int, bytes]:
        actual = find_repeats(table(spark, rows), max_shard_pieces=8).collect()
        return {row.doc_id: bytes(row.kept) for row in actual}

    expected = deduplicate_brute_force(rows, 100)
    assert deduplicate() == expected
    monkeypatch.setattr(repeats, "_search_shards", lambda batches, length: iter([]))
    assert (
        sum(deduped != expected[doc_id] for doc_id, deduped in deduplicate().items())
        > 90
    )


def test_spans_are_maximal_and_never_cross_documents(spark):
    rows = [(1, "abcd"), (2, "efgh"), (3, "cdef"), (4, "abcdefgh-abc+abcd")]
    actual = {row.doc_id: row for row in find_repeats(table(spark, rows), 4).collect()}
    assert actual[3].spans == []
    assert (actual[4].spans, actual[4].kept, actual[4].n_bytes) == (
        [(0, 8), (13, 17)],
        b"-abc+",
        17,
    )


def test_partially_matched_multibyte_character_is_fully_removed(spark):
    stripped = strip_repeats(table(spark, [(1, "abcé"), (2, "xabcèy"), (3, "abcé")]), 4)
    assert {row.doc_id: row.text for row in stripped.collect()} == {1: "abcé", 2: "xy"}


def test_handles_edge_case_rows(spark):
    actual = find_repeats(make_edge_case_df(spark)).collect()
    assert len(actual) == len(make_edge_case_rows())
    stripped = {(row.doc_id, bytes(row.kept)) for row in actual if row.spans}
    assert stripped == {(15, b"x"), (None, b"")}
