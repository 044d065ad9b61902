"""Test periodic run detection against a brute-force search over all periods, on synthetic text."""

import random
import re
from hashlib import sha256

import numpy as np
import pytest

from rubricate.llm.periodic_runs import (
    collapse_runs,
    find_runs,
    summarize_runs,
    synchronising_places,
)
from rubricate.llm.texts import WORD, rolling_hashes
from tests.llm.corpora import (
    sort_rows,
    make_edge_case_rows,
    make_edge_case_df,
    generate_text,
    table,
)


def find_runs_brute_force(
    words: list[str], min_words: int = 12
) -> list[tuple[int, int, int]]:
    word_ids = np.unique(words, return_inverse=True)[1]
    period_by_span = {}
    for period in range(1, len(words) // 2 + 1):
        is_match = np.concatenate(
            [[False], word_ids[period:] == word_ids[:-period], [False]]
        )
        spans = np.flatnonzero(is_match[1:] != is_match[:-1]).reshape(-1, 2)
        for start, end in spans[
            spans[:, 1] - spans[:, 0] >= max(period, min_words - period)
        ]:
            period_by_span.setdefault((int(start), int(end - start + period)), period)
    return sorted(
        ((*span, period) for span, period in period_by_span.items()),
        key=lambda run: run[::2],
    )


def kept_words(words: list[str], runs: list[tuple[int, int, int]]) -> list[str]:
    drop_mask = np.zeros(len(words), bool)
    for start, length, period in runs:
        drop_mask[start + period : start + length] = True
    return [word for word, is_dropped in zip(words, drop_mask) if not is_dropped]


def assert_matches_brute_force(spark, texts: list[str], min_words: int = 12) -> None:
    actual = find_runs(table(spark, list(enumerate(texts))), min_words).collect()
    assert len(actual) == len(texts)
    for doc_id, runs, collapsed in actual:
        words = re.findall(WORD, texts[doc_id])
        expected = find_runs_brute_force(words, min_words)
        assert list(map(tuple, runs)) == expected
        assert re.findall(WORD, collapsed) == kept_words(words, expected)


def generate_nested_repeats(rng: random.Random, depth: int) -> str:
    """Generate a string of nested repeats, some of them truncated mid-period."""
    if depth == 0:
        return "".join(rng.choices("abc", k=rng.randint(1, 5)))
    root = "".join(
        generate_nested_repeats(rng, depth - 1) for _ in range(rng.randint(1, 2))
    )
    return (root * 30)[: int(len(root) * rng.choice([1, 2, 2.3, 3.5, 12.4, 29.6]))][
        :1500
    ]


@pytest.mark.parametrize("min_words", [2, 12])
def test_finds_nested_and_truncated_runs(spark, min_words):
    rng = random.Random(min_words)
    texts = [
        " ".join(generate_nested_repeats(rng, rng.randint(1, 3))) for _ in range(400)
    ]
    assert_matches_brute_force(spark, texts, min_words)


def test_finds_runs_in_fibonacci_thue_morse_and_constant_sequences(spark):
    fibonacci = ["a", "ab"]
    while len(fibonacci[-1]) < 2500:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    thue_morse = ["ab"[i.bit_count() % 2] for i in range(4096)]
    assert_matches_brute_force(
        spark, [" ".join(fibonacci[-1]), " ".join(thue_morse), "a " * 900]
    )


def test_finds_adjacent_out_of_phase_runs(spark):
    roots = ["ab", "abc", "abaab", "abcdefghijklm"]
    blocks = [
        root * n + root[:prefix_len]
        for root in roots
        for n in (7, 20, 61)
        for prefix_len in (1, 2)
    ]
    assert_matches_brute_force(
        spark, [" ".join(block * copies) for block in blocks for copies in (2, 3)]
    )


def test_finds_repeated_passage_at_every_length(spark):
    passages = [generate_text(length, length) for length in range(1, 400)]
    assert_matches_brute_force(
        spark, [f"before {passage} {passage} after" for passage in passages]
    )


def test_synchronising_positions_satisfy_consistency_density_and_size_bounds():
    words = np.random.default_rng(0).integers(0, 2**63, 3000).astype(np.uint64)
    scale = 16

    def get_sync_positions(word_hashes: np.ndarray) -> np.ndarray:
        hashes = rolling_hashes(word_hashes, scale)
        return synchronising_places(hashes, np.zeros(len(hashes), bool), scale)

    all_positions = get_sync_positions(words)
    slice_positions = get_sync_positions(words[1000:2000]) + 1000
    assert list(slice_positions) == [
        pos for pos in all_positions if 1000 <= pos <= 2000 - 2 * scale
    ]
    assert np.diff(all_positions).max() <= scale
    assert len(all_positions) < 3 * len(words) / scale


def test_collapse_preserves_whitespace_around_runs(spark):
    text = "\tTitle\n\nIt was " + "très, très " * 8 + "good.\nEnd\n"
    collapsed = collapse_runs(table(spark, [(1, text), (2, None), (3, "a  b")]))
    expected = [
        (1, "\tTitle\n\nIt was très, très good.\nEnd\n"),
        (2, None),
        (3, "a  b"),
    ]
    assert sort_rows(collapsed.select("doc_id", "text")) == expected


def test_summary_breaks_longest_run_ties_by_earliest_start(spark):
    text = " x " + "a b c " * 4 + "a\ny  " + "d " * 13
    tied_row, null_row = sorted(
        summarize_runs(find_runs(table(spark, [(1, text), (2, None)]))).collect()
    )
    digests = [
        sha256(payload).hexdigest()
        for payload in (b"1,13,3\n15,13,1\n", b"x a b c y d", b"")
    ]
    assert tied_row == (1, 2, 1, 13, 3, 4333, *digests[:2])
    assert null_row == (2, 0, None, None, None, None, digests[2], digests[2])


def test_finds_run_with_very_long_period(spark):
    passage = generate_text(1, 100_001)
    [row] = find_runs(table(spark, [(1, " ".join([passage] * 3))])).collect()
    assert (row.runs, row.collapsed) == ([(0, 300_003, 100_001)], passage)


def test_handles_edge_case_rows(spark):
    docs = make_edge_case_df(spark)
    assert sort_rows(find_runs(docs)) == sort_rows(
        (row[0], [], row[1] or "") for row in make_edge_case_rows()
    )
    assert sort_rows(collapse_runs(docs)) == sort_rows(docs)
    assert find_runs(docs.limit(0)).collect() == []
