import math
import random
from collections import Counter

import numpy as np
import pytest

from rubricate.llm.decontamination import (
    HammingIndex,
    Matching,
    drop_contaminated,
    find_contamination,
    window_fingerprints,
)
from tests.llm.corpora import sort_rows, make_edge_case_df, generate_text, table

BENCHMARK_ITEMS = [
    (item_id, generate_text(1000 + item_id, 14 + 5 * item_id)) for item_id in range(10)
]


def make_benchmark_df(spark, items):
    return spark.createDataFrame(items, "item_id BIGINT, text STRING")


def matches(spark, texts, items, **options) -> list[dict]:
    docs_df = table(spark, list(enumerate(texts)))
    rows = find_contamination(
        docs_df, make_benchmark_df(spark, items), **options
    ).collect()
    return [
        {match.item_id: match for match in doc_matches}
        for _, doc_matches in sorted(rows)
    ]


@pytest.mark.parametrize("radius", [0, 3, 16, 63, 67])
def test_hamming_index_returns_exactly_the_fingerprints_within_radius(radius):
    rng = np.random.default_rng(radius)
    fingerprints = rng.integers(2**64, size=(50, 4), dtype=np.uint64)
    interleaved_order = np.arange(256).reshape(16, 16).T.ravel()
    flip_masks = [
        (rng.permutation(256) if n < 400 else interleaved_order) < n % 80
        for n in range(500)
    ]
    queries = np.tile(fingerprints, (10, 1)) ^ np.packbits(flip_masks, axis=1).view(
        np.uint64
    )
    distances = np.bitwise_count(queries[:, None] ^ fingerprints).sum(axis=2)
    expected = [
        [*pair, distances[*pair]] for pair in np.argwhere(distances <= radius).tolist()
    ]
    assert HammingIndex(fingerprints, radius).near(queries).tolist() == expected


def test_large_index_returns_no_false_positive_candidates():
    shingles = np.random.default_rng(0).integers(2**64, size=600_000, dtype=np.uint64)
    weights = np.full(len(shingles), 16)
    sizes = np.full(20_000, 30)
    item_fingerprints = window_fingerprints(
        shingles, weights, np.arange(20_000) * 30, sizes
    )
    shifted_fingerprints = window_fingerprints(
        shingles, weights, np.arange(200) * 30 + 3, sizes[:200]
    )
    candidates = HammingIndex(item_fingerprints, Matching().radius).near(
        shifted_fingerprints
    )
    assert candidates[:, :2].tolist() == [[n, n] for n in range(200)]


def test_default_settings_have_high_recall_against_weighted_brute_force(spark):
    def get_shingles(text):
        words = text.lower().replace(".", "").split()
        return list(zip(words, words[1:], words[2:]))

    def compute_similarity(text, item):
        doc_shingles = get_shingles(text)
        item_shingles = Counter(get_shingles(item))
        scores = []
        for start in range(len(doc_shingles) - item_shingles.total() + 1):
            shared = (
                Counter(doc_shingles[start : start + item_shingles.total()])
                & item_shingles
            )
            shared_weight, item_weight = (
                sum(map(weights.get, c.elements())) for c in (shared, item_shingles)
            )
            scores.append(
                2
                * shared_weight
                / (shared_weight + 16 * (item_shingles - shared).total() + item_weight)
            )
        return max(scores)

    rng = random.Random(0)
    items = [
        (n, f"{generate_text(n % 3, n % 3 * 6)} {generate_text(3000 + n, 15 + n % 40)}")
        for n in range(300)
    ]
    item_counts = Counter(
        shingle for _, text in items for shingle in set(get_shingles(text))
    )
    weights = {
        shingle: math.ceil(16 / (1 + math.log(count)))
        for shingle, count in item_counts.items()
    }
    edited_items = [
        [w if rng.random() > 0.05 else "x" for w in text.split()] for _, text in items
    ]
    texts = [
        " ".join([generate_text(9, 8), *words, generate_text(8, 8)])
        for words in edited_items
    ]
    scores = {n: compute_similarity(texts[n], item) for n, item in items}
    expected = {(n, n, score) for n, score in scores.items() if score >= 0.8}
    actual = matches(spark, texts, items)
    actual = {
        (n, m.item_id, m.similarity)
        for n, doc_matches in enumerate(actual)
        for m in doc_matches.values()
    }
    assert all(
        n == item_id and 0.8 <= score <= scores[n] for n, item_id, score in actual
    )
    assert len(actual & expected) >= 0.97 * len(expected) > 150


def test_detects_items_with_one_substituted_word(spark):
    items = [(n, generate_text(4000 + n, 15 + n % 45)) for n in range(180)]
    split_items = [(text.split()[:7], text.split()[8:]) for _, text in items]
    texts = [
        " ".join([generate_text(1, 20), *head, "x", *tail, generate_text(2, 20)])
        for head, tail in split_items
    ]
    assert (
        sum(
            [*doc_matches] == [n]
            for n, doc_matches in enumerate(matches(spark, texts, items))
        )
        >= 0.93 * 180
    )


def test_very_short_items_require_exact_match(spark):
    items = [(1, "Xylophone"), (2, "blue whale"), (3, "name four large moons")]
    texts = [
        "A xylophone!",
        "The Blue\nWhale.",
        "a blue fin whale",
        "Now name four large moons.",
    ]
    assert [sorted(doc_matches) for doc_matches in matches(spark, texts, items)] == [
        [1],
        [2],
        [],
        [3],
    ]


def test_breaks_ties_by_larger_id_and_earlier_window(spark):
    item = BENCHMARK_ITEMS[0][1]
    [doc_matches] = matches(spark, [f"a {item} b {item}"], [(1, item), (2, item)])
    assert list(map(tuple, doc_matches.values())) == [(1.0, 2, 1, 0), (1.0, 1, 1, 0)]


def test_detects_items_regardless_of_position_case_and_whitespace(spark):
    edited_words = BENCHMARK_ITEMS[9][1].split()
    edited_words[30] = "swapped"
    texts = [
        BENCHMARK_ITEMS[0][1],
        f"{generate_text(1, 5000)} {BENCHMARK_ITEMS[1][1].upper()}",
        "“"
        + BENCHMARK_ITEMS[2][1].replace(" ", " \n ")
        + f"” {generate_text(2, 50)} {BENCHMARK_ITEMS[3][1]}",
        f"{generate_text(3, 7)} {' '.join(edited_words)} {generate_text(4, 7)}",
        generate_text(5, 3000),
        BENCHMARK_ITEMS[9][1][: len(BENCHMARK_ITEMS[9][1]) // 2],
        BENCHMARK_ITEMS[9][1][len(BENCHMARK_ITEMS[9][1]) // 2 :],
    ]
    actual = matches(spark, texts, BENCHMARK_ITEMS)
    assert [sorted(doc_matches) for doc_matches in actual] == [
        [0],
        [1],
        [2, 3],
        [9],
        [],
        [],
        [],
    ]
    assert tuple(actual[1][1]) == (1.0, 1, 5000, 0)
    assert actual[3][9].similarity == pytest.approx(54 / 57)


def test_truncated_item_scores_the_same_with_and_without_surrounding_text(spark):
    words = BENCHMARK_ITEMS[9][1].split()
    truncated = [
        " ".join(part) for part in (words[:-1], words[3:-2], words[:40], words[40:])
    ]
    padded = [
        f"{generate_text(1, 60)} {text} {generate_text(2, 60)}" for text in truncated
    ]
    actual = matches(spark, truncated + padded, BENCHMARK_ITEMS)
    expected = [{9: 56 / 57}, {9: 52 / 57}, {}, {}]
    assert [
        {n: match.similarity for n, match in doc_matches.items()}
        for doc_matches in actual
    ] == expected * 2


def test_max_radius_matches_brute_force_with_sharded_benchmark(spark):
    def get_shingles(text):
        words = text.lower().replace(".", "").split()
        return [tuple(words[start : start + 5]) for start in range(len(words) - 4)]

    def compute_similarity(text, item):
        doc_shingles = get_shingles(text)
        item_shingles = set(get_shingles(item))
        starts = range(len(doc_shingles) - len(item_shingles) + 1)
        return max(
            len(item_shingles & set(doc_shingles[start : start + len(item_shingles)]))
            for start in starts
        ) / len(item_shingles)

    texts = [
        f"{generate_text(n, 40)} {BENCHMARK_ITEMS[n % 10][1][3 * n :]} {generate_text(-n, 40)}"
        for n in range(40)
    ]
    expected = [
        {
            item_id: score
            for item_id, item in BENCHMARK_ITEMS
            if (score := compute_similarity(text, item)) >= 0.6
        }
        for text in texts
    ]
    actual = matches(
        spark, texts, BENCHMARK_ITEMS, matching=Matching(5, 0.6, 256, part_shingles=120)
    )
    assert [
        {n: match.similarity for n, match in doc_matches.items()}
        for doc_matches in actual
    ] == expected


def test_boilerplate_shared_by_all_items_does_not_match(spark):
    boilerplate = generate_text(50, 40)
    items = [
        (item_id, f"{boilerplate} {generate_text(60 + item_id, 8)}")
        for item_id in range(40)
    ]
    actual = matches(
        spark, [f"{boilerplate} {generate_text(1, 30)}", items[3][1]], items
    )
    assert [sorted(doc_matches) for doc_matches in actual] == [[], [3]]


def test_detects_items_without_their_shared_boilerplate(spark):
    boilerplate = generate_text(50, 31).split()
    items = [
        (n, " ".join([*boilerplate, generate_text(2000 + n, 73)])) for n in range(100)
    ]
    texts = [
        " ".join([generate_text(-n - 1, 27), *text.split()[27:]]) for n, text in items
    ]
    assert [sorted(doc_matches) for doc_matches in matches(spark, texts, items)] == [
        [n] for n in range(100)
    ]


def test_handles_edge_case_rows_and_items(spark):
    docs_df = make_edge_case_df(spark)
    leaked_text = generate_text(1, 30)
    items = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (None, leaked_text),
        (4, leaked_text),
        (4, leaked_text),
    ]
    clean_df = drop_contaminated(docs_df, make_benchmark_df(spark, items))
    assert sort_rows(clean_df) == sort_rows(
        row for row in docs_df.collect() if row.text != generate_text(1, 120)
    )
    assert (
        drop_contaminated(docs_df, make_benchmark_df(spark, [])).count()
        == docs_df.count()
    )
