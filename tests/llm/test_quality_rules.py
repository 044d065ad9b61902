import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from rubricate.llm.quality_rules import BASE_COUNTS, jensen_shannon, judge
from tests.llm.corpora import (
    COMMON_WORDS,
    sort_rows,
    make_edge_case_rows,
    make_edge_case_df,
    generate_text,
    table,
)

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def reference_base_counts(text: str) -> tuple:
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + k
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


def test_base_counts_match_brute_force(spark):
    rng, fragments = random.Random(0), [
        "a ",
        "a ",
        "b ",
        "a\n",
        "\n",
        " \r\n",
        "É#\U0001f600\xa0 ",
    ]
    rows = [(n, "".join(rng.choices(fragments, k=n % 70))) for n in range(400)]
    result_df = judge(table(spark, rows)).select("doc_id", *BASE_COUNTS, "base_failed")
    assert sort_rows(result_df) == sort_rows(
        (n, *reference_base_counts(text)) for n, text in rows
    )


def test_jensen_shannon_matches_known_values(spark):
    pairs = [
        ([1, 1], [5, 5]),
        ([3, 0], [0, 2]),
        ([1, 0], [1, 1]),
        ([0, 0], [1, 1]),
        ([1, 0], None),
    ]
    df = spark.createDataFrame(pairs, "one ARRAY<INT>, other ARRAY<INT>")
    actual = [
        row[0]
        for row in df.select(jensen_shannon(F.col("one"), F.col("other"))).collect()
    ]
    assert actual == pytest.approx(
        [0, 1, math.sqrt(1.5 - 0.75 * math.log2(3)), None, None]
    )


def test_distances_and_filter_decisions_match_brute_force(spark):
    def build_histograms(text: str) -> list[np.ndarray]:
        chars = [
            sum(map(predicate, text))
            for predicate in (str.islower, str.isspace, str.isupper)
        ]
        chars = [*chars, text.count("."), 0, 0, 0]
        words = list(map(text.split().count, top_words))
        return [np.array(chars), np.array([*words, len(text.split()) - sum(words)])]

    def js_distance(left: np.ndarray, right: np.ndarray) -> float:
        p, q = left / left.sum(), right / right.sum()
        pairs = zip([*p, *q], [*q, *p])
        return math.sqrt(sum(a * math.log2(2 * a / (a + b)) for a, b in pairs if a) / 2)

    def is_within_threshold(
        counts: np.ndarray, baseline: np.ndarray, threshold: float, min_count: int
    ) -> bool:
        noise_margin = (len(counts) - 1 + 2 * math.sqrt(2 * len(counts) - 2)) / (
            8 * math.log(2) * counts.sum()
        )
        return (
            counts.sum() < min_count
            or js_distance(counts, baseline) ** 2 <= threshold**2 + noise_margin
        )

    texts = [generate_text(n, 20 + 9 * n) for n in range(30)]
    texts += [
        f"{generate_text(-n, 100)} {generate_text(-n, 12 * n, 'bb').upper()}"
        for n in range(1, 8)
    ]
    texts += [
        f"{generate_text(50 + n, 100)} {generate_text(n, 150 * n, 'cc')}"
        for n in range(1, 5)
    ]
    doc_freq = Counter(word for text in texts for word in set(text.split()))
    top_words = sorted(doc_freq, key=lambda word: (-doc_freq[word], word))[:16]
    profiles = list(map(build_histograms, texts))
    corpus_chars = sum(chars for chars, _ in profiles)
    baselines = list(
        map(
            sum,
            zip(
                *(
                    profile
                    for profile in profiles
                    if js_distance(profile[0], corpus_chars) <= 0.2
                )
            ),
        )
    )
    actual = sorted(judge(table(spark, list(enumerate(texts)))).collect())
    for row, profile in zip(actual, profiles, strict=True):
        assert row[-2:] == pytest.approx(tuple(map(js_distance, profile, baselines)))
        assert row.kept == all(
            map(is_within_threshold, profile, baselines, (0.2, 0.26), (100, 50))
        )
    assert {row.kept for row in actual} == {True, False}


def test_keeps_prose_and_rejects_outliers_from_language_profile(spark):
    rows = [
        (n, generate_text(n, 10 + 5 * n, lang), lang)
        for n, lang in enumerate(["aa", "bb"] * 40)
    ]
    words = generate_text(99, 400).split()
    # Synthetic low-quality documents.
    outliers = {
        100: " ".join(words).upper(),
        101: " | ".join(words),
        102: " ".join(word for word in words if word not in COMMON_WORDS["aa"]),
        103: generate_text(99, 400, "bb"),
    }
    too_short_to_score = (104, "A B C D E F G H I J K L")
    result_df = judge(table(spark, [*rows, *outliers.items(), too_short_to_score]))
    assert {row.doc_id for row in result_df.where("NOT kept").collect()} == set(
        outliers
    )
    assert not re.search(
        "Python|Arrow|Pandas", result_df._jdf.queryExecution().toString()
    )


def test_handles_edge_case_rows(spark):
    actual = judge(make_edge_case_df(spark)).collect()
    expected = [
        (doc_id, *reference_base_counts(text or ""))
        for doc_id, text, _, _ in make_edge_case_rows()
    ]
    assert sort_rows(row[:7] for row in actual) == sort_rows(expected)
    assert all(row.kept != row.base_failed for row in actual)
