"""Benchmark decontamination: find the documents that contain a benchmark item.

Each item is compared, in three steps, with every sliding window of a document that has the same
number of words. A document shorter than the item is treated as a single window.

1. Compute a 256-bit SimHash of the window's weighted word shingles. Shingles shared by more items
   get lower weights, so boilerplate question wording contributes little.
2. Retrieve every item within a Hamming radius by multi-index hashing over fingerprint blocks
   (Norouzi et al., 2012). Unrelated fingerprints lie over seven standard deviations beyond it.
3. Verify each candidate with the exact Dice similarity of the weighted shingles.

Windows with too few benchmark shingles to reach the similarity threshold are pruned before step 1,
which does not affect the result. If the benchmark fits in one part, the documents are only scanned,
with no shuffle.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial, reduce

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from rubricate.llm.arrays import (
    changes,
    chunks,
    merge_spans,
    positions_in,
    ranges,
    runs,
    scramble,
)
from rubricate.llm.texts import Words, map_texts, rolling_hashes
from rubricate.operators.ordered import OrderedGroups
from rubricate.operators.skew import lookup
from rubricate.storage.scratch import ScratchDirectory, materialize

FINGERPRINT_BITS = 256

_MATCHES = (
    "ARRAY<STRUCT<similarity: DOUBLE, item_id: BIGINT, first_word: INT, distance: INT>>"
)
_FULL_WEIGHT = 16
_BLOCKS = FINGERPRINT_BITS // 16
_BLOCK_VALUES = 1 << 16
_PROBES_AT_ONCE = 1 << 19
_SHINGLES_AT_ONCE = 1 << 13


@dataclass(frozen=True)
class Matching:
    """Settings for matching document windows against benchmark items.

    With the defaults, an item of 17 or more words still matches with any one word changed. The
    radius gives 99% recall for windows at the similarity threshold, and 99.99% for those at 0.86.

    The benchmark is sent to the tasks in parts of about ``part_shingles`` shingles. Weights are
    computed over the whole benchmark, so the partitioning does not affect similarities.
    """

    shingle_words: int = 3
    min_similarity: float = 0.8
    radius: int = 67
    part_shingles: int = 2_000_000


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, matching: Matching = Matching()
) -> DataFrame:
    """Return the ``matches`` in ``benchmark`` for each row of ``doc_id`` and ``text``.

    ``benchmark`` has the columns ``item_id`` and ``text``. A match holds the ``similarity``,
    ``first_word`` and fingerprint ``distance`` of the item's best window, with ties going to the
    earliest. Matches are sorted by similarity and then item id, both descending. Case, punctuation
    and whitespace are ignored.

    Null or empty text has no matches. Text shorter than an item scores as if surrounded by other
    words, and long text is never truncated. An item shorter than a shingle forms a single shingle,
    so it must match exactly. Items with no words match nothing, and duplicate items count once.
    """
    matched = _with_matches(docs.select("doc_id", "text"), benchmark, matching)
    return matched.select(
        "row.doc_id", F.sort_array("matches", asc=False).alias("matches")
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, matching: Matching = Matching()
) -> DataFrame:
    """Drop rows whose ``text`` contains a benchmark item. An empty benchmark drops nothing."""
    return (
        _with_matches(docs, benchmark, matching)
        .where(F.size("matches") == 0)
        .select("row.*")
    )


class HammingIndex:
    """Multi-index hashing for Hamming radius search, with one hash table per 16-bit block.

    The blocks are assigned thresholds that sum to ``radius + 1``. By the pigeonhole principle, a
    fingerprint within ``radius`` bits is below the threshold in at least one block, so it is found
    by probing each block with every bit-flip mask below its threshold. A fingerprint is a row of
    four 64-bit words.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self.fingerprints = fingerprints
        self.radius = radius
        keys = self._keys(fingerprints).ravel()
        self.entries = np.argsort(keys) // _BLOCKS
        self.sizes = np.bincount(keys, minlength=_BLOCKS * _BLOCK_VALUES).astype(
            np.int32
        )
        self.offsets, self.occupied = (
            self.sizes.cumsum(dtype=np.int32) - self.sizes,
            self.sizes > 0,
        )
        thresholds = (radius + _BLOCKS - np.arange(_BLOCKS)) // _BLOCKS
        popcounts = np.bitwise_count(np.arange(_BLOCK_VALUES))
        self.block, self.flip = np.nonzero(popcounts < thresholds[:, None])

    def near(self, queries: np.ndarray) -> np.ndarray:
        """Return sorted (query index, fingerprint index, distance) rows within the radius."""
        size = len(self.fingerprints)
        results = [np.empty((0, 3), np.int64)]
        step = max(_PROBES_AT_ONCE // (size + len(self.flip)), 1)
        for start in range(0, len(queries), step):
            probes = (
                self._keys(queries[start : start + step])[:, self.block] ^ self.flip
            ).ravel()
            hits = np.flatnonzero(self.occupied[probes])
            bucket_sizes = self.sizes[probes[hits]]
            entry = self.entries[ranges(self.offsets[probes[hits]], bucket_sizes)]
            query = (start + hits // len(self.flip)).repeat(bucket_sizes)
            distance = np.bitwise_count(queries[query] ^ self.fingerprints[entry]).sum(
                1, np.int64
            )
            pairs = np.column_stack([query, entry, distance])[distance <= self.radius]
            results.append(
                pairs[np.unique(pairs[:, 0] * size + pairs[:, 1], return_index=True)[1]]
            )
        return np.concatenate(results)

    @staticmethod
    def _keys(fingerprints: np.ndarray) -> np.ndarray:
        return fingerprints.view(np.uint16) + _BLOCK_VALUES * np.arange(_BLOCKS)


def window_fingerprints(
    shingles: np.ndarray, weights: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Compute the SimHash of each window of ``sizes`` shingles at ``starts``, using prefix sums.

    Each shingle contributes the square root of its weight. The cosine similarity of two windows,
    which their fingerprints estimate, is then at least their Dice similarity.
    """
    lanes = np.arange(FINGERPRINT_BITS // 64, dtype=np.uint64)
    result = np.empty((len(starts), len(lanes)), np.uint64)
    for batch in chunks(sizes, _SHINGLES_AT_ONCE):
        begins, ends = merge_spans(starts[batch], starts[batch] + sizes[batch])
        covered = ranges(begins, ends - begins)
        bits = np.unpackbits(
            scramble(shingles[covered, None] + lanes).view(np.uint8), axis=1
        )
        magnitude = np.rint(16 * np.sqrt(weights[covered, None], dtype=float)).astype(
            np.int8
        )
        sums = np.zeros((len(covered) + 1, FINGERPRINT_BITS), np.int32)
        np.cumsum(
            np.where(bits, magnitude, -magnitude), axis=0, dtype=np.int32, out=sums[1:]
        )
        pos = covered.searchsorted(starts[batch])
        result[batch] = np.packbits(sums[pos + sizes[batch]] > sums[pos], axis=1).view(
            np.uint64
        )
    return result


def _with_matches(
    docs: DataFrame, benchmark: DataFrame, matching: Matching
) -> DataFrame:
    """Return each input ``row`` with its ``matches``. A task holds at most one benchmark part."""
    text = F.col("text")
    empty = F.array().cast(_MATCHES)
    digest = F.sha2(text, 256).alias("digest")
    parts = _parts(benchmark, matching)
    searches = (
        map_texts(partial(_search, indexes=part), _MATCHES, text) for part in parts
    )
    rows = docs.select(
        F.struct("*").alias("row"), digest, next(searches, empty).alias("matches")
    )
    # Each additional part needs its own scan, from which only the few matches are materialized.
    extra_dfs = [
        materialize(docs.select(digest, F.explode(search))) for search in searches
    ]
    if not extra_dfs:
        return rows
    unioned = reduce(DataFrame.union, extra_dfs)
    extra_matches = unioned.groupBy("digest").agg(F.collect_set("col").alias("more"))
    all_matches = F.concat("matches", F.coalesce("more", empty))
    return lookup(rows, extra_matches, ["digest"]).withColumn("matches", all_matches)


def _parts(benchmark: DataFrame, matching: Matching) -> Iterator[list["_ItemIndex"]]:
    """Yield the benchmark in size-bounded parts, each with one index per shingle width."""
    shingled = map_texts(
        partial(_item_shingles, shingle_words=matching.shingle_words),
        "STRUCT<width: INT, shingles: ARRAY<BIGINT>>",
        F.col("text"),
    )
    with ScratchDirectory(benchmark.sparkSession) as scratch:
        items = (
            benchmark.select("item_id", "text")
            .distinct()
            .withColumn("shingled", shingled)
        )
        item = F.struct("item_id", F.xxhash64("text").alias("digest"), "shingled.width")
        shingle = F.explode("shingled.shingles").alias("shingle")
        postings = scratch.keep(items.select(item.alias("item"), shingle))
        weight = F.ceil(_FULL_WEIGHT / (1 + F.log(F.count_distinct("item"))))
        weights = postings.groupBy("shingle").agg(weight.alias("weight"))
        list_aggs = [
            F.collect_list(name).alias(f"{name}s") for name in ("shingle", "weight")
        ]
        weighted = (
            lookup(postings, weights, ["shingle"]).groupBy("item").agg(*list_aggs)
        )
        ordered = OrderedGroups.of(
            scratch.keep(weighted.withColumn("all", F.lit(0))), ["all"], ["item"]
        )
        with_offsets = ordered.sum_before("before", F.size("shingles")).rows()
        part_number = F.floor(F.col("before") / matching.part_shingles)
        parts = scratch.keep(with_offsets.withColumn("part", part_number))
        for (part_id,) in sorted(parts.select("part").distinct().collect()):
            by_width = {}
            for row in parts.where(F.col("part") == part_id).collect():
                by_width.setdefault(row.item.width, []).append(row)
            yield [
                _ItemIndex(rows, width, matching) for width, rows in by_width.items()
            ]


def _item_shingles(
    texts: list[str], shingle_words: int
) -> list[tuple[int, np.ndarray]]:
    words = Words.of(texts)
    items = np.split(words.hashes(), words.text.searchsorted(range(1, len(texts))))
    widths = [min(max(len(item), 1), shingle_words) for item in items]
    return [
        (width, rolling_hashes(item, width).view("i8"))
        for item, width in zip(items, widths)
    ]


def _search(texts: list[str], indexes: list["_ItemIndex"]) -> list[list[tuple]]:
    words = Words.of(texts)
    matches = [[] for _ in texts]
    hashes = words.hashes()
    for index in indexes:
        shingles, first_word = words.ngrams(hashes, index.width)
        for doc_idx, *match in index.best_windows(shingles, words.text[first_word]):
            matches[doc_idx].append(tuple(match))
    return matches


class _ItemIndex:
    """Index of the items whose shingles have ``width`` words. An item's span is its shingle count.

    Shingles are dictionary-encoded: a *code* is the index into ``known``, or -1 if no item has it.
    """

    def __init__(self, items: list[Row], width: int, matching: Matching):
        self.width, self.matching = width, matching
        self.ids = [row.item.item_id for row in items]
        self.spans = np.array([len(row.shingles) for row in items])
        self.starts = self.spans.cumsum() - self.spans
        shingles = np.concatenate([row.shingles for row in items]).view(np.uint64)
        self.known, self.codes = np.unique(shingles, return_inverse=True)
        self.weights = np.full(len(self.known) + 1, _FULL_WEIGHT, np.int8)
        self.weights[self.codes] = weights = np.concatenate(
            [row.weights for row in items]
        )
        self.totals = np.add.reduceat(weights, self.starts)
        self.fingerprints = window_fingerprints(
            shingles, weights, self.starts, self.spans
        )
        code_span_pairs = np.unique(self.codes << 32 | self.spans.repeat(self.spans))
        self.known_spans = code_span_pairs.astype(np.int32)
        self.span_offsets = (code_span_pairs >> 32).searchsorted(
            np.arange(len(self.known) + 1)
        )

    @cached_property
    def index(self) -> HammingIndex:
        return HammingIndex(self.fingerprints, self.matching.radius)

    def best_windows(
        self, shingles: np.ndarray, doc_idx: np.ndarray
    ) -> Iterator[tuple]:
        """Yield each match's document index and fields. ``doc_idx`` maps shingles to documents."""
        codes = positions_in(self.known, shingles)
        bounds = doc_idx.searchsorted(np.arange(doc_idx.max(initial=0) + 2))
        starts, spans = self._promising_windows(codes, doc_idx, bounds)
        sizes = np.minimum(bounds[doc_idx[starts] + 1] - starts, spans)
        pairs = self.index.near(
            window_fingerprints(shingles, self.weights[codes], starts, sizes)
        )
        window, item, distance = pairs[spans[pairs[:, 0]] == self.spans[pairs[:, 1]]].T

        start = starts[window]
        size = sizes[window]
        similarity = np.empty(len(item))
        for batch in chunks(self.spans[item], _PROBES_AT_ONCE):
            similarity[batch] = self._similarities(
                codes, start[batch], size[batch], item[batch]
            )
        doc = doc_idx[start]
        order = np.lexsort([start, -similarity, item, doc])
        best = order[changes(doc[order], item[order])]
        for i in best[similarity[best] >= self.matching.min_similarity]:
            first_word = start[i] - bounds[doc[i]]
            yield doc[i], similarity[i], self.ids[item[i]], first_word, distance[i]

    def _promising_windows(
        self, codes: np.ndarray, doc_idx: np.ndarray, bounds: np.ndarray
    ) -> np.ndarray:
        """Return the starts and spans of windows with enough shingles from items of that span."""
        known = np.flatnonzero(codes >= 0)
        offsets = self.span_offsets[codes[known]]
        n_spans = self.span_offsets[codes[known] + 1] - offsets
        spans = self.known_spans[ranges(offsets, n_spans)]
        order = np.argsort(spans, kind="stable")
        pos = known.repeat(n_spans)[order]
        spans = spans[order]
        windows = [np.empty((2, 0), int)]
        # Shared shingles never outweigh unmatched ones, so less overlap cannot reach the threshold.
        min_overlap = self.matching.min_similarity / (2 - self.matching.min_similarity)
        for offset, count in zip(*runs(changes(spans))):
            span = spans[offset]
            hits = pos[offset : offset + count]
            min_hits = max(math.floor(span * min_overlap), 1)
            doc = doc_idx[hits]
            first = np.flatnonzero(
                doc[: max(count - min_hits + 1, 0)] == doc[min_hits - 1 :]
            )
            begin = bounds[doc[first]]
            end = bounds[doc[first] + 1]
            earliest = np.maximum(hits[first + min_hits - 1] - span + 1, begin)
            latest = np.minimum(hits[first], np.maximum(end - span, begin))
            if (valid := earliest <= latest).any():
                lows, highs = merge_spans(earliest[valid], latest[valid] + 1)
                windows.append(
                    np.stack(np.broadcast_arrays(ranges(lows, highs - lows), span))
                )
        return np.concatenate(windows, axis=1)

    def _similarities(
        self, codes: np.ndarray, start: np.ndarray, size: np.ndarray, item: np.ndarray
    ) -> np.ndarray:
        """Compute weighted Dice similarity. Unmatched or absent window shingles get full weight."""

        def count_codes(
            all_codes: np.ndarray, starts: np.ndarray, sizes: np.ndarray
        ) -> tuple:
            keys = (
                np.arange(len(item)).repeat(sizes) << 32
                | all_codes[ranges(starts, sizes)]
            )
            return np.unique(keys, return_counts=True)

        span = self.spans[item]
        win_keys, counts = count_codes(codes, start, size)
        item_keys, item_counts = count_codes(self.codes, self.starts[item], span)
        shared, win_idx, item_idx = np.intersect1d(
            win_keys, item_keys, True, return_indices=True
        )
        pair = shared >> 32
        counts = np.minimum(counts[win_idx], item_counts[item_idx])
        shared_weight = np.bincount(
            pair, counts * self.weights[shared.astype(np.int32)], len(item)
        )
        unmatched_weight = _FULL_WEIGHT * (span - np.bincount(pair, counts, len(item)))
        return (
            2 * shared_weight / (shared_weight + unmatched_weight + self.totals[item])
        )
