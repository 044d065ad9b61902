"""Detect periodic runs: consecutive repetitions in a text, such as the output of a looping model.

A *run* is a maximal span of words that is at least twice as long as its smallest period. Testing
every period would take quadratic time, so candidate periods are generated from string synchronizing
sets (Kempa and Kociumaka, 2019), one for each scale 4, 8, 16 and so on.

- A position is *synchronizing* if, among the windows of ``scale`` words that start at most
  ``scale`` words after it, the first or the last has the minimum hash. This depends only on its
  *context* of ``2 * scale`` words, so both halves of a run select the same positions. When two
  positions three to six scales apart have equal contexts, their distance is a candidate period.
- *Highly periodic* windows, whose period is at most a third of the scale, would all tie and are
  excluded. Their regions are detected separately: the shortest periods by comparing the text with a
  shifted copy, the rest at smaller scales. Adjacent regions that are out of phase also yield the
  longer periods that have no synchronizing position.

Every candidate is verified against the actual words, so hash collisions cannot cause false matches.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rubricate.llm.arrays import MULTIPLIER, changes, merge_spans, runs, scramble
from rubricate.llm.texts import map_texts

_RESULT = "STRUCT<runs: ARRAY<STRUCT<start: BIGINT, length: BIGINT, period: BIGINT>>, text: STRING>"
_FIRST_SCALE = 4
_LEFT_OUT = np.iinfo(np.uint64).max


class _Stretches(NamedTuple):
    """Half-open word spans within which words ``period`` positions apart are identical."""

    start: np.ndarray
    end: np.ndarray
    period: np.ndarray

    def take(self, rows: np.ndarray) -> "_Stretches":
        return _Stretches(*(column[rows] for column in self))


def find_runs(docs: DataFrame, min_words: int = 12) -> DataFrame:
    """Return the ``runs`` and the ``collapsed`` text for each (``doc_id``, ``text``) row.

    Text is tokenized on ASCII whitespace and words are compared exactly. A run has at least
    ``min_words`` words; its zero-based ``start``, ``length`` and ``period`` are measured in words.
    Runs may overlap or nest, and are sorted by start, then period. Collapsing removes every word
    after the first period of any run, along with its preceding whitespace.

    A null text is treated as empty and has no runs. Each row is processed independently and in
    full, regardless of its id, using memory linear in its length. Other columns are ignored.
    """
    runs_df = docs.select(
        "doc_id", "text", _search(F.col("text"), min_words).alias("found")
    )
    collapsed = F.coalesce("found.text", "text", F.lit("")).alias("collapsed")
    return runs_df.select("doc_id", "found.runs", collapsed)


def collapse_runs(docs: DataFrame, min_words: int = 12) -> DataFrame:
    """Return ``docs`` with ``text`` collapsed as in ``find_runs``. Null texts stay null."""
    return docs.withColumn(
        "text", F.coalesce(_search(F.col("text"), min_words)["text"], "text")
    )


def summarize_runs(runs_df: DataFrame) -> DataFrame:
    """Summarize each ``find_runs`` row as a run count, longest run and checksums for comparison.

    Ties for the longest run go to the earliest; its four columns are null if there are no runs. The
    checksums cover one ``start,length,period`` line per run, and the collapsed words joined by
    single spaces.
    """

    def with_sort_key(run: Column) -> Column:
        return F.struct(-run["length"], run.alias("run"))

    def format_run(run: Column) -> Column:
        return F.format_string("%d,%d,%d\n", run["start"], run["length"], run["period"])

    longest = F.array_min(F.transform("runs", with_sort_key))["run"]
    normalized = F.trim(
        F.regexp_replace("collapsed", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return runs_df.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        *(longest[name].alias(name) for name in ("start", "length", "period")),
        F.call_function("div", 1000 * longest["length"], longest["period"]).alias(
            "exponent_milli"
        ),
        F.sha2(F.array_join(F.transform("runs", format_run), ""), 256).alias(
            "runs_sha256"
        ),
        F.sha2(normalized, 256).alias("collapsed_sha256"),
    )


def synchronising_places(
    hashes: np.ndarray, is_periodic: np.ndarray, scale: int
) -> np.ndarray:
    """Return the synchronizing positions, given window hashes and a highly periodic window mask."""
    ranks = np.where(is_periodic, _LEFT_OUT, hashes >> 1)
    rolling_min, width = ranks, 1
    while width <= scale:
        step = min(width, scale + 1 - width)
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        width = width + step
    min_at_boundary = (rolling_min == ranks[:-scale]) | (rolling_min == ranks[scale:])
    return np.flatnonzero(min_at_boundary & (rolling_min != _LEFT_OUT))


def _search(text: Column, min_words: int) -> Column:
    return map_texts(partial(_search_texts, min_words=min_words), _RESULT, text)


def _search_texts(texts: list[str], min_words: int) -> list[tuple]:
    """Return each text's runs and collapsed form, which is ``None`` if there are no runs."""
    encoded = [text.encode() for text in texts]
    # Byte 0xFF never occurs in UTF-8, so it is safe to use as a separator token between texts.
    data = b" \xff ".join([b"", *encoded, b""])
    words, word_ends = _number_words(np.frombuffer(data, np.uint8))
    separators = np.flatnonzero(words == words[0])
    words[separators] = -1 - np.arange(len(separators))

    spans = _all_runs(words, longest=np.diff(separators).max())
    start, end, period = spans.take(spans.end - spans.start >= min_words)
    results = [([], None)] * len(texts)
    text_ids = separators.searchsorted(start) - 1
    for first, count in zip(*runs(changes(text_ids))):
        rows, idx, sep = (
            slice(first, first + count),
            text_ids[first],
            separators[text_ids[first]],
        )
        drop_bounds = np.column_stack(
            merge_spans(start[rows] + period[rows], end[rows])
        ).ravel()
        cuts = [0, *(word_ends[drop_bounds - 1] - word_ends[sep] - 1), None]
        collapsed = b"".join(
            encoded[idx][low:high] for low, high in zip(cuts[::2], cuts[1::2])
        )
        text_runs = zip(start[rows] - sep - 1, end[rows] - start[rows], period[rows])
        results[idx] = list(text_runs), collapsed.decode()
    return results


def _number_words(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Tokenize and dictionary-encode the bytes, returning word ids and their end byte offsets."""
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    starts, ends = (np.flatnonzero(in_word[1:] != in_word[:-1]) + 1).reshape(-1, 2).T
    buffers = map(pa.py_buffer, (np.append(0, (ends - starts).cumsum()), data[in_word]))
    words = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, *buffers])
    return words.dictionary_encode().indices.to_numpy().copy(), ends


def _all_runs(words: np.ndarray, longest: int) -> _Stretches:
    """Find runs of any length, sorted by start and period, in texts of up to ``longest`` words."""
    spans = _distinct_runs(
        *(_shifted(words, period) for period in range(1, 3 * _FIRST_SCALE))
    )
    hashes = scramble(words.astype(np.uint64))
    scale = 1
    while 6 * scale <= longest:
        contexts = scramble(hashes[:-scale] * MULTIPLIER + hashes[scale:])
        if scale >= _FIRST_SCALE:
            regions = spans.take(
                (3 * spans.period <= scale) & (spans.end - spans.start >= scale)
            )
            positions = synchronising_places(
                hashes, _inside(regions, scale, len(hashes)), scale
            )
            candidates = _extend(
                words, *_equal_contexts(positions, contexts[positions], scale)
            )
            spans = _distinct_runs(
                spans, candidates, _across_regions(words, regions, scale)
            )
        hashes, scale = contexts, 2 * scale
    return spans


def _shifted(words: np.ndarray, period: int) -> _Stretches:
    """Find all spans with a given short period by comparing the words with a shifted copy."""
    matches = np.flatnonzero(words[period:] == words[:-period])
    first, count = runs(changes(matches - np.arange(len(matches))))
    return _Stretches(
        matches[first], matches[first] + count + period, np.full(len(first), period)
    )


def _inside(regions: _Stretches, scale: int, num_windows: int) -> np.ndarray:
    """Return a mask of the ``scale``-word windows that are fully contained in a region."""
    start_counts = np.bincount(regions.start, minlength=num_windows + 1)
    end_counts = np.bincount(regions.end - scale + 1, minlength=num_windows + 1)
    return (start_counts - end_counts).cumsum()[:-1] > 0


def _equal_contexts(
    positions: np.ndarray, contexts: np.ndarray, scale: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions whose context recurs three to six scales later, and that distance.

    Contexts are never highly periodic, so each recurs fewer than twenty times within six scales.
    """
    order = np.argsort(contexts, kind="stable")
    positions = positions[order]
    has_next = np.append(~changes(contexts[order])[1:], False)
    active = np.flatnonzero(has_next)
    offset = 1
    pairs = [np.empty((2, 0), np.int64)]
    while len(active):
        distance = positions[active + offset] - positions[active]
        in_range = distance < 6 * scale
        pairs.append(
            np.stack([positions[active], distance])[
                :, in_range & (distance >= 3 * scale)
            ]
        )
        active = active[in_range & has_next[active + offset]]
        offset = offset + 1
    pos, period = np.concatenate(pairs, axis=1)
    return pos, period


def _extend(words: np.ndarray, pos: np.ndarray, period: np.ndarray) -> _Stretches:
    """Extend each position to the maximal span with its candidate period.

    A long run produces many candidate positions. Each is extended only as far as the next, and
    adjoining spans are merged, so no word is compared twice for the same period.
    """
    order = np.lexsort([pos, period])
    pos, period = pos[order], period[order]
    gap = np.where(np.diff(period, append=0) == 0, np.diff(pos, append=0), len(words))
    match_len = _agreement(words, pos, period, gap, direction=1)
    first, count = runs(np.roll(match_len < gap, 1))
    end = (pos + match_len + period)[first + count - 1]
    pos, period = pos[first], period[first]
    return _Stretches(pos - _agreement(words, pos - 1, period, pos, -1), end, period)


def _agreement(
    words: np.ndarray,
    pos: np.ndarray,
    period: np.ndarray,
    limit: np.ndarray,
    direction: int,
) -> np.ndarray:
    """Count consecutive words from ``pos`` that match one period later, up to ``limit``."""
    available = len(words) - pos - period if direction > 0 else pos + 1
    limit = np.minimum(limit, available)
    match_len = np.zeros(len(pos), np.int64)
    active, block_size = np.flatnonzero(limit > 0), 4
    while len(active):
        steps = np.minimum(
            match_len[active, None] + np.arange(block_size), limit[active, None] - 1
        )
        indices = pos[active, None] + direction * steps
        mismatches = words[indices] != words[indices + period[active, None]]
        stopped = mismatches.any(axis=1)
        match_len[active] += np.where(stopped, mismatches.argmax(axis=1), block_size)
        active = active[~stopped & (match_len[active] < limit[active])]
        block_size = 2 * block_size
    return np.minimum(match_len, limit)


def _across_regions(words: np.ndarray, regions: _Stretches, scale: int) -> _Stretches:
    """Find the spans whose two halves lie in adjacent highly periodic regions.

    After a shift, regions with the same period match either throughout their overlap or not at all,
    so comparing one period is enough to verify that shift. Spans that extend beyond the regions are
    skipped here because they are found through a synchronizing position.
    """
    regions = regions.take(regions.end - regions.start >= 3 * scale)
    adjacent = (regions.start[1:] <= regions.end[:-1]) & (
        regions.period[1:] == regions.period[:-1]
    )
    left_idx = np.flatnonzero(adjacent).repeat(3 * scale)
    left = regions.take(left_idx)
    right = regions.take(left_idx + 1)
    shift = 3 * scale + np.arange(len(left_idx)) % (3 * scale)
    start = np.maximum(left.start, right.start - shift)
    end = np.minimum(right.end, left.end + shift)
    in_phase = _agreement(words, start, shift, left.period, direction=1) == left.period
    extendable = (words[start - 1] == words[start - 1 + shift]) | (
        words[end] == words[end - shift]
    )
    return _Stretches(start, end, shift).take(in_phase & ~extendable)


def _distinct_runs(*parts: _Stretches) -> _Stretches:
    """Deduplicate and sort the spans of at least two periods, keeping the smallest period."""
    spans = _Stretches(*map(np.concatenate, zip(*parts)))
    spans = spans.take(spans.end - spans.start >= 2 * spans.period)
    spans = spans.take(np.lexsort([spans.period, spans.end, spans.start]))
    spans = spans.take(changes(spans.start, spans.end))
    return spans.take(np.lexsort([spans.period, spans.start]))
