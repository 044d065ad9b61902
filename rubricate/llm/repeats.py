"""Exact substring deduplication, using one suffix array per shard of the corpus.

A *window* is a substring of ``length`` bytes within one document. A byte is removed if it lies in a
window that also occurs earlier, either in a document with a smaller id or in the same document.

A corpus-wide suffix array would not fit on one machine, so it is built in shards that keep equal
windows together. Windows are sharded by their *anchor* (minimizer), the minimum hash of their
shorter substrings. Adjacent windows usually share an anchor and are shuffled as one *piece*.

1. Anchors are counted, and only pieces whose anchor occurs more than once are extracted.
2. Identical pieces are deduplicated before the shuffle, keeping the earliest, so that exact copies
   do not cause skew.
3. Each shard's suffixes are sorted by Lyndon grouping. This makes equal windows adjacent, and they
   are then compared byte by byte.
4. A common phrase with many different contexts would still skew its shard. Such a shard is split
   using longer anchors, which include part of the context, and goes through the same steps.

Hashes are only used for partitioning. Collisions cost time but never change the result.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rubricate.execution import ship_by_value
from rubricate.llm.arrays import (
    MULTIPLIER,
    changes,
    chunks,
    joined_bytes,
    merge_spans,
    ranges,
    runs,
)
from rubricate.llm.suffix_arrays import sort_by_lyndon_groups
from rubricate.operators.skew import lookup, disable_broadcast
from rubricate.storage.scratch import ScratchDirectory, materialize, releasing_shuffles

_DOCUMENT = ["doc", "variant"]
_PLACE = [*_DOCUMENT, "start"]
_SPAN = [*_PLACE, "size"]
_PIECES = "anchor BIGINT, doc BIGINT, variant BIGINT, start INT, data BINARY"
_LAST_ID = 2**63 - 1
_BLOCK_WINDOWS = 1 << 15
_SORT_BYTES = 1 << 19


def find_repeats(
    docs: DataFrame, length: int = 100, max_shard_pieces: int = 64
) -> DataFrame:
    """Return the duplicate ``spans`` and the ``kept`` bytes per row of ``doc_id`` and ``text``.

    Spans are maximal half-open ranges of UTF-8 byte offsets, and ``n_bytes`` is the text's size.
    Shards with over ``max_shard_pieces`` pieces are split before sorting, which does not affect
    the result.

    Null texts are treated as empty and null ids sort last. Rows with the same id and text count as
    one document and get the same result. Different texts with the same id are ordered by hash.
    Texts are never truncated, and other columns are ignored.
    """
    annotated = _with_spans(docs.select("doc_id", "text"), length, max_shard_pieces)
    return annotated.select(
        "row.doc_id",
        F.length("data").cast("long").alias("n_bytes"),
        F.coalesce("spans", F.array()).alias("spans"),
        _remainder(whole_characters=False).alias("kept"),
    )


def strip_repeats(
    docs: DataFrame, length: int = 100, max_shard_pieces: int = 64
) -> DataFrame:
    """Return ``docs`` with the spans found by ``find_repeats`` removed from ``text``.

    A multi-byte character that is split by a span boundary is removed entirely. Rows whose whole
    text is removed are dropped, while texts that were already null or empty are preserved.
    """
    deduped_text = _remainder(whole_characters=True).cast("string")
    annotated = _with_spans(docs, length, max_shard_pieces)
    # Use a generator so that the filter below does not evaluate deduped_text a second time.
    stripped = annotated.select(
        "row", "spans", F.explode(F.array(deduped_text)).alias("kept")
    )
    text = F.when(F.col("row.text").isNotNull(), F.col("kept"))
    retained = stripped.where(F.col("spans").isNull() | (F.col("kept") != ""))
    return retained.select(F.col("row").withField("text", text).alias("row")).select(
        "row.*"
    )


def _with_spans(docs: DataFrame, length: int, max_shard_pieces: int) -> DataFrame:
    """Return each input ``row`` with its ``data`` and duplicate ``spans`` (null if it has none)."""
    if length < 1:
        raise ValueError("length must be positive")
    ship_by_value()
    doc = F.coalesce(F.col("doc_id").cast("long"), F.lit(_LAST_ID))
    data = F.coalesce("text", F.lit("")).cast("binary")
    has_unique_ids = docs.groupBy(doc).count().where("count > 1").isEmpty()
    variant = F.lit(0).cast("long") if has_unique_ids else F.xxhash64(data)
    keyed = docs.select(
        F.struct("*").alias("row"),
        doc.alias("doc"),
        variant.alias("variant"),
        data.alias("data"),
    )
    texts = keyed.select(*_DOCUMENT, F.lit(0).alias("start"), "data")
    with releasing_shuffles(docs.sparkSession), ScratchDirectory(
        docs.sparkSession
    ) as scratch:
        if not has_unique_ids:
            texts = scratch.keep(texts.distinct())
        duplicate_spans = _repeated(texts, scratch, length, max_shard_pieces)
        merge_udf = F.arrow_udf(_merge, "ARRAY<STRUCT<start: INT, end: INT>>")
        grouped = _as_lists(duplicate_spans, _DOCUMENT, ["start", "size"])
        spans = materialize(
            grouped.select(*_DOCUMENT, merge_udf("start", "size").alias("spans"))
        )
    return lookup(keyed, spans, _DOCUMENT)


def _repeated(
    texts: DataFrame, scratch: ScratchDirectory, length: int, max_shard_pieces: int
) -> DataFrame:
    """Return spans that together cover every window in ``texts`` that duplicates an earlier one."""
    anchor_length = max(length * 2 // 5, 1)
    pieces = texts.mapInArrow(
        partial(_anchor_pieces, length=length, anchor_length=anchor_length),
        "anchor BIGINT, doc BIGINT, variant BIGINT, start INT, offset INT, size INT",
    )
    repeated_anchors = (
        pieces.groupBy("anchor").count().where("count > 1").select("anchor")
    )
    candidates = scratch.keep(
        pieces.join(scratch.keep(repeated_anchors), "anchor", "left_semi")
    )
    deduped = current_pieces = _distinct_pieces(texts, candidates, scratch)
    positioned = candidates.withColumn("start", F.col("start") + F.col("offset"))
    occurrences = positioned.select("anchor", *_SPAN)
    sortable_shards = []
    while True:
        shard_sizes = scratch.keep(
            current_pieces.groupBy("anchor").count().where("count > 1")
        )
        # At the maximum anchor length a piece has only one byte of context on each side, which
        # bounds the shard size.
        is_skewed = (F.col("count") > max_shard_pieces) & F.lit(
            anchor_length < length - 1
        )
        sortable_shards.append(shard_sizes.where(~is_skewed))
        if shard_sizes.where(is_skewed).isEmpty():
            break
        anchor_length = length - max((length - anchor_length) // 4, 1)
        split_fn = partial(_recut_pieces, length=length, anchor_length=anchor_length)
        skewed = lookup(
            current_pieces, shard_sizes.where(is_skewed), ["anchor"], "left_semi"
        )
        subpieces = scratch.keep(skewed.mapInArrow(split_fn, _PIECES))
        current_pieces = scratch.keep(_earliest(subpieces))
        deduped = deduped.union(current_pieces)
        occurrences = occurrences.union(
            subpieces.select("anchor", *_PLACE, F.length("data"))
        )

    duplicates = occurrences.join(deduped, ["anchor", *_PLACE], "left_anti").select(
        *_SPAN
    )
    shards = (
        lookup(
            deduped, reduce(DataFrame.union, sortable_shards), ["anchor"], "left_semi"
        )
        .groupBy("anchor")
        .agg(F.sort_array(F.collect_list(F.struct(*_PLACE, "data"))).alias("pieces"))
        .sortWithinPartitions(F.size("pieces"))
    )
    search_fn = partial(_search_shards, length=length)
    return duplicates.union(
        shards.mapInArrow(search_fn, "doc LONG, variant LONG, start INT, size INT")
    )


def _distinct_pieces(
    texts: DataFrame, pieces: DataFrame, scratch: ScratchDirectory
) -> DataFrame:
    """Extract the bytes of ``pieces`` and deduplicate them, keeping the earliest occurrence."""
    pieces_by_text = disable_broadcast(
        _as_lists(pieces, _PLACE, ["anchor", "offset", "size"])
    )
    extracted = texts.join(pieces_by_text, _PLACE).mapInArrow(_cut_pieces, _PIECES)
    # Writing the pieces to disk releases the texts' shuffle files before the pieces are shuffled.
    with ScratchDirectory(texts.sparkSession) as staging:
        return scratch.keep(_earliest(staging.keep(extracted)))


def _earliest(pieces: DataFrame) -> DataFrame:
    deduped = pieces.groupBy("anchor", "data").agg(
        F.min(F.struct(*_PLACE)).alias("place")
    )
    return deduped.select("anchor", "place.*", "data")


def _as_lists(df: DataFrame, keys: list[str], value_cols: list[str]) -> DataFrame:
    """Collect non-null ``value_cols`` into parallel arrays, whose size the text length bounds."""
    agg_exprs = [F.collect_list(name).alias(name) for name in value_cols]
    return df.repartition(*keys).groupBy(*keys).agg(*agg_exprs)


def _anchor_pieces(
    batches: Iterator[pa.RecordBatch], length: int, anchor_length: int
) -> Iterator[pa.RecordBatch]:
    """Split each text into pieces: runs of windows that share the same anchor occurrence."""
    anchors = _Anchors(length, anchor_length)
    for batch in batches:
        for anchor, text_idx, offset, size in anchors.divide(batch["data"]):
            locations = batch.select(_PLACE).take(text_idx)
            yield pa.record_batch(
                [
                    anchor,
                    *locations.columns,
                    offset.astype(np.int32),
                    size.astype(np.int32),
                ],
                ["anchor", *_PLACE, "offset", "size"],
            )


def _recut_pieces(
    batches: Iterator[pa.RecordBatch], length: int, anchor_length: int
) -> Iterator[pa.RecordBatch]:
    """Split pieces into shorter ones using longer anchors."""
    anchors = _Anchors(length, anchor_length)
    for batch in batches:
        data, bounds = joined_bytes(batch["data"])
        for anchor, piece_idx, offset, size in anchors.divide(batch["data"]):
            doc, variant, start = batch.select(_PLACE).take(piece_idx).columns
            slices = [
                data[i : i + n].tobytes()
                for i, n in zip(bounds[piece_idx] + offset, size)
            ]
            start = (start.to_numpy() + offset).astype(np.int32)
            yield pa.record_batch(
                [anchor, doc, variant, start, slices], ["anchor", *_PLACE, "data"]
            )


class _Anchors:
    """Finds each window's leftmost minimum rolling hash, in blocks that fit in the CPU cache."""

    def __init__(self, length: int, anchor_length: int):
        self.length = length
        self.anchor_length = anchor_length
        size = _BLOCK_WINDOWS + length
        self.powers = np.full(size, MULTIPLIER).cumprod()
        inverse = np.uint64(pow(int(MULTIPLIER), -1, 2**64))
        self.inverses = np.full(size, inverse).cumprod() * MULTIPLIER
        self.positions = np.arange(size)
        self.position_mask = (1 << size.bit_length()) - 1

    def divide(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the anchor, text index, offset and size of every piece, in bounded chunks."""
        data, offsets = joined_bytes(texts)
        for chunk in chunks(np.diff(offsets), _SORT_BYTES):
            bounds = offsets[chunk.start : chunk.stop + 1]
            if block_starts := range(
                bounds[0], bounds[-1] - self.length + 1, _BLOCK_WINDOWS
            ):
                pieces = [
                    self._pieces(data, bounds, block_start)
                    for block_start in block_starts
                ]
                anchor, text_idx, offset, size = map(np.concatenate, zip(*pieces))
                yield anchor, text_idx + chunk.start, offset, size

    def _pieces(
        self, data: np.ndarray, bounds: np.ndarray, base: int
    ) -> tuple[np.ndarray, ...]:
        """Return the anchor, text index, offset and size of the pieces in the block at ``base``."""
        stop = min(base + _BLOCK_WINDOWS + self.length - 1, bounds[-1])
        hashes, minimizers = self._least(data[base:stop])
        is_start = changes(minimizers)
        edges = np.concatenate([bounds, bounds - self.length + 1]) - base
        is_start[edges[(edges >= 0) & (edges < len(is_start))]] = True
        starts, n_windows = runs(is_start)
        text_idx = bounds.searchsorted(base + starts, "right") - 1
        in_bounds = base + starts + self.length <= bounds[text_idx + 1]
        starts = starts[in_bounds]
        n_windows = n_windows[in_bounds]
        text_idx = text_idx[in_bounds]
        # The low bits encode the anchor length, so different lengths never share a shard.
        anchor = hashes[minimizers[starts] & self.position_mask] & ~63
        anchor |= (self.length - self.anchor_length).bit_length()
        return (
            anchor,
            text_idx,
            base + starts - bounds[text_idx],
            n_windows + self.length - 1,
        )

    def _least(self, block: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        sums = np.zeros(len(block) + 1, np.uint64)
        np.cumsum(block * self.powers[: len(block)], out=sums[1:])
        count = len(block) - self.anchor_length + 1
        hashes = (
            (sums[self.anchor_length :] - sums[:count]) * self.inverses[:count]
        ).view("i8")
        minimizers = (hashes & ~self.position_mask) | self.positions[:count]
        covered = 1
        n_candidates = self.length - self.anchor_length + 1
        while covered < n_candidates:
            step = min(covered, n_candidates - covered)
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            covered = covered + step
        return hashes, minimizers


def _cut_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Extract the requested pieces from their texts, deduplicating within each text."""
    for batch in batches:
        for chunk in chunks(batch["offset"].value_lengths().to_numpy(), _BLOCK_WINDOWS):
            pieces = []
            for index, row in enumerate(batch[chunk].to_pylist(), chunk.start):
                descending = sorted(
                    zip(row["offset"], row["size"], row["anchor"]), reverse=True
                )
                data, start = row["data"], row["start"]
                earliest = {
                    data[i : i + size]: (i, anchor) for i, size, anchor in descending
                }
                pieces += [
                    (index, anchor, start + i, piece)
                    for piece, (i, anchor) in earliest.items()
                ]
            text_idx, anchor, start, data = map(pa.array, zip(*pieces))
            yield pa.record_batch(
                [
                    anchor,
                    *batch.select(_DOCUMENT).take(text_idx).columns,
                    start.cast("int32"),
                    data,
                ],
                ["anchor", *_PLACE, "data"],
            )


def _search_shards(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Yield spans of windows that also occur earlier in their shard. Pieces must be sorted."""
    for batch in batches:
        pieces = pa.RecordBatch.from_struct_array(batch["pieces"].flatten())
        data, offsets = joined_bytes(pieces["data"])
        shard_offsets = np.append(
            0, batch["pieces"].value_lengths().to_numpy().cumsum()
        )
        shard_sizes = np.diff(offsets[shard_offsets])
        for chunk in chunks(shard_sizes, _SORT_BYTES):
            low = shard_offsets[chunk.start]
            high = shard_offsets[chunk.stop]
            text = data[offsets[low] : offsets[high]]
            bounds = offsets[low : high + 1] - offsets[low]
            suffixes = sort_by_lyndon_groups(text, shard_sizes[chunk])
            dup_starts = _later_windows(text, bounds, suffixes, length)
            piece_idx = bounds.searchsorted(dup_starts, "right") - 1
            starts, n_windows = runs(
                changes(piece_idx, dup_starts - np.arange(len(dup_starts)))
            )
            piece_idx = piece_idx[starts]
            doc, variant, start = pieces.select(_PLACE).take(low + piece_idx).columns
            start = start.to_numpy() + dup_starts[starts] - bounds[piece_idx]
            size = n_windows + length - 1
            yield pa.record_batch(
                [doc, variant, start.astype("i4"), size.astype("i4")], _SPAN
            )


def _later_windows(
    text: np.ndarray, bounds: np.ndarray, suffixes: np.ndarray, length: int
) -> np.ndarray:
    """Return the sorted offsets of windows that lie in one piece and duplicate an earlier one."""
    is_window = np.zeros(len(text), bool)
    is_window[ranges(bounds[:-1], np.diff(bounds) - length + 1)] = True
    windows = suffixes[is_window[suffixes]]
    window_bytes = sliding_window_view(text, length)[windows].view(f"S{length}").ravel()
    starts, counts = runs(changes(window_bytes))
    return np.sort(
        windows[windows > np.minimum.reduceat(windows, starts).repeat(counts)]
    )


def _merge(starts: pa.Array, sizes: pa.Array) -> pa.Array:
    """Merge each row's spans. The row index in the high bits prevents merging across rows."""
    begins = (
        starts.value_parent_indices().to_numpy() << 32
    ) + starts.flatten().to_numpy()
    begins, ends = merge_spans(begins, begins + sizes.flatten().to_numpy())
    spans = pa.StructArray.from_arrays(
        [begins.astype("i4"), ends.astype("i4")], ["start", "end"]
    )
    return pa.ListArray.from_arrays(
        begins.searchsorted(np.arange(len(starts) + 1) << 32), spans
    )


def _remainder(whole_characters: bool) -> Column:
    """Return ``data`` with its ``spans`` removed. Only texts with spans are sent to Python."""

    def remove_spans(data: bytes, spans: list[dict]) -> bytes:
        edges = [0, *(edge for span in spans for edge in span.values()), len(data)]
        parts = (data[start:end] for start, end in zip(edges[::2], edges[1::2]))
        if whole_characters:
            parts = (part.decode(errors="ignore").encode() for part in parts)
        return b"".join(parts)

    def remove_spans_batch(data: pa.Array, spans: pa.Array) -> pa.Array:
        rows = zip(data.to_pylist(), spans.to_pylist())
        return pa.array(
            [dups and remove_spans(text, dups) for text, dups in rows], pa.binary()
        )

    affected_data = F.when(F.col("spans").isNotNull(), F.col("data"))
    return F.coalesce(
        F.arrow_udf(remove_spans_batch, "BINARY")(affected_data, "spans"), "data"
    )
