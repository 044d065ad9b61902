"""SimHash near-duplicate detection using a grid join on per-segment bit counts.

Each fingerprint is split into segments and embedded as a point whose coordinates are the segment
popcounts. Flipping a bit changes one coordinate by one, so the Manhattan distance between points is
a lower bound on the Hamming distance, and a range join on the points has no false negatives.

Points within distance ``d`` differ on at most ``d`` axes. The axes are partitioned into ``2d``
groups and each combination of ``d`` groups defines a grid, so such points share a cell in at least
one grid. Oversized cells are split recursively, using different segments, until all are small.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import combinations, count, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rubricate.execution import ship_by_value
from rubricate.llm.arrays import from_bits, scramble, to_bits
from rubricate.llm.texts import map_texts
from rubricate.operators.graph import contract_to_stars, union_edges
from rubricate.operators.skew import lookup
from rubricate.storage.scratch import ScratchDirectory, materialize

_SEED = 42
_SHINGLES_AT_ONCE = 2**16 - 1


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute a 64-bit SimHash, setting the bits found in over half of the XXH64 shingle hashes.

    Text is tokenized on ASCII whitespace and only A-Z are lowercased. A text shorter than one
    shingle forms a single shingle. Texts that are null or contain no words have fingerprint 0.
    """
    return map_texts(
        partial(_fingerprints, shingle_words=shingle_words), "BIGINT", text
    )


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return the ``fingerprint`` and ``component_id`` for each (``doc_id``, ``text``) row.

    Fingerprints within Hamming distance ``max_distance`` are linked, and each connected component
    is labeled with its smallest id. Rows with null ids are linked normally; a component with only
    null ids has a null label. Links depend only on the text, never on a shared id.
    """
    hashed_df = materialize(
        _printed(docs, shingle_words).select("doc_id", "fingerprint")
    )
    representatives = _leaders(hashed_df, F.col("doc_id"), max_distance)
    labeled_df = lookup(hashed_df, representatives, ["fingerprint"])
    return labeled_df.select(
        "doc_id", "fingerprint", F.col("leader").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row per connected component: the one with the smallest id, nulls last."""
    # Flat, non-null keys let the deduplication and the join share one shuffle.
    join_keys = {
        "unnumbered": F.isnull("doc_id"),
        "number": F.coalesce("doc_id", F.lit(0)),
        "digest": F.xxhash64("text"),
    }
    key_cols = [key.alias(name) for name, key in join_keys.items()]
    hashed_df = materialize(
        _printed(docs, shingle_words).select(*key_cols, "fingerprint")
    )
    keep_df = (
        _leaders(hashed_df, F.struct(*join_keys), max_distance)
        .select("leader.*")
        .distinct()
    )
    deduped_df = docs.select(*key_cols, F.struct("*").alias("row")).dropDuplicates(
        list(join_keys)
    )
    return deduped_df.join(keep_df, list(join_keys), "left_semi").select("row.*")


def link_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = 3,
    segment_bits: int = 2,
    max_cell_size: int = 1024,
) -> DataFrame:
    """Return edges (``high``, ``low``) that connect near-duplicate distinct fingerprints.

    Each cell emits a spanning forest, which gives the same connected components as emitting every
    matching pair. ``segment_bits`` and ``max_cell_size`` (the maximum number of points compared in
    one cell) affect performance but never the components.
    """
    if (
        not 0 <= 2 * max_distance <= 64 // segment_bits
        or 64 % segment_bits
        or max_cell_size < 2
    ):
        raise ValueError(
            "segments must divide 64 bits and outnumber twice the distance"
        )
    ship_by_value()
    points = fingerprints.select(F.lit(0).cast("long").alias("cell"), "fingerprint")
    edge_dfs = []
    with ScratchDirectory(fingerprints.sparkSession) as scratch:
        for level in count():
            grids = _Grids(level, segment_bits, max_distance)
            assigned_df = points.mapInArrow(
                grids.place, "cell BIGINT, fingerprint BIGINT"
            )
            cell_sizes = scratch.keep(
                assigned_df.groupBy("cell").count().where("count > 1")
            )
            sized_df = scratch.keep(assigned_df.join(cell_sizes, "cell"))
            small_df = sized_df.where(F.col("count") <= max_cell_size)
            cells = small_df.groupBy("cell").agg(
                F.collect_list("fingerprint").alias("members")
            )
            edge_dfs.append(cells.mapInArrow(grids.link, "high BIGINT, low BIGINT"))
            points = sized_df.where(F.col("count") > max_cell_size)
            if points.isEmpty():
                break
        # A retried task may produce a different forest, so write all edges before the shuffle.
        return materialize(scratch.keep(reduce(DataFrame.union, edge_dfs)).distinct())


def _printed(docs: DataFrame, shingle_words: int) -> DataFrame:
    fingerprint_col = fingerprint(F.col("text"), shingle_words).alias("fingerprint")
    return docs.select("doc_id", "text", fingerprint_col)


def _leaders(hashed_df: DataFrame, sort_key: Column, max_distance: int) -> DataFrame:
    """Map each distinct fingerprint to its component's minimum ``sort_key``, as ``leader``."""
    distinct_df = materialize(
        hashed_df.groupBy("fingerprint").agg(F.min(sort_key).alias("own"))
    )
    components = contract_to_stars(link_fingerprints(distinct_df, max_distance))
    members = distinct_df.join(
        components.toDF("fingerprint", "root"), "fingerprint", "left"
    )
    members = members.withColumn("root", F.coalesce("root", "fingerprint"))
    representatives = members.groupBy("root").agg(F.min("own").alias("leader"))
    return lookup(members, representatives, ["root"]).select("fingerprint", "leader")


def _fingerprints(texts: list[str], shingle_words: int) -> np.ndarray:
    bit_counts = np.zeros((len(texts), 64), np.int64)
    totals = np.zeros((len(texts), 1), np.int64)
    for row, text in enumerate(texts):
        words = text.encode().lower().split()
        width = min(shingle_words, len(words))
        shingles = map(b" ".join, zip(*(words[offset:] for offset in range(width))))
        hashes = map(xxhash.xxh64_digest, shingles, repeat(_SEED))
        while digests := b"".join(islice(hashes, _SHINGLES_AT_ONCE)):
            bit_counts[row] += to_bits(np.frombuffer(digests, ">u8")).sum(
                axis=0, dtype=np.uint16
            )
            totals[row] += len(digests) // 8
    return from_bits(2 * bit_counts > totals).view(np.int64)


@dataclass(frozen=True)
class _Grids:
    """Grids for one recursion level. Each level assigns the 64 bits to segments differently."""

    level: int
    segment_bits: int
    max_distance: int

    def embed(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return the popcount of each segment, one row per fingerprint."""
        permutation = np.argsort(
            scramble(np.arange(64, dtype=np.uint64) + 64 * self.level)
        )
        bits = to_bits(fingerprints)[:, permutation].view(np.int8)
        return sum(np.hsplit(bits, self.segment_bits))

    def place(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Assign each point to one cell per grid, nested within its parent cell."""
        num_groups = max(2 * self.max_distance, 1)
        axes = np.arange(64 // self.segment_bits, dtype=np.uint64)
        grid_groups = combinations(range(num_groups), num_groups - self.max_distance)
        axis_masks = np.array(
            [np.isin(axes % num_groups, groups) for groups in grid_groups]
        )
        strides = (axis_masks * scramble(axes + 64 * self.level + 1)).T
        salts = scramble(np.arange(len(axis_masks), dtype=np.uint64) << 32)
        for batch in batches:
            fingerprints = batch["fingerprint"].to_numpy()
            parent = batch["cell"].to_numpy().view(np.uint64)[:, None]
            cells = scramble(
                self.embed(fingerprints).astype(np.uint64) @ strides + salts + parent
            )
            columns = [
                cells.ravel().view(np.int64),
                fingerprints.repeat(len(axis_masks)),
            ]
            yield pa.record_batch(columns, ["cell", "fingerprint"])

    def link(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sweep each cell in popcount order and verify candidate pairs by Hamming distance."""
        for batch in batches:
            hashes = batch["members"].flatten().to_numpy().view(np.uint64)
            sweep_keys = batch["members"].value_parent_indices().to_numpy() * 128
            sweep_keys += np.bitwise_count(hashes)
            order = np.argsort(sweep_keys)
            hashes = hashes[order]
            sweep_keys = sweep_keys[order]
            points = self.embed(hashes)
            window_end = sweep_keys.searchsorted(
                sweep_keys + self.max_distance, "right"
            )
            vertices, node_ids = np.unique(hashes.view(np.int64), return_inverse=True)
            roots = np.arange(len(vertices))
            active = np.arange(len(hashes))
            for gap in range(1, int((window_end - active).max())):
                active = active[active + gap < window_end[active]]
                idx = active[roots[node_ids[active]] != roots[node_ids[active + gap]]]
                idx = idx[
                    np.abs(points[idx] - points[idx + gap]).sum(axis=1)
                    <= self.max_distance
                ]
                idx = idx[
                    np.bitwise_count(hashes[idx] ^ hashes[idx + gap])
                    <= self.max_distance
                ]
                roots = union_edges(roots, node_ids[idx], node_ids[idx + gap])
            children = np.flatnonzero(roots != np.arange(len(vertices)))
            yield pa.record_batch(
                [vertices[children], vertices[roots[children]]], ["high", "low"]
            )
