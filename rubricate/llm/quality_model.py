"""A quality classifier for graded ratings: cumulative-link (proportional odds) regression.

A linear model over hashed text features scores each document, and ordered thresholds map the score
to grades: P(grade >= g) = sigmoid(score - threshold[g]). The model outputs an expected grade for
ranking, and the probability of reaching a given grade for filtering.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from rubricate.llm.arrays import changes, runs, scramble
from rubricate.llm.optimize import dot, minimize
from rubricate.llm.texts import Words, hash_spans, map_texts
from rubricate.storage.scratch import ScratchDirectory

_BUCKET_BITS = 18
BUCKETS = 1 << _BUCKET_BITS

_STEM_BYTES = range(4, 8)
_MAX_GRADES = 100
_BLOCK_BYTES = 1 << 22
# Approximate curvature of the per-row loss near the optimum. Only affects the iteration count.
_CURVATURE = 0.003


@dataclass(frozen=True)
class OrdinalModel:
    """A fitted model with one weight per hash bucket and ``thresholds`` between the ``grades``."""

    grades: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray

    def predict(self, text: Column, min_grade: int) -> Column:
        """Return a struct of ``expected_grade`` and ``tail_probability``, P(grade >= min_grade).

        Texts are never truncated. Null is treated as empty, and a text without words gets the
        lowest grade with probability 1. A model fitted on no ratings returns nulls.
        """
        result_type = "STRUCT<expected_grade: DOUBLE, tail_probability: DOUBLE>"
        if len(self.grades) == 0:
            return F.lit(None).cast(result_type)
        return map_texts(partial(self._predict, min_grade=min_grade), result_type, text)

    def _predict(self, texts: list[str], min_grade: int) -> list[tuple[float, float]]:
        row, column, value = feature_matrix(texts)
        score = np.bincount(row, value * self.weights[column], len(texts)).astype(float)
        score[np.bincount(row, minlength=len(texts)) == 0] = -np.inf
        p_above = _sigmoid(score[:, None] - self.thresholds)
        expected_grade = self.grades[0] + p_above @ np.diff(self.grades)
        tail_probs = np.pad(p_above, [(0, 0), (1, 1)], constant_values=[(0, 0), (1, 0)])
        return list(
            zip(expected_grade, tail_probs[:, self.grades.searchsorted(min_grade)])
        )


class _Block(NamedTuple):
    """A batch of sparse training rows: per-row level and nonzero count, then columns and values."""

    level: np.ndarray
    n_cells: np.ndarray
    column: np.ndarray
    value: np.ndarray


def fit(
    docs: DataFrame,
    ratings: DataFrame,
    max_rows: int = 20_000,
    ridge: float = 0.2,
    tolerance: float = 1e-3,
) -> OrdinalModel:
    """Fit on ``docs`` (``doc_id``, ``text``) and ``ratings`` (``doc_id``, integer ``grade``).

    At most ``max_rows`` ratings are sampled by hash. Executors hash the full texts, and only the
    sparse features are collected to the driver, where the model is optimized until the per-row
    improvement is below ``tolerance``. Ratings with nulls and exact duplicates are dropped.
    Conflicting grades for a document are all used. If several texts share an id, the last in code
    point order is used.
    """
    row_hash = F.xxhash64("doc_id", "grade")
    labels = (
        ratings.select("doc_id", "grade")
        .dropna()
        .distinct()
        .orderBy(row_hash)
        .limit(max_rows)
    )
    features = map_texts(
        _sparse_rows, "STRUCT<columns: BINARY, values: BINARY>", F.col("text")
    )
    with ScratchDirectory(docs.sparkSession) as scratch:
        texts = docs.select("doc_id", "text").join(F.broadcast(labels), "doc_id")
        texts = texts.groupBy("doc_id", "grade").agg(F.max("text").alias("text"))
        sample = scratch.keep(
            texts.select("doc_id", "grade", features.alias("features"))
        )
        grades = np.sort(
            np.ravel(sample.select("grade").distinct().take(_MAX_GRADES + 1)) * 1.0
        )
        if len(grades) > _MAX_GRADES:
            raise ValueError(f"grade has more than {_MAX_GRADES} values")
        if len(grades) < 2:
            return OrdinalModel(grades, np.empty(0), np.zeros(BUCKETS, np.float32))
        sorted_sample = sample.orderBy("doc_id", "grade").drop("doc_id")
        blocks = list(_blocks(sorted_sample.toLocalIterator(), grades))
    weights, thresholds = _maximize(blocks, len(grades), ridge, tolerance)
    return OrdinalModel(grades, thresholds, weights.astype(np.float32))


def feature_matrix(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sparse features as COO arrays of row, bucket and sqrt(feature count / word count)."""
    words = Words.of(texts)
    text_idx, bucket = _features(words)
    flat_idx = np.sort(text_idx * BUCKETS + bucket)
    starts, counts = runs(changes(flat_idx))
    row = flat_idx[starts] >> _BUCKET_BITS
    column = flat_idx[starts] & (BUCKETS - 1)
    return row, column, np.sqrt(counts / np.bincount(words.text)[row])


def _maximize(
    blocks: list[_Block], n_levels: int, ridge: float, tolerance: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and thresholds by penalized maximum likelihood.

    Features that are strongly associated with a grade are regularized less.
    """
    relevance = _evidence(blocks, n_levels)

    def get_thresholds(params: np.ndarray) -> np.ndarray:
        return np.append(
            params[BUCKETS], np.logaddexp(0, params[BUCKETS + 1 :])
        ).cumsum()

    def loss_and_grad(scaled_params: np.ndarray) -> tuple[float, np.ndarray]:
        params = scaled_params * scale
        weights = params[:BUCKETS]
        cuts = np.concatenate([[-np.inf], get_thresholds(params), [np.inf]])
        nll, cut_grad, weight_grad = _surprise(blocks, weights * relevance, cuts)
        step_grad = cut_grad[::-1].cumsum()[::-1] * np.append(
            1, _sigmoid(params[BUCKETS + 1 :])
        )
        grad = np.append(weight_grad * relevance + ridge * weights, step_grad)
        # Add 1 per row so that the tolerance stays per-row even as the loss approaches zero.
        return n_rows + nll + ridge / 2 * dot(weights, weights), grad * scale

    # Diagonal preconditioning lets common and rare features converge at the same rate.
    sum_squares = sum(
        np.bincount(block.column, block.value**2, BUCKETS) for block in blocks
    )
    n_rows = sum(len(block.level) for block in blocks)
    sum_squares = np.append(sum_squares * relevance**2, np.full(n_levels - 1, n_rows))
    scale = (ridge + _CURVATURE * sum_squares) ** -0.5
    best_params = minimize(loss_and_grad, np.zeros(len(scale)), tolerance) * scale
    return best_params[:BUCKETS] * relevance, get_thresholds(best_params)


def _evidence(blocks: list[_Block], n_levels: int) -> np.ndarray:
    """Return each bucket's maximum z-score across grades, squared and divided by the largest one.

    This down-weights the many buckets that correlate with a grade only by chance, which would
    otherwise cause overfitting and slow convergence.
    """
    level_counts = sum(np.bincount(block.level, minlength=n_levels) for block in blocks)
    doc_freq = sum(np.bincount(block.column, minlength=BUCKETS) for block in blocks)
    max_z = np.zeros(BUCKETS)
    for level, prior in enumerate(level_counts / level_counts.sum()):
        columns = (
            block.column[(block.level == level).repeat(block.n_cells)]
            for block in blocks
        )
        residual = (
            sum(np.bincount(cols, minlength=BUCKETS) for cols in columns)
            - doc_freq * prior
        )
        # Add 1 to the variance so a feature seen in two or three documents is not significant.
        max_z = np.maximum(
            max_z, residual / np.sqrt(doc_freq * prior * (1 - prior) + 1)
        )
    return max_z**2 / (max_z.max() or 1.0)


def _surprise(
    blocks: list[_Block], weights: np.ndarray, cuts: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the negative log-likelihood and its gradients for the thresholds and the weights."""
    nll = 0.0
    cut_grad = np.zeros(len(cuts))
    weight_grad = np.zeros(BUCKETS)
    for level, nnz, column, value in blocks:
        column = column.astype(np.intp)
        score = np.zeros(len(level))
        non_empty = nnz > 0
        starts = (nnz.cumsum() - nnz)[non_empty]
        score[non_empty] = np.add.reduceat(value * weights[column], starts)
        lower, upper = cuts[level], cuts[level + 1]
        p_at_least = _sigmoid(score - lower)
        p_above = _sigmoid(score - upper)
        gap_factor = -np.expm1(-np.maximum(upper - lower, 1e-12))
        nll += (np.logaddexp(0, lower - score) + np.logaddexp(0, score - upper)).sum()
        nll -= np.log(gap_factor).sum()
        cut_grad += np.bincount(level, 1 / gap_factor - p_at_least, len(cuts))
        cut_grad -= np.bincount(level + 1, 1 / gap_factor - 1 + p_above, len(cuts))
        weight_grad += np.bincount(
            column, value * (p_at_least + p_above - 1).repeat(nnz), BUCKETS
        )
    return nll, cut_grad[1:-1], weight_grad


def _blocks(rows: Iterable[Row], grades: np.ndarray) -> Iterator[_Block]:
    def build_block(batch: list[tuple]) -> _Block:
        batch_grades, columns, values = zip(*batch)
        entries = np.frombuffer(b"".join(columns), "i4"), np.frombuffer(
            b"".join(values), "f4"
        )
        nnz = np.array([len(row_columns) // 4 for row_columns in columns])
        return _Block(grades.searchsorted(batch_grades), nnz, *entries)

    buffer, n_bytes = [], 0
    for grade, (columns, values) in rows:
        buffer.append((grade, columns, values))
        n_bytes += len(columns) + len(values)
        if n_bytes >= _BLOCK_BYTES:
            yield build_block(buffer)
            buffer, n_bytes = [], 0
    if buffer:
        yield build_block(buffer)


def _features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and bucket of each word, stem, multi-byte gap and repeated word."""
    hashes = words.hashes()
    ends = words.starts + words.lengths
    bigrams = np.flatnonzero(words.text[1:] == words.text[:-1])
    gaps = words.starts[bigrams + 1] - ends[bigrams]
    before_gap = bigrams[gaps > 1]
    repeated = bigrams[hashes[bigrams + 1] == hashes[bigrams]]
    # An occasional doubled word is normal but many are not, so the feature encodes their fraction.
    text_idx = words.text[repeated]
    repeat_bin = (
        10 * np.bincount(text_idx)[text_idx] // np.bincount(words.text)[text_idx]
    )
    groups = [
        (words.text, hashes),
        (
            words.text[before_gap],
            hash_spans(words.data, ends[before_gap], gaps[gaps > 1]),
        ),
        (text_idx, np.minimum(repeat_bin, 5).astype(np.uint64)),
    ]
    for size in _STEM_BYTES:
        # Short words also act as their own first stem, so no word relies on a single bucket,
        # which may have hash collisions.
        stemmed = np.flatnonzero((words.lengths > size) | (size == _STEM_BYTES[0]))
        lengths = np.minimum(words.lengths[stemmed], size)
        groups.append(
            (
                words.text[stemmed],
                hash_spans(words.data, words.starts[stemmed], lengths),
            )
        )
    buckets = [
        scramble(keys + salt) >> (64 - _BUCKET_BITS)
        for salt, (_, keys) in enumerate(groups)
    ]
    return np.concatenate([idx for idx, _ in groups]), np.concatenate(buckets).view(
        np.int64
    )


def _sparse_rows(texts: list[str]) -> list[tuple[bytes, bytes]]:
    row, column, value = feature_matrix(texts)
    row_offsets = row.searchsorted(np.arange(1, len(texts)))
    rows = zip(
        np.split(column.astype("i4"), row_offsets),
        np.split(value.astype("f4"), row_offsets),
    )
    return [(columns.tobytes(), values.tobytes()) for columns, values in rows]


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2
