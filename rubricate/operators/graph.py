"""Connected components: in-memory for small graphs, and DataFrame-based for graphs of any size."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from rubricate.operators.skew import lookup
from rubricate.storage.scratch import IterationCheckpoint


def union_edges(root: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Add edges to a union-find forest where ``root`` maps each node to its tree's minimum node."""
    while np.any((src_root := root[src]) != (dst_root := root[dst])):
        np.minimum.at(
            root, np.maximum(src_root, dst_root), np.minimum(src_root, dst_root)
        )
        while np.any(root != root[root]):
            root = root[root]
    return root


def contract_to_stars(edges: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Rewire edges (``high`` > ``low``) until each connects a node to its component's minimum node.

    Each distinct value of ``keys`` is a separate graph. Uses the large-star and small-star steps of
    Kiveris et al. (2014), so the number of iterations is polylogarithmic in the component size,
    regardless of its diameter.
    """
    high = F.col("high")
    low = F.col("low")
    lowest = F.col("lowest")
    checkpoint = IterationCheckpoint(edges)
    while True:
        num_changed = _rewire_edges(
            checkpoint, keys, "low", high, F.coalesce(lowest, low)
        )
        num_changed += _rewire_edges(
            checkpoint, keys, "high", F.when(low == lowest, high).otherwise(low), lowest
        )
        if num_changed == 0:
            return checkpoint.rows


def _rewire_edges(
    checkpoint: IterationCheckpoint,
    keys: Sequence[str],
    join_col: str,
    high: Column,
    low: Column,
) -> int:
    """Set each edge's endpoints to ``high`` and ``low``, and return the number of changed edges.

    Both expressions can reference ``lowest``, the minimum neighbor below the ``join_col`` endpoint.
    """
    min_neighbors = checkpoint.rows.groupBy(*keys, "high").agg(F.min("low"))
    observation = Observation()
    checkpoint.advance(
        lookup(
            checkpoint.rows,
            min_neighbors.toDF(*keys, join_col, "lowest"),
            [*keys, join_col],
        )
        .groupBy(*keys, high.alias("high"), low.alias("low"))
        .agg(F.bool_or(low != F.col("low")).alias("moved"))
        .observe(observation, F.count_if("moved").alias("moved"))
        .drop("moved")
    )
    return observation.get["moved"]
