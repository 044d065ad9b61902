"""Joins and aggregations that handle data skew from hot keys."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rubricate.session import max_group_rows, max_model_rows, shuffle_partitions
from rubricate.storage.scratch import materialize

MAX_BROADCAST_KEYS = 50_000

# A DataFrame and its join keys.
KeyedRows = tuple[DataFrame, Sequence[str]]

_BUCKETS_PER_TASK = 64
_SALTS_PER_TASK = 16
_MIN_HOT_KEY_ROWS = 1000
_CACHED_PARTITIONS_PER_CORE = 4


def lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Equi-join ``df`` to ``lookup_df`` so that adaptive execution can split skewed partitions.

    Spark splits a skewed join partition only if both sides come directly from a shuffle and no
    later step relies on the join's partitioning. That rules out the most common case, a table
    joined to its own per-key totals. Adding the key hash as a join key leaves the result unchanged,
    but gives the join a partitioning that no adjacent step shares. No broadcast is forced.
    """
    key_hash = _key_hash(keys, dict(df.dtypes))
    left = df.withColumn("_route", key_hash)
    right = lookup_df.withColumn("_route", key_hash)
    return left.join(right, [*keys, "_route"], how).drop("_route")


@dataclass(frozen=True)
class KeyDistribution:
    """The distribution of a table's rows over ``keys``, used to salt skewed joins.

    Keys are hashed into ``buckets``, and ``ways`` maps each hot bucket (one with more rows than the
    average task) to its number of salts. This keeps the object's size independent of data volume.
    """

    keys: Sequence[str]
    types: Mapping[str, str]
    buckets: int
    ways: Mapping[int, int]

    @property
    def is_even(self) -> bool:
        return not self.ways

    def join(
        self, df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str
    ) -> DataFrame:
        """Join ``df``, a subset of the measured rows, to ``lookup_df``, salting any hot keys.

        ``on`` must include ``keys``. Without hot keys this is a plain join, whose partitioning
        later steps can reuse.
        """
        if self.is_even:
            return df.join(lookup_df, list(on), how)
        salted_df = self.deal(df, "_salt", F.hash(*df.columns))
        return salted_df.join(self.copy(lookup_df, "_salt"), [*on, "_salt"], how).drop(
            "_salt"
        )

    def deal(self, df: DataFrame, salt_col: str, salt_source: Column) -> DataFrame:
        """Add a salt: ``salt_source`` modulo the key's salt count, so 0 for non-skewed keys."""
        return df.withColumn(salt_col, F.pmod(salt_source, self._salts()).cast("int"))

    def copy(self, df: DataFrame, salt_col: str) -> DataFrame:
        """Replicate each row once per salt of its key."""
        return df.withColumn(
            salt_col, F.explode(F.sequence(F.lit(0), self._salts() - 1))
        )

    def bucket(self) -> Column:
        return F.pmod(_key_hash(self.keys, self.types), F.lit(self.buckets))

    def _salts(self) -> Column:
        salt_counts = F.expr(
            f"map({', '.join(f'{bucket}L, {n}' for bucket, n in self.ways.items())})"
        )
        return F.coalesce(F.try_element_at(salt_counts, self.bucket()), F.lit(1))


def measure_key_distributions(*sides: KeyedRows) -> list[KeyDistribution]:
    """Detect the hot keys of several tables in one job, which shuffles only a few counts per task.

    Adaptive execution measures compressed bytes, so it misses hot keys whose rows are narrow and
    compress well. The inputs are read eagerly, so pass scans or materialized tables.
    """
    spark = sides[0][0].sparkSession
    num_tasks = shuffle_partitions(spark)
    min_hot_rows = min(max_group_rows(spark), _MIN_HOT_KEY_ROWS)
    num_buckets = _BUCKETS_PER_TASK * num_tasks
    distributions = [
        KeyDistribution(keys, dict(df.dtypes), num_buckets, {}) for df, keys in sides
    ]
    bucket_codes: dict[DataFrame, list[Column]] = {}
    for side, (df, _) in enumerate(sides):
        bucket_codes.setdefault(df, []).append(
            distributions[side].bucket() * len(sides) + side
        )
    scans = [
        df.select(F.explode(F.array(*codes))) for df, codes in bucket_codes.items()
    ]
    counts_table = reduce(DataFrame.union, scans).groupBy("col").count().toArrow()
    counts = list(zip(*counts_table.to_pydict().values()))

    def compute_salt_counts(side: int) -> dict[int, int]:
        sizes = {
            code // len(sides): size
            for code, size in counts
            if code % len(sides) == side
        }
        rows_per_task = sum(sizes.values()) / num_tasks
        hot_buckets = sorted(
            bucket
            for bucket in sizes
            if sizes[bucket] > max(rows_per_task, min_hot_rows)
        )
        return {
            bucket: math.ceil(_SALTS_PER_TASK * sizes[bucket] / rows_per_task)
            for bucket in hot_buckets
        }

    return [
        replace(dist, ways=compute_salt_counts(side))
        for side, dist in enumerate(distributions)
    ]


def salted_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Like ``lookup``, but salt the hot keys detected by ``measure_key_distributions``."""
    [distribution] = measure_key_distributions((df, keys))
    return distribution.join(df, lookup_df, keys, how)


class CachedJoinInput:
    """A join input that is shuffled once and reused across iterative joins on the same ``keys``.

    Rows are cached in the join's partitioning and sort order, with hot keys salted, so each
    iteration shuffles only the other side. Pass a materialized table: partitions lost with an
    executor are recomputed from it.

    Task overhead recurs in every iteration, so the partition count is limited to what the number
    of cores or rows requires.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str]):
        [self._spread] = measure_key_distributions((df, keys))
        self._on = list(keys)
        if not self._spread.is_even:
            df = self._spread.deal(df, "_salt", F.hash(*df.columns))
            self._on.append("_salt")
        spark = df.sparkSession
        partitions_for_cores = (
            _CACHED_PARTITIONS_PER_CORE * spark.sparkContext.defaultParallelism
        )
        target_partitions = max(
            partitions_for_cores, math.ceil(df.count() / max(max_model_rows(spark), 1))
        )
        partitioned_df = df.repartition(
            min(shuffle_partitions(spark), target_partitions), *self._on
        )
        self.rows = partitioned_df.sortWithinPartitions(*self._on)

    def lookup(self, lookup_df: DataFrame) -> DataFrame:
        """Left-join the cached rows to ``lookup_df``. The result stays valid after unpersisting.

        Broadcasting is disabled, as it would collect ``lookup_df`` to the driver every iteration.
        """
        right = (
            lookup_df if self._spread.is_even else self._spread.copy(lookup_df, "_salt")
        )
        return self.rows.join(disable_broadcast(right), self._on, "left").drop("_salt")

    def __enter__(self) -> Self:
        # The planner only knows a cache's partitioning once the cache is populated.
        self.rows.persist().count()
        return self

    def __exit__(self, *_) -> None:
        self.rows.unpersist()


def prepare_join_keys(keys_df: DataFrame) -> DataFrame | None:
    """Evaluate keys for later joins: broadcast if small, materialized if large, None if empty."""
    collected_keys = keys_df.limit(MAX_BROADCAST_KEYS + 1).toArrow()
    if collected_keys.num_rows == 0:
        return None
    if collected_keys.num_rows > MAX_BROADCAST_KEYS:
        return materialize(keys_df)
    return F.broadcast(
        keys_df.sparkSession.createDataFrame(collected_keys, keys_df.schema)
    )


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join, regardless of Spark's size estimate for ``df``."""
    return df.hint("merge")


def last_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the last row by ``order`` for each key, using map-side partial aggregation.

    The ``order`` columns must be non-null, and rows that tie on them must be exact duplicates.
    """
    value_cols = [name for name in df.columns if name not in (*keys, *order)]
    if len(order) == 1:
        # Avoiding a struct lets Spark use hash instead of sort aggregation and prune unused columns.
        last_values = [
            F.max_by(name, order[0]).alias(name) for name in (*order, *value_cols)
        ]
        return df.groupBy(*keys).agg(*last_values)
    last_row = F.max(F.struct(*order, *value_cols)).alias("_last")
    return df.groupBy(*keys).agg(last_row).select(*keys, "_last.*")


def split_by_group_size(
    df: DataFrame, keys: Sequence[str], max_rows: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into groups of at most ``max_rows`` rows and oversized groups.

    The second result is None if no group is oversized. Group sizes are counted eagerly and both
    results re-read ``df``, so pass a scan or a materialized table.
    """
    return split_by_group_keys(
        df, keys, df.groupBy(*keys).count().where(F.col("count") > max_rows)
    )


def split_by_group_keys(
    df: DataFrame, keys: Sequence[str], large_groups: DataFrame
) -> tuple[DataFrame, DataFrame | None]:
    """Like ``split_by_group_size``, but take the oversized groups' keys from ``large_groups``."""
    group_key = F.struct(*keys)
    large_keys = prepare_join_keys(large_groups.select(group_key.alias("_crowded")))
    if large_keys is None:
        return df, None
    same_group = group_key == F.col("_crowded")
    return df.join(large_keys, same_group, "left_anti"), df.join(
        large_keys, same_group, "left_semi"
    )


def _key_hash(keys: Sequence[str], types: Mapping[str, str]) -> Column:
    """Hash ``keys`` after casting them to ``types``.

    Equal values of different types hash differently, so both join sides must use the same types.
    """
    return F.expr(
        f"xxhash64({', '.join(f'CAST({key} AS {types[key]})' for key in keys)})"
    )
