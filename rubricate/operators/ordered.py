"""Skew-tolerant window functions and medians.

A window sorts each group in a single task, so only small groups use a plain window. An oversized
group is range-partitioned into ordered slices instead: the window runs within each slice, and a
one-row summary per slice propagates totals and boundary values across slices.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from operator import add
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from rubricate.operators.skew import split_by_group_size
from rubricate.session import max_group_rows, shuffle_partitions
from rubricate.storage.scratch import materialize


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys`` and sorted by ``order``, which must be unique within a group."""

    keys: Sequence[str]
    order: Sequence[str]
    ordinary: DataFrame
    sliced: DataFrame | None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        *,
        distinct: bool = False
    ) -> Self:
        """Split ``df`` by group size and range-partition the oversized groups.

        ``df`` should be a scan or a materialized table. ``distinct`` drops duplicate rows; for
        small groups, this reuses the shuffle that the window already needs.
        """
        small_df, large_df = split_by_group_size(
            df, keys, max_group_rows(df.sparkSession)
        )
        if distinct:
            small_df = small_df.repartition(*keys).distinct()
        if large_df is not None:
            large_df = _slice(
                large_df.distinct() if distinct else large_df, keys, order
            )
        return cls(keys, order, small_df, large_df)

    def rows(self) -> DataFrame:
        """Return all rows, including the columns added so far."""
        if self.sliced is None:
            return self.ordinary
        return self.ordinary.unionByName(self.sliced.drop("_slice"))

    def where(self, condition: Column) -> Self:
        """Filter rows by ``condition`` before any subsequent window operations."""
        return self._each(lambda df: df.where(condition))

    def number(self, name: str) -> Self:
        """Add a 1-based row number within each group."""
        zero_based = self.sum_before(name, F.lit(1))
        return zero_based._each(lambda df: df.withColumn(name, F.col(name) + 1))

    def sum_before(self, name: str, value: Column) -> Self:
        """Add the running sum of ``value`` over the group's preceding rows (0 for the first)."""

        def running_sum(column: Column, window: WindowSpec) -> Column:
            return F.coalesce(
                F.sum(column).over(_preceding_rows_frame(window)), F.lit(0)
            )

        return self._scan(name, value, running_sum, F.sum(value), add)

    def total(self, name: str, value: Column) -> Self:
        """Add the sum of ``value`` over the whole group."""

        def group_sum(column: Column, window: WindowSpec) -> Column:
            frame = window.rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            )
            return F.sum(column).over(frame)

        return self._scan(
            name, value, group_sum, F.sum(value), lambda _, group_total: group_total
        )

    def last_before(self, name: str, value: Column) -> Self:
        """Add the last non-null ``value`` among the group's preceding rows."""

        def last_non_null(column: Column, window: WindowSpec) -> Column:
            return F.last(column, ignorenulls=True).over(_preceding_rows_frame(window))

        slice_agg = F.max_by(value, F.when(value.isNotNull(), F.struct(*self.order)))
        return self._scan(name, value, last_non_null, slice_agg, F.coalesce)

    def following(self, name: str, value: Column) -> Self:
        """Add the next row's ``value``, which must never be null; the last row gets null."""

        def lead(column: Column, window: WindowSpec) -> Column:
            return F.lead(column).over(window)

        return self._scan(
            name, value, lead, F.min_by(value, F.struct(*self.order)), F.coalesce
        )

    def _scan(
        self,
        name: str,
        value: Column,
        window_fn: Callable[[Column, WindowSpec], Column],
        slice_agg: Column,
        combine: Callable[[Column, Column], Column],
    ) -> Self:
        """Apply ``window_fn`` to rows and to per-slice aggregates, then ``combine`` the results."""
        group_window = Window.partitionBy(*self.keys).orderBy(*self.order)
        small_df = self.ordinary.withColumn(name, window_fn(value, group_window))
        if self.sliced is None:
            return replace(self, ordinary=small_df)

        slice_window = Window.partitionBy("_slice").orderBy(*self.order)
        cross_slice_window = Window.partitionBy("_slice.group").orderBy("_slice.number")
        carry_df = (
            self.sliced.groupBy("_slice")
            .agg(slice_agg.alias("_summary"))
            .select(
                "_slice",
                window_fn(F.col("_summary"), cross_slice_window).alias("_carried"),
            )
        )
        sliced_df = (
            self.sliced.join(carry_df, "_slice")
            .withColumn(
                name, combine(window_fn(value, slice_window), F.col("_carried"))
            )
            .drop("_carried")
        )
        return replace(self, ordinary=small_df, sliced=sliced_df)

    def _each(self, transform: Callable[[DataFrame], DataFrame]) -> Self:
        sliced_df = None if self.sliced is None else transform(self.sliced)
        return replace(self, ordinary=transform(self.ordinary), sliced=sliced_df)


def number_rows(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], name: str
) -> DataFrame:
    """Add column ``name`` with a 1-based row number within each group, sorted by ``order``."""
    return OrderedGroups.of(df, keys, order).number(name).rows()


def aggregate_with_median(
    df: DataFrame, keys: Sequence[str], value_col: str, *aggregates: Column
) -> DataFrame:
    """Group by ``keys`` and compute ``aggregates`` and the exact ``median`` of ``value_col``.

    ``df`` should be a scan or a materialized table, with no nulls in ``keys`` or ``value_col``.
    """
    small_df, large_df = split_by_group_size(df, keys, max_group_rows(df.sparkSession))
    small_stats = small_df.groupBy(*keys).agg(
        *aggregates, F.median(value_col).alias("median")
    )
    if large_df is None:
        return small_stats
    large_stats = large_df.groupBy(*keys).agg(*aggregates)
    return small_stats.unionByName(
        large_stats.join(_medians_by_rank(large_df, keys, value_col), list(keys))
    )


def _medians_by_rank(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute each group's median by averaging the one or two distinct values at its midpoint."""
    frequencies = materialize(df.groupBy(*keys, value_col).count())
    count = F.col("count")
    count_below = F.col("_below")
    ranked = OrderedGroups.of(frequencies, keys, [value_col]).sum_before(
        "_below", count
    )
    spans_midpoint = F.col("_size").between(2 * count_below, 2 * (count_below + count))
    middle_values = ranked.total("_size", count).where(spans_midpoint).rows()
    return middle_values.groupBy(*keys).agg(F.avg(value_col).alias("median"))


def _slice(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Range-partition groups into ordered slices, identified by ``_slice``.

    Range boundaries are sampled, so the result is materialized to give all readers the same slices.
    """
    slice_id = F.struct(
        F.struct(*keys).alias("group"), F.spark_partition_id().alias("number")
    )
    partitioned_df = df.repartitionByRange(
        shuffle_partitions(df.sparkSession), *keys, *order
    )
    return materialize(partitioned_df.withColumn("_slice", slice_id))


def _preceding_rows_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
