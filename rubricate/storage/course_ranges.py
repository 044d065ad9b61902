"""Parquet tables partitioned by course id range, so runs filtered by course scan few files."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rubricate.storage.stored_tables import RangePartitioner

COURSE_RANGE = "course_range"

_RANGE_WIDTH = 64


def write_by_course(
    df: DataFrame, path: str, course_id_column: str = "course_id"
) -> DataFrame:
    """Write a new table partitioned by course range and sorted by course, then read it back.

    Adaptive query execution splits large ranges across several tasks and coalesces small ones.
    """
    with_range_df = df.withColumn(
        COURSE_RANGE, RangePartitioner(course_id_column, _RANGE_WIDTH).number()
    )
    sorted_df = with_range_df.hint("rebalance", COURSE_RANGE).sortWithinPartitions(
        COURSE_RANGE, course_id_column
    )
    sorted_df.write.partitionBy(COURSE_RANGE).parquet(path)
    return (
        df.sparkSession.read.schema(with_range_df.schema)
        .parquet(path)
        .drop(COURSE_RANGE)
    )


def prune_course_partitions(
    df: DataFrame, id_ranges: Iterable[tuple[int, int]]
) -> DataFrame:
    """Prune partitions outside the inclusive ``id_ranges``, if partitioned by course range."""
    if COURSE_RANGE not in df.columns:
        return df
    partitioner = RangePartitioner(COURSE_RANGE, _RANGE_WIDTH)
    partition_ids = set().union(
        *(partitioner.numbers_between(*id_range) for id_range in id_ranges)
    )
    return df.where(F.col(COURSE_RANGE).isin(sorted(partition_ids)))
