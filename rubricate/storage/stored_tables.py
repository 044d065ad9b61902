"""Versioned Parquet tables with atomic commits.

A commit writes a new directory under ``data/`` and then an empty marker of the same name under
``commits/``. Readers only see directories that have a marker, so a job that fails midway leaves the
previous version intact. Commits are idempotent per version, which makes replayed micro-batches
safe. A table supports one writer at a time.

Rows are range-partitioned by an id, and key lookups read only the matching partitions. Every
``compact_after`` commits, the modified partitions are compacted into a snapshot. The cost of a
commit, lookup or compaction therefore scales with the changes, not the table's history. A writer
deletes its own superseded directories one compaction later, when no reader needs them.
"""

import math
import uuid
from collections import ChainMap
from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rubricate.operators.skew import last_per_key, lookup
from rubricate.storage.folders import Folder
from rubricate.storage.scratch import ScratchDirectory

REMOVED = "_removed"

_CHANGES = "changes"
_SNAPSHOT = "snapshot"
_RANGE = "range"
# Partition ids wrap around, so that sparse ids cannot create one directory each.
_MAX_RANGES = 256


class RangePartitioner(NamedTuple):
    """Partitions rows into ranges of ``width`` values of a non-null, immutable column."""

    column: str
    width: int

    def number(self) -> Column:
        return F.pmod(F.floor(F.col(self.column) / self.width), F.lit(_MAX_RANGES))

    def numbers_in(self, df: DataFrame) -> set[int]:
        """Return the ids of the partitions that the rows of ``df`` belong to."""
        return {
            partition_id
            for (partition_id,) in df.select(self.number()).distinct().collect()
        }

    def numbers_between(self, start: int, end: int) -> set[int]:
        """Return the ids of the partitions that cover ``start`` to ``end``, inclusive."""
        low, high = (math.floor(float(value) / self.width) for value in (start, end))
        return {index % _MAX_RANGES for index in range(low, high + 1)[:_MAX_RANGES]}


COURSE_PARTITIONER = RangePartitioner("course_id", 1024)


class Commit(NamedTuple):
    """A committed directory. Snapshots hold full partitions and sort after same-version changes."""

    version: int
    kind: str
    name: str


class VersionedTable:
    """Base class that manages a table's commit log, partitions and compaction."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        ranges: RangePartitioner | None = None,
        compact_after: int = 16,
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema)
        self.ranges = ranges
        self.compact_after = compact_after
        self._markers = Folder(spark, f"{path}/commits")
        self._written: set[Commit] = set()

    def commits(self) -> list[Commit]:
        """Return all commits, oldest first."""
        markers = ((name, *name.split("-")) for name in self._markers.names())
        return sorted(
            Commit(int(version), kind, name) for name, version, kind, _ in markers
        )

    def next_version(self) -> int:
        """Return the next version number, or 0 if the table has no commits."""
        return max((commit.version for commit in self.commits()), default=-1) + 1

    def unused_folders(self) -> list[str]:
        """List superseded and uncommitted directories for a retention job to delete."""
        committed = {commit.name for commit in self.commits()}
        data_dir = Folder(self.spark, f"{self.path}/data")
        orphaned = [
            f"{data_dir.path}/{name}"
            for name in data_dir.names()
            if name not in committed
        ]
        return orphaned + [path for _, path in self._superseded()]

    def _superseded(self) -> list[tuple[Commit, str]]:
        """List superseded directories, except the latest version's changes, which replays read."""
        snapshots, _ = self._current()
        live_paths = set(self._base(snapshots))
        superseded = []
        for commit in self.commits():
            if snapshots and commit.version < snapshots[-1].version:
                paths = set(self._parts(commit).values())
                stale_paths = (
                    paths - live_paths if paths & live_paths else [self._folder(commit)]
                )
                superseded += [(commit, path) for path in stale_paths]
        return superseded

    def _contents(
        self, partition_ids: Collection[int] | None, only: DataFrame | None
    ) -> DataFrame:
        """Return the rows a snapshot of the given partitions (all if None) would contain."""
        snapshots, changes = self._current()
        return self._scan(
            self._base(snapshots, partition_ids)
            + self._folders(changes, partition_ids),
            only,
        )

    def _lookup(self, only: DataFrame | None) -> DataFrame:
        if (
            only is None
            or self.ranges is None
            or self.ranges.column not in only.columns
        ):
            return self._contents(None, only)
        return self._contents(self.ranges.numbers_in(only), only)

    def _current(self) -> tuple[list[Commit], list[Commit]]:
        """Return all snapshots and the change commits since the latest snapshot."""
        snapshots, changes = [], []
        for commit in self.commits():
            if commit.kind == _SNAPSHOT:
                snapshots, changes = [*snapshots, commit], []
            else:
                changes.append(commit)
        return snapshots, changes

    def _commit_changes(self, df: DataFrame, version: int) -> DataFrame:
        committed = self._commit(df, version, _CHANGES)
        _, changes = self._current()
        if len(changes) >= self.compact_after:
            self._remove_own_superseded()
            modified_ids = {
                partition_id
                for commit in changes
                for partition_id in self._parts(commit)
            }
            self._commit(
                self._contents(modified_ids, None), changes[-1].version, _SNAPSHOT
            )
        return self._scan(self._folders([committed]))

    def _remove_own_superseded(self) -> None:
        for commit, path in self._superseded():
            if commit in self._written:
                if path == self._folder(commit):
                    Folder(self.spark, f"{self._markers.path}/{commit.name}").remove()
                    self._written.remove(commit)
                Folder(self.spark, path).remove()

    def _commit(self, df: DataFrame, version: int, kind: str) -> Commit:
        for existing in self.commits():
            if (existing.version, existing.kind) == (version, kind):
                # A replayed micro-batch must still be consumed, or its state is not saved.
                df.write.format("noop").mode("append").save()
                return existing
        commit = Commit(version, kind, f"{version:010d}-{kind}-{uuid.uuid4().hex}")
        df = df.select(*self.schema.names).to(self.schema)
        if self.ranges is None:
            df.write.parquet(f"{self._folder(commit)}/{_RANGE}=0")
        else:
            self._write_ranges(
                df.withColumn(_RANGE, self.ranges.number()), self._folder(commit)
            )
        self._markers.create_file(commit.name)
        self._written.add(commit)
        return commit

    def _write_ranges(self, df: DataFrame, path: str) -> None:
        """Shuffle by partition before writing, so tasks do not each write a file per partition.

        Rebalancing needs adaptive query execution, which Spark disables in stateful micro-batches.
        The fallback is ``repartitionByRange``, which samples its input, so the rows are
        materialized first to avoid computing them twice.
        """
        if df.sparkSession.conf.get("spark.sql.adaptive.enabled").lower() == "true":
            df.hint("rebalance", _RANGE).write.partitionBy(_RANGE).parquet(path)
            return
        with ScratchDirectory(self.spark) as scratch:
            sort_keys = [_RANGE, self.ranges.column, F.hash(*df.columns)]
            scratch.keep(df).repartitionByRange(*sort_keys).write.partitionBy(
                _RANGE
            ).parquet(path)

    def _parts(
        self, commit: Commit, partition_ids: Collection[int] | None = None
    ) -> dict[int, str]:
        """Map a commit's partition ids to their paths, optionally filtered to ``partition_ids``."""
        commit_dir = self._folder(commit)
        names = [
            name
            for name in Folder(self.spark, commit_dir).names()
            if name.startswith(_RANGE)
        ]
        paths = {int(name.split("=")[1]): f"{commit_dir}/{name}" for name in names}
        return {
            pid: path
            for pid, path in paths.items()
            if partition_ids is None or pid in partition_ids
        }

    def _folders(
        self, commits: list[Commit], partition_ids: Collection[int] | None = None
    ) -> list[str]:
        return [
            path
            for commit in commits
            for path in self._parts(commit, partition_ids).values()
        ]

    def _base(
        self, snapshots: list[Commit], partition_ids: Collection[int] | None = None
    ) -> list[str]:
        """Return each partition's path in the latest snapshot that contains it."""
        return list(
            ChainMap(
                *(self._parts(commit, partition_ids) for commit in reversed(snapshots))
            ).values()
        )

    def _scan(self, paths: Sequence[str], only: DataFrame | None = None) -> DataFrame:
        if not paths:
            return self.spark.createDataFrame([], self.schema).limit(0)
        df = self.spark.read.schema(self.schema).parquet(*paths)
        return (
            df
            if only is None
            else lookup(df, only.distinct(), only.columns, "left_semi")
        )

    def _folder(self, commit: Commit) -> str:
        return f"{self.path}/data/{commit.name}"


class AppendTable(VersionedTable):
    """An append-only table."""

    def append(self, df: DataFrame, version: int) -> DataFrame:
        """Commit ``df`` as ``version`` and return the rows stored for that version."""
        return self._commit_changes(df, version)

    def read(self, only: DataFrame | None = None) -> DataFrame:
        """Return the committed rows, optionally semi-joined with ``only`` on its columns."""
        return self._lookup(only)


class KeyedTable(VersionedTable):
    """A merge-on-read table with one row per key, where commit cost scales with the changed rows.

    Changes are appended and resolved at read time. Key comparison is null-safe.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        ranges: RangePartitioner | None = None,
        compact_after: int = 16,
    ):
        stored_schema = f"{schema}, {REMOVED} BOOLEAN, _version BIGINT"
        super().__init__(spark, path, stored_schema, ranges, compact_after)
        self.keys = list(keys)
        self.columns = self.schema.names[:-2]

    def initialize(self, df: DataFrame) -> None:
        """Write ``df`` as version 0, unless the table already has commits."""
        if not self.commits():
            self._commit(_add_commit_metadata(df, 0, F.lit(False)), 0, _SNAPSHOT)

    def upsert(
        self, df: DataFrame, version: int, remove_if: Column | None = None
    ) -> DataFrame:
        """Upsert ``df``, which must have one row per key, deleting rows that match ``remove_if``.

        Returns the committed rows, including the deleted ones.
        """
        is_removed = F.lit(False) if remove_if is None else remove_if.eqNullSafe(True)
        return self._commit_changes(
            _add_commit_metadata(df, version, is_removed), version
        ).select(*self.columns)

    def replace_groups(
        self, group_keys_df: DataFrame, df: DataFrame, version: int
    ) -> None:
        """Atomically replace all rows of the groups in ``group_keys_df`` with ``df``.

        The columns of ``group_keys_df`` must be a subset of the key columns.
        """
        existing_df = self.read(only=group_keys_df).withColumn("_new", F.lit(False))
        new_df = df.select(*self.columns, F.lit(True).alias("_new"))
        changes_df = last_per_key(existing_df.unionByName(new_df), self.keys, ["_new"])
        self.upsert(changes_df, version, remove_if=~F.col("_new"))

    def read(self, only: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally semi-joined with ``only`` on its key columns."""
        return self._lookup(only).where(~F.col(REMOVED)).select(*self.columns)

    def read_with_removed(self, only: DataFrame | None = None) -> DataFrame:
        """Like ``read``, but include tombstones: deleted keys, flagged, with their last values."""
        return self._lookup(only).select(*self.columns, REMOVED)

    def _contents(
        self, partition_ids: Collection[int] | None, only: DataFrame | None
    ) -> DataFrame:
        snapshots, commits = self._current()
        snapshot_paths = self._base(snapshots, partition_ids)
        change_paths = self._folders(commits, partition_ids)
        if not change_paths:
            return self._scan(snapshot_paths, only)
        latest_df = self._scan(change_paths, only)
        if len(commits) > 1:
            # A key has at most one row per commit, and a window lets Spark prune unused columns.
            row_num = F.row_number().over(
                Window.partitionBy(*self.keys).orderBy(F.desc("_version"))
            )
            latest_df = (
                latest_df.withColumn("_age", row_num)
                .where(F.col("_age") == 1)
                .drop("_age")
            )
        if not snapshot_paths:
            return latest_df
        join_key = F.struct(*self.keys)
        changed_keys_df = self._scan(change_paths).select(join_key.alias("_changed"))
        unchanged_df = self._scan(snapshot_paths, only).join(
            changed_keys_df, join_key == F.col("_changed"), "left_anti"
        )
        return unchanged_df.unionByName(latest_df)


def _add_commit_metadata(df: DataFrame, version: int, is_removed: Column) -> DataFrame:
    return df.withColumns({REMOVED: is_removed, "_version": F.lit(version)})
