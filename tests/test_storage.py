"""Tests for stored table fault tolerance and idempotency, and for checkpoint cleanup."""

import json
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from rubricate.sources.tables import Tables
from rubricate.storage.review_stores import ReviewListingStore, ReviewTaskStore
from rubricate.storage.scratch import IterationCheckpoint, get_checkpoint_dir
from rubricate.storage.stored_tables import AppendTable, KeyedTable, RangePartitioner
from tests.builders import make_timestamp, event, make_fetch, review, values

SCHEMA = "team INT, member INT, points INT"


@pytest.fixture
def table(spark, tmp_path) -> KeyedTable:
    return KeyedTable(spark, str(tmp_path), SCHEMA, ["team", "member"], compact_after=3)


@pytest.fixture
def rows(spark):
    return lambda *records: spark.createDataFrame(list(records), SCHEMA)


def test_upserts_and_deletes_across_compaction(table, rows):
    assert values(table.read()) == []
    table.initialize(rows((1, 1, 10), (1, None, 20), (2, 1, 30)))
    table.upsert(rows((1, None, 21), (2, 1, 0)), 1, remove_if=F.col("points") == 0)
    table.upsert(rows((1, None, 22), (3, 1, 40)), 2)
    assert values(table.read()) == [(1, None, 22), (1, 1, 10), (3, 1, 40)]
    assert table.unused_folders() == []

    table.upsert(rows((2, 1, 31)), 3)
    table.upsert(rows((1, 1, 0)), 4, remove_if=F.col("points") == 0)
    assert values(table.read()) == [(1, None, 22), (2, 1, 31), (3, 1, 40)]
    assert len(table.unused_folders()) == 3


def test_appends_across_compaction(spark, rows, tmp_path):
    append_table = AppendTable(spark, str(tmp_path), SCHEMA, compact_after=2)
    for version in (0, 1, 1, 2):
        assert values(append_table.append(rows((1, 1, version)), version)) == [
            (1, 1, version)
        ]
    assert values(append_table.read(), "points") == [(0,), (1,), (2,)]


def test_single_partition_change_does_not_scan_or_rewrite_other_partitions(
    spark, rows, tmp_path
):
    table = KeyedTable(
        spark,
        str(tmp_path),
        SCHEMA,
        ["team", "member"],
        RangePartitioner("team", 10),
        2,
    )
    table.initialize(rows((1, 1, 0), (11, 1, 0), (-21, 1, 0)))
    other_partition_files = set(tmp_path.glob("data/*/range=1/*.parquet"))
    file_counts = []
    for version in range(1, 11):
        changed_df = table.upsert(rows((1, 1, version)), version)
        file_counts.append(len(list(tmp_path.rglob("*"))))
    pruned_df = table.read(only=changed_df.select("team"))
    assert values(pruned_df) == [(1, 1, 10)]
    assert all("/range=0/" in file for file in pruned_df.inputFiles())
    assert (
        set(tmp_path.glob("data/*/range=1/*.parquet")) == other_partition_files != set()
    )
    assert values(table.read()) == [(-21, 1, 0), (1, 1, 10), (11, 1, 0)]
    assert file_counts[9] == file_counts[7] == file_counts[5]


def test_writer_does_not_delete_files_from_previous_writers(spark, rows, tmp_path):
    for version in range(4):
        AppendTable(spark, str(tmp_path), SCHEMA, compact_after=1).append(
            rows((1, 1, 1)), version
        )
    assert len(list(tmp_path.glob("data/*"))) == 8


def test_version_is_committed_only_once(table, rows):
    table.upsert(rows((1, 1, 10)), 1)
    assert values(table.upsert(rows((1, 1, 99)), 1)) == [(1, 1, 10)]
    assert values(table.read()) == [(1, 1, 10)]


def test_failed_commit_preserves_previous_version(table, rows):
    table.initialize(rows((1, 1, 10)))
    failing_expr = F.when(F.col("team") == 2, F.raise_error("stopped")).otherwise(
        F.col("points")
    )
    with pytest.raises(SparkRuntimeException):
        table.upsert(rows((1, 1, 11), (2, 1, 20)).withColumn("points", failing_expr), 1)
    assert values(table.read()) == [(1, 1, 10)]
    assert table.next_version() == 1


def test_refetch_replaces_all_reviews_for_assignment(spark, make_dir, tmp_path):
    existing_reviews = [
        review(1, 2, assignment_id=assignment_id)
        for assignment_id in (10, 10, 11, 12, 13)
    ]
    body = json.dumps([{"user_id": 7}])
    fetches = [
        make_fetch(1, "peer_reviews", body, assignment_id=10),
        make_fetch(2, "peer_reviews", "[]", assignment_id=11),
        make_fetch(3, "peer_reviews", body, assignment_id=12, page_no=2),
        make_fetch(4, "peer_reviews", body, assignment_id=14),
    ]
    tables = Tables.read(
        spark, make_dir(peer_reviews=existing_reviews, api_pages=fetches)
    )
    store = ReviewListingStore(spark, str(tmp_path))
    store.initialize(tables.peer_reviews)
    for _ in range(2):
        store.refresh(tables.api_pages)
        assert values(store.table.read(), "assignment_id", "user_id", "refreshed") == [
            (10, 7, True),
            (12, 2, False),
            (13, 2, False),
            (14, 7, True),
        ]
    assert values(store.skipped.read(), "version", "assignment_id") == [
        (1, 12),
        (2, 12),
    ]


def test_merge_is_idempotent_and_ignores_stale_events(spark, make_dir, tmp_path):
    existing_reviews = [review(assessor, 2, "assigned") for assessor in (1, 3, 4, None)]
    feed = [
        event(1, "completed", make_timestamp(hours=0), assessor=1),
        event(2, "completed", make_timestamp(hours=1), assessor=3),
        event(3, "deleted", make_timestamp(hours=2), assessor=4),
        event(4, "assigned", make_timestamp(hours=-1), assessor=5),
        event(5, "assigned", make_timestamp(hours=1), assessor=None),
    ]
    late_event = event(6, "completed", make_timestamp(hours=1), assessor=4)
    store = ReviewTaskStore(spark, str(tmp_path))
    store.initialize(
        Tables.read(spark, make_dir(peer_reviews=existing_reviews)).peer_reviews
    )
    for events in (feed, feed + feed, [late_event]):
        store.merge(Tables.read(spark, make_dir(review_events=events)).review_events)
        assert values(
            store.table.read(), "assessor_id", "workflow_state", "origin"
        ) == [
            (1, "assigned", "kept"),
            (3, "completed", "updated"),
            (5, "assigned", "inserted"),
        ]
    assert values(store.rejected_reviews.read(), "seq") == [(4,)]
    assert values(store.rejected_events.read(), "event_id") == [(5,)]


def test_iteration_checkpoint_deletes_only_its_own_old_checkpoints(
    spark, configure, tmp_path
):
    configure({"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"})
    configure({"spark.checkpoint.dir": str(tmp_path)})
    (tmp_path / "not ours").mkdir()
    checkpoint = IterationCheckpoint(spark.range(1))
    for _ in range(3):
        checkpoint.advance(checkpoint.rows.withColumn("id", F.col("id") + 1))
    assert values(checkpoint.rows) == [(3,)]
    assert len(list(Path(tmp_path).iterdir())) == 2


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_local_session_sets_permissions_without_subprocess(spark, tmp_path):
    hadoop_fs = spark._jvm.org.apache.hadoop.fs
    local_fs = hadoop_fs.FileSystem.getLocal(spark._jsc.hadoopConfiguration())
    has_native_library = (
        spark._jvm.org.apache.hadoop.util.NativeCodeLoader.isNativeCodeLoaded()
    )
    assert (
        has_native_library
        or local_fs.getClass().getName() == "LocalFileSystemWithoutChmod"
    )
    for mode in ("750", "1777"):
        local_fs.setPermission(
            hadoop_fs.Path(str(tmp_path)), hadoop_fs.permission.FsPermission(mode)
        )
        assert tmp_path.stat().st_mode & 0o7777 == int(mode, 8)
