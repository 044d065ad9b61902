"""Tests for streaming jobs with out-of-order data, duplicate delivery, failures and replays."""

import inspect
import random
from datetime import UTC
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from rubricate.plans.statements import load_statement
from rubricate.session import STATE_STORE_PROVIDER_KEY
from rubricate.sources.tables import Tables
from rubricate.storage.stored_tables import COURSE_PARTITIONER
from rubricate.streaming.activity import HourlyActivity, ReviewerSittings
from rubricate.streaming.assessments import PeerGrades, ScoreAlerts
from rubricate.streaming.deadlines import OverdueReviews, ReviewTurnaround
from rubricate.streaming.job import StreamJob
from rubricate.streaming.pages import PageIngest
from rubricate.streaming.review_state import ReviewState, WorkloadCounts
from tests.builders import (
    make_assessment,
    make_timestamp,
    event,
    make_fetch,
    page,
    make_course_tables,
    student,
    values,
    write_rows,
)
from tests.comparison import assert_matches_sql
from tests.odd_rows import make_edge_case_tables

STREAMS = {
    "stream_page_ingest": PageIngest,
    "stream_review_state": ReviewState,
    "stream_workload_counts": WorkloadCounts,
    "stream_hourly_activity": HourlyActivity,
    "stream_reviewer_sittings": ReviewerSittings,
    "stream_review_turnaround": ReviewTurnaround,
    "stream_overdue_reviews": OverdueReviews,
    "stream_score_alerts": ScoreAlerts,
    "stream_peer_grades": PeerGrades,
}


def deliver_batch(job: StreamJob, *rows: dict) -> StreamJob:
    """Write the rows to a new file in the job's input directory and process all available data."""
    input_dir = Path(job.folder, "inbox")
    write_rows(
        input_dir / f"{len(list(input_dir.glob('*')))}.parquet", job.source, list(rows)
    )
    return job.catch_up(str(input_dir))


@pytest.mark.parametrize("name", STREAMS)
def test_matches_sql_with_out_of_order_input_and_replayed_batch(
    spark, make_dir, tmp_path, monkeypatch, name
):
    tables = make_edge_case_tables(seed=2)
    data_dir = make_dir(**tables)
    job_cls = STREAMS[name]
    static_args = [Tables.read(spark, data_dir)] * (
        "tables" in inspect.signature(job_cls).parameters
    )
    rows = random.Random(0).sample(tables[job_cls.source], len(tables[job_cls.source]))
    job = deliver_batch(job_cls(spark, str(tmp_path), *static_args), *rows[0::3])

    def apply_then_fail(changes, version):
        job_cls.apply(job, changes, version)
        raise RuntimeError("stopped before Spark could record the batch")

    monkeypatch.setattr(job, "apply", apply_then_fail)
    with pytest.raises(StreamingQueryException, match="stopped before"):
        deliver_batch(job, *rows[1::3])

    restarted_job = deliver_batch(
        job_cls(spark, str(tmp_path), *static_args), *rows[2::3], *rows[:10]
    )
    assert_matches_sql(
        restarted_job.result().drop("body").toArrow(), load_statement(name), data_dir
    )


def test_stale_event_does_not_restore_deleted_task(spark, tmp_path):
    null_assessor_event = event(3, "assigned", make_timestamp(hours=0), assessor=None)
    job = deliver_batch(
        ReviewState(spark, str(tmp_path)),
        event(2, "deleted", make_timestamp(hours=2)),
        null_assessor_event,
    )
    deliver_batch(
        job, event(1, "completed", make_timestamp(hours=1)), null_assessor_event
    )
    assert values(job.result()) == []
    assert values(job.quarantine.read(), "event_id") == [(3,)]


def test_late_completion_merges_two_sessions(spark, tmp_path):
    job = ReviewerSittings(spark, str(tmp_path))
    deliver_batch(
        job,
        event(1, "completed", make_timestamp(minutes=0)),
        event(3, "completed", make_timestamp(minutes=60)),
    )
    assert values(job.result(), "completions") == [(1,), (1,)]
    deliver_batch(job, event(2, "completed", make_timestamp(minutes=30)))
    assert values(job.result(), "completions", "rushed") == [(3, False)]


def test_late_reassignment_resets_turnaround_start(spark, tmp_path):
    job = ReviewTurnaround(spark, str(tmp_path))
    deliver_batch(
        job,
        event(1, "assigned", make_timestamp(seconds=0)),
        event(3, "completed", make_timestamp(seconds=100)),
    )
    assert values(job.result(), "turnaround_seconds") == [(100,)]
    deliver_batch(job, event(2, "assigned", make_timestamp(seconds=59.5)))
    assert values(job.result(), "turnaround_seconds") == [(40,)]


def test_overdue_alert_fires_on_event_time_and_on_time_completion_retracts_it(
    spark, tmp_path
):
    job = OverdueReviews(spark, str(tmp_path))
    deliver_batch(
        job,
        event(1, "assigned", make_timestamp(hours=0)),
        event(2, "deleted", make_timestamp(hours=168), assessor=9),
    )
    assert values(job.result()) == []
    deliver_batch(job, event(3, "assigned", make_timestamp(hours=169), assessor=None))
    [(overdue_at,)] = values(job.result(), "overdue_at")
    assert overdue_at.astimezone(UTC) == make_timestamp(hours=168)
    deliver_batch(job, event(4, "completed", make_timestamp(hours=168)))
    assert values(job.result()) == []


def test_revision_with_null_score_retracts_grade(spark, make_dir, tmp_path):
    job = PeerGrades(
        spark, str(tmp_path), Tables.read(spark, make_dir(**make_course_tables()))
    )
    deliver_batch(job, page(make_assessment(1, 2, 7.0), page_id=2))
    deliver_batch(job, page(make_assessment(1, 2, 3.0), page_id=1))
    assert values(job.result(), "mean_score") == [(7.0,)]
    deliver_batch(job, page(make_assessment(1, 2, None), page_id=3))
    assert values(job.result()) == []


def test_later_batches_do_not_rescan_static_tables(spark, make_dir, tmp_path):
    data_dir = make_dir(**make_course_tables())
    job = PeerGrades(spark, str(tmp_path), Tables.read(spark, data_dir))
    deliver_batch(job, page(make_assessment(1, 2, 7.0), page_id=1))
    for table in ("peer_reviews", "assignments", "rubrics"):
        # Corrupt the file so that any further scan of the table fails.
        Path(data_dir, f"{table}.parquet").write_text("unreadable")
    deliver_batch(job, page(make_assessment(1, 2, 9.0), page_id=2))
    assert values(job.result(), "ratings", "mean_score") == [(1, 9.0)]


def test_workload_counts_include_events_before_enrollment(spark, make_dir, tmp_path):
    def make_job_with_roster(*user_ids: int) -> WorkloadCounts:
        data_dir = make_dir(
            **make_course_tables(
                course_users=[student(user_id) for user_id in user_ids]
            )
        )
        return WorkloadCounts(spark, str(tmp_path), Tables.read(spark, data_dir))

    columns = ("user_id", "num_assigned", "num_completed")
    job = deliver_batch(
        make_job_with_roster(1),
        event(1, "completed", make_timestamp(hours=1), assessor=5),
    )
    assert values(job.result(), *columns) == [(1, 0, 0)]
    assert values(make_job_with_roster(1, 5, 6).result(), *columns) == [
        (1, 0, 0),
        (5, 1, 1),
        (6, 0, 0),
    ]


def test_failed_or_stale_fetches_do_not_overwrite_valid_response(spark, tmp_path):
    failed_fetch = make_fetch(3, "users", None, status=500)
    job = deliver_batch(
        PageIngest(spark, str(tmp_path)),
        make_fetch(2, "users", "[{}, {}]"),
        failed_fetch,
    )
    deliver_batch(job, make_fetch(1, "users", "[]"), failed_fetch)
    assert values(job.result(), "fetch_id", "records", "body") == [(2, 2, "[{}, {}]")]
    assert values(job.quarantine.read(), "fetch_id", "problem") == [(3, "failed")]


def make_assigned_tasks_per_range(ranges: int, people: int) -> list[dict]:
    """Build one "assigned" event per assessor for one course in each range partition."""
    return [
        event(
            range_idx * people + assessor_id,
            "assigned",
            make_timestamp(hours=0),
            assessor_id,
            course_id=range_idx * COURSE_PARTITIONER.width + 1,
        )
        for range_idx in range(ranges)
        for assessor_id in range(people)
    ]


def test_batch_write_avoids_small_files(spark, make_dir, tmp_path):
    job = WorkloadCounts(
        spark, str(tmp_path), Tables.read(spark, make_dir(**make_course_tables()))
    )
    deliver_batch(job, *make_assigned_tasks_per_range(ranges=10, people=30))
    assert values(job.result(), "user_id", "num_assigned") == [
        (user_id, 1) for user_id in (1, 2, 3, 4)
    ]
    assert 10 <= len(list(tmp_path.glob("tasks/**/*.parquet"))) <= 12


def test_state_store_defaults_to_rocksdb(spark, configure, tmp_path):
    configure({STATE_STORE_PROVIDER_KEY: spark.conf.get(STATE_STORE_PROVIDER_KEY)})
    spark.conf.unset(STATE_STORE_PROVIDER_KEY)
    deliver_batch(
        ReviewState(spark, str(tmp_path)), event(1, "assigned", make_timestamp(hours=0))
    )
    assert (
        "RocksDBStateStoreProvider" in (tmp_path / "checkpoint/offsets/0").read_text()
    )
    assert spark.conf.get(STATE_STORE_PROVIDER_KEY, None) is None


def test_timer_write_avoids_small_files(spark, tmp_path):
    post_deadline_event = event(-1, "assigned", make_timestamp(days=8), assessor=None)
    job = OverdueReviews(spark, str(tmp_path))
    deliver_batch(
        job, *make_assigned_tasks_per_range(ranges=10, people=30), post_deadline_event
    )
    assert job.result().count() == 300
    assert 10 <= len(list(tmp_path.glob("timers/**/*.parquet"))) <= 12


def test_task_that_never_needed_timer_writes_no_tombstone(spark, tmp_path):
    job = deliver_batch(
        OverdueReviews(spark, str(tmp_path)),
        event(1, "assigned", make_timestamp(hours=0)),
    )
    deliver_batch(
        job,
        event(2, "completed", make_timestamp(hours=1)),
        event(3, "assigned", make_timestamp(hours=1), assessor=3),
        event(4, "completed", make_timestamp(hours=2), assessor=3),
        event(5, "assigned", make_timestamp(hours=1), assessor=4),
        event(6, "completed", make_timestamp(days=9), assessor=5),
    )
    assert values(job.result(), "assessor_id") == [(4,)]
    assert values(job.timers.read_with_removed(), "assessor_id") == [(1,), (4,)]
