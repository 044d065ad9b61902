"""Streaming jobs for review turnaround times and overdue review alerts."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rubricate.functions.rows import in_state
from rubricate.functions.times import later_by, micros, micros_between, period_start
from rubricate.keys import EVENT_ORDER, TASK
from rubricate.operators.events import filter_task_events
from rubricate.operators.ordered import OrderedGroups
from rubricate.storage.stored_tables import COURSE_PARTITIONER, AppendTable, KeyedTable
from rubricate.streaming.job import StreamJob

MAX_TURNAROUND = timedelta(hours=720)
OVERDUE_THRESHOLD = timedelta(hours=168)

_DAY = timedelta(days=1)
_TASK_KEY_SCHEMA = (
    "course_id BIGINT, assignment_id BIGINT, assessor_id BIGINT, asset_id BIGINT"
)


class ReviewTurnaround(StreamJob):
    """Pairs each completion with the task's latest preceding assignment event.

    Events may arrive out of order, and a late reopening can shorten a stored turnaround, so each
    batch recomputes the pairs for its tasks. Later events never cause a pair to be deleted.
    """

    source = "review_events"

    def __init__(self, spark: SparkSession, base_dir: str):
        super().__init__(spark, base_dir)
        self.events = AppendTable(
            spark,
            f"{base_dir}/events",
            f"{_TASK_KEY_SCHEMA}, event_time TIMESTAMP, event_id BIGINT, workflow_state STRING",
            COURSE_PARTITIONER,
        )
        self.pairs = KeyedTable(
            spark,
            f"{base_dir}/pairs",
            f"event_id BIGINT, {_TASK_KEY_SCHEMA}, assigned_at TIMESTAMP, completed_at TIMESTAMP, "
            "turnaround_seconds BIGINT",
            ["course_id", "event_id"],
            COURSE_PARTITIONER,
        )

    def changes(self, stream_df: DataFrame) -> DataFrame:
        return filter_task_events(stream_df).where(in_state("assigned", "completed"))

    def apply(self, changes_df: DataFrame, version: int) -> None:
        affected_keys_df = self.events.append(changes_df, version).select(*TASK)
        self.pairs.upsert(
            compute_turnarounds(self.events.read(only=affected_keys_df)), version
        )

    def result(self) -> DataFrame:
        return self.pairs.read()


def compute_turnarounds(events_df: DataFrame) -> DataFrame:
    """Compute turnaround times for completions within ``MAX_TURNAROUND`` of an assignment event."""
    assigned_at = F.when(in_state("assigned"), F.col("event_time"))
    elapsed = micros_between("assigned_at", "event_time")
    return (
        OrderedGroups.of(events_df, TASK, EVENT_ORDER, distinct=True)
        .last_before("assigned_at", assigned_at)
        .where(in_state("completed") & (elapsed <= micros(MAX_TURNAROUND)))
        .rows()
        .select(
            "event_id",
            *TASK,
            "assigned_at",
            F.col("event_time").alias("completed_at"),
            F.floor(elapsed / micros(timedelta(seconds=1))).alias("turnaround_seconds"),
        )
    )


class OverdueReviews(StreamJob):
    """Alerts on each task that is neither completed nor deleted within ``OVERDUE_THRESHOLD``.

    The clock is the maximum event_time seen so far, so a task can become overdue without a new
    event of its own. An on-time completion that arrives late retracts the alert.
    """

    source = "review_events"

    def __init__(self, spark: SparkSession, base_dir: str):
        super().__init__(spark, base_dir)
        alert_schema = f"{_TASK_KEY_SCHEMA}, assigned_at TIMESTAMP, overdue_at TIMESTAMP, resolved_at TIMESTAMP"
        timer_schema = f"{alert_schema}, seen_at TIMESTAMP"
        self.timers = KeyedTable(
            spark, f"{base_dir}/timers", timer_schema, TASK, COURSE_PARTITIONER
        )
        # Index of the days on which each course has timers due, so a batch reads only those courses.
        self.calendar = KeyedTable(
            spark,
            f"{base_dir}/calendar",
            "course_id BIGINT, day BIGINT",
            ["course_id", "day"],
        )
        self.clock = KeyedTable(
            spark, f"{base_dir}/clock", "batch BIGINT, time BIGINT", ["batch"]
        )
        self.alerts = KeyedTable(
            spark, f"{base_dir}/alerts", alert_schema, TASK, COURSE_PARTITIONER
        )

    def changes(self, stream_df: DataFrame) -> DataFrame:
        def min_event_time(*states: str) -> Column:
            return F.min(F.when(in_state(*states), F.col("event_time")))

        tasks_df = stream_df.groupBy(*TASK).agg(
            min_event_time("assigned").alias("assigned_at"),
            min_event_time("completed", "deleted").alias("resolved_at"),
            F.max("event_time").alias("seen_at"),
        )
        return tasks_df.withColumn(
            "overdue_at", later_by("assigned_at", OVERDUE_THRESHOLD)
        )

    def apply(self, changes_df: DataFrame, version: int) -> None:
        # Events without an assessor belong to no task, but they still advance the clock.
        is_on_time = F.coalesce(
            F.col("resolved_at") <= F.col("overdue_at"), F.lit(False)
        )
        needs_no_timer = F.isnull("assessor_id") | F.isnull("overdue_at") | is_on_time
        with self.stored(changes_df) as batch_df:
            prev_time, now = self._advance_clock(batch_df, version)
            # A task first assigned after all earlier events has no timer or alert to retract.
            may_have_timer = F.isnotnull("assessor_id") & (
                F.unix_micros("assigned_at") <= prev_time
            )
            timer_updates_df = batch_df.where(~needs_no_timer | may_have_timer)
            changed_df = self.timers.upsert(
                timer_updates_df, version, remove_if=needs_no_timer
            )

        deadline = F.unix_micros("overdue_at")
        day = F.unix_micros(period_start("overdue_at", _DAY)).alias("day")
        self.calendar.upsert(
            changed_df.select("course_id", day).dropna().distinct(), version
        )
        overlaps_batch = (F.col("day") + micros(_DAY) > prev_time) & (
            F.col("day") < now
        )
        timers_df = self.timers.read(
            only=self.calendar.read().where(overlaps_batch).select("course_id")
        )
        expired_df = timers_df.where((deadline >= prev_time) & (deadline < now))
        revised_df = changed_df.where(
            F.isnotnull("assessor_id") & (deadline < prev_time)
        )
        self.alerts.upsert(
            expired_df.unionByName(revised_df), version, remove_if=is_on_time
        )

    def result(self) -> DataFrame:
        return self.alerts.read()

    def _advance_clock(self, batch_df: DataFrame, version: int) -> tuple[int, int]:
        """Record the batch's max event time; return the clock before and after, in microseconds."""
        max_event_time = F.max(F.unix_micros("seen_at")).alias("time")
        self.clock.upsert(
            batch_df.agg(F.lit(version).alias("batch"), max_event_time), version
        )
        clock_times = [
            F.coalesce(
                F.max(F.when(F.col("batch") <= as_of, F.col("time"))), F.lit(-(2**63))
            )
            for as_of in (version - 1, version)
        ]
        return tuple(self.clock.read().agg(*clock_times).first())
