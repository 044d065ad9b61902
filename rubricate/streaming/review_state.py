"""Streaming jobs for the current state of review tasks and the derived workload counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rubricate.functions.rows import in_state
from rubricate.keys import ASSIGNMENT, EVENT_ORDER, TASK
from rubricate.operators.assignments import select_assignment_attributes
from rubricate.operators.events import get_latest_events
from rubricate.operators.roster import expand_by_assignment, distinct_students
from rubricate.operators.skew import last_per_key
from rubricate.sources import schemas
from rubricate.sources.tables import Tables
from rubricate.storage.stored_tables import COURSE_PARTITIONER, KeyedTable
from rubricate.streaming.job import StreamJob

_TASK_STATE_SCHEMA = (
    "course_id BIGINT, assignment_id BIGINT, assessor_id BIGINT, asset_id BIGINT, event_id BIGINT, "
    "user_id BIGINT, workflow_state STRING, event_time TIMESTAMP"
)


class ReviewState(StreamJob):
    """Tracks the latest event of every task that is not deleted.

    The state store retains deleted tasks, so an older event cannot restore one. Events without an
    assessor are deduplicated and written to ``quarantine``.
    """

    source = "review_events"

    def __init__(self, spark: SparkSession, base_dir: str):
        super().__init__(spark, base_dir)
        self.tasks = KeyedTable(
            spark, f"{base_dir}/tasks", _TASK_STATE_SCHEMA, TASK, COURSE_PARTITIONER
        )
        self.quarantine = KeyedTable(
            spark, f"{base_dir}/quarantine", schemas.TABLES[self.source], ["event_id"]
        )

    def changes(self, stream_df: DataFrame) -> DataFrame:
        keyed_df = stream_df.withColumn(
            "rejected_id", F.when(F.isnull("assessor_id"), F.col("event_id"))
        )
        return last_per_key(keyed_df, [*TASK, "rejected_id"], EVENT_ORDER)

    def apply(self, changes_df: DataFrame, version: int) -> None:
        is_rejected = F.isnotnull("rejected_id")
        with self.stored(changes_df) as events_df:
            self.quarantine.upsert(events_df.where(is_rejected), version)
            self.tasks.upsert(
                events_df.where(~is_rejected), version, remove_if=in_state("deleted")
            )

    def result(self) -> DataFrame:
        return self.tasks.read()


class WorkloadCounts(StreamJob):
    """Maintains the overview's assigned and completed counts per student and assignment.

    Each batch recomputes the counts of the affected reviewers, so reopened and deleted tasks lower
    them again. The roster in ``tables`` is joined only at read time, to add names and zero counts,
    so a student who is enrolled after their events have arrived still gets the right counts.
    """

    source = "review_events"

    def __init__(self, spark: SparkSession, base_dir: str, tables: Tables):
        super().__init__(spark, base_dir)
        roster_df = distinct_students(tables.course_users, "name")
        self.enrolled = expand_by_assignment(
            roster_df, select_assignment_attributes(tables.assignments)
        )
        self.tasks = KeyedTable(
            spark, f"{base_dir}/tasks", _TASK_STATE_SCHEMA, TASK, COURSE_PARTITIONER
        )
        self.counts = KeyedTable(
            spark,
            f"{base_dir}/counts",
            "course_id BIGINT, assignment_id BIGINT, user_id BIGINT, num_assigned BIGINT, "
            "num_completed BIGINT",
            [*ASSIGNMENT, "user_id"],
            COURSE_PARTITIONER,
        )

    def changes(self, stream_df: DataFrame) -> DataFrame:
        return get_latest_events(stream_df)

    def apply(self, changes_df: DataFrame, version: int) -> None:
        affected_keys_df = self.tasks.upsert(changes_df, version).select(
            *ASSIGNMENT, "assessor_id"
        )
        counts_df = (
            self.tasks.read(only=affected_keys_df)
            .groupBy(*ASSIGNMENT, F.col("assessor_id").alias("user_id"))
            .agg(
                F.count_if(~in_state("deleted")).alias("num_assigned"),
                F.count_if(in_state("completed")).alias("num_completed"),
            )
        )
        self.counts.upsert(counts_df, version)

    def result(self) -> DataFrame:
        workload_df = self.enrolled.join(self.counts.read(), self.counts.keys, "left")
        return workload_df.fillna(0, ["num_assigned", "num_completed"])
