"""Review activity streams: hourly event counts per course, and reviewer sessions."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rubricate.functions.rows import in_state
from rubricate.functions.times import micros, micros_between, period_start
from rubricate.keys import REVIEWER
from rubricate.operators.events import filter_task_events
from rubricate.storage.stored_tables import COURSE_PARTITIONER, KeyedTable
from rubricate.streaming.job import StreamJob

LATENESS_THRESHOLD = timedelta(hours=1)
SESSION_GAP = timedelta(minutes=30)
RUSHED_PACE_THRESHOLD = timedelta(seconds=60)
MIN_RUSHED_COMPLETIONS = 3


class HourlyActivity(StreamJob):
    """Counts distinct events per course, UTC hour and state. Late events update their hour."""

    source = "review_events"

    def __init__(self, spark: SparkSession, base_dir: str):
        super().__init__(spark, base_dir)
        self.hours = KeyedTable(
            spark,
            f"{base_dir}/hours",
            "course_id BIGINT, hour_start TIMESTAMP, assigned BIGINT, completed BIGINT, "
            "deleted BIGINT, late_events BIGINT",
            ["course_id", "hour_start"],
            COURSE_PARTITIONER,
        )

    def changes(self, stream_df: DataFrame) -> DataFrame:
        is_late = micros_between("event_time", "sent_at") > micros(LATENESS_THRESHOLD)
        states = ("assigned", "completed", "deleted")
        return (
            stream_df.dropDuplicates(["event_id"])
            .withColumn("hour_start", period_start("event_time", timedelta(hours=1)))
            .groupBy(*self.hours.keys)
            .agg(
                *[F.count_if(in_state(state)).alias(state) for state in states],
                F.count_if(is_late).alias("late_events"),
            )
        )

    def apply(self, changes_df: DataFrame, version: int) -> None:
        self.hours.upsert(changes_df, version)

    def result(self) -> DataFrame:
        return self.hours.read()


class ReviewerSittings(StreamJob):
    """Sessionizes each reviewer's completions and flags rushed sessions.

    Spark's session windows close once the watermark passes. Here a completion may arrive weeks late
    and bridge two sessions, so new completions are merged with their reviewers' stored sessions.
    """

    source = "review_events"

    def __init__(self, spark: SparkSession, base_dir: str):
        super().__init__(spark, base_dir)
        self.sittings = KeyedTable(
            spark,
            f"{base_dir}/sittings",
            "course_id BIGINT, assessor_id BIGINT, started_at TIMESTAMP, ended_at TIMESTAMP, "
            "completions BIGINT, rushed BOOLEAN",
            [*REVIEWER, "started_at"],
            COURSE_PARTITIONER,
        )

    def changes(self, stream_df: DataFrame) -> DataFrame:
        return (
            filter_task_events(stream_df)
            .where(in_state("completed"))
            .dropDuplicates(["event_id"])
            .select(
                *REVIEWER,
                F.col("event_time").alias("started_at"),
                F.col("event_time").alias("ended_at"),
                F.lit(1).alias("completions"),
            )
        )

    def apply(self, changes_df: DataFrame, version: int) -> None:
        with self.stored(changes_df) as batch_df:
            reviewers_df = batch_df.select(*REVIEWER)
            intervals_df = (
                self.sittings.read(only=reviewers_df)
                .drop("rushed")
                .unionByName(batch_df)
            )
            self.sittings.replace_groups(
                reviewers_df, merge_activity_intervals(intervals_df), version
            )

    def result(self) -> DataFrame:
        return self.sittings.read()


def merge_activity_intervals(intervals_df: DataFrame) -> DataFrame:
    """Merge each reviewer's activity intervals that are at most ``SESSION_GAP`` apart.

    Intervals that start in the same time bucket of that length always merge, so they are
    pre-aggregated before the shuffle. The window then sees at most 48 rows per reviewer and day.
    """
    aggregations = [
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("completions").alias("completions"),
    ]
    window = Window.partitionBy(*REVIEWER).orderBy("started_at")
    max_prior_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    completions = F.col("completions")
    duration = micros_between("started_at", "ended_at")
    is_fast_paced = duration < micros(RUSHED_PACE_THRESHOLD) * (completions - 1)
    return (
        intervals_df.groupBy(
            *REVIEWER, period_start("started_at", SESSION_GAP).alias("period")
        )
        .agg(*aggregations)
        .withColumn(
            "after_gap",
            micros_between(max_prior_end, "started_at") > micros(SESSION_GAP),
        )
        .withColumn("sitting", F.count_if("after_gap").over(window))
        .groupBy(*REVIEWER, "sitting")
        .agg(*aggregations)
        .withColumn("rushed", (completions >= MIN_RUSHED_COMPLETIONS) & is_fast_paced)
        .drop("sitting")
    )
