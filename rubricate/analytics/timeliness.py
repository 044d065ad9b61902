"""When reviews get done, according to the change feed."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rubricate.functions.rows import in_state
from rubricate.functions.times import micros, micros_between, utc_date
from rubricate.keys import ASSIGNMENT, EVENT_ORDER, TASK
from rubricate.operators.assignments import with_deadline
from rubricate.operators.events import filter_task_events

# A sketch has 2 ** 14 buckets: at most about 8 KB, with a standard error below 1%.
_SKETCH_PRECISION = 14


def deadline_credit(events: DataFrame, assignments: DataFrame) -> DataFrame:
    """Per reviewer and assignment: the tasks owed at the deadline, as on time, late or missed."""
    in_time = F.col("event_time") <= F.col("due_at")
    order_in_time = F.when(in_time, F.struct(*EVENT_ORDER))
    tasks = (
        with_deadline(filter_task_events(events), assignments)
        .where(F.isnotnull("due_at"))
        .groupBy(*TASK)
        .agg(
            F.max_by("workflow_state", order_in_time).alias("state"),
            F.bool_or(~in_time & in_state("completed")).alias("completed_later"),
        )
    )
    on_time = F.col("state") == "completed"
    later = F.col("completed_later")
    return (
        tasks.where(F.col("state") != "deleted")
        .groupBy(*ASSIGNMENT, "assessor_id")
        .agg(
            F.count("*").alias("owed"),
            F.count_if(on_time).alias("on_time"),
            F.count_if(~on_time & later).alias("late"),
            F.count_if(~on_time & ~later).alias("missed"),
        )
    )


def completion_by_day(
    events: DataFrame, assignments: DataFrame, days: int = 7
) -> DataFrame:
    """Per assignment: its tasks completed by each of ``days`` before and after the deadline."""
    first_completion = F.min(F.when(in_state("completed"), F.col("event_time")))
    tasks = (
        filter_task_events(events)
        .groupBy(*TASK)
        .agg(first_completion.alias("completed_at"))
    )
    limits = [micros(timedelta(days=offset)) for offset in range(-days, days + 1)]
    curve = F.array(*[F.count_if(F.col("delay") <= limit) for limit in limits])
    return (
        with_deadline(tasks, assignments)
        .where(F.isnotnull("due_at"))
        .withColumn("delay", micros_between("due_at", "completed_at"))
        .groupBy(*ASSIGNMENT)
        .agg(F.count("*").alias("tasks"), curve.alias("curve"))
        .select("*", F.posexplode("curve").alias("pos", "completed"))
        .select(
            *ASSIGNMENT,
            (F.col("pos") - days).cast("long").alias("day_offset"),
            "tasks",
            "completed",
            (F.col("completed") / F.col("tasks")).alias("completion_rate"),
        )
    )


def daily_reviewer_sketches(events: DataFrame) -> DataFrame:
    """Per UTC ``day``: a HyperLogLog ``sketch`` of the people who completed a review."""
    return (
        filter_task_events(events)
        .where(in_state("completed"))
        .groupBy(utc_date("event_time").alias("day"))
        .agg(F.hll_sketch_agg("assessor_id", _SKETCH_PRECISION).alias("sketch"))
    )


def active_reviewers(sketches: DataFrame) -> DataFrame:
    """Estimated distinct reviewers per day, week, month and overall, from daily sketches alone."""
    periods = F.create_map(
        *(F.lit("day"), "day"),
        *(F.lit("week"), F.trunc("day", "week")),
        *(F.lit("month"), F.trunc("day", "month")),
        *(F.lit("all"), F.lit(None)),
    )
    return (
        sketches.select("*", F.explode(periods).alias("grain", "period"))
        .groupBy("grain", "period")
        .agg(
            F.coalesce("period", F.min("day")).alias("period_start"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("reviewers"),
        )
        .drop("period")
    )
