"""Process the review task change feed. Events may be late, out of order or duplicated."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rubricate.functions.rows import in_state
from rubricate.keys import ASSIGNMENT, EVENT_ORDER, TASK
from rubricate.operators.ordered import OrderedGroups
from rubricate.operators.skew import last_per_key, lookup


def filter_task_events(events: DataFrame) -> DataFrame:
    """Drop events with a null assessor_id, since they do not belong to any task."""
    return events.where(F.isnotnull("assessor_id"))


def get_latest_events(events: DataFrame) -> DataFrame:
    """Return the latest event for each task. Also supports streaming input in update mode."""
    task_events = filter_task_events(events).select(
        *TASK, *EVENT_ORDER, "user_id", "workflow_state"
    )
    return last_per_key(task_events, TASK, EVENT_ORDER)


def get_current_tasks(reviews: DataFrame, events: DataFrame) -> DataFrame:
    """Merge each task's latest exported record with its latest event, if the event is newer.

    Deleted tasks are dropped. ``seq`` comes from the latest exported record, and is null for tasks
    that were never exported.
    """
    snapshot = last_per_key(reviews.where(F.isnotnull("assessor_id")), TASK, ["seq"])
    latest_events = get_latest_events(events).select(
        *TASK, "event_time", F.struct("*").alias("event")
    )
    is_newer = F.isnull("fetched_at") | (F.col("event_time") > F.col("fetched_at"))
    use_event = F.coalesce(F.isnotnull("event") & is_newer, F.lit(False))
    merged_cols = [
        F.when(use_event, F.col("event")[name]).otherwise(F.col(name)).alias(name)
        for name in ("user_id", "workflow_state")
    ]
    is_deleted = use_event & F.col("event.workflow_state").eqNullSafe("deleted")
    return (
        snapshot.join(latest_events, TASK, "full")
        .where(~is_deleted)
        .select("seq", *TASK, *merged_cols)
    )


def build_state_history(events: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of task states. The current version has a null valid_to."""
    state = F.col("workflow_state")
    changes = filter_task_events(events).select(*TASK, *EVENT_ORDER, state)
    periods = (
        OrderedGroups.of(changes, TASK, EVENT_ORDER, distinct=True)
        .last_before("previous_state", state)
        .where(~state.eqNullSafe(F.col("previous_state")))
        .number("version")
        .following("valid_to", F.col("event_time"))
    )
    valid_from = F.col("event_time").alias("valid_from")
    return periods.rows().select(*TASK, "version", state, valid_from, "valid_to")


def find_stale_exports(reviews: DataFrame, events: DataFrame) -> DataFrame:
    """Return assignments with events after their first review export, or with events but no export."""
    is_new = F.isnull("exported_at") | (F.col("event_time") > F.col("exported_at"))
    return (
        lookup(events, _first_export_times(reviews), ASSIGNMENT)
        .where(is_new)
        .select(
            *ASSIGNMENT,
            "exported_at",
            *EVENT_ORDER,
            in_state("completed").alias("completed")
        )
        .distinct()
        .groupBy(*ASSIGNMENT, "exported_at")
        .agg(
            F.count("*").alias("new_events"),
            F.count_if("completed").alias("new_completions"),
            F.max("event_time").alias("last_change"),
        )
    )


def find_feed_mismatches(reviews: DataFrame, events: DataFrame) -> DataFrame:
    """Return tasks whose latest exported record differs from their latest event as of export."""
    export_times = _first_export_times(reviews)
    events_as_of_export = lookup(events, export_times, ASSIGNMENT, "inner").where(
        "event_time <= exported_at"
    )
    latest_events = get_latest_events(events_as_of_export).withColumnRenamed(
        "workflow_state", "feed_state"
    )
    states = reviews.select(*TASK, "seq", F.col("workflow_state").alias("listed_state"))
    snapshot = last_per_key(states.where(F.isnotnull("assessor_id")), TASK, ["seq"])
    mismatch_type = (
        F.when(F.isnull("event_id"), "not_in_feed")
        .when(F.isnull("seq"), F.when(F.col("feed_state") != "deleted", "not_listed"))
        .when(~F.col("listed_state").eqNullSafe(F.col("feed_state")), "state_differs")
    )
    compared = snapshot.join(latest_events, TASK, "full").withColumn(
        "mismatch", mismatch_type
    )
    mismatches = lookup(compared.dropna(subset="mismatch"), export_times, ASSIGNMENT)
    return mismatches.select(
        *TASK, "exported_at", "listed_state", "feed_state", "event_id", "mismatch"
    )


def _first_export_times(reviews: DataFrame) -> DataFrame:
    return reviews.groupBy(*ASSIGNMENT).agg(F.min("fetched_at").alias("exported_at"))
