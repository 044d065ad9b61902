"""Persistent review tables, updated incrementally from refetched listings or the change feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rubricate.functions.rows import in_state
from rubricate.keys import ASSIGNMENT, TASK
from rubricate.operators.events import get_latest_events
from rubricate.operators.ordered import number_rows
from rubricate.operators.skew import last_per_key, lookup
from rubricate.sources import schemas
from rubricate.sources.responses import (
    audit_listings,
    get_current_responses,
    parse_tables,
)
from rubricate.storage.scratch import ScratchDirectory, materialize
from rubricate.storage.stored_tables import (
    COURSE_PARTITIONER,
    REMOVED,
    AppendTable,
    KeyedTable,
)


class ReviewListingStore:
    """Stores each assignment's reviews in listing order. A refresh overwrites whole assignments."""

    def __init__(self, spark: SparkSession, store_dir: str):
        self.table = KeyedTable(
            spark,
            f"{store_dir}/reviews",
            "course_id BIGINT, assignment_id BIGINT, row_no BIGINT, user_id BIGINT, "
            "assessor_id BIGINT, asset_id BIGINT, workflow_state STRING, refreshed BOOLEAN",
            [*ASSIGNMENT, "row_no"],
            COURSE_PARTITIONER,
        )
        self.skipped = AppendTable(
            spark,
            f"{store_dir}/skipped",
            "course_id BIGINT, assignment_id BIGINT, missing_pages ARRAY<BIGINT>, version BIGINT",
        )

    def initialize(self, reviews_df: DataFrame) -> None:
        """Initialize the store from an exported peer_reviews table."""
        self.table.initialize(_number_reviews(reviews_df, refreshed=False))

    def refresh(self, fetches_df: DataFrame) -> None:
        """Overwrite assignments whose fetched listing is complete; record the rest as skipped."""
        fetches_df = fetches_df.where(F.col("endpoint") == "peer_reviews")
        version = self.table.next_version()
        with ScratchDirectory(self.table.spark) as scratch:
            listings_df = scratch.keep(audit_listings(fetches_df))
            incomplete_df = listings_df.where(~F.col("complete")).withColumn(
                "version", F.lit(version)
            )
            self.skipped.append(incomplete_df, version)

            complete_df = listings_df.where("complete").select(*ASSIGNMENT)
            reviews_df = scratch.keep(_parse_listed_reviews(fetches_df, complete_df))
            self.table.replace_groups(
                complete_df, _number_reviews(reviews_df, refreshed=True), version
            )


class ReviewTaskStore:
    """Stores one row per review task, with the time its state was last confirmed (as_of)."""

    def __init__(self, spark: SparkSession, store_dir: str):
        self.table = KeyedTable(
            spark,
            f"{store_dir}/tasks",
            "course_id BIGINT, assignment_id BIGINT, assessor_id BIGINT, asset_id BIGINT, "
            "user_id BIGINT, workflow_state STRING, as_of TIMESTAMP, origin STRING",
            TASK,
            COURSE_PARTITIONER,
        )
        self.rejected_reviews = AppendTable(
            spark,
            f"{store_dir}/quarantine/peer_reviews",
            schemas.TABLES["peer_reviews"],
        )
        self.rejected_events = KeyedTable(
            spark,
            f"{store_dir}/quarantine/review_events",
            schemas.TABLES["review_events"],
            ["event_id"],
        )

    def initialize(self, reviews_df: DataFrame) -> None:
        """Initialize the store from each task's last record in an exported peer_reviews table."""
        self.rejected_reviews.append(reviews_df.where(F.isnull("assessor_id")), 0)
        tasks_df = last_per_key(
            reviews_df.where(F.isnotnull("assessor_id")), TASK, ["seq"]
        )
        self.table.initialize(
            tasks_df.withColumns(
                {"as_of": F.col("fetched_at"), "origin": F.lit("kept")}
            )
        )

    def merge(self, events_df: DataFrame) -> None:
        """Upsert each task's latest event in a single commit, if it is newer than the stored row.

        Deleted tasks leave a timestamped tombstone, so an older, late-arriving event cannot
        restore them.
        """
        rejected_df = events_df.where(F.isnull("assessor_id")).distinct()
        self.rejected_events.upsert(rejected_df, self.rejected_events.next_version())

        stored_df = self.table.read_with_removed(only=events_df.select("course_id"))
        origin = F.when(~F.col(REMOVED), "updated").otherwise("inserted")
        changes_df = (
            get_latest_events(events_df)
            .join(stored_df.select(*TASK, "as_of", REMOVED), TASK, "left")
            .where(F.isnull("as_of") | (F.col("event_time") > F.col("as_of")))
            .withColumns({"as_of": F.col("event_time"), "origin": origin})
        )
        self.table.upsert(
            changes_df, self.table.next_version(), remove_if=in_state("deleted")
        )


def preview_refresh(reviews_df: DataFrame, fetches_df: DataFrame) -> DataFrame:
    """Return the tasks added, removed or updated by the complete listings in ``fetches_df``.

    Both sides are deduplicated by task, keeping the state of the record with the highest ``seq``.
    """
    fetches_df = fetches_df.where(F.col("endpoint") == "peer_reviews")
    complete_df = materialize(
        audit_listings(fetches_df).where("complete").select(*ASSIGNMENT)
    )

    def get_latest_states(df: DataFrame, prefix: str) -> DataFrame:
        states_df = df.select(*TASK, "seq", "workflow_state").dropna(subset=TASK)
        return last_per_key(states_df, TASK, ["seq"]).toDF(
            *TASK, f"{prefix}_seq", f"{prefix}_state"
        )

    stored_df = get_latest_states(
        lookup(reviews_df, complete_df, ASSIGNMENT, "left_semi"), "stored"
    )
    change_type = (
        F.when(F.isnull("stored_seq"), "added")
        .when(F.isnull("fetched_seq"), "removed")
        .when(~F.col("stored_state").eqNullSafe(F.col("fetched_state")), "updated")
    )
    return (
        stored_df.join(
            get_latest_states(
                _parse_listed_reviews(fetches_df, complete_df), "fetched"
            ),
            TASK,
            "full",
        )
        .select(*TASK, change_type.alias("change"), "stored_state", "fetched_state")
        .where(F.isnotnull("change"))
    )


def _parse_listed_reviews(
    fetches_df: DataFrame, assignments_df: DataFrame
) -> DataFrame:
    responses_df = lookup(
        get_current_responses(fetches_df), assignments_df, ASSIGNMENT, "left_semi"
    )
    return parse_tables(responses_df).peer_reviews


def _number_reviews(reviews_df: DataFrame, refreshed: bool) -> DataFrame:
    numbered_df = number_rows(reviews_df, ASSIGNMENT, ["seq"], "row_no")
    return numbered_df.withColumn("refreshed", F.lit(refreshed))
