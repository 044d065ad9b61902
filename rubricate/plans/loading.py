"""Jobs that load raw API responses and the change feed into stored tables."""

from pyspark.sql import DataFrame, SparkSession

from rubricate.operators import events
from rubricate.sources.ingest import PageIngestor
from rubricate.sources.responses import audit_listings
from rubricate.sources.tables import Source, Tables
from rubricate.storage.review_stores import (
    ReviewListingStore,
    ReviewTaskStore,
    preview_refresh,
)
from rubricate.storage.scratch import unique_scratch_path, write_table


def ingest_peer_reviews(
    spark: SparkSession, source: Source, store: str | None = None
) -> DataFrame:
    """Load the paginated review task listings, preserving their order."""
    return _create_ingestor(spark, source, store).peer_reviews()


def ingest_roster(
    spark: SparkSession, source: Source, store: str | None = None
) -> DataFrame:
    """Load the paginated student rosters, preserving their order."""
    return _create_ingestor(spark, source, store).roster()


def ingest_rubrics(
    spark: SparkSession, source: Source, store: str | None = None
) -> DataFrame:
    """Load rubrics into criteria, assessments and items; invalid points are nulled and flagged."""
    return _create_ingestor(spark, source, store).rubrics()


def ingest_submissions(
    spark: SparkSession, source: Source, store: str | None = None
) -> DataFrame:
    """Load the paginated submissions with their owner names and comments."""
    return _create_ingestor(spark, source, store).submissions()


def ingest_assignments(
    spark: SparkSession, source: Source, store: str | None = None
) -> DataFrame:
    """Build the assignment catalog, with course names and the size of each rubric."""
    return _create_ingestor(spark, source, store).assignments()


def audit_page_fetches(spark: SparkSession, source: Source) -> DataFrame:
    """Report which raw listings are complete and which pages must be refetched."""
    return audit_listings(Tables.read(spark, source).api_pages)


def refetched_review_changes(spark: SparkSession, source: Source) -> DataFrame:
    """Preview the review tasks that a refresh from refetched listings would add, remove or update."""
    tables = Tables.read(spark, source)
    return preview_refresh(tables.peer_reviews, tables.api_pages)


def refresh_reviews_from_pages(
    spark: SparkSession, source: Source, store: str | None = None
) -> DataFrame:
    """Store the exported reviews, then overwrite the assignments that were fully refetched."""
    tables = Tables.read(spark, source)
    store = ReviewListingStore(
        spark, store or unique_scratch_path(spark, "review-listings")
    )
    store.initialize(tables.peer_reviews)
    store.refresh(tables.api_pages)
    return store.table.read()


def merge_review_events(
    spark: SparkSession, source: Source, store: str | None = None
) -> DataFrame:
    """Store the exported review tasks, then apply upserts and deletes from the change feed."""
    tables = Tables.read(spark, source)
    store = ReviewTaskStore(spark, store or unique_scratch_path(spark, "review-tasks"))
    store.initialize(tables.peer_reviews)
    store.merge(tables.review_events)
    return store.table.read()


def review_state_history(
    spark: SparkSession, source: Source, store: str | None = None
) -> DataFrame:
    """Store each review task's state history as validity intervals."""
    history = events.build_state_history(Tables.read(spark, source).review_events)
    return write_table(history, store or unique_scratch_path(spark, "state-history"))


def stale_assignment_exports(spark: SparkSession, source: Source) -> DataFrame:
    """Find assignments whose reports are stale because their reviews changed after export."""
    tables = Tables.read(spark, source)
    return events.find_stale_exports(tables.peer_reviews, tables.review_events)


def reconcile_review_feed(spark: SparkSession, source: Source) -> DataFrame:
    """Find tasks that differ between an exported listing and the change feed as of export time."""
    tables = Tables.read(spark, source)
    return events.find_feed_mismatches(tables.peer_reviews, tables.review_events)


def _create_ingestor(
    spark: SparkSession, source: Source, store: str | None
) -> PageIngestor:
    return PageIngestor(
        Tables.read(spark, source).api_pages,
        store or unique_scratch_path(spark, "ingest"),
    )
