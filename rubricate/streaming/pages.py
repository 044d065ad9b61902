"""Streaming ingestion of raw API responses, keeping the latest valid response for each page."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rubricate.keys import PAGE
from rubricate.operators.skew import last_per_key
from rubricate.sources.responses import (
    QUARANTINE_SCHEMA,
    classify_fetch_problem,
    record_count,
)
from rubricate.storage.stored_tables import COURSE_PARTITIONER, KeyedTable
from rubricate.streaming.job import StreamJob


class PageIngest(StreamJob):
    """Stores each page's valid fetch with the highest fetch_id, with its body and record count.

    Invalid fetches are deduplicated and written to ``quarantine``. Bodies are too large for the
    state store, so each batch is compared with the fetch ids in the stored table instead.
    """

    source = "api_pages"

    def __init__(self, spark: SparkSession, base_dir: str):
        super().__init__(spark, base_dir)
        self.quarantine = KeyedTable(
            spark, f"{base_dir}/quarantine", QUARANTINE_SCHEMA, ["fetch_id"]
        )
        self.responses = KeyedTable(
            spark,
            f"{base_dir}/responses",
            "endpoint STRING, course_id BIGINT, assignment_id BIGINT, rubric_id BIGINT, "
            "page_no BIGINT, fetch_id BIGINT, fetched_at TIMESTAMP, records BIGINT, body STRING",
            PAGE,
            COURSE_PARTITIONER,
        )

    def changes(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.withColumn("problem", classify_fetch_problem())

    def apply(self, changes_df: DataFrame, version: int) -> None:
        is_stale = (F.struct(*PAGE) == F.col("stored_page")) & (
            F.col("fetch_id") <= F.col("stored_id")
        )
        with self.stored(changes_df) as fetches_df:
            self.quarantine.upsert(
                fetches_df.where(F.isnotnull("problem")).distinct(), version
            )
            latest_df = last_per_key(
                fetches_df.where(F.isnull("problem")), PAGE, ["fetch_id"]
            )
            existing_df = self.responses.read(
                only=fetches_df.select("course_id")
            ).select(
                F.struct(*PAGE).alias("stored_page"),
                F.col("fetch_id").alias("stored_id"),
            )
            updates_df = latest_df.join(existing_df, is_stale, "left_anti")
            self.responses.upsert(
                updates_df.withColumn("records", record_count()), version
            )

    def result(self) -> DataFrame:
        return self.responses.read()
