"""Base class for streaming jobs with a file source, a checkpoint and exactly-once table writes."""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager
from typing import ClassVar, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rubricate.session import STATE_STORE_PROVIDER_KEY, library_default
from rubricate.sources import schemas
from rubricate.storage.scratch import ScratchDirectory

# The column that defines the arrival order of each source table.
_ARRIVAL_ORDER_COLUMNS = {
    "review_events": "sent_at",
    "assessment_pages": "page_id",
    "api_pages": "fetch_id",
}


class StreamJob(ABC):
    """Incrementally updates the tables under ``base_dir`` from a stream of one source table.

    Each micro-batch commits under its own version, so replaying a batch after a restart is
    idempotent. Rows may be arbitrarily late, so there is no watermark and no rows are dropped.
    Spark's state store holds the job's per-key state and emits only the keys that a batch has
    changed.
    """

    source: ClassVar[str]

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.folder = base_dir

    def prepare(self) -> None:
        """Materialize the static data shared by all batches. Called on every start."""

    def changes(self, stream_df: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations, which run in update mode."""
        return stream_df

    @abstractmethod
    def apply(self, changes_df: DataFrame, version: int) -> None:
        """Commit one micro-batch to the stored tables as ``version``, which starts at 1."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's current stored result."""

    @contextmanager
    def stored(self, changes_df: DataFrame) -> Iterator[DataFrame]:
        """Materialize a micro-batch so that ``apply`` can reuse it without recomputing it."""
        with ScratchDirectory(self.spark) as scratch:
            yield scratch.keep(changes_df)

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start from the checkpoint, triggering every ``interval``, or with availableNow if None."""
        self.prepare()
        trigger = (
            {"availableNow": True} if interval is None else {"processingTime": interval}
        )
        writer = (
            self.changes(stream_df)
            .writeStream.outputMode("update")
            .foreachBatch(
                lambda changes_df, batch_id: self.apply(changes_df, batch_id + 1)
            )
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
        )
        with library_default(stream_df.sparkSession, STATE_STORE_PROVIDER_KEY):
            return writer.start()

    def read_inbox(
        self, input_dir: str, files_per_batch: int | None = None
    ) -> DataFrame:
        """Read the Parquet files that arrive in ``input_dir`` as a stream."""
        reader = self.spark.readStream.schema(schemas.TABLES[self.source])
        if files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return reader.parquet(input_dir)

    def catch_up(self, input_dir: str, files_per_batch: int | None = None) -> Self:
        """Process all new files in ``input_dir``, then stop."""
        self.start(self.read_inbox(input_dir, files_per_batch)).awaitTermination()
        return self

    def backfill(self, history_df: DataFrame, num_chunks: int = 3) -> Self:
        """Replay historical rows through the job, unmodified and in arrival order.

        The rows are split into ``num_chunks`` roughly equal chunks, and the job restarts for each.
        Every job ignores rows it has already seen, so a failed backfill can safely be rerun.
        """
        input_dir = f"{self.folder}/backfill"
        arrival = F.col(_ARRIVAL_ORDER_COLUMNS[self.source]).cast("double")
        quantiles = [index / num_chunks for index in range(1, num_chunks)]
        bounds = history_df.select(arrival.alias("arrival")).approxQuantile(
            "arrival", quantiles, 0.01
        )
        chunk_index = sum(((arrival > bound).cast("int") for bound in bounds), F.lit(0))
        for index in range(len(bounds) + 1):
            history_df.where(chunk_index == index).write.mode("append").parquet(
                input_dir
            )
            self.catch_up(input_dir)
        return self
