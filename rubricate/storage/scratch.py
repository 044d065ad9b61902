"""Intermediate tables in the cluster's shared checkpoint directory.

Materializing a table truncates lineage, protects it from executor loss, and gives the planner
accurate size statistics, so a later join broadcasts it only if it really is small.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from rubricate.storage.folders import Folder

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(_CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            f"Set {_CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="rubricate-"))
    return sc.getCheckpointDir()


def unique_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/rubricate-{label}-{uuid.uuid4().hex}"


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet table and read it back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class ScratchDirectory(Folder):
    """A temporary directory for intermediate tables, deleted on ``discard`` or application exit."""

    def __init__(self, spark: SparkSession):
        super().__init__(spark, unique_scratch_path(spark, "scratch"))

    def keep(self, df: DataFrame, *partition_columns: str) -> DataFrame:
        """Materialize ``df`` as Parquet, partitioned by ``partition_columns``, and read it back."""
        path = f"{self.path}/{uuid.uuid4().hex}"
        df.write.partitionBy(*partition_columns).parquet(path)
        self._files.deleteOnExit(self._location)
        return self.spark.read.schema(df.schema).parquet(path)

    def discard(self) -> None:
        """Delete the directory. DataFrames materialized in it must not be read afterwards."""
        self._files.cancelDeleteOnExit(self._location)
        self.remove()

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self.discard()


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to scratch storage so that downstream steps reuse it without recomputation."""
    return ScratchDirectory(df.sparkSession).keep(df)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete shuffle files when each query ends, rather than on garbage collection.

    Intended for chains of materialized tables, where no later step reuses those files.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)


class IterationCheckpoint:
    """Checkpoints a DataFrame on each loop iteration, keeping only the latest version on disk."""

    def __init__(self, df: DataFrame):
        self.rows = df
        self._scratch: ScratchDirectory | None = None

    def advance(self, df: DataFrame) -> None:
        """Materialize the next version, which may depend on the current one."""
        previous_scratch, self._scratch = self._scratch, ScratchDirectory(
            df.sparkSession
        )
        self.rows = self._scratch.keep(df)
        if previous_scratch is not None:
            previous_scratch.discard()
