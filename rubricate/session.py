"""SparkSession defaults and library-specific configuration."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark import SparkContext
from pyspark.sql import SparkSession

from rubricate.local_disk import tune_local_disk

MAX_FILE_ROWS_KEY = "spark.rubricate.maxFileRows"
MAX_GROUP_ROWS_KEY = "spark.rubricate.maxGroupRows"
MAX_MODEL_ROWS_KEY = "spark.rubricate.maxModelRows"
STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # The change feed has no lateness bound, so use RocksDB to let streaming state exceed the heap.
    STATE_STORE_PROVIDER_KEY: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Model-fitting iterations and micro-batches rerun the same plans. Reusing generated code needs
    # a cache hit with the same class loader, but artifact isolation creates one per cloned session.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording each expression's Python call site takes longer than building the expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(config: Mapping[str, str] | None = None) -> SparkSession:
    """Return a session with the library's defaults; entries of ``config`` take precedence."""
    settings = {**SESSION_DEFAULTS, **(config or {})}
    is_new_context = SparkContext._active_spark_context is None
    spark = SparkSession.builder.appName("rubricate").config(map=settings).getOrCreate()
    if is_new_context:
        tune_local_disk(spark)
    return spark


@contextmanager
def library_default(spark: SparkSession, key: str) -> Iterator[None]:
    """Temporarily apply the ``SESSION_DEFAULTS`` value for ``key``, unless it is already set."""
    if spark.conf.get(key, None) is not None:
        yield
        return
    spark.conf.set(key, SESSION_DEFAULTS[key])
    try:
        yield
    finally:
        spark.conf.unset(key)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def max_file_rows(spark: SparkSession) -> int:
    """Return the maximum number of records per part file of a CSV report."""
    return int(spark.conf.get(MAX_FILE_ROWS_KEY, "250000"))


def max_group_rows(spark: SparkSession) -> int:
    """Return the row count above which a group is sorted across multiple tasks."""
    return int(spark.conf.get(MAX_GROUP_ROWS_KEY, "100000"))


def max_model_rows(spark: SparkSession) -> int:
    """Return the row count above which a course's model uses a distributed, not one-task, fit."""
    return int(spark.conf.get(MAX_MODEL_ROWS_KEY, "500000"))
