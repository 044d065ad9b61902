"""Read directory trees of many small files, such as one report per assignment or file per page.

Spark's readers collect every file's status on the driver, then assign only a few files to each
task. On a mounted disk that overhead far exceeds the cost of reading the files. For large mounted
trees, the driver therefore lists only the top levels, and executor tasks list and read the rest.
All other trees use Spark's built-in reader.
"""

import os
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rubricate.execution import ship_by_value
from rubricate.session import shuffle_partitions
from rubricate.storage.folders import Folder

# Filters a DataFrame of files. It may depend only on the suffix of the ``path`` column.
FileFilter = Callable[[DataFrame], DataFrame]

_MAX_DRIVER_ENTRIES_KEY = "spark.sql.sources.parallelPartitionDiscovery.threshold"
_BATCH_BYTES = 4 << 20
# On a local disk Hadoop may store a hidden checksum file, and would then reject an edited file.
_IGNORE_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": True,
}


def read_files(
    spark: SparkSession,
    directory: str,
    pattern: str,
    file_filter: FileFilter = lambda df: df,
) -> DataFrame:
    """Return ``path`` and ``content`` for files under ``directory`` whose paths match ``pattern``.

    Empty files may be omitted. The number of tasks does not grow with the number of files.
    In a large mounted tree, files excluded by ``file_filter`` are never opened.
    """
    files_df = read_large_tree(spark, directory, pattern, file_filter)
    if files_df is not None:
        return files_df
    files_df = spark.read.load(
        directory, "binaryFile", recursiveFileLookup=True, **_IGNORE_CHECKSUM_OPTIONS
    )
    matching_df = files_df.where(F.col("path").rlike(pattern))
    return file_filter(
        matching_df.select("path", "content").coalesce(num_read_tasks(spark))
    )


def read_large_tree(
    spark: SparkSession,
    directory: str,
    pattern: str = "",
    file_filter: FileFilter = lambda df: df,
) -> DataFrame | None:
    """Read files like ``read_files``, including empty ones.

    Returns None unless the tree is large and on a local or mounted disk.
    """
    root = Folder(spark, directory).local_path
    max_driver_entries = int(spark.conf.get(_MAX_DRIVER_ENTRIES_KEY))
    if root is None or not os.path.isdir(root):
        return None
    subtrees = [root]
    while len(subtrees) <= max_driver_entries:
        if not any(map(os.path.isdir, subtrees)):
            return None
        subtrees = [child for subtree in subtrees for child in _list_children(subtree)]

    ship_by_value()
    num_partitions = num_read_tasks(spark)
    paths_rdd = spark.sparkContext.parallelize(subtrees, num_partitions).flatMap(
        _walk_files
    )
    paths_df = (
        spark.createDataFrame(paths_rdd, "STRING")
        .toDF("path")
        .where(F.col("path").rlike(pattern))
    )
    # Repartition to avoid skew, since one subtree may hold a large share of the data.
    repartitioned_df = file_filter(paths_df).repartition(num_partitions, "path")
    files_df = repartitioned_df.mapInArrow(
        _read_file_batches, "path STRING, content BINARY"
    )
    return files_df.withColumn("path", F.concat(F.lit("file:"), "path"))


def move_paths_distributed(
    paths_df: DataFrame, source_dir: str, target_dir: str
) -> None:
    """Move each relative path in ``paths_df``, if it exists, between mounted directories.

    Idempotent: a retried task skips paths that were already moved.
    """

    def move_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for relative_path in batch[0].to_pylist():
                source = os.path.join(source_dir, relative_path)
                target = os.path.join(target_dir, relative_path)
                if os.path.exists(source):
                    os.makedirs(os.path.dirname(target), exist_ok=True)
                    os.rename(source, target)
            yield batch

    repartitioned_df = paths_df.repartition(num_read_tasks(paths_df.sparkSession))
    repartitioned_df.mapInArrow(move_batches, paths_df.schema).write.format(
        "noop"
    ).mode("append").save()


def num_read_tasks(spark: SparkSession) -> int:
    """Return the number of tasks used to process the files in a directory tree."""
    return max(shuffle_partitions(spark), spark.sparkContext.defaultParallelism)


def _list_children(path: str) -> list[str]:
    if not os.path.isdir(path):
        return [path]
    return [
        os.path.join(path, name) for name in os.listdir(path) if not _is_hidden(name)
    ]


def _is_hidden(name: str) -> bool:
    """Check whether Spark's readers skip an entry: checksums, marker files and partial output."""
    is_marker = name.startswith("_") and "=" not in name
    return is_marker or name.startswith(".") or name.endswith("._COPYING_")


def _walk_files(path: str) -> Iterator[str]:
    """Yield visible files recursively, using ``os.scandir`` to avoid a stat call per entry."""
    stack = [(path, os.path.isdir(path))]
    while stack:
        path, is_dir = stack.pop()
        if not is_dir:
            yield path
            continue
        with os.scandir(path) as entries:
            stack += [
                (entry.path, entry.is_dir())
                for entry in entries
                if not _is_hidden(entry.name)
            ]


def _read_file_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    paths, contents, buffered_bytes = [], [], 0
    for batch in batches:
        for path in batch["path"].to_pylist():
            with open(path, "rb", buffering=0) as file:
                contents.append(file.read())
            paths.append(path)
            buffered_bytes += len(path) + len(contents[-1])
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.record_batch({"path": paths, "content": contents})
                paths, contents, buffered_bytes = [], [], 0
    if paths:
        yield pa.record_batch({"path": paths, "content": contents})
