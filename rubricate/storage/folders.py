"""Directory and marker-file operations on any Hadoop-compatible file system."""

import os
from functools import cached_property

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Folder:
    """A directory on a Hadoop file system. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_path = self._new_path(str(path))
        self._files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._location = self._files.makeQualified(hadoop_path)

    @property
    def path(self) -> str:
        """The fully qualified path, including the scheme, for Spark's readers and writers."""
        return self._location.toString()

    @cached_property
    def local_path(self) -> str | None:
        """The OS path if the directory is on a local or mounted disk, otherwise None."""
        uri = self._location.toUri()
        if uri.getScheme() != "file":
            return None
        return self.spark._jvm.java.io.File(uri.getPath()).getPath()

    def exists(self) -> bool:
        return self._files.exists(self._location)

    def names(self) -> list[str]:
        """Return the sorted non-hidden entry names, or an empty list if the directory is absent."""
        if not self.exists():
            return []
        names = (
            entry.getPath().getName()
            for entry in self._files.listStatus(self._location)
        )
        return sorted(name for name in names if not name.startswith("."))

    def create(self) -> None:
        """Create the directory if it does not exist."""
        self._files.mkdirs(self._location)

    def rename(self, path: str) -> None:
        """Move the directory to ``path``, which must not exist, creating parents as needed."""
        self._move(self._location, self._new_path(path))

    def move_entry(self, relative_path: str, target_dir: "Folder") -> None:
        """Move the entry at ``relative_path``, if it exists, to the same path in ``target_dir``."""
        if self.local_path and target_dir.local_path:
            # Bypass Hadoop, which needs several JVM calls and a subprocess per new parent directory.
            source, target = (
                os.path.join(folder.local_path, relative_path)
                for folder in (self, target_dir)
            )
            if os.path.exists(source):
                os.makedirs(os.path.dirname(target), exist_ok=True)
                os.rename(source, target)
        elif self._files.exists(
            source := self._new_path(self._location, relative_path)
        ):
            self._move(source, self._new_path(target_dir._location, relative_path))

    def _move(self, source: JavaObject, target: JavaObject) -> None:
        self._files.mkdirs(target.getParent())
        if not self._files.rename(source, target):
            raise OSError(f"cannot rename {source} to {target}")

    def create_file(self, name: str, text: str = "") -> None:
        """Create a small text file. Fails if the file already exists."""
        stream = self._files.create(self._new_path(self._location, name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def remove(self) -> None:
        """Recursively delete this directory or file. Use only on paths created by this run."""
        self._files.delete(self._location, True)

    def read_file(self, name: str) -> str:
        """Return the contents of a small text file."""
        stream = self._files.open(self._new_path(self._location, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()
