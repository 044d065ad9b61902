"""Speeds up writing and listing many small files on a local or mounted disk.

PySpark ships without Hadoop's native library, so Hadoop spawns a ``chmod`` process for every local
file and directory it creates, which takes several times as long as the rest of a report run. The
workaround subclasses Hadoop's local file system, overrides ``setPermission`` and is registered via
``fs.file.impl``, either for a whole new local session or for a single write in any session,
including on a cluster. Files and permissions are unchanged. HDFS and object stores do not need it.
"""

import os
import threading
from pathlib import Path
from weakref import WeakSet
from zipfile import ZipFile

from py4j.java_gateway import JavaObject
from pyspark import SparkFiles
from pyspark.sql import SparkSession

from rubricate.storage.folders import Folder

_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_CHECKPOINT_MANAGER_KEY = "spark.sql.streaming.checkpointFileManagerClass"
# Spark's default manager bypasses ``fs.file.impl`` and also spawns processes for every rename.
_FS_CHECKPOINT_MANAGER_CLASS = "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
_NO_CHMOD_FS_CLASS = "LocalFileSystemWithoutChmod"
_NO_CHMOD_FS_SOURCE = f"""
import java.nio.file.Files;
import java.nio.file.attribute.PosixFilePermissions;
import org.apache.hadoop.fs.*;
import org.apache.hadoop.fs.permission.FsPermission;

public class {_NO_CHMOD_FS_CLASS} extends LocalFileSystem {{
    public {_NO_CHMOD_FS_CLASS}() {{
        super(new Disk());
    }}

    public static class Disk extends RawLocalFileSystem {{
        public void setPermission(Path path, FsPermission mode) throws java.io.IOException {{
            if (mode.getStickyBit()) {{
                super.setPermission(path, mode);
            }} else {{
                Files.setPosixFilePermissions(
                    pathToFile(path).toPath(), PosixFilePermissions.fromString(mode.toString()));
            }}
        }}
    }}
}}
"""

_sessions_with_jar: WeakSet[SparkSession] = WeakSet()
_jar_lock = threading.Lock()


def tune_local_disk(spark: SparkSession) -> None:
    """Enable the no-chmod file system for a new local session and its streaming queries.

    Also defaults file listing parallelism to one task per core.
    """
    sc, jvm = spark.sparkContext, spark._jvm
    if sc.master.split("[")[0] != "local" or os.name != "posix":
        return
    defaults = {
        _LISTING_PARALLELISM_KEY: sc.defaultParallelism,
        _CHECKPOINT_MANAGER_KEY: _FS_CHECKPOINT_MANAGER_CLASS,
    }
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)

    hadoop = jvm.org.apache.hadoop
    hadoop_conf = hadoop.conf.Configuration(sc._jsc.hadoopConfiguration())
    current_fs = hadoop.fs.FileSystem.getLocal(hadoop_conf)
    already_configured = (
        hadoop_conf.get("fs.file.impl")
        or current_fs.getClass().getName() == _NO_CHMOD_FS_CLASS
    )
    if already_configured or hadoop.util.NativeCodeLoader.isNativeCodeLoaded():
        return
    hadoop_conf.setClassLoader(_compile_fs_class(spark).getClassLoader())
    hadoop_conf.set("fs.file.impl", _NO_CHMOD_FS_CLASS)
    # Hadoop caches one instance per process, so the next one opened is shared by all tasks.
    current_fs.close()
    hadoop.fs.FileSystem.getLocal(hadoop_conf)


def local_write_options(spark: SparkSession, folder: str) -> dict[str, str]:
    """Return writer options that use the no-chmod file system if ``folder`` is on a mounted disk.

    The options apply to a single write. They are meant for files that users open and edit, so no
    hidden checksum files are written.
    """
    configured_impl = spark._jsc.hadoopConfiguration().get("fs.file.impl")
    if (
        configured_impl
        or os.name != "posix"
        or Folder(spark, folder).local_path is None
    ):
        return {}
    with _jar_lock:
        if spark not in _sessions_with_jar:
            spark.sql(f'ADD JAR "{_build_fs_jar(spark).as_uri()}"')
            _sessions_with_jar.add(spark)
    return {
        "fs.file.impl": f"{_NO_CHMOD_FS_CLASS}$Disk",
        "fs.file.impl.disable.cache": "true",
    }


def _build_fs_jar(spark: SparkSession) -> Path:
    """Build the file system JAR for executors. The driver commits their output, so loads it too."""
    jar_path = Path(
        SparkFiles.getRootDirectory(), "rubricate", f"{_NO_CHMOD_FS_CLASS}.jar"
    )
    if not jar_path.exists():
        classes = _compile_fs_class(spark).getBytecodes()
        jar_path.parent.mkdir(exist_ok=True)
        with ZipFile(jar_path, "w") as archive:
            for class_name, bytecode in classes.items():
                archive.writestr(f"{class_name}.class", bytes(bytecode))
        java_net = spark._jvm.java.net
        hadoop_conf = spark._jsc.hadoopConfiguration()
        urls = spark.sparkContext._gateway.new_array(java_net.URL, 1)
        urls[0] = java_net.URL(jar_path.as_uri())
        hadoop_conf.setClassLoader(
            java_net.URLClassLoader(urls, hadoop_conf.getClassLoader())
        )
    return jar_path


def _compile_fs_class(spark: SparkSession) -> JavaObject:
    compiler = spark._jvm.org.codehaus.janino.SimpleCompiler()
    compiler.cook(_NO_CHMOD_FS_SOURCE)
    return compiler
