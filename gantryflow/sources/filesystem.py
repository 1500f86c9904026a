"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

import time
import uuid
from collections.abc import Iterable

from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_local(spark: SparkSession, path: str) -> bool:
    """Return whether a path is on a local or locally mounted file system."""
    return _resolve_hadoop_path(spark, path)[0].getUri().getScheme() == "file"


def list_names(spark: SparkSession, folder: str, prefix: str = "") -> list[str]:
    """Return sorted entry names starting with ``prefix``, or ``[]`` if the folder is missing."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    # Join in the JVM: one Py4J call per entry would take seconds once a stream has run for a day.
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        fs.listStatus(hadoop_path)
    )
    listing = spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\n")
    names = (path.rpartition("/")[2] for path in listing.splitlines())
    return sorted(name for name in names if name.startswith(prefix))


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder, creating parent folders as needed. The target must not exist."""
    fs, target_path = _resolve_hadoop_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(_resolve_hadoop_path(spark, source)[1], target_path):
        raise OSError(f"could not rename {source} to {target}")


def set_increasing_mtimes(spark: SparkSession, paths: Iterable[str]) -> None:
    """Set strictly increasing modification times on files, without using future timestamps."""
    for path in paths:
        time.sleep(0.001)
        fs, hadoop_path = _resolve_hadoop_path(spark, path)
        fs.setTimes(hadoop_path, time.time_ns() // 10**6, -1)


def write_text(spark: SparkSession, folder: str, name: str, text: str) -> None:
    """Create a small text file atomically."""
    with create_staging_folder(spark, folder) as staging_path:
        write_bytes(spark, f"{staging_path}/{name}", text.encode())
        rename(spark, f"{staging_path}/{name}", f"{folder}/{name}")


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small binary file. The path must not already exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small file as text."""
    return read_bytes(spark, path).decode()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file as bytes."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


class TemporaryFolder:
    """A uniquely named temporary folder, the only kind of folder this library deletes.

    It is deleted on exit from a ``with`` block, or otherwise when Spark shuts down.
    """

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self.path = f"{parent}/{label}-{uuid.uuid4().hex}"
        self._system, self._located = _resolve_hadoop_path(spark, self.path)
        self._system.mkdirs(self._located)
        self._system.deleteOnExit(self._located)

    def __enter__(self) -> str:
        return self.path

    def __exit__(self, *_) -> None:
        self.remove()

    def remove(self) -> None:
        """Delete the folder and its contents immediately."""
        self._system.delete(self._located, True)
        self._system.cancelDeleteOnExit(self._located)


def create_staging_folder(spark: SparkSession, output: str) -> TemporaryFolder:
    """Create a folder under ``output``, hidden from readers, to stage files before renaming."""
    return TemporaryFolder(spark, output, "_pending")


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
