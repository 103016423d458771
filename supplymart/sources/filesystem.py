"""Lightweight metadata operations using the same Hadoop file systems and credentials as Spark's readers."""

import re
from urllib.parse import unquote
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

from supplymart.errors import MissingInput


def _open(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, so it resolves the same way on every node."""
    fs, hadoop_path = _open(spark, path)
    return unquote(fs.makeQualified(hadoop_path).toUri().toString())


def literal(path: str) -> str:
    """Escape glob metacharacters so Spark's readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = _open(spark, path)
    return fs.exists(hadoop_path)


def require_path(spark: SparkSession, path: str, description: str) -> None:
    """Raise `MissingInput` with a readable message if `path` does not exist."""
    if not exists(spark, path):
        raise MissingInput(f"{description} not found: {path}")


def find_max_name(spark: SparkSession, directory: str, pattern: str) -> str | None:
    """Return the lexicographically greatest name in `directory` matching the glob pattern, or None if nothing matches."""
    fs, glob_path = _open(spark, f"{literal(directory)}/{pattern}")
    sorted_statuses = fs.globStatus(glob_path)
    return sorted_statuses[-1].getPath().getName() if sorted_statuses else None


def size(spark: SparkSession, path: str) -> int:
    """Return the file size in bytes."""
    fs, hadoop_path = _open(spark, path)
    return fs.getFileStatus(hadoop_path).getLen()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read the contents of a small file into memory."""
    fs, hadoop_path = _open(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def create_file_atomically(spark: SparkSession, path: str, content: bytes) -> bool:
    """Atomically create a small file. Return False, leaving it unchanged, if it already exists."""
    fs, target_path = _open(spark, path)
    _, temp_path = _open(spark, f"{path}.{uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    if not fs.exists(target_path) and fs.rename(temp_path, target_path):
        return True
    fs.delete(temp_path, False)
    return False


class RunFolder:
    """A uniquely named directory for the current run. This is the only kind of directory the library ever deletes."""

    def __init__(self, spark: SparkSession, parent: str, label: str) -> None:
        self._spark = spark
        self.path = qualify_path(spark, f"{parent}/{label}-{uuid4().hex}")

    def discard(self) -> None:
        """Recursively delete the directory and its contents."""
        fs, hadoop_path = _open(self._spark, self.path)
        fs.delete(hadoop_path, True)
