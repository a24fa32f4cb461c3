"""Small file-system helpers over Hadoop's FileSystem API.

They accept any URI Spark can read (``file:``, ``hdfs:``, ``s3a:`` ...), so the
same code runs on a laptop and on a cluster's shared storage.
"""

from __future__ import annotations

import time

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, uri: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(uri)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, uri: str) -> bool:
    fs, path = _fs_and_path(spark, uri)
    return bool(fs.exists(path))


def list_children(spark: SparkSession, uri: str) -> list[tuple[str, bool]]:
    """``(name, is_directory)`` of the entries directly under ``uri``."""
    fs, path = _fs_and_path(spark, uri)
    if not fs.exists(path):
        return []
    return [(s.getPath().getName(), bool(s.isDirectory())) for s in fs.listStatus(path)]


def total_bytes(spark: SparkSession, uri: str) -> int:
    """Bytes of the data files under ``uri`` (hidden and metadata files skipped)."""
    fs, path = _fs_and_path(spark, uri)
    if not fs.exists(path):
        return 0
    total = 0
    files = fs.listFiles(path, True)
    while files.hasNext():
        status = files.next()
        name = status.getPath().getName()
        if not name.startswith(("_", ".")):
            total += int(status.getLen())
    return total


def age_seconds(spark: SparkSession, uri: str) -> float:
    """Seconds since a file was last written."""
    fs, path = _fs_and_path(spark, uri)
    return time.time() - fs.getFileStatus(path).getModificationTime() / 1000


def mkdirs(spark: SparkSession, uri: str) -> None:
    fs, path = _fs_and_path(spark, uri)
    fs.mkdirs(path)


def write_text(spark: SparkSession, uri: str, text: str) -> None:
    """Write a small text file, replacing it if present."""
    fs, path = _fs_and_path(spark, uri)
    out = fs.create(path, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, uri: str) -> str | None:
    fs, path = _fs_and_path(spark, uri)
    if not fs.exists(path):
        return None
    stream = fs.open(path)
    try:
        jvm = spark.sparkContext._jvm
        return str(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def create_text(spark: SparkSession, uri: str, text: str) -> bool:
    """Write a small new text file in one put; False if the file is there already."""
    fs, path = _fs_and_path(spark, uri)
    try:
        out = fs.create(path, False)
    except Py4JJavaError as error:
        if "AlreadyExists" in error.java_exception.getClass().getName():
            return False
        raise
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    return True


#: Folders that this process has written.
_made: set[str] = set()


def note_made(uri: str) -> None:
    """Remember a folder that the caller is about to create, so that it may be deleted again."""
    _made.add(uri)


def delete_made(spark: SparkSession, uri: str) -> bool:
    """Delete a folder if this process made it; others stay, and the result is False."""
    if uri not in _made:
        return False
    fs, path = _fs_and_path(spark, uri)
    fs.delete(path, True)
    _made.discard(uri)
    return True
