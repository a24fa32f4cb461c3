"""Tables replaced atomically for readers: versioned folders behind a pointer.

A table at ``<root>`` keeps each version in a folder of its own.  To publish one, a
small new file is put under ``<root>/_pointers``, numbered one higher than the last.
Readers take the highest complete one, so they resolve either the old version or the
new one, never a mix and never nothing.  No file is renamed or overwritten, so this
holds on object stores as well.  Old versions stay, so queries already reading them
finish undisturbed.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from roadlake.sources import fs

POINTERS = "_pointers"
#: Last line of a complete pointer.
_END = "end"
#: Age at which a pointer that is still incomplete belongs to a writer that has died.
ABANDONED_SECONDS = 60


class ConcurrentChangeError(RuntimeError):
    """Another writer has published since the state that a change is based on."""


def new_version_path(root: str) -> str:
    return f"{root.rstrip('/')}/v-{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}"


def read_pointer(spark: SparkSession, root: str) -> tuple[int, str | None]:
    """Number and text of the newest complete pointer; 0 and None before the first."""
    folder = f"{root.rstrip('/')}/{POINTERS}"
    names = sorted((n for n, _ in fs.list_children(spark, folder) if n.isdigit()), reverse=True)
    for name in names:
        text = _complete(spark, f"{folder}/{name}")
        if text is not None:
            return int(name), text
    return 0, None


def _complete(spark: SparkSession, pointer: str) -> str | None:
    text, _, end = (fs.read_text(spark, pointer) or "").rpartition("\n")
    return text if end == _END else None


def put_pointer(spark: SparkSession, root: str, text: str, after: int) -> None:
    """Publish ``text`` as the pointer that follows number ``after``; fails if there is one."""
    number = after + 1
    while not fs.create_text(spark, name := f"{root.rstrip('/')}/{POINTERS}/{number:012d}", f"{text}\n{_END}"):
        if _complete(spark, name) is not None or fs.age_seconds(spark, name) < ABANDONED_SECONDS:
            raise ConcurrentChangeError(f"{name} was published by another writer")
        number += 1


def current(spark: SparkSession, root: str) -> str | None:
    """The current version folder of the table at ``root``, if any."""
    return read_pointer(spark, root)[1]


def publish(spark: SparkSession, root: str, version: str) -> None:
    """Make ``version`` the current version of the table at ``root``."""
    put_pointer(spark, root, version, read_pointer(spark, root)[0])


def write_version(df: DataFrame, root: str, partition_by: list[str] | None = None, files: int | None = None) -> str:
    """Write ``df`` as a new version and publish it; returns the version folder."""
    version = new_version_path(root)
    out = df.repartition(files) if files else df
    writer = out.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(version)
    publish(df.sparkSession, root, version)
    return version


def read_current(spark: SparkSession, root: str, schema: StructType | None = None) -> DataFrame:
    version = current(spark, root)
    if version is None:
        if schema is None:
            raise FileNotFoundError(f"no published version under {root}")
        return spark.createDataFrame([], schema)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(version)
