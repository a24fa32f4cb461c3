"""Results kept current by a stream, correct however late a row arrives.

Each micro-batch is reduced to mergeable partial aggregates (counts, sums,
maxima, partial sessions) and written once to a fresh attempt folder
``<table>/<part>/batch-<id>-<attempt>``; a marker ``<table>/_commits/<id>-<attempt>``
then commits it.  Reading merges the committed partials, so a row that arrives
hours behind the watermark still updates its window or session.  A batch
replayed after a failure is skipped when already committed; an interrupted
attempt is never committed and never read.  Nothing is overwritten.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadlake.sources import fs, versioned

# Reduces one micro-batch to partial aggregates: {part name: DataFrame}, or
# {part name: (DataFrame, partition columns)} for a part written partitioned.
PartialFn = Callable[[DataFrame], dict[str, object]]


def committed_attempts(spark: SparkSession, table: str) -> dict[int, str]:
    """Committed batch ids and the attempt folder name of each."""
    out = {}
    for name, _ in fs.list_children(spark, f"{table}/_commits"):
        batch, _, attempt = name.partition("-")
        if batch.isdigit() and attempt:
            out[int(batch)] = f"batch-{int(batch):012d}-{attempt}"
    return out


def write_batch_once(spark: SparkSession, table: str, batch_id: int, parts: Callable[[], dict[str, object]]) -> bool:
    """Write a batch's parts and commit them, unless the batch is committed.

    Returns whether anything was written.
    """
    if batch_id in committed_attempts(spark, table):
        return False
    attempt = uuid.uuid4().hex[:12]
    folder = f"batch-{batch_id:012d}-{attempt}"
    for part, spec in parts().items():
        if isinstance(spec, tuple):
            # A partitioned part shares one folder; the attempt is a partition
            # column, so uncommitted attempts are filtered out by partition.
            df, partition_by = spec
            df.withColumn("attempt", F.lit(folder)).write.mode("append").partitionBy(*partition_by, "attempt").parquet(
                f"{table}/{part}"
            )
        else:
            spec.write.mode("errorifexists").parquet(f"{table}/{part}/{folder}")
    fs.write_text(spark, f"{table}/_commits/{batch_id}-{attempt}", "")
    return True


def start_partials(
    stream: DataFrame,
    partials: PartialFn,
    table: str,
    checkpoint: str,
    trigger: dict | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Start a query that commits each batch's partials under ``table``."""
    spark = stream.sparkSession

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch_once(spark, table, batch_id, lambda: partials(batch))

    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def _rollup(spark: SparkSession, table: str, part: str) -> tuple[str | None, int]:
    version = versioned.current(spark, f"{table}/_rollups/{part}")
    if version is None:
        return None, -1
    return version, int((fs.read_text(spark, f"{version}/COVERS") or "-1").strip())


def read_partials(spark: SparkSession, table: str, part: str, schema, before: int | None = None) -> DataFrame:
    """The committed partials of one part (of batches before ``before`` if
    given): the latest roll-up plus the batches committed after it; empty with
    ``schema`` if none yet."""
    rolled, covers = _rollup(spark, table, part)
    if rolled is not None and before is not None and covers >= before:
        rolled, covers = None, -1
    attempts = committed_attempts(spark, table)
    paths = [f"{rolled}/data"] if rolled else []
    paths += [
        f"{table}/{part}/{folder}"
        for batch, folder in sorted(attempts.items())
        if batch > covers and (before is None or batch < before)
    ]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


def read_batch(spark: SparkSession, table: str, part: str, schema, batch_id: int) -> DataFrame:
    """The rows that one committed batch wrote."""
    return spark.read.schema(schema).parquet(f"{table}/{part}/{committed_attempts(spark, table)[batch_id]}")


def read_partitioned_partials(spark: SparkSession, table: str, part: str, schema, before: int | None = None) -> DataFrame:
    """The committed rows of a partitioned part (of batches before ``before``
    if given).  Filters on its partition columns prune folders."""
    attempts = committed_attempts(spark, table)
    folders = [folder for batch, folder in attempts.items() if before is None or batch < before]
    if not folders or not fs.exists(spark, f"{table}/{part}"):
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(schema).parquet(f"{table}/{part}")
    return rows.where(F.col("attempt").isin(folders)).select(*schema.fieldNames())


def roll_up(spark: SparkSession, table: str, part: str, schema, combine: Callable[[DataFrame], DataFrame]) -> int:
    """Merge the committed partials of ``part`` into one published roll-up, so
    later reads open one folder instead of one per batch.  ``combine`` must
    return rows of the partial shape (sums, counts, maxima, partial sessions).
    Batches committed while this runs stay visible as batches after it.
    Returns the last batch id covered."""
    attempts = committed_attempts(spark, table)
    if not attempts:
        return -1
    covers = max(attempts)
    current = read_partials(spark, table, part, schema, before=covers + 1)
    new = versioned.new_version_path(f"{table}/_rollups/{part}")
    combine(current).write.mode("errorifexists").parquet(f"{new}/data")
    fs.write_text(spark, f"{new}/COVERS", str(covers))
    versioned.publish(spark, f"{table}/_rollups/{part}", new)
    return covers
