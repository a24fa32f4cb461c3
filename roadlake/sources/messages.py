"""Broker records in and out: Kafka topics, or Parquet folders standing in for them.

Both sources deliver the Kafka record columns (key, value, topic, partition,
offset, timestamp, timestampType), so decoding and ingest do not care which
one feeds them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadlake.feeds import MESSAGE_SCHEMA
from roadlake.sources import fs


def kafka_options(
    bootstrap_servers: str,
    topics: list[str] | str,
    starting_offsets: str = "earliest",
    max_offsets_per_trigger: int | None = None,
    extra: dict[str, str] | None = None,
) -> dict[str, str]:
    """Options for ``readStream.format('kafka')`` subscribing to ``topics``."""
    if isinstance(topics, str):
        topics = [topics]
    opts = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": ",".join(topics),
        "startingOffsets": starting_offsets,
        # A deleted or compacted offset range must fail the query, not skip rows.
        "failOnDataLoss": "true",
    }
    if max_offsets_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    opts.update(extra or {})
    return opts


def kafka_source(spark: SparkSession, bootstrap_servers: str, topics: list[str] | str, **kwargs) -> DataFrame:
    """Stream of broker records from Kafka (needs the spark-sql-kafka package)."""
    return spark.readStream.format("kafka").options(**kafka_options(bootstrap_servers, topics, **kwargs)).load()


def file_source(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of broker records from Parquet files, in the Kafka record layout.

    ``path`` is a folder, or a single ``.parquet`` file whose folder is watched
    for that file name only.
    """
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    folder, pattern = split_file_path(spark, path)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    return reader.parquet(folder)


def split_file_path(spark: SparkSession, path: str) -> tuple[str, str | None]:
    """``(folder, file-name filter)`` for streaming a folder or a single file."""
    path = path.rstrip("/")
    if path.endswith(".parquet") and not _is_dir(spark, path):
        folder, _, name = path.rpartition("/")
        return folder, name
    return path, None


def _is_dir(spark: SparkSession, path: str) -> bool:
    parent, _, name = path.rpartition("/")
    return any(n == name and is_dir for n, is_dir in fs.list_children(spark, parent))


def kafka_sink_options(bootstrap_servers: str, checkpoint: str, topic: str | None = None) -> dict[str, str]:
    """Options for ``writeStream.format('kafka')``; rows carry ``topic`` unless fixed here."""
    opts = {"kafka.bootstrap.servers": bootstrap_servers, "checkpointLocation": checkpoint}
    if topic:
        opts["topic"] = topic
    return opts


def publish_to_kafka(messages: DataFrame, bootstrap_servers: str, topic: str | None = None) -> None:
    """Batch-publish ``(topic, key, value)`` rows; the sink batches within each task."""
    writer = messages.write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
    if topic:
        writer = writer.option("topic", topic)
    writer.save()


def publish_to_folder(messages: DataFrame, path: str) -> None:
    """Append ``(topic, key, value)`` rows to a Parquet folder partitioned by topic,
    the offline stand-in for a broker."""
    messages.write.mode("append").partitionBy("topic").parquet(path)
