"""Stream broker topics into the feed lake.

Per feed: source -> keep the payload -> decode against the feed schema ->
2-minute event-time watermark -> append to the feed's Parquet folder, with a
checkpoint per feed.  One message gives one stored row: repeated, late and
undecodable messages are all stored (the watermark has no stateful operator
after it, so it drops nothing).  Batches are committed by number, so together
with the checkpoint a restart resumes without loss or repeats.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import StreamingQuery

from roadlake.feeds import FEEDS, Feed
from roadlake.functions.codec import decode_records
from roadlake.sources.lake import Lake

# A function returning a fresh stream of broker records for one topic.
SourceFactory = Callable[[Feed], DataFrame]


def decode_stream(messages: DataFrame, feed: Feed) -> DataFrame:
    """The feed's records from a stream (or batch) of broker records."""
    records = decode_records(messages.where(F.col("topic") == feed.topic_name), "value", feed.schema)
    return records.withWatermark(feed.event_time, feed.watermark).alias(feed.name)


def start_feed_ingest(
    messages: DataFrame,
    feed: Feed,
    lake: Lake,
    trigger: dict | None = None,
    query_name: str | None = None,
    database: str | None = None,
) -> StreamingQuery:
    """Start one feed's ingest query appending to ``lake``.

    With a ``database``, the feed's SQL table there is brought up to date after each batch.
    """
    spark = messages.sparkSession
    lake.guard_checkpoint(spark, feed)

    def store(batch: DataFrame, batch_id: int) -> None:
        lake.store_batch(spark, feed, batch, batch_id)
        if database:
            lake.register(spark, [feed], database)

    writer = (
        decode_stream(messages, feed)
        .writeStream.foreachBatch(store)
        .option("checkpointLocation", lake.checkpoint_path(feed))
        .queryName(query_name or f"ingest_{feed.name}")
    )
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


@dataclass
class IngestHandle:
    """Running ingest queries, watched together."""

    queries: dict[str, StreamingQuery]
    spark: SparkSession
    poll_seconds: float = 0.5
    _stopped: bool = field(default=False, repr=False)

    def wait(self, timeout: float | None = None) -> None:
        """Block until every query ends.  If any query fails, stop the others
        and raise its error."""
        deadline = None if timeout is None else time.monotonic() + timeout
        while True:
            failed = [(n, q.exception()) for n, q in self.queries.items() if q.exception() is not None]
            if failed:
                self.stop()
                name, error = failed[0]
                raise RuntimeError(f"ingest of {name} failed: {error}")
            if not any(q.isActive for q in self.queries.values()):
                return
            if deadline is not None and time.monotonic() > deadline:
                raise TimeoutError("ingest did not finish in time")
            # Wait on this handle's own queries only; other queries of the
            # session are not this handle's business.
            running = next(q for q in self.queries.values() if q.isActive)
            try:
                running.awaitTermination(self.poll_seconds)
            except StreamingQueryException:
                pass  # reported through exception() on the next pass

    def stop(self) -> None:
        for q in self.queries.values():
            if q.isActive:
                q.stop()
        self._stopped = True

    def progress(self) -> dict[str, dict | None]:
        return {n: q.lastProgress for n, q in self.queries.items()}


def ingest_feeds(
    spark: SparkSession,
    source: SourceFactory,
    lake: Lake,
    feeds: list[Feed] | None = None,
    trigger: dict | None = None,
    database: str | None = None,
) -> IngestHandle:
    """Start one concurrent ingest query per feed; returns a handle to wait on.

    ``source`` builds each feed's broker stream (for Kafka, a subscription to
    that feed's topic only), and ``feeds`` may carry configured topic names.
    With a ``database``, SQL tables there follow the ingest.
    """
    feeds = feeds or list(FEEDS.values())
    queries: dict[str, StreamingQuery] = {}
    try:
        for feed in feeds:
            queries[feed.name] = start_feed_ingest(source(feed), feed, lake, trigger, database=database)
    except Exception:
        for q in queries.values():
            q.stop()
        raise
    return IngestHandle(queries, spark)


def drain(spark: SparkSession, source: SourceFactory, lake: Lake, feeds: list[Feed] | None = None) -> None:
    """Ingest everything available now, then return (a scheduled backfill run)."""
    ingest_feeds(spark, source, lake, feeds, trigger={"availableNow": True}).wait()
