"""Stores the five telemetry topics in a lake and keeps SQL tables over it; for ``spark-submit``.

With ``--once`` the job stores what has arrived, reports what the tables hold for each
day, and stops.  Otherwise it goes on until it is stopped.  A feed that fails ends the job.
"""

from __future__ import annotations

import argparse
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession

from roadlake.feeds import FEEDS, Feed
from roadlake.operators.maintenance import Maintenance
from roadlake.sources.lake import Lake
from roadlake.sources.messages import file_source, kafka_source
from roadlake.streaming.ingest import ingest_feeds


def settings(arguments: list[str] | None = None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="ingest_job", description=__doc__)
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--brokers", help="Kafka bootstrap servers")
    source.add_argument("--files", help="folder of Parquet broker records instead of Kafka")
    parser.add_argument("--root", required=True, help="storage root of the lake")
    parser.add_argument("--topic", action="append", default=[], metavar="FEED=TOPIC", help="another topic name for a feed")
    parser.add_argument("--database", default="default", help="where the SQL tables are registered")
    parser.add_argument("--once", action="store_true", help="store what has arrived and stop")
    parser.add_argument("--every", default="30 seconds", help="time between batches")
    parser.add_argument("--merge-hours", type=float, help="merge the feeds' small files this often while the job goes on")
    parser.add_argument("--keep-days", type=float, help="with --merge-hours, drop records whose event time is older")
    return parser.parse_args(arguments)


def stored_per_day(spark: SparkSession, tables: list[str], different: str = "deviceId", called: str = "devices") -> DataFrame:
    """Rows and different values of a column of each registered feed table per UTC day, asked in SQL."""
    one = """
        SELECT '{name}' AS table_name, date_from_unix_date(CAST(floor(unix_micros(`timestamp`) / 86400000000) AS INT)) AS day,
               count(*) AS stored_rows, count(DISTINCT {different}) AS {called}
        FROM {table} GROUP BY 2"""
    return spark.sql(" UNION ALL ".join(one.format(name=t.rsplit(".", 1)[-1], table=t, different=different, called=called) for t in tables))


def run(spark: SparkSession, options: argparse.Namespace) -> DataFrame | None:
    """Ingest until the job is stopped, or once; then returns what the tables hold."""
    topics = dict(t.split("=", 1) for t in options.topic)
    unknown = set(topics) - set(FEEDS)
    if unknown:
        raise ValueError(f"no such feed: {', '.join(sorted(unknown))}")
    feeds = [f.with_topic(topics.get(f.name, f.topic_name)) for f in FEEDS.values()]
    lake = Lake(options.root)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS spark_catalog.{options.database}")

    def source(feed):
        return kafka_source(spark, options.brokers, feed.topic_name) if options.brokers else file_source(spark, options.files)

    trigger = {"availableNow": True} if options.once else {"processingTime": options.every}
    tables = lake.register(spark, feeds, options.database)
    running = ingest_feeds(spark, source, lake, feeds, trigger, options.database)
    if options.once or not options.merge_hours:
        running.wait()
        return stored_per_day(spark, tables) if options.once else None
    upkeep = Maintenance(spark, lake)
    while True:
        try:
            running.wait(options.merge_hours * 3600)
            return None
        except TimeoutError:
            oldest = options.keep_days and datetime.now(timezone.utc) - timedelta(days=options.keep_days)
            maintain(upkeep, feeds, options.database, oldest.isoformat() if oldest else None)


def maintain(upkeep: Maintenance, feeds: list[Feed], database: str, cutoff: str | None = None) -> None:
    """Merge the feeds' small files, drop records before ``cutoff`` (UTC), if given, bring the
    SQL tables up to date and delete files that nobody reads any more."""
    for feed in feeds:
        if upkeep.run(feed, cutoff):
            upkeep.lake.register(upkeep.spark, [feed], database)
    upkeep.delete_replaced()


if __name__ == "__main__":
    report = run(SparkSession.builder.appName("roadlake-ingest").getOrCreate(), settings())
    if report is not None:
        report.orderBy("table_name", "day").show(1000, truncate=False)
