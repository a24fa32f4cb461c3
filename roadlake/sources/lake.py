"""The feed lake: one folder and one checkpoint per feed under a root.

``<root>/data/<feed>`` holds a feed and ``<root>/checkpoints/<feed>`` its streaming
progress.  The root is any Hadoop file-system URI (``s3a://``, ``hdfs://``, ``file:``);
credentials come from the cluster's provider chain.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass, field
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlake.feeds import FEEDS, Feed
from roadlake.sources import fs, versioned

#: Ingest batches whose commits share a folder, so that old ones need not be listed.
_GROUP = 1000
#: Begins the names of parts that hold rows of another table, as they were there.
IMPORTED = "import-"
_registering = Lock()


class CheckpointMissingError(RuntimeError):
    """A feed has committed batches but its checkpoint is gone."""


@dataclass(frozen=True)
class Part:
    """Rows that were written together: their first and last UTC day (ISO text, None if
    unknown), and whether they fill files of the target size."""

    first: str | None = None
    last: str | None = None
    full: bool = False


@dataclass(frozen=True)
class Snapshot:
    """What a feed consists of at one instant."""

    number: int = 0
    #: Last ingest batch whose rows are in ``parts``.
    settled: int = -1
    parts: dict[str, Part] = field(default_factory=dict)
    #: Later ingest batches and the names of their parts.
    batches: dict[int, str] = field(default_factory=dict)

    @property
    def names(self) -> list[str]:
        return [*self.parts, *self.batches.values()]


@dataclass(frozen=True)
class Lake:
    """Feed storage that can be rewritten while the ingest goes on.

    A feed's rows lie in ``<root>/data/<feed>/rows/part=<name>``, and a part never changes.
    The ingest adds one part for each micro-batch and commits it with a marker.  Maintenance
    merges parts or drops rows: it writes new parts for what it changes, then publishes the
    list of valid ones, with the last batch that they cover.  Readers take the newest list
    and the batches after it, so they see a feed before or after a rewrite, never a mix.
    The ingest and one maintenance run never write the same file.
    """

    root: str

    def home(self, feed: Feed | str) -> str:
        return f"{self.root.rstrip('/')}/data/{_name(feed)}"

    def part_path(self, feed: Feed | str, name: str) -> str:
        return f"{self.home(feed)}/rows/part={name}"

    def checkpoint_path(self, feed: Feed | str) -> str:
        return f"{self.root.rstrip('/')}/checkpoints/{_name(feed)}"

    def snapshot(self, spark: SparkSession, feed: Feed | str) -> Snapshot:
        number, text = versioned.read_pointer(spark, self.home(feed))
        listed = json.loads(text) if text else {"settled": -1, "parts": {}}
        settled = listed["settled"]
        batches: dict[int, str] = {}
        commits = f"{self.home(feed)}/commits"
        for group, _ in fs.list_children(spark, commits):
            if int(group) >= (settled + 1) // _GROUP:
                for name, _ in fs.list_children(spark, f"{commits}/{group}"):
                    batch = int(name.split("-")[1])
                    if batch > settled:
                        batches[batch] = name
        parts = {name: Part(*values) for name, values in listed["parts"].items()}
        return Snapshot(number, settled, parts, dict(sorted(batches.items())))

    def publish(self, spark: SparkSession, feed: Feed | str, based_on: Snapshot, parts: dict[str, Part], settled: int) -> None:
        """Replace the list of parts; fails if another one was published since ``based_on``."""
        listed = {"settled": settled, "parts": {n: [p.first, p.last, p.full] for n, p in parts.items()}}
        versioned.put_pointer(spark, self.home(feed), json.dumps(listed), based_on.number)

    def store_batch(self, spark: SparkSession, feed: Feed, rows: DataFrame, batch_id: int) -> None:
        """Add a micro-batch to a feed.  One that was committed before is left as it is."""
        known = self.snapshot(spark, feed)
        if batch_id <= known.settled or batch_id in known.batches:
            return
        name = f"batch-{batch_id:012d}-{uuid.uuid4().hex[:8]}"
        fs.note_made(self.part_path(feed, name))
        rows.select(*feed.columns).write.mode("errorifexists").parquet(self.part_path(feed, name))
        fs.create_text(spark, f"{self.home(feed)}/commits/{batch_id // _GROUP:09d}/{name}", "")

    def import_rows(self, spark: SparkSession, feed: Feed, rows: DataFrame) -> None:
        """Add the rows of an existing table to a feed."""
        known = self.snapshot(spark, feed)
        name = f"{IMPORTED}{uuid.uuid4().hex[:12]}"
        fs.note_made(self.part_path(feed, name))
        rows.select(*feed.columns).write.mode("errorifexists").parquet(self.part_path(feed, name))
        self.publish(spark, feed, known, {**known.parts, name: Part()}, known.settled)

    def read_parts(self, spark: SparkSession, feed: Feed, names: list[str]) -> DataFrame:
        if not names:
            return spark.createDataFrame([], feed.schema)
        return spark.read.schema(feed.schema).parquet(*(self.part_path(feed, n) for n in names))

    def read(self, spark: SparkSession, feed: Feed) -> DataFrame:
        """A feed's stored rows now, with the declared schema even when empty."""
        return self.read_parts(spark, feed, self.snapshot(spark, feed).names)

    def register(self, spark: SparkSession, feeds: list[Feed] | None = None, database: str = "default") -> list[str]:
        """Expose each feed to SQL under its name, for all sessions that share the catalog.

        The catalog keeps a view over the feed's folder that selects its valid parts.  It is
        replaced in one step, so a query sees the feed before or after a change.  Call this
        after each ingest or rewrite; returns the qualified names.
        """
        names = []
        for feed in feeds or list(FEEDS.values()):
            # a part without rows gives the folder its columns while a feed is empty
            if not fs.exists(spark, self.part_path(feed, "none")):
                spark.createDataFrame([], feed.schema).write.mode("ignore").parquet(self.part_path(feed, "none"))
            qualified = f"spark_catalog.{database}.{feed.name}"
            _drop_external_table(spark, qualified)
            columns = ", ".join(f"`{c}`" for c in feed.columns)
            # the ingest and maintenance may both register a feed; the later one must see all
            with _registering:
                parts = ", ".join(f"'{n}'" for n in ["none", *self.snapshot(spark, feed).names])
                spark.sql(
                    f"CREATE OR REPLACE VIEW {qualified} AS SELECT {columns} "
                    f"FROM parquet.`{self.home(feed)}/rows` WHERE part IN ({parts})"
                )
            names.append(qualified)
        return names

    def feeds_present(self, spark: SparkSession) -> list[str]:
        """Feed folders found under ``<root>/data``."""
        return [n for n, is_dir in fs.list_children(spark, f"{self.root.rstrip('/')}/data") if is_dir and n in FEEDS]

    def guard_checkpoint(self, spark: SparkSession, feed: Feed) -> None:
        """Refuse to ingest into a feed that has committed batches but no checkpoint.

        A fresh checkpoint would number its batches from 0 again, and these would be taken
        for batches that are stored already: rows would be lost silently.
        """
        known = self.snapshot(spark, feed)
        if (known.batches or known.settled >= 0) and not has_checkpoint(spark, self.checkpoint_path(feed)):
            raise CheckpointMissingError(
                f"{self.home(feed)} has committed batches but checkpoint {self.checkpoint_path(feed)} is missing; "
                "restore the checkpoint or ingest into a new root"
            )


def _name(feed: Feed | str) -> str:
    return feed if isinstance(feed, str) else feed.name


def has_checkpoint(spark: SparkSession, checkpoint: str) -> bool:
    """Whether a query has planned a batch there; it may have died before committing one."""
    return any(not n.startswith(".") for n, _ in fs.list_children(spark, f"{checkpoint.rstrip('/')}/offsets"))


def _drop_external_table(spark: SparkSession, qualified: str) -> None:
    """Free a name that an external table holds; a managed table is reported, not dropped."""
    if not spark.catalog.tableExists(qualified):
        return
    kind = spark.sql(f"DESCRIBE TABLE EXTENDED {qualified}").where(F.col("col_name") == "Type").first()
    kind = kind["data_type"].strip().upper() if kind else ""
    if kind == "MANAGED":
        raise RuntimeError(f"{qualified} is a managed table; not replacing it")
    if kind == "EXTERNAL":
        spark.sql(f"DROP TABLE {qualified}")


def register_tables(
    spark: SparkSession, folder: str, database: str = "default", feeds: list[str] | None = None
) -> list[str]:
    """Expose each feed folder under ``folder`` to SQL under the feed's name.

    A child named ``<feed>`` or ``<feed>.parquet`` becomes an external Parquet table with
    the feed's declared schema, so an empty feed is queryable.  A feed that a lake's ingest
    writes is registered by :meth:`Lake.register`.  Existing external tables and views of
    the same name are replaced; a managed table of that name is left alone and reported as
    an error.  Returns the qualified table names.
    """
    wanted = set(feeds or FEEDS)
    found = {}
    for child, _ in fs.list_children(spark, folder):
        name = child[: -len(".parquet")] if child.endswith(".parquet") else child
        if name in wanted and name not in found:
            found[name] = f"{folder.rstrip('/')}/{child}"
    names = []
    for name, path in sorted(found.items()):
        if fs.exists(spark, f"{path}/rows"):
            names += Lake(folder.rstrip("/").removesuffix("/data")).register(spark, [FEEDS[name]], database)
            continue
        qualified = f"spark_catalog.{database}.{name}"
        _drop_external_table(spark, qualified)
        spark.sql(f"DROP VIEW IF EXISTS {qualified}")
        spark.catalog.createTable(qualified, path=path, source="parquet", schema=FEEDS[name].schema)
        names.append(qualified)
    return names


def refresh_tables(spark: SparkSession, names: list[str]) -> None:
    """Make rows appended since registration visible to SQL."""
    for name in names:
        spark.catalog.refreshTable(name)
