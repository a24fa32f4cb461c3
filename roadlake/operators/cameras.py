"""Traffic-camera jobs: activity counts, busiest cameras, convoys and snapshot export."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from roadlake.functions.times import time_bucket, utc_day, utc_hour, utc_minute
from roadlake.operators.common import not_null, sql_utc
from roadlake.operators.ranks import exact_medians
from roadlake.operators.sequences import with_previous
from roadlake.workspace import checkpoint_root


def camera_hourly_counts(traffic: DataFrame) -> DataFrame:
    """Records, distinct devices and non-empty snapshots per camera and UTC hour."""
    has_snapshot = F.col("snapshot").isNotNull() & (F.length("snapshot") > 0)
    return (
        not_null(traffic, "cameraId", "timestamp")
        .groupBy("cameraId", utc_hour(F.col("timestamp")).alias("hour"))
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.countDistinct("deviceId").alias("devices"),
            F.sum(has_snapshot.cast("long")).alias("snapshots"),
        )
    )


def top_busiest_cameras(traffic: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` cameras with the most records (ties: least camera id)."""
    per_camera = (
        not_null(traffic, "cameraId")
        .groupBy("cameraId")
        .agg(F.count(F.lit(1)).alias("records"), F.countDistinct("deviceId").alias("devices"))
    )
    order = [F.col("records").desc(), F.col("cameraId").asc()]
    top = per_camera.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "cameraId", "records", "devices"
    )


def co_located_device_groups(traffic: DataFrame) -> DataFrame:
    """Devices seen by the same camera in the same minute, grouped transitively.

    The links form a bipartite graph of devices and (camera, minute) sightings;
    groups are its connected components, found by min-label propagation with
    pointer jumping.  No device pairs are ever materialised, so a sighting shared
    by many devices costs one row per device.  Lineage is cut after every round
    with a reliable checkpoint.
    """
    checkpoint_root(traffic.sparkSession)
    visits = (
        not_null(traffic, "deviceId", "cameraId", "timestamp")
        .select("cameraId", utc_minute(F.col("timestamp")).alias("minute"), "deviceId")
        .distinct()
    )
    shared = visits.groupBy("cameraId", "minute").agg(F.count(F.lit(1)).alias("n")).where("n >= 2")
    edges = visits.join(shared.select("cameraId", "minute"), ["cameraId", "minute"], "left_semi").checkpoint()
    labels = edges.select("deviceId").distinct().withColumn("label", F.col("deviceId")).checkpoint()
    while True:
        sighting = edges.join(labels, "deviceId").groupBy("cameraId", "minute").agg(F.min("label").alias("label"))
        spread = edges.join(sighting, ["cameraId", "minute"]).groupBy("deviceId").agg(F.min("label").alias("label"))
        hop = spread.alias("a").join(spread.alias("b"), F.col("a.label") == F.col("b.deviceId"), "left")
        jumped = hop.select(
            F.col("a.deviceId").alias("deviceId"), F.least(F.col("a.label"), F.col("b.label")).alias("label")
        ).checkpoint()
        changed = (
            jumped.alias("n")
            .join(labels.alias("o"), "deviceId")
            .where(F.col("n.label") != F.col("o.label"))
            .limit(1)
            .count()
        )
        labels = jumped
        if changed == 0:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "label").select("deviceId", F.col("label").alias("group_id"), "group_size")


# Standard base64 with correct padding, as the camera encodes snapshots.
_BASE64 = r"^(?:[A-Za-z0-9+/]{4})*(?:[A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?\z"

_MANIFEST = StructType(
    [
        StructField("id", StringType()),
        StructField("cameraId", StringType()),
        StructField("day", DateType()),
        StructField("bytes", LongType()),
    ]
)


def _image_writer(root: str):
    # Runs on the executors; self-contained so it needs nothing but pyarrow there.
    def write(batches):
        import base64
        from urllib.parse import quote

        import pandas as pd
        import pyarrow.fs as pafs

        uri = root
        if uri.startswith("s3a://"):
            uri = "s3://" + uri[len("s3a://") :]
        elif uri.startswith("file:") and not uri.startswith("file://"):
            uri = "file://" + uri[len("file:") :]
        elif "://" not in uri:
            uri = "file://" + uri
        fs, base = pafs.FileSystem.from_uri(uri)
        made = set()
        for batch in batches:
            sizes = []
            for ident, camera, day, text in zip(batch["id"], batch["cameraId"], batch["day"], batch["snapshot"]):
                image = base64.b64decode(text)
                folder = f"{base}/{quote(camera, safe='')}/{day.isoformat()}"
                if folder not in made:
                    fs.create_dir(folder, recursive=True)
                    made.add(folder)
                with fs.open_output_stream(f"{folder}/{quote(ident, safe='')}") as out:
                    out.write(image)
                sizes.append(len(image))
            yield pd.DataFrame(
                {
                    "id": batch["id"],
                    "cameraId": batch["cameraId"],
                    "day": batch["day"],
                    "bytes": pd.Series(sizes, dtype="int64", index=batch.index),
                }
            )

    return write


def extract_camera_snapshots(traffic: DataFrame, root: str) -> DataFrame:
    """Decode valid base64 snapshots and write each image to
    ``<root>/<cameraId>/<day>/<id>``; returns one manifest row per image.

    Files are written by the executors straight to shared storage, one task per
    partition; a rerun writes the same paths, so it overwrites rather than adds.
    The manifest is checkpointed so the images are written once.
    """
    checkpoint_root(traffic.sparkSession)
    valid = (
        not_null(traffic, "id", "cameraId", "timestamp", "snapshot")
        .where((F.length("snapshot") > 0) & F.col("snapshot").rlike(_BASE64))
    )
    one_per_id = (
        valid.groupBy("id")
        .agg(F.min(F.struct("timestamp", "cameraId", "snapshot")).alias("r"))
        .select("id", "r.cameraId", utc_day(F.col("r.timestamp")).alias("day"), "r.snapshot")
    )
    return one_per_id.mapInPandas(_image_writer(root), _MANIFEST).checkpoint()


# Reference SQL (DuckDB) for the jobs above, used by the tests.
CAMERA_HOURLY_COUNTS_SQL = f"""
SELECT "cameraId", date_trunc('hour', {sql_utc('"timestamp"')}) AS hour, count(*) AS records,
       count(DISTINCT "deviceId") AS devices,
       count(CASE WHEN snapshot IS NOT NULL AND length(snapshot) > 0 THEN 1 END) AS snapshots
FROM traffic_data WHERE "cameraId" IS NOT NULL AND "timestamp" IS NOT NULL GROUP BY ALL
"""

TOP_BUSIEST_CAMERAS_SQL = """
WITH c AS (SELECT "cameraId", count(*) AS records, count(DISTINCT "deviceId") AS devices
           FROM traffic_data WHERE "cameraId" IS NOT NULL GROUP BY ALL),
r AS (SELECT CAST(row_number() OVER (ORDER BY records DESC, "cameraId") AS INTEGER) AS rank, * FROM c)
SELECT rank, "cameraId", records, devices FROM r WHERE rank <= 10
"""


def camera_snapshot_coverage(traffic: DataFrame) -> DataFrame:
    """Per camera and UTC day: records and the share carrying a decodable
    snapshot (non-empty standard base64), to spot failing cameras."""
    rows = not_null(traffic, "cameraId", "timestamp")
    valid = F.col("snapshot").isNotNull() & (F.length("snapshot") > 0) & F.col("snapshot").rlike(_BASE64)
    return (
        rows.groupBy("cameraId", utc_day(F.col("timestamp")).alias("day"))
        .agg(F.count(F.lit(1)).alias("records"), F.sum(valid.cast("long")).alias("with_snapshot"))
        .withColumn("coverage", F.col("with_snapshot") / F.col("records"))
    )


CAMERA_SNAPSHOT_COVERAGE_SQL = f"""
SELECT "cameraId", CAST({sql_utc('"timestamp"')} AS DATE) AS day, count(*) AS records,
       count(*) FILTER (WHERE snapshot IS NOT NULL AND length(snapshot) > 0
                        AND regexp_full_match(snapshot, '(?:[A-Za-z0-9+/]{{4}})*(?:[A-Za-z0-9+/]{{2}}==|[A-Za-z0-9+/]{{3}}=)?'))
         AS with_snapshot,
       with_snapshot / count(*) AS coverage
FROM traffic_data WHERE "cameraId" IS NOT NULL AND "timestamp" IS NOT NULL GROUP BY ALL
"""


def camera_travel_times(traffic: DataFrame, gap_seconds: int = 600) -> DataFrame:
    """Passages from one camera to another that a device reaches next, within ``gap_seconds``:
    their number, the devices that made them, and the mean and exact median time."""
    seen = not_null(traffic, "deviceId", "cameraId", "timestamp").select("deviceId", "timestamp", "cameraId").distinct()
    order = [F.col("timestamp"), F.col("cameraId")]
    moves = with_previous(seen, ["deviceId"], order, ["timestamp", "cameraId"], time_bucket(F.col("timestamp"), gap_seconds))
    micros = F.unix_micros("timestamp") - F.unix_micros("prev_timestamp")
    passages = moves.select(
        F.col("prev_cameraId").alias("from_camera"), F.col("cameraId").alias("to_camera"), "deviceId", micros.alias("micros")
    ).where((F.col("from_camera") != F.col("to_camera")) & (F.col("micros") <= gap_seconds * 1_000_000))
    pair = ["from_camera", "to_camera"]
    summed = passages.groupBy(*pair).agg(
        F.count(F.lit(1)).alias("passages"),
        F.count_distinct("deviceId").alias("devices"),
        (F.avg("micros") / 1_000_000).alias("mean_seconds"),
    )
    medians = exact_medians(passages, pair, "micros", gap_seconds * 1_000_000)
    return summed.join(medians, pair).select(*summed.columns, (F.col("median") / 1_000_000).alias("median_seconds"))


CAMERA_TRAVEL_TIMES_SQL = """
WITH s AS (SELECT DISTINCT "deviceId", "timestamp" AS t, "cameraId" AS c FROM traffic_data
           WHERE "deviceId" IS NOT NULL AND "cameraId" IS NOT NULL AND "timestamp" IS NOT NULL),
p AS (SELECT "deviceId", lag(c) OVER w AS from_camera, c AS to_camera, epoch_us(t) - epoch_us(lag(t) OVER w) AS us
      FROM s WINDOW w AS (PARTITION BY "deviceId" ORDER BY t, c))
SELECT from_camera, to_camera, count(*) AS passages, count(DISTINCT "deviceId") AS devices,
       avg(us) / 1e6 AS mean_seconds, median(us) / 1e6 AS median_seconds
FROM p WHERE from_camera <> to_camera AND us <= 600000000 GROUP BY ALL
"""
