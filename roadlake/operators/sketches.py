"""One-pass approximate summaries with bounded memory per group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlake.feeds import FEEDS
from roadlake.functions.codec import decode_records
from roadlake.functions.times import utc_hour
from roadlake.operators.common import not_null


def approx_distinct_devices_hourly(vehicle: DataFrame, lg_k: int = 12) -> DataFrame:
    """Readings (exact) and distinct devices (HyperLogLog sketch) per UTC hour.

    Sketches are mergeable, so partial sketches are combined across tasks and
    could be rolled up to days without rereading rows.  Small hours are exact:
    the sketch keeps individual hashes until it fills up.
    """
    return (
        not_null(vehicle, "deviceId", "timestamp")
        .groupBy(utc_hour(F.col("timestamp")).alias("hour"))
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.hll_sketch_estimate(F.hll_sketch_agg("deviceId", lg_k)).alias("devices_estimate"),
        )
    )


def approx_speed_quantiles_by_make(vehicle: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles and 90th percentile of speed per make, one pass.

    ``accuracy`` bounds the rank error to readings / accuracy.
    """
    rows = not_null(vehicle, "speed").where(~F.isnan("speed"))
    q = F.percentile_approx("speed", [0.25, 0.5, 0.75, 0.9], accuracy)
    return (
        rows.groupBy("make")
        .agg(F.count(F.lit(1)).alias("readings"), q.alias("q"))
        .select(
            "make",
            "readings",
            *[F.col("q")[i].alias(name) for i, name in enumerate(["p25", "p50", "p75", "p90"])],
        )
    )


def approx_heavy_devices(messages: DataFrame, share: float = 0.01) -> DataFrame:
    """Devices sending at least ``share`` of all broker messages, with counts.

    Counting is a map-side combined aggregation: each task ships at most one
    partial count per device, so memory per task is bounded by the devices it
    sees, never by the messages.  The total is a scalar subquery.
    """
    tagged = decode_records(messages, "value", FEEDS["vehicle_data"].schema, names=["deviceId"])
    total = messages.agg(F.count(F.lit(1))).scalar()
    return (
        tagged.where(F.col("deviceId").isNotNull())
        .groupBy("deviceId")
        .agg(F.count(F.lit(1)).alias("messages_estimate"))
        .where(F.col("messages_estimate") >= F.lit(share) * total)
    )
