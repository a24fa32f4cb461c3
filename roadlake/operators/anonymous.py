"""Vehicle tracks for sharing outside, without anything that identifies a device."""

from __future__ import annotations

import hmac
import secrets

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlake.functions.positions import cell, latitude, longitude
from roadlake.functions.times import utc_day, utc_minute
from roadlake.operators.common import distinct_rows, not_null

#: Setting that holds the secret; Spark hides the values of settings with such a name.
SECRET_SETTING = "spark.roadlake.pseudonym.secret"


def session_secret(spark: SparkSession) -> str:
    """The secret of the session's settings, or a new one that is used only now."""
    return spark.conf.get(SECRET_SETTING, None) or secrets.token_hex(32)


def export_anonymous_tracks(vehicle: DataFrame, folder: str, secret: str) -> DataFrame:
    """Write the positioned readings under ``folder`` and return them as written.

    A reading has a pseudonym, its minute, its 0.01-degree cell and its speed.  Pseudonyms
    are keyed digests of device and UTC day: equal within a day, and of no use to anyone
    without ``secret``.  The secret travels inside the tasks' code only, so it is in no plan
    and in no file.  Exact repeats count once.
    """

    @F.pandas_udf("string")
    def pseudonym(day_and_device: pd.Series) -> pd.Series:
        codes, names = pd.factorize(day_and_device)
        return pd.Series([hmac.digest(secret.encode(), n.encode(), "sha256").hex() for n in names], dtype=object).take(codes).reset_index(drop=True)

    lat, lon = latitude(F.col("location")), longitude(F.col("location"))
    rows = distinct_rows(not_null(vehicle, "deviceId", "timestamp", "location"), ["deviceId", "timestamp", "location", "speed"])
    placed = rows.select("deviceId", "timestamp", "speed", lat.alias("lat"), lon.alias("lon")).where("lat is not null and lon is not null")
    tracks = placed.select(
        pseudonym(F.concat_ws(" ", utc_day(F.col("timestamp")).cast("string"), "deviceId")).alias("pseudonym"),
        utc_minute(F.col("timestamp")).alias("minute"),
        cell(F.col("lat"), 100).alias("cell_lat"),
        cell(F.col("lon"), 100).alias("cell_lon"),
        "speed",
    )
    tracks.write.mode("errorifexists").parquet(folder)
    return vehicle.sparkSession.read.schema(tracks.schema).parquet(folder)
