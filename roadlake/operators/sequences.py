"""Ordered per-key sequences without putting a whole key in one task.

Trips, runs and as-of lookups need each row's predecessor in a per-device time
order.  A window partitioned by device alone sends a device's whole history to
one task, which fails when one device holds a large share of the rows.  These
helpers cut each key's sequence into time buckets: the window runs per
(key, bucket), and a small per-bucket summary carries the state across bucket
edges.  Work per task is bounded by one bucket of one key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadlake.functions.times import time_bucket

_BUCKET = "_seq_bucket"


def _prepare(df: DataFrame, bucket: Column) -> DataFrame:
    return df.withColumn(_BUCKET, bucket)


def with_previous(
    df: DataFrame,
    keys: list[str],
    order: list[Column],
    values: list[str],
    bucket: Column,
    prefix: str = "prev_",
) -> DataFrame:
    """Add ``<prefix><v>``: the value ``v`` of the row just before, per ``keys``.

    ``order`` lists ascending sort expressions that define the sequence;
    ``bucket`` must never decrease along it (a time bucket of the first order
    column).  The first row of a key gets NULLs.
    """
    df = _prepare(df, bucket)
    part = [*keys, _BUCKET]
    w = Window.partitionBy(*part).orderBy(*order)
    local = df.select(
        "*",
        *[F.lag(v).over(w).alias(prefix + v) for v in values],
        (F.row_number().over(w) == 1).alias("_seq_first"),
    )
    order_key = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)])
    # Summarised from the windowed rows, which are already partitioned by
    # (keys, bucket): no further shuffle of the full input.
    last_in_bucket = local.groupBy(*part).agg(
        F.max_by(F.struct(*[F.col(v).alias(v) for v in values]), order_key).alias("_seq_last")
    )
    carried = last_in_bucket.select(
        *part,
        F.lag("_seq_last").over(Window.partitionBy(*keys).orderBy(_BUCKET)).alias("_seq_carry"),
    )
    joined = local.join(carried, on=part, how="left")
    out = joined.select(
        *[c for c in local.columns if c not in {prefix + v for v in values} and c != "_seq_first"],
        *[
            F.when(F.col("_seq_first"), F.col("_seq_carry")[v]).otherwise(F.col(prefix + v)).alias(prefix + v)
            for v in values
        ],
    )
    return out.drop(_BUCKET)


def with_running_max(
    df: DataFrame,
    keys: list[str],
    order: list[Column],
    value: Column,
    bucket: Column,
    out: str,
    inclusive: bool = True,
) -> DataFrame:
    """Add ``out``: the greatest ``value`` over the rows up to this one, per ``keys``.

    With ``inclusive=False`` only earlier rows count.  NULL values are ignored;
    ``out`` is NULL when no row counts.
    """
    df = _prepare(df, bucket).withColumn("_seq_value", value)
    part = [*keys, _BUCKET]
    upper = Window.currentRow if inclusive else -1
    w = Window.partitionBy(*part).orderBy(*order).rowsBetween(Window.unboundedPreceding, upper)
    local = df.withColumn("_seq_local", F.max("_seq_value").over(w))
    # The bucket maximum is the last running maximum; summarised from the
    # windowed rows, which are already partitioned by (keys, bucket).
    per_bucket = local.groupBy(*part).agg(F.max("_seq_value").alias("_seq_bmax"))
    carried = per_bucket.select(
        *part,
        F.max("_seq_bmax")
        .over(Window.partitionBy(*keys).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1))
        .alias("_seq_carry"),
    )
    joined = local.join(carried, on=part, how="left")
    return joined.withColumn(out, F.greatest("_seq_local", "_seq_carry")).drop(
        "_seq_local", "_seq_carry", "_seq_value", _BUCKET
    )


def runs_where(
    df: DataFrame, keys: list[str], at: Column, flag: Column, bucket_seconds: int = 3600, largest: list[str] | None = None
) -> DataFrame:
    """Maximal runs of consecutive rows for which ``flag`` holds, per ``keys``.

    ``at`` orders the rows: a struct whose first field ``t`` is their time.  Returns
    the keys, ``start`` (``at`` of the first row), ``end`` (time of the last one),
    ``rows`` and the greatest value of each column in ``largest``.

    Runs are first found within each key and time bucket.  Only the first and last run
    of a bucket can go on in another one, so these alone are put in order per key: at
    most two for each bucket of elapsed time, however many rows a key has.
    """
    largest = largest or []
    rows = df.select(*keys, *largest, at.alias("at"), F.coalesce(flag, F.lit(False)).alias("flag"))
    rows = rows.withColumn(_BUCKET, time_bucket(F.col("at.t"), bucket_seconds))
    w = Window.partitionBy(*keys, _BUCKET).orderBy("at")
    turns = rows.select(
        "*",
        F.coalesce((F.col("flag") != F.lag("flag").over(w)).cast("int"), F.lit(0)).alias("turn"),
        F.lead("flag").over(w).isNull().alias("ends_bucket"),
    )
    parts = (
        turns.withColumn("part", F.sum("turn").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .groupBy(*keys, _BUCKET, "part")
        .agg(
            F.first("flag").alias("flag"),
            F.min("at").alias("first"),
            F.max("at.t").alias("last"),
            F.count(F.lit(1)).alias("rows"),
            F.max("ends_bucket").alias("ends_bucket"),
            *[F.max(c).alias(c) for c in largest],
        )
    )
    inner = (F.col("part") > 0) & ~F.col("ends_bucket")
    chained = parts.withColumn("chain", F.when(inner, F.col(_BUCKET)))
    in_chain = Window.partitionBy(*keys, "chain").orderBy(_BUCKET, "part")
    goes_on = (F.col("part") == 0) & F.coalesce(F.lag("flag").over(in_chain), F.lit(False)) & F.col("flag")
    return (
        chained.withColumn("new", (~goes_on).cast("int"))
        .withColumn("run", F.sum("new").over(in_chain.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .where("flag")
        .groupBy(*keys, "chain", "run")
        .agg(
            F.min("first").alias("start"),
            F.max("last").alias("end"),
            F.sum("rows").alias("rows"),
            *[F.max(c).alias(c) for c in largest],
        )
        .drop("chain", "run")
    )
