"""Exact medians of groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Values are searched digit by digit; a group has at most so many digits in a round.
_BASE = 1000


def exact_medians(values: DataFrame, keys: list[str], value: str, greatest: int) -> DataFrame:
    """The median of the whole numbers ``value`` from 0 to ``greatest``, per ``keys``.

    The median of an even number of values is the mean of the middle two.  Values are
    counted, and the middle ranks are looked up in the counts of their leading digits, then
    of the next ones.  So no task sorts a group or holds more than ``_BASE`` counts of it.
    """
    counts = values.groupBy(*keys, F.col(value).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    size = counts.groupBy(*keys).agg(F.sum("n").alias("size"))
    middle = F.explode(F.array(F.floor((F.col("size") + 1) / 2), F.floor(F.col("size") / 2) + 1))
    sought = size.select(*keys, middle.alias("rank"), F.lit(0).cast("long").alias("digits"))
    unit = 1
    while unit * _BASE <= greatest:
        unit *= _BASE
    while unit:
        digits = F.floor(F.col("value") / unit)
        # the digits found so far, and one more
        longer = counts.withColumn("next", digits).withColumn("digits", F.floor(F.col("next") / _BASE))
        longer = longer.join(sought.select(*keys, "digits").distinct(), [*keys, "digits"], "left_semi")
        in_order = Window.partitionBy(*keys, "digits").orderBy("next")
        tallied = longer.groupBy(*keys, "digits", "next").agg(F.sum("n").alias("n")).withColumn("up_to", F.sum("n").over(in_order))
        here = (F.col("rank") <= F.col("up_to")) & (F.col("rank") > F.col("up_to") - F.col("n"))
        sought = sought.join(tallied, [*keys, "digits"]).where(here)
        sought = sought.select(*keys, (F.col("rank") - F.col("up_to") + F.col("n")).alias("rank"), F.col("next").alias("digits"))
        unit //= _BASE
    return sought.groupBy(*keys).agg(F.avg("digits").alias("median"))
