"""Connected components of a distributed edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlake.workspace import checkpoint_root


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of ``edges`` (columns ``a``, ``b``).

    Alternates two steps until nothing changes: every node hands its larger
    neighbours, then its smaller ones, to the smallest node it knows.  The number
    of rounds grows with the logarithm of the longest path, and each node only
    ever meets its own neighbours.
    """
    checkpoint_root(edges.sparkSession)

    def state(frame: DataFrame) -> tuple:
        return tuple(frame.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    def star(frame: DataFrame, larger: bool) -> DataFrame:
        if larger:
            frame = frame.unionAll(frame.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = frame.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        moved = frame.join(least, "a")
        if larger:
            moved = moved.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("least").alias("b"))
        else:
            moved = moved.select(F.col("b").alias("a"), F.col("least").alias("b")).unionAll(least.select("a", F.col("least").alias("b")))
        return moved.where("a > b").distinct()

    current = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct().checkpoint()
    before = state(current)
    while before[0]:
        current = star(star(current, True), False).checkpoint()
        after = state(current)
        if after == before:
            break
        before = after
    roots = current.select(F.col("b").alias("node")).distinct().select("node", F.col("node").alias("component"))
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(roots)
