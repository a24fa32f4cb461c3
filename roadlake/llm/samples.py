"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def labelled_texts(documents: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """``doc_id``, ``label`` and ``text`` of up to ``most`` documents of each label.

    ``labels`` has ``doc_id`` and the column ``label``.  The choice follows a hash of
    ``doc_id`` and is the same in every run.  Texts are read only for the chosen ids,
    which are few: ``most`` for each label.
    """
    order = Window.partitionBy(label).orderBy(F.xxhash64("doc_id"), "doc_id")
    known = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull()).select("doc_id", label)
    chosen = known.withColumn("_n", F.row_number().over(order)).where(F.col("_n") <= most).drop("_n").dropDuplicates(["doc_id"])
    return documents.where(F.length("text") > 0).select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
