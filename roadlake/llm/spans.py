"""Handing removed spans back to the documents they belong to."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

#: Spans found in a document: the row's id and text hash, and a half-open range.
SPAN_SCHEMA = "doc_id long, text_hash int, start long, end long"
#: Stands for a null id while documents are compared; it counts as the smallest.
NO_ID = -(2**63)


def row_id() -> Column:
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID))


def keyed(documents: DataFrame) -> DataFrame:
    """``doc_id`` (never null), ``text_hash`` and ``text``: what finding spans needs."""
    return documents.select(row_id().alias("doc_id"), F.hash("text").alias("text_hash"), "text")


def _compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    codec = pa.Codec("zstd", 3)
    for batch in batches:
        text = batch.column("text").cast(pa.binary())
        packed = [None if t is None else codec.compress(t, asbytes=True) for t in text.to_pylist()]
        size = [0 if t is None else len(t) for t in text.to_pylist()]
        columns = [batch.column(c) for c in ("doc_id", "text_hash", "row")]
        yield pa.RecordBatch.from_arrays(
            [*columns, pa.array(packed, pa.binary()), pa.array(size, pa.int64())],
            names=["doc_id", "text_hash", "row", "packed", "size"],
        )


def packed(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``text_hash``, the text compressed in ``packed`` with its ``size``, and all else in ``row``.

    Whole texts take about half as much of a shuffle this way.
    """
    others = [F.col(f"`{c}`") for c in documents.columns if c != "text"]
    left = documents.select(row_id().alias("doc_id"), F.hash("text").alias("text_hash"), F.struct(*others).alias("row"), "text")
    fields = [f for f in left.schema if f.name != "text"] + [StructField("packed", BinaryType()), StructField("size", LongType())]
    return left.mapInArrow(_compress, StructType(fields))


def attach(documents: DataFrame, spans: DataFrame) -> DataFrame:
    """The documents with their spans, for :func:`texts_of` to open.

    ``spans`` is null where nothing was found.  Each document is shuffled once.
    """
    grouped = spans.groupBy("doc_id", "text_hash").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    return packed(documents).join(grouped, ["doc_id", "text_hash"], "left").select("row", "packed", "size", "spans")


def texts_of(batch: pa.RecordBatch) -> Iterator[tuple[bytes | None, np.ndarray | None]]:
    """Each document's bytes and its spans, as rows of start and end."""
    codec = pa.Codec("zstd")
    for packed, size, found in zip(*(batch.column(c).to_pylist() for c in ("packed", "size", "spans"))):
        text = None if packed is None else codec.decompress(packed, size, asbytes=True)
        yield text, None if not found else np.array([(s["start"], s["end"]) for s in found])


def covered(spans: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` places lie in any of the spans."""
    steps = np.bincount(spans[:, 0], minlength=size + 1) - np.bincount(spans[:, 1], minlength=size + 1)
    return np.cumsum(steps[:size]) > 0
