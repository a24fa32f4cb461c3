"""Draw the documents that look most like a target collection, by importance resampling.

Every run of one or more consecutive words is a feature and falls into one of a fixed
number of buckets.  A bucket's gain says how much more common it is in the target
than in the corpus, and a document's weight is the sum of its features' gains.
Seeded Gumbel noise on the weights turns the top of the ranking into a weighted
random draw without replacement.

The features of a block of texts are interned in an open-addressed numpy table
under their 64-bit xxhash.  Equal hashes count as equal features only if the bytes
agree.  So each distinct feature gets its bucket once, and a document's weight is
gathered from the slots of its features.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from zlib import crc32

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadlake.llm import texts
from roadlake.workspace import checkpoint_root

#: Bytes of text whose features are interned together.
BLOCK = 1 << 20
#: Bytes that separate words: all of ASCII but digits and letters.
_MARKS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

_U = np.uint64
#: The five 64-bit primes of xxhash.
_P1, _P2, _P3, _P4, _P5 = map(
    _U, (11400714785074694791, 14029467366897019727, 1609587929392839161, 9650029242287828579, 2870177450012600261)
)


def _turn(x: np.ndarray, bits: int) -> np.ndarray:
    return (x << _U(bits)) | (x >> _U(64 - bits))


def xxhash64(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The 64-bit xxhash (seed 0) of every span of ``data``."""
    length = ends - starts
    eight = texts.loads(data)
    out = _P5 + length.astype(_U)
    at = starts.copy()
    short = length < 32
    todo = np.flatnonzero(short & (length >= 8))
    while len(todo):
        lane = _turn(eight[at[todo]] * _P2, 31) * _P1
        out[todo] = _turn(out[todo] ^ lane, 27) * _P1 + _P4
        at[todo] += 8
        todo = todo[ends[todo] - at[todo] >= 8]
    todo = np.flatnonzero(short & (ends - at >= 4))
    out[todo] = _turn(out[todo] ^ ((eight[at[todo]] & _U(0xFFFFFFFF)) * _P1), 23) * _P2 + _P3
    at[todo] += 4
    todo = np.flatnonzero(short & (ends > at))
    while len(todo):
        out[todo] = _turn(out[todo] ^ (data[at[todo]].astype(_U) * _P5), 11) * _P1
        at[todo] += 1
        todo = todo[ends[todo] > at[todo]]
    out = (out ^ (out >> _U(33))) * _P2
    out = (out ^ (out >> _U(29))) * _P3
    out ^= out >> _U(32)
    view = memoryview(data)
    for i in np.flatnonzero(~short).tolist():
        out[i] = xxhash.xxh64_intdigest(view[starts[i] : ends[i]])
    return out


def _same_bytes(data: np.ndarray, left: np.ndarray, right: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Whether the spans of equal ``length`` from ``left`` and from ``right`` on hold the same bytes."""
    eight = texts.loads(data)
    same = np.ones(len(left), bool)
    todo, at = np.arange(len(left)), 0
    while len(todo):
        beyond = np.maximum(8 - (length[todo] - at), 0).astype(_U) * _U(8)
        same[todo] = ((eight[left[todo] + at] ^ eight[right[todo] + at]) << beyond) == 0
        at += 8
        todo = todo[same[todo] & (length[todo] > at)]
    return same


class FeatureTable:
    """The distinct spans of a block, interned by open addressing.

    ``slot`` is the place of each occurrence; ``bucket`` and ``count`` belong to the places.
    """

    def __init__(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, buckets: int) -> None:
        size = 1 << max(2 * len(starts), 2).bit_length()
        hashes = xxhash64(data, starts, ends)
        owner = np.full(size, -1, np.int64)
        self.slot = (hashes & _U(size - 1)).astype(np.int64)
        waiting = np.arange(len(starts))
        while len(waiting):
            at = self.slot[waiting]
            free = owner[at] < 0
            owner[at[free]] = waiting[free]
            first = owner[at]
            same = (hashes[first] == hashes[waiting]) & (ends[first] - starts[first] == ends[waiting] - starts[waiting])
            maybe = np.flatnonzero(same)
            length = (ends - starts)[waiting[maybe]]
            same[maybe] = _same_bytes(data, starts[first[maybe]], starts[waiting[maybe]], length)
            waiting = waiting[~same]
            self.slot[waiting] = (self.slot[waiting] + 1) & (size - 1)
        self.count = np.bincount(self.slot, minlength=size)
        self.bucket = np.zeros(size, np.int64)
        used = np.flatnonzero(owner >= 0)
        view = memoryview(data)
        spans = zip(starts[owner[used]].tolist(), ends[owner[used]].tolist())
        self.bucket[used] = [crc32(view[a:b]) % buckets for a, b in spans]


def _pieces(data: np.ndarray, offsets: np.ndarray, width: int) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """A block in pieces of whole words: bytes, row offsets, and how many first words an earlier piece had.

    Only a text that is longer than a block is cut.  Each piece then begins with the last
    ``width - 1`` words of the one before, so that no run of ``width`` words is lost.
    """
    if len(data) <= 2 * BLOCK or len(offsets) > 2:
        yield data, offsets, 0
        return
    gaps = np.append(np.flatnonzero(_MARKS[data]), len(data))
    start = stop = repeated = 0
    while stop < len(data):
        stop = int(gaps[min(np.searchsorted(gaps, stop + BLOCK), len(gaps) - 1)])
        piece = data[start:stop]
        yield piece, np.array([0, len(piece)]), repeated
        starts, _, _ = texts.split_words(piece, np.array([0, len(piece)]), _MARKS)
        repeated = min(width - 1, len(starts))
        start = start + int(starts[-repeated]) if repeated else stop


def _features(data: np.ndarray, offsets: np.ndarray, repeated: int, width: int) -> tuple[np.ndarray, ...]:
    """Bytes with single spaces between words, the spans of all features, their rows, and each row's new words."""
    starts, ends, first = texts.split_words(data, offsets, _MARKS)
    rows = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    if width > 1:
        length = ends - starts
        moved = np.cumsum(length + 1) - length - 1
        joined = np.full(int((length + 1).sum()), 32, np.uint8)
        inside = np.arange(int(length.sum())) - np.repeat(np.cumsum(length) - length, length)
        joined[np.repeat(moved, length) + inside] = data[np.repeat(starts, length) + inside]
        data, starts, ends = joined, moved, moved + length
    spans = []
    for more in range(width):
        last = np.arange(max(more, repeated), len(starts))
        last = last[rows[last] == rows[last - more]]
        spans.append((starts[last - more], ends[last], rows[last]))
    from_, to, row = (np.concatenate(part) for part in zip(*spans))
    return data, from_, to, row, np.bincount(rows[repeated:], minlength=len(offsets) - 1)


def _tables(block: pa.RecordBatch, width: int, buckets: int) -> Iterator[tuple[FeatureTable, np.ndarray, np.ndarray]]:
    data, offsets = texts.text_bytes(block.column("text"))
    for piece, edges, repeated in _pieces(texts.LOWER[data], offsets, width):
        joined, starts, ends, rows, words = _features(piece, edges, repeated, width)
        yield FeatureTable(joined, starts, ends, buckets), rows, words


def _count(batches: Iterator[pa.RecordBatch], width: int, buckets: int) -> Iterator[pa.RecordBatch]:
    total = np.zeros(buckets, np.int64)
    for block in texts.blocks(batches, BLOCK):
        for table, _, _ in _tables(block, width, buckets):
            total += np.bincount(table.bucket, table.count, buckets).astype(np.int64)
    found = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], names=["bucket", "n"])


def _weigh(batches: Iterator[pa.RecordBatch], width: int, gains: np.ndarray) -> Iterator[pa.RecordBatch]:
    for block in texts.blocks(batches, BLOCK):
        words, features, weight = np.zeros((3, block.num_rows), np.int64)
        for table, rows, new in _tables(block, width, len(gains)):
            words += new
            features += np.bincount(rows, minlength=block.num_rows)
            weight += np.bincount(rows, gains[table.bucket[table.slot]], block.num_rows).astype(np.int64)
        numbers = [pa.array(words), pa.array(features), pa.array(weight)]
        yield pa.RecordBatch.from_arrays([block.column("doc_id"), *numbers], names=["doc_id", "n_words", "n_features", "weight"])


def bucket_counts(collection: DataFrame, width: int, buckets: int) -> np.ndarray:
    """How many features of the column ``text`` fall into each bucket.

    Tasks count on their own, and only the ``buckets`` sums reach the driver.
    """
    counted = collection.select("text").mapInArrow(partial(_count, width=width, buckets=buckets), "bucket long, n long")
    out = np.zeros(buckets, np.int64)
    for bucket, n in counted.groupBy("bucket").agg(F.sum("n")).collect():
        out[bucket] = n
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed share in the target and in the corpus."""
    own, wanted, buckets = int(corpus.sum()), int(target.sum()), len(corpus)
    ratios = ((t + 1) * (own + buckets) / ((s + 1) * (wanted + buckets)) for s, t in zip(corpus.tolist(), target.tolist()))
    return np.array([math.floor(1000 * math.log(ratio)) for ratio in ratios], np.int64)


def weigh_documents(documents: DataFrame, target: DataFrame, width: int = 1, buckets: int = 10_000) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` and ``weight`` of every document.

    Both tables have a column ``text``, which is read whole.  Words are runs of letters
    and digits, with A-Z in lower case; everything outside ASCII belongs to words.
    Features are all runs of 1 to ``width`` words, repeats counted.  Null and empty
    texts have none and weigh 0.  Other columns are not used.
    """
    gains = bucket_gains(bucket_counts(documents, width, buckets), bucket_counts(target, width, buckets))
    kind = documents.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_words long, n_features long, weight long"
    return documents.select("doc_id", "text").mapInArrow(partial(_weigh, width=width, gains=gains), schema)


def rank_documents(weighed: DataFrame, percent: int = 10, least_words: int = 20, seed: int = 2024) -> DataFrame:
    """Add ``score`` and ``rank`` to weighed documents; ``rank`` is null for those not drawn.

    Of the documents with ``least_words`` or more, ``percent`` of a hundred are drawn,
    rounded down: those with the highest scores, the smaller ``doc_id`` first on ties.
    The noise in a score depends on ``seed`` and ``doc_id`` alone, so every run draws alike.

    Scores are cut into ranges of similar size, whose counts give the ranks at which each
    range begins; so no task sorts more than one range.
    """
    spark = weighed.sparkSession
    checkpoint_root(spark)
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    draw = (F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double") + 0.5) / 4294967296
    noise = F.floor(-1000 * F.log(-F.log(draw)))
    scored = weighed.withColumn("score", F.col("weight") + noise).checkpoint()

    able = scored.where(F.col("n_words") >= least_words)
    ranges = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 2)
    edges = sorted(set(able.approxQuantile("score", [i / ranges for i in range(1, ranges)], 0.2 / ranges)) or {0.0})
    cut = Bucketizer(splits=[-math.inf, *edges, math.inf], inputCol="_exact", outputCol="_range")
    placed = cut.transform(scored.withColumn("_exact", F.col("score").cast("double")))
    is_able = F.col("n_words") >= least_words
    sizes = dict(placed.where(is_able).groupBy("_range").count().collect())

    most, above, begins = sum(sizes.values()) * percent // 100, 0, []
    for place in sorted(sizes, reverse=True):
        if above < most:
            begins.append((place, above))
        above += sizes[place]
    lowest = begins[-1][0] if begins else math.inf
    top = is_able & (F.col("_range") >= lowest)
    order = Window.partitionBy("_range").orderBy(F.desc("score"), "doc_id")
    ranked = (
        placed.where(top)
        .join(F.broadcast(spark.createDataFrame(begins, "_range double, _above long")), "_range")
        .withColumn("rank", F.row_number().over(order) + F.col("_above"))
    )
    columns = [*scored.columns, F.when(F.col("rank") <= most, F.col("rank")).alias("rank")]
    rest = placed.where(~top).withColumn("rank", F.lit(None).cast("long"))
    return ranked.select(columns).unionAll(rest.select(columns))


def draw_documents(documents: DataFrame, target: DataFrame, width: int = 1, buckets: int = 10_000, **drawing) -> DataFrame:
    """The drawn documents with all their columns; ``drawing`` goes to :func:`rank_documents`."""
    ranked = rank_documents(weigh_documents(documents, target, width, buckets), **drawing)
    return documents.join(ranked.where("rank is not null").select("doc_id").distinct(), "doc_id", "left_semi")
