"""Quality rules whose cutoffs are certified on labelled documents.

Every document is measured once: words, symbols, repeated lines and repeated
phrases.  Fixed base rules reject texts that are too short or mostly repetition.
Beyond them, a document is rejected if one of its shares (see ``SHARES``) is
higher than its language's cutoff.

Cutoffs must not cost good documents.  Per language, one in ``PROPOSE`` of the good
labelled documents propose sets of cutoffs, from lenient to strict.  The others are
the holdout: a set is certified if the exact binomial upper bound of its false
rejection rate stays within ``LIMIT``.  The sets are tested in this order up to the
first that fails, so their number costs no certainty, and the last certified one is
used.  The allowed error is divided by the number of languages plus one, so these
guarantees hold together with probability 1 - ``ERROR``.

Languages with too few labels to certify any set are tested once more together.  What
holds for them together need not hold for each.  So a language uses the common cutoffs
only if its own holdout certifies them too, within the wider ``OWN_LIMIT`` at an error of
``OWN_ERROR``; that takes 44 good documents without a rejection.  In all other languages
everything that passes the base rules is kept.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import exp, lgamma, log, log1p

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from roadlake.llm import texts
from roadlake.workspace import new_folder

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper"]
#: What the rules compare with cutoffs; more is worse.
SHARES = {
    "symbols": "try_divide(n_symbols, n_words)",
    "repeated lines": "try_divide(n_dup_lines, n_words)",
    "repeated phrases": "try_divide(n_repeat_words, n_words)",
    "capitals": "try_divide(n_upper, word_chars)",
    "word length": "try_divide(word_chars, n_words)",
}
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
#: Largest false rejection rate per language or group of languages, and the chance that any guarantee fails.
LIMIT = 0.02
ERROR = 0.05
#: The same for a single language that uses common cutoffs.
OWN_LIMIT = 0.1
OWN_ERROR = 0.01
#: One good labelled document in so many proposes cutoffs.
PROPOSE = 5
#: The first sets: how many times as far from the median as the cutoffs for the first of ``STEPS``.
WIDER = [8, 4, 2]
#: Share of good documents above each cutoff of the sets after these.
STEPS = [0.0005, 0.001, 0.002, 0.004]
BLOCK = 2 << 20

_SYMBOLS = np.zeros(256, bool)
_SYMBOLS[list(b"#*$%&|<>")] = True
_CAPITALS = np.zeros(256, bool)
_CAPITALS[65:91] = True


def _repeated_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _measured(batches: Iterator[pa.RecordBatch], keep: list[str]) -> Iterator[pa.RecordBatch]:
    for block in texts.blocks(batches, BLOCK):
        data, offsets = texts.text_bytes(block.column("text"))
        starts, ends, first = texts.split_words(data, offsets)
        n_words = np.diff(first)

        def count(mask: np.ndarray) -> np.ndarray:
            return np.diff(np.concatenate([[0], np.cumsum(mask)])[offsets])

        chars = count(((data & 0xC0) != 0x80) & ~texts.GAPS[data])
        row = np.repeat(np.arange(block.num_rows), n_words)
        repeated = np.zeros(len(row) + 1, np.int64)
        if len(row) >= 3:
            at = np.flatnonzero(row[:-2] == row[2:])
            phrase = texts.rolling(texts.word_hashes(data, starts, ends), 3)[at] ^ texts.mix(row[at].astype(np.uint64) + np.uint64(1))
            order = np.argsort(phrase)
            same = np.flatnonzero(phrase[order][1:] == phrase[order][:-1])
            twice = at[np.unique(np.concatenate([order[same], order[same + 1]]))]
            repeated[twice] += 1
            np.add.at(repeated, twice + 3, -1)
        in_repeat = np.concatenate([[0], np.cumsum(np.cumsum(repeated[:-1]) > 0)])
        whole = data.tobytes()
        lines = [_repeated_lines(whole[a:b]) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
        values = [n_words, chars, count(_SYMBOLS[data]), lines, np.diff(in_repeat[first]), count(_CAPITALS[data])]
        kept = [block.column(c) for c in keep]
        yield pa.RecordBatch.from_arrays([*kept, *[pa.array(v, pa.int64()) for v in values]], names=[*keep, *MEASURES])


def measure(documents: DataFrame, keep: list[str]) -> DataFrame:
    """The columns ``keep`` of the documents and the measures of ``text``; null has no words."""
    frame = documents.drop(*MEASURES)
    fields = [frame.schema[c] for c in keep] + [StructField(m, LongType()) for m in MEASURES]

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _measured(batches, keep)

    return frame.mapInArrow(measured, StructType(fields))


def _base_failed():
    few = F.col("n_words") < MIN_WORDS
    return few | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))


def _shares():
    return F.array(*[F.expr(s).cast("double") for s in SHARES.values()])


def tail(count: int, rejected: int, rate: float) -> float:
    """Chance of at most ``rejected`` rejections among ``count`` documents at ``rate``.

    If it is at most e, the exact (Clopper-Pearson) upper bound of the true rate
    at confidence 1 - e is at most ``rate``.
    """
    if rejected >= count:
        return 1.0
    terms = [
        lgamma(count + 1) - lgamma(k + 1) - lgamma(count - k + 1) + k * log(rate) + (count - k) * log1p(-rate)
        for k in range(rejected + 1)
    ]
    top = max(terms)
    return min(1.0, exp(top) * sum(exp(t - top) for t in terms))


def _chance(limit: float):
    """Column function of the documents and rejections of a holdout; see :func:`tail`."""

    @F.pandas_udf("double")
    def chance(n: pd.Series, rejected: pd.Series) -> pd.Series:
        return pd.Series([tail(int(a), int(b), limit) for a, b in zip(n, rejected)], dtype="float64")

    return chance


def _above():
    return F.exists(F.arrays_zip("share", "cutoff"), lambda x: x["share"] > x["cutoff"])


def _certified(labelled: DataFrame, limit: float, error: float) -> DataFrame:
    """The strictest certified ``cutoff`` of each ``stratum`` that has one."""
    shares = range(len(SHARES))
    points = [0.5, *[1 - s for s in STEPS]]
    by_share = labelled.where(~F.col("holdout")).groupBy("stratum").agg(
        *[F.percentile_approx(F.col("share")[i], points, 10_000).alias(f"q{i}") for i in shares]
    )
    q = [F.col(f"q{i}") for i in shares]
    sets = [F.array(*[x[0] + times * (x[1] - x[0]) for x in q]) for times in WIDER]
    sets += [F.array(*[x[k + 1] for x in q]) for k in range(len(STEPS))]
    proposed = by_share.select(F.col("stratum").alias("of"), F.posexplode(F.array(*sets)).alias("step", "cutoff"))
    tested = (
        labelled.where("holdout")
        .groupBy("stratum", "share")
        .count()
        .join(F.broadcast(proposed), F.col("stratum").eqNullSafe(F.col("of")))
        .groupBy("stratum", "step")
        .agg(F.sum("count").alias("n"), F.sum(F.when(_above(), F.col("count")).otherwise(0)).alias("rejected"), F.first("cutoff").alias("cutoff"))
    )

    failed = F.min(F.when(F.col("chance") > error, F.col("step")))
    return (
        tested.withColumn("chance", _chance(limit)("n", "rejected"))
        .groupBy("stratum")
        .agg(F.coalesce(failed, F.lit(len(sets))).alias("passed"), F.array_sort(F.collect_list(F.struct("step", "cutoff"))).alias("sets"))
        .where("passed > 0")
        .select("stratum", F.col("sets")[F.col("passed") - 1]["cutoff"].alias("cutoff"))
    )


def cutoffs(measured: DataFrame, labels: DataFrame, limit: float = LIMIT, error: float = ERROR) -> DataFrame:
    """Certified cutoffs per language: ``lang`` and ``cutoff`` (one per entry of ``SHARES``).

    ``labels`` needs ``doc_id`` and ``quality``; a document with several labels is
    good only if all say 1.
    """
    spark = measured.sparkSession
    good = labels.where("doc_id is not null").groupBy("doc_id").agg(F.min("quality").alias("quality")).where("quality = 1")
    folder = new_folder(spark, "labelled-shares")
    (
        measured.where(~_base_failed())
        .join(good.select("doc_id"), "doc_id")
        .select(F.col("lang").alias("stratum"), _shares().alias("share"), (F.pmod(F.xxhash64("doc_id"), F.lit(PROPOSE)) > 0).alias("holdout"))
        .write.parquet(folder)
    )
    labelled = spark.read.parquet(folder)
    allowed = error / (labelled.select("stratum").distinct().count() + 1)
    folder = new_folder(spark, "language-cutoffs")
    _certified(labelled, limit, allowed).write.parquet(folder)
    own = spark.read.parquet(folder)

    certain = own.select(F.col("stratum").alias("certain"), F.lit(True).alias("found"))
    others = labelled.join(F.broadcast(certain), F.col("stratum").eqNullSafe(F.col("certain")), "left").where("found is null")
    common = _certified(others.select(F.lit(0).alias("stratum"), "share", "holdout"), limit, allowed).select("cutoff")
    shared = (
        others.where("holdout")
        .crossJoin(F.broadcast(common))
        .groupBy("stratum")
        .agg(F.count("*").alias("n"), F.sum(_above().cast("int")).alias("rejected"), F.first("cutoff").alias("cutoff"))
        .where(_chance(OWN_LIMIT)("n", "rejected") <= OWN_ERROR)
    )
    return own.unionByName(shared.select("stratum", "cutoff")).withColumnRenamed("stratum", "lang")


def judge(measured: DataFrame, certified: DataFrame) -> DataFrame:
    """Add ``base_failed`` and ``kept`` to measured documents."""
    rules = certified.select(F.col("lang").alias("stratum"), "cutoff")
    above = F.exists(F.arrays_zip(_shares().alias("share"), "cutoff"), lambda x: x["share"] > x["cutoff"])
    # one row per labelled language: small beside the labels
    joined = measured.withColumn("base_failed", _base_failed()).join(
        F.broadcast(rules), F.col("lang").eqNullSafe(F.col("stratum")), "left"
    )
    refused = F.when(F.col("base_failed"), True).when(F.col("cutoff").isNull(), False).otherwise(above)
    return joined.withColumn("kept", ~refused).drop("stratum", "cutoff")


def store_measures(documents: DataFrame) -> DataFrame:
    """Measures of all documents with ``doc_id`` and ``lang``, written once to shared storage."""
    spark = documents.sparkSession
    folder = new_folder(spark, "measures")
    measure(documents, ["doc_id", "lang"]).write.parquet(folder)
    return spark.read.parquet(folder)


def rate_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Measures and verdict of every document, its ``text`` left out.

    ``documents`` needs ``doc_id``, ``lang`` and ``text``.  Documents without a
    language form a stratum of their own.  Null and empty texts fail the base rules.
    """
    measured = store_measures(documents.select("doc_id", "lang", "text"))
    return judge(measured, cutoffs(measured, labels))


def keep_good(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the rules keep, with all their columns."""
    certified = cutoffs(store_measures(documents.select("doc_id", "lang", "text")), labels)
    whole = documents.select(F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("row"), "lang", "text")
    return judge(measure(whole, ["row", "lang"]), certified).where("kept").select("row.*")
