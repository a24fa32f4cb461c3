"""Benchmark decontamination as a prefix-filtered set join, in DataFrame operations only.

A benchmark item is a list of windows of ten consecutive words (one shorter
window if the item has fewer).  A document holds a window only if it holds
every word of it, so one necessary word per window is enough to find all
candidates.  The rarest word of the window makes the fewest: words are ordered
by how often the documents use them.  Each place where a document has that word
fixes where the window would have to start; the start and the window's length
must fit into the document, and the words there must equal the window.

The documents are never shuffled with their texts: each is split into words,
joined to the broadcast windows and verified within one stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bytes that end a word once A-Z are lower-cased: all of ASCII but a-z and 0-9.
WORD_GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
WINDOW = 10
#: Windows broadcast at once, about 100 MB of them; more are joined in further passes.
WINDOWS_A_PASS = 200_000


def words(text: str) -> Column:
    """The words of a text column, lower-cased in A-Z only; null gives none."""
    value = F.coalesce(F.col(text), F.lit(""))
    only_ascii = F.length(value) == F.octet_length(value)
    lowered = F.when(only_ascii, F.lower(value)).otherwise(F.translate(value, UPPER, UPPER.lower()))
    return F.array_remove(F.split(lowered, WORD_GAP), "")


def item_windows(benchmark: DataFrame, size: int = WINDOW) -> DataFrame:
    """Distinct windows of the items: ``item`` (the id as text) and ``window`` (its words)."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), words("text").alias("w"))
    last = F.greatest(F.size("w") - size, F.lit(0))
    return (
        items.where((F.size("w") > 0) & F.col("item").isNotNull())
        .select("item", "w", F.explode(F.sequence(F.lit(0), last)).alias("at"))
        .select("item", F.slice("w", F.col("at") + 1, F.lit(size)).alias("window"))
        .distinct()
    )


def _rarest_word(documents: DataFrame, windows: DataFrame) -> DataFrame:
    """Add to each window its word that documents use least, and that word's first place in it."""
    vocabulary = windows.select(F.explode("window").alias("word")).distinct()
    used = (
        documents.select(F.explode(words("text")).alias("word"))
        .join(F.broadcast(vocabulary), "word")
        .groupBy("word")
        .count()
    )
    placed = windows.select("item", "window", F.posexplode("window").alias("place", "word"))
    ranked = placed.join(used, "word", "left").select(
        "item", "window", F.struct(F.coalesce("count", F.lit(0)).alias("n"), "place", "word").alias("r")
    )
    return (
        ranked.groupBy("item", "window")
        .agg(F.min("r").alias("r"))
        .select("item", "window", F.col("r.word").alias("word"), F.col("r.place").alias("place"))
    )


def window_hits(documents: DataFrame, benchmark: DataFrame, size: int = WINDOW) -> DataFrame:
    """Every occurrence of an item's window in a document.

    Returns ``doc_id``, ``text_hash`` (tells rows that share an id apart),
    ``start`` and ``length`` in words, and ``item``.
    """
    windows = item_windows(benchmark, size).persist()
    passes = max(1, -(-windows.count() // WINDOWS_A_PASS))
    split = documents.select("doc_id", F.xxhash64("text").alias("text_hash"), words("text").alias("w"))
    hits = None
    for i in range(passes):
        part = windows.where(F.pmod(F.xxhash64("window"), F.lit(passes)) == i)
        keys = _rarest_word(documents, part)
        start = F.col("at") - F.col("place")
        found = (
            split.select("doc_id", "text_hash", "w", F.posexplode("w").alias("at", "word"))
            .join(F.broadcast(keys), "word")
            .where((start >= 0) & (start + F.size("window") <= F.size("w")))
            .where(F.slice("w", start + 1, F.size("window")) == F.col("window"))
            .select("doc_id", "text_hash", start.alias("start"), F.size("window").alias("length"), "item")
        )
        hits = found if hits is None else hits.unionAll(found)
    return hits


def contamination(documents: DataFrame, benchmark: DataFrame, size: int = WINDOW) -> DataFrame:
    """Per document: its words, those inside a benchmark window, and the items found.

    ``documents`` needs ``doc_id`` and ``text``, ``benchmark`` needs ``item_id``
    and ``text``; other columns are ignored.  Null and empty texts have no words
    and are clean.  Repeated rows each get a result; rows that share an id but
    not a text are judged apart.  Without benchmark rows all is clean.

    Returns ``doc_id``, ``n_words``, ``n_hit``, ``items`` (ids as sorted texts)
    and ``contaminated``.
    """
    hits = window_hits(documents, benchmark, size)
    covered = hits.select(
        "doc_id", "text_hash", "item", F.explode(F.sequence("start", F.col("start") + F.col("length") - 1)).alias("at")
    )
    per_word = covered.groupBy("doc_id", "text_hash", "at").agg(F.collect_set("item").alias("found"))
    per_document = per_word.groupBy("doc_id", "text_hash").agg(
        F.count("*").alias("n_hit"), F.array_sort(F.array_distinct(F.flatten(F.collect_set("found")))).alias("items")
    )
    counted = documents.select(
        F.col("doc_id").alias("id"), F.xxhash64("text").alias("hash"), F.size(words("text")).cast("long").alias("n_words")
    )
    same = F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("hash") == F.col("text_hash"))
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    return counted.join(per_document, same, "left").select(
        F.col("id").alias("doc_id"),
        "n_words",
        n_hit.alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        (n_hit > 0).alias("contaminated"),
    )


def clean_documents(documents: DataFrame, benchmark: DataFrame, size: int = WINDOW) -> DataFrame:
    """The rows of ``documents`` that hold no benchmark window, with all their columns."""
    hits = window_hits(documents, benchmark, size)
    dirty = hits.select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")).distinct()
    same = documents["doc_id"].eqNullSafe(F.col("_id")) & (F.xxhash64(documents["text"]) == F.col("_hash"))
    return documents.join(dirty, same, "left_anti")
