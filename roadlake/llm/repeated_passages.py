"""Removal of word passages that an earlier document already has.

A passage is a window of consecutive words.  Finding repeated windows would
normally shuffle every window; here consecutive windows that share a minimiser
(their smallest hash of three consecutive words) travel as one packed string to
the minimiser's bucket.  Equal windows have equal minimisers, so they always
meet in one bucket, where sorting them counts them exactly.

Copies of one packed string within a block of documents are combined before the
shuffle: only the smallest document's goes out, the others are known to repeat
it.  A passage that a third of all documents share therefore costs its bucket
one string per block, not one per document.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from roadlake.llm import spans as found
from roadlake.llm import texts

WINDOW = 13
#: Words in the grams whose smallest hash is the minimiser.
GRAM = 3
#: Bytes of text handled at once in a task.
BLOCK = 2 << 20
#: Bytes of text for each bucket; a bucket is what one call holds in memory.
BUCKET = 4 << 20
#: Bytes of packed strings that a task gathers before it compresses them by bucket.
GATHERED = 12 << 20

PACKED_SCHEMA = "bucket int, ids binary, hashes binary, starts binary, ends binary, strings binary, size long"
_FIELDS = ["bucket", "ids", "hashes", "starts", "ends", "strings", "size"]


def _packed(block: pa.RecordBatch, window: int, buckets: int) -> Iterator[tuple]:
    data, offsets = texts.text_bytes(block.column("text"))
    starts, ends, first = texts.split_words(data, offsets)
    if len(starts) < window:
        return
    row = np.repeat(np.arange(block.num_rows), np.diff(first))
    grams = texts.rolling(texts.word_hashes(data, starts, ends), min(GRAM, window))
    smallest = texts.sliding_min(grams, window - min(GRAM, window) + 1)
    at = np.flatnonzero(row[: len(row) - window + 1] == row[window - 1 :])
    if not len(at):
        return
    key = smallest[at]
    cut = np.flatnonzero(np.concatenate([[True], (np.diff(at) != 1) | (key[1:] != key[:-1])]))
    begin, last = at[cut], at[np.append(cut[1:], len(at)) - 1] + window - 1
    ids = block.column("doc_id").to_numpy(zero_copy_only=False)[row[begin]]
    hashes = block.column("text_hash").to_numpy(zero_copy_only=False)[row[begin]]
    word = (begin - first[row[begin]]).astype(np.int32)
    count = (last - begin + 1).astype(np.int32)
    # one space between words, whatever stood there
    gap = texts.GAPS[data]
    keep = ~gap
    keep[1:] |= ~gap[:-1]
    place = np.cumsum(keep) - 1
    flat = np.where(gap, np.uint8(32), data)[keep].tobytes()
    bucket = (key[cut] % np.uint64(buckets)).astype(np.int32)
    order = np.lexsort((ids, bucket))
    low, high = place[starts[begin]][order].tolist(), (place[ends[last] - 1] + 1)[order].tolist()
    seen: dict[bytes, int] = {}
    strings, sent = [], np.ones(len(order), bool)
    for i, (a, b, owner) in enumerate(zip(low, high, ids[order].tolist())):
        text = flat[a:b]
        if seen.setdefault(text, owner) < owner:
            sent[i] = False
        else:
            strings.append(text)
    again = order[~sent]
    if len(again):
        yield int(bucket[again[0]]), ids[again].tobytes(), hashes[again].tobytes(), word[again].tobytes(), (word + count)[again].tobytes(), None, None
    order = order[sent]
    edges = np.append(np.flatnonzero(np.concatenate([[True], np.diff(bucket[order]) != 0])), len(order))
    for a, b in zip(edges[:-1].tolist(), edges[1:].tolist()):
        some = order[a:b]
        yield int(bucket[some[0]]), ids[some], hashes[some], word[some], b"\n".join(strings[a:b])


def _gathered(packed: dict[int, list[tuple]]) -> Iterator[tuple]:
    codec = pa.Codec("zstd", 3)
    for bucket, parts in packed.items():
        *columns, strings = zip(*parts)
        text = b"\n".join(strings)
        yield bucket, *(np.concatenate(c).tobytes() for c in columns), None, codec.compress(text, asbytes=True), len(text)


def _pack(batches: Iterator[pa.RecordBatch], window: int, buckets: int) -> Iterator[pa.RecordBatch]:
    kinds = [pa.int32(), *[pa.binary()] * 5, pa.int64()]

    def table(rows: list[tuple]) -> Iterator[pa.RecordBatch]:
        for i in range(0, len(rows), 64):
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows[i : i + 64]), kinds)], names=_FIELDS)

    packed: dict[int, list[tuple]] = {}
    size = 0
    for block in texts.blocks(batches, BLOCK):
        for bucket, *row in _packed(block, window, buckets):
            if row[-1] is None:
                yield from table([(bucket, *row)])
            else:
                packed.setdefault(bucket, []).append(tuple(row))
                size += len(row[-1])
        if size > GATHERED:
            yield from table(list(_gathered(packed)))
            packed, size = {}, 0
    yield from table(list(_gathered(packed)))


def _spans(ids: np.ndarray, hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Table:
    return pa.table({"doc_id": ids, "text_hash": hashes, "start": starts.astype(np.int64), "end": ends.astype(np.int64)})


def _repeats(table: pa.Table, window: int) -> pa.Table:
    """Spans of one bucket whose windows a smaller document has too."""
    codec = pa.Codec("zstd")
    out, rows = [], table.to_pylist()

    def whole(name: str, some: list[dict]) -> np.ndarray:
        kind = np.int64 if name == "ids" else np.int32
        return np.concatenate([np.frombuffer(r[name], kind) for r in some] or [np.zeros(0, kind)])

    known = [r for r in rows if r["size"] is None]
    out.append(_spans(*(whole(c, known) for c in ("ids", "hashes", "starts", "ends"))))
    rows = [r for r in rows if r["size"] is not None]
    if not rows:
        return out[0]
    text = b"\n".join(codec.decompress(r["strings"], r["size"], asbytes=True) for r in rows)
    ids, hashes, word = (whole(c, rows) for c in ("ids", "hashes", "starts"))
    data = np.frombuffer(text, np.uint8)
    starts, ends, _ = texts.split_words(data, np.array([0, len(data)]))
    string = np.cumsum(data == 10)[starts]
    at = np.flatnonzero(string[: len(string) - window + 1] == string[window - 1 :])
    # most windows have a hash of their own and are done with
    key = texts.rolling(texts.word_hashes(data, starts, ends), window)[at]
    order = np.argsort(key)
    same = key[order][1:] == key[order][:-1]
    twice = np.zeros(len(at), bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    at = at[twice]
    if not len(at):
        return out[0]
    # the others are sorted by their words themselves
    used = np.zeros(len(starts) + 1, np.int32)
    np.add.at(used, at, 1)
    np.add.at(used, at + window, -1)
    used = np.flatnonzero(np.cumsum(used[:-1]))
    numbers: dict[bytes, int] = {}
    codes = np.zeros(len(starts), np.int64)
    codes[used] = [numbers.setdefault(text[a:b], len(numbers)) for a, b in zip(starts[used].tolist(), ends[used].tolist())]
    columns = []
    for j in range(0, window, 2):
        pair = codes[at + j] << 32
        columns.append(pair | codes[at + j + 1] if j + 1 < window else pair)
    order = np.lexsort(columns)
    new = np.zeros(len(at), bool)
    new[0] = True
    for column in columns:
        new[1:] |= np.diff(column[order]) != 0
    owner = ids[string[at]]
    group = np.cumsum(new) - 1
    least = np.minimum.reduceat(owner[order], np.flatnonzero(new))[group]
    at = np.sort(at[order[owner[order] > least]])
    if len(at):
        cut = np.flatnonzero(np.concatenate([[True], (np.diff(at) != 1) | (np.diff(string[at]) != 0)]))
        begin, last = at[cut], at[np.append(cut[1:], len(at)) - 1]
        home = string[begin]
        begin_word = word[home] + begin - np.searchsorted(string, home)
        out.append(_spans(ids[home], hashes[home], begin_word, begin_word + last - begin + window))
    return pa.concat_tables(out)


def repeated_spans(documents: DataFrame, window: int = WINDOW) -> DataFrame:
    """Word ranges made of windows that also start in a document with a smaller id."""
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(size // BUCKET, int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    packed = found.keyed(documents).mapInArrow(partial(_pack, window=window, buckets=buckets), PACKED_SCHEMA)

    def repeats(table: pa.Table) -> pa.Table:
        return _repeats(table, window)

    return packed.groupBy("bucket").applyInArrow(repeats, found.SPAN_SCHEMA)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept, words, removed = [], [], []
        for text, spans in found.texts_of(batch):
            data = np.frombuffer(text or b"", np.uint8)
            starts, _, _ = texts.split_words(data, np.array([0, len(data)]))
            words.append(len(starts))
            removed.append(0)
            if spans is not None:
                gone = found.covered(spans, len(starts))
                keep = np.ones(len(data), bool)
                keep[starts[0] :] = np.repeat(~gone, np.diff(np.append(starts, len(data))))
                text, removed[-1] = data[keep].tobytes(), int(gone.sum())
            kept.append(None if text is None else text.decode())
        columns = [batch.column("row"), pa.array(kept, pa.string()), pa.array(words, pa.int64()), pa.array(removed, pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, names=["row", "text", "n_words", "n_removed"])


def remove_repeats(documents: DataFrame, window: int = WINDOW) -> DataFrame:
    """Cut every word covered by a window that also starts in a document with a smaller id.

    Words are runs of bytes other than space, \\t, \\n, \\v, \\f and \\r, taken as
    they are; windows are judged on the input.  A removed word takes the gap after
    it along.  Returns ``row`` (a struct of all other columns of ``documents``),
    ``text`` reduced to what is left, ``n_words`` (of the input) and ``n_removed``.
    A null text stays null and has no words.  A null id counts as smaller than any
    other.  Rows with equal ids never remove each other's words.
    """
    attached = found.attach(documents, repeated_spans(documents, window))
    fields = [attached.schema["row"], StructField("text", StringType()), StructField("n_words", LongType())]
    return attached.mapInArrow(_cut, StructType([*fields, StructField("n_removed", LongType())]))


def remaining_documents(documents: DataFrame, window: int = WINDOW) -> DataFrame:
    """The documents with repeated passages cut from ``text``; those that lose all their words go.

    A column ``n_chars`` that holds the text's length is brought up to date.
    """
    cut = remove_repeats(documents, window).where("n_removed = 0 or n_removed < n_words")
    values = {c: F.col("row").getField(c) for c in documents.columns if c != "text"} | {"text": F.col("text")}
    if "n_chars" in values:
        values["n_chars"] = F.length("text").cast(documents.schema["n_chars"].dataType)
    return cut.select(*[values[c].alias(c) for c in documents.columns])
