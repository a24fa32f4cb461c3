"""Removal of byte strings that an earlier place of the corpus already has.

Every 100-byte string (a window) that also starts earlier is to be covered.  In
principle this needs a sorted suffix array of the corpus; here only the suffixes
at anchors are sorted.  The anchor of a window is the position of its smallest
hash of 16 bytes, so equal windows have their anchors at the same place, and one
anchor serves some 40 windows.

Each anchor carries the text from it to the right, then the text from it to the
left, as far as its windows reach.  Tasks sort these strings and send them to
buckets (by the anchor's 16 bytes) as front-coded runs: each string only as what
differs from the one before.  A bucket merges its runs with a loser tree that
knows the common prefix of every loser with the last winner, so known prefixes
are never compared again.  The prefix lengths of the merged order tell for every
depth which strings agree, and thereby which windows are equal.

Equal strings of a block of documents are combined before the shuffle: only the
earliest goes out, the others are known to repeat it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from roadlake.llm import spans as found
from roadlake.llm import texts

WINDOW = 100
#: Bytes whose hash chooses the anchor.
GRAM = 16
BLOCK = 4 << 20
BUCKETS_A_PARTITION = 3
#: Bytes of runs that a task gathers before it compresses them by bucket.
GATHERED = 32 << 20

RUN_SCHEMA = "bucket int, ids binary, hashes binary, places binary, lefts binary, rights binary, prefixes binary, runs binary, tails binary, size long"
_FIELDS = ["bucket", "ids", "hashes", "places", "lefts", "rights", "prefixes", "runs", "tails", "size"]
_KINDS = {"ids": np.int64, "hashes": np.int32, "places": np.int32, "lefts": np.uint8, "rights": np.uint8, "prefixes": np.uint8}
_U = np.uint64


def _anchors(data: np.ndarray, offsets: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor positions, and how far their windows reach to the left and to the right."""
    count = len(data) - window + 1
    steps = np.zeros(len(data) + 1, np.int32)
    long = np.flatnonzero(np.diff(offsets) >= window)
    np.add.at(steps, offsets[long], 1)
    np.add.at(steps, offsets[long + 1] - window + 1, -1)
    at = np.flatnonzero(np.cumsum(steps[:-1]))
    if not len(at):
        return at, at, at
    eight = texts.loads(data)
    gram = texts.mix(eight[: len(data) - GRAM + 1] + texts.mix(eight[8 : len(data) - GRAM + 9]))
    gram = (gram & _U(0xFFFFFFFF00000000)) | np.arange(len(gram), dtype=_U)
    anchor = (texts.sliding_min(gram, window - GRAM + 1)[:count][at] & _U(0xFFFFFFFF)).astype(np.int64)
    cut = np.flatnonzero(np.concatenate([[True], (np.diff(at) != 1) | (np.diff(anchor) != 0)]))
    anchor = anchor[cut]
    return anchor, anchor - at[cut], at[np.append(cut[1:], len(at)) - 1] + window - anchor


def _strings(data: np.ndarray, anchor: np.ndarray, left: np.ndarray, right: np.ndarray, window: int) -> np.ndarray:
    """Per anchor a row of bytes: the text to the right, then to the left, each padded with zeros."""
    side = window - GRAM
    padded = np.concatenate([np.zeros(side, np.uint8), data, np.zeros(window, np.uint8)])
    out = np.zeros((len(anchor), window + side), np.uint8)
    view = np.lib.stride_tricks.sliding_window_view
    out[:, :window] = view(padded, window)[anchor + side]
    out[:, window:] = view(padded, side)[anchor][:, ::-1]
    out[:, :window][np.arange(window) >= right[:, None]] = 0
    out[:, window:][np.arange(side) >= left[:, None]] = 0
    return out


def _prefixes(rows: np.ndarray) -> np.ndarray:
    """Length of the common prefix of each row with the one before (0 for the first)."""
    if not len(rows):
        return np.zeros(0, np.int64)
    differ = rows[1:] != rows[:-1]
    length = np.where(differ.any(1), differ.argmax(1), rows.shape[1])
    return np.concatenate([[0], length])


def _order(rows: np.ndarray) -> np.ndarray:
    """Stable sorted order of rows of bytes."""
    words = np.ascontiguousarray(np.pad(rows, ((0, 0), (0, -rows.shape[1] % 8)))).view(">u8").astype(_U)
    order = np.argsort(words[:, 0], kind="stable")
    column, tied = 1, np.ones(len(rows), bool)
    group = np.zeros(len(rows), np.int64)
    while column <= words.shape[1] and len(rows):
        new = np.concatenate([[True], words[order[1:], column - 1] != words[order[:-1], column - 1]])
        new[1:] |= np.diff(group) != 0
        group = np.cumsum(new)
        tied = ~(new & np.append(new[1:], True))
        if column == words.shape[1] or not tied.any():
            break
        some = np.flatnonzero(tied)
        order[some] = order[some][np.lexsort((words[order[some], column], group[some]))]
        column += 1
    return order


def _runs(block: pa.RecordBatch, window: int, buckets: int) -> Iterator[tuple]:
    data, offsets = texts.text_bytes(block.column("text"))
    anchor, left, right = _anchors(data, offsets, window)
    if not len(anchor):
        return
    row = np.searchsorted(offsets, anchor, "right") - 1
    ids = block.column("doc_id").to_numpy(zero_copy_only=False)[row]
    hashes = block.column("text_hash").to_numpy(zero_copy_only=False)[row]
    place = (anchor - offsets[row]).astype(np.int32)
    first = np.lexsort((place, hashes, ids))
    anchor, left, right, ids, hashes, place = (x[first] for x in (anchor, left, right, ids, hashes, place))
    rows = _strings(data, anchor, left, right, window)
    bucket = (texts.mix(rows[:, :8].copy().view("<u8")[:, 0] ^ texts.mix(rows[:, 8:16].copy().view("<u8")[:, 0])) % _U(buckets)).astype(np.int32)
    order = _order(rows)
    order = order[np.argsort(bucket[order], kind="stable")]
    rows, left, right, ids, hashes, place, bucket = (x[order] for x in (rows, left, right, ids, hashes, place, bucket))
    prefix = _prefixes(rows)
    new = np.concatenate([[True], np.diff(bucket) != 0]) | (prefix < rows.shape[1])
    new[1:] |= (np.diff(left) != 0) | (np.diff(right) != 0)
    again = ~new
    if again.any():
        earliest = np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))
        again &= (ids != ids[earliest]) | (hashes != hashes[earliest]) | (place != place[earliest])
        some = np.flatnonzero(again)
        yield int(bucket[0]), ids[some].tobytes(), hashes[some].tobytes(), place[some].tobytes(), left[some].astype(np.uint8).tobytes(), right[some].astype(np.uint8).tobytes(), None, None, None, None
    keep = np.flatnonzero(new)
    prefix = np.minimum(_prefixes(rows[keep]), right[keep])
    edges = np.append(np.flatnonzero(np.concatenate([[True], np.diff(bucket[keep]) != 0])), len(keep))
    prefix[edges[:-1]] = 0
    for a, b in zip(edges[:-1].tolist(), edges[1:].tolist()):
        some, shared = keep[a:b], prefix[a:b]
        # the text as it stands, from the left end on, compresses best
        forward = np.concatenate([rows[some, window:][:, ::-1], rows[some, :window]], axis=1)
        tails = forward[_sent(left[some], right[some], shared, window)].tobytes()
        yield int(bucket[some[0]]), ids[some], hashes[some], place[some], left[some].astype(np.uint8), right[some].astype(np.uint8), shared.astype(np.uint8), tails


def _sent(left: np.ndarray, right: np.ndarray, prefix: np.ndarray, window: int) -> np.ndarray:
    """Which bytes of the strings travel: the text to the left, and to the right all after the known prefix."""
    side = window - GRAM
    at = np.arange(window)
    return np.concatenate([np.arange(side) >= side - left[:, None], (at >= prefix[:, None]) & (at < right[:, None])], axis=1)


def _gathered(runs: dict[int, list[tuple]]) -> Iterator[tuple]:
    codec = pa.Codec("zstd", 3)
    for bucket, parts in runs.items():
        *columns, tails = zip(*parts)
        text = b"".join(tails)
        lengths = np.array([len(p[0]) for p in parts], np.int32)
        yield bucket, *(np.concatenate(c).tobytes() for c in columns), lengths.tobytes(), codec.compress(text, asbytes=True), len(text)


def _sort(batches: Iterator[pa.RecordBatch], window: int, buckets: int) -> Iterator[pa.RecordBatch]:
    kinds = [pa.int32(), *[pa.binary()] * 8, pa.int64()]

    def table(rows: list[tuple]) -> Iterator[pa.RecordBatch]:
        for i in range(0, len(rows), 64):
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows[i : i + 64]), kinds)], names=_FIELDS)

    runs: dict[int, list[tuple]] = {}
    size = 0
    for block in texts.blocks(batches, BLOCK):
        for bucket, *run in _runs(block, window, buckets):
            if run[-1] is None:
                yield from table([(bucket, *run)])
            else:
                runs.setdefault(bucket, []).append(tuple(run))
                size += len(run[-1])
        if size > GATHERED:
            yield from table(list(_gathered(runs)))
            runs, size = {}, 0
    yield from table(list(_gathered(runs)))


def _open(row: dict, window: int) -> list[np.ndarray]:
    """The strings of each front-coded run in a row."""
    left, right, prefix = (np.frombuffer(row[c], np.uint8).astype(np.int64) for c in ("lefts", "rights", "prefixes"))
    sent = _sent(left, right, prefix, window)
    forward = np.zeros(sent.shape, np.uint8)
    forward[sent] = np.frombuffer(pa.Codec("zstd").decompress(row["tails"], row["size"], asbytes=True), np.uint8)
    side = window - GRAM
    own = np.arange(window) >= prefix[:, None]
    source = np.maximum.accumulate(np.where(own, np.arange(len(own), dtype=np.int32)[:, None], 0), axis=0)
    rows = np.concatenate([np.take_along_axis(forward[:, side:], source, axis=0), forward[:, :side][:, ::-1]], axis=1)
    return np.split(rows, np.cumsum(np.frombuffer(row["runs"], np.int32))[:-1])


def merge_runs(runs: list[tuple[list[bytes], list[int]]]) -> tuple[list[tuple[int, int]], list[int]]:
    """Merge sorted runs with a loser tree that keeps common prefixes.

    A run is its strings and each one's common prefix with the one before.
    Returns the merged order as (run, index) and the common prefix of each string
    with the one before it in that order.  The byte 0xFF, which UTF-8 text never
    has, ends a run.
    """
    if not runs:
        return [], []
    size = 1 << max(len(runs) - 1, 0).bit_length()
    end = b"\xff"
    strings = [[*s, end] for s, _ in runs] + [[end]] * (size - len(runs))
    shared = [[*p, 0] for _, p in runs] + [[0]] * (size - len(runs))
    at = [0] * size
    current = [s[0] for s in strings]

    def further(a: bytes, b: bytes, h: int) -> int:
        """Common prefix of two strings that agree on ``h`` bytes."""
        most = min(len(a), len(b))
        while h + 16 <= most and a[h : h + 16] == b[h : h + 16]:
            h += 16
        while h < most and a[h] == b[h]:
            h += 1
        return h

    loser, known = [0] * size, [0] * size
    level = list(range(size))
    node = size
    while len(level) > 1:
        node //= 2
        winners = []
        for k in range(0, len(level), 2):
            a, b = level[k], level[k + 1]
            if current[b] < current[a]:
                a, b = b, a
            loser[node + k // 2], known[node + k // 2] = b, further(current[a], current[b], 0)
            winners.append(a)
        level = winners
    winner, prefix = level[0], 0
    order, prefixes = [], []
    while current[winner] is not end:
        order.append((winner, at[winner]))
        prefixes.append(prefix)
        at[winner] += 1
        current[winner], prefix = strings[winner][at[winner]], shared[winner][at[winner]]
        node = (size + winner) >> 1
        while node:
            other = known[node]
            if prefix < other:
                loser[node], winner = winner, loser[node]
                known[node], prefix = prefix, other
            elif prefix == other:
                a, b = current[winner], current[loser[node]]
                h = further(a, b, prefix)
                if b[h : h + 1] < a[h : h + 1]:
                    loser[node], winner = winner, loser[node]
                known[node] = h
            node >>= 1
    return order, prefixes


def _equal_windows(left: np.ndarray, right: np.ndarray, rows: np.ndarray, prefix: np.ndarray, rank: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Per string the first and last offset of its anchor in a window that an earlier string has too.

    Strings come in merged order with their common prefixes; ``rank`` orders them
    by place in the corpus.  Without such a window the first offset is over the last.
    """
    count, side = len(left), window - GRAM
    back = rows[:, window:]
    order = _order(back)
    back_prefix, back_class = _prefixes(back[order]), np.zeros(count, np.int64)
    low, high = np.full(count, window), np.full(count, -1)
    by_rank = np.argsort(rank)
    for offset in range(side + 1):
        some = by_rank[((left >= offset) & (right >= window - offset))[by_rank]]
        if len(some) < 2:
            continue
        back_class[order] = np.cumsum(back_prefix < offset) if offset else 0
        key = np.cumsum(prefix < window - offset)[some] * (count + 1) + back_class[some]
        sorted_key = np.argsort(key, kind="stable")
        later = some[sorted_key[1:][key[sorted_key][1:] == key[sorted_key][:-1]]]
        low[later] = np.minimum(low[later], offset)
        high[later] = offset
    return low, high


def _repeats(table: pa.Table, window: int) -> pa.Table:
    """Spans of one bucket's windows that start earlier too."""
    width = 2 * window - GRAM
    rows = table.to_pylist()
    out = []

    def give(ids: np.ndarray, hashes: np.ndarray, start: np.ndarray, end: np.ndarray) -> None:
        out.append(pa.table({"doc_id": ids, "text_hash": hashes, "start": start.astype(np.int64), "end": end.astype(np.int64)}))

    def whole(name: str, some: list[dict]) -> np.ndarray:
        return np.concatenate([np.frombuffer(r[name], _KINDS[name]) for r in some] or [np.zeros(0, _KINDS[name])])

    columns = ("ids", "hashes", "places", "lefts", "rights")
    ids, hashes, place, left, right = (whole(c, [r for r in rows if r["size"] is None]) for c in columns)
    give(ids, hashes, place - left.astype(np.int64), place + right.astype(np.int64))
    rows = [r for r in rows if r["size"] is not None]
    ids, hashes, place, left, right = (whole(c, rows) for c in columns)
    left, right = left.astype(np.int64), right.astype(np.int64)
    opened = [run for r in rows for run in _open(r, window)]
    # an anchor whose 16 bytes stand nowhere else has no equal window
    grams = [texts.mix(o[:, :8].copy().view("<u8")[:, 0] + texts.mix(o[:, 8:16].copy().view("<u8")[:, 0])) for o in opened]
    if not grams:
        return out[0]
    _, back, times = np.unique(np.concatenate(grams), return_inverse=True, return_counts=True)
    shared = times[back] > 1
    runs, whose, edge = [], [], 0
    for strings in opened:
        some = np.flatnonzero(shared[edge : edge + len(strings)])
        if len(some):
            strings_kept = strings[some]
            flat = strings_kept.tobytes()
            runs.append(([flat[i : i + width] for i in range(0, len(flat), width)], _prefixes(strings_kept).tolist()))
            whose.append(some + edge)
        edge += len(strings)
    order, prefix = merge_runs(runs)
    if not order:
        return out[0]
    base = np.cumsum([0, *map(len, whose)])[:-1]
    pairs = np.array(order)
    merged = np.concatenate(whose)[base[pairs[:, 0]] + pairs[:, 1]]
    ids, hashes, place, left, right = (x[merged] for x in (ids, hashes, place, left, right))
    prefix = np.array(prefix)
    text = np.concatenate([o[shared[a : a + len(o)]] for o, a in zip(opened, np.cumsum([0, *map(len, opened)]))])[base[pairs[:, 0]] + pairs[:, 1]]
    # equal strings: all but the earliest are covered whole
    rank = np.empty(len(ids), np.int64)
    rank[np.lexsort((place, hashes, ids))] = np.arange(len(ids))
    tie = np.lexsort((rank, right, left, np.cumsum(prefix < width)))
    new = np.ones(len(ids), bool)
    group = np.cumsum(prefix < width)[tie]
    new[1:] = (np.diff(group) != 0) | (np.diff(left[tie]) != 0) | (np.diff(right[tie]) != 0)
    earliest = tie[np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))]
    other = ~new & ((ids[tie] != ids[earliest]) | (hashes[tie] != hashes[earliest]) | (place[tie] != place[earliest]))
    some = tie[other]
    give(ids[some], hashes[some], place[some] - left[some], place[some] + right[some])
    # the rest are compared window by window
    keep = np.sort(tie[new])
    ids, hashes, place, left, right, rank, text = (x[keep] for x in (ids, hashes, place, left, right, rank, text))
    low, high = _equal_windows(left, right, text, _prefixes(text), rank, window)
    some = np.flatnonzero(high >= 0)
    give(ids[some], hashes[some], place[some] - high[some], place[some] - low[some] + window)
    return pa.concat_tables(out)


def repeated_spans(documents: DataFrame, window: int = WINDOW) -> DataFrame:
    """Byte ranges made of windows that also start earlier.

    Earlier means in a row with a smaller id, or in the same row at an earlier
    byte.  Rows that share an id but not a text are ordered by a hash of the text;
    equal rows count as one.
    """
    if not GRAM < window <= 128:
        raise ValueError(f"the window must have over {GRAM} and at most 128 bytes")
    partitions = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sort = partial(_sort, window=window, buckets=partitions * BUCKETS_A_PARTITION)

    def repeats(table: pa.Table) -> pa.Table:
        return _repeats(table, window)

    return found.keyed(documents).mapInArrow(sort, RUN_SCHEMA).groupBy("bucket").applyInArrow(repeats, found.SPAN_SCHEMA)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept, counts = [], []
        for text, spans in found.texts_of(batch):
            text = text or b""
            removed = runs = 0
            size = len(text)
            if spans is not None:
                data = np.frombuffer(text, np.uint8)
                gone = found.covered(spans, size)
                removed, runs = int(gone.sum()), int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
                text = data[~gone].tobytes()
            kept.append(text)
            counts.append((size, removed, runs))
        columns = [pa.array(c, pa.int64()) for c in (zip(*counts) if counts else ([], [], []))]
        yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(kept, pa.binary()), *columns], names=["row", "kept", "n_bytes", "n_removed", "n_spans"])


def remove_repeats(documents: DataFrame, window: int = WINDOW) -> DataFrame:
    """Remove every byte covered by a ``window``-byte string that also starts earlier.

    Texts count as UTF-8 bytes, null as none.  Overlaps count; windows are judged
    on the input.  Returns ``row`` (a struct of all columns of ``documents`` but
    ``text``), ``kept`` (the remaining bytes, which may cut a character),
    ``n_bytes``, ``n_removed`` and ``n_spans`` (removed runs).
    """
    attached = found.attach(documents, repeated_spans(documents, window))
    counts = [StructField(c, LongType()) for c in ("n_bytes", "n_removed", "n_spans")]
    return attached.mapInArrow(_cut, StructType([attached.schema["row"], StructField("kept", BinaryType()), *counts]))
