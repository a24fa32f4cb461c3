"""Numpy views of Arrow text columns: bytes, words and their hashes.

Texts of one Arrow batch lie back to back in one byte buffer, so the heavy
loops of the operators run over whole batches instead of single texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes that separate words: space and \t \n \v \f \r.
GAPS = np.zeros(256, bool)
GAPS[[9, 10, 11, 12, 13, 32]] = True
#: Maps A-Z to a-z and leaves every other byte as it is.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Rows of a block at most.
MOST_ROWS = 1 << 16

_U = np.uint64
#: Odd 64-bit multipliers of the splitmix64 finaliser.
_M1, _M2 = _U(0xBF58476D1CE4E5B9), _U(0x94D049BB133111EB)
_GOLDEN = _U(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one (splitmix64 finaliser)."""
    x = x ^ (x >> _U(30))
    x *= _M1
    x ^= x >> _U(27)
    x *= _M2
    x ^= x >> _U(31)
    return x


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a text column and the offsets of its rows; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    if len(offsets) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    values = column.buffers()[2]
    data = np.frombuffer(values, np.uint8) if values is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def blocks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``size`` bytes of its column ``text``.

    A single longer text stays whole, in a batch of its own.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        _, offsets = text_bytes(batch.column("text"))
        start = 0
        while start < batch.num_rows:
            stop = int(np.searchsorted(offsets, offsets[start] + size, "right")) - 1
            stop = min(max(stop, start + 1), batch.num_rows, start + MOST_ROWS)
            yield batch.slice(start, stop - start)
            start = stop


def loads(data: np.ndarray) -> np.ndarray:
    """The 8 bytes from every position on as one little-endian integer; zeros follow the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray((len(data) + 1,), "<u8", buffer=padded.data, strides=(1,))


def split_words(data: np.ndarray, offsets: np.ndarray, gaps: np.ndarray = GAPS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and the index of each row's first word (one more at the end).

    ``gaps`` marks the bytes that separate words.
    """
    if not len(data):
        none = np.zeros(0, np.int64)
        return none, none, np.zeros(len(offsets), np.int64)
    solid = ~gaps[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.empty(len(data), bool)
    before[0] = True
    np.logical_or(~solid[:-1], edge[1:-1], out=before[1:])
    after = np.empty(len(data), bool)
    after[-1] = True
    np.logical_or(~solid[1:], edge[1:-1], out=after[:-1])
    starts = np.flatnonzero(solid & before)
    ends = np.flatnonzero(solid & after) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word; words of up to 8 bytes and equal length never collide."""
    words = loads(data)
    length = ends - starts
    keep = np.zeros(9, _U)
    keep[1:] = _U(0xFFFFFFFFFFFFFFFF) >> (_U(8) * np.arange(7, -1, -1).astype(_U))
    out = mix((words[starts] & keep[np.minimum(length, 8)]) + _GOLDEN * length.astype(_U))
    rest = np.flatnonzero(length > 8)
    at = 8
    while len(rest):
        left = np.minimum(length[rest] - at, 8)
        out[rest] = mix(out[rest] * _M2 + (words[starts[rest] + at] & keep[left]))
        at += 8
        rest = rest[length[rest] > at]
    return out


def rolling(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of every ``width`` consecutive word hashes, in order."""
    count = max(len(hashes) - width + 1, 0)
    out = np.zeros(count, _U)
    for j in range(width):
        out *= _M1
        out += hashes[j : j + count]
    return mix(out)


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of every ``width`` consecutive values, by doubling the span."""
    count = len(values) - width + 1
    if count <= 0:
        return values[:0]
    span, out = 1, values
    while span * 2 <= width:
        out = np.minimum(out[:-span], out[span:])
        span *= 2
    rest = width - span
    return np.minimum(out[:count], out[rest : rest + count]) if rest else out[:count]
