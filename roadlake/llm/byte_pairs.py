"""Byte-level BPE encoding and decoding by replaying the merges over many words at once.

A text is split into words by the tokenizer's pattern, and each word is encoded
on its own, so a word needs encoding once however often it occurs.  New words of
a batch are laid end to end as bytes.  An inverted index holds, for each pair of
neighbouring tokens that the vocabulary can merge, the positions where it
stands.  Merges are then applied in rank order, each at all its positions at once;
it touches only their neighbours and the neighbours' entries in the index.

Tokens of past words are kept up to a limit and recomputed beyond it, which
changes nothing in the result.  The words met first stay, as they are the most
common ones.  Token ids are held as packed integers, never as Python lists of a
whole batch.
"""

from __future__ import annotations

import base64
import os
from collections import defaultdict
from collections.abc import Iterator
from functools import cached_property, lru_cache, partial
from heapq import heapify, heappop, heappush
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructField, StructType

from roadlake.llm import texts

#: How texts are cut into words before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
#: Bytes of text whose words are held at once, and words whose tokens a task keeps.
BLOCK = 3 << 20
KEPT_WORDS = 250_000
#: Rank of a pair that does not merge.
NEVER = 2**31 - 1


def read_ranks(lines: bytes) -> dict[bytes, int]:
    """Token bytes to rank, from the lines of a rank file (base64 and number)."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines())}


class PairRanks:
    """The rank of the token that two neighbouring tokens merge to, by open addressing."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.bytes = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        #: Stands for the end of a word; it merges with nothing.
        self.end = max(ranks.values()) + 1
        found = {}
        for token, rank in ranks.items():
            for i in range(1, len(token)):
                left, right = ranks.get(token[:i]), ranks.get(token[i:])
                if left is not None and right is not None:
                    found[left * (self.end + 1) + right] = rank
        pairs, merged = np.array(list(found), np.int64), np.array(list(found.values()), np.int32)
        bits = (4 * len(pairs)).bit_length()
        self.shift, self.last = np.uint64(64 - bits), (1 << bits) - 1
        self.pairs, self.merged = np.full(1 << bits, -1, np.int64), np.full(1 << bits, NEVER, np.int32)
        slot, todo = self._slot(pairs), np.arange(len(pairs))
        while len(todo):
            at = slot[todo]
            free = self.pairs[at] < 0
            self.pairs[at[free]] = pairs[todo[free]]
            own = self.pairs[at] == pairs[todo]
            self.merged[at[own]] = merged[todo[own]]
            todo = todo[~own]
            slot[todo] = (slot[todo] + 1) & self.last

    def _slot(self, pairs: np.ndarray) -> np.ndarray:
        return ((pairs.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> self.shift).astype(np.int64)

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ranks of pairs of tokens, ``NEVER`` for those that do not merge."""
        pairs = left * (self.end + 1) + right
        slot = self._slot(pairs)
        there = self.pairs[slot]
        out = np.where(there == pairs, self.merged[slot], NEVER)
        todo = np.flatnonzero((there != pairs) & (there >= 0))
        while len(todo):
            slot[todo] = (slot[todo] + 1) & self.last
            there = self.pairs[slot[todo]]
            same = there == pairs[todo]
            out[todo[same]] = self.merged[slot[todo[same]]]
            todo = todo[~same & (there >= 0)]
        return out


def replay_merges(words: list[bytes], ranks: PairRanks) -> list[bytes]:
    """Token ids of each word as packed 32-bit integers.

    In each word the lowest-ranked pair merges first, and the leftmost on ties.
    """
    data = np.frombuffer(b"".join(words), np.uint8)
    size, lengths = len(data), np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths)
    word = np.repeat(np.arange(len(words)), lengths)
    # one place more, after the last byte, is where every word ends
    token = np.append(ranks.bytes[data], ranks.end)
    after, before = np.arange(1, size + 2), np.arange(-1, size)
    filled = lengths > 0
    after[ends[filled] - 1] = after[size] = size
    before[(ends - lengths)[filled]] = size
    alive = np.ones(size, bool)

    rank = ranks.find(token, token[after])
    order = np.argsort(rank, kind="stable")
    order = order[: np.searchsorted(rank[order], NEVER)]
    kinds, starts = np.unique(rank[order], return_index=True)
    places = defaultdict(list, zip(kinds.tolist(), (part.tolist() for part in np.split(order, starts[1:]))))
    queue = list(places)
    heapify(queue)
    while queue:
        lowest = heappop(queue)
        at = np.array(places.pop(lowest, []), np.int64)
        at = np.sort(at[rank[at] == lowest])
        if not len(at):
            continue
        again = np.append(False, word[at[1:]] == word[at[:-1]])
        if again.any():
            # of a word's equal pairs only the first merges now, as it may bring a lower rank
            places[lowest] = at[again].tolist()
            heappush(queue, lowest)
            at = at[~again]
        gone = after[at]
        following, preceding = after[gone], before[at]
        token[at], alive[gone], rank[gone] = lowest, False, NEVER
        after[at], before[following] = following, at
        changed = np.concatenate([at, preceding])
        new = ranks.find(token[changed], np.concatenate([token[following], token[at]]))
        rank[changed] = new
        for kind, place in zip(new[new != NEVER].tolist(), changed[new != NEVER].tolist()):
            if kind not in places:
                heappush(queue, kind)
            places[kind].append(place)
    ids = token[:size][alive].astype(np.int32).tobytes()
    edges = 4 * np.append(0, np.cumsum(alive))[np.append(0, ends)]
    return [ids[a:b] for a, b in zip(edges[:-1].tolist(), edges[1:].tolist())]


class Codec:
    """Encodes texts to token ids and back with one rank table."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN) -> None:
        import regex

        self.ranks = ranks
        by_rank: list[bytes | None] = [None] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            by_rank[rank] = token
        self.tokens = pa.array(by_rank, pa.large_binary())
        self.words = regex.compile(pattern).findall
        self.known: dict[str, bytes] = {}

    @cached_property
    def pairs(self) -> PairRanks:
        return PairRanks(self.ranks)

    def encode(self, batch: list[str]) -> pa.Array:
        """The list of token ids of each text."""
        split = [self.words(text) for text in batch]
        if len(self.known) > KEPT_WORDS:
            self.known = dict(islice(self.known.items(), KEPT_WORDS // 2))
        new = [word for word in dict.fromkeys(chain.from_iterable(split)) if word not in self.known]
        self.known.update(zip(new, replay_merges([w.encode() for w in new], self.pairs)))
        ids = [b"".join(map(self.known.__getitem__, words)) for words in split]
        ends = np.cumsum([0, *map(len, ids)]) // 4
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), np.int32)))

    def decode(self, ids: pa.Array) -> pa.Array:
        """The bytes that each list of token ids stands for."""
        tokens = self.tokens.take(ids.flatten())
        if tokens.null_count:
            raise ValueError("a token id is not in the vocabulary")
        data, starts = texts.text_bytes(tokens)
        lengths = pc.list_value_length(ids).fill_null(0).to_numpy(zero_copy_only=False)
        ends = starts[np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])]
        buffers = [None, pa.py_buffer(ends), pa.py_buffer(data)]
        return pa.Array.from_buffers(pa.large_binary(), len(ids), buffers).cast(pa.binary())


@lru_cache(maxsize=2)
def _codec(ranks_file: bytes) -> Codec:
    return Codec(read_ranks(ranks_file))


def _with(batch: pa.RecordBatch, name: str, values: pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([*batch.columns, values], names=[*batch.schema.names, name])


def _encode(batches: Iterator[pa.RecordBatch], ranks_file) -> Iterator[pa.RecordBatch]:
    for block in texts.blocks(batches, BLOCK):
        ids = _codec(ranks_file.value).encode([t or "" for t in block.column("text").to_pylist()])
        yield _with(block, "token_ids", ids)


def _decode(batches: Iterator[pa.RecordBatch], ranks_file) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield _with(batch, "decoded", _codec(ranks_file.value).decode(batch.column("token_ids")))


def _apply(frame: DataFrame, function, path: str | None, column: StructField) -> DataFrame:
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)
    with open(path, "rb") as file:
        ranks_file = frame.sparkSession.sparkContext.broadcast(file.read())
    frame = frame.drop(column.name)
    return frame.mapInArrow(partial(function, ranks_file=ranks_file), StructType([*frame.schema.fields, column]))


def encode(documents: DataFrame, path: str | None = None) -> DataFrame:
    """Add ``token_ids``, the tokens of the whole column ``text``, to the documents.

    ``path`` names the rank file; by default it is the multilingual one in the
    folder TOKENIZER_DIR.  Null and empty texts have no tokens.  A column that is
    already called ``token_ids`` is replaced.
    """
    return _apply(documents, _encode, path, StructField("token_ids", ArrayType(IntegerType(), False)))


def decode(encoded: DataFrame, path: str | None = None) -> DataFrame:
    """Add ``decoded``, the bytes that the column ``token_ids`` stands for; null ids give no bytes."""
    return _apply(encoded, _decode, path, StructField("decoded", BinaryType()))
