"""Groups of documents whose word shingles overlap: a size-aware heavy-light set join.

A document is the set of its distinct runs of five words.  Two documents link if
their sets' Jaccard similarity is 0.8 or more.  Documents with equal sets are one
node from the start.

Candidates.  A linked pair shares at least four fifths of either set.  So if every
set is sorted in one order, rare shingles first, the pair shares a shingle within
the first fifth (plus one) of both.  Large sets are entered in the inverted lists
of those shingles, and the lists are scanned.  For small sets that prefix is so
short that all its subsets of two shingles can be enumerated instead, which hardly
any unrelated sets share.  The boundary between small and large is where the
estimated number of keys and scanned entries is least.  Sets near it, which may
link with either kind, do both.

How many sets have a shingle is counted exactly: every block of documents sends its
shingles to buckets, and each bucket returns those that others have too, with their
counts.  A set of which more than a fifth is its own links with nothing and is done.

Verification.  A list links its members to its smallest one, never each with each.
The connected groups of these unverified links hold every true pair.  Each group is
then resolved exactly from the texts: one document is compared with all that are
not placed yet, then those it links with are, and so on.  Groups over
``MOST_TOGETHER`` nodes are cut into blocks and every two blocks are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlake.llm import spans as found
from roadlake.llm import texts
from roadlake.llm.components import connected_components
from roadlake.workspace import new_folder

WORDS = 5
#: Two sets link if 100 * intersection >= PERCENT * union.
PERCENT = 80
BLOCK = 4 << 20
#: Sets up to this size may be handled as small.
MOST_SMALL = 64
#: Entries expected in a scanned list, for choosing the boundary.
LISTED = 8
MOST_TOGETHER = 2000
BUCKETS_A_PARTITION = 3

_U = np.uint64
_SET_SCHEMA = "doc_id long, text_hash int, n_shingles long, node long"
_DEALT = {"block": pa.int64(), "bucket": pa.int32(), "shingles": pa.binary(), "counts": pa.binary(), "ranks": pa.binary(), "nodes": pa.binary()}
_DEALT_SCHEMA = "block long, bucket int, shingles binary, counts binary, ranks binary, nodes binary"


def _shingles(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash and row of every shingle, repeats included; a text of fewer words is one shingle."""
    data, offsets = texts.text_bytes(column)
    data = texts.LOWER[data]
    starts, ends, first = texts.split_words(data, offsets)
    words = texts.word_hashes(data, starts, ends)
    row = np.repeat(np.arange(len(column)), np.diff(first))
    at = np.flatnonzero(row[: max(len(row) - WORDS + 1, 0)] == row[WORDS - 1 :])
    hashes, owner = [texts.rolling(words, WORDS)[at]], [row[at]]
    for size in range(1, WORDS):
        short = np.flatnonzero(np.diff(first) == size)
        if len(short):
            hashes.append(texts.rolling(words, size)[first[short]] ^ _U(size))
            owner.append(short)
    return np.concatenate(hashes), np.concatenate(owner)


def _distinct(hashes: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each row, ordered by row and hash."""
    order = np.argsort((row.astype(_U) << _U(48)) | (hashes >> _U(16)))
    hashes, row = hashes[order], row[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (row[1:] != row[:-1])
    return hashes[new], row[new]


def prefix_size(size: int | np.ndarray, common: int = 1) -> int | np.ndarray:
    """Shingles of a set, in any order, among which a linked set has at least ``common``."""
    return size - -(-PERCENT * size // 100) + common


def choose_boundary(sizes: np.ndarray, listed: float = LISTED) -> int:
    """Largest size handled by subsets: where keys made plus list entries scanned are fewest.

    ``sizes`` counts sets by size; ``listed`` is the expected length of a list.
    """
    size = np.arange(len(sizes))
    subset = prefix_size(size, 2)
    by_subsets = sizes * subset * (subset - 1) / 2
    by_lists = sizes * prefix_size(size) * (1 + listed)

    def cost(boundary: int) -> float:
        return by_subsets[: boundary * 100 // PERCENT + 1].sum() + by_lists[boundary + 1 :].sum()

    return min(range(5, MOST_SMALL + 1), key=cost)


def candidate_keys(shared: np.ndarray, size: int, boundary: int) -> np.ndarray:
    """Keys under which a set meets every set that it may link with.

    ``shared`` has the shingles that other sets have too, rare ones first; the set's
    other shingles come before them in the order and match nothing.
    """
    if size * 100 // PERCENT == size:
        return shared[:0]  # links with equal sets only
    own = size - len(shared)
    lists = shared[: max(0, prefix_size(size) - own)] if size > boundary else shared[:0]
    if size * PERCENT > boundary * 100:
        return lists
    subset = shared[: max(0, prefix_size(size, 2) - own)]
    i, j = np.triu_indices(len(subset), 1)
    return np.concatenate([lists, texts.mix(subset[i] + texts.mix(subset[j]))])


def _nodes(hashes: np.ndarray, row: np.ndarray, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Size of each row's set, and a number that equal sets share."""
    size = np.bincount(row, minlength=rows)
    edge = np.concatenate([[0], np.cumsum(size)])
    total = np.concatenate([np.zeros(1, _U), np.cumsum(texts.mix(hashes))])
    return size, texts.mix(total[edge[1:]] - total[edge[:-1]] + size.astype(_U)).view(np.int64)


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in texts.blocks(batches, BLOCK):
        size, node = _nodes(*_distinct(*_shingles(block.column("text"))), block.num_rows)
        yield pa.RecordBatch.from_arrays(
            [block.column("doc_id"), block.column("text_hash"), pa.array(size), pa.array(node)],
            names=["doc_id", "text_hash", "n_shingles", "node"],
        )


def _table(rows: list[dict]) -> pa.Table:
    return pa.table({name: pa.array([r.get(name) for r in rows], kind) for name, kind in _DEALT.items()})


def _deal(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    """The shingles of each block by bucket, with their number per row; a row of nodes per block."""
    number = TaskContext.get().partitionId() << 32
    for block in texts.blocks(batches, BLOCK):
        number += 1
        hashes, row = _distinct(*_shingles(block.column("text")))
        size, node = _nodes(hashes, row, block.num_rows)
        once = np.zeros(block.num_rows, bool)
        once[np.unique(node, return_index=True)[1]] = True
        hashes, row = hashes[once[row]], row[once[row]]
        bucket = (texts.mix(hashes) % _U(buckets)).astype(np.int32)
        order = np.argsort(bucket, kind="stable")
        edge = np.searchsorted(bucket[order], np.arange(buckets + 1))
        rows = [{"block": number, "bucket": number % buckets, "nodes": np.stack([node, size]).tobytes()}]
        for k in np.flatnonzero(np.diff(edge)).tolist():
            some = order[edge[k] : edge[k + 1]]
            counts = np.bincount(row[some], minlength=block.num_rows).astype(np.uint32)
            rows.append({"block": number, "bucket": k, "shingles": (hashes[some] >> _U(16)).astype(np.uint32).tobytes(), "counts": _packed(counts)})
        yield from _table(rows).to_batches()


def _packed(counts: np.ndarray) -> bytes:
    return pa.Codec("zstd", 1).compress(np.append(counts, np.uint32(0)).tobytes(), asbytes=True)


def _rows(packed: bytes, rows: int) -> np.ndarray:
    counts = np.frombuffer(pa.Codec("zstd").decompress(packed, 4 * rows + 4, asbytes=True), np.uint32)[:-1]
    return np.repeat(np.arange(rows), counts)


def _shared(table: pa.Table) -> pa.Table:
    """Of one bucket's shingles those in several sets, with a rank that grows with their number."""
    rows = table.to_pylist()
    out = [r for r in rows if r["shingles"] is None]
    rows = [r for r in rows if r["shingles"] is not None]
    if rows:
        parts = [np.frombuffer(r["shingles"], np.uint32) for r in rows]
        _, back, sets = np.unique(np.concatenate(parts), return_inverse=True, return_counts=True)
        rank = np.minimum(8 * np.log2(sets), 255).astype(np.uint8)[back]
        edge = 0
        for r, part in zip(rows, parts):
            mine = rank[edge : edge + len(part)]
            edge += len(part)
            # which of the block's shingles are meant is told by their places
            out.append({"block": r["block"], "bucket": r["bucket"], "shingles": part[mine > 0].tobytes(), "ranks": mine.tobytes(), "counts": r["counts"]})
    return _table(out)


def _enter(table: pa.Table, boundary: int, buckets: int) -> pa.Table:
    """Keys of one block's sets, by bucket."""
    rows = table.to_pylist()
    node, size = np.frombuffer(next(r["nodes"] for r in rows if r["nodes"] is not None), np.int64).reshape(2, -1)
    shingles, ranks, owner = [np.zeros(0, _U)], [np.zeros(0, np.uint8)], [np.zeros(0, np.int64)]
    for r in rows:
        if r["nodes"] is None:
            rank = np.frombuffer(r["ranks"], np.uint8)
            shingles.append(np.frombuffer(r["shingles"], np.uint32) + (_U(r["bucket"]) << _U(32)))
            ranks.append(rank[rank > 0])
            owner.append(_rows(r["counts"], len(node))[rank > 0])
    shingles, ranks, owner = (np.concatenate(x) for x in (shingles, ranks, owner))
    order = np.lexsort((shingles, ranks, owner))
    shingles = texts.mix(shingles[order])
    edge = np.searchsorted(owner[order], np.arange(len(node) + 1))
    # with more than a fifth of its own, a set has no key
    hopeful = np.flatnonzero(np.diff(edge) * 100 >= PERCENT * size)
    keys = [candidate_keys(shingles[edge[i] : edge[i + 1]], int(size[i]), boundary) for i in hopeful.tolist()]
    node = np.repeat(node[hopeful], [len(k) for k in keys])
    keys = np.concatenate([np.zeros(0, _U), *keys])
    bucket = (keys % _U(buckets)).astype(np.int32)
    order = np.argsort(bucket, kind="stable")
    edge = np.searchsorted(bucket[order], np.arange(buckets + 1))
    parts = [(k, order[edge[k] : edge[k + 1]]) for k in np.flatnonzero(np.diff(edge)).tolist()]
    return pa.table(
        {
            "bucket": pa.array([k for k, _ in parts], pa.int32()),
            "keys": pa.array([(keys[o] >> _U(16)).astype(np.uint32).tobytes() for _, o in parts], pa.binary()),
            "nodes": pa.array([node[o].tobytes() for _, o in parts], pa.binary()),
        }
    )


def _scan(table: pa.Table) -> pa.Table:
    """Link the members of every list of one bucket to the smallest."""
    keys = np.concatenate([np.frombuffer(k, np.uint32) for k in table.column("keys").to_pylist()])
    node = np.concatenate([np.frombuffer(k, np.int64) for k in table.column("nodes").to_pylist()])
    order = np.argsort(keys, kind="stable")
    keys, node = keys[order], node[order]
    start = np.flatnonzero(np.concatenate([[True], np.diff(keys.astype(np.int64)) != 0]))
    least = np.repeat(np.minimum.reduceat(node, start), np.diff(np.append(start, len(keys))))
    some = np.flatnonzero(node != least)
    pairs = np.unique(np.stack([node[some], least[some]], axis=1), axis=0) if len(some) else np.zeros((0, 2), np.int64)
    return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})


def link(hashes: np.ndarray, owner: np.ndarray, count: int) -> np.ndarray:
    """For each of ``count`` sets the first set of its connected group.

    One set is compared with all unplaced ones through the inverted lists of its
    shingles; those it links with follow.  Placed sets leave the lists.
    """
    size = np.bincount(owner, minlength=count)
    _, code = np.unique(hashes, return_inverse=True)
    by_owner = np.argsort(owner, kind="stable")
    edge = np.concatenate([[0], np.cumsum(size)])
    own = code[by_owner]
    root = np.full(count, -1)
    order = np.argsort(code, kind="stable")
    member, member_code = owner[order], code[order]
    codes = int(code.max()) + 1 if len(code) else 0
    start = np.searchsorted(member_code, np.arange(codes + 1))
    placed = 0
    for first in range(count):
        if root[first] >= 0:
            continue
        root[first] = first
        queue = [first]
        while queue:
            current = queue.pop()
            placed += size[current]
            if placed * 2 > len(member):
                left = root[member] < 0
                member, member_code, placed = member[left], member_code[left], 0
                start = np.searchsorted(member_code, np.arange(codes + 1))
            mine = own[edge[current] : edge[current + 1]]
            length = start[mine + 1] - start[mine]
            total = int(length.sum())
            if not total:
                continue
            step = np.repeat(start[mine] - np.concatenate([[0], np.cumsum(length)[:-1]]), length) + np.arange(total)
            near, common = np.unique(member[step], return_counts=True)
            linked = near[(root[near] < 0) & (100 * common >= PERCENT * (size[current] + size[near] - common))]
            root[linked] = first
            queue += linked.tolist()
    return root


def _resolve(table: pa.Table) -> pa.Table:
    """Exact links among the documents of one call, as edges to the first of each group."""
    codec = pa.Codec("zstd")
    node, first = np.unique(table.column("node").to_numpy(), return_index=True)
    some = table.take(pa.array(first))
    whole = pa.array([codec.decompress(p, n, asbytes=True) for p, n in zip(some.column("packed").to_pylist(), some.column("size").to_pylist())], pa.binary())
    root = link(*_distinct(*_shingles(whole)), len(node))
    far = np.flatnonzero(root != np.arange(len(root)))
    return pa.table({"a": node[far], "b": node[root[far]]})


def shingle_groups(documents: DataFrame) -> DataFrame:
    """Every document with the size of its set and its group.

    ``documents`` needs ``doc_id`` and ``text``.  Returns ``doc_id`` (null counts as
    the smallest number), ``text_hash``, ``n_shingles``, ``component_id`` (the
    smallest ``doc_id`` that links lead to, its own included) and ``first`` (true for
    the one document that stands for its group).  A text without words has an empty
    set and links with nothing; repeated rows are linked like any others.
    """
    spark = documents.sparkSession
    keyed = found.keyed(documents)
    folder = new_folder(spark, "shingle-sets")
    keyed.mapInArrow(_sets, _SET_SCHEMA).write.parquet(folder)
    stored = spark.read.parquet(folder)
    sizes = np.zeros(2 * MOST_SMALL, np.int64)
    for r in stored.where(F.col("n_shingles") < len(sizes)).groupBy("n_shingles").count().collect():
        sizes[r["n_shingles"]] = r["count"]
    boundary = choose_boundary(sizes)
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions")) * BUCKETS_A_PARTITION

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _deal(batches, buckets)

    def enter(table: pa.Table) -> pa.Table:
        return _enter(table, boundary, buckets)

    shared = keyed.mapInArrow(deal, _DEALT_SCHEMA).groupBy("bucket").applyInArrow(_shared, _DEALT_SCHEMA)
    lists = shared.groupBy("block").applyInArrow(enter, "bucket int, keys binary, nodes binary")
    candidates = connected_components(lists.groupBy("bucket").applyInArrow(_scan, "a long, b long"))

    size = candidates.groupBy("component").agg(F.count("*").alias("members"))
    one = stored.groupBy("node").agg(F.min(F.struct("doc_id", "text_hash")).alias("d"))
    blocks = F.ceil(F.col("members") / MOST_TOGETHER)
    mine = F.pmod(F.xxhash64("node"), blocks)
    placed = candidates.join(size, "component").join(one, "node").select("node", "component", "d.*", blocks.alias("blocks"), mine.alias("mine"))
    # small groups share a call
    calls = F.lit(max(1, candidates.count() // MOST_TOGETHER))
    group = F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("component"), calls)).otherwise(F.col("component"))
    members = (
        found.packed(documents.select("doc_id", "text"))
        .join(placed, ["doc_id", "text_hash"])
        .select("node", "packed", "size", "blocks", "mine", group.alias("group"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
        .withColumn("low", F.least("mine", "other"))
        .withColumn("high", F.greatest("mine", "other"))
    )
    links = members.select("group", "blocks", "low", "high", "node", "packed", "size").groupBy("group", "blocks", "low", "high").applyInArrow(_resolve, "a long, b long")
    linked = connected_components(links)

    labelled = stored.join(linked, "node", "left").select(
        "doc_id", "text_hash", "n_shingles", F.when(F.col("n_shingles") > 0, F.coalesce("component", "node")).alias("component")
    )
    least = labelled.where("component is not null").groupBy("component").agg(F.min(F.struct("doc_id", "text_hash")).alias("least"))
    return labelled.join(least, "component", "left").select(
        "doc_id",
        "text_hash",
        "n_shingles",
        F.coalesce("least.doc_id", "doc_id").alias("component_id"),
        F.coalesce(F.col("least") == F.struct("doc_id", "text_hash"), F.lit(True)).alias("first"),
    )


def one_of_each_group(documents: DataFrame) -> DataFrame:
    """The first document of every group, with all its columns; equal rows leave one."""
    first = shingle_groups(documents).where("first").select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")).distinct()
    whole = documents.select(found.row_id().alias("_id"), F.hash("text").alias("_hash"), F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("row"))
    return whole.join(first, ["_id", "_hash"], "left_semi").dropDuplicates(["_id", "_hash"]).select("row.*")
