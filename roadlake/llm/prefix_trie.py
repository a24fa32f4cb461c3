"""The trie of conversation openings: which conversations begin alike, and for how long.

A node is a distinct sequence of first turns.  It is known by a 128-bit hash of that
sequence, so parts of the trie that were built apart can be put together by hash.

Each task builds a z-fast trie of the conversations it is given.  Chains of nodes
without branches are one compacted node there.  Its handle is the hash at the depth,
within the chain, that a power of two divides most often.  With these handles in a
hash table, the place where a conversation leaves the trie is found by a binary search
over its depth.  Then all chains are expanded to single nodes, and the nodes of all
tasks are added up.  So an opening that a third of all conversations share costs one
row for each task.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadlake.workspace import checkpoint_root

#: Turns of a conversation that are inserted as one path; longer ones go in by sections.
SECTION = 1024
#: Turns whose hashes a task keeps before it hands on what it has.
KEPT_TURNS = 1_000_000
#: Ids of conversations that are written out together for a node's digest.
ID_RANGE = 1 << 16
_WIDTH = 16


def fattest(low: int, high: int) -> int:
    """The number above ``low`` and up to ``high`` that the largest power of two divides."""
    return high & (-1 << ((low ^ high).bit_length() - 1))


class Path:
    """Hashes and word counts of a section's turns; the first belongs to the depth before them."""

    __slots__ = ("start", "end", "keys", "words")

    def __init__(self, start: int, keys: bytes, words: np.ndarray) -> None:
        self.start, self.end, self.keys, self.words = start, start + len(words) - 1, keys, words

    def key(self, depth: int) -> bytes:
        at = (depth - self.start) * _WIDTH
        return self.keys[at : at + _WIDTH]


class Node:
    """The end of a chain of nodes that begins below ``up``; ``path`` is any path through it."""

    __slots__ = ("path", "depth", "up", "count", "least")

    def __init__(self, path: Path, depth: int, up: Node | None) -> None:
        self.path, self.depth, self.up, self.count, self.least = path, depth, up, 0, None

    def key(self) -> bytes:
        return self.path.key(self.depth)


class ZFastTrie:
    """Compacted nodes by handle, and by the first turn of their chain."""

    def __init__(self) -> None:
        self.roots: dict[bytes, Node] = {}
        self.handles: dict[bytes, Node] = {}
        self.branches: dict[bytes, Node] = {}
        self.turns = 0

    def _place(self, node: Node) -> None:
        self.handles[node.path.key(fattest(node.up.depth, node.depth))] = node
        self.branches[node.path.key(node.up.depth + 1)] = node

    def locate(self, path: Path) -> tuple[Node, Node | None]:
        """The deepest node that ``path`` passes whole, and the one in whose chain it stops, if any."""
        node = self.roots[path.key(path.start)]
        low, high = node.depth, path.end
        while low < high:
            middle = fattest(low, high)
            found = self.handles.get(path.key(middle))
            if found is None:
                high = middle - 1
            elif found.depth <= path.end and path.key(found.depth) == found.key():
                node, low = found, found.depth
            else:
                return found.up, found
        return node, self.branches.get(path.key(node.depth + 1)) if node.depth < path.end else None

    def _split(self, node: Node, path: Path) -> Node:
        """Cut the chain of ``node`` at the last depth that it shares with ``path``."""
        low, high = node.up.depth + 1, min(node.depth, path.end)
        while low < high:
            middle = (low + high + 1) // 2
            if path.key(middle) == node.path.key(middle):
                low = middle
            else:
                high = middle - 1
        upper = Node(node.path, low, node.up)
        del self.handles[node.path.key(fattest(node.up.depth, node.depth))]
        node.up = upper
        self._place(upper)
        self._place(node)
        return upper

    def insert(self, path: Path, count: int, least: int) -> None:
        """Add ``count`` conversations with this path, the smallest of which is ``least``."""
        self.roots.setdefault(path.key(path.start), Node(path, path.start, None))
        node, leaving = self.locate(path)
        if leaving is not None:
            node = self._split(leaving, path)
        if node.depth < path.end:
            node = Node(path, path.end, node)
            self._place(node)
            self.turns += path.end - path.start
        node.count += count
        node.least = least if node.least is None else min(least, node.least)

    def expand(self) -> pa.RecordBatch:
        """One row for every turn of every chain, with the conversations at or below it."""
        nodes = sorted([*self.roots.values(), *self.handles.values()], key=lambda n: n.depth, reverse=True)
        keys, parents, words, depths, lengths = [], [], [], [], []
        for node in nodes:
            if up := node.up:
                up.count += node.count
                up.least = node.least if up.least is None else min(up.least, node.least)
            # a section's own root was counted with the section before
            first = up.depth + 1 if up else node.depth + (node.depth > 0)
            a, b = first - node.path.start, node.depth + 1 - node.path.start
            keys.append(node.path.keys[a * _WIDTH : b * _WIDTH])
            parents.append(node.path.keys[(a - 1) * _WIDTH : (b - 1) * _WIDTH] if a else bytes(_WIDTH))
            words.append(node.path.words[a:b])
            depths.append(np.arange(first, node.depth + 1))
            lengths.append(b - a)
        own, above = (np.frombuffer(b"".join(part), np.int64).reshape(-1, 2) for part in (keys, parents))
        counts, least = (np.repeat(np.array([getattr(n, name) for n in nodes], np.int64), lengths) for name in ("count", "least"))
        columns = [own[:, 0], own[:, 1], above[:, 0], above[:, 1], np.concatenate(depths), np.concatenate(words), counts, least]
        return pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(c)) for c in columns], names=_NODE)


_NODE = ["a", "b", "up_a", "up_b", "depth", "n_words", "n_convs", "conv_id"]


def _build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    trie = ZFastTrie()
    for batch in batches:
        turns = batch.column("path").flatten()
        depth, a, b, words = (turns.field(i).to_numpy() for i in range(4))
        keys = np.column_stack([a, b]).tobytes()
        ends = np.cumsum([0, *batch.column("path").value_lengths().to_pylist()]).tolist()
        alike: dict[tuple[int, bytes], list[int]] = {}
        for i, conv_id in enumerate(batch.column("conv_id").to_pylist()):
            start, end = ends[i], ends[i + 1]
            same = alike.setdefault((int(depth[start]), keys[(end - 1) * _WIDTH : end * _WIDTH]), [start, end, 0, conv_id])
            same[2] += 1
            same[3] = min(same[3], conv_id)
        for start, end, count, least in alike.values():
            trie.insert(Path(int(depth[start]), keys[start * _WIDTH : end * _WIDTH], words[start:end]), count, least)
        if trie.turns > KEPT_TURNS:
            yield trie.expand()
            trie = ZFastTrie()
    if trie.roots:
        yield trie.expand()


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's ids, which arrive in order, in parts."""
    node, state = None, None

    def done(found: list) -> pa.RecordBatch:
        a, b, digests = zip(*found)
        return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(digests)], names=["a", "b", "ends_sha256"])

    for batch in batches:
        found = []
        for a, b, ids in zip(*(batch.column(c).to_pylist() for c in ("a", "b", "ids"))):
            if (a, b) == node:
                state.update(b"," + ids.encode())
                continue
            if node:
                found.append((*node, state.hexdigest()))
            node, state = (a, b), sha256(ids.encode())
        if found:
            yield done(found)
    if node:
        yield done([(*node, state.hexdigest())])


def _steps(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Hash (``a``, ``b``) and words of every conversation at every depth, 0 included."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    known = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.col("turn").alias("turn"),
        F.xxhash64(F.lit(1), role, text).alias("a"),
        F.xxhash64(F.lit(2), text, role).alias("b"),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("n_words"),
    )
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "a", "b")
    numbered = known.withColumn("depth", F.row_number().over(order).cast("long"))
    so_far = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    hashes = [F.bit_xor(F.xxhash64("depth", c)).over(so_far).alias(c) for c in ("a", "b")]
    none = F.lit(0).cast("long")
    starts = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long")).distinct()
    return numbered.select("conv_id", "depth", *hashes, "n_words").unionAll(starts.select("conv_id", none, none, none, none))


def prefix_nodes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct sequence of first turns, the empty one included.

    ``turns`` has ``conv_id``, ``turn`` (null comes first), ``role`` and ``text``; null roles
    and texts count as empty.  Turns of one conversation with equal numbers are put in an
    order that depends on their content alone.  Rows without ``conv_id`` are left out, and
    other columns are not used.  ``conversations`` names the conversations by ``conv_id``
    if some may have no turns.  Without any conversation there is no node.

    A node has ``conv_id``, the smallest conversation that begins with it; ``depth``, its
    number of turns; ``parent_conv_id``; ``n_convs``, the conversations that begin with it;
    ``n_children``; ``n_leaves``, the childless nodes at or below it; ``saved_tokens``, the
    words that need not be read again at or below it when each node is read once; and
    ``ends_sha256``, the digest of the ids of the conversations that end with it, in order
    and joined by commas.  ``conv_id`` and ``depth`` identify a node.

    Sums over all that lies below a node need no walk through the trie: the nodes with the
    same ``conv_id`` are the lower end of that conversation's path, so their sum belongs to
    each node further up on this path.
    """
    checkpoint_root(turns.sparkSession)
    steps = _steps(turns, turns if conversations is None else conversations).checkpoint()

    # the turn between two sections is the last of one and the start of the next
    section = F.floor(F.col("depth") / SECTION)
    between = (F.col("depth") > 0) & (F.col("depth") % SECTION == 0)
    sections = F.explode(F.when(between, F.array(section - 1, section)).otherwise(F.array(section)))
    paths = steps.withColumn("section", sections).groupBy("conv_id", "section").agg(
        F.array_sort(F.collect_list(F.struct("depth", "a", "b", "n_words"))).alias("path")
    )
    built = paths.select("conv_id", "path").mapInArrow(_build, ", ".join(f"{name} long" for name in _NODE))
    nodes = built.groupBy("a", "b").agg(
        *(F.min(c).alias(c) for c in ("up_a", "up_b", "depth", "n_words", "conv_id")), F.sum("n_convs").alias("n_convs")
    ).checkpoint()

    children = nodes.where("depth > 0").groupBy(F.col("up_a").alias("a"), F.col("up_b").alias("b")).agg(F.count("*").alias("n_children"))
    saved = (F.col("n_convs") - 1) * F.col("n_words")
    upward = Window.partitionBy("conv_id").orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, 0)
    known = (
        nodes.join(children, ["a", "b"], "left")
        .fillna(0, ["n_children"])
        .withColumn("own_leaves", F.sum((F.col("n_children") == 0).cast("long")).over(upward))
        .withColumn("own_saved", F.sum(saved).over(upward))
    )
    tops = known.groupBy("conv_id").agg(
        F.min("depth").alias("top"), F.max("own_leaves").alias("more_leaves"), F.max("own_saved").alias("more_saved")
    )
    further = (
        steps.join(tops.where("more_leaves > 0 or more_saved > 0"), "conv_id")
        .where("depth < top")
        .groupBy("a", "b")
        .agg(F.sum("more_leaves").alias("more_leaves"), F.sum("more_saved").alias("more_saved"))
    )

    last = steps.groupBy("conv_id").agg(F.max_by(F.struct("a", "b"), "depth").alias("last"))
    ids = F.array_sort(F.collect_list("conv_id")).cast("array<string>")
    ends = (
        last.groupBy("last.a", "last.b", F.floor(F.col("conv_id") / ID_RANGE).alias("part"))
        .agg(F.array_join(ids, ",").alias("ids"))
        .repartition("a", "b")
        .sortWithinPartitions("a", "b", "part")
        .select("a", "b", "ids")
        .mapInArrow(_digest, "a long, b long, ends_sha256 string")
    )

    parents = nodes.select(F.col("a").alias("up_a"), F.col("b").alias("up_b"), F.col("conv_id").alias("parent_conv_id"))
    whole = known.join(further, ["a", "b"], "left").join(ends, ["a", "b"], "left").join(parents, ["up_a", "up_b"], "left")
    none = F.lit(0).cast("long")
    return whole.select(
        "conv_id",
        "depth",
        F.when(F.col("depth") > 0, F.col("parent_conv_id")).alias("parent_conv_id"),
        "n_convs",
        "n_children",
        (F.col("own_leaves") + F.coalesce("more_leaves", none)).alias("n_leaves"),
        (F.col("own_saved") + F.coalesce("more_saved", none)).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.lit(sha256().hexdigest())).alias("ends_sha256"),
    )
