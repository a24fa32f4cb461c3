"""The conversation trie against a plain one, on small invented conversations."""

import random
import re
from collections import defaultdict
from hashlib import sha256

import pytest

from roadlake.llm import prefix_trie

SCHEMA = "conv_id long, turn int, role string, text string, depth int, a string"


def plain_nodes(conversations):
    """All nodes of ``conversations`` (id to list of role and text), from every prefix."""
    members, ends = defaultdict(list), defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
        ends[tuple(turns)].append(conv_id)
    children = defaultdict(int)
    for node in members:
        if node:
            children[node[:-1]] += 1
    leaves, saved = defaultdict(int), defaultdict(int)
    for node, ids in members.items():
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(ids) - 1) * words
    return sorted(
        (min(ids), len(n), min(members[n[:-1]]) if n else None, len(ids), children[n], leaves[n], saved[n], sha256(",".join(map(str, sorted(ends[n]))).encode()).hexdigest())
        for n, ids in members.items()
    )


def invented(count=300):
    """Made-up conversations of few different turns, so that many begin alike; some are long or empty."""
    pick = random.Random(4)
    turns = [("user", "hello there"), ("user", ""), ("", "hello  there\n"), ("assistant", "a b c")]
    out = {i * 7: pick.choices(turns, k=pick.choice([0, 1, 2, 3, 5, 9])) for i in range(count)}
    long = pick.choices(turns, k=70)
    return out | {5: long, 6: long[:64] + turns, 9: long[:16], 11: long[:17], 13: long, -3: long[:40]}


@pytest.mark.parametrize("section", [1024, 16])
def test_nodes_match_a_plain_trie(spark, monkeypatch, section):
    monkeypatch.setattr(prefix_trie, "SECTION", section)
    monkeypatch.setattr(prefix_trie, "ID_RANGE", 100)
    conversations = invented()
    rows = [(c, None if i == 0 else i, role or None, text or None, 1, "clash") for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame([*rows, (None, 1, "user", "of no conversation", 1, "clash")], SCHEMA).repartition(4)
    ids = spark.createDataFrame([(c,) for c in [*conversations, 7, None]], "conv_id long")
    assert sorted(map(tuple, prefix_trie.prefix_nodes(turns, ids).collect())) == plain_nodes(conversations)


def test_search_finds_where_paths_leave():
    """Every inserted path is found again, whatever the order of insertion."""
    pick = random.Random(8)
    trie, seen = prefix_trie.ZFastTrie(), set()
    for _ in range(2000):
        letters = "".join(pick.choices("ab", weights=[5, 1], k=pick.randrange(40)))
        keys = b"".join(sha256(letters[:d].encode()).digest()[:16] for d in range(len(letters) + 1))
        path = prefix_trie.Path(0, keys, [0] * (len(letters) + 1))
        trie.insert(path, 1, 0)
        seen.add(letters)
        node, leaving = trie.locate(path)
        assert (node.depth, leaving) == (len(letters), None)
    rows = trie.expand()
    assert rows.num_rows == len({s[:d] for s in seen for d in range(len(s) + 1)})


def test_without_conversations(spark):
    assert prefix_trie.prefix_nodes(spark.createDataFrame([], SCHEMA)).count() == 0
    assert prefix_trie.prefix_nodes(spark.createDataFrame([(1, 1, "user", "hi", 0, "")], SCHEMA)).count() == 2
