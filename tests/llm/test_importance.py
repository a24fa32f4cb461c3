"""Importance resampling against a plain version, on small invented rows."""

import math
import random
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

import numpy as np
import pytest
import xxhash

from roadlake.llm import importance, texts

WORDS = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, weight string, rank int, n_words string"


def features(text, width):
    words = WORDS.findall((text or "").encode().lower())
    return [b" ".join(words[i : i + n]) for n in range(1, width + 1) for i in range(len(words) - n + 1)]


def drawn_plainly(documents, target, width, buckets, percent=10):
    """``doc_id``, features, weight, score and rank of every document."""
    own, wanted = (Counter(crc32(f) % buckets for t in part for f in features(t, width)) for part in ([d[1] for d in documents], target))
    s_all, t_all = own.total(), wanted.total()
    out, able = [], []
    for doc_id, text, *_ in documents:
        found = features(text, width)
        weight = sum(
            math.floor(1000 * math.log((wanted[b] + 1) * (s_all + buckets) / ((own[b] + 1) * (t_all + buckets))))
            for b in (crc32(f) % buckets for f in found)
        )
        h = int(sha256(f"2024:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        row = [doc_id, len(found), weight, score, None]
        out.append(row)
        if len(features(text, 1)) >= 20:
            able.append(row)
    able.sort(key=lambda r: (-r[3], r[0] is not None, r[0]))
    for rank, row in enumerate(able[: len(able) * percent // 100], 1):
        row[4] = rank
    return sorted(map(tuple, out), key=repr)


def invented(count=300):
    """Made-up documents with odd rows: null and empty texts, marks only, a null id, long words."""
    pick = random.Random(5)
    words = [f"w{i}" for i in range(50)] + ["Übung", "ÉTÉ", "x" * 40, "x" * 33 + "y", "it's", "A1", " ", "-"]
    rows = [(i, pick.choice([" ", "\n", ", "]).join(pick.choices(words, k=pick.choice([0, 1, 19, 25, 80])))) for i in range(count)]
    rows += [(900, None), (901, ""), (902, " .\x00;"), (None, "a b c " * 9)]
    return [(i, t, "clash", 7, "clash") for i, t in rows]


@pytest.mark.parametrize(("width", "buckets", "percent"), [(1, 10_000, 10), (3, 50, 35)])
def test_resampling_matches_a_plain_version(spark, width, buckets, percent):
    rows = invented()
    target = ["w1 w2 w3 w4", "Übung macht w5", None, ""]
    documents = spark.createDataFrame(rows, SCHEMA).repartition(5)
    weighed = importance.weigh_documents(documents, spark.createDataFrame([(t,) for t in target], "text string"), width, buckets)
    ranked = importance.rank_documents(weighed, percent)
    got = ranked.select("doc_id", "n_features", "weight", "score", "rank").collect()
    assert sorted(map(tuple, got), key=repr) == drawn_plainly(rows, target, width, buckets, percent)


def test_drawn_documents_keep_their_columns(spark):
    documents = spark.createDataFrame(invented(), SCHEMA)
    target = spark.createDataFrame([("w1 w2",)], "text string")
    drawn = importance.draw_documents(documents, target)
    assert drawn.columns == documents.columns
    assert 0 < drawn.count() < 40


def test_empty_tables(spark):
    documents, target = spark.createDataFrame([], SCHEMA), spark.createDataFrame([], "text string")
    assert importance.draw_documents(documents, target).count() == 0
    some = spark.createDataFrame([(1, "one two " * 20)], "doc_id long, text string")
    assert importance.rank_documents(importance.weigh_documents(some, target), 100).first()["rank"] == 1


def test_long_texts_are_cut_without_losing_features(monkeypatch):
    monkeypatch.setattr(importance, "BLOCK", 64)
    text = " ".join(random.Random(2).choices(["a", "bb", "c" * 90, "dd--", "é"], k=400))
    data = np.frombuffer(text.encode(), np.uint8)
    found, words = Counter(), 0
    for piece, edges, repeated in importance._pieces(data, np.array([0, len(data)]), 3):
        joined, starts, ends, _, new = importance._features(piece, edges, repeated, 3)
        found.update(joined[a:b].tobytes() for a, b in zip(starts, ends))
        words += new.sum()
    assert found == Counter(features(text, 3))
    assert words == len(features(text, 1))


def test_spans_hash_as_xxhash_does():
    data = np.frombuffer(b"".join(bytes([97 + n % 26]) * n + b" " for n in range(1, 50)), np.uint8)
    starts, ends, _ = texts.split_words(data, np.array([0, len(data)]))
    got = importance.xxhash64(data, starts, ends).tolist()
    assert got == [xxhash.xxh64_intdigest(data[a:b].tobytes()) for a, b in zip(starts, ends)]
