"""Operators on document texts against brute-force versions, on small invented rows.

The rows include nulls, empty and long texts, repeated rows, repeated ids, ties and
columns whose names the operators use themselves.
"""

import hashlib
import os
import random
import re

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from roadlake.llm import byte_pairs, decontamination, near_duplicates, quality_rules, repeated_bytes, repeated_passages
from roadlake.llm.components import connected_components

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, n_words string, start int, node string"


def invented(seed=3, count=60):
    """Made-up documents: random words, shared passages, edited copies and odd rows."""
    pick = random.Random(seed)
    words = [f"w{i}" for i in range(40)] + ["naïve", "Übung", "x" * 30]
    passage = " ".join(pick.choices(words, k=30))
    out = []
    for i in range(count):
        body = pick.choices(words, k=pick.choice([1, 3, 6, 20, 60, 150]))
        if out and i % 4 == 0:
            body = (pick.choice(out)[1] or "").split(" ")
            if len(body) > 3:
                body[pick.randrange(len(body))] = "edited"
        text = pick.choice([" ", "\n", "  "]).join(body)
        out.append((i, f"{text}\n{passage}" if i % 5 == 0 else text))
    out += [(100, None), (101, ""), (102, " \n\t"), (103, "ab" * 400), (104, "go " * 500), (7, "same id but another text"), out[3], out[3]]
    return [(i, t, "clash", 1, "clash") for i, t in out]


@pytest.fixture(scope="module")
def rows():
    return invented()


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def digest(data):
    return hashlib.sha256(data).hexdigest()


def test_repeated_passages(documents, rows, empty):
    first = {}
    split = [(r[0], WORDS.findall(r[1] or "")) for r in rows]
    for i, words in split:
        for k in range(len(words) - 12):
            first[tuple(words[k : k + 13])] = min(i, first.get(tuple(words[k : k + 13]), i))
    want = []
    for i, words in split:
        gone = {k + j for k in range(len(words) - 12) if first[tuple(words[k : k + 13])] < i for j in range(13)}
        want.append((i, len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)))
    got = repeated_passages.remove_repeats(documents).select("row.doc_id", "n_words", "n_removed", "text").collect()
    assert sorted((r[0], r[1], r[2], " ".join(WORDS.findall(r[3] or ""))) for r in got) == sorted(want)
    assert repeated_passages.remaining_documents(documents).columns == documents.columns
    assert repeated_passages.remove_repeats(empty).count() == 0


def test_repeated_bytes(documents, rows, empty):
    seen, want = set(), {}
    for i, text in sorted({(r[0], r[1] or "") for r in rows if r[0] != 7}):
        data = text.encode()
        gone = set()
        for k in range(len(data) - 99):
            if data[k : k + 100] in seen:
                gone.update(range(k, k + 100))
            seen.add(data[k : k + 100])
        want[i] = (len(data), len(gone), digest(bytes(b for k, b in enumerate(data) if k not in gone)))
    some = documents.where("doc_id <> 7")
    got = repeated_bytes.remove_repeats(some).select("row.doc_id", "n_bytes", "n_removed", "kept").collect()
    assert len(got) == some.count()
    assert all((r[1], r[2], digest(bytes(r[3]))) == want[r[0]] for r in got)
    assert repeated_bytes.remove_repeats(empty).count() == 0


def test_runs_merge_in_order_with_their_common_prefixes():
    pick = random.Random(5)
    runs = []
    for _ in range(7):
        run = sorted("".join(pick.choices("ab", k=12)).encode() for _ in range(pick.randrange(0, 40)))
        runs.append((run, [0, *(common(a, b) for a, b in zip(run, run[1:]))][: len(run)]))
    order, prefixes = repeated_bytes.merge_runs(runs)
    merged = [runs[r][0][i] for r, i in order]
    assert merged == sorted(s for run, _ in runs for s in run)
    assert prefixes[1:] == [common(a, b) for a, b in zip(merged, merged[1:])]


def common(a, b):
    return next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))


def shingles(text):
    words = WORDS.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


@pytest.mark.parametrize("seed", [1, 2])
def test_near_duplicates(spark, seed, empty):
    rows = invented(seed, 90)
    sets = [(r[0], shingles(r[1])) for r in rows]
    group = list(range(len(sets)))
    for i, (_, a) in enumerate(sets):
        for j, (_, b) in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 80 * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    least = {g: min(sets[k][0] for k in range(len(sets)) if group[k] == g) for g in group}
    documents = spark.createDataFrame(rows, SCHEMA)
    got = near_duplicates.shingle_groups(documents).select("doc_id", "n_shingles", "component_id").collect()
    assert sorted(map(tuple, got)) == sorted((i, len(s), least[g]) for (i, s), g in zip(sets, group))
    kept = near_duplicates.one_of_each_group(documents)
    assert kept.columns == documents.columns and kept.count() == len(set(group))
    assert near_duplicates.shingle_groups(empty).count() == 0


def test_short_texts_link_with_one_word_more_at_either_end(spark):
    # made-up words: 8 of them have 4 shingles, 9 have 5, and 4 of 5 is just enough
    words = [[f"{name}{i}" for i in range(9)] for name in "abc"]
    rows = [(1, words[0][:8]), (2, words[0]), (3, words[1][1:]), (4, words[1]), (5, words[2][:7]), (6, words[2][:8])]
    documents = spark.createDataFrame([(i, " ".join(w)) for i, w in rows], "doc_id long, text string")
    got = {r["doc_id"]: r["component_id"] for r in near_duplicates.shingle_groups(documents).collect()}
    assert got == {1: 1, 2: 1, 3: 3, 4: 3, 5: 5, 6: 6}


def test_components_of_a_long_path(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(50)] + [(100, 90)], "a long, b long")
    got = {r["node"]: r["component"] for r in connected_components(edges).collect()}
    assert got == {**{i: 0 for i in range(51)}, 90: 90, 100: 90}


def test_contamination(spark, documents, rows, empty):
    items = [(1, rows[0][1]), (2, "edited"), (3, None), (4, ""), (None, "w1 w2"), (2, "edited")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate({c: c + 32 for c in range(65, 91)}))
    windows = {(tuple(w[k : k + 10]), str(i)) for i, t in items if i and (w := split(t)) for k in range(max(1, len(w) - 9))}
    want = []
    for r in rows:
        words, hit, found = split(r[1]), set(), set()
        for window, item in windows:
            for k in range(len(words) - len(window) + 1):
                if tuple(words[k : k + len(window)]) == window:
                    hit.update(range(k, k + len(window)))
                    found.add(item)
        want.append((r[0], len(words), len(hit), sorted(found), bool(hit)))
    got = decontamination.contamination(documents, benchmark).collect()
    assert sorted(map(tuple, got)) == sorted(want)
    clean = decontamination.clean_documents(documents, benchmark)
    assert clean.columns == documents.columns and clean.count() == sum(not w[-1] for w in want)
    assert decontamination.contamination(empty, benchmark).count() == 0
    assert decontamination.contamination(documents, benchmark.limit(0)).where("contaminated").count() == 0


def test_byte_pairs_equal_the_public_encoder(spark, documents, empty):
    tiktoken = pytest.importorskip("tiktoken")
    with open(os.path.join(os.environ["TOKENIZER_DIR"], byte_pairs.RANKS_FILE), "rb") as file:
        ranks = byte_pairs.read_ranks(file.read())
    public = tiktoken.Encoding("own", pat_str=byte_pairs.PATTERN, mergeable_ranks=ranks, special_tokens={})
    odd = spark.createDataFrame([(200, "aaaaaaaaaaaa ababababab  \n\n x日本語🙂 it's 1234567", "", 0, "")], SCHEMA)
    coded = byte_pairs.decode(byte_pairs.encode(documents.unionAll(odd))).collect()
    assert all(r["token_ids"] == public.encode_ordinary(r["text"] or "") for r in coded)
    assert all(bytes(r["decoded"]).decode() == (r["text"] or "") for r in coded)
    assert byte_pairs.encode(empty).count() == 0


def test_tokens_do_not_depend_on_the_words_kept(monkeypatch):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], byte_pairs.RANKS_FILE), "rb") as file:
        ranks = byte_pairs.read_ranks(file.read())
    batches = [["a rare word", "aaaaaaa  aaa"], [""], ["another rare word", "a rare word", "né 12345"], []]
    roomy = byte_pairs.Codec(ranks)
    expected = [roomy.encode(batch) for batch in batches]
    monkeypatch.setattr(byte_pairs, "KEPT_WORDS", 2)
    tight = byte_pairs.Codec(ranks)
    assert [tight.encode(batch) for batch in batches] == expected
    assert [t.decode() for ids in expected for t in tight.decode(ids).to_pylist()] == sum(batches, [])


def test_decoding_takes_null_lists_and_refuses_unknown_tokens():
    codec = byte_pairs.Codec({b"a": 0, b"b": 2})
    assert codec.decode(pa.array([[0, 2], None, []], pa.list_(pa.int32()))).to_pylist() == [b"ab", b"", b""]
    with pytest.raises(ValueError):
        codec.decode(pa.array([[1]], pa.list_(pa.int32())))


def test_quality_rules_reject_junk_and_spare_good_texts(spark, empty):
    pick = random.Random(9)
    rows, labels = [], []
    for i in range(3000):
        # made-up words; every tenth text is junk full of symbols
        words = ["".join(pick.choices("abcdefgh", k=6)) for _ in range(60)]
        junk = i % 10 == 0
        rows.append((i, "en" if i % 3 else None, " ".join(w + "###" if junk else w for w in words)))
        labels.append((i, int(not junk)))
    rows += [(9000, "en", None), (9001, "en", ""), (9002, "xx", " ".join(f"word{i}###" for i in range(60)))]
    documents = spark.createDataFrame(rows, "doc_id long, lang string, text string").withColumn("n_words", F.lit("clash"))
    known = spark.createDataFrame(labels, "doc_id long, quality int")
    kept = {r["doc_id"]: r["kept"] for r in quality_rules.rate_documents(documents, known).collect()}
    assert len(kept) == len(rows)
    assert not any(kept[i] for i in range(0, 3000, 10))
    assert sum(not kept[i] for i in range(3000) if i % 10) <= 0.02 * 2700
    assert (kept[9000], kept[9001], kept[9002]) == (False, False, True)  # no labels for xx: only base rules
    good = quality_rules.keep_good(documents, known)
    assert good.columns == documents.columns and good.count() == sum(kept.values())


def test_languages_with_few_labels_share_certified_cutoffs(spark):
    pick = random.Random(4)
    rows, labels = [], []
    for i in range(660):
        # made-up words; 200 good texts in each of three languages are too few for one alone
        words = ["".join(pick.choices("abcdefgh", k=6)) for _ in range(60)]
        junk = i % 11 == 0
        rows.append((i, ["de", "es", "fr"][i % 3], " ".join(w + "###" if junk else w for w in words)))
        labels.append((i, int(not junk)))
    # all good texts of this language have symbols, so the common cutoffs are not for it
    rows += [(1000 + i, "xy", " ".join(f"<{w}>" for w in rows[i + 1][2].split())) for i in range(3)]
    labels += [(1000 + i, 1) for i in range(3)]
    documents = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    known = spark.createDataFrame(labels, "doc_id long, quality int")
    kept = {r["doc_id"]: r["kept"] for r in quality_rules.rate_documents(documents, known).collect()}
    assert not any(kept[i] for i in range(0, 660, 11))
    assert sum(not kept[i] for i in range(660) if i % 11) <= 0.02 * 600
    assert all(kept[1000 + i] for i in range(3))


def test_binomial_tail_is_exact():
    from math import comb

    want = sum(comb(50, k) * 0.1**k * 0.9 ** (50 - k) for k in range(4))
    assert quality_rules.tail(50, 3, 0.1) == pytest.approx(want)
    assert quality_rules.tail(5, 5, 0.1) == 1


def test_few_labels_of_a_language_do_not_cost_its_texts(spark):
    """Made-up texts: one language has longer words and a single label, and others many labels."""
    pick = random.Random(4)

    def text(letters):
        return " ".join("".join(pick.choices("abcdefgh", k=letters)) for _ in range(60))

    rows = [(i, ["en", "de", "fr", "es"][i % 4], text(6)) for i in range(800)] + [(1000 + i, "fi", text(12)) for i in range(100)]
    documents = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    labels = spark.createDataFrame([(i, 1) for i in [*range(800), 1000]], "doc_id long, quality int")
    rated = quality_rules.rate_documents(documents, labels).where("not kept").groupBy("lang").count().collect()
    assert all(r["lang"] != "fi" and r["count"] <= 10 for r in rated)
    assert quality_rules.tail(44, 0, quality_rules.OWN_LIMIT) <= quality_rules.OWN_ERROR < quality_rules.tail(43, 0, quality_rules.OWN_LIMIT)
