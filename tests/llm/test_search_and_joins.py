"""Ranked search, the Jaccard join and hard negatives against brute-force versions on small rows."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from sheetwise.llm import hard_negatives, jaccard, ranked_search

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
TERM = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall((text or "").translate(LOWER))


def ranked(docs, queries, top):
    counted = [(i, Counter(terms(t))) for i, t in docs]
    n, total = sum(1 for _, c in counted if c), sum(sum(c.values()) for _, c in counted)
    out = []
    for query, text in queries:
        scores = []
        for doc, own in counted:
            length = 50 + 50 * sum(own.values()) * n // max(total, 1)
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * sum(w in c for _, c in counted) + 1)))
                        * (10 ** 9 * own[w] // (1000 * own[w] + 20 * length)) for w in set(terms(text)) if own[w])
            if score:
                scores.append((-score, doc))
        out += [(query, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("top", [3, 40])
def test_ranked_search_matches_scoring_every_text(spark, top):
    rng = random.Random(top)
    vocabulary = [f"w{i}" for i in range(60)] + ["É", "9x"]
    weights = [1 / (i + 1) for i in range(62)]
    docs = [(i, " ".join(rng.choices(vocabulary, weights, k=rng.choice([1, 5, 40, 400])))) for i in range(600)]
    docs += [(700 + i, docs[5][1]) for i in range(9)] + [(800, None), (801, ""), (802, "..."), (803, "w1 " * 3000)]
    queries = [(i, " ".join(rng.choices(vocabulary, k=12)).upper()) for i in range(8)] + [(90, None), (91, "unseen"), (92, "w0 w0")]
    frame = spark.createDataFrame([(*d, "x", "y") for d in docs], "doc_id long, text string, score string, word string")
    index = ranked_search.build_index(frame.repartition(3))
    asked = spark.createDataFrame([(*q, "z") for q in queries], "item_id long, text string, rank string")
    got = ranked_search.search(index, asked, top, queries_at_once=4)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, got.collect())) == ranked(docs, queries, top)


def test_ranked_search_of_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    queries = docs.withColumnRenamed("doc_id", "item_id")
    index = ranked_search.build_index(docs)
    assert ranked_search.search(index, queries.limit(0)).count() == 0
    assert ranked_search.search(ranked_search.build_index(docs.limit(0)), queries).count() == 0


def test_late_lists_are_decoded_only_where_they_can_matter():
    class Counted(ranked_search._Postings):
        read = 0

        def decode(self, blocks):
            Counted.read += len(blocks)
            return super().decode(blocks)

    texts = 4096
    relative, place = np.full(texts, 100), np.arange(texts)
    gaps = np.where(place % ranked_search.BLOCK == 0, place, 1).astype(np.uint16)
    row = {"gaps": gaps.tobytes(), "counts": np.ones(texts, np.uint32).tobytes(), "most": np.ones(32, np.uint32).tobytes(),
           "least": np.ones(32, np.uint32).tobytes(), "weight": 1}
    rare = {"gaps": np.array([7, 1, 1], np.uint16).tobytes(), "counts": np.array([9, 9, 9], np.uint32).tobytes(),
            "most": np.array([9], np.uint32).tobytes(), "least": np.array([1], np.uint32).tobytes(), "weight": 5000}
    lists = [Counted(r, relative, lambda n: np.full(len(n), 100)) for r in (row, rare)]
    places, scores = ranked_search._best(lists, texts, 2)
    assert places.tolist() == [7, 8] and scores[0] == scores[1] > 0
    assert Counted.read == 2


def shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def grouped(docs, size, percent):
    sets = {i: shingles(t, size) for i, t in docs}
    root = {i: i for i in sets}
    for _ in sets:
        before = dict(root)
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and sets[b]:
                    root[a] = root[b] = min(root[a], root[b])
        if root == before:
            break
    return {(i, len(sets[i]), root[i]) for i in sets}


@pytest.mark.parametrize("size,percent,part", [(3, 90, 1024), (5, 80, 1024), (2, 60, 3)])
def test_similar_groups_match_comparing_all_pairs(spark, monkeypatch, size, percent, part):
    monkeypatch.setattr(jaccard, "PART_ROWS", part)
    rng = random.Random(size)
    docs, number = [], 0
    for length in (2, 8, 20, 60, 150, 400):
        for _ in range(4):
            words = [f"w{rng.randrange(500)}" for _ in range(length)]
            for changes in range(5):
                docs.append((number, " ".join(words)))
                number += 1
                words[rng.randrange(length)] = f"W{rng.randrange(500)}"
    docs += [(900, None), (901, ""), (902, " \n"), (903, docs[7][1].upper() + "\t"), (904, "one"), (905, "ONE")]
    frame = spark.createDataFrame([(*d, "x", 1) for d in docs], "doc_id long, text string, keys string, size int")
    got = jaccard.similar_groups(frame, size, percent)
    assert got.columns == ["doc_id", "n_shingles", "component_id"]
    want = grouped(docs, size, percent)
    assert {tuple(r) for r in got.collect()} == want and len({c for *_, c in want}) < len(want)
    assert jaccard.similar_groups(frame.limit(0), size, percent).count() == 0


def test_rows_without_an_id_or_sharing_one_stay_apart(spark):
    text = " ".join(map(str, range(40)))
    docs = spark.createDataFrame([(None, text), (None, "a b c d"), (4, text), (4, "e f g h"), (4, "e f g h")],
                                 "doc_id long, text string")
    got = Counter(map(tuple, jaccard.similar_groups(docs).collect()))
    assert got == {(None, 36, 4): 1, (4, 36, 4): 1, (None, 1, None): 1, (4, 1, 4): 2}


def mined(rows, anchors, positives, negatives):
    rows = sorted({(i, label, tuple(math.floor(256 * x) for x in v)) for i, label, v in rows
                   if label is not None and v and all(x is not None and math.isfinite(x) for x in v)})
    out = []
    for i, label, v in rows:
        if anchors(i):
            scored = sorted((-sum(a * b for a, b in zip(v, w)), j, other) for j, other, w in rows if j != i)
            for p, positive, _ in [s for s in scored if s[2] == label][:positives]:
                near = [s for s in scored if s[2] != label and -30 * p <= -100 * s[0] <= -90 * p][:negatives]
                out += [(i, positive, rank, j, -p, -s) for rank, (s, j, _) in enumerate(near, 1)]
    return sorted(out)


def test_hard_negatives_match_scoring_every_pair(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "SHARD_NUMBERS", 8 * 150)
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", 7)
    rng = np.random.default_rng(3)
    middles = rng.normal(size=(5, 8))
    rows = [(i, i % 3, (middles[i % 5] + rng.normal(size=8) * 0.6).round(2).tolist()) for i in range(700)]
    rows += [(800 + i, 1, rows[10][2]) for i in range(30)]
    rows += [(900, None, rows[0][2]), (901, 1, None), (902, 1, [None] * 8), (903, 1, [math.nan] * 8), (904, 2, [0.0] * 8),
             (910, 1, [math.inf] * 8), (920, 1, [0.0] * 8)]
    frame = spark.createDataFrame([(*r, "x") for r in [*rows, rows[3]]],
                                  "vec_id long, label int, embedding array<double>, number string")
    got = hard_negatives.mine(frame, F.col("id") % 20 == 0, positives=3, negatives=4, clusters=3)
    assert got.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    want = mined(rows, lambda i: i % 20 == 0, 3, 4)
    assert sorted(map(tuple, got.collect())) == want and len(want) > 100
    assert hard_negatives.mine(frame.limit(0), F.col("id") % 20 == 0).count() == 0
    assert hard_negatives.mine(frame, F.col("id") < 0).count() == 0


def test_hard_negatives_never_broadcast_packed_vectors(spark):
    rows = [(i, i % 2, [float(i % 7), 1.0]) for i in range(60)]
    frame = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>")
    plan = hard_negatives.mine(frame, F.col("id") % 10 == 0)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
