"""Ranked search against scoring every document."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from martlet.llm import lexical_search
from martlet.llm.lexical_search import ImpactTreap, best_documents
from tests.llm.rows import copied_texts, documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def brute(texts, items, k):
    counts = [Counter(TERM.findall((t or "").translate(UPPER))) for t in texts]
    n_docs, length = sum(1 for c in counts if c), sum(sum(c.values()) for c in counts)
    df = Counter(t for c in counts for t in c)
    found = []
    for item, text in enumerate(items):
        scores = []
        for doc, held in enumerate(counts):
            m = 100 - 90 + 90 * sum(held.values()) * n_docs // length
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
                        * (1_000_000_000 * held[t] // (1000 * held[t] + 8 * m))
                        for t in set(TERM.findall((text or "").translate(UPPER))) if t in held)
            if score > 0:
                scores.append((-score, doc))
        found += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)]
    return found


@pytest.mark.parametrize("points", [300, 4_000_000])
def test_ranks_match_scoring_every_document(spark, monkeypatch, points):
    monkeypatch.setattr(lexical_search, "SEGMENT_POINTS", points)
    monkeypatch.setattr(lexical_search, "BEAM", 4)
    texts = copied_texts(3) + ["The-of_the's 12 É é", "w1 " * 5000, "w1 w2 w3"]
    items = ["the of w1 w2", "W1 w1, née!", None, "", "nowhere", texts[12], texts[20], "é É 12", "--"]
    asked = spark.createDataFrame([(i, t, 1) for i, t in enumerate(items)], "item_id long, text string, n int")
    got = sorted(tuple(r) for r in best_documents(documents(spark, texts), asked, 5).collect())
    assert got == sorted(brute(texts, items, 5))


def test_odd_tables(spark):
    asked = spark.createDataFrame([("a", "x y"), ("a", "x y"), (None, "x")], "item_id string, text string")
    docs = spark.createDataFrame([(None, "x z"), (7, "x z"), (7, "x z"), (1, None)], "doc_id long, text string")
    got = [(r.item_id, r["rank"], r.doc_id) for r in best_documents(docs, asked).collect()]
    assert sorted(got, key=str) == sorted([("a", i, d) for i, d in ((1, 7), (2, 7), (3, None))] * 2
                                          + [(None, i, d) for i, d in ((1, 7), (2, 7), (3, None))], key=str)
    assert best_documents(docs.limit(0), asked).collect() == best_documents(docs, asked.limit(0)).collect() == []


def test_treap_finds_the_highest_sums():
    rng = np.random.default_rng(3)
    random.seed(3)
    for rows, columns in ((1, 1), (5, 300), (300, 5), (64, 64), (17, 1000)):
        grid = np.where(rng.random((rows, columns)) < 0.2, rng.integers(1, 9, (rows, columns)), 0)
        grid[0, 0] = 3
        row, column = np.nonzero(grid)
        treap = ImpactTreap(row, column, grid[row, column], rows, columns)
        ids = rng.permutation(columns)
        for _ in range(20):
            wanted = np.array(sorted(random.sample(range(rows), random.randint(1, rows))))
            sums = grid[wanted].sum(0)
            best = sorted((-s, ids[c]) for c, s in enumerate(sums) if s)[:7]
            found, score = treap.search(wanted, 7, ids)
            assert [(-s, ids[c]) for c, s in zip(found, score)] == best
