"""Benchmark passages against brute force over all windows."""

import random
from collections import Counter

from martlet.llm.decontaminate import benchmark_passages
from tests.llm.rows import documents


def similarity(a, b):
    length = min(5, len(b))
    x, y = (Counter(tuple(w[i:i + length]) for i in range(len(w) - length + 1)) for w in (a, b))
    return sum((x & y).values()) / max(1, sum((x | y).values()))


def brute(texts, items):
    found = {}
    for d, text in enumerate(texts):
        words = (text or "").lower().split()
        for i, item in enumerate(items):
            wanted = (item or "").lower().split()
            if wanted and words:
                best = max(similarity(words[j:j + len(wanted)], wanted) for j in range(max(1, len(words) - len(wanted) + 1)))
                if best >= 0.8:
                    found[d, i] = round(best, 9)
    return found


def test_matches_brute_force(spark):
    rng = random.Random(8)
    pool = [f"w{i}" for i in range(400)] + ["the"] * 60
    items = [" ".join(rng.choice(pool) for _ in range(n)) for n in (15, 15, 22, 40, 55, 3, 1)]
    items += [None, "", " ", "go " * 12, items[2]]
    texts = [None, "", "short", items[3].upper(), items[5]]
    for _ in range(60):
        words = [rng.choice(pool) for _ in range(rng.randint(0, 80))]
        passage = rng.choice(items[:5]).split()
        for _ in range(rng.randint(0, 2)):
            passage[rng.choice([0, 1, -1, rng.randrange(len(passage))])] = "edit"
        at = rng.randint(0, len(words))
        texts.append("\n".join(words[:at] + passage + words[at:]))
    texts.append("so they go " + "go " * 30)
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string").selectExpr("*", "1 AS size", "2 AS hashes")
    got = {(r.doc_id, r.item_id): round(r.similarity, 9) for r in benchmark_passages(documents(spark, texts), benchmark).collect()}
    assert got == brute(texts, items)
    assert benchmark_passages(documents(spark, texts), benchmark.limit(0)).collect() == []
    assert benchmark_passages(documents(spark, texts).limit(0), benchmark).collect() == []
