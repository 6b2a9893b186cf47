"""Vector groups against brute force."""

import math

import numpy as np

from martlet.llm import embedding_dedup
from martlet.llm.embedding_dedup import near_duplicate_vectors


def brute(rows, threshold):
    ids = [r[0] for r in rows]
    links = {i: set() for i in ids}
    good = [(i, np.array(v, float), label) for i, v, label in rows
            if label is not None and v and all(x is not None and math.isfinite(x) for x in v) and any(v)]
    for i, v, a in good:
        for j, w, b in good:
            if i < j and a == b and len(v) == len(w) and v @ w / np.sqrt((v @ v) * (w @ w)) >= threshold:
                links[i].add(j)
                links[j].add(i)
    out = {}
    for i in ids:
        seen, todo = {i}, [i]
        while todo:
            new = links[todo.pop()] - seen
            seen |= new
            todo += new
        out[i] = (len(links[i]), min(seen), min(seen) == i)
    return out


def test_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "BLOCK", 40)
    rng = np.random.default_rng(2)
    rows = []
    for size in [1] * 150 + [2] * 40 + [5] * 10 + [150]:
        centre, label = rng.normal(size=16), int(rng.integers(0, 3))
        rows += [(centre + rng.normal(size=16) * 0.1, label) for _ in range(size)]
    rows = [(v.astype("f4").tolist(), label) for v, label in rows]
    rows += [(None, 1), ([], 1), ([0.0] * 16, 1), ([None] + [1.0] * 15, 1), ([float("nan")] * 16, 1),
             ([float("inf")] * 16, 1), ([1.0] * 16, None), ([1.0] * 16, None), ([1.0] * 8, 1), ([1.0] * 8, 1),
             ([1e30] * 16, 2), ([1e-30] * 16, 2)]
    ids = rng.permutation(10 * len(rows))[:len(rows)].tolist()
    rows = [(i, v, label) for i, (v, label) in zip(ids, rows)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").selectExpr("*", "1 AS space", "2 AS other")
    got = {r[0]: tuple(r[1:]) for r in near_duplicate_vectors(vectors).collect()}
    assert got == brute(rows, 0.93)
    assert near_duplicate_vectors(vectors.limit(0)).collect() == []


def test_groups_of_close_copies_link_to_each_other(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "AUDIT_QUERIES", 1)
    rng = np.random.default_rng(5)
    rows = []
    for label, jitter in enumerate([0.0, 0.001]):  # equal vectors, and nearly equal ones
        for angle in (0.0, 0.33, 0.66):  # neighbouring groups have a cosine of 0.946
            centre = np.r_[np.cos(angle), np.sin(angle), np.zeros(14)]
            rows += [((centre + rng.normal(size=16) * jitter).tolist(), label) for _ in range(40)]
    rows = [(i, v, label) for i, (v, label) in enumerate(rows)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").repartition(3)
    assert {r[0]: tuple(r[1:]) for r in near_duplicate_vectors(vectors).collect()} == brute(rows, 0.93)


def test_a_large_group_does_not_hide_missed_pairs(spark, monkeypatch):
    def only_the_group(rows, seed, whole=embedding_dedup.initial_graph):
        return whole(rows.where("vec_id < 300"), seed)

    monkeypatch.setattr(embedding_dedup, "initial_graph", only_the_group)
    rng = np.random.default_rng(6)
    centres = [rng.normal(size=16)] * 300 + [c for c in rng.normal(size=(20, 16)) for _ in range(2)]
    rows = [(i, (c + rng.normal(size=16) * 0.01).tolist(), 1) for i, c in enumerate(centres)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").repartition(3)
    assert {r[0]: tuple(r[1:]) for r in near_duplicate_vectors(vectors).collect()} == brute(rows, 0.93)
