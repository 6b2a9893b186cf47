"""Hard negatives against comparing everything."""

import numpy as np
import pytest

from martlet.llm import hard_negatives as H


def brute(rows, step=50):
    good = [(i, label, np.floor(256 * np.array(v, float)).astype(np.int64)) for i, label, v in rows
            if i is not None and label is not None and v is not None and all(x is not None and np.isfinite(x) for x in v)]
    found = []
    for anchor, label, vector in good:
        if anchor % step:
            continue
        scores = sorted((-int(vector @ v), i, other) for i, other, v in good if i != anchor)
        for positive, i, _ in [s for s in scores if s[2] == label][:5]:
            near = [s for s in scores if s[2] != label and 50 * -positive <= 100 * -s[0] <= 95 * -positive][:3]
            found += [(anchor, i, rank, n, -positive, -s) for rank, (s, n, _) in enumerate(near, 1)]
    return sorted(found)


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(12, 8))
    made = [(i, int(rng.integers(4)), (centres[i % 12] + rng.normal(size=8) * 0.3).round(2)) for i in range(700)]
    made = [(i, label, (v / np.linalg.norm(v)).tolist()) for i, label, v in made]
    made += [(i, i % 2, made[50][2]) for i in range(700, 760)]  # copies of an anchor's vector
    made += [(760, None, made[0][2]), (761, 1, None), (762, 1, [0.1, None] + [0.0] * 6), (763, 2, [float("nan")] * 8),
             (764, 2, [float("inf")] * 8), (None, 1, made[0][2]), (800, 1, [0.0] * 8), (850, 3, [-0.5] * 8)]
    return made


@pytest.mark.parametrize("sizes", [(2048, 512, 16_384), (64, 10, 100)])
def test_results_match_comparing_everything(spark, monkeypatch, rows, sizes):
    for name, value in zip(("SAMPLE", "LEAF", "BLOCK_ROWS"), sizes):
        monkeypatch.setattr(H, name, value)
    table = spark.createDataFrame([(i, v, label, 1) for i, label, v in rows],
                                  "vec_id long, embedding array<double>, label int, score int")
    got = sorted(tuple(r) for r in H.hard_negatives(table.union(table.limit(9))).collect())
    assert got == brute(rows) and got


def test_empty_table(spark):
    assert H.hard_negatives(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).collect() == []


def test_left_out_parts_hold_no_score_in_the_window():
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(450, 3))
    vectors = np.floor(256 * vectors / np.sqrt((vectors**2).sum(1))[:, None])
    vectors, queries = vectors[:400], vectors[400:]
    points = H.spread(vectors, 8)
    part = H.distances(vectors, points).argmin(1)
    split = H.Split.of(points, vectors, part)
    score = queries @ vectors.T
    least = np.sort(score, 1)[:, -20]
    met = split.meets(queries, least, least + 5000)
    inside = (score >= least[:, None]) & (score <= least[:, None] + 5000)
    assert all(met[q, part[v]] for q, v in zip(*np.nonzero(inside)))
    assert 0 < met.mean() < 0.5
