"""Language and quality models: held-out accuracy on the test tables, odd rows, and the gradient."""

import os

import numpy as np
import pytest

from martlet.llm.language_id import document_languages, ngrams, predict
from martlet.llm.quality import AttentionModel, FEATURES, document_quality, learn, passages, score_quality
from tests.llm.rows import documents


@pytest.fixture(scope="module")
def data():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


def test_held_out_languages(spark, data):
    truth = spark.read.parquet(f"{data}/documents.parquet").select("doc_id", "lang")
    rows = document_languages(spark, data).join(truth, "doc_id").where("held_out").collect()
    assert len(rows) > 1000
    assert np.mean([r.lang == r.lang_pred for r in rows]) > 0.97
    assert all(0 <= r.score <= 1 for r in rows)


def test_held_out_quality(spark, data):
    truth = spark.read.parquet(f"{data}/labels.parquet")
    rows = document_quality(spark, data).join(truth, "doc_id").where("held_out AND quality IS NOT NULL").collect()
    bad = [r.predicted for r in rows if r.quality == 0]
    good = [r.predicted for r in rows if r.quality == 1]
    assert len(bad) > 50 and np.mean(bad) < 0.1 and np.mean(good) > 0.98


def test_odd_texts(spark):
    texts = [None, "", " \n", "12 !?", "ça", "x" * 100_000, "the one"]
    docs = documents(spark, texts)
    got = {r.doc_id: (r.lang_pred, r.score) for r in predict(docs, docs).collect()}
    assert got == {i: ("und", 0) if i < 4 else ("en", 1) for i in range(7)}
    assert {r.lang_pred for r in predict(docs, docs.limit(0)).collect()} == {"und"}
    assert predict(docs.limit(0), docs).collect() == []
    labels = spark.createDataFrame([(4, 1), (5, 0), (5, 0), (6, None), (None, 1)], "doc_id long, quality int")
    model = learn(docs, labels)
    scores = {r.doc_id: r.score for r in score_quality(docs, model).collect()}
    assert len(scores) == 7 and scores[5] < 0.3 < scores[4]
    assert {r.score for r in score_quality(docs, learn(docs, labels.limit(0))).collect()} == {0.5}
    assert score_quality(docs.limit(0), model).collect() == []


def test_texts_do_not_change_each_other():
    texts = [b"ab c!", b"", "é1 é".encode(), b"\n", b"word " * 200]
    for together in (ngrams, passages):
        found, first = together(texts)[:2]
        for i, text in enumerate(texts):
            alone = together([text])[0]
            assert np.array_equal(found[first[i]:first[i + 1]], alone)


def test_gradient_matches_differences():
    rng = np.random.default_rng(3)
    model = AttentionModel()
    model.weights["c"] = rng.normal(size=model.weights["c"].shape)
    x, first, label = rng.normal(size=(9, FEATURES)), np.array([0, 3, 4, 9]), np.array([1.0, 0.0, 1.0])

    def loss():
        score = model.forward(x, first)[0]
        return -(label * np.log(score) + (1 - label) * np.log(1 - score)).mean()
    for name, slope in model.gradient(x, first, label).items():
        at = tuple(rng.integers(0, n) for n in slope.shape)
        before, low = model.weights[name][at], loss()
        model.weights[name][at] = before + 1e-6
        assert np.isclose((loss() - low) / 1e-6, slope[at], atol=1e-4), name
        model.weights[name][at] = before
