"""The corpus pipeline on the test tables: what each stage removes and keeps."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from martlet.llm.tables import stored


@pytest.fixture(scope="module")
def steps(spark):
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = [spark.read.parquet(f"{data}/documents.parquet")]
    for name, stage in corpus_pipeline.STAGES:
        docs.append(stored(stage(spark, docs[-1], data), "stage"))
    return docs


def test_columns_and_rows(steps):
    before = steps[0]
    for docs in steps[1:-1]:
        assert docs.dtypes == before.dtypes
        assert docs.select("doc_id").exceptAll(before.select("doc_id")).count() == 0
        before = docs
    assert steps[-1].count() == steps[-2].count() > 0.6 * steps[0].count()
    assert steps[-1].where("n_tokens != size(ids)").count() == 0


def test_quality_stage_drops_the_bad_only(spark, steps):
    labels = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "labels.parquet"))
    kept = {r[0]: r[1] for r in steps[1].join(labels, "doc_id").groupBy("quality").count().collect()}
    total = {r[0]: r[1] for r in labels.groupBy("quality").count().collect()}
    assert kept.get(0, 0) <= 0.1 * total[0] and kept[1] >= 0.98 * total[1]


def test_no_benchmark_text_is_left(spark, steps):
    benchmark = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "benchmark.parquet"))
    texts = [r[0] for r in steps[4].select("text").collect()]
    assert not any(item.text in text for item in benchmark.collect() for text in texts)


def test_stages_keep_odd_rows(spark, steps):
    """Repeated rows, rows without id, null and empty texts, and an extra column pass every filter stage once."""
    docs = steps[0].limit(200).withColumn("kept_text", F.lit("extra"))
    shape = docs.schema  # columns: doc_id, text, lang, source, n_chars and the extra one
    odd = [(10**9, None, None, None, None, "x"), (10**9 + 1, "", "en", "web", 0, "x"), (None, "a text without an id", "en", "web", 20, "x"),
           (10**9 + 2, "said twice over by two rows", "en", "web", 27, "x")] + [(10**9 + 2, "said twice over by two rows", "en", "web", 27, "x")]
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = stored(docs.union(spark.createDataFrame(odd, shape)), "odd")
    for name, stage in corpus_pipeline.STAGES[1:4]:
        after = stage(spark, docs, data)
        assert after.columns == docs.columns and stage(spark, docs.limit(0), data).count() == 0
        docs = stored(after, "odd")
        assert docs.where("doc_id = 1000000002").count() == 2 and docs.where("doc_id IS NULL").count() == 1, name
        assert docs.count() <= 205
