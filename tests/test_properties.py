"""Property checks on random small tables: the skew-safe operators agree with
Spark's plain windows whatever the ties, nulls and group sizes; the table
store keeps rows through appends, replaces and compaction."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from martlet.operators.ranking import rank_by
from martlet.sources.store import TableStore

rows = st.lists(st.tuples(st.sampled_from([None, 1, 2]), st.integers(0, 6), st.integers(-3, 3)),
                min_size=1, max_size=40)
SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))


def frame(spark, data):
    return spark.createDataFrame([(i, g, v, w) for i, (g, v, w) in enumerate(data)],
                                 "id long, g long, v long, w long")


def as_set(df, cols):
    return {tuple(r) for r in df.select(*cols).collect()}


@SETTINGS
@given(data=rows, dense=st.booleans())
def test_rank_by(spark, data, dense):
    df = frame(spark, data)
    fn = F.dense_rank() if dense else F.rank()
    want = df.withColumn("r", fn.over(Window.partitionBy("g").orderBy(F.desc("v"))))
    assert as_set(rank_by(df, "v", out="r", by=["g"], dense=dense, buckets=3), ["id", "r"]) == as_set(want, ["id", "r"])


def test_store_keeps_rows(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    a = spark.createDataFrame([(1,), (2,)], "k long")
    store.append("t", a)
    store.append("t", spark.createDataFrame([(3,)], "k long"))
    assert sorted(r.k for r in store.read("t").collect()) == [1, 2, 3]
    store.compact("t")
    assert sorted(r.k for r in store.read("t").collect()) == [1, 2, 3]
    # a failed write leaves a folder without a commit marker: it never counts
    (tmp_path / "t" / "g000009-s000000").mkdir()
    assert sorted(r.k for r in store.read("t").collect()) == [1, 2, 3]
    store.replace("t", spark.createDataFrame([(7,)], "k long"))
    assert [r.k for r in store.read("t").collect()] == [7]
