"""Reading corpus tables, and storing intermediate tables in the shared folder."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.operators.ranking import number_rows
from martlet.session import new_work_dir


def read_table(spark: SparkSession, data: str, name: str) -> DataFrame:
    """The Parquet table `name` of the folder `data`."""
    return spark.read.parquet(f"{data}/{name}.parquet")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """`df` written as Parquet below the shared checkpoint folder and read again.

    Later steps then start from files every executor can read, so a lost
    executor costs no recomputation of what came before.
    """
    spark = df.sparkSession
    folder = new_work_dir(spark, purpose)
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


@contextmanager
def briefly_stored(df: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """`stored` for the steps inside a `with` block; the files are removed after it."""
    spark = df.sparkSession
    folder = new_work_dir(spark, purpose)
    df.write.parquet(folder)
    try:
        yield spark.read.schema(df.schema).parquet(folder)
    finally:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


@contextmanager
def brief_shuffles(spark: SparkSession) -> Iterator[None]:
    """Inside the `with` block, each job's shuffle files are removed when its query ends.

    Otherwise they stay until the driver's memory is cleaned up, and those of all
    steps may fill the disks together.
    """
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def texts(docs: DataFrame) -> DataFrame:
    """(doc_id, text as UTF-8 bytes); a null text becomes an empty one."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text"))


def by_row(docs: DataFrame, apply: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """`apply(docs)`, which returns a row per doc_id, with every row of `docs` as a document of its own.

    Where ids repeat or are null, `apply` gets the rows' numbers in the order of
    their ids (null last) in place of them; the result has the ids again. `apply`
    sees the columns doc_id and text only.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    if docs.groupBy("doc_id").count().where("count > 1 OR doc_id IS NULL").isEmpty():
        return apply(docs)
    rows = stored(docs.withColumns({"place": F.coalesce("doc_id", F.lit(2**63 - 1)), "row": F.monotonically_increasing_id()}),
                  "own-rows")
    numbers = stored(number_rows(rows.select("place", "row"), ["place", "row"], out="number"), "row-numbers")
    rows = rows.join(numbers, ["place", "row"])
    found = apply(rows.select(F.col("number").alias("doc_id"), "text"))
    names = rows.select("number", F.col("doc_id").alias("name"))
    return (found.join(names, F.col("doc_id") == F.col("number"))
            .select(F.col("name").alias("doc_id"), *[c for c in found.columns if c != "doc_id"]))


def fold(text_column: str = "doc_id") -> F.Column:
    """CRC-32 of an id written as text: a stable number for splitting rows into folds."""
    return F.crc32(F.col(text_column).cast("string").cast("binary"))
