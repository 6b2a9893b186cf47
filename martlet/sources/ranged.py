"""Tables stored by ranges of their key, so that a change rewrites only the ranges it touches.

A ranged table is a partitioned Parquet folder: rows whose integer key lies in
the same span of keys share a partition. New rows are appended; changed or
removed rows replace whole partitions through Spark's dynamic partition
overwrite, which leaves the files of all others alone.

The new content of the touched ranges is first written beside the table. If a
run stops while it replaces partitions, the next write finishes that change
before it does anything else, so no row is lost.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager, nullcontext

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RANGE = "key_range"
#: Up to so many ranges, tasks write into each of them directly; beyond, rows are first dealt out by range.
DIRECT_RANGES = 64
#: A change is dealt out by range, too, if its ranges hold fewer bytes on average: it would leave many small files.
DIRECT_BYTES = 16 << 20
#: A task that sorts rows by the layout reads at most so many bytes of files, so that it can sort them in memory.
SORTED_BYTES = 64 << 20


@contextmanager
def small_scans(spark: SparkSession, limit: int) -> Iterator[None]:
    """Inside the `with` block, a task reads at most ``limit`` bytes of files, or fewer if the session says so."""
    name = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(name)
    if spark.sparkContext._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(before) > limit:
        spark.conf.set(name, str(limit))
    try:
        yield
    finally:
        spark.conf.set(name, before)


class RangedTable:
    """Rows of ``schema`` below ``path``, with the unique integer column ``key``.

    ``span`` is the number of key values of a range and must stay the same for
    the life of a table. ``layout`` are columns by which the rows of a file are
    sorted, ``options`` go to the Parquet writer.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, key: str, span: int = 1 << 24,
                 layout: list[Column] | None = None, options: Mapping[str, str] | None = None):
        self.spark, self.path, self.schema, self.key, self.span = spark, path, schema, key, span
        self.layout, self.options = layout or [], dict(options or {})
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._fs.exists(self._Path(self.path, "_SUCCESS"))

    def range_of(self, column: "str | Column") -> Column:
        return F.floor((F.col(column) if isinstance(column, str) else column) / F.lit(self.span)).cast("long")

    def _stored(self) -> DataFrame:
        fields = [*self.schema.fields, T.StructField(RANGE, T.LongType())]
        if not self.exists():
            return self.spark.createDataFrame([], T.StructType(fields))
        # a range that lost all its rows is kept as a row without key
        return self.spark.read.schema(T.StructType(fields)).parquet(self.path).filter(F.col(self.key).isNotNull())

    def read(self) -> DataFrame:
        """The current rows; an empty frame if the table was never written."""
        return self._stored().select(*self.schema.fieldNames())

    def between(self, low: int, high: int) -> DataFrame:
        """The rows with keys from ``low`` to ``high``; other ranges are not read."""
        inside = F.col(RANGE).between(low // self.span, high // self.span) & F.col(self.key).between(low, high)
        return self._stored().filter(inside).select(*self.schema.fieldNames())

    def _ranges(self, keys: DataFrame) -> list[int]:
        found = keys.filter(F.col(self.key).isNotNull()).select(self.range_of(self.key)).distinct()
        return [r[0] for r in found.collect()]

    def near(self, keys: DataFrame) -> DataFrame:
        """The rows of all ranges that hold any of ``keys`` (a frame with the key column); others are not read."""
        return self._stored().filter(F.col(RANGE).isin(self._ranges(keys))).select(*self.schema.fieldNames())

    def create(self, rows: DataFrame, key_range: tuple[int, int] | None = None) -> int:
        """Write ``rows`` as the whole table, and return how many they are. ``key_range`` is their
        lowest and highest key, if known."""
        return self._write(rows, self.path, "overwrite", self._spanned(key_range), **{"partitionOverwriteMode": "static"})

    def append(self, rows: DataFrame, key_range: tuple[int, int] | None = None) -> None:
        """Add rows with new keys."""
        self._finish_changes()
        self._write(rows, self.path, "append", self._spanned(key_range))

    def _spanned(self, key_range: tuple[int, int] | None) -> int | None:
        return None if key_range is None else key_range[1] // self.span - key_range[0] // self.span + 1

    def change(self, keys: DataFrame, next_rows: Callable[[DataFrame], DataFrame]) -> None:
        """Rewrite the ranges that hold any of ``keys`` (a frame with the key column).

        ``next_rows`` gets the current rows of these ranges and returns what they
        are to hold. It may only return keys of the same ranges.
        """
        self._finish_changes()
        if not self.exists():
            self.create(self.read())
        touched = self._ranges(keys)
        if not touched:
            return
        current = self._stored().filter(F.col(RANGE).isin(touched)).select(*self.schema.fieldNames())
        new = next_rows(current).select(*self.schema.fieldNames()).withColumn(RANGE, self.range_of(self.key))
        kept = self.spark.createDataFrame([(r,) for r in touched], f"{RANGE} long")
        staged = f"{self.path}.changes/{uuid.uuid4().hex}"
        new.unionByName(kept, allowMissingColumns=True).write.option("compression", "zstd").parquet(staged)
        self._publish(staged, len(touched))
        self._fs.delete(self._Path(staged), True)

    def _publish(self, staged: str, ranges: int | None = None) -> None:
        if ranges and self._fs.getContentSummary(self._Path(staged)).getLength() < ranges * DIRECT_BYTES:
            ranges = None
        fields = [*self.schema.fields, T.StructField(RANGE, T.LongType())]
        rows = self.spark.read.schema(T.StructType(fields)).parquet(staged)
        self._write(rows, self.path, "overwrite", ranges, **{"partitionOverwriteMode": "dynamic"})

    def _finish_changes(self) -> None:
        """Publish what a stopped run had staged completely but perhaps not published."""
        folder = self._Path(f"{self.path}.changes")
        for status in self._fs.listStatus(folder) if self._fs.exists(folder) else []:
            staged, done = status.getPath(), self._Path(status.getPath(), "_PUBLISHED")
            if self._fs.exists(self._Path(staged, "_SUCCESS")) and not self._fs.exists(done):
                self._publish(staged.toString())
                self._fs.create(done).close()

    def _write(self, rows: DataFrame, path: str, mode: str, ranges: int | None, **options: str) -> int:
        """Write rows of so many ``ranges`` (None if unknown), and return how many rows they are."""
        if RANGE not in rows.columns:
            rows = rows.select(*self.schema.fieldNames()).withColumn(RANGE, self.range_of(self.key))
        if ranges is None or ranges > DIRECT_RANGES:
            rows = rows.hint("rebalance", RANGE)
        if self.layout:
            # computed once for each row, not at each comparison
            places = {f"_place{i}": column for i, column in enumerate(self.layout)}
            rows = rows.withColumns(places).sortWithinPartitions(RANGE, *places).drop(*places)
        written = Observation()
        with small_scans(self.spark, SORTED_BYTES) if self.layout else nullcontext():
            (rows.observe(written, F.count(F.lit(1)).alias("rows"))
             .write.mode(mode).options(**{"compression": "zstd"} | self.options | options).partitionBy(RANGE).parquet(path))
        return int(written.get["rows"])
