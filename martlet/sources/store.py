"""Publishing tables as folders of Parquet segments with an atomic switch.

Spark cannot overwrite a Parquet folder that the same plan reads, and a crash
in the middle of an overwrite leaves half a table. A table here is a folder of
segments named ``g<generation>-s<segment>``; a segment counts once its
``_SUCCESS`` marker exists, which Spark's commit protocol writes last.

* ``append`` adds a segment to the current generation (new rows only);
* ``replace`` writes a whole new generation; readers switch to it the moment
  its first segment is committed, and older generations are simply ignored.

So every write either happens completely or not at all, and a rerun after a
crash sees the table exactly as it was before the failed write.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_SEGMENT = re.compile(r"^g(\d{6})-s(\d{6})$")


class TableStore:
    """A folder of published tables below ``root`` (a shared file system path)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _segments(self, name: str, committed: bool = True) -> list[tuple[int, int, str]]:
        folder = self._Path(f"{self.root}/{name}")
        if not self._fs.exists(folder):
            return []
        found = []
        for status in self._fs.listStatus(folder):
            path = status.getPath()
            m = _SEGMENT.match(path.getName())
            if m and status.isDirectory() and (
                    not committed or self._fs.exists(self._Path(path, "_SUCCESS"))):
                found.append((int(m.group(1)), int(m.group(2)), path.toString()))
        return sorted(found)

    def _current(self, name: str) -> tuple[int, list[tuple[int, int, str]]]:
        segments = self._segments(name)
        bases = [g for g, s, _ in segments if s == 0]
        if not bases:
            return 0, []
        gen = max(bases)
        return gen, [seg for seg in segments if seg[0] == gen]

    def exists(self, name: str) -> bool:
        return bool(self._current(name)[1])

    def read(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        """The current rows of a table; an empty frame of ``schema`` if it was never written."""
        _, segments = self._current(name)
        if not segments:
            if schema is None:
                raise FileNotFoundError(f"table {name} does not exist in {self.root}")
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(*[path for _, _, path in segments])

    def replace(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> None:
        """Publish ``df`` as the whole new content of the table."""
        # skip past folders of failed writes, which never count as committed
        gen = max([g for g, _, _ in self._segments(name, committed=False)], default=0)
        self._write(df, f"{self.root}/{name}/g{gen + 1:06d}-s{0:06d}", partition_by)

    def append(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> None:
        """Add ``df``'s rows to the table (creating it when absent). It costs what
        ``df`` holds; call ``compact`` when many small segments have gathered."""
        gen, segments = self._current(name)
        if not segments:
            self.replace(name, df, partition_by)
            return
        nxt = max(s for g, s, _ in self._segments(name, committed=False) if g == gen) + 1
        self._write(df, f"{self.root}/{name}/g{gen:06d}-s{nxt:06d}", partition_by)

    def compact(self, name: str) -> None:
        """Rewrite a table that has gathered many appended segments as a single
        new generation (same rows); readers switch once it is committed."""
        _, segments = self._current(name)
        if len(segments) > 1:
            self.replace(name, self.read(name))

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    @staticmethod
    def _write(df: DataFrame, path: str, partition_by: list[str] | None) -> None:
        writer = df.write.mode("errorifexists").option("compression", "zstd")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
