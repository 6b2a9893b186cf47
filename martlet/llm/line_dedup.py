"""Removing lines that many documents share, with levelled sorted runs of line hashes.

Frequent lines are taken in batches, the newest documents first. A line that no
run holds yet has its newest holder in the batch: an anti-join with the sorted
runs finds it, and the batch adds such lines as a run of its own. When a level
has several runs, they are merged into one run of the next level.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.llm.tables import read_table, stored

WHITE = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def line_key(line: Column) -> Column:
    """A line without white space at its ends and with A-Z in lower case."""
    bare = F.btrim(line, F.lit(WHITE))
    # lower() also changes letters beyond A-Z, so it serves for plain ASCII lines, and faster than translate()
    return F.when(F.octet_length(bare) == F.char_length(bare), F.lower(bare)).otherwise(F.translate(bare, UPPER, LOWER))


class LineRuns:
    """Sorted runs of (line, doc_id), each line in one run only, in levels of growing size."""

    def __init__(self, fan_out: int = 3):
        self.fan_out = fan_out
        self.levels: list[list[DataFrame]] = [[]]

    def rows(self) -> DataFrame | None:
        """All runs together."""
        runs = [run for level in self.levels for run in level]
        merged = runs[0] if runs else None
        for run in runs[1:]:
            merged = merged.union(run)
        return merged

    def add(self, batch: DataFrame) -> None:
        """Add the lines of `batch` (line, doc_id) that no run holds, each with its largest doc_id."""
        newest = batch.groupBy("line").agg(F.max("doc_id").alias("doc_id"))
        held = self.rows()
        if held is not None:
            newest = newest.join(held.hint("merge"), "line", "left_anti")
        self._put(newest, 0)

    def _put(self, run: DataFrame, level: int) -> None:
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(stored(run.sortWithinPartitions("line"), f"line-run-{level}"))
        if len(self.levels[level]) == self.fan_out:
            merged, *others = self.levels[level]
            for other in others:
                merged = merged.union(other)
            self.levels[level] = []
            self._put(merged.repartition("line"), level + 1)


def shared_lines(docs: DataFrame, min_chars: int, min_docs: int) -> DataFrame:
    """(line, doc_id): hashes of the keys of at least `min_chars` characters in at least `min_docs` documents, and their holders."""
    key = line_key(F.col("line"))
    lines = (docs.select("doc_id", F.explode_outer(F.split(F.coalesce("text", F.lit("")), "\n")).alias("line"))
             .where((F.char_length("line") >= min_chars) & (F.char_length(key) >= min_chars))
             .select(F.unhex(F.md5(key.cast("binary"))).alias("line"), "doc_id").distinct())
    lines = stored(lines, "lines")
    often = lines.groupBy("line").count().where(F.col("count") >= min_docs).select("line")
    return stored(lines.join(stored(often, "frequent-lines"), "line"), "shared-lines")


def remove_shared_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5, batches: int = 4) -> DataFrame:
    """(doc_id, kept_text, n_lines, n_dropped, others) for every document.

    Lines are compared without white space at their ends and with A-Z in lower
    case. Those of at least `min_chars` characters that at least `min_docs`
    documents hold stay only in the largest doc_id holding them (there in every
    place); the others' are dropped. Lines kept are joined by newlines. A null or
    empty text is one empty line. A row without doc_id keeps all its lines. Rows
    with the same id count as one document and lose the same lines. `others` is a
    struct of the row's columns but the text, which are not looked at.
    """
    shared = shared_lines(docs.select("doc_id", "text").where("doc_id IS NOT NULL"), min_chars, min_docs)
    low, high = shared.agg(F.min("doc_id"), F.max("doc_id")).first()
    runs = LineRuns()
    if low is not None:
        width = (high - low) // batches + 1
        for i in reversed(range(batches)):
            runs.add(shared.where(F.col("doc_id").between(low + i * width, low + (i + 1) * width - 1)))
        shared = shared.join(runs.rows().hint("merge"), ["line", "doc_id"], "left_anti")
    dropped = shared.groupBy("doc_id").agg(F.collect_list("line").alias("dropped"))
    others = [f"`{c}`" for c in docs.columns if c != "text"]
    lines = F.split("text", "\n")
    kept = F.when(F.col("dropped").isNull(), lines).otherwise(F.filter(
        lines, lambda line: (F.char_length(line) < min_chars)
        | ~F.array_contains("dropped", F.unhex(F.md5(line_key(line).cast("binary"))))))
    return (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.struct(*others).alias("others"))
            .join(dropped, "doc_id", "left")
            .select("doc_id", F.size(lines).cast("long").alias("n_lines"), kept.alias("kept"), "others")
            .select("doc_id", F.array_join("kept", "\n").alias("kept_text"), "n_lines",
                    (F.col("n_lines") - F.size("kept")).alias("n_dropped"), "others"))


def documents_without_shared_lines(spark: SparkSession, data: str) -> DataFrame:
    """What is left of each document once lines shared by five or more are removed, as a digest."""
    return remove_shared_lines(read_table(spark, data, "documents")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))
