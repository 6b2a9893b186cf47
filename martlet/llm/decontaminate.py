"""Finding benchmark items in documents by SimHash of item-sized windows.

A document's windows are as long as the benchmark items. Windows and items are
fingerprinted from their word shingles. Fingerprints are cut into one block more
than bits may differ, so two within that distance agree in a block at least, and
a join on blocks misses none of them. A window is only joined with the items whose
shingle put it there. The shingles of each pair found are then compared exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.llm.tables import read_table, stored

SHINGLE = 5
#: Fewer than 1 in 1,000 pairs of similarity 0.8 differ in more bits.
MAX_BITS = 20
#: Item shingles up to this number are sent to all tasks, above it joined by a shuffle.
BROADCAST_ROWS = 2_000_000


def words(text: str) -> Column:
    """The lower-cased words of a text column; none for a null or blank text."""
    bare = F.btrim(F.lower(F.coalesce(text, F.lit(""))), F.lit(" \t\n\x0b\x0c\r"))
    return F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, r"[\x20\x09-\x0D]+"))


def shingles(column: str, length: int) -> Column:
    """Hashes of all runs of `length` words."""
    return F.when(F.size(column) >= length, F.transform(
        F.sequence(F.lit(1), F.size(column) - (length - 1)), lambda i: F.xxhash64(F.slice(column, i, length))))


def with_simhash(df: DataFrame) -> DataFrame:
    """`df` with the SimHash `print` of its array `hashes`: bit i is set where over half of them have it."""
    # each sum counts two bits, 32 places apart
    sums = F.expr("transform(sequence(0, 31), i -> aggregate(hashes, 0L, "
                  "(a, h) -> a + (shiftrightunsigned(h, i) & 4294967297L)))")
    bits = F.expr("aggregate(sequence(0, 31), 0L, (a, i) -> a"
                  " | if(2 * (sums[i] & 4294967295L) > size(hashes), shiftleft(1L, i), 0L)"
                  " | if(2 * shiftrightunsigned(sums[i], 32) > size(hashes), shiftleft(1L, i + 32), 0L))")
    return df.withColumn("sums", sums).withColumn("print", bits).drop("sums")


def block(print_: str, k: str) -> str:
    """SQL for block k of a fingerprint; there are MAX_BITS + 1."""
    start, end = f"({k} * 64 div {MAX_BITS + 1})", f"(({k} + 1) * 64 div {MAX_BITS + 1})"
    return f"(shiftrightunsigned({print_}, cast({start} AS int)) & (shiftleft(1L, cast({end} - {start} AS int)) - 1))"


def with_parts(df: DataFrame) -> DataFrame:
    """`df` with its array `hashes` as a set `parts`, which tells the first, second, ... equal element apart."""
    return df.withColumn("sorted", F.sort_array("hashes")).withColumn("parts", F.expr(
        "transform(sorted, (h, i) -> xxhash64(h, i - cast(array_position(sorted, h) AS int)))")).drop("sorted")


def _windows(docs: DataFrame, items: DataFrame, length: int) -> DataFrame:
    """(doc_id, item, first_word, hashes): windows of an item's size, placed where one of its shingles occurs."""
    places = stored(items.select("item", "size", F.posexplode("hashes").alias("inside", "hash")), "item-shingles")
    if places.count() <= BROADCAST_ROWS:
        places = F.broadcast(places)
    found = docs.select("doc_id", words("text").alias("words")).select("doc_id", shingles("words", length).alias("hashes"))
    # the outer forms of explode: for the others Spark adds a filter that computes the array again for each element
    starts = (found.select("doc_id", F.size("hashes").alias("n"), F.posexplode_outer("hashes").alias("at", "hash"))
              .join(places, "hash")
              .select("doc_id", "item", "size", F.greatest(F.lit(0), F.least(
                  F.col("at") - F.col("inside"), F.col("n") + (length - 1) - F.col("size"))).alias("first_word"))
              .groupBy("doc_id").agg(F.collect_set(F.struct("item", "size", "first_word")).alias("windows")))
    return (found.join(starts, "doc_id").select("doc_id", "hashes", F.explode_outer("windows").alias("w"))
            .select("doc_id", "w.item", "w.first_word",
                    F.slice("hashes", F.col("w.first_word") + 1, F.col("w.size") - (length - 1)).alias("hashes")))


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, min_similarity: float = 0.8) -> DataFrame:
    """(doc_id, item_id, similarity, first_word): the benchmark items found in each document.

    Similarity is the weighted Jaccard similarity of the five-word shingles,
    lower-cased, of the item and of a window of as many words, the best one's
    being returned with its first word's place. Windows are placed where the
    document has a shingle of any item in that item's place: one without any
    can't reach the similarity. Items of fewer than five words are one shingle.
    Null or blank texts and items match nothing; an item_id that occurs twice
    counts with each text. Other columns are ignored.
    """
    items = (benchmark.select("item_id", words("text").alias("words")).where("size(words) > 0")
             .withColumn("size", F.size("words")).withColumn("length", F.least("size", F.lit(SHINGLE))))
    items = stored(items.select("item_id", "size", "length", "words", F.xxhash64("words").alias("item")), "benchmark-items")
    docs = docs.select("doc_id", "text")
    found = None
    # shingles have five words, and fewer for the shortest items: five kinds at most
    for length in [row[0] for row in items.select("length").distinct().collect()]:
        own = with_parts(with_simhash(items.where(F.col("length") == length).dropDuplicates(["item"]).select(
            "item", "size", shingles("words", length).alias("hashes"))))
        pairs = _matches(with_parts(with_simhash(_windows(docs, own, length))), stored(own, "benchmark-prints"), min_similarity)
        found = pairs if found is None else found.union(pairs)
    if found is None:
        found = docs.where("false").selectExpr("doc_id", "0L AS item", "0D AS similarity", "0 AS first_word")
    return found.join(items.select("item", "item_id"), "item").groupBy("doc_id", "item_id").agg(
        F.max("similarity").alias("similarity"), F.max_by("first_word", F.struct("similarity", -F.col("first_word"))).alias("first_word"))


def _matches(windows: DataFrame, items: DataFrame, min_similarity: float) -> DataFrame:
    """Windows whose fingerprint is near that of the item they were placed for, and whose shingles are similar."""
    blocks = F.expr(f"explode_outer(transform(sequence(0, {MAX_BITS}), k -> struct(k, {block('print', 'k')} AS bits)))")
    left = windows.select("doc_id", "item", "first_word", "parts", "print", blocks.alias("block"))
    right = items.select("item", F.col("parts").alias("item_parts"), F.col("print").alias("item_print"), blocks.alias("block"))
    # a pair that agrees in several blocks counts in the first
    first = f"array_min(filter(sequence(0, {MAX_BITS}), k -> {block('(print ^ item_print)', 'k')} = 0))"
    near = left.join(right, ["item", "block"]).where(f"bit_count(print ^ item_print) <= {MAX_BITS} AND block.k = {first}")
    common = F.size(F.array_intersect("parts", "item_parts"))
    return (near.select("doc_id", "item", "first_word", common.alias("common"), (F.size("parts") + F.size("item_parts")).alias("all"))
            .selectExpr("doc_id", "item", "common / (all - common) AS similarity", "first_word")
            .where(F.col("similarity") >= min_similarity))


def contaminated_documents(spark: SparkSession, data: str) -> DataFrame:
    """The benchmark items that each document contains, with their similarity and place."""
    return benchmark_passages(read_table(spark, data, "documents"), read_table(spark, data, "benchmark"))
