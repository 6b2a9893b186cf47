"""Scoring texts with a probabilistic suffix tree over their words.

A context is the last one or two words before a word; a text starts after an end.
Every context that occurs MIN_COUNT times is tried, and retained where its
next-word distribution diverges from that of the longest retained shorter one. The
number of contexts grows with the corpus, so Spark counts, tests and stores them.

What a retained context adds to a word's log probability is a sum of two numbers:
one for the context, one for the context with the word. A text's score is thus the
sum of its words' base scores and of the numbers of all its runs of words. Frequent
runs are looked up in memory, all others in a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import ExitStack
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.llm.spans import joined, small_batches, word_bounds, word_hashes
from martlet.llm.tables import brief_shuffles, briefly_stored, by_row, fold, read_table, stored, texts

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
DEPTH = 2  # words in the longest context
#: A context is tried from this many occurrences on, whatever the size of the corpus.
MIN_COUNT = 16
#: A context is retained when its distribution differs by this many nats from the shorter one's.
DIVERGENCE = 0.05
#: Weight, in counts, of the shorter context, besides that of the words seen once.
SMOOTHING = 1.0
#: Words and runs with this share of all tokens, at most 1,048,576 of each length, are looked up in memory.
FREQUENT_SHARE = 2.0**-20
#: Bits of the filters that tell which keys can't be in a table: so many for each key, up to so many in all.
#: Fuller filters let more keys through to the join; each machine stores a copy.
KEY_BITS = 32
FILTER_BITS = 1 << 28
END_WORD = np.uint64(1)


def tokens(batch: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-cased words and an end for each text, and the index of each text's first one."""
    data, offsets = joined(batch)
    data = LOWER[data]
    starts, ends = word_bounds(data)
    first = np.searchsorted(starts, offsets)
    return np.insert(word_hashes(data, starts, ends), first[1:], END_WORD), first + np.arange(len(first))


class Counter:
    """Counts 64-bit values over many batches in bounded memory."""

    LIMIT = 3_000_000

    def __init__(self) -> None:
        self.parts, self.size = [], 0

    def add(self, values: np.ndarray) -> Iterator[pa.RecordBatch]:
        self.parts.append(np.unique(values, return_counts=True))
        self.size += len(self.parts[-1][0])
        if self.size > self.LIMIT:
            value, count = self.merged()
            self.parts, self.size = [(value, count)], len(value)
            if self.size > self.LIMIT // 2:
                yield from self.flush()

    def merged(self) -> tuple[np.ndarray, np.ndarray]:
        values, counts = (np.concatenate(x) for x in zip(*self.parts))
        order = np.argsort(values)
        values, counts = values[order], counts[order]
        new = np.flatnonzero(np.r_[True, values[1:] != values[:-1]])
        return values[new], np.add.reduceat(counts, new)

    def flush(self) -> Iterator[pa.RecordBatch]:
        if self.size:
            value, count = self.merged()
            for i in range(0, len(value), 1 << 18):
                yield pa.RecordBatch.from_arrays([pa.array(value[i:i + (1 << 18)].view(np.int64)),
                                                  pa.array(count[i:i + (1 << 18)])], names=["value", "n"])
        self.parts, self.size = [], 0


def _counted(docs: DataFrame, values_of) -> DataFrame:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = Counter()
        for batch in small_batches(batches):
            yield from counter.add(values_of(batch.column("text").to_pylist()))
        yield from counter.flush()

    return texts(docs).mapInArrow(count, "value long, n long").groupBy("value").agg(F.sum("n").alias("n"))


def run_keys(before: np.ndarray, last: np.ndarray, depth: int) -> np.ndarray:
    """Keys of runs of depth + 1 words, from those of all but the last and all but the first word."""
    turn = np.uint64(13 * depth)
    return (before << turn | before >> (np.uint64(64) - turn)) ^ last


def run_key(before: str, last: str, depth: int) -> F.Column:
    """`run_keys` of two columns."""
    turn = 13 * depth
    return F.shiftleft(before, turn).bitwiseOR(F.shiftrightunsigned(before, 64 - turn)).bitwiseXOR(F.col(last))


def runs(words: np.ndarray, first: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For contexts of each length, the words that have one: their indexes, and the keys `run_keys` takes."""
    place = np.arange(len(words)) - np.repeat(first[:-1], np.diff(first))
    keys = np.r_[END_WORD, words]  # at i + 1, the run that ends with word i
    for depth in range(1, DEPTH + 1):
        at = np.flatnonzero(place >= depth - 1)
        yield at, keys[at], keys[at + 1]
        keys = np.r_[np.uint64(0), run_keys(keys[:-1], keys[1:], depth)]


class KeyFilter:
    """A bitmap of bounded size that holds all `value`s of a table, and by chance some others."""

    PART = 1 << 15  # bits in a bitmap of Spark's

    def __init__(self, rows: DataFrame):
        size = min(FILTER_BITS, max(self.PART, 1 << (KEY_BITS * rows.count()).bit_length()))
        self.last = np.uint64(size - 1)
        bit = F.col("value").bitwiseAND(F.lit(size - 1))
        bitmaps = (rows.select(F.floor(bit / self.PART).alias("part"), (bit % self.PART).alias("bit"))
                   .repartition("part").groupBy("part").agg(F.bitmap_construct_agg("bit").alias("bits")))
        with briefly_stored(bitmaps, "bitmaps") as stored_bitmaps:
            found = stored_bitmaps.toArrow()
        self.bits = np.zeros((size // self.PART, self.PART // 8), np.uint8)
        for part, bits in zip(found.column("part").to_pylist(), found.column("bits").to_pylist()):
            self.bits[part] = np.frombuffer(bits, np.uint8)
        self.bits = self.bits.ravel()

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        bit = keys & self.last
        return (self.bits[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def _followers(docs: DataFrame, depth: int, contexts: KeyFilter) -> DataFrame:
    """(before, last, n): how often each word follows each context of `depth` words that `contexts` may hold."""
    known = docs.sparkSession.sparkContext.broadcast(contexts)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            _, before, last = list(runs(*tokens(batch.column("text").to_pylist())))[depth - 1]
            some = known.value.may_hold(before)
            before, last = before[some], last[some]
            _, at, n = np.unique(run_keys(before, last, depth), return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(before[at].view(np.int64)), pa.array(last[at].view(np.int64)), pa.array(n)],
                                             names=["before", "last", "n"])

    return texts(docs).mapInArrow(count, "before long, last long, n long").groupBy("before", "last").agg(F.sum("n").alias("n"))


def suffix_tree(docs: DataFrame, counts: DataFrame, outcomes: int) -> DataFrame:
    """(value, words, uses, weight): the counts of words, and what words and runs add to log10 probabilities.

    A key may have several rows, with equal `uses`; what they hold adds up.

    After a context seen `total` times, a word seen n > 1 times has the chance
    (n + rest * shorter) / (total + SMOOTHING), where `shorter` is its chance after
    the longest retained shorter context and `rest` is SMOOTHING plus the number of
    words seen once there; these, like unseen ones, have only the second part.
    """
    parts = [counts.selectExpr("value", "n AS words", "n AS uses", "0D AS weight")]
    level = counts.select("value", "n", ((F.col("n") + 1) / F.lit(float(outcomes))).alias("p"))
    for depth in range(1, DEPTH + 1):
        often = level.where(F.col("n") >= MIN_COUNT).selectExpr("value AS before", "n AS total")
        followers = _followers(docs, depth, KeyFilter(often.select(F.col("before").alias("value")))).where("n > 1")
        with ExitStack() as later:
            with briefly_stored(followers, "followers") as pairs:
                # the occurrences that `pairs` lacks are those of words seen once
                contexts = (pairs.groupBy("before").agg(F.sum("n").alias("kept")).join(often, "before").select(
                    "before", "total", ((F.col("total") - F.col("kept") + SMOOTHING) / (F.col("total") + SMOOTHING)).alias("rest")))
                rows = later.enter_context(briefly_stored(
                    pairs.join(contexts, "before")
                    .join(level.where("n > 1").selectExpr("value AS last", "p AS shorter"), "last")
                    .withColumn("p", F.col("n") / (F.col("total") + SMOOTHING) + F.col("rest") * F.col("shorter")), "chances"))
            divergence = F.expr("sum(p * ln(p / shorter)) + max(rest) * ln(max(rest)) * (1 - sum(shorter))")
            retained = stored(rows.groupBy("before").agg(F.max("rest").alias("back"), F.max("total").alias("uses"),
                                                         divergence.alias("divergence"))
                              .where(F.col("divergence") >= DIVERGENCE).drop("divergence"), "contexts")
            level = stored(rows.join(retained.select("before", "back"), "before", "left").select(
                run_key("before", "last", depth).alias("value"), "n",
                F.expr("if(back IS NULL, shorter, p)").alias("p"),
                F.expr("if(back IS NULL, 0D, log10(p / shorter / back))").alias("weight")), "runs")
        parts += [level.where("weight != 0").selectExpr("value", "0L AS words", "n AS uses", "weight"),
                  retained.selectExpr("before AS value", "0L AS words", "uses", "log10(back) AS weight")]
    return reduce(DataFrame.union, parts)


def score_documents(docs: DataFrame, training: DataFrame) -> DataFrame:
    """(doc_id, n_tokens, n_known, train_tokens, base_score, score) for every document.

    Tokens are the words, A-Z lower-cased, and one end; n_known counts those seen
    in `training`. base_score sums log10 of add-one smoothed word frequencies;
    score is the suffix tree's log10 probability of the text's tokens, where all
    unseen words are one outcome. A null or empty text has the end as its only
    token. With an empty training table both scores are 0. Each row of either table
    counts on its own, also where it repeats another or its id, or has none. Other
    columns are ignored.
    """
    spark = docs.sparkSession
    with brief_shuffles(spark):
        counts = stored(_counted(training, lambda batch: tokens(batch)[0]), "word-counts")
        total, kinds = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
        outcomes = total + kinds + 1
        tree = suffix_tree(training, counts, outcomes)
        frequent = (tree.where(F.col("uses") >= max(1, FREQUENT_SHARE * total)).groupBy("value")
                    .agg(F.sum("words").alias("words"), F.sum("weight").alias("weight")).orderBy("value").toArrow())
        frequent = [np.asarray(frequent.column(c)) for c in ("value", "words", "weight")]
        known = spark.sparkContext.broadcast((*frequent, KeyFilter(tree)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values, counted, weights, others = known.value
        for batch in small_batches(batches):
            words, first = tokens(batch.column("text").to_pylist())
            size = batch.num_rows
            doc = np.repeat(np.arange(size), np.diff(first))
            found = [(words, doc)]
            found += [(run_keys(before, last, depth), doc[at]) for depth, (at, before, last) in enumerate(runs(words, first), 1)]
            key, doc = (np.concatenate(x) for x in zip(*found))
            at = np.minimum(np.searchsorted(values, key.view(np.int64)), max(0, len(values) - 1))
            hit = values[at] == key.view(np.int64) if len(values) else np.zeros(len(key), bool)
            at, here = at[hit], doc[hit]
            logs, weight = (np.bincount(here, x, size).astype(float) for x in (np.log10(counted[at] + 1.0), weights[at]))
            own = pa.StructArray.from_arrays(
                [pa.array(np.diff(first)), pa.array(np.bincount(here[counted[at] > 0], minlength=size)),
                 pa.array(logs), pa.array(weight)],
                names=["n_tokens", "n_known", "logs", "weight"])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("doc_id"), pa.array(np.zeros(size, np.int64)), own],
                                             names=["value", "doc_id", "times", "own"])
            rare = np.flatnonzero(~hit)
            rare = rare[others.may_hold(key[rare])]
            rare = rare[np.lexsort((key[rare], doc[rare]))]
            key, doc = key[rare], doc[rare]
            new = np.flatnonzero(np.r_[True, (key[1:] != key[:-1]) | (doc[1:] != doc[:-1])][:len(key)])
            yield pa.RecordBatch.from_arrays(
                [pa.array(key[new].view(np.int64)), batch.column("doc_id").take(pa.array(doc[new])),
                 pa.array(np.diff(np.r_[new, len(key)])), pa.nulls(len(new), own.type)], names=["value", "doc_id", "times", "own"])

    def scored(rows: DataFrame) -> DataFrame:
        found = texts(rows).mapInArrow(score, "value long, doc_id long, times long, "
                                       "own struct<n_tokens: long, n_known: long, logs: double, weight: double>")
        # a document's own row has no times and so no partner; its id as value spreads these rows
        entries = tree.selectExpr("value AS entry", "words", "weight")
        return found.join(entries, (F.col("value") == F.col("entry")) & (F.col("times") > 0), "left").groupBy("doc_id").agg(
            F.sum("own.n_tokens").alias("n_tokens"),
            F.expr("sum(coalesce(own.n_known, if(words > 0, times, 0)))").alias("n_known"),
            F.expr("sum(coalesce(own.logs, times * log10(words + 1), 0))").alias("logs"),
            F.expr("sum(coalesce(own.weight, times * weight, 0))").alias("weight"))

    base = F.col("logs") - F.col("n_tokens") * F.log10(F.lit(float(outcomes)))
    return by_row(docs, scored).select("doc_id", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"),
                                       base.alias("base_score"), (base + F.col("weight")).alias("score"))


def scored_documents(spark: SparkSession, data: str) -> DataFrame:
    """Scores of all documents by a model of six sevenths of them; held_out marks the others."""
    docs = read_table(spark, data, "documents")
    held_out = F.pmod(fold(), F.lit(7)) == 2
    return score_documents(docs, docs.where(~held_out)).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
