"""Language identification: multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.llm.spans import joined, mixed, small_batches
from martlet.llm.tables import fold, read_table, texts

BUCKETS = 1 << 15
UNKNOWN = "und"


@lru_cache(maxsize=1)
def letter_table() -> np.ndarray:
    """The lower-case letter of each code point, or 0 where it is no letter."""
    return np.array([ord(c.lower()[0]) if c.isalpha() else 0 for c in map(chr, range(0x110000))], np.uint32)


def ngrams(batch: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of all n-grams of one to three letters, word borders included, in text order.

    Returns the buckets, the index of each text's first n-gram (and the end),
    and whether each text has a letter.
    """
    data, offsets = joined(batch)
    points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    offsets = np.r_[0, np.cumsum((data & 0xC0) != 0x80)][offsets]
    letter = np.r_[np.uint32(0), letter_table()[points]].astype(np.uint64)
    # one border between words; what follows a border belongs to the next text
    kept = np.flatnonzero((letter[1:] != 0) | (letter[:-1] != 0)) + 1
    place = np.searchsorted(kept, offsets + 1)
    c = letter[kept]
    b = np.r_[np.uint64(0), c[:-1]][:len(c)]
    a = np.r_[np.zeros(2, np.uint64), c[:-2]][:len(c)]
    codes = np.stack([c, c | (b << np.uint64(21)) | np.uint64(1 << 63), c | (b << np.uint64(21)) | ((a + np.uint64(1)) << np.uint64(42))], axis=1)
    valid = np.stack([c != 0, np.ones(len(c), bool), b != 0], axis=1)
    first = np.r_[0, np.cumsum(valid.sum(1))][place]
    has_letter = np.diff(np.r_[0, np.cumsum(c != 0)][place]) > 0
    return (mixed(codes[valid]) % np.uint64(BUCKETS)).astype(np.int64), first, has_letter


def learn(training: DataFrame) -> tuple[list[str], np.ndarray]:
    """The languages of (text, lang) rows, and a matrix of log probabilities: priors first, then each bucket's.

    The driver receives one number for each language and bucket.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in small_batches(batches):
            bucket, first, _ = ngrams(batch.column("text").to_pylist())
            names = np.array(batch.column("lang").to_pylist(), object)
            for name in set(names.tolist()):
                own = np.repeat(names == name, np.diff(first))
                total = counts.setdefault(name, np.zeros(BUCKETS + 1, np.int64))
                total[0] += np.count_nonzero(names == name)
                total[1:] += np.bincount(bucket[own], minlength=BUCKETS)
        for name, total in counts.items():
            at = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(at)), pa.array(at.astype(np.int32)), pa.array(total[at])],
                                             names=["lang", "place", "n"])

    rows = (training.where("lang IS NOT NULL AND text IS NOT NULL")
            .select(F.col("text").cast("binary").alias("text"), "lang")
            .mapInArrow(count, "lang string, place int, n long").groupBy("lang", "place").agg(F.sum("n").alias("n")).toArrow())
    languages = sorted(set(rows.column("lang").to_pylist()))
    counts = np.zeros((len(languages), BUCKETS + 1))
    row = np.searchsorted(languages, rows.column("lang").to_pylist()) if languages else np.zeros(0, int)
    counts[row, np.asarray(rows.column("place"))] = np.asarray(rows.column("n"))
    chances = np.empty_like(counts)
    chances[:, 0] = np.log(counts[:, 0] / counts[:, 0].sum())
    smooth = counts[:, 1:] + 0.5
    chances[:, 1:] = np.log(smooth / smooth.sum(1, keepdims=True))
    return languages, chances


def predict(docs: DataFrame, training: DataFrame) -> DataFrame:
    """(doc_id, lang_pred, score) for every document: the likeliest language and its posterior probability.

    Only `text` counts. Null texts, texts without a letter, and all texts when
    nothing was learned are "und" with score 0. Training rows without text or
    language are left out.
    """
    model = docs.sparkSession.sparkContext.broadcast(learn(training))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages, chances = model.value
        names = np.array([*languages, UNKNOWN], object)
        for batch in small_batches(batches):
            bucket, first, has_letter = ngrams(batch.column("text").to_pylist())
            best, chance = np.full(batch.num_rows, len(languages)), np.zeros(batch.num_rows)
            if languages:
                sums = np.stack([np.diff(np.r_[0, np.cumsum(row[1:][bucket])][first]) + row[0] for row in chances], axis=1)
                shares = np.exp(sums - sums.max(1, keepdims=True))
                best = np.where(has_letter, sums.argmax(1), best)
                chance = np.where(has_letter, 1 / shares.sum(1), chance)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(names[best].tolist(), pa.string()), pa.array(chance)],
                                             names=["doc_id", "lang_pred", "score"])

    return texts(docs).mapInArrow(score, "doc_id long, lang_pred string, score double")


def document_languages(spark: SparkSession, data: str) -> DataFrame:
    """Every document's language, learned from two thirds of them; held_out marks the others."""
    docs = read_table(spark, data, "documents")
    held_out = F.pmod(fold(), F.lit(3)) == 1
    return predict(docs, docs.where(~held_out)).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
