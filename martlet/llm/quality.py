"""Document quality by attention-based multiple-instance learning.

A document is a bag of passages. Each passage is encoded from its characters and
words; a gated attention weighs the passages, and the weighted mean of their
codes gives the document's score. Labels exist for documents only: the
attention learns by itself which passages decide them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.llm.spans import BYTE_VALUES, WHITE, joined, prefix_sums, small_batches, span_hashes, word_bounds
from martlet.llm.tables import fold, read_table

PASSAGE_WORDS = 64
FEATURES = 131
HIDDEN, GATE = 16, 8
KEEP_SCORE = 0.3


def passages(batch: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Features of each passage of up to PASSAGE_WORDS words, and the index of each text's first passage.

    They are the frequencies of the ASCII characters and of all others, and the
    shares of words that repeat the word before, that are new in the passage,
    and of the words a whole passage has. A text without words has one passage
    of zeros.
    """
    data, offsets = joined(batch)
    starts, ends = word_bounds(data)
    words = np.diff(np.searchsorted(starts, offsets))
    bags = np.maximum(1, -(-words // PASSAGE_WORDS))
    first = np.cumsum(bags) - bags
    doc = np.repeat(np.arange(len(batch)), words)
    inside = np.arange(len(starts)) - np.repeat(np.cumsum(words) - words, words)
    passage = first[doc] + inside // PASSAGE_WORDS
    n = int(bags.sum())
    kind = np.minimum(data[~WHITE[data]], 128).astype(np.int64)
    counts = np.bincount(np.repeat(passage, ends - starts) * 129 + kind, minlength=n * 129).reshape(n, 129)
    counts[:, 32] = np.bincount(passage, minlength=n)  # one space a word
    hashes = span_hashes(prefix_sums(BYTE_VALUES[data]), starts, ends)
    size = np.maximum(1, np.bincount(passage, minlength=n))
    again = (np.diff(hashes, prepend=np.uint64(0)) == 0) & (inside > 0)
    order = np.lexsort((hashes, passage))
    new = (np.diff(hashes[order], prepend=np.uint64(0)) != 0) | (np.diff(passage[order], prepend=-1) != 0)
    found = np.empty((n, FEATURES), np.float32)
    found[:, :129] = np.sqrt(counts / np.maximum(1, counts.sum(1, keepdims=True)))
    found[:, 129] = np.bincount(passage, again, n) / size
    found[:, 130] = np.bincount(passage[order], new, n) / size
    return found, np.r_[first, n]


class AttentionModel:
    """Passage encoder, gated attention and classifier, trained with Adam."""

    def __init__(self, seed: int = 7):
        rng = np.random.default_rng(seed)
        shapes = {"w": (FEATURES, HIDDEN), "b": (HIDDEN,), "v": (HIDDEN, GATE), "u": (HIDDEN, GATE), "a": (GATE,),
                  "c": (HIDDEN,), "d": (1,)}
        self.weights = {k: rng.normal(0, 1 / np.sqrt(s[0]), s) if k not in "bcd" else np.zeros(s) for k, s in shapes.items()}
        self.mean, self.scale = np.zeros(FEATURES), np.ones(FEATURES)

    def forward(self, x: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, ...]:
        """Scores of the bags whose passages start at `first`, and what the gradient needs."""
        w = self.weights
        x = (x - self.mean) / self.scale
        h = np.tanh(x @ w["w"] + w["b"])
        t, g = np.tanh(h @ w["v"]), 1 / (1 + np.exp(-h @ w["u"]))
        e = (t * g) @ w["a"]
        sizes = np.diff(first)
        p = np.exp(e - np.repeat(np.maximum.reduceat(e, first[:-1]), sizes))
        p /= np.repeat(np.add.reduceat(p, first[:-1]), sizes)
        z = np.add.reduceat(p[:, None] * h, first[:-1], axis=0)
        return 1 / (1 + np.exp(-np.clip(z @ w["c"] + w["d"], -30, 30))), x, h, t, g, p, z

    def gradient(self, x: np.ndarray, first: np.ndarray, label: np.ndarray) -> dict[str, np.ndarray]:
        w, sizes = self.weights, np.diff(first)
        score, x, h, t, g, p, z = self.forward(x, first)
        out = (score - label) / len(label)
        dz = np.repeat(out[:, None] * w["c"], sizes, axis=0)
        dp = (dz * h).sum(1)
        de = p * (dp - np.repeat(np.add.reduceat(p * dp, first[:-1]), sizes))
        dt, dg = de[:, None] * w["a"] * g * (1 - t * t), de[:, None] * w["a"] * t * g * (1 - g)
        dh = (p[:, None] * dz + dt @ w["v"].T + dg @ w["u"].T) * (1 - h * h)
        return {"w": x.T @ dh, "b": dh.sum(0), "v": h.T @ dt, "u": h.T @ dg, "a": (t * g).T @ de,
                "c": z.T @ out, "d": out.sum(keepdims=True)}

    def fit(self, x: np.ndarray, first: np.ndarray, label: np.ndarray, epochs: int = 40, batch: int = 128,
            rate: float = 0.005, decay: float = 1e-4) -> AttentionModel:
        self.mean, self.scale = x.mean(0, dtype=float), x.std(0, dtype=float) + 0.02
        rng = np.random.default_rng(11)
        moments = {k: [np.zeros_like(v), np.zeros_like(v)] for k, v in self.weights.items()}
        step = 0
        for _ in range(epochs):
            order = rng.permutation(len(label))
            for i in range(0, len(order), batch):
                bags = order[i:i + batch]
                sizes = np.diff(first)[bags]
                starts = np.cumsum(sizes) - sizes
                rows = np.repeat(first[bags] - starts, sizes) + np.arange(sizes.sum())
                step += 1
                for k, slope in self.gradient(x[rows], np.r_[starts, sizes.sum()], label[bags]).items():
                    slope = slope + decay * self.weights[k]
                    m, v = moments[k]
                    m += 0.1 * (slope - m)
                    v += 0.001 * (slope * slope - v)
                    self.weights[k] = self.weights[k] - rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
        return self


def _bags(docs: DataFrame, *columns: str) -> DataFrame:
    return docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"), *columns)


def learn(docs: DataFrame, labels: DataFrame, sample: int = 6000) -> AttentionModel:
    """Fit the model on at most `sample` labelled documents, chosen by a hash of their id.

    `labels` has doc_id and quality (1 or 0; others are left out; of a repeated
    doc_id the larger counts). The driver receives these documents' passage
    features. Without labels the model scores every text 0.5.
    """
    chosen = (labels.where("quality IN (0, 1) AND doc_id IS NOT NULL").groupBy("doc_id")
              .agg(F.max("quality").cast("double").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            found, first = passages(batch.column("text").to_pylist())
            parts = [found[a:b].tobytes() for a, b in zip(first, first[1:])]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("label"), pa.array(parts, pa.binary())],
                                             names=["doc_id", "label", "passages"])

    # the sample is bounded, so it can be sent to all tasks
    rows = (_bags(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), "label")
            .mapInArrow(encode, "doc_id long, label double, passages binary").toArrow().sort_by("doc_id"))
    model = AttentionModel()
    if rows.num_rows:
        bags = [np.frombuffer(p, np.float32).reshape(-1, FEATURES) for p in rows.column("passages").to_pylist()]
        model.fit(np.concatenate(bags), np.cumsum([0, *map(len, bags)]), np.asarray(rows.column("label")))
    return model


def score_quality(docs: DataFrame, model: AttentionModel) -> DataFrame:
    """(doc_id, score) for every document; the score is from 0 to 1, higher for better texts.

    Only the text counts. A null, empty or blank text is scored as one passage
    without characters.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            found, first = passages(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(shared.value.forward(found, first)[0])],
                                             names=["doc_id", "score"])

    return _bags(docs).mapInArrow(scored, "doc_id long, score double")


def document_quality(spark: SparkSession, data: str) -> DataFrame:
    """Every document's quality score, learned from four fifths of the labelled ones; held_out marks the others."""
    held_out = F.pmod(fold(), F.lit(5)) == 0
    docs = read_table(spark, data, "documents")
    model = learn(docs, read_table(spark, data, "labels").where(~held_out))
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= KEEP_SCORE).cast("int").alias("predicted"))
