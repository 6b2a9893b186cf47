"""From raw documents to token ids: filter, remove repeats and benchmark leaks, encode.

Each stage takes (spark, docs, data), where `data` is the folder of the corpus
tables, and returns a DataFrame that is written before the next stage reads it.
Rows that share an id are one document to the stages: they stay or go together. A
row without id stays. Null texts count as empty, and an empty table stays empty.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.llm.bpe import encode_documents
from martlet.llm.decontaminate import benchmark_passages
from martlet.llm.line_dedup import remove_shared_lines
from martlet.llm.quality import KEEP_SCORE, learn, score_quality
from martlet.llm.simhash_dedup import near_duplicates
from martlet.llm.tables import read_table, stored


def keep_good_quality(spark: SparkSession, docs: DataFrame, data: str) -> DataFrame:
    """Drop documents that the quality model, learned from `labels`, rejects."""
    model = learn(docs, read_table(spark, data, "labels"))
    rejected = score_quality(docs, model).where(F.col("score") < KEEP_SCORE).select("doc_id")
    return docs.join(rejected, "doc_id", "left_anti").select(docs.columns)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, data: str) -> DataFrame:
    """Remove lines that five or more documents share from all but the newest of them."""
    new = {"text": F.col("kept_text"), "n_chars": F.char_length("kept_text").cast("long")}
    return remove_shared_lines(docs).select(*[new.get(c, F.col(f"others.`{c}`")).alias(c) for c in docs.columns])


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    first = near_duplicates(docs, shingle=3, max_bits=2).where("doc_id = component_id").select("doc_id")
    return docs.join(first, "doc_id", "left_semi").select(docs.columns).union(docs.where("doc_id IS NULL"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    found = stored(benchmark_passages(docs, read_table(spark, data, "benchmark")).select("doc_id").distinct(), "leaks")
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, data: str) -> DataFrame:
    """Token ids of each document, with digests of the ids and of the text they decode to."""
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return encode_documents(docs, file, ("ids", "ids_sha256", "decoded_sha256"))


STAGES = [
    ("quality", keep_good_quality),
    ("shared lines", drop_shared_lines),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("token ids", encode),
]


def run(spark: SparkSession, data: str) -> DataFrame:
    """Apply all stages to the `documents` of the folder `data`."""
    docs = read_table(spark, data, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data), name.replace(" ", "-"))
    return docs
