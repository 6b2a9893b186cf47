"""Small corpora that tests build: made-up words, copies, odd rows."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Documents with the given texts, ids 0, 1, 2, ..., and columns that operators must ignore."""
    rows = [(i, t, "en", "anchor", 7) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, anchor string, start int").repartition(3)


def copied_texts(seed: int, n: int = 60) -> list[str | None]:
    """Texts that share passages, with runs of one word, empty, null and blank ones."""
    rng = random.Random(seed)
    words = ["the", "of", "Ä", "née", "to", "a"] + [f"w{i}" for i in range(300)]
    pool = [[rng.choice(words) for _ in range(rng.randint(5, 90))] for _ in range(8)]
    made: list[str | None] = [None, "", " \t\n", "one", "ha " * 90, "x" * 900]
    for _ in range(n):
        parts = [[rng.choice(words) for _ in range(rng.randint(0, 40))]]
        for _ in range(rng.randint(0, 3)):
            piece = list(rng.choice(pool))
            if rng.random() < 0.3:
                piece[rng.randrange(len(piece))] = "edit"
            parts += [piece, [rng.choice(words) for _ in range(rng.randint(0, 30))]]
        made.append(rng.choice([" ", "\n", "  "]).join(w for p in parts for w in p))
    return made + made[8:14]
