"""Shared lines against brute force."""

import random

import pytest

from martlet.llm.line_dedup import remove_shared_lines
from tests.llm.rows import documents

WHITE = " \t\n\x0b\x0c\r"


def brute(texts, min_chars, min_docs):
    table = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    holders = {}
    for i, t in enumerate(texts):
        for line in (t or "").split("\n"):
            holders.setdefault(line.strip(WHITE).translate(table), set()).add(i)
    out = {}
    for i, t in enumerate(texts):
        lines = (t or "").split("\n")
        keys = [line.strip(WHITE).translate(table) for line in lines]
        kept = [line for line, k in zip(lines, keys)
                if len(k) < min_chars or len(holders[k]) < min_docs or max(holders[k]) == i]
        out[i] = ("\n".join(kept), len(lines), len(lines) - len(kept))
    return out


@pytest.mark.parametrize("batches", [1, 7])
def test_matches_brute_force(spark, batches):
    rng = random.Random(batches)
    pool = [" ".join(rng.choice(["über", "Wort", "the", "É"]) for _ in range(rng.randint(1, 20))) for _ in range(25)]
    variants = [str, str.upper, lambda s: f"  {s}\t", lambda s: s.replace("W", "w"), lambda s: f"\x0b{s}\r"]
    texts = [None, "", "\n\n", "x" * 50_000]
    texts += ["\n".join(rng.choice(variants)(rng.choice(pool)) for _ in range(rng.randint(1, 8))) for _ in range(120)]
    got = {r[0]: tuple(r[1:]) for r in remove_shared_lines(documents(spark, texts), 40, 5, batches).drop("others").collect()}
    assert got == brute(texts, 40, 5)


def test_no_shared_lines_and_empty_table(spark):
    docs = documents(spark, ["a line of its own\nand another", None])
    assert [tuple(r) for r in remove_shared_lines(docs).drop("others").orderBy("doc_id").collect()] == [
        (0, "a line of its own\nand another", 2, 0), (1, "", 1, 0)]
    assert remove_shared_lines(docs.limit(0)).collect() == []
