"""Passage and byte-string removal against brute force."""

import numpy as np
import pytest

from martlet.llm import suffix_dedup
from martlet.llm.spans import word_layout
from martlet.llm.substring_dedup import remove_earlier_passages
from martlet.llm.suffix_dedup import remove_repeated_strings, suffix_order
from tests.llm.rows import copied_texts, documents


def brute_words(texts, window):
    seen, out = set(), {}
    for i, t in enumerate(texts):
        words = (t or "").encode().split()
        gone = [False] * len(words)
        for j in range(len(words) - window + 1):
            key = tuple(words[j:j + window])
            if key in seen:
                gone[j:j + window] = [True] * window
            seen.add(key)
        out[i] = (b" ".join(w for w, g in zip(words, gone) if not g).decode(), len(words), sum(gone))
    return out


def brute_bytes(texts, length, keep_first):
    where = {}
    data = [(t or "").encode() for t in texts]
    for i, t in enumerate(data):
        for j in range(len(t) - length + 1):
            where.setdefault(t[j:j + length], []).append((i, j))
    out = {}
    for i, t in enumerate(data):
        gone = np.zeros(len(t), bool)
        for j in range(len(t) - length + 1):
            at = where[t[j:j + length]]
            if len(at) > 1 and (not keep_first or at[0] != (i, j)):
                gone[j:j + length] = True
        spans = int((np.diff(np.r_[0, gone.astype(int)]) == 1).sum())
        out[i] = (bytes(b for b, g in zip(t, gone) if not g), len(t), int(gone.sum()), spans)
    return out


@pytest.mark.parametrize("window", [20, 7])
def test_earlier_passages_match_brute_force(spark, window):
    texts = copied_texts(window)
    got = {r[0]: tuple(r[1:]) for r in remove_earlier_passages(documents(spark, texts), window).collect()}
    assert got == brute_words(texts, window)


@pytest.mark.parametrize("length,keep_first,block", [(200, False, 20_000), (60, True, 20_000), (60, False, 3)])
def test_repeated_strings_match_brute_force(spark, monkeypatch, length, keep_first, block):
    monkeypatch.setattr(suffix_dedup, "BLOCK", block)
    texts = copied_texts(length)
    got = {r[0]: (bytes(r[1]), *r[2:]) for r in
           remove_repeated_strings(documents(spark, texts), length, keep_first).collect()}
    assert got == brute_bytes(texts, length, keep_first)


def test_empty_table(spark):
    none = documents(spark, ["a"]).limit(0)
    assert remove_earlier_passages(none).collect() == []
    assert remove_repeated_strings(none).collect() == []


def test_suffix_order_sorts_like_strings():
    text = b"banana bandana banana"
    rank = suffix_order(np.frombuffer(text, np.uint8), 6)
    cut = [text[i:i + 6] for i in range(len(text))]
    order = sorted(set(cut))
    assert [sorted(set(rank.tolist())).index(r) for r in rank] == [order.index(c) for c in cut]


def thue_morse(n):
    word = "a"
    for _ in range(n):
        word += word.translate(str.maketrans("ab", "ba"))
    return word


def test_long_words_of_two_letters_differ():
    word = thue_morse(10)
    mirror = word.translate(str.maketrans("ab", "ba"))
    values = word_layout([f"{word} {mirror}".encode(), f"x\t{word}".encode(), mirror.encode()]).values
    assert values[0] == values[3] != values[1] == values[4]


def test_rows_that_share_an_id_or_have_none(spark):
    passage = " ".join(f"p{i}" for i in range(30))
    rows = [(1, passage), (1, f"{passage} tail"), (2, "other"), (2, "other"), (None, f"head {passage}"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(((r.doc_id, r.n_words, r.n_removed) for r in remove_earlier_passages(docs).collect()), key=str)
    # of the two texts with id 1 either may count as the first
    assert got in [sorted([(1, 30, a), (1, 31, b), (2, 1, 0), (2, 1, 0), (None, 31, 30), (None, 0, 0)], key=str)
                   for a, b in ((0, 30), (30, 0))]
    got = sorted(((r.doc_id, r.n_removed) for r in remove_repeated_strings(docs, length=50).collect()), key=str)
    size = len(passage)
    assert got == sorted([(1, size), (1, size), (2, 0), (2, 0), (None, size), (None, 0)], key=str)
