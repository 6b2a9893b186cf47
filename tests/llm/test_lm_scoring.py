"""Word statistics and the suffix tree against brute force, and the tree on held-out text."""

import math
import random
from collections import Counter

import pytest

from martlet.llm import lm_scoring
from martlet.llm.lm_scoring import score_documents
from tests.llm.rows import copied_texts, documents


def words_of(text):
    table = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return [*(text or "").translate(table).encode().split(), None]


def test_word_scores_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(lm_scoring, "FREQUENT_SHARE", 0.01)
    texts = copied_texts(11)
    docs = documents(spark, texts)
    got = {r.doc_id: r for r in score_documents(docs, docs.where("doc_id % 3 != 0")).collect()}
    counts = Counter(w for i, t in enumerate(texts) if i % 3 for w in words_of(t))
    total = sum(counts.values())
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        words = words_of(text)
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(words), sum(w in counts for w in words), total)
        assert math.isclose(got[i].base_score, base, rel_tol=1e-9)
        assert got[i].score < 0


def plain_tree(texts):
    """Retained contexts with their next words' counts, and a function for the chance of a word after a context."""
    after = {}
    for text in texts:
        words = [None, *words_of(text)]
        for i in range(1, len(words)):
            for depth in range(min(i, lm_scoring.DEPTH) + 1):
                after.setdefault(tuple(words[i - depth:i]), Counter())[words[i]] += 1
    base = after.pop((), Counter())
    outcomes, tree = sum(base.values()) + len(base) + 1, {}

    def chance(context, word):
        while context and context not in tree:
            context = context[1:]
        if not context:
            return (base[word] + 1) / outcomes
        seen = tree[context]
        rest = lm_scoring.SMOOTHING + sum(n == 1 for n in seen.values())
        n = seen[word] if seen[word] > 1 else 0
        return (n + rest * chance(context[1:], word)) / (sum(seen.values()) + lm_scoring.SMOOTHING)

    for context in sorted(after, key=len):
        if sum(after[context].values()) < lm_scoring.MIN_COUNT:
            continue
        tree[context] = after[context]
        both = [(chance(context, w), chance(context[1:], w)) for w in [*base, "a word never seen"]]
        if sum(p * math.log(p / q) for p, q in both) < lm_scoring.DIVERGENCE:
            del tree[context]
    return tree, chance, base


@pytest.mark.parametrize("share", [0.01, 1.0])
def test_scores_match_a_plain_tree(spark, monkeypatch, share):
    monkeypatch.setattr(lm_scoring, "FREQUENT_SHARE", share)
    monkeypatch.setattr(lm_scoring, "FILTER_BITS", 1 << 15)
    rng = random.Random(4)
    follow = {w: rng.sample("abcdefghij", 3) for w in "abcdefghij"}
    texts = []
    for _ in range(60):
        words = ["a"]
        while len(words) < 80:
            words.append(rng.choice(follow.get(words[-1], "abc")) if rng.random() < 0.8 else rng.choice("abcdefghijKLMNOP"))
        texts.append(" ".join(words))
    texts += [None, "", "a", "new words only", "a b " * 50]
    docs = documents(spark, texts)
    tree, chance, base = plain_tree(t for i, t in enumerate(texts) if i % 3)
    tried = {len(c) for c in tree}
    assert tried == {1, 2}
    assert math.isclose(sum(chance(("a", "b"), w) for w in [*base, "a word never seen"]), 1)
    got = {r.doc_id: r for r in score_documents(docs, docs.where("doc_id % 3 != 0")).collect()}
    for i, text in enumerate(texts):
        words = [None, *words_of(text)]
        score = sum(math.log10(chance(tuple(words[max(0, k - 2):k]), words[k])) for k in range(1, len(words)))
        assert math.isclose(got[i].score, score, rel_tol=1e-9), text
    held_out = [got[i] for i in range(0, 60, 3)]
    assert all(r.score > r.base_score for r in held_out)


def test_contexts_grow_with_the_corpus(spark):
    """Twice the text with new words has twice the contexts: none is dropped for its share."""
    sizes = []
    for topics in (20, 40):
        docs = documents(spark, [f"x{t} y{t} z{t} " * 20 for t in range(topics)])
        counts = lm_scoring._counted(docs, lambda batch: lm_scoring.tokens(batch)[0])
        total, kinds = topics * 61, 3 * topics + 1
        sizes.append(lm_scoring.suffix_tree(docs, counts, total + kinds + 1).where("words = 0").count())
    assert sizes[1] > 1.9 * sizes[0]


def test_finished_steps_leave_few_shuffle_files(spark):
    def shuffled():
        files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        return {name.split("/shuffle_")[1].split("_")[0] for name in files.mkString("\n").splitlines() if "/shuffle_" in name}

    docs, before = documents(spark, ["some words and more words " * 20] * 9), shuffled()
    scores = score_documents(docs, docs)
    assert len(shuffled() - before) <= 3  # those of the frequent words and of the test for repeated ids
    assert scores.count() == 9


def test_filters_grow_with_their_keys(spark):
    sizes = [lm_scoring.KeyFilter(spark.range(n).selectExpr("xxhash64(id) AS value")).bits.nbytes for n in (10, 5000)]
    assert sizes == [1 << 12, 1 << 15]


def test_empty_tables(spark):
    docs = documents(spark, ["some words", None])
    assert score_documents(docs.limit(0), docs).collect() == []
    assert {r.doc_id: r.n_known for r in score_documents(docs, docs.limit(0)).collect()} == {0: 0, 1: 0}


def test_rows_that_repeat_or_have_no_id(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "a b c"), (None, None)], "doc_id long, text string")
    got = sorted(((r.doc_id, r.n_tokens, r.n_known) for r in score_documents(docs, docs).collect()), key=str)
    assert got == sorted([(1, 3, 3), (1, 3, 3), (None, 4, 4), (None, 1, 1)], key=str)
