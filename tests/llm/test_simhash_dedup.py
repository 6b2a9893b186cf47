"""SimHash groups against brute force."""

import random

import numpy as np
import xxhash

from martlet.llm import simhash_dedup
from martlet.llm.components import connected_components
from martlet.llm.simhash_dedup import GrayIndex, near_duplicates, near_links
from tests.llm.rows import documents


def brute_fingerprint(text):
    table = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = [w.decode() for w in (text or "").translate(table).encode().split()]
    shingles = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_components(prints, limit):
    root = list(range(len(prints)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i
    for i in range(len(prints)):
        for j in range(i):
            if bin(prints[i] ^ prints[j]).count("1") <= limit:
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return [find(i) for i in range(len(prints))]


def test_groups_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(simhash_dedup, "TABLE_BYTES", 1000)
    rng = random.Random(5)
    words = [f"Wört{i}" for i in range(500)]
    texts = [None, "", "one", "One", "two words", "\t\n", "three Words here"]
    for _ in range(40):
        base = [rng.choice(words) for _ in range(rng.randint(3, 300))]
        texts.append(" ".join(base))
        for _ in range(rng.randint(0, 5)):
            base[rng.randrange(len(base))] = "changed"
            texts.append("\n".join(base))
    prints = [brute_fingerprint(t) for t in texts]
    got = {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in near_duplicates(documents(spark, texts)).collect()}
    assert got == dict(enumerate(zip(prints, brute_components(prints, 2))))
    assert near_duplicates(documents(spark, texts).limit(0)).collect() == []


def test_crowded_blocks_are_cut_again(spark, monkeypatch):
    """Many fingerprints around one centre share every block; with a small limit their other bits are cut, twice over."""
    monkeypatch.setattr(simhash_dedup, "CROWD", 20)
    rng = np.random.default_rng(4)
    flips = np.bitwise_or.reduce(np.uint64(1) << rng.integers(0, 64, (300, 6), np.uint64), axis=1)
    prints = np.unique(np.r_[np.uint64(2**63 + 12345) ^ flips[:200], flips[200:] * np.uint64(0x9E3779B97F4A7C15)])
    table = spark.createDataFrame([(int(p), i) for i, p in enumerate(prints.view(np.int64))], "fingerprint long, node long")
    for limit in (0, 2, 3):
        links = near_links(table, limit).collect()
        groups = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect()) if links else {}
        assert [groups.get(i, i) for i in range(len(prints))] == brute_components(prints.tolist(), limit)


def test_rows_that_repeat_or_have_no_id(spark):
    rows = [(1, "a b c d"), (1, "a b c d"), (1, "other words than those"), (None, "a b c d"), (None, "only here and nowhere")]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id is None, r.component_id is None) for r in got) == [
        (False, False)] * 3 + [(True, False), (True, True)]


def test_index_finds_exactly_the_near_patterns():
    rng = np.random.default_rng(1)
    centres = rng.integers(0, 2**64, 30, np.uint64)
    flips = np.bitwise_or.reduce(np.uint64(1) << rng.integers(0, 64, (400, 3), np.uint64), axis=1)
    prints = np.unique(centres[rng.integers(0, 30, 400)] ^ flips)
    for limit in (0, 2, 5):
        got = {(q, leaf) for a, b in GrayIndex(prints).search(prints, limit) for q, leaf in zip(a.tolist(), b.tolist())}
        assert got == {(i, j) for i in range(len(prints)) for j in range(len(prints))
                       if int(np.bitwise_count(prints[i] ^ prints[j])) <= limit}


def test_components_of_long_chains(spark):
    rng = random.Random(2)
    ids = rng.sample(range(10_000), 300)
    links = [(ids[i], ids[i + 1]) for i in range(299) if i % 100 != 99] + [(ids[0], ids[0])]
    got = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == {i: min(ids[k:k + 100]) for k in (0, 100, 200) for i in ids[k:k + 100]}
