"""MinHash near copies against a comparison of all pairs. All texts are made up for the tests."""

from __future__ import annotations

import random

import numpy as np

from driftcast.llm import minhash_dedup as md
from driftcast.llm.words import shingles


def brute_force(texts, size, percent):
    sets = [frozenset(shingles(t, size).tolist()) for t in texts]
    group = list(range(len(texts)))

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                x, y = sorted((root(i), root(j)))
                group[y] = x
    return [(len(s), root(i)) for i, s in enumerate(sets)]


def made_up_texts():
    rng = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    passage = [rng.choice(words) for _ in range(60)]
    texts = [None, "", " \t", "one", "One", "one two", "a b c d e f"]
    for _ in range(25):
        base = [rng.choice(words) for _ in range(rng.randint(4, 120))]
        for edits in (0, 0, 1, 2, 5, 20):
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
    texts += [" ".join(passage + [rng.choice(words) for _ in range(rng.randint(10, 40))]) for _ in range(120)]
    return texts


def test_classes_equal_those_of_all_pairs(spark, monkeypatch):
    texts = made_up_texts()
    base = 2 ** 60
    docs = spark.createDataFrame([(base + i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n int").repartition(5)
    expected = {base + i: (n, base + c, c == i) for i, (n, c) in enumerate(brute_force(texts, 2, 80))}
    for crowd, block in ((md.CROWD, md.BLOCK), (1, 3)):  # the second compares every band in several blocks
        monkeypatch.setattr(md, "CROWD", crowd)
        monkeypatch.setattr(md, "BLOCK", block)
        assert {r[0]: tuple(r)[1:] for r in md.near_copies(docs, 2, 80).collect()} == expected
    assert md.near_copies(docs.limit(0)).count() == 0


def test_blocks_are_connected_as_all_pairs_connect_them():
    texts = [t for t in made_up_texts() if t and t.split()]
    sets = [shingles(t, 2) for t in texts]
    assert md.connected(sets, 80).tolist() == [root for _, root in brute_force(texts, 2, 80)]


def test_null_ids_and_repeated_rows_stay(spark):
    docs = spark.createDataFrame([(None, "a b c"), (4, "a b c"), (4, "a b c"), (None, None)], "doc_id long, text string")
    got = sorted((tuple(r) for r in md.near_copies(docs, 2, 80).collect()), key=str)
    assert got == [(4, 2, 4, True), (4, 2, 4, True), (None, 0, None, True), (None, 2, 4, False)]


def test_sketches_fill_every_bin_and_agree_as_often_as_sets_do():
    rng = np.random.default_rng(1)
    for n in (1, 3, 40, 3000):
        shared, rest = rng.integers(1, 2 ** 63, (2, 4 * n)).astype(np.uint64)
        a, b = md.sketch(np.concatenate([shared, rest[:n // 2]])), md.sketch(np.concatenate([shared, rest[n:n + n // 2]]))
        assert (a != np.iinfo(np.uint64).max).all()
        similarity = 4 * n / (4 * n + 2 * (n // 2))
        assert abs((a == b).mean() - similarity) < 0.12
