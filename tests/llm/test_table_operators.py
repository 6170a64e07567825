"""Mixes, similarity, search, archives, classifiers and totals against brute force on small made-up rows."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from driftcast.llm import (inner_product, quality_rank, shingle_join, source_mix, token_rollup, toxicity,
                           warc_bundles)


def test_mix_reaches_targets(spark):
    rng = random.Random(1)
    rows = [(i, "w " * rng.randrange(1, 30), s) for i, s in enumerate(["a", "b", "c", "d", None] * 200)]
    rows += [(0, None, "a"), (0, None, "a"), (None, "", "e")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").selectExpr("*", "1 as h", "2 as size")
    got = source_mix.mix_sources(docs).toPandas()
    assert len(got) == len(rows) and (got["taken"] <= 2 * got["size"]).all()
    by = got.groupby("source", dropna=False).agg(size=("size", "sum"), target=("target", "first"), taken=("taken", "sum"))
    assert abs(by["target"].sum() - 1.5 * by["size"].sum()) < 1e-6
    assert ((by["taken"] - by["target"]).abs() <= 30).all()
    again = source_mix.mix_sources(docs.repartition(7)).toPandas()
    assert sorted(map(tuple, again[["doc_id", "taken"]].astype(str).values)) == sorted(
        map(tuple, got[["doc_id", "taken"]].astype(str).values))
    assert source_mix.mixed_documents(docs).columns == docs.columns
    assert source_mix.mix_sources(docs.limit(0)).count() == 0


def components(rows, size, percent):
    sets = []
    for _, text in rows:
        w = (text or "").lower().split()
        sets.append({tuple(w[i:i + size]) for i in range(max(1, len(w) - size + 1))} if w else set())
    parent = list(range(len(rows)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                parent[root(i)] = root(j)
    least = defaultdict(lambda: 1 << 60)
    for i, (name, _) in enumerate(rows):
        least[root(i)] = min(least[root(i)], name)
    return sorted((name, len(sets[i]), least[root(i)]) for i, (name, _) in enumerate(rows))


def near_copies(seed):
    rng, rows = random.Random(seed), []
    vocabulary = [f"w{i}" for i in range(800)]
    for _ in range(40):
        base = rng.choices(vocabulary, k=rng.choice([3, 6, 9, 12, 14, 17, 25, 40, 90]))
        for _ in range(rng.choice([1, 2, 5, 8])):
            text = list(base)
            for _ in range(rng.choice([0, 1, 1, 2])):
                text[rng.randrange(len(text))] = rng.choice(vocabulary)
            rows.append((len(rows), " ".join(text)))
    return rows + [(900, None), (901, ""), (902, "One"), (903, "one")]


def test_similarity_classes_are_exact(spark):
    rows = near_copies(3)
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("set_id", F.lit("x"))
    got = shingle_join.similar_documents(docs, 4, 85)
    assert sorted(map(tuple, got.collect())) == components(rows, 4, 85)
    repeated = docs.union(docs.where("doc_id < 9")).withColumn("label", F.lit(None).cast("string"))
    kept = shingle_join.one_per_class(repeated, 4, 85)
    expected = {c for i, n, c in components(rows, 4, 85)}
    assert kept.columns == repeated.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(expected)


def test_listed_subsets_meet_every_partner():
    for percent in (80, 85):
        for n in range(1, 15):
            for m in shingle_join.partner_sizes(n, percent):
                c = shingle_join.shared_needed(n, m, percent)
                if c <= min(n, m):
                    assert c in shingle_join.subset_sizes(n, percent) and c in shingle_join.subset_sizes(m, percent)


def test_top_products(spark, monkeypatch):
    monkeypatch.setattr(inner_product, "BUCKET_ROWS", 90)
    rng = np.random.default_rng(0)
    rows = [(i, (rng.normal(size=8) * rng.choice([0.1, 1, 5])).tolist()) for i in range(300)]
    rows += [(50, [1.0] * 8), (None, [2.0] * 8), (7, None), (8, [float("nan")] * 8), (9, [None] * 8)] + [(1000 + i, [3.0] * 8) for i in range(60)]
    rows = [(i if i is None else 50 * (1 << 56) + i, v) for i, v in rows]
    valid = [(i, np.floor(256 * np.array(v, float))) for i, v in rows if v and None not in v and np.isfinite(v).all()]
    expected = []
    for k, (name, v) in enumerate(valid):
        if name is not None and name % 50 == 0:
            best = sorted((-int(v @ w), other is None, other or 0) for j, (other, w) in enumerate(valid) if j != k)[:5]
            expected += [(name, rank, None if unnamed else other, -s) for rank, (s, unnamed, other) in enumerate(best, 1)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    asks = F.col("vec_id") % 50 == 0
    assert sorted(map(tuple, inner_product.top_products(vectors, asks).collect()), key=str) == sorted(expected, key=str)
    assert inner_product.top_products(vectors.limit(0), asks).count() == 0


def test_archives_round_trip(spark, tmp_path):
    long = "<p>" + "é" * 100
    big = 1 << 60  # the ids next to it cannot be told apart as fractions
    rows = [(big + 2, "u", long), (big + 1, "u\r\nX: y", long), (3 + big, None, None), (4, "a", ""), (5, "a", "short"),
            (6, "a", "short"), (big + 1, "u", long), (None, "u", long)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1)
    got = {tuple(r) for r in warc_bundles.archive_pages(pages, str(tmp_path)).collect()}
    describe = lambda t: (len((t or "").encode()), hashlib.sha256((t or "").encode()).hexdigest())
    assert got == {(i, *describe(t), *(("revisit", big + 1) if t == long and i != big + 1 else ("response", None))) for i, _, t in rows}
    for path in tmp_path.glob("*.warc.zst"):
        frames = warc_bundles.read_seek_table(path.read_bytes())
        assert sum(packed for packed, _ in frames) < path.stat().st_size


def test_quality_and_toxicity_on_held_out_rows(spark, medium):
    docs, labels = (spark.read.parquet(f"{medium}/{t}.parquet") for t in ("documents", "labels"))
    held_out = lambda i: F.coalesce(i % 3 == 1, F.lit(False))
    model = quality_rank.learn_quality(docs, labels, held_out)
    score = docs.select("doc_id", quality_rank.quality_score(model, F.col("text")).alias("score"))
    tested = score.join(labels, "doc_id").where(held_out(F.col("doc_id")))
    assert tested.where((F.col("score") >= 0.5) == (F.col("quality") == 1)).count() >= 0.95 * tested.count()
    assert quality_rank.learn_quality(docs, labels.where("quality = 1")).score(np.zeros((1, quality_rank.N_FEATURES)))[0] > 0.5


def test_ranking_counts_all_labelled_rows_and_their_pairs(spark):
    rng = random.Random(4)
    rows = [(i, " ".join(rng.choices(["a", "bc", "DEF", "7,", "!"], k=rng.randrange(3, 9 if i % 40 else 30))), int(i % 40 > 0))
            for i in range(5600)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality_rank.learn_quality(table, table)
    x, good = np.array([quality_rank.features(t) for _, t, _ in rows]), np.array([label for *_, label in rows]) == 1
    assert np.allclose(model.mean, x.mean(0), atol=1e-9)
    z = (x - model.mean) / model.scale
    s = z @ model.weights
    p = 1 / (1 + np.exp(s[good][:, None] - s[~good]))
    slope = (p.sum(1) @ z[good] - p.sum(0) @ z[~good]) / p.size
    assert np.abs(slope - 1e-2 * model.weights).max() < 1e-4
    ordered = np.sort(s)
    assert abs(model.cut - ordered[[139, 140]].mean()) < 1e-9


def test_toxicity_finds_words_and_their_relatives(spark):
    rng = random.Random(2)
    plain = ["".join(rng.choices("aeioubdgklmnprstz", k=rng.randrange(2, 9))) for _ in range(3000)]
    made_up_insults = ["grobnik", "grobnikus", "grobnikan", "zlurp", "zlurpen"]
    rows = []
    for i in range(900):
        text = rng.choices(plain, k=60)
        for _ in range(5 if i % 3 == 0 else 0):
            text[rng.randrange(60)] = rng.choice(made_up_insults)
        rows.append((i, " ".join(text), int(i % 3 == 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.learn_toxicity(table, table, lambda i: i % 5 == 0)
    score = lambda rows: [r["s"] for r in spark.createDataFrame(rows, "t string").coalesce(1).select(
        toxicity.toxicity_score(spark, model, F.col("t")).alias("s")).collect()]
    held_out = [r for r in rows if r[0] % 5 == 0]
    right = [(s >= 0.5) == bool(label) for s, (_, _, label) in zip(score([(t,) for _, t, _ in held_out]), held_out)]
    assert sum(right) >= 0.9 * len(right)
    relative, clean, *empty = score([("grobniker zlurpan " + " ".join(plain[:50]),), (" ".join(plain[:50]),), (None,), ("",)])
    assert relative > 3 * clean and empty[0] == empty[1] < 0.5


def test_scores_do_not_depend_on_partitions(spark, small):
    docs, labels = (spark.read.parquet(f"{small}/{t}.parquet") for t in ("documents", "labels"))
    texts = [r["text"] for r in docs.limit(40).collect()] + ["日本語の文", None]
    one, many = (toxicity.learn_toxicity(d, l).scores(texts, {}) for d, l in (
        (docs.coalesce(1), labels.coalesce(1)), (docs.repartition(8), labels.repartition(5))))
    assert one == many


def test_totals_follow_changes_and_count_retries_once(spark, tmp_path):
    kind = "source string, lang string, tokenizer string, old_tokens long, new_tokens long"
    first = spark.createDataFrame([("a", "en", "v1", None, 5), ("a", "en", "v1", None, 7), (None, None, "v1", None, 1)], kind)
    second = spark.createDataFrame([("a", "en", "v1", 5, 6), ("a", "en", "v1", 7, None), (None, None, "v1", 1, None)], kind)
    token_rollup.commit_batch(first, str(tmp_path), 1)
    for _ in range(2):
        token_rollup.commit_batch(second, str(tmp_path), 2)
    assert [tuple(r) for r in token_rollup.token_totals(spark, str(tmp_path)).collect()] == [("a", "en", "v1", 1, 6)]
