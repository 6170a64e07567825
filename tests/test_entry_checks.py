"""Lost entries, lookalike names, odds and backfills against plain versions. Names and feeds here are made up."""

from __future__ import annotations

import datetime as dt
import random
from itertools import combinations, product

import numpy as np
from pyspark.sql import functions as F

from driftcast.operators.odds import odds_by_day, target_odds
from driftcast.plans import fleet, registry, upkeep


def at(day, hour=0):
    return dt.datetime(2017, 1, day, hour)


def feed(*titles):
    return "<rss><channel>" + "".join(f"<item><title>{t} added to the index</title></item>" for t in titles) + "</channel></rss>"


def test_entries_are_lost_where_feeds_do_not_overlap(spark):
    feeds = spark.createDataFrame([
        (1, 7, at(1), feed("a", "b", "b")), (2, 7, at(2), feed("c", "b")), (3, 7, at(3), None), (4, 7, at(4), feed("x", "y")),
        (5, 7, at(5), feed("z")), (6, 7, at(5), feed("q")), (7, 8, at(1), feed("a")), (8, 8, at(2), feed("b")), (9, 8, at(3), "<html>")],
        "feed_id long, series_id long, fetched_at timestamp_ntz, xml string")
    polls = spark.createDataFrame([(7, at(1), 10), (7, at(1), 12), (7, at(2, 5), 13), (7, at(4), 25), (7, at(4, 1), None), (7, at(5), 25),
                                   (8, at(2), 5), (7, None, 99)], "series_id long, ts timestamp_ntz, value long")
    got = {r.feed_id: tuple(r)[4:] for r in registry.missed_between(feeds.repartition(4), polls).collect()}
    assert got == {2: (1, 1, 0, 0), 4: (2, 0, 13, 11), 5: (1, 0, 0, 0), 6: (1, 0, 0, 0), 8: (1, 0, None, None)}


def alike(x, y):
    x, y = ("".join(c for c in s.lower() if c not in "-_. ") for s in (x, y))
    if x == y:
        return 0
    letters = set(x + y)
    near = {x[:i] + x[i + 1:] for i in range(len(x))} | {x[:i] + c + x[i:] for i in range(len(x) + 1) for c in letters}
    near |= {x[:i] + c + x[i + 1:] for i in range(len(x)) for c in letters}
    near |= {x[:i] + x[i + 1] + x[i] + x[i + 2:] for i in range(len(x) - 1)}
    return 1 if y in near else None


def test_lookalikes_equal_a_comparison_of_all_names(spark):
    rng = random.Random(4)
    names = sorted({"".join(rng.choices("abB-é", k=rng.randint(0, 5))) for _ in range(150)} | {"😀a", "a😀", "-", "_"})
    rows = [(1, n, at(rng.randint(1, 3))) for n in names] + [(2, "ab", at(1)), (1, None, at(1)), (1, "abab", None)]
    got = registry.lookalikes(spark.createDataFrame(rows, "series_id long, name string, published timestamp_ntz")).collect()
    expected = set()
    for (s, x, p), (t, y, q) in combinations([r for r in rows if r[1] is not None and r[2]], 2):
        if s == t and (edits := alike(x, y)) is not None:
            (q, y), (p, x) = sorted([(p, x), (q, y)])
            expected.add((s, x, p, y, q, edits))
    assert len(got) == len(expected) and set(map(tuple, got)) == expected


def test_odds_are_those_of_all_sequences(spark):
    pool = np.array([0.0, 1.0, 1.0, 7.0])
    for need in (0.5, 3.0, 8.0, 21.0, 22.0):
        exact = [np.mean([sum(s) >= need for s in product(pool, repeat=d)]) for d in range(1, 7)]
        got = odds_by_day(need, pool, 6)
        assert np.abs(got - exact).max() < 0.02 and (np.diff(got) >= 0).all()
    frame = spark.createDataFrame([(-1e-6, [0.0]), (5.0, [0.0]), (5.0, [5.0])], "need double, pool array<double>")
    assert [r[0] for r in frame.select(target_odds(F.col("need"), F.col("pool"), 2)).collect()] == [[1, 1], [0, 0], [1, 1]]


def test_odds_can_be_repeated(spark, small):
    first, second = (sorted(map(tuple, fleet.target_odds(spark, small).collect())) for _ in range(2))
    assert first == second and first and all(0 <= r[3] <= 1 for r in first)


def test_backfill_covers_days_once(spark, tmp_path):
    path = str(tmp_path / "history")
    kind = "series_id long, ts timestamp_ntz, value long"
    spark.createDataFrame([(5, 1, at(1), 10, "poll"), (6, 1, at(2), None, "poll")],
                          "poll_id long, series_id long, ts timestamp_ntz, value long, origin string").write.parquet(path)
    files = spark.createDataFrame([(1, at(1, 3), 9), (1, at(2, 3), 11), (1, at(2, 3), 12), (1, at(9), 20), (2, at(1), 1), (1, None, 1)], kind)
    pages = spark.createDataFrame([(1, at(2, 3), 11), (1, at(2, 3), 11), (1, at(3), None)], kind)
    added = upkeep.run_backfill(spark, files, pages, path)
    assert sorted(map(tuple, added.collect())) == [
        (1, at(2, 3), 11, "page"), (1, at(2, 3), 12, "file"), (1, at(9), 20, "file"), (2, at(1), 1, "file")]
    stored = spark.read.parquet(path)
    assert stored.count() == 6 == stored.select("poll_id").distinct().count()
    assert upkeep.run_backfill(spark, files, pages, path).count() == 0 and spark.read.parquet(path).count() == 6
