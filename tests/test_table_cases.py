"""Hand-derived cases for the table operators: group sums, dedup, sorts, merges."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from driftcast.operators import relational as rel

GROUPED = [(0, "a", 1.0, True), (1, "a", 2.0, False), (2, "b", 4.0, False), (3, None, 8.0, True),
           (4, "a", None, True)]


@pytest.fixture(scope="module")
def grouped(spark):
    return spark.createDataFrame(GROUPED, "pos int, g string, x double, keep boolean")


def _by_pos(df, col):
    return [r[col] for r in df.orderBy("pos").collect()]


def test_filtered_group_sum(grouped):
    assert _by_pos(rel.filtered_group_sum(grouped, "g", "x", F.col("keep")), "group_sum") == [1, 1, None, None, 1]
    assert _by_pos(rel.filtered_group_sum(grouped, "g", "x"), "group_sum") == [3, 3, 4, None, 3]


@pytest.mark.parametrize("keep,expected", [("first", [0, 2, 3]), ("last", [2, 3, 4]), ("none", [2, 3])])
def test_dedup_rows(grouped, keep, expected):
    assert sorted(r.pos for r in rel.dedup_rows(grouped, ["g"], keep, "pos").collect()) == expected


def test_dedup_keeps_rows_unchanged(grouped):
    out = {r.pos: tuple(r) for r in rel.dedup_rows(grouped, ["g"], "first", "pos").collect()}
    assert out[0] == (0, "a", 1.0, True)
    assert out[3] == (3, None, 8.0, True)


def test_global_ordinal_sorts_with_nulls_last(grouped):
    asc = rel.global_ordinal(grouped, [F.col("x").asc_nulls_last(), F.col("pos").asc()], "o", partitions=3)
    desc = rel.global_ordinal(grouped, [F.col("x").desc_nulls_last(), F.col("pos").asc()], "o", partitions=3)
    assert [r.pos for r in asc.orderBy("o").collect()] == [0, 1, 2, 3, 4]
    assert [r.pos for r in desc.orderBy("o").collect()] == [3, 2, 1, 0, 4]
    assert [r.o for r in asc.orderBy("o").collect()] == [0, 1, 2, 3, 4]


def test_ordinal_within_matches_row_number(spark):
    rows = [(k % 3 if k % 7 else None, k, float(k % 5)) for k in range(200)]
    df = spark.createDataFrame(rows, "g int, id int, v double")
    got = {r.id: r.o for r in rel.ordinal_within(df, ["g"], [F.col("v").desc(), F.col("id").asc()], "o", 7).collect()}
    expect = {}
    for g in {r[0] for r in rows}:
        members = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[2], r[1]))
        expect.update({r[1]: i for i, r in enumerate(members)})
    assert got == expect


def test_merge_first_seen_stored_wins(spark):
    stored = spark.createDataFrame([(1, "a", dt.datetime(2015, 1, 5), 10)],
                                   "series_id bigint, name string, published timestamp_ntz, entry_id bigint")
    fresh = spark.createDataFrame([
        (1, "a", dt.datetime(2015, 1, 1), dt.datetime(2015, 2, 1), 1, 0),
        (1, "b", dt.datetime(2015, 1, 7), dt.datetime(2015, 2, 1), 1, 1),
        (1, "b", dt.datetime(2015, 1, 2), dt.datetime(2015, 2, 2), 2, 0),
        (1, None, None, dt.datetime(2015, 2, 2), 2, 1),
        (1, None, dt.datetime(2015, 1, 3), dt.datetime(2015, 2, 3), 3, 0),
    ], "series_id bigint, name string, published timestamp_ntz, fetched_at timestamp_ntz, feed_id bigint, position int")
    got = sorted((r.name or "", r.published, r.source) for r in rel.merge_first_seen(stored, fresh).collect())
    assert got == [("", None, "feed"), ("a", dt.datetime(2015, 1, 5), "stored"),
                   ("b", dt.datetime(2015, 1, 7), "feed")]
    again = rel.merge_first_seen(stored, fresh.unionByName(fresh))
    assert sorted(map(tuple, again.collect()), key=str) == sorted(map(tuple, rel.merge_first_seen(stored, fresh).collect()), key=str)


def test_check_unique_ignores_null_names(spark):
    df = spark.createDataFrame([(1, 1, "a"), (2, 1, "a"), (3, 1, None), (4, 1, None), (5, 2, "a"), (6, 1, "A")],
                               "entry_id bigint, series_id bigint, name string")
    got = [tuple(r) for r in rel.check_unique(df, ["series_id"]).collect()]
    assert got == [(1, "a", 2, 1)]


def test_cast_by_type_map_last_mention_wins(spark):
    df = spark.createDataFrame([(1, 5, "2015-01-31 10:00", "x")], "series_id bigint, n int, d string, e string")
    out = rel.cast_by_type_map(df, [("str", ["series_id"]), ("int", ["n"]), ("float", ["n"]), ("date", ["d"]),
                                    ("blob", ["e"])])
    assert dict(out.dtypes) == {"series_id": "string", "n": "double", "d": "date", "e": "string"}
    assert out.first().d == dt.date(2015, 1, 31)


def test_lookback_window_matches_per_key_window(spark):
    from pyspark.sql import Window
    from driftcast.operators.sequential import lookback_window
    rows = [(0 if k % 3 else 1 + k % 4, k, float((k * 37) % 11) if k % 13 else None) for k in range(400)]
    df = spark.createDataFrame(rows, "g int, id int, v double")

    def cols(w):
        return {"prev": F.lag("v").over(w), "prev3": F.lag("v", 3).over(w),
                "s": F.sum("v").over(w.rowsBetween(-4, 0)), "c": F.count(F.lit(1)).over(w.rowsBetween(-4, 0))}

    w = Window.partitionBy("g").orderBy("id")
    expected = sorted(map(tuple, df.select("*", *[e.alias(k) for k, e in cols(w).items()]).collect()))
    for parts in (1, 3, 16, 64):
        got = sorted(map(tuple, lookback_window(df, ["g"], [F.col("id").asc()], 4, cols, parts).collect()))
        assert got == expected, parts
