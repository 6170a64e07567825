"""Hand-derived calendar cases (all dates in 2015) and the date-text parser."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from driftcast.functions import dates as fd
from driftcast.operators import generators as gen

D = dt.date


def _one(spark, expr):
    return spark.range(1).select(expr.alias("v")).first().v


@pytest.mark.parametrize("a,b,months", [
    (D(2015, 1, 31), D(2015, 2, 28), 1), (D(2015, 1, 30), D(2015, 2, 28), 1), (D(2015, 1, 15), D(2015, 3, 14), 1),
    (D(2015, 2, 28), D(2015, 1, 31), 0), (D(2015, 3, 31), D(2015, 2, 28), -1)])
def test_month_diff(spark, a, b, months):
    assert _one(spark, fd.month_diff(F.lit(a), F.lit(b))) == months


def test_elapsed_days_counts_24_hour_spans(spark):
    a = F.lit(dt.datetime(2015, 1, 1, 23)).cast("timestamp_ntz")
    b = F.lit(dt.datetime(2015, 1, 2, 1)).cast("timestamp_ntz")
    assert _one(spark, fd.elapsed_days(a, b)) == 0
    assert _one(spark, fd.days_diff(F.lit(D(2015, 3, 1)), F.lit(D(2015, 1, 1)))) == 59


def test_add_months_clamps_without_snapping(spark):
    assert _one(spark, fd.add_months(F.lit(D(2015, 1, 31)), F.lit(1))) == D(2015, 2, 28)
    assert _one(spark, fd.add_months(F.lit(D(2015, 2, 28)), F.lit(1))) == D(2015, 3, 28)
    ts = F.lit(dt.datetime(2015, 1, 31, 10, 5)).cast("timestamp_ntz")
    assert _one(spark, fd.add_months(ts, F.lit(1), "timestamp")) == dt.datetime(2015, 2, 28, 10, 5)
    assert _one(spark, fd.add_days(ts, F.lit(-31), "timestamp")) == dt.datetime(2014, 12, 31, 10, 5)


@pytest.fixture
def ranges(spark):
    return spark.createDataFrame([(1, D(2015, 1, 31), D(2015, 5, 31)), (2, D(2015, 1, 15), D(2015, 3, 10)),
                                  (3, D(2015, 1, 15), D(2015, 1, 15)), (4, D(2015, 3, 1), D(2015, 1, 1)),
                                  (5, None, D(2015, 1, 1))], "id int, a date, b date")


def test_date_range_skips_short_months(ranges):
    got = [(r.i, r.d) for r in gen.date_range(ranges, "a", "b", "month", ["id"]).where("id = 1").orderBy("i").collect()]
    assert got == [(0, D(2015, 1, 31)), (1, D(2015, 3, 31)), (2, D(2015, 5, 31))]
    assert gen.date_range(ranges, "a", "b", "month", ["id"]).where("id in (4, 5)").count() == 0
    assert gen.date_range(ranges, "a", "b", "day", ["id"]).where("id = 3").count() == 1


def test_month_range_and_periods(ranges):
    last = [r.month_day for r in gen.month_range(ranges, "a", "b", "last", ["id"]).where("id = 2").orderBy("month_day").collect()]
    assert last == [D(2015, 1, 31), D(2015, 2, 28), D(2015, 3, 31)]
    assert gen.month_range(ranges, "a", "b", "first", ["id"]).where("id in (3, 4, 5)").count() == 0
    periods = gen.month_periods(ranges, "a", "b", False, ["id"]).where("id = 2").orderBy("period_start").collect()
    assert [(r.period_start, r.period_end) for r in periods] == [
        (D(2015, 1, 1), D(2015, 1, 31)), (D(2015, 2, 1), D(2015, 2, 28)), (D(2015, 3, 1), D(2015, 3, 31))]
    clipped = gen.month_periods(ranges, "a", "b", True, ["id"]).where("id = 2").orderBy("period_start").collect()
    assert clipped[0].period_start == D(2015, 1, 15) and clipped[-1].period_end == D(2015, 3, 10)


@pytest.mark.parametrize("text,expected", [
    ("2016-02-29", D(2016, 2, 29)), (" 2015-12-08 ", D(2015, 12, 8)), ("2016-02-30", None),
    ("2015-11-27 17:57:00", D(2015, 11, 27)), ("12/05/2016", D(2016, 12, 5)), ("28 Aug 2015", D(2015, 8, 28)),
    ("3 Feb 2017", D(2017, 2, 3)), ("soon", None), ("", None), (None, None), ("2016-2-3", None)])
def test_parse_date(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(fd.parse_date(F.col("t"))).first()[0] == expected


def test_parse_date_strict_raises(spark):
    df = spark.createDataFrame([("soon",)], "t string")
    with pytest.raises(Exception):
        df.select(fd.parse_date(F.col("t"), strict=True)).collect()
