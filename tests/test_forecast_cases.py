"""Hand-derived forecast cases: one series with repeated days, a gap, a decrease, a flat day and
an anchor off the hour."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from driftcast.functions.dates import long_label
from driftcast.operators import forecast as fc
from driftcast.operators import generators as gen
from driftcast.operators import series as sr

ROWS = [
    ("2017-01-01 06:00:00", 100), ("2017-01-01 18:00:00", 110), ("2017-01-02 12:00:00", 115),
    ("2017-01-05 12:00:00", 145), ("2017-01-06 12:00:00", 140), ("2017-01-07 12:00:00", 140),
    ("2017-01-08 12:00:00", 164), ("2017-01-09 03:00:00", 200), ("2017-01-09 09:30:15", 224),
]
START = "2016-01-01 00:00:00"


@pytest.fixture(scope="module")
def polls(spark):
    rows = [(i + 1, 7, dt.datetime.fromisoformat(t), v) for i, (t, v) in enumerate(ROWS)]
    return spark.createDataFrame(rows, "poll_id bigint, series_id bigint, ts timestamp_ntz, value bigint")


def test_daily_change_window_3(polls):
    got = [(r.day.isoformat(), r.level, r.change, None if r.change_avg is None else round(r.change_avg, 6))
           for r in fc.daily_change(polls, START, 3).orderBy("day").collect()]
    assert got == [
        ("2017-01-02", 115.0, 10.0, None), ("2017-01-03", 125.0, 10.0, None), ("2017-01-04", 135.0, 10.0, 10.0),
        ("2017-01-05", 145.0, 10.0, 10.0), ("2017-01-07", 140.0, 0.0, 6.666667),
        ("2017-01-08", 164.0, 24.0, 11.333333), ("2017-01-09", 212.0, 48.0, 24.0)]


def test_period_mean_is_mean_of_moving_average(polls):
    dc = fc.daily_change(polls, START, 3)
    row = dc.agg(F.avg("change_avg").alias("pm"), F.avg("change").alias("mc")).first()
    assert row.pm == pytest.approx(12.4)
    assert row.mc == pytest.approx(16.0)


def test_rate_and_anchor(polls):
    inputs = fc.forecast_inputs(polls, START, 3).first()
    assert inputs.rate == pytest.approx(1.0)
    assert inputs.last_value == 224
    assert inputs.last_ts == dt.datetime(2017, 1, 9, 9, 30, 15)


@pytest.mark.parametrize("window,target,expected,status", [
    (3, 200, "2017-01-09 09:30:15", "already_reached"),
    (3, 300, "2017-01-12 13:30:15", "predicted"),
    (3, 943, "2017-02-08 08:30:15", "predicted"),
    (3, 944, None, "beyond_horizon"),
    (8, 300, None, "insufficient_history"),
    (8, 200, "2017-01-09 09:30:15", "already_reached"),
])
def test_time_to_target(spark, polls, window, target, expected, status):
    targets = spark.createDataFrame([(7, target)], "series_id bigint, target bigint")
    row = fc.predict_target_time(fc.forecast_inputs(polls, START, window), targets).first()
    assert row.status == status
    assert row.predicted_ts == (None if expected is None else dt.datetime.fromisoformat(expected))


def test_closed_form_crossing_equals_hourly_scan(spark, polls):
    inputs = fc.forecast_inputs(polls, START, 3)
    hourly = fc.hourly_forecast(inputs, 30)
    for target in (225, 250, 300, 500, 900, 943, 944):
        scan = hourly.where((F.col("step") >= 1) & (F.col("forecast") >= target - 1e-6)).agg(F.min("ts")).first()[0]
        targets = spark.createDataFrame([(7, target)], "series_id bigint, target bigint")
        fast = fc.predict_target_time(inputs, targets).first().predicted_ts
        assert fast == scan, target


def test_hourly_forecast_keeps_anchor_minutes(polls):
    rows = fc.hourly_forecast(fc.forecast_inputs(polls, START, 3), 30).orderBy("step").collect()
    assert len(rows) == 720
    assert rows[0].forecast == 224 and rows[0].ts == dt.datetime(2017, 1, 9, 9, 30, 15)
    assert rows[719].ts == dt.datetime(2017, 2, 8, 8, 30, 15)


def test_overlay_ramp_and_label(spark):
    heads = spark.createDataFrame([(7, 224.0, 300, 3)], "series_id bigint, a double, target bigint, D int")
    values = [r.value for r in gen.linear_ramp(heads, "a", "target", "D", ["series_id"]).orderBy("i").collect()]
    assert values == pytest.approx([224.0, 249.333333, 274.666667, 300.0])
    one = spark.createDataFrame([(7, 224.0, 300, 0)], "series_id bigint, a double, target bigint, D int")
    assert [r.value for r in gen.linear_ramp(one, "a", "target", "D", ["series_id"]).collect()] == [224.0]
    label = spark.range(1).select(long_label(F.lit("2017-01-12 13:30:15").cast("timestamp_ntz"))).first()[0]
    assert label == "Thursday, 12 Jan 2017  1:30 PM"


def test_interpolation_by_position(spark):
    rows = [(7, dt.date(2017, 1, d), v) for d, v in zip(range(1, 7), [None, 1.0, None, None, 7.0, None])]
    df = spark.createDataFrame(rows, "series_id bigint, day date, mean_value double")
    got = [r.filled for r in sr.interpolate_linear(df).orderBy("day").collect()]
    assert got == [None, 1.0, 3.0, 5.0, 7.0, 7.0]


def test_drift_sequence(spark):
    df = spark.createDataFrame([(1, 3, 10.0, 2.5), (2, 0, 10.0, 2.5), (3, 2, 5.0, None)],
                               "id int, n int, start double, c double")
    got = sorted((r.id, r.i, r.value) for r in fc.drift_sequence(df, "n", "start", "c", ["id"]).collect())
    assert got == [(1, 0, 10.0), (1, 1, 12.5), (1, 2, 15.0), (3, 0, 5.0), (3, 1, None)]


def test_one_series_does_not_affect_another(spark, polls):
    other = polls.withColumn("series_id", F.lit(8).cast("bigint")).withColumn("value", F.col("value") * 3)
    both = polls.unionByName(other)
    alone = fc.forecast_inputs(polls, START, 3).first()
    together = fc.forecast_inputs(both, START, 3).where("series_id = 7").first()
    assert alone == together


def test_result_does_not_depend_on_partitioning(spark, polls):
    a = fc.daily_change(polls, START, 3).orderBy("day").collect()
    b = fc.daily_change(polls.repartition(5).sortWithinPartitions(F.rand(3)), START, 3).orderBy("day").collect()
    assert a == b
