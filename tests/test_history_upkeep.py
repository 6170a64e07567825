"""Corrections, compaction, versions, as-of lookups, fleet totals and window choice against plain versions."""

from __future__ import annotations

import csv
import datetime as dt
import glob
import math
import os
import random

import duckdb
import pytest
from pyspark.sql import functions as F
from driftcast.operators import forecast as fc
from driftcast.operators.asof import largest_as_of
from driftcast.operators.series import resample
from driftcast.plans import fleet, history, registry, upkeep
from driftcast.plans.forecast import daily_change, resample_daily
from driftcast.sources.tables import read_table

CORRECTED = """
SELECT p.* REPLACE (CASE WHEN c.series_id IS NULL THEN p.value ELSE c.value END AS value)
FROM stored p LEFT JOIN (
  SELECT series_id, ts, value FROM count_corrections WHERE ts IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY series_id, ts ORDER BY updated DESC, correction_id DESC) = 1) c USING (series_id, ts)"""
TOTALS = """
WITH days AS (SELECT unnest(generate_series(TIMESTAMP '2016-12-01', (SELECT date_trunc('day', max(ts)) FROM stored), INTERVAL 1 DAY)) AS day),
latest AS (SELECT d.day, s.series_id, arg_max(s.value, struct_pack(t := s.ts, v := s.value)) AS value
           FROM days d JOIN stored s ON s.value IS NOT NULL AND s.ts < d.day + INTERVAL 1 DAY GROUP BY 1, 2)
SELECT 0 AS series_id, day AS ts, CAST(sum(value) AS BIGINT) AS value, row_number() OVER (ORDER BY day) AS poll_id FROM latest GROUP BY day"""


def with_history(folder, polls_sql, query, tracked="SELECT * FROM stored_tracked"):
    """Result of ``query`` in DuckDB where count_polls is what ``polls_sql`` makes of the table ``stored``."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    names = {"count_polls": "stored", "tracked_series": "stored_tracked"}
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[:-8]
        con.execute(f"CREATE VIEW {names.get(name, name)} AS SELECT * FROM read_parquet('{path}')")
    con.execute(f"CREATE TABLE count_polls AS {polls_sql}")
    con.execute(f"CREATE TABLE tracked_series AS {tracked}")
    return con.execute(query).df()


@pytest.fixture(params=["sf0.01", "odd"])
def tables(request, tables_root):
    folder = os.path.join(tables_root, request.param)
    if not os.path.isdir(folder):
        pytest.skip("no such folder of tables")
    return folder


def test_corrections_can_be_applied_twice_and_misfits_are_set_aside(spark, small):
    polls, fixes = read_table(spark, small, "count_polls"), read_table(spark, small, "count_corrections")
    once = upkeep.apply_corrections(polls, fixes)
    twice = upkeep.apply_corrections(once, fixes.orderBy(F.desc("correction_id")))
    values = lambda df: sorted(map(str, df.select("poll_id", "value").collect()))
    assert values(once) == values(twice) and once.count() == polls.count()
    stored = {(r.series_id, r.ts) for r in polls.collect()}
    misfits = {r.correction_id for r in upkeep.unmatched_corrections(polls, fixes).collect()}
    assert misfits == {r.correction_id for r in fixes.collect() if r.ts is None or (r.series_id, r.ts) not in stored}


def test_compaction_keeps_the_daily_series_and_can_be_repeated(spark, small, tmp_path):
    path = str(tmp_path / "history")
    once = upkeep.run_compaction(spark, read_table(spark, small, "count_polls"), path)
    rows = sorted(map(str, once.collect()))
    assert sorted(map(str, upkeep.run_compaction(spark, spark.read.parquet(path), path).collect())) == rows
    days = lambda df: {(r.series_id, r.day): r.mean_value for r in df.collect()}
    before, after = days(resample_daily(spark, small)), days(resample(spark.read.parquet(path)))
    assert before.keys() == after.keys()
    assert all(v is after[k] is None or math.isclose(v, after[k], rel_tol=1e-12) for k, v in before.items())


def test_fleet_total_of_nothing_is_one_row(spark, small, monkeypatch):
    monkeypatch.setattr(fleet, "polls", lambda *_: read_table(spark, small, "count_polls").limit(0))
    assert [r.status for r in fleet.fleet_total_forecast(spark, small).collect()] == [fc.INSUFFICIENT_HISTORY]


def test_windows_are_judged_as_single_forecasts_would_be(spark, small):
    polls = read_table(spark, small, "count_polls")
    observed = [r for r in polls.collect() if r.ts and r.value is not None]
    errors = {}
    for cutoff in map(dt.datetime.fromisoformat, fleet.WINDOW_CUTOFFS):
        seen = polls.where(F.col("ts") < F.lit(cutoff).cast("timestamp_ntz"))
        made = {w: {r.series_id: r for r in fc.forecast_inputs(seen, window=w).collect()} for w in fleet.WINDOW_CHOICES}
        for row in observed:
            if cutoff <= row.ts < cutoff + dt.timedelta(days=30) and all(
                    row.series_id in m and m[row.series_id].rate is not None and m[row.series_id].last_value is not None for m in made.values()):
                for w, m in made.items():
                    f = m[row.series_id]
                    hours = (row.ts - f.last_ts) / dt.timedelta(hours=1)
                    errors.setdefault((row.series_id, w), []).append(abs(f.last_value + f.rate * hours - row.value))
    got = {(r.series_id, r.window): r for r in fleet.choose_window(spark, small).collect()}
    assert got.keys() == errors.keys() and got
    for key, found in errors.items():
        assert got[key].tests == len(found) and math.isclose(got[key].mean_error, sum(found) / len(found), rel_tol=1e-9, abs_tol=1e-6)
    for series in {s for s, _ in got}:
        mine = [got[series, w] for w in fleet.WINDOW_CHOICES]
        low = min(r.mean_error for r in mine) * (1 + 1e-6)
        assert [r.window for r in mine if r.best] == [next(r.window for r in mine if r.mean_error <= low)]


def test_as_of_lookup_equals_a_scan_of_all_events(spark):
    rng = random.Random(2)
    events = [(rng.choice([1, 1, 1, 2, 3]), rng.randint(0, 200), rng.randint(0, 50)) for _ in range(600)]
    asks = [(i, rng.choice([1, 1, 2, 4]), rng.randint(-5, 210)) for i in range(200)]
    got = largest_as_of(spark.createDataFrame(asks, "id int, k int, at int"), spark.createDataFrame(events, "k int, at int, v int"),
                        ["k"], "at", ["v"]).collect()
    assert sorted((r.id, r.v) for r in got) == [
        (i, max((v for k, t, v in events if k == key and t <= at), default=None)) for i, key, at in asks]


def feed(*items):
    """A made-up feed with (guid, title, pubDate) items."""
    return "<rss><channel>" + "".join(
        f"<item><title>{t}</title><guid isPermaLink=\"false\">{g}</guid><pubDate>{p}</pubDate></item>" for g, t, p in items) + "</channel></rss>"


def test_versions_and_churn_of_entries(spark):
    at = lambda month, day: dt.datetime(2017, month, day)
    first, later = "Sun, 01 Jan 2017 10:00:00 GMT", "Sun, 01 Jan 2017 12:00:00 GMT"
    same_as_first = "2017-01-01T11:00:00+01:00"
    rows = [(1, 1, at(1, 2), feed(("a", "x", first), ("a", "y", first), ("b", "b", "junk"))),
            (2, 1, at(1, 3), feed((" a\n", "x", same_as_first), ("", "n", first))),
            (3, 1, at(1, 4), feed(("c", "c", first))),
            (4, 1, at(2, 1), feed(("a", "x", later), ("A", "x", first))),
            (5, 1, at(2, 2), feed(("a", "x", first))),
            (6, 1, at(3, 1), feed(("a", "renamed", first))),
            (7, 1, at(3, 2), None), (8, 1, at(3, 3), "<rss><channel><item>")]
    feeds = spark.createDataFrame(rows, "pull_id long, series_id long, fetched_at timestamp_ntz, xml string").repartition(3)
    versions = registry.versions_of(registry.entry_copies(feeds))
    of_a = sorted(tuple(r) for r in versions.where("guid = 'a'").select("version", "name", "valid_from", "valid_to").collect())
    assert of_a == [(1, "x", at(1, 2), at(2, 1)), (2, "x", at(2, 1), at(2, 2)), (3, "x", at(2, 2), at(3, 1)), (4, "renamed", at(3, 1), None)]
    assert sorted(tuple(r)[1:] for r in registry.churn_of(versions).collect()) == [
        (dt.date(2017, 1, 1), 2, 0), (dt.date(2017, 2, 1), 1, 1)]


def test_every_entry_is_first_seen_once(spark, small):
    entries = registry.entry_copies(read_table(spark, small, "guid_feeds")).select("series_id", "guid").distinct().count()
    assert registry.registry_churn(spark, small).agg(F.sum("first_seen")).first()[0] == entries > 0


def test_exported_report_has_plain_numbers(spark, small):
    stored = {(r.series_id, str(r.day)): r for r in daily_change(spark, small).collect()}
    lines = history.export_daily_report(spark, small).collect()
    assert len(lines) == len(stored)
    for line in lines:
        row = stored[line.series_id, line.day]
        for name in ("level", "change", "change_avg"):
            if row[name] is None:
                assert line[name] is None
            else:
                assert len(line[name].split(".")[1]) == 3 and "E" not in line[name]
                assert abs(float(line[name]) - row[name]) <= 0.00051 + 1e-14 * row["level"]
    other = history.export_daily_report(spark, small, ["day", "level"], ";", 1, "dd.MM.yyyy")
    assert other.columns == ["day", "level"] and other.first()["day"][2] == "."


def test_histories_are_compared_by_day(spark):
    day = lambda d, h=0: dt.datetime(2017, 1, d, h)
    side = lambda rows: spark.createDataFrame(rows, "series_id long, ts timestamp_ntz, value long")
    got = upkeep.compare_histories(side([(1, day(1), 4), (1, day(1, 5), 8), (1, day(2), 1), (1, None, 3)]),
                                   side([(1, day(1), 3), (1, day(3), 0), (2, day(2), 0), (1, day(2), 0), (1, day(2), None)]))
    assert sorted(tuple(r) for r in got.collect()) == [
        (1, dt.date(2017, 1, 1), 2, 1, 6.0, 3.0, 2.0), (1, dt.date(2017, 1, 2), 1, 1, 1.0, 0.0, None),
        (1, dt.date(2017, 1, 3), 0, 1, None, 0.0, None), (2, dt.date(2017, 1, 2), 0, 1, None, 0.0, None)]
