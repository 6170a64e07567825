"""Plan shape: filters reach the scan, no Python in the data path, no single-task windows."""

from __future__ import annotations

import re

from driftcast.plans import forecast, registry, report


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_pushes_start_filter_and_prunes_columns(spark, small):
    plan = _plan(forecast.time_to_target(spark, small))
    assert "GreaterThanOrEqual(ts,2016-12-01T00:00)" in plan
    assert "ReadSchema: struct<poll_id:bigint,series_id:bigint,ts:timestamp_ntz,value:bigint>" in plan
    assert "origin" not in plan.split("count_polls")[0] or "ReadSchema: struct<series_id" in plan


def test_daily_change_aggregates_before_shuffling(spark, small):
    plan = _plan(forecast.daily_change(spark, small))
    assert "partial_avg" in plan


def _history_scans(plan: str) -> int:
    return len(re.findall(r"FileScan parquet [^\n]*count_polls\.parquet", plan))


def test_flagship_reads_history_once(spark, small):
    assert _history_scans(_plan(forecast.time_to_target(spark, small))) == 1


def test_backtest_reads_history_once(spark, small):
    from driftcast.plans import fleet
    assert _history_scans(_plan(fleet.backtest_forecast(spark, small))) == 1


def test_report_reads_history_three_times(spark, small, monkeypatch):
    written = []
    keep = report.reliable_checkpoint
    monkeypatch.setattr(report, "reliable_checkpoint", lambda df: (written.append(_history_scans(_plan(df))), keep(df))[1])
    assert _history_scans(_plan(report.report_tables(spark, small))) + sum(written) == 3


def test_positional_windows_are_not_per_series(spark, small):
    plan = _plan(forecast.lag_difference(spark, small))
    assert "Exchange hashpartitioning(series_id" not in plan


def test_few_new_names_leave_the_registry_unshuffled(spark, small):
    fresh = registry.new_registry_rows(registry.registry(spark, small), registry.feeds(spark, small))
    plan = _plan(fresh)
    reduced = re.search(r"BroadcastHashJoin [^\n]*LeftSemi[^\n]*\n(.*?)FileScan parquet [^\n]*registry_entries", plan, re.S)
    assert reduced and "Exchange hashpartitioning" not in reduced.group(1)


def test_days_and_minutes_of_many_series_are_not_merged_into_one_task(spark):
    polls = spark.range(400).selectExpr("id AS poll_id", "id % 40 AS series_id", "id AS value",
                                        "timestamp_ntz'2017-01-01' + make_dt_interval(id div 40) AS ts")
    predictions = polls.selectExpr("series_id", "500 AS target", "timestamp_ntz'2017-02-01' AS predicted_ts").distinct()
    for rows in (forecast.fc.daily_change(polls), report.overlay(polls, predictions)):
        sizes = rows.rdd.glom().map(lambda part: len({r["series_id"] for r in part})).collect()
        assert sum(sizes) == 40 and max(sizes) < 20
