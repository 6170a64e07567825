"""Cases at the edges: one series without keys, failed table swaps, exports as written, late rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from driftcast.functions.text import html_count
from driftcast.operators import forecast as fc
from driftcast.plans.history import write_text_export
from driftcast.sources import sinks
from driftcast.streaming import jobs


def test_comment_ends_the_count(spark):
    pages = ["<p><strong>12<!-- c -->34</strong>", "<p>x<strong>56</strong>", "<!-- <p><strong>1</strong> --><p><strong> 7 <"]
    got = spark.createDataFrame([(p,) for p in pages], "html string").select(html_count(F.col("html")).alias("n"))
    assert [r["n"] for r in got.collect()] == [12, 56, 7]


def test_one_series_needs_no_keys(spark):
    start = dt.datetime(2017, 1, 1)
    rows = [(i, 1, start + dt.timedelta(days=i), 100 + 24 * i) for i in range(12)]
    polls = spark.createDataFrame(rows, "poll_id long, series_id long, ts timestamp_ntz, value long")
    targets = spark.createDataFrame([(1, 500)], "series_id long, target long")
    keyed = fc.predict_target_time(fc.forecast_inputs(polls), targets).drop("series_id").collect()
    single = fc.predict_target_time(fc.forecast_inputs(polls, keys=[]), targets.select("target"), keys=[]).collect()
    assert single == keyed and single[0]["status"] == "predicted"


def test_failed_replace_keeps_the_old_table(spark, tmp_path, monkeypatch):
    path, rename = str(tmp_path / "table"), sinks._rename
    sinks.replace_table(spark, spark.range(3), path)
    sinks.replace_table(spark, spark.range(5), path)
    assert spark.read.parquet(path).count() == 5

    def failing(session, source, target):
        if ".staging-" in source:
            raise OSError("made up for the test")
        rename(session, source, target)

    monkeypatch.setattr(sinks, "_rename", failing)
    with pytest.raises(OSError):
        sinks.replace_table(spark, spark.range(9), path)
    assert spark.read.parquet(path).count() == 5


def test_export_writes_text_as_is(spark, tmp_path):
    path = str(tmp_path / "export")
    rows = spark.createDataFrame([(1, None), (2, " x ")], "a long, b string").coalesce(1)
    write_text_export(rows, ["a", "b"], path)
    assert [r["value"] for r in spark.read.text(path).collect()] == ["a\tb", "1\t", "2\t x "]


def test_upsert_stopped_during_the_swap_is_completed(spark, tmp_path):
    source, table, progress = (str(tmp_path / name) for name in ("source", "table", "progress"))
    schema = "poll_id long, series_id long, ts timestamp_ntz, value long, updated timestamp_ntz"

    def row(number, value):
        return number, 1, dt.datetime(2020, 1, number), value, dt.datetime(2020, 2, number)

    # As after a stop: the merged month is staged, the table lost it, and the batch is not committed.
    month = F.lit(dt.date(2020, 1, 1)).alias("month")
    staged = spark.createDataFrame([row(1, 10), row(2, 20)], schema).select("*", month)
    staged.write.parquet(f"{progress}/staged/batch_id=0")
    arriving = spark.createDataFrame([row(2, 20)], schema)
    arriving.write.parquet(source)
    for _ in range(2):
        jobs.run_upsert_stream(spark, source, arriving.schema, table, progress)
    assert sorted(r["value"] for r in spark.read.parquet(table).collect()) == [10, 20]


def test_table_is_whole_after_a_replacement_stopped_halfway(spark, tmp_path):
    path = str(tmp_path / "table")
    table = lambda value: spark.createDataFrame([(value,)], "v int")
    # As after a stop between the two renames: old contents moved away, new ones staged, no table.
    table(1).write.parquet(f"{path}.previous-abc")
    table(2).write.parquet(f"{path}.staging-abc")
    assert [r["v"] for r in sinks.read_if_exists(spark, path).collect()] == [1]
    sinks.replace_table(spark, table(3), path)
    assert [r["v"] for r in sinks.read_if_exists(spark, path).collect()] == [3]
    assert sinks.read_if_exists(spark, str(tmp_path / "other")) is None


def test_batches_of_late_rows_change_only_their_days(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(jobs, "MERGE_EVERY", 2)
    start = dt.datetime(2017, 1, 1, 12)
    rows = [(i, 1, start + dt.timedelta(days=i), 100 + 10 * i + i % 3) for i in range(12)]
    schema = "poll_id long, series_id long, ts timestamp_ntz, value long"
    targets = spark.createDataFrame([(1, 400)], "series_id long, target long")
    source, state, log, progress = (str(tmp_path / name) for name in ("source", "state", "log", "progress"))
    batches = [rows[6:], rows[3:6], rows[:1], rows[1:3], [(99, 1, start, 150)]]  # all but the first hold late rows only
    for batch in batches:
        part = spark.createDataFrame(batch, schema).coalesce(1)
        part.write.mode("append").parquet(source)
        jobs.run_forecast_stream(spark, source, part.schema, targets, state, log, progress, max_files=None)
    whole = spark.createDataFrame([r for batch in batches for r in batch], schema)
    expected = fc.predict_target_time(fc.forecast_inputs(whole), targets).first()
    assert jobs.latest_predictions(spark, log).select(*expected.asDict()).first() == expected
    assert (tmp_path / "state" / "merged" / "before=4").is_dir()
