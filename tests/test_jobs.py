"""Jobs that write tables: appends never rewrite, reruns are idempotent where promised."""

from __future__ import annotations

import datetime as dt
import glob
import os

from driftcast.plans import fleet, history, registry
from driftcast.session import new_work_dir


def test_forecast_job_appends_runs(spark, small):
    path = new_work_dir(spark, "t-pred") + "/predictions"
    first = fleet.run_forecast_job(spark, small, path, dt.datetime(2017, 7, 1)).collect()
    second = fleet.run_forecast_job(spark, small, path, dt.datetime(2017, 7, 2)).collect()
    assert len(first) == len(second) > 0
    assert min(r.prediction_id for r in second) > max(r.prediction_id for r in first)
    log = spark.read.parquet(path)
    assert log.count() == 2 * len(first)
    assert log.select("prediction_id").distinct().count() == log.count()


def test_write_registry_replace_and_append(spark, small):
    path = new_work_dir(spark, "t-wr") + "/registry"
    stored, feeds = registry.registry(spark, small), registry.feeds(spark, small)
    n = registry.run_write_registry(spark, stored, feeds, path, "replace").count()
    assert registry.run_write_registry(spark, stored, feeds, path, "replace").count() == n
    both = registry.run_write_registry(spark, stored, feeds, path, "append")
    assert both.count() == 2 * n
    assert both.select("id").distinct().count() == 2 * n


def test_validation_lands_every_row_once(spark, small):
    root = new_work_dir(spark, "t-val")
    out = history.run_validation(spark, small, f"{root}/clean", f"{root}/quarantine")
    total = history.polls(spark, small).count()
    assert out.count() == total == out.select("poll_id").distinct().count()


def test_bulk_export_has_header_per_file(spark, small):
    path = new_work_dir(spark, "t-exp") + "/export"
    history.write_text_export(history.polls(spark, small), history.EXPORT_COLUMNS, path)
    header = "\t".join(history.EXPORT_COLUMNS)
    parts = glob.glob(os.path.join(path.replace("file:", "", 1), "part-*"))
    assert parts
    body = 0
    for part in parts:
        with open(part, encoding="utf-8", newline="") as fh:
            text = fh.read()
        lines = text.split("\n")
        assert lines[0] == header and text.endswith("\n")
        body += len(lines) - 2
    assert body == history.polls(spark, small).count()
