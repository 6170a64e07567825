"""Upkeep of the stored count history: late corrections, compaction, and checks of exports against it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftcast.operators import forecast as fc
from driftcast.operators.relational import conform_to_schema, stamp_rows
from driftcast.plans.forecast import KEYS, polls, tracked
from driftcast.session import new_work_dir
from driftcast.sources import sinks
from driftcast.sources.tables import read_table


def last_corrections(corrections: DataFrame) -> DataFrame:
    """``series_id, ts, corrected``: the last written correction of each observation time."""
    last = F.max_by(F.struct("value"), F.struct("updated", "correction_id"))
    return (corrections.where(F.col("ts").isNotNull()).groupBy("series_id", "ts").agg(last.alias("_last"))
            .select("series_id", "ts", F.lit(True).alias("is_corrected"), F.col("_last.value").alias("corrected")))


def apply_corrections(poll_df: DataFrame, corrections: DataFrame) -> DataFrame:
    """``poll_df`` with corrected values; ``stored_value`` keeps what each row said before.

    A correction holds for every row of its series and time, a NULL too (no right total is known). Applying
    the same corrections again changes no value.
    """
    joined = poll_df.join(last_corrections(corrections), ["series_id", "ts"], "left")
    value = F.when(F.col("is_corrected"), F.col("corrected")).otherwise(F.col("value"))
    kept = [F.col(c) if c != "value" else value.alias("value") for c in poll_df.columns if c != "stored_value"]
    return joined.select(*kept, F.col("value").alias("stored_value"))


def unmatched_corrections(poll_df: DataFrame, corrections: DataFrame) -> DataFrame:
    """Corrections whose series and time fit no stored observation."""
    return corrections.join(poll_df.select("series_id", "ts").distinct(), ["series_id", "ts"], "left_anti").select(
        *corrections.columns)


def run_restatement(spark: SparkSession, poll_df: DataFrame, corrections: DataFrame, tracked_df: DataFrame,
                    history_path: str, quarantine_path: str) -> DataFrame:
    """Write the corrected history and the unmatched corrections; return how each changed series' forecast moves.

    Both tables are replaced, so a repeated run leaves the same contents. Only the series whose rows changed
    are forecast again, before and after.
    """
    sinks.replace_table(spark, apply_corrections(poll_df, corrections), history_path)
    sinks.replace_table(spark, unmatched_corrections(poll_df, corrections), quarantine_path)
    history = spark.read.parquet(history_path)
    changed = (history.where(~F.col("value").eqNullSafe(F.col("stored_value"))).groupBy(*KEYS)
               .agg(F.count("*").alias("changed_rows")))
    touched = history.join(changed.select(*KEYS), KEYS, "left_semi")
    targets = tracked_df.join(changed.select(*KEYS), KEYS, "left_semi")

    def forecast(value: str, name: str) -> DataFrame:
        rows = touched.select("poll_id", *KEYS, "ts", F.col(value).alias("value"))
        found = fc.predict_target_time(fc.forecast_inputs(rows, keys=KEYS), targets, KEYS)
        return found.select(*KEYS, F.col("status").alias(f"{name}_status"), F.col("predicted_ts").alias(f"{name}_predicted_ts"))

    hours = (F.unix_micros(F.col("new_predicted_ts").cast("timestamp"))
             - F.unix_micros(F.col("old_predicted_ts").cast("timestamp"))) / F.lit(3_600_000_000.0)
    return (changed.join(forecast("stored_value", "old"), KEYS).join(forecast("value", "new"), KEYS)
            .select(*KEYS, "changed_rows", "old_status", "old_predicted_ts", "new_status", "new_predicted_ts",
                    hours.alias("shift_hours")))


def restate_forecasts(spark: SparkSession, base: str) -> DataFrame:
    """Apply late corrections to the history and report how each series' prediction moves."""
    root = new_work_dir(spark, "restatement")
    return run_restatement(spark, polls(spark, base), read_table(spark, base, "count_corrections"), tracked(spark, base),
                           f"{root}/history", f"{root}/quarantine")


def compacted(history: DataFrame, keep_days: int = 60) -> DataFrame:
    """``series_id, ts, value, source_rows``: recent observations as they are, older ones as daily means.

    The last ``keep_days`` days before each series' latest time stay, from midnight on. Each older day with
    rows becomes one row at midnight; ``source_rows`` counts the rows it stands for. The daily means of the
    result are those of the input. A compacted history may be compacted again, with or without new rows.
    """
    rows = history.where(F.col("ts").isNotNull())
    if "source_rows" not in rows.columns:
        rows = rows.withColumn("source_rows", F.lit(1).cast("bigint"))
    rows = rows.select("series_id", "ts", F.col("value").cast("double").alias("value"), "source_rows")
    cut = rows.groupBy("series_id").agg(F.max("ts").alias("_last")).select(
        "series_id", F.date_sub(F.to_date("_last"), keep_days).cast("timestamp_ntz").alias("_cut"))
    placed = rows.join(cut, "series_id")
    known = F.when(F.col("value").isNotNull(), F.col("source_rows"))
    mean = F.when(F.count("value") == 1, F.max("value")).otherwise(F.sum(F.col("value") * known) / F.sum(known))
    older = (placed.where("ts < _cut").groupBy("series_id", F.to_date("ts").cast("timestamp_ntz").alias("ts"))
             .agg(mean.alias("value"), F.sum("source_rows").alias("source_rows")))
    return placed.where("ts >= _cut").drop("_cut").unionByName(older)


def run_compaction(spark: SparkSession, history: DataFrame, path: str, keep_days: int = 60) -> DataFrame:
    """Replace the table at ``path`` with the compacted ``history`` (which may be that table)."""
    sinks.replace_table(spark, compacted(history, keep_days), path)
    return spark.read.parquet(path)


def compact_history(spark: SparkSession, base: str) -> DataFrame:
    """The stored history with one daily mean for each day older than 60 days."""
    return run_compaction(spark, polls(spark, base), new_work_dir(spark, "compacted") + "/history")


def compare_histories(file_rows: DataFrame, stored: DataFrame) -> DataFrame:
    """Per series and day: rows and mean value on either side, and the ratio of the means.

    Both have ``series_id, ts, value``; rows without time or value do not count. Each side is reduced to one
    row per series and day before they meet.
    """
    def daily(rows: DataFrame, name: str) -> DataFrame:
        whole = rows.where(F.col("ts").isNotNull() & F.col("value").isNotNull())
        return whole.groupBy("series_id", F.to_date("ts").alias("day")).agg(
            F.count("*").alias(f"{name}_rows"), F.avg("value").alias(f"{name}_mean"))

    both = daily(file_rows, "file").join(daily(stored, "stored"), ["series_id", "day"], "full")
    count = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
    ratio = F.when(F.col("stored_mean") != 0, F.try_divide("file_mean", "stored_mean"))
    return both.select("series_id", "day", count("file_rows"), count("stored_rows"), "file_mean", "stored_mean", ratio.alias("ratio"))


def missing_days(history: DataFrame, file_rows: DataFrame, page_rows: DataFrame) -> DataFrame:
    """``series_id, ts, value, source``: what export files and stored pages say about days for which the history
    has no count. All tables have ``series_id, ts, value``; a row that both give comes from the ``page``."""
    given = None
    for rows, source in ((file_rows, "file"), (page_rows, "page")):
        part = rows.where(F.col("ts").isNotNull() & F.col("value").isNotNull()).select(*KEYS, "ts", "value", F.lit(source).alias("source"))
        given = part if given is None else given.unionByName(part)
    covered = history.where(F.col("value").isNotNull()).select(*KEYS, F.to_date("ts").alias("day")).distinct()
    return (given.groupBy(*KEYS, "ts", "value").agg(F.max("source").alias("source")).withColumn("day", F.to_date("ts"))
            .join(covered, [*KEYS, "day"], "left_anti").select(*KEYS, "ts", "value", "source"))


def run_backfill(spark: SparkSession, file_rows: DataFrame, page_rows: DataFrame, history_path: str,
                 run_time: dt.datetime | None = None) -> DataFrame:
    """Append what fills the days without a count to the history at ``history_path``; return the rows added.

    Added rows get ids after the largest stored one. A run that fails adds nothing, and a second run finds
    every day covered.
    """
    run_time = run_time or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    last = sinks.max_id(spark, history_path, "poll_id")
    found = missing_days(spark.read.parquet(history_path), file_rows, page_rows)
    order = [F.col(c) for c in ("series_id", "ts", "value")]
    added = stamp_rows(found, order, last, F.lit(run_time), "poll_id", "updated")
    stored = spark.read.parquet(history_path).schema
    sinks.append_table(conform_to_schema(added.withColumn("origin", F.lit("archive")), stored), history_path)
    return added.select("series_id", "ts", "value", "source")
