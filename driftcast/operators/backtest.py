"""Replay the target-time forecast at past cutoffs without recomputing it per cutoff.

For a cutoff at midnight, the forecast sees only rows before it. Its daily table is the full
daily table cut at the last observed day before the cutoff, with one difference: days after the
last day holding a known value are trailing gaps, which repeat that value, so each of them adds
a kept change of exactly 0. The moving average at the cutoff is therefore the mean of the last
``window`` entries of (kept changes up to the last known day) followed by (that many zeros).

So each series needs, per day, only: the last row of the day (the anchor), the kept-change
count and the last ``window`` kept changes as of each known day (a bounded array), and the first
time the target was reached on each day. Cutoffs are then answered by an as-of lookup over the
per-day rows (``last``/``first`` ignoring NULLs in one window per series), so the work is one
pass over the data plus one row per series and day, not one full forecast per cutoff.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from driftcast.operators import forecast as fc
from driftcast.operators.series import fill_daily, filter_since, join_series, last_row_struct, with_time


def backtest(polls: DataFrame, targets: DataFrame, first_cutoff: str, last_cutoff: str,
             start=fc.DEFAULT_START, window: int = fc.DEFAULT_WINDOW, days: int = fc.DEFAULT_DAYS,
             tolerance: float = fc.DEFAULT_TOLERANCE, keys: Sequence[str] = ("series_id",)) -> DataFrame:
    """Per target row and daily cutoff (midnight, ``first_cutoff`` .. ``last_cutoff``):
    the forecast made from rows before the cutoff, when the target was actually reached at or
    after the cutoff, and the error in hours (positive: predicted too late)."""
    k = list(keys)
    n = window
    t = targets.select(*k, "target")
    start_ts = _ts(start)
    lo = min(start_ts, _ts(first_cutoff))
    in_window = F.col("ts") >= F.lit(start_ts).cast("timestamp_ntz")

    # One pass over the history: per series and day, the forecast's daily mean, row count and
    # last row (rows from the start on), and the first time the target was met that day.
    rows = join_series(filter_since(with_time(polls), lo), t, k, "left")
    daily = rows.groupBy(*k, F.to_date("ts").alias("day")).agg(
        F.avg(F.when(in_window, F.col("value"))).alias("mean_value"),
        F.count(F.when(in_window, F.lit(1))).alias("n_rows"),
        F.max(F.when(in_window, last_row_struct())).alias("last_row"),
        F.min(F.when(F.col("value") >= F.col("target"), F.col("ts"))).alias("_hit"))

    # Dense days: level, change, and as of each day the kept-change count and last ``n`` kept
    # changes (a range frame on the running count of kept days).
    levels = fill_daily(daily.where(F.col("n_rows") > 0), k, carry=["last_row", "_hit"])
    w = Window.partitionBy(*k).orderBy("day")
    change = F.col("filled") - F.lag("filled").over(w)
    d = levels.withColumn("change", change).withColumn("_kept", F.coalesce(F.col("change") >= 0, F.lit(False)))
    d = d.withColumn("_idx", F.count(F.when(F.col("_kept"), F.lit(1))).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    recent = Window.partitionBy(*k).orderBy("_idx").rangeBetween(1 - n, 0)
    d = d.withColumn("_arr", F.collect_list(F.when(F.col("_kept"), F.col("change"))).over(recent))
    state = d.select(
        *k, "day",
        F.when(F.col("n_rows") > 0, F.struct(F.col("day").alias("d"), F.col("last_row").alias("r"))).alias("_l"),
        F.when(F.col("mean_value").isNotNull(),
               F.struct(F.col("day").alias("d"),
                        F.struct(F.col("_idx").alias("cnt"), F.col("_arr").alias("arr")).alias("s"))).alias("_k"),
        "_hit")
    events = state.withColumn("_order", F.lit(1))
    if lo < start_ts:
        early = daily.where((F.col("n_rows") == 0) & F.col("_hit").isNotNull()).select(*k, "day", "_hit")
        events = events.unionByName(early.withColumn("_order", F.lit(1)), allowMissingColumns=True)

    # As-of lookup: each cutoff sees the last state strictly before its day and the first hit
    # from its day on.
    cut = t.select(*k, "target", F.explode(F.sequence(F.to_date(F.lit(first_cutoff)), F.to_date(F.lit(last_cutoff)),
                                                      F.expr("INTERVAL 1 DAY"))).alias("day"))
    events = events.unionByName(cut.withColumn("_order", F.lit(0)), allowMissingColumns=True)
    we = Window.partitionBy(*k).orderBy("day", "_order")
    before = we.rowsBetween(Window.unboundedPreceding, 0)
    after = (Window.partitionBy(*k).orderBy(F.col("day").desc(), F.col("_order").desc())
             .rowsBetween(Window.unboundedPreceding, 0))
    at_cut = events.select(
        *k, "day", "_order", "target",
        F.last("_l", True).over(before).alias("_l"),
        F.last("_k", True).over(before).alias("_k"),
        F.last("_hit", True).over(after).alias("reached_ts")).where(F.col("_order") == 0)

    z = F.datediff(F.col("_l.d"), F.col("_k.d"))
    cnt = F.coalesce(F.col("_k.s.cnt"), F.lit(0))
    take = F.lit(n) - F.least(z, F.lit(n))
    tail = F.slice(F.col("_k.s.arr"), -take, take)
    tail_sum = F.aggregate(tail, F.lit(0.0), lambda acc, x: acc + x)
    avg = (F.when(F.col("_k").isNull() | (cnt + z < n), F.lit(None).cast("double"))
           .when(take == 0, F.lit(0.0))
           .otherwise(tail_sum / F.lit(float(n))))
    last_ts, last_value, rate = F.col("_l.r.t"), F.col("_l.r.v"), avg / F.lit(24.0)
    predicted, status = fc.target_decision(last_ts, last_value, rate, F.col("target"), days, tolerance)
    err = (F.unix_micros(predicted.cast("timestamp")) -
           F.unix_micros(F.col("reached_ts").cast("timestamp"))) / F.lit(3_600_000_000.0)
    return at_cut.select(*k, F.col("day").cast("timestamp_ntz").alias("cutoff"), predicted.alias("predicted_ts"),
                         status.alias("status"), "reached_ts", err.alias("error_hours"))


def _ts(value) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(str(value))
