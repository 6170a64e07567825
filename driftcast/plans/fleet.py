"""Fleet-wide forecast and monitoring jobs: scheduled forecast runs, milestones, summaries,
rankings, staleness, monthly growth, data health and lateness."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from driftcast.functions import dates as fd
from driftcast.operators import forecast as fc
from driftcast.operators import odds
from driftcast.operators.backtest import backtest
from driftcast.operators import quality as qa
from driftcast.operators import series as sr
from driftcast.operators.relational import global_ordinal
from driftcast.operators.sequential import lookback_window
from driftcast.plans.forecast import KEYS, daily_change, forecast_inputs, growth_rate, polls, time_to_target, tracked
from driftcast.session import new_work_dir
from driftcast.sources import sinks

MILESTONE_FACTORS = (0.5, 0.75, 1.0, 1.25, 1.5)


def run_forecast_job(spark: SparkSession, base: str, predictions_path: str, run_time: dt.datetime | None = None,
                     start: str = fc.DEFAULT_START, window: int = fc.DEFAULT_WINDOW, days: int = fc.DEFAULT_DAYS,
                     tolerance: float = fc.DEFAULT_TOLERANCE) -> DataFrame:
    """Predict every tracked series and append the predictions to the log at ``predictions_path``.

    Ids continue after the largest id already logged; earlier rows are never rewritten. Returns
    the rows this run appended, read back from the log.
    """
    run_time = run_time or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    pred = time_to_target(spark, base, start, window, days, tolerance)
    last_id = sinks.max_id(spark, predictions_path, "prediction_id")
    numbered = global_ordinal(pred, [F.col("series_id").asc()], "_ord")
    rows = numbered.select((F.lit(last_id + 1) + F.col("_ord")).cast("bigint").alias("prediction_id"),
                           F.lit(run_time).cast("timestamp_ntz").alias("updated"),
                           "series_id", "predicted_ts", "status")
    sinks.append_table(rows, predictions_path)
    return spark.read.parquet(predictions_path).where(F.col("prediction_id") > last_id)


def forecast_job(spark: SparkSession, base: str) -> DataFrame:
    """Scheduled forecast run into a fresh predictions log under the shared work folder."""
    return run_forecast_job(spark, base, new_work_dir(spark, "predictions") + "/predictions")


def milestone_forecast(spark: SparkSession, base: str, factors=MILESTONE_FACTORS, days: int = fc.DEFAULT_DAYS,
                       start: str = fc.DEFAULT_START, window: int = fc.DEFAULT_WINDOW,
                       tolerance: float = fc.DEFAULT_TOLERANCE) -> DataFrame:
    """Predicted times for milestones ``floor(factor * target)`` by the flagship's projection."""
    t = tracked(spark, base).select(*KEYS, "target", F.explode(F.array(*[F.lit(float(f)) for f in factors]))
                                    .alias("factor"))
    t = t.withColumn("milestone", F.floor(F.col("factor") * F.col("target")).cast("bigint"))
    out = fc.predict_target_time(forecast_inputs(spark, base, start, window), t, KEYS, "milestone", days,
                                 tolerance, carry=["factor"])
    return out.select(*KEYS, "factor", F.col("target").alias("milestone"), "rate", "predicted_ts", "status")


def fleet_forecast_summary(spark: SparkSession, base: str) -> DataFrame:
    """How many series fall in each forecast status, with the earliest and latest predicted times."""
    return (time_to_target(spark, base).groupBy("status")
            .agg(F.count(F.lit(1)).alias("series_count"), F.min("predicted_ts").alias("earliest"),
                 F.max("predicted_ts").alias("latest")))


def top_growing_series(spark: SparkSession, base: str, k: int = 20) -> DataFrame:
    """The ``k`` series with the fastest recent hourly growth (ties by series id).

    ``orderBy(...).limit(k)`` plans as a per-partition top-k merged once, so only ``k`` rows per
    partition move; the final rank is numbered over those ``k`` rows.
    """
    top = (growth_rate(spark, base).where(F.col("rate").isNotNull())
           .orderBy(F.col("rate").desc(), F.col("series_id").asc()).limit(k))
    w = Window.orderBy(F.col("rate").desc(), F.col("series_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "series_id", "rate")


def stale_series(spark: SparkSession, base: str, limit_hours: float = 48.0) -> DataFrame:
    """Series whose latest observation lags the newest observation of any series by > ``limit_hours``."""
    p = polls(spark, base)
    newest = p.select(F.max("ts")).scalar()
    last = p.groupBy(*KEYS).agg(F.max("ts").alias("last_ts"))
    behind = (F.unix_micros(newest.cast("timestamp")) - F.unix_micros(F.col("last_ts").cast("timestamp"))) \
        / F.lit(3_600_000_000.0)
    out = tracked(spark, base).select(*KEYS).join(last, KEYS, "left").withColumn("hours_behind", behind)
    stale = F.when(F.col("last_ts").isNull(), F.lit(True)).otherwise(F.col("hours_behind") > limit_hours)
    return out.select(*KEYS, "last_ts", "hours_behind", stale.alias("stale"))


def monthly_growth(spark: SparkSession, base: str) -> DataFrame:
    """Per series and month with data: closing count and growth since the previous month with data."""
    rows = sr.with_time(polls(spark, base)).where(F.col("value").isNotNull())
    month = F.trunc(F.col("ts"), "month")
    closing = rows.groupBy(*KEYS, month.alias("month_first")).agg(
        F.max(F.struct("ts", "value", "poll_id")).alias("_last"))
    w = Window.partitionBy(*KEYS).orderBy("month_first")
    prev_first = F.lag("month_first").over(w)
    prev_end = F.lag("_last.value").over(w)
    return closing.select(
        *KEYS, "month_first", F.last_day("month_first").alias("month_last"),
        F.col("_last.value").alias("end_value"),
        (F.col("_last.value") - prev_end).alias("growth"),
        fd.month_diff(prev_first, F.col("month_first")).alias("months_since"))


def series_health(spark: SparkSession, base: str) -> DataFrame:
    """Data-quality summary of each tracked series' snapshot history."""
    return qa.series_health(polls(spark, base), tracked(spark, base), KEYS)


def late_poll_report(spark: SparkSession, base: str, threshold_s: int = 3600) -> DataFrame:
    """Late arrivals per series and observation day, to size streaming lateness allowances."""
    return qa.late_arrivals(polls(spark, base), threshold_s, KEYS)


def approx_change_quantiles(spark: SparkSession, base: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of each series' daily change (mergeable sketches)."""
    dc = daily_change(spark, base)
    q = F.percentile_approx("change", [0.5, 0.9], accuracy)
    return dc.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        *KEYS, "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


BACKTEST_FIRST = "2017-04-01"
BACKTEST_LAST = "2017-06-30"


def backtest_forecast(spark: SparkSession, base: str, first_cutoff: str = BACKTEST_FIRST,
                      last_cutoff: str = BACKTEST_LAST) -> DataFrame:
    """The flagship forecast replayed at every midnight cutoff, against when the target was reached."""
    return backtest(polls(spark, base), tracked(spark, base), first_cutoff, last_cutoff)


def poll_gap_report(spark: SparkSession, base: str, min_gap_hours: float = 24.0) -> DataFrame:
    """Per series, every gap between consecutive observations longer than ``min_gap_hours``.

    Consecutive means adjacent in series order (time, then value, then poll id) over rows with a
    time; repeated observations are zero-length gaps. Rows: ``series_id, gap_start`` (time of the
    earlier observation), ``gap_end`` and ``gap_hours``. Gaps decide where interpolation fills in
    and how much the daily change can be trusted. The previous row comes from a skew-safe
    lookback window, so a series holding most of the rows does not land in one task.
    """
    rows = sr.with_time(polls(spark, base)).select("poll_id", "series_id", "ts", "value")
    prev = lookback_window(rows, KEYS, sr.series_order(), 1, lambda w: {"gap_start": F.lag("ts").over(w)})
    hours = (F.unix_micros(F.col("ts").cast("timestamp")) - F.unix_micros(F.col("gap_start").cast("timestamp"))) \
        / F.lit(3_600_000_000.0)
    return (prev.where(F.col("gap_start").isNotNull())
            .select("series_id", "gap_start", F.col("ts").alias("gap_end"), hours.alias("gap_hours"))
            .where(F.col("gap_hours") > min_gap_hours))


def forecast_stability(spark: SparkSession, base: str, first_cutoff: str = BACKTEST_FIRST,
                       last_cutoff: str = BACKTEST_LAST) -> DataFrame:
    """Per series, how steady and how accurate its forecast was over the backtest cutoffs.

    ``predicted_cutoffs``: cutoffs with a predicted time; ``mean_shift_hours`` and
    ``max_shift_hours``: absolute move of the predicted time between consecutive such cutoffs;
    ``mean_abs_error_hours``: mean absolute error where the target was reached later. A forecast
    that jumps by days from one day to the next is not worth publishing even when it is right
    on average. The per-series window runs over at most one row per cutoff.
    """
    bt = backtest_forecast(spark, base, first_cutoff, last_cutoff).where(F.col("predicted_ts").isNotNull())
    w = Window.partitionBy("series_id").orderBy("cutoff")
    shift = F.abs(F.unix_micros(F.col("predicted_ts").cast("timestamp")) -
                  F.unix_micros(F.lag("predicted_ts").over(w).cast("timestamp"))) / F.lit(3_600_000_000.0)
    return (bt.withColumn("_shift", shift).groupBy("series_id")
            .agg(F.count(F.lit(1)).alias("predicted_cutoffs"), F.avg("_shift").alias("mean_shift_hours"),
                 F.max("_shift").alias("max_shift_hours"), F.avg(F.abs("error_hours")).alias("mean_abs_error_hours")))


def fleet_totals(poll_df: DataFrame, start: str = fc.DEFAULT_START) -> DataFrame:
    """``ts, value``: the sum of all series' latest values at the end of every day from ``start`` on.

    Each series' last value per day becomes a change against its previous one; the changes are summed by
    day and added up, so no table of series times days is made and only one row per day meets in one task.
    """
    first = F.to_date(F.lit(start))
    rows = poll_df.where(F.col("ts").isNotNull())
    last = (rows.where(F.col("value").isNotNull()).groupBy(*KEYS, F.to_date("ts").alias("day"))
            .agg(F.max_by("value", F.struct("ts", "value")).alias("value")))
    before = F.coalesce(F.lag("value").over(Window.partitionBy(*KEYS).orderBy("day")), F.lit(0))
    changes = (last.select(F.greatest("day", first).alias("day"), (F.col("value") - before).alias("change"))
               .groupBy("day").agg(F.sum("change").alias("change")))
    span = rows.agg(F.max(F.to_date("ts")).alias("_last")).where(F.col("_last") >= first)
    days = span.select(F.explode(F.sequence(first, F.col("_last"))).alias("day"))
    total = F.sum(F.coalesce("change", F.lit(0))).over(Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0))
    return days.join(changes, "day", "left").select(F.col("day").cast("timestamp_ntz").alias("ts"), total.cast("bigint").alias("value"))


def fleet_total_forecast(spark: SparkSession, base: str, growth_percent: str = "2") -> DataFrame:
    """When the total count over all series will have grown by ``growth_percent``: one row."""
    inputs = fc.forecast_inputs(fleet_totals(polls(spark, base)), keys=[], tiebreak="value")
    factor = 1 + Decimal(growth_percent) / 100
    goal = F.ceil(F.col("last_value").cast("decimal(20,0)") * F.lit(factor)).cast("bigint")
    known = inputs.withColumn("target", goal)
    predicted, status = fc.target_decision(F.col("last_ts"), F.col("last_value"), F.col("rate"), F.col("target"))
    return known.select("last_ts", "last_value", "target", "rate", predicted.alias("predicted_ts"), status.alias("status"))


WINDOW_CHOICES = (7, 14, 30)
WINDOW_CUTOFFS = ("2017-02-01", "2017-03-01", "2017-04-01", "2017-05-01", "2017-06-01")


def window_errors(poll_df: DataFrame, windows: Sequence[int] = WINDOW_CHOICES, cutoffs: Sequence[str] = WINDOW_CUTOFFS,
                  days: int = fc.DEFAULT_DAYS, start: str = fc.DEFAULT_START) -> DataFrame:
    """Per series and moving-average window: how far its past projections were from what was observed.

    At each cutoff (midnight) the projection uses the rows before it and is held against the observations of
    the next ``days`` days. The history is reduced to days once; each cutoff takes the days before it. Columns:
    ``series_id, window, tests, mean_error, best``; ``best`` marks the shortest of the windows whose error is
    smallest (within a millionth).
    """
    at = F.array(*[F.to_date(F.lit(c)) for c in cutoffs])
    daily = sr.daily_stats(poll_df, KEYS, start=start, tiebreak="poll_id")
    seen = daily.withColumn("cutoff", F.explode(F.filter(at, lambda c: F.col("day") < c)))
    rates = {f"rate_{w}": w for w in windows}
    inputs = fc.inputs_for_windows(seen, rates, [*KEYS, "cutoff"]).na.drop(subset=["last_value", *rates])
    tests = poll_df.where(F.col("value").isNotNull() & F.col("ts").isNotNull()).select(*KEYS, "ts", "value").withColumn(
        "cutoff", F.explode(F.filter(at, lambda c: (F.col("ts") >= c.cast("timestamp_ntz")) &
                                     (F.col("ts") < (F.date_add(c, days)).cast("timestamp_ntz")))))
    hours = (F.unix_micros(F.col("ts").cast("timestamp")) - F.unix_micros(F.col("last_ts").cast("timestamp"))) / F.lit(3_600_000_000.0)
    error = lambda rate: F.abs(F.col("last_value") + F.col(rate) * hours - F.col("value"))
    sums = tests.join(inputs, [*KEYS, "cutoff"]).groupBy(*KEYS).agg(
        F.count("*").alias("tests"), F.array(*[F.struct(F.lit(w).alias("window"), F.avg(error(r)).alias("mean_error"))
                                               for r, w in sorted(rates.items(), key=lambda x: x[1])]).alias("errors"))
    good = F.array_min(F.transform("errors", lambda e: e["mean_error"])) * (1 + 1e-6)
    best = F.filter("errors", lambda e: e["mean_error"] <= good)[0]["window"]
    return (sums.select(*KEYS, "tests", best.alias("_best"), F.explode("errors").alias("e"))
            .select(*KEYS, "e.window", "tests", "e.mean_error", (F.col("e.window") == F.col("_best")).alias("best")))


def choose_window(spark: SparkSession, base: str) -> DataFrame:
    """Which moving-average window would have projected each series best over past months."""
    return window_errors(polls(spark, base))


def target_odds(spark: SparkSession, base: str, days: int = fc.DEFAULT_DAYS, pool_size: int = 30, least: int = 7) -> DataFrame:
    """Per tracked series and coming day, the probability that the target is reached by then.

    The daily changes to come are drawn from the series' last ``pool_size`` kept changes; series with fewer
    than ``least`` have no odds.
    """
    recent = F.slice(F.sort_array(F.collect_list(F.struct("day", "change")), asc=False), 1, pool_size)
    pools = daily_change(spark, base).groupBy(*KEYS).agg(recent["change"].alias("pool")).where(F.size("pool") >= least)
    known = (tracked(spark, base).select(*KEYS, "target").join(forecast_inputs(spark, base), KEYS)
             .where(F.col("last_value").isNotNull()).join(pools, KEYS))
    need = F.col("target") - F.col("last_value") - F.lit(fc.DEFAULT_TOLERANCE)
    each = known.select(*KEYS, "last_ts", F.posexplode(odds.target_odds(need, F.col("pool"), days)).alias("at", "odds"))
    ahead = (F.col("at") + 1).cast("int")
    return each.select(*KEYS, ahead.alias("days_ahead"), (F.col("last_ts") + F.make_dt_interval(ahead)).alias("ts"), "odds")
