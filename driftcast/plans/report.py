"""Report jobs: the tables behind the forecast, daily-change and history charts.

The overlay is kept sparse: minute means only where a minute holds observations, and one
forecast point a day from the latest minute to the predicted time. The dense minute grid is a
separate, opt-in query (``reindex_to_grid``), because it is mostly empty rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from driftcast.functions import dates as fd
from driftcast.operators import forecast as fc
from driftcast.operators import generators as gen
from driftcast.operators import series as sr
from driftcast.plans.forecast import KEYS, polls, time_to_target, tracked
from driftcast.session import reliable_checkpoint

REPORT_START = "2016-01-01 00:00:00"
TRAILING_DAYS = 60
PAD_DAYS = 15
_DAY_US = 86_400_000_000


def overlay_inputs(spark: SparkSession, base: str, trailing_days: int = TRAILING_DAYS) -> tuple[DataFrame, DataFrame]:
    """Minute means of each series' trailing window, and per series ``(m0, a, target, predicted_ts, D)``.

    ``m0`` is the minute of the last kept row, ``a`` the mean of that minute and ``D`` the whole
    days from ``m0`` to the predicted time.
    """
    recent = sr.filter_trailing(polls(spark, base), trailing_days, KEYS)
    minutes = sr.resample(recent, "minute", KEYS, dense=False, bucket="minute")
    last_minute = minutes.groupBy(*KEYS).agg(F.max_by(F.struct("minute", "mean_value"), "minute").alias("_l"))
    pred = time_to_target(spark, base).select(*KEYS, "target", "predicted_ts")
    span = F.unix_micros(F.col("predicted_ts").cast("timestamp")) - F.unix_micros(F.col("m0").cast("timestamp"))
    heads = (last_minute.select(*KEYS, F.col("_l.minute").alias("m0"), F.col("_l.mean_value").alias("a"))
             .join(pred, KEYS, "inner")
             .withColumn("D", F.floor(span / F.lit(_DAY_US)).cast("int")))
    return minutes, heads


def forecast_overlay(spark: SparkSession, base: str, trailing_days: int = TRAILING_DAYS) -> DataFrame:
    """Recent minute means beside a daily straight ramp from the latest mean to the target.

    One pass over the trailing minutes: a window over each series' minute rows (at most one row
    per minute of the trailing window, however many observations) finds the latest minute, and
    that minute's row is exploded into the ramp's daily points. Actual and forecast meet only at
    the latest minute, so no join of the two sides is needed.
    """
    return overlay(sr.filter_trailing(polls(spark, base), trailing_days, KEYS), time_to_target(spark, base))


def overlay(recent: DataFrame, predictions: DataFrame) -> DataFrame:
    """The overlay of recent observations and the ramps to the predicted times."""
    minutes = sr.resample(recent, "minute", KEYS, dense=False, bucket="minute")
    w = Window.partitionBy(*KEYS)
    latest = sr.deal_by_series(minutes, KEYS).withColumn("_m0", F.max("minute").over(w))
    pred = predictions.where(F.col("predicted_ts").isNotNull()).select(*KEYS, "target", "predicted_ts")
    rows = latest.join(pred, KEYS, "left")
    span = F.unix_micros(F.col("predicted_ts").cast("timestamp")) - F.unix_micros(F.col("minute").cast("timestamp"))
    head = (F.col("minute") == F.col("_m0")) & F.col("predicted_ts").isNotNull() & F.col("mean_value").isNotNull()
    rows = rows.withColumn("_span", F.when(head, F.floor(span / F.lit(_DAY_US)).cast("int")))
    steps = F.when(F.col("_span").isNotNull(), F.sequence(F.lit(0), F.col("_span"))).otherwise(F.array(F.lit(0)))
    ex = rows.withColumn("_step", F.explode(steps))
    actual = F.when(F.col("_step") == 0, F.col("mean_value"))
    forecast = F.when(F.col("_span").isNotNull(), gen.ramp_value(F.col("mean_value"), F.col("target"), F.col("_step"), F.col("_span")))
    out = ex.select(*KEYS, (F.col("minute") + F.make_dt_interval(F.col("_step"))).alias("ts"),
                    actual.alias("actual"), forecast.alias("forecast"))
    return out.where(F.col("actual").isNotNull() | F.col("forecast").isNotNull())


def linear_ramp(spark: SparkSession, base: str) -> DataFrame:
    """Evenly spaced values from each predicted series' latest minute mean to its target."""
    _, heads = overlay_inputs(spark, base)
    return gen.linear_ramp(heads.where(F.col("predicted_ts").isNotNull()), "a", "target", "D", KEYS)


def time_grid(spark: SparkSession, base: str, step_minutes: int = 1, pad_days: int = PAD_DAYS) -> DataFrame:
    """Minute grid from each predicted series' latest observed minute to its predicted time + pad."""
    last = sr.with_time(polls(spark, base)).groupBy(*KEYS).agg(sr.minute_of(F.max("ts")).alias("m0"))
    pred = time_to_target(spark, base).where(F.col("predicted_ts").isNotNull()).select(*KEYS, "predicted_ts")
    ends = last.join(pred, KEYS, "inner").withColumn(
        "_end", F.col("predicted_ts") + F.make_dt_interval(F.lit(pad_days)))
    return gen.time_grid(ends, "m0", "_end", step_minutes, KEYS)


def reindex_to_grid(spark: SparkSession, base: str, trailing_days: int = TRAILING_DAYS) -> DataFrame:
    """Trailing-window minute means on a dense minute grid, empty minutes kept as NULL."""
    recent = sr.filter_trailing(polls(spark, base), trailing_days, KEYS)
    return sr.resample(recent, "minute", KEYS, dense=True, bucket="minute").select(*KEYS, "minute", "mean_value")


def format_prediction(spark: SparkSession, base: str) -> DataFrame:
    """Each predicted time as a long English label and as a plain numeric time stamp."""
    pred = time_to_target(spark, base).where(F.col("predicted_ts").isNotNull())
    return pred.select(*KEYS, "predicted_ts", fd.long_label(F.col("predicted_ts")).alias("long_text"),
                       fd.numeric_label(F.col("predicted_ts")).alias("numeric_text"))


def report_tables(spark: SparkSession, base: str, window: int = fc.DEFAULT_WINDOW) -> DataFrame:
    """One long table per series: ``(series_id, panel, metric, ts, value)`` for the three charts.

    ``history``: every observation; ``daily``: level, change and moving average at each kept
    day's midnight and the period mean at the last kept day; ``forecast``: the overlay's actual
    and forecast points. Rows with a NULL value are left out.

    The history is read three times: for the history panel, for the trailing minutes, and once for a table of
    days that serves the daily panel, the forecast and the trailing cut. That table has a row per series and
    day, and is written once.
    """
    days = reliable_checkpoint(sr.daily_stats(polls(spark, base), KEYS, tiebreak="poll_id"))
    since = lambda start: days.where(F.col("day") >= F.to_date(F.lit(start)))
    hist = sr.with_time(polls(spark, base)).select(
        *KEYS, F.lit("history").alias("panel"), F.lit("value").alias("metric"), "ts",
        F.col("value").cast("double").alias("value"))
    daily = fc.changes_from_levels(sr.fill_daily(since(REPORT_START), KEYS), window, KEYS)
    day_ts = F.col("day").cast("timestamp_ntz")
    daily_long = daily.select(*KEYS, F.lit("daily").alias("panel"), day_ts.alias("ts"),
                              F.explode(F.array(
                                  F.struct(F.lit("level").alias("metric"), F.col("level").alias("value")),
                                  F.struct(F.lit("change").alias("metric"), F.col("change").alias("value")),
                                  F.struct(F.lit("change_avg").alias("metric"), F.col("change_avg").alias("value")),
                              )).alias("_m")).select(*KEYS, "panel", F.col("_m.metric").alias("metric"), "ts",
                                                     F.col("_m.value").alias("value"))
    pm = daily.groupBy(*KEYS).agg(F.max("day").alias("day"), F.avg("change_avg").alias("value")).select(
        *KEYS, F.lit("daily").alias("panel"), F.lit("period_mean").alias("metric"),
        F.col("day").cast("timestamp_ntz").alias("ts"), "value")
    last = days.groupBy(*KEYS).agg(F.max("last_row.t").alias("_last_ts"))
    predictions = fc.predict_target_time(fc.inputs_from_daily(since(fc.DEFAULT_START), keys=KEYS), tracked(spark, base), KEYS)
    ov = overlay(sr.filter_trailing(polls(spark, base), TRAILING_DAYS, KEYS, last=last), predictions)
    ov_long = ov.select(*KEYS, F.lit("forecast").alias("panel"), "ts", F.explode(F.array(
        F.struct(F.lit("actual").alias("metric"), F.col("actual").alias("value")),
        F.struct(F.lit("forecast").alias("metric"), F.col("forecast").alias("value")),
    )).alias("_m")).select(*KEYS, "panel", F.col("_m.metric").alias("metric"), "ts", F.col("_m.value").alias("value"))
    out = hist.unionByName(daily_long).unionByName(pm).unionByName(ov_long)
    return out.where(F.col("value").isNotNull())
