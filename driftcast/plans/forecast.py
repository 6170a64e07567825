"""Forecast jobs over the stored count history.

Every function takes a session and the folder holding the tables, and returns a lazy
DataFrame. ``count_polls`` is the append-only history of observed totals and
``tracked_series`` the list of series with their targets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftcast.operators import forecast as fc
from driftcast.operators import series as sr
from driftcast.sources.tables import read_table

KEYS = ["series_id"]


def polls(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "count_polls")


def tracked(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "tracked_series")


def resample_daily(spark: SparkSession, base: str) -> DataFrame:
    """Mean observed count for every calendar day of each series, empty days included."""
    return sr.resample(polls(spark, base), "day", KEYS, bucket="day")


def resample_minute(spark: SparkSession, base: str) -> DataFrame:
    """Mean observed count for each minute that holds observations."""
    return sr.resample(polls(spark, base), "minute", KEYS, dense=False, bucket="minute")


def interpolate_linear(spark: SparkSession, base: str) -> DataFrame:
    """Daily means with empty days filled on a straight line between the nearest known days."""
    return sr.daily_levels(polls(spark, base), KEYS).select("series_id", "day", "mean_value", "filled")


def lag_difference(spark: SparkSession, base: str) -> DataFrame:
    """Change of every stored observation from the previous one of its series."""
    p = polls(spark, base).select("poll_id", "series_id", "ts", "value")
    return sr.lag_difference(p, KEYS)


def filter_non_decreasing(spark: SparkSession, base: str) -> DataFrame:
    """Observations whose change from the previous observation is zero or positive."""
    return sr.filter_non_decreasing(lag_difference(spark, base))


def rolling_mean(spark: SparkSession, base: str, n: int = 7) -> DataFrame:
    """Moving average of each series' observed values over the last ``n`` stored rows."""
    p = polls(spark, base).select("poll_id", "series_id", "ts", "value")
    return sr.rolling_mean(p, n, KEYS)


def last_observation(spark: SparkSession, base: str) -> DataFrame:
    """Time and value of each series' last stored observation, and its row count."""
    return sr.last_observation(polls(spark, base), KEYS)


def filter_since(spark: SparkSession, base: str, start: str = fc.DEFAULT_START) -> DataFrame:
    """Snapshot rows observed at or after ``start``."""
    return sr.filter_since(polls(spark, base), start)


def filter_trailing(spark: SparkSession, base: str, days: int = 60) -> DataFrame:
    """Each series' observations from its last ``days`` days."""
    return sr.filter_trailing(polls(spark, base), days, KEYS)


def drop_missing(spark: SparkSession, base: str, subset=("ts", "value"), how: str = "any") -> DataFrame:
    """Snapshot rows without missing values in ``subset``."""
    return sr.drop_missing(polls(spark, base), subset, how)


def mask_below(spark: SparkSession, base: str) -> DataFrame:
    """Observed counts blanked where they are below the series' target."""
    p = polls(spark, base).select("poll_id", "series_id", "ts", "value")
    t = tracked(spark, base).select("series_id", "target")
    j = p.join(t, KEYS, "left")
    return j.select("poll_id", "series_id", "ts", "value", "target",
                    sr.mask_below(F.col("value"), F.col("target")).alias("masked"))


def daily_change(spark: SparkSession, base: str, start: str = fc.DEFAULT_START,
                 window: int = fc.DEFAULT_WINDOW) -> DataFrame:
    """Daily level, kept day-over-day change and its moving average per series."""
    return fc.daily_change(polls(spark, base), start, window, KEYS)


def growth_rate(spark: SparkSession, base: str, start: str = fc.DEFAULT_START,
                window: int = fc.DEFAULT_WINDOW) -> DataFrame:
    """Recent growth per hour of each series."""
    return fc.growth_rate(daily_change(spark, base, start, window), KEYS)


def forecast_inputs(spark: SparkSession, base: str, start: str = fc.DEFAULT_START,
                    window: int = fc.DEFAULT_WINDOW) -> DataFrame:
    return fc.forecast_inputs(polls(spark, base), start, window, KEYS)


def hourly_forecast(spark: SparkSession, base: str, start: str = fc.DEFAULT_START,
                    window: int = fc.DEFAULT_WINDOW, days: int = fc.DEFAULT_DAYS) -> DataFrame:
    """Hourly straight-line projection of each series from its last observation."""
    return fc.hourly_forecast(forecast_inputs(spark, base, start, window), days, KEYS)


def time_to_target(spark: SparkSession, base: str, start: str = fc.DEFAULT_START,
                   window: int = fc.DEFAULT_WINDOW, days: int = fc.DEFAULT_DAYS,
                   tolerance: float = fc.DEFAULT_TOLERANCE) -> DataFrame:
    """When each tracked series is predicted to reach its target, with inputs and status."""
    inputs = forecast_inputs(spark, base, start, window)
    return fc.predict_target_time(inputs, tracked(spark, base), KEYS, "target", days, tolerance)


def first_crossing(spark: SparkSession, base: str) -> DataFrame:
    """First observed time each tracked series reached its target."""
    return fc.first_crossing(polls(spark, base), tracked(spark, base), KEYS)


def align_actual_forecast(spark: SparkSession, base: str, start: str = fc.DEFAULT_START,
                          window: int = fc.DEFAULT_WINDOW, days: int = fc.DEFAULT_DAYS) -> DataFrame:
    """Observed values and the hourly forecast side by side over the union of their times."""
    p = sr.filter_since(sr.with_time(polls(spark, base)), start)
    actual = p.groupBy("series_id", "ts").agg(F.avg("value").alias("actual"))
    hourly = hourly_forecast(spark, base, start, window, days).select("series_id", "ts", "forecast")
    return actual.join(hourly, ["series_id", "ts"], "full").select("series_id", "ts", "actual", "forecast")


def period_mean(spark: SparkSession, base: str, start: str = "2016-01-01 00:00:00",
                window: int = fc.DEFAULT_WINDOW) -> DataFrame:
    """Mean of the daily change's moving average over the report period, per series."""
    dc = daily_change(spark, base, start, window)
    return dc.groupBy("series_id").agg(F.avg("change_avg").alias("period_mean"),
                                       F.avg("change").alias("mean_change"),
                                       F.count(F.lit(1)).alias("n_days"))
