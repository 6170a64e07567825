"""Data-quality checks over the snapshot history.

Each check is a grouped aggregate or a join with a per-series aggregate, so it scales with the
data and never gathers a series into one task unless a positional window is inherent in the
check (the dip count compares each row with the one before it).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from driftcast.operators import series as sr
from driftcast.operators.relational import dedup_rows, zero_if_null

OK = "ok"
NULL_TS = "null_ts"
NULL_VALUE = "null_value"
UNKNOWN_SERIES = "unknown_series"
REPEAT = "repeat"


def poll_reasons(polls: DataFrame, known: DataFrame, keys: Sequence[str] = ("series_id",)) -> DataFrame:
    """Each row's quality verdict, the first that applies: ``null_ts``, ``null_value``,
    ``unknown_series``, ``repeat`` (an earlier ``poll_id`` has the same series, time, value and
    origin) or ``ok``.

    Repeats are found with a window over the full content key (groups of copies are tiny, and
    the key includes the time, so a hot series is spread); the series check is a join with the
    distinct known series, which adaptive execution broadcasts when it is small.
    """
    content = [*keys, "ts", "value", "origin"]
    first = F.min("poll_id").over(Window.partitionBy(*content))
    tagged = polls.withColumn("_first", first)
    marked = tagged.join(known.select(*keys).distinct().withColumn("_known", F.lit(True)), list(keys), "left")
    reason = (F.when(F.col("ts").isNull(), F.lit(NULL_TS))
              .when(F.col("value").isNull(), F.lit(NULL_VALUE))
              .when(F.col("_known").isNull(), F.lit(UNKNOWN_SERIES))
              .when(F.col("poll_id") != F.col("_first"), F.lit(REPEAT))
              .otherwise(F.lit(OK)))
    return marked.withColumn("reason", reason).drop("_first", "_known")


def dedup_observations(polls: DataFrame, keys: Sequence[str] = ("series_id",)) -> DataFrame:
    """Rows with a time, one per ``(keys, ts, value)`` (NULL value equal to NULL): the smallest
    ``poll_id``, unchanged. Idempotent; series never merge."""
    return dedup_rows(sr.with_time(polls), [*keys, "ts", "value"], "first", "poll_id")


def series_health(polls: DataFrame, tracked: DataFrame, keys: Sequence[str] = ("series_id",),
                  late_after_hours: int = 1) -> DataFrame:
    """Per tracked series: rows, NULL fields, repeats, dips, empty days, late rows and time span."""
    k = list(keys)
    basic = polls.groupBy(*k).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("ts").isNull()).alias("null_ts"),
        F.count_if(F.col("value").isNull()).alias("null_value"),
        F.count_if(F.col("ts").isNotNull() & (F.col("updated") > F.col("ts") + F.make_dt_interval(
            F.lit(0), F.lit(late_after_hours)))).alias("late_rows"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    timed = sr.with_time(polls)
    groups = timed.groupBy(*k, "ts", "value").agg(F.count(F.lit(1)).alias("_n"))
    repeats = groups.groupBy(*k).agg((F.sum("_n") - F.count(F.lit(1))).alias("repeats"))
    dips = sr.lag_difference(polls.select(*k, "poll_id", "ts", "value"), k).groupBy(*k).agg(
        F.count_if(F.col("change") < 0).alias("decreases"))
    empty = sr.resample(polls, "day", k, bucket="day").groupBy(*k).agg(
        F.count_if(F.col("n_rows") == 0).alias("empty_days"))
    out = tracked.select(*k)
    for part in (basic, repeats, dips, empty):
        out = out.join(part, k, "left")
    return out.select(*k, zero_if_null("rows"), zero_if_null("null_ts"), zero_if_null("null_value"), zero_if_null("repeats"),
                      zero_if_null("decreases"), zero_if_null("empty_days"), zero_if_null("late_rows"), "first_ts", "last_ts")


def late_arrivals(polls: DataFrame, threshold_s: int = 3600, keys: Sequence[str] = ("series_id",)) -> DataFrame:
    """Per series and observation day: rows, late rows, the longest delay and archive rows.

    The delay is ``updated - ts`` in whole seconds, rounded down.
    """
    delay = F.floor((F.unix_micros(F.col("updated").cast("timestamp")) -
                     F.unix_micros(F.col("ts").cast("timestamp"))) / F.lit(1_000_000)).cast("bigint")
    return (sr.with_time(polls).withColumn("_delay", delay)
            .groupBy(*keys, F.to_date("ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(F.col("_delay") > threshold_s).alias("late_rows"),
                 F.max("_delay").alias("max_delay_s"),
                 F.count_if(F.col("origin") == "archive").alias("archive_rows")))
