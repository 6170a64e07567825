"""Operators over many time series at once.

A series table has key columns (``keys``, e.g. ``["series_id"]``; ``[]`` for one series), a
time column and a value column. Each stored row is a level (a running total), not an increment.
Order inside a series is: time ascending, value ascending with NULL first, then a unique
tiebreak column, so positional operators are deterministic even when times repeat.

Every operator is a composition of built-in aggregates and window functions. Operators that
reduce to one row per day or minute (resample, daily levels) aggregate map-side before they
shuffle, so even a series holding a large share of the rows arrives at its per-series window as
one row per day. Positional operators over raw rows (lag, rolling mean) use lookback windows over
range partitions (``driftcast.operators.sequential``), so a hot series is split across tasks.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from driftcast.operators.sequential import lookback_window

Keys = Sequence[str]


def join_series(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join per-series tables on their keys. Without keys there is one series, and ``right`` is its one row."""
    return left.join(right, list(keys), how) if keys else left.join(right, F.lit(True), how)


def deal_by_series(df: DataFrame, keys: Keys) -> DataFrame:
    """``df`` with whole series dealt over as many partitions as the session sets for shuffles.

    Adaptive execution merges partitions by their packed size. Rows of a series pack to a few bytes each and
    take many times that while windows sort them, so merged partitions would make one task sort most series.
    """
    if not keys:
        return df
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def _ts_literal(value) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    return F.lit(value).cast("timestamp_ntz")


def series_order(ts: str = "ts", value: str = "value", tiebreak: str | None = "poll_id") -> list[Column]:
    """Sort expressions of the series order: time, value (NULL first), tiebreak."""
    order = [F.col(ts).asc(), F.col(value).asc_nulls_first()]
    if tiebreak:
        order.append(F.col(tiebreak).asc())
    return order


def with_time(df: DataFrame, ts: str = "ts") -> DataFrame:
    """Rows that have a time; rows without one cannot be placed in a series."""
    return df.where(F.col(ts).isNotNull())


def filter_since(df: DataFrame, start, ts: str = "ts") -> DataFrame:
    """Rows observed at or after ``start``; the predicate reaches the parquet scan."""
    return df.where(F.col(ts) >= _ts_literal(start))


def filter_trailing(df: DataFrame, days: int = 60, keys: Keys = ("series_id",), ts: str = "ts",
                    last: DataFrame | None = None) -> DataFrame:
    """Rows within ``days`` days of their own series' latest time (inclusive).

    ``last`` gives the latest times (keys, ``_last_ts``) if they are known already.

    The cut is a per-series aggregate joined back on the keys: one small row per series, so the
    hot series is never gathered into one task.
    """
    rows = with_time(df, ts)
    on = list(keys)
    if not on:
        rows, on = rows.withColumn("_all", F.lit(0)), ["_all"]
    last = last if last is not None else rows.groupBy(*on).agg(F.max(ts).alias("_last_ts"))
    cut = F.col("_last_ts") - F.make_dt_interval(F.lit(days))
    return join_series(rows, last, on).where(F.col(ts) >= cut).select(*df.columns)


def drop_missing(df: DataFrame, subset: Sequence[str] = ("ts", "value"), how: str = "any") -> DataFrame:
    """Drop rows with NULLs in ``subset``: any of them (``how='any'``) or all of them."""
    if how not in ("any", "all"):
        raise ValueError("how must be 'any' or 'all'")
    return df.na.drop(how=how, subset=list(subset))


def mask_below(value: Column, target: Column) -> Column:
    """``value`` where it has reached ``target``, else NULL; rows are kept."""
    return F.when(value >= target, value)


def lag_difference(df: DataFrame, keys: Keys = ("series_id",), ts: str = "ts", value: str = "value",
                   tiebreak: str = "poll_id", name: str = "change") -> DataFrame:
    """Each row's value minus the previous row's value in series order.

    NULL for a series' first row and whenever either value is NULL; the previous row is the
    adjacent one even if its value is NULL. Repeats are separate rows and give 0. Evaluated as a
    lookback window over range partitions, so a hot series is spread over many tasks.
    """
    return lookback_window(with_time(df, ts), keys, series_order(ts, value, tiebreak), 1,
                           lambda w: {name: F.col(value) - F.lag(value).over(w)})


def filter_non_decreasing(df: DataFrame, change: str = "change") -> DataFrame:
    """Keep rows whose change is known and zero or positive; later changes are not recomputed."""
    return df.where(F.col(change) >= 0)


def rolling_mean(df: DataFrame, n: int = 7, keys: Keys = ("series_id",), ts: str = "ts",
                 value: str = "value", tiebreak: str = "poll_id", name: str = "avg_value") -> DataFrame:
    """Mean of ``value`` over each row and the ``n - 1`` rows before it in series order.

    NULL until ``n`` rows exist, and when any of the ``n`` values is NULL. The frame counts
    rows, not time. Evaluated as a lookback window over range partitions (see ``sequential``).
    """
    def mean_of_last(w):
        frame = w.rowsBetween(1 - n, 0)
        full = F.count(F.lit(1)).over(frame) == n
        no_nulls = F.count(value).over(frame) == n
        return {name: F.when(full & no_nulls, F.avg(value).over(frame))}

    return lookback_window(with_time(df, ts), keys, series_order(ts, value, tiebreak), n - 1, mean_of_last)


def rolling_mean_of(col: str, n: int, window) -> Column:
    """Mean of ``col`` over the last ``n`` rows of ``window``; NULL while fewer than ``n`` values."""
    frame = window.rowsBetween(1 - n, 0)
    return F.when(F.count(col).over(frame) == n, F.avg(col).over(frame))


def last_observation(df: DataFrame, keys: Keys = ("series_id",), ts: str = "ts", value: str = "value",
                     tiebreak: str = "poll_id") -> DataFrame:
    """Time and value of each series' last row in series order, plus its row count.

    An aggregate, not a window: the maximum of ``(ts, has value, value, tiebreak)`` combines
    map-side, so the shuffle carries one row per series and task. Among rows sharing the latest
    time the value is the largest non-NULL one, NULL only if all are NULL.
    """
    order = F.struct(F.col(ts).alias("t"), F.col(value).isNotNull().alias("h"),
                     F.col(value).alias("v"), F.col(tiebreak).alias("k"))
    return (with_time(df, ts).groupBy(*keys)
            .agg(F.max(order).alias("_last"), F.count(F.lit(1)).alias("n_rows"))
            .select(*keys, F.col("_last.t").alias("last_ts"), F.col("_last.v").alias("last_value"),
                    "n_rows"))


def minute_of(ts: Column) -> Column:
    """Start of the minute holding ``ts``, as a timestamp without zone."""
    return F.date_trunc("minute", ts).cast("timestamp_ntz")


def resample(df: DataFrame, unit: str = "day", keys: Keys = ("series_id",), ts: str = "ts",
             value: str = "value", dense: bool = True, bucket: str | None = None) -> DataFrame:
    """Mean value and row count per series and day (or minute).

    Buckets are closed on the left and labelled by their start. Each stored row counts once in
    the mean even when it repeats another. With ``dense`` every bucket between a series' first
    and last one appears, empty buckets with a NULL mean and 0 rows: gaps are filled by
    exploding the distance to the next bucket (``lead``), which needs no calendar join.
    """
    if unit not in ("day", "minute"):
        raise ValueError("unit must be 'day' or 'minute'")
    bucket = bucket or unit
    key = F.to_date(ts) if unit == "day" else minute_of(F.col(ts))
    agg = (with_time(df, ts).groupBy(*keys, key.alias(bucket))
           .agg(F.avg(value).alias("mean_value"), F.count(F.lit(1)).alias("n_rows")))
    if not dense:
        return agg
    w = Window.partitionBy(*keys).orderBy(bucket)
    agg = agg.withColumn("_next", F.lead(bucket).over(w))
    nxt = F.col("_next")
    if unit == "day":
        steps = F.when(nxt.isNull(), F.array(F.lit(0))).otherwise(
            F.sequence(F.lit(0), F.datediff(nxt, F.col(bucket)) - 1))
    else:
        gap = (F.unix_micros(nxt.cast("timestamp")) - F.unix_micros(F.col(bucket).cast("timestamp"))) \
            / F.lit(60_000_000)
        steps = F.when(nxt.isNull(), F.array(F.lit(0))).otherwise(
            F.sequence(F.lit(0), gap.cast("int") - 1))
    exploded = agg.withColumn("_k", F.explode(steps))
    if unit == "day":
        at = F.date_add(F.col(bucket), F.col("_k"))
    else:
        at = F.col(bucket) + F.make_dt_interval(F.lit(0), F.lit(0), F.col("_k"))
    first = F.col("_k") == 0
    return exploded.select(
        *keys, at.alias(bucket),
        F.when(first, F.col("mean_value")).alias("mean_value"),
        F.when(first, F.col("n_rows")).otherwise(F.lit(0)).cast("bigint").alias("n_rows"))


def last_row_struct(ts: str = "ts", value: str = "value", tiebreak: str = "poll_id") -> Column:
    """A struct ordered like the series order: its maximum is the last row (time, then a known
    value over NULL, then the value, then the tiebreak)."""
    return F.struct(F.col(ts).alias("t"), F.col(value).isNotNull().alias("h"),
                    F.col(value).alias("v"), F.col(tiebreak).alias("k"))


def daily_stats(df: DataFrame, keys: Keys = ("series_id",), ts: str = "ts", value: str = "value",
                start=None, tiebreak: str | None = None) -> DataFrame:
    """Per series and day with rows: mean value, row count and (with ``tiebreak``) the day's last row.

    One aggregate, combined map-side before the shuffle on ``(keys, day)``.
    """
    rows = with_time(df, ts)
    if start is not None:
        rows = filter_since(rows, start, ts)
    aggs = [F.avg(value).alias("mean_value"), F.count(F.lit(1)).alias("n_rows")]
    if tiebreak:
        aggs.append(F.max(last_row_struct(ts, value, tiebreak)).alias("last_row"))
    return rows.groupBy(*keys, F.to_date(ts).alias("day")).agg(*aggs)


def fill_daily(daily: DataFrame, keys: Keys = ("series_id",), carry: Sequence[str] = ()) -> DataFrame:
    """Dense days with gaps filled on a straight line, from sparse per-day means.

    Input: ``(*keys, day, mean_value, n_rows)`` for days with rows. Output:
    ``(*keys, day, mean_value, n_rows, filled)`` for every day from each series' first to last;
    ``carry`` columns are kept on days with rows and NULL on filled-in days.
    Days between two known days get ``v0 + (v1 - v0) * (day - d0) / (d1 - d0)``; days before a
    series' first known day stay NULL, days after its last known day repeat it. A day holding only
    NULL values is a gap. The neighbours are found on the sparse rows (``last``/``first`` ignoring
    NULLs) and carried into the exploded gap days, so all windows share one exchange by series.
    """
    w = Window.partitionBy(*keys).orderBy("day")
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    # The next known day, as a running frame over the reversed order: frames that run to the
    # partition's end are recomputed for every row, running frames are not.
    after = Window.partitionBy(*keys).orderBy(F.col("day").desc()).rowsBetween(Window.unboundedPreceding, -1)
    known = F.col("mean_value").isNotNull()
    daily = deal_by_series(daily, keys).select(
        *keys, "day", "mean_value", "n_rows", *carry,
        F.lead("day").over(w).alias("_next"),
        F.last(F.when(known, F.col("day")), True).over(upto).alias("_d0"),
        F.last(F.when(known, F.col("mean_value")), True).over(upto).alias("_v0"),
        F.last(F.when(known, F.col("day")), True).over(after).alias("_d1"),
        F.last(F.when(known, F.col("mean_value")), True).over(after).alias("_v1"))
    steps = F.when(F.col("_next").isNull(), F.array(F.lit(0))).otherwise(
        F.sequence(F.lit(0), F.datediff(F.col("_next"), F.col("day")) - 1))
    ex = daily.withColumn("_k", F.explode(steps))
    day = F.date_add(F.col("day"), F.col("_k"))
    mean = F.when(F.col("_k") == 0, F.col("mean_value"))
    span = F.datediff(F.col("_d1"), F.col("_d0")).cast("double")
    offset = F.datediff(day, F.col("_d0")).cast("double")
    between = F.col("_v0") + (F.col("_v1") - F.col("_v0")) * offset / span
    filled = (F.when(mean.isNotNull(), mean)
              .when(F.col("_d0").isNotNull() & F.col("_d1").isNotNull(), between)
              .when(F.col("_d0").isNotNull(), F.col("_v0")))
    return ex.select(*keys, day.alias("day"), mean.alias("mean_value"),
                     F.when(F.col("_k") == 0, F.col("n_rows")).otherwise(F.lit(0)).cast("bigint").alias("n_rows"),
                     filled.alias("filled"), *[F.when(F.col("_k") == 0, F.col(c)).alias(c) for c in carry])


def daily_levels(df: DataFrame, keys: Keys = ("series_id",), ts: str = "ts", value: str = "value",
                 start=None) -> DataFrame:
    """Dense daily means with gaps filled on a straight line: ``daily_stats`` then ``fill_daily``.

    Output: ``(*keys, day, mean_value, n_rows, filled)``.
    """
    return fill_daily(daily_stats(df, keys, ts, value, start), keys)


def interpolate_linear(df: DataFrame, keys: Keys = ("series_id",), order: str = "day",
                       value: str = "mean_value", name: str = "filled") -> DataFrame:
    """Fill NULLs of ``value`` by row position between the nearest known rows.

    Leading NULLs stay NULL, trailing NULLs repeat the last known value, known values are
    unchanged. Rows are assumed evenly spaced (e.g. dense days), so position is distance.
    """
    w = Window.partitionBy(*keys).orderBy(order)
    pos = F.row_number().over(w)
    tmp = df.withColumn("_pos", pos)
    w = Window.partitionBy(*keys).orderBy("_pos")
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    after = Window.partitionBy(*keys).orderBy(F.col("_pos").desc()).rowsBetween(Window.unboundedPreceding, 0)
    known = F.col(value).isNotNull()
    p0 = F.last(F.when(known, F.col("_pos")), True).over(upto)
    v0 = F.last(F.when(known, F.col(value)), True).over(upto)
    p1 = F.last(F.when(known, F.col("_pos")), True).over(after)
    v1 = F.last(F.when(known, F.col(value)), True).over(after)
    tmp = tmp.select("*", p0.alias("_p0"), v0.alias("_v0"), p1.alias("_p1"), v1.alias("_v1"))
    between = F.col("_v0") + (F.col("_v1") - F.col("_v0")) * (F.col("_pos") - F.col("_p0")).cast("double") \
        / (F.col("_p1") - F.col("_p0")).cast("double")
    filled = (F.when(known, F.col(value))
              .when(F.col("_p0").isNotNull() & F.col("_p1").isNotNull(), between)
              .when(F.col("_p0").isNotNull(), F.col("_v0")))
    return tmp.withColumn(name, filled).drop("_pos", "_p0", "_v0", "_p1", "_v1")
