"""Growth estimation and target-time forecasts for many series at once.

The forecast follows one recipe per series:

1. daily levels: dense daily means from a start time on, gaps filled on a straight line;
2. daily change: level minus the previous day's level; decreases and unknown changes dropped;
3. moving average of the kept changes over the last ``window`` kept days;
4. rate per hour: the last moving average divided by 24;
5. anchor: the last raw observation (time and value) from the start time on;
6. projection: ``anchor value + h * rate`` for hours ``h = 0 .. 24 * days - 1``;
7. predicted time: the first hour whose projection reaches the target.

Step 7 is solved in closed form (``h ~ (target - value) / rate``, checking its neighbours with
the projection's own arithmetic) so a forecast costs one row per series, not one per hour.
``hourly_forecast`` still materialises the projection for charts and for testing the shortcut.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from driftcast.operators.series import (daily_levels, daily_stats, fill_daily, join_series, rolling_mean_of,
                                        with_time)

Keys = Sequence[str]

DEFAULT_START = "2016-12-01 00:00:00"
DEFAULT_WINDOW = 7
DEFAULT_DAYS = 30
DEFAULT_TOLERANCE = 1e-6

ALREADY_REACHED = "already_reached"
INSUFFICIENT_HISTORY = "insufficient_history"
PREDICTED = "predicted"
BEYOND_HORIZON = "beyond_horizon"


def changes_from_levels(levels: DataFrame, window: int = DEFAULT_WINDOW, keys: Keys = ("series_id",)) -> DataFrame:
    """Kept day-over-day changes and their moving average, from dense filled daily levels."""
    w = Window.partitionBy(*keys).orderBy("day")
    changed = levels.select(*keys, "day", F.col("filled").alias("level"),
                            (F.col("filled") - F.lag("filled").over(w)).alias("change"))
    kept = changed.where(F.col("change") >= 0)
    return kept.withColumn("change_avg", rolling_mean_of("change", window, w))


def daily_change(polls: DataFrame, start=DEFAULT_START, window: int = DEFAULT_WINDOW,
                 keys: Keys = ("series_id",), ts: str = "ts", value: str = "value") -> DataFrame:
    """Per series and kept day: ``level``, ``change`` and its moving average ``change_avg``.

    ``change`` is the filled level minus the previous day's filled level. Days whose change is
    unknown or negative are dropped (zero stays); a dropped day still serves as the previous
    day of the next one. ``change_avg`` averages the last ``window`` kept rows, so it can span
    more than ``window`` days, and is NULL while fewer than ``window`` kept rows exist.
    """
    return changes_from_levels(daily_levels(polls, keys, ts, value, start=start), window, keys)


def growth_rate(changes: DataFrame, keys: Keys = ("series_id",)) -> DataFrame:
    """Per series: its last kept day and ``rate`` = that day's ``change_avg / 24`` (per hour).

    An aggregate over the daily table (``max_by`` on the day), so it needs no further shuffle.
    """
    return (changes.groupBy(*keys)
            .agg(F.max("day").alias("last_day"), F.max_by("change_avg", "day").alias("_avg"))
            .select(*keys, "last_day", (F.col("_avg") / F.lit(24.0)).alias("rate")))


def forecast_inputs(polls: DataFrame, start=DEFAULT_START, window: int = DEFAULT_WINDOW,
                    keys: Keys = ("series_id",), ts: str = "ts", value: str = "value",
                    tiebreak: str = "poll_id") -> DataFrame:
    """Per series with rows from ``start`` on: anchor ``last_ts``/``last_value`` and ``rate``.

    One pass: the history is scanned and aggregated once per series and day (mean, row count and
    the day's last row), then ``inputs_from_daily`` finishes the forecast inputs.
    """
    return inputs_from_daily(daily_stats(polls, keys, ts, value, start, tiebreak), window, keys)


def inputs_from_daily(daily: DataFrame, window: int = DEFAULT_WINDOW, keys: Keys = ("series_id",)) -> DataFrame:
    """Anchor and rate per series: ``inputs_for_windows`` for one window."""
    return inputs_for_windows(daily, {"rate": window}, keys)


def inputs_for_windows(daily: DataFrame, windows: dict[str, int], keys: Keys = ("series_id",)) -> DataFrame:
    """Anchor and rates per series from per-day stats ``(*keys, day, mean_value, n_rows, last_row)``.

    ``windows`` names a rate column for each length of the moving average.

    The days are filled and differenced, and a single per-series aggregate takes both the anchor
    (the last of the days' last rows) and the rate (the moving average on the last kept day). The
    moving average over kept days is a range frame on a running count of kept days, so dropped
    days stay in place and no second window pass over a filtered table is needed. Every window and
    the final aggregate share one exchange by series.
    """
    levels = fill_daily(daily, keys, carry=["last_row"])
    w = Window.partitionBy(*keys).orderBy("day")
    change = F.col("filled") - F.lag("filled").over(w)
    t = levels.withColumn("change", change).withColumn("_kept", F.coalesce(F.col("change") >= 0, F.lit(False)))
    t = t.withColumn("_idx", F.count(F.when(F.col("_kept"), F.lit(1))).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    kept_change = F.when(F.col("_kept"), F.col("change"))

    def moving(window: int) -> Column:
        frame = Window.partitionBy(*keys).orderBy("_idx").rangeBetween(1 - window, 0)
        mean = F.when(F.count(kept_change).over(frame) == window, F.avg(kept_change).over(frame))
        return F.when(F.col("_kept"), mean)

    t = t.withColumns({f"_avg_{name}": moving(window) for name, window in windows.items()})
    last_kept = F.when(F.col("_kept"), F.col("day"))
    out = t.groupBy(*keys).agg(F.max("last_row").alias("_a"),
                               *[F.max_by(f"_avg_{name}", last_kept).alias(name) for name in windows])
    return out.select(*keys, F.col("_a.t").alias("last_ts"), F.col("_a.v").alias("last_value"),
                      *[(F.col(name) / F.lit(24.0)).alias(name) for name in windows])


def projection(last_value: Column, rate: Column, step: Column) -> Column:
    """Projected level ``step`` hours after the anchor. Step 0 is the anchor even without a rate."""
    return F.when(step == 0, last_value.cast("double")).otherwise(last_value + step * rate)


def hourly_forecast(inputs: DataFrame, days: int = DEFAULT_DAYS, keys: Keys = ("series_id",)) -> DataFrame:
    """``24 * days`` hourly points per series from its anchor: ``(*keys, step, ts, forecast)``.

    Times keep the anchor's minutes and seconds.
    """
    hours = 24 * days
    steps = F.sequence(F.lit(0), F.lit(hours - 1)) if hours > 0 else F.array().cast("array<int>")
    ex = inputs.select(*keys, "last_ts", "last_value", "rate", F.explode(steps).alias("step"))
    return ex.select(*keys, F.col("step").cast("int").alias("step"),
                     (F.col("last_ts") + F.make_dt_interval(F.lit(0), F.col("step"))).alias("ts"),
                     projection(F.col("last_value"), F.col("rate"), F.col("step")).alias("forecast"))


def crossing_step(last_value: Column, rate: Column, target: Column, days: int = DEFAULT_DAYS,
                  tolerance: float = DEFAULT_TOLERANCE) -> Column:
    """Smallest hour ``h`` in ``1 .. 24 * days - 1`` with ``last_value + h * rate >= target - tolerance``.

    NULL when there is none (or the rate is not positive). The estimate from the division is
    checked against the projection's own arithmetic at ``h - 1``, ``h`` and ``h + 1``, so the
    answer is the one a scan of every hour would give.
    """
    horizon = 24 * days - 1
    goal = target - F.lit(tolerance)

    def ok(h: Column) -> Column:
        return (last_value + h * rate) >= goal

    ratio = (goal - last_value) / rate
    usable = (rate > 0) & (ratio <= F.lit(float(horizon + 2)))
    est = F.when(usable, F.ceil(ratio))
    cand = F.greatest(est - 1, F.lit(1))
    h = (F.when(ok(cand), cand)
         .when(ok(cand + 1), cand + 1)
         .when(ok(cand + 2), cand + 2))
    return F.when(usable & (h <= horizon), h)


def predict_target_time(inputs: DataFrame, targets: DataFrame, keys: Keys = ("series_id",),
                        target: str = "target", days: int = DEFAULT_DAYS,
                        tolerance: float = DEFAULT_TOLERANCE, carry: Sequence[str] = ()) -> DataFrame:
    """When each series reaches its target, with the inputs of the prediction and a status.

    ``targets`` has one row per series (keys and target); ``inputs`` comes from
    ``forecast_inputs``; ``targets`` may hold several targets per series, told apart by the
    ``carry`` columns, which are passed through. Status, tested in order: ``already_reached`` (anchor value at or above
    the target; predicted time is the anchor), ``insufficient_history`` (no anchor value or no
    rate), ``predicted`` (first hour reaching the target within the horizon) and
    ``beyond_horizon``. One series never affects another.
    """
    joined = join_series(targets.select(*keys, *carry, F.col(target).alias("target")), inputs, keys, "left")
    predicted, status = target_decision(F.col("last_ts"), F.col("last_value"), F.col("rate"), F.col("target"),
                                        days, tolerance)
    return joined.select(*keys, *carry, "last_ts", "last_value", F.col("target").cast("bigint").alias("target"),
                         "rate", predicted.alias("predicted_ts"), status.alias("status"))


def target_decision(last_ts: Column, last_value: Column, rate: Column, target: Column, days: int = DEFAULT_DAYS,
                    tolerance: float = DEFAULT_TOLERANCE) -> tuple[Column, Column]:
    """``(predicted_ts, status)`` for one anchor, rate and target, as ``predict_target_time`` decides."""
    step = crossing_step(last_value, rate, target, days, tolerance)
    reached = last_value >= target
    status = (F.when(reached, F.lit(ALREADY_REACHED))
              .when(last_value.isNull() | rate.isNull(), F.lit(INSUFFICIENT_HISTORY))
              .when(step.isNotNull(), F.lit(PREDICTED))
              .otherwise(F.lit(BEYOND_HORIZON)))
    predicted = (F.when(reached, last_ts)
                 .when(last_value.isNotNull() & rate.isNotNull() & step.isNotNull(),
                       last_ts + F.make_dt_interval(F.lit(0), step.cast("int"))))
    return predicted, status


def first_crossing(polls: DataFrame, targets: DataFrame, keys: Keys = ("series_id",), ts: str = "ts",
                   value: str = "value", target: str = "target") -> DataFrame:
    """Per target row: the earliest observed time with value >= target, and the value there.

    The targets are joined to the rows, not the rows to a per-series collection, so the work is
    a filter and one partial aggregate per series.
    """
    t = targets.select(*keys, F.col(target).alias("_target"))
    hits = (join_series(with_time(polls, ts).where(F.col(value).isNotNull()), t, keys)
            .where(F.col(value) >= F.col("_target"))
            .groupBy(*keys)
            .agg(F.min(F.struct(F.col(ts).alias("t"), (-F.col(value)).alias("nv"))).alias("_first")))
    return (join_series(t, hits, keys, "left")
            .select(*keys, F.col("_target").alias(target), F.col("_first.t").alias("first_reached_ts"),
                    (-F.col("_first.nv")).alias("value_at")))


def drift_values(start: Column, step_growth: Column, i: Column) -> Column:
    """``start + i * c``: the i-th value of a drift sequence; ``start`` itself at ``i = 0``."""
    return F.when(i == 0, start.cast("double")).otherwise(start + i * step_growth)


def drift_sequence(df: DataFrame, n: str, start: str, growth: str, id_cols: Sequence[str]) -> DataFrame:
    """Per input row, ``n`` values ``start, start + c, start + 2c, ...`` as rows ``(i, value)``.

    Rows with NULL or non-positive ``n`` or NULL ``start`` give no rows.
    """
    ok = F.col(n).isNotNull() & (F.col(n) > 0) & F.col(start).isNotNull()
    ex = df.where(ok).select(*id_cols, start, growth,
                             F.explode(F.sequence(F.lit(0), F.col(n).cast("int") - 1)).alias("i"))
    return ex.select(*id_cols, F.col("i").cast("int").alias("i"),
                     drift_values(F.col(start), F.col(growth), F.col("i")).alias("value"))
