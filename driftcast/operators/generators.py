"""Row generators: each input row yields a bounded, computed number of output rows.

Everything is ``explode`` over ``sequence``, guarded so that an empty or reversed range yields
no rows (``sequence(0, -1)`` would otherwise count down, and reversed dates raise).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftcast.functions.dates import month_diff


def _explode_index(n: Column) -> Column:
    """``0 .. n - 1``; nothing when ``n`` is NULL or not positive."""
    return F.explode(F.when(n > 0, F.sequence(F.lit(0), (n - 1).cast("int")))
                     .otherwise(F.array().cast("array<int>")))


def time_grid(df: DataFrame, start: str, end: str, step_minutes: int, id_cols: Sequence[str]) -> DataFrame:
    """Times ``start + i * step`` while ``<= end``, as ``(*id_cols, i, ts)``; ``start`` is not rounded."""
    step_us = step_minutes * 60_000_000
    span = F.unix_micros(F.col(end).cast("timestamp")) - F.unix_micros(F.col(start).cast("timestamp"))
    n = F.when(F.col(end) >= F.col(start), F.floor(span / F.lit(step_us)) + 1)
    ex = df.select(*id_cols, start, _explode_index(n).alias("i"))
    return ex.select(*id_cols, F.col("i").cast("int").alias("i"),
                     (F.col(start) + F.make_dt_interval(F.lit(0), F.lit(0), F.col("i") * step_minutes)).alias("ts"))


def ramp_value(a: Column, b: Column, i: Column, last: Column) -> Column:
    """Value ``i`` of ``last + 1`` evenly spaced values from ``a`` to ``b``; both ends exact."""
    return (F.when(i == 0, a.cast("double"))
            .when(i == last, b.cast("double"))
            .otherwise(a + i * (b - a) / last))


def linear_ramp(df: DataFrame, a: str, b: str, last: str, id_cols: Sequence[str]) -> DataFrame:
    """``last + 1`` evenly spaced values from ``a`` to ``b`` as ``(*id_cols, i, value)``.

    ``last = 0`` gives only ``a``; rows with NULL ``a``, ``b`` or ``last`` give nothing.
    """
    ok = F.col(a).isNotNull() & F.col(b).isNotNull() & F.col(last).isNotNull()
    ex = df.where(ok).select(*id_cols, a, b, last, _explode_index(F.col(last) + 1).alias("i"))
    return ex.select(*id_cols, F.col("i").cast("int").alias("i"),
                     ramp_value(F.col(a), F.col(b), F.col("i"), F.col(last)).alias("value"))


def date_range(df: DataFrame, start: str, end: str, freq: str, id_cols: Sequence[str]) -> DataFrame:
    """Dates ``start + k steps`` kept while ``<= end``, as ``(*id_cols, i, d)``.

    ``freq`` is ``day``, ``week``, ``month`` or ``year``. For months and years a candidate whose
    month lacks the start's day of month is skipped, not clamped (Jan 31 to May 31 monthly gives
    Jan 31, Mar 31, May 31). NULL dates or a start after the end give no rows.
    """
    s, e = F.col(start), F.col(end)
    valid = s.isNotNull() & e.isNotNull() & (s <= e)
    if freq in ("day", "week"):
        step = 1 if freq == "day" else 7
        n = F.floor(F.datediff(e, s) / F.lit(step)) + 1
        dates = F.transform(F.sequence(F.lit(0), (n - 1).cast("int")), lambda k: F.date_add(s, k * step))
    elif freq in ("month", "year"):
        months = 1 if freq == "month" else 12
        n = F.floor(month_diff(s, e) / F.lit(months)) + 2
        cand = F.transform(F.sequence(F.lit(0), (n - 1).cast("int")), lambda k: F.add_months(s, k * months))
        dates = F.filter(cand, lambda d: (F.dayofmonth(d) == F.dayofmonth(s)) & (d <= e))
    else:
        raise ValueError("freq must be day, week, month or year")
    arr = F.when(valid, dates).otherwise(F.array().cast("array<date>"))
    ex = df.select(*id_cols, F.posexplode(arr).alias("i", "d"))
    return ex.select(*id_cols, F.col("i").cast("int").alias("i"), "d")


def _months_touched(s: Column, e: Column) -> Column:
    valid = s.isNotNull() & e.isNotNull() & (s < e)
    seq = F.sequence(F.trunc(s, "month"), F.trunc(e, "month"), F.expr("INTERVAL 1 MONTH"))
    return F.when(valid, seq).otherwise(F.array().cast("array<date>"))


def month_range(df: DataFrame, start: str, end: str, day: str, id_cols: Sequence[str]) -> DataFrame:
    """First (``day='first'``) or last day of every month a period touches; nothing unless start < end."""
    if day not in ("first", "last"):
        raise ValueError("day must be 'first' or 'last'")
    ex = df.select(*id_cols, F.explode(_months_touched(F.col(start), F.col(end))).alias("_m"))
    out = F.col("_m") if day == "first" else F.last_day("_m")
    return ex.select(*id_cols, out.alias("month_day"))


def month_periods(df: DataFrame, start: str, end: str, clip: bool, id_cols: Sequence[str]) -> DataFrame:
    """``(period_start, period_end)`` of every whole month a period touches.

    With ``clip`` the first period starts at ``start`` and the last ends at ``end``.
    """
    ex = df.select(*id_cols, start, end, F.explode(_months_touched(F.col(start), F.col(end))).alias("_m"))
    first, last = F.col("_m"), F.last_day("_m")
    if clip:
        first, last = F.greatest(first, F.col(start)), F.least(last, F.col(end))
    return ex.select(*id_cols, first.alias("period_start"), last.alias("period_end"))
