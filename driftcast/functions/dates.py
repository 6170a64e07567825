"""Date and time column expressions: parsing, calendar arithmetic and labels.

Times are wall clock without zone (``TIMESTAMP_NTZ``); nothing here shifts zones.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted date texts, tried in this order (after trimming spaces): ISO date, ISO date with a
# time of day (dropped), month-first US date, and day with English month abbreviation.
DATE_FORMS = [
    (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$", "yyyy-MM-dd", False),
    (r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$", "yyyy-MM-dd HH:mm:ss", True),
    (r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$", "MM/dd/yyyy", False),
    (r"^[0-9]{1,2} [A-Za-z]{3} [0-9]{4}$", "d MMM yyyy", False),
]


def parse_date(text: Column, strict: bool = False) -> Column:
    """A date from text in the first accepted form that fits, else NULL.

    Impossible dates (``2016-02-30``), empty text and NULL give NULL, never an error. With
    ``strict``, a non-NULL text that does not parse fails the query instead.
    """
    t = F.trim(text)
    out = None
    for shape, pattern, has_time in DATE_FORMS:
        parsed = (F.to_date(F.try_to_timestamp(t, F.lit(pattern))) if has_time
                  else F.try_to_date(t, pattern))
        out = F.when(t.rlike(shape), parsed) if out is None else out.when(t.rlike(shape), parsed)
    if strict:
        return F.when(text.isNotNull() & out.isNull(),
                      F.raise_error(F.concat(F.lit("unparseable date: "), text))).otherwise(out)
    return out


def to_date_any(col: Column, kind: str) -> Column:
    """Dates from a column of any date-like type: timestamps are cut, texts parsed per row."""
    if kind in ("timestamp", "timestamp_ntz"):
        return F.to_date(col)
    if kind == "string":
        return parse_date(col)
    if kind == "date":
        return col
    raise TypeError(f"cannot read dates from a {kind} column")


def month_start(d: Column) -> Column:
    return F.trunc(d, "month")


def month_end(d: Column) -> Column:
    return F.last_day(d)


def month_diff(start: Column, end: Column) -> Column:
    """Signed whole months from ``start`` to ``end``.

    The calendar-month difference, moved one toward zero when adding it to ``start`` (day
    clamped to the month's end) overshoots ``end``: Jan 30 to Feb 28 is 1, Mar 31 to Feb 28 is -1.
    """
    m = (F.year(end) - F.year(start)) * 12 + (F.month(end) - F.month(start))
    s = F.add_months(start, m)
    return (F.when((m > 0) & (s > end), m - 1)
            .when((m < 0) & (s < end), m + 1)
            .otherwise(m)).cast("int")


def days_diff(a: Column, b: Column) -> Column:
    """Absolute number of whole days between two dates."""
    return F.abs(F.datediff(b, a)).cast("int")


_DAY_MICROS = 86_400_000_000


def elapsed_days(a: Column, b: Column) -> Column:
    """Absolute number of whole elapsed 24-hour spans between two times (23:00 to 01:00 is 0)."""
    micros = F.unix_micros(b.cast("timestamp_ntz").cast("timestamp")) - \
        F.unix_micros(a.cast("timestamp_ntz").cast("timestamp"))
    return (F.abs(micros) / F.lit(_DAY_MICROS)).cast("bigint")


def add_days(value: Column, days: Column, kind: str = "date") -> Column:
    """Shift a date or a timestamp by signed days, keeping its type (and time of day)."""
    if kind == "date":
        return F.date_add(value, days)
    return value + F.make_dt_interval(days)


def add_months(value: Column, months: Column, kind: str = "date") -> Column:
    """Shift a date or timestamp by signed calendar months, clamping the day to the month's end."""
    if kind == "date":
        return F.add_months(value, months)
    return value + F.make_ym_interval(F.lit(0), months)


def long_label(ts: Column) -> Column:
    """``Thursday, 12 Jan 2017  1:30 PM``: weekday, day, month, year, space-padded 12-hour clock."""
    return F.concat(F.date_format(ts, "EEEE, dd MMM yyyy "), F.lpad(F.date_format(ts, "h"), 2, " "),
                    F.date_format(ts, ":mm a"))


def numeric_label(ts: Column) -> Column:
    return F.date_format(ts, "yyyy-MM-dd HH:mm:ss")
