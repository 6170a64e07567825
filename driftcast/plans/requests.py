"""Jobs over report requests: typed views, date parsing and calendar arithmetic.

``report_requests`` holds the date ranges and offsets users ask reports for; the period texts are
raw (several formats, padded, invalid or missing), so every job parses them the same way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from driftcast.functions import dates as fd
from driftcast.operators import forecast as fc
from driftcast.operators import generators as gen
from driftcast.operators import relational as rel
from driftcast.operators.asof import largest_as_of
from driftcast.plans.forecast import time_to_target
from driftcast.sources.tables import read_table

ID = ["request_id"]

# Default type map for report requests: (type name, columns), applied in order.
REQUEST_TYPE_MAP = [
    ("str", ["series_id"]),
    ("int", ["shift_days"]),
    ("float", ["shift_days"]),
    ("date", ["period_start"]),
    ("none", ["shift_months"]),
    ("blob", ["period_end"]),
]

REQUEST_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("series_id", T.LongType()),
    T.StructField("requested_at", T.TimestampNTZType()),
    T.StructField("period_start", T.DateType()),
    T.StructField("period_end", T.DateType()),
    T.StructField("shift_days", T.LongType()),
    T.StructField("shift_months", T.LongType()),
    T.StructField("note", T.StringType()),
])


def requests(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "report_requests")


def with_dates(spark: SparkSession, base: str) -> DataFrame:
    """Requests with ``start_date`` and ``end_date`` parsed from the raw period texts."""
    return requests(spark, base).withColumns({
        "start_date": fd.parse_date(F.col("period_start")),
        "end_date": fd.parse_date(F.col("period_end"))})


def cast_by_type_map(spark: SparkSession, base: str, type_map=REQUEST_TYPE_MAP) -> DataFrame:
    """Request columns cast by a type-name map where the last mention of a column wins."""
    return rel.cast_by_type_map(requests(spark, base), type_map)


def conform_to_schema(spark: SparkSession, base: str, schema: T.StructType = REQUEST_SCHEMA) -> DataFrame:
    """The request table fitted to a declared schema."""
    return rel.conform_to_schema(requests(spark, base), schema)


def filtered_group_sum(spark: SparkSession, base: str) -> DataFrame:
    """Every request with the sum of ``shift_days`` over its series' requests with ``shift_months > 0``."""
    r = requests(spark, base).select("request_id", "series_id", "shift_days", "shift_months")
    return rel.filtered_group_sum(r, "series_id", "shift_days", F.col("shift_months") > 0, "group_sum")


def timestamp_to_date(spark: SparkSession, base: str) -> DataFrame:
    """Each request's arrival time cut to its calendar date."""
    return requests(spark, base).select("request_id", "requested_at",
                                        F.to_date("requested_at").alias("requested_date"))


def parse_date(spark: SparkSession, base: str) -> DataFrame:
    """Raw period texts parsed into dates by a fixed, month-first format list."""
    return with_dates(spark, base).select("request_id", "period_start", "period_end", "start_date", "end_date")


def coerce_date_column(spark: SparkSession, base: str) -> DataFrame:
    """Date-like columns of any type as dates: timestamps cut, texts parsed row by row."""
    r = requests(spark, base)
    kinds = dict(r.dtypes)
    return r.select("request_id",
                    fd.to_date_any(F.col("requested_at"), kinds["requested_at"]).alias("requested_date"),
                    fd.to_date_any(F.col("period_start"), kinds["period_start"]).alias("start_date"))


def month_start(spark: SparkSession, base: str) -> DataFrame:
    """First day of the month of each request's start date."""
    return with_dates(spark, base).select("request_id", "start_date",
                                          fd.month_start(F.col("start_date")).alias("month_first"))


def month_end(spark: SparkSession, base: str) -> DataFrame:
    """Last day of the month of each request's end date."""
    return with_dates(spark, base).select("request_id", "end_date",
                                          fd.month_end(F.col("end_date")).alias("month_last"))


def month_diff(spark: SparkSession, base: str) -> DataFrame:
    """Signed whole months from each request's start date to its end date."""
    return with_dates(spark, base).select("request_id", "start_date", "end_date",
                                          fd.month_diff(F.col("start_date"), F.col("end_date")).alias("months"))


def days_diff(spark: SparkSession, base: str) -> DataFrame:
    """Whole days between start and end, and whole 24-hour spans between arrival and start."""
    r = with_dates(spark, base)
    start_midnight = F.col("start_date").cast("timestamp_ntz")
    return r.select("request_id", fd.days_diff(F.col("start_date"), F.col("end_date")).alias("days"),
                    fd.elapsed_days(F.col("requested_at"), start_midnight).alias("lead_days"))


def add_days(spark: SparkSession, base: str) -> DataFrame:
    """Start date and arrival time shifted by the request's signed days."""
    r = with_dates(spark, base)
    return r.select("request_id",
                    fd.add_days(F.col("start_date"), F.col("shift_days"), "date").alias("shifted_date"),
                    fd.add_days(F.col("requested_at"), F.col("shift_days"), "timestamp").alias("shifted_at"))


def add_months(spark: SparkSession, base: str) -> DataFrame:
    """Start date and arrival time shifted by the request's signed months, clamped to month ends."""
    r = with_dates(spark, base)
    return r.select("request_id",
                    fd.add_months(F.col("start_date"), F.col("shift_months"), "date").alias("shifted_date"),
                    fd.add_months(F.col("requested_at"), F.col("shift_months"), "timestamp").alias("shifted_at"))


def date_range(spark: SparkSession, base: str, freq: str = "month") -> DataFrame:
    """The dates from each request's start to its end at a fixed frequency."""
    return gen.date_range(with_dates(spark, base), "start_date", "end_date", freq, ID)


def month_range(spark: SparkSession, base: str, day: str = "first") -> DataFrame:
    """First (or last) day of every month each request's period touches."""
    return gen.month_range(with_dates(spark, base), "start_date", "end_date", day, ID)


def month_periods(spark: SparkSession, base: str, clip: bool = False) -> DataFrame:
    """The whole calendar months each request's period touches, as first/last-day pairs."""
    return gen.month_periods(with_dates(spark, base), "start_date", "end_date", clip, ID)


def drift_sequence(spark: SparkSession, base: str) -> DataFrame:
    """Each request's series projected day by day over the requested horizon (``shift_days``)."""
    pred = time_to_target(spark, base).select("series_id", "last_value", (F.col("rate") * 24).alias("daily"))
    r = requests(spark, base).select("request_id", "series_id", "shift_days").join(pred, "series_id", "inner")
    return fc.drift_sequence(r, "shift_days", "last_value", "daily", ID)


def counts_known(asks: DataFrame, poll_df: DataFrame) -> DataFrame:
    """``asks`` (``series_id, requested_at, ...``) with the latest count known at that time and the latest
    that rows written since then show for it: ``known_ts, known_value, final_ts, final_value``.

    An observation belongs to the final answer from its own time on, and to the known one from the later of
    its time and the time it was written.
    """
    latest = F.struct(F.col("ts").alias("ts"), F.col("value").alias("value"))
    rows = poll_df.where(F.col("ts").isNotNull() & F.col("value").isNotNull())
    nothing = F.lit(None).cast("struct<ts: timestamp_ntz, value: bigint>")
    seen = F.struct(F.col("ts").alias("requested_at"), latest.alias("final"),
                    F.when(F.col("updated") <= F.col("ts"), latest).otherwise(nothing).alias("known"))
    written = F.struct(F.col("updated").alias("requested_at"), nothing.alias("final"), latest.alias("known"))
    times = F.when(F.col("updated") > F.col("ts"), F.array(seen, written)).otherwise(F.array(seen))
    events = rows.select("series_id", F.explode(times).alias("e")).select("series_id", "e.*")
    found = largest_as_of(asks, events, ["series_id"], "requested_at", ["known", "final"])
    return found.select(*asks.columns, *[F.col(f"{w}.{c}").alias(f"{w}_{c}") for w in ("known", "final") for c in ("ts", "value")])


def counts_as_reported(spark: SparkSession, base: str) -> DataFrame:
    """Per report request, the count known when it arrived beside what later arrivals show for that moment."""
    asks = read_table(spark, base, "report_requests").select("request_id", "series_id", "requested_at")
    return counts_known(asks, read_table(spark, base, "count_polls"))
