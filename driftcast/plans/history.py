"""Jobs over the snapshot history table: scans, sorts, projections, exports, dedup, validation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftcast.operators import quality as qa
from driftcast.operators import series as sr
from driftcast.operators.relational import global_ordinal, ordinal_within, project_rename as _project
from driftcast.plans.forecast import KEYS, daily_change, polls, tracked
from driftcast.session import new_work_dir
from driftcast.sources import sinks

EXPORT_COLUMNS = ["poll_id", "updated", "series_id", "ts", "value", "origin"]


def scan_series(spark: SparkSession, base: str) -> DataFrame:
    """Observations per series in series order with their 0-based position ``ord``.

    Positions come from a range-partitioned global numbering, so a series holding most of the
    rows is numbered by many tasks.
    """
    rows = sr.with_time(polls(spark, base)).select("series_id", "ts", "value", "poll_id")
    numbered = ordinal_within(rows, KEYS, sr.series_order(), "ord")
    return numbered.select("series_id", "ord", "ts", "value")


def sort_rows(spark: SparkSession, base: str) -> DataFrame:
    """Each snapshot row's 0-based position in (series_id asc, ts desc, value asc), NULLs last,
    ties by poll_id, over the whole table."""
    order = [F.col("series_id").asc_nulls_last(), F.col("ts").desc_nulls_last(),
             F.col("value").asc_nulls_last(), F.col("poll_id").asc()]
    rows = polls(spark, base).select("poll_id", "series_id", "ts", "value")
    return global_ordinal(rows, order, "ordinal").select("poll_id", "ordinal")


def project_rename(spark: SparkSession, base: str) -> DataFrame:
    """Snapshot columns in the layout downstream reports expect."""
    return _project(polls(spark, base), [("poll_id", "id"), ("series_id", "series_id"),
                                         ("ts", "observed_at"), ("value", "package_count")])


def scan_with_dates(spark: SparkSession, base: str, date_cols: Sequence[str] = ("ts", "updated")) -> DataFrame:
    """The snapshot table with the listed timestamp columns cut to calendar dates."""
    df = polls(spark, base)
    missing = [c for c in date_cols if c not in df.columns]
    if missing:
        raise ValueError(f"columns not in table: {missing}")
    return df.withColumns({c: F.to_date(c) for c in date_cols})


def export_lines(df: DataFrame, columns: Sequence[str], date_format: str = "yyyy-MM-dd",
                 decimals: int | None = None, sep: str = "\t") -> DataFrame:
    """Each row as one text line of fields separated by ``sep``: integers in decimal, dates and timestamps in
    ``date_format``, fractions in plain decimal with ``decimals`` digits (as Spark writes them when None), text
    as is, NULL as an empty field, no quoting."""
    types = dict(df.dtypes)
    fields = []
    for c in columns:
        if types[c].startswith(("timestamp", "date")):
            v = F.date_format(c, date_format)
        elif decimals is not None and types[c] in ("double", "float"):
            v = F.when(F.col(c).isNotNull(), F.format_string(f"%.{decimals}f", c))
        else:
            v = F.col(c).cast("string")
        fields.append(F.coalesce(v, F.lit("")))
    return df.select(F.concat_ws(sep, *fields).alias("line"))


def write_text_export(df: DataFrame, columns: Sequence[str], path: str, sep: str = "\t", decimals: int | None = None,
                      date_format: str = "yyyy-MM-dd") -> str:
    """Write a folder of UTF-8 text files, each starting with the header line of column names (returned)."""
    header = sep.join(columns)
    (export_lines(df, columns, date_format, decimals, sep).withColumnRenamed("line", header)
     .write.mode("errorifexists")
     .option("header", True).option("sep", "\u0001").option("quote", "")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("escapeQuotes", False).option("nullValue", "").option("emptyValue", "")
     .option("lineSep", "\n").option("encoding", "UTF-8")
     .csv(path))
    return header


def export_daily_report(spark: SparkSession, base: str, columns: Sequence[str] | None = None, sep: str = "\t",
                        decimals: int = 3, date_format: str = "yyyy-MM-dd") -> DataFrame:
    """Export the daily change report as text for bulk loading elsewhere, and read the lines back."""
    path = new_work_dir(spark, "export") + "/daily_change"
    report = daily_change(spark, base)
    header = write_text_export(report, columns or report.columns, path, sep, decimals, date_format)
    lines = spark.read.option("lineSep", "\n").text(path).where(F.col("value") != header)
    names = header.split(sep)
    field = lambda i: F.split_part("value", F.lit(sep), F.lit(i + 1))
    return lines.select(*[(field(i).cast("bigint") if c == "series_id" else F.nullif(field(i), F.lit(""))).alias(c)
                          for i, c in enumerate(names)])


def bulk_export(spark: SparkSession, base: str) -> DataFrame:
    """Export the snapshot history as tab-separated text and read the export back."""
    path = new_work_dir(spark, "export") + "/count_polls"
    header = write_text_export(polls(spark, base), EXPORT_COLUMNS, path)
    back = spark.read.option("lineSep", "\n").text(path).where(F.col("value") != header)
    return back.select(F.split_part("value", F.lit("\t"), F.lit(1)).cast("bigint").alias("poll_id"),
                       F.col("value").alias("line"))


def dedup_polls(spark: SparkSession, base: str) -> DataFrame:
    """Repeated observations removed, keeping the first stored copy of each."""
    return qa.dedup_observations(polls(spark, base), KEYS).select(*polls(spark, base).columns)


def run_validation(spark: SparkSession, base: str, clean_path: str, quarantine_path: str) -> DataFrame:
    """Write clean snapshot rows to ``clean_path`` and all others, with their reason, to
    ``quarantine_path``; return every row's verdict read back from the two tables."""
    verdicts = qa.poll_reasons(polls(spark, base), tracked(spark, base), KEYS).persist()
    try:
        sinks.append_table(verdicts.where(F.col("reason") == qa.OK).drop("reason"), clean_path)
        sinks.append_table(verdicts.where(F.col("reason") != qa.OK), quarantine_path)
    finally:
        verdicts.unpersist()
    ok = spark.read.parquet(clean_path).select("poll_id", "series_id", F.lit(qa.OK).alias("reason"))
    bad = spark.read.parquet(quarantine_path).select("poll_id", "series_id", "reason")
    return ok.unionByName(bad)


def validate_polls(spark: SparkSession, base: str) -> DataFrame:
    """Validate the snapshot history into clean and quarantine tables under the work folder."""
    root = new_work_dir(spark, "validate")
    return run_validation(spark, base, f"{root}/clean", f"{root}/quarantine")
