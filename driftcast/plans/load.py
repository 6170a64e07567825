"""Load job: bring exported history files into the snapshot table.

Every non-empty, non-header line is validated. Good lines become snapshot rows (origin
``archive``); all others go to a quarantine table with the reason, and never fail the job. Each
stored row remembers its source file and line, and a run skips lines already stored or
quarantined, so a rerun after a stop stores no line twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftcast.operators.relational import stamp_rows
from driftcast.sources import files, sinks


def _already_done(spark: SparkSession, *paths_and_cols: tuple[str, str, str]) -> DataFrame | None:
    done = None
    for path, fcol, lcol in paths_and_cols:
        df = sinks.read_if_exists(spark, path)
        if df is None:
            continue
        keys = df.where(F.col(fcol).isNotNull()).select(F.col(fcol).alias("file_name"), F.col(lcol).alias("line_no"))
        done = keys if done is None else done.unionByName(keys)
    return done


def run_load_history_files(spark: SparkSession, root: str, snapshots_path: str, quarantine_path: str,
                           run_time: dt.datetime | None = None) -> DataFrame:
    """Load the ``.tsv`` exports under ``root``; return the good lines stored by any run so far.

    Output: ``file_name, line_no, series_id, ts, value``.
    """
    run_time = run_time or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    checked = files.validate_history_lines(files.history_lines(spark, root))
    done = _already_done(spark, (snapshots_path, "source_file", "source_line"),
                         (quarantine_path, "file_name", "line_no"))
    if done is not None:
        checked = checked.join(done, ["file_name", "line_no"], "left_anti")
    staged_path = f"{quarantine_path.rstrip('/')}-run-{run_time.strftime('%Y%m%d%H%M%S%f')}"
    checked.write.mode("errorifexists").parquet(staged_path)
    checked = spark.read.parquet(staged_path)
    good = checked.where(F.col("reason").isNull())
    last = sinks.max_id(spark, snapshots_path, "poll_id")
    rows = stamp_rows(good, [F.col("file_name").asc(), F.col("line_no").asc()], last, F.lit(run_time),
                      "poll_id", "updated")
    rows = rows.withColumns({"origin": F.lit("archive"), "source_file": F.col("file_name"),
                             "source_line": F.col("line_no")})
    sinks.append_table(sinks.as_snapshots(rows), snapshots_path)
    sinks.append_table(checked.where(F.col("reason").isNotNull())
                       .select("file_name", "line_no", "line", "reason"), quarantine_path)
    stored = spark.read.parquet(snapshots_path).where(F.col("source_file").isNotNull())
    return stored.select(F.col("source_file").alias("file_name"), F.col("source_line").alias("line_no"),
                         "series_id", "ts", "value")
