"""Writing tables: appends, staged replaces and surrogate ids.

Tables are parquet folders. Appends add files and never rewrite existing ones. A replace first
materialises the new contents in a staging folder next to the table, so the computation (which
may read the table itself) finishes before anything of the old table is touched.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftcast.sources.tables import SNAPSHOTS_SCHEMA, STORED_TABLES, table_path


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    """The parquet table at ``path``, or None when there is none yet."""
    undo_stopped_swap(spark, path)
    try:
        df = spark.read.parquet(path)
        df.schema
        return df
    except AnalysisException:
        return None


def max_id(spark: SparkSession, path: str, column: str) -> int:
    """Largest ``column`` value stored at ``path``; 0 for a missing or empty table.

    One scalar aggregate over the id column alone.
    """
    df = read_if_exists(spark, path)
    if df is None:
        return 0
    value = df.agg(F.max(column)).first()[0]
    return int(value) if value is not None else 0


def as_snapshots(rows: DataFrame) -> DataFrame:
    """``rows`` with exactly the columns of the snapshots table; those that are missing are NULL."""
    fields = [f.split() for f in SNAPSHOTS_SCHEMA.split(", ")]
    return rows.select(*[(F.col(name) if name in rows.columns else F.lit(None)).cast(kind).alias(name)
                         for name, kind in fields])


def append_table(df: DataFrame, path: str) -> None:
    """Append rows to the table at ``path``, creating it if absent; existing files stay as they are."""
    undo_stopped_swap(df.sparkSession, path)
    df.write.mode("append").parquet(path)


def replace_table(spark: SparkSession, df: DataFrame, path: str) -> None:
    """Replace the contents of the table at ``path`` with ``df``.

    ``df`` is written to a folder next to the table first. Then the folders are swapped by renaming, so
    readers find either the complete old or the complete new contents; if the second rename fails, the
    first is undone. If the whole run dies between the two, the next read or write through this module puts
    the old contents back. They stay beside the table as ``<path>.previous-<id>``, for the operator to restore
    or remove.
    """
    undo_stopped_swap(spark, path)
    run = uuid.uuid4().hex[:12]
    staged, previous = f"{path.rstrip('/')}.staging-{run}", f"{path.rstrip('/')}.previous-{run}"
    df.write.mode("errorifexists").parquet(staged)
    had_table = _exists(spark, path)
    if had_table:
        _rename(spark, path, previous)
    try:
        _rename(spark, staged, path)
    except Exception:
        if had_table:
            _rename(spark, previous, path)
        raise
    spark.catalog.refreshByPath(path)


def undo_stopped_swap(spark: SparkSession, path: str) -> None:
    """Put back the old contents of a table whose replacement stopped between its two renames.

    Then the table is gone, but its old and its staged contents carry the same run's id.
    """
    if _exists(spark, path):
        return
    system, beside = _file_system(spark, f"{path.rstrip('/')}.previous-*")
    for found in system.globStatus(beside) or []:
        previous = found.getPath().toString()
        if _exists(spark, previous.replace(".previous-", ".staging-")):
            _rename(spark, previous, path)
            return


def _file_system(spark: SparkSession, path: str):
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jvm_path


def _exists(spark: SparkSession, path: str) -> bool:
    system, at = _file_system(spark, path)
    return system.exists(at)


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a write to ``path`` came to its end (Spark's marker file is there)."""
    return _exists(spark, f"{path}/_SUCCESS")


def _rename(spark: SparkSession, source: str, target: str) -> None:
    system, at = _file_system(spark, source)
    if not system.rename(at, _file_system(spark, target)[1]):
        raise OSError(f"cannot rename {source} to {target}")


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "append", batch_size: int = 10_000,
               column_types: str | None = None, properties: dict[str, str] | None = None) -> None:
    """Write rows to a database table over JDBC, in batches, from every partition in parallel."""
    writer = df.write.format("jdbc").option("url", url).option("dbtable", table).option("batchsize", batch_size)
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.mode(mode).save()


def reset_tables(spark: SparkSession, folder: str, schemas: dict[str, str] | None = None) -> list[str]:
    """Replace the stored tables under ``folder`` with empty ones of their declared schemas.

    Returns the table paths. Used to set up a fresh store; existing contents are overwritten.
    """
    paths = []
    for name, schema in (schemas or STORED_TABLES).items():
        path = table_path(folder, name)
        spark.createDataFrame([], schema).write.mode("overwrite").parquet(path)
        paths.append(path)
    return paths
