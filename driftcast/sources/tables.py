"""Reading and writing the stored tables.

Tables are parquet datasets named ``<name>.parquet`` under one base folder. Reads are lazy,
so column pruning and filters reach the parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from driftcast.session import ensure_utc


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read stored table ``name`` from folder ``base``."""
    ensure_utc(spark)
    return spark.read.parquet(table_path(base, name))


def scan_table(spark: SparkSession, base: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read a table keeping only ``columns`` (all when None); no filtering or dedup."""
    df = read_table(spark, base, name)
    return df.select(*columns) if columns else df


# Stored tables written by the jobs: the snapshot history, the first-seen registry and the
# predictions log, each with a surrogate id and a write time. A snapshot remembers the page or the
# line of an exported file that it was read from.
SNAPSHOTS_SCHEMA = ("poll_id BIGINT, updated TIMESTAMP_NTZ, series_id BIGINT, ts TIMESTAMP_NTZ, value BIGINT, origin STRING, "
                    "page_id BIGINT, source_file STRING, source_line BIGINT")
REGISTRY_SCHEMA = "entry_id BIGINT, updated TIMESTAMP_NTZ, series_id BIGINT, name STRING, published TIMESTAMP_NTZ"
PREDICTIONS_SCHEMA = ("prediction_id BIGINT, updated TIMESTAMP_NTZ, series_id BIGINT, predicted_ts TIMESTAMP_NTZ, "
                      "status STRING")
STORED_TABLES = {"count_polls": SNAPSHOTS_SCHEMA, "registry_entries": REGISTRY_SCHEMA,
                 "predictions": PREDICTIONS_SCHEMA}


def read_jdbc(spark: SparkSession, url: str, table: str | None = None, query: str | None = None,
              partition_column: str | None = None, lower: int | None = None, upper: int | None = None,
              num_partitions: int | None = None, properties: dict[str, str] | None = None) -> DataFrame:
    """Read a database table or query over JDBC, split into ``num_partitions`` range reads on
    ``partition_column`` when given (each task reads its own slice), with timestamps read
    without zone."""
    ensure_utc(spark)
    reader = spark.read.format("jdbc").option("url", url).option("preferTimestampNTZ", True)
    reader = reader.option("dbtable", table) if table else reader.option("query", query)
    if partition_column:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", lower)
                  .option("upperBound", upper).option("numPartitions", num_partitions or 1))
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader.load()
