"""Table stores: empty-table setup and JDBC round trips (embedded in-memory database)."""

from __future__ import annotations

import datetime as dt
import uuid

from driftcast.session import new_work_dir
from driftcast.sources import sinks
from driftcast.sources.tables import STORED_TABLES, read_jdbc


def test_reset_tables_creates_empty_tables(spark):
    folder = new_work_dir(spark, "t-reset")
    paths = sinks.reset_tables(spark, folder)
    assert len(paths) == len(STORED_TABLES)
    for path in paths:
        assert spark.read.parquet(path).count() == 0
    assert sinks.max_id(spark, paths[0], "poll_id") == 0


def test_jdbc_round_trip(spark):
    url = f"jdbc:derby:memory:t{uuid.uuid4().hex[:8]};create=true"
    rows = [(i, dt.datetime(2017, 1, 1, i % 24, 5), i * 10, "poll" if i % 2 else "archive") for i in range(1, 41)]
    df = spark.createDataFrame(rows, "poll_id bigint, ts timestamp_ntz, value bigint, origin string")
    sinks.write_jdbc(df, url, "SNAPSHOTS", mode="overwrite", column_types="origin VARCHAR(16)",
                     properties={"driver": "org.apache.derby.jdbc.EmbeddedDriver"})
    back = read_jdbc(spark, url, table="SNAPSHOTS", partition_column="POLL_ID", lower=1, upper=40, num_partitions=4,
                     properties={"driver": "org.apache.derby.jdbc.EmbeddedDriver"})
    assert back.rdd.getNumPartitions() == 4
    got = sorted(tuple(r) for r in back.collect())
    assert got == sorted(rows)
    total = read_jdbc(spark, url, query="SELECT COUNT(*) AS N FROM SNAPSHOTS",
                      properties={"driver": "org.apache.derby.jdbc.EmbeddedDriver"}).first()[0]
    assert total == 40
