"""As-of lookups: what was the largest value among the events up to a given time?

A join on a time range compares every question with every earlier event. Here events and questions are put
in one order instead, and a running maximum answers each question. The rows are range-partitioned on (keys,
time), so a series that holds most of them is worked on by many tasks; each range starts from the maximum of
the ranges before it, which is one small row per range and series.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from driftcast.session import reliable_checkpoint


def largest_as_of(asks: DataFrame, events: DataFrame, keys: Sequence[str], at: str, values: Sequence[str]) -> DataFrame:
    """``asks`` with each of ``values``: its maximum over the events of the same keys with ``at`` up to and
    including the ask's own.

    Both tables have ``keys`` and ``at``; ``values`` are columns of ``events`` of any ordered type (a struct
    of time and value gives the latest value). NULL where no event precedes. Every ask keeps its row.
    """
    n = int(asks.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    both = asks.withColumn("_ask", F.lit(True)).unionByName(
        events.select(*keys, at, *values, F.lit(False).alias("_ask")), allowMissingColumns=True)
    order = [F.col(k) for k in keys] + [F.col(at), F.col("_ask")]
    dealt = reliable_checkpoint(both.repartitionByRange(n, *order)).withColumn("_part", F.spark_partition_id())
    before = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    earlier = (dealt.groupBy("_part", *keys).agg(*[F.max(v).alias(v) for v in values])
               .select("_part", *keys, *[F.max(v).over(before).alias(f"_earlier_{v}") for v in values]))
    running = Window.partitionBy("_part", *keys).orderBy(at, "_ask").rowsBetween(Window.unboundedPreceding, 0)
    here = dealt.select("_part", "_ask", *asks.columns, *[F.max(v).over(running).alias(f"_here_{v}") for v in values])
    found = here.where("_ask").join(earlier, ["_part", *keys], "left")
    return found.select(*asks.columns, *[F.greatest(f"_here_{v}", f"_earlier_{v}").alias(v) for v in values])
