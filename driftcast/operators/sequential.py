"""Positional windows over raw rows that stay balanced when one series holds most of the data.

``Window.partitionBy(series)`` sends every row of a series to one task; with a series holding a
third of all rows, that task holds a third of the data. Windows that only look back a bounded
number of rows (a lag, a rolling mean over ``n`` rows) do not need the whole series in one place:

1. range-partition all rows on ``(keys, order)`` (balanced by sampling) and sort inside each range;
2. checkpoint, so the ranges are fixed (range bounds are sampled and could differ if recomputed);
3. give each range a copy of the ``lookback`` rows that precede it in the global order (its halo;
   one small table of partition start offsets decides which rows are needed where);
4. evaluate the window partitioned by ``(range, keys)`` and drop the halo rows.

A hot series then spans many ranges, each a normal-sized task, and every row sees the same
preceding rows it would see in a per-series window.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from driftcast.session import reliable_checkpoint


def lookback_window(df: DataFrame, keys: Sequence[str], order: Sequence[Column], lookback: int,
                    columns: Callable[[WindowSpec], dict[str, Column]], partitions: int | None = None) -> DataFrame:
    """Add ``columns(w)`` to every row, where ``w = Window.partitionBy(*keys).orderBy(*order)``.

    The expressions may only look back at most ``lookback`` rows (``lag(x, k)`` with
    ``k <= lookback``, row frames starting no earlier than ``-lookback``) and must not look ahead.
    ``order`` must make rows unique within a key.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    full = [F.col(k).asc_nulls_first() for k in keys] + list(order)
    fixed = reliable_checkpoint(df.repartitionByRange(n, *full).sortWithinPartitions(*full))
    tagged = (fixed.withColumn("_home", F.spark_partition_id())
              .withColumn("_pos", F.monotonically_increasing_id() - F.shiftleft(F.col("_home").cast("bigint"), 33)))
    sizes = {r["_home"]: r["count"] for r in tagged.groupBy("_home").count().collect()}
    last = max(sizes) if sizes else 0
    starts, total = [], 0
    for p in range(last + 2):
        starts.append(total)
        total += sizes.get(p, 0)
    start_of = F.array(*[F.lit(s).cast("bigint") for s in starts])
    g = F.element_at(start_of, F.col("_home") + 1) + F.col("_pos")
    near_end = g >= F.element_at(start_of, F.col("_home") + 2) - lookback
    targets = F.filter(F.sequence(F.col("_home") + 1, F.lit(last)),
                       lambda p: F.element_at(start_of, p + 1) - lookback <= g)
    body = [c for c in df.columns]
    halo = (tagged.where((F.col("_home") < last) & near_end)
            .select(*body, F.explode(targets).alias("_home"), F.lit(True).alias("_halo")))
    main = tagged.select(*body, "_home", F.lit(False).alias("_halo"))
    w = Window.partitionBy("_home", *keys).orderBy(*order)
    added = columns(w)
    out = main.unionByName(halo).select("*", *[expr.alias(name) for name, expr in added.items()])
    return out.where(~F.col("_halo")).select(*body, *added.keys())
