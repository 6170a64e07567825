"""Table operators: ordinals, dedup, first-seen merges, group sums, projections and casts.

Where a result depends on "the first" or "the last" row of a group, the choice is made by an
explicit order with a unique tiebreak, never by input position, so results do not depend on
partitioning. Group-wise choices are aggregates over ordered structs (``min(struct(...))``),
which combine map-side before the shuffle; a key holding a third of all rows is reduced on
every mapper and never gathered into one task.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from driftcast.session import reliable_checkpoint


# ---------------------------------------------------------------------------------------------
# Ordinals


def _shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def global_ordinal(df: DataFrame, order: Sequence[Column], name: str = "ordinal",
                   partitions: int | None = None) -> DataFrame:
    """Number all rows ``0 .. n - 1`` in ``order`` (which must be total) across the cluster.

    A plain ``row_number()`` over an unpartitioned window moves every row into one task. Here the
    rows are range-partitioned on the order (balanced by sampling) and sorted inside each range,
    then checkpointed: range bounds come from a sample and could differ if the plan were
    evaluated twice, so the partitioning is fixed once. Each row's position inside its range is
    ``monotonically_increasing_id`` minus the range's base, and each range is shifted by the row
    counts of the ranges before it. Those counts are one number per range partition (a size
    fixed by ``partitions``), so they are gathered once and applied as a literal array.
    """
    n = partitions or _shuffle_partitions(df)
    fixed = reliable_checkpoint(df.repartitionByRange(n, *order).sortWithinPartitions(*order))
    local = (fixed.withColumn("_pid", F.spark_partition_id())
             .withColumn("_local", F.monotonically_increasing_id() - F.shiftleft(F.col("_pid").cast("bigint"), 33)))
    sizes = {r["_pid"]: r["count"] for r in local.groupBy("_pid").count().collect()}
    offsets, total = [], 0
    for p in range((max(sizes) + 1) if sizes else 1):
        offsets.append(total)
        total += sizes.get(p, 0)
    offset_of = F.array(*[F.lit(o).cast("bigint") for o in offsets])
    return (local.withColumn(name, (F.element_at(offset_of, F.col("_pid") + 1) + F.col("_local")).cast("bigint"))
            .drop("_pid", "_local"))


def ordinal_within(df: DataFrame, keys: Sequence[str], order: Sequence[Column], name: str = "ordinal",
                   partitions: int | None = None) -> DataFrame:
    """Number rows ``0 .. n - 1`` inside each key group, in ``order``.

    Computed as the global ordinal over ``(keys, order)`` minus the group's first global ordinal,
    so a group holding most of the rows is still spread over many range partitions.
    """
    full = [F.col(k).asc_nulls_last() for k in keys] + list(order)
    numbered = global_ordinal(df, full, "_g", partitions)
    firsts = numbered.groupBy(*keys).agg(F.min("_g").alias("_g0")).select(
        *[F.col(k).alias(f"_first_{i}") for i, k in enumerate(keys)], "_g0")
    cond = [F.col(k).eqNullSafe(F.col(f"_first_{i}")) for i, k in enumerate(keys)]
    joined = numbered.join(firsts, cond or F.lit(True), "inner")
    return joined.select(*df.columns, (F.col("_g") - F.col("_g0")).cast("bigint").alias(name))


# ---------------------------------------------------------------------------------------------
# Dedup and merges


def _struct_of(cols: Iterable[str]) -> Column:
    return F.struct(*[F.col(c) for c in cols])


def dedup_rows(df: DataFrame, columns: Sequence[str] | None, keep: str = "first",
               order: str = "entry_id") -> DataFrame:
    """Remove rows repeating others on ``columns`` (all columns when None).

    Rows are equal when every chosen column is equal, NULL equal to NULL. ``keep='first'`` keeps
    the row smallest in ``order``, ``'last'`` the largest and ``'none'`` keeps only groups of one.
    Kept rows come out unchanged.
    """
    if keep not in ("first", "last", "none"):
        raise ValueError("keep must be 'first', 'last' or 'none'")
    cols = list(columns) if columns else list(df.columns)
    rest = [c for c in df.columns if c != order]
    pick = F.struct(F.col(order).alias("_o"), _struct_of(rest).alias("_r"))
    agg = F.max(pick) if keep == "last" else F.min(pick)
    grouped = df.groupBy(*[F.col(c).alias(f"_k{i}") for i, c in enumerate(cols)]).agg(
        agg.alias("_pick"), F.count(F.lit(1)).alias("_n"))
    if keep == "none":
        grouped = grouped.where(F.col("_n") == 1)
    return grouped.select(*[(F.col("_pick._o") if c == order else F.col(f"_pick._r.{c}")).alias(c)
                            for c in df.columns])


def union_all(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Concatenate two tables by column name, keeping every duplicate."""
    return stored.unionByName(fresh)


def merge_first_seen(stored: DataFrame, fresh: DataFrame, keys: Sequence[str] = ("series_id",),
                     name: str = "name") -> DataFrame:
    """One row per key and name from stored rows and new sightings; the first sighting wins.

    ``stored``: ``(*keys, name, published, entry_id)``. ``fresh``: ``(*keys, name, published,
    fetched_at, feed_id, position)``. A stored name keeps its stored row (smallest ``entry_id``)
    whatever the feeds say; otherwise the earliest sighting (``fetched_at``, ``feed_id``,
    ``position``) wins. Names compare exactly and all NULL names are one name. One aggregate
    over ``(keys, name)``; merging the same sightings again, or in another order, changes nothing.
    """
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    s = stored.select(*keys, name, F.struct(
        F.lit(0).alias("rank"), epoch.alias("t"), F.col("entry_id").cast("bigint").alias("a"),
        F.lit(0).cast("bigint").alias("b"), F.col("published").alias("published")).alias("_p"))
    f = fresh.select(*keys, name, F.struct(
        F.lit(1).alias("rank"), F.col("fetched_at").alias("t"), F.col("feed_id").cast("bigint").alias("a"),
        F.col("position").cast("bigint").alias("b"), F.col("published").alias("published")).alias("_p"))
    merged = s.unionByName(f).groupBy(*keys, name).agg(F.min("_p").alias("_p"))
    return merged.select(*keys, name, F.col("_p.published").alias("published"),
                         F.when(F.col("_p.rank") == 0, F.lit("stored")).otherwise(F.lit("feed")).alias("source"))


def check_unique(df: DataFrame, keys: Sequence[str], name: str = "name", order: str = "entry_id") -> DataFrame:
    """Names stored more than once within a key group: copies and the smallest ``order`` id.

    NULL names never conflict.
    """
    return (df.where(F.col(name).isNotNull()).groupBy(*keys, name)
            .agg(F.count(F.lit(1)).alias("copies"), F.min(order).alias(f"first_{order}"))
            .where(F.col("copies") > 1))


def filtered_group_sum(df: DataFrame, group: str, value: str, predicate: Column | None = None,
                       name: str = "group_sum") -> DataFrame:
    """Attach to every row the sum of ``value`` over the rows of its group passing ``predicate``.

    NULL for groups with no passing non-NULL value and for rows whose group key is NULL. The
    sums are one row per group, joined back; a window would gather each group into one task.
    """
    passing = df if predicate is None else df.where(predicate)
    sums = (passing.where(F.col(group).isNotNull()).groupBy(group)
            .agg(F.sum(value).alias(name)))
    return df.join(sums, group, "left").select(*df.columns, name)


def zero_if_null(c: str) -> Column:
    """A count column where "no rows" reads 0 instead of NULL (after a left join)."""
    return F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)


# ---------------------------------------------------------------------------------------------
# Projections and casts


def project_rename(df: DataFrame, mapping: Sequence[tuple[str, str]]) -> DataFrame:
    """Select columns in the given order under new names: ``[(source, target), ...]``."""
    return df.select(*[F.col(src).alias(dst) for src, dst in mapping])


TYPE_NAMES = {
    "str": T.StringType(),
    "int": T.LongType(),
    "float": T.DoubleType(),
    "bool": T.BooleanType(),
    "date": T.DateType(),
    "timestamp": T.TimestampNTZType(),
}


def text_to_date(text: Column) -> Column:
    """A date from text that is a valid ``yyyy-MM-dd`` date, alone or followed by a space or
    ``T`` and more; anything else is NULL, never an error."""
    t = F.trim(text)
    shaped = t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T].*)?$")
    return F.when(shaped, F.try_to_date(F.substring(t, 1, 10), "yyyy-MM-dd"))


def cast_to(col: Column, source: T.DataType, target: T.DataType) -> Column:
    """Cast one column, reading dates from text by ``text_to_date``."""
    if isinstance(target, T.DateType) and isinstance(source, T.StringType):
        return text_to_date(col)
    if isinstance(target, T.DateType) and isinstance(source, (T.TimestampType, T.TimestampNTZType)):
        return F.to_date(col)
    if isinstance(target, T.StringType):
        return col.cast("string")
    return col.cast(target)


def invert_type_map(type_map: Sequence[tuple[str, Sequence[str]]]) -> dict[str, T.DataType | None]:
    """``[(type name, [columns])]`` to ``{column: type}``; the last mention of a column wins.

    ``none`` and unknown type names give ``None`` (leave the column as it is).
    """
    out: dict[str, T.DataType | None] = {}
    for type_name, cols in type_map:
        for c in cols:
            out[c] = TYPE_NAMES.get(type_name)
    return out


def cast_by_type_map(df: DataFrame, type_map: Sequence[tuple[str, Sequence[str]]]) -> DataFrame:
    """Cast columns by a type-name map; other columns and all rows stay as they are."""
    types = invert_type_map(type_map)
    fields = {f.name: f.dataType for f in df.schema.fields}
    return df.select(*[
        cast_to(F.col(c), fields[c], types[c]).alias(c) if types.get(c) is not None else F.col(c)
        for c in df.columns])


def conform_to_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Declared columns in declared order, each cast to its type; absent ones are NULL and
    undeclared ones are dropped."""
    fields = {f.name: f.dataType for f in df.schema.fields}
    out = []
    for f in schema.fields:
        if f.name in fields:
            out.append(cast_to(F.col(f.name), fields[f.name], f.dataType).alias(f.name))
        else:
            out.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*out)


def stamp_rows(df: DataFrame, order: Sequence[Column], start_after: Column | int, run_time: Column,
               id_col: str = "id", time_col: str = "updated") -> DataFrame:
    """Give rows a surrogate id ``start_after + 1 + ordinal`` in ``order`` and a write time."""
    numbered = global_ordinal(df, order, "_ord")
    base = start_after if isinstance(start_after, Column) else F.lit(start_after)
    return numbered.withColumn(id_col, (base + 1 + F.col("_ord")).cast("bigint")) \
        .withColumn(time_col, run_time.cast("timestamp_ntz")).drop("_ord")
