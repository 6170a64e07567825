"""Mixing sources to target weights with hash thresholds.

Every document has a fixed hash. A source's documents whose hash lies below a threshold are taken;
a larger target only raises the threshold, so smaller mixes are nested in larger ones, and no
document has to be sorted. The threshold is found from sums alone:

1. sum the sizes by source and hash bucket;
2. run over a source's buckets to find the one in which its budget is reached (the boundary bucket);
3. sum that bucket again by finer buckets, and so on until a bucket is one hash value.

A source whose target exceeds its size is taken whole as often as it fits, and once more below the
threshold. Everything is DataFrame code; what leaves the aggregations is one row per source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from driftcast.llm.sizes import small_side
from driftcast.session import reliable_checkpoint

WEIGHTS = (5, 2, 1)
TOTAL_SHARE = 1.5
MOST_REPEATS = 2.0
HASH_BITS = 63
LEVEL_BITS = (12, 17, 17, 17)


def word_count(text: Column) -> Column:
    """Words of a whole text (runs without space, \\t, \\n, \\v, \\f, \\r); 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def sized_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    source_col: str = "source") -> DataFrame:
    """(doc_id, source, size, h): ``h`` is a non-negative hash of id and text, equal in every run."""
    text = F.col(text_col)
    h = F.shiftrightunsigned(F.xxhash64(F.col(id_col).cast("string"), text, F.lit("mix")), 64 - HASH_BITS)
    return docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"),
                       word_count(text).alias("size"), h.alias("h"))


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, total_share: float = TOTAL_SHARE,
                   most_repeats: float = MOST_REPEATS) -> DataFrame:
    """(source, source_size, target) from one row of (source, source_size) per source.

    Sources in code-point order, NULL last, get the weights in turn and share ``total_share`` of all
    sizes. No target exceeds ``most_repeats`` times its source's size; what is cut off is shared by
    weight among the others. The result is ``min(cap, level * weight)`` for one common level: with
    sources ordered by cap per weight, it is the level at the first source that the cap does not bind.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"))
    s = sizes.withColumn("weight", weight).withColumn("cap", F.col("source_size") * most_repeats)
    up = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = up.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(0))
    budget = F.sum("source_size").over(everything) * total_share
    free = budget - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    open_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    s = s.withColumn("level", free / open_weight)
    fits = F.col("level") * F.col("weight") <= F.col("cap")
    level = F.min_by(F.when(fits, F.col("level")), F.when(fits, F.col("cap") / F.col("weight"))).over(everything)
    return s.select("source", "source_size",
                    F.coalesce(F.least(F.col("cap"), level * F.col("weight")), F.col("cap")).alias("target"))


def hash_thresholds(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """(source, source_size, target, whole, threshold): every document of the source is taken ``whole``
    times, and once more if its hash is below ``threshold``. The sum comes as near to the target as
    whole documents allow."""
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    state = reliable_checkpoint(targets).withColumn("whole", whole.cast("long")).withColumn(
        "left", F.col("target") - F.col("whole") * F.col("source_size")).withColumn("prefix", F.lit(0).cast("long"))
    rest = HASH_BITS
    for bits in LEVEL_BITS:
        known, rest = rest, rest - bits
        key = small_side(state.select(F.col("source").alias("s"), F.col("prefix").alias("p")))
        inside = sized.join(key, F.col("source").eqNullSafe(F.col("s"))
                            & (F.shiftrightunsigned("h", known) == F.col("p")))
        sums = (inside.groupBy("source", F.shiftrightunsigned("h", rest).alias("bucket"))
                .agg(F.sum("size").alias("size")))
        up = Window.partitionBy("source").orderBy("bucket")
        running = sums.withColumn("upto", F.sum("size").over(up))
        budget = state.select(F.col("source").alias("s"), F.col("left"))
        within = running.join(budget, F.col("source").eqNullSafe(F.col("s")))
        over = F.col("upto") > F.col("left")
        edge = within.groupBy("source").agg(
            F.min(F.when(over, F.struct("bucket", "size", "upto"))).alias("edge"), F.max("bucket").alias("last"))
        edge = edge.select(F.col("source").alias("s"), "edge", "last")
        state = (state.join(edge, F.col("source").eqNullSafe(F.col("s")), "left")
                 .select("source", "source_size", "target", "whole",
                         (F.col("left") - F.coalesce(F.col("edge.upto") - F.col("edge.size"), F.lit(0))).alias("left"),
                         F.coalesce("edge.bucket", F.col("last") + 1, F.lit(0)).alias("prefix"),
                         F.col("edge.size").alias("edge_size")))
        state = reliable_checkpoint(state)
    nearer = F.coalesce(2 * F.col("left") >= F.col("edge_size"), F.lit(False))
    return state.select("source", "source_size", "target", "whole",
                        (F.col("prefix") + nearer.cast("long")).alias("threshold"))


def _per_source(limits: DataFrame) -> DataFrame:
    return small_side(limits.withColumnRenamed("source", "s"))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                **shares) -> DataFrame:
    """(doc_id, size, source_size, target, taken) for every document: ``taken`` counts the words the
    mix takes from it, repeats included.

    A NULL text has size 0; documents with a NULL source form one source. Repeated rows share a hash
    and hence a fate. An empty table gives an empty result. ``shares`` go to :func:`source_targets`.
    """
    sized = reliable_checkpoint(sized_documents(docs, id_col, text_col, source_col))
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    limits = hash_thresholds(sized, source_targets(sizes, **shares))
    times = F.col("whole") + (F.col("h") < F.col("threshold")).cast("long")
    return (sized.join(_per_source(limits), F.col("source").eqNullSafe(F.col("s")))
            .select("doc_id", "size", "source_size", "target", (F.col("size") * times).alias("taken"), "source", "h"))


def mixed_documents(docs: DataFrame, **shares) -> DataFrame:
    """The documents of the mix with all their columns: left out, once, or repeated as the mix says.

    A document without words has no weight in any target and stays once.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    sized = docs.select(row, "doc_id", "text", "source")
    plan = reliable_checkpoint(sized_documents(docs))
    limits = hash_thresholds(plan, source_targets(plan.groupBy("source").agg(F.sum("size").alias("source_size")),
                                                  **shares))
    h = F.shiftrightunsigned(F.xxhash64(F.col("doc_id").cast("string"), F.col("text"), F.lit("mix")), 64 - HASH_BITS)
    times = F.when(word_count(F.col("text")) == 0, 1).otherwise(F.col("whole") + (h < F.col("threshold")).cast("long"))
    copies = sized.join(_per_source(limits), F.col("source").eqNullSafe(F.col("s"))).select("row", times.cast("int").alias("times"))
    return copies.where("times > 0").select(F.explode(F.array_repeat("row", F.col("times"))).alias("row")).select("row.*")
