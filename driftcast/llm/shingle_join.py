"""Exact Jaccard join on word shingles: subsets for small sets, inverted lists for large ones.

Two texts link when their sets of word shingles have a Jaccard similarity of at least a threshold.
The result is each text's class (what it can reach by links), so links within a class need not all be
written out; but no link between two classes may be missed.

1. *Equal sets* are one class from the start. From here on a set stands for all its texts.
2. *Lonely shingles.* A set with too many shingles that occur in no other set cannot link with anything.
   A quarter of the shingles, chosen by hash, suffices to rule out most sets. Those left are held against
   each other with a second quarter; only what passes again goes on.
3. *Small sets.* Sets of sizes n and m link exactly if they share some subset of c(n, m) shingles. A small
   set lists its subsets of these few sizes. All sets under one subset link with the smallest of them, if
   with any, so a group of k sets costs k links and no verification.
4. *Large sets.* Each set enters the inverted lists of its rarest shingles, as many as a partner could
   lack, plus one. First every set in a list is compared with the list's cleanest set. Then only sets
   that are still in different classes are compared, which leaves groups of near copies out.
5. The boundary between small and large is the size at which the subsets outnumber the expected
   entries to be scanned in inverted lists.

Sets are identified by 64-bit hashes of their shingles' 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftcast.llm.components import component_labels
from driftcast.llm.sizes import small_side
from driftcast.llm.words import mix, shingles
from driftcast.session import reliable_checkpoint
from xxhash import xxh3_64_intdigest

SAMPLE_BITS = 2
MOST_SUBSETS = 2_000
MOST_KEYS = 100_000  # rows of some 80 bytes: as much as Spark broadcasts by default
SUBSET_SALT = 0x9E3779B97F4A7C15
WORD = (1 << 64) - 1


def shared_needed(n: int, m: int, percent: int) -> int:
    """Least intersection of linked sets of sizes n and m."""
    return -(-percent * (n + m) // (100 + percent))


def partner_sizes(n: int, percent: int) -> range:
    """Sizes that a set linked with one of size n can have."""
    return range(max(1, -(-percent * n // 100)), 100 * n // percent + 1)


def subset_sizes(n: int, percent: int) -> list[int]:
    """Sizes of the subsets that a set of size n must list to meet every possible partner."""
    return sorted({c for m in partner_sizes(n, percent) if (c := shared_needed(n, m, percent)) <= min(n, m)})


def subsets_listed(n: int, percent: int) -> int:
    return sum(comb(n, c) for c in subset_sizes(n, percent))


def size_boundary(list_length: float, percent: int) -> int:
    """Largest size up to which listing subsets costs no more than scanning inverted lists of the given
    mean length."""
    n = 1
    while subsets_listed(n + 1, percent) <= min(MOST_SUBSETS, ((100 - percent) * (n + 1) // 100 + 1) * list_length):
        n += 1
    return n


def subset_keys(values: np.ndarray, percent: int) -> np.ndarray:
    """One hash per listed subset: what remains of the set's sum without the left-out shingles."""
    listed, whole, keys = values.tolist(), sum(values.tolist()), []
    for c in subset_sizes(len(listed), percent):
        salted = whole + c * SUBSET_SALT
        keys += [(salted - sum(left)) & WORD for left in combinations(listed, len(listed) - c)]
    return mix(np.array(keys, np.uint64))


def _signed(values: np.ndarray) -> np.ndarray:
    return values.view(np.int64)


def set_id(values: np.ndarray) -> int:
    """A 63-bit name of a set of shingles."""
    return xxh3_64_intdigest(values.tobytes()) >> 1


def text_sets(docs: DataFrame, size: int, id_col: str, text_col: str) -> DataFrame:
    """(doc_id, text_key, n, set_id, sample) per document; ``sample`` holds the shingles whose hash ends
    in zeros."""
    @F.pandas_udf("n long, set_id long, sample array<long>")
    def describe(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        mask = np.uint64((1 << SAMPLE_BITS) - 1)
        for batch in batches:
            sets = [shingles(t, size) for t in batch]
            yield pd.DataFrame({"n": [len(s) for s in sets], "set_id": [set_id(s) for s in sets],
                                "sample": [_signed(s[(s & mask) == 0]) for s in sets]})

    text = F.col(text_col)
    return docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text).alias("text_key"),
                       describe(text).alias("s")).select("doc_id", "text_key", "s.*")


def lonely_counts(each: DataFrame) -> DataFrame:
    """(set_id, lonely): how many shingles of each set no other set has, from rows of (set_id, h)."""
    lists = each.groupBy("h").agg(F.min("set_id").alias("set_id"), F.max("set_id").alias("other"))
    return lists.where("set_id = other").groupBy("set_id").agg(F.count("*").alias("lonely"))


def possible_sets(described: DataFrame, sampled: DataFrame, percent: int) -> DataFrame:
    """(set_id, n, text_key, lonely) of the sets that may have a partner."""
    # With explode(), Spark would filter out empty samples first, and describe every text twice for it.
    each = sampled.select("set_id", F.explode_outer("sample").alias("h")).where("h is not null")
    lonely = lonely_counts(each)
    sets = (described.where("n > 0").groupBy("set_id")
            .agg(F.first("n").alias("n"), F.min("text_key").alias("text_key")))
    return reliable_checkpoint(sets.join(lonely, "set_id", "left")
                               .withColumn("lonely", F.coalesce("lonely", F.lit(0)))
                               .where(100 * F.col("lonely") <= (100 - percent) * F.col("n")))


def still_possible_sets(sets: DataFrame, percent: int) -> DataFrame:
    """The possible sets that also pass with a second part of their shingles, held against each other only.

    Sets that were ruled out link with nothing, so what a set shares with them alone is lonely too. This
    drops texts that have a common passage but no near copy.
    """
    second = F.filter("shingles", lambda h: h.bitwiseAND(F.lit((1 << SAMPLE_BITS) - 1)) == 1)
    more = lonely_counts(sets.select("set_id", F.explode(second).alias("h"))).withColumnRenamed("lonely", "more")
    lonely = F.col("lonely") + F.coalesce("more", F.lit(0))
    out = reliable_checkpoint(sets.select("set_id", "n", "lonely").join(more, "set_id", "left")
                              .where(100 * lonely > (100 - percent) * F.col("n")).select("set_id"))
    return reliable_checkpoint(sets.drop("lonely").join(small_side(out, MOST_KEYS), "set_id", "left_anti"))


def set_shingles(docs: DataFrame, wanted: DataFrame, size: int, text_col: str) -> DataFrame:
    """(set_id, n, lonely, shingles) of the wanted sets, read again from one text of each."""
    @F.pandas_udf("array<long>")
    def all_shingles(texts: pd.Series) -> pd.Series:
        return pd.Series([_signed(shingles(t, size)) for t in texts])

    texts = docs.select(F.xxhash64(text_col).alias("text_key"), F.col(text_col).alias("text"))
    one = (texts.join(small_side(wanted, MOST_KEYS), "text_key")
           .groupBy("set_id", "n", "lonely").agg(F.first("text").alias("text")))
    return reliable_checkpoint(one.select("set_id", "n", "lonely", all_shingles("text").alias("shingles")))


def mean_list_length(sets: DataFrame) -> float:
    """Mean number of sets in the inverted list of a shingle that several sets share."""
    shared = sets.select(F.explode("shingles").alias("h")).groupBy("h").count().where("count > 1")
    return shared.agg(F.avg("count")).first()[0] or 1.0


def small_links(sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) among small sets: under each shared subset, every set with the smallest one."""
    def listed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keys = [_signed(subset_keys(np.asarray(s, np.int64).view(np.uint64), percent)) for s in batch["shingles"]]
            count = [len(k) for k in keys]
            sizes = [np.repeat(subset_sizes(n, percent), [comb(n, c) for c in subset_sizes(n, percent)])
                     for n in batch["n"].tolist()]
            yield pd.DataFrame({"key": np.concatenate(keys) if keys else [], "c": np.concatenate(sizes) if keys else [],
                                "set_id": np.repeat(batch["set_id"].to_numpy(), count),
                                "n": np.repeat(batch["n"].to_numpy(), count)})

    entries = sets.mapInPandas(listed, "key long, c long, set_id long, n long")
    first = entries.groupBy("key", "c").agg(F.min(F.struct("n", "set_id")).alias("p"), F.count("*").alias("k"))
    first = first.where("k > 1").select("key", "c", F.col("p.n").alias("m"), F.col("p.set_id").alias("b"))
    enough = (100 + percent) * F.col("c") >= percent * (F.col("n") + F.col("m"))
    return (entries.join(first, ["key", "c"]).where(enough & (F.col("set_id") != F.col("b")))
            .select(F.col("set_id").alias("a"), "b").distinct())


def rare_entries(sets: DataFrame, percent: int) -> DataFrame:
    """(h, set_id, n, lonely, at): each set in the lists of its rarest shingles.

    ``at`` is the shingle's place in the set, rarest first. A set can lack at most ``n - ceil(n * t)``
    shingles of a partner, so the rarest of that number plus one suffice; lonely ones come first and
    need no list.
    """
    each = sets.select("set_id", "n", F.explode("shingles").alias("h"))
    shared = each.groupBy("h").agg(F.count("*").alias("k")).where("k > 1")
    ranked = (each.join(shared, "h").groupBy("set_id", "n")
              .agg(F.sort_array(F.collect_list(F.struct("k", "h"))).alias("r")))
    room = F.expr(f"cast(floor({100 - percent} * n / 100) as int) + 1 - (n - size(r))")
    return (ranked.where(room > 0).select("set_id", "n", (F.col("n") - F.size("r")).alias("lonely"),
                                          F.posexplode(F.slice("r", F.lit(1), room.cast("int"))).alias("i", "e"))
            .select("e.h", "set_id", "n", "lonely", (F.col("lonely") + F.col("i")).alias("at")))


def may_link(n: Column, at: Column, m: Column, at_m: Column, percent: int) -> Column:
    """Whether sets whose first common shingle has these places can still share enough."""
    return (100 + percent) * F.least(n - at, m - at_m) >= percent * (n + m)


def verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose whole sets reach the threshold."""
    side = lambda name: sets.select(F.col("set_id").alias(name), F.col("shingles").alias(f"s{name}"))
    both = F.size(F.array_intersect("sa", "sb"))
    return (pairs.join(side("a"), "a").join(side("b"), "b")
            .where(100 * both >= percent * (F.size("sa") + F.size("sb") - both)).select("a", "b"))


def large_links(sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that connect the classes of all sets given."""
    entries = reliable_checkpoint(rare_entries(sets, percent))
    cleanest = (entries.groupBy("h").agg(F.min(F.struct("lonely", "set_id", "n", "at")).alias("p"), F.count("*").alias("k"))
                .where("k > 1").select("h", "p"))
    stars = (entries.join(cleanest, "h").where(F.col("set_id") != F.col("p.set_id"))
             .where(may_link(F.col("n"), F.col("at"), F.col("p.n"), F.col("p.at"), percent))
             .select(F.col("set_id").alias("a"), F.col("p.set_id").alias("b")).distinct())
    near = reliable_checkpoint(verified(stars, sets, percent))
    label = component_labels(near).withColumnRenamed("node", "set_id")
    placed = reliable_checkpoint(entries.join(label, "set_id", "left")
                                 .select("h", "set_id", "n", "at", F.coalesce("label", "set_id").alias("label")))
    mixed = placed.groupBy("h").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low <> high")
    open_entries = placed.join(mixed.select("h"), "h")
    x, y = open_entries.alias("x"), open_entries.alias("y")
    across = (x.join(y, (F.col("x.h") == F.col("y.h")) & (F.col("x.set_id") < F.col("y.set_id"))
                     & (F.col("x.label") != F.col("y.label"))
                     & may_link(F.col("x.n"), F.col("x.at"), F.col("y.n"), F.col("y.at"), percent))
              .select(F.col("x.set_id").alias("a"), F.col("y.set_id").alias("b")).distinct())
    return near.union(verified(across, sets, percent))


def text_classes(docs: DataFrame, size: int, percent: int, id_col: str, text_col: str) -> tuple[DataFrame, DataFrame]:
    """Each document's set (see :func:`text_sets`), and (set_id, label) with one label per class of sets."""
    sampled = text_sets(docs, size, id_col, text_col)
    described = reliable_checkpoint(sampled.drop("sample"))
    possible = possible_sets(described, sampled, percent)
    sets = still_possible_sets(set_shingles(docs, possible, size, text_col), percent)
    boundary = size_boundary(mean_list_length(sets), percent)
    links = small_links(sets.where(F.col("n") <= boundary), percent).union(
        large_links(sets.where(F.col("n") >= min(partner_sizes(boundary + 1, percent))), percent))
    label = reliable_checkpoint(component_labels(links)).withColumnRenamed("node", "set_id")
    return described, label


def similar_documents(docs: DataFrame, size: int = 5, percent: int = 80, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """(doc_id, n_shingles, component_id) for every document.

    ``component_id`` is the smallest id that the document reaches by links of at least ``percent``
    similarity, its own included. A text with fewer than ``size`` words is one shingle; NULL and texts
    without words have none and link with nothing. Repeated rows are returned each; a NULL id counts
    as larger than any other and is a component's id only if no other is there.
    """
    described, label = text_classes(docs, size, percent, id_col, text_col)
    least = described.where("n > 0").groupBy("set_id").agg(F.min("doc_id").alias("least"))
    named = least.join(small_side(label, MOST_KEYS), "set_id", "left").withColumn("label", F.coalesce("label", "set_id"))
    linked = named.groupBy("label").agg(F.min("least").alias("component_id"))
    component = named.join(linked, "label").select("set_id", "component_id")
    return (described.join(component, "set_id", "left")
            .select("doc_id", F.col("n").alias("n_shingles"),
                    F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")))


def one_per_class(docs: DataFrame, size: int = 5, percent: int = 80, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """The documents with all their columns, but only one of each class of linked texts: the one with the
    smallest id (NULL last). If that row is repeated, one copy stays. Texts without words all stay."""
    described, label = text_classes(docs, size, percent, id_col, text_col)
    placed = (described.where("n > 0").join(small_side(label, MOST_KEYS), "set_id", "left")
              .withColumn("label", F.coalesce("label", "set_id")))
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key")
    groups = (placed.groupBy("label").agg(F.min(order).alias("first"), F.count("*").alias("k")).where("k > 1"))
    texts = (placed.select("label", "text_key").distinct().join(groups.select("label", "first"), "label")
             .select("text_key", "label", "first"))
    row = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col(id_col).alias("id"),
                      F.xxhash64(text_col).alias("text_key"))
    judged = row.join(small_side(reliable_checkpoint(texts), MOST_KEYS), "text_key", "left")
    chosen = F.col("id").eqNullSafe(F.col("first.doc_id")) & (F.col("text_key") == F.col("first.text_key"))
    alone = judged.where("label is null").select("row.*")
    return alone.unionByName(judged.where(chosen).groupBy("label").agg(F.first("row").alias("row")).select("row.*"))
