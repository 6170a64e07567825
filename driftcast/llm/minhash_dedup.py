"""Near copies found by MinHash: sketches of fast filling bins, banding, and a check of the full sets.

1. *Sketch.* A set's shingles are thrown into ``BINS`` bins in rounds; a bin keeps the smallest hash of the
   first round that reaches it. After one round per bin, every further round throws all shingles into one
   fixed bin, so that each bin is filled for sure. Few rounds are needed unless the set is small. Two sets
   agree in a bin about as often as their Jaccard similarity, with less spread than independent hashes.
2. *Bands.* Sets that agree in all ``ROWS`` bins of a band meet. Of two sets at 80% similarity, three pairs
   in a million meet in none of the ``BINS / ROWS`` bands.
3. *Stars.* Each set is checked against the smallest set that it meets. That connects a group of thousands
   of near copies with one check for each.
4. *The rest.* Where a band still holds sets of different classes, those of similar size are checked with
   each other. Where it holds more than ``CROWD`` classes, such as copies just below the threshold, whole
   blocks of sets are compared by matrix products, which write no pairs.

Every link is confirmed on full sets. Sets are named by 63-bit hashes; equal sets are one from the start.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from driftcast.llm.components import component_labels
from driftcast.llm.sizes import small_side
from driftcast.llm.words import mix, shingles
from driftcast.session import reliable_checkpoint

ROWS = 6
BINS = 42 * ROWS
CROWD = 20
BLOCK = 1_024
COLUMNS = 4_096
MOST_KEYS = 100_000
_ROUND = np.uint64(0x9E3779B97F4A7C15)
_SHIFTS = np.arange(1, 2 * BINS + 1, dtype=np.uint64) * _ROUND
_LOW = np.uint64((1 << 24) - 1)


def sketch(values: np.ndarray) -> np.ndarray:
    """One hash per bin for a set of distinct hashes that is not empty."""
    bins = np.full(BINS, np.iinfo(np.uint64).max)
    empty = np.ones(BINS, bool)
    for round_no in range(2 * BINS):
        thrown = mix(values + _SHIFTS[round_no])
        if round_no < BINS:
            at = (((thrown & _LOW) * np.uint64(BINS)) >> np.uint64(24)).astype(np.int64)
            new = empty[at]
            np.minimum.at(bins, at[new], thrown[new])
            empty[at] = False
        elif empty[round_no - BINS]:
            bins[round_no - BINS] = thrown.min()
            empty[round_no - BINS] = False
        if not empty.any():
            break
    return bins


def bands(values: np.ndarray) -> np.ndarray:
    """One hash per band of the sketch; equal only for the same band."""
    rows = sketch(values).reshape(-1, ROWS)
    total = np.arange(len(rows), dtype=np.uint64)
    for i in range(ROWS):
        total = mix(total * _ROUND + rows[:, i])
    return total


def described_texts(docs: DataFrame, size: int, id_col: str, text_col: str) -> DataFrame:
    """(doc_id, text_key, n, set_id, bands) per document, from one pass over the texts."""
    @F.pandas_udf("n long, set_id long, bands array<long>")
    def describe(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingles(t, size) for t in batch]
            yield pd.DataFrame({"n": [len(s) for s in sets], "set_id": [xxh3_64_intdigest(s.tobytes()) >> 1 for s in sets],
                                "bands": [bands(s).view(np.int64) if len(s) else None for s in sets]})

    text = F.col(text_col)
    return docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text).alias("text_key"),
                       describe(text).alias("s")).select("doc_id", "text_key", "s.*")


def meetings(sets: DataFrame) -> DataFrame:
    """(band, set_id, n) of the sets that meet others, from distinct sets with their bands."""
    each = sets.select("set_id", "n", F.explode("bands").alias("band"))
    shared = each.groupBy("band").agg(F.min("set_id").alias("low"), F.max("set_id").alias("high")).where("low <> high")
    return each.join(shared.select("band"), "band")


def full_sets(docs: DataFrame, wanted: DataFrame, size: int, text_col: str) -> DataFrame:
    """(set_id, shingles) of the wanted (set_id, text_key), read again from one text of each."""
    @F.pandas_udf("array<long>")
    def all_shingles(texts: pd.Series) -> pd.Series:
        return pd.Series([shingles(t, size).view(np.int64) for t in texts])

    texts = docs.select(F.xxhash64(text_col).alias("text_key"), F.col(text_col).alias("text"))
    one = texts.join(small_side(wanted, MOST_KEYS), "text_key").groupBy("set_id").agg(F.first("text").alias("text"))
    return one.select("set_id", all_shingles("text").alias("shingles"))


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough."""
    side = lambda name: sets.select(F.col("set_id").alias(name), F.col("shingles").alias(f"of_{name}"))
    shared = F.size(F.array_intersect("of_a", "of_b"))
    return (pairs.join(side("a"), "a").join(side("b"), "b")
            .where(100 * shared >= percent * (F.size("of_a") + F.size("of_b") - shared)).select("a", "b"))


def with_labels(met: DataFrame, links: DataFrame) -> DataFrame:
    """(band, set_id, n, label, crowded) in the bands that hold sets of more than one class; ``label`` is the
    class that the links so far give a set."""
    label = component_labels(links).withColumnRenamed("node", "set_id")
    placed = reliable_checkpoint(met.join(label, "set_id", "left").withColumn("label", F.coalesce("label", "set_id")))
    classes = placed.select("band", "label").distinct().groupBy("band").agg(F.count("*").alias("classes")).where("classes > 1")
    return reliable_checkpoint(placed.join(classes.select("band", (F.col("classes") > CROWD).alias("crowded")), "band"))


def across_classes(placed: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of sets that meet in a band of few classes, could be similar by size and are in different ones."""
    few = placed.where("not crowded")
    x, y = few.alias("x"), few.alias("y")
    similar = 100 * F.least("x.n", "y.n") >= percent * F.greatest("x.n", "y.n")
    return (x.join(y, (F.col("x.band") == F.col("y.band")) & (F.col("x.set_id") < F.col("y.set_id"))
                   & (F.col("x.label") != F.col("y.label")) & similar)
            .select(F.col("x.set_id").alias("a"), F.col("y.set_id").alias("b")).distinct())


def connected(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the first one that it reaches by links, from the products of their 0-1 matrix."""
    size = np.array([len(s) for s in sets])
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = times[column] > 1
    column, row = (np.cumsum(times > 1) - 1)[column[common]], np.repeat(np.arange(len(sets)), size)[common]
    order = np.argsort(column, kind="stable")
    column, row = column[order], row[order]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
        part = slice(*np.searchsorted(column, [start, start + COLUMNS]))
        has = np.zeros((len(sets), COLUMNS), np.float32)
        has[row[part], column[part] - start] = 1
        shared += has @ has.T
    linked = (100 + percent) * shared.astype(np.int64) >= percent * (size[:, None] + size[None, :])
    np.fill_diagonal(linked, True)
    first = np.arange(len(sets))
    while True:
        lower = np.where(linked, first[None, :], len(sets)).min(1)
        if np.array_equal(lower, first):
            return first
        first = lower


def crowd_links(placed: DataFrame, full: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that connect the sets of each crowded band as all their pairs would.

    Sets are compared in blocks of about ``BLOCK``, every block with every other of its band, so a task holds
    two blocks, and no pair is written that is not needed.
    """
    crowd = placed.where("crowded").select("band", "set_id")
    blocks = crowd.groupBy("band").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int")
    dealt = (crowd.join(blocks, "band").withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("band", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "set_id"))

    def compare(sets: pd.DataFrame) -> pd.DataFrame:
        name = sets["set_id"].to_numpy()
        return pd.DataFrame({"a": name, "b": name[connected(sets["shingles"].tolist(), percent)]}).query("a != b")

    return dealt.join(full, "set_id").groupBy("band", "i", "j").applyInPandas(compare, "a long, b long").distinct()


def near_copies(docs: DataFrame, size: int = 5, percent: int = 80, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every document.

    Texts link if the sets of their lower-cased ``size``-word windows have a Jaccard similarity of at least
    ``percent``. ``component_id`` is the smallest id that a document reaches by links, its own included, and
    ``kept`` tells whether that is the document itself. A text with fewer words is one window; NULL and texts
    without words have none and link with nothing. Repeated rows are returned each; a NULL id counts as
    larger than any other.
    """
    described = reliable_checkpoint(described_texts(docs, size, id_col, text_col))
    sets = described.where("n > 0").groupBy("set_id").agg(
        F.first("n").alias("n"), F.min("text_key").alias("text_key"), F.min("doc_id").alias("least"), F.first("bands").alias("bands"))
    sets = reliable_checkpoint(sets)
    met = reliable_checkpoint(meetings(sets))
    involved = sets.select("set_id", "text_key").join(met.select("set_id").distinct(), "set_id", "left_semi")
    full = reliable_checkpoint(full_sets(docs, reliable_checkpoint(involved), size, text_col))
    lowest = met.groupBy("band").agg(F.min("set_id").alias("b"))
    stars = met.join(lowest, "band").groupBy(F.col("set_id").alias("a")).agg(F.min("b").alias("b")).where("a <> b")
    links = reliable_checkpoint(confirmed(stars, full, percent))
    placed = with_labels(met, links)
    rest = confirmed(across_classes(placed, percent), full, percent).union(crowd_links(placed, full, percent))
    label = component_labels(links.union(rest)).withColumnRenamed("node", "set_id")
    named = sets.select("set_id", "least").join(label, "set_id", "left").withColumn("label", F.coalesce("label", "set_id"))
    least = named.groupBy("label").agg(F.min("least").alias("component_id"))
    component = named.join(least, "label").select("set_id", "component_id")
    own = F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return (described.join(component, "set_id", "left")
            .select("doc_id", F.col("n").alias("n_shingles"), own.alias("component_id"), F.col("doc_id").eqNullSafe(own).alias("kept")))
