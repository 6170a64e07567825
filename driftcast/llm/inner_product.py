"""Exact top-k inner products by norm-bucketed retrieval.

Vectors are dealt to buckets of bounded size by length, longest first. A query's k-th best score so
far, divided by its own length and a bucket's greatest length, is the least cosine that a vector of
the bucket must have to matter (the local threshold):

* above 1, no vector of the bucket can matter: the query never visits the bucket;
* otherwise, within the bucket, either only the prefix of vectors that are long enough is multiplied
  (length pruning), or, when the threshold is high, only vectors whose coordinate on the query's
  main axis lies in the range that this cosine allows (coordinate pruning).

What remains is verified with whole integer products. The first thresholds come from the bucket of
the longest vectors. Queries meet buckets in blocks, so a task holds one bucket and one block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from driftcast.llm.sizes import small_side
from driftcast.session import reliable_checkpoint

BUCKET_ROWS = 8_192
QUERY_BLOCK = 2_048
HIGH_COSINE = 0.8
EXACT = float(1 << 53)
# NULL ids travel as 0 with a flag: in a pandas column that holds a NULL, large ids would be rounded.
FOUND = "query_row long, query_id long, query_unnamed boolean, vec_id long, unnamed boolean, score long"


def quantised(vector: Column, scale: int = 256) -> Column:
    """``floor(scale * x)`` of every component; NULL for vectors that are NULL or hold a component that
    is NULL or not finite."""
    as_double = F.transform(vector, lambda x: x.cast("double"))
    bad = F.exists(as_double, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~F.coalesce(bad, F.lit(True)), F.transform(as_double, lambda x: F.floor(x * scale).cast("long")))


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Rows of equal width; shorter vectors are filled with zeros."""
    out = np.zeros((len(vectors), width), np.int64)
    for i, v in enumerate(vectors):
        out[i, :len(v)] = v
    return out


def _products(q: np.ndarray, v: np.ndarray) -> np.ndarray:
    """Integer products; through floating point only while every sum stays exact in it."""
    largest = float(np.abs(q).max(initial=0)) * float(np.abs(v).max(initial=0)) * max(1, q.shape[1])
    if largest < EXACT:
        return (q.astype(np.float64) @ v.astype(np.float64).T).astype(np.int64)
    return q @ v.T


def candidates(q: np.ndarray, length: float, least: float, v: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions in a bucket (sorted by length, longest first) that may score at least ``least``."""
    if least <= 0 or not length:
        return np.arange(len(v))
    enough = int(np.searchsorted(-lengths, -least / length * (1 - 1e-9), side="right"))
    cosine = least / (length * lengths[0]) if len(lengths) and lengths[0] else 0.0
    if cosine < HIGH_COSINE or not enough:
        return np.arange(enough)
    axis = int(np.abs(q).argmax())
    x = q[axis] / length
    slack = np.sqrt(max(0.0, 1 - x * x) * max(0.0, 1 - cosine * cosine)) + 1e-9
    on_axis = v[:enough, axis] / np.maximum(lengths[:enough], 1e-12)
    low = x * cosine - slack if cosine > -x else -1.0
    high = x * cosine + slack if cosine > x else 1.0
    return np.flatnonzero((on_axis >= low) & (on_axis <= high))


def best_in_bucket(queries: pd.DataFrame, bucket: pd.DataFrame, k: int) -> pd.DataFrame:
    """The k best vectors of one bucket for each query of a block; ties go to the smaller id."""
    columns = {"query_row": [], "query_id": [], "query_unnamed": [], "vec_id": [], "unnamed": [], "score": []}
    if len(queries) and len(bucket):
        bucket = bucket.sort_values(["norm", "row"], ascending=[False, True], kind="stable")
        width = max(queries["v"].map(len).max(), bucket["v"].map(len).max())
        q, v = _matrix(queries["v"], width), _matrix(bucket["v"], width)
        rows, ids, lengths = bucket["row"].to_numpy(), bucket["vec_id"].to_numpy(), bucket["norm"].to_numpy()
        unnamed = bucket["unnamed"].to_numpy()
        for at in range(0, len(q), 256):
            part = slice(at, at + 256)
            least = queries["least"].to_numpy(float)[part]
            scores = None
            about = [queries[c].to_numpy()[part] for c in ("row", "vec_id", "unnamed", "norm")]
            for i, (row, name, nameless, length, bar) in enumerate(zip(*about, least)):
                near = candidates(q[at + i], length, bar, v, lengths)
                if len(near) > len(v) // 4:
                    scores = _products(q[part], v) if scores is None else scores
                    s = scores[i][near]
                else:
                    s = _products(q[at + i:at + i + 1], v[near])[0]
                other = rows[near] != row
                near, s = near[other], s[other]
                if len(s) > k:
                    top = s >= np.partition(s, len(s) - k)[len(s) - k]
                    near, s = near[top], s[top]
                order = np.lexsort((ids[near], unnamed[near], -s))[:k]
                columns["query_row"] += [row] * len(order)
                columns["query_id"] += [name] * len(order)
                columns["query_unnamed"] += [nameless] * len(order)
                columns["vec_id"] += ids[near[order]].tolist()
                columns["unnamed"] += unnamed[near[order]].tolist()
                columns["score"] += s[order].tolist()
    return pd.DataFrame(columns)


def _search(queries: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """Each query (with its ``bucket`` and ``block``) against the vectors of its bucket."""
    blocks = small_side(queries.select("bucket", "block").distinct())
    dealt = vectors.join(blocks, "bucket")
    dealt = dealt.toDF(*dealt.columns)

    def compare(_, left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        return best_in_bucket(left, right, k)

    return (queries.groupBy("bucket", "block").cogroup(dealt.groupBy("bucket", "block"))
            .applyInPandas(compare, FOUND))


def _ranked(found: DataFrame, k: int) -> DataFrame:
    best = Window.partitionBy("query_row").orderBy(F.desc("score"), "unnamed", "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def top_products(vectors: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id",
                 vector_col: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): for each row that ``is_query`` selects, its k highest integer
    products with all other rows, ties to the smaller id (all rows, if there are fewer than k).

    Rows are told apart by position, so rows that repeat an id are queries and candidates of their own.
    Vectors that are NULL or hold NULL or non-finite components take no part; shorter vectors count as
    filled with zeros. An empty table gives an empty result.
    """
    valid = vectors.select(F.coalesce(F.col(id_col), F.lit(0)).cast("long").alias("vec_id"),
                           F.col(id_col).isNull().alias("unnamed"), F.coalesce(is_query, F.lit(False)).alias("asks"),
                           quantised(F.col(vector_col)).alias("v")).where("v is not null")
    square = F.aggregate("v", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    valid = reliable_checkpoint(valid.withColumn("norm", F.sqrt(square)))
    buckets = max(1, -(-valid.count() // BUCKET_ROWS))
    placed = reliable_checkpoint(valid.repartitionByRange(buckets, F.desc("norm"), F.col("vec_id"))
                                 .withColumn("bucket", F.spark_partition_id())
                                 .withColumn("row", F.monotonically_increasing_id()))
    longest = placed.groupBy("bucket").agg(F.max("norm").alias("longest"))
    first = placed.agg(F.min("bucket")).first()[0] or 0
    blocks = max(1, -(-placed.where("asks").count() // QUERY_BLOCK))
    asked = (placed.where("asks").drop("bucket").withColumn("block", F.pmod(F.xxhash64("row"), F.lit(blocks)))
             .withColumn("least", F.lit(float("-inf"))))
    start = reliable_checkpoint(_ranked(_search(asked.withColumn("bucket", F.lit(first)),
                                                placed.where(F.col("bucket") == first), k), k))
    bar = start.where(F.col("rank") == k).select(F.col("query_row").alias("row"), F.col("score").cast("double").alias("bar"))
    informed = asked.join(bar, "row", "left").withColumn("least", F.coalesce("bar", "least")).drop("bar")
    visits = informed.join(small_side(longest.where(F.col("bucket") != first)),
                           F.col("least") <= F.col("norm") * F.col("longest") * (1 + 1e-9)).drop("longest")
    rest = _search(visits, placed.where(F.col("bucket") != first), k)
    return (_ranked(start.drop("rank").unionByName(rest), k)
            .select(F.when(~F.col("query_unnamed"), F.col("query_id")).alias("query_id"), F.col("rank").cast("int").alias("rank"),
                    F.when(~F.col("unnamed"), F.col("vec_id")).alias("vec_id"), "score"))
