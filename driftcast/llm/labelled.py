"""Labelled rows for fitting classifiers: all of them, or a bounded sample spread evenly by hash."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def known_labels(labels: DataFrame, label_col: str, exclude=None, id_col: str = "doc_id") -> DataFrame:
    """Distinct (id, label) with an id and a label of 0 or 1, without the ids that ``exclude`` holds out."""
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
    known = known.where(F.col("id").isNotNull() & F.col("label").isin(0, 1)).distinct()
    return known if exclude is None else known.where(~exclude(F.col("id")))


def labelled_sample(docs: DataFrame, labels: DataFrame, label_col: str, per_class: int,
                    exclude=None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(text, label, weight) of at most ``per_class`` labelled rows for each of the labels 0 and 1.

    ``exclude`` is a condition on the id column that keeps rows out of the sample (held-out rows).
    Rows are chosen by the hash of their id, so reruns choose the same. ``weight`` is the number of
    labelled rows of the class that each chosen row stands for. Only the chosen ids, at most
    ``2 * per_class`` rows, are broadcast to the scan of the documents. Of documents that repeat an id, one
    text counts; the rows come in order of their ids, however the tables are partitioned.
    """
    known = known_labels(labels, label_col, exclude, id_col)
    sizes = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    chosen = None
    for label in (0, 1):
        part = (known.where(F.col("label") == label).orderBy(F.xxhash64("id"), "id").limit(per_class)
                .withColumn("weight", F.lit(max(1.0, sizes.get(label, 0) / per_class))))
        chosen = part if chosen is None else chosen.unionByName(part)
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .join(F.broadcast(chosen), "id").groupBy("id", "label", "weight").agg(F.min("text").alias("text"))
            .orderBy("id", "label").select("text", "label", "weight"))
