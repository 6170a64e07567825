"""Connected components of a graph given as a table of links, without gathering any component."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftcast.session import reliable_checkpoint


def _both_ways(links: DataFrame) -> DataFrame:
    return links.select("a", "b").union(links.select(F.col("b"), F.col("a")))


def _star(links: DataFrame, larger: bool) -> DataFrame:
    """Point neighbours of every node at the node's smallest neighbour (itself included): its larger
    neighbours, or its smaller ones and the node itself."""
    near = _both_ways(links) if larger else links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    smallest = near.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    pointed = near.join(smallest, "a")
    out = pointed.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")) if larger else (
        pointed.select(F.col("b").alias("a"), F.col("m").alias("b")).union(smallest.select("a", F.col("m").alias("b"))))
    return out.where("a <> b").distinct()


def component_labels(links: DataFrame) -> DataFrame:
    """(node, label) for every node of ``links`` (long columns a, b): the smallest node it can reach.

    Large and small stars alternate until nothing changes; the number of rounds grows with the
    logarithm of the longest chain. Each round is checkpointed, so a lost executor costs one round.
    """
    now = reliable_checkpoint(links.where("a <> b").select("a", "b").distinct())
    mark = None
    while True:
        now = reliable_checkpoint(_star(_star(now, True), False))
        new = now.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if new == mark:
            break
        mark = new
    return now.select(F.col("a").alias("node"), F.col("b").alias("label")).union(
        now.select(F.col("b"), F.col("b")).distinct())
