"""Host-level quality rules: a document is judged by its own counts and by the record of its host.

1. Every text gets its base counts and a base verdict (too short, or too much of it repeated).
2. Failures are summed per host, and an empirical beta prior is fitted to the hosts' failure rates.
3. A host's rate is shrunk towards the prior mean: ``(a + failures) / (a + b + documents)``. A host
   with few documents stays near the mean; a large host is judged by its own record.
4. Documents of a host whose shrunk rate exceeds ``max_rate`` are rejected as well.

Only one row per host and one row with the prior's moments leave the documents' own tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftcast.llm.text_stats import base_counts
from driftcast.llm.sizes import small_side
from driftcast.session import reliable_checkpoint

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
MAX_HOST_FAILURE_RATE = 0.5


COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def document_counts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    host_col: str = "source") -> DataFrame:
    """(id, host, base counts, base_failed) per document. A NULL text counts as having no words."""
    @F.pandas_udf(", ".join(f"{c} long" for c in COUNTS))
    def counted_words(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame([base_counts(t) for t in batch], columns=COUNTS, dtype="int64")

    counted = docs.select(F.col(id_col).alias("doc_id"), F.col(host_col).alias("host"),
                          counted_words(F.col(text_col)).alias("c"))
    failed = ((F.col("n_words") < MIN_WORDS)
              | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")))
    return counted.select("doc_id", "host", "c.*").withColumn("base_failed", failed)


def beta_prior(hosts: DataFrame) -> tuple[float, float]:
    """(a, b) of a beta distribution fitted by moments to rows of (n, failures), one per host.

    The spread that binomial noise explains is taken off the observed spread. Without any spread
    beyond noise the prior is as strong as the mean host; with no hosts it is uniform.
    """
    r = hosts.agg(F.count("*").alias("k"), F.sum("n").alias("n"), F.sum("failures").alias("f"),
                  F.sum(F.col("n") * F.col("n")).alias("nn"),
                  F.sum(F.col("failures") * F.col("failures") / F.col("n")).alias("ff")).first()
    if not r["k"]:
        return 1.0, 1.0
    mean = (r["f"] + 0.5) / (r["n"] + 1.0)
    noise = mean * (1 - mean)
    between = r["ff"] - r["n"] * mean * mean - (r["k"] - 1) * noise
    spread = between / max(r["n"] - r["nn"] / r["n"], 1e-9)
    strength = noise / spread - 1 if spread > 0 else r["n"] / r["k"]
    strength = min(max(strength, 1.0), r["n"] / r["k"] + 1.0)
    return mean * strength, (1 - mean) * strength


def host_rates(counts: DataFrame) -> DataFrame:
    """(host, n, failures, rate) with the shrunk failure rate; documents without a host have no row."""
    hosts = (counts.where(F.col("host").isNotNull()).groupBy("host")
             .agg(F.count("*").alias("n"), F.sum(F.col("base_failed").cast("long")).alias("failures")))
    a, b = beta_prior(hosts)
    return hosts.withColumn("rate", (F.col("failures") + a) / (F.col("n") + (a + b)))


def apply_host_rules(docs: DataFrame, max_rate: float = MAX_HOST_FAILURE_RATE, id_col: str = "doc_id",
                     text_col: str = "text", host_col: str = "source") -> DataFrame:
    """One row per document: its base counts, ``base_failed``, ``host_rate`` and ``kept``.

    Repeated rows are judged and returned each; a document with a NULL host is judged by its own
    counts alone (``host_rate`` NULL); an empty table gives an empty result.
    """
    counts = reliable_checkpoint(document_counts(docs, id_col, text_col, host_col))
    rates = small_side(reliable_checkpoint(host_rates(counts).select("host", F.col("rate").alias("host_rate"))))
    bad_host = F.coalesce(F.col("host_rate") > max_rate, F.lit(False))
    return (counts.join(rates, "host", "left")
            .select("doc_id", *COUNTS, "base_failed", (~F.col("base_failed") & ~bad_host).alias("kept"), "host_rate"))
