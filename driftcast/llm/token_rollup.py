"""Token totals by source, language and tokenizer version, maintained by signed deltas.

Totals are sums, so a change needs no recount: an insert adds a document's tokens, a delete takes
them off, a revision takes the old count off and adds the new one. A batch of changes is reduced to one
signed row per group before anything is stored. Every batch has a folder of its own; committing it
again replaces that folder with the same rows, so a batch that is retried counts once.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftcast.llm.bpe import BpeTokenizer
from driftcast.llm.words import slices

GROUP = ("source", "lang", "tokenizer")
DELTA = "source string, lang string, tokenizer string, documents long, tokens long"


def count_tokens(docs: DataFrame, definition: str, text_col: str = "text", count_col: str = "tokens") -> DataFrame:
    """Add the number of tokens of every whole text; 0 for NULL and ''."""
    shipped = docs.sparkSession.sparkContext.broadcast(definition)

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tokenizer, known = BpeTokenizer(shipped.value), {}
        for batch in batches:
            sizes = [len(ids) // 4 for part in slices(batch) for ids in tokenizer.encode(part, known)]
            yield pd.Series(sizes, dtype="int64")

    return docs.withColumn(count_col, count(F.col(text_col)))


def signed_deltas(changes: DataFrame) -> DataFrame:
    """One row per group from changes with the columns source, lang, tokenizer, ``old_tokens`` (NULL for an
    insert) and ``new_tokens`` (NULL for a delete). A change with neither does nothing; NULL sources and
    languages are groups of their own."""
    was, now = F.col("old_tokens"), F.col("new_tokens")
    return (changes.groupBy(*GROUP)
            .agg(F.sum(now.isNotNull().cast("long") - was.isNotNull().cast("long")).alias("documents"),
                 F.sum(F.coalesce(now, F.lit(0)) - F.coalesce(was, F.lit(0))).alias("tokens"))
            .where("documents <> 0 or tokens <> 0"))


def commit_batch(changes: DataFrame, store: str, batch: int) -> None:
    """Store the deltas of batch number ``batch``; committing the same batch again changes nothing."""
    signed_deltas(changes).write.mode("overwrite").parquet(f"{store}/batch={batch}")


def token_totals(spark: SparkSession, store: str) -> DataFrame:
    """(source, lang, tokenizer, documents, tokens) over all committed batches; groups that are down to
    no documents are left out."""
    deltas = spark.read.schema(DELTA).parquet(f"{store}/batch=*")
    return deltas.groupBy(*GROUP).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")).where(
        "documents > 0")
