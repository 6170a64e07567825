"""Prepare a training corpus from the documents table.

Stages, in order: drop documents that the quality classifier rejects, keep one document of each group
of near copies, take secrets out of the texts, mix the sources to their target weights, and encode the
result, with the text decoded again beside the token ids. Each stage is written as Parquet and read
again by the next one, so a lost executor or a stopped run costs at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftcast.llm import bpe, quality_rank, secret_ledger, shingle_join, source_mix
from driftcast.llm.queries import vocabulary
from driftcast.session import new_work_dir
from driftcast.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier, learnt from all labels, does not reject.

    NULL and empty texts are scored like any other text without words, so they go when those do.
    """
    model = quality_rank.learn_quality(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(quality_rank.quality_score(model, F.col("text")) >= 0.5)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies (five-word shingles, 80% similar): the smallest id.

    Documents without words are no copies of anything and stay, as do documents without an id that are
    alone. Of rows that repeat the smallest id of their group, one stays.
    """
    return shingle_join.one_per_class(docs)


def take_out_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with every secret in their texts replaced by a mark."""
    return secret_ledger.redact_documents(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return source_mix.mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with their token ids and the text decoded from these."""
    return bpe.encode_documents(docs, vocabulary(spark), decoded_col="decoded_text")


STAGES = [
    ("quality classifier", keep_good),
    ("near copies", drop_near_copies),
    ("secrets", take_out_secrets),
    ("source mix", mix),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table in ``sf_dir``; returns the encoded corpus."""
    folder = new_work_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{number}.parquet"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
