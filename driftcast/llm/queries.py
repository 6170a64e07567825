"""The jobs that apply each training-data operator to a folder of tables.

Every job takes ``(spark, folder)`` and returns a lazy DataFrame over the whole table it reads.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from driftcast.llm import (bpe, host_rules, inner_product, minhash_dedup, quality_rank, secret_ledger, shingle_join,
                           token_alignment, toxicity, warc_bundles)
from driftcast.llm import source_mix as source_mix_operator
from driftcast.sources.tables import read_table


def fold_is(folds: int, fold: int):
    """Condition on an id column: the checksum of the id as text falls in ``fold`` of ``folds``."""
    return lambda doc_id: F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == fold, F.lit(False))


def _scored(docs: DataFrame, held_out, score: Column) -> DataFrame:
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; a third of the labels is held out to measure it."""
    docs, held_out = read_table(spark, folder, "documents"), fold_is(3, 1)
    model = quality_rank.learn_quality(docs, read_table(spark, folder, "labels"), held_out)
    return _scored(docs, held_out, quality_rank.quality_score(model, F.col("text")))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document; a fifth of the labels is held out to measure it."""
    docs, held_out = read_table(spark, folder, "documents"), fold_is(5, 0)
    model = toxicity.learn_toxicity(docs, read_table(spark, folder, "labels"), held_out)
    return _scored(docs, held_out, toxicity.toxicity_score(spark, model, F.col("text")))


def host_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Base counts of every document and the verdict of the host-level rules."""
    return host_rules.apply_host_rules(read_table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """What a mix of all sources takes from every document."""
    mixed = source_mix_operator.mix_sources(read_table(spark, folder, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five highest inner products of every fiftieth vector with all other vectors."""
    asks = F.col("vec_id") % 50 == 0
    return inner_product.top_products(read_table(spark, folder, "embeddings"), asks)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as found in the archives written from the pages."""
    return warc_bundles.archive_pages(read_table(spark, folder, "pages"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Class of every document under links of 85% similarity of four-word shingles."""
    return shingle_join.similar_documents(read_table(spark, folder, "documents"), size=4, percent=85)


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Near copies among all documents under links of 80% similarity of word pairs, and which one to keep."""
    return minhash_dedup.near_copies(read_table(spark, folder, "documents"), size=2, percent=80)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets found in every document: counts by kind, and their places."""
    found = secret_ledger.scan_documents(read_table(spark, folder, "documents"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    places = F.array_join(F.transform("spans", lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(places.cast("binary"), 256).alias("base_sha256"), places.alias("spans"))


def vocabulary(spark: SparkSession, folder: str | None = None) -> str:
    """The word-level vocabulary file in ``folder`` (by default the one TOKENIZER_DIR names)."""
    return bpe.read_definition(spark, f"{folder or os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")


def tokenizer_alignment(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """How a byte-level and a piece tokenizer line up over every document. Their files are in the folder
    ``tokenizers`` (by default the one TOKENIZER_DIR names)."""
    files = tokenizers or os.environ["TOKENIZER_DIR"]
    with open(f"{files}/piece_bpe_32k.model", "rb") as f:
        model = f.read()
    return token_alignment.align_tokenizers(read_table(spark, folder, "documents"),
                                            bpe.read_definition(spark, f"{files}/byte_bpe_50k.json"), model)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, with digests of its token ids and of the text decoded from them."""
    encoded = bpe.encode_documents(read_table(spark, folder, "documents").select("doc_id", "text"),
                                   vocabulary(spark), digests=True)
    return encoded.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")
