"""Incremental secret scans over a ledger of content-addressed texts.

Every text is named by its SHA-256, so a version that appears under many paths, or comes back
later, is one blob. The ledger records each (blob, rule version) pair that was scanned together with
what was found, nothing found included. A run scans only the pairs that the ledger lacks, appends
them, and joins the findings back to every document that carries the blob.

All of it is DataFrame code. Positions count code points: a text is split at the matches of a rule,
and a running sum over the lengths of the pieces and matches tells where each match ends. The work grows
with the number of matches, so a text may hold any number of them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from driftcast.llm.sizes import small_list_side
from driftcast.session import new_work_dir, reliable_checkpoint
from driftcast.sources.sinks import append_table, read_if_exists


@dataclass(frozen=True)
class SecretRule:
    """Matches of ``pattern`` are findings when group ``group`` has at least ``least`` characters."""
    kind: str
    pattern: str
    group: int
    least: int


RULES_VERSION = "1"
RULES = (
    SecretRule("assign", r"(?i)(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)",
               2, 8),
    SecretRule("access", r"AKIA[A-Z0-9]+", 0, 16),
    SecretRule("hex", r"[0-9a-f]{32,}", 0, 32),
)


def blob_name(text: Column) -> Column:
    """Lower-case hex SHA-256 of the text in UTF-8; NULL counts as empty."""
    return F.sha2(F.coalesce(text, F.lit("")).cast("binary"), 256)


def rule_matches(text: Column, rule: SecretRule, order: int) -> Column:
    """Array of the rule's matches in ``text``, in order: the length of the text between the match before and
    this one (``gap``), its own length, and whether it is long enough to be a finding."""
    matches = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    gaps = F.when(F.size(matches) > 0, F.slice(F.split(text, rule.pattern, -1), 1, F.size(matches))).otherwise(F.array())

    def measured(gap, match):
        tested = F.length(F.regexp_extract(match, rule.pattern, rule.group)) if rule.group else F.length(match)
        return F.struct(F.lit(order).alias("order"), F.lit(rule.kind).alias("kind"), F.length(gap).alias("gap"),
                        F.length(match).alias("size"), (tested >= rule.least).alias("counts"))
    return F.zip_with(gaps, matches, measured)


def find_secrets(texts: DataFrame, rules: tuple[SecretRule, ...] = RULES) -> DataFrame:
    """(blob, spans) for each row of ``texts`` (blob, text): its findings as an array of (start, order, end,
    kind), by start, then by rule. Blobs must be distinct; those that hold nothing get an empty array."""
    matches = F.concat(*[rule_matches(F.col("text"), r, i) for i, r in enumerate(rules)])
    each = texts.select("blob", F.posexplode_outer(matches).alias("nth", "m")).select("blob", "nth", "m.*")
    so_far = Window.partitionBy("blob", "order").orderBy("nth").rowsBetween(Window.unboundedPreceding, 0)
    placed = each.withColumn("end", F.sum(F.col("gap") + F.col("size")).over(so_far).cast("int"))
    span = F.struct((F.col("end") - F.col("size")).alias("start"), "order", "end", "kind")
    return placed.groupBy("blob").agg(F.array_sort(F.collect_list(F.when(F.col("counts"), span))).alias("spans"))


def scan_unseen(docs: DataFrame, ledger: str, rules: tuple[SecretRule, ...], version: str,
                text_col: str = "text") -> DataFrame:
    """Scan the blobs of ``docs`` that ``ledger`` does not hold for ``version``, add them to it, and
    return the ledger's (blob, spans) of that version. A run that dies before its append is complete
    leaves the ledger as it was; the next run scans those blobs again."""
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_col), F.lit(""))
    blobs = docs.select(blob_name(text).alias("blob"), text.alias("text"))
    known = read_if_exists(spark, ledger)
    if known is not None:
        blobs = blobs.join(known.where(F.col("version") == version).select("blob"), "blob", "left_anti")
    fresh = blobs.groupBy("blob").agg(F.first("text").alias("text"))
    append_table(find_secrets(fresh, rules).select("blob", F.lit(version).alias("version"), "spans"), ledger)
    stored = spark.read.parquet(ledger).where(F.col("version") == version)
    return stored.groupBy("blob").agg(F.first("spans").alias("spans"))


def scan_documents(docs: DataFrame, ledger: str | None = None, rules: tuple[SecretRule, ...] = RULES,
                   version: str = RULES_VERSION, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, blob, spans) for every document.

    Without a ``ledger`` path a new one is made below the shared work folder. NULL and empty texts are
    the same blob and hold nothing; repeated rows are all returned.
    """
    ledger = ledger or f"{new_work_dir(docs.sparkSession, 'secret-ledger')}/blobs.parquet"
    findings = reliable_checkpoint(scan_unseen(docs, ledger, rules, version, text_col).where(F.size("spans") > 0))
    named = docs.select(F.col(id_col).alias("doc_id"), blob_name(F.col(text_col)).alias("blob"))
    nothing = F.array().cast("array<struct<start:int,order:int,end:int,kind:string>>")
    return named.join(small_list_side(findings, "spans"), "blob", "left").select("doc_id", "blob", F.coalesce("spans", nothing).alias("spans"))


def clean_parts(findings: DataFrame) -> DataFrame:
    """(blob, parts) for rows (blob, spans): the stretches (start, end) of the text outside all findings, in order.
    Overlapping findings have nothing between them; the last stretch has no end."""
    each = findings.select("blob", F.explode("spans").alias("s")).select("blob", "s.start", "s.order", "s.end")
    before = Window.partitionBy("blob").orderBy("start", "order").rowsBetween(Window.unboundedPreceding, -1)
    reached = each.withColumn("reached", F.coalesce(F.max("end").over(before), F.lit(0)))
    part = F.struct(F.col("reached").alias("start"), F.col("start").alias("end"))
    parts = reached.groupBy("blob").agg(
        F.array_sort(F.collect_list(F.when(F.col("start") >= F.col("reached"), part))).alias("parts"),
        F.max("end").alias("last"))
    rest = F.struct(F.col("last").alias("start"), F.lit(None).cast("int").alias("end"))
    return parts.select("blob", F.concat("parts", F.array(rest)).alias("parts"))


def redact(text: Column, parts: Column, mark: str = "[secret]") -> Column:
    """The ``parts`` of ``text`` with ``mark`` between them."""
    return F.array_join(F.transform(parts, lambda p: F.substring(
        text, p["start"] + 1, F.coalesce(p["end"], F.length(text)) - p["start"])), mark)


def redact_documents(docs: DataFrame, text_col: str = "text", length_col: str = "n_chars",
                     ledger: str | None = None) -> DataFrame:
    """The documents with every finding in their texts replaced by a mark, and the length column, if there
    is one, brought in line. Texts without findings stay as they are, NULL included."""
    ledger = ledger or f"{new_work_dir(docs.sparkSession, 'secret-ledger')}/blobs.parquet"
    found = scan_unseen(docs, ledger, RULES, RULES_VERSION, text_col).where(F.size("spans") > 0)
    parts = reliable_checkpoint(clean_parts(found))
    row = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), blob_name(F.col(text_col)).alias("blob"))
    joined = row.join(small_list_side(parts, "parts"), "blob", "left")
    hit = F.col("parts").isNotNull()
    text = F.when(hit, redact(F.col(f"row.{text_col}"), F.col("parts"))).otherwise(F.col(f"row.{text_col}"))
    changed = {text_col: text}
    if length_col in docs.columns:
        kind = docs.schema[length_col].dataType
        changed[length_col] = F.when(hit, F.length(text).cast(kind)).otherwise(F.col(f"row.{length_col}"))
    return joined.select(*[changed.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])
