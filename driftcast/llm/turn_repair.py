"""Repair of conversations whose turns are missing, repeated, cut off or given to the wrong role.

A repaired conversation reads: perhaps a system turn, then user and assistant in turn, ending with an
assistant; or nothing. Every row is kept, given to another role or deleted, and empty turns may be
inserted. The cheapest edits are found by dynamic programming over the rows. Of equally cheap edits the
one whose initials (D, I, K, R) come first in ASCII order is taken.

The cost of repairing what follows a row depends on four states only, so it is a vector of four numbers.
Going backward, only the vectors at every ``sqrt(n)``-th row are stored. Going forward, the vectors of one
block at a time are computed again, and at each row the first edit that loses nothing against them is
emitted. A conversation of n rows needs memory for about ``2 * sqrt(n)`` vectors.

Texts do not take part in this. Two letters per row do, gathered by conversation, which is less than the
list of edits that is returned. The edits then meet the rows again, sorted, and each conversation's repaired
text streams through its digest, so a conversation of any length needs no more memory than a batch of rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import isqrt

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT, CUT_OFF = 0, 2, 3, 2, 1
INFINITE = 1 << 60
WORD = r"[^\x20\x09-\x0D]"
ENDS_WELL = r"[.!?][\x20\x09-\x0D]*\z"
# States: nothing yet, after the system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT_ROLE = {START: "user", SYSTEM: "user", USER: "assistant", ASSISTANT: "user"}
AFTER = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
TO_END = [0, 2 * INSERT, INSERT, 0]


def after_keeping(state: int, role: str) -> int | None:
    """State after a kept turn whose role has the initial ``role``; None if it may not stand there."""
    if state == START and role == "s":
        return SYSTEM
    return AFTER[state] if role == NEXT_ROLE[state][0] else None


def with_insertions(cost: list[int]) -> list[int]:
    """The costs per state when turns may be inserted before the next row."""
    for _ in range(3):
        cost = [min(cost[s], INSERT + cost[AFTER[s]]) for s in range(4)]
    return cost


def before_row(fault: str, role: str, cost: list[int]) -> list[int]:
    """Costs per state before a row, from those after it."""
    out = [DELETE + c for c in cost]
    if fault not in "bd":
        extra = CUT_OFF if fault == "t" else 0
        for s in range(4):
            kept = after_keeping(s, role)
            out[s] = min(out[s], REROLE + extra + cost[AFTER[s]], INFINITE if kept is None else KEEP + extra + cost[kept])
    return with_insertions(out)


def cheapest_edits(faults: str, roles: str) -> tuple[int, str]:
    """(cost, initials of the edits in order) for one conversation.

    ``faults`` has one letter per row: b blank, d duplicate (both must be deleted), t cut off, - none.
    ``roles`` has the initials of the roles.
    """
    n = len(faults)
    block = max(1, isqrt(n))
    checkpoints, cost = {n: TO_END}, TO_END
    for i in range(n - 1, -1, -1):
        cost = before_row(faults[i], roles[i], cost)
        if i % block == 0:
            checkpoints[i] = cost
    total, state, edits = cost[START], START, []
    for start in range(0, n, block):
        end = min(start + block, n)
        costs = [checkpoints[end]]
        for i in range(end - 1, start - 1, -1):
            costs.append(before_row(faults[i], roles[i], costs[-1]))
        for i in range(start, end):
            here, then = costs[end - i], costs[end - i - 1]
            extra = CUT_OFF if faults[i] == "t" else 0
            while True:
                left = here[state]
                kept = after_keeping(state, roles[i])
                if DELETE + then[state] == left:
                    edits.append("D")
                elif INSERT + here[AFTER[state]] == left:
                    edits.append("I")
                    state = AFTER[state]
                    continue
                elif kept is not None and KEEP + extra + then[kept] == left:
                    edits.append("K")
                    state = kept
                else:
                    edits.append("R")
                    state = AFTER[state]
                break
    while state in (SYSTEM, USER):
        edits.append("I")
        state = AFTER[state]
    return total, "".join(edits)


def marked_rows(rows: DataFrame) -> DataFrame:
    """(conv_id, turn, role, key, copy, fault) of every row; ``copy`` counts equal rows in order of turn."""
    same = Window.partitionBy("conv_id", "role", "key", "there").orderBy(F.col("turn").asc_nulls_first())
    marks = rows.select("conv_id", "turn", "role", "key", "there", F.col("text").rlike(WORD).alias("has_words"),
                        F.col("text").rlike(ENDS_WELL).alias("ends_well")).withColumn("copy", F.row_number().over(same))
    fault = (F.when(~F.col("there"), "").when(~F.col("has_words"), "b").when(F.col("copy") > 1, "d")
             .when(~F.col("ends_well"), "t").otherwise("-"))
    return marks.select("conv_id", "turn", "role", "key", "copy", "there", fault.alias("fault"))


def edit_plans(rows: DataFrame) -> DataFrame:
    """(conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit) per conversation of ``rows``."""
    @F.pandas_udf("blank long, duplicate long, truncated long, illegal long, cost long, audit string")
    def planned(faults: pd.Series, roles: pd.Series) -> pd.DataFrame:
        out = []
        for fault, role in zip(faults, roles):
            pairs = len(role) - 1 - sum(role.count(legal) for legal in ("su", "ua", "au")) if role else 0
            out.append((fault.count("b"), fault.count("d"), fault.count("t"), pairs, *cheapest_edits(fault, role)))
        return pd.DataFrame(out, columns=["blank", "duplicate", "truncated", "illegal", "cost", "audit"])

    initial = F.when(F.col("role").rlike("^[sua]"), F.substring("role", 1, 1)).otherwise("-")
    entry = F.struct("turn", "role", "key", "copy", "fault", F.when(F.col("there"), initial).otherwise("").alias("initial"))
    joined = lambda field: F.array_join(F.transform("rows", lambda r: r[field]), "")
    turns = rows.select("conv_id", "turn").distinct().groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).alias("gaps"))
    told = (marked_rows(rows).groupBy("conv_id").agg(F.sort_array(F.collect_list(entry)).alias("rows"))
            .select("conv_id", planned(joined("fault"), joined("initial")).alias("p")))
    return (told.join(turns.withColumnRenamed("conv_id", "id"), F.col("conv_id").eqNullSafe(F.col("id")))
            .select("conv_id", "gaps", "p.*"))


def repair_conversations(rows: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """(conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit, repaired_sha256) per conversation.

    ``rows`` has conv_id, turn, role and text. ``conversations`` may name more conversations (conv_id) that
    are to be reported even if no row is left of them: zeros, an empty audit, the digest of nothing. Rows are
    read by turn, NULL first; rows of equal turn by role and text digest. NULL roles and texts count as one
    space. NULL is a conversation id like any other.

    ``gaps`` counts the missing turn numbers; the next three count each row's first fault; ``illegal`` counts
    neighbours that do not follow each other in a sound conversation; ``audit`` has the initials of the
    edits. ``repaired_sha256`` is the digest of the lines ``role:text`` that the edits leave.
    """
    text = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c)
    rows = rows.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), text("role"), text("text"),
                       F.lit(True).alias("there")).withColumn("key", F.md5(F.col("text").cast("binary")))
    named = rows if conversations is None else rows.unionByName(
        conversations.select(F.col("conv_id").cast("long"), F.lit(False).alias("there")).distinct(), allowMissingColumns=True)
    plans = edit_plans(named)
    numbers = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    both = plans.unionByName(rows, allowMissingColumns=True)
    first = [F.col("conv_id"), F.col("audit").isNull(), F.col("turn").asc_nulls_first(), F.col("role"), F.col("key")]
    schema = ", ".join(["conv_id long", *[f"{c} long" for c in numbers], "audit string", "repaired_sha256 string"])

    def digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[tuple] = []
        plan, digest = None, Digest("")
        for batch in batches:
            for row in zip(*[batch.column(c).to_pylist() for c in ["conv_id", *numbers, "audit", "role", "text"]]):
                if row[7] is not None:
                    if plan:
                        found.append((*plan, digest.finish()))
                    plan, digest = row[:8], Digest(row[7])
                else:
                    digest.add(row[8], row[9])
            if found:
                yield as_batch(found)
                found = []
        if plan:
            yield as_batch([(*plan, digest.finish())])

    def as_batch(found: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*found))
        return pa.RecordBatch.from_arrays(
            [pa.array(c, pa.int64() if i < 7 else pa.string()) for i, c in enumerate(columns)],
            ["conv_id", *numbers, "audit", "repaired_sha256"])

    dealt = both.repartition("conv_id").sortWithinPartitions(*first)
    return dealt.select("conv_id", *numbers, "audit", "role", "text").mapInArrow(digested, schema)


class Digest:
    """Digest of a repaired conversation whose rows arrive one at a time."""

    def __init__(self, edits: str) -> None:
        self.edits, self.at, self.state, self.lines, self.sha = edits, 0, START, 0, hashlib.sha256()

    def _write(self, role: str, text: str) -> None:
        self.sha.update(f"{chr(10) if self.lines else ''}{role}:{text}".encode("utf-8", "replace"))
        self.lines += 1

    def _insert(self) -> None:
        while self.edits[self.at:self.at + 1] == "I":
            self._write(NEXT_ROLE[self.state], "")
            self.state, self.at = AFTER[self.state], self.at + 1

    def add(self, role: str, text: str) -> None:
        self._insert()
        edit, self.at = self.edits[self.at], self.at + 1
        if edit != "D":
            role = role if edit == "K" else NEXT_ROLE[self.state]
            self.state = after_keeping(self.state, role[:1])
            self._write(role, text)

    def finish(self) -> str:
        self._insert()
        return self.sha.hexdigest()
