"""Conversation repair against a search through all edits. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

from driftcast.llm.turn_repair import cheapest_edits, repair_conversations

SOUND = re.compile(r"(s?(ua)+)?\Z")


def searched(faults, roles):
    """The cheapest edits by exploring edit strings in order of cost, then ASCII."""
    best, heap = None, [(0, "", 0, "")]
    while heap:
        cost, edits, at, made = heapq.heappop(heap)
        if best and cost > best[0]:
            return best
        if at == len(faults) and SOUND.match(made):
            best = min(best, (cost, edits)) if best else (cost, edits)
        if at < len(faults):
            heapq.heappush(heap, (cost + 3, edits + "D", at + 1, made))
            if faults[at] not in "bd":
                more = faults[at] == "t"
                heapq.heappush(heap, (cost + more, edits + "K", at + 1, made + roles[at]))
                for role in "ua":
                    heapq.heappush(heap, (cost + 2 + more, edits + "R", at + 1, made + role))
        if len(made) <= 2 * len(faults) + 2:
            for role in "ua":
                heapq.heappush(heap, (cost + 2, edits + "I", at, made + role))
        heap = [h for h in heap if re.match(r"s?(ua)*u?\Z", h[3])]
        heapq.heapify(heap)
    return best


def test_edits_are_the_cheapest_and_the_first_in_ascii():
    rng = random.Random(5)
    for n in [0, 1, 1, 2, 2, 3] + [rng.randint(2, 6) for _ in range(120)]:
        faults, roles = "".join(rng.choices("---tbd", k=n)), "".join(rng.choices("suuaa-", k=n))
        assert cheapest_edits(faults, roles) == searched(faults, roles), (faults, roles)


def test_long_conversation_is_repaired_in_linear_time():
    cost, audit = cheapest_edits("-" * 50_000, "ua" * 25_000)
    assert (cost, audit) == (0, "K" * 50_000)
    assert cheapest_edits("-" * 50_001, "ua" * 25_000 + "u")[0] == 2


def test_repair_reports_faults_and_the_digest_of_what_is_left(spark):
    big = 2 ** 60 + 1
    rows = [(big, 1, "user", "Hi there."), (big, 1, "user", "Hi there."), (big, 2, "assistant", "Hello!"), (big, 5, "user", "\t "),
            (7, None, "system", "Be kind."), (7, 3, "assistant", "no end"), (7, 3, "assistant", "no end"),
            (None, 0, None, "Lost?"), (None, 1, "assistant", None)]
    table = spark.createDataFrame([(*r, 0) for r in rows], "conv_id long, turn long, role string, text string, cost int").repartition(3)
    ids = spark.createDataFrame([(7,), (8,), (8,), (None,)], "conv_id long")
    got = {r["conv_id"]: r for r in repair_conversations(table, ids).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert set(got) == {big, 7, 8, None}
    assert tuple(got[big])[1:] == (2, 1, 1, 0, 1, 6, "KDKD", sha("user:Hi there.\nassistant:Hello!"))
    assert tuple(got[7])[1:] == (0, 0, 1, 1, 2, 6, "KIKD", sha("system:Be kind.\nuser:\nassistant:no end"))
    assert tuple(got[8])[1:] == (0, 0, 0, 0, 0, 0, "", sha(""))
    assert tuple(got[None])[1:] == (0, 1, 0, 0, 1, 6, "DD", sha(""))
    assert repair_conversations(table.limit(0)).count() == 0


def test_rows_in_another_order_give_the_same_result(spark):
    rows = [(c, t % 4, random.Random(t).choice(["user", "assistant"]), f"Turn {t % 3}.") for c in range(5) for t in range(9)]
    tables = [spark.createDataFrame(r, "conv_id long, turn long, role string, text string") for r in (rows, rows[::-1])]
    first, second = (sorted(map(tuple, repair_conversations(t).collect())) for t in tables)
    assert first == second
