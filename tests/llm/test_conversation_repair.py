"""Conversation repair against a search of all edits. All conversations are made up for the tests."""

import hashlib
import heapq
import random
import re

import pytest
from pyspark.sql import functions as F

from farebox.llm import conversation_repair
from farebox.llm.conversation_repair import repair_conversations, repair_report

FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
COLUMNS = "conv_id long, turn long, role string, text string, place string, edit int"


def cheapest(turns):
    """Cost, initials and resulting roles of the best edits of ``(role, fault)`` turns, by search over every sequence in order."""
    queue, seen = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, i, last, roles = heapq.heappop(queue)
        if i == len(turns) and last in ("", "a"):
            return cost, audit, roles
        if (i, last) in seen:
            continue
        seen.add((i, last))
        to = "user" if "u" in FOLLOWS[last] else "assistant"
        heapq.heappush(queue, (cost + 2, audit + "I", i, to[0], (*roles, (to, None))))
        if i < len(turns):
            role, fault = turns[i]
            heapq.heappush(queue, (cost + 3, audit + "D", i + 1, last, roles))
            if fault not in ("blank", "duplicate"):
                cost += fault == "truncated"
                heapq.heappush(queue, (cost + 2, audit + "R", i + 1, to[0], (*roles, (to, i))))
                if role[:1] and role[0] in FOLLOWS[last]:
                    heapq.heappush(queue, (cost, audit + "K", i + 1, role[0], (*roles, (role, i))))


def expected(rows):
    out = {}
    for conv in {r[0] for r in rows}:
        own = sorted(((t, " " if r is None else r, " " if x is None else x) for c, t, r, x, *_ in rows if c == conv), key=lambda r: (r[0] is not None, r[0] or 0, *r[1:]))
        faults, said = [], set()
        for _, role, text in own:
            marks = re.findall(r"[^\x20\x09-\x0D]", text)
            faults.append("blank" if not marks else "duplicate" if (role, text) in said else "truncated" if marks[-1] not in ".!?" else None)
            said.add((role, text))
        turns = {t for t, *_ in own if t is not None}
        cost, audit, roles = cheapest([(r[1], f) for r, f in zip(own, faults)])
        lines = "\n".join(f"{role}:{'' if i is None else own[i][2]}" for role, i in roles)
        illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(own, own[1:]))
        gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
        out[conv] = (gaps, *map(faults.count, ("blank", "duplicate", "truncated")), illegal, cost, audit, hashlib.sha256(lines.encode()).hexdigest())
    return out


@pytest.mark.parametrize("bits", [10, 1])  # as usual, and in chunks of two turns, so that most conversations are parted
def test_random_conversations_get_the_cheapest_edits(spark, monkeypatch, bits):
    monkeypatch.setattr(conversation_repair, "CHUNK_BITS", bits)
    rng = random.Random(7)
    role = lambda: rng.choice(["user", "assistant", "user", "assistant", "system", "tool", "", None])
    text = lambda: rng.choice(["Hi.", "Hi", "Why? ", "", " \t", None, f"No {rng.random()}!", f"and {rng.random()}"])
    rows = [(conv, rng.choice([None, *range(12)]), role(), text(), "clash", 1) for conv in [*range(60), None] for _ in range(rng.randrange(1, 14))]
    rows += rows[:20]
    table = spark.createDataFrame(rows, COLUMNS).repartition(3)
    found = repair_report(repair_conversations(table), table)
    assert {r[0]: tuple(r)[1:] for r in found.collect()} == expected(rows)


def test_a_long_conversation_is_parted_and_repaired(spark):
    rows = [(5, i, "user" if i % 2 else "assistant", f"Turn {i}.", "", 0) for i in range(1, 5001) if i != 2500]
    table = spark.createDataFrame(rows, COLUMNS)
    edits = repair_conversations(table)
    assert edits.where("edit = 'I'").select("role", "text").collect() == [("assistant", "")]
    report = repair_report(edits, table).first()
    assert (report.gaps, report.cost, report.audit.count("K"), report.illegal) == (1, 2, 4999, 1)


def test_conversations_without_turns_are_reported(spark):
    table = spark.createDataFrame([(1, 0, "user", "Hi.", "", 0), (2, 0, "user", "Hi.", "", 0)], COLUMNS)
    found = repair_report(repair_conversations(table.where("conv_id = 1")), table).orderBy("conv_id").collect()
    assert found[0].audit == "KI" and tuple(found[1])[1:] == (0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())
    assert repair_report(repair_conversations(table.limit(0)), table.where(F.lit(False))).count() == 0
