"""Repair of conversations: the cheapest edits after which the turns' roles alternate.

A sound conversation is empty, or a user's and an assistant's turns in pairs, after a system
turn or without one. What the rest of a conversation costs from each such state is a vector
that takes few values once its least entry is taken off. How it changes over every possible
block of turns is worked out beforehand, so costs are found by one lookup a block, from the
last block to the first. The edits are then chosen from the first turn on, with the costs
inside a block worked out again from its end.
"""

from __future__ import annotations

import hashlib
import io
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.scratch import scratch, stored

#: Turns in a precomputed block, and turns that are handed over together.
BLOCK, CHUNK_BITS = 4, 10

#: Costs of deleting, inserting and changing the role of a turn, and of leaving a truncated one.
DELETE, INSERT, REROLE, TRUNCATED = 3, 2, 2, 1
COSTS = {"D": DELETE, "I": INSERT, "K": 0, "R": REROLE}

#: States: nothing yet, after a system turn, after a user's, after an assistant's. Which state each role's first letter leads to.
NEXT = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
WAITING = ("u", "u", "a", "u")
DONE = (0, 3)

#: Kinds of turns by first letter and whether truncated; then one that must go, and one that stands for none.
KINDS = [(letter, cut) for letter in "sua?" for cut in (0, 1)]
GONE, NONE = len(KINDS), len(KINDS) + 1


def _with_inserts(costs: list[float]) -> list[float]:
    """Costs if turns may be inserted first."""
    for _ in range(2):
        costs = [min(c, INSERT + costs[NEXT[q][WAITING[q]]]) for q, c in enumerate(costs)]
    return costs


def _edits(kind: int, state: int, after: tuple) -> list[tuple[float, str, int]]:
    """Cost, initial and next state of the edits that take a turn of that kind."""
    found = [(DELETE + after[state], "D", state)]
    if kind < GONE:
        letter, cut = KINDS[kind]
        if letter in NEXT[state]:
            found.append((cut * TRUNCATED + after[NEXT[state][letter]], "K", NEXT[state][letter]))
        to = NEXT[state][WAITING[state]]
        found.append((REROLE + cut * TRUNCATED + after[to], "R", to))
    return found


class Tables:
    """Cost vectors by number, with ``before`` giving the vector ahead of any block and ``moves`` the best edit of a turn.

    ``moves[vector behind the turn][kind][state]`` is the edit's initial and next state; of
    equally cheap ones it is the first in the alphabet, which makes the whole sequence so.
    """

    def __init__(self):
        self.vectors, step, self.moves = [tuple(_with_inserts([0 if q in DONE else float("inf") for q in range(4)]))], [], []
        for vector in self.vectors:  # grows until no new vector turns up
            step.append([])
            self.moves.append([])
            for kind in range(GONE + 1):
                options = [_edits(kind, q, vector) for q in range(4)]
                costs = _with_inserts([min(found)[0] for found in options])
                for q, found in enumerate(options):
                    found.append((INSERT + costs[NEXT[q][WAITING[q]]], "I", NEXT[q][WAITING[q]]))
                self.moves[-1].append([min((edit, to) for cost, edit, to in found if cost == costs[q]) for q, found in enumerate(options)])
                ahead = tuple(c - min(costs) for c in costs)
                if ahead not in self.vectors:
                    self.vectors.append(ahead)
                step[-1].append(self.vectors.index(ahead))
            step[-1].append(len(step) - 1)
        self.step = np.array(step, np.uint8)
        self.before, width = self.step, 1
        while width < BLOCK:  # a block of twice the length: its right half first, then its left
            left, right = np.divmod(np.arange(self.before.shape[1] ** 2), self.before.shape[1])
            self.before, width = self.before[self.before[:, right], left], 2 * width

    def behind(self, kinds: list[int], last: int) -> Iterator[tuple[list[int], int]]:
        """The blocks of the turns from the last to the first, each with the number of the vector behind it; at the end, no block and the first vector."""
        kinds = [NONE] * (-len(kinds) % BLOCK) + kinds
        for at in range(len(kinds) - BLOCK, -1, -BLOCK):
            block, code = kinds[at : at + BLOCK], 0
            yield block, last
            for kind in block:
                code = code * (NONE + 1) + kind
            last = int(self.before[last, code])
        yield [], last

    def trace(self, kinds: list[int], last: int, state: int) -> tuple[list[tuple[str, int]], int]:
        """The edits, each with the state it leads to, and the state reached."""
        found = []
        for block, behind in [*self.behind(kinds, last)][-2::-1]:
            vectors = [behind]
            for kind in block[:0:-1]:
                vectors.append(int(self.step[vectors[-1], kind]))
            for kind, vector in zip(block, reversed(vectors), strict=True):
                edit = "I" if kind != NONE else ""
                while edit == "I":
                    edit, state = self.moves[vector][kind][state]
                    found.append((edit, state))
        return found, state


@lru_cache(maxsize=1)
def tables() -> Tables:
    return Tables()


def _kind(turn: dict) -> int:
    if turn["fault"] in ("blank", "duplicate"):
        return GONE
    return KINDS.index((turn["letter"] if turn["letter"] in ("s", "u", "a") else "?", int(turn["fault"] == "truncated")))


EDITS = pa.list_(pa.struct([("at", pa.int64()), ("edit", pa.string()), ("new_role", pa.string()), ("fault", pa.string()), ("illegal", pa.bool_())]))


def _few(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches in parts of about as many turns as a few full chunks hold."""
    for batch in batches:
        part = np.cumsum(np.asarray(batch.column("turns").value_lengths())) >> (CHUNK_BITS + 3)
        cuts = np.flatnonzero(np.r_[True, part[1:] != part[:-1], True])
        for a, b in pairwise(cuts.tolist()):
            yield batch.slice(a, b - a)


def _find_costs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds the number of the cost vector behind each chunk, -1 for a conversation's last; chunks come last first."""
    conversation, vector = (), -1
    for batch in _few(batches):
        behind = []
        for conv, turns in zip(batch.column("conv_id").to_pylist(), batch.column("turns").to_pylist(), strict=True):
            if conversation != (conv,):
                conversation, vector = (conv,), -1
            behind.append(vector)
            *_, (_, vector) = tables().behind([*map(_kind, turns)], max(vector, 0))
        yield batch.append_column("behind", pa.array(behind, pa.int32()))


def _find_edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The edits of each chunk in order; chunks come first to last."""
    conversation, state, letter = (), 0, None
    for batch in _few(batches):
        out = []
        for row in batch.to_pylist():
            if conversation != (row["conv_id"],):
                conversation, state, letter = (row["conv_id"],), 0, None
            found, state = tables().trace([*map(_kind, row["turns"])], max(row["behind"], 0), state)
            while row["behind"] < 0 and state not in DONE:
                state = NEXT[state][WAITING[state]]
                found.append(("I", state))
            turns, edits = iter(row["turns"]), []
            for edit, to in found:
                own = {"illegal": False} if edit == "I" else next(turns)
                if edit != "I":
                    own["illegal"] = letter is not None and letter + own["letter"] not in ("su", "ua", "au")
                    letter = own.pop("letter")
                edits.append(own | {"edit": edit, "new_role": ("user" if to == 2 else "assistant") if edit in "IR" else None})
            out.append(edits)
        yield pa.RecordBatch.from_arrays([batch.column("conv_id"), batch.column("chunk"), pa.array(out, EDITS)], names=["conv_id", "chunk", "edits"])


def repair_conversations(rows: DataFrame) -> DataFrame:
    """The cheapest edits of every conversation: ``conv_id``, ``place``, ``edit``, ``turn``, ``role``, ``text``, ``fault``, ``illegal``.

    ``rows`` has ``conv_id``, ``turn``, ``role`` and ``text``; roles are told by their first
    letter. In order of ``place``, a turn is kept (K), deleted (D), given the role of user or
    assistant (R), or inserted without text (I); all but those deleted make up the sound
    conversation. Of equally cheap edits, those whose initials come first in ASCII order are
    taken. ``fault`` is the first that applies: ``blank`` (only white space), ``duplicate``
    (role and text stood earlier in the conversation) or ``truncated`` (no ``.``, ``!`` or
    ``?`` at the end); blank and duplicate turns must go. ``illegal`` marks a turn whose role
    can't follow that of the turn before it.

    Turns are taken by number, those without one first and equal ones by role and text. A null
    role or text counts as one space, a null ``conv_id`` as a conversation of its own. Other
    columns are ignored, and an empty table gives an empty result. Turns are handed over in
    chunks, so a conversation may be of any length.
    """
    folder = scratch(rows.sparkSession, "conversations")
    role, text = F.coalesce("role", F.lit(" ")), F.coalesce("text", F.lit(" "))
    own = rows.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), role.alias("role"), text.alias("text"))
    own = own.repartitionByRange("conv_id", "turn", "role", F.substring("text", 1, 32)).sortWithinPartitions("conv_id", "turn", "role", "text")
    own = stored(own.select(F.monotonically_increasing_id().alias("at"), "*"), folder, "turns")

    said = F.sha2(F.concat_ws(":", F.coalesce(F.col("conv_id").cast("string"), F.lit("-")), F.length("role"), "role", "text"), 256)
    blank, whole = ~F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z")
    judged = own.select("conv_id", "at", F.substring("role", 1, 1).alias("letter"), said.alias("said"), blank.alias("blank"), whole.alias("whole"))
    judged = stored(judged, folder, "judged")
    again = judged.groupBy("said").agg(F.min("at").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    fault = F.when(F.col("blank"), "blank").when(F.col("at") > F.col("first"), "duplicate").when(~F.col("whole"), "truncated")
    turns = F.sort_array(F.collect_list(F.struct("at", "letter", fault.alias("fault")))).alias("turns")
    chunks = judged.join(again, "said", "left").groupBy("conv_id", F.shiftright("at", CHUNK_BITS).alias("chunk")).agg(turns)

    kind = "array<struct<at: long, letter: string, fault: string>>"
    chunks = chunks.repartition("conv_id").sortWithinPartitions("conv_id", F.desc("chunk")).mapInArrow(_find_costs, f"conv_id long, chunk long, turns {kind}, behind int")
    kind = "array<struct<at: long, edit: string, new_role: string, fault: string, illegal: boolean>>"
    edits = chunks.sortWithinPartitions("conv_id", "chunk").mapInArrow(_find_edits, f"conv_id long, chunk long, edits {kind}")
    place = (F.shiftleft("chunk", CHUNK_BITS + 2) + F.col("pos")).alias("place")  # fewer than three edits for each turn
    edits = edits.select("conv_id", "chunk", F.posexplode("edits").alias("pos", "e")).select("conv_id", place, "e.*")
    return edits.join(own.drop("conv_id"), "at", "left").select(
        "conv_id", "place", "edit", "turn", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"), "fault", "illegal"
    )


REPORT = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"


def _report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per conversation of edits in order, of which one is held at a time."""
    names, done, now = [field.split()[0] for field in REPORT.split(", ")], [], None
    for batch in batches:
        for row in batch.to_pylist():
            if now is None or now["conv_id"] != row["conv_id"]:
                done += [now] if now else []
                now = dict.fromkeys(names, 0) | {"conv_id": row["conv_id"], "audit": io.StringIO(), "repaired_sha256": hashlib.sha256(), "turn": None, "begun": False}
            edit, fault, turn = row["edit"], row["fault"], row["turn"]
            now["audit"].write(edit)
            now["cost"] += COSTS[edit] + (TRUNCATED if fault == "truncated" and edit != "D" else 0)
            now["illegal"] += row["illegal"]
            if fault:
                now[fault] += 1
            if turn is not None:
                now["gaps"] += max(0, turn - now["turn"] - 1) if now["turn"] is not None else 0
                now["turn"] = turn
            if edit != "D":
                now["repaired_sha256"].update(f"{chr(10) * now['begun']}{row['role']}:{row['text']}".encode())
                now["begun"] = True
        yield _finished(done, names)
        done = []
    yield _finished([now] if now else [], names)


def _finished(reports: list[dict], names: list[str]) -> pa.RecordBatch:
    rows = [r | {"audit": r["audit"].getvalue(), "repaired_sha256": r["repaired_sha256"].hexdigest()} for r in reports]
    kinds = [pa.string() if name in ("audit", "repaired_sha256") else pa.int64() for name in names]
    return pa.RecordBatch.from_arrays([pa.array([r[n] for r in rows], k) for n, k in zip(names, kinds, strict=True)], names=names)


def repair_report(edits: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for each different ``conv_id`` in ``conversations``, from the result of :func:`repair_conversations`.

    ``gaps`` counts the numbers missing between the least and the largest turn; ``blank``,
    ``duplicate``, ``truncated`` and ``illegal`` count the turns so marked; ``cost`` is that of all
    edits and ``audit`` their initials in order. ``repaired_sha256`` is the digest of the sound
    conversation's turns as ``role:text`` lines. A conversation without turns has zeros, no initials
    and the digest of an empty text. A digest can only be taken from front to back, so a
    conversation passes through one task, row by row.
    """
    found = edits.repartition("conv_id").sortWithinPartitions("conv_id", "place").mapInArrow(_report, REPORT)
    ids = conversations.select(F.col("conv_id").cast("long").alias("id")).distinct()
    nothing = {"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
    columns = [F.coalesce(c, F.lit(nothing.get(c, 0))).alias(c) for c in found.columns[1:]]
    return ids.join(found, ids["id"].eqNullSafe(found["conv_id"]), "left").select(F.col("id").alias("conv_id"), *columns)
