"""Repairs conversations so that user and assistant take turns, at the least cost.

A repaired conversation is empty, or an optional system turn followed by pairs of a user and an assistant
turn. Turns are kept, given another role, deleted, or inserted; blank and repeated turns have to go.
Of all ways at the least cost the one whose edit letters come first in ASCII order is taken.

The choice is a shortest path over (turn, last role). A path's weight is one whole number: its high digits
are the cost, and below them every turn has a slot of fixed width for its edit letters, filled up with
zeros at the end. The smallest number is the cheapest and, of these, the first in order. Slots on which all
remaining paths agree are settled and leave the number, so it stays short in conversations of any length.

Turns stream through a task in order. They wait in memory only until their edit is settled, which takes a
few turns unless a long stretch has no known role at all.

Defined results: a null or empty role fits nowhere; a null text is blank; turns without a number come
first; turns of one number are ordered by role and text; equal turns count as repeated; all rows without a
``conv_id`` form one conversation; other columns are left out.
"""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DELETE_COST, REROLE_COST, INSERT_COST, TRUNCATED_COST = 4, 3, 3, 3

#: What the last role in the repaired conversation may be, and the role initials that may follow it.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {START: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
ROLE_NAMES = {USER: "user", ASSISTANT: "assistant"}
#: The turn that keeps the alternation going, the only one that is worth inserting or assigning.
EXPECTED = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}

#: Edit letters by digit, in ASCII order. A slot holds an insertion before the turn, if any, and its own edit.
LETTERS = "\0DIKR"
DIGIT_BITS = 3
SLOT_BITS = 2 * DIGIT_BITS

SPACE = " \t\n\x0b\x0c\r"
SENTENCE_ENDS = ".!?"

ORDER = ["turn", "role", "text"]
FIELDS = ("conv_id {id}, turn long, role string, text string, fault string, edit string, "
          "repaired_role string, cost long")


def slot(letters: str) -> int:
    """The digits of one slot."""
    return sum(LETTERS.index(x) << DIGIT_BITS * (1 - k) for k, x in enumerate(letters))


def letters(digits: int) -> str:
    return (LETTERS[digits >> DIGIT_BITS] + LETTERS[digits & (1 << DIGIT_BITS) - 1]).rstrip("\0")


def fault_of(text: str | None, is_repeated: bool) -> str | None:
    """The first fault of a turn: blank, duplicate or truncated."""
    words = (text or "").rstrip(SPACE)
    if not words:
        return "blank"
    if is_repeated:
        return "duplicate"
    return None if words[-1] in SENTENCE_ENDS else "truncated"


def edges(initial: str, fault: str | None) -> list[tuple[int, int, int, int]]:
    """The ways past one turn: (last role before, last role after, cost, slot).

    One insertion before a turn is enough: a second one would cost more than deleting a turn.
    """
    must_go = fault in ("blank", "duplicate")
    extra = TRUNCATED_COST if fault == "truncated" else 0
    out = []
    for before in NEXT:
        for added, at, paid in (("", before, 0), ("I", EXPECTED[before], INSERT_COST)):
            out.append((before, at, paid + DELETE_COST, slot(added + "D")))
            if must_go:
                continue
            if initial in NEXT[at]:
                out.append((before, NEXT[at][initial], paid + extra, slot(added + "K")))
            out.append((before, EXPECTED[at], paid + REROLE_COST + extra, slot(added + "R")))
    return out


_EDGES = {(initial, fault): edges(initial, fault)
          for initial in ("s", "u", "a", "") for fault in (None, "blank", "duplicate", "truncated")}
#: A path costs at most this much less than the second one from there on, whatever turns follow: the second
#: can do the same after an insertion, or without the system turn.
MOST_GAIN = {(START, USER): INSERT_COST + DELETE_COST, (START, ASSISTANT): DELETE_COST,
             (SYSTEM, USER): INSERT_COST, (SYSTEM, ASSISTANT): 0,
             (USER, ASSISTANT): INSERT_COST, (ASSISTANT, USER): INSERT_COST}


class Repair:
    """Finds the edits of one conversation, turn by turn."""

    def __init__(self) -> None:
        self.paths = {START: 0}
        self.waiting: deque[tuple] = deque()
        self.last = START

    def _extend(self, ways: list[tuple[int, int, int, int]]) -> None:
        top = SLOT_BITS * (len(self.waiting) + 1)
        found: dict[int, int] = {}
        for before, after, cost, digits in ways:
            if before in self.paths:
                weight = (self.paths[before] << SLOT_BITS) + (cost << top) + digits
                if weight < found.get(after, weight + 1):
                    found[after] = weight
        costs = {state: weight >> top for state, weight in found.items()}
        self.paths = {state: weight for state, weight in found.items()
                      if not any(costs[state] > costs[other] + gain for (mine, other), gain in MOST_GAIN.items()
                                 if mine == state and other in costs)}

    def _settled(self) -> Iterator[tuple]:
        """Turns on whose edits all paths agree, with inserted ones in their places."""
        while self.waiting:
            low = SLOT_BITS * (len(self.waiting) - 1)
            tops = {(weight >> low) & (1 << SLOT_BITS) - 1 for weight in self.paths.values()}
            if len(tops) > 1:
                return
            digits = tops.pop()
            self.paths = {state: ((weight >> low + SLOT_BITS) << low) + (weight & (1 << low) - 1)
                          for state, weight in self.paths.items()}
            yield from self._edited(self.waiting.popleft(), letters(digits))

    def _edited(self, turn: tuple | None, edits: str) -> Iterator[tuple]:
        for edit in edits:
            if edit == "I":
                self.last = EXPECTED[self.last]
                yield None, None, "", None, "I", ROLE_NAMES[self.last], INSERT_COST
                continue
            _, role, _, fault = turn
            extra = TRUNCATED_COST if fault == "truncated" else 0
            if edit == "D":
                yield *turn, "D", None, DELETE_COST
            elif edit == "K":
                self.last = NEXT[self.last][role[0]]
                yield *turn, "K", role, extra
            else:
                self.last = EXPECTED[self.last]
                yield *turn, "R", ROLE_NAMES[self.last], REROLE_COST + extra

    def add(self, turn: int | None, role: str | None, text: str | None, is_repeated: bool) -> Iterator[tuple]:
        fault = fault_of(text, is_repeated)
        initial = (role or "")[:1]
        self._extend(_EDGES[initial if initial in "sua" else "", fault])
        self.waiting.append((turn, role, text, fault))
        return self._settled()

    def finish(self) -> Iterator[tuple]:
        """The remaining turns, and an assistant turn at the end if the last user turn needs one."""
        self._extend([(START, START, 0, 0), (ASSISTANT, ASSISTANT, 0, 0), (USER, ASSISTANT, INSERT_COST, slot("I"))])
        best = min(self.paths.values())
        for k in range(len(self.waiting), -1, -1):
            digits = (best >> SLOT_BITS * k) & (1 << SLOT_BITS) - 1
            yield from self._edited(self.waiting.popleft() if k else None, letters(digits))


def repair(turns: DataFrame) -> DataFrame:
    """All turns of ``turns`` (conv_id, turn, role, text) with their edits, and the inserted turns.

    ``edit`` is K (kept), R (new role), D (deleted) or I (inserted). The repaired conversation is the rows
    whose ``repaired_role`` is not null, in the order in which each partition holds them; a conversation
    is never split. ``fault`` names the first fault of a turn, ``cost`` what its edit costs.
    """
    turns = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), "role", "text")
    earlier = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    ordered = turns.withColumn("is_repeated", F.row_number().over(earlier) > 1) \
        .repartition("conv_id").sortWithinPartitions("conv_id", *ORDER)
    schema = FIELDS.format(id=turns.schema["conv_id"].dataType.simpleString())

    def batch_of(rows: list[tuple], id_type: pa.DataType) -> pa.RecordBatch:
        kinds = [id_type, pa.int64(), *[pa.string()] * 5, pa.int64()]
        names = ["conv_id", "turn", "role", "text", "fault", "edit", "repaired_role", "cost"]
        return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds)], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, conversation, kind = None, None, None
        for batch in batches:
            rows, kind = [], batch.column("conv_id").type
            for conv, *turn in zip(*[batch.column(c).to_pylist() for c in ("conv_id", *ORDER, "is_repeated")]):
                if conversation is None or conv != current:
                    if conversation:
                        rows += [(current, *x) for x in conversation.finish()]
                    current, conversation = conv, Repair()
                rows += [(current, *x) for x in conversation.add(*turn)]
            yield batch_of(rows, kind)
        if conversation:
            yield batch_of([(current, *x) for x in conversation.finish()], kind)

    return ordered.mapInArrow(run, schema)


class Summary:
    """Counts and digest of one conversation, from its edited turns in order."""

    def __init__(self) -> None:
        self.turns: list[int | None] = [None, None]
        self.distinct = self.illegal = self.cost = 0
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.edits: list[str] = []
        self.before: str | None = None
        self.digest, self.is_empty = hashlib.sha256(), True

    def add(self, turn: int | None, role: str | None, text: str | None, fault: str | None, edit: str,
            repaired_role: str | None, cost: int) -> None:
        self.edits.append(edit)
        self.cost += cost
        if edit != "I":
            if turn is not None and turn != self.turns[1]:
                self.turns = [turn if self.turns[0] is None else self.turns[0], turn]
                self.distinct += 1
            if fault:
                self.faults[fault] += 1
            initial = (role or "")[:1]
            self.illegal += self.before is not None and self.before + initial not in ("su", "ua", "au")
            self.before = initial
        if repaired_role is not None:
            self.digest.update(f"{'' if self.is_empty else chr(10)}{repaired_role}:{text or ''}".encode())
            self.is_empty = False

    def row(self) -> tuple:
        first, last = self.turns
        gaps = 0 if first is None else last - first + 1 - self.distinct
        return gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.edits), self.digest.hexdigest()


def repair_reports(turns: DataFrame) -> DataFrame:
    """One row per conversation: its faults, what the repair costs, the edit letters, a digest of the result.

    ``gaps`` counts missing turn numbers, ``illegal`` neighbours whose roles don't alternate, both before
    the repair. ``repaired_sha256`` is over the repaired turns as ``role:text`` lines.
    """
    repaired = repair(turns)
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    names = ["conv_id", *counts, "audit", "repaired_sha256"]
    fields = ["turn", "role", "text", "fault", "edit", "repaired_role", "cost"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, summary, kind = None, None, None

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            kinds = [kind, *[pa.int64()] * len(counts), pa.string(), pa.string()]
            return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate(kinds)], names)

        for batch in batches:
            rows, kind = [], batch.column("conv_id").type
            for conv, *turn in zip(*[batch.column(c).to_pylist() for c in ("conv_id", *fields)]):
                if summary is None or conv != current:
                    if summary:
                        rows.append((current, *summary.row()))
                    current, summary = conv, Summary()
                summary.add(*turn)
            yield batch_of(rows)
        if summary:
            yield batch_of([(current, *summary.row())])

    id_type = repaired.schema["conv_id"].dataType.simpleString()
    return repaired.mapInArrow(run, f"conv_id {id_type}, " + ", ".join(f"{c} long" for c in counts) +
                               ", audit string, repaired_sha256 string")
