"""Recovers who speaks in plain-text transcripts and renders them in one canonical form.

A hidden Markov model runs over the lines of a transcript. Its states are the roles, each beginning or
going on with a turn. A line is observed as the speaker marker it begins with, if any, whether a blank
line comes before it, and whether it asks something. The Viterbi path gives each line its role, so turns
without a marker, unknown markers and markers quoted inside a turn are settled by their surroundings.

Defined results: null and empty transcripts have no turns and render as an empty text; a transcript
without any marker is one or more turns that begin with the user; each row is parsed by itself.
"""

from __future__ import annotations

import math
import re

import pyarrow as pa
from pyspark.sql import DataFrame

from fleetcast.llm.common import map_texts

ROLES = ("system", "user", "assistant")
#: Names that transcripts use for the roles.
SPEAKERS = {
    "system": "system", "instructions": "system", "context": "system",
    "user": "user", "human": "user", "customer": "user", "question": "user", "prompter": "user", "q": "user",
    "assistant": "assistant", "ai": "assistant", "bot": "assistant", "model": "assistant", "agent": "assistant",
    "answer": "assistant", "a": "assistant",
}
_NAMES = "|".join(sorted(SPEAKERS, key=len, reverse=True))
#: A marker is a name followed by a colon, or in brackets, or as a heading of its own.
MARKER = re.compile(rf"\s*(?:(?:#+ *|\*\*)?({_NAMES})(?:\*\*)? ?:(?:\*\*)?|<\|({_NAMES})\|>|\[({_NAMES})\]|#+ *({_NAMES})(?=\s*$)) ?",
                    re.IGNORECASE)

#: Chances of the first speaker, of the next speaker after each, and of a turn to end with a line.
FIRST = {"system": 0.25, "user": 0.7, "assistant": 0.05}
NEXT = {"system": {"system": 0.01, "user": 0.94, "assistant": 0.05},
        "user": {"system": 0.01, "user": 0.04, "assistant": 0.95},
        "assistant": {"system": 0.01, "user": 0.95, "assistant": 0.04}}
TURN_ENDS = 0.3
#: Chances that a turn's first line has its role's marker, none, or another's; and that a later line has one.
MARKED, UNMARKED, MISMARKED, QUOTED = 0.9, 0.09, 0.005, 0.004
#: Chances that a blank line comes before a turn's first line, and before a later one.
BLANK = {True: 0.5, False: 0.02}
ASKS = {"system": 0.02, "user": 0.35, "assistant": 0.1}

STATES = [(role, begins) for role in ROLES for begins in (True, False)]
FIELDS = "turns array<struct<role: string, text: string>>, rendered string"


def _steps() -> list[list[float]]:
    """Log chances from state to state."""
    def chance(a: tuple[str, bool], b: tuple[str, bool]) -> float:
        if b[1]:
            return TURN_ENDS * NEXT[a[0]][b[0]]
        return 1 - TURN_ENDS if a[0] == b[0] else 0
    return [[math.log(chance(a, b) or 1e-300) for b in STATES] for a in STATES]


STEPS = _steps()


def _seen(marker: str | None, blank: bool, asks: bool) -> list[float]:
    """Log chance of a line's observation in each state."""
    out = []
    for role, begins in STATES:
        if begins:
            marked = UNMARKED if marker is None else MARKED if marker == role else MISMARKED
        else:
            marked = 1 - QUOTED if marker is None else QUOTED
        out.append(math.log(marked) + math.log(BLANK[begins] if blank else 1 - BLANK[begins])
                   + math.log(ASKS[role] if asks else 1 - ASKS[role]))
    return out


def best_path(seen: list[list[float]]) -> list[int]:
    """The likeliest states of the lines, given each line's observation."""
    score = [math.log(FIRST[role]) + e if begins else -math.inf for (role, begins), e in zip(STATES, seen[0])]
    back = []
    for now in seen[1:]:
        best = [max(range(len(STATES)), key=lambda a: score[a] + STEPS[a][b]) for b in range(len(STATES))]
        score = [score[a] + STEPS[a][b] + now[b] for b, a in enumerate(best)]
        back.append(best)
    path = [max(range(len(STATES)), key=score.__getitem__)]
    for best in reversed(back):
        path.append(best[path[-1]])
    return path[::-1]


def _marked(lines: list[str]) -> list[tuple[str | None, int]]:
    """The speaker that each line is marked with, and where its text begins.

    ``Q`` and ``A`` mark speakers only where both occur and no longer name does; elsewhere they are text.
    """
    found = [MARKER.match(line) for line in lines]
    names = [next(filter(None, m.groups())).lower() if m else None for m in found]
    letters = {"q", "a"}
    if set(names) - {None} != letters:
        names = [None if name in letters else name for name in names]
    return [(SPEAKERS[name], m.end()) if name else (None, 0) for name, m in zip(names, found)]


def parse(transcript: str | None) -> list[tuple[str, str]]:
    """The turns (role, text) of one transcript. Blank lines between turns belong to neither."""
    lines, gaps, gap = [], [], []
    for raw in (transcript or "").split("\n"):
        if raw.strip():
            lines.append(raw)
            gaps.append(gap)
            gap = []
        else:
            gap.append(raw)
    if not lines:
        return []
    marked = _marked(lines)
    path = best_path([_seen(marker, bool(gap) and n > 0, raw.rstrip().endswith("?"))
                      for n, (raw, gap, (marker, _)) in enumerate(zip(lines, gaps, marked))])
    turns: list[tuple[str, list[str]]] = []
    for state, raw, gap, (_, end) in zip(path, lines, gaps, marked):
        role, begins = STATES[state]
        if begins:
            turns.append((role, [raw[end:]] if raw[end:].strip() else []))
        else:
            turns[-1][1].extend([*gap, raw] if turns[-1][1] else [raw])
    return [(role, "\n".join(text)) for role, text in turns]


def escaped(text: str) -> str:
    """``text`` without role and end marks: a backslash goes between ``<`` and ``|``."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescaped(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def render(turns: list[tuple[str, str]]) -> str:
    """The canonical form: each turn after a line with its role, closed by an end mark."""
    return "".join(f"<|{role}|>\n{escaped(text)}\n<|end|>\n" for role, text in turns)


def format_transcripts(table: DataFrame, text: str = "transcript", keep: list[str] | None = None) -> DataFrame:
    """Add the ``turns`` of each transcript and its canonical form ``rendered``."""
    turn = pa.struct([("role", pa.string()), ("text", pa.string())])

    def run(column: pa.Array) -> dict[str, pa.Array]:
        parsed = [parse(t) for t in column.to_pylist()]
        return {"turns": pa.array([[{"role": r, "text": t} for r, t in turns] for turns in parsed], pa.list_(turn)),
                "rendered": pa.array([render(turns) for turns in parsed], pa.string())}

    return map_texts(table, run, FIELDS, text, keep)
