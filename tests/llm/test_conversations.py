"""Repair of conversations against a search of all edits. All turns are made up for the tests."""

import hashlib
import itertools
import random
import re

from fleetcast.llm.conversations import Repair, repair, repair_reports

SHAPE = re.compile(r"(s?(ua)+)?")


def faults(turns):
    seen, out = set(), []
    for _, role, text in turns:
        words = (text or "").rstrip(" \t\n\x0b\x0c\r")
        out.append("blank" if not words else "duplicate" if (role, text) in seen else
                   None if words[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return out


def cheapest(turns):
    """All ways to edit the turns, with up to two insertions in each gap."""
    gaps = [((), 0), (("u",), 3), (("a",), 3), (("u", "a"), 6), (("a", "u"), 6)]
    choices = []
    for (_, role, _), fault in zip(turns, faults(turns)):
        extra = 3 if fault == "truncated" else 0
        ways = [("D", "", 4)]
        if fault not in ("blank", "duplicate"):
            ways += [("K", (role or "?")[0], extra), ("R", "u", 3 + extra), ("R", "a", 3 + extra)]
        choices.append([(("I" * len(g)) + w[0], "".join(g) + w[1], c + w[2]) for g, c in gaps for w in ways])
    choices.append([("I" * len(g), "".join(g), c) for g, c in gaps])
    ways = ((sum(x[2] for x in way), "".join(x[0] for x in way)) for way in itertools.product(*choices)
            if SHAPE.fullmatch("".join(x[1] for x in way)))
    return min(ways)


def random_turns(draw, n):
    texts = ["Yes.", "No!", "and then", " ", "", None, "Why?\n", "Ja。"]
    return [(k, draw.choice(["user", "assistant", "system", "tool", None]), draw.choice(texts)) for k in range(n)]


def edited(turns):
    seen, conversation, out = set(), Repair(), []
    for turn in turns:
        out += conversation.add(*turn, turn[1:] in seen)
        seen.add(turn[1:])
    return out + list(conversation.finish())


def test_edits_are_the_first_of_the_cheapest():
    draw = random.Random(11)
    for n in [0, 1, 2, 3] * 40 + [4] * 12:
        turns = random_turns(draw, n)
        got = edited(turns)
        assert (sum(x[-1] for x in got), "".join(x[4] for x in got)) == cheapest(turns), turns


def test_long_conversations_settle_as_they_go():
    draw = random.Random(12)
    conversation, longest = Repair(), 0
    for k in range(20_000):
        list(conversation.add(k, draw.choice(["user", "assistant"]), f"Turn {k}.", False))
        longest = max(longest, len(conversation.waiting))
    assert longest < 100


def test_reports_equal_plain_counts(spark):
    draw = random.Random(13)
    talks = {k: random_turns(draw, draw.randint(1, 3)) for k in range(40)}
    talks[None] = [(None, "user", "Hi."), (3, "assistant", "Hello."), (7, "assistant", "Hello.")]
    rows = [(conv, turn, role, text, "x") for conv, turns in talks.items() for turn, role, text in turns]
    draw.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, edit string")
    got = {r.conv_id: r for r in repair_reports(turns).collect()}
    assert set(got) == set(talks)
    for conv, talk in talks.items():
        report, found = got[conv], faults(talk)
        assert (report.cost, report.audit) == cheapest(talk)
        assert (report.blank, report.duplicate, report.truncated) == tuple(map(found.count, ("blank", "duplicate", "truncated")))
        initials = [(role or "")[:1] for _, role, _ in talk]
        assert report.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        assert report.gaps == (3 if conv is None else 0)
    assert repair_reports(turns.limit(0)).count() == 0


def test_repaired_turns_give_the_digest(spark):
    turns = spark.createDataFrame([(1, 0, "user", "Hi."), (1, 1, "user", "Hi."), (1, 2, "tool", "It rains.")],
                                  "conv_id int, turn int, role string, text string")
    kept = [(r.repaired_role, r.text) for r in repair(turns).collect() if r.repaired_role]
    assert kept == [("user", "Hi."), ("assistant", "It rains.")]
    digest = hashlib.sha256("\n".join(f"{role}:{text}" for role, text in kept).encode()).hexdigest()
    assert repair_reports(turns).first().repaired_sha256 == digest
