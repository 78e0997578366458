"""Collocations and sharding against plain versions. All rows are made up for the tests."""

import random
import re
from collections import Counter, defaultdict

import pytest

from fleetcast.llm import collocations, sharding


def plain_collocations(docs, least, top):
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in docs:
        lang = "und" if lang is None else lang
        lower = "".join(c.lower() if c.isascii() else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for n in range(1, 5):
                counts[lang].update(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    out = []
    for lang, found in counts.items():
        phrases = {p: a for p, a in found.items() if len(p) > 1 and a >= least}
        rows = []
        for p, a in phrases.items():
            inside = [q for q in phrases if len(q) > len(p) and 100 * phrases[q] >= 80 * a
                      and any(q[i:i + len(p)] == p for i in range(len(q)))]
            score, k = min((2_000_000 * a // (found[p[:k]] + found[p[k:]]), k) for k in range(1, len(p)))
            if not inside:
                rows.append((-score, -a, " ".join(p).encode(), found[p[:k]], found[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, l, r, totals[lang], -score)
                for i, (score, a, p, l, r) in enumerate(sorted(rows)[:top])]
    return sorted(out)


def test_collocations_equal_a_plain_count(spark, monkeypatch):
    monkeypatch.setattr(collocations, "LEAST_COUNT", 4)
    draw = random.Random(21)
    words = ["New", "York", "city", "the", "of", "é", "中文", "a-b", "end.", "so,", "\n", "\t", "x\x00y"]
    texts = [" ".join(draw.choices(words, k=draw.randint(0, 60))) for _ in range(60)]
    docs = [(t, draw.choice(["en", "de", "", None])) for t in texts + texts[:20] + [None, "", "the " * 3000]]
    table = spark.createDataFrame([(*d, 1) for d in docs], "text string, lang string, n int")
    got = sorted(tuple(r) for r in collocations.collocations(table, top=40).collect())
    assert got == plain_collocations(docs, 4, 40) and len(got) > 40
    assert collocations.collocations(table.limit(0)).count() == 0


def test_best_fit_takes_the_tightest_shard():
    draw = random.Random(22)
    for _ in range(50):
        sizes = sorted((draw.randint(0, 60) for _ in range(40)), reverse=True)
        rooms, want = [], []
        for size in sizes:
            fitting = [(room, k) for k, room in enumerate(rooms) if room >= size]
            if fitting:
                k = min(fitting)[1]
            else:
                k = len(rooms)
                rooms.append(max(50, size))
            rooms[k] -= size
            want.append(k)
        assert sharding.best_fit(sizes, 50) == want


def shard_rows(spark, n=3000):
    draw = random.Random(23)
    rows = [(i, draw.randint(1, 500), draw.randint(0, 900), "x") for i in range(n)]
    rows += [(None, None, None, "x"), (None, None, None, "x"), (5, 7, 1, "x")]
    return spark.createDataFrame(rows, "id long, size long, kind long, shard string")


@pytest.mark.parametrize("parts", [64, 1024])
def test_shards_are_even_and_keep_groups_whole(spark, monkeypatch, parts):
    monkeypatch.setattr(sharding, "PARTS", parts)
    monkeypatch.setattr(sharding, "ROWS_PER_PART", 100)
    rows = sharding.pack(shard_rows(spark), "size", "kind", order="id", shards=8).collect()
    assert len(rows) == 3003
    bytes_of, slots, homes = Counter(), defaultdict(list), defaultdict(set)
    for r in rows:
        bytes_of[r.shard] += r.size or 0
        slots[r.shard].append(r.slot)
        homes[r.kind].add(r.shard)
    assert set(bytes_of) == set(range(8)) and max(bytes_of.values()) < 1.02 * min(bytes_of.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(h) == 1 for h in homes.values())


def test_shards_of_fixed_capacity_are_nearly_full(spark, monkeypatch):
    monkeypatch.setattr(sharding, "YARD", 4)
    table = shard_rows(spark)
    rows = sharding.pack(table, "size", "kind", order="id", capacity=40_000).collect()
    bytes_of = Counter()
    for r in rows:
        bytes_of[r.shard] += r.size or 0
    assert max(bytes_of.values()) <= 40_000
    assert len(bytes_of) <= -(-sum(bytes_of.values()) // 40_000) + 5
    assert sharding.pack(table.limit(0), "size", "kind", order="id", shards=8).count() == 0


def test_a_group_larger_than_a_shard_does_not_unbalance_the_others():
    shards = sharding.level_fit([1000] + [10] * 70, 8)
    assert shards[0] == 0 and sorted(Counter(shards[1:]).values()) == [10] * 7
