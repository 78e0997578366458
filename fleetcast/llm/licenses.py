"""Finds licence notices in whole texts with a generalised suffix automaton of licence words.

The automaton holds every run of words of all templates. A text is streamed through it, which gives at
each word the longest run of some template that ends there. Long runs are chained: runs that follow
one another both in the text and in a template make one span, and a span that covers enough of its
template labels the text, if the words that tell the template from its variants stand in it. Short fixed phrases are templates too; every place of them is reported.

Defined results: null and empty texts have no words, no places and no labels, and score 0; notices
are compared by words only, so case, punctuation and line breaks don't matter.
"""

from __future__ import annotations

import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fleetcast.llm.common import map_texts
from fleetcast.llm.words import ALPHANUMERIC, Words

#: Phrases that label a text wherever they stand.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

#: Usual notices; a text gets the label if a span covers enough of one. Words in square brackets tell a
#: notice from its variants: each such run has to stand in the span as it is.
NOTICES = [
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("apache-2", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except "
                 "in compliance with the License. You may obtain a copy of the License at"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met"),
    ("mpl-2", "This Source Code Form is subject to the terms of the [Mozilla Public License, v. 2.0]"),
    ("mpl-1.1", "This Source Code Form is subject to the terms of the [Mozilla Public License, v. 1.1]"),
    ("mpl-1.1", "The contents of this file are subject to the [Mozilla Public License Version 1.1]"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies"),
    ("cc0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work"),
    ("cc0", "released under [CC0 1.0 Universal]"),
]
for _label, _name, _version in [("gpl-2", "General", "2"), ("gpl-3", "General", "3"), ("lgpl-2", "Library General", "2"),
                                ("lgpl-2.1", "Lesser General", "2.1"), ("lgpl-3", "Lesser General", "3"),
                                ("agpl-3", "Affero General", "3")]:
    NOTICES += [
        (_label, f"licensed under the [GNU {_name} Public License], [version {_version}]"),
        (_label, f"licensed under the [GNU {_name} Public License] [v{_version}]"),
        (_label, f"you can redistribute it and/or modify it under the terms of the [GNU {_name} Public License] as published "
                 f"by the Free Software Foundation, either [version {_version}] of the License, or (at your option) any later version"),
    ]
for _label, _name in [("cc-by", "Attribution"), ("cc-by-sa", "Attribution-ShareAlike"), ("cc-by-nd", "Attribution-NoDerivatives"),
                      ("cc-by-nc", "Attribution-NonCommercial"), ("cc-by-nc-sa", "Attribution-NonCommercial-ShareAlike"),
                      ("cc-by-nc-nd", "Attribution-NonCommercial-NoDerivatives")]:
    NOTICES += [(_label, f"licensed under a Creative [Commons {_name} {_major}].0 {_kind} License")
                for _major, _kind in ((4, "International"), (3, "Unported"), (2, "Generic"))]

#: Licence names as they stand in SPDX tags, each with its label.
SPDX_NAMES = {"MIT": "mit", "Apache-2.0": "apache-2", "BSD-2-Clause": "bsd", "BSD-3-Clause": "bsd", "ISC": "isc", "CC0-1.0": "cc0",
              "MPL-1.1": "mpl-1.1", "MPL-2.0": "mpl-2", "GPL-2.0": "gpl-2", "GPL-3.0": "gpl-3", "LGPL-2.0": "lgpl-2",
              "LGPL-2.1": "lgpl-2.1", "LGPL-3.0": "lgpl-3", "AGPL-3.0": "agpl-3", "CC-BY-4.0": "cc-by", "CC-BY-SA-4.0": "cc-by-sa",
              "CC-BY-ND-4.0": "cc-by-nd", "CC-BY-NC-4.0": "cc-by-nc", "CC-BY-NC-SA-4.0": "cc-by-nc-sa", "CC-BY-NC-ND-4.0": "cc-by-nc-nd"}
NOTICES += [(_label, f"[SPDX-License-Identifier: {_name}]") for _name, _label in SPDX_NAMES.items()]

#: Words in the shortest run that counts towards a span, and words between runs of one span.
MIN_RUN = 4
MAX_GAP = 8
#: Share of a notice's words that its span must cover.
MIN_COVER = 0.6

FIELDS = ("n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double, "
          "spans array<struct<label: string, first_word: long, last_word: long, cover: double>>")


def word_hashes(text: str) -> list[int]:
    return Words(pa.array([text]), ALPHANUMERIC, lower=True).hashes().tolist()


class Automaton:
    """All runs of words of the templates; a state stands for runs that end at the same places."""

    def __init__(self, phrases: dict[str, str] = PHRASES, notices: list[tuple[str, str]] = NOTICES):
        self.phrases = [(label, word_hashes(text)) for text, label in phrases.items()]
        self.notices = [(label, word_hashes(text)) for label, text in notices]
        self.marks = [[word_hashes(run) for run in re.findall(r"\[(.*?)\]", text)] for _, text in notices]
        self.words = np.unique(np.array([w for _, t in self.phrases + self.notices for w in t], np.uint64))
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.ends: list[dict[int, int]] = [{}]
        for n, (_, words) in enumerate(self.notices):
            self._add(words, n)
        for _, words in self.phrases:
            self._add(words, None)
        for state in sorted(range(1, len(self.link)), key=self.length.__getitem__, reverse=True):
            for n, end in self.ends[state].items():
                above = self.ends[self.link[state]]
                above[n] = min(end, above.get(n, end))
        self.found = self._phrase_ends()

    def _state(self, length: int, edges: dict[int, int], link: int) -> int:
        self.next.append(edges)
        self.length.append(length)
        self.link.append(link)
        self.ends.append({})
        return len(self.link) - 1

    def _add(self, words: list[int], notice: int | None) -> None:
        last = 0
        for place, word in enumerate(words):
            last = self._extend(last, word)
            if notice is not None:
                self.ends[last].setdefault(notice, place)

    def _extend(self, last: int, word: int) -> int:
        """The state of the run at ``last`` followed by ``word``, made if it doesn't exist."""
        if word in self.next[last]:
            return self._exact(last, word)
        new = self._state(self.length[last] + 1, {}, 0)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._exact(last, word)
        return new

    def _exact(self, source: int, word: int) -> int:
        """The target of an edge, split off if it also stands for longer runs."""
        target = self.next[source][word]
        if self.length[target] == self.length[source] + 1:
            return target
        twin = self._state(self.length[source] + 1, dict(self.next[target]), self.link[target])
        self.link[target] = twin
        while source >= 0 and self.next[source].get(word) == target:
            self.next[source][word] = twin
            source = self.link[source]
        return twin

    def _phrase_ends(self) -> list[list[int]]:
        """For each state the phrases that its longest run ends with."""
        own = defaultdict(list)
        for n, (_, words) in enumerate(self.phrases):
            state = 0
            for word in words:
                state = self.next[state][word]
            own[state].append(n)
        found: list[list[int]] = [[] for _ in self.link]
        for state in sorted(range(1, len(self.link)), key=self.length.__getitem__):
            found[state] = own[state] + found[self.link[state]]
        return found

    def scan(self, words: list[int], start: int, places: list, spans: dict) -> None:
        """Stream known words that begin at word ``start`` of the text.

        Adds phrases to ``places`` as (start, phrase), and runs to ``spans``, which holds for each
        notice its chains as [first word, last word, last place in the notice, words covered].
        """
        state = size = 0
        for i, word in enumerate(words + [None]):
            before, length = state, size
            while state and word not in self.next[state]:
                state = self.link[state]
                size = self.length[state]
            if word in self.next[state]:
                state, size = self.next[state][word], size + 1
            else:
                state = size = 0
            if size <= length and length >= MIN_RUN:
                self._chain(before, length, start + i - 1, spans)
            for n in self.found[state]:
                if size >= len(self.phrases[n][1]):
                    places.append((start + i + 1 - len(self.phrases[n][1]), n))

    def _chain(self, state: int, length: int, end: int, spans: dict) -> None:
        for n, place in self.ends[state].items():
            chain = spans[n][-1] if spans[n] else None
            first = end - length + 1
            if chain and place > chain[2] and first - chain[1] - 1 <= MAX_GAP:
                chain[3] += min(length, end - chain[1], place - chain[2])
                chain[1:3] = end, place
            else:
                spans[n].append([first, end, place, length])


def _places(run: list[int], words: list[int]) -> list[int]:
    return [i for i in range(len(words) - len(run) + 1) if words[i:i + len(run)] == run]


def notices_found(words: np.ndarray, spans: list[tuple], automaton: Automaton) -> list[tuple]:
    """Those of ``spans`` (notice, first word, last word, cover) that hold their notice's distinguishing words.

    Where several notices could claim the same last run of them, such as a version, the one that
    covers most gets it.
    """
    found, claimed = [], set()
    for span in sorted(spans, key=lambda s: (-s[3], -len(automaton.notices[s[0]][1]), s)):
        n, first, last, _ = span
        inside = words[first:last + 1].tolist()
        places = [_places(run, inside) for run in automaton.marks[n]]
        if places:
            free = {first + p for p in places[-1]} - claimed
            if not free or not all(places):
                continue
            claimed |= free
        found.append(span)
    return sorted(found, key=lambda s: (s[1], s[0]))


def scan_texts(column: pa.Array, automaton: Automaton) -> dict[str, pa.Array]:
    """Places, spans, labels and score of each text."""
    words = Words(column, ALPHANUMERIC, lower=True)
    hashes = words.hashes()
    at = np.minimum(np.searchsorted(automaton.words, hashes), len(automaton.words) - 1)
    known = np.concatenate(([False], automaton.words[at] == hashes, [False]))
    shortest = min(len(w) for _, w in automaton.phrases)
    rows = []
    for a, b in zip(words.bounds[:-1], words.bounds[1:]):
        places: list[tuple[int, int]] = []
        spans: dict[int, list] = defaultdict(list)
        inside = np.concatenate(([False], known[a + 1: b + 1], [False]))
        starts, ends = np.flatnonzero(inside[1:] & ~inside[:-1]), np.flatnonzero(inside[:-1] & ~inside[1:])
        for k in np.flatnonzero(ends - starts >= shortest):
            automaton.scan(hashes[a + starts[k]: a + ends[k]].tolist(), int(starts[k]), places, spans)
        covers = [(n, first, last, min(1.0, covered / len(automaton.notices[n][1])))
                  for n, chains in spans.items() for first, last, _, covered in chains]
        found = [(automaton.notices[n][0], *span) for n, *span in
                 notices_found(hashes[a:b], [c for c in covers if c[3] >= MIN_COVER], automaton)]
        base = {automaton.phrases[n][0] for _, n in places}
        rows.append({"n_words": int(b - a), "n_base": len(places),
                     "first_word": min(places)[0] if places else None, "last_word": max(places)[0] if places else None,
                     "base_labels": ",".join(sorted(base)), "labels": ",".join(sorted(base | {c[0] for c in found})),
                     "score": 1.0 if places else max((c[3] for c in covers), default=0.0),
                     "spans": [dict(zip(("label", "first_word", "last_word", "cover"), c)) for c in found]})
    span = pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("last_word", pa.int64()), ("cover", pa.float64())])
    kinds = {"base_labels": pa.string(), "labels": pa.string(), "score": pa.float64(), "spans": pa.list_(span)}
    return {name: pa.array([r[name] for r in rows], kinds.get(name, pa.int64())) for name in rows[0]}


def scan_licenses(docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Add the number of words, the phrases' places, labels, a score from 0 to 1 and the spans found."""
    automaton = Automaton()
    return map_texts(docs, lambda column: scan_texts(column, automaton), FIELDS, keep=keep)
