"""Splits whole texts into words and hashes them with numpy, many texts at a time.

Words are maximal runs of bytes that a table marks as word bytes. All separators are ASCII, so this
works on UTF-8 without decoding it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

#: Everything but ASCII white space belongs to a word.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = False
#: Letters, digits and all non-ASCII characters belong to a word.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[0x30:0x3A] = ALPHANUMERIC[0x41:0x5B] = ALPHANUMERIC[0x61:0x7B] = True
ALPHANUMERIC[0x80:] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

BASE = np.uint64(0x9E3779B97F4A7C15)
BASE_INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
#: Words are hashed in stretches of about this many bytes, which bounds the temporary arrays.
STRETCH = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers; different numbers stay different."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts one after another, and where each begins (one more entry than texts)."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset: column.offset + len(column) + 1]
    if data is None or at[-1] == at[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[at[0]: at[-1]], at - at[0]


class Words:
    """The words of several texts.

    ``starts`` and ``ends`` are byte positions; the words of text i are
    ``bounds[i]`` to ``bounds[i + 1]``.
    """

    def __init__(self, column: pa.Array, word_bytes: np.ndarray = NOT_SPACE, lower: bool = False):
        data, at = text_bytes(column)
        self.data, self.at = (LOWER[data] if lower else data), at
        inside = word_bytes[data]
        first, last = inside.copy(), inside.copy()
        if len(data):
            first[1:] &= ~inside[:-1]
            last[:-1] &= ~inside[1:]
            begins = at[:-1][np.diff(at) > 0]
            first[begins] = inside[begins]
            last[begins - 1] = inside[begins - 1]
        self.starts, self.ends = np.flatnonzero(first), np.flatnonzero(last) + 1
        self.bounds = np.searchsorted(self.starts, at)

    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.at) - 1), self.counts())

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word's bytes: a polynomial, read off running sums."""
        out = np.empty(len(self.starts), np.uint64)
        i = 0
        while i < len(out):
            j = max(i + 1, int(np.searchsorted(self.ends, self.starts[i] + STRETCH)))
            a, b = self.starts[i], self.ends[j - 1]
            out[i:j] = self._stretch(self.data[a:b], self.starts[i:j] - a, self.ends[i:j] - a)
            i = j
        return out

    @staticmethod
    def _stretch(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        power, inverse = _powers(len(data))
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * power[: len(data)], out=sums[1:])
        return mix((sums[ends] - sums[starts]) * inverse[starts])


_POWERS: list[np.ndarray] = []


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, at least n of each; kept for the next stretch."""
    if not _POWERS or len(_POWERS[0]) < n:
        steps = max(n, STRETCH + 4096)
        _POWERS[:] = [np.cumprod(np.concatenate(([np.uint64(1)], np.full(steps, b, np.uint64))),
                                 dtype=np.uint64) for b in (BASE, BASE_INVERSE)]
    return _POWERS[0], _POWERS[1]


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of ``size`` consecutive words, in order of their first word."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = hashes[:n].copy()
    for k in range(1, size):
        out = out * BASE + hashes[k: k + n]
    return mix(out)
