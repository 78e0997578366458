"""Encodes whole texts with a byte-level BPE vocabulary, and decodes them, by tree reduction.

A text is halved until its parts are short, the parts are encoded, and neighbours are joined on the
way up. A join re-encodes a window around the seam. The window grows on either side until it ends
where white space follows another character: no word of the split pattern crosses such a place and
none looks beyond it, so the tokens outside the window are those of the joined text. Decoding
concatenates up the same kind of tree.

Defined results: null and empty texts have no tokens; a text without white space is one window.
"""

from __future__ import annotations

import base64
import functools
import os
import re

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

from fleetcast.llm.common import map_texts

#: How the vocabulary's texts are split into words before their bytes are merged.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Characters in the longest part that is encoded at once, and ids in the longest that is decoded.
LEAF = 4096
FIRST_WINDOW = 64
_SEAM = re.compile(r"\S(?=[ \n])")


def read_ranks(path: str) -> bytes:
    """The vocabulary file's content: a base64 token and its rank on each line."""
    with open(path, "rb") as file:
        return file.read()


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


class Tokenizer:
    """Encoder and decoder for one vocabulary; ids are unsigned 32-bit integers."""

    def __init__(self, ranks: bytes):
        tokens = {base64.b64decode(t): int(rank) for t, rank in map(bytes.split, ranks.splitlines()) if t}
        self.lengths = np.zeros(max(tokens.values()) + 1, np.int64)
        for token, rank in tokens.items():
            self.lengths[rank] = len(token)
        self._encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=tokens, special_tokens={})

    def _part(self, text: str) -> np.ndarray:
        return np.asarray(self._encoding.encode_to_numpy(text, disallowed_special=()), np.uint32)

    def encode(self, text: str | None) -> np.ndarray:
        return self._tree(text, 0, len(text)) if text else np.zeros(0, np.uint32)

    def _tree(self, text: str, start: int, end: int) -> np.ndarray:
        if end - start <= LEAF:
            return self._part(text[start:end])
        middle = (start + end) // 2
        return self._join(text, start, middle, end, self._tree(text, start, middle), self._tree(text, middle, end))

    def _join(self, text: str, start: int, middle: int, end: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The tokens of text[start:end] from those of its two parts."""
        a, b = _stable_before(text, start, middle), _stable_after(text, middle, end)
        keep = len(left) - self._tokens_in(left[::-1], text[a:middle])
        skip = self._tokens_in(right, text[middle:b])
        return np.concatenate((left[:keep], self._part(text[a:b]), right[skip:]))

    def _tokens_in(self, ids: np.ndarray, text: str) -> int:
        """How many of the ids, from the first, spell out a text of this many bytes."""
        size = len(text.encode())
        return int(np.searchsorted(np.cumsum(self.lengths[ids[:size]]), size)) + 1 if size else 0

    def decode(self, ids: np.ndarray) -> bytes:
        if len(ids) <= LEAF:
            return self._encoding.decode_bytes(ids.tolist())
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])


def _stable_before(text: str, start: int, middle: int) -> int:
    """The last place up to ``middle`` that no word crosses; ``start`` if there is none."""
    width = FIRST_WINDOW
    while True:
        a = max(start, middle - width)
        found = [m.end() for m in _SEAM.finditer(text, a, middle + 1) if m.end() <= middle]
        if found or a == start:
            return found[-1] if found else start
        width *= 2


def _stable_after(text: str, middle: int, end: int) -> int:
    """The first place from ``middle`` on that no word crosses; ``end`` if there is none."""
    found = _SEAM.search(text, middle - 1, end)
    return found.end() if found else end


@functools.lru_cache(2)
def tokenizer(ranks: bytes) -> Tokenizer:
    """The tokenizer for a vocabulary file's content, built once per Python process."""
    return Tokenizer(ranks)


def encode_texts(docs: DataFrame, vocabulary: str, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``ids``, the whole text's tokens, and their number ``n_tokens``."""
    ranks = read_ranks(vocabulary)

    def run(column: pa.Array) -> dict[str, pa.Array]:
        ids = [tokenizer(ranks).encode(t) for t in column.to_pylist()]
        ends = np.cumsum([0] + [len(x) for x in ids])
        flat = pa.array(np.concatenate(ids or [np.zeros(0)]).astype(np.int32))
        return {"ids": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), flat),
                "n_tokens": pa.array(np.diff(ends), pa.int64())}

    return map_texts(docs, run, "ids array<int>, n_tokens long", text, keep)


def decode_ids(encoded: DataFrame, vocabulary: str, ids: str = "ids") -> DataFrame:
    """Replace the column of ids by ``decoded``, the bytes they stand for."""
    ranks = read_ranks(vocabulary)
    kept = [f for f in encoded.schema if f.name not in (ids, "decoded")]

    def run(batches):
        for batch in batches:
            out = [tokenizer(ranks).decode(np.asarray(x or [], np.uint32)) for x in batch.column(ids).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(f.name) for f in kept] + [pa.array(out, pa.binary())],
                                             names=[f.name for f in kept] + ["decoded"])

    from pyspark.sql.types import BinaryType, StructField, StructType
    return encoded.mapInArrow(run, StructType(kept + [StructField("decoded", BinaryType())]))
