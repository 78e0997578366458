"""Finds phrases whose words keep together, from exact counts over a whole corpus.

Texts are parsed into chunks that begin where the words themselves say so: at word pairs with a certain
hash. Repeated passages therefore give the same chunks wherever they stand, and each different chunk is
kept once, with its number of occurrences. Phrases are counted inside the different chunks, weighted by
that number. A chunk reaches a few words into the next one; a phrase belongs to the chunk that it begins in.

Longer phrases are counted only where the two shorter ones inside them are frequent. A bit table of fixed
size tells which are; it may let others through, which the exact counts then remove.

Defined results: null and empty texts have no words; a null language is ``und``; phrases never cross
``. , ; : ! ?`` or a line end; repeated rows count each time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetcast.llm.common import row_slices, saved
from fleetcast.llm.words import BASE, Words, mix, shingles

MOST_WORDS = 4
LEAST_COUNT = 30
#: A phrase goes if a longer one that holds it is found at least this often for each 100 times of its own.
COVERED_PERCENT = 80
TOP = 2000
SCALE = 2_000_000

#: One word pair in this many begins a chunk.
TRIGGER = 16
#: Bits of the table of frequent phrases.
BITS = 1 << 25

SPACES = [0x20, 0x09]
BREAKS = [*b".,;:!?", 0x0A, 0x0B, 0x0C, 0x0D]
IN_WORD = np.ones(256, bool)
IN_WORD[SPACES + BREAKS] = False
IS_BREAK = np.zeros(256, bool)
IS_BREAK[BREAKS] = True


def slices(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all slices one after another, and where each begins (one more entry than slices)."""
    at = np.concatenate(([0], np.cumsum(ends - starts)))
    return data[np.arange(at[-1]) + np.repeat(starts - at[:-1], ends - starts)], at


def strings(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    found, at = slices(data, starts, ends)
    return pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(at.astype(np.int64)), pa.py_buffer(found)) \
        .cast(pa.string())


def chunks(column: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The chunks of all texts, the number of words that begin in each, and the text each is from.

    Words are lower-cased (A-Z) and separated by one space.
    """
    words = Words(column, IN_WORD, lower=True)
    n, owner, hashes = len(words.starts), words.text_of_word(), words.hashes()
    if not n:
        return pa.array([], pa.string()), np.zeros(0, np.int64), owner
    breaks = np.concatenate(([0], np.cumsum(IS_BREAK[words.data])))[words.starts]
    new_piece = np.concatenate(([True], (breaks[1:] != breaks[:-1]) | (owner[1:] != owner[:-1])))
    piece_end = np.append(np.flatnonzero(new_piece)[1:], n)[np.cumsum(new_piece) - 1]
    trigger = np.append(mix(hashes[:-1] * BASE + hashes[1:]) % np.uint64(TRIGGER) == 0, False)
    trigger[piece_end - 1] = False
    first = np.flatnonzero(new_piece | trigger)
    following = np.append(first[1:], n)
    last = np.minimum(following + MOST_WORDS - 1, piece_end[first])
    joined, at = slices(np.append(words.data, np.uint8(0)), words.starts, words.ends + 1)
    joined[at[1:] - 1] = 0x20
    return strings(joined, at[first], at[last] - 1), following - first, owner[first]


def parse(docs: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
    """The different chunks of each language: (lang, chunk, begins, n)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in row_slices(batch.column("text")):
                chunk, begins, owner = chunks(batch.column("text").slice(a, b - a))
                yield pa.RecordBatch.from_arrays([batch.column("lang").slice(a, b - a).take(pa.array(owner)), chunk,
                                                  pa.array(begins, pa.int32())], names=["lang", "chunk", "begins"])

    named = docs.select(F.coalesce(F.col(lang), F.lit("und")).alias("lang"), F.col(text).alias("text"))
    return named.mapInArrow(run, "lang string, chunk string, begins int") \
        .groupBy("lang", "chunk", "begins").agg(F.count("*").alias("n"))


def places(hashes: np.ndarray, size: int) -> np.ndarray:
    """The place of each run of words in the table of frequent phrases."""
    return (shingles(hashes, size) % np.uint64(BITS)).astype(np.int64)


def phrases(batch: pa.RecordBatch, size: int, frequent: np.ndarray | None) -> pa.RecordBatch:
    """The phrases of ``size`` words in a batch of chunks, with their occurrences."""
    words = Words(batch.column("chunk"), IN_WORD)
    first = words.bounds[:-1]
    ends = np.minimum(first + batch.column("begins").to_numpy(), words.bounds[1:] - size + 1)
    n = np.maximum(ends - first, 0)
    at = np.arange(n.sum()) + np.repeat(first - (np.cumsum(n) - n), n)
    chunk = np.repeat(np.arange(len(first)), n)
    if frequent is not None and len(at):
        place = places(words.hashes(), size - 1)
        known = frequent[place >> 3] >> (place & 7).astype(np.uint8) & 1
        is_open = (known[at] & known[at + 1]).view(bool)
        at, chunk = at[is_open], chunk[is_open]
    found = pa.table({"lang": batch.column("lang").take(pa.array(chunk)), "n": batch.column("n").take(pa.array(chunk)),
                      "phrase": strings(words.data, words.starts[at], words.ends[at + size - 1])})
    counted = found.group_by(["lang", "phrase"]).aggregate([("n", "sum")]).combine_chunks()
    return pa.RecordBatch.from_arrays([counted[c].combine_chunks() for c in ("lang", "phrase", "n_sum")],
                                      names=["lang", "phrase", "n"])


def frequent_phrases(parsed: DataFrame, size: int, frequent: np.ndarray | None) -> DataFrame:
    """The phrases of ``size`` words with at least ``LEAST_COUNT`` occurrences: (lang, phrase, n)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in row_slices(batch.column("chunk")):
                yield phrases(batch.slice(a, b - a), size, frequent)

    return parsed.mapInArrow(run, "lang string, phrase string, n long") \
        .groupBy("lang", "phrase").agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST_COUNT)


def bit_table(found: DataFrame, size: int) -> np.ndarray:
    """Marks the places of the given phrases of ``size`` words. At most ``BITS`` bits reach the driver."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = Words(batch.column("phrase"), IN_WORD)
            yield pa.RecordBatch.from_arrays([pa.array(places(words.hashes(), size)[words.bounds[:-1]])], names=["place"])

    bit = F.expr("shiftleft(1L, cast(place & 63 as int))")
    marked = found.select("phrase").mapInArrow(run, "place long") \
        .groupBy(F.shiftright("place", 6).alias("part")).agg(F.bit_or(bit).alias("bits")).toArrow()
    table = np.zeros(BITS // 64, np.int64)
    table[marked["part"].to_numpy()] = marked["bits"].to_numpy()
    return table.view(np.uint8)


def phrase_counts(parsed: DataFrame) -> DataFrame:
    """All frequent phrases of one to ``MOST_WORDS`` words: (lang, size, phrase, n)."""
    levels, frequent = [], None
    for size in range(1, MOST_WORDS + 1):
        level = saved(frequent_phrases(parsed, size, frequent), f"phrases-{size}")
        levels.append(level.withColumn("size", F.lit(size)))
        frequent = bit_table(level, size) if size < MOST_WORDS else None
    out = levels[0]
    for level in levels[1:]:
        out = out.unionByName(level)
    return out.select("lang", "size", "phrase", "n")


def _part(first: F.Column, n: F.Column) -> F.Column:
    """``n`` words of ``phrase`` from word ``first`` (from 1)."""
    return F.array_join(F.slice(F.split("phrase", " "), first, n), " ")


def scored(counts: DataFrame) -> DataFrame:
    """The phrases of two words and more with the cut that scores lowest: (lang, size, phrase, a, l, r, score)."""
    known = counts.select("lang", F.col("phrase").alias("part"), F.col("n").alias("part_n"))
    cuts = counts.where("size > 1").withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    sides = F.array(F.struct(F.lit(True).alias("is_first"), _part(F.lit(1), F.col("k")).alias("part")),
                    F.struct(F.lit(False).alias("is_first"), _part(F.col("k") + 1, F.col("size") - F.col("k")).alias("part")))
    of_part = cuts.select("lang", "size", "phrase", "n", "k", F.inline(sides)).join(known, ["lang", "part"])
    side = lambda is_first: F.max(F.when(F.col("is_first") == is_first, F.col("part_n")))
    score = F.expr(f"cast({SCALE} as decimal(7, 0)) * cast(n as decimal(19, 0)) div (cast(l as decimal(19, 0)) + r)")
    return of_part.groupBy("lang", "size", "phrase", "n", "k").agg(side(True).alias("l"), side(False).alias("r")) \
        .withColumn("score", score.cast("long")) \
        .groupBy("lang", "size", "phrase", F.col("n").alias("a")) \
        .agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")) \
        .select("lang", "size", "phrase", "a", "cut.l", "cut.r", "cut.score")


def uncovered(candidates: DataFrame) -> DataFrame:
    """The candidates that no longer one holds nearly every time."""
    sizes = F.explode(F.sequence(F.lit(2), F.col("size") - 1)).alias("part_size")
    inside = candidates.where("size > 2").select("phrase", "lang", "size", "a", sizes) \
        .withColumn("first", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("part_size") + 1))) \
        .select(F.col("lang"), _part(F.col("first"), F.col("part_size")).alias("phrase"), "a") \
        .groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    return candidates.join(inside, ["lang", "phrase"], "left") \
        .where(F.coalesce(100 * F.col("longer") < COVERED_PERCENT * F.col("a"), F.lit(True))).drop("longer")


def collocations(docs: DataFrame, text: str = "text", lang: str = "lang", top: int = TOP) -> DataFrame:
    """Each language's ``top`` phrases: (lang, rank, phrase, a, l, r, n, score).

    ``a`` is the phrase's number of occurrences, ``l`` and ``r`` those of its parts at the weakest cut, and
    ``n`` the language's number of words. The score is 2,000,000 a / (l + r), rounded down.
    """
    parsed = saved(parse(docs, text, lang), "chunks")
    words = parsed.groupBy(F.col("lang").alias("of_lang")).agg(F.sum(F.col("n") * F.col("begins")).alias("n"))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = uncovered(saved(scored(phrase_counts(parsed)), "candidates")) \
        .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return ranked.join(words, F.col("lang") == F.col("of_lang")) \
        .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
