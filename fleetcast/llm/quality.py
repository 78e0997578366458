"""Quality rules: counts every text must satisfy, then a likelihood ratio against trusted text.

Two multinomials over hashed words and word pairs are counted: one over the texts that are trusted,
one over the whole corpus. Each language and source has the same weight in both, however many of its
texts are trusted. A text is accepted if its n-grams are, on average, not much likelier in the corpus
than in trusted text. How much is allowed follows from trusted texts that are left out of the trusted
counts: nearly all of them have to pass. The decision is deterministic.

Defined results: null and empty texts have no words and fail; repeated rows are judged alike; a
language and source without trusted text counts alike in both multinomials; with no trusted text at
all the ratio is 1 everywhere and only the counts decide.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetcast.llm.common import map_texts, row_slices, saved, small_side
from fleetcast.llm.words import BASE, Words, mix, text_bytes

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
#: Hash buckets of the two multinomials for each time that the corpus doubles from one byte: 33,000 for
#: 200 MB, 56,000 for 100 TB. A task's counters and what reaches the driver thus stay below a megabyte.
BUCKETS_PER_DOUBLING = 1200
#: Trusted text of a language and source counts as if so many bytes of its whole text were trusted too,
#: so that n-grams unseen in little trusted text don't decide alone.
PRIOR_BYTES = 3000
#: Weight of a text in the corpus. Weights are whole numbers, whose sums don't depend on their order.
UNIT = 1 << 10
#: Texts that may be told apart. They have the same weight in both multinomials.
GROUPS = ("lang", "source")
#: One in this many trusted texts is left out of the trusted counts, to find the least score.
LEFT_OUT = 2
#: Share of the trusted texts left out that may fall below the least score.
MISSED = 0.01

SYMBOLS = np.zeros(256, bool)
SYMBOLS[[ord(c) for c in "#*$%&|<>"]] = True

FIELDS = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "score double, base_failed boolean, kept boolean")


def _ngrams(words: Words, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Bucket and text of each word and each pair of neighbouring words."""
    hashes, owner = words.hashes(), words.text_of_word()
    pairs = mix(hashes[:-1] * BASE + hashes[1:])
    inside = owner[:-1] == owner[1:]
    return (np.concatenate((hashes, pairs[inside])) % np.uint64(buckets)).astype(np.int64), \
        np.concatenate((owner, owner[:-1][inside]))


def _weighted(docs: DataFrame, ids: DataFrame, text: str, key: str) -> tuple[DataFrame, int]:
    """Each text with its ``weight`` in the trusted multinomial, and the number of buckets to use.

    Every text of a group has a small weight there, its trusted texts a large one; together they weigh
    as much as the group does in the corpus. Of trusted texts that are not counted, ``stands_for`` is
    the weight they would have had; it is null for all others. ``ids`` is a saved table of the trusted
    texts' keys; ``is_counted`` is false for those left out.
    """
    by = [c for c in GROUPS if c in docs.columns]
    flagged = docs.select(text, *by, key).join(small_side(ids), key, "left")
    size = F.octet_length(text)
    counted = F.coalesce("is_counted", F.lit(False))
    groups = saved(flagged.groupBy(*by).agg(F.coalesce(F.sum(size), F.lit(0)).alias("size"),
                                            F.coalesce(F.sum(F.when(counted, size)), F.lit(0)).alias("trusted_size")), "groups")
    total = groups.agg(F.sum("size")).first()[0] or 0
    buckets = BUCKETS_PER_DOUBLING * max(total, 2).bit_length()
    parts = F.col("trusted_size") + PRIOR_BYTES
    weights = groups.select(*[F.col(c).alias(f"group_{c}") for c in by],
                            F.ceil(UNIT * PRIOR_BYTES / parts).alias("any_weight"),
                            F.round(UNIT * F.col("size") / parts).cast("long").alias("trusted_weight"))
    same = reduce(lambda x, y: x & y, [F.col(c).eqNullSafe(F.col(f"group_{c}")) for c in by], F.lit(True))
    weight = F.col("any_weight") + F.when(counted, F.col("trusted_weight")).otherwise(0)
    left_out = F.when(~F.col("is_counted"), F.col("trusted_weight"))
    return flagged.join(small_side(weights), same) \
        .select(text, weight.alias("weight"), left_out.alias("stands_for")), buckets


def log_ratios(weighted: DataFrame, buckets: int, text: str = "text") -> np.ndarray:
    """Per bucket, the log of its share of trusted text over its share of the corpus."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, buckets), np.int64)
        for batch in batches:
            weight = batch.column("weight").to_numpy()
            for a, b in row_slices(batch.column(text)):
                bucket, owner = _ngrams(Words(batch.column(text).slice(a, b - a)), buckets)
                np.add.at(total[0], bucket, UNIT)
                np.add.at(total[1], bucket, weight[a:b][owner])
        seen = np.flatnonzero(total[0])
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[0][seen]),
                                          pa.array(total[1][seen])], names=["bucket", "n", "n_trusted"])

    counts = weighted.select(text, "weight").mapInArrow(run, "bucket long, n long, n_trusted long").groupBy("bucket") \
        .agg(F.sum("n").alias("n"), F.sum("n_trusted").alias("n_trusted")) \
        .select("bucket", F.log(F.col("n_trusted") / F.col("n")).cast("float").alias("ratio")).toArrow()
    ratios = np.zeros(buckets, np.float32)
    ratios[counts["bucket"].to_numpy()] = counts["ratio"].to_numpy()
    return ratios


def fit(docs: DataFrame, trusted: DataFrame, text: str = "text", key: str = "doc_id") -> tuple[np.ndarray, float]:
    """The log ratios, and the least mean log ratio per n-gram that a text needs."""
    counted = F.pmod(F.xxhash64(key), F.lit(LEFT_OUT)) != 0
    ids = saved(trusted.select(key).where(F.col(key).isNotNull()).distinct().withColumn("is_counted", counted), "trusted")
    weighted, buckets = _weighted(docs, ids, text, key)
    ratios = log_ratios(weighted, buckets, text)
    left_out = map_texts(weighted.where("stands_for IS NOT NULL"), lambda column: judge(column, ratios), FIELDS, text,
                         keep=["stands_for"])
    scores = left_out.where("NOT base_failed").groupBy(F.floor(F.col("score") * 1000).alias("score")) \
        .agg(F.sum("stands_for").alias("n")).orderBy("score").collect()
    upto = np.cumsum([r.n for r in scores])
    return ratios, scores[int(np.searchsorted(upto, MISSED * upto[-1]))].score / 1000 if scores else -np.inf


def _repeated_words(words: Words) -> np.ndarray:
    """Words of each text that stand in a three-word window found at least twice in that text."""
    hashes, owner = words.hashes(), words.text_of_word()
    covered = np.zeros(len(hashes), bool)
    if len(hashes) >= 3:
        windows = np.flatnonzero(owner[:-2] == owner[2:])
        key = (hashes[:-2] * BASE + hashes[1:-1]) * BASE + hashes[2:] + mix(owner[:-2].astype(np.uint64))
        key = mix(key[windows])
        order = np.argsort(key)
        same = key[order][1:] == key[order][:-1]
        repeated = windows[order[np.concatenate((same, [False])) | np.concatenate(([False], same))]] \
            if len(order) else windows
        for k in range(3):
            covered[repeated + k] = True
    return np.diff(np.concatenate(([0], np.cumsum(covered)))[words.bounds])


def _repeated_lines(text: str | None) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [x for x in (text or "").split("\n") if x.strip(" \t\n\r\x0b\x0c")]
    return len(lines) - len(set(lines))


def judge(column: pa.Array, ratios: np.ndarray, min_score: float = -np.inf) -> dict[str, pa.Array]:
    """The counts, score and verdict of each text."""
    words = Words(column)
    n_words, at = words.counts(), words.at
    data = text_bytes(column)[0]
    per_text = lambda flags: np.diff(np.concatenate(([0], np.cumsum(flags)))[at])
    lengths = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
    chars = np.concatenate(([0], np.cumsum(lengths[words.ends] - lengths[words.starts])))
    bucket, owner = _ngrams(words, len(ratios))
    sums = np.bincount(owner, ratios[bucket], minlength=len(column))
    sizes = np.bincount(owner, minlength=len(column))
    score = sums / np.maximum(sizes, 1)
    repeats = _repeated_words(words)
    failed = (n_words < MIN_WORDS) | (100 * repeats > MAX_REPEAT_PERCENT * n_words)
    return {
        "n_words": pa.array(n_words, pa.int64()),
        "word_chars": pa.array(np.diff(chars[words.bounds]), pa.int64()),
        "n_symbols": pa.array(per_text(SYMBOLS[data]), pa.int64()),
        "n_dup_lines": pa.array([_repeated_lines(t) for t in column.to_pylist()], pa.int64()),
        "n_repeat_words": pa.array(repeats, pa.int64()),
        "score": pa.array(score, mask=sizes == 0),
        "base_failed": pa.array(failed),
        "kept": pa.array(~failed & (score >= min_score)),
    }


def quality_rules(docs: DataFrame, trusted: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Add each text's counts, its mean log ratio ``score``, ``base_failed`` and ``kept``.

    ``trusted`` lists the ``doc_id`` of texts known to be good. ``keep`` names the columns of
    ``docs`` to return, all by default.
    """
    ratios, min_score = fit(docs, trusted)
    return map_texts(docs, lambda column: judge(column, ratios, min_score), FIELDS, keep=keep)


def accepted(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the rules keep, with their own columns unchanged."""
    ratios, min_score = fit(docs, trusted)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in row_slices(batch.column("text")):
                part = batch.slice(a, b - a)
                yield part.filter(judge(part.column("text"), ratios, min_score)["kept"])

    return docs.mapInArrow(run, docs.schema)
