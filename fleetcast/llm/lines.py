"""Removes lines that nearly repeat elsewhere in the corpus, using DataFrame operations only.

A line is the set of its distinct shingles: the next five characters at every character, so that a
small change touches few of them in any script, with or without spaces. Lines that agree in a band of
MinHash values are candidates. A sketch of each line rules out most of them, every remaining link is
confirmed on the full sets, and each component keeps one line: the first of the smallest document.

A pair at 80 percent similarity shares no band with probability 2 in 10,000.

Defined results: null texts stay null and empty lines stay in place; lines are compared without
leading and trailing spaces and without regard to case; rows that agree in ``doc_id`` and text count
as one document and keep the same lines; a null ``doc_id`` comes before all others.
"""

from __future__ import annotations

import random
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetcast.llm.common import saved, small_side
from fleetcast.llm.linking import bucket_members, confirmed, different_bits, similar_components

MIN_PERCENT = 75
BANDS = 12
BAND_VALUES = 3
SHINGLE = r"(?s)(?=(.{1,5}))."
#: MinHash values are taken from the lower half of a hash, times an odd number for each of them.
LOW_BITS = (1 << 32) - 1
#: A line's sketch has two halves of this many longs (a power of two). Each shingle flips one bit.
SKETCH_LONGS = 4
#: A line with more shingles than this is sketched from every fourth, eighth, sixteenth ... one, by their
#: hashes, so that long lines are told apart too. The second half is taken as for the next longer lines.
SKETCHED = 400
#: Standard deviations by which the differences in such a sample may exceed their mean: one link in a
#: million is lost. Lines sketched whole lose none.
MARGIN = 5
FACTORS = [random.Random(k).getrandbits(30) * 2 + 1 for k in range(BANDS * BAND_VALUES)]


def shingles(line: Column) -> Column:
    """The hashes of a line's distinct shingles."""
    return F.array_distinct(F.transform(F.regexp_extract_all(line, F.lit(SHINGLE), F.lit(1)), lambda s: F.xxhash64(s)))


def _document(docs: DataFrame, text: str) -> Column:
    return F.xxhash64("doc_id", text)


def text_lines(docs: DataFrame, text: str = "text") -> DataFrame:
    """Every line that has a word: (doc_id, document, pos, line, id), ``id`` being the line's hash."""
    lines = docs.select("doc_id", _document(docs, text).alias("document"), F.posexplode(F.split(text, "\n")).alias("pos", "raw"))
    return lines.select("doc_id", "document", "pos", F.lower(F.trim("raw")).alias("line")) \
        .where(F.col("line").rlike(r"\S")).withColumn("id", F.xxhash64("line"))


def sampling(size: Column) -> Column:
    """How often the shingles of a line are halved for its sketch."""
    return F.when(size <= SKETCHED, 0).otherwise(F.ceil(F.log2(2 * size / SKETCHED)).cast("int"))


def line_signatures(lines: DataFrame) -> DataFrame:
    """The bands and the sketch of each different line: (id, size, bands, sketch).

    Lines are shuffled once, as text; all rows of a line's shingles then stay in the task that made them.
    """
    hashed = lines.select("id", "line").dropDuplicates(["id"]).select("id", shingles(F.col("line")).alias("all")) \
        .select("id", F.size("all").alias("size"), F.explode_outer("all").alias("h")) \
        .withColumn("rate", sampling(F.col("size")))
    low = F.col("h").bitwiseAND(F.lit(LOW_BITS))
    values = [F.min((low * F.lit(factor)).bitwiseAND(F.lit(LOW_BITS))) for factor in FACTORS]
    names = [f"v{k}" for k in range(len(values))]
    bit = F.expr("shiftleft(1L, cast(shiftrightunsigned(h, 32) & 63 as int))")
    part = F.shiftrightunsigned("h", 38).bitwiseAND(F.lit(SKETCH_LONGS - 1))
    rare = F.shiftrightunsigned("h", 44)
    parities = [F.bit_xor(F.when((part == k) & (F.expr(f"shiftright(1048575, 20 - {rate})").bitwiseAND(rare) == 0), bit)
                          .otherwise(F.lit(0).cast("long"))) for rate in ("rate", "greatest(rate + 1, 2)") for k in range(SKETCH_LONGS)]
    minima = hashed.groupBy("id", "size").agg(*[v.alias(n) for v, n in zip(values, names)], F.array(*parities).alias("sketch"))
    keys = [F.xxhash64(F.lit(b), *names[b * BAND_VALUES:(b + 1) * BAND_VALUES]) for b in range(BANDS)]
    return minima.select("id", "size", F.array(*keys).alias("bands"), "sketch")


def may_be_similar(mine: Column, theirs: Column, size: Column, other_size: Column) -> Column:
    """False for pairs under ``MIN_PERCENT``: each differing bit is an element that one set lacks."""
    half = lambda sketch, k: [sketch[k * SKETCH_LONGS + i] for i in range(SKETCH_LONGS)]
    rate, other_rate = sampling(size), sampling(other_size)
    bits = F.when(rate == other_rate, different_bits(half(mine, 0), half(theirs, 0))) \
        .when(rate < other_rate, different_bits(half(mine, 1), half(theirs, 0))) \
        .otherwise(different_bits(half(mine, 0), half(theirs, 1)))
    used = F.greatest(rate, other_rate)
    most = (size + other_size) * ((100 - MIN_PERCENT) / (100 + MIN_PERCENT)) / F.pow(F.lit(2.0), used)
    return bits <= most + F.when(used > 0, MARGIN * F.sqrt(most)).otherwise(1e-6)


def repeated_lines(docs: DataFrame, text: str = "text") -> DataFrame:
    """The lines to remove: (doc_id, document, gone), ``gone`` listing their places in the text."""
    places = saved(text_lines(docs, text).select("doc_id", "document", "pos", "id"), "line-places")

    signatures = saved(line_signatures(text_lines(docs, text)), "signatures")

    def links_of(pairs: DataFrame) -> DataFrame:
        """The similar pairs. Only lines in likely pairs are read again, and stored as sets of 31-bit hashes."""
        left = signatures.select("id", "size", "sketch")
        right = signatures.select(F.col("id").alias("other"), F.col("size").alias("other_size"), F.col("sketch").alias("other_sketch"))
        near = 100 * F.least("size", "other_size") >= MIN_PERCENT * F.greatest("size", "other_size")
        likely = saved(pairs.join(left, "id").join(right, "other")
                       .where(near & may_be_similar(*map(F.col, ("sketch", "other_sketch", "size", "other_size"))))
                       .select("id", "other"), "likely")
        ids = saved(likely.select(F.explode(F.array("id", "other")).alias("id")).distinct(), "candidates")
        short = F.transform(shingles(F.col("line")), lambda h: h.bitwiseAND(F.lit((1 << 31) - 1)).cast("int"))
        sets = saved(text_lines(docs, text).select("id", "line").join(small_side(ids), "id", "left_semi")
                     .dropDuplicates(["id"]).select("id", F.array_distinct(short).alias("elements")), "sets")
        return confirmed(likely, sets, MIN_PERCENT)

    buckets = signatures.select(F.explode("bands").alias("bucket"), "id", "size")
    roots = similar_components(bucket_members(buckets), links_of, signatures.select("id", "sketch"), MIN_PERCENT, may_be_similar)
    grouped = saved(places.join(roots, "id", "left")
                    .select("doc_id", "document", "pos", F.coalesce("root", "id").alias("root")), "line-groups")
    place = F.struct("doc_id", "document", "pos")
    first = saved(grouped.groupBy("root").agg(F.min(place).alias("first"), F.max(place).alias("last"))
                  .where("first <> last").select("root", "first"), "first-lines")
    return grouped.join(first, "root").where(~place.eqNullSafe(F.col("first"))) \
        .groupBy("doc_id", "document").agg(F.collect_set("pos").alias("gone"))


def remove_repeated_lines(docs: DataFrame, text: str = "text",
                          find: Callable[[DataFrame, str], DataFrame] = repeated_lines) -> DataFrame:
    """``docs`` with the lines that ``find`` lists taken out of ``text``, their number in ``lines_removed``."""
    gone = small_side(saved(find(docs, text), "repeated-lines")) \
        .select(F.col("doc_id").alias("gone_id"), F.col("document").alias("gone_document"), "gone")
    own = [c for c in docs.columns if c not in (text, "lines_removed")]
    matched = docs.select(F.struct(*own).alias("row"), F.col(text).alias("whole"), F.col("doc_id").alias("row_id"),
                          _document(docs, text).alias("document")) \
        .join(gone, F.col("document").eqNullSafe(F.col("gone_document")) & F.col("row_id").eqNullSafe(F.col("gone_id")), "left")
    lines = F.split("whole", "\n")
    stay = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "gone")
    rest = F.expr("array_join(transform(stay, i -> lines[i]), '\n')")
    return matched.withColumn("lines", F.when(F.col("gone").isNotNull(), lines)) \
        .withColumn("stay", F.when(F.col("gone").isNotNull(), stay)) \
        .select("row.*", F.when(F.col("gone").isNull(), F.col("whole")).otherwise(rest).alias(text),
                F.when(F.col("gone").isNull(), 0).otherwise(F.size("gone")).alias("lines_removed"))
