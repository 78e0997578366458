"""Finds documents with nearly the same text by min-max hashing.

A text is the set of its distinct five-word shingles, letters A-Z lower-cased. Under each
permutation of the hashed shingles both the smallest and the largest are kept, so half as many
permutations give a signature of full length. Texts that agree in all values of a band are
candidates; every candidate link is confirmed on the full sets.

At 75 percent similarity a pair shares no band with probability 3 in 10,000; at 80 percent with
less than 1 in 100,000.

Defined results: null and empty texts and texts without words are linked with nothing; a text with
fewer than five words is one shingle; rows with a null id are returned with a null component and
are kept; rows that share an id count as one document.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetcast.llm.common import map_texts, saved, small_side
from fleetcast.llm.linking import bucket_members, confirmed, different_bits, similar_components
from fleetcast.llm.words import BASE, Words, mix, shingles

SHINGLE_WORDS = 5
MIN_PERCENT = 75
PERMUTATIONS = 75
BAND_VALUES = 5

_RANDOM = np.random.default_rng(20240611)
_MASKS = _RANDOM.integers(0, 2**64, PERMUTATIONS, np.uint64)
_FACTORS = _RANDOM.integers(0, 2**64, PERMUTATIONS, np.uint64) | np.uint64(1)


def shingle_sets(column: pa.Array) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    words = Words(column, lower=True)
    hashes, bounds = words.hashes(), words.bounds
    runs = shingles(hashes, SHINGLE_WORDS)
    out = []
    for a, b in zip(bounds[:-1], bounds[1:]):
        if 0 < b - a < SHINGLE_WORDS:
            out.append(shingles(hashes[a:b], b - a))
        else:
            out.append(np.unique(runs[a: max(a, b - SHINGLE_WORDS + 1)]))
    return out


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """Smallest and largest value of each non-empty set under each permutation, one row per set."""
    starts = np.cumsum([0] + [len(s) for s in sets[:-1]])
    joined = np.concatenate(sets)
    out = np.empty((2 * PERMUTATIONS, len(sets)), np.uint64)
    for k in range(PERMUTATIONS):
        values = (joined ^ _MASKS[k]) * _FACTORS[k]
        out[k] = np.minimum.reduceat(values, starts)
        out[PERMUTATIONS + k] = np.maximum.reduceat(values, starts)
    return out.T


def bands(signature: np.ndarray) -> np.ndarray:
    """One hash per band of the signature, different between bands."""
    rows, width = signature.shape
    parts = signature.reshape(rows, width // BAND_VALUES, BAND_VALUES)
    out = np.broadcast_to(np.arange(parts.shape[1], dtype=np.uint64), parts.shape[:2]).copy()
    for k in range(BAND_VALUES):
        out = mix(out * BASE + parts[:, :, k])
    return out.view(np.int64)


#: Signature values that give one bit each to a sketch, and the bits in which a pair may differ. At
#: 75 percent similarity 16 of 128 differ on average, and more than 40 once in ten billion pairs.
SKETCH_BITS = 128
MAX_DIFFERENT_BITS = 40
#: Texts of a large bucket are compared in blocks of about this many.
BLOCK = 256


def sketches(signature: np.ndarray) -> np.ndarray:
    """One bit of each of the first values, as two 64-bit numbers."""
    bits = (mix(signature[:, :SKETCH_BITS]) & np.uint64(1)).astype(np.uint8)
    return np.ascontiguousarray(np.packbits(bits, axis=1)).view(np.int64)


def block_links(mine: tuple, theirs: tuple, min_percent: int = MIN_PERCENT) -> list[tuple]:
    """Links between two blocks, each of ids, roots and sets, except within a root.

    All intersections come from one matrix product over the shingles that both blocks have.
    """
    (ids, roots, sets), (other_ids, other_roots, other_sets) = mine, theirs
    a, b = np.concatenate(sets), np.concatenate(other_sets)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    other_owner = np.repeat(np.arange(len(other_sets)), [len(s) for s in other_sets])
    shared = np.intersect1d(a, b)
    common = np.zeros((len(sets), len(other_sets)), np.float32)
    for k in range(0, len(shared), 4096):
        part = shared[k: k + 4096]
        tables = []
        for values, of, n in ((a, owner, len(sets)), (b, other_owner, len(other_sets))):
            at = np.minimum(np.searchsorted(part, values), len(part) - 1)
            hit = part[at] == values
            table = np.zeros((n, len(part)), np.float32)
            table[of[hit], at[hit]] = 1
            tables.append(table)
        common += tables[0] @ tables[1].T
    sizes = np.array([len(s) for s in sets])[:, None] + np.array([len(s) for s in other_sets])[None, :]
    found = (100 * common >= min_percent * (sizes - common)) & (roots[:, None] != other_roots[None, :])
    return [(int(ids[i]), int(other_ids[j])) for i, j in np.argwhere(found)]


def spanning(links: list[tuple]) -> list[tuple]:
    """As few of the links as connect the same items."""
    above = {}

    def top(item: int) -> int:
        while (parent := above.setdefault(item, item)) != item:
            above[item] = item = above[parent]
        return item

    kept = []
    for a, b in links:
        low, high = top(a), top(b)
        if low != high:
            above[high] = low
            kept.append((a, b))
    return kept


def _arrays(lists: pa.ListArray) -> list[np.ndarray]:
    ends = np.cumsum(pc.list_value_length(lists).to_numpy())
    return np.split(lists.flatten().to_numpy(), ends[:-1])


def compare_large_buckets(loose: DataFrame, sets: DataFrame,
                          sets_of: Callable[[pa.Array], list[np.ndarray]] = _arrays) -> DataFrame:
    """Links that connect all similar items of different roots within each bucket; no pairs leave a task.

    ``sets`` has each item's set as (id, elements), or what ``sets_of`` makes the sets from.
    """
    block = F.pmod(F.xxhash64("id"), F.ceil(F.col("n") / BLOCK)).alias("block")
    blocks = saved(loose.select("bucket", "id", "root", block).join(sets, "id").groupBy("bucket", "block")
                   .agg(F.collect_list(F.struct("id", "root", "elements")).alias("members")), "blocks")
    again = blocks.select("bucket", F.col("block").alias("other_block"), F.col("members").alias("others"))
    both = blocks.join(again, "bucket").where("block <= other_block").select("members", "others")

    def unpack(cell: pa.ListScalar) -> tuple:
        ids, roots, elements = cell.values.flatten()
        return ids.to_numpy(), roots.to_numpy(), sets_of(elements)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for mine, theirs in zip(batch.column("members"), batch.column("others")):
                links = spanning(block_links(unpack(mine), unpack(theirs)))
                yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in links], pa.int64()) for k in (0, 1)],
                                                 names=["id", "other"])

    return both.repartition(F.xxhash64("members.id", "others.id")).mapInArrow(run, "id long, other long")


def _fingerprints(column: pa.Array) -> dict[str, pa.Array]:
    sets = shingle_sets(column)
    full = [i for i, s in enumerate(sets) if len(s)]
    print_of, bands_of, sketch_of = [None] * len(sets), [None] * len(sets), [None] * len(sets)
    if full:
        signature = signatures([sets[i] for i in full])
        for i, key, sketch in zip(full, bands(signature), sketches(signature)):
            print_of[i] = hashlib.blake2b(sets[i].tobytes(), digest_size=16).digest()
            bands_of[i], sketch_of[i] = key, sketch
    return {"n_shingles": pa.array([len(s) for s in sets], pa.int64()),
            "set_print": pa.array(print_of, pa.binary()),
            "bands": pa.array(bands_of, pa.list_(pa.int64())),
            "sketch": pa.array(sketch_of, pa.list_(pa.int64()))}


def _elements(column: pa.Array) -> dict[str, pa.Array]:
    return {"elements": pa.array([s.view(np.int64) for s in shingle_sets(column)], pa.list_(pa.int64()))}


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Return ``key``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs``.

    ``component_id`` is the smallest key that can be reached over links of at least
    ``MIN_PERCENT`` percent similarity; the document that has it is the one kept.
    """
    texts = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    prints = saved(map_texts(texts, _fingerprints, "n_shingles long, set_print binary, bands array<long>, "
                             "sketch array<long>", keep=["id"]), "prints")
    # Equal sets are one item from here on, however many documents have them.
    copies = prints.where("set_print is not null and id is not null").groupBy("set_print") \
        .agg(F.min("id").alias("first_id"), F.max("id").alias("last_id"))
    copies = saved(copies.where("first_id <> last_id").select("set_print", "first_id"), "copies")
    firsts = prints.join(copies, "set_print", "left").where("first_id is null or first_id = id")
    buckets = saved(firsts.where("id is not null")
                    .select(F.explode("bands").alias("bucket"), "id", F.col("n_shingles").alias("size")), "buckets")

    members = bucket_members(buckets)
    wanted = texts.join(small_side(saved(members.select("id").distinct(), "candidates")), "id", "left_semi")
    sets = saved(map_texts(wanted, _elements, "elements array<long>", keep=["id"]).dropDuplicates(["id"]), "sets")

    def plausible(mine: Column, theirs: Column, *_: Column) -> Column:
        return different_bits([mine[0], mine[1]], [theirs[0], theirs[1]]) <= MAX_DIFFERENT_BITS

    roots = similar_components(members, lambda pairs: confirmed(pairs, sets, MIN_PERCENT), firsts.select("id", "sketch"),
                               MIN_PERCENT, plausible, lambda loose: compare_large_buckets(loose, sets))
    first = F.coalesce("first_id", "id")
    return prints.select("id", "n_shingles", "set_print").join(copies, "set_print", "left") \
        .select("id", "n_shingles", first.alias("first_id")) \
        .join(roots.select(F.col("id").alias("first_id"), "root"), "first_id", "left") \
        .select(F.col("id").alias(key), "n_shingles", F.coalesce("root", "first_id").alias("component_id")) \
        .withColumn("kept", F.coalesce(F.col(key) == F.col("component_id"), F.lit(True)))
