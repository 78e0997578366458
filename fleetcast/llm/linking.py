"""Groups similar items: candidate links from shared buckets, exact confirmation, components.

Works on DataFrames alone. No bucket is ever expanded into all of its pairs: its members are first
compared with one centre, and only members that are still in different components afterwards are
compared with each other, inside a join that lets through just the pairs whose sketches agree.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetcast.llm.common import saved, small_side

#: Members from which on a bucket is left to the caller, if it has a way of its own.
LARGE = 32
#: Members of a bucket that one task compares with as many others.
BLOCK = 1024
#: Members of a large bucket with which all others are compared first. Near copies of one text are then
#: nearly all in one component, and few pairs are left to compare.
HUBS = 8


def _flat(parents: DataFrame) -> DataFrame:
    """Point every id at the end of its chain of parents; each step halves the chains."""
    while True:
        up = parents.select(F.col("id").alias("root"), F.col("root").alias("above"))
        parents = saved(parents.join(up, "root", "left")
                        .select("id", F.coalesce("above", "root").alias("root"),
                                F.col("above").isNotNull().alias("moved")), "parents")
        if parents.where("moved").isEmpty():
            return parents.select("id", "root")


def connected_components(links: DataFrame) -> DataFrame:
    """The component of each linked id: (id, root), where root is the smallest id it can reach.

    ``links`` has two columns of ids. Ids that are themselves the smallest are not listed. Every id
    hooks onto its smallest smaller neighbour, then the links between the resulting roots are
    contracted in the same way until none is left.
    """
    a, b = links.columns
    edges = saved(links.select(F.greatest(a, b).alias("id"), F.least(a, b).alias("other"))
                  .where("id <> other").distinct(), "links")
    found = None
    while not edges.isEmpty():
        step = _flat(edges.groupBy("id").agg(F.min("other").alias("root")))
        if found is None:
            found = step
        else:
            up = step.select(F.col("id").alias("root"), F.col("root").alias("above"))
            found = saved(found.join(up, "root", "left").select("id", F.coalesce("above", "root").alias("root"))
                          .unionByName(step), "components")
        other = step.select(F.col("id").alias("other"), F.col("root").alias("other_root"))
        edges = saved(edges.join(step, "id").join(other, "other", "left")
                      .select("root", F.coalesce("other_root", "other").alias("end"))
                      .where("root <> end")
                      .select(F.greatest("root", "end").alias("id"), F.least("root", "end").alias("other"))
                      .distinct(), "links")
    return edges.select("id", F.col("other").alias("root")) if found is None else found


def confirmed(pairs: DataFrame, sets: DataFrame, min_percent: int) -> DataFrame:
    """Those of ``pairs`` (id, other) whose sets' intersection has at least the given share of their union."""
    left = sets.select("id", F.col("elements").alias("mine"))
    right = sets.select(F.col("id").alias("other"), F.col("elements").alias("theirs"))
    common = F.size(F.array_intersect("mine", "theirs"))
    return pairs.join(left, "id").join(right, "other") \
        .where(100 * common >= min_percent * (F.size("mine") + F.size("theirs") - common)) \
        .select("id", "other")


def different_bits(mine: list[Column], theirs: list[Column]) -> Column:
    """The number of bits in which two lists of longs differ."""
    return sum(F.bit_count(a.bitwiseXOR(b)) for a, b in zip(mine, theirs))


def bucket_members(buckets: DataFrame) -> DataFrame:
    """The rows of ``buckets``, a saved table (bucket, id, size), that share their bucket.

    ``other`` is the smallest id of the bucket, with which its members are compared first.
    """
    centres = saved(buckets.groupBy("bucket").agg(F.min("id").alias("other"), F.count("*").alias("n"))
                    .where("n > 1").select("bucket", "other"), "centres")
    return saved(buckets.join(small_side(centres), "bucket"), "members")


def _other_side(few: DataFrame, *more: str) -> DataFrame:
    return few.select("bucket", *more, *[F.col(c).alias(f"other_{c}") for c in ("size", "root", "sketch")], F.col("id").alias("other"))


def _likely(joined: DataFrame, min_percent: int, plausible: Callable[[Column, Column, Column, Column], Column],
            once: Column) -> DataFrame:
    near = 100 * F.least("size", "other_size") >= min_percent * F.greatest("size", "other_size")
    alike = plausible(*map(F.col, ("sketch", "other_sketch", "size", "other_size")))
    return joined.where(once & near & alike).select("id", "other")


def _unlike_roots(few: DataFrame, min_percent: int, plausible: Callable[[Column, Column, Column, Column], Column]) -> DataFrame:
    """Pairs of a bucket with different roots that may be similar. Large buckets are joined block by block."""
    ordered = F.col("root") < F.col("other_root")
    small = few.where(F.col("n") <= BLOCK).repartition("bucket")
    large = few.where(F.col("n") > BLOCK).withColumn("blocks", F.ceil(F.col("n") / BLOCK))
    large = large.withColumn("own", F.pmod(F.xxhash64("id"), "blocks"))
    left = large.withColumn("left", F.col("own")).withColumn("right", F.explode(F.sequence("own", F.col("blocks") - 1)))
    right = _other_side(large, "own").withColumn("right", F.col("own")) \
        .withColumn("left", F.explode(F.sequence(F.lit(0).cast("long"), "own"))).drop("own")
    once = ordered | (F.col("left") < F.col("right")) & (F.col("root") > F.col("other_root"))
    return _likely(small.join(_other_side(small), "bucket"), min_percent, plausible, ordered) \
        .unionByName(_likely(left.join(right, ["bucket", "left", "right"]), min_percent, plausible, once)).distinct()


def similar_components(members: DataFrame, links_of: Callable[[DataFrame], DataFrame], sketches: DataFrame,
                       min_percent: int, plausible: Callable[[Column, Column, Column, Column], Column],
                       compare_large: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Components (id, root) of the items that share a bucket and are similar enough.

    ``members`` comes from ``bucket_members``; ``other`` may also be any item of the bucket to compare with first,
    or null. ``links_of`` gets a saved table of pairs (id, other) and returns those that are similar enough.
    ``sketches`` has a short summary of each item (id, sketch); ``plausible`` gets two sketches and the sizes of
    their sets, and is false for pairs that cannot be similar enough. The smaller size must be ``min_percent``
    of the larger one; 0 leaves sizes to ``plausible``. ``compare_large`` gets the members (bucket, id, root) of
    buckets with over ``LARGE`` of them and returns links (id, other) that connect all similar ones; without it
    they are compared with a few of their members first, then as pairs like the others.
    """
    pairs = saved(members.where("id <> other").select("id", "other").distinct(), "pairs")
    links = saved(links_of(pairs), "similar")
    roots = connected_components(links)

    placed = members.join(roots, "id", "left").withColumn("root", F.coalesce("root", "id"))
    split = placed.groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high"),
                                         F.count("*").alias("n")).where("low <> high and n > 2")
    loose = placed.where(~F.col("id").eqNullSafe(F.col("other"))).join(split.select("bucket", "n"), "bucket")
    loose = saved(loose.join(sketches, "id").select("bucket", "id", "size", "root", "n", "sketch"), "loose")
    if compare_large:
        more = saved(links_of(saved(_unlike_roots(loose.where(F.col("n") <= LARGE), min_percent, plausible), "pairs")), "similar") \
            .unionByName(saved(compare_large(loose.where(F.col("n") > LARGE)), "similar"))
        return roots if more.isEmpty() else connected_components(links.unionByName(more))

    large = loose.where(F.col("n") > LARGE)
    chance = Window.partitionBy("bucket").orderBy(F.xxhash64("id"))
    hubs = _other_side(large.withColumn("rank", F.row_number().over(chance)).where(F.col("rank") <= HUBS))
    unlike = F.col("root") != F.col("other_root")
    near_hubs = saved(_likely(large.join(hubs, "bucket"), min_percent, plausible, unlike).distinct(), "pairs")
    if not near_hubs.isEmpty():
        links = links.unionByName(saved(links_of(near_hubs), "similar"))
        roots = connected_components(links)
        loose = loose.drop("root").join(roots, "id", "left").withColumn("root", F.coalesce("root", "id"))
    more = saved(links_of(saved(_unlike_roots(loose, min_percent, plausible), "pairs")), "similar")
    return roots if more.isEmpty() else connected_components(links.unionByName(more))
