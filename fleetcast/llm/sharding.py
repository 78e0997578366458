"""Packs groups of rows that must stay together into as few shards as possible, or evenly into a given number.

Best fit decreasing: groups go by falling size into the shard with the least room that still suffices,
found in a balanced tree of the shards' rooms. Groups that are small against a shard are first gathered
into crates by a hash, so the number of things to pack follows the number of shards, not that of rows.
Shards are packed in yards, each in a task of its own, so their number is not limited either.

Defined results: a null size counts as 0; null groups form one group; a group larger than a shard gets a
shard of its own; no rows give no shards; equal tables are packed alike, however they are partitioned.
"""

from __future__ import annotations

import random

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetcast.llm.common import saved, small_side

#: A group of at least one part of a shard is packed by itself, smaller ones in crates.
PARTS = 1024
#: Shards packed by one task.
YARD = 256
#: Rows numbered by one task.
ROWS_PER_PART = 250_000


def split(tree: tuple | None, key: tuple) -> tuple:
    """The parts of a tree below ``key`` and from it on. A node is (priority, key, left, right)."""
    if tree is None:
        return None, None
    priority, own, left, right = tree
    if own < key:
        low, high = split(right, key)
        return (priority, own, left, low), high
    low, high = split(left, key)
    return low, (priority, own, high, right)


def merge(low: tuple | None, high: tuple | None) -> tuple | None:
    """One tree of two, all keys of ``low`` being smaller. Random priorities keep it balanced."""
    if low is None or high is None:
        return low or high
    if low[0] > high[0]:
        return low[0], low[1], low[2], merge(low[3], high)
    return high[0], high[1], merge(low, high[2]), high[3]


def best_fit(sizes: list[int], capacity: int, most: int | None = None) -> list[int] | None:
    """The shard of each size, given in falling order; None if that takes more than ``most`` shards."""
    priorities = random.Random(5)
    rooms, shards, out = None, 0, []
    for size in sizes:
        tight, fitting = split(rooms, (size,))
        if fitting is None:
            room, shard = max(capacity, size), shards
            shards += 1
            if most is not None and shards > most:
                return None
        else:
            least = fitting
            while least[2] is not None:
                least = least[2]
            room, shard = least[1]
            fitting = split(fitting, (room, shard + 1))[1]
        rooms = merge(tight, fitting)
        low, high = split(rooms, (room - size, shard))
        rooms = merge(merge(low, (priorities.random(), (room - size, shard), None, None)), high)
        out.append(shard)
    return out


def level_fit(sizes: list[int], shards: int) -> list[int]:
    """Best fit at the least capacity found for which ``shards`` shards suffice.

    Groups above the average of what is left get a shard of their own, so that they don't set the
    capacity of the others.
    """
    alone, left = 0, sum(sizes)
    while alone < min(len(sizes), shards - 1) and sizes[alone] * (shards - alone) >= left:
        left -= sizes[alone]
        alone += 1
    rest, free = sizes[alone:], shards - alone
    low, high = -(-left // free), max(left, 1)
    found = best_fit(rest, high, free)
    while low < high:
        middle = (low + high) // 2
        tried = best_fit(rest, middle, free)
        if tried is None:
            low = middle + 1
        else:
            found, high = tried, middle
    return [*range(alone), *(alone + s for s in found)]


def _packed_crates(groups: DataFrame, group: str, shards: int, total: int, capacity: int | None) -> DataFrame:
    """The shard of each crate: (is_own, crate, shard)."""
    is_own = F.col("bytes") * (shards * PARTS) >= F.lit(total).cast("decimal(38,0)")
    crates = groups.select(is_own.alias("is_own"), crate_of(is_own, group, shards).alias("crate"), "bytes") \
        .groupBy("is_own", "crate").agg(F.sum("bytes").alias("bytes"))
    yard = F.floor(F.pmod(F.xxhash64("is_own", "crate"), F.lit(shards)) / YARD)

    def pack(crates: pd.DataFrame) -> pd.DataFrame:
        crates = crates.sort_values(["bytes", "is_own", "crate"], ascending=False)
        sizes = crates["bytes"].tolist()
        here = min(YARD, shards - YARD * int(crates["yard"].iloc[0]))
        crates["place"] = level_fit(sizes, here) if capacity is None else best_fit(sizes, capacity)
        return crates[["yard", "is_own", "crate", "place"]]

    placed = saved(crates.withColumn("yard", yard).groupBy("yard")
                   .applyInPandas(pack, "yard long, is_own boolean, crate long, place long"), "crates")
    before = Window.orderBy("yard").rowsBetween(Window.unboundedPreceding, -1)
    first = placed.groupBy("yard").agg((F.max("place") + 1).alias("n")) \
        .select("yard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    return placed.join(first, "yard").select("is_own", "crate", (F.col("first") + F.col("place")).cast("int").alias("shard"))


def crate_of(is_own: F.Column, group: str, shards: int) -> F.Column:
    return F.when(is_own, F.col(group)).otherwise(F.pmod(F.xxhash64(group), F.lit(shards * PARTS)))


def pack(rows: DataFrame, size: str, group: str, order: str, shards: int | None = None,
         capacity: int | None = None) -> DataFrame:
    """Add ``shard`` and ``slot``, the row's place in its shard, to every row.

    Rows of equal ``group``, a column of long numbers, share a shard. Give either ``capacity``, the most
    that a shard may hold of ``size``, or the number of ``shards``, which are then filled evenly.
    ``order`` names the column by which the rows of a shard are numbered.
    """
    if (shards is None) == (capacity is None):
        raise ValueError("give either shards or capacity")
    own = [c for c in rows.columns if c not in ("shard", "slot")]
    rows = rows.select(F.struct(*own).alias("row"), F.coalesce(F.col(size), F.lit(0)).cast("long").alias("size"),
                       F.coalesce(F.col(group), F.lit(-1)).cast("long").alias("group"), F.col(order).alias("order"))
    groups = saved(rows.groupBy("group").agg(F.sum("size").alias("bytes"), F.count("*").alias("n")), "groups")
    total, n = groups.agg(F.sum("bytes"), F.sum("n")).first()
    shards = shards or max(1, -(-(total or 0) // capacity))
    homes = saved(_packed_crates(groups, "group", shards, total or 0, capacity), "homes")
    own_groups = homes.where("is_own").select(F.col("crate").alias("group"), F.lit(True).alias("is_own"))
    is_own = F.coalesce("is_own", F.lit(False))
    placed = rows.join(small_side(own_groups), "group", "left") \
        .withColumn("crate", crate_of(is_own, "group", shards)).withColumn("is_own", is_own) \
        .join(small_side(homes), ["is_own", "crate"]).select("row", "order", "shard")

    # A shard may hold a large share of all rows: it is numbered in parts, each from where the last ends.
    parts = -(-(n or 0) // ROWS_PER_PART) or 1
    placed = saved(placed.withColumn("part", F.pmod(F.xxhash64("order"), F.lit(parts))), "placed")
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = saved(placed.groupBy("shard", "part").agg(F.count("*").alias("n"))
                   .select("shard", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start")), "starts")
    at = F.row_number().over(Window.partitionBy("shard", "part").orderBy("order", F.hash("row")))
    return placed.withColumn("at", at).join(small_side(starts), ["shard", "part"]) \
        .select("row.*", "shard", (F.col("start") + F.col("at") - 1).alias("slot"))
