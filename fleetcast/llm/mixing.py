"""Mixes sources to target weights, using DataFrame operations only.

Each source's texts are put in a random but repeatable order by a hash. A source that is to give more
words than it has is read through again, up to ``MAX_REPEATS`` times. The stretch of that order which
meets the source's target is cut into equal blocks. How many blocks of each source go to each output
shard is drawn by a splitting tree: the whole quota is divided between the two halves of the shards
by a multivariate hypergeometric draw, each half likewise, down to single shards. A shard then gets
blocks of its own, and its texts are shuffled within it.

Defined results: null and empty texts have no words and are drawn like others; a null source is a
source of its own and comes last; a source without any word has target 0 and gives nothing; an empty
table gives an empty mix; equal rows are drawn together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetcast.llm.common import saved, small_side

#: No text is taken more often than this.
MAX_REPEATS = 3
#: Weights of the sources in the order of their names, repeating.
WEIGHTS = (5, 2, 1)
#: Parts of a source's order that are counted to find where its target is met. The words taken
#: differ from the target by half a part's words at most.
PARTS = 4096
#: Blocks that a shard gets on average.
BLOCKS_PER_SHARD = 8
SEED = 17

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """Target words for each source (source, source_size), one row each.

    All words are shared out by weight. Where a share exceeds ``MAX_REPEATS`` times a source's size it
    stops there and the excess goes to the other sources by weight. In the order of size over weight
    the sources that are full come first, so one pass finds the level at which the others settle.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weight = F.element_at(F.array(*map(F.lit, weights)), (place - 1) % len(weights) + 1)
    ranked = sizes.select("source", "source_size", place.alias("source_no"), weight.alias("weight"))
    most = MAX_REPEATS * F.col("source_size")
    by_room = Window.orderBy(most / F.col("weight"), "source_no")
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(most).over(before), F.lit(0))
    level = left / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0)))
    ranked = ranked.withColumn("room", F.row_number().over(by_room)).withColumn("level", level) \
        .withColumn("is_full", F.col("level") * F.col("weight") > most)
    settled = F.min(F.when(~F.col("is_full"), F.struct("room", "level"))).over(everything)["level"]
    return ranked.withColumn("settled", settled).select(
        "source", "source_no", "source_size",
        F.when(F.col("is_full"), most.cast("double")).otherwise(F.col("settled") * F.col("weight")).alias("target"))


def _order(columns: list[str]) -> Column:
    """A text's place in its source's order, from 0 to 1."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(SEED), *columns), 11) / F.lit(float(1 << 53))


def _key(docs: DataFrame) -> list[str]:
    return [c for c in ("doc_id", "text") if c in docs.columns]


def _shards(docs: DataFrame, shards: int | None) -> int:
    return shards or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def source_plan(docs: DataFrame, size: str = "size", shards: int | None = None) -> DataFrame:
    """For each source its target and how far into its order, repeats counted, the mix reads.

    ``reach`` is 1.4 if every text is taken once and those in the first 0.4 of the order twice.
    ``blocks`` is the source's exact quota of blocks.
    """
    part = F.floor(_order(_key(docs)) * PARTS).cast("int")
    parts = saved(docs.groupBy("source", part.alias("part")).agg(F.sum(size).alias("words")), "parts")
    targets = saved(source_targets(parts.groupBy("source").agg(F.sum("words").alias("source_size"))), "targets")
    rest = F.col("target") - F.floor(F.col("target") / F.col("source_size")) * F.col("source_size")
    so_far = F.sum("words").over(Window.partitionBy("source_no").orderBy("part"))
    named = small_side(targets).withColumnRenamed("source", "target_source")
    cut = parts.join(named, F.col("source").eqNullSafe(F.col("target_source"))) \
        .where("source_size > 0").select("source_no", "part", rest.alias("rest"), so_far.alias("so_far")) \
        .groupBy("source_no").agg(F.min(F.struct(F.abs(F.col("so_far") - F.col("rest")).alias("off"),
                                                 (F.col("part") + 1).alias("end"))).alias("best"),
                                  F.min("rest").alias("rest"))
    share = F.when(F.col("rest") < F.col("best.off"), 0.0).otherwise(F.col("best.end") / F.lit(float(PARTS)))
    total = F.sum("source_size").over(Window.partitionBy())
    blocks = F.greatest(F.lit(1), F.round(F.try_divide("target", total) * (_shards(docs, shards) * BLOCKS_PER_SHARD)))
    return saved(targets.join(cut, "source_no", "left").select(
        "source", "source_no", "source_size", "target",
        F.coalesce(F.floor(F.try_divide("target", "source_size")) + share, F.lit(0.0)).alias("reach"),
        F.when(F.col("source_size") > 0, blocks).otherwise(0).cast("int").alias("blocks")), "sources")


def _draw(total: str, marked: str, taken: str, chance: str) -> str:
    """SQL for a hypergeometric draw: how many of ``taken`` items out of ``total`` are ``marked``.

    Inverts the distribution function at ``chance``. The logarithms of the probabilities follow from
    one another; their largest is taken out so that long tails don't underflow.
    """
    low = f"greatest(0, {taken} - ({total} - {marked}))"
    high = f"least({taken}, {marked})"
    steps = f"if({high} > {low}, sequence({low} + 1, {high}), array())"
    step = (f"ln(({marked} - x + 1D) * ({taken} - x + 1D)) "
            f"- ln(x * ({total} - {marked} - {taken} + x + 0D))")
    top = f"aggregate({steps}, struct(0D AS l, 0D AS m), (a, x) -> struct(a.l + {step} AS l, greatest(a.m, a.l + {step}) AS m), a -> a.m)"
    mass = (f"aggregate({steps}, struct(0D AS l, exp(-top) AS s), "
            f"(a, x) -> struct(a.l + {step} AS l, a.s + exp(a.l + {step} - top) AS s), a -> a.s)")
    found = (f"aggregate({steps}, struct(0D AS l, exp(-top) AS s, {low} AS k), "
             f"(a, x) -> struct(a.l + {step} AS l, a.s + exp(a.l + {step} - top) AS s, "
             f"if(a.s < {chance} * mass, x, a.k) AS k), a -> a.k)")
    bind = lambda name, value, body: f"element_at(transform(array({value}), {name} -> {body}), 1)"
    return bind("top", top, bind("mass", mass, found))


def shard_quotas(plan: DataFrame, shards: int) -> DataFrame:
    """Blocks of each source for each shard: (shard, quota), quota in the order of source_no.

    Every level halves each group of shards. A group's quota is split source by source: how many of
    the blocks that the left half still needs come from this source.
    """
    nodes = plan.groupBy().agg(F.transform(F.array_sort(F.collect_list(F.struct("source_no", "blocks"))),
                                           lambda x: x["blocks"]).alias("quota")) \
        .select(F.lit(0).alias("first"), F.lit(shards).alias("n"), "quota")
    held = "aggregate(quota, 0, (a, x) -> a + x)"
    chance = f"(shiftrightunsigned(xxhash64({SEED}, first, n, size(o.left)), 11) / {float(1 << 53)}D)"
    draw = _draw("o.total", "q", "o.need", chance)
    left = (f"aggregate(quota, struct({held} AS total, cast(floor({held} * cast(n div 2 AS double) / n) AS int) AS need, "
            f"cast(array() AS array<int>) AS left), (o, q) -> element_at(transform(array({draw}), "
            f"k -> struct(o.total - q AS total, o.need - k AS need, concat(o.left, array(k)) AS left)), 1), o -> o.left)")
    width = 1
    while width < shards:
        halves = F.when(F.col("n") > 1, F.array(
            F.struct("first", F.expr("n div 2").alias("n"), F.col("left").alias("quota")),
            F.struct(F.expr("first + n div 2").alias("first"), F.expr("n - n div 2").alias("n"),
                     F.zip_with("quota", "left", lambda q, k: q - k).alias("quota")))) \
            .otherwise(F.array(F.struct("first", "n", "quota")))
        nodes = nodes.withColumn("left", F.when(F.col("n") > 1, F.expr(left))) \
            .select(F.explode(halves).alias("node")).select("node.*")
        width *= 2
    return nodes.select(F.col("first").cast("int").alias("shard"), "quota")


def block_shards(plan: DataFrame, shards: int) -> DataFrame:
    """The shard of each block: (source_no, block, shard). Shards take a source's blocks in turn."""
    quotas = shard_quotas(plan, shards).select("shard", F.posexplode("quota").alias("at", "n"))
    ends = F.sum("n").over(Window.partitionBy("at").orderBy("shard"))
    return quotas.withColumn("end", ends).where("n > 0") \
        .select((F.col("at") + 1).alias("source_no"), F.explode(F.expr("sequence(end - n, end - 1)")).alias("block"), "shard")


def mix(docs: DataFrame, size: str = "size", shards: int | None = None, plan: DataFrame | None = None) -> DataFrame:
    """The mixed corpus: each row of ``docs`` as often as it is taken.

    ``docs`` needs ``source`` and its number of words in the column ``size``. Added are ``shard`` and
    ``place``, the order within a shard. ``shards`` is the number of shards, by default
    ``spark.sql.shuffle.partitions``; which texts are taken does not depend on it. ``plan`` is the
    result of ``source_plan`` if the caller has it already.
    """
    shards = _shards(docs, shards)
    plan = source_plan(docs, size, shards) if plan is None else plan
    homes = saved(block_shards(plan, shards), "blocks")
    sources = plan.where("reach > 0").select(F.col("source").alias("mixed_source"), "source_no", "reach", "blocks")
    own = [c for c in docs.columns if c not in ("shard", "place")]
    row = F.struct(*own).alias("row")
    placed = docs.select(row, F.col("source").alias("row_source"), _order(_key(docs)).alias("at")) \
        .join(small_side(sources), F.col("row_source").eqNullSafe(F.col("mixed_source")))
    rounds = F.ceil(F.col("reach") - F.col("at")).cast("int")
    taken = placed.where(rounds > 0).withColumn("round", F.explode(F.sequence(F.lit(0), rounds - 1)))
    block = F.least(F.floor((F.col("round") + F.col("at")) / F.col("reach") * F.col("blocks")),
                    F.col("blocks") - 1).cast("int")
    return taken.withColumn("block", block).join(small_side(homes), ["source_no", "block"]) \
        .select("row.*", "shard", F.xxhash64(F.lit(SEED + 1), "at", "round", "source_no").alias("place"))


def shuffled(mixed: DataFrame, shards: int | None = None) -> DataFrame:
    """Put each shard into a partition of its own and its texts in random order."""
    return mixed.repartitionById(_shards(mixed, shards), F.col("shard")).sortWithinPartitions("shard", "place")
