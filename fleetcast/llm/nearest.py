"""Finds nearest neighbours by cosine with an adaptive scan of dimensions inside probed lists.

Vectors are put into lists around centres fitted to a bounded sample. A query probes the lists whose
centres are nearest; how many lists there are, and how many are probed, follows from the true neighbours
within the sample: the cheapest choice that finds nearly all of them is taken. There, vectors are rotated at random, so that their first dimensions say as much
as any others, and compared block of columns by block of columns: after each block a test on the
partial distance abandons the candidates that are very unlikely to come among the nearest. What is
left is scored exactly on the original vectors, in double precision.

Lists are searched in blocks of bounded size, each a join key of its own, so a list that holds many
equal vectors is spread over many tasks.

Defined results: vectors that are null, zero, of an unusual length, or hold a null or non-finite
component take no part; a query with fewer than ``neighbours`` other vectors gets them all; equal
scores are ranked by the smaller id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetcast.llm.common import saved, small_side

#: Vectors in the sample that the centres are fitted to, and how many of them are searched for to
#: measure how many lists must be probed.
SAMPLE, MEASURED = 20_000, 500
#: Numbers of lists to choose from. Each needs about 20 vectors of the sample.
LISTS = (1, 16, 64, 256, 1024)
#: Share of the sample's true neighbours that the probed lists must hold.
HELD = 0.98
#: Sending a query to a list costs about as much as comparing it with this many vectors.
SENDING = 100
COLUMNS = 16
#: Standard errors by which a partial distance must exceed the limit for a candidate to be abandoned.
DOUBT = 2.1
BLOCK, QUERY_BLOCK = 2048, 512


def _matrix(column: pa.ListArray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The usable vectors, in double precision, and their rows."""
    column = column.cast(pa.list_(pa.float64()))
    whole = pc.equal(pc.list_value_length(column), size).fill_null(False)
    rows = np.flatnonzero(whole.to_numpy(zero_copy_only=False))
    values = column.filter(whole).flatten().to_numpy(zero_copy_only=False).reshape(-1, size)
    good = np.isfinite(values).all(axis=1) & (np.abs(values).max(axis=1, initial=0) > 0)
    return values[good], rows[good]


def _unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def fit_centres(sample: np.ndarray, lists: int, seed: int = 3) -> np.ndarray:
    """Unit centres of the sample's unit vectors, by k-means with cosines."""
    centres = sample[np.random.default_rng(seed).choice(len(sample), lists, replace=False)]
    for _ in range(8):
        nearest = np.argmax(sample @ centres.T, axis=1)
        order = np.argsort(nearest, kind="stable")
        used, starts = np.unique(nearest[order], return_index=True)
        totals = np.add.reduceat(sample[order], starts, axis=0)
        lengths = np.linalg.norm(totals, axis=1)
        good = lengths > 1e-6
        centres[used[good]] = totals[good] / lengths[good, None]
    return centres


def choose_lists(sample: np.ndarray, total: int, neighbours: int) -> tuple[np.ndarray, int]:
    """Centres for ``total`` vectors like the sample's unit vectors, and how many lists to probe."""
    sample = np.unique(sample.astype(np.float32), axis=0)
    asked = np.random.default_rng(5).permutation(len(sample))[:MEASURED]
    cosines = sample[asked] @ sample.T
    cosines[np.arange(len(asked)), asked] = -np.inf
    true = np.argsort(-cosines, axis=1)[:, :min(neighbours, len(sample) - 1)]
    best = None
    for lists in LISTS:
        if lists > max(1, len(sample) // 20):
            break
        centres = fit_centres(sample, lists)
        home = np.argmax(sample @ centres.T, axis=1)
        order = np.argsort(-(sample[asked] @ centres.T), axis=1)
        turns = np.take_along_axis(np.argsort(order, axis=1), home[true], axis=1)
        probes = 1 + int(np.quantile(turns, HELD, method="higher")) if turns.size else 1
        met = np.bincount(home, minlength=lists)[order[:, :probes]].sum(axis=1).mean() / len(sample)
        cost = lists + met * total + probes * SENDING
        if best is None or cost < best[0]:
            best = cost, centres, probes
    return best[1], best[2]


def rotation(size: int, seed: int = 4) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(seed).normal(size=(size, size)))[0]


def search_block(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray,
                 turn: np.ndarray, neighbours: int) -> list[tuple[int, int, float]]:
    """The nearest vectors of one block for each query: (query id, vector id, cosine)."""
    unit_queries, unit_vectors = _unit(queries), _unit(vectors)
    q, v = (unit_queries @ turn).astype(np.float32), (unit_vectors @ turn).astype(np.float32)
    # The limit is the distance of the last neighbour among the first few vectors.
    first = np.where(query_ids[:, None] == ids[None, :256], np.inf, 2 - 2 * (q @ v[:256].T))
    limit = np.partition(first, neighbours - 1, axis=1)[:, neighbours - 1] if first.shape[1] >= neighbours \
        else np.full(len(q), np.inf)
    size, partial = q.shape[1], np.zeros((len(q), len(v)), np.float32)
    alive = query_ids[:, None] != ids[None, :]
    for a in range(0, size, COLUMNS):
        b = min(size, a + COLUMNS)
        if alive.mean() > 0.2:  # one matrix product is faster than picking most of its entries
            partial += (q[:, a:b] ** 2).sum(axis=1)[:, None] + (v[:, a:b] ** 2).sum(axis=1) - 2 * (q[:, a:b] @ v[:, a:b].T)
        else:
            i, j = np.nonzero(alive)
            partial[i, j] += ((q[i, a:b] - v[j, a:b]) ** 2).sum(axis=1)
        slack = (1 + DOUBT / np.sqrt(b)) ** 2 if b < size else 1
        alive &= partial * (size / b) <= (limit * slack + 1e-5)[:, None]
    found = []
    for i in range(len(q)):
        left = np.flatnonzero(alive[i])
        if len(left) > neighbours:
            last = np.partition(partial[i, left], neighbours - 1)[neighbours - 1]
            left = left[partial[i, left] <= last + 1e-5]
        # Summed row by row: a matrix product may give equal vectors different last digits.
        cosines = (unit_vectors[left] * unit_queries[i]).sum(axis=1)
        best = np.lexsort((ids[left], -cosines))[:neighbours]
        found += [(int(query_ids[i]), int(ids[left[k]]), float(cosines[k])) for k in best]
    return found


def nearest_neighbours(table: DataFrame, is_query: str, neighbours: int = 5, key: str = "vec_id",
                       vector: str = "embedding") -> DataFrame:
    """The nearest other vectors of each query: (query_id, rank, vec_id, score).

    ``is_query`` is an SQL condition on ``table`` that picks the queries.
    """
    given = table.where(F.col(vector).isNotNull() & F.col(key).isNotNull()) \
        .select(F.col(key).alias("id"), F.expr(is_query).alias("is_query"), F.col(vector).alias("vector"))
    lengths = given.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    size, total = (lengths["size"], lengths["count"]) if lengths else (1, 0)
    sample = given.where(F.size("vector") == size).orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("vector").toArrow()
    fitted, _ = _matrix(sample.column("vector").combine_chunks(), max(size, 1))
    centres, probed = choose_lists(_unit(fitted), total, neighbours) if len(fitted) else (np.zeros((1, max(size, 1))), 1)
    turn = rotation(max(size, 1))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors, rows = _matrix(batch.column("vector"), size)
            kept = batch.take(pa.array(rows, pa.int64()))
            near = _unit(vectors).astype(np.float32) @ centres.T.astype(np.float32)
            asks = kept.column("is_query").fill_null(False).to_numpy(zero_copy_only=False)
            order = iter(np.argsort(-near[asks], axis=1, kind="stable")[:, :probed])
            probes = [next(order) if ask else None for ask in asks]
            yield kept.append_column("list", pa.array(near.argmax(axis=1), pa.int32())) \
                .append_column("probes", pa.array(probes, pa.list_(pa.int32())))

    kind = given.schema["vector"].dataType.simpleString()
    placed = saved(given.mapInArrow(place, f"id long, is_query boolean, vector {kind}, list int, probes array<int>"), "placed")

    def in_blocks(rows: DataFrame, most: int, name: str) -> tuple[DataFrame, DataFrame]:
        """Rows of each list in blocks of about ``most``, and the number of blocks of each list."""
        counts = small_side(saved(rows.groupBy("list").agg(F.ceil(F.count("*") / most).alias("blocks")), "list-sizes"))
        block = F.pmod(F.xxhash64("id"), F.col("blocks")).alias(f"{name}_block")
        return rows.join(counts, "list").groupBy("list", block).agg(F.collect_list(F.struct("id", "vector")).alias(name)), counts

    vectors, blocks = in_blocks(placed.select("list", "id", "vector"), BLOCK, "members")
    asked = placed.where("is_query").select(F.explode("probes").alias("list"), "id", "vector")
    queries = in_blocks(asked, QUERY_BLOCK, "queries")[0].join(blocks, "list") \
        .withColumn("members_block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    pairs = vectors.join(queries, ["list", "members_block"]).select("members", "queries")

    def unpack(cell: pa.ListScalar) -> tuple[np.ndarray, np.ndarray]:
        ids, values = cell.values.flatten()
        return _matrix(values, size)[0], ids.to_numpy()

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for members, asked in zip(batch.column("members"), batch.column("queries")):
                found = search_block(*unpack(asked), *unpack(members), turn, neighbours)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([f[k] for f in found], t) for k, t in enumerate((pa.int64(), pa.int64(), pa.float64()))],
                    names=["query_id", "vec_id", "score"])

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return pairs.mapInArrow(search, "query_id long, vec_id long, score double") \
        .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= neighbours) \
        .select("query_id", "rank", "vec_id", "score")
