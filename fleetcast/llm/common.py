"""Helpers shared by the corpus operators: tables, scratch tables, safe broadcasts, Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcast.sources.storage import new_workspace
from fleetcast.sources.tables import read_table

#: A join side is broadcast only if it has been counted and has at most this many narrow rows.
BROADCAST_ROWS = 1_000_000


#: With this setting Spark removes the shuffled data of a query when it ends, not at some later garbage collection.
REMOVE_SHUFFLED = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents")


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh table in the shared checkpoint folder and read it back.

    This cuts the lineage: later steps reread the table if an executor is lost. The table stays
    under ``spark.checkpoint.dir`` for as long as the returned DataFrame may be used. What was shuffled
    to make it is removed from the executors' disks.
    """
    path, conf = new_workspace(df.sparkSession, name), df.sparkSession.conf
    before = conf.get(REMOVE_SHUFFLED, "false")
    conf.set(REMOVE_SHUFFLED, "true")
    try:
        df.write.parquet(path)
    finally:
        conf.set(REMOVE_SHUFFLED, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_side(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a saved table of narrow rows for broadcast if it is small; otherwise let Spark shuffle."""
    return F.broadcast(df) if df.count() <= max_rows else df


def row_slices(column: pa.Array, max_bytes: int = 2 << 20) -> Iterator[tuple[int, int]]:
    """Ranges of rows whose texts take about ``max_bytes``, so that temporary arrays stay small.

    A longer single text gets a range of its own.
    """
    first, size = 0, 0
    for row, n in enumerate(pc.binary_length(column).fill_null(0).to_numpy()):
        if size and size + n > max_bytes:
            yield first, row
            first, size = row, 0
        size += int(n)
    if first < len(column):
        yield first, len(column)


def map_texts(docs: DataFrame, compute: Callable[[pa.Array], dict[str, pa.Array]], fields: str,
              text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add columns computed from whole texts, batch by batch, without a shuffle.

    ``compute`` gets a slice of the text column and returns one array for each of ``fields`` (a DDL
    list). ``keep`` names the input columns to return (default: all). A computed column replaces an
    input column of the same name.
    """
    from pyspark.sql.types import StructType, _parse_datatype_string

    added = _parse_datatype_string(fields)
    names = [f.name for f in added]
    kept = [f for f in docs.schema if f.name not in names and (keep is None or f.name in keep)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in row_slices(batch.column(text)):
                part = batch.slice(a, b - a)
                new = compute(part.column(text))
                yield pa.RecordBatch.from_arrays(
                    [part.column(f.name) for f in kept] + [new[n] for n in names],
                    names=[f.name for f in kept] + names)

    read = [c for c in docs.columns if c == text or c in {f.name for f in kept}]
    return docs.select(*read).mapInArrow(run, StructType(kept + list(added)))
