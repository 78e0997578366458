"""Partitioned Parquet tables whose readers only ever see finished changes.

A table is a folder with one subfolder for each change, ``version=<id>``, that holds the partitions which
the change wrote, and a list that says in which version each partition is current. A change first writes
its files, then puts the next list in place by a single rename. A job that stops before the rename has
changed nothing; repeating it gives the table that an undisturbed run would have given.

One job at a time may change a table: of two that start from the same list the slower one fails. Files of
earlier versions stay for those who still read them.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetcast.sources.storage import file_names, read_text, rename_new, write_text

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def _lists(path: str) -> str:
    return f"{path.rstrip('/')}/_current"


def _current(spark: SparkSession, path: str) -> tuple[int, dict[str, str]]:
    """The number of the latest list, and the version of each partition folder."""
    numbers = [int(n.split(".")[0]) for n in file_names(spark, _lists(path)) if n.endswith(".json")]
    if not numbers:
        return 0, {}
    return max(numbers), json.loads(read_text(spark, f"{_lists(path)}/{max(numbers):012d}.json"))


def exists(spark: SparkSession, path: str) -> bool:
    return _current(spark, path)[0] > 0


def _folder(column: str, value: str | None) -> str:
    return f"{column}={NULL_PARTITION if value is None else value}"


def replace_partitions(rows: DataFrame, path: str, column: str, emptied: list[str | None] | None = None,
                       whole_table: bool = False) -> None:
    """Make ``rows`` the content of the partitions they belong to, one file for each.

    The partitions of the values ``emptied`` (as text) that have no rows become empty. With
    ``whole_table`` all other partitions do.
    """
    spark = rows.sparkSession
    number, current = _current(spark, path)
    version = f"version={uuid.uuid4().hex}"
    rows.repartition(column).write.partitionBy(column).parquet(f"{path.rstrip('/')}/{version}")
    written = [n for n in file_names(spark, f"{path.rstrip('/')}/{version}") if n.startswith(f"{column}=")]
    gone = {_folder(column, value) for value in emptied or []}
    kept = {} if whole_table else {name: v for name, v in current.items() if name not in gone}
    draft = f"{_lists(path)}/.{uuid.uuid4().hex}"
    write_text(spark, draft, json.dumps(kept | dict.fromkeys(written, version)))
    rename_new(spark, draft, f"{_lists(path)}/{number + 1:012d}.json")


def read(spark: SparkSession, path: str, schema: StructType, column: str, values: list[str | None] | None = None) -> DataFrame:
    """The table's rows, or those of the partitions of ``values`` only."""
    _, current = _current(spark, path)
    wanted = current if values is None else {n: current[n] for n in {_folder(column, v) for v in values} if n in current}
    if not wanted:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", path).parquet(*[f"{path.rstrip('/')}/{v}/{n}" for n, v in wanted.items()]) \
        .select(*schema.names)


def partition_values(df: DataFrame, column: str) -> list[str | None]:
    """The distinct values of ``column`` as text. Days are bounded by the calendar, so the list stays short."""
    return [r[0] for r in df.select(F.col(column).cast("string")).distinct().collect()]
