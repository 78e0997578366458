"""Reading the warehouse and maintenance tables over JDBC.

Connection settings (URL, user, password, driver) always come from the caller; nothing is stored
here. Large tables are read in parallel ranges of a column, and filters written on the returned
DataFrame are pushed down to the database by Spark's JDBC source.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcast.functions.columns import SUBSYSTEM, UNSCHEDULED_KINDS
from fleetcast.operators.utilization import daily_kpis


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: str | int | dt.date | None = None,
    upper_bound: str | int | dt.date | None = None,
    num_partitions: int | None = None,
    fetch_size: int = 10000,
) -> DataFrame:
    """A table read over JDBC; with a partition column it is read as ``num_partitions`` ranges.

    The bounds only decide how the ranges are cut; rows outside them are still read by the first
    and last range.
    """
    # Database timestamps without a zone stay local times (TIMESTAMP_NTZ), so calendar days
    # derived from them do not move with the session's time zone.
    reader = (spark.read.format("jdbc")
              .option("url", url)
              .option("dbtable", table)
              .option("fetchsize", fetch_size)
              .option("preferTimestampNTZ", True))
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column:
        if lower_bound is None or upper_bound is None or not num_partitions:
            raise ValueError("a partition column needs both bounds and a number of partitions")
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound))
                  .option("upperBound", str(upper_bound))
                  .option("numPartitions", num_partitions))
    return reader.load()


def read_utilization_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    first_day: dt.date | None = None,
    last_day: dt.date | None = None,
    num_partitions: int = 8,
) -> DataFrame:
    """The daily KPI table, read in ``num_partitions`` parallel ranges of ``timeid``."""
    if first_day and last_day:
        raw = read_jdbc(spark, url, table, properties, "timeid", first_day, last_day,
                        num_partitions)
    else:
        raw = read_jdbc(spark, url, table, properties)
    return daily_kpis(raw)


def read_unscheduled_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    kinds: tuple[str, ...] = UNSCHEDULED_KINDS,
    subsystem: str = SUBSYSTEM,
) -> DataFrame:
    """Unscheduled interruptions, with the kind and subsystem filter evaluated by the database.

    The ``IN`` and equality filters reach the database as ``PushedFilters``; only matching rows
    cross the network.
    """
    raw = read_jdbc(spark, url, table, properties)
    kept = raw.where(F.col("kind").isin(list(kinds)) & (F.col("subsystem") == subsystem))
    return kept.select(
        "interruption_id", "aircraftregistration",
        F.col("starttime").cast("timestamp_ntz").alias("starttime"),
        F.col("starttime").cast("timestamp_ntz").cast("date").alias("startday"))
