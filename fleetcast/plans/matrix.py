"""Building, storing and exporting the labelled aircraft-day matrix.

One lazy plan: type and average the readings per aircraft-day, join the KPIs on the exact key,
and label each row from the unscheduled interruptions. Spark shuffles once per aggregation or join
key; the joins on ``(aircraftid, timeid)`` share one partitioning, and adaptive execution picks a
broadcast only for sides it has measured to be small.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

from fleetcast import FEATURES, KEY, KPIS
from fleetcast.functions.columns import HORIZON_DAYS, local_time
from fleetcast.operators.interruptions import unscheduled_interruptions
from fleetcast.operators.labels import label_horizon, sensor_kpi_features
from fleetcast.operators.readings import daily_sensor_mean, readings_of_days
from fleetcast.operators.utilization import daily_kpis
from fleetcast.sources import versioned

MATRIX_SCHEMA = StructType([
    StructField("aircraftid", StringType()),
    StructField("timeid", DateType()),
    StructField("flighthours", DoubleType()),
    StructField("flightcycles", DoubleType()),
    StructField("delayedminutes", DoubleType()),
    StructField("sensorvalue", DoubleType()),
    StructField("maintenance", IntegerType()),
])

MATRIX_COLUMNS = [f.name for f in MATRIX_SCHEMA.fields]
EXPORT_COLUMNS = ["maintenance", *FEATURES]


def build_features(readings: DataFrame, utilization: DataFrame) -> DataFrame:
    """Unlabelled feature rows: daily sensor mean joined with every KPI row of the same key."""
    return sensor_kpi_features(daily_sensor_mean(readings), daily_kpis(utilization))


def training_matrix(
    readings: DataFrame,
    utilization: DataFrame,
    interruptions: DataFrame,
    horizon: int = HORIZON_DAYS,
    keep_event_free: bool = False,
) -> DataFrame:
    """The labelled matrix with its key, one row per distinct key and features."""
    features = build_features(readings, utilization)
    events = unscheduled_interruptions(interruptions)
    return label_horizon(features, events, horizon, keep_event_free).select(*MATRIX_COLUMNS)


DAILY_SCHEMA = StructType([
    StructField("aircraftid", StringType()),
    StructField("timeid", DateType()),
    StructField("sensorvalue", DoubleType()),
])


def write_daily(daily: DataFrame, path: str) -> None:
    """Store daily sensor means partitioned by day (one file per day), replacing the last ones.

    Later steps (the matrix, scoring) read this table instead of re-aggregating the raw
    readings; a join on the day lets Spark prune the day partitions it does not need.
    """
    versioned.replace_partitions(daily.select(*DAILY_SCHEMA.names), path, "timeid", whole_table=True)


def read_daily(spark: SparkSession, path: str) -> DataFrame:
    return versioned.read(spark, path, DAILY_SCHEMA, "timeid")


def matrix_from_daily(
    daily: DataFrame,
    utilization: DataFrame,
    interruptions: DataFrame,
    horizon: int = HORIZON_DAYS,
    keep_event_free: bool = False,
) -> DataFrame:
    """The labelled matrix from daily sensor means that are already computed."""
    features = sensor_kpi_features(daily, daily_kpis(utilization))
    events = unscheduled_interruptions(interruptions)
    return label_horizon(features, events, horizon, keep_event_free).select(*MATRIX_COLUMNS)


def delivered_readings(files: DataFrame, readings: DataFrame, cutoff) -> DataFrame:
    """Readings of the files delivered at or before ``cutoff``."""
    delivered = files.where(F.col("delivered_at") <= local_time(cutoff)).select("file_name")
    return readings.join(delivered, "file_name", "left_semi")


def matrix_as_of(
    files: DataFrame,
    readings: DataFrame,
    utilization: DataFrame,
    interruptions: DataFrame,
    cutoff: dt.datetime,
    horizon: int = HORIZON_DAYS,
) -> DataFrame:
    """The matrix as it could have been built at ``cutoff``.

    Only files delivered and interruptions reported by then are used; utilization has no load time
    and is used whole. Only days before the calendar day of the cutoff are kept.
    """
    known_events = interruptions.where(F.col("reported_at") <= local_time(cutoff))
    matrix = training_matrix(
        delivered_readings(files, readings, cutoff), utilization, known_events, horizon)
    return matrix.where(F.col("timeid") < F.lit(cutoff.date()))


def write_matrix(matrix: DataFrame, path: str) -> None:
    """Store the matrix with its key as Parquet partitioned by day, replacing the previous one.

    Rows are first clustered by day so that each day is one file, written by one task; a day holds
    one row per aircraft, so its size is bounded by the fleet, not by the volume of readings.
    """
    versioned.replace_partitions(matrix.select(*MATRIX_COLUMNS), path, "timeid", whole_table=True)


def read_matrix(spark: SparkSession, path: str) -> DataFrame:
    """A matrix stored by :func:`write_matrix`, with its declared schema."""
    return versioned.read(spark, path, MATRIX_SCHEMA, "timeid")


def matrix_days(matrix: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    return matrix.where(F.col("timeid").between(F.lit(first), F.lit(last)))


def rebuild_matrix_days(
    spark: SparkSession,
    path: str,
    readings: DataFrame,
    utilization: DataFrame,
    interruptions: DataFrame,
    first: dt.date,
    last: dt.date,
    horizon: int = HORIZON_DAYS,
) -> None:
    """Recompute the stored matrix for the days ``first..last`` and replace only those partitions.

    Readings and KPIs are restricted to the range before aggregation; events are not, so those
    after ``last`` still label the final days and admit their aircraft. Every other day's files stay
    untouched, and a day that has no rows any more becomes empty.
    """
    days = [str(first + dt.timedelta(days=k)) for k in range((last - first).days + 1)]
    fresh = training_matrix(readings_of_days(readings, first, last), utilization, interruptions, horizon)
    versioned.replace_partitions(matrix_days(fresh, first, last).select(*MATRIX_COLUMNS), path, "timeid", emptied=days)


__all__ = [
    "EXPORT_COLUMNS",
    "KEY",
    "KPIS",
    "MATRIX_COLUMNS",
    "MATRIX_SCHEMA",
    "DAILY_SCHEMA",
    "build_features",
    "matrix_from_daily",
    "read_daily",
    "write_daily",
    "delivered_readings",
    "matrix_as_of",
    "matrix_days",
    "read_matrix",
    "rebuild_matrix_days",
    "training_matrix",
    "write_matrix",
]
