"""Readers for the five input tables stored as Parquet in one folder.

Each reader returns the table as stored; callers select the columns they need, and Catalyst prunes
the Parquet scan to those columns and pushes filters into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SENSOR_FILES = "sensor_files"
SENSOR_READINGS = "sensor_readings"
UTILIZATION = "aircraft_utilization"
INTERRUPTIONS = "operation_interruptions"
REQUESTS = "scoring_requests"

TABLES = (SENSOR_FILES, SENSOR_READINGS, UTILIZATION, INTERRUPTIONS, REQUESTS)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table, ``<folder>/<name>.parquet``."""
    return spark.read.parquet(table_path(folder, name))


def sensor_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, SENSOR_FILES)


def sensor_readings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, SENSOR_READINGS)


def utilization(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, UTILIZATION)


def interruptions(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, INTERRUPTIONS)


def requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, REQUESTS)
