"""Keeping stored tables current run after run: landing files once, upserting keys by day.

Tables are partitioned by day (:mod:`fleetcast.sources.versioned`). An upsert writes the day partitions
that hold touched keys anew and switches readers to them at the end. Every run is idempotent:
repeating it, or re-running one that stopped at any point, leaves the same table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType, DoubleType, LongType, StringType, StructField, StructType, TimestampNTZType,
)

from fleetcast import KEY, KPIS, MATRIX_KEY
from fleetcast.functions.columns import HORIZON_DAYS
from fleetcast.operators.labels import label_horizon
from fleetcast.operators.readings import typed_readings
from fleetcast.operators.utilization import daily_kpis
from fleetcast.plans.backtest import delivered_sums, mean_states
from fleetcast.sources import versioned
from fleetcast.sources.storage import path_exists

LANDED_COLUMNS = ["file_name", "aircraftid", "timeid", "value"]
LANDED_SCHEMA = StructType([
    StructField("file_name", StringType()),
    StructField("aircraftid", StringType()),
    StructField("value", DoubleType()),
    StructField("run", StringType()),
    StructField("timeid", DateType()),
])


def replace_keys(
    spark: SparkSession,
    path: str,
    schema: StructType,
    rows: DataFrame,
    touched: DataFrame,
    keys: list[str] = KEY,
    partition_col: str = "timeid",
) -> None:
    """Replace every row of the ``touched`` keys in the table at ``path`` with ``rows``.

    ``rows`` holds the complete new rows of the touched keys. Only the day partitions of touched
    keys are read and rewritten; readers see all of the change or nothing of it.
    """
    touched = touched.select(*keys).distinct()
    days = versioned.partition_values(touched, partition_col)
    current = versioned.read(spark, path, schema, partition_col, days)
    merged = current.join(touched, keys, "left_anti").unionByName(rows.select(*schema.names))
    versioned.replace_partitions(merged, path, partition_col, emptied=days)


# ---- landing sensor files exactly once ------------------------------------------------------

def lines_by_run(readings: DataFrame, files: DataFrame, run: Column, path: str) -> DataFrame:
    """The readings of the delivered ``files``, stored in the new folder ``path`` by the run that takes them.

    ``run`` gives each file's run as text. Readings are joined with their files once, and each run then
    reads its own lines only, so the work does not grow with the number of runs.
    """
    lines = readings.join(files.select("file_name", run.alias("run")).distinct(), "file_name")
    lines.write.partitionBy("run").parquet(path)
    return readings.sparkSession.read.schema(lines.schema).parquet(path)


LOG_SCHEMA = "file_name STRING, attempt STRING, run STRING"


def landing_log(spark: SparkSession, log_path: str) -> DataFrame:
    """The landed files, each with the run and the attempt that landed it."""
    if not path_exists(spark, log_path):
        return spark.createDataFrame([], LOG_SCHEMA)
    return spark.read.schema(LOG_SCHEMA).parquet(log_path)


def land_files(
    spark: SparkSession,
    delivered: DataFrame,
    readings: DataFrame,
    table_path: str,
    log_path: str,
    run: str,
) -> DataFrame:
    """One landing run: append the typed lines of delivered files that no run has landed yet.

    Each attempt writes its lines to partitions of its own, ``run=<attempt>/timeid=<day>``, and then
    records its file names in the log, in one file. Only recorded attempts are read, so the lines of
    an attempt that stopped before that never count, whichever run comes next. Returns the names of
    the files that run ``run`` has landed.
    """
    attempt = f"{run}.{uuid.uuid4().hex[:12]}"
    new = delivered.select("file_name").distinct().join(
        landing_log(spark, log_path).select("file_name"), "file_name", "left_anti")
    lines = typed_readings(readings.join(new, "file_name", "left_semi")).select(*LANDED_COLUMNS)
    (lines.withColumn("run", F.lit(attempt))
     .write.mode("append")
     .partitionBy("run", "timeid")
     .parquet(table_path))
    (new.withColumn("attempt", F.lit(attempt)).withColumn("run", F.lit(run))
     .coalesce(1).write.mode("append").partitionBy("run").parquet(log_path))
    return landing_log(spark, log_path).where(F.col("run") == run).select("file_name")


def recorded_attempts(spark: SparkSession, log_path: str, run: str | None = None) -> list[str]:
    """Attempts that finished: about one for each run, so the list stays short."""
    log = landing_log(spark, log_path)
    log = log if run is None else log.where(F.col("run") == run)
    return [r.attempt for r in log.select("attempt").distinct().collect()]


def read_landed(spark: SparkSession, table_path: str, log_path: str, run: str | None = None) -> DataFrame:
    """The landed lines of all runs, or of one."""
    return (spark.read.schema(LANDED_SCHEMA).parquet(table_path)
            .where(F.col("run").isin(recorded_attempts(spark, log_path, run)))
            .select(*LANDED_COLUMNS))


# ---- features kept current per delivery ------------------------------------------------------

def in_days(days: list[str]) -> F.Column:
    """Whether ``timeid`` is one of the given days, as literals by which Spark prunes partitions."""
    return F.col("timeid").isin([F.lit(d).cast("date") for d in days])


def touched_keys(lines: DataFrame) -> DataFrame:
    """Aircraft-days that received at least one line with a valid day."""
    return lines.where(F.col("timeid").isNotNull()).select(*KEY).distinct()


def features_for_keys(landed: DataFrame, utilization: DataFrame, keys: DataFrame) -> DataFrame:
    """Distinct feature rows of the given keys, from all landed lines of those keys.

    Lines are reduced to one row per aircraft-day before anything is joined.
    """
    lines = landed.where(F.col("timeid").isNotNull())
    daily = lines.groupBy(*KEY).agg(F.avg("value").alias("sensorvalue")).join(keys, KEY, "left_semi")
    kpis = daily_kpis(utilization).join(keys, KEY, "left_semi")
    return daily.join(kpis, KEY).select(*KEY, *KPIS, "sensorvalue").distinct()


def upsert_features(
    spark: SparkSession,
    features_path: str,
    schema: StructType,
    landed_table: str,
    log_path: str,
    run: str,
    utilization: DataFrame,
) -> None:
    """Recompute and replace the feature rows of every aircraft-day that run ``run`` touched.

    The landed table is partitioned by run and day: the touched keys come from the run's own
    partitions, and their complete lines are read from the touched days' partitions only, so the
    work per run follows the delivery, not the whole history.
    """
    fresh = read_landed(spark, landed_table, log_path, run)
    days = versioned.partition_values(fresh.where(F.col("timeid").isNotNull()), "timeid")
    if not days:
        return
    landed = read_landed(spark, landed_table, log_path).where(in_days(days))
    keys = touched_keys(fresh)
    rows = features_for_keys(landed, utilization, keys)
    replace_keys(spark, features_path, schema, rows, keys)


# ---- every state of the daily means ---------------------------------------------------------

DELIVERED_SCHEMA = StructType([
    StructField("aircraftid", StringType()),
    StructField("timeid", DateType()),
    StructField("file_name", StringType()),
    StructField("lines", LongType()),
    StructField("total", DoubleType()),
    StructField("n", LongType()),
    StructField("delivered_at", TimestampNTZType()),
    StructField("delivered_on", DateType()),
])


def record_deliveries(spark: SparkSession, path: str, readings: DataFrame, files: DataFrame) -> None:
    """Add what the delivered ``files`` hold to the table at ``path``, by day of delivery.

    A file given again replaces what it added before, so a run can be repeated and days of delivery may be
    split between runs. Only sums are kept, so the table grows with the files and not with their lines.
    """
    files = files.select("file_name", "delivered_at").withColumn("delivered_on", F.to_date("delivered_at"))
    sums = delivered_sums(readings.join(files, "file_name", "left_semi"), files)
    replace_keys(spark, path, DELIVERED_SCHEMA, sums.withColumn("delivered_on", F.to_date("delivered_at")), files,
                 ["file_name", "delivered_on"], "delivered_on")


def read_mean_history(spark: SparkSession, path: str) -> DataFrame:
    """Every state of each aircraft-day's sensor mean, from the deliveries recorded so far."""
    return mean_states(versioned.read(spark, path, DELIVERED_SCHEMA, "delivered_on"))


# ---- labels kept current as interruptions are entered -------------------------------------

ADMITTED_SCHEMA = StructType([StructField("aircraftid", StringType()), StructField("run", StringType())])

def affected_keys(new_events: DataFrame, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Aircraft-days whose label a new event can change: ``startday - horizon .. startday``."""
    return (new_events.where(F.col("startday").isNotNull())
            .select(F.col("aircraftregistration").alias("aircraftid"),
                    F.explode(F.sequence(F.date_sub("startday", horizon), F.col("startday")))
                    .alias("timeid"))
            .distinct())


def relabel(
    spark: SparkSession,
    matrix_path: str,
    schema: StructType,
    admitted_path: str,
    known_events: DataFrame,
    new_events: DataFrame,
    run: str,
    horizon: int = HORIZON_DAYS,
) -> None:
    """Apply one batch of newly entered unscheduled events to the stored matrix.

    Only rows of the affected aircraft-days are relabelled, from all events known so far, and
    merged back by key; the batch's aircraft are recorded as admitted (partition ``run=<run>``,
    replaced on a re-run). The matrix table keeps every feature row; the training matrix is the
    stored rows of admitted aircraft (:func:`admitted_matrix`).
    """
    keys = affected_keys(new_events, horizon)
    days = versioned.partition_values(keys, "timeid")
    current = versioned.read(spark, matrix_path, schema, "timeid", days).join(keys, KEY, "left_semi")
    rows = label_horizon(current.drop("maintenance"), known_events, horizon,
                         keep_event_free=True)
    replace_keys(spark, matrix_path, schema, rows, keys)
    admitted = new_events.select(F.col("aircraftregistration").alias("aircraftid")).distinct()
    versioned.replace_partitions(admitted.withColumn("run", F.lit(run)), admitted_path, "run", emptied=[run])


def start_matrix(features: DataFrame, path: str) -> None:
    """Store every distinct feature row with label 0, before any interruption is applied."""
    rows = features.select(*KEY, *KPIS, "sensorvalue").distinct().withColumn(
        "maintenance", F.lit(0).cast("int"))
    versioned.replace_partitions(rows, path, "timeid", whole_table=True)


def admitted_matrix(spark: SparkSession, matrix_path: str, schema: StructType,
                    admitted_path: str) -> DataFrame:
    """Stored rows of the aircraft that have at least one known unscheduled event."""
    matrix = versioned.read(spark, matrix_path, schema, "timeid")
    admitted = versioned.read(spark, admitted_path, ADMITTED_SCHEMA, "run").select("aircraftid").distinct()
    return matrix.join(admitted, "aircraftid", "left_semi").select(*MATRIX_KEY, "maintenance")
