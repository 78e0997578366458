"""Sensor readings: typing the raw lines, daily means, data quality and file-level checks.

Raw readings arrive as text cells (``file_name``, ``date``, ``value``). One aircraft may hold a large
share of all lines, so every aggregate here is algebraic or sketch-based: Spark combines partial
results on the map side before the shuffle, and a hot aircraft or file never lands whole in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetcast.functions.columns import (
    aircraft_from_file_name,
    reading_day,
    reading_time,
    reading_value,
)

# DuckDB SQL of the typed readings, shared by the SQL statements of this module's results.
TYPED_READINGS_SQL = r"""
SELECT file_name,
       substr(file_name, length(file_name) - 9, 6) AS aircraftid,
       TRY_CAST(NULLIF(regexp_extract(date, '^(\d{4}-\d{2}-\d{2})([ T]|$)', 1), '') AS DATE)
           AS timeid,
       CASE WHEN regexp_full_match(trim(value), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
              OR regexp_full_match(trim(value), '[+-]?(?i:nan|inf|infinity)')
            THEN TRY_CAST(trim(value) AS DOUBLE) END AS value,
       date AS raw_date,
       value AS raw_value
FROM sensor_readings
"""

NORMALIZED_READINGS_SQL = f"""
SELECT aircraftid, timeid, value FROM ({TYPED_READINGS_SQL}) r
"""

DAILY_SENSOR_MEAN_SQL = f"""
SELECT aircraftid, timeid, AVG(value) AS sensorvalue
FROM ({TYPED_READINGS_SQL}) r
WHERE timeid IS NOT NULL
GROUP BY aircraftid, timeid
"""


def typed_readings(readings: DataFrame) -> DataFrame:
    """``(file_name, aircraftid, timeid, value)``: one row per raw line, repeats included."""
    return readings.select(
        "file_name",
        aircraft_from_file_name("file_name").alias("aircraftid"),
        reading_day("date").alias("timeid"),
        reading_value("value").alias("value"),
    )


def normalize_readings(readings: DataFrame) -> DataFrame:
    """``(aircraftid, timeid, value)`` for every raw line, repeats included."""
    return typed_readings(readings).select("aircraftid", "timeid", "value")


def readings_of_days(readings: DataFrame, first: dt.date | str | None, last: dt.date | str | None) -> DataFrame:
    """Raw lines written on the days ``first`` to ``last``, none if a day is missing.

    The range is compared with the text as it is stored, so Parquet can skip row groups.
    """
    if first is None or last is None:
        return readings.where(F.lit(False))
    return readings.where((F.col("date") >= str(first)) & (F.col("date") < f"{last}~"))


def daily_sensor_mean(readings: DataFrame) -> DataFrame:
    """Mean reading per aircraft and day over all lines of all files of that day.

    Repeated lines and re-delivered files count each time; NULL values are skipped, an all-NULL
    day gives NULL and one NaN makes the mean NaN. Lines without a valid day are left out.
    The average is algebraic, so Spark pre-aggregates each partition before the shuffle.
    """
    return (
        normalize_readings(readings)
        .where(F.col("timeid").isNotNull())
        .groupBy("aircraftid", "timeid")
        .agg(F.avg("value").alias("sensorvalue"))
    )


def sensor_value_quantiles(readings: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate median, 95th and 99th percentile of each aircraft's readings.

    ``percentile_approx`` keeps a mergeable quantile sketch per aircraft, so a high-rate aircraft is
    summarised in parallel and merged; the rank error is about ``1/accuracy`` of the count (0.1% by
    default, well inside a 1% tolerance), and a sketch's size grows with ``accuracy``, which
    matters when one partition holds many aircraft.
    """
    values = (
        normalize_readings(readings)
        .where(F.col("value").isNotNull() & ~F.isnan("value"))
    )
    q = F.percentile_approx("value", [0.5, 0.95, 0.99], accuracy)
    return (
        values.groupBy("aircraftid")
        .agg(F.count(F.lit(1)).alias("readings"), q.alias("q"))
        .select(
            "aircraftid",
            "readings",
            F.col("q")[0].alias("p50"),
            F.col("q")[1].alias("p95"),
            F.col("q")[2].alias("p99"),
        )
    )


def active_aircraft_by_month(readings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per calendar month: exact line count, approximate distinct aircraft and aircraft-days.

    HyperLogLog++ sketches (``approx_count_distinct``) merge across partitions, so the distinct
    counts need no shuffle of the raw keys.
    """
    r = normalize_readings(readings).where(F.col("timeid").isNotNull())
    return (
        r.groupBy(F.trunc("timeid", "month").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.approx_count_distinct("aircraftid", rsd).alias("aircraft"),
            F.approx_count_distinct(F.struct("aircraftid", "timeid"), rsd).alias("aircraft_days"),
        )
    )


def reading_problem(date: str = "date", value: str = "value") -> F.Column:
    """``bad_date``, ``bad_value`` or NULL for a usable line."""
    day = reading_day(date)
    v = reading_value(value)
    return (
        F.when(day.isNull(), F.lit("bad_date"))
        .when(v.isNull() | F.isnan(v), F.lit("bad_value"))
    )


BAD_READINGS_SQL = f"""
SELECT file_name, raw_date AS date, raw_value AS value,
       CASE WHEN timeid IS NULL THEN 'bad_date' ELSE 'bad_value' END AS reason
FROM ({TYPED_READINGS_SQL}) r
WHERE timeid IS NULL OR value IS NULL OR isnan(value)
"""


def check_readings(readings: DataFrame) -> DataFrame:
    """Every raw line with ``quality`` = ``clean``, ``bad_date`` or ``bad_value``."""
    return readings.select(
        "file_name",
        "date",
        "value",
        F.coalesce(reading_problem(), F.lit("clean")).alias("quality"),
    )


def write_checked_readings(readings: DataFrame, path: str) -> None:
    """Split clean lines from unusable ones in one pass over the readings.

    The table is partitioned by ``quality``: the ``clean`` partition is the clean readings table
    and the other partitions form the quarantine, each read back with partition pruning.
    """
    (check_readings(readings)
     .write.mode("overwrite")
     .partitionBy("quality")
     .parquet(path))


def clean_readings(spark, path: str) -> DataFrame:
    """The clean lines of a table written by :func:`write_checked_readings`."""
    return (spark.read.parquet(path)
            .where(F.col("quality") == "clean")
            .select("file_name", "date", "value"))


def quarantined_readings(spark, path: str) -> DataFrame:
    """The unusable lines of a table written by :func:`write_checked_readings`, with the reason."""
    return (spark.read.parquet(path)
            .where(F.col("quality") != "clean")
            .select("file_name", "date", "value", F.col("quality").alias("reason")))


def bad_readings(readings: DataFrame) -> DataFrame:
    """Unusable lines with their reason, without writing anything."""
    return (check_readings(readings)
            .where(F.col("quality") != "clean")
            .select("file_name", "date", "value", F.col("quality").alias("reason")))


SENSOR_QUALITY_BY_FILE_SQL = f"""
WITH lines AS (
  SELECT file_name, raw_date, raw_value, timeid,
         CASE WHEN timeid IS NULL THEN 1 ELSE 0 END AS bad_date,
         CASE WHEN timeid IS NOT NULL AND (value IS NULL OR isnan(value)) THEN 1 ELSE 0 END
             AS bad_value
  FROM ({TYPED_READINGS_SQL}) t
), per_file AS (
  SELECT file_name, COUNT(*) AS n_lines, SUM(bad_date) AS n_bad_date,
         SUM(bad_value) AS n_bad_value,
         COUNT(*) - COUNT(DISTINCT (raw_date, raw_value)) AS n_repeated,
         MIN(timeid) AS first_day, MAX(timeid) AS last_day
  FROM lines GROUP BY file_name
)
SELECT f.file_name, substr(f.file_name, length(f.file_name) - 9, 6) AS aircraftid, f.header,
       CAST(COALESCE(p.n_lines, 0) AS BIGINT) AS n_lines,
       CAST(COALESCE(p.n_bad_date, 0) AS BIGINT) AS n_bad_date,
       CAST(COALESCE(p.n_bad_value, 0) AS BIGINT) AS n_bad_value,
       CAST(COALESCE(p.n_repeated, 0) AS BIGINT) AS n_repeated,
       p.first_day, p.last_day
FROM sensor_files f LEFT JOIN per_file p USING (file_name)
"""


def sensor_quality_by_file(files: DataFrame, readings: DataFrame) -> DataFrame:
    """Per delivered file: lines, unusable lines, repeated lines and the span of valid days.

    Two-level aggregation: first per distinct ``(file, date, value)`` line, then per file. Both
    levels combine partially before shuffling, so one very large file is still split across tasks.
    """
    lines = (
        readings.groupBy("file_name", "date", "value")
        .agg(F.count(F.lit(1)).alias("copies"))
        .select(
            "file_name",
            "copies",
            reading_day("date").alias("day"),
            reading_problem().alias("problem"),
        )
    )
    per_file = lines.groupBy("file_name").agg(
        F.sum("copies").alias("n_lines"),
        F.sum(F.when(F.col("problem") == "bad_date", F.col("copies")).otherwise(0))
        .alias("n_bad_date"),
        F.sum(F.when(F.col("problem") == "bad_value", F.col("copies")).otherwise(0))
        .alias("n_bad_value"),
        (F.sum("copies") - F.count(F.lit(1))).alias("n_repeated"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
    )
    zero = F.lit(0).cast("bigint")
    return (
        files.select("file_name", "header")
        .join(per_file, "file_name", "left")
        .select(
            "file_name",
            aircraft_from_file_name("file_name").alias("aircraftid"),
            "header",
            F.coalesce(F.col("n_lines").cast("bigint"), zero).alias("n_lines"),
            F.coalesce(F.col("n_bad_date").cast("bigint"), zero).alias("n_bad_date"),
            F.coalesce(F.col("n_bad_value").cast("bigint"), zero).alias("n_bad_value"),
            F.coalesce(F.col("n_repeated").cast("bigint"), zero).alias("n_repeated"),
            "first_day",
            "last_day",
        )
    )


DUPLICATE_SENSOR_FILES_SQL = """
WITH content AS (
  SELECT file_name,
         list_sort(list(coalesce(date, '\x01') || '\x02' || coalesce(value, '\x01'))) AS lines
  FROM sensor_readings GROUP BY file_name
), groups AS (
  SELECT file_name, lines,
         MIN(file_name) OVER (PARTITION BY lines) AS group_first,
         COUNT(*) OVER (PARTITION BY lines) AS copies
  FROM content
)
SELECT file_name, substr(file_name, length(file_name) - 9, 6) AS aircraftid, group_first,
       CAST(copies AS BIGINT) AS copies
FROM groups WHERE copies >= 2
"""


def duplicate_sensor_files(readings: DataFrame) -> DataFrame:
    """Files delivered again under another name with exactly the same multiset of lines.

    A file's content is summarised without gathering it: its line count and two independent
    64-bit hash sums over its ``(date, value)`` lines, summed as exact decimals straight over the
    raw rows (a repeated line adds its hash once per copy). Files with equal summaries are
    candidates; only their lines are then counted and checked against the group's first file, so
    a hash collision cannot merge different files. The readings are read twice (summaries, then
    candidate lines); nothing of readings' size is written.
    """
    def line_hash(seed: str) -> F.Column:
        h = F.xxhash64(F.lit(seed), F.col("date").isNull(), F.col("date"),
                       F.col("value").isNull(), F.col("value"))
        return h.cast("decimal(20,0)")

    summary = readings.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(line_hash("a")).alias("h1"),
        F.sum(line_hash("b")).alias("h2"),
    )
    fingerprint = ["n", "h1", "h2"]
    groups = summary.groupBy(*fingerprint).agg(
        F.min("file_name").alias("group_first"), F.count(F.lit(1)).alias("candidates")
    ).where(F.col("candidates") >= 2)
    candidates = summary.join(groups, fingerprint).select("file_name", "group_first")

    # Exact check: every distinct line of a candidate occurs in its group's first file with the
    # same count. With equal totals this makes the two multisets equal.
    lines = (readings.join(candidates, "file_name")
             .groupBy("file_name", "group_first", "date", "value")
             .agg(F.count(F.lit(1)).alias("copies")))
    first_lines = lines.where(F.col("file_name") == F.col("group_first")).select(
        F.col("group_first").alias("f_group"),
        F.col("date").alias("f_date"),
        F.col("value").alias("f_value"),
        F.col("copies").alias("f_copies"),
    )
    matched = lines.join(
        first_lines,
        (F.col("group_first") == F.col("f_group"))
        & F.col("date").eqNullSafe(F.col("f_date"))
        & F.col("value").eqNullSafe(F.col("f_value"))
        & (F.col("copies") == F.col("f_copies")),
        "left",
    )
    verified = (
        matched.groupBy("file_name", "group_first")
        .agg(F.count(F.lit(1)).alias("distinct_lines"),
             F.count("f_copies").alias("matched_lines"))
        .where(F.col("distinct_lines") == F.col("matched_lines"))
        .select("file_name", "group_first")
    )
    sizes = verified.groupBy("group_first").agg(F.count(F.lit(1)).alias("copies"))
    return (
        verified.join(sizes, "group_first")
        .where(F.col("copies") >= 2)
        .select(
            "file_name",
            aircraft_from_file_name("file_name").alias("aircraftid"),
            "group_first",
            F.col("copies").cast("bigint").alias("copies"),
        )
    )


LATE_SENSOR_FILES_SQL_TEMPLATE = r"""
WITH last AS (
  SELECT file_name,
         MAX(TRY_CAST(replace(date, 'T', ' ') AS TIMESTAMP)) FILTER (
           WHERE regexp_full_match(date, '\d{{4}}-\d{{2}}-\d{{2}}[ T]\d{{2}}:\d{{2}}:\d{{2}}'))
           AS last_reading
  FROM sensor_readings GROUP BY file_name
)
SELECT f.file_name, substr(f.file_name, length(f.file_name) - 9, 6) AS aircraftid,
       l.last_reading, f.delivered_at,
       (epoch_us(f.delivered_at) - epoch_us(l.last_reading)) / 3600000000.0 AS hours_late
FROM sensor_files f JOIN last l USING (file_name)
WHERE l.last_reading IS NOT NULL
  AND (epoch_us(f.delivered_at) - epoch_us(l.last_reading)) / 3600000000.0 > {hours}
"""
LATE_SENSOR_FILES_SQL = LATE_SENSOR_FILES_SQL_TEMPLATE.format(hours=48)


def late_sensor_files(files: DataFrame, readings: DataFrame, hours: float = 48) -> DataFrame:
    """Files delivered more than ``hours`` after their last reading time (local clock time)."""
    last = (
        readings.groupBy("file_name")
        .agg(F.max(reading_time("date")).alias("last_reading"))
        .where(F.col("last_reading").isNotNull())
    )
    late = F.timestamp_diff("MICROSECOND", F.col("last_reading"), F.col("delivered_at")) / 3.6e9
    return (
        files.select("file_name", "delivered_at")
        .join(last, "file_name")
        .select(
            "file_name",
            aircraft_from_file_name("file_name").alias("aircraftid"),
            "last_reading",
            "delivered_at",
            late.alias("hours_late"),
        )
        .where(F.col("hours_late") > hours)
    )
