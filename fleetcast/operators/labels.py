"""Joining features and labelling aircraft-days with future unscheduled interruptions.

The label asks whether an event starts within ``[day, day + horizon]``. Pairing every day with
every event of its aircraft grows as days x events; instead each event is expanded into the
``horizon + 1`` days it labels and equi-joined on the full key ``(aircraftid, timeid)``, which costs
days + (horizon + 1) x events and shuffles on a high-cardinality key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetcast import KEY, KPIS
from fleetcast.functions.columns import HORIZON_DAYS
from fleetcast.operators.readings import DAILY_SENSOR_MEAN_SQL
from fleetcast.operators.interruptions import UNSCHEDULED_INTERRUPTIONS_SQL
from fleetcast.operators.utilization import DAILY_KPIS_SQL

SENSOR_KPI_FEATURES_SQL = f"""
SELECT d.aircraftid, d.timeid, k.flighthours, k.flightcycles, k.delayedminutes, d.sensorvalue
FROM ({DAILY_SENSOR_MEAN_SQL}) d JOIN ({DAILY_KPIS_SQL}) k
  ON d.aircraftid = k.aircraftid AND d.timeid = k.timeid
"""


def sensor_kpi_features(daily: DataFrame, kpis: DataFrame) -> DataFrame:
    """Inner join of daily sensor means with KPI rows on the exact key; one row per pair."""
    return daily.join(kpis, KEY, "inner").select(*KEY, *KPIS, "sensorvalue")


def labelled_days(events: DataFrame, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Distinct ``(aircraftid, timeid)`` that an event labels: ``startday - horizon .. startday``."""
    return (
        events.where(F.col("startday").isNotNull())
        .select(
            F.col("aircraftregistration").alias("aircraftid"),
            F.explode(F.sequence(F.date_sub("startday", horizon), F.col("startday")))
            .alias("timeid"),
        )
        .distinct()
    )


def label_horizon(
    features: DataFrame,
    events: DataFrame,
    horizon: int = HORIZON_DAYS,
    keep_event_free: bool = False,
) -> DataFrame:
    """The labelled matrix: distinct feature rows with ``maintenance`` 1 or 0.

    ``maintenance`` is 1 when an event of the aircraft starts from ``timeid`` to
    ``timeid + horizon``. Unless ``keep_event_free`` is set, aircraft without any event (an event
    with a NULL start counts) are left out: without any event there is nothing to learn from.
    """
    rows = features.select(*KEY, *KPIS, "sensorvalue").distinct()
    return label_rows(rows, events, horizon, keep_event_free)


def label_rows(rows: DataFrame, events: DataFrame, horizon: int = HORIZON_DAYS, keep_event_free: bool = False) -> DataFrame:
    """``rows`` as they are, with ``maintenance`` as :func:`label_horizon` gives it."""
    positive = labelled_days(events, horizon).withColumn("_hit", F.lit(1))
    matrix = rows.join(positive, KEY, "left").select(
        *rows.columns, F.coalesce(F.col("_hit"), F.lit(0)).cast("int").alias("maintenance"))
    if keep_event_free:
        return matrix
    with_events = events.select(F.col("aircraftregistration").alias("aircraftid")).distinct()
    return matrix.join(with_events, "aircraftid", "left_semi")


def training_matrix_sql(horizon: int = HORIZON_DAYS, keep_event_free: bool = False) -> str:
    """DuckDB SQL of the labelled matrix, written as the pair join and ``max`` of a flag."""
    join = "LEFT JOIN" if keep_event_free else "JOIN"
    return f"""
WITH f AS (SELECT DISTINCT * FROM ({SENSOR_KPI_FEATURES_SQL}) x),
     u AS ({UNSCHEDULED_INTERRUPTIONS_SQL})
SELECT f.aircraftid, f.timeid, f.flighthours, f.flightcycles, f.delayedminutes, f.sensorvalue,
       CAST(MAX(CASE WHEN u.startday BETWEEN f.timeid AND f.timeid + {horizon} THEN 1 ELSE 0 END)
            AS INTEGER) AS maintenance
FROM f {join} u ON f.aircraftid = u.aircraftregistration
GROUP BY f.aircraftid, f.timeid, f.flighthours, f.flightcycles, f.delayedminutes, f.sensorvalue
"""


TRAINING_MATRIX_SQL = training_matrix_sql()
TRAINING_MATRIX_ALL_DAYS_SQL = training_matrix_sql(keep_event_free=True)


def feature_days(features: DataFrame) -> DataFrame:
    return features.select(*KEY).distinct()


DAY_INTERRUPTION_PAIRS_SQL = f"""
WITH d AS (SELECT DISTINCT aircraftid, timeid FROM ({SENSOR_KPI_FEATURES_SQL}) x),
     u AS ({UNSCHEDULED_INTERRUPTIONS_SQL})
SELECT d.aircraftid, d.timeid, u.interruption_id,
       CAST(u.startday - d.timeid AS INTEGER) AS gap,
       CASE WHEN u.startday - d.timeid BETWEEN 0 AND 7 THEN 1 ELSE 0 END AS in_horizon
FROM d JOIN u ON d.aircraftid = u.aircraftregistration
"""


def day_interruption_pairs(
    features: DataFrame, events: DataFrame, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Each feature day with each unscheduled event of its aircraft, the signed gap and the flag.

    This is the explicit pair listing, for inspecting labels; its size is days x events per
    aircraft. The matrix itself never builds it (see :func:`label_horizon`).
    """
    days = feature_days(features)
    ev = events.select(
        F.col("aircraftregistration").alias("aircraftid"), "interruption_id", "startday")
    gap = F.datediff("startday", "timeid")
    return days.join(ev, "aircraftid").select(
        "aircraftid",
        "timeid",
        "interruption_id",
        gap.alias("gap"),
        F.when(gap.between(0, horizon), 1).otherwise(0).alias("in_horizon"),
    )


DAYS_TO_NEXT_UNSCHEDULED_SQL = f"""
WITH d AS (SELECT DISTINCT aircraftid, timeid FROM ({SENSOR_KPI_FEATURES_SQL}) x),
     u AS ({UNSCHEDULED_INTERRUPTIONS_SQL})
SELECT d.aircraftid, d.timeid,
       CAST(MIN(u.startday - d.timeid) AS INTEGER) AS days_to_next
FROM d LEFT JOIN u ON d.aircraftid = u.aircraftregistration AND u.startday >= d.timeid
GROUP BY d.aircraftid, d.timeid
"""


def next_event_gap(rows: DataFrame, events: DataFrame) -> DataFrame:
    """Adds ``days_to_next`` to ``rows``: days from ``timeid`` to the aircraft's next event day.

    The rows and the event days of each aircraft are merged into one ordered sequence and the
    nearest following event is a running minimum from the last day backwards, which Spark updates row
    by row, so the rows are computed once and never joined back. The window is partitioned by aircraft; it holds that aircraft's rows (one per day
    and feature version) and event days, bounded by the calendar, not by the volume of readings.
    """
    ev = (
        events.where(F.col("startday").isNotNull())
        .select(F.col("aircraftregistration").alias("aircraftid"),
                F.col("startday").alias("timeid"))
        .distinct()
        .withColumn("_event_day", F.col("timeid"))
        .withColumn("_is_row", F.lit(False))
    )
    tagged = rows.withColumn("_event_day", F.lit(None).cast("date")).withColumn(
        "_is_row", F.lit(True))
    merged = tagged.unionByName(ev, allowMissingColumns=True)
    following = (
        Window.partitionBy("aircraftid").orderBy(F.col("timeid").desc())
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        merged.withColumn("_next", F.min("_event_day").over(following))
        .where(F.col("_is_row"))
        .withColumn("days_to_next", F.datediff("_next", "timeid"))
        .drop("_event_day", "_is_row", "_next")
    )


def days_to_next_unscheduled(features: DataFrame, events: DataFrame) -> DataFrame:
    """Every feature day with the days until its aircraft's next unscheduled event, or NULL."""
    return next_event_gap(feature_days(features), events)


LABEL_RATE_BY_HORIZON_SQL = f"""
WITH f AS (SELECT DISTINCT * FROM ({SENSOR_KPI_FEATURES_SQL}) x),
     u AS ({UNSCHEDULED_INTERRUPTIONS_SQL}),
     m AS (
       SELECT f.aircraftid, f.timeid, f.flighthours, f.flightcycles, f.delayedminutes,
              f.sensorvalue,
              MIN(CASE WHEN u.startday >= f.timeid THEN u.startday - f.timeid END) AS gap
       FROM f JOIN u ON f.aircraftid = u.aircraftregistration
       GROUP BY ALL),
     h AS (SELECT CAST(range AS INTEGER) AS horizon_days FROM range(0, 15))
SELECT h.horizon_days, CAST(COUNT(m.aircraftid) AS BIGINT) AS rows,
       CAST(COUNT(*) FILTER (WHERE m.gap <= h.horizon_days) AS BIGINT) AS positives,
       CAST(COUNT(*) FILTER (WHERE m.gap <= h.horizon_days) AS DOUBLE)
           / NULLIF(COUNT(m.aircraftid), 0) AS positive_rate
FROM h LEFT JOIN m ON true
GROUP BY h.horizon_days
"""


def label_rate_by_horizon(matrix_gaps: DataFrame, max_horizon: int = 14) -> DataFrame:
    """Positive share of the matrix for every horizon 0..``max_horizon`` in one pass.

    ``matrix_gaps`` holds one row per matrix row with ``days_to_next``; a row is positive at
    horizon h exactly when ``days_to_next <= h``. All horizons are counted in a single aggregate
    and unpacked into rows, so the matrix is read once.
    """
    counts = [F.count_if(F.col("days_to_next") <= h) for h in range(max_horizon + 1)]
    one = matrix_gaps.agg(F.count(F.lit(1)).alias("rows"), F.array(*counts).alias("pos"))
    return one.select("rows", F.posexplode("pos").alias("horizon_days", "positives")).select(
        F.col("horizon_days").cast("int"),
        F.col("rows").cast("bigint"),
        F.col("positives").cast("bigint"),
        F.when(F.col("rows") > 0, F.col("positives") / F.col("rows")).alias("positive_rate"),
    )


EVENTS_WITHOUT_FEATURES_SQL = f"""
WITH d AS (SELECT DISTINCT aircraftid, timeid FROM ({SENSOR_KPI_FEATURES_SQL}) x),
     u AS ({UNSCHEDULED_INTERRUPTIONS_SQL})
SELECT u.interruption_id, u.aircraftregistration, u.startday FROM u
WHERE u.startday IS NULL OR NOT EXISTS (
  SELECT 1 FROM d WHERE d.aircraftid = u.aircraftregistration
    AND d.timeid BETWEEN u.startday - 7 AND u.startday)
"""


def events_without_features(
    events: DataFrame, features: DataFrame, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Unscheduled events that label no matrix row: no feature day in their look-back window."""
    look_back = events.where(F.col("startday").isNotNull()).select(
        "interruption_id",
        F.col("aircraftregistration").alias("aircraftid"),
        F.explode(F.sequence(F.date_sub("startday", horizon), F.col("startday"))).alias("timeid"),
    )
    covered = look_back.join(feature_days(features), KEY, "left_semi").select(
        "interruption_id").distinct()
    return events.join(covered, "interruption_id", "left_anti").select(
        "interruption_id", "aircraftregistration", "startday")
