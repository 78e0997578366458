"""The interruption log: selecting unscheduled events and profiling the log's quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetcast.functions.columns import SUBSYSTEM, UNSCHEDULED_KINDS, unscheduled_condition

UNSCHEDULED_INTERRUPTIONS_SQL = """
SELECT interruption_id, aircraftregistration, CAST(starttime AS DATE) AS startday
FROM operation_interruptions
WHERE kind IN ('Delay', 'AircraftOnGround', 'Safety') AND subsystem = '3453'
"""


def unscheduled_interruptions(
    interruptions: DataFrame,
    kinds: tuple[str, ...] = UNSCHEDULED_KINDS,
    subsystem: str = SUBSYSTEM,
) -> DataFrame:
    """``(interruption_id, aircraftregistration, startday)`` of the unscheduled events.

    Kind and subsystem are compared as stored: letter case and spaces matter. The filter is a
    plain ``IN`` plus equality, so it reaches the Parquet scan (or a JDBC source) as pushed filters.
    Double entries stay separate rows; a NULL start gives a NULL day and the row is kept.
    """
    return interruptions.where(
        F.col("kind").isin(list(kinds)) & (F.col("subsystem") == subsystem)
    ).select(
        "interruption_id",
        "aircraftregistration",
        F.col("starttime").cast("date").alias("startday"),
    )


def rank_by_count(counts: DataFrame, count_col: str, top: int) -> DataFrame:
    """Rows of ``counts`` whose rank ``1 + (rows with a larger count)`` is at most ``top``.

    The rank is computed on the histogram of counts (one row per distinct count), which is small
    whatever the number of rows, and joined back; no window spans all rows.
    """
    hist = counts.groupBy(count_col).agg(F.count(F.lit(1)).alias("_n"))
    above = Window.orderBy(F.col(count_col).desc()).rowsBetween(
        Window.unboundedPreceding, -1)
    ranks = hist.select(
        count_col,
        (F.lit(1) + F.coalesce(F.sum("_n").over(above), F.lit(0))).cast("int").alias("rank"),
    ).where(F.col("rank") <= top)
    return counts.join(ranks, count_col)


MOST_INTERRUPTED_AIRCRAFT_SQL = f"""
SELECT aircraftregistration, events, CAST(rnk AS INTEGER) AS rank FROM (
  SELECT aircraftregistration, CAST(COUNT(*) AS BIGINT) AS events,
         RANK() OVER (ORDER BY COUNT(*) DESC) AS rnk
  FROM ({UNSCHEDULED_INTERRUPTIONS_SQL}) u GROUP BY aircraftregistration
) WHERE rnk <= 10
"""


def most_interrupted_aircraft(interruptions: DataFrame, top: int = 10) -> DataFrame:
    """The registrations with the most unscheduled events; ties at the boundary are all kept."""
    counts = (
        unscheduled_interruptions(interruptions)
        .groupBy("aircraftregistration")
        .agg(F.count(F.lit(1)).cast("bigint").alias("events"))
    )
    return rank_by_count(counts, "events", top).select("aircraftregistration", "events", "rank")


INTERRUPTIONS_BY_KIND_SUBSYSTEM_SQL = """
SELECT kind, subsystem, CAST(COUNT(*) AS BIGINT) AS entries,
       CAST(COUNT(DISTINCT aircraftregistration) AS BIGINT) AS aircraft,
       COALESCE(kind IN ('Delay', 'AircraftOnGround', 'Safety') AND subsystem = '3453', false)
           AS unscheduled
FROM operation_interruptions GROUP BY kind, subsystem
"""


def interruptions_by_kind_subsystem(interruptions: DataFrame) -> DataFrame:
    """Entries and aircraft per stored (kind, subsystem), flagged when the filter keeps them."""
    return interruptions.groupBy("kind", "subsystem").agg(
        F.count(F.lit(1)).cast("bigint").alias("entries"),
        F.countDistinct("aircraftregistration").cast("bigint").alias("aircraft"),
    ).withColumn("unscheduled", unscheduled_condition())


INTERRUPTION_DOUBLE_ENTRIES_SQL = """
SELECT interruption_id, first_id, entries FROM (
  SELECT interruption_id,
         MIN(interruption_id) OVER w AS first_id, CAST(COUNT(*) OVER w AS BIGINT) AS entries
  FROM operation_interruptions WHERE starttime IS NOT NULL
  WINDOW w AS (PARTITION BY aircraftregistration, starttime, kind, subsystem)
) WHERE entries >= 2
"""

EVENT_IDENTITY = ["aircraftregistration", "starttime", "kind", "subsystem"]


def interruption_double_entries(interruptions: DataFrame) -> DataFrame:
    """Entries of one event made more than once under different ids.

    Grouping is an aggregate joined back on the event's fields (NULL kind or subsystem equal to
    NULL), so even a very large group is reduced map-side and split by adaptive skew handling.
    """
    entries = interruptions.where(F.col("starttime").isNotNull()).select(
        "interruption_id", *EVENT_IDENTITY)
    groups = (
        entries.groupBy(*EVENT_IDENTITY)
        .agg(F.min("interruption_id").alias("first_id"),
             F.count(F.lit(1)).cast("bigint").alias("entries"))
        .where(F.col("entries") >= 2)
    )
    cond = [entries[c].eqNullSafe(groups[c]) for c in EVENT_IDENTITY]
    return entries.join(groups, cond).select(entries["interruption_id"], "first_id", "entries")


UNMATCHED_INTERRUPTIONS_SQL_TEMPLATE = """
WITH known AS ({known})
SELECT i.interruption_id, i.aircraftregistration, k.aircraftid AS near_match
FROM operation_interruptions i
LEFT JOIN known k
  ON k.aircraftid = upper(regexp_replace(i.aircraftregistration, '^\\s+|\\s+$', '', 'g'))
WHERE i.aircraftregistration NOT IN (SELECT aircraftid FROM known WHERE aircraftid IS NOT NULL)
"""


def unmatched_interruptions(interruptions: DataFrame, known: DataFrame) -> DataFrame:
    """Entries whose registration is no known aircraft, with the aircraft it most likely means.

    ``near_match`` is the known registration equal to the entry after trimming surrounding white
    space and upper-casing, or NULL.
    """
    # One row per aircraft, used twice below: materialised once instead of recomputed.
    known = known.select("aircraftid").distinct().checkpoint()
    unmatched = interruptions.join(
        known, interruptions["aircraftregistration"] == known["aircraftid"], "left_anti")
    normal = F.upper(F.regexp_replace("aircraftregistration", r"^\s+|\s+$", ""))
    return (
        unmatched.select("interruption_id", "aircraftregistration", normal.alias("_normal"))
        .join(known.withColumnRenamed("aircraftid", "_normal")
              .withColumn("near_match", F.col("_normal")), "_normal", "left")
        .select("interruption_id", "aircraftregistration", "near_match")
    )


MEAN_DAYS_BETWEEN_UNSCHEDULED_SQL = f"""
SELECT aircraftregistration, CAST(COUNT(*) AS BIGINT) AS event_days,
       CAST(MAX(startday) - MIN(startday) AS DOUBLE) / (COUNT(*) - 1) AS mean_gap_days
FROM (SELECT DISTINCT aircraftregistration, startday FROM ({UNSCHEDULED_INTERRUPTIONS_SQL}) u
      WHERE startday IS NOT NULL) d
GROUP BY aircraftregistration HAVING COUNT(*) >= 2
"""


def mean_days_between_unscheduled(interruptions: DataFrame) -> DataFrame:
    """Per registration, the mean number of days between consecutive distinct event days.

    The mean of consecutive gaps telescopes to (last - first) / (days - 1), so it needs only a
    count, a min and a max: no ordering of the events.
    """
    days = (
        unscheduled_interruptions(interruptions)
        .where(F.col("startday").isNotNull())
        .select("aircraftregistration", "startday")
        .distinct()
    )
    return (
        days.groupBy("aircraftregistration")
        .agg(F.count(F.lit(1)).cast("bigint").alias("event_days"),
             F.min("startday").alias("first"), F.max("startday").alias("last"))
        .where(F.col("event_days") >= 2)
        .select(
            "aircraftregistration",
            "event_days",
            (F.datediff("last", "first").cast("double") / (F.col("event_days") - 1))
            .alias("mean_gap_days"),
        )
    )


UNSCHEDULED_RATE_BY_AIRCRAFT_SQL = f"""
WITH hours AS (
  SELECT aircraftid, COALESCE(SUM(flighthours), 0.0) AS flight_hours
  FROM (SELECT DISTINCT * FROM aircraft_utilization) u GROUP BY aircraftid
), ev AS (
  SELECT aircraftregistration, COUNT(*) AS events
  FROM ({UNSCHEDULED_INTERRUPTIONS_SQL}) x GROUP BY aircraftregistration
)
SELECT h.aircraftid, CAST(h.flight_hours AS DOUBLE) AS flight_hours,
       CAST(COALESCE(e.events, 0) AS BIGINT) AS events,
       CASE WHEN h.flight_hours = 0 THEN NULL
            ELSE COALESCE(e.events, 0) * 1000.0 / h.flight_hours END AS per_1000_hours
FROM hours h LEFT JOIN ev e ON e.aircraftregistration = h.aircraftid
"""


def unscheduled_rate_by_aircraft(utilization: DataFrame, interruptions: DataFrame) -> DataFrame:
    """Unscheduled events per thousand flight hours, per aircraft of the utilization table."""
    hours = (
        utilization.select("aircraftid", "timeid", "flighthours", "flightcycles",
                           "delayedminutes")
        .distinct()
        .groupBy("aircraftid")
        .agg(F.coalesce(F.sum(F.col("flighthours").cast("double")), F.lit(0.0))
             .alias("flight_hours"))
    )
    events = (
        unscheduled_interruptions(interruptions)
        .groupBy(F.col("aircraftregistration").alias("aircraftid"))
        .agg(F.count(F.lit(1)).alias("events"))
    )
    n = F.coalesce(F.col("events"), F.lit(0)).cast("bigint")
    return hours.join(events, "aircraftid", "left").select(
        "aircraftid",
        "flight_hours",
        n.alias("events"),
        F.when(F.col("flight_hours") != 0, n * 1000.0 / F.col("flight_hours"))
        .alias("per_1000_hours"),
    )
