"""Daily utilization KPIs from the warehouse: typing, de-duplication and reconciliation.

The warehouse does not enforce one row per aircraft-day; some keys repeat exactly and some hold
conflicting rows. These functions make that visible and pick one row deterministically.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetcast import KPIS
from fleetcast.functions.columns import aircraft_from_file_name
from fleetcast.operators.readings import TYPED_READINGS_SQL, normalize_readings

DAILY_KPIS_SQL = """
SELECT aircraftid, timeid, CAST(flighthours AS DOUBLE) AS flighthours,
       CAST(flightcycles AS DOUBLE) AS flightcycles,
       CAST(delayedminutes AS DOUBLE) AS delayedminutes
FROM aircraft_utilization
"""


def daily_kpis(utilization: DataFrame) -> DataFrame:
    """The key and the three KPIs as doubles; every stored row, repeats included."""
    return utilization.select(
        "aircraftid",
        F.col("timeid").cast("date").alias("timeid"),
        *[F.col(c).cast("double").alias(c) for c in KPIS],
    )


UTILIZATION_ONE_PER_DAY_SQL = f"""
SELECT aircraftid, timeid, flighthours, flightcycles, delayedminutes, n_rows
FROM (
  SELECT *, COUNT(*) OVER (PARTITION BY aircraftid, timeid) AS n_rows,
         ROW_NUMBER() OVER (PARTITION BY aircraftid, timeid
                            ORDER BY flighthours DESC NULLS LAST, flightcycles DESC NULLS LAST,
                                     delayedminutes DESC NULLS LAST) AS rn
  FROM ({DAILY_KPIS_SQL}) k
) WHERE rn = 1
"""


def utilization_one_per_day(utilization: DataFrame) -> DataFrame:
    """One KPI row per aircraft-day: the greatest by flighthours, flightcycles, delayedminutes.

    NULL counts lower than any number. ``max`` over a struct is an ordinary aggregate with a
    map-side partial step, so repeated keys are reduced before the shuffle.
    """
    best = F.max(F.struct(*[F.col(c) for c in KPIS])).alias("best")
    return (
        daily_kpis(utilization)
        .groupBy("aircraftid", "timeid")
        .agg(best, F.count(F.lit(1)).alias("n_rows"))
        .select("aircraftid", "timeid", *[F.col(f"best.{c}").alias(c) for c in KPIS], "n_rows")
    )


KPI_CONFLICTS_SQL = f"""
SELECT aircraftid, timeid, CAST(SUM(n) AS BIGINT) AS n_rows, CAST(COUNT(*) AS BIGINT) AS n_versions
FROM (SELECT aircraftid, timeid, flighthours, flightcycles, delayedminutes, COUNT(*) AS n
      FROM ({DAILY_KPIS_SQL}) k GROUP BY ALL) v
GROUP BY aircraftid, timeid
HAVING COUNT(*) >= 2
"""


def kpi_conflicts(utilization: DataFrame) -> DataFrame:
    """Aircraft-days with at least two different KPI triples (NULL equal to NULL)."""
    versions = (
        daily_kpis(utilization)
        .groupBy("aircraftid", "timeid", *KPIS)
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        versions.groupBy("aircraftid", "timeid")
        .agg(F.sum("n").cast("bigint").alias("n_rows"),
             F.count(F.lit(1)).cast("bigint").alias("n_versions"))
        .where(F.col("n_versions") >= 2)
    )


FLEET_DAILY_KPIS_SQL = """
SELECT timeid, CAST(COUNT(DISTINCT aircraftid) AS BIGINT) AS aircraft,
       SUM(flighthours) AS flighthours, CAST(SUM(flightcycles) AS BIGINT) AS flightcycles,
       CAST(SUM(delayedminutes) AS BIGINT) AS delayedminutes
FROM (SELECT DISTINCT * FROM aircraft_utilization) u
GROUP BY timeid
"""


def fleet_daily_kpis(utilization: DataFrame) -> DataFrame:
    """Fleet totals per day; exact repeat rows count once, conflicting rows each count."""
    rows = utilization.select("aircraftid", "timeid", *KPIS).distinct()
    return rows.groupBy("timeid").agg(
        F.countDistinct("aircraftid").cast("bigint").alias("aircraft"),
        F.sum(F.col("flighthours").cast("double")).alias("flighthours"),
        F.sum(F.col("flightcycles").cast("bigint")).alias("flightcycles"),
        F.sum(F.col("delayedminutes").cast("bigint")).alias("delayedminutes"),
    )


SENSOR_KPI_COVERAGE_SQL = f"""
WITH s AS (SELECT DISTINCT aircraftid, timeid FROM ({TYPED_READINGS_SQL}) r
           WHERE timeid IS NOT NULL),
     k AS (SELECT DISTINCT aircraftid, timeid FROM aircraft_utilization),
     j AS (SELECT COALESCE(s.aircraftid, k.aircraftid) AS aircraftid,
                  s.aircraftid IS NOT NULL AS in_s, k.aircraftid IS NOT NULL AS in_k
           FROM s FULL OUTER JOIN k ON s.aircraftid = k.aircraftid AND s.timeid = k.timeid)
SELECT aircraftid,
       CAST(COUNT(*) FILTER (WHERE in_s AND in_k) AS BIGINT) AS days_both,
       CAST(COUNT(*) FILTER (WHERE in_s AND NOT in_k) AS BIGINT) AS days_sensor_only,
       CAST(COUNT(*) FILTER (WHERE in_k AND NOT in_s) AS BIGINT) AS days_kpi_only
FROM j GROUP BY aircraftid
"""


def sensor_kpi_coverage(readings: DataFrame, utilization: DataFrame) -> DataFrame:
    """Per aircraft: days with both sensor lines and KPI rows, and days with only one of them."""
    sensor_days = (
        normalize_readings(readings)
        .where(F.col("timeid").isNotNull())
        .select("aircraftid", "timeid")
        .distinct()
        .withColumn("in_sensor", F.lit(True))
    )
    kpi_days = (
        utilization.select("aircraftid", F.col("timeid").cast("date").alias("timeid"))
        .distinct()
        .withColumn("in_kpi", F.lit(True))
    )
    both = sensor_days.join(kpi_days, ["aircraftid", "timeid"], "full_outer")
    s = F.coalesce(F.col("in_sensor"), F.lit(False))
    k = F.coalesce(F.col("in_kpi"), F.lit(False))
    return both.groupBy("aircraftid").agg(
        F.count_if(s & k).cast("bigint").alias("days_both"),
        F.count_if(s & ~k).cast("bigint").alias("days_sensor_only"),
        F.count_if(k & ~s).cast("bigint").alias("days_kpi_only"),
    )


# A sensor file name: route_yyyymmdd_hhmm_flightno_registration.ext
FILE_NAME_PARTS = r"^([^_]*)_(\d{8})_(\d{4})_"

CYCLES_RECONCILIATION_SQL = r"""
WITH flights AS (
  SELECT DISTINCT substr(file_name, length(file_name) - 9, 6) AS aircraftid,
         TRY_CAST(strptime(regexp_extract(file_name, '^([^_]*)_(\d{8})_(\d{4})_', 2), '%Y%m%d')
                  AS DATE) AS timeid,
         regexp_extract(file_name, '^([^_]*)_(\d{8})_(\d{4})_', 1) AS route,
         regexp_extract(file_name, '^([^_]*)_(\d{8})_(\d{4})_', 3) AS dep_time
  FROM sensor_files
  WHERE regexp_matches(file_name, '^([^_]*)_(\d{8})_(\d{4})_')
), per_day AS (
  SELECT aircraftid, timeid, COUNT(*) AS files_flights FROM flights
  WHERE timeid IS NOT NULL GROUP BY aircraftid, timeid
), kpi AS (
  SELECT aircraftid, timeid, MAX(flightcycles) AS kpi_cycles
  FROM aircraft_utilization GROUP BY aircraftid, timeid
)
SELECT COALESCE(p.aircraftid, k.aircraftid) AS aircraftid, COALESCE(p.timeid, k.timeid) AS timeid,
       CAST(COALESCE(p.files_flights, 0) AS BIGINT) AS files_flights,
       CAST(k.kpi_cycles AS INTEGER) AS kpi_cycles,
       COALESCE(COALESCE(p.files_flights, 0) = k.kpi_cycles, false) AS agrees
FROM per_day p FULL OUTER JOIN kpi k ON p.aircraftid = k.aircraftid AND p.timeid = k.timeid
"""


def cycles_reconciliation(files: DataFrame, utilization: DataFrame) -> DataFrame:
    """Flights named by sensor file names against the cycles recorded per aircraft-day.

    A flight is (route, departure day, departure time, aircraft); a re-delivery differs only in
    its flight number and counts once.
    """
    name = F.col("file_name")
    flights = (
        files.where(name.rlike(FILE_NAME_PARTS))
        .select(
            aircraft_from_file_name(name).alias("aircraftid"),
            F.try_to_date(F.regexp_extract(name, FILE_NAME_PARTS, 2), "yyyyMMdd").alias("timeid"),
            F.regexp_extract(name, FILE_NAME_PARTS, 1).alias("route"),
            F.regexp_extract(name, FILE_NAME_PARTS, 3).alias("dep_time"),
        )
        .where(F.col("timeid").isNotNull())
        .distinct()
    )
    per_day = flights.groupBy("aircraftid", "timeid").agg(
        F.count(F.lit(1)).alias("files_flights"))
    kpi = utilization.groupBy("aircraftid", "timeid").agg(
        F.max("flightcycles").cast("int").alias("kpi_cycles"))
    joined = per_day.join(kpi, ["aircraftid", "timeid"], "full_outer")
    flown = F.coalesce(F.col("files_flights"), F.lit(0)).cast("bigint")
    return joined.select(
        "aircraftid",
        "timeid",
        flown.alias("files_flights"),
        "kpi_cycles",
        F.coalesce(flown == F.col("kpi_cycles"), F.lit(False)).alias("agrees"),
    )


FLEET_AIRCRAFT_SQL = f"""
SELECT aircraftid FROM aircraft_utilization
UNION
SELECT aircraftid FROM ({TYPED_READINGS_SQL}) r
"""


def known_aircraft(readings: DataFrame, utilization: DataFrame) -> DataFrame:
    """Distinct registrations of the fleet: from the utilization table and the sensor file names."""
    from_files = readings.select(aircraft_from_file_name("file_name").alias("aircraftid"))
    return utilization.select("aircraftid").unionByName(from_files).distinct()
