"""What came before: an aircraft's recent days, and the hours it flew between interruptions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetcast import FEATURES, KEY
from fleetcast.functions.columns import is_bad_number, unscheduled_condition
from fleetcast.operators.interruptions import UNSCHEDULED_INTERRUPTIONS_SQL
from fleetcast.operators.utilization import UTILIZATION_ONE_PER_DAY_SQL, utilization_one_per_day

#: Features that describe the days before, next to those of the day itself.
HISTORY = ["sensor_before", "sensor_change", "hours_before", "delay_before", "days_since"]
WEEK = 7
# Days since the last interruption where none is known: longer than any aircraft's service.
LONG_AGO = 100_000


def features_with_history(days: DataFrame, interruptions: DataFrame) -> DataFrame:
    """Aircraft-days with their features, the week before and the days since the last known interruption.

    ``days`` has one row per aircraft-day, without missing features. An interruption counts from the day
    after it started and was reported. Days and interruptions of an aircraft are merged into one sequence,
    which the calendar bounds, so that one shuffle serves both.
    """
    started = F.col("starttime").cast("date")
    known = interruptions.where(unscheduled_condition() & F.col("starttime").isNotNull()).groupBy(
        F.col("aircraftregistration").alias("aircraftid"),
        F.date_add(F.greatest(started, F.col("reported_at").cast("date")), 1).alias("timeid"),
    ).agg(F.max(started).alias("interrupted"))
    in_order = Window.partitionBy("aircraftid").orderBy(F.unix_date("timeid"))
    week = in_order.rangeBetween(-WEEK, -1)
    so_far = in_order.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return days.select(*KEY, *FEATURES).unionByName(known, allowMissingColumns=True).select(
        *KEY, *FEATURES,
        F.count("sensorvalue").over(week).alias("days_before"),
        F.avg("sensorvalue").over(week).alias("sensor_before"),
        F.sum("flighthours").over(week).alias("hours_before"),
        F.sum("delayedminutes").over(week).alias("delay_before"),
        F.datediff("timeid", F.max("interrupted").over(so_far)).alias("days_since"),
    ).where(F.col("sensorvalue").isNotNull()).select(
        *KEY, *FEATURES, "days_before", "sensor_before",
        F.round(F.col("sensorvalue") - F.col("sensor_before"), 6).alias("sensor_change"),
        "hours_before", "delay_before", "days_since")


def without_gaps(rows: DataFrame) -> DataFrame:
    """Rows of :func:`features_with_history` with a number for every missing piece of history, for models.

    Without days in the week before, the sensor counts as unchanged and the aircraft as parked.
    """
    fill = {"sensor_before": F.col("sensorvalue"), "sensor_change": F.lit(0.0), "hours_before": F.lit(0.0),
            "delay_before": F.lit(0.0), "days_since": F.lit(LONG_AGO)}
    return rows.withColumns({c: F.coalesce(c, value) for c, value in fill.items()})


HOURS_UNTIL_NEXT_INTERRUPTION_SQL = f"""
WITH u AS (SELECT aircraftid, timeid, CASE WHEN isnan(flighthours) THEN 0 ELSE COALESCE(flighthours, 0) END AS h
           FROM ({UTILIZATION_ONE_PER_DAY_SQL}) k),
     b AS (SELECT aircraftid, MIN(timeid) AS first, MAX(timeid) AS last FROM u GROUP BY aircraftid),
     e AS (SELECT DISTINCT b.aircraftid, startday, last FROM ({UNSCHEDULED_INTERRUPTIONS_SQL}) i
           JOIN b ON b.aircraftid = i.aircraftregistration AND startday BETWEEN first AND last),
     n AS (SELECT *, LEAD(startday) OVER (PARTITION BY aircraftid ORDER BY startday) AS next FROM e),
     s AS (SELECT n.aircraftid, n.startday, n.next IS NOT NULL AS ended, ROUND(COALESCE(SUM(h), 0), 2) AS hours
           FROM n LEFT JOIN u ON u.aircraftid = n.aircraftid AND u.timeid > n.startday
             AND u.timeid <= COALESCE(n.next, n.last) GROUP BY ALL),
     r AS (SELECT d.hours, COUNT(*) AS at_risk, COUNT(*) FILTER (WHERE s.ended AND s.hours = d.hours) AS ended
           FROM (SELECT DISTINCT hours FROM s WHERE ended) d JOIN s ON s.hours >= d.hours GROUP BY d.hours)
SELECT hours, at_risk, ended,
       PRODUCT(1 - ended / at_risk) OVER (ORDER BY hours) AS share_left
FROM r
"""


def flying_spells(utilization: DataFrame, events: DataFrame) -> DataFrame:
    """The hours flown after each day with an interruption, until the next one (``ended``) or until today.

    One row per aircraft and interrupted day within its utilization. A day counts to the spell that was open
    before it. An interrupted day also opens a spell of its own, which stays empty if nothing follows.
    """
    hours = F.when(~is_bad_number("flighthours"), F.col("flighthours")).otherwise(0.0)
    flown = utilization_one_per_day(utilization).select(*KEY, hours.alias("hours"), F.lit(True).alias("in_service"))
    interrupted = events.where(F.col("startday").isNotNull()).select(
        F.col("aircraftregistration").alias("aircraftid"), F.col("startday").alias("timeid")).distinct()
    aircraft = Window.partitionBy("aircraftid")
    served = F.when(F.col("in_service"), F.col("timeid"))
    within = F.col("timeid").between(F.min(served).over(aircraft), F.max(served).over(aircraft))
    earlier = aircraft.orderBy("timeid").rowsBetween(Window.unboundedPreceding, -1)
    days = flown.join(interrupted.withColumn("event", F.col("timeid")), KEY, "full") \
        .withColumn("within", within).where("within") \
        .withColumn("opened", F.max("event").over(earlier))
    parts = F.array(F.struct("opened", F.coalesce("hours", F.lit(0.0)).alias("hours"), F.col("event").isNotNull().alias("ended")),
                    F.struct(F.col("event").alias("opened"), F.lit(0.0).alias("hours"), F.lit(False).alias("ended")))
    return days.select("aircraftid", F.inline(parts)).where(F.col("opened").isNotNull()) \
        .groupBy("aircraftid", "opened").agg(F.round(F.sum("hours"), 2).alias("hours"), F.max("ended").alias("ended"))


def hours_until_next_interruption(utilization: DataFrame, events: DataFrame) -> DataFrame:
    """The share of interruptions after which an aircraft flies that many hours without the next one.

    Spells still running count for as long as they have lasted (the Kaplan-Meier estimate).
    """
    # One row per hundredth of an hour: a day of the calendar adds at most 2,400, whatever the fleet.
    counts = flying_spells(utilization, events).groupBy("hours").agg(
        F.count("*").alias("spells"), F.count_if("ended").alias("ended"))
    longest_first = Window.orderBy(F.desc("hours"))
    upto = Window.orderBy("hours")
    return counts.withColumn("at_risk", F.sum("spells").over(longest_first)).where(F.col("ended") > 0) \
        .select("hours", "at_risk", "ended", F.product(1 - F.col("ended") / F.col("at_risk")).over(upto).alias("share_left"))
