"""Watching the model in service: alerts, settled verdicts, early signals and drifting features."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetcast import FEATURES, KEY
from fleetcast.functions.columns import HORIZON_DAYS, is_bad_number, local_time
from fleetcast.operators.interruptions import unscheduled_interruptions
from fleetcast.operators.labels import labelled_days, next_event_gap

#: Days before an interruption over which the sensor is looked at; days further off are quiet.
LOOK_BACK = 14


def maintenance_alerts(scored: DataFrame, events: DataFrame, horizon: int = HORIZON_DAYS) -> DataFrame:
    """One row per aircraft and spell of flagged days, with the interruption that followed.

    A flagged day up to ``horizon`` days after the last one continues its spell, whatever lies between.
    """
    in_order = Window.partitionBy("aircraftid").orderBy("timeid")
    before = F.lag("timeid").over(in_order)
    starts = F.coalesce(F.datediff("timeid", before) > horizon, F.lit(True))
    alerts = scored.where(F.col("prediction") == 1).select(*KEY).withColumn("starts", starts.cast("int")) \
        .withColumn("alert", F.sum("starts").over(in_order)) \
        .groupBy("aircraftid", "alert").agg(F.min("timeid").alias("timeid"), F.max("timeid").alias("last_day"),
                                            F.count("*").alias("flagged_days"))
    following = F.date_add("timeid", F.col("days_to_next"))
    return next_event_gap(alerts, events) \
        .withColumn("next_interruption", F.when(following <= F.date_add("last_day", horizon), following)) \
        .select("aircraftid", F.col("timeid").alias("first_day"), "last_day", "flagged_days", "next_interruption",
                F.datediff("next_interruption", "timeid").alias("lead_days"))


def audit_verdicts(verdicts: DataFrame, interruptions: DataFrame, cutoff: dt.datetime, horizon: int = HORIZON_DAYS) -> DataFrame:
    """What became of the verdicts given by ``cutoff``, as far as it was reported by then.

    ``verdicts`` has ``request_id``, the aircraft-day, ``requested_at`` and ``prediction``.
    """
    events = unscheduled_interruptions(interruptions.where(F.col("reported_at") <= local_time(cutoff)))
    hits = labelled_days(events, horizon).withColumn("hit", F.lit(True))
    is_open = F.date_add("timeid", horizon) >= F.lit(cutoff.date())
    outcome = F.when(F.col("hit"), "interrupted").when(is_open, "open").otherwise("uneventful")
    correct = F.when(F.col("outcome") != "open", (F.col("prediction") == 1) == (F.col("outcome") == "interrupted"))
    return verdicts.where(F.col("requested_at") <= local_time(cutoff)).join(hits, KEY, "left") \
        .withColumn("outcome", outcome) \
        .select("request_id", *KEY, "requested_at", "prediction", "outcome", correct.alias("correct"))


def running_counts(counts: DataFrame, group: str, value: str, columns: list[str], path: str) -> DataFrame:
    """Turn the counts of each distinct value of a group into counts of all values up to it.

    The values are dealt out in ranges, summed within each and shifted by the ranges before, so no task
    sorts a whole group. ``path`` is a new folder for the ranges.
    """
    spark = counts.sparkSession
    counts.repartitionByRange(group, value).withColumn("range", F.spark_partition_id()).write.parquet(path)
    ranged = spark.read.parquet(path)
    earlier = Window.partitionBy(group).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    shifts = ranged.groupBy(group, "range").agg(*[F.sum(c).alias(c) for c in columns]) \
        .select(group, "range", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in columns])
    upto = Window.partitionBy(group, "range").orderBy(value)
    return ranged.select(group, "range", value, *[F.sum(c).over(upto).alias(c) for c in columns]) \
        .join(shifts, [group, "range"]).select(group, value, *[(F.col(c) + F.col(f"{c}_before")).alias(c) for c in columns])


def signal_before_interruption(daily: DataFrame, events: DataFrame, path: str) -> DataFrame:
    """The sensor's excess over the aircraft's quiet days, by days left until its next interruption.

    Medians are exact. An aircraft's days are bounded by the calendar; the days of the whole fleet are not,
    so their median is read off running counts. ``path`` is a new folder for those.
    """
    days = next_event_gap(daily.where(~is_bad_number("sensorvalue")), events)
    is_quiet = F.coalesce(F.col("days_to_next") > LOOK_BACK, F.lit(True))
    normal = days.where(is_quiet).groupBy("aircraftid").agg(F.median("sensorvalue").alias("normal"))
    near = days.where(~is_quiet).join(normal, "aircraftid") \
        .select(F.col("days_to_next").alias("days_before"), "aircraftid", (F.col("sensorvalue") - F.col("normal")).alias("excess"))
    totals = near.groupBy("days_before").agg(
        F.count("*").alias("aircraft_days"), F.countDistinct("aircraftid").alias("aircraft"),
        F.avg((F.col("excess") > 0).cast("double")).alias("share_above"))
    upto = running_counts(near.groupBy("days_before", "excess").agg(F.count("*").alias("n")), "days_before", "excess", ["n"], path)
    middle = lambda rounded: F.min(F.when(F.col("n") >= rounded((F.col("aircraft_days") + 1) / 2), F.col("excess")))
    medians = upto.join(totals.select("days_before", "aircraft_days"), "days_before").groupBy("days_before") \
        .agg(((middle(F.floor) + middle(F.ceil)) / 2).alias("median_excess"))
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("aircraft_days", "aircraft")]
    return daily.sparkSession.range(LOOK_BACK + 1).select(F.col("id").cast("int").alias("days_before")) \
        .join(totals, "days_before", "left").join(medians, "days_before", "left") \
        .select("days_before", *counts, "median_excess", "share_above")


def feature_drift(rows: DataFrame, path: str) -> DataFrame:
    """Per month and feature the greatest distance between its distribution and that of all months before.

    ``rows`` has the aircraft-days with usable features. ``path`` is a new folder for running counts.
    """
    month = F.trunc("timeid", "month")
    sizes = sorted((r.month, r.n) for r in rows.groupBy(month.cast("string").alias("month")).agg(F.count("*").alias("n")).collect())
    if len(sizes) < 2:
        return rows.sparkSession.createDataFrame([], "month date, feature string, rows long, rows_before long, distance double")
    value = lambda c: F.round(c, 6) if c == "sensorvalue" else F.col(c).cast("double")
    long = rows.select(month.cast("string").alias("month"), F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), value(c).alias("value")) for c in FEATURES])).alias("x")).select("month", "x.*")
    names = [f"n{k}" for k in range(len(sizes))]
    counts = long.groupBy("feature", "value").agg(*[F.count_if(F.col("month") == m).alias(c) for c, (m, _) in zip(names, sizes)])
    found, before, earlier = [], sizes[0][1], F.col(names[0])
    for name, (m, n) in list(zip(names, sizes))[1:]:
        distance = F.max(F.abs(F.col(name) / n - earlier / before))
        found.append(F.struct(F.lit(m).cast("date").alias("month"), F.lit(n).cast("long").alias("rows"),
                              F.lit(before).cast("long").alias("rows_before"), distance.alias("distance")))
        before, earlier = before + n, earlier + F.col(name)
    return running_counts(counts, "feature", "value", names, path).groupBy("feature").agg(F.array(*found).alias("months")) \
        .select("feature", F.inline("months")).select("month", "feature", "rows", "rows_before", "distance")
