"""Answering (aircraft, day) questions with the saved model.

Requests are a table (or a stream) rather than a prompt: each one is joined with the daily sensor
mean and the chosen KPI row of its key, gets a status saying whether it can be scored, and the
scorable ones get the model's decoded prediction. One row comes out per request.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetcast import FEATURES, KEY, KPIS
from fleetcast.functions.columns import request_day, verdict
from fleetcast.operators.readings import daily_sensor_mean, readings_of_days, typed_readings
from fleetcast.operators.utilization import daily_kpis, utilization_one_per_day
from fleetcast.plans.model import PREDICTION, has_bad_feature, predict

# Request statuses in order of precedence; only "scored" requests get a prediction.
STATUSES = ("invalid_request", "no_sensor_data", "no_kpi_data", "invalid_features", "scored")

PARSE_REQUEST_DAYS_SQL = r"""
SELECT request_id, day, timeid, timeid IS NOT NULL AS valid FROM (
  SELECT request_id, day,
         CASE WHEN regexp_full_match(day, '\d{4}-\d{1,2}-\d{1,2}')
              THEN TRY_CAST(split_part(day, '-', 1) || '-' || lpad(split_part(day, '-', 2), 2, '0')
                            || '-' || lpad(split_part(day, '-', 3), 2, '0') AS DATE) END AS timeid
  FROM scoring_requests)
"""


def parse_request_days(requests: DataFrame) -> DataFrame:
    """``request_id, day, timeid, valid``: the typed day, strictly year-month-day."""
    t = request_day("day")
    return requests.select("request_id", "day", t.alias("timeid"), t.isNotNull().alias("valid"))


def parsed_requests(requests: DataFrame) -> DataFrame:
    return requests.select("request_id", "aircraftid", "day", "requested_at",
                           request_day("day").alias("timeid"))


def asked_keys(requests: DataFrame) -> DataFrame:
    """Distinct ``(aircraftid, timeid)`` of the requests with a valid day."""
    return (parsed_requests(requests).where(F.col("timeid").isNotNull())
            .select(*KEY).distinct())


def readings_asked_about(readings: DataFrame, requests: DataFrame) -> DataFrame:
    """Raw lines from the first to the last day that some valid request asks about."""
    # As text: Spark has days, such as those of the year 0, that Python dates cannot hold.
    days = parsed_requests(requests).agg(F.min("timeid").cast("string").alias("first"),
                                         F.max("timeid").cast("string").alias("last")).first()
    return readings_of_days(readings, days["first"], days["last"])


def readings_for_requests(readings: DataFrame, requests: DataFrame) -> DataFrame:
    """Typed sensor lines whose key some valid request asks about; repeats kept, none multiplied."""
    return (typed_readings(readings_asked_about(readings, requests)).join(asked_keys(requests), KEY, "left_semi")
            .select("file_name", *KEY, "value"))


def kpis_for_requests(utilization: DataFrame, requests: DataFrame) -> DataFrame:
    """Utilization rows whose key some valid request asks about, typed as doubles."""
    return (daily_kpis(utilization).join(asked_keys(requests), KEY, "left_semi")
            .select(*KEY, *KPIS))


def chosen_kpis(utilization: DataFrame) -> DataFrame:
    return utilization_one_per_day(utilization).drop("n_rows")


def status_column(has_sensor: Column, has_kpi: Column) -> Column:
    """The first status that applies, in order of precedence."""
    return (
        F.when(F.col("timeid").isNull(), F.lit("invalid_request"))
        .when(~has_sensor, F.lit("no_sensor_data"))
        .when(~has_kpi, F.lit("no_kpi_data"))
        .when(has_bad_feature(), F.lit("invalid_features"))
        .otherwise(F.lit("scored"))
    )


def with_status(requests: DataFrame, daily: DataFrame, kpis: DataFrame) -> DataFrame:
    """Requests joined with their daily mean and chosen KPIs, plus ``status``.

    Presence flags tell a missing day from a day whose mean is NULL. Both joins are left joins on
    the key, and the daily aggregate is already partitioned on it.
    """
    d = daily.select(*KEY, "sensorvalue", F.lit(True).alias("_has_sensor"))
    k = kpis.select(*KEY, *KPIS, F.lit(True).alias("_has_kpi"))
    joined = requests.join(d, KEY, "left").join(k, KEY, "left")
    status = status_column(F.coalesce(F.col("_has_sensor"), F.lit(False)),
                           F.coalesce(F.col("_has_kpi"), F.lit(False)))
    return joined.withColumn("status", status).drop("_has_sensor", "_has_kpi")


def apply_model(model: PipelineModel, rows: DataFrame, scorable: Column) -> DataFrame:
    """Adds ``prediction`` and ``verdict`` for the scorable rows, NULL for the others.

    All rows pass through the model in one plan; rows that must not be scored are given neutral
    feature values first and their prediction is discarded, so the input is never split into two
    branches that would each recompute it.
    """
    staged = rows.withColumn("_scorable", scorable)
    for c in FEATURES:
        staged = staged.withColumnRenamed(c, f"_orig_{c}").withColumn(
            c, F.when(F.col("_scorable"), F.col(f"_orig_{c}")).otherwise(F.lit(0.0)))
    out = predict(model, staged)
    for c in FEATURES:
        out = out.drop(c).withColumnRenamed(f"_orig_{c}", c)
    pred = F.when(F.col("_scorable"), F.col(PREDICTION))
    return (out.withColumn(PREDICTION, pred)
            .withColumn("verdict", verdict(PREDICTION))
            .drop("_scorable"))


SCORE_COLUMNS = ["request_id", "aircraftid", "day", "timeid", "status", *FEATURES, PREDICTION,
                 "verdict"]


def request_status(requests: DataFrame, readings: DataFrame, utilization: DataFrame) -> DataFrame:
    """Status of each request without applying the model."""
    return with_status(parsed_requests(requests),
                       daily_sensor_mean(readings_asked_about(readings, requests)),
                       chosen_kpis(utilization)).select("request_id", "aircraftid", "timeid",
                                                        "status")


def score_requests(
    requests: DataFrame, readings: DataFrame, utilization: DataFrame, model: PipelineModel
) -> DataFrame:
    """One answer per request: status, the features found, and the verdict when scored."""
    daily = daily_sensor_mean(readings_asked_about(readings, requests))
    return score_requests_from_daily(requests, daily, utilization, model)


def score_requests_from_daily(
    requests: DataFrame, daily: DataFrame, utilization: DataFrame, model: PipelineModel
) -> DataFrame:
    """As :func:`score_requests`, from stored daily means instead of the raw readings.

    ``daily`` must hold every aircraft-day with at least one reading line (NULL or NaN means
    included), as :func:`~fleetcast.operators.readings.daily_sensor_mean` gives.
    """
    rows = with_status(parsed_requests(requests), daily, chosen_kpis(utilization))
    for c in FEATURES:
        rows = rows.withColumn(c, F.col(c).cast("double"))
    return apply_model(model, rows, F.col("status") == "scored").select(*SCORE_COLUMNS)


def request_status_summary(
    requests: DataFrame, readings: DataFrame, utilization: DataFrame
) -> DataFrame:
    """Requests per calendar day asked and status, with the number of distinct questions."""
    rows = with_status(parsed_requests(requests),
                       daily_sensor_mean(readings_asked_about(readings, requests)),
                       chosen_kpis(utilization))
    return rows.groupBy(F.col("requested_at").cast("date").alias("asked_day"), "status").agg(
        F.count(F.lit(1)).cast("bigint").alias("requests"),
        F.countDistinct(F.struct("aircraftid", "day")).cast("bigint").alias("distinct_questions"),
    )


SCORED_DAY_COLUMNS = [*KEY, *FEATURES, PREDICTION, "verdict"]


def scorable_days(readings: DataFrame, utilization: DataFrame) -> DataFrame:
    """Aircraft-days with a daily mean and a chosen KPI row and no NULL or NaN feature."""
    rows = daily_sensor_mean(readings).join(chosen_kpis(utilization), KEY)
    return rows.where(~has_bad_feature()).select(*KEY, *FEATURES)


def score_all_days(readings: DataFrame, utilization: DataFrame, model: PipelineModel) -> DataFrame:
    """Every scorable aircraft-day of the history with its prediction and verdict."""
    out = predict(model, scorable_days(readings, utilization))
    return out.withColumn("verdict", verdict(PREDICTION)).select(*SCORED_DAY_COLUMNS)


def score_fleet_day(
    readings: DataFrame, utilization: DataFrame, model: PipelineModel, day: dt.date
) -> DataFrame:
    """The daily risk list: every aircraft with usable features on ``day``, scored.

    A valid reading of ``day`` starts with its ``yyyy-mm-dd`` text, so a prefix filter on the raw
    column is added first: Spark pushes it into the Parquet scan and skips row groups whose
    statistics rule the day out. The exact day test still follows.
    """
    text = day.strftime("%Y-%m-%d")
    day_readings = readings.where(F.col("date").startswith(text))
    day_kpis = utilization.where(F.col("timeid") == F.lit(day))
    rows = scorable_days(day_readings, day_kpis).where(F.col("timeid") == F.lit(day))
    out = predict(model, rows)
    return out.withColumn("verdict", verdict(PREDICTION)).select(*SCORED_DAY_COLUMNS)


def score_requests_as_of(
    requests: DataFrame,
    files: DataFrame,
    readings: DataFrame,
    utilization: DataFrame,
    model: PipelineModel,
) -> DataFrame:
    """Answers using only the sensor files delivered by the time each request was asked.

    Readings are reduced to one partial sum per (aircraft, day, file) and tagged with the file's
    delivery time; each request then combines the partials of its day's files delivered by its
    ``requested_at``. A request meets only the files of its own aircraft-day, never all pairs.
    """
    parsed = parsed_requests(requests)
    asked = parsed.where(F.col("timeid").isNotNull()).select(*KEY).distinct()
    per_file = (
        typed_readings(readings_asked_about(readings, requests))
        .where(F.col("timeid").isNotNull())
        .groupBy(*KEY, "file_name")
        .agg(F.sum("value").alias("_sum"), F.count("value").alias("_n"))
        .join(asked, KEY, "left_semi")
        .join(files.select("file_name", "delivered_at"), "file_name")
    )
    seen = parsed.select("request_id", *KEY, "requested_at").join(per_file, KEY).where(
        F.col("delivered_at") <= F.col("requested_at"))
    daily = seen.groupBy("request_id").agg(
        F.when(F.sum("_n") > 0, F.sum("_sum") / F.sum("_n")).alias("sensorvalue"))
    d = daily.withColumn("_has_sensor", F.lit(True))
    k = chosen_kpis(utilization).select(*KEY, *KPIS, F.lit(True).alias("_has_kpi"))
    joined = parsed.join(d, "request_id", "left").join(k, KEY, "left")
    status = status_column(F.coalesce(F.col("_has_sensor"), F.lit(False)),
                           F.coalesce(F.col("_has_kpi"), F.lit(False)))
    rows = joined.withColumn("status", status)
    for c in FEATURES:
        rows = rows.withColumn(c, F.col(c).cast("double"))
    scored = apply_model(model, rows, F.col("status") == "scored")
    return scored.select("request_id", "aircraftid", "timeid", "status", "sensorvalue",
                         PREDICTION, "verdict")


def status_sql(daily_sql: str, kpis_sql: str) -> str:
    """DuckDB SQL of request statuses over given daily-mean and chosen-KPI queries."""
    return f"""
WITH r AS (SELECT s.request_id, s.aircraftid, s.day, s.requested_at, p.timeid
           FROM scoring_requests s JOIN ({PARSE_REQUEST_DAYS_SQL}) p USING (request_id)),
     d AS ({daily_sql}), k AS ({kpis_sql})
SELECT r.request_id, r.aircraftid, r.day, r.requested_at, r.timeid,
       CASE WHEN r.timeid IS NULL THEN 'invalid_request'
            WHEN d.aircraftid IS NULL THEN 'no_sensor_data'
            WHEN k.aircraftid IS NULL THEN 'no_kpi_data'
            WHEN d.sensorvalue IS NULL OR isnan(d.sensorvalue)
              OR k.flighthours IS NULL OR isnan(k.flighthours)
              OR k.flightcycles IS NULL OR isnan(k.flightcycles)
              OR k.delayedminutes IS NULL OR isnan(k.delayedminutes) THEN 'invalid_features'
            ELSE 'scored' END AS status,
       k.flighthours, k.flightcycles, k.delayedminutes, d.sensorvalue
FROM r LEFT JOIN d ON d.aircraftid = r.aircraftid AND d.timeid = r.timeid
       LEFT JOIN k ON k.aircraftid = r.aircraftid AND k.timeid = r.timeid
"""


def verdicts_by_aircraft_week(scored_days: DataFrame) -> DataFrame:
    """Per aircraft and week (starting Monday): scored days, flagged days and the flagged share.

    A way to watch alert volume: a sudden rise for one aircraft, or for the whole fleet, shows in
    the share before anyone reads individual verdicts.
    """
    week = F.date_trunc("week", F.col("timeid")).cast("date")
    return (scored_days.groupBy("aircraftid", week.alias("week"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("scored_days"),
                 F.count_if(F.col(PREDICTION) == 1).cast("bigint").alias("flagged_days"))
            .withColumn("flagged_share", F.col("flagged_days") / F.col("scored_days")))
