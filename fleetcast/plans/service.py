"""The model in service: replacing it month by month, choosing when it alerts, and verdicts that hang on one reading."""

from __future__ import annotations

import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetcast import KEY, KPIS
from fleetcast.functions.columns import aircraft_from_file_name, reading_day, reading_value
from fleetcast.plans.model import LABEL, PREDICTION, fit_alone, load_model, predict, save_model, usable_rows
from fleetcast.sources.storage import file_names, read_text, rename_new, write_text

#: The days before a month on which candidates are compared: from the first to the last with complete labels.
COMPARED_DAYS = 35


def _changes(spark: SparkSession, path: str) -> list[str]:
    return sorted(n for n in file_names(spark, f"{path}/in_service") if not n.startswith("."))


def put_in_service(spark: SparkSession, path: str, model: PipelineModel) -> None:
    """Save ``model`` and let scoring use it from now on.

    The model before serves until the new one is complete, and stays on disk for those who have begun to load it.
    """
    changes = _changes(spark, path)
    folder = f"models/{uuid.uuid4().hex}"
    save_model(model, f"{path}/{folder}")
    draft = f"{path}/in_service/.{uuid.uuid4().hex}"
    write_text(spark, draft, folder)
    rename_new(spark, draft, f"{path}/in_service/{len(changes) + 1:06d}")


def model_in_service(spark: SparkSession, path: str) -> PipelineModel | None:
    """The model that scoring should use, none before the first is complete."""
    changes = _changes(spark, path)
    return load_model(f"{path}/{read_text(spark, f'{path}/in_service/{changes[-1]}')}") if changes else None


def retrain_in_service(known: DataFrame, path: str) -> DataFrame:
    """For each month train a candidate and put it in service if it does better than the model before.

    ``known`` is a stored table with the labelled rows known at the start of each ``month``. The last weeks of
    them are kept from training and decide. ``path`` holds the model in service. Returns one row per month with
    rows for both.
    """
    spark = known.sparkSession
    compared = F.col("timeid") >= F.date_sub("month", COMPARED_DAYS)
    rows = usable_rows(known).withColumn("compared", compared)
    sizes = rows.groupBy(F.col("month").cast("string").alias("month")).agg(
        F.count_if(~F.col("compared")).alias("n_train"), F.count_if("compared").alias("n_eval"),
        F.sum(F.when(F.col("compared"), F.col(LABEL))).alias("positives")).where("n_train > 0 and n_eval > 0")
    right = lambda model, on: predict(model, on).where(F.col(PREDICTION) == F.col(LABEL)).count()
    found, serving = [], None
    for month, *counts in sorted(tuple(r) for r in sizes.collect()):
        of_month = rows.where(F.col("month") == F.lit(month).cast("date"))
        evaluated = of_month.where("compared")
        candidate = fit_alone(of_month.where("not compared"), [{}])[0]
        new = right(candidate, evaluated)
        old = right(model_in_service(spark, path), evaluated) if serving else None
        replaced = old is None or old < new
        if replaced:
            put_in_service(spark, path, candidate)
            serving = month
        found.append((month, *counts, new, old, replaced, serving))
    table = spark.createDataFrame(found, "month string, n_train long, n_eval long, positives long, candidate_correct long, "
                                         "current_correct long, replaced boolean, model_month string")
    return table.withColumns({c: F.col(c).cast("date") for c in ("month", "model_month")})


def alert_thresholds(rows: DataFrame) -> DataFrame:
    """For each level of ``risk`` what alerts from there on would catch, and whether the risk holds true."""
    # A tree has one risk per leaf, so the windows span a handful of rows.
    levels = rows.groupBy("risk").agg(F.count("*").alias("rows"), F.sum(LABEL).cast("long").alias("positives"))
    down = Window.orderBy(F.desc("risk"))
    everything = down.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    share = lambda part, whole: F.when(whole > 0, part / whole)
    return levels.withColumns({"alarms": F.sum("rows").over(down), "caught": F.sum("positives").over(down),
                               "all_positives": F.sum("positives").over(everything)}) \
        .select("risk", "rows", "positives", share(F.col("positives"), F.col("rows")).alias("observed_rate"), "alarms", "caught",
                share(F.col("caught"), F.col("all_positives")).alias("recall_pos"),
                share(F.col("caught"), F.col("alarms")).alias("precision_pos"))


def verdicts_on_one_reading(readings: DataFrame, scored: DataFrame, model: PipelineModel) -> DataFrame:
    """Aircraft-days of ``scored`` whose prediction changes when one single reading is left out.

    Lines with the same time and value are one reading, whatever their files. The mean without a reading is
    taken from the readings before and after it, not by subtraction: one absurdly large value would swallow
    the digits of all others.
    """
    distinct = readings.select(aircraft_from_file_name("file_name").alias("aircraftid"), reading_day("date").alias("timeid"),
                               "date", F.col("value").alias("text"), reading_value("value").alias("value")) \
        .where(F.col("timeid").isNotNull() & F.col("value").isNotNull()) \
        .groupBy(*KEY, "date", "text", "value").agg(F.count("*").alias("lines"))
    day = Window.partitionBy(*KEY)
    before = day.orderBy("date", "text").rowsBetween(Window.unboundedPreceding, -1)
    after = day.orderBy(F.desc("date"), F.desc("text")).rowsBetween(Window.unboundedPreceding, -1)
    others = lambda c: F.coalesce(F.sum(c).over(before), F.lit(0)) + F.coalesce(F.sum(c).over(after), F.lit(0))
    left_out = distinct.withColumn("total", F.col("value") * F.col("lines")).select(
        *KEY, "value", F.count("*").over(day).alias("readings"), (others("total") / F.nullif(others("lines"), F.lit(0))).alias("sensorvalue"))
    days = scored.select(*KEY, *KPIS, F.col("sensorvalue").alias("mean"), F.col(PREDICTION).alias("given"))
    tried = predict(model, left_out.where(F.col("sensorvalue").isNotNull()).join(days, KEY))
    return tried.where(F.col(PREDICTION) != F.col("given")).groupBy(*KEY, "mean", "given", "readings").agg(
        F.count("*").alias("deciding"), F.min("value").alias("least_value"), F.max("value").alias("greatest_value")) \
        .select(*KEY, F.col("mean").alias("sensorvalue"), F.col("given").alias(PREDICTION), "readings", "deciding",
                "least_value", "greatest_value")
