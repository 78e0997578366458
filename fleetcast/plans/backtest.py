"""How well models would have done in the past, trained only on what was known at the time.

Sensor files and interruption reports arrive late, so a training set depends on when it is built. The
training sets of all months come from one plan: each state of an aircraft-day's sensor mean knows from
when until when it held, and is taken into the months that began in between.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetcast import FEATURES, KEY, KPIS
from fleetcast.functions.columns import HORIZON_DAYS, SPLIT_SALT, unscheduled_condition
from fleetcast.operators.metrics import confusion_aggs, evaluation
from fleetcast.operators.readings import typed_readings
from fleetcast.operators.utilization import daily_kpis
from fleetcast.plans.model import LABEL, PREDICTION, fit_model, fit_predictors, save_model, usable_rows

DEPTHS = (3, 5, 7, 9)
FOLDS = 5


def delivered_sums(readings: DataFrame, files: DataFrame) -> DataFrame:
    """What each delivered file adds to each aircraft-day: its lines, their total and how many have a value."""
    return typed_readings(readings).where(F.col("timeid").isNotNull()).groupBy(*KEY, "file_name") \
        .agg(F.count("*").alias("lines"), F.sum("value").alias("total"), F.count("value").alias("n")) \
        .join(files.select("file_name", "delivered_at"), "file_name")


def mean_states(sums: DataFrame) -> DataFrame:
    """Every state of each aircraft-day's sensor mean, from what its files added.

    A state holds from ``known_from`` until before ``known_until``, which is null for the latest.
    """
    deliveries = sums.groupBy(*KEY, F.col("delivered_at").alias("known_from")) \
        .agg(*[F.sum(c).alias(c) for c in ("lines", "total", "n")])
    in_order = Window.partitionBy(*KEY).orderBy("known_from")
    so_far = [F.sum(c).over(in_order).alias(c) for c in ("lines", "total", "n")]
    return deliveries.select(*KEY, "known_from", F.lead("known_from").over(in_order).alias("known_until"), *so_far) \
        .select(*KEY, "known_from", "known_until", F.col("lines").alias("readings"),
                F.when(F.col("n") > 0, F.col("total") / F.col("n")).alias("sensorvalue"))


def sensor_mean_history(readings: DataFrame, files: DataFrame) -> DataFrame:
    """Every state of each aircraft-day's sensor mean, as its files were delivered.

    Readings are reduced to one row per file and day before anything is shuffled by day.
    """
    return mean_states(delivered_sums(readings, files))


def months_of(rows: DataFrame) -> list[str]:
    """The first days of the months that ``timeid`` falls in, as text: a list bounded by the calendar."""
    return sorted(r[0] for r in rows.select(F.trunc("timeid", "month").cast("string")).distinct().collect())


def known_matrices(history: DataFrame, utilization: DataFrame, interruptions: DataFrame, months: list[str],
                   horizon: int = HORIZON_DAYS) -> DataFrame:
    """For each month the labelled rows that were known when it began, with complete labels: ``month`` and the matrix.

    Only days are taken whose whole horizon lies before the month, and only aircraft with an unscheduled
    interruption reported by then. Utilization has no load time and is used whole.
    """
    starts = F.array(*[F.lit(m) for m in months]).cast("array<date>")
    began = lambda m: m.cast("timestamp_ntz")
    holds = F.filter(starts, lambda m: (F.col("known_from") <= began(m)) & (F.date_add("timeid", horizon) < m)
                     & F.coalesce(F.col("known_until") > began(m), F.lit(True)))
    rows = history.select(F.explode(holds).alias("month"), *KEY, "sensorvalue").join(daily_kpis(utilization), KEY) \
        .select("month", *KEY, *KPIS, "sensorvalue").distinct()
    events = interruptions.where(unscheduled_condition()).select(
        F.col("aircraftregistration").alias("aircraftid"), F.col("starttime").cast("date").alias("startday"),
        F.explode(F.filter(starts, lambda m: F.col("reported_at") <= began(m))).alias("month"))
    hits = events.where(F.col("startday").isNotNull()).select(
        "month", "aircraftid", F.explode(F.sequence(F.date_sub("startday", horizon), "startday")).alias("timeid")).distinct()
    return rows.join(events.select("month", "aircraftid").distinct(), ["month", "aircraftid"], "left_semi") \
        .join(hits.withColumn(LABEL, F.lit(1)), ["month", *KEY], "left") \
        .select("month", *KEY, *FEATURES, F.coalesce(LABEL, F.lit(0)).alias(LABEL))


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


class MonthlyModels:
    """One model for each month, trained on the month's part of a stored table from :func:`known_matrices`."""

    def __init__(self, known: DataFrame, months: list[str]) -> None:
        known = usable_rows(known)
        self.rows = {r.month: r.n for r in known.groupBy(F.col("month").cast("string").alias("month"))
                     .agg(F.count("*").alias("n")).collect()}
        self.models: dict[str, Callable[[DataFrame], DataFrame]] = {
            m: fit_predictors(known.where(F.col("month") == F.lit(m).cast("date")), [{}])[0] for m in months if m in self.rows}

    def predict(self, rows: DataFrame) -> DataFrame:
        """``rows`` of months that have a model, with ``month`` and that model's ``prediction``."""
        dated = rows.withColumn("month", F.trunc("timeid", "month"))
        if not self.models:
            return dated.withColumn(PREDICTION, F.lit(0.0)).limit(0)
        return _union([model(dated.where(F.col("month") == F.lit(m).cast("date"))) for m, model in self.models.items()])


def backtest(models: MonthlyModels, matrix: DataFrame) -> DataFrame:
    """One row per month with a model: its training rows, and how it did on the month's rows of ``matrix``."""
    spark = matrix.sparkSession
    trained = spark.createDataFrame(list(models.rows.items()), "month string, n_train long") \
        .select(F.col("month").cast("date").alias("month"), "n_train")
    counts = models.predict(usable_rows(matrix)).groupBy("month").agg(
        F.count("*").alias("n_test"), F.sum(LABEL).alias("positives"), *confusion_aggs(PREDICTION, LABEL))
    numbers = ["n_test", "positives", "tp", "fp", "fn", "tn"]
    return evaluation(trained.join(counts, "month", "left").select(
        "month", "n_train", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in numbers])) \
        .select("month", "n_train", *numbers, "accuracy", "recall_pos", "precision_pos")


def warning_lead_time(events: DataFrame, scored: DataFrame, horizon: int = HORIZON_DAYS) -> DataFrame:
    """For each event whether a verdict of the days before warned of it, and how early.

    ``scored`` has one row per scored aircraft-day with its ``prediction``. Events meet it on the exact
    aircraft and day.
    """
    events = events.where(F.col("startday").isNotNull())
    before = events.select("interruption_id", F.col("aircraftregistration").alias("aircraftid"),
                           F.explode(F.sequence(F.date_sub("startday", horizon), "startday")).alias("timeid"))
    warned = F.col(PREDICTION) == 1
    found = before.join(scored.select(*KEY, PREDICTION), KEY).groupBy("interruption_id").agg(
        F.count("*").alias("scored_days"), F.count_if(warned).alias("warned_days"),
        F.min(F.when(warned, F.col("timeid"))).alias("first_warning"))
    days = [F.coalesce(c, F.lit(0)).alias(c) for c in ("scored_days", "warned_days")]
    outcome = F.when(F.col("scored_days") == 0, "not_scored").when(F.col("warned_days") > 0, "warned").otherwise("missed")
    return events.join(found, "interruption_id", "left") \
        .select("interruption_id", "aircraftregistration", "startday", *days, "first_warning") \
        .withColumn("lead_days", F.datediff("startday", "first_warning")).withColumn("outcome", outcome)


def aircraft_fold(salt: int = SPLIT_SALT, folds: int = FOLDS) -> F.Column:
    """A number below ``folds`` from the aircraft alone, so that all of its days fall together."""
    head = F.substring(F.md5(F.concat("aircraftid", F.lit(f"|{salt}"))), 1, 8)
    return (F.conv(head, 16, 10).cast("bigint") % folds).cast("int")


def deal_folds(rows: DataFrame, path: str) -> tuple[DataFrame, list[int]]:
    """Store ``rows`` by fold in the new folder ``path``; returns them and the folds in use."""
    dealt = rows.withColumn("fold", aircraft_fold())
    dealt.write.partitionBy("fold").parquet(path)
    stored = rows.sparkSession.read.schema(dealt.schema).parquet(path)
    return stored, sorted(r.fold for r in stored.select("fold").distinct().collect())


def tune_tree_depth(spark: SparkSession, matrix: DataFrame, out: str, depths: tuple[int, ...] = DEPTHS) -> DataFrame:
    """Cross-validate the tree's depth with whole aircraft held out, and save a model of the best one.

    Stores the rows with their fold in ``out/rows`` and the model, trained on all rows, in ``out/model``.
    The greatest accuracy wins, of equals the least depth. With fewer than two folds in use there is no
    result and no model; with a single label there is nothing to learn and no model either.
    """
    rows, folds = deal_folds(usable_rows(matrix), f"{out}/rows")
    scored = []
    for fold in folds if len(folds) > 1 else []:
        models = fit_predictors(rows.where(F.col("fold") != fold), [{"maxDepth": d} for d in depths])
        held_out = rows.where(F.col("fold") == fold)
        scored += [model(held_out).select(F.lit(d).alias("depth"), LABEL, PREDICTION) for d, model in zip(depths, models)]
    if not scored:
        return spark.createDataFrame([], "depth int, rows long, positives long, tp long, fp long, fn long, tn long, "
                                         "accuracy double, chosen boolean")
    counts = _union(scored).groupBy("depth").agg(F.count("*").alias("rows"), F.sum(LABEL).alias("positives"),
                                                 *confusion_aggs(PREDICTION, LABEL))
    evaluation(counts).select(*counts.columns, "accuracy").write.parquet(f"{out}/depths")
    stored = spark.read.parquet(f"{out}/depths")
    best = stored.orderBy(F.desc("accuracy"), "depth").first().depth
    if rows.select(LABEL).distinct().count() > 1:
        save_model(fit_model(rows, rows, maxDepth=best), f"{out}/model")
    return stored.withColumn("chosen", F.col("depth") == best)


def compare_feature_sets(rows: DataFrame, sets: dict[str, list[str]], out: str) -> DataFrame:
    """How well models with each set of features do on aircraft that they have not seen, one row for each set.

    ``rows`` has no missing feature. They are stored by fold in the new folder ``out``. With fewer than two
    folds in use there is no result.
    """
    stored, folds = deal_folds(rows, out)
    scored = []
    for fold in folds if len(folds) > 1 else []:
        train, held_out = stored.where(F.col("fold") != fold), stored.where(F.col("fold") == fold)
        scored += [fit_predictors(train, [{}], features)[0](held_out).select(F.lit(name).alias("features"), LABEL, PREDICTION)
                   for name, features in sets.items()]
    if not scored:
        return rows.sparkSession.createDataFrame([], "features string, rows long, positives long, tp long, fp long, fn long, "
                                                     "tn long, accuracy double, recall_pos double, precision_pos double")
    counts = _union(scored).groupBy("features").agg(F.count("*").alias("rows"), F.sum(LABEL).alias("positives"),
                                                    *confusion_aggs(PREDICTION, LABEL))
    return evaluation(counts).select(*counts.columns, "accuracy", "recall_pos", "precision_pos")
