"""Runnable jobs over a folder of input tables: one function per report or processing step.

Each function takes a ``SparkSession`` and the folder holding the Parquet input tables and returns
a DataFrame. Jobs that store tables, models or exports write them to a fresh folder under the
session's shared checkpoint folder and return what they stored, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcast import FEATURES
from fleetcast.operators import history as H
from fleetcast.operators import interruptions as I
from fleetcast.operators import labels as L
from fleetcast.operators import metrics as ME
from fleetcast.operators import monitoring as MON
from fleetcast.operators import readings as R
from fleetcast.operators import utilization as U
from fleetcast.plans import backtest as B
from fleetcast.plans import incremental as INC
from fleetcast.plans import matrix as M
from fleetcast.plans import model as MO
from fleetcast.plans import scoring as S
from fleetcast.plans import service as SV
from fleetcast.sources import tables as T
from fleetcast.sources.matrix_csv import read_matrix_csv, write_matrix_csv
from fleetcast.sources.storage import new_workspace, path_exists, state_of_files

DEFAULT_CUTOFF = dt.datetime(2025, 7, 1)
DEFAULT_FIRST_DAY = dt.date(2025, 6, 1)
DEFAULT_LAST_DAY = dt.date(2025, 6, 30)
DEFAULT_FLEET_DAY = dt.date(2025, 8, 31)


# ---- readings -------------------------------------------------------------------------------

def normalize_readings(spark: SparkSession, folder: str) -> DataFrame:
    return R.normalize_readings(T.sensor_readings(spark, folder))


def daily_sensor_mean(spark: SparkSession, folder: str) -> DataFrame:
    return R.daily_sensor_mean(T.sensor_readings(spark, folder))


def sensor_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return R.sensor_value_quantiles(T.sensor_readings(spark, folder))


def approx_active_aircraft_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return R.active_aircraft_by_month(T.sensor_readings(spark, folder))


def quarantine_bad_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the checked readings (clean and quarantined partitions) and returns the quarantine."""
    path = new_workspace(spark, "checked-readings")
    R.write_checked_readings(T.sensor_readings(spark, folder), path)
    return R.quarantined_readings(spark, path)


def sensor_quality_by_file(spark: SparkSession, folder: str) -> DataFrame:
    return R.sensor_quality_by_file(T.sensor_files(spark, folder), T.sensor_readings(spark, folder))


def duplicate_sensor_files(spark: SparkSession, folder: str) -> DataFrame:
    return R.duplicate_sensor_files(T.sensor_readings(spark, folder))


def late_sensor_files(spark: SparkSession, folder: str, hours: float = 48) -> DataFrame:
    return R.late_sensor_files(T.sensor_files(spark, folder), T.sensor_readings(spark, folder),
                               hours)


# ---- utilization ----------------------------------------------------------------------------

def daily_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return U.daily_kpis(T.utilization(spark, folder))


def utilization_one_per_day(spark: SparkSession, folder: str) -> DataFrame:
    return U.utilization_one_per_day(T.utilization(spark, folder))


def kpi_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return U.kpi_conflicts(T.utilization(spark, folder))


def fleet_daily_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return U.fleet_daily_kpis(T.utilization(spark, folder))


def sensor_kpi_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return U.sensor_kpi_coverage(T.sensor_readings(spark, folder), T.utilization(spark, folder))


def cycles_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return U.cycles_reconciliation(T.sensor_files(spark, folder), T.utilization(spark, folder))


def sensor_kpi_features(spark: SparkSession, folder: str) -> DataFrame:
    return M.build_features(T.sensor_readings(spark, folder), T.utilization(spark, folder))


# ---- interruptions --------------------------------------------------------------------------

def unscheduled_interruptions(spark: SparkSession, folder: str) -> DataFrame:
    return I.unscheduled_interruptions(T.interruptions(spark, folder))


def most_interrupted_aircraft(spark: SparkSession, folder: str) -> DataFrame:
    return I.most_interrupted_aircraft(T.interruptions(spark, folder))


def interruptions_by_kind_subsystem(spark: SparkSession, folder: str) -> DataFrame:
    return I.interruptions_by_kind_subsystem(T.interruptions(spark, folder))


def interruption_double_entries(spark: SparkSession, folder: str) -> DataFrame:
    return I.interruption_double_entries(T.interruptions(spark, folder))


UNMATCHED_INTERRUPTIONS_SQL = I.UNMATCHED_INTERRUPTIONS_SQL_TEMPLATE.format(
    known=U.FLEET_AIRCRAFT_SQL)


def unmatched_interruptions(spark: SparkSession, folder: str) -> DataFrame:
    known = U.known_aircraft(T.sensor_readings(spark, folder), T.utilization(spark, folder))
    return I.unmatched_interruptions(T.interruptions(spark, folder), known)


def unscheduled_rate_by_aircraft(spark: SparkSession, folder: str) -> DataFrame:
    return I.unscheduled_rate_by_aircraft(T.utilization(spark, folder),
                                          T.interruptions(spark, folder))


def mean_days_between_unscheduled(spark: SparkSession, folder: str) -> DataFrame:
    return I.mean_days_between_unscheduled(T.interruptions(spark, folder))


# ---- matrix and labels ----------------------------------------------------------------------

def _features(spark: SparkSession, folder: str) -> DataFrame:
    return M.build_features(T.sensor_readings(spark, folder), T.utilization(spark, folder))


def _events(spark: SparkSession, folder: str) -> DataFrame:
    return I.unscheduled_interruptions(T.interruptions(spark, folder))


def matrix(spark: SparkSession, folder: str, keep_event_free: bool = False) -> DataFrame:
    """The labelled matrix as a lazy plan over the input tables."""
    return M.training_matrix(T.sensor_readings(spark, folder), T.utilization(spark, folder),
                             T.interruptions(spark, folder), keep_event_free=keep_event_free)


def prepare_matrix(spark: SparkSession, folder: str, out: str,
                   readings: DataFrame | None = None) -> DataFrame:
    """Build and store the prepare stage's outputs under ``out``; return the stored matrix.

    ``out/daily`` holds the daily sensor means by day, ``out/matrix`` the labelled matrix with its
    key by day, ``out/export`` the five-column CSV hand-off. The readings are aggregated once: the
    matrix is built from the stored daily means, and scoring reuses them too.

    ``readings`` are the sensor files' lines, for example from ``read_sensor_files``; without them
    the table ``sensor_readings`` in ``folder`` is read.
    """
    if readings is None:
        readings = T.sensor_readings(spark, folder)
    M.write_daily(R.daily_sensor_mean(readings), f"{out}/daily")
    built = M.matrix_from_daily(M.read_daily(spark, f"{out}/daily"), T.utilization(spark, folder),
                                T.interruptions(spark, folder))
    M.write_matrix(built, f"{out}/matrix")
    stored = M.read_matrix(spark, f"{out}/matrix")
    write_matrix_csv(stored, f"{out}/export")
    return stored


def training_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return prepare_matrix(spark, folder, new_workspace(spark, "training-matrix"))


def training_matrix_all_days(spark: SparkSession, folder: str) -> DataFrame:
    return matrix(spark, folder, keep_event_free=True)


EXPORTED_MATRIX_SQL = f"""
SELECT maintenance, flighthours, flightcycles, delayedminutes, sensorvalue
FROM ({L.TRAINING_MATRIX_SQL}) m
"""


def export_matrix_csv(spark: SparkSession, folder: str) -> DataFrame:
    path = new_workspace(spark, "matrix-export")
    write_matrix_csv(matrix(spark, folder), path)
    return read_matrix_csv(spark, path)


def read_matrix_csv_job(spark: SparkSession, folder: str) -> DataFrame:
    out = new_workspace(spark, "matrix-handoff")
    prepare_matrix(spark, folder, out)
    return read_matrix_csv(spark, f"{out}/export")


MATRIX_AS_OF_SQL = """
SELECT * FROM ({matrix}) m WHERE timeid < DATE '2025-07-01'
""".format(matrix=L.TRAINING_MATRIX_SQL
           .replace("FROM sensor_readings", "FROM (SELECT * FROM sensor_readings WHERE file_name IN "
                    "(SELECT file_name FROM sensor_files WHERE delivered_at <= "
                    "TIMESTAMP '2025-07-01 00:00:00')) sensor_readings")
           .replace("FROM operation_interruptions", "FROM (SELECT * FROM operation_interruptions "
                    "WHERE reported_at <= TIMESTAMP '2025-07-01 00:00:00') operation_interruptions"))


def matrix_as_of(spark: SparkSession, folder: str,
                 cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    return M.matrix_as_of(T.sensor_files(spark, folder), T.sensor_readings(spark, folder),
                          T.utilization(spark, folder), T.interruptions(spark, folder), cutoff)


REBUILT_MATRIX_DAYS_SQL = f"""
SELECT * FROM ({L.TRAINING_MATRIX_SQL}) m
WHERE timeid BETWEEN DATE '2025-06-01' AND DATE '2025-06-30'
"""


def rebuild_matrix_days(spark: SparkSession, folder: str, first: dt.date = DEFAULT_FIRST_DAY,
                        last: dt.date = DEFAULT_LAST_DAY) -> DataFrame:
    """Stores the full matrix, rebuilds the days ``first..last`` in place, returns those days."""
    path = f"{new_workspace(spark, 'matrix-by-day')}/matrix"
    M.write_matrix(matrix(spark, folder), path)
    M.rebuild_matrix_days(spark, path, T.sensor_readings(spark, folder),
                          T.utilization(spark, folder), T.interruptions(spark, folder),
                          first, last)
    return M.matrix_days(M.read_matrix(spark, path), first, last)


def day_interruption_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return L.day_interruption_pairs(_features(spark, folder), _events(spark, folder))


def days_to_next_unscheduled(spark: SparkSession, folder: str) -> DataFrame:
    return L.days_to_next_unscheduled(_features(spark, folder), _events(spark, folder))


def label_rate_by_horizon(spark: SparkSession, folder: str) -> DataFrame:
    gaps = L.next_event_gap(matrix(spark, folder), _events(spark, folder))
    return L.label_rate_by_horizon(gaps)


def events_without_features(spark: SparkSession, folder: str) -> DataFrame:
    return L.events_without_features(_events(spark, folder), _features(spark, folder))


LABEL_BALANCE_BY_MONTH_SQL = f"""
SELECT CAST(date_trunc('month', timeid) AS DATE) AS month, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(SUM(maintenance) AS BIGINT) AS positives,
       CAST(COUNT(DISTINCT aircraftid) AS BIGINT) AS aircraft,
       CAST(SUM(maintenance) AS DOUBLE) / COUNT(*) AS positive_rate
FROM ({L.TRAINING_MATRIX_SQL}) m GROUP BY 1
"""


def label_balance_by_month(spark: SparkSession, folder: str) -> DataFrame:
    m = matrix(spark, folder)
    return m.groupBy(F.trunc("timeid", "month").alias("month")).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.sum("maintenance").cast("bigint").alias("positives"),
        F.countDistinct("aircraftid").cast("bigint").alias("aircraft"),
    ).withColumn("positive_rate", F.col("positives") / F.col("rows"))


# ---- model ----------------------------------------------------------------------------------

KEY_HASH_SPLIT_SQL = f"""
SELECT *, CASE WHEN bucket < 70 THEN 'train' ELSE 'test' END AS split FROM (
  SELECT *, CAST(CAST('0x' || substr(md5(aircraftid || '|' || strftime(timeid, '%Y-%m-%d')
                                         || '|1504010'), 1, 8) AS BIGINT) % 100 AS INTEGER)
            AS bucket
  FROM ({L.TRAINING_MATRIX_SQL}) m)
"""


def key_hash_split(spark: SparkSession, folder: str) -> DataFrame:
    return MO.key_hash_split(matrix(spark, folder))


def random_split(spark: SparkSession, folder: str) -> DataFrame:
    return MO.random_split(matrix(spark, folder))


LABEL_INDEX_SQL = f"""
SELECT maintenance, rows,
       CAST(ROW_NUMBER() OVER (ORDER BY rows DESC, CAST(maintenance AS VARCHAR)) - 1 AS INTEGER)
           AS label_index
FROM (SELECT maintenance, CAST(COUNT(*) AS BIGINT) AS rows
      FROM ({L.TRAINING_MATRIX_SQL}) m GROUP BY maintenance)
"""

_USABLE = """flighthours IS NOT NULL AND NOT isnan(flighthours)
  AND flightcycles IS NOT NULL AND NOT isnan(flightcycles)
  AND delayedminutes IS NOT NULL AND NOT isnan(delayedminutes)
  AND sensorvalue IS NOT NULL AND NOT isnan(sensorvalue)"""

_FEATURES_LONG = """
SELECT 'flighthours' AS feature, flighthours AS v, maintenance FROM m UNION ALL
SELECT 'flightcycles', flightcycles, maintenance FROM m UNION ALL
SELECT 'delayedminutes', delayedminutes, maintenance FROM m UNION ALL
SELECT 'sensorvalue', sensorvalue, maintenance FROM m"""


def label_index(spark: SparkSession, folder: str) -> DataFrame:
    return MO.label_index(matrix(spark, folder))


FEATURE_CATEGORIES_SQL = f"""
WITH m AS (SELECT * FROM ({L.TRAINING_MATRIX_SQL}) x WHERE {_USABLE}),
     vals AS (SELECT DISTINCT feature, v AS value FROM ({_FEATURES_LONG}) l),
     small AS (SELECT feature FROM vals GROUP BY feature HAVING COUNT(*) <= 4)
SELECT feature, value,
       CAST(ROW_NUMBER() OVER (PARTITION BY feature ORDER BY (value <> 0), value) - 1 AS INTEGER)
           AS category
FROM vals WHERE feature IN (SELECT feature FROM small)
"""


def feature_categories(spark: SparkSession, folder: str) -> DataFrame:
    return MO.feature_categories(matrix(spark, folder))


INVALID_FEATURE_ROWS_SQL = f"""
SELECT *, concat_ws(',',
         CASE WHEN flighthours IS NULL OR isnan(flighthours) THEN 'flighthours' END,
         CASE WHEN flightcycles IS NULL OR isnan(flightcycles) THEN 'flightcycles' END,
         CASE WHEN delayedminutes IS NULL OR isnan(delayedminutes) THEN 'delayedminutes' END,
         CASE WHEN sensorvalue IS NULL OR isnan(sensorvalue) THEN 'sensorvalue' END)
         AS bad_features
FROM ({L.TRAINING_MATRIX_SQL}) m WHERE NOT ({_USABLE})
"""


def invalid_feature_rows(spark: SparkSession, folder: str) -> DataFrame:
    return MO.invalid_feature_rows(matrix(spark, folder))


MATRIX_FEATURE_PROFILE_SQL = f"""
WITH m AS ({L.TRAINING_MATRIX_SQL})
SELECT feature, maintenance, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(*) FILTER (WHERE v IS NULL OR isnan(v)) AS BIGINT) AS missing,
       AVG(v) FILTER (WHERE NOT isnan(v)) AS mean,
       STDDEV_SAMP(v) FILTER (WHERE NOT isnan(v)) AS stddev,
       MIN(v) FILTER (WHERE NOT isnan(v)) AS min, MAX(v) FILTER (WHERE NOT isnan(v)) AS max
FROM ({_FEATURES_LONG}) l GROUP BY feature, maintenance
"""


def matrix_feature_profile(spark: SparkSession, folder: str) -> DataFrame:
    return MO.matrix_feature_profile(matrix(spark, folder))


FIXED_RULE_CONFUSION_SQL = ME.confusion_sql(ME.fixed_rule_sql(L.TRAINING_MATRIX_SQL))
FIXED_RULE_EVALUATION_SQL = ME.evaluation_sql(FIXED_RULE_CONFUSION_SQL)
EVALUATION_BY_AIRCRAFT_SQL = f"""
SELECT aircraftid,
       CAST(COUNT(*) FILTER (WHERE prediction = 1 AND maintenance = 1) AS BIGINT) AS tp,
       CAST(COUNT(*) FILTER (WHERE prediction = 1 AND maintenance = 0) AS BIGINT) AS fp,
       CAST(COUNT(*) FILTER (WHERE prediction = 0 AND maintenance = 1) AS BIGINT) AS fn,
       CAST(COUNT(*) FILTER (WHERE prediction = 0 AND maintenance = 0) AS BIGINT) AS tn,
       CAST(COUNT(*) FILTER (WHERE prediction = maintenance) AS DOUBLE) / COUNT(*) AS accuracy
FROM ({ME.fixed_rule_sql(L.TRAINING_MATRIX_SQL)}) p GROUP BY aircraftid
"""


def fixed_rule_confusion(spark: SparkSession, folder: str) -> DataFrame:
    return ME.confusion_counts(ME.with_rule(matrix(spark, folder)))


def fixed_rule_evaluation(spark: SparkSession, folder: str) -> DataFrame:
    return ME.evaluate(ME.with_rule(matrix(spark, folder)))


def evaluation_by_aircraft(spark: SparkSession, folder: str) -> DataFrame:
    return ME.evaluation_by_aircraft(matrix(spark, folder))


STAGES = ("prepare", "train", "score")


def run_all(spark: SparkSession, folder: str, out: str | None = None,
            stage: str | None = None, readings: DataFrame | None = None) -> DataFrame:
    """Prepare, train and score in order, or one ``stage`` alone from the saved previous output.

    ``prepare`` stores ``out/daily``, ``out/matrix`` and ``out/export``; ``train`` reads
    ``out/matrix`` and stores ``out/model`` and ``out/metrics``; ``score`` loads ``out/model`` once,
    joins the requests with the stored daily means (not the raw readings) and stores one answer
    per request in ``out/answers``. Each stage replaces its previous output. Returns the
    stored answers. ``readings`` may replace the stored sensor lines, as in ``prepare_matrix``.
    """
    if stage is not None and stage not in STAGES:
        raise ValueError(f"unknown stage {stage!r}; expected one of {STAGES}")
    out = out or new_workspace(spark, "run")
    if stage in (None, "prepare"):
        prepare_matrix(spark, folder, out, readings)
    if stage in (None, "train"):
        metrics = MO.train_and_evaluate(M.read_matrix(spark, f"{out}/matrix"), f"{out}/model")
        metrics.write.mode("overwrite").parquet(f"{out}/metrics")
    if stage in (None, "score"):
        model = MO.load_model(f"{out}/model")
        answers = S.score_requests_from_daily(T.requests(spark, folder),
                                              M.read_daily(spark, f"{out}/daily"),
                                              T.utilization(spark, folder), model)
        answers.write.mode("overwrite").parquet(f"{out}/answers")
    return spark.read.parquet(f"{out}/answers")


def train(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Prepare the matrix under ``out``, train on it, save ``out/model`` and ``out/metrics``."""
    stored = prepare_matrix(spark, folder, out)
    metrics = MO.train_and_evaluate(stored, f"{out}/model")
    metrics.write.mode("overwrite").parquet(f"{out}/metrics")
    return spark.read.parquet(f"{out}/metrics")


def train_evaluate(spark: SparkSession, folder: str) -> DataFrame:
    return train(spark, folder, new_workspace(spark, "train"))


def train_evaluate_random_split(spark: SparkSession, folder: str) -> DataFrame:
    """Hold-out metrics with a seeded random 70/30 split instead of the key-hash split.

    Shows how far the metrics move with the split; membership depends on partitioning, so the
    key-hash split stays the reference for comparisons.
    """
    out = new_workspace(spark, "train-random")
    stored = prepare_matrix(spark, folder, out)
    # The random draw is materialised once, so every pass over the split sees the same sides.
    metrics = MO.train_and_evaluate(stored, f"{out}/model",
                                    split=lambda m: MO.random_split(m).checkpoint())
    metrics.write.mode("overwrite").parquet(f"{out}/metrics")
    return spark.read.parquet(f"{out}/metrics")


_MODELS: dict[tuple[str, int], str] = {}


def training_run(spark: SparkSession, folder: str) -> str:
    """The folder with the matrix of ``folder``'s tables and its model; trained again once their files change."""
    tables = [T.table_path(folder, name) for name in (T.SENSOR_READINGS, T.UTILIZATION, T.INTERRUPTIONS)]
    trained_on = folder, state_of_files(spark, tables)
    if trained_on not in _MODELS:
        out = new_workspace(spark, "model")
        train(spark, folder, out)
        _MODELS[trained_on] = out
    return _MODELS[trained_on]


def trained_model_path(spark: SparkSession, folder: str) -> str:
    return f"{training_run(spark, folder)}/model"


def trained_model(spark: SparkSession, folder: str):
    """The model trained on ``folder``'s tables, loaded from where it was saved."""
    return MO.load_model(trained_model_path(spark, folder))


def tree_rules(spark: SparkSession, folder: str) -> DataFrame:
    """The trained tree's split rules and leaves as rows, to review what the model learned."""
    return MO.tree_rules(spark, trained_model_path(spark, folder))


def train_tree(spark: SparkSession, folder: str) -> DataFrame:
    """Trains and saves the model; returns its metrics with the tree's depth and node count."""
    out = new_workspace(spark, "tree")
    metrics = train(spark, folder, out)
    tree = MO.load_model(f"{out}/model").stages[2]
    return metrics.select(
        F.lit(int(tree.depth)).alias("depth"),
        F.lit(int(tree.numNodes)).alias("nodes"),
        F.lit(f"{out}/model").alias("model_path"),
        "*",
    )


def predict_test_rows(spark: SparkSession, folder: str) -> DataFrame:
    model = trained_model(spark, folder)
    rows = MO.usable_rows(MO.key_hash_split(matrix(spark, folder))).where(
        F.col("split") == "test").drop("bucket", "split")
    return MO.predict(model, rows)


# ---- scoring --------------------------------------------------------------------------------

PARSE_REQUEST_DAYS_SQL = S.PARSE_REQUEST_DAYS_SQL
_STATUS_SQL = S.status_sql(R.DAILY_SENSOR_MEAN_SQL, U.UTILIZATION_ONE_PER_DAY_SQL)
REQUEST_STATUS_SQL = f"""
SELECT request_id, aircraftid, timeid, status FROM ({_STATUS_SQL}) s
"""
REQUEST_STATUS_SUMMARY_SQL = f"""
SELECT CAST(requested_at AS DATE) AS asked_day, status, CAST(COUNT(*) AS BIGINT) AS requests,
       CAST(COUNT(DISTINCT (aircraftid, day)) AS BIGINT) AS distinct_questions
FROM ({_STATUS_SQL}) s GROUP BY 1, 2
"""
_ASKED_SQL = f"""
SELECT DISTINCT s.aircraftid, p.timeid FROM scoring_requests s
JOIN ({S.PARSE_REQUEST_DAYS_SQL}) p USING (request_id) WHERE p.timeid IS NOT NULL
"""
READINGS_FOR_REQUESTS_SQL = f"""
SELECT file_name, aircraftid, timeid, value FROM ({R.TYPED_READINGS_SQL}) r
WHERE (aircraftid, timeid) IN (SELECT (aircraftid, timeid) FROM ({_ASKED_SQL}) a)
"""
KPIS_FOR_REQUESTS_SQL = f"""
SELECT * FROM ({U.DAILY_KPIS_SQL}) k
WHERE (aircraftid, timeid) IN (SELECT (aircraftid, timeid) FROM ({_ASKED_SQL}) a)
"""


def parse_request_days(spark: SparkSession, folder: str) -> DataFrame:
    return S.parse_request_days(T.requests(spark, folder))


def request_status(spark: SparkSession, folder: str) -> DataFrame:
    return S.request_status(T.requests(spark, folder), T.sensor_readings(spark, folder),
                            T.utilization(spark, folder))


def request_status_summary(spark: SparkSession, folder: str) -> DataFrame:
    return S.request_status_summary(T.requests(spark, folder), T.sensor_readings(spark, folder),
                                    T.utilization(spark, folder))


def readings_for_requests(spark: SparkSession, folder: str) -> DataFrame:
    return S.readings_for_requests(T.sensor_readings(spark, folder), T.requests(spark, folder))


def kpis_for_requests(spark: SparkSession, folder: str) -> DataFrame:
    return S.kpis_for_requests(T.utilization(spark, folder), T.requests(spark, folder))


def score_requests(spark: SparkSession, folder: str) -> DataFrame:
    model = trained_model(spark, folder)
    out = new_workspace(spark, "answers")
    S.score_requests(T.requests(spark, folder), T.sensor_readings(spark, folder),
                     T.utilization(spark, folder), model).write.parquet(out)
    return spark.read.parquet(out)


def score_all_days(spark: SparkSession, folder: str) -> DataFrame:
    return S.score_all_days(T.sensor_readings(spark, folder), T.utilization(spark, folder),
                            trained_model(spark, folder))


def verdicts_by_aircraft_week(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly alert volume per aircraft over every scorable aircraft-day of the history."""
    return S.verdicts_by_aircraft_week(score_all_days(spark, folder))


def score_fleet_day(spark: SparkSession, folder: str,
                    day: dt.date = DEFAULT_FLEET_DAY) -> DataFrame:
    return S.score_fleet_day(T.sensor_readings(spark, folder), T.utilization(spark, folder),
                             trained_model(spark, folder), day)


def score_requests_as_of(spark: SparkSession, folder: str) -> DataFrame:
    return S.score_requests_as_of(T.requests(spark, folder), T.sensor_files(spark, folder),
                                  T.sensor_readings(spark, folder), T.utilization(spark, folder),
                                  trained_model(spark, folder))


# ---- the model over time ----------------------------------------------------------------------

DEFAULT_AUDIT_TIME = dt.datetime(2025, 8, 15)


def _known_matrices(spark: SparkSession, folder: str, months: list[str], path: str) -> DataFrame:
    """The labelled rows known at the start of each month, stored by month in the new folder ``path``."""
    history = B.sensor_mean_history(T.sensor_readings(spark, folder), T.sensor_files(spark, folder))
    known = B.known_matrices(history, T.utilization(spark, folder), T.interruptions(spark, folder), months)
    known.repartition("month").write.partitionBy("month").parquet(path)
    return spark.read.schema(known.schema).parquet(path)


def _monthly_models(spark: SparkSession, folder: str, out: str) -> B.MonthlyModels:
    """Models trained on what was known at the start of each month of the matrix, kept under ``out``."""
    M.write_matrix(matrix(spark, folder), f"{out}/matrix")
    months = B.months_of(M.read_matrix(spark, f"{out}/matrix"))
    return B.MonthlyModels(_known_matrices(spark, folder, months, f"{out}/known"), months)


def backtest_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """How each month would have gone with a model trained on what was known when it began."""
    out = new_workspace(spark, "backtest")
    return B.backtest(_monthly_models(spark, folder, out), M.read_matrix(spark, f"{out}/matrix"))


def warning_lead_time(spark: SparkSession, folder: str) -> DataFrame:
    """Whether, and how early, each month's own model would have warned of each interruption."""
    models = _monthly_models(spark, folder, new_workspace(spark, "lead-time"))
    days = S.scorable_days(T.sensor_readings(spark, folder), T.utilization(spark, folder))
    path = new_workspace(spark, "scorable-days")
    days.write.parquet(path)
    return B.warning_lead_time(_events(spark, folder), models.predict(spark.read.schema(days.schema).parquet(path)))


def tune_tree_depth(spark: SparkSession, folder: str) -> DataFrame:
    """Compares tree depths on aircraft that the model has not seen and saves a model of the best one."""
    return B.tune_tree_depth(spark, matrix(spark, folder), new_workspace(spark, "tree-depth"))


def maintenance_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """The alerts a planner works through: one per aircraft and spell of flagged days."""
    return MON.maintenance_alerts(score_all_days(spark, folder), _events(spark, folder))


def audit_past_verdicts(spark: SparkSession, folder: str, cutoff: dt.datetime = DEFAULT_AUDIT_TIME) -> DataFrame:
    """Verdicts given to requests by ``cutoff`` against what had been reported by then."""
    asked = T.requests(spark, folder).select("request_id", "requested_at")
    verdicts = score_requests_as_of(spark, folder).where(F.col("status") == "scored").join(asked, "request_id")
    return MON.audit_verdicts(verdicts, T.interruptions(spark, folder), cutoff)


def signal_before_interruption(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the sensor rises before interruptions, and how many days ahead."""
    return MON.signal_before_interruption(daily_sensor_mean(spark, folder), _events(spark, folder), new_workspace(spark, "excess"))


def feature_drift_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """How far each feature's distribution in a month has moved from that of the months before."""
    days = S.scorable_days(T.sensor_readings(spark, folder), T.utilization(spark, folder))
    return MON.feature_drift(days, new_workspace(spark, "feature-values"))


def retrain_in_service(spark: SparkSession, folder: str) -> DataFrame:
    """Each month a candidate is trained on what is known and takes over if it does better on recent days."""
    out = new_workspace(spark, "service")
    months = B.months_of(T.utilization(spark, folder))
    return SV.retrain_in_service(_known_matrices(spark, folder, months, f"{out}/known"), out)


def alert_thresholds(spark: SparkSession, folder: str) -> DataFrame:
    """What alerts would catch, and how many would be false, at every level of the trained model's risk."""
    run = training_run(spark, folder)
    rows = MO.usable_rows(MO.key_hash_split(M.read_matrix(spark, f"{run}/matrix"))).where(F.col("split") == "test")
    if not path_exists(spark, f"{run}/model"):
        return SV.alert_thresholds(rows.withColumn("risk", F.lit(0.0)).limit(0))
    return SV.alert_thresholds(MO.with_risk(MO.load_model(f"{run}/model"), rows))


def verdicts_on_one_reading(spark: SparkSession, folder: str) -> DataFrame:
    """Verdicts that a single faulty reading may have caused."""
    return SV.verdicts_on_one_reading(T.sensor_readings(spark, folder), score_all_days(spark, folder), trained_model(spark, folder))


# ---- history ------------------------------------------------------------------------------------

SENSOR_MEAN_HISTORY_SQL = f"""
WITH s AS (SELECT aircraftid, timeid, delivered_at AS known_from, COUNT(*) AS lines, SUM(value) AS total, COUNT(value) AS n
           FROM ({R.TYPED_READINGS_SQL}) r JOIN sensor_files USING (file_name) WHERE timeid IS NOT NULL GROUP BY ALL)
SELECT aircraftid, timeid, known_from, LEAD(known_from) OVER w AS known_until, CAST(SUM(lines) OVER w AS BIGINT) AS readings,
       SUM(total) OVER w / NULLIF(SUM(n) OVER w, 0) AS sensorvalue
FROM s WINDOW w AS (PARTITION BY aircraftid, timeid ORDER BY known_from)
"""

FEATURES_WITH_HISTORY_SQL = f"""
WITH d AS (SELECT aircraftid, timeid, flighthours, flightcycles, delayedminutes, sensorvalue
           FROM ({R.DAILY_SENSOR_MEAN_SQL}) m JOIN ({U.UTILIZATION_ONE_PER_DAY_SQL}) k USING (aircraftid, timeid) WHERE {_USABLE}),
     w AS (SELECT d.*, COUNT(b.timeid) AS days_before, AVG(b.sensorvalue) AS sensor_before, SUM(b.flighthours) AS hours_before,
                  SUM(b.delayedminutes) AS delay_before
           FROM d LEFT JOIN d b ON b.aircraftid = d.aircraftid AND b.timeid BETWEEN d.timeid - 7 AND d.timeid - 1 GROUP BY ALL),
     e AS (SELECT aircraftregistration, startday, reported_at
           FROM ({I.UNSCHEDULED_INTERRUPTIONS_SQL}) u JOIN operation_interruptions USING (interruption_id, aircraftregistration)),
     l AS (SELECT w.aircraftid, w.timeid, MAX(startday) AS startday FROM w JOIN e ON w.aircraftid = e.aircraftregistration
             AND startday < timeid AND reported_at < timeid GROUP BY ALL)
SELECT w.aircraftid, w.timeid, flighthours, flightcycles, delayedminutes, sensorvalue, days_before, sensor_before,
       ROUND(sensorvalue - sensor_before, 6) AS sensor_change, hours_before, delay_before,
       CAST(w.timeid - l.startday AS INTEGER) AS days_since
FROM w LEFT JOIN l USING (aircraftid, timeid)
"""


def sensor_mean_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every state of each aircraft-day's sensor mean, in a table to which each month's deliveries are added."""
    path = new_workspace(spark, "mean-history")
    files, month = T.sensor_files(spark, folder), F.trunc("delivered_at", "month").cast("string")
    lines = INC.lines_by_run(T.sensor_readings(spark, folder), files, month, new_workspace(spark, "delivered-lines"))
    for run in sorted(r[0] for r in files.select(month).distinct().collect()):
        INC.record_deliveries(spark, path, lines.where(F.col("run") == run).drop("run"), files.where(month == run))
    return INC.read_mean_history(spark, path)


def features_with_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every scorable aircraft-day with the week before it and the days since the last interruption."""
    days = S.scorable_days(T.sensor_readings(spark, folder), T.utilization(spark, folder))
    return H.features_with_history(days, T.interruptions(spark, folder))


def train_with_history(spark: SparkSession, folder: str) -> DataFrame:
    """Whether models that know an aircraft's recent history do better on aircraft they have not seen."""
    rows = L.label_rows(H.without_gaps(features_with_history(spark, folder)), _events(spark, folder))
    sets = {"same_day": FEATURES, "with_history": [*FEATURES, *H.HISTORY]}
    return B.compare_feature_sets(rows, sets, new_workspace(spark, "feature-sets"))


def hours_until_next_interruption(spark: SparkSession, folder: str) -> DataFrame:
    """The share of interruptions after which an aircraft flies a given number of hours without the next."""
    return H.hours_until_next_interruption(T.utilization(spark, folder), _events(spark, folder))
