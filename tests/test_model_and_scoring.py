import datetime as dt

from pyspark.sql import functions as F

from fleetcast import jobs
from fleetcast.operators.metrics import evaluation
from fleetcast.plans import model as MO
from fleetcast.plans import scoring as S
from tests.test_matrix import frames

D = dt.date


def planted_matrix(spark, n=300):
    """A made-up matrix whose label is flightcycles >= 2, which a tree can learn exactly."""
    rows = []
    for i in range(n):
        cycles = float(1 + i % 3)
        rows.append((f"A{i % 17:05d}", D(2024, 1, 1) + dt.timedelta(days=i // 17),
                     1.0 + (i * 7) % 11, cycles, float((i * 13) % 50), 40.0 + (i * 3) % 30,
                     1 if cycles >= 2 else 0))
    return spark.createDataFrame(
        rows, "aircraftid string, timeid date, flighthours double, flightcycles double, "
              "delayedminutes double, sensorvalue double, maintenance int")


def test_planted_label_is_learned_and_decoded(spark, scratch):
    m = planted_matrix(spark)
    # Positives are the majority, so the label indexer gives label 1 index 0.
    idx = {r.maintenance: r.label_index for r in MO.label_index(m).collect()}
    assert idx == {1: 0, 0: 1}
    out = MO.train_and_evaluate(m, f"{scratch}/model").first()
    assert out.fp == 0 and out.fn == 0 and out.n_test > 0
    assert out.tp + out.tn == out.n_test and out.accuracy == 1.0
    # The saved model scores rows without a label column, with the same answers after loading.
    model = MO.load_model(f"{scratch}/model")
    scored = MO.predict(model, m.drop("maintenance"))
    truth = m.select("aircraftid", "timeid", "maintenance")
    wrong = scored.join(truth, ["aircraftid", "timeid"]).where(
        F.col("prediction") != F.col("maintenance").cast("double"))
    assert wrong.count() == 0


def test_unseen_category_is_scored(spark, scratch):
    m = planted_matrix(spark)
    MO.train_and_evaluate(m, f"{scratch}/model")
    cats = {r.value for r in MO.feature_categories(m).where("feature = 'flightcycles'").collect()}
    assert cats == {1.0, 2.0, 3.0}
    unseen = m.drop("maintenance").limit(3).withColumn("flightcycles", F.lit(9.0))
    assert MO.predict(MO.load_model(f"{scratch}/model"), unseen).count() == 3


def test_rows_with_bad_features_are_skipped_and_counted(spark, scratch):
    m = planted_matrix(spark).withColumn(
        "sensorvalue", F.when(F.col("flighthours") == 1.0, F.lit(float("nan")))
        .otherwise(F.col("sensorvalue")))
    bad = m.where(F.isnan("sensorvalue")).count()
    out = MO.train_and_evaluate(m, f"{scratch}/model").first()
    assert out.n_skipped == bad and out.n_train + out.n_test + bad == m.count()


def test_metrics_zero_denominators(spark):
    counts = spark.createDataFrame([(3, 1, 2, 4), (0, 0, 2, 8), (0, 0, 0, 0)],
                                   "tp long, fp long, fn long, tn long")
    got = [tuple(None if v is None else round(v, 6) for v in r[4:])
           for r in evaluation(counts).collect()]
    assert got[0] == (0.7, 0.6, 0.8, 0.75, 0.666667, 0.3)
    assert got[1] == (0.8, 0.0, 1.0, None, 0.8, 0.2)
    assert got[2] == (None,) * 6


def test_request_statuses(spark, scratch):
    readings, util, _ = frames(spark)
    reqs = spark.createDataFrame([
        (1, "XY-AAA", "2024-01-01"), (2, "XY-AAA", "2024-1-1"), (3, "XY-AAA", "2024-01-09"),
        (4, "XY-BBB", "2024-01-01"), (5, "XY-AAA", "2024-01-03"), (6, "XY-AAA", "2024-01-04"),
        (7, "XY-AAA", "2024-01-11"), (8, "XY-ZZZ", "2024-01-01"), (9, "XY-AAA", "2024-02-30"),
        (10, "XY-AAA", "01/02/2024"), (11, "xy-aaa", "2024-01-01"),
    ], "request_id long, aircraftid string, day string").withColumn(
        "requested_at", F.lit(dt.datetime(2024, 2, 1)).cast("timestamp_ntz"))
    got = {r.request_id: r.status for r in S.request_status(reqs, readings, util).collect()}
    assert got == {1: "scored", 2: "scored", 3: "scored", 4: "scored", 5: "invalid_features",
                   6: "no_kpi_data", 7: "no_sensor_data", 8: "no_sensor_data",
                   9: "invalid_request", 10: "invalid_request", 11: "no_sensor_data"}
    m = planted_matrix(spark)
    MO.train_and_evaluate(m, f"{scratch}/model")
    answers = S.score_requests(reqs, readings, util, MO.load_model(f"{scratch}/model"))
    rows = {r.request_id: r for r in answers.collect()}
    assert len(rows) == 11
    # Two different KPI rows on the 9th: the greatest by flighthours is chosen, one answer.
    assert rows[3].flighthours == 9.5
    assert all((r.prediction is not None) == (r.status == "scored") for r in rows.values())
    assert rows[1].verdict in ("no_maintenance", "unscheduled_maintenance")


def test_tree_rules_decode_categories_and_labels(spark, scratch):
    m = planted_matrix(spark)
    MO.train_and_evaluate(m, f"{scratch}/model")
    rules = {r.node: r for r in MO.tree_rules(spark, f"{scratch}/model").collect()}
    root = rules[0]
    assert root.feature == "flightcycles" and root.split_kind == "categorical"
    assert root.threshold is None and root.left_values in ("1.0", "2.0,3.0")
    left, right = rules[root.left_node], rules[root.right_node]
    # The side holding one cycle predicts no maintenance, decoded to the label's own meaning.
    left_label = 0.0 if root.left_values == "1.0" else 1.0
    assert (left.split_kind, left.prediction) == ("leaf", left_label)
    assert (right.split_kind, right.prediction) == ("leaf", 1.0 - left_label)
    assert left.rows + right.rows == root.rows


def test_answers_as_of_request_time_ignore_later_files(spark, scratch):
    # Made-up deliveries for the test: the 1 January readings of XY-AAA arrive in two files,
    # the second one late.
    readings = spark.createDataFrame([
        ("F1_XY-AAA.csv", "2024-01-01 08:00:00", "10"),
        ("F2_XY-AAA.csv", "2024-01-01 09:00:00", "30"),
    ], "file_name string, date string, value string")
    files = spark.createDataFrame([
        ("F1_XY-AAA.csv", dt.datetime(2024, 1, 1, 12)),
        ("F2_XY-AAA.csv", dt.datetime(2024, 1, 5, 12)),
    ], "file_name string, delivered_at timestamp_ntz")
    util = spark.createDataFrame([("XY-AAA", D(2024, 1, 1), 1.0, 2, 5)],
                                 "aircraftid string, timeid date, flighthours double, "
                                 "flightcycles int, delayedminutes int")
    reqs = spark.createDataFrame([
        (1, "XY-AAA", "2024-01-01", dt.datetime(2024, 1, 1, 10)),   # before any delivery
        (2, "XY-AAA", "2024-01-01", dt.datetime(2024, 1, 2, 10)),   # first file only
        (3, "XY-AAA", "2024-01-01", dt.datetime(2024, 1, 6, 10)),   # both files
    ], "request_id long, aircraftid string, day string, requested_at timestamp_ntz")
    MO.train_and_evaluate(planted_matrix(spark), f"{scratch}/model")
    model = MO.load_model(f"{scratch}/model")
    got = {r.request_id: (r.status, r.sensorvalue)
           for r in S.score_requests_as_of(reqs, files, readings, util, model).collect()}
    assert got == {1: ("no_sensor_data", None), 2: ("scored", 10.0), 3: ("scored", 20.0)}
    # Without the delivery times every request sees both files.
    batch = {r.request_id: r.sensorvalue
             for r in S.score_requests(reqs, readings, util, model).collect()}
    assert batch == {1: 20.0, 2: 20.0, 3: 20.0}


def test_random_split_does_not_depend_on_row_order(spark):
    from fleetcast.plans.model import random_split
    rows = spark.range(2000).selectExpr("id", "cast(id % 7 as double) AS x")
    first = {r.id: r.split for r in random_split(rows).collect()}
    again = {r.id: r.split for r in random_split(rows.repartition(7, "x").orderBy("x")).collect()}
    assert first == again
    assert 0.65 < sum(s == "train" for s in first.values()) / 2000 < 0.75


def test_the_model_is_trained_again_when_a_table_changes(spark, scratch, monkeypatch):
    trained = []
    monkeypatch.setattr(jobs, "train", lambda spark, folder, out: trained.append(out))
    for name in ("sensor_readings", "aircraft_utilization", "operation_interruptions"):
        spark.range(3).write.parquet(f"{scratch}/{name}.parquet")
    first = jobs.trained_model_path(spark, scratch)
    assert jobs.trained_model_path(spark, scratch) == first and len(trained) == 1
    spark.range(2).write.mode("append").parquet(f"{scratch}/aircraft_utilization.parquet")
    assert jobs.trained_model_path(spark, scratch) != first and len(trained) == 2
