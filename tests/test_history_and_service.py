"""Histories, retraining, alert levels and fragile verdicts on small cases worked out by hand. All rows are made up."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fleetcast.operators import history as H
from fleetcast.plans import backtest as B
from fleetcast.plans import incremental as INC
from fleetcast.plans import model as MO
from fleetcast.plans import service as SV
from tests.conftest import rows
from tests.test_model_and_scoring import planted_matrix

D, T = dt.date, dt.datetime
DAYS = "aircraftid string, timeid date, flighthours double, flightcycles double, delayedminutes double, sensorvalue double"
KPIS = "aircraftid string, timeid date, flighthours double, flightcycles int, delayedminutes int"
LOG = "interruption_id long, aircraftregistration string, starttime timestamp_ntz, kind string, subsystem string, reported_at timestamp_ntz"
READINGS = "file_name string, date string, value string"


def test_the_week_before_leaves_out_the_day_itself_and_the_eighth_day_back(spark):
    days = spark.createDataFrame([("A", D(2024, 1, d), float(d), 1.0, 2.0, 10.0 * d) for d in (1, 2, 8, 9)]
                                 + [("B", D(2024, 1, 8), 1.0, 1.0, 1.0, 5.0)], DAYS)
    log = spark.createDataFrame([
        (1, "A", T(2024, 1, 2, 9), "Delay", "3453", T(2024, 1, 8)),     # known from the 9th, although it began on the 2nd
        (2, "A", T(2023, 12, 30), "Safety", "3453", T(2023, 12, 30)),
        (3, "A", T(2024, 1, 1), "Inspection", "3453", T(2024, 1, 1)),
        (4, "A", None, "Delay", "3453", T(2024, 1, 1)), (5, "b", T(2024, 1, 1), "Delay", "3453", T(2024, 1, 1))], LOG)
    got = {(r.aircraftid, r.timeid.day): tuple(r)[6:] for r in H.features_with_history(days, log).collect()}
    assert got == {("A", 1): (0, None, None, None, None, 2), ("A", 2): (1, 10.0, 10.0, 1.0, 2.0, 3),
                   ("A", 8): (2, 15.0, 65.0, 3.0, 4.0, 9), ("A", 9): (2, 50.0, 40.0, 10.0, 4.0, 7),
                   ("B", 8): (0, None, None, None, None, None)}
    filled = H.without_gaps(H.features_with_history(days, log)).where("aircraftid = 'B'").first()
    assert [filled[c] for c in H.HISTORY] == [5.0, 0.0, 0.0, 0.0, H.LONG_AGO]
    assert H.features_with_history(days.limit(0), log).count() == 0


def test_hours_until_the_next_interruption_count_running_spells(spark):
    flown = spark.createDataFrame([(a, D(2024, 1, d), 2.0, 1, 0) for a in "ABC" for d in range(1, 8)]
                                  + [("A", D(2024, 1, 8), None, 1, 0)], KPIS)
    events = spark.createDataFrame(
        [(1, "A", D(2024, 1, 2)), (2, "A", D(2024, 1, 4)), (3, "A", D(2024, 1, 4)), (4, "B", D(2024, 1, 1)), (5, "B", D(2024, 1, 4)),
         (6, "C", D(2024, 1, 7)), (7, "C", D(2024, 2, 1)), (8, "c", D(2024, 1, 2)), (9, "C", None)],
        "interruption_id long, aircraftregistration string, startday date")
    # Ended: A 4 hours, B 6 hours. Running: A 6, B 6, C 0 hours.
    got = H.hours_until_next_interruption(flown, events)
    assert rows(got) == [(4.0, 4, 1, 0.75), (6.0, 3, 1, pytest.approx(0.5))]
    assert H.hours_until_next_interruption(flown.limit(0), events).count() == 0


def test_mean_history_does_not_depend_on_the_runs(spark, scratch):
    files = spark.createDataFrame([("F1_XY-AAA.csv", T(2024, 1, 2, 8)), ("F2_XY-AAA.csv", T(2024, 1, 2, 20)), ("F3_XY-AAA.csv", T(2024, 1, 5))],
                                  "file_name string, delivered_at timestamp_ntz")
    readings = spark.createDataFrame([("F1_XY-AAA.csv", "2024-01-01", "10"), ("F2_XY-AAA.csv", "2024-01-01", "20"),
                                      ("F2_XY-AAA.csv", "2024-01-02", "x"), ("F3_XY-AAA.csv", "2024-01-01", "60"),
                                      ("F8_XY-AAA.csv", "2024-01-01", "7")], READINGS)
    # A run ends within a day of delivery, another is repeated.
    for names in (["F1"], ["F2"], ["F2", "F3"], ["F1"]):
        INC.record_deliveries(spark, f"{scratch}/runs", readings, files.where(F.substring("file_name", 1, 2).isin(names)))
    key = lambda r: (r.timeid, r.known_from)
    got = sorted(INC.read_mean_history(spark, f"{scratch}/runs").collect(), key=key)
    assert got == sorted(B.sensor_mean_history(readings, files).collect(), key=key)
    assert [(r.known_from, r.readings, r.sensorvalue) for r in got] == [
        (T(2024, 1, 2, 8), 1, 10.0), (T(2024, 1, 2, 20), 2, 15.0), (T(2024, 1, 5), 3, 30.0), (T(2024, 1, 2, 20), 1, None)]


def test_history_helps_where_only_history_tells(spark, scratch):
    # The label follows the week before and nothing else.
    table = planted_matrix(spark).withColumn("hours_before", F.col("maintenance") * 10.0).withColumn("flightcycles", F.lit(1.0))
    got = {r.features: r for r in B.compare_feature_sets(table, {"day": MO.FEATURES, "both": [*MO.FEATURES, "hours_before"]}, f"{scratch}/a").collect()}
    assert got["both"].accuracy == 1.0 and got["day"].accuracy < 1.0
    assert all(r.rows == 300 == r.tp + r.fp + r.fn + r.tn and r.positives == 200 for r in got.values())
    assert B.compare_feature_sets(table.where("aircraftid = 'A00001'"), {"day": MO.FEATURES}, f"{scratch}/b").count() == 0


def test_a_model_is_replaced_only_by_a_better_one(spark, scratch):
    planted = planted_matrix(spark, 340)    # 20 days from 1 January 2024
    moved = lambda month, days, label: planted.withColumns({
        "month": F.lit(month).cast("date"), "timeid": F.date_add("timeid", days), "maintenance": label})
    truth, zero = F.col("maintenance"), F.lit(0)
    # February's training rows are all 0; from March on the rule can be learned; April brings nothing better.
    known = moved("2024-02-01", -60, zero).unionByName(moved("2024-02-01", 0, truth)) \
        .unionByName(moved("2024-03-01", 0, truth)).unionByName(moved("2024-03-01", 30, truth)) \
        .unionByName(moved("2024-04-01", 0, truth)).unionByName(moved("2024-04-01", 60, truth)) \
        .unionByName(moved("2024-05-01", 0, truth))    # nothing recent: no row
    known = known.select("month", *planted.columns).checkpoint()
    assert SV.model_in_service(spark, scratch) is None
    one, two, three = SV.retrain_in_service(known, scratch).orderBy("month").collect()
    assert one.current_correct is None and one.replaced and one.candidate_correct == one.n_eval - one.positives
    assert two.replaced and two.current_correct < two.candidate_correct == two.n_eval and two.model_month == D(2024, 3, 1)
    assert not three.replaced and three.current_correct == three.candidate_correct and three.model_month == D(2024, 3, 1)
    assert MO.predict(SV.model_in_service(spark, scratch), planted).where("prediction != maintenance").count() == 0


def test_a_stopped_replacement_leaves_the_model_before_in_service(spark, scratch, monkeypatch):
    SV.put_in_service(spark, scratch, MO.constant_model(1))

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(SV, "rename_new", stop)
        with pytest.raises(RuntimeError):
            SV.put_in_service(spark, scratch, MO.constant_model(0))
    answer = lambda: MO.predict(SV.model_in_service(spark, scratch), spark.range(1)).first().prediction
    assert answer() == 1.0
    SV.put_in_service(spark, scratch, MO.constant_model(0))
    assert answer() == 0.0


def test_alert_levels_add_up_from_the_highest_risk(spark):
    table = spark.createDataFrame([(0.9, 1), (0.9, 0), (0.4, 1), (0.1, 0), (0.1, 0)], "risk double, maintenance int")
    assert rows(SV.alert_thresholds(table)) == [(0.1, 2, 0, 0.0, 5, 2, 1.0, 0.4), (0.4, 1, 1, 1.0, 3, 2, 1.0, 2 / 3), (0.9, 2, 1, 0.5, 2, 1, 0.5, 0.5)]
    assert [r.recall_pos for r in SV.alert_thresholds(table.where("maintenance = 0")).collect()] == [None, None]


def test_risk_means_label_one_whichever_label_is_more_frequent(spark):
    matrix = planted_matrix(spark)
    for table in (matrix, matrix.withColumn("maintenance", 1 - F.col("maintenance"))):
        scored = MO.with_risk(MO.fit_model(table, table), table)
        assert scored.where(F.col("risk") != F.col("maintenance")).count() == 0


def test_one_absurd_reading_decides_a_verdict(spark):
    # The rule to learn: label 1 above a mean of 55.
    table = planted_matrix(spark).withColumn("maintenance", (F.col("sensorvalue") > 55).cast("int"))
    model = MO.fit_model(table, table)
    lines = [("F1_XY-AAA.csv", "2024-01-01 08:00", "50"), ("F1_XY-AAA.csv", "2024-01-01 09:00", "50.5"),
             ("F1_XY-AAA.csv", "2024-01-01 10:00", "1e300"), ("F1_XY-AAA.csv", "2024-01-01 11:00", None),
             ("F1_XY-AAA.csv", "2024-01-02 08:00", "90"), ("F1_XY-AAA.csv", "2024-01-03 08:00", "90"), ("F1_XY-AAA.csv", "2024-01-03 09:00", "91")]
    again = [(name.replace("F1", "F2"), *rest) for name, *rest in lines]
    days = spark.createDataFrame([("XY-AAA", D(2024, 1, d), 1.0, 1.0, 0.0, mean) for d, mean in ((1, 1e300 / 3), (2, 90.0), (3, 90.5))], DAYS)
    scored = MO.predict(model, days)
    for delivered in (lines, lines + again, lines + lines[:2]):
        got = rows(SV.verdicts_on_one_reading(spark.createDataFrame(delivered, READINGS), scored, model))
        assert got == [("XY-AAA", D(2024, 1, 1), 1e300 / 3, 1.0, 3, 1, 1e300, 1e300)]
