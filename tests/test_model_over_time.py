"""Back-tests, alerts, audits and drift on small cases worked out by hand. All rows are made up."""

import datetime as dt

from pyspark.sql import functions as F

from fleetcast.operators import monitoring as MON
from fleetcast.plans import backtest as B
from fleetcast.plans import model as MO
from fleetcast.plans import scoring as S
from tests.test_model_and_scoring import planted_matrix

D, T = dt.date, dt.datetime
EVENTS = "interruption_id long, aircraftregistration string, startday date"
SCORED = "aircraftid string, timeid date, prediction double"


def days(*numbers, aircraft="A", value=1.0):
    return [(aircraft, D(2024, 1, 1) + dt.timedelta(days=n), value) for n in numbers]


def test_each_state_of_a_mean_is_kept(spark):
    readings = spark.createDataFrame(
        [("F1_XY-AAA.csv", "2024-01-01 08:00:00", "10"), ("F1_XY-AAA.csv", "2024-01-01 09:00:00", None),
         ("F2_XY-AAA.csv", "2024-01-01 10:00:00", "20"), ("F3_XY-AAA.csv", "2024-01-01 11:00:00", "60"),
         ("F4_XY-AAA.csv", "2024-01-02 11:00:00", "ERR"), ("F9_XY-AAA.csv", "2024-01-01 11:00:00", "7")],
        "file_name string, date string, value string")
    files = spark.createDataFrame([("F1_XY-AAA.csv", T(2024, 1, 2)), ("F2_XY-AAA.csv", T(2024, 1, 9)),
                                   ("F3_XY-AAA.csv", T(2024, 1, 9)), ("F4_XY-AAA.csv", T(2024, 1, 3))],
                                  "file_name string, delivered_at timestamp_ntz")
    got = sorted(tuple(r)[1:] for r in B.sensor_mean_history(readings, files).collect())
    assert got == [(D(2024, 1, 1), T(2024, 1, 2), T(2024, 1, 9), 2, 10.0), (D(2024, 1, 1), T(2024, 1, 9), None, 4, 30.0),
                   (D(2024, 1, 2), T(2024, 1, 3), None, 1, None)]


def known_rows(spark, late_report, late_file):
    """What was known on 1 February and 1 March, with a report and a file that came on the given days."""
    history = spark.createDataFrame(
        [("A", D(2024, 1, 5), T(2024, 1, 6), late_file, 10.0), ("A", D(2024, 1, 5), late_file, None, 99.0),
         ("A", D(2024, 1, 24), T(2024, 1, 25), None, 5.0), ("A", D(2024, 1, 25), T(2024, 1, 26), None, 5.0),
         ("B", D(2024, 1, 5), T(2024, 1, 6), None, 7.0)],
        "aircraftid string, timeid date, known_from timestamp_ntz, known_until timestamp_ntz, sensorvalue double")
    kpis = spark.createDataFrame([(a, D(2024, 1, d), 1.0, 1, 1) for a in "AB" for d in (5, 24, 25)],
                                 "aircraftid string, timeid date, flighthours double, flightcycles int, delayedminutes int")
    log = spark.createDataFrame([(1, "A", T(2024, 1, 12), "Delay", "3453", T(2024, 1, 13)),
                                 (2, "B", T(2024, 1, 5), "Safety", "3453", late_report)],
                                "interruption_id long, aircraftregistration string, starttime timestamp_ntz, kind string, "
                                "subsystem string, reported_at timestamp_ntz")
    rows = B.known_matrices(history, kpis, log, ["2024-02-01", "2024-03-01"]).collect()
    return {m: sorted((r.aircraftid, r.timeid.day, r.sensorvalue, r.maintenance) for r in rows if r.month == m)
            for m in (D(2024, 2, 1), D(2024, 3, 1))}


def test_what_arrives_after_a_month_began_does_not_change_its_training_rows(spark):
    late = known_rows(spark, T(2024, 2, 1, 0, 0, 1), T(2024, 2, 2))
    later = known_rows(spark, T(2024, 3, 2), T(2024, 3, 2))
    # The 25th is left out: its horizon ends on 1 February.
    assert late[D(2024, 2, 1)] == later[D(2024, 2, 1)] == [("A", 5, 10.0, 1), ("A", 24, 5.0, 0)]
    assert late[D(2024, 3, 1)] == [("A", 5, 99.0, 1), ("A", 24, 5.0, 0), ("A", 25, 5.0, 0), ("B", 5, 7.0, 1)]
    assert later[D(2024, 3, 1)] == [("A", 5, 10.0, 1), ("A", 24, 5.0, 0), ("A", 25, 5.0, 0)]


def test_backtest_uses_each_months_own_model(spark):
    matrix = planted_matrix(spark, 900)
    february = matrix.where("timeid < '2024-01-20'").withColumn("month", F.lit("2024-02-01").cast("date"))
    january = matrix.where("maintenance = 1").limit(5).withColumn("month", F.lit("2024-01-01").cast("date"))
    models = B.MonthlyModels(february.unionByName(january).checkpoint(), ["2024-01-01", "2024-02-01", "2024-03-01"])
    got = {r.month: r for r in B.backtest(models, matrix).collect()}
    assert set(got) == {D(2024, 1, 1), D(2024, 2, 1)}
    one, two = got[D(2024, 1, 1)], got[D(2024, 2, 1)]
    # January knew only positives, so it predicts them everywhere; February learned the rule.
    assert one.n_train == 5 and one.fn == one.tn == 0 and one.tp == one.positives and one.recall_pos == 1.0
    assert two.fp == two.fn == 0 and two.tp + two.tn == two.n_test > 0
    assert B.backtest(B.MonthlyModels(february.limit(0), []), matrix).count() == 0


def test_warnings_count_from_a_week_before_the_event(spark):
    scored = spark.createDataFrame(days(0, 9) + days(3, 5, 20, value=0.0), SCORED)
    events = spark.createDataFrame([(1, "A", D(2024, 1, 8)), (2, "A", D(2024, 1, 8)), (3, "A", D(2024, 1, 9)),
                                    (4, "a", D(2024, 1, 8)), (5, "A", None)], EVENTS)
    got = {r.interruption_id: tuple(r)[3:] for r in B.warning_lead_time(events, scored).collect()}
    assert got == {1: (3, 1, D(2024, 1, 1), 7, "warned"), 2: (3, 1, D(2024, 1, 1), 7, "warned"),
                   3: (2, 0, None, None, "missed"), 4: (0, 0, None, None, "not_scored")}


def test_depth_is_chosen_on_unseen_aircraft(spark, scratch):
    matrix = planted_matrix(spark)
    got = B.tune_tree_depth(spark, matrix, f"{scratch}/all", depths=(1, 3)).orderBy("depth").collect()
    assert [r.rows for r in got] == [300, 300] and all(r.tp + r.fp + r.fn + r.tn == 300 for r in got)
    assert [r.accuracy for r in got] == [1.0, 1.0] and [r.chosen for r in got] == [True, False]
    assert MO.load_model(f"{scratch}/all/model").stages[2].depth == 1
    assert B.tune_tree_depth(spark, matrix.where("aircraftid = 'A00001'"), f"{scratch}/one").count() == 0


def test_alerts_end_after_a_week_without_flags(spark):
    scored = spark.createDataFrame(days(0, 7, 15) + days(3, value=0.0) + days(1, aircraft="B"), SCORED)
    events = spark.createDataFrame([(1, "A", D(2024, 1, 15)), (2, "A", D(2024, 1, 24)), (3, "b", D(2024, 1, 3))], EVENTS)
    got = sorted(tuple(r) for r in MON.maintenance_alerts(scored, events).collect())
    # Days 0 and 7 are one alert, day 15 comes 8 days later. The event of the 24th is 8 days after the 16th.
    assert got == [("A", D(2024, 1, 1), D(2024, 1, 8), 2, D(2024, 1, 15), 14), ("A", D(2024, 1, 16), D(2024, 1, 16), 1, None, None),
                   ("B", D(2024, 1, 2), D(2024, 1, 2), 1, None, None)]


def test_verdicts_settle_as_reports_come_in(spark):
    verdicts = spark.createDataFrame([(k, "A", D(2024, 1, k), T(2024, 1, k, 12), float(k % 2)) for k in (1, 8, 9, 20)],
                                     "request_id long, aircraftid string, timeid date, requested_at timestamp_ntz, prediction double")
    log = spark.createDataFrame([(1, "A", T(2024, 1, 8), "Delay", "3453", T(2024, 1, 18))],
                                "interruption_id long, aircraftregistration string, starttime timestamp_ntz, kind string, "
                                "subsystem string, reported_at timestamp_ntz")
    at = lambda day: {r.request_id: (r.outcome, r.correct) for r in MON.audit_verdicts(verdicts, log, T(2024, 1, day)).collect()}
    assert at(16) == {1: ("uneventful", False), 8: ("uneventful", True), 9: ("open", None)}
    assert at(18) == {1: ("interrupted", True), 8: ("interrupted", False), 9: ("uneventful", False)}


def test_signal_is_measured_from_each_aircrafts_own_level(spark):
    events = spark.createDataFrame([(1, "A", D(2024, 2, 1)), (2, "B", D(2024, 2, 1))], EVENTS)

    def signal(shift, name):
        rows = days(0, value=1.0) + days(1, value=3.0) + days(30, value=5.0) + days(31, value=9.0) \
            + days(0, 1, aircraft="B", value=shift) + days(31, aircraft="B", value=shift - 1) + days(31, aircraft="C")
        daily = spark.createDataFrame(rows, "aircraftid string, timeid date, sensorvalue double")
        found = MON.signal_before_interruption(daily, events, f"{spark.conf.get('spark.checkpoint.dir')}/{name}")
        return [tuple(r) for r in found.orderBy("days_before").collect()]

    got = signal(50.0, "signal-1")
    assert got[0] == (0, 2, 2, 3.0, 0.5) and got[1] == (1, 1, 1, 3.0, 1.0) and got[14] == (14, 0, 0, None, None)
    assert signal(70.0, "signal-2") == got


def test_drift_is_the_greatest_gap_between_distributions(spark, scratch):
    rows = [("A", D(2024, m, d), float(hours), 1.0, 0.0, 1.0 * m)
            for m, d, hours in [(1, 1, 1), (1, 2, 2), (1, 3, 2), (1, 4, 3), (2, 1, 2), (2, 2, 3), (3, 1, 9)]]
    table = spark.createDataFrame(rows, "aircraftid string, timeid date, flighthours double, flightcycles double, "
                                        "delayedminutes double, sensorvalue double")
    got = {(r.month.month, r.feature): (r.rows, r.rows_before, r.distance) for r in MON.feature_drift(table, f"{scratch}/a").collect()}
    assert len(got) == 8 and got[2, "flighthours"] == (2, 4, 0.25) and got[3, "flighthours"] == (1, 6, 1.0)
    assert got[2, "flightcycles"] == (2, 4, 0.0) and got[3, "sensorvalue"] == (1, 6, 1.0)
    assert MON.feature_drift(table.limit(0), f"{scratch}/b").count() == 0


def test_an_empty_matrix_gives_empty_metrics(spark, scratch):
    out = MO.train_and_evaluate(planted_matrix(spark).limit(0), f"{scratch}/model").first()
    assert out.n_train == out.n_test == out.tp == 0 and out.accuracy is None


def test_requests_for_the_year_zero_are_answered(spark):
    readings = spark.createDataFrame([("F1_XY-AAA.csv", "2024-01-01 08:00:00", "10")], "file_name string, date string, value string")
    kpis = spark.createDataFrame([("XY-AAA", D(2024, 1, 1), 1.0, 1, 1)],
                                 "aircraftid string, timeid date, flighthours double, flightcycles int, delayedminutes int")
    asked = spark.createDataFrame([(1, "XY-AAA", "0000-01-01", T(2024, 2, 1)), (2, "XY-AAA", "2024-01-01", T(2024, 2, 1))],
                                  "request_id long, aircraftid string, day string, requested_at timestamp_ntz")
    got = {r.request_id: r.status for r in S.request_status(asked, readings, kpis).select("request_id", "status").collect()}
    assert got == {1: "no_sensor_data", 2: "scored"}
    assert S.readings_for_requests(readings, asked).count() == 1 and S.request_status_summary(asked, readings, kpis).count() == 2
