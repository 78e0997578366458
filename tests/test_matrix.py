import datetime as dt
import random

from fleetcast.operators.interruptions import unscheduled_interruptions
from fleetcast.operators.labels import days_to_next_unscheduled, label_horizon
from fleetcast.plans.matrix import build_features, training_matrix

D = dt.date
T = dt.datetime


def fname(reg, n=1):
    return f"AAABBB_20240101_0800_{n}_{reg}.csv"


# Made-up fleet for the test: readings, KPI rows and interruptions around the horizon's edges.
READINGS = [
    (fname("XY-AAA", 1), "2024-01-01 08:00:00", "10"),
    (fname("XY-AAA", 1), "2024-01-01 08:05:00", "20"),
    (fname("XY-AAA", 2), "2024-01-01 18:00:00", "60"),
    (fname("XY-AAA", 3), "2024-01-02 08:00:00", "30"),
    (fname("XY-AAA", 4), "2024-01-03 08:00:00", "abc"),
    (fname("XY-AAA", 5), "2024-01-04 08:00:00", "35"),
    (fname("XY-AAA", 6), "2024-01-09 08:00:00", "40"),
    (fname("XY-AAA", 7), "2024-01-10 08:00:00", "50"),
    (fname("XY-BBB", 1), "2024-01-01 08:00:00", "5"),
    (fname("XY-CCC", 1), "2024-01-01 08:00:00", "7"),
]
UTILIZATION = [
    ("XY-AAA", D(2024, 1, 1), 1.0, 1, 1),
    ("XY-AAA", D(2024, 1, 2), 2.0, 1, 1),
    ("XY-AAA", D(2024, 1, 2), 2.0, 1, 1),
    ("XY-AAA", D(2024, 1, 3), 3.0, 1, 1),
    ("XY-AAA", D(2024, 1, 9), 9.0, 1, 1),
    ("XY-AAA", D(2024, 1, 9), 9.5, 2, 1),
    ("XY-AAA", D(2024, 1, 10), 10.0, 1, 1),
    ("XY-AAA", D(2024, 1, 11), 11.0, 1, 1),
    ("XY-BBB", D(2024, 1, 1), 1.0, 1, 1),
    ("XY-CCC", D(2024, 1, 1), 1.0, 1, 1),
]
INTERRUPTIONS = [
    (1, "XY-AAA", T(2024, 1, 9, 6), "Safety", "3453"),
    (2, "XY-AAA", T(2024, 1, 9, 23), "Delay", "3453"),
    (3, "XY-AAA", T(2024, 1, 10), "Maintenance", "3453"),
    (4, "XY-AAA", T(2024, 1, 11), "AircraftOnGround", "2100"),
    (5, "XY-BBB", T(2024, 1, 2), "delay", "3453"),
    (6, "XY-CCC", None, "Delay", "3453"),
]


def frames(spark):
    readings = spark.createDataFrame(READINGS, "file_name string, date string, value string")
    util = spark.createDataFrame(
        UTILIZATION, "aircraftid string, timeid date, flighthours double, flightcycles int, "
                     "delayedminutes int")
    intr = spark.createDataFrame(
        INTERRUPTIONS, "interruption_id bigint, aircraftregistration string, "
                       "starttime timestamp_ntz, kind string, subsystem string")
    return readings, util, intr


def test_hand_sized_matrix(spark):
    readings, util, intr = frames(spark)
    got = sorted((r.aircraftid, r.timeid.day, r.flighthours, r.sensorvalue, r.maintenance)
                 for r in training_matrix(readings, util, intr).collect())
    assert got == [
        ("XY-AAA", 1, 1.0, 30.0, 0),    # mean over readings, not per file; gap 8
        ("XY-AAA", 2, 2.0, 30.0, 1),    # gap 7; identical KPI rows give one row
        ("XY-AAA", 3, 3.0, None, 1),    # unparsable value gives a NULL mean
        ("XY-AAA", 9, 9.0, 40.0, 1),    # gap 0; two different KPI rows both stay
        ("XY-AAA", 9, 9.5, 40.0, 1),
        ("XY-AAA", 10, 10.0, 50.0, 0),  # gap -1
        ("XY-CCC", 1, 1.0, 7.0, 0),     # a NULL start keeps the aircraft, labels nothing
    ]


def test_keep_event_free_adds_aircraft_without_events(spark):
    readings, util, intr = frames(spark)
    got = training_matrix(readings, util, intr, keep_event_free=True)
    bbb = [(r.timeid.day, r.maintenance) for r in got.where("aircraftid = 'XY-BBB'").collect()]
    assert bbb == [(1, 0)]
    assert got.count() == 8


def test_days_to_next(spark):
    readings, util, intr = frames(spark)
    f = build_features(readings, util)
    got = {(r.aircraftid, r.timeid.day): r.days_to_next
           for r in days_to_next_unscheduled(f, unscheduled_interruptions(intr)).collect()}
    assert got[("XY-AAA", 1)] == 8 and got[("XY-AAA", 9)] == 0
    assert got[("XY-AAA", 10)] is None and got[("XY-CCC", 1)] is None


def brute_force(features, events, horizon):
    by_aircraft = {}
    for a, start in events:
        by_aircraft.setdefault(a, []).append(start)
    out = set()
    for row in set(features):
        a, day = row[0], row[1]
        if a not in by_aircraft:
            continue
        hit = any(s is not None and 0 <= (s - day).days <= horizon for s in by_aircraft[a])
        out.add(row + (1 if hit else 0,))
    return sorted(out, key=repr)


def test_label_horizon_equals_pair_join(spark):
    for seed in (1, 2, 3):
        rng = random.Random(seed)
        feats = [(rng.choice("ABCD"), D(2024, 1, 1) + dt.timedelta(days=rng.randrange(40)),
                  float(rng.randrange(3))) for _ in range(120)]
        events = [(rng.choice("ABCE"),
                   None if rng.random() < 0.1
                   else D(2024, 1, 1) + dt.timedelta(days=rng.randrange(50)))
                  for _ in range(25)]
        horizon = rng.choice([0, 3, 7])
        fdf = spark.createDataFrame(feats, "aircraftid string, timeid date, flighthours double")
        for c in ("flightcycles", "delayedminutes", "sensorvalue"):
            fdf = fdf.withColumn(c, fdf.flighthours)
        edf = spark.createDataFrame(
            [(i, a, s) for i, (a, s) in enumerate(events)],
            "interruption_id bigint, aircraftregistration string, startday date")
        got = sorted(((r.aircraftid, r.timeid, r.flighthours, r.maintenance)
                      for r in label_horizon(fdf, edf, horizon).collect()), key=repr)
        want = [(a, d, f, m) for (a, d, f, m) in brute_force(feats, events, horizon)]
        assert got == sorted(want, key=repr)
