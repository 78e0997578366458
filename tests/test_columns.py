import datetime as dt
import hashlib

from pyspark.sql import functions as F

from fleetcast.functions import columns as C


def one(spark, values, expr, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {typ}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_reading_day_accepts_only_real_days_at_start(spark):
    got = one(spark, ["2025-03-07 10:00:00", "2025-03-07T10:00:00", "2025-03-07",
                      "2025-03-07x", "2025-3-07", "2025-02-30", "2025-13-01", "00/00/0000",
                      "n/a", "", None, " 2025-03-07", "2025-03-07 junk"], C.reading_day)
    d = dt.date(2025, 3, 7)
    assert got == [d, d, d, None, None, None, None, None, None, None, None, None, d]


def test_reading_day_ignores_session_time_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
        assert one(spark, ["2024-01-01 23:59:59"], C.reading_day) == [dt.date(2024, 1, 1)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_reading_value_parses_numbers_and_keeps_nan(spark):
    got = one(spark, ["51.237", " 50.0 ", "NaN", "9999.0", "ERR", "#N/A", "--", "", "1,5e1",
                      None, "1d", "-2e3"], C.reading_value)
    assert got[0] == 51.237 and got[1] == 50.0 and got[2] != got[2] and got[3] == 9999.0
    assert got[4:11] == [None] * 7
    assert got[11] == -2000.0


def test_reading_time_is_local_and_strict(spark):
    got = one(spark, ["2025-03-07 10:00:05", "2025-03-07T10:00:05", "2025-03-07 10:00:60",
                      "2025-03-07", "2025-02-30 10:00:00"], C.reading_time)
    t = dt.datetime(2025, 3, 7, 10, 0, 5)
    assert got == [t, t, None, None, None]


def test_request_day_is_strict_year_month_day(spark):
    got = one(spark, ["2025-3-7", "2025-03-07", "07/03/2025", "2025-02-30", " 2025-03-07",
                      "2025-03-07 00:00:00", "", None], C.request_day)
    d = dt.date(2025, 3, 7)
    assert got == [d, d, None, None, None, None, None, None]


def test_key_bucket_matches_md5(spark):
    keys = [("QA-AAA", dt.date(2025, 3, 3)), ("QZ-HOT", dt.date(2025, 8, 31))]
    df = spark.createDataFrame(keys, "a string, d date")
    got = [r[0] for r in df.select(C.key_bucket("a", "d")).collect()]
    want = [int(hashlib.md5(f"{a}|{d:%Y-%m-%d}|1504010".encode()).hexdigest()[:8], 16) % 100
            for a, d in keys]
    assert got == want


def test_unscheduled_condition_is_exact(spark):
    df = spark.createDataFrame(
        [("Delay", "3453"), ("delay", "3453"), ("Delay ", "3453"), ("Safety", " 3453"),
         (None, "3453"), ("AircraftOnGround", None), ("Maintenance", "3453"),
         ("AircraftOnGround", "3453")], "kind string, subsystem string")
    got = [r[0] for r in df.select(C.unscheduled_condition()).collect()]
    assert got == [True, False, False, False, False, False, False, True]


def test_aircraft_from_file_name(spark):
    got = one(spark, ["QXSQAQ_20250303_0737_0_QA-AAG.csv"], C.aircraft_from_file_name)
    assert got == ["QA-AAG"]
