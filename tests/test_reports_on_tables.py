"""Reports over the sf0.001 tables and the odd tables (nulls, repeats, repeated keys), compared
with the DuckDB SQL that states each result."""

import math

import pytest

from fleetcast import jobs
from fleetcast.operators import readings as R
from tests.conftest import duck_for


def norm(v):
    if v is None:
        return ("null",)
    if isinstance(v, float):
        return ("nan",) if math.isnan(v) else ("num", v)
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, int):
        return ("num", float(v))
    return ("text", str(v))


def same(a, b):
    if a[0] == "num" and b[0] == "num":
        return math.isclose(a[1], b[1], rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def sort_key(row):
    return tuple((t[0], round(t[1], 4)) if t[0] == "num" else t for t in row)


def test_quantiles_within_rank_error(spark, data_root):
    folder = f"{data_root}/sf0.01"
    got = {r.aircraftid: r for r in jobs.sensor_value_quantiles(spark, folder).collect()}
    con = duck_for(folder)
    values = con.execute(f"""
        SELECT aircraftid, list_sort(list(value)) FROM ({R.NORMALIZED_READINGS_SQL}) r
        WHERE value IS NOT NULL AND NOT isnan(value) GROUP BY aircraftid""").fetchall()
    for aircraft, vals in values:
        n = len(vals)
        row = got[aircraft]
        assert row.readings == n
        for q, v in ((0.5, row.p50), (0.95, row.p95), (0.99, row.p99)):
            lo = sum(1 for x in vals if x < v)
            hi = sum(1 for x in vals if x <= v)
            assert v in vals and lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_active_aircraft_within_five_percent(spark, data_root):
    folder = f"{data_root}/sf0.01"
    got = {r.month: r for r in jobs.approx_active_aircraft_by_month(spark, folder).collect()}
    want = duck_for(folder).execute(f"""
        SELECT CAST(date_trunc('month', timeid) AS DATE), COUNT(*), COUNT(DISTINCT aircraftid),
               COUNT(DISTINCT (aircraftid, timeid))
        FROM ({R.NORMALIZED_READINGS_SQL}) r WHERE timeid IS NOT NULL GROUP BY 1""").fetchall()
    assert len(got) == len(want)
    for month, lines, aircraft, days in want:
        row = got[month]
        assert row.lines == lines
        assert abs(row.aircraft - aircraft) <= 0.05 * aircraft
        assert abs(row.aircraft_days - days) <= 0.05 * days


def test_random_split_is_complete_and_near_70_percent(spark, data_root):
    df = jobs.random_split(spark, f"{data_root}/sf0.01")
    n = df.count()
    train = df.where("split = 'train'").count()
    assert df.where("split in ('train', 'test')").count() == n
    assert abs(train / n - 0.7) <= 4 * math.sqrt(0.21 / n)


def test_matrix_as_of_is_the_same_in_every_session_time_zone(spark, data_root):
    folder = f"{data_root}/sf0.01"

    def rows():
        out = jobs.matrix_as_of(spark, folder).collect()
        return sorted((tuple(norm(v) for v in r) for r in out), key=sort_key)

    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        base = rows()
        for other in ("Pacific/Kiritimati", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", other)
            got = rows()
            assert len(got) == len(base)
            assert all(all(same(a, b) for a, b in zip(x, y)) for x, y in zip(got, base))
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_weekly_verdicts_add_up_to_the_scored_days(spark, data_root):
    from pyspark.sql import functions as F
    folder = f"{data_root}/sf0.001"
    weekly = jobs.verdicts_by_aircraft_week(spark, folder)
    days = jobs.score_all_days(spark, folder)
    total = weekly.agg(F.sum("scored_days").alias("d"), F.sum("flagged_days").alias("f")).first()
    assert total.d == days.count()
    assert total.f == days.where("prediction = 1").count()
    assert weekly.where(F.dayofweek("week") != 2).count() == 0


def test_fleet_day_equals_all_days_on_that_day(spark, data_root):
    import datetime as dt
    folder = f"{data_root}/sf0.001"
    all_days = jobs.score_all_days(spark, folder)
    day = all_days.agg({"timeid": "max"}).first()[0]
    got = sorted(tuple(norm(v) for v in r)
                 for r in jobs.score_fleet_day(spark, folder, day).collect())
    want = sorted(tuple(norm(v) for v in r)
                  for r in all_days.where(all_days.timeid == day).collect())
    assert got == want and len(got) > 0 and isinstance(day, dt.date)


def test_train_evaluate_counts_add_up(spark, data_root):
    folder = f"{data_root}/sf0.001"
    out = jobs.train_evaluate(spark, folder).first()
    rows = jobs.matrix(spark, folder).count()
    assert out.n_train + out.n_test + out.n_skipped == rows
    assert out.tp + out.fp + out.fn + out.tn == out.n_test
    assert out.test_error is None or math.isclose(out.test_error, 1 - out.accuracy)
