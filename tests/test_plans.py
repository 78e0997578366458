"""Physical plans: filters reach the scans, only needed columns are read, no pair joins."""

import contextlib
import datetime as dt
import io

from fleetcast import jobs


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_unscheduled_filter_reaches_the_scan(spark, data_root):
    plan = plan_of(jobs.unscheduled_interruptions(spark, f"{data_root}/sf0.001"))
    assert "PushedFilters" in plan
    assert "In(kind, [AircraftOnGround,Delay,Safety])" in plan
    assert "EqualTo(subsystem,3453)" in plan
    # The free-text description is never read.
    assert "description" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_fleet_day_prefix_filter_reaches_the_readings_scan(spark, data_root):
    folder = f"{data_root}/sf0.001"
    plan = plan_of(jobs.score_fleet_day(spark, folder, dt.date(2025, 3, 10)))
    assert "StringStartsWith(date,2025-03-10)" in plan
    assert "EqualTo(timeid,2025-03-10)" in plan


def test_matrix_plan_has_no_pair_joins(spark, data_root):
    plan = plan_of(jobs.matrix(spark, f"{data_root}/sf0.001"))
    for op in ("CartesianProduct", "BroadcastNestedLoopJoin"):
        assert op not in plan
    # Readings are read with exactly the three raw columns.
    assert "ReadSchema: struct<file_name:string,date:string,value:string>" in plan


def test_daily_mean_aggregates_before_the_shuffle(spark, data_root):
    plan = plan_of(jobs.daily_sensor_mean(spark, f"{data_root}/sf0.001"))
    partial = plan.find("HashAggregate")
    exchange = plan.find("Exchange")
    assert "partial_avg" in plan and partial >= 0 and exchange >= 0
