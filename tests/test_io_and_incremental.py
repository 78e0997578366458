import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from fleetcast.functions.columns import local_time
from fleetcast import jobs
from fleetcast.plans import incremental as INC
from fleetcast.plans.matrix import training_matrix
from fleetcast.sources.matrix_csv import read_matrix_csv, write_matrix_csv

# Made-up sensor files for the test: two layouts, repeats, blanks and a header-only file.
FILES = {
    "AAABBB_20240101_0800_1_XY-AAA.csv": "date;value\n2024-01-01 08:00:00;10\n"
                                         "2024-01-01 08:05:00; 11 \n2024-01-01 08:05:00; 11 \n",
    "AAABBB_20240101_0900_2_XY-AAA.csv": "value;date\n12;2024-01-01 09:00:00\n;n/a\n",
    "AAABBB_20240102_0800_1_XY-BBB.csv": "date;value\n2024-01-02 08:00:00;ERR\n",
    "AAABBB_20240103_0800_1_XY-BBB.csv": "date;value\n",
}


def write_files(folder, files):
    os.makedirs(folder, exist_ok=True)
    for name, text in files.items():
        with open(os.path.join(folder, name), "w") as fh:
            fh.write(text)


def test_matrix_csv_round_trip(spark, scratch):
    rows = [(1, 0.1 + 0.2, 1.0, None, float("nan")), (0, 1e-300, 2.0, 3.0, 51.237)]
    df = spark.createDataFrame(rows, "maintenance int, flighthours double, flightcycles double, "
                                     "delayedminutes double, sensorvalue double")
    write_matrix_csv(df, f"{scratch}/export")
    back = sorted(tuple(r) for r in read_matrix_csv(spark, f"{scratch}/export").collect())
    assert back[0] == rows[1]
    assert back[1][:4] == rows[0][:4] and back[1][4] != back[1][4]


def test_matrix_csv_rejects_other_headers(spark, scratch):
    os.makedirs(f"{scratch}/bad")
    with open(f"{scratch}/bad/part-0.csv", "w") as fh:
        fh.write("label,flighthours,flightcycles,delayedminutes,sensorvalue\n1,1,1,1,1\n")
    with pytest.raises(Exception):
        read_matrix_csv(spark, f"{scratch}/bad").collect()


def test_each_month_of_the_history_is_given_its_own_lines_only(spark, scratch, monkeypatch):
    # Made-up readings of three files, the last of which was never delivered.
    names = ["F1_XY-AAA.csv", "F2_XY-AAA.csv", "F3_XY-AAA.csv"]
    readings = spark.createDataFrame([(n, "2024-01-01 10:00:00", "1") for n in names] * 2, "file_name string, date string, value string")
    files = spark.createDataFrame([(n, "date;value", dt.datetime(2024, 1 + i, 5)) for i, n in enumerate(names[:2])],
                                  "file_name string, header string, delivered_at timestamp_ntz")
    readings.write.parquet(f"{scratch}/sensor_readings.parquet")
    files.write.parquet(f"{scratch}/sensor_files.parquet")
    given, record = [], INC.record_deliveries

    def watched(spark, path, lines, delivered):
        given.append(sorted(r.file_name for r in lines.collect()))
        record(spark, path, lines, delivered)

    monkeypatch.setattr(INC, "record_deliveries", watched)
    assert sorted(r.readings for r in jobs.sensor_mean_history(spark, scratch).collect()) == [2, 4]
    assert given == [[names[0]] * 2, [names[1]] * 2]


def test_features_reduce_lines_before_they_are_joined(spark):
    landed = spark.sql("SELECT 'XY-AAA' aircraftid, DATE'2024-01-01' timeid, double(id) value FROM range(4)")
    kpis = spark.sql("SELECT 'XY-AAA' aircraftid, DATE'2024-01-01' timeid, 1D flighthours, 2D flightcycles, 3D delayedminutes")
    size = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)  # as for tables too large to send to every task
    try:
        found = INC.features_for_keys(landed, kpis, kpis.select("aircraftid", "timeid"))
        plan = found._jdf.queryExecution().optimizedPlan().toString()
        assert "avg(" in plan and plan.index("Join LeftSemi") < plan.index("avg(")
        assert [r.sensorvalue for r in found.collect()] == [1.5]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", size)


def test_landing_is_exactly_once_whatever_the_cuts(spark, scratch):
    names = [f"F{i}_XY-AAA.csv" for i in range(6)]
    readings = spark.createDataFrame(
        [(n, f"2024-01-0{i + 1} 10:00:00", str(i)) for i, n in enumerate(names)] * 2,
        "file_name string, date string, value string")
    files = spark.createDataFrame(
        [(n, dt.datetime(2024, 1, 1 + i)) for i, n in enumerate(names)],
        "file_name string, delivered_at timestamp_ntz")

    def run(cuts, tag):
        table, log = f"{scratch}/{tag}/t", f"{scratch}/{tag}/log"
        for day in cuts:
            end = dt.datetime(2024, 1, day)
            delivered = files.where(F.col("delivered_at") < local_time(end))
            INC.land_files(spark, delivered, readings, table, log, run=str(day))
        return sorted(tuple(r) for r in INC.read_landed(spark, table, log).collect())

    daily = run([2, 3, 4, 5, 6, 7, 8], "daily")
    coarse = run([4, 4, 8, 8], "coarse")
    assert daily == coarse and len(daily) == 12


def test_a_run_that_stopped_before_its_record_lands_nothing_twice(spark, scratch, monkeypatch):
    readings = spark.createDataFrame(
        [("F1_XY-AAA.csv", "2024-01-01 10:00:00", "1"), ("F2_XY-AAA.csv", "2024-01-02 10:00:00", "2")],
        "file_name string, date string, value string")
    files = readings.select("file_name")
    table, log = f"{scratch}/t", f"{scratch}/log"

    def landed():
        return sorted(r.value for r in INC.read_landed(spark, table, log).collect())

    with monkeypatch.context() as stop:
        # The stand-in log can't be written, so the run stops between its two writes.
        stop.setattr(INC, "landing_log", lambda *a: spark.createDataFrame([], INC.LOG_SCHEMA))
        with pytest.raises(Exception):
            INC.land_files(spark, files.where("file_name like 'F1%'"), readings, table, "nosuchscheme://log", run="1")
    assert landed() == []
    INC.land_files(spark, files, readings, table, log, run="2")
    assert landed() == [1.0, 2.0]
    INC.land_files(spark, files.where("file_name like 'F1%'"), readings, table, log, run="1")
    assert landed() == [1.0, 2.0]


def test_jdbc_ranges_need_bounds_and_a_partition_count(spark):
    from fleetcast.sources.jdbc import read_jdbc
    # Rejected before any connection is made; the URL is a placeholder for the test.
    with pytest.raises(ValueError, match="bounds"):
        read_jdbc(spark, "jdbc:placeholder://nowhere", "t", partition_column="timeid")
    with pytest.raises(ValueError, match="bounds"):
        read_jdbc(spark, "jdbc:placeholder://nowhere", "t", partition_column="timeid",
                  lower_bound=dt.date(2025, 1, 1), upper_bound=dt.date(2025, 12, 31))


def test_duplicate_files_compare_line_multisets(spark):
    from fleetcast.operators.readings import duplicate_sensor_files
    # Made-up files for the test.
    rows = [
        ("A_XY-AAA.csv", "d1", "1"), ("A_XY-AAA.csv", "d2", "2"),
        ("B_XY-AAA.csv", "d2", "2"), ("B_XY-AAA.csv", "d1", "1"),           # A reordered
        ("C_XY-AAA.csv", "d1", "1"), ("C_XY-AAA.csv", "d1", "1"),
        ("C_XY-AAA.csv", "d2", "2"),                                         # other counts
        ("D_XY-BBB.csv", None, "x"), ("E_XY-BBB.csv", "x", None),            # NULLs swapped
    ]
    df = spark.createDataFrame(rows, "file_name string, date string, value string")
    got = sorted(tuple(r) for r in duplicate_sensor_files(df).collect())
    assert got == [("A_XY-AAA.csv", "XY-AAA", "A_XY-AAA.csv", 2),
                   ("B_XY-AAA.csv", "XY-AAA", "A_XY-AAA.csv", 2)]
