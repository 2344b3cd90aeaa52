"""Jobs over small landing folders built by the tests (made-up rows)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from echofleet import schemas
from echofleet.plans import batch, loading
from echofleet.sources.tables import TableStore
from echofleet.sources.warehouse import Warehouse
from echofleet.sources.writers import read_landed_csv

T0 = dt.datetime(2025, 1, 1)


def _land(spark, folder, tables):
    for name, rows in tables.items():
        spark.createDataFrame(rows, schemas.FEEDS[name]).coalesce(1).write.mode("overwrite").parquet(
            f"{folder}/{name}.parquet")


def _telemetry_rows(days=3, devices=3):
    rows = []
    for d in range(days):
        src = f"inbound/site_000/telemetry_202501{d + 2:02d}.csv"
        line = 2
        for dev in range(devices):
            for h in range(24):
                cpu = float("nan") if (h == 3 and dev == 0) else 20.0 + dev * 10 + (h % 5) + (60 if h == 13 else 0)
                rows.append((f"DEV-{dev:06d}", T0 + dt.timedelta(days=d, hours=h), cpu, 40.0, -1 if h == 7 else h % 2,
                             1, None, src, line))
                line += 1
    rows.append((None, T0, 1.0, 1.0, 0, 1, None, "inbound/site_000/telemetry_20250102.csv", 9999))
    return rows + rows[:30]  # the first file landed twice for these lines


PATIENTS = [(1, 130, "M", "low", "inbound/site_000/patients_20250101.csv", 2),
            (1, 40, "M", "low", "inbound/site_000/patients_20250101.csv", 3),
            (1, 41, "M", "low", "inbound/site_000/patients_20250102.csv", 2),
            (2, 55, "F", "high", "inbound/site_000/patients_20250102.csv", 3),
            (3, None, "F", "low", "inbound/site_000/patients_20250102.csv", 4)]
EXAMS = [(10, 1, "DEV-000000", "cardiac", T0 + dt.timedelta(days=1), 0.5, "normal",
          "inbound/site_000/ultrasound_exams_20250102.csv", 2),
         (10, 1, "DEV-000000", "cardiac", T0 + dt.timedelta(days=1), 0.9, "follow_up_required",
          "inbound/site_000/ultrasound_exams_20250103.csv", 2),
         (11, 2, "DEV-000001", "vascular", T0 + dt.timedelta(days=2), 1.5, "normal",
          "inbound/site_000/ultrasound_exams_20250103.csv", 3),
         (12, 9, "DEV-000002", "Cardiac", T0 + dt.timedelta(days=2), 0.7, None,
          "inbound/site_000/ultrasound_exams_20250103.csv", 4)]


@pytest.fixture()
def landing(spark, scratch):
    folder = f"{scratch}/landing"
    _land(spark, folder, {"patient_feed": PATIENTS, "exam_feed": EXAMS, "telemetry_feed": _telemetry_rows()})
    return folder


def test_table_versions(spark, scratch):
    store = TableStore(spark, f"{scratch}/store")
    a = spark.createDataFrame([(1,), (2,)], "x int")
    store.append("t", a)
    v = store.append("t", a.limit(0))
    assert v.number == 1 and store.read("t").count() == 2
    store.replace("t", a.limit(1))
    assert store.version("t").number == 2 and store.read("t").count() == 1


def test_loads_are_idempotent(spark, scratch, landing):
    wh = Warehouse(spark, f"{scratch}/wh")
    run = loading.LoadRun()
    loading.load_patients(wh, loading.read_feed(spark, landing, "patient_feed"), run)
    loading.load_exams(wh, loading.read_feed(spark, landing, "exam_feed"), run)
    n = loading.load_telemetry(wh, loading.read_feed(spark, landing, "telemetry_feed"), run)
    assert {r["patient_id"]: r["age"] for r in wh.patients().collect()} == {1: 40, 2: 55}
    assert {r["exam_id"]: float(r["image_quality_score"]) for r in wh.exams().collect()} == {10: 0.5, 12: 0.7}
    assert n == 3 * 3 * 24
    tel = wh.telemetry()
    assert tel.select("telemetry_id").distinct().count() == n
    assert tel.filter(F.col("cpu_utilization").isNull()).count() == 3
    assert tel.filter("error_count < 0").count() == 0
    rerun = loading.LoadRun()
    assert loading.load_patients(wh, loading.read_feed(spark, landing, "patient_feed"), rerun) == 0
    assert loading.load_telemetry(wh, loading.read_feed(spark, landing, "telemetry_feed"), rerun) == 0
    assert rerun.counts["telemetry"]["extracted"] == 3 * 3 * 24 + 1 + 30
    with pytest.raises(RuntimeError):
        loading.load_exams(wh, loading.read_feed(spark, landing, "exam_feed"), loading.LoadRun())
    assert wh.read("quarantine_patients").count() == 2


def test_upserts_latest_wins(spark, landing):
    assert {r["patient_id"]: r["age"] for r in batch.upsert_dim_patients(spark, landing).collect()} == {1: 41, 2: 55}
    exams = {r["exam_id"]: r["outcome_label"] for r in batch.upsert_fact_exams(spark, landing, days_per_step=1).collect()}
    assert exams == {10: "follow_up_required", 12: None}
    again = {r["exam_id"]: r["outcome_label"] for r in batch.upsert_fact_exams(spark, landing).collect()}
    assert again == exams


def test_backfill_resumes(spark, scratch, landing):
    wh = Warehouse(spark, f"{scratch}/bf")
    partial = batch.replay(spark, landing, wh, days_per_step=1, stop_after_steps=2)
    assert partial.count() == 2
    full = batch.replay(spark, landing, wh, days_per_step=1)
    totals = full.agg(*[F.sum(c).alias(c) for c in ("patients_added", "exams_added", "telemetry_added")]).first()
    assert tuple(totals) == (2, 2, 3 * 3 * 24)
    assert {r["patient_id"]: r["age"] for r in wh.patients().collect()} == {1: 40, 2: 55}


def test_csv_binds_by_name(spark, scratch):
    folder = f"{scratch}/csv"
    import os
    os.makedirs(f"{folder}/a")
    os.makedirs(f"{folder}/b")
    with open(f"{folder}/a/t1.csv", "w") as f:
        f.write("line_no,device_id,timestamp,cpu_utilization,memory_utilization,error_count,uptime_flag,"
                "uptime_seconds,source_file\n2, DEV-1 ,2025-01-01T00:00:00.000001,NaN,NA,3,1,,x.csv\n")
    with open(f"{folder}/b/t2.csv", "w") as f:
        f.write("device_id,timestamp,cpu_utilization,memory_utilization,error_count,uptime_flag,uptime_seconds,"
                "source_file,line_no\nDEV-2,2025-01-01T01:00:00,5.5,null,0,0,7,y.csv,2\n")
    rows = {r["line_no"]: r for r in read_landed_csv(spark, folder, schemas.TELEMETRY_FEED).collect()}
    assert rows[2]["device_id"] in (" DEV-1 ", "DEV-2")
    got = sorted((r["device_id"], r["cpu_utilization"], r["memory_utilization"], r["uptime_seconds"])
                 for r in read_landed_csv(spark, folder, schemas.TELEMETRY_FEED).collect())
    assert got == [(" DEV-1 ", None, None, None), ("DEV-2", 5.5, None, 7)]
    # The places of a file's columns are looked up once, not for every row.
    plan = read_landed_csv(spark, folder, schemas.TELEMETRY_FEED)._jdf.queryExecution().optimizedPlan().toString()
    assert "array_position" not in plan
    with open(f"{folder}/b/t3.csv", "w") as f:
        f.write("device_id,timestamp,extra\nDEV-3,2025-01-01T00:00:00,1\n")
    with pytest.raises(ValueError):
        read_landed_csv(spark, folder, schemas.TELEMETRY_FEED)
    with pytest.raises(FileNotFoundError):
        read_landed_csv(spark, f"{scratch}/missing", schemas.TELEMETRY_FEED)


def test_fact_filters_prune_dates_and_push_device(spark, scratch, landing):
    wh = Warehouse(spark, f"{scratch}/prune")
    loading.load_telemetry(wh, loading.read_feed(spark, landing, "telemetry_feed"), loading.LoadRun())
    q = wh.telemetry_stored().filter((F.col("device_id") == "DEV-000001")
                                     & F.col("reading_date").between(dt.date(2025, 1, 2), dt.date(2025, 1, 2)))
    plan = q._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(reading_date" in plan
    assert "PushedFilters: [IsNotNull(device_id), EqualTo(device_id,DEV-000001)]" in plan
    assert q.count() == 24


def test_clustered_write_round_trip(spark, scratch, landing):
    wh = Warehouse(spark, f"{scratch}/clustered")
    loading.load_telemetry(wh, loading.read_feed(spark, landing, "telemetry_feed"), loading.LoadRun())
    batch.write_clustered_telemetry(wh.telemetry(), f"{scratch}/clustered_out")
    back = spark.read.parquet(f"{scratch}/clustered_out").select(*wh.telemetry().columns)
    assert back.exceptAll(wh.telemetry()).count() == 0 and back.count() == wh.telemetry().count()


def test_describe_and_hourly_rollup(spark):
    from echofleet.operators import marts

    df = spark.createDataFrame([(1, 30, "M", 0.5), (2, 40, "F", None), (3, 50, "M", 0.7)],
                               "exam_id long, age int, sex string, image_quality_score double")
    rows = {r["column_name"]: r for r in marts.describe_all(df).collect()}
    assert rows["age"]["p50"] == 40.0 and rows["age"]["std"] == 10.0 and rows["age"]["data_type"] == "int"
    assert rows["image_quality_score"]["count"] == 2 and abs(rows["image_quality_score"]["p25"] - 0.55) < 1e-12
    assert (rows["sex"]["distinct"], rows["sex"]["top"], rows["sex"]["freq"]) == (2, "M", 2)
    tel = spark.createDataFrame(
        [("D", T0 + dt.timedelta(minutes=m), 10.0 * m, 1.0, 1, 0 if m == 59 else 1) for m in (0, 30, 59, 60)],
        "device_id string, timestamp timestamp_ntz, cpu_utilization double, memory_utilization double, "
        "error_count int, uptime_flag int")
    hours = {r["hour_start"]: r for r in marts.device_hourly_rollup(tel).collect()}
    h0 = hours[T0]
    assert (h0["readings"], h0["total_errors"], h0["down_readings"]) == (3, 3, 1)
    assert abs(h0["avg_cpu_usage"] - (0 + 300 + 590) / 3) < 1e-9 and hours[T0 + dt.timedelta(hours=1)]["readings"] == 1


def test_a_load_moves_each_reading_once(spark, tmp_path, monkeypatch):
    """Copies of a line are dropped in the shuffle that orders the stored table, also across parts of the feed."""
    wh, plans = Warehouse(spark, str(tmp_path)), {}
    write = wh._write_segment

    def seen(name, df, *rest):
        plans[name] = df._jdf.queryExecution().executedPlan().toString()
        return write(name, df, *rest)

    monkeypatch.setattr(wh, "_write_segment", seen)
    feed = spark.createDataFrame(_telemetry_rows(), schemas.TELEMETRY_FEED).repartition(7)
    run = loading.LoadRun()
    assert loading.load_telemetry(wh, feed, run) == wh.telemetry().select(*schemas.LINE_KEY).distinct().count() == 216
    assert run.counts["telemetry"] == {"extracted": 247, "validated": 216, "loaded": 216}
    moves = plans["fact_telemetry"].split("Exchange rangepartitioning")
    assert len(moves) == 2 and "Exchange" not in moves[0]
    assert loading.load_telemetry(wh, feed, run) == 0
    assert run.counts["telemetry"] == {"extracted": 247, "validated": 216, "loaded": 0}
