"""Anomaly runs are recorded once per fitted forest; the extract returns stored readings in order."""

import datetime as dt

from echofleet import schemas
from echofleet.plans import anomaly_jobs, model_jobs, reports
from echofleet.sources.warehouse import FACT_TELEMETRY, Warehouse

START = dt.datetime(2025, 1, 1)


def _readings(spark, first, n):
    rows = [(i, "D1", START + dt.timedelta(hours=i), float(i % 7), 10.0, 0, 1, None, "f.csv", i, START, START.date()) for i in range(first, first + n)]
    columns = ["telemetry_id", "device_id", "timestamp", "cpu_utilization", "memory_utilization", "error_count", "uptime_flag", "uptime_seconds",
               "source_file", "line_no", "loaded_at", "reading_date"]
    kinds = ["bigint", "string", "timestamp_ntz", "double", "double", "int", "int", "bigint", "string", "int", "timestamp_ntz", "date"]
    return spark.createDataFrame(rows, ", ".join(f"{c} {k}" for c, k in zip(columns, kinds)))


def test_each_new_forest_records_its_runs(spark, scratch):
    wh = Warehouse(spark, scratch)
    for readings, runs in ((_readings(spark, 0, 40), 3), (None, 3), (_readings(spark, 40, 5), 6)):
        if readings is not None:
            wh.append(FACT_TELEMETRY, readings)
        model_jobs.record_anomaly_runs(wh, anomaly_jobs)
        assert wh.read("experiment_runs").count() == runs


def test_telemetry_extract(spark, scratch):
    rows = [(d, START + dt.timedelta(hours=h), None if h else 120.0, 5.0, -1, 1, None, "f.csv", n)
            for n, (d, h) in enumerate([("b", 1), ("B", 2), ("b", 0), ("B", 1), (None, 1)])]
    spark.createDataFrame(rows, schemas.TELEMETRY_FEED).write.parquet(f"{scratch}/telemetry_feed.parquet")
    got = [tuple(r) for r in reports.telemetry_extract(spark, scratch).collect()]
    hour = lambda h: START + dt.timedelta(hours=h)
    assert got == [("B", hour(1), None, 5.0, 0, 1), ("B", hour(2), None, 5.0, 0, 1), ("b", hour(0), 100.0, 5.0, 0, 1), ("b", hour(1), None, 5.0, 0, 1)]
