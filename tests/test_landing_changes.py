"""Files that land later are never ignored, and small numbers worked out by hand."""

import pytest
from pyspark.sql import functions as F

from echofleet import schemas
from echofleet.functions.columns import pct_half_up
from echofleet.operators import marts, metrics
from echofleet.plans import batch, loading, reports


def _land(spark, folder, name, rows):
    spark.createDataFrame(rows, schemas.FEEDS[name]).coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")


def test_later_files_are_loaded_and_upserted(spark, scratch):
    first, second, late = (f"inbound/site_00{s}/patients_2025010{d}.csv" for s, d in ((1, 1), (1, 2), (2, 1)))
    for name in ("exam_feed", "telemetry_feed"):
        _land(spark, scratch, name, [])
    _land(spark, scratch, "patient_feed", [(1, 30, "F", "low", first, 2), (2, 40, "M", "high", second, 2)])
    assert loading.load_patient_feed(spark, scratch).count() == 2
    assert batch.upsert_dim_patients(spark, scratch).count() == 2
    assert reports.constraint_check(spark, scratch).count() == 2
    assert {r.file_date.day: r.patients_added for r in batch.daily_backfill_replay(spark, scratch).collect()} == {1: 1, 2: 1}
    # One of the new files is late for a date that was already applied.
    _land(spark, scratch, "patient_feed", [(3, 50, "F", "low", late, 2), (4, 60, "M", "medium", late, 3)])
    assert {r.patient_id for r in loading.load_patient_feed(spark, scratch).collect()} == {1, 2, 3, 4}
    assert {r.patient_id for r in batch.upsert_dim_patients(spark, scratch).collect()} == {1, 2, 3, 4}
    assert reports.constraint_check(spark, scratch).count() == 4
    assert {r.file_date.day: r.patients_added for r in batch.daily_backfill_replay(spark, scratch).collect()} == {1: 3, 2: 1}


def test_percentage_of_a_large_count_is_exact(spark):
    row = spark.range(1).select(pct_half_up(F.lit(150), F.lit(3_000_001)).alias("low"), pct_half_up(F.lit(1), F.lit(8)).alias("high")).first()
    assert (row.low, row.high) == (0.0, 12.5)


def test_ranged_roc_equals_the_single_window(spark, monkeypatch):
    scores = spark.range(1001).select((F.col("id") / 1000).alias("p"), (F.col("id") % 3 == 0).cast("int").alias("target"))
    spark.sparkContext.setCheckpointDir(spark.sparkContext.getCheckpointDir() or "/tmp/echofleet-roc")
    want = {r.threshold: (r.fpr, r.tpr) for r in metrics.roc_curve(scores).collect()}
    monkeypatch.setattr(metrics, "SINGLE_TASK_LIMIT", 10)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = {r.threshold: (r.fpr, r.tpr) for r in metrics.roc_curve(scores).collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert got.keys() == want.keys() and max(v[1] for v in got.values()) == 1.0
    assert all(got[k] == pytest.approx(want[k]) for k in want)


def test_errors_before_an_exam_by_hand(spark):
    at = "to_timestamp_ntz(ts) as"
    exams = spark.createDataFrame(
        [(1, "A", "2025-01-04 10:00:30", 4.5), (2, "A", "2025-01-04 10:00:00", 3.0), (3, "B", "2025-01-04 10:00:30", None),
         (4, None, "2025-01-04 10:00:30", 1.0)], "exam_id long, device_id string, ts string, image_quality_score double",
    ).selectExpr("exam_id", "device_id", f"{at} exam_timestamp", "image_quality_score")
    readings = spark.createDataFrame(
        [("A", "2025-01-01 10:00:29.999999", 100),  # just before the first exam's 72 hours
         ("A", "2025-01-01 10:00:30", 1), ("A", "2025-01-01 10:00:59", 2), ("A", "2025-01-02 00:00:00", 4),
         ("A", "2025-01-02 00:00:00", None), ("A", "2025-01-04 09:59:59", 8), ("A", "2025-01-04 10:00:00", 16),
         ("A", "2025-01-04 10:00:30", 1000),  # at the time of the exam itself
         ("a", "2025-01-03 00:00:00", 1000)], "device_id string, ts string, error_count int",
    ).selectExpr("device_id", f"{at} timestamp", "error_count")
    got = marts.errors_before_exam(exams, readings).collect()
    assert {r.exam_id: (r.readings_72h, r.errors_72h) for r in got} == {1: (6, 31), 2: (6, 115), 3: (0, 0), 4: (0, 0)}
