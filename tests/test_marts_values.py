"""Marts, fleet figures and key checks on a handful of rows, with every expected value written out."""

import datetime as dt
from decimal import Decimal

import pytest

from echofleet.operators import anomaly, marts, quality, triage

DAY = dt.datetime(2025, 2, 1, 8)
LATER = dt.datetime(2025, 2, 2, 23, 59)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.fixture(scope="module")
def patients(spark):
    return spark.createDataFrame([(1, 50, "F", "high"), (2, 60, "M", "low"), (3, 70, "F", "low")], "patient_id long, age short, sex string, risk_category string")


@pytest.fixture(scope="module")
def exams(spark):
    rows = [(10, 1, "D1", "cardiac", DAY, Decimal("0.50"), "follow_up_required"), (11, 1, "D2", None, LATER, Decimal("1.00"), "normal"),
            (12, 2, "D1", "vascular", DAY, Decimal("0.25"), None), (13, 9, "D1", "cardiac", DAY, Decimal("0.75"), "normal")]
    return spark.createDataFrame(rows, "exam_id long, patient_id long, device_id string, exam_type string, exam_timestamp timestamp_ntz, "
                                       "image_quality_score decimal(4,2), outcome_label string")


@pytest.fixture(scope="module")
def telemetry(spark):
    rows = [("D1", 10.0, None, 1, 100), ("D1", 30.0, 50.0, None, 300), ("D1", None, 70.0, 4, None), ("D2", None, None, None, None)]
    return spark.createDataFrame(rows, "device_id string, cpu_utilization double, memory_utilization double, error_count int, uptime_seconds long")


@pytest.fixture(scope="module")
def scored(spark):
    """D1 has 1 of 4 readings flagged, D2 1 of 2 and D3 none of 1."""
    rows = [("D1", DAY, "f", 1, -9.0, 1), ("D1", LATER, "f", 2, -1.0, 0), ("D1", LATER, "f", 3, -1.0, 0), ("D1", dt.datetime(2025, 2, 3), "f", 4, 0.0, 0),
            ("D2", DAY, "f", 5, -8.0, 1), ("D2", LATER, "f", 6, -2.0, 0), ("D3", DAY, "f", 7, -1.0, 0)]
    return spark.createDataFrame([(*r, 1.0, 2.0, 3) for r in rows], "device_id string, timestamp timestamp_ntz, source_file string, line_no int, anomaly_score double, "
                                 "anomaly_flag int, cpu_utilization double, memory_utilization double, error_count int")


def test_modeling_dataset(exams, patients):
    assert _rows(marts.modeling_dataset(exams, patients)) == [
        (10, 1, 50, "F", "high", "D1", "cardiac", DAY, 0.5, "follow_up_required", 1),
        (11, 1, 50, "F", "high", "D2", None, LATER, 1.0, "normal", 0),
        (12, 2, 60, "M", "low", "D1", "vascular", DAY, 0.25, None, 0)]


def test_patient_features(exams, patients):
    assert _rows(marts.patient_features(patients, exams)) == [(1, 50, "F", "high", 2, 0.75, 1), (2, 60, "M", "low", 1, 0.25, 0), (3, 70, "F", "low", 0, None, 0)]


def test_device_figures(telemetry):
    assert _rows(marts.device_uptime_stats(telemetry)) == [("D1", 3, 20.0, 60.0, 5, 300), ("D2", 1, None, None, None, None)]
    assert _rows(marts.device_error_summary(telemetry)) == [("D1", 5, 20.0, 60.0), ("D2", None, None, None)]


def test_exam_figures(exams, patients):
    assert _rows(marts.exam_volume_by_day(exams)) == [(DAY.date(), 3), (LATER.date(), 1)]
    assert _rows(marts.class_distribution(exams)) == [("follow_up_required", 1, 1 / 3), ("normal", 2, 2 / 3)]
    assert _rows(marts.row_counts({"exams": exams, "patients": patients})) == [("exams", 4), ("patients", 3)]


def test_fleet_figures(scored):
    summary = anomaly.anomaly_summary(scored)
    assert [tuple(r) for r in anomaly.order_summary(summary).collect()] == [("D2", 2, 1, 50.0), ("D1", 4, 1, 25.0), ("D3", 1, 0, 0.0)]
    assert _rows(anomaly.fleet_kpis(scored)) == [(3, dt.date(2025, 2, 1), dt.date(2025, 2, 3), 200 / 7)]
    assert _rows(anomaly.run_metrics(scored, summary)) == [(2 / 7, -22 / 7, -9.0, 3, 50.0)]
    assert [r["line_no"] for r in anomaly.top_device_series(scored, summary).collect()] == [5, 6]
    assert [(r["rank"], r["line_no"]) for r in anomaly.most_anomalous(scored, 4).collect()] == [(1, 1), (2, 5), (3, 6), (4, 2)]
    assert {r["device_id"]: r["low_sample"] for r in triage.low_sample_flag(summary, 4).collect()} == {"D1": False, "D2": True, "D3": False}


def test_drilldown(scored):
    rows = anomaly.device_drilldown(scored, "D1", "2025-02-01", "2025-02-02").collect()
    assert [(r["line_no"], r["series"]) for r in rows] == [(3, "normal"), (2, "normal"), (1, "anomaly")]
    assert [r["line_no"] for r in anomaly.device_drilldown(scored, "D1", "2025-02-01", "2025-02-02", anomalies_only=True).collect()] == [1]


def test_key_checks(exams, patients):
    lines = exams.selectExpr("*", "'f' source_file", "1 line_no")
    assert _rows(quality.orphan_exams(lines, patients)) == [(13, 9, "f", 1)]
    assert _rows(quality.foreign_key_violations("exams", exams, "patient_id", patients, "patient_id")) == [("exams", "9", 1)]
    assert _rows(quality.duplicate_keys("exams", exams, "patient_id")) == [("exams", "1", 2)]
