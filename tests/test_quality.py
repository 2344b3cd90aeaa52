"""Audit operators on small hand-made rows (made-up values, some deliberately invalid)."""

import datetime as dt

from echofleet import schemas
from echofleet.operators import quality

T0 = dt.datetime(2025, 1, 1)


def test_request_violations_in_field_order(spark):
    rows = [(1, T0, 52, "F", "high", "DEV-000003", "cardiac", 0.78),
            (2, T0, 121, "f", "HIGH", "", "Cardiac", float("nan")),
            (2, T0, 121, "f", "HIGH", "", "Cardiac", float("nan")),
            (3, T0, None, None, None, None, None, None),
            (4, T0, 0, "M", "low", "anything", "vascular", 1.0)]
    got = {r["request_id"]: (r["valid"], r["violations"])
           for r in quality.validate_requests(spark.createDataFrame(rows, schemas.SCORE_REQUESTS)).collect()}
    assert got[1] == (True, []) and got[4] == (True, [])
    assert got[2] == (False, ["age", "sex", "risk_category", "exam_type", "image_quality_score"])
    assert got[3] == (False, quality.REQUEST_FIELDS)
    assert len(got) == 4


def test_constraint_rules(spark):
    rows = [(1, 130, "Female", "critical-risk", "f.csv", 2), (None, 40000, "M", "low", "f.csv", 3)]
    out = {r["line_no"]: r for r in quality.constraint_check(
        "patient_feed", spark.createDataFrame(rows, schemas.PATIENT_FEED)).collect()}
    assert out[2]["violations"] == ["max_length:sex", "max_length:risk_category"] and not out[2]["accepted"]
    assert out[3]["violations"] == ["not_null:patient_id", "range:age"]


def test_null_audit_counts_nan_not_empty(spark):
    rows = [("", T0, float("nan"), 1.0, 0, 1, None, "f.csv", 2), ("D", T0, 1.0, 1.0, 0, 1, 5, "f.csv", 3)]
    df = spark.createDataFrame(rows, schemas.TELEMETRY_FEED)
    audit = quality.null_audit("telemetry_feed", df).collect()
    assert [(r["line_no"], r["null_columns"]) for r in audit] == [(2, ["cpu_utilization", "uptime_seconds"])]
    counts = {r["column_name"]: (r["null_count"], r["row_count"]) for r in quality.null_counts("t", df).collect()}
    assert counts["device_id"] == (0, 2) and counts["cpu_utilization"] == (1, 2) and counts["line_no"] == (0, 2)


def test_orphans_and_foreign_keys(spark):
    exams = spark.createDataFrame([(1, None, "DEV-1", "f.csv", 2), (2, 9, "dev-1", "f.csv", 3), (3, 5, "DEV-1", "f.csv", 4)],
                                  "exam_id long, patient_id long, device_id string, source_file string, line_no int")
    patients = spark.createDataFrame([(5,)], "patient_id long")
    devices = spark.createDataFrame([("DEV-1",)], "device_id string")
    assert sorted(r["exam_id"] for r in quality.orphan_exams(exams, patients).collect()) == [1, 2]
    fk = quality.foreign_key_violations("exams.patient_id", exams, "patient_id", patients, "patient_id").collect()
    assert [(r["key_value"], r["row_count"]) for r in fk] == [("9", 1)]
    dev = quality.foreign_key_violations("exams.device_id", exams, "device_id", devices, "device_id").collect()
    assert [r["key_value"] for r in dev] == ["dev-1"]
    ok = quality.rows_with_known_refs(exams, [("patient_id", patients, "patient_id"), ("device_id", devices, "device_id")])
    assert sorted(r["exam_id"] for r in ok.collect()) == [1, 3]
