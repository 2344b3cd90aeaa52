"""The device dimension over several runs, and interchange records, with values written out."""

import datetime as dt
import json

from echofleet import schemas
from echofleet.operators.resources import linked_records
from echofleet.plans.devices import DIM_DEVICES, check_register, device_dimension
from echofleet.plans.loading import LoadRun

FIRST, SECOND = dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 2)
DAY = dt.date(2024, 5, 6)


def test_devices_are_added_and_filled_in(spark):
    register = spark.createDataFrame([("D1", "Scanner", None, DAY), ("D1", "Scanner", "Ward é", None), ("D2", "x" * 51, "a", DAY), ("D" * 21, "n", "a", DAY)], schemas.DEVICES)
    checked = check_register(register)
    assert [r["rules"] for r in checked.collect()] == [[], [], ["max_length:device_name"], ["max_length:device_id"]]
    facts = [spark.createDataFrame([(i,) for i in ids], "device_id string") for ids in (["D2", "D3", "D3"], ["d1", "E" * 21, None])]
    first = device_dimension(checked.filter("size(rules) = 0"), facts, spark.createDataFrame([], DIM_DEVICES), LoadRun(batch_ts=FIRST))
    rows = sorted(first.collect(), key=lambda r: r["device_id"])
    assert [(r["device_id"], r["device_name"], r["registered"], r["created_at"]) for r in rows] == [
        ("D1", "Scanner", True, FIRST), ("D2", None, False, FIRST), ("D3", None, False, FIRST), ("d1", None, False, FIRST)]
    assert (rows[0]["location"], rows[0]["installed_date"]) in [(None, DAY), ("Ward é", None)]
    later = spark.createDataFrame([("D3", "Probe", "b", DAY), ("D4", "New", "c", DAY)], schemas.DEVICES)
    second = {r["device_id"]: r for r in device_dimension(later, facts, spark.createDataFrame(rows, DIM_DEVICES), LoadRun(batch_ts=SECOND)).collect()}
    assert tuple(second["D3"]) == ("D3", "Probe", "b", DAY, True, FIRST)
    assert second["D4"]["created_at"] == SECOND and set(second) == {"D1", "D2", "D3", "D4", "d1"}


def test_linked_records(spark):
    exams = spark.sql("""SELECT 7L exam_id, 3L patient_id, 'DEV-1' device_id, CAST(NULL AS STRING) exam_type,
        TIMESTAMP_NTZ '2025-01-31 09:05:00' exam_timestamp, CAST(0.9 AS DECIMAL(4,2)) image_quality_score, CAST(NULL AS STRING) outcome_label""")
    register = spark.createDataFrame([("DEV-1", "Zoom", "a", DAY), ("DEV-1", "Écho", "b", DAY), ("DEV-1", "Echo", None, None)], schemas.DEVICES)
    got = {(r["resource_type"], r["id"]): r["resource"] for r in linked_records(exams, register).collect()}
    assert got == {
        ("ImagingStudy", "7"): '{"resourceType":"ImagingStudy","id":"7","subject":"Patient/3","device":"Device/DEV-1","modality":"ultrasound","started":"2025-01-31T09:05:00.000000"}',
        ("Observation", "7-quality"): '{"resourceType":"Observation","id":"7-quality","partOf":"ImagingStudy/7","code":"image_quality_score","value":"0.90"}',
        ("Device", "DEV-1"): '{"resourceType":"Device","id":"DEV-1","deviceName":"Echo"}',
    }
    assert all(json.loads(r)["id"] == k[1] for k, r in got.items())
