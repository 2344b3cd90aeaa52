"""Bulk loads by position: values kept as they are, and no trace of a failed load."""

import math
import os

import pytest

from echofleet.plans.staging import bulk_load

GOOD = 'a,b,c,d,e,f\nDEV-1,2025-01-01T00:00:00.000001,1.5,NaN,3,1\n  dev-2 ,,,-5,,\n"",2025-01-02T00:00:00,1,2,3,0\nDEV-1,2025-01-01T00:00:00.000001,1.5,NaN,3,1\n'


def _land(folder, **files):
    os.makedirs(folder, exist_ok=True)
    for name, text in files.items():
        with open(f"{folder}/{name}.csv", "w", encoding="utf-8") as file:
            file.write(text)
    return folder


def test_bulk_load(spark, scratch):
    patients = _land(f"{scratch}/patients", one="id,a,s,r\n1,44,F,low\n2,,,\n")
    bulk_load(spark, {"stg_telemetry": _land(f"{scratch}/tel", one=GOOD, two="x,y,z,u,v,w\n"), "stg_patients": patients}, f"{scratch}/out", "staging_test")
    rows = spark.table("staging_test.stg_telemetry").collect()
    assert sorted(r["device_id"] for r in rows) == ["", "  dev-2 ", "DEV-1", "DEV-1"]
    odd = next(r for r in rows if r["device_id"] == "  dev-2 ")
    assert odd["timestamp"] is None and odd["cpu_utilization"] is None and odd["memory_utilization"] == -5
    assert {r["timestamp"].microsecond for r in rows if r["device_id"] == "DEV-1"} == {1}
    assert math.isnan(next(r for r in rows if r["device_id"] == "DEV-1")["memory_utilization"])
    assert sorted(tuple(r) for r in spark.table("staging_test.stg_patients").collect() if r[0] == 1) == [(1, 44, "F", "low")]
    bulk_load(spark, {"stg_patients": _land(f"{scratch}/more", one="id,a,s,r\n7,1,M,high\n")}, f"{scratch}/out", "staging_test")
    assert [r[0] for r in spark.table("staging_test.stg_patients").collect()] == [7]
    assert spark.table("staging_test.stg_telemetry").count() == 4


@pytest.mark.parametrize("line", ["DEV-1,2025-01-01T00:00:00,1,2,3", "DEV-1,2025-01-01T00:00:00,1,2,3,1,9", "DEV-1,2025-01-01T00:00:00,1,2,3.5,1", "DEV-1,yesterday,1,2,3,1"])
def test_malformed_line_loads_nothing(spark, scratch, line):
    bulk_load(spark, {"stg_patients": _land(f"{scratch}/p", one="id,a,s,r\n1,44,F,low\n")}, f"{scratch}/out", "staging_test")
    folders = {"stg_patients": _land(f"{scratch}/p2", one="id,a,s,r\n2,44,F,low\n"), "stg_telemetry": _land(f"{scratch}/t", fine=GOOD, faulty=GOOD + line + "\n")}
    with pytest.raises(ValueError, match="faulty.csv"):
        bulk_load(spark, folders, f"{scratch}/out", "staging_test")
    assert [r[0] for r in spark.table("staging_test.stg_patients").collect()] == [1]
    assert len(os.listdir(f"{scratch}/out/stg_patients")) == 1


def test_missing_folder(spark, scratch):
    with pytest.raises(FileNotFoundError):
        bulk_load(spark, {"stg_exams": f"{scratch}/none"}, f"{scratch}/out", "staging_test")
