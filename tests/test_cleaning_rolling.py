"""Cleaning rules and per-device windows on small made-up readings and registrations."""

import datetime as dt
import random

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from echofleet import schemas
from echofleet.operators import cleaning, rolling


def _patients(spark, rows):
    return spark.createDataFrame(rows, schemas.PATIENT_FEED)


def test_keep_first_valid_line(spark):
    # One patient with ages 130, 40, 50 in arrival order: 130 is dropped, 40 survives.
    rows = [(1, 130, "M", "low", "inbound/site_000/patients_20240101.csv", 2),
            (1, 40, "M", "low", "inbound/site_000/patients_20240101.csv", 3),
            (1, 50, "M", "low", "inbound/site_000/patients_20240102.csv", 2)]
    feed = _patients(spark, rows)
    valid = feed.filter(cleaning.patient_predicate())
    assert [r["age"] for r in cleaning.patient_rows(valid).collect()] == [40]


def test_age_range_and_text_rules(spark):
    rows = [(i, a, s, r, "f_20240101.csv", i) for i, (a, s, r) in enumerate(
        [(-1, "M", "low"), (0, "F", "low"), (120, "f", "high"), (121, "M", "low"), (None, "M", "low"),
         (30, "Female", "low"), (30, "U", "MEDIUM    X"), (30, "M", None)])]
    feed = _patients(spark, rows)
    kept = sorted(r["patient_id"] for r in feed.filter(cleaning.patient_predicate()).collect())
    assert kept == [1, 2]
    checked = {r["patient_id"]: r["rules"] for r in cleaning.check_patients(feed).collect()}
    assert checked[0] == ["range:age"] and checked[4] == ["not_null:age"]
    assert checked[5] == ["max_length:sex"] and checked[6] == ["max_length:risk_category"]


def test_telemetry_values(spark):
    df = spark.createDataFrame([(float("nan"), -5.0, -1), (140.0, 50.0, 3), (None, None, None)],
                               "cpu_utilization double, memory_utilization double, error_count int")
    got = [tuple(r) for r in cleaning.clean_telemetry_values(df).collect()]
    assert got == [(None, 0.0, 0), (100.0, 50.0, 3), (None, None, None)]


def _readings(spark, rows):
    return spark.createDataFrame(rows, "device_id string, timestamp timestamp_ntz, source_file string, line_no int, "
                                       "cpu_utilization double, memory_utilization double, error_count int, "
                                       "uptime_flag int")


def test_rolling_example(spark):
    t0 = dt.datetime(2025, 1, 1)
    rows = [("D", t0 + dt.timedelta(hours=i), "f.csv", i, float(10 * (i + 1)), 1.0, 1, 1) for i in range(7)]
    out = rolling.rolling_features(_readings(spark, rows)).orderBy("timestamp").collect()
    assert [r["cpu_roll_mean"] for r in out] == [10, 15, 20, 25, 30, 35, 45]
    assert out[0]["cpu_roll_std"] == 0.0
    assert out[-1]["cpu_deviation"] == 25.0
    assert out[-1]["error_roll_sum"] == 6


def _random_readings(n, seed=1):
    rng = random.Random(seed)
    t0 = dt.datetime(2025, 1, 1)
    rows = []
    for i in range(n):
        dev = "HOT" if rng.random() < 0.6 else f"D{rng.randint(0, 4)}"
        cpu = None if rng.random() < 0.1 else round(rng.uniform(0, 100), 2)
        err = None if rng.random() < 0.1 else rng.randint(0, 5)
        ts = t0 + dt.timedelta(minutes=rng.randint(0, 3000))
        rows.append((dev, ts, f"f{i % 7}.csv", i, cpu, round(rng.uniform(0, 100), 2), err, 1))
    return rows


def _pandas_rolling(rows):
    pdf = pd.DataFrame(rows, columns=["device_id", "timestamp", "source_file", "line_no", "cpu", "mem", "err", "up"])
    pdf = pdf.sort_values(["device_id", "timestamp", "source_file", "line_no"])
    g = pdf.groupby("device_id")
    pdf["mean"] = g["cpu"].transform(lambda s: s.rolling(6, min_periods=1).mean())
    pdf["std"] = g["cpu"].transform(lambda s: s.rolling(6, min_periods=2).std()).fillna(0.0)
    pdf["esum"] = g["err"].transform(lambda s: s.rolling(6, min_periods=1).sum())
    return {(r.source_file, r.line_no): (r.mean, r.std, r.esum) for r in pdf.itertuples()}


def test_segmented_rolling_equals_pandas(spark):
    rows = _random_readings(1500)
    expect = _pandas_rolling(rows)
    df = _readings(spark, rows)
    for per_segment in (10_000_000, 37):  # one segment per device, then many segments for the hot device
        got = rolling.rolling_features(df, rows_per_segment=per_segment).collect()
        assert len(got) == len(rows)
        for r in got:
            mean, std, esum = expect[(r["source_file"], r["line_no"])]
            assert (r["cpu_roll_mean"] is None and np.isnan(mean)) or np.isclose(r["cpu_roll_mean"], mean)
            assert np.isclose(r["cpu_roll_std"], std)
            assert (r["error_roll_sum"] is None and np.isnan(esum)) or r["error_roll_sum"] == esum


def test_sequence_index_segmented(spark):
    rows = _random_readings(800, seed=3)
    df = _readings(spark, rows)
    plain = {(r["source_file"], r["line_no"]): r["_idx"] for r in rolling.sequence_index(df).collect()}
    split = {(r["source_file"], r["line_no"]): r["_idx"] for r in
             rolling.sequence_index(df, rows_per_segment=25).collect()}
    assert plain == split


def test_rolling_plan_one_exchange_one_window(spark):
    rows = _random_readings(50)
    plan = rolling.rolling_features(_readings(spark, rows))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
    assert plan.count("Window [") == 1
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_triage_rules_equal_when_devices_are_split(spark):
    from echofleet.operators import triage

    rows = _random_readings(900, seed=11)
    rng = random.Random(5)
    scored = spark.createDataFrame(
        [(r[0], r[1], r[2], r[3], 1 if rng.random() < 0.3 else 0, r[6], rng.randint(0, 9)) for r in rows],
        "device_id string, timestamp timestamp_ntz, source_file string, line_no int, anomaly_flag int, "
        "error_count int, error_roll_sum bigint")
    for fn in (triage.spike_episodes, triage.error_corroboration):
        plain, split = fn(scored), fn(scored, rows_per_segment=30)
        assert plain.count() > 0
        assert plain.exceptAll(split).count() == 0 and split.exceptAll(plain).count() == 0


def test_only_split_devices_lend_rows_to_segments(spark):
    t0 = dt.datetime(2025, 1, 1)
    rows = [("busy", t0 + dt.timedelta(minutes=i), "f", i) for i in range(60)] + [("quiet", t0, "f", 100 + i) for i in range(9)]
    df = spark.createDataFrame(rows, "device_id string, timestamp timestamp_ntz, source_file string, line_no int")
    segments, split = rolling.device_segments(df, rows_per_segment=20)
    found = {(r["device_id"], r["_seg"]) for r in segments.collect()}
    assert split and found == {("busy", 1), ("busy", 2), ("busy", 3), ("quiet", 0)}
    halo = rolling._with_halo(segments, "device_id", rolling.ORDER, 5).filter("_halo")
    assert sorted((r["device_id"], r["_seg"], r["line_no"]) for r in halo.collect()) == [
        ("busy", s, n) for s, first in ((2, 20), (3, 40)) for n in range(first - 5, first)]
