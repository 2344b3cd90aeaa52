"""Anomaly scoring, the forest and classifier metrics on made-up rows."""

import tracemalloc

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from echofleet.operators import anomaly, metrics, triage


def test_equal_scores_flag_nothing(spark):
    df = spark.createDataFrame([("D", -1.0)] * 50, "device_id string, anomaly_score double")
    t = anomaly.score_threshold(df)
    assert anomaly.flag_below(df, t).filter("anomaly_flag = 1").count() == 0


def test_summary_rounds_half_even(spark):
    rows = [("D", 1 if i == 0 else 0) for i in range(32)]
    s = anomaly.anomaly_summary(spark.createDataFrame(rows, "device_id string, anomaly_flag int")).first()
    assert (s["total_readings"], s["anomaly_count"], s["anomaly_rate_pct"]) == (32, 1, 3.12)


def test_escalation_tiers_edges(spark):
    df = spark.createDataFrame([("a", 4.99), ("b", 5.0), ("c", 10.0), ("d", 10.01)],
                               "device_id string, anomaly_rate_pct double")
    got = {r["device_id"]: r["action"] for r in triage.escalation_tiers(df).collect()}
    assert got == {"a": "no_action", "b": "monitor", "c": "monitor", "d": "escalate"}


def test_drilldown_kpis_empty(spark):
    df = spark.createDataFrame([], "device_id string, timestamp timestamp_ntz, anomaly_flag int")
    r = anomaly.drilldown_kpis(df, "X", "2025-01-01", "2025-01-02").first()
    assert (r["readings"], r["anomalies"], r["anomaly_rate_pct"]) == (0, 0, 0.0)


def _cluster(spark, n=400):
    rng = np.random.default_rng(0)
    pts = [(i, float(x), float(y)) for i, (x, y) in enumerate(rng.normal(0, 1, size=(n, 2)))]
    pts.append((n, 25.0, -25.0))
    return spark.createDataFrame(pts, "k long, a double, b double")


def _cm(spark, tp, fp, fn, tn, model="m"):
    rows = [(model, 1, 1, tp), (model, 0, 1, fp), (model, 1, 0, fn), (model, 0, 0, tn)]
    return spark.createDataFrame(rows, "model string, actual int, predicted int, count long")


def test_binary_metrics_published_rows(spark):
    lr = metrics.binary_metrics(_cm(spark, 19, 61, 21, 59)).first()
    assert np.allclose([lr["accuracy"], lr["precision"], lr["recall"], lr["f1_score"]],
                       [0.4875, 0.2375, 0.475, 0.316667], atol=1e-5)
    rf = metrics.binary_metrics(_cm(spark, 3, 8, 37, 112)).first()
    assert np.allclose([rf["accuracy"], rf["precision"], rf["recall"], rf["f1_score"]],
                       [0.71875, 0.272727, 0.075, 0.117647], atol=1e-5)


def test_select_best_ties_to_forest(spark):
    m = spark.createDataFrame([("logistic_regression", 0.3), ("random_forest", 0.3)], "model string, f1_score double")
    assert metrics.select_best(m).first()["best_model"] == "random_forest"
    m = spark.createDataFrame([("logistic_regression", 0.31), ("random_forest", 0.11)], "model string, f1_score double")
    assert metrics.select_best(m).first()["best_model"] == "logistic_regression"


def test_auc_equals_pair_count(spark):
    rng = np.random.default_rng(2)
    p = rng.integers(0, 20, 300) / 20.0
    y = (rng.random(300) < 0.3).astype(int)
    df = spark.createDataFrame([(float(a), int(b)) for a, b in zip(p, y)], "p double, target int")
    got = metrics.roc_auc(df).first()["auc"]
    pos, neg = p[y == 1], p[y == 0]
    brute = ((pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()) / (len(pos) * len(neg))
    assert np.isclose(got, brute)
    curve = metrics.roc_curve(df).orderBy(F.col("threshold").desc()).collect()
    assert curve[0]["threshold"] == float("inf") and curve[-1]["fpr"] == 1.0 and curve[-1]["tpr"] == 1.0


def test_runs_comparison_one_column_per_metric(spark):
    import datetime as dt

    from echofleet.plans.model_jobs import RUNS_SCHEMA, compare_runs

    t = dt.datetime(2025, 4, 1)
    runs = spark.createDataFrame([("a", "e", "lr", t, {"C": "1.0"}, {"f1_score": 0.3, "roc_auc": 0.6}),
                                  ("b", "e", "rf", t, {"n": "200"}, {"f1_score": 0.4})], RUNS_SCHEMA)
    out = {r["run_id"]: r for r in compare_runs(runs).collect()}
    assert set(compare_runs(runs).columns) == {"run_id", "experiment", "run_name", "f1_score", "roc_auc"}
    assert out["a"]["roc_auc"] == 0.6 and out["b"]["roc_auc"] is None and out["b"]["f1_score"] == 0.4
