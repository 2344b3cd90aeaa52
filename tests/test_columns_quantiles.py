"""Column helpers and quantiles on made-up values."""

import math
import random

import numpy as np
from pyspark.sql import functions as F

from echofleet.functions.columns import clip, file_date, pct_half_up, round_half_even, safe_pct
from echofleet.functions.quantiles import approx_quantiles, exact_quantiles, grouped_exact_percentiles, kth_run


def test_clip_keeps_null(spark):
    df = spark.createDataFrame([(-5.0,), (50.0,), (140.0,), (None,)], "x double")
    got = [r[0] for r in df.select(clip(F.col("x"), 0.0, 100.0)).collect()]
    assert got == [0.0, 50.0, 100.0, None]


def test_rounding_rules(spark):
    df = spark.createDataFrame([(1, 32)], "k long, n long")
    row = df.select(pct_half_up(F.col("k"), F.col("n")).alias("up"),
                    round_half_even(F.col("k") * 100.0 / F.col("n"), 2).alias("even")).first()
    assert row["up"] == 3.13
    assert row["even"] == 3.12


def test_safe_pct_zero_guard(spark):
    df = spark.createDataFrame([(0, 0), (1, 4)], "a long, b long")
    assert [r[0] for r in df.select(safe_pct(F.col("a"), F.col("b"))).collect()] == [0.0, 25.0]


def test_file_date(spark):
    df = spark.createDataFrame([("inbound/site_001/telemetry_20250102.csv",)], "f string")
    assert str(df.select(file_date(F.col("f"))).first()[0]) == "2025-01-02"


def test_exact_quantile_interpolates(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (4.0,), (8.0,)], "v double")
    assert math.isclose(exact_quantiles(df, "v", [0.05])[0], 1.15)


def test_kth_run_bracketing_matches_sort(spark):
    rng = random.Random(7)
    vals = [float(rng.randint(0, 500)) for _ in range(5000)]
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    ordered = sorted(vals)
    for k in (0, 249, 2500, 4998):
        assert kth_run(df, k, len(vals), 2, max_collect=50) == ordered[k:k + 2]


def test_exact_quantiles_bracketed_equal_numpy(spark):
    rng = np.random.default_rng(3)
    vals = rng.normal(size=3000).round(3)
    df = spark.createDataFrame([(float(v),) for v in vals], "v double")
    got = exact_quantiles(df, "v", [0.05, 0.5, 0.99], max_collect=100)
    assert np.allclose(got, np.percentile(vals, [5, 50, 99]))


def test_grouped_percentiles_equal_numpy(spark):
    rng = np.random.default_rng(5)
    rows = [("hot", float(v)) for v in rng.integers(0, 50, 400)] + [("b", float(v)) for v in (1, 2, 4, 8)]
    rows += [("only_null", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    out = {r["g"]: r for r in grouped_exact_percentiles(df, "g", "v", [5.0, 50.0, 95.0, 99.0],
                                                          ["p5", "p50", "p95", "p99"]).collect()}
    hot = np.array([v for g, v in rows if g == "hot"])
    assert np.allclose([out["hot"][c] for c in ("p5", "p50", "p95", "p99")], np.percentile(hot, [5, 50, 95, 99]))
    assert math.isclose(out["b"]["p5"], 1.15)
    assert out["only_null"]["p50"] is None


def test_approx_quantile_rank_error(spark):
    vals = list(range(10000))
    df = spark.createDataFrame([(float(v),) for v in vals], "v double")
    t = approx_quantiles(df, "v", [0.05])[0]
    assert abs(t - 0.05 * 9999) <= 0.001 * 10000


def test_grouped_approx_percentiles_nearest_rank(spark):
    from echofleet.functions.quantiles import grouped_approx_percentiles

    rng = np.random.default_rng(9)
    big = [("big", float(v)) for v in rng.integers(0, 1000, 3000)]
    rows = big + [("tiny", 1.0), ("tiny", 2.0), ("tiny", 4.0), ("tiny", 8.0), ("none", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    out = {r["g"]: r for r in grouped_approx_percentiles(df, "g", "v", [5.0, 50.0, 95.0], ["a", "b", "c"],
                                                          exact_below=100).collect()}
    assert (out["tiny"]["a"], out["tiny"]["b"], out["tiny"]["c"]) == (1.0, 4.0, 8.0)
    xs = sorted(v for _, v in big)
    for p, c in ((5, "a"), (50, "b"), (95, "c")):
        v = out["big"][c]
        lo, hi = xs.index(v), len(xs) - 1 - xs[::-1].index(v)
        h = (len(xs) - 1) * p / 100
        assert min(abs(lo - h), abs(hi - h)) <= 0.01 * len(xs) or lo <= h <= hi
    assert out["none"]["b"] is None


def test_kth_run_heavy_ties(spark):
    vals = [0.0] * 3000 + [1.0] * 2000
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    assert kth_run(df, 2999, 5000, 2, max_collect=50) == [0.0, 1.0]
    assert math.isclose(exact_quantiles(df, "v", [0.5], max_collect=50)[0], 0.0)


def test_more_quantiles_take_no_more_passes(spark):
    rng = np.random.default_rng(8)
    values = np.concatenate([np.round(rng.normal(size=6000), 3), np.zeros(2000)])
    df = spark.createDataFrame([(float(v),) for v in values] + [(None,), (float("nan"),)], "v double")
    tracker = spark.sparkContext.statusTracker()

    def passes(qs):
        group = f"quantiles-{len(qs)}"
        spark.sparkContext.setJobGroup(group, group)
        try:
            got = exact_quantiles(df, "v", qs, max_collect=500)
        finally:
            spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        assert np.allclose(got, np.quantile(values, qs), rtol=0, atol=1e-12)
        return len(tracker.getJobIdsForGroup(group))

    assert passes([0.02, 0.05, 0.1, 0.5, 1.0]) == passes([0.05])
