"""Anomaly jobs over a landing folder's telemetry.

Features, stand-in scores and forest scores are stored tables, rebuilt only
when the telemetry fact table gets a new version: the threshold, the flags
and every summary read the stored scores instead of recomputing them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from echofleet.functions.quantiles import exact_quantiles, grouped_approx_percentiles, grouped_exact_percentiles
from echofleet.operators import anomaly, device_forests, triage
from echofleet.operators import isolation_forest as iforest
from echofleet.operators.marts import device_uptime_stats as uptime_stats
from echofleet.operators.rolling import FEATURE_COLUMNS, rolling_features
from echofleet.plans.loading import loaded_warehouse
from echofleet.sources.warehouse import FACT_TELEMETRY, Warehouse
from echofleet.sources.writers import write_single_csv

FOREST_FEATURES = ["cpu_utilization", "memory_utilization", "error_count", "cpu_deviation", "mem_deviation",
                   "error_roll_sum", "uptime_flag"]
FOREST_PARAMS = {"n_estimators": 300, "max_samples": 256, "seed": 42, "contamination": 0.05}
DEVICE_FEATURES = ["telemetry_points", "avg_cpu_usage", "avg_memory_usage", "total_errors", "max_uptime_seconds"]
DEVICE_PARAMS = {"n_estimators": 100, "max_samples": 256, "seed": 42, "contamination": 0.05}


def _telemetry_wh(spark: SparkSession, landing_dir: str) -> Warehouse:
    return loaded_warehouse(spark, landing_dir, ("telemetry",))


def features_table(wh: Warehouse) -> DataFrame:
    """Rolling features of the stored telemetry, rebuilt when the fact table changes."""
    # The features' window leaves each task's rows in order of device and time,
    # so parquet statistics let device and date filters skip row groups
    # without another sort.
    return wh.materialize("telemetry_features", lambda: rolling_features(wh.telemetry()).withColumn(
        "reading_date", F.to_date("timestamp")), [FACT_TELEMETRY])


def standin_scored(wh: Warehouse, contamination: float = anomaly.CONTAMINATION) -> DataFrame:
    """Features with the stand-in score and its percentile flag (scored telemetry).

    The score is a projection of the stored features; only its threshold, a
    scalar, is stored (in the features table's meta).
    """
    scored = features_table(wh).withColumn("anomaly_score", anomaly.standin_score())
    threshold = _cached_quantile(wh, "telemetry_features", scored, "anomaly_score", contamination)
    return anomaly.flag_below(scored, threshold)


def standin_threshold(wh: Warehouse, contamination: float = anomaly.CONTAMINATION) -> float | None:
    scored = features_table(wh).withColumn("anomaly_score", anomaly.standin_score())
    return _cached_quantile(wh, "telemetry_features", scored, "anomaly_score", contamination)


def _cached_quantile(wh: Warehouse, table: str, df: DataFrame, col: str, q: float) -> float | None:
    key = f"q_{col}_{q}"
    v = wh.version(table)
    if key in v.meta:
        return v.meta[key]
    value = exact_quantiles(df, col, [q])[0]
    wh.set_meta(table, {key: value})
    return value


def forest_scored(wh: Warehouse, params: dict | None = None) -> DataFrame:
    """Features with isolation-forest scores: raw minus its contamination quantile."""
    p = dict(FOREST_PARAMS, **(params or {}))
    feats = features_table(wh)

    def build():
        forest = iforest.fit(feats, FOREST_FEATURES, ["source_file", "line_no"], p["n_estimators"],
                             p["max_samples"], p["seed"])
        iforest.save(wh.spark, forest, wh.model_path("isolation_forest"))
        return iforest.score(feats, forest, "raw_score")

    raw = wh.materialize("forest_scores", build, ["telemetry_features"], params=p)
    offset = _cached_quantile(wh, "forest_scores", raw, "raw_score", p["contamination"])
    scored = raw.withColumn("anomaly_score", F.col("raw_score") - F.lit(offset))
    return scored.withColumn("anomaly_flag", (F.col("anomaly_score") < F.lit(0.0)).cast("int"))


# Queries ---------------------------------------------------------------------

def telemetry_rolling_features(spark: SparkSession, landing_dir: str) -> DataFrame:
    return features_table(_telemetry_wh(spark, landing_dir)).select(*FEATURE_COLUMNS)


def percentile_flag(spark: SparkSession, landing_dir: str) -> DataFrame:
    return standin_scored(_telemetry_wh(spark, landing_dir)).select(
        "device_id", "timestamp", "source_file", "line_no", "cpu_utilization", "memory_utilization",
        "error_count", "error_roll_sum", "anomaly_score", "anomaly_flag")


def _summary(wh: Warehouse) -> DataFrame:
    return anomaly.anomaly_summary(standin_scored(wh))


def anomaly_summary(spark: SparkSession, landing_dir: str) -> DataFrame:
    wh = _telemetry_wh(spark, landing_dir)
    summary = anomaly.order_summary(_summary(wh))
    write_single_csv(summary, f"{wh.root}/exports/anomaly_summary")
    return summary


def contamination_sweep(spark: SparkSession, landing_dir: str) -> DataFrame:
    wh = _telemetry_wh(spark, landing_dir)
    return anomaly.contamination_sweep(standin_scored(wh).select("device_id", "anomaly_score"))


def anomaly_run_metrics(spark: SparkSession, landing_dir: str) -> DataFrame:
    wh = _telemetry_wh(spark, landing_dir)
    scored = standin_scored(wh)
    return anomaly.run_metrics(scored, anomaly.anomaly_summary(scored))


def top_device_series(spark: SparkSession, landing_dir: str) -> DataFrame:
    wh = _telemetry_wh(spark, landing_dir)
    scored = standin_scored(wh)
    return anomaly.top_device_series(scored, anomaly.anomaly_summary(scored))


def most_anomalous_readings(spark: SparkSession, landing_dir: str) -> DataFrame:
    return anomaly.most_anomalous(standin_scored(_telemetry_wh(spark, landing_dir)))


def approx_anomaly_threshold(spark: SparkSession, landing_dir: str) -> DataFrame:
    return anomaly.approx_threshold(standin_scored(_telemetry_wh(spark, landing_dir)))


def fleet_kpis(spark: SparkSession, landing_dir: str) -> DataFrame:
    return anomaly.fleet_kpis(standin_scored(_telemetry_wh(spark, landing_dir)))


def _date_pruned(scored: DataFrame, start: str, end: str) -> DataFrame:
    return scored.filter(F.col("reading_date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))


def device_drilldown(spark: SparkSession, landing_dir: str, device: str = "DEV-000007", start: str = "2025-02-01",
                     end: str = "2025-02-07", anomalies_only: bool = False) -> DataFrame:
    scored = _date_pruned(standin_scored(_telemetry_wh(spark, landing_dir)), start, end)
    return anomaly.device_drilldown(scored, device, start, end, anomalies_only)


def drilldown_kpis(spark: SparkSession, landing_dir: str, device: str = "DEV-000007", start: str = "2025-02-01",
                   end: str = "2025-02-07") -> DataFrame:
    scored = _date_pruned(standin_scored(_telemetry_wh(spark, landing_dir)), start, end)
    return anomaly.drilldown_kpis(scored, device, start, end)


def escalation_tiers(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Action per device; the devices to escalate are also stored as the alert list."""
    wh = _telemetry_wh(spark, landing_dir)
    tiers = triage.escalation_tiers(_summary(wh))
    wh.replace("alert_list", triage.alert_list(tiers))
    return tiers


def low_sample_flag(spark: SparkSession, landing_dir: str, min_readings: int = 24) -> DataFrame:
    return triage.low_sample_flag(_summary(_telemetry_wh(spark, landing_dir)), min_readings)


def spike_episodes(spark: SparkSession, landing_dir: str, min_run: int = 2) -> DataFrame:
    return triage.spike_episodes(standin_scored(_telemetry_wh(spark, landing_dir)), min_run)


def error_corroboration(spark: SparkSession, landing_dir: str) -> DataFrame:
    return triage.error_corroboration(standin_scored(_telemetry_wh(spark, landing_dir)))


PCTS = [5.0, 50.0, 95.0, 99.0]
PCT_NAMES = ["cpu_p05", "cpu_p50", "cpu_p95", "cpu_p99"]


def telemetry_percentiles(spark: SparkSession, landing_dir: str) -> DataFrame:
    tel = _telemetry_wh(spark, landing_dir).telemetry()
    return grouped_exact_percentiles(tel, "device_id", "cpu_utilization", PCTS, PCT_NAMES)


def approx_telemetry_percentiles(spark: SparkSession, landing_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Per-device percentiles in bounded memory per device (sketches for busy devices)."""
    tel = _telemetry_wh(spark, landing_dir).telemetry()
    return grouped_approx_percentiles(tel, "device_id", "cpu_utilization", PCTS, PCT_NAMES, accuracy)


# Isolation forest -------------------------------------------------------------

SCORED_COLUMNS = ["device_id", "timestamp", "source_file", "line_no", "cpu_utilization", "memory_utilization",
                  "error_count", "cpu_deviation", "mem_deviation", "error_roll_sum", "uptime_flag",
                  "anomaly_score", "anomaly_flag"]


def isolation_forest_scores(spark: SparkSession, landing_dir: str) -> DataFrame:
    return forest_scored(_telemetry_wh(spark, landing_dir)).select(*SCORED_COLUMNS)


def anomaly_detection_run(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Fleet-wide forest, 5% flags, per-device summary (also exported as CSV)."""
    wh = _telemetry_wh(spark, landing_dir)
    return detection_run(wh)


def detection_run(wh: Warehouse) -> DataFrame:
    scored = forest_scored(wh)
    wh.replace("scored_telemetry", scored.drop("raw_score"))
    summary = anomaly.order_summary(anomaly.anomaly_summary(wh.read("scored_telemetry")))
    wh.replace("anomaly_summary", summary)
    stored = anomaly.order_summary(wh.read("anomaly_summary"))
    write_single_csv(stored, f"{wh.root}/exports/anomaly_summary_forest")
    return stored


def device_level_outliers(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Outlying devices by a forest over per-device statistics; nulls are not scored."""
    wh = _telemetry_wh(spark, landing_dir)
    p = DEVICE_PARAMS
    stats = wh.materialize("device_uptime_stats", lambda: uptime_stats(wh.telemetry()), [FACT_TELEMETRY])
    complete = stats.dropna(subset=DEVICE_FEATURES)
    forest = iforest.fit(complete, DEVICE_FEATURES, ["device_id"], p["n_estimators"], p["max_samples"], p["seed"],
                         fill_missing=False)
    raw = iforest.score(complete, forest, "raw_score", fill_missing=False)
    wh.replace("device_outlier_raw", raw.select("device_id", "raw_score"))
    raw = wh.read("device_outlier_raw")
    offset = exact_quantiles(raw, "raw_score", [p["contamination"]])[0]
    scored = raw.select("device_id", (F.col("raw_score") - F.lit(offset)).alias("anomaly_score"))
    out = (stats.join(scored, "device_id", "left")
           .withColumn("is_anomaly", F.when(F.col("anomaly_score").isNull(), F.lit(None).cast("boolean"))
                       .otherwise(F.col("anomaly_score") < F.lit(0.0)))
           .select("device_id", *DEVICE_FEATURES, "anomaly_score", "is_anomaly"))
    metrics = out.filter(F.col("anomaly_score").isNotNull()).agg(
        F.avg(F.col("is_anomaly").cast("double")).alias("anomaly_rate"),
        F.avg("anomaly_score").alias("mean_score"), F.min("anomaly_score").alias("min_score"))
    wh.replace("device_outlier_metrics", metrics.withColumn("params", F.lit(str(p))))
    wh.replace("device_outlier_top5", out.filter(F.col("anomaly_score").isNotNull())
               .orderBy("anomaly_score", "device_id").limit(5))
    return out


def per_device_anomaly_models(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Readings unusual for their own device, by a forest per device; the forests are kept as a table."""
    wh = _telemetry_wh(spark, landing_dir)
    p = FOREST_PARAMS
    feats = features_table(wh)
    forests = wh.materialize("device_forests", lambda: device_forests.fit_device_forests(
        feats, FOREST_FEATURES, p["n_estimators"], p["max_samples"], p["seed"]), ["telemetry_features"],
                             params=dict(p, trees_per_row=device_forests.TREES_PER_ROW))
    raw = wh.materialize("device_forest_scores", lambda: device_forests.score_by_device(feats, forests, FOREST_FEATURES),
                         ["device_forests"])
    offsets = wh.materialize("device_forest_offsets", lambda: device_forests.device_offsets(raw, p["contamination"]),
                             ["device_forest_scores"])
    scored = raw.join(offsets, "device_id").withColumn("anomaly_score", F.col("raw_score") - F.col("offset"))
    return anomaly.flag_below(scored, 0.0).select(
        "device_id", "timestamp", "source_file", "line_no", "anomaly_score", "anomaly_flag")
