"""Scoring, flagging and summarising anomalous telemetry readings.

Lower scores are more anomalous. A reading is flagged when its score is
strictly below a fleet-wide quantile of all scores, so tied scores at the
threshold can leave fewer rows flagged than the contamination asks for.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from echofleet.functions.columns import round_half_even, safe_pct
from echofleet.functions.quantiles import approx_quantiles, exact_quantiles

CONTAMINATION = 0.05
SWEEP_LEVELS = [0.02, 0.05, 0.10]


def standin_score() -> Column:
    """A fixed, model-free score: minus the size of the rolling deviations and errors."""
    z = F.lit(0.0)
    total = (F.abs(F.coalesce(F.col("cpu_deviation"), z)) + F.abs(F.coalesce(F.col("mem_deviation"), z))
             + F.lit(10.0) * F.coalesce(F.col("error_roll_sum").cast("double"), z))
    return -F.round(total, 6)


def flag_below(df: DataFrame, threshold: float | None, score: str = "anomaly_score") -> DataFrame:
    """anomaly_flag = 1 when the score is strictly below the threshold."""
    flag = F.when(F.col(score) < F.lit(threshold), F.lit(1)).otherwise(F.lit(0))
    return df.withColumn("anomaly_flag", flag.cast("int"))


def score_threshold(scored: DataFrame, contamination: float = CONTAMINATION, score: str = "anomaly_score") -> float:
    """Exact fleet-wide quantile of the scores (linear interpolation)."""
    return exact_quantiles(scored, score, [contamination])[0]


def percentile_flag(features: DataFrame, contamination: float = CONTAMINATION) -> DataFrame:
    scored = features.withColumn("anomaly_score", standin_score())
    return flag_below(scored, score_threshold(scored, contamination))


def rate_pct(count: Column, total: Column) -> Column:
    """100 * count / total as a double, rounded half to even to 2 places."""
    return round_half_even(F.try_divide(count.cast("double") * F.lit(100.0), total.cast("double")), 2)


def anomaly_summary(scored: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Per device: readings with a flag, flagged readings, and their rate."""
    keys = (by or []) + ["device_id"]
    agg = scored.groupBy(*keys).agg(F.count("anomaly_flag").alias("total_readings"),
                                    F.sum(F.col("anomaly_flag").cast("long")).alias("anomaly_count"))
    return agg.withColumn("anomaly_rate_pct", rate_pct(F.col("anomaly_count"), F.col("total_readings")))


def order_summary(summary: DataFrame) -> DataFrame:
    return summary.orderBy(F.col("anomaly_rate_pct").desc_nulls_last(), F.col("device_id").asc())


def contamination_sweep(scored: DataFrame, levels: list[float] | None = None) -> DataFrame:
    """The percentile flagging repeated per contamination level, on one set of scores."""
    levels = levels or SWEEP_LEVELS
    thresholds = exact_quantiles(scored, "anomaly_score", levels)
    grid = F.explode(F.array(*[F.struct(F.lit(float(c)).alias("contamination"), F.lit(t).cast("double").alias("t"))
                               for c, t in zip(levels, thresholds)])).alias("lv")
    flagged = (scored.select("device_id", "anomaly_score", grid)
               .select("device_id", "anomaly_score", "lv.contamination", "lv.t")
               .withColumn("anomaly_flag", F.when(F.col("anomaly_score") < F.col("t"), 1).otherwise(0)))
    return anomaly_summary(flagged, ["contamination"])


def run_metrics(scored: DataFrame, summary: DataFrame) -> DataFrame:
    """One row of headline figures of a scoring run."""
    overall = scored.agg(
        F.avg(F.col("anomaly_flag").cast("double")).alias("overall_anomaly_rate"),
        F.avg("anomaly_score").alias("mean_anomaly_score"),
        F.min("anomaly_score").alias("min_anomaly_score"),
        F.count_distinct("device_id").alias("n_devices"))
    top = summary.agg(F.max("anomaly_rate_pct")).first()[0]
    return overall.withColumn("max_device_anomaly_rate_pct", F.lit(top).cast("double"))


def top_device(summary: DataFrame) -> DataFrame:
    """The device with the highest rate; ties to the smallest id. One row at most."""
    return order_summary(summary).limit(1).select("device_id")


def top_device_series(scored: DataFrame, summary: DataFrame) -> DataFrame:
    top = top_device(summary)
    return (scored.join(F.broadcast(top), "device_id", "left_semi")
            .select("device_id", "timestamp", "source_file", "line_no", "cpu_utilization", "memory_utilization",
                    "anomaly_score", "anomaly_flag")
            .orderBy("timestamp", "source_file", "line_no"))


def most_anomalous(scored: DataFrame, k: int = 5) -> DataFrame:
    """The k lowest scores, ties by device, file and line; a bounded top-k."""
    order = [F.col("anomaly_score").asc(), F.col("device_id").asc(), F.col("source_file").asc(),
             F.col("line_no").asc()]
    top = scored.select("device_id", "timestamp", "source_file", "line_no", "anomaly_score").orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    # The window sees at most k rows.
    return top.withColumn("rank", F.row_number().over(w)).select(
        "rank", "device_id", "timestamp", "source_file", "line_no", "anomaly_score")


def approx_threshold(scored: DataFrame, contamination: float = CONTAMINATION, accuracy: int = 100_000) -> DataFrame:
    """Approximate threshold in bounded memory, with the rows it flags."""
    t = approx_quantiles(scored, "anomaly_score", [contamination], accuracy)[0]
    return scored.agg(F.lit(t).cast("double").alias("threshold"),
                      F.count_if(F.col("anomaly_score") < F.lit(t)).alias("flagged"),
                      F.count(F.lit(1)).alias("total"))


def fleet_kpis(scored: DataFrame) -> DataFrame:
    return scored.agg(
        F.count_distinct("device_id").alias("n_devices"),
        F.to_date(F.min("timestamp")).alias("first_date"),
        F.to_date(F.max("timestamp")).alias("last_date"),
        (F.lit(100.0) * F.sum(F.col("anomaly_flag").cast("double")) / F.count(F.lit(1))).alias(
            "overall_anomaly_rate_pct"))


def drilldown(scored: DataFrame, device: str, start: str, end: str, anomalies_only: bool = False) -> DataFrame:
    """One device's readings whose calendar date lies in [start, end]."""
    rows = scored.filter((F.col("device_id") == F.lit(device))
                         & (F.col("timestamp") >= F.lit(start).cast("date").cast("timestamp_ntz"))
                         & (F.col("timestamp") < F.date_add(F.lit(end).cast("date"), 1).cast("timestamp_ntz")))
    if anomalies_only:
        rows = rows.filter(F.col("anomaly_flag") == 1)
    return rows


def device_drilldown(scored: DataFrame, device: str = "DEV-000007", start: str = "2025-02-01",
                     end: str = "2025-02-07", anomalies_only: bool = False) -> DataFrame:
    rows = drilldown(scored, device, start, end, anomalies_only)
    series = F.when(F.col("anomaly_flag") == 1, F.lit("anomaly")).otherwise(F.lit("normal"))
    return (rows.select("timestamp", "source_file", "line_no", "cpu_utilization", "memory_utilization",
                        "error_count", "anomaly_score", "anomaly_flag", series.alias("series"))
            .orderBy(F.col("timestamp").desc(), F.col("source_file").desc(), F.col("line_no").desc()))


def drilldown_kpis(scored: DataFrame, device: str = "DEV-000007", start: str = "2025-02-01",
                   end: str = "2025-02-07") -> DataFrame:
    rows = drilldown(scored, device, start, end, False)
    return rows.agg(F.count(F.lit(1)).alias("readings"),
                    F.count_if(F.col("anomaly_flag") == 1).alias("anomalies")).withColumn(
        "anomaly_rate_pct", safe_pct(F.col("anomalies"), F.col("readings")))
