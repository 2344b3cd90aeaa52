"""Troubleshooting rules over anomaly results: escalation tiers, thin
samples, spike episodes and error corroboration."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from echofleet.operators.rolling import ORDER, ROWS_PER_SEGMENT, halo_window, sequence_index


def escalation_tiers(summary: DataFrame, escalate_above: float = 10.0, monitor_from: float = 5.0) -> DataFrame:
    rate = F.col("anomaly_rate_pct")
    action = (F.when(rate > F.lit(escalate_above), F.lit("escalate"))
              .when((rate >= F.lit(monitor_from)) & (rate <= F.lit(escalate_above)), F.lit("monitor"))
              .otherwise(F.lit("no_action")))
    return summary.select("device_id", "anomaly_rate_pct", action.alias("action"))


def alert_list(tiers: DataFrame) -> DataFrame:
    return tiers.filter(F.col("action") == "escalate")


def low_sample_flag(summary: DataFrame, min_readings: int = 24) -> DataFrame:
    low = (F.col("total_readings") < F.lit(min_readings)) & (F.col("anomaly_count") > F.lit(0))
    return summary.select("device_id", "total_readings", "anomaly_count", "anomaly_rate_pct",
                          F.coalesce(low, F.lit(False)).alias("low_sample"))


def spike_episodes(scored: DataFrame, min_run: int = 2, rows_per_segment: int = ROWS_PER_SEGMENT) -> DataFrame:
    """Maximal runs of consecutive flagged readings per device.

    Gaps and islands: with idx the position of a reading in its device and
    ord its position among the device's flagged readings, consecutive
    flagged readings share idx - ord. Both positions come from
    ``sequence_index``, so a busy device is numbered by many tasks.
    """
    rows = scored.select("device_id", "timestamp", "source_file", "line_no", "anomaly_flag")
    indexed = sequence_index(rows, rows_per_segment=rows_per_segment, name="_idx")
    flagged = indexed.filter(F.col("anomaly_flag") == 1)
    ordinal = sequence_index(flagged, rows_per_segment=rows_per_segment, name="_ord")
    islands = ordinal.withColumn("_island", F.col("_idx") - F.col("_ord"))
    first = F.min(F.struct(*[F.col(c) for c in ORDER]))
    last = F.max(F.struct(*[F.col(c) for c in ORDER]))
    ep = islands.groupBy("device_id", "_island").agg(first.alias("_s"), last.alias("_e"),
                                                       F.count(F.lit(1)).alias("readings"))
    kind = F.when(F.col("readings") >= F.lit(min_run), F.lit("sustained")).otherwise(F.lit("transient"))
    return ep.select("device_id", F.col("_s.source_file").alias("start_source_file"),
                     F.col("_s.line_no").alias("start_line_no"), F.col("_s.timestamp").alias("start_ts"),
                     F.col("_e.timestamp").alias("end_ts"), "readings", kind.alias("kind"))


def error_corroboration(scored: DataFrame, rows_per_segment: int = ROWS_PER_SEGMENT) -> DataFrame:
    """Devices ranked by anomalies that come with errors and a rising rolling error sum."""
    rows = scored.select("device_id", "timestamp", "source_file", "line_no", "anomaly_flag", "error_count",
                         "error_roll_sum")

    def compute(w):
        return [F.lag("error_roll_sum", 1).over(w).alias("_prev")]

    with_prev = halo_window(rows, compute, 1, rows_per_segment=rows_per_segment)
    flagged = F.col("anomaly_flag") == 1
    per = with_prev.groupBy("device_id").agg(
        F.sum(F.col("anomaly_flag").cast("long")).alias("anomaly_count"),
        F.count_if(flagged & (F.col("error_count") > 0)).alias("anomalies_with_errors"),
        F.count_if(flagged & (F.col("error_roll_sum") > F.col("_prev"))).alias("rising_error_anomalies"))
    # Ranking runs over one row per device.
    w = Window.orderBy(F.col("anomalies_with_errors").desc(), F.col("rising_error_anomalies").desc(),
                       F.col("device_id").asc())
    return per.select(
        "device_id", "anomaly_count", "anomalies_with_errors", "rising_error_anomalies",
        ((F.col("anomalies_with_errors") > 0) & (F.col("rising_error_anomalies") > 0)).alias("prioritized"),
        F.row_number().over(w).alias("priority_rank"))
