"""Reporting and audit jobs over a landing folder.

Each job takes (spark, landing_dir), makes sure the feeds it needs are loaded
into the landing folder's warehouse, and returns its result DataFrame. Jobs
that publish a table or a view do so before returning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from echofleet.operators import marts, quality, resources
from echofleet.plans.loading import loaded_warehouse
from echofleet.sources.feeds import distinct_lines, landed_state, read_feed
from echofleet.sources.warehouse import DIM_PATIENTS, FACT_EXAMS, FACT_TELEMETRY, Warehouse
from echofleet.sources.writers import write_single_csv


def modeling_table(wh: Warehouse) -> DataFrame:
    """The stored modeling dataset, rebuilt when patients or exams change."""
    return wh.materialize("modeling_dataset", lambda: marts.modeling_dataset(wh.exams(), wh.patients()),
                          [DIM_PATIENTS, FACT_EXAMS])


def modeling_dataset(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Loaded exams joined to their patients with the follow-up target; also exported as CSV."""
    wh = loaded_warehouse(spark, landing_dir, ("patients", "exams"))
    md = modeling_table(wh)
    write_single_csv(md, f"{wh.root}/exports/modeling_dataset")
    return md


def patient_features(spark: SparkSession, landing_dir: str) -> DataFrame:
    wh = loaded_warehouse(spark, landing_dir, ("patients", "exams"))
    return wh.materialize("patient_features", lambda: marts.patient_features(wh.patients(), wh.exams()),
                          [DIM_PATIENTS, FACT_EXAMS])


def device_uptime_stats(spark: SparkSession, landing_dir: str) -> DataFrame:
    wh = loaded_warehouse(spark, landing_dir, ("telemetry",))
    return wh.materialize("device_uptime_stats", lambda: marts.device_uptime_stats(wh.telemetry()),
                          [FACT_TELEMETRY])


def device_hourly_rollup(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Stored hourly per-device telemetry rollup for fleet dashboards."""
    wh = loaded_warehouse(spark, landing_dir, ("telemetry",))
    return wh.materialize("device_hourly_rollup", lambda: marts.device_hourly_rollup(wh.telemetry()),
                          [FACT_TELEMETRY], sort_by=["hour_start", "device_id"])


def _view(df: DataFrame, name: str) -> DataFrame:
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def exam_volume_by_day(spark: SparkSession, landing_dir: str) -> DataFrame:
    wh = loaded_warehouse(spark, landing_dir, ("patients", "exams"))
    return _view(marts.exam_volume_by_day(wh.exams()), "exam_volume_by_day")


def follow_up_rate_by_risk(spark: SparkSession, landing_dir: str) -> DataFrame:
    wh = loaded_warehouse(spark, landing_dir, ("patients", "exams"))
    return _view(marts.follow_up_rate_by_risk(modeling_table(wh)), "follow_up_rate_by_risk")


def device_error_summary(spark: SparkSession, landing_dir: str) -> DataFrame:
    wh = loaded_warehouse(spark, landing_dir, ("telemetry",))
    return _view(marts.device_error_summary(wh.telemetry()), "device_error_summary")


def errors_before_exam(spark: SparkSession, landing_dir: str) -> DataFrame:
    wh = loaded_warehouse(spark, landing_dir)
    return marts.errors_before_exam(wh.exams(), wh.telemetry())


def resource_projection(spark: SparkSession, landing_dir: str) -> DataFrame:
    wh = loaded_warehouse(spark, landing_dir, ("patients",))
    return marts.resource_projection(wh.patients())


def row_and_distinct_counts(spark: SparkSession, landing_dir: str) -> DataFrame:
    wh = loaded_warehouse(spark, landing_dir)
    counts = marts.row_counts({"patients": wh.patients(), "exams": wh.exams(), "telemetry": wh.telemetry(),
                               "modeling_rows": modeling_table(wh)})
    devices = wh.telemetry().agg(F.count_distinct("device_id").alias("value")).select(
        F.lit("telemetry_devices").alias("metric"), "value")
    return counts.unionByName(devices)


def class_distribution(spark: SparkSession, landing_dir: str) -> DataFrame:
    wh = loaded_warehouse(spark, landing_dir, ("patients", "exams"))
    return marts.class_distribution(modeling_table(wh))


def describe_all(spark: SparkSession, landing_dir: str) -> DataFrame:
    wh = loaded_warehouse(spark, landing_dir, ("patients", "exams"))
    return marts.describe_all(modeling_table(wh))


# Audits ----------------------------------------------------------------------

FEED_NAMES = ["patient_feed", "exam_feed", "telemetry_feed"]


def feed_null_audit(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Lines with missing values. Only these, without their values, are shuffled to drop lines that landed twice."""
    found = quality.feed_null_audit({n: read_feed(spark, landing_dir, n) for n in FEED_NAMES})
    return found.dropDuplicates(["table_name", "source_file", "line_no"])


def null_counts(spark: SparkSession, landing_dir: str) -> DataFrame:
    parts = [quality.null_counts(n, read_feed(spark, landing_dir, n)) for n in FEED_NAMES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def unique_key_check(spark: SparkSession, landing_dir: str) -> DataFrame:
    patients = distinct_lines(read_feed(spark, landing_dir, "patient_feed"))
    exams = distinct_lines(read_feed(spark, landing_dir, "exam_feed"))
    devices = read_feed(spark, landing_dir, "devices")
    return (quality.duplicate_keys("patient_feed", patients, "patient_id")
            .unionByName(quality.duplicate_keys("exam_feed", exams, "exam_id"))
            .unionByName(quality.duplicate_keys("devices", devices, "device_id")))


def constraint_check(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Warehouse column rules per distinct line; accepted and rejected lines are written apart."""
    wh = Warehouse.for_landing(spark, landing_dir)
    # Rules come first: a verdict is smaller than its line when copies are dropped.
    parts = [distinct_lines(quality.constraint_check(n, read_feed(spark, landing_dir, n))) for n in FEED_NAMES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    # Stored by the accepted flag: accepted and rejected lines land in separate folders.
    stored = wh.materialize("constraint_check", lambda: out, [], partition_by=["accepted"],
                            params={"files": landed_state(spark, landing_dir, *FEED_NAMES)})
    return stored.select("table_name", "source_file", "line_no", "accepted", "violations")


def orphan_exams(spark: SparkSession, landing_dir: str) -> DataFrame:
    wh = loaded_warehouse(spark, landing_dir, ("patients",))
    return quality.orphan_exams(distinct_lines(read_feed(spark, landing_dir, "exam_feed")), wh.patients())


def foreign_key_check(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Violations per relation and value; rows whose references all match are written apart."""
    wh = loaded_warehouse(spark, landing_dir)
    devices = read_feed(spark, landing_dir, "devices")
    exams, telemetry, patients = wh.exams(), wh.telemetry(), wh.patients()
    out = (quality.foreign_key_violations("exams.patient_id", exams, "patient_id", patients, "patient_id")
           .unionByName(quality.foreign_key_violations("exams.device_id", exams, "device_id", devices, "device_id"))
           .unionByName(quality.foreign_key_violations("telemetry.device_id", telemetry, "device_id", devices,
                                                       "device_id")))
    wh.replace("fk_accepted_exams", quality.rows_with_known_refs(
        exams, [("patient_id", patients, "patient_id"), ("device_id", devices, "device_id")]))
    wh.replace("fk_accepted_telemetry", quality.rows_with_known_refs(telemetry, [("device_id", devices, "device_id")]))
    return out


def request_validation(spark: SparkSession, landing_dir: str) -> DataFrame:
    checked = quality.validate_requests(read_feed(spark, landing_dir, "score_requests"))
    return checked.select("request_id", "valid", "violations")


def exam_resource_export(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Loaded exams and registered devices as interchange records that refer to each other."""
    wh = loaded_warehouse(spark, landing_dir, ("patients", "exams"))
    return resources.linked_records(wh.exams(), read_feed(spark, landing_dir, "devices"))


def telemetry_extract(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Every stored reading's values in device and time order, as scoring tools outside Spark take them."""
    stored = loaded_warehouse(spark, landing_dir, ("telemetry",)).telemetry()
    return stored.select("device_id", "timestamp", "cpu_utilization", "memory_utilization", "error_count",
                         "uptime_flag").orderBy("device_id", "timestamp")
