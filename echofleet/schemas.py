"""Declared schemas of the landed feeds and of the warehouse tables."""

from __future__ import annotations

from pyspark.sql import types as T

LINE_KEY = ["source_file", "line_no"]

PATIENT_FEED = T.StructType([
    T.StructField("patient_id", T.LongType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("sex", T.StringType()),
    T.StructField("risk_category", T.StringType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
])

EXAM_FEED = T.StructType([
    T.StructField("exam_id", T.LongType()),
    T.StructField("patient_id", T.LongType()),
    T.StructField("device_id", T.StringType()),
    T.StructField("exam_type", T.StringType()),
    T.StructField("exam_timestamp", T.TimestampNTZType()),
    T.StructField("image_quality_score", T.DoubleType()),
    T.StructField("outcome_label", T.StringType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
])

TELEMETRY_FEED = T.StructType([
    T.StructField("device_id", T.StringType()),
    T.StructField("timestamp", T.TimestampNTZType()),
    T.StructField("cpu_utilization", T.DoubleType()),
    T.StructField("memory_utilization", T.DoubleType()),
    T.StructField("error_count", T.IntegerType()),
    T.StructField("uptime_flag", T.IntegerType()),
    T.StructField("uptime_seconds", T.LongType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
])

DEVICES = T.StructType([
    T.StructField("device_id", T.StringType()),
    T.StructField("device_name", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("installed_date", T.DateType()),
])

KB_DOCS = T.StructType([
    T.StructField("doc_path", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("modified_at", T.TimestampNTZType()),
])

QUESTIONS = T.StructType([
    T.StructField("question_id", T.LongType()),
    T.StructField("question", T.StringType()),
    T.StructField("asked_at", T.TimestampNTZType()),
])

SCORE_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("sent_at", T.TimestampNTZType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("sex", T.StringType()),
    T.StructField("risk_category", T.StringType()),
    T.StructField("device_id", T.StringType()),
    T.StructField("exam_type", T.StringType()),
    T.StructField("image_quality_score", T.DoubleType()),
])

FEEDS = {
    "patient_feed": PATIENT_FEED,
    "exam_feed": EXAM_FEED,
    "telemetry_feed": TELEMETRY_FEED,
    "devices": DEVICES,
    "kb_docs": KB_DOCS,
    "questions": QUESTIONS,
    "score_requests": SCORE_REQUESTS,
}

# Warehouse targets.
DIM_PATIENTS = T.StructType([
    T.StructField("patient_id", T.LongType()),
    T.StructField("age", T.ShortType()),
    T.StructField("sex", T.StringType()),
    T.StructField("risk_category", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()),
])

FACT_EXAMS = T.StructType([
    T.StructField("exam_id", T.LongType()),
    T.StructField("patient_id", T.LongType()),
    T.StructField("device_id", T.StringType()),
    T.StructField("exam_type", T.StringType()),
    T.StructField("exam_timestamp", T.TimestampNTZType()),
    T.StructField("image_quality_score", T.DecimalType(4, 2)),
    T.StructField("outcome_label", T.StringType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
])

FACT_TELEMETRY = T.StructType([
    T.StructField("telemetry_id", T.LongType()),
    T.StructField("device_id", T.StringType()),
    T.StructField("timestamp", T.TimestampNTZType()),
    T.StructField("cpu_utilization", T.DoubleType()),
    T.StructField("memory_utilization", T.DoubleType()),
    T.StructField("error_count", T.IntegerType()),
    T.StructField("uptime_flag", T.IntegerType()),
    T.StructField("uptime_seconds", T.LongType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
])

# Column rules of the warehouse tables, in column order: (column, required,
# max_length, abs_bound, int_range). abs_bound means |x| < bound (numeric width
# of DECIMAL(p, s)); int_range is the SMALLINT range.
SMALLINT = (-32768, 32767)
CONSTRAINTS = {
    "patient_feed": [
        ("patient_id", True, None, None, None),
        ("age", True, None, None, SMALLINT),
        ("sex", True, 1, None, None),
        ("risk_category", True, 10, None, None),
    ],
    "exam_feed": [
        ("exam_id", True, None, None, None),
        ("patient_id", True, None, None, None),
        ("device_id", True, 20, None, None),
        ("exam_type", True, 20, None, None),
        ("exam_timestamp", True, None, None, None),
        ("image_quality_score", False, None, 100.0, None),
        ("outcome_label", True, 30, None, None),
    ],
    "telemetry_feed": [
        ("device_id", True, 20, None, None),
        ("timestamp", True, None, None, None),
        ("cpu_utilization", False, None, 1000.0, None),
        ("memory_utilization", False, None, 1000.0, None),
        ("error_count", False, None, None, SMALLINT),
        ("uptime_flag", False, None, None, SMALLINT),
        ("uptime_seconds", False, None, None, None),
    ],
}


def feed_columns(schema: T.StructType) -> list[str]:
    """Columns of a feed other than its line identity."""
    return [f.name for f in schema.fields if f.name not in LINE_KEY]
