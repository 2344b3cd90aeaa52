"""Validation rules of the three feeds and the keep-first step.

Each ``check_*`` function adds ``rules``: the names of the drop rules a line
breaks, in rule order. A line is valid when the array is empty. Values are
never trimmed or re-cased here.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from echofleet.functions.columns import clip, nan_to_null, rule_list

PATIENT_REQUIRED = ["patient_id", "age", "sex", "risk_category"]
EXAM_REQUIRED = ["exam_id", "patient_id", "device_id", "exam_timestamp"]
TELEMETRY_REQUIRED = ["device_id", "timestamp"]


def _outside(c: Column, lo, hi) -> Column:
    return c.isNotNull() & ((c < F.lit(lo)) | (c > F.lit(hi)))


def _longer(c: Column, n: int) -> Column:
    return c.isNotNull() & (F.char_length(c) > F.lit(n))


def check_patients(lines: DataFrame, age_range=(0, 120), max_sex=1, max_risk=10) -> DataFrame:
    """Required columns, age range, and the text widths of the dimension."""
    checks = [(F.col(c).isNull(), f"not_null:{c}") for c in PATIENT_REQUIRED]
    checks += [
        (_outside(F.col("age"), *age_range), "range:age"),
        (_longer(F.col("sex"), max_sex), "max_length:sex"),
        (_longer(F.col("risk_category"), max_risk), "max_length:risk_category"),
    ]
    return lines.withColumn("rules", rule_list(*checks))


def check_exams(lines: DataFrame, quality_range=(0.0, 1.0)) -> DataFrame:
    """Required keys and timestamp; quality present, not NaN and in range."""
    q = F.col("image_quality_score")
    checks = [(F.col(c).isNull(), f"not_null:{c}") for c in EXAM_REQUIRED]
    checks += [
        (q.isNull() | F.isnan(q), "not_null:image_quality_score"),
        (q.isNotNull() & ~F.isnan(q) & ((q < F.lit(quality_range[0])) | (q > F.lit(quality_range[1]))),
         "range:image_quality_score"),
    ]
    return lines.withColumn("rules", rule_list(*checks))


def check_telemetry(lines: DataFrame) -> DataFrame:
    checks = [(F.col(c).isNull(), f"not_null:{c}") for c in TELEMETRY_REQUIRED]
    return lines.withColumn("rules", rule_list(*checks))



def patient_predicate(age_range=(0, 120), max_sex=1, max_risk=10) -> Column:
    """True exactly when a patient line breaks no drop rule."""
    c = [F.col(x).isNotNull() for x in PATIENT_REQUIRED]
    return (c[0] & c[1] & c[2] & c[3] & F.col("age").between(*age_range)
            & (F.char_length("sex") <= max_sex) & (F.char_length("risk_category") <= max_risk))


def exam_predicate(quality_range=(0.0, 1.0)) -> Column:
    q = F.col("image_quality_score")
    keys = [F.col(x).isNotNull() for x in EXAM_REQUIRED]
    return keys[0] & keys[1] & keys[2] & keys[3] & q.isNotNull() & ~F.isnan(q) & q.between(*quality_range)


def telemetry_predicate() -> Column:
    return F.col("device_id").isNotNull() & F.col("timestamp").isNotNull()


def valid(checked: DataFrame) -> DataFrame:
    return checked.filter(F.size("rules") == 0).drop("rules")


def keep_first(df: DataFrame, key: str | list[str], order: list[str]) -> DataFrame:
    """First row per key in the given order (the order must be total)."""
    keys = [key] if isinstance(key, str) else key
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def keep_last(df: DataFrame, key: str | list[str], order: list[str]) -> DataFrame:
    keys = [key] if isinstance(key, str) else key
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).desc() for c in order])
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def clean_telemetry_values(df: DataFrame) -> DataFrame:
    """NaN to null, CPU and memory clipped into 0-100, errors raised to >= 0."""
    return (
        df.withColumn("cpu_utilization", clip(nan_to_null(F.col("cpu_utilization")), 0.0, 100.0))
        .withColumn("memory_utilization", clip(nan_to_null(F.col("memory_utilization")), 0.0, 100.0))
        .withColumn("error_count", clip(F.col("error_count"), 0, None))
    )


ARRIVAL = ["source_file", "line_no"]


def patient_rows(valid_lines: DataFrame, order: list[str] | None = None) -> DataFrame:
    """The surviving patient line per patient, typed as the dimension."""
    first = keep_first(valid_lines, "patient_id", order or ARRIVAL)
    return first.select("patient_id", F.col("age").cast("smallint").alias("age"), "sex", "risk_category",
                        "source_file", "line_no")


def exam_rows(valid_lines: DataFrame, order: list[str] | None = None) -> DataFrame:
    first = keep_first(valid_lines, "exam_id", order or ARRIVAL)
    return first.select(
        "exam_id", "patient_id", "device_id", "exam_type", "exam_timestamp",
        F.col("image_quality_score").cast("decimal(4,2)").alias("image_quality_score"),
        "outcome_label", "source_file", "line_no",
    )
