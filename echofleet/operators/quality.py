"""Data-quality audits: missing values, key uniqueness, warehouse column
rules, orphans, foreign keys and scoring-request validation."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from echofleet import schemas
from echofleet.functions.columns import rule_list


def _missing(df: DataFrame, name: str) -> Column:
    """Null, or NaN for floating columns."""
    dtype = df.schema[name].dataType
    c = F.col(name)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def _union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def null_audit(table_name: str, lines: DataFrame) -> DataFrame:
    """Lines with a missing feed column, listing those columns in table order."""
    cols = schemas.feed_columns(schemas.FEEDS[table_name])
    missing = rule_list(*[(_missing(lines, c), c) for c in cols])
    return (lines.select(F.lit(table_name).alias("table_name"), "source_file", "line_no",
                         missing.alias("null_columns"))
            .filter(F.size("null_columns") > 0))


def feed_null_audit(feeds: dict[str, DataFrame]) -> DataFrame:
    """``feeds`` maps feed name to its lines; a line that landed twice is listed twice."""
    return _union_all([null_audit(name, df) for name, df in feeds.items()])


def null_counts(table_name: str, df: DataFrame) -> DataFrame:
    """One row per column with its missing count and the table's row count."""
    cols = df.columns
    agg = df.agg(F.count(F.lit(1)).alias("_rows"),
                 *[F.count_if(_missing(df, c)).alias(f"_n{i}") for i, c in enumerate(cols)])
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("null_count"))
                                for i, c in enumerate(cols)]))
    return agg.select(F.lit(table_name).alias("table_name"), pairs.alias("p"), F.col("_rows").alias("row_count")
                      ).select("table_name", "p.column_name", "p.null_count", "row_count")


def duplicate_keys(table_name: str, df: DataFrame, key: str) -> DataFrame:
    """Key values occurring on two or more rows; null keys ignored."""
    return (df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("occurrences"))
            .filter(F.col("occurrences") > 1)
            .select(F.lit(table_name).alias("table_name"), F.col(key).cast("string").alias("key_value"),
                    "occurrences"))


def constraint_check(table_name: str, lines: DataFrame) -> DataFrame:
    """Warehouse column rules per line: ``violations`` and ``accepted``."""
    checks = []
    for col, required, max_len, abs_bound, int_range in schemas.CONSTRAINTS[table_name]:
        c = F.col(col)
        if required:
            checks.append((_missing(lines, col), f"not_null:{col}"))
        if max_len is not None:
            checks.append((c.isNotNull() & (F.char_length(c) > F.lit(max_len)), f"max_length:{col}"))
        if abs_bound is not None:
            checks.append((c.isNotNull() & ~F.isnan(c) & (F.abs(c) >= F.lit(abs_bound)), f"range:{col}"))
        if int_range is not None:
            checks.append((c.isNotNull() & ((c < F.lit(int_range[0])) | (c > F.lit(int_range[1]))), f"range:{col}"))
    v = rule_list(*checks)
    return lines.select(F.lit(table_name).alias("table_name"), "source_file", "line_no",
                        (F.size(v) == 0).alias("accepted"), v.alias("violations"))


def orphan_exams(exam_lines: DataFrame, patients: DataFrame) -> DataFrame:
    """Exam lines whose patient id is null or unknown to the loaded patients."""
    known = patients.select("patient_id")
    cols = ["exam_id", "patient_id", "source_file", "line_no"]
    unknown = exam_lines.filter(F.col("patient_id").isNotNull()).join(known, "patient_id", "left_anti")
    null_pid = exam_lines.filter(F.col("patient_id").isNull())
    return unknown.select(*cols).unionByName(null_pid.select(*cols))


def foreign_key_violations(relation: str, rows: DataFrame, ref_col: str, known: DataFrame,
                           known_col: str) -> DataFrame:
    """Referencing values with no match, with how many rows carry each."""
    # Counted before the join, so that a value on very many rows is one row in it.
    counts = rows.filter(F.col(ref_col).isNotNull()).groupBy(ref_col).agg(F.count(F.lit(1)).alias("row_count"))
    return counts.join(known.select(F.col(known_col).alias(ref_col)), ref_col, "left_anti").select(
        F.lit(relation).alias("relation"), F.col(ref_col).cast("string").alias("key_value"), "row_count")


def rows_with_known_refs(rows: DataFrame, refs: list[tuple[str, DataFrame, str]]) -> DataFrame:
    """Rows whose non-null references all match (semi joins; nulls pass)."""
    out = rows
    for ref_col, known, known_col in refs:
        k = known.select(F.col(known_col).alias(ref_col)).distinct()
        matched = out.filter(F.col(ref_col).isNotNull()).join(k, ref_col, "left_semi")
        out = matched.unionByName(out.filter(F.col(ref_col).isNull()))
    return out


SEXES = ["M", "F"]
RISKS = ["low", "medium", "high"]
EXAM_TYPES = ["abdominal", "cardiac", "obstetric", "vascular"]
REQUEST_FIELDS = ["age", "sex", "risk_category", "device_id", "exam_type", "image_quality_score"]


def request_violations() -> Column:
    """Failing request fields, in field order; exact, case-sensitive matching."""
    q = F.col("image_quality_score")
    age = F.col("age")
    return rule_list(
        (age.isNull() | (age < F.lit(0)) | (age > F.lit(120)), "age"),
        (F.col("sex").isNull() | ~F.col("sex").isin(SEXES), "sex"),
        (F.col("risk_category").isNull() | ~F.col("risk_category").isin(RISKS), "risk_category"),
        (F.col("device_id").isNull(), "device_id"),
        (F.col("exam_type").isNull() | ~F.col("exam_type").isin(EXAM_TYPES), "exam_type"),
        (q.isNull() | F.isnan(q) | (q < F.lit(0.0)) | (q > F.lit(1.0)), "image_quality_score"),
    )


def validate_requests(requests: DataFrame) -> DataFrame:
    """One row per request id (retries repeat whole rows), with its violations."""
    distinct = requests.dropDuplicates(["request_id"])
    v = request_violations()
    return distinct.withColumn("violations", v).withColumn("valid", F.size("violations") == 0)
