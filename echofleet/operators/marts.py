"""Feature tables and reporting views over the loaded star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from echofleet.functions.columns import follow_up_target, ntz_micros, pct_half_up
from echofleet.functions.quantiles import exact_quantiles

FOLLOW_UP = "follow_up_required"


def modeling_dataset(exams: DataFrame, patients: DataFrame) -> DataFrame:
    """Exams inner-joined to their patients, with the binary follow-up target."""
    p = patients.select("patient_id", F.col("age").cast("int").alias("age"), "sex", "risk_category")
    e = exams.select("exam_id", "patient_id", "device_id", "exam_type", "exam_timestamp",
                     F.col("image_quality_score").cast("double").alias("image_quality_score"), "outcome_label")
    joined = e.join(p, "patient_id", "inner")
    return joined.select(
        "exam_id", "patient_id", "age", "sex", "risk_category", "device_id", "exam_type", "exam_timestamp",
        "image_quality_score", "outcome_label", follow_up_target(F.col("outcome_label")).alias("target"),
    )


def patient_features(patients: DataFrame, exams: DataFrame) -> DataFrame:
    """Per patient: exam count, mean quality and follow-ups; patients without exams kept.

    Exams are aggregated per patient before the join, so the join sees one
    row per patient on each side.
    """
    per_patient = exams.groupBy("patient_id").agg(
        F.count("exam_id").alias("total_exams"),
        F.avg(F.col("image_quality_score").cast("double")).alias("avg_image_quality"),
        F.count_if(F.col("outcome_label") == F.lit(FOLLOW_UP)).alias("follow_up_count"),
    )
    p = patients.select("patient_id", F.col("age").cast("int").alias("age"), "sex", "risk_category")
    joined = p.join(per_patient, "patient_id", "left")
    return joined.select(
        "patient_id", "age", "sex", "risk_category",
        F.coalesce("total_exams", F.lit(0)).cast("long").alias("total_exams"),
        "avg_image_quality",
        F.coalesce("follow_up_count", F.lit(0)).cast("long").alias("follow_up_count"),
    )


def device_uptime_stats(telemetry: DataFrame) -> DataFrame:
    return telemetry.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("telemetry_points"),
        F.avg("cpu_utilization").alias("avg_cpu_usage"),
        F.avg("memory_utilization").alias("avg_memory_usage"),
        F.sum(F.col("error_count").cast("long")).alias("total_errors"),
        F.max("uptime_seconds").alias("max_uptime_seconds"),
    )


def device_error_summary(telemetry: DataFrame) -> DataFrame:
    return telemetry.groupBy("device_id").agg(
        F.sum(F.col("error_count").cast("long")).alias("total_errors"),
        F.avg("cpu_utilization").alias("avg_cpu_usage"),
        F.avg("memory_utilization").alias("avg_memory_usage"),
    )


def exam_volume_by_day(exams: DataFrame) -> DataFrame:
    return exams.groupBy(F.to_date("exam_timestamp").alias("exam_date")).agg(
        F.count(F.lit(1)).alias("exam_count"))


def follow_up_rate_by_risk(modeling: DataFrame) -> DataFrame:
    agg = modeling.groupBy("risk_category").agg(
        F.count(F.lit(1)).alias("total_exams"),
        F.count_if(F.col("outcome_label") == F.lit(FOLLOW_UP)).alias("follow_up_exams"),
    )
    return agg.withColumn("follow_up_rate_pct", pct_half_up(F.col("follow_up_exams"), F.col("total_exams")))


def class_distribution(modeling: DataFrame) -> DataFrame:
    labelled = modeling.filter(F.col("outcome_label").isNotNull())
    counts = labelled.groupBy("outcome_label").agg(F.count(F.lit(1)).alias("exam_count"))
    total = Window.partitionBy()
    # The window spans the per-label counts only: one row per distinct label.
    return counts.withColumn("share", F.col("exam_count") / F.sum("exam_count").over(total))


def row_counts(named: dict[str, DataFrame]) -> DataFrame:
    """One (metric, value) row per named frame's row count."""
    parts = [df.agg(F.count(F.lit(1)).alias("value")).select(F.lit(name).alias("metric"), "value")
             for name, df in named.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def resource_projection(patients: DataFrame) -> DataFrame:
    """Patients as compact JSON Patient resources (no birth date exists)."""
    gender = (F.when(F.col("sex") == F.lit("M"), F.lit("male"))
              .when(F.col("sex") == F.lit("F"), F.lit("female")).otherwise(F.lit("unknown")))
    resource = F.to_json(F.struct(
        F.lit("Patient").alias("resourceType"),
        F.col("patient_id").cast("string").alias("id"),
        gender.alias("gender"),
        F.col("risk_category").alias("riskCategory"),
    ))
    return patients.select("patient_id", resource.alias("resource"))


RESOURCE_SCHEMA = "resourceType string, id string, gender string, riskCategory string"


def parse_resource(resources: DataFrame) -> DataFrame:
    return resources.withColumn("parsed", F.from_json("resource", RESOURCE_SCHEMA))


def errors_before_exam(exams: DataFrame, telemetry: DataFrame, hours: int = 72) -> DataFrame:
    """Readings and errors of the exam's device in [t - hours, t) for each exam.

    Readings are first summed per (device, minute) and turned into running
    totals per device; a window of one device spans at most the minutes of the
    time range, however many readings the device sends. The whole minutes
    inside an exam's window are the difference of two running totals, found
    by an as-of lookup (lookup points sorted in among the minutes' rows). The
    two partial minutes at the window's edges are counted from the raw
    readings of just those minutes.
    """
    minute_us = 60 * 1_000_000
    t_us = ntz_micros(F.col("exam_timestamp"))
    e = exams.select("exam_id", "device_id", "exam_timestamp",
                     F.col("image_quality_score").cast("double").alias("image_quality_score"),
                     t_us.alias("t_us"))
    e = e.withColumn("a_us", F.col("t_us") - F.lit(hours * 60 * minute_us))
    # First whole minute at or after a, last whole minute boundary at or before t.
    e = (e.withColumn("m_lo", F.ceil(F.col("a_us") / F.lit(minute_us)).cast("long"))
          .withColumn("m_hi", F.floor(F.col("t_us") / F.lit(minute_us)).cast("long")))
    valid = e.filter(F.col("device_id").isNotNull() & F.col("t_us").isNotNull())

    r = telemetry.select("device_id", ntz_micros(F.col("timestamp")).alias("ts_us"),
                         F.col("error_count").cast("long").alias("err"))
    r = r.withColumn("minute", F.floor(F.col("ts_us") / F.lit(minute_us)).cast("long"))
    by_minute = r.groupBy("device_id", "minute").agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("err"), F.lit(0))
                                                .alias("e"))

    # Running totals C(k) over minutes <= k, looked up at k = m_hi - 1 and k = m_lo - 1.
    points = valid.filter(F.col("m_hi") > F.col("m_lo")).select(
        "device_id", "exam_id", F.explode(F.array(
            F.struct((F.col("m_hi") - 1).alias("minute"), F.lit(1).alias("sign")),
            F.struct((F.col("m_lo") - 1).alias("minute"), F.lit(-1).alias("sign")))).alias("pt")
    ).select("device_id", "exam_id", "pt.minute", "pt.sign")
    rows = (by_minute.select("device_id", "minute", "n", "e", F.lit(None).cast("long").alias("exam_id"),
                          F.lit(0).alias("sign"))
            .unionByName(points.select("device_id", "minute", F.lit(None).cast("long").alias("n"),
                                       F.lit(None).cast("long").alias("e"), "exam_id", "sign")))
    upto = (Window.partitionBy("device_id").orderBy("minute", F.col("exam_id").asc_nulls_first())
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    looked = (rows.withColumn("cn", F.sum("n").over(upto)).withColumn("ce", F.sum("e").over(upto))
              .filter(F.col("exam_id").isNotNull()))
    full = looked.groupBy("exam_id").agg(
        F.sum(F.col("sign") * F.coalesce(F.col("cn"), F.lit(0))).alias("n"),
        F.sum(F.col("sign") * F.coalesce(F.col("ce"), F.lit(0))).alias("e"))

    # Partial edge minutes: [a, m_lo) lies in minute m_lo - 1; [m_hi, t) lies in minute m_hi.
    edges = valid.select("exam_id", "device_id", "a_us", "t_us", "m_lo", "m_hi",
                         F.explode(F.array_distinct(F.array(F.col("m_lo") - 1, F.col("m_hi")))).alias("minute"))
    edge_hits = (edges.join(r, ["device_id", "minute"], "inner")
                 .filter((F.col("ts_us") >= F.col("a_us")) & (F.col("ts_us") < F.col("t_us"))
                         & ((F.col("ts_us") < F.col("m_lo") * F.lit(minute_us))
                            | (F.col("ts_us") >= F.col("m_hi") * F.lit(minute_us))))
                 .groupBy("exam_id").agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("err"), F.lit(0)).alias("e")))

    parts = full.unionByName(edge_hits).groupBy("exam_id").agg(F.sum("n").alias("n"), F.sum("e").alias("e"))
    out = e.join(parts, "exam_id", "left")
    return out.select(
        "exam_id", "device_id", "exam_timestamp", "image_quality_score",
        F.coalesce("n", F.lit(0)).cast("long").alias("readings_72h"),
        F.coalesce("e", F.lit(0)).cast("long").alias("errors_72h"),
    )


NUMERIC_TYPES = ("tinyint", "smallint", "int", "bigint", "float", "double")


def describe_all(df: DataFrame, skip: tuple[str, ...] = ("exam_timestamp",)) -> DataFrame:
    """One profile row per column: moments and exact quartiles for numbers,
    distinct count and most frequent value for text.

    Quartiles interpolate linearly between order statistics. They are searched
    by rank and the most frequent value is a plain aggregate, so no single task
    holds or sorts the values of a column.
    """
    cols = [(f.name, f.dataType.simpleString()) for f in df.schema.fields if f.name not in skip]
    num = [c for c, t in cols if t in NUMERIC_TYPES or t.startswith("decimal")]
    txt = [c for c, t in cols if c not in num]
    rows = []
    if num:
        stats = df.agg(*[e for c in num for e in (
            F.count(c).alias(f"{c}__count"), F.avg(F.col(c).cast("double")).alias(f"{c}__mean"),
            F.stddev_samp(F.col(c).cast("double")).alias(f"{c}__std"),
            F.min(F.col(c).cast("double")).alias(f"{c}__min"), F.max(F.col(c).cast("double")).alias(f"{c}__max"))])
        stack = F.explode(F.array(*[F.struct(
            F.lit(c).alias("column_name"), F.col(f"{c}__count").alias("count"), F.col(f"{c}__mean").alias("mean"),
            F.col(f"{c}__std").alias("std"), F.col(f"{c}__min").alias("min"), F.col(f"{c}__max").alias("max"))
            for c in num])).alias("s")
        moments = stats.select(stack).select("s.*")
        quart = df.sparkSession.createDataFrame(
            [(c, *exact_quantiles(df, c, [0.25, 0.5, 0.75])) for c in num],
            "column_name string, p25 double, p50 double, p75 double")
        rows.append(moments.join(quart, "column_name", "left").select(
            "column_name", "count", "mean", "std", "min", "p25", "p50", "p75", "max",
            F.lit(None).cast("long").alias("distinct"), F.lit(None).cast("string").alias("top"),
            F.lit(None).cast("long").alias("freq")))
    if txt:
        long = df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"),
                                                      F.col(c).cast("string").alias("v")) for c in txt])).alias("s")
                         ).select("s.*")
        counts = long.filter(F.col("v").isNotNull()).groupBy("column_name", "v").agg(F.count(F.lit(1)).alias("n"))
        top = (counts.groupBy("column_name").agg(F.min(F.struct((-F.col("n")).alias("less"), "v")).alias("first"))
               .select("column_name", F.col("first.v").alias("top"), (-F.col("first.less")).alias("freq")))
        per = counts.groupBy("column_name").agg(F.sum("n").alias("count"), F.count(F.lit(1)).alias("distinct"))
        present = df.sparkSession.createDataFrame([(c,) for c in txt], "column_name string")
        t = present.join(per, "column_name", "left").join(top, "column_name", "left")
        rows.append(t.select(
            "column_name", F.coalesce("count", F.lit(0)).cast("long").alias("count"),
            *[F.lit(None).cast("double").alias(c) for c in ("mean", "std", "min", "p25", "p50", "p75", "max")],
            F.coalesce("distinct", F.lit(0)).cast("long").alias("distinct"), "top", "freq"))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    types = df.sparkSession.createDataFrame(cols, "column_name string, data_type string")
    return types.join(out, "column_name", "inner").select(
        "column_name", "data_type", "count", "mean", "std", "min", "p25", "p50", "p75", "max",
        "distinct", "top", "freq")


def features_by_type(df: DataFrame, drop: tuple[str, ...] = ("exam_id", "patient_id")) -> tuple[list[str], list[str]]:
    """Model inputs from the schema: text columns as categorical, numbers as
    numeric, minus identifiers and any listed column."""
    categorical, numeric = [], []
    for f in df.schema.fields:
        if f.name in drop:
            continue
        t = f.dataType.simpleString()
        if t == "string":
            categorical.append(f.name)
        elif t in NUMERIC_TYPES or t.startswith("decimal"):
            numeric.append(f.name)
    return categorical, numeric


def preview(df: DataFrame, key: list[str], n: int = 5) -> DataFrame:
    """The first n rows in key order (a bounded top-n, not a full sort)."""
    return df.orderBy(*key).limit(n)


def project_rename(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Pick the mapped columns, in mapping order, under their new names."""
    return df.select(*[F.col(old).alias(new) for old, new in mapping.items()])


def device_hourly_rollup(telemetry: DataFrame) -> DataFrame:
    """Per device and clock hour: readings, mean CPU and memory, errors and
    readings with the device down. A map-side combined aggregate, so a busy
    device costs no more than a quiet one after the first stage."""
    hour = F.date_trunc("hour", F.col("timestamp")).cast("timestamp_ntz")
    return telemetry.groupBy("device_id", hour.alias("hour_start")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg("cpu_utilization").alias("avg_cpu_usage"),
        F.avg("memory_utilization").alias("avg_memory_usage"),
        F.sum(F.col("error_count").cast("long")).alias("total_errors"),
        F.count_if(F.col("uptime_flag") == 0).alias("down_readings"),
    )
