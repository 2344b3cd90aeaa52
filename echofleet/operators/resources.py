"""Exams and devices as linked interchange records in compact JSON."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _record(kind: str, record_id: Column, **fields: Column) -> Column:
    """The record's type, id and JSON text; a null value leaves its key out."""
    values = [F.lit(kind).alias("resourceType"), record_id.alias("id"), *[v.cast("string").alias(k) for k, v in fields.items()]]
    return F.struct(F.lit(kind).alias("resource_type"), record_id.alias("id"), F.to_json(F.struct(*values)).alias("resource"))


def exam_records(exams: DataFrame) -> DataFrame:
    """An ImagingStudy per exam, and an Observation each for its quality and its outcome, where it has one."""
    exam = F.col("exam_id").cast("string")
    reference = lambda kind, c: F.concat(F.lit(f"{kind}/"), F.col(c).cast("string"))
    study = _record("ImagingStudy", exam, subject=reference("Patient", "patient_id"), device=reference("Device", "device_id"), modality=F.lit("ultrasound"),
                    examType=F.col("exam_type"), started=F.date_format("exam_timestamp", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"))
    seen = lambda suffix, c: F.when(F.col(c).isNotNull(), _record("Observation", F.concat(exam, F.lit(suffix)), partOf=F.concat(F.lit("ImagingStudy/"), exam), code=F.lit(c), value=F.col(c)))
    records = F.filter(F.array(study, seen("-quality", "image_quality_score"), seen("-outcome", "outcome_label")), lambda r: r.isNotNull())
    return exams.select(F.explode(records).alias("r")).select("r.*")


def device_records(register: DataFrame) -> DataFrame:
    """A Device per id in the register, under the first of its names."""
    devices = register.groupBy("device_id").agg(F.min("device_name").alias("device_name"))
    return devices.select(_record("Device", F.col("device_id"), deviceName=F.col("device_name")).alias("r")).select("r.*")


def linked_records(exams: DataFrame, register: DataFrame) -> DataFrame:
    return reduce(DataFrame.unionByName, [exam_records(exams), device_records(register)])
