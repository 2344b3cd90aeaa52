"""Validated, idempotent loads of the three feeds into the warehouse.

Each load reads every landed line once, splits lines into valid and
quarantined ones, and appends to its target only the rows the target does
not hold yet, so rerunning a load over the same files adds nothing.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from echofleet import schemas
from echofleet.operators import cleaning
from echofleet.sources.feeds import distinct_lines, landed_state, read_feed
from echofleet.sources.warehouse import DIM_PATIENTS, FACT_EXAMS, FACT_TELEMETRY, Warehouse


@dataclass
class LoadRun:
    """One batch: its id, its batch time and the counts of its stages."""

    run_id: str = field(default_factory=lambda: uuid.uuid4().hex[:12])
    batch_ts: dt.datetime = field(default_factory=lambda: dt.datetime.now().replace(microsecond=0))
    counts: dict = field(default_factory=dict)
    loaded: set = field(default_factory=set)

    def record(self, feed: str, extracted: int, validated: int, loaded: int) -> None:
        self.counts[feed] = {"extracted": extracted, "validated": validated, "loaded": loaded}
        self.loaded.add(feed)


def _batch_ts(run: LoadRun):
    return F.lit(run.batch_ts).cast("timestamp_ntz")


def quarantine(wh: Warehouse, name: str, dropped_lines: DataFrame, run: LoadRun) -> None:
    """Append newly dropped lines with their rules; lines already held are skipped."""
    dropped = dropped_lines.withColumn("rule", F.col("rules")[0]).withColumn("run_id", F.lit(run.run_id))
    table = f"quarantine_{name}"
    if wh.exists(table):
        held = wh.read(table).select(*schemas.LINE_KEY)
        dropped = dropped.join(held, schemas.LINE_KEY, "left_anti")
    wh.append(table, dropped)


def _append_count(wh: Warehouse, name: str, rows: DataFrame, **kw) -> tuple[int, dict]:
    """Append and return (rows added, meta of the table's version after it)."""
    before = wh.version(name)
    after = wh.append(name, rows, **kw)
    added = after.meta.get("last_rows", 0) if (before is None or after.number != before.number) else 0
    return added, after.meta


def _split(feed: DataFrame, predicate, check) -> tuple[DataFrame, DataFrame]:
    """Distinct valid lines, and distinct dropped lines with their rules.

    The validity test runs before the line dedup: copies of a line are equal,
    so they pass or fail together, and null tests reach the parquet scan.
    """
    valid_lines = distinct_lines(feed.filter(predicate))
    dropped = check(distinct_lines(feed.filter(~predicate)))
    return valid_lines, dropped


def load_patients(wh: Warehouse, feed: DataFrame, run: LoadRun, order: list[str] | None = None) -> int:
    """Keep-first patient load; a patient already in the dimension keeps its row."""
    valid_lines, dropped = _split(feed, cleaning.patient_predicate(), cleaning.check_patients)
    valid_lines = valid_lines.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        extracted = feed.count()
        validated = valid_lines.count()
        quarantine(wh, "patients", dropped, run)
        rows = cleaning.patient_rows(valid_lines, order)
        if wh.exists(DIM_PATIENTS):
            rows = rows.join(wh.read(DIM_PATIENTS).select("patient_id"), "patient_id", "left_anti")
        rows = rows.withColumn("created_at", _batch_ts(run)).select(
            "patient_id", "age", "sex", "risk_category", "created_at", "source_file", "line_no")
        loaded, _ = _append_count(wh, DIM_PATIENTS, rows)
    finally:
        valid_lines.unpersist()
    assert_unique(wh.patients(), ["patient_id"], DIM_PATIENTS)
    run.record("patients", extracted, validated, loaded)
    return loaded


def load_exams(wh: Warehouse, feed: DataFrame, run: LoadRun, order: list[str] | None = None,
               require_patients: bool = True) -> int:
    """Keep-first exam load; runs only after this run's patient load."""
    if require_patients and "patients" not in run.loaded:
        raise RuntimeError("the exam load needs the patient load of the same run to finish first")
    valid_lines, dropped = _split(feed, cleaning.exam_predicate(), cleaning.check_exams)
    valid_lines = valid_lines.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        extracted = feed.count()
        validated = valid_lines.count()
        quarantine(wh, "exams", dropped, run)
        rows = cleaning.exam_rows(valid_lines, order)
        if wh.exists(FACT_EXAMS):
            rows = rows.join(wh.read(FACT_EXAMS).select("exam_id"), "exam_id", "left_anti")
        rows = rows.withColumn("loaded_at", _batch_ts(run)).select(
            *[f.name for f in schemas.FACT_EXAMS.fields], "source_file", "line_no")
        loaded, _ = _append_count(wh, FACT_EXAMS, rows)
    finally:
        valid_lines.unpersist()
    assert_unique(wh.exams(), ["exam_id"], FACT_EXAMS)
    run.record("exams", extracted, validated, loaded)
    return loaded


def load_telemetry(wh: Warehouse, feed: DataFrame, run: LoadRun) -> int:
    """Every valid reading once, with an id above the table's current maximum.

    The fact table is stored by reading date and sorted by device and time.
    Only the dates the batch touches are read back to skip lines already held;
    their range comes from a scan of the feed, which copies do not change.
    """
    predicate = cleaning.telemetry_predicate()
    valid = feed.filter(predicate)
    quarantine(wh, "telemetry", cleaning.check_telemetry(distinct_lines(feed.filter(~predicate))), run)
    rows = cleaning.clean_telemetry_values(valid)
    current = wh.version(FACT_TELEMETRY)
    max_id = int(current.meta.get("max_telemetry_id", 0)) if current else 0
    again = current is not None and bool(current.segments)
    if again:
        span = valid.agg(F.min(F.to_date("timestamp")).alias("lo"), F.max(F.to_date("timestamp")).alias("hi")).first()
        held = wh.telemetry_stored().filter(F.col("reading_date").between(span["lo"], span["hi"]))
        rows = rows.join(held.select(*schemas.LINE_KEY), schemas.LINE_KEY, "left_anti")
    # Copies of a line are equal, so the ranges of the stored order bring them
    # together: one shuffle serves both. Ids are taken after it, inside the
    # task that writes the rows: a retried task renumbers only its own output.
    order = ["reading_date", "device_id", "timestamp"]
    rows = rows.withColumn("reading_date", F.to_date("timestamp")).repartitionByRange(*order)
    rows = rows.dropDuplicates([*order, *schemas.LINE_KEY]).select(
        (F.lit(max_id + 1) + F.monotonically_increasing_id()).alias("telemetry_id"),
        "device_id", "timestamp", "cpu_utilization", "memory_utilization", "error_count", "uptime_flag",
        "uptime_seconds", "source_file", "line_no", _batch_ts(run).alias("loaded_at"), "reading_date",
    )
    loaded, _ = _append_count(wh, FACT_TELEMETRY, rows, partition_by=["reading_date"],
                              sort_by=["device_id", "timestamp"], track_max="telemetry_id")
    # A first load takes every valid line.
    validated = valid.select(*schemas.LINE_KEY).distinct().count() if again else loaded
    run.record("telemetry", feed.count(), validated, loaded)
    return loaded


def assert_unique(df: DataFrame, key: list[str], label: str) -> None:
    dup = df.groupBy(*key).count().filter(F.col("count") > 1).limit(1).count()
    if dup:
        raise AssertionError(f"{label}: key {key} is not unique after the load")


# Jobs over a landing folder -------------------------------------------------

def loaded_warehouse(spark: SparkSession, landing_dir: str, feeds=("patients", "exams", "telemetry")) -> Warehouse:
    """The warehouse of a landing folder with the given feeds loaded.

    A feed loads again whenever its landed files have changed since its last
    load, and adds only lines that are new. Exams need patients, so asking for
    exams loads patients first.
    """
    wh = Warehouse.for_landing(spark, landing_dir)
    tables = {"patients": "patient_feed", "exams": "exam_feed", "telemetry": "telemetry_feed"}
    states = {f: landed_state(spark, landing_dir, t) for f, t in tables.items()
              if f in feeds or (f == "patients" and "exams" in feeds)}
    marks = wh.version("_load_marks").meta if wh.exists("_load_marks") else {}
    need = [f for f, state in states.items() if marks.get(f"loaded_{f}") != state]
    if not need:
        return wh
    run = LoadRun()
    if "patients" in need:
        load_patients(wh, read_feed(spark, landing_dir, "patient_feed"), run)
    else:
        run.loaded.add("patients")
    if "exams" in need:
        load_exams(wh, read_feed(spark, landing_dir, "exam_feed"), run)
    if "telemetry" in need:
        load_telemetry(wh, read_feed(spark, landing_dir, "telemetry_feed"), run)
    wh.ensure("_load_marks", _marks_schema())
    wh.set_meta("_load_marks", {f"loaded_{f}": states[f] for f in need})
    return wh


def _marks_schema():
    from pyspark.sql import types as T
    return T.StructType([T.StructField("mark", T.StringType())])


def load_patient_feed(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Patient dimension after a validated keep-first load of every landed line."""
    return loaded_warehouse(spark, landing_dir, ("patients",)).patients()


def load_exam_feed(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Exam fact table after the patient load and a validated keep-first exam load."""
    return loaded_warehouse(spark, landing_dir, ("patients", "exams")).exams()


def load_telemetry_feed(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Telemetry fact table: every valid reading once, with generated ids."""
    return loaded_warehouse(spark, landing_dir, ("telemetry",)).telemetry()
