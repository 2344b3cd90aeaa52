"""The daily batch, its backfill replay, staged upserts, the clustered fact
layout and the JSON hand-off between stages."""

from __future__ import annotations

import hashlib
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from echofleet import schemas
from echofleet.functions.columns import file_date
from echofleet.operators import cleaning
from echofleet.plans import anomaly_jobs
from echofleet.plans.loading import LoadRun, load_exams, load_patients, load_telemetry, loaded_warehouse
from echofleet.session import run_folder
from echofleet.sources.feeds import distinct_lines, landed_state, read_feed
from echofleet.sources.warehouse import DIM_PATIENTS, FACT_EXAMS, FACT_TELEMETRY, Warehouse
from echofleet.sources.writers import read_json_records, write_json_records

FEEDS = [("patients", "patient_feed"), ("exams", "exam_feed"), ("telemetry", "telemetry_feed")]
STAGES = ["extracted", "validated", "loaded"]


def run_daily_batch(spark: SparkSession, landing_dir: str, wh: Warehouse) -> DataFrame:
    """Extract, validate and load the three feeds, then score the loaded telemetry.

    Patients load before exams; scoring runs after the telemetry load and
    writes the scored readings and the per-device summary. Every load skips
    rows its target already holds, so a failed run can simply be retried.
    """
    feeds = {name: read_feed(spark, landing_dir, table) for name, table in FEEDS}
    run = LoadRun()
    load_patients(wh, feeds["patients"], run)
    load_exams(wh, feeds["exams"], run)
    load_telemetry(wh, feeds["telemetry"], run)
    anomaly_jobs.detection_run(wh)
    rows = [(feed, stage, int(run.counts[feed][stage])) for feed, _ in FEEDS for stage in STAGES]
    return spark.createDataFrame(rows, "feed string, stage string, row_count bigint")


def daily_feed_load(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Row counts per feed and stage of one daily run into the batch warehouse."""
    wh = Warehouse(spark, f"{run_folder(spark, landing_dir)}/daily_batch")
    return run_daily_batch(spark, landing_dir, wh)


# Backfill --------------------------------------------------------------------

DATED_ORDER = ["file_date", "source_file", "line_no"]


def staged_feed(wh: Warehouse, spark: SparkSession, landing_dir: str, table: str) -> DataFrame:
    """A feed stored by file date, so each replay step reads only its dates."""
    feed = read_feed(spark, landing_dir, table)
    # Range-partitioned by file date first, so each date folder gets few files.
    return wh.materialize(f"landed_{table}", lambda: feed.withColumn("file_date", file_date(F.col("source_file")))
                          .repartitionByRange("file_date", "source_file", "line_no"),
                          [], partition_by=["file_date"], params={"files": landed_state(spark, landing_dir, table)})


def _added_per_date(df: DataFrame, name: str) -> DataFrame:
    return df.groupBy(file_date(F.col("source_file")).alias("file_date")).agg(F.count(F.lit(1)).alias(name))


def replay(spark: SparkSession, landing_dir: str, wh: Warehouse, days_per_step: int = 31,
           stop_after_steps: int | None = None) -> DataFrame:
    """Load landed files date by date in ascending order, resumable.

    Each step loads the files of up to ``days_per_step`` consecutive dates in
    (file date, file, line) order, so a patient or exam already loaded keeps
    its row exactly as a day-by-day replay would leave it. Finished files are
    recorded after each step; a restart goes on with the dates that have other
    files, and a repeated date adds nothing because every load skips rows
    already held.
    Counts per date are read from the targets by the file date of each row's
    line, so they stay right across stops and restarts.
    """
    staged = {name: staged_feed(wh, spark, landing_dir, table) for name, table in FEEDS}
    files = reduce(DataFrame.unionByName, [df.select("file_date", "source_file") for df in staged.values()])
    files = files.filter("file_date is not null").distinct()
    # Progress is kept per landed file, so a file that lands late for a finished date is loaded too.
    wh.ensure("backfill_progress", T.StructType([T.StructField("file_date", T.DateType()),
                                                       T.StructField("source_file", T.StringType())]))
    pending = sorted(r["file_date"] for r in files.join(wh.read("backfill_progress"), ["file_date", "source_file"], "left_anti")
                     .select("file_date").distinct().collect())
    steps = [pending[i:i + days_per_step] for i in range(0, len(pending), days_per_step)]
    for n, step in enumerate(steps):
        if stop_after_steps is not None and n >= stop_after_steps:
            break
        run = LoadRun()
        part = {name: df.filter(F.col("file_date").isin(step)) for name, df in staged.items()}
        load_patients(wh, part["patients"], run, order=DATED_ORDER)
        load_exams(wh, part["exams"], run, order=DATED_ORDER)
        load_telemetry(wh, part["telemetry"].drop("file_date"), run)
        wh.append("backfill_progress", files.filter(F.col("file_date").isin(step)))
    return backfill_report(spark, wh)


def backfill_report(spark: SparkSession, wh: Warehouse) -> DataFrame:
    if not wh.exists("backfill_progress"):
        return spark.createDataFrame([], "file_date date, patients_added bigint, exams_added bigint, "
                                         "telemetry_added bigint")
    finished = wh.read("backfill_progress").select("file_date").distinct()
    p = _added_per_date(wh.read(DIM_PATIENTS), "patients_added")
    e = _added_per_date(wh.read(FACT_EXAMS), "exams_added")
    t = _added_per_date(wh.read(FACT_TELEMETRY), "telemetry_added")
    out = finished.join(p, "file_date", "left").join(e, "file_date", "left").join(t, "file_date", "left")
    return out.select("file_date", *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                                     for c in ("patients_added", "exams_added", "telemetry_added")])


def daily_backfill_replay(spark: SparkSession, landing_dir: str) -> DataFrame:
    wh = Warehouse(spark, f"{run_folder(spark, landing_dir)}/backfill")
    return replay(spark, landing_dir, wh)


# Staged upserts ----------------------------------------------------------------

def upsert_latest(target: DataFrame, staged: DataFrame, key: str, order: list[str]) -> DataFrame:
    """Merge staged rows into a target: per key the row latest in ``order`` wins.

    Comparing order keys instead of applying files in sequence makes the
    merge idempotent: replaying an older file cannot undo a newer one.
    """
    return cleaning.keep_last(target.unionByName(staged), key, order)


def _upsert(spark: SparkSession, landing_dir: str, name: str, table: str, key: str, check, shape,
            days_per_step: int) -> DataFrame:
    wh = Warehouse(spark, f"{run_folder(spark, landing_dir)}/upserts")
    lines = distinct_lines(read_feed(spark, landing_dir, table)).withColumn("file_date", file_date(F.col("source_file")))
    valid = shape(cleaning.valid(check(lines)))
    # Progress is kept per landed file, so a file that lands late for a finished date is applied too.
    done = f"{name}_files"
    wh.ensure(done, T.StructType([T.StructField("source_file", T.StringType())]))
    valid = valid.join(wh.read(done), "source_file", "left_anti")
    pending = sorted(r["file_date"] for r in valid.select("file_date").distinct().collect())
    for i in range(0, len(pending), days_per_step):
        step = pending[i:i + days_per_step]
        wh.replace(f"stg_{name}", cleaning.keep_last(valid.filter(F.col("file_date").isin(step)), key, DATED_ORDER))
        staged = wh.read(f"stg_{name}")
        target = wh.read(name) if wh.exists(name) else staged.limit(0)
        merged = upsert_latest(target, staged, key, DATED_ORDER)
        # The merged version is written beside the current one and committed atomically.
        # A stop before the files are noted repeats the merge, which changes nothing.
        wh.replace(name, merged)
        wh.append(done, valid.filter(F.col("file_date").isin(step)).select("source_file").distinct())
    return wh.read(name) if wh.exists(name) else valid.limit(0)


def upsert_dim_patients(spark: SparkSession, landing_dir: str, days_per_step: int = 31) -> DataFrame:
    def shape(v):
        return v.select("patient_id", F.col("age").cast("smallint").alias("age"), "sex", "risk_category",
                        "source_file", "line_no", "file_date")
    out = _upsert(spark, landing_dir, "dim_patients_upserted", "patient_feed", "patient_id",
                  cleaning.check_patients, shape, days_per_step)
    return out.select("patient_id", "age", "sex", "risk_category")


def upsert_fact_exams(spark: SparkSession, landing_dir: str, days_per_step: int = 31) -> DataFrame:
    def shape(v):
        return v.select("exam_id", "patient_id", "device_id", "exam_type", "exam_timestamp",
                        F.col("image_quality_score").cast("decimal(4,2)").alias("image_quality_score"),
                        "outcome_label", "source_file", "line_no", "file_date")
    out = _upsert(spark, landing_dir, "fact_exams_upserted", "exam_feed", "exam_id", cleaning.check_exams, shape,
                  days_per_step)
    return out.select("exam_id", "patient_id", "device_id", "exam_type", "exam_timestamp", "image_quality_score",
                      "outcome_label")


# Layout and hand-off ---------------------------------------------------------------

def write_clustered_telemetry(df: DataFrame, path: str) -> None:
    """Stored by calendar date of the reading; files sorted by device then time,
    so a device and date-range filter prunes dates and skips row groups."""
    (df.withColumn("reading_date", F.to_date("timestamp"))
     .repartitionByRange("reading_date", "device_id", "timestamp")
     .sortWithinPartitions("reading_date", "device_id", "timestamp")
     .write.mode("overwrite").partitionBy("reading_date").parquet(path))


def write_clustered_exams(df: DataFrame, path: str, table: str, buckets: int = 16) -> None:
    """Bucketed by patient; within a bucket each patient's exams lie together in time order."""
    (df.repartition(buckets, "patient_id").write.mode("overwrite").bucketBy(buckets, "patient_id")
     .sortBy("patient_id", "exam_timestamp")
     .option("path", path).saveAsTable(table))


def clustered_fact_write(spark: SparkSession, landing_dir: str) -> DataFrame:
    wh = loaded_warehouse(spark, landing_dir)
    base = f"{wh.root}/clustered"
    write_clustered_telemetry(wh.telemetry(), f"{base}/fact_telemetry")
    digest = hashlib.sha1(wh.root.encode("utf-8")).hexdigest()[:10]
    write_clustered_exams(wh.exams(), f"{base}/fact_exams", f"fact_exams_by_patient_{digest}")
    cols = [f.name for f in schemas.FACT_TELEMETRY.fields]
    return spark.read.parquet(f"{base}/fact_telemetry").select(*cols)


def clustered_exams(spark: SparkSession, landing_dir: str) -> DataFrame:
    wh = loaded_warehouse(spark, landing_dir)
    digest = hashlib.sha1(wh.root.encode("utf-8")).hexdigest()[:10]
    return spark.table(f"fact_exams_by_patient_{digest}")


def feed_json_records(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Loaded patients written as JSON records and read back with the same schema."""
    wh = loaded_warehouse(spark, landing_dir, ("patients",))
    rows = wh.patients().select("patient_id", "age", "sex", "risk_category")
    schema = T.StructType([f for f in schemas.DIM_PATIENTS.fields if f.name != "created_at"])
    path = f"{wh.root}/handoff/patients_json"
    write_json_records(rows, path)
    return read_json_records(spark, path, schema)
