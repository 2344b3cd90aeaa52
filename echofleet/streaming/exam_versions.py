"""Exam stream in which a correction replaces what was stored before.

Every micro-batch appends the last valid line of each exam it saw. An exam's
current row is the last of its stored lines in feed order, which is found when
the table is read. So the order in which files are processed, a batch that
runs twice and a file that lands twice can't change the result, no batch
rewrites stored rows, and readers see a whole table at any time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from echofleet import schemas
from echofleet.functions.columns import file_date
from echofleet.operators import cleaning
from echofleet.plans.loading import LoadRun, quarantine
from echofleet.sources.feeds import distinct_lines, feed_path
from echofleet.sources.warehouse import Warehouse
from echofleet.streaming.jobs import checkpoint, feed_stream, run_stream, stream_warehouse

VERSIONS = "exam_versions"
COLUMNS = ["exam_id", "patient_id", "device_id", "exam_type", "exam_timestamp", "image_quality_score", "outcome_label"]
#: A line's place in the feed.
ORDER = ["file_date", *schemas.LINE_KEY]


def last_versions(lines: DataFrame) -> DataFrame:
    """Per exam its last line in feed order, whole, nulls included."""
    others = [c for c in lines.columns if c != "exam_id"]
    last = lines.groupBy("exam_id").agg(F.max_by(F.struct(*others), F.struct(*ORDER)).alias("last"))
    return last.select("exam_id", "last.*")


def exam_lines(feed: DataFrame) -> DataFrame:
    quality = F.col("image_quality_score").cast("decimal(4,2)").alias("image_quality_score")
    return feed.select(*[quality if c == "image_quality_score" else F.col(c) for c in COLUMNS],
                       file_date(F.col("source_file")).alias("file_date"), *schemas.LINE_KEY)


def ingest_exam_versions(stream: DataFrame, wh: Warehouse, checkpoint_dir: str) -> None:
    """Store the valid lines of all that has landed and quarantine the others with their rule."""
    def process(batch: DataFrame, epoch: int) -> None:
        valid = cleaning.exam_predicate()
        wh.append(VERSIONS, last_versions(exam_lines(batch.filter(valid))))
        quarantine(wh, "exam_versions", cleaning.check_exams(distinct_lines(batch.filter(~valid))), LoadRun(run_id=f"epoch-{epoch}"))

    run_stream(stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint_dir)
               .trigger(availableNow=True).start())


def current_exams(wh: Warehouse) -> DataFrame:
    """The exams as of the last finished micro-batch."""
    empty = T.StructType([*[f for f in schemas.FACT_EXAMS.fields if f.name in COLUMNS], T.StructField("file_date", T.DateType()),
                          T.StructField("source_file", T.StringType()), T.StructField("line_no", T.IntegerType())])
    return last_versions(wh.read(VERSIONS, empty)).select(*COLUMNS)


def stream_exam_ingest_dedup(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Exams with the values of their last valid line, kept up to date by a stream."""
    wh = stream_warehouse(spark, landing_dir)
    ingest_exam_versions(feed_stream(spark, feed_path(landing_dir, "exam_feed"), schemas.EXAM_FEED), wh, checkpoint(wh, "exam_versions"))
    return current_exams(wh)
