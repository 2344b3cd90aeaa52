"""Reading the landed feeds.

A landing folder holds one parquet table per feed, one row per landed data
line. Files that landed twice repeat their lines exactly, so the identity of
a line is (source_file, line_no).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from echofleet import schemas
from echofleet.sources.tables import files_state, path_exists


def feed_path(landing_dir: str, name: str) -> str:
    return f"{landing_dir.rstrip('/')}/{name}.parquet"


def read_feed(spark: SparkSession, landing_dir: str, name: str) -> DataFrame:
    """One landed table with its declared schema; a missing table is an error."""
    path = feed_path(landing_dir, name)
    if not path_exists(spark, path):
        raise FileNotFoundError(f"missing input feed {path}")
    return spark.read.schema(schemas.FEEDS[name]).parquet(path)


def landed_state(spark: SparkSession, landing_dir: str, *names: str) -> str:
    """Changes whenever a file of one of the feeds lands, changes or goes."""
    return " ".join(files_state(spark, feed_path(landing_dir, n)) for n in names)


def distinct_lines(feed: DataFrame) -> DataFrame:
    """Each (source_file, line_no) once; copies of a line carry equal values."""
    return feed.dropDuplicates(schemas.LINE_KEY)


ARRIVAL_ORDER = ["source_file", "line_no"]
