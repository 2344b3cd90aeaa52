"""Bulk loads of landed CSV files into typed staging tables, all or nothing.

A load writes every table to a folder of its own first. Only when all files of
all tables have been read without a fault are the catalog's tables pointed at
the new folders, so a failed load leaves the tables as they were.
"""

from __future__ import annotations

import uuid

from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from echofleet import schemas
from echofleet.sources.tables import path_exists, remove_folder

#: Feed columns in the order of the files.
STAGED = {
    f"stg_{name}": T.StructType([f for f in schemas.FEEDS[feed].fields if f.name not in (*schemas.LINE_KEY, "uptime_seconds")])
    for name, feed in (("telemetry", "telemetry_feed"), ("patients", "patient_feed"), ("exams", "exam_feed"))
}


def read_positional(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """CSV files whose fields bind to ``schema`` by position; each file's first line is skipped.

    An empty field is null and a quoted empty one is an empty text. Reading
    fails, with the file's name, on a line with too few or too many fields or
    with a value that its column can't hold. Everything else is kept as it is.
    """
    if not path_exists(spark, folder):
        raise FileNotFoundError(f"input folder {folder} does not exist")
    return (spark.read.schema(schema).option("header", True).option("enforceSchema", True).option("mode", "FAILFAST")
            .option("recursiveFileLookup", True).option("pathGlobFilter", "*.csv").option("escape", '"').option("nullValue", "\0")
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(folder))


def bulk_load(spark: SparkSession, folders: dict[str, str], target: str, database: str = "staging") -> None:
    """Replace staging tables by the files of the given folders.

    ``folders`` maps names of ``STAGED`` to folders of CSV files. Tables that
    aren't named keep their rows. ``target`` is where the data goes.
    """
    written = {}
    try:
        for table, folder in folders.items():
            path = f"{target}/{table}/{uuid.uuid4().hex}"
            written[table] = path
            read_positional(spark, folder, STAGED[table]).write.parquet(path)
    except (PySparkException, Py4JError) as error:
        for path in written.values():
            remove_folder(spark, path)
        raise ValueError(f"nothing was loaded: {_cause(error)}") from error
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for table, path in written.items():
        name = f"{database}.{table}"
        if spark.catalog.tableExists(name):
            spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
            spark.catalog.refreshTable(name)
        else:
            spark.catalog.createTable(name, path, "parquet", STAGED[table])


def _cause(error: Exception) -> str:
    """The part of Spark's message that names the file, and the line's fault."""
    named = [line.strip() for line in str(error).splitlines() if "reading file" in line or "Malformed records" in line]
    return " ".join(dict.fromkeys(named)) or str(error).partition("\n")[0]
