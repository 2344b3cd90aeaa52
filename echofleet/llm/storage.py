"""Intermediate tables and column names shared by the corpus operators."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from echofleet.session import shared_dir


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the cluster's shared folder and read it back.

    The written copy survives lost executors, is computed once, and gives the
    planner its true size, so a later join broadcasts it only when it is
    small.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/echofleet/{spark.sparkContext.applicationId}/corpus/{label}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def fresh(df: DataFrame, *names: str) -> list[str]:
    """The given names, each with underscores appended until ``df`` has no such column."""
    taken = {c.lower() for c in df.columns}
    out = []
    for name in names:
        while name.lower() in taken:
            name += "_"
        taken.add(name.lower())
        out.append(name)
    return out


def text_mark(text: Column) -> Column:
    """A 64-bit mark of a text. With the document's id it names a row, so that
    rows which share an id but not a text stay apart."""
    return F.xxhash64(F.coalesce(text, F.lit("")))
