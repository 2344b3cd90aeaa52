"""Parquet tables with atomic versions, kept in a shared folder.

A table is a folder of immutable parquet segments plus a log of numbered JSON
entries. Each entry lists the segments of one version. Appending writes a new
segment and commits a log entry that adds it; replacing commits an entry that
lists only the new segment. Readers take the highest committed entry, so a
replace never shows a half-written table and the previous version stays
readable until the new entry lands. Parquet on its own has no such commit.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def list_names(spark: SparkSession, path: str) -> list[str]:
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(hpath))


def files_state(spark: SparkSession, path: str) -> str:
    """A digest of the names, sizes and times of all files under a path."""
    fs, hpath = _fs(spark, path)
    files, found = fs.listFiles(hpath, True), []
    while files.hasNext():
        f = files.next()
        found.append(f"{f.getPath()} {f.getLen()} {f.getModificationTime()}")
    return hashlib.sha1("\n".join(sorted(found)).encode("utf-8")).hexdigest()


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller has made in this run."""
    fs, hpath = _fs(spark, path)
    fs.delete(hpath, True)


def write_text(spark: SparkSession, path: str, text: str, overwrite: bool = False) -> bool:
    """Create a small text file; False when it exists and overwrite is off."""
    fs, hpath = _fs(spark, path)
    if not overwrite and fs.exists(hpath):
        return False
    out = fs.create(hpath, overwrite)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    return True


def read_text(spark: SparkSession, path: str) -> str:
    fs, hpath = _fs(spark, path)
    stream = fs.open(hpath)
    jvm = spark.sparkContext._jvm
    try:
        data = jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
    finally:
        stream.close()
    return bytes(data).decode("utf-8")


@dataclass
class Version:
    number: int
    segments: list[str]
    schema: T.StructType
    partition_by: list[str] = field(default_factory=list)
    meta: dict = field(default_factory=dict)

    def content(self) -> str:
        """A digest of the stored rows; notes in ``meta`` don't change it."""
        return hashlib.sha1(" ".join(self.segments).encode("utf-8")).hexdigest()


class TableStore:
    """Named tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _log(self, name: str) -> str:
        return f"{self.path(name)}/_log"

    def version(self, name: str) -> Version | None:
        entries = [n for n in list_names(self.spark, self._log(name)) if n.endswith(".json")]
        if not entries:
            return None
        latest = entries[-1]
        doc = json.loads(read_text(self.spark, f"{self._log(name)}/{latest}"))
        return Version(
            number=int(latest.split(".")[0]),
            segments=doc["segments"],
            schema=T.StructType.fromJson(doc["schema"]),
            partition_by=doc.get("partition_by", []),
            meta=doc.get("meta", {}),
        )

    def exists(self, name: str) -> bool:
        return self.version(name) is not None

    def read(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        """Current version; an empty frame of ``schema`` when the table is absent."""
        v = self.version(name)
        if v is None:
            if schema is None:
                raise FileNotFoundError(f"table {name} does not exist under {self.root}")
            return self.spark.createDataFrame([], schema)
        if not v.segments:
            return self.spark.createDataFrame([], v.schema)
        base = f"{self.path(name)}/data"
        paths = [f"{base}/seg={s}" for s in v.segments if path_exists(self.spark, f"{base}/seg={s}")]
        if not paths:
            return self.spark.createDataFrame([], v.schema)
        reader = self.spark.read.option("basePath", base)
        full = T.StructType(list(v.schema.fields) + [T.StructField("seg", T.StringType())])
        df = reader.schema(full).parquet(*paths)
        return df.select(*[f.name for f in v.schema.fields])

    def _commit(self, name: str, version: Version) -> None:
        doc = {
            "segments": version.segments,
            "schema": json.loads(version.schema.json()),
            "partition_by": version.partition_by,
            "meta": version.meta,
        }
        entry = f"{self._log(name)}/{version.number:010d}.json"
        if not write_text(self.spark, entry, json.dumps(doc)):
            raise RuntimeError(f"table {name} changed while writing version {version.number}")

    def _write_segment(self, name: str, df: DataFrame, partition_by: list[str], sort_by: list[str] | None) -> str:
        seg = uuid.uuid4().hex
        out = f"{self.path(name)}/data/seg={seg}"
        if sort_by:
            df = df.sortWithinPartitions(*(partition_by + sort_by))
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(out)
        return seg

    def replace(self, name: str, df: DataFrame, partition_by: list[str] | None = None,
                sort_by: list[str] | None = None, meta: dict | None = None) -> Version:
        """Write ``df`` as the next version, alone."""
        partition_by = partition_by or []
        current = self.version(name)
        seg = self._write_segment(name, df, partition_by, sort_by)
        v = Version((current.number + 1) if current else 1, [seg], _ordered_schema(df, partition_by),
                    partition_by, meta or {})
        self._commit(name, v)
        return v

    def append(self, name: str, df: DataFrame, partition_by: list[str] | None = None,
               sort_by: list[str] | None = None, meta: dict | None = None, track_max: str | None = None) -> Version:
        """Add ``df`` as a new segment of the next version.

        The written segment is counted once (and ``track_max`` maximised) from
        its files; the count is kept as ``last_rows`` in the version's meta.
        An append that wrote no rows commits nothing.
        """
        current = self.version(name)
        if current is not None:
            partition_by = current.partition_by
        partition_by = partition_by or []
        seg = self._write_segment(name, df, partition_by, sort_by)
        seg_path = f"{self.path(name)}/data/seg={seg}"
        stats = {"last_rows": 0}
        if path_exists(self.spark, seg_path):
            files = self.spark.read.option("recursiveFileLookup", True).schema(
                T.StructType([f for f in df.schema.fields if f.name not in partition_by])).parquet(seg_path)
            aggs = [F.count(F.lit(1)).alias("n")] + ([F.max(track_max).alias("m")] if track_max else [])
            row = files.agg(*aggs).first()
            stats["last_rows"] = int(row["n"])
            if track_max and row["m"] is not None:
                stats[f"max_{track_max}"] = int(row["m"])
        if current is not None and stats["last_rows"] == 0:
            # Nothing new: keep the current version, so readers and derived tables see no change.
            return current
        segments = (current.segments if current else []) + [seg]
        merged_meta = dict(current.meta) if current else {}
        merged_meta.update(meta or {})
        merged_meta.update(stats)
        v = Version((current.number + 1) if current else 1, segments, _ordered_schema(df, partition_by),
                    partition_by, merged_meta)
        self._commit(name, v)
        return v

    def ensure(self, name: str, schema: T.StructType, partition_by: list[str] | None = None) -> Version:
        """Create an empty table when absent."""
        current = self.version(name)
        if current is not None:
            return current
        v = Version(1, [], schema, partition_by or [], {})
        self._commit(name, v)
        return v

    def set_meta(self, name: str, meta: dict) -> Version:
        current = self.version(name)
        if current is None:
            raise FileNotFoundError(name)
        merged = dict(current.meta)
        merged.update(meta)
        v = Version(current.number + 1, current.segments, current.schema, current.partition_by, merged)
        self._commit(name, v)
        return v


def _ordered_schema(df: DataFrame, partition_by: list[str]) -> T.StructType:
    return T.StructType([f for f in df.schema.fields])
