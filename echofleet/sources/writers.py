"""File sinks and sources: header CSV exports, JSON records, landed CSV feeds
and JDBC reads."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from echofleet.session import shared_dir
from echofleet.sources.tables import path_exists


def write_single_csv(df: DataFrame, path: str) -> None:
    """One header CSV file without an index column (summaries and exports).

    A single file means a single writer; callers use it for outputs that
    downstream tools open as one file.
    """
    (df.coalesce(1).write.mode("overwrite").option("header", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))


def write_json_records(df: DataFrame, path: str) -> None:
    """JSON Lines: one object per row, column names as keys, nulls omitted."""
    df.write.mode("overwrite").option("encoding", "UTF-8").json(path)


def read_json_records(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).option("encoding", "UTF-8").json(path)


MISSING_TOKENS = ["NA", "NaN", "null"]


def read_text_csv(spark: SparkSession, path: str) -> DataFrame:
    """Header CSV files with every column as exact text; fields that are empty or read NA, NaN or null are null."""
    raw = (spark.read.option("header", True).option("escape", '"').option("ignoreLeadingWhiteSpace", False)
           .option("ignoreTrailingWhiteSpace", False).csv(path))
    return raw.select(*[F.when(~F.col(f"`{c}`").isin("", *MISSING_TOKENS), F.col(f"`{c}`")).alias(c) for c in raw.columns])


def read_landed_csv(spark: SparkSession, folder: str, schema: T.StructType, glob: str = "*.csv") -> DataFrame:
    """Header CSV files bound to ``schema`` by header name, in any column order.

    A pass over the plain lines finds each file's header and the place of
    every column in it; the rows are then split and typed once. A file whose
    header is not exactly the declared column set fails the job, as does a
    missing or empty folder. NA, NaN, null and empty fields are missing; text
    keeps case and white space.
    """
    if not path_exists(spark, folder):
        raise FileNotFoundError(f"input folder {folder} does not exist")
    names = [f.name for f in schema.fields]
    width = len(names)
    raw_schema = T.StructType([T.StructField(f"_c{i}", T.StringType()) for i in range(width + 1)])
    exact = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "mode": "PERMISSIVE"}
    files = spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", glob)
    shared_dir(spark)  # names the checkpoint folder
    # Few lines name every column; only those are split into fields here.
    names_all = reduce(and_, [F.col("value").contains(n) for n in names]) & (F.col("_metadata.file_block_start") == 0)
    lines = files.text(folder).select(F.col("_metadata.file_path").alias("_file"), F.when(names_all, F.col("value")).alias("value")).distinct()
    split = lines.select("_file", F.from_csv("value", ", ".join(f"_c{i} string" for i in range(width + 1)), exact).alias("line")).select("_file", "line.*")
    # A header is a line whose fields are exactly the declared names, with no extra field.
    fields = F.array(*[F.col(f"_c{i}") for i in range(width)])
    declared = F.array_sort(F.array(*[F.lit(n) for n in names]))
    header = F.when((F.array_sort(fields) == declared) & F.col(f"_c{width}").isNull(), fields)
    headers = (split.groupBy("_file").agg(F.first(header, ignorenulls=True).alias("_hdr"))
               .select("_file", *[F.array_position("_hdr", F.lit(n)).cast("int").alias(f"_at{i}") for i, n in enumerate(names)])
               .checkpoint())
    bad = headers.filter(F.col("_at0").isNull()).limit(5).collect()
    if bad:
        raise ValueError(f"header does not match the declared columns in {[r['_file'] for r in bad]}")
    if headers.isEmpty():
        raise FileNotFoundError(f"input folder {folder} holds no {glob} files")
    raw = (files.schema(raw_schema).options(header="false", **exact).csv(folder)
           .select("*", F.col("_metadata.file_path").alias("_file")))
    joined = raw.join(F.broadcast(headers) if _small(headers) else headers, "_file")
    texts = [F.element_at(fields, F.col(f"_at{i}")) for i in range(width)]
    is_header = F.when(F.col("_c0").isin(names), F.array_sort(fields) == declared)
    rows = joined.filter(~F.coalesce(is_header, F.lit(False)))
    return rows.select(*[_typed(F.when(~t.isin(MISSING_TOKENS), t), f.dataType).alias(f.name) for t, f in zip(texts, schema.fields)])


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Header CSV with types inferred from the data; a missing path is an error.

    For exploration only: loads bind declared schemas instead.
    """
    if not path_exists(spark, path):
        raise FileNotFoundError(f"missing input {path}")
    return (spark.read.option("header", True).option("inferSchema", True)
            .option("nullValue", "NA").option("nanValue", "NaN").csv(path))


def _small(headers: DataFrame, limit: int = 200_000) -> bool:
    """Broadcast the per-file header table only when its row count is checked small."""
    return headers.count() <= limit


def _typed(text, dtype: T.DataType):
    if isinstance(dtype, T.TimestampNTZType):
        return F.to_timestamp_ntz(text)
    if isinstance(dtype, T.DoubleType):
        d = text.cast("double")
        return F.when(F.isnan(d), F.lit(None)).otherwise(d)
    return text.cast(dtype)


def read_jdbc_table(spark: SparkSession, url: str, table: str, columns: list[str], partition_column: str,
                    num_partitions: int, properties: dict, order_by: list[str] | None = None) -> DataFrame:
    """Parallel JDBC read split into ranges of a numeric column.

    Connection options and credentials come from the caller. The bounds come
    from one MIN/MAX query, then ``num_partitions`` range reads run in
    parallel on the executors.
    """
    bounds = (spark.read.format("jdbc").options(url=url, **properties)
              .option("query", f"SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi FROM {table}")
              .load().first())
    lo, hi = bounds[0], bounds[1]
    reader = spark.read.format("jdbc").options(url=url, dbtable=table, **properties)
    if lo is not None:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", int(lo))
                  .option("upperBound", int(hi) + 1).option("numPartitions", num_partitions))
    df = reader.load().select(*columns)
    return df.orderBy(*order_by) if order_by else df


def write_jdbc_table(df: DataFrame, url: str, table: str, properties: dict, mode: str = "append",
                     batch_size: int = 10_000) -> None:
    """Batched inserts, one connection per partition."""
    df.write.format("jdbc").options(url=url, dbtable=table, batchsize=batch_size, **properties).mode(mode).save()
