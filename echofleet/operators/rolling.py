"""Per-device ordered windows that survive a device holding most of the rows.

A plain ``Window.partitionBy("device_id")`` sends every reading of a device
to one task; one chatty device then makes one straggler task as large as the
device. Here a device with more than ``rows_per_segment`` readings is cut
into time segments of about that many rows. A window over (device, segment)
is exact for frames reaching ``preceding`` rows back once each segment is
given, as extra "halo" rows, the ``preceding`` rows before its first row.
Those halo rows are found from the last rows of the cut devices' segments, a
small table, and dropped again after the window. Readings of all other
devices take no part in that search.

Devices below the threshold keep a single segment; when no device is above
it the plan is one exchange and one window, as with the plain form.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from echofleet.functions.columns import ntz_micros

ORDER = ["timestamp", "source_file", "line_no"]
ROWS_PER_SEGMENT = 2_000_000
BROADCAST_LIMIT = 500_000


def device_segments(df: DataFrame, key: str = "device_id", ts: str = "timestamp",
                    rows_per_segment: int = ROWS_PER_SEGMENT) -> tuple[DataFrame, bool]:
    """Add ``_seg``, from 1 up in a split device and 0 in others; returns the frame and whether any device was split.

    Only devices above the threshold get segment widths; their number is at
    most rows / rows_per_segment and is counted before it is broadcast.
    """
    t_us = ntz_micros(F.col(ts))
    stats = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"), F.min(t_us).alias("_t0"), F.max(t_us).alias("_t1"))
    heavy = stats.filter(F.col("_n") > F.lit(rows_per_segment))
    n_heavy = heavy.count()
    if n_heavy == 0:
        return df.withColumn("_seg", F.lit(0).cast("long")), False
    heavy = heavy.select(key, "_t0", F.greatest(F.lit(1).cast("long"), F.ceil(
        (F.col("_t1") - F.col("_t0") + F.lit(1)).cast("double") * F.lit(float(rows_per_segment))
        / F.col("_n").cast("double")).cast("long")).alias("_w"))
    side = F.broadcast(heavy) if n_heavy <= BROADCAST_LIMIT else heavy
    joined = df.join(side, key, "left")
    seg = F.when(F.col("_w").isNull(), F.lit(0).cast("long")).otherwise(
        F.floor((t_us - F.col("_t0")) / F.col("_w")).cast("long") + 1)
    return joined.withColumn("_seg", seg).drop("_t0", "_w"), True


def _with_halo(seg_df: DataFrame, key: str, order: list[str], preceding: int) -> DataFrame:
    """Rows tagged ``_halo`` false, plus copies of the ``preceding`` rows before
    each segment tagged true and placed in that segment."""
    desc = Window.partitionBy(key, "_seg").orderBy(*[F.col(c).desc() for c in order])
    tails = seg_df.filter(F.col("_seg") > 0).withColumn("_r", F.row_number().over(desc)).filter(F.col("_r") <= preceding).drop("_r")
    tails = tails.withColumn("_c", F.row_number().over(Window.partitionBy(key).orderBy(*order)))
    firsts = tails.groupBy(key, "_seg").agg(F.min("_c").alias("_fc"))
    need = (firsts.filter(F.col("_fc") > 1)
            .select(key, F.col("_seg").alias("_target"),
                    F.explode(F.sequence(F.greatest(F.lit(1), F.col("_fc") - preceding), F.col("_fc") - 1)).alias("_c")))
    halo = (need.join(tails, [key, "_c"], "inner").drop("_seg", "_c")
            .withColumnRenamed("_target", "_seg").withColumn("_halo", F.lit(True)))
    return seg_df.withColumn("_halo", F.lit(False)).unionByName(halo)


def halo_window(df: DataFrame, compute: Callable[[Window], list[Column]], preceding: int,
                key: str = "device_id", order: list[str] | None = None,
                rows_per_segment: int = ROWS_PER_SEGMENT) -> DataFrame:
    """Columns from ``compute(w)`` where ``w`` orders each device's rows and any
    frame or offset used reaches at most ``preceding`` rows back."""
    order = order or ORDER
    seg_df, split = device_segments(df, key, "timestamp", rows_per_segment)
    rows = _with_halo(seg_df, key, order, preceding) if split else seg_df.withColumn("_halo", F.lit(False))
    w = Window.partitionBy(key, "_seg").orderBy(*order)
    out = rows.select("*", *compute(w))
    return out.filter(~F.col("_halo")).drop("_halo", "_seg")


def sequence_index(df: DataFrame, key: str = "device_id", order: list[str] | None = None,
                   rows_per_segment: int = ROWS_PER_SEGMENT, name: str = "_idx") -> DataFrame:
    """1-based position of each row within its device, in ``order``.

    Rows are numbered inside segments; a segment's offset is the row count of
    the device's earlier segments, from a table with one row per segment.
    """
    order = order or ORDER
    seg_df, split = device_segments(df, key, "timestamp", rows_per_segment)
    local = seg_df.withColumn("_local", F.row_number().over(Window.partitionBy(key, "_seg").orderBy(*order)))
    if not split:
        return local.withColumnRenamed("_local", name).drop("_seg")
    sizes = seg_df.groupBy(key, "_seg").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.partitionBy(key).orderBy("_seg").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_off", F.coalesce(F.sum("_size").over(before), F.lit(0))).drop("_size")
    n_seg = offsets.count()
    side = F.broadcast(offsets) if n_seg <= BROADCAST_LIMIT else offsets
    return (local.join(side, [key, "_seg"], "inner")
            .withColumn(name, F.col("_off") + F.col("_local")).drop("_off", "_local", "_seg"))


def rolling_features(clean: DataFrame, window: int = 6, rows_per_segment: int = ROWS_PER_SEGMENT,
                     keep: tuple[str, ...] = ()) -> DataFrame:
    """Rolling CPU, memory and error features over each reading and the
    ``window - 1`` readings before it of the same device, counted in rows.
    Columns named in ``keep`` pass through."""
    base = clean.select("device_id", "timestamp", "source_file", "line_no", "cpu_utilization",
                        "memory_utilization", "error_count", "uptime_flag", *keep)

    def compute(w: Window) -> list[Column]:
        frame = w.rowsBetween(-(window - 1), 0)
        cpu, mem = F.col("cpu_utilization"), F.col("memory_utilization")
        cpu_mean = F.avg(cpu).over(frame)
        mem_mean = F.avg(mem).over(frame)
        return [
            cpu_mean.alias("cpu_roll_mean"),
            F.coalesce(F.stddev_samp(cpu).over(frame), F.lit(0.0)).alias("cpu_roll_std"),
            mem_mean.alias("mem_roll_mean"),
            F.coalesce(F.stddev_samp(mem).over(frame), F.lit(0.0)).alias("mem_roll_std"),
            (cpu - cpu_mean).alias("cpu_deviation"),
            (mem - mem_mean).alias("mem_deviation"),
            F.sum(F.col("error_count").cast("long")).over(frame).alias("error_roll_sum"),
        ]

    return halo_window(base, compute, window - 1, rows_per_segment=rows_per_segment)


FEATURE_COLUMNS = ["device_id", "timestamp", "source_file", "line_no", "cpu_utilization", "memory_utilization",
                   "error_count", "uptime_flag", "cpu_roll_mean", "cpu_roll_std", "mem_roll_mean", "mem_roll_std",
                   "cpu_deviation", "mem_deviation", "error_roll_sum"]
