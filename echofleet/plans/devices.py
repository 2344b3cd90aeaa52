"""The device dimension: every device that a fact names, described once the register lists it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from echofleet.functions.columns import rule_list
from echofleet.plans.loading import LoadRun, loaded_warehouse
from echofleet.sources.feeds import landed_state, read_feed
from echofleet.sources.warehouse import FACT_EXAMS, FACT_TELEMETRY

WIDTHS = {"device_id": 20, "device_name": 50, "location": 100}
DETAILS = ["device_name", "location", "installed_date"]
DIM_DEVICES = T.StructType([
    T.StructField("device_id", T.StringType()), T.StructField("device_name", T.StringType()), T.StructField("location", T.StringType()),
    T.StructField("installed_date", T.DateType()), T.StructField("registered", T.BooleanType()), T.StructField("created_at", T.TimestampNTZType())])


def check_register(register: DataFrame) -> DataFrame:
    """Adds ``rules``, the columns' widths that a register row breaks."""
    return register.withColumn("rules", rule_list(*[(F.char_length(c) > n, f"max_length:{c}") for c, n in WIDTHS.items()]))


def device_dimension(register: DataFrame, facts: list[DataFrame], held: DataFrame, run: LoadRun) -> DataFrame:
    """One row per device of an accepted register row, a fact or the dimension so far.

    A device keeps the time at which it was first added. Its details come
    together from one register row, or are null until the register lists it.
    """
    ids = held.select("device_id")
    for fact in facts:
        ids = ids.unionByName(fact.select("device_id").distinct())
    listed = register.groupBy("device_id").agg(F.min(F.struct(*DETAILS)).alias("details"))
    ids = ids.unionByName(listed.select("device_id")).filter(F.char_length("device_id") <= WIDTHS["device_id"]).distinct()
    added = F.coalesce("created_at", F.lit(run.batch_ts).cast("timestamp_ntz")).alias("created_at")
    return (ids.join(listed, "device_id", "left").join(held.select("device_id", "created_at"), "device_id", "left")
            .select("device_id", "details.*", F.col("details").isNotNull().alias("registered"), added))


def device_dimension_load(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Load the device dimension; rejected register rows are kept aside with the rule they break."""
    wh = loaded_warehouse(spark, landing_dir)
    checked = check_register(read_feed(spark, landing_dir, "devices"))
    state = {"register": landed_state(spark, landing_dir, "devices")}
    rejected = checked.filter(F.size("rules") > 0).withColumn("rule", F.col("rules")[0])
    wh.materialize("quarantine_devices", lambda: rejected, [], params=state)
    held = wh.read("dim_devices", DIM_DEVICES)
    return wh.materialize("dim_devices", lambda: device_dimension(
        checked.filter(F.size("rules") == 0), [wh.exams(), wh.telemetry()], held, LoadRun()), [FACT_EXAMS, FACT_TELEMETRY], params=state)
