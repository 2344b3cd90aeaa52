"""The follow-up forest: splits worked out by hand, and as many devices as exams."""

import pytest
from pyspark.sql import functions as F

from echofleet.operators import slot_forest


def _exams(spark, n, devices):
    """Made-up exams: a follow-up in nine of ten when quality is low, in one of ten otherwise."""
    low = F.col("id") % 3 == 0
    return spark.range(n).select(
        F.col("id").alias("exam_id"), F.concat(F.lit("D"), F.col("id") % devices).alias("device_id"), F.lit("F").alias("sex"),
        F.when(F.col("id") % 7 > 0, "low").alias("risk_category"), F.lit("cardiac").alias("exam_type"), (F.col("id") % 90).cast("int").alias("age"),
        F.when(low, 0.2).otherwise(0.8).alias("image_quality_score"), F.lit(1.0).alias("weight"),
        (low == (F.col("id") % 10 > 0)).cast("int").alias("target"))


def test_best_split_by_hand(spark):
    """Ten rows, five of each class: slot 4 holds two and one, and bins 2 and up of number 9 hold four and one."""
    sums = [(0, 0, -1, 0, 10, 5.0, 5.0), (0, 0, 4, 1, 3, 1.0, 2.0), (0, 0, 9, 1, 2, 2.0, 0.0), (0, 0, 9, 2, 3, 1.0, 2.0), (0, 0, 9, 3, 2, 0.0, 2.0),
            (1, 2, -1, 0, 4, 2.0, 2.0), (1, 2, 4, 1, 4, 2.0, 2.0)]
    found = {r["tree"]: r for r in slot_forest.best_splits(spark.createDataFrame(sums, slot_forest.SUMS)).collect()}
    best = found[0]["best"]
    assert (best["feature"], best["cut"], best["n"], best["no"], best["yes"]) == (9, 2, 5, 1.0, 4.0)
    assert best["gain"] == pytest.approx(0.5 - 0.32)
    assert found[1]["best"] is None and found[1]["n"] == 4
