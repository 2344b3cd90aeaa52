"""Audits decide per line or value before they shuffle; rows are made up."""

from pyspark.sql import functions as F

from echofleet.operators import marts, quality


def test_unknown_references_are_counted_before_the_join(spark):
    rows = spark.createDataFrame([("a",)] * 5 + [("b",)] * 3 + [(None,), ("A",)], "device_id string")
    known = spark.createDataFrame([("a",), ("a",), (None,)], "id string")
    found = quality.foreign_key_violations("rows.device_id", rows, "device_id", known, "id")
    assert sorted(map(tuple, found.collect())) == [("rows.device_id", "A", 1), ("rows.device_id", "b", 3)]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Join LeftAnti") < plan.index("Aggregate")


def test_profile_of_a_unique_key_and_tied_texts(spark):
    df = spark.range(1, 6).select(F.col("id").alias("exam_id"), F.element_at(F.array(*map(F.lit, "bbaac")), F.col("id").cast("int")).alias("kind"))
    rows = {r["column_name"]: r for r in marts.describe_all(df).collect()}
    assert (rows["exam_id"]["p25"], rows["exam_id"]["p50"], rows["exam_id"]["p75"]) == (2.0, 3.0, 4.0)
    assert (rows["kind"]["top"], rows["kind"]["freq"], rows["kind"]["distinct"]) == ("a", 2, 3)
    assert "Window" not in marts.describe_all(df)._jdf.queryExecution().optimizedPlan().toString()
