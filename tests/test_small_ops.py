"""Small readers and helpers on made-up files and rows."""

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from echofleet.functions.columns import default_source, joined_names, percent_label
from echofleet.operators import marts
from echofleet.plans.staging import read_positional
from echofleet.sources.writers import read_csv_inferred


def test_csv_inferred_and_positional(spark, scratch):
    path = os.path.join(scratch, "p.csv")
    with open(path, "w") as f:
        f.write("patient_id,age,sex\n1,40,M\n2,NA,F\n")
    inferred = read_csv_inferred(spark, path)
    assert dict(inferred.dtypes)["age"] == "int" and inferred.filter(F.col("age").isNull()).count() == 1
    schema = T.StructType([T.StructField("pid", T.LongType()), T.StructField("a", T.IntegerType()),
                           T.StructField("s", T.StringType())])
    with open(path, "w") as f:
        f.write("patient_id,age,sex\n1,40,M\n2,x,F\n")
    with pytest.raises(Exception):
        read_positional(spark, path, schema).collect()
    with pytest.raises(FileNotFoundError):
        read_csv_inferred(spark, os.path.join(scratch, "missing.csv"))


def test_small_column_helpers(spark):
    df = spark.createDataFrame([(17.6234, ["a", "b"], None)], "r double, names array<string>, src string")
    row = df.select(percent_label(F.col("r")).alias("p"), joined_names(F.col("names")).alias("j"),
                    default_source(F.col("src")).alias("s")).first()
    assert (row["p"], row["j"], row["s"]) == ("17.62%", "a, b", "unknown")


def test_features_by_type_preview_rename(spark):
    df = spark.createDataFrame([(3, 1, "M", 40, 0.5), (1, 2, "F", 30, 0.7)],
                               "exam_id long, patient_id long, sex string, age int, q double")
    assert marts.features_by_type(df) == (["sex"], ["age", "q"])
    assert [r["exam_id"] for r in marts.preview(df, ["exam_id"], 1).collect()] == [1]
    assert marts.project_rename(df, {"sex": "gender", "age": "years"}).columns == ["gender", "years"]
