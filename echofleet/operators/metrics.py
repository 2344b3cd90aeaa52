"""Evaluation of binary follow-up classifiers.

Inputs are long tables of (model, target, prediction) or (score, target).
Counts are aggregates; the ROC curve ranks distinct scores with running
sums computed per range partition plus partition offsets, so no single task
ranks all scores.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from echofleet.session import ship_package

def standin_probability() -> F.Column:
    """A fixed stand-in follow-up score from risk, age and exam id."""
    base = (F.when(F.col("risk_category") == "low", F.lit(15)).when(F.col("risk_category") == "medium", F.lit(30))
            .when(F.col("risk_category") == "high", F.lit(55)).otherwise(F.lit(0)))
    return (base + F.col("age") % 20 + F.col("exam_id") % 17).cast("double") / F.lit(100.0)


def standin_predictions(modeling: DataFrame) -> DataFrame:
    """Two stand-in classifiers: p > 0.5 and p > 0.6."""
    scored = modeling.select("exam_id", "target", standin_probability().alias("p"))
    models = F.explode(F.array(
        F.struct(F.lit("logistic_regression").alias("model"), F.lit(0.5).alias("cut")),
        F.struct(F.lit("random_forest").alias("model"), F.lit(0.6).alias("cut"))))
    return (scored.select("exam_id", "target", "p", models.alias("m"))
            .select("m.model", "exam_id", "target", "p",
                    (F.col("p") > F.col("m.cut")).cast("int").alias("prediction")))


def confusion_matrix(preds: DataFrame) -> DataFrame:
    """Four cells per model, zero cells included."""
    counts = preds.groupBy("model", F.col("target").alias("actual"), F.col("prediction").alias("predicted")).agg(
        F.count(F.lit(1)).alias("count"))
    cells = F.explode(F.array(*[F.struct(F.lit(a).alias("actual"), F.lit(p).alias("predicted"))
                                for a in (0, 1) for p in (0, 1)]))
    # Four cells per distinct model.
    grid = preds.select("model").distinct().select("model", cells.alias("c")).select("model", "c.actual", "c.predicted")
    return grid.join(counts, ["model", "actual", "predicted"], "left").select(
        "model", "actual", "predicted", F.coalesce("count", F.lit(0)).cast("long").alias("count"))


def _div(a, b):
    return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))


def _cells(cm: DataFrame) -> DataFrame:
    def cell(a, p):
        return F.sum(F.when((F.col("actual") == a) & (F.col("predicted") == p), F.col("count")).otherwise(0))
    return cm.groupBy("model").agg(cell(1, 1).alias("tp"), cell(0, 1).alias("fp"), cell(1, 0).alias("fn"),
                                   cell(0, 0).alias("tn"))


def binary_metrics(cm: DataFrame) -> DataFrame:
    """Accuracy, and precision, recall and F1 of class 1; 0 on an empty denominator."""
    c = _cells(cm)
    precision = _div(F.col("tp"), F.col("tp") + F.col("fp"))
    recall = _div(F.col("tp"), F.col("tp") + F.col("fn"))
    return c.select(
        "model",
        _div(F.col("tp") + F.col("tn"), F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn")).alias("accuracy"),
        precision.alias("precision"), recall.alias("recall"),
        _div(F.lit(2.0) * precision * recall, precision + recall).alias("f1_score"))


def classification_report(cm: DataFrame) -> DataFrame:
    c = _cells(cm)
    total = F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn")
    p1, r1 = _div(F.col("tp"), F.col("tp") + F.col("fp")), _div(F.col("tp"), F.col("tp") + F.col("fn"))
    p0, r0 = _div(F.col("tn"), F.col("tn") + F.col("fn")), _div(F.col("tn"), F.col("tn") + F.col("fp"))
    f1, f0 = _div(F.lit(2.0) * p1 * r1, p1 + r1), _div(F.lit(2.0) * p0 * r0, p0 + r0)
    s1, s0 = F.col("tp") + F.col("fn"), F.col("tn") + F.col("fp")
    w1, w0 = _div(s1, total), _div(s0, total)
    acc = _div(F.col("tp") + F.col("tn"), total)
    rows = F.explode(F.array(
        F.struct(F.lit("0").alias("label"), p0.alias("precision"), r0.alias("recall"), f0.alias("f1_score"),
                 s0.cast("long").alias("support")),
        F.struct(F.lit("1").alias("label"), p1.alias("precision"), r1.alias("recall"), f1.alias("f1_score"),
                 s1.cast("long").alias("support")),
        F.struct(F.lit("accuracy").alias("label"), acc.alias("precision"), acc.alias("recall"), acc.alias("f1_score"),
                 total.cast("long").alias("support")),
        F.struct(F.lit("macro avg").alias("label"), ((p0 + p1) / 2).alias("precision"), ((r0 + r1) / 2).alias("recall"),
                 ((f0 + f1) / 2).alias("f1_score"), total.cast("long").alias("support")),
        F.struct(F.lit("weighted avg").alias("label"), (p0 * w0 + p1 * w1).alias("precision"),
                 (r0 * w0 + r1 * w1).alias("recall"), (f0 * w0 + f1 * w1).alias("f1_score"),
                 total.cast("long").alias("support")),
    ))
    return c.select("model", rows.alias("r")).select("model", "r.*")


def select_best(metrics: DataFrame) -> DataFrame:
    """Highest F1; the random forest wins ties."""
    prio = F.when(F.col("model") == "random_forest", F.lit(0)).otherwise(F.lit(1))
    return (metrics.orderBy(F.col("f1_score").desc(), prio, F.col("model"))
            .limit(1).select(F.col("model").alias("best_model"), "f1_score"))


RUNNING_SCHEMA = T.StructType([
    T.StructField("threshold", T.DoubleType()), T.StructField("pos", T.LongType()),
    T.StructField("neg", T.LongType()), T.StructField("cum_pos", T.LongType()),
    T.StructField("cum_neg", T.LongType()),
])


def score_counts(scores: DataFrame, score: str = "p", label: str = "target") -> DataFrame:
    """Positives and negatives at each distinct score (map-side combined)."""
    return scores.groupBy(F.col(score).cast("double").alias("threshold")).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) != 1).alias("neg"))


SINGLE_TASK_LIMIT = 200_000


def running_counts(counts: DataFrame) -> DataFrame:
    """Cumulative positives and negatives at or above each threshold.

    Up to ``SINGLE_TASK_LIMIT`` distinct thresholds (counted first) are summed
    by one window. Beyond that they are range-partitioned in descending order
    and checkpointed; each partition adds the totals of the partitions before
    it, which the driver gets as one row per partition.
    """
    if counts.limit(SINGLE_TASK_LIMIT + 1).count() <= SINGLE_TASK_LIMIT:
        w = Window.orderBy(F.col("threshold").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return counts.select("threshold", "pos", "neg", F.sum("pos").over(w).alias("cum_pos"),
                             F.sum("neg").over(w).alias("cum_neg"))
    return _running_counts_ranged(counts)


def _running_counts_ranged(counts: DataFrame) -> DataFrame:
    spark: SparkSession = counts.sparkSession
    ship_package(spark)
    ordered = counts.repartitionByRange(F.col("threshold").desc()).sortWithinPartitions(
        F.col("threshold").desc()).withColumn("pid", F.spark_partition_id()).checkpoint(eager=True)
    totals = ordered.groupBy("pid").agg(
        F.sum("pos").alias("p"), F.sum("neg").alias("n")).collect()
    offsets, acc_p, acc_n = {}, 0, 0
    for r in sorted(totals, key=lambda r: r["pid"]):
        offsets[r["pid"]] = (acc_p, acc_n)
        acc_p += r["p"]
        acc_n += r["n"]

    def add(batches):
        base_p = base_n = None
        for b in batches:
            if base_p is None and len(b):
                base_p, base_n = offsets[int(b["pid"].iloc[0])]
            cp = b["pos"].cumsum() + base_p
            cn = b["neg"].cumsum() + base_n
            base_p, base_n = (int(cp.iloc[-1]), int(cn.iloc[-1])) if len(b) else (base_p, base_n)
            yield pd.DataFrame({"threshold": b["threshold"], "pos": b["pos"], "neg": b["neg"],
                                "cum_pos": cp, "cum_neg": cn})

    return ordered.mapInPandas(add, RUNNING_SCHEMA)


def roc_curve(scores: DataFrame, score: str = "p", label: str = "target") -> DataFrame:
    """(threshold, fpr, tpr) at each distinct score, plus (Infinity, 0, 0)."""
    run = running_counts(score_counts(scores, score, label))
    totals = scores.agg(F.count_if(F.col(label) == 1).alias("P"), F.count_if(F.col(label) != 1).alias("N")).first()
    n_pos, n_neg = float(totals["P"]), float(totals["N"])
    pts = run.select(
        "threshold", F.try_divide(F.col("cum_neg").cast("double"), F.lit(n_neg)).alias("fpr"),
        F.try_divide(F.col("cum_pos").cast("double"), F.lit(n_pos)).alias("tpr"))
    start = scores.sparkSession.createDataFrame(
        [(float("inf"), 0.0 if n_neg > 0 else None, 0.0 if n_pos > 0 else None)], "threshold double, fpr double, tpr double")
    return start.unionByName(pts)


def roc_auc(scores: DataFrame, score: str = "p", label: str = "target") -> DataFrame:
    """P(score of a positive > score of a negative), ties counting one half.

    With cum_pos the positives at or above a threshold, the positives strictly
    above it are cum_pos - pos, so the area is a single sum over thresholds.
    """
    run = running_counts(score_counts(scores, score, label))
    agg = run.agg(F.sum(F.col("neg").cast("double") * ((F.col("cum_pos") - F.col("pos")).cast("double")
                                                      + F.col("pos").cast("double") / 2)).alias("s"),
                  F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    return agg.select(F.when((F.col("P") > 0) & (F.col("N") > 0),
                             F.col("s") / (F.col("P").cast("double") * F.col("N").cast("double"))).alias("auc"))
