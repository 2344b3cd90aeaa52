"""Follow-up model jobs: split, encode, train, evaluate, select, save, score.

Training runs once per version of the modeling table; the fitted pipelines
are saved in the warehouse and later jobs load them.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from echofleet import schemas
from echofleet.operators import classify, metrics, quality
from echofleet.operators.inputs import input_selection, typed_by_values
from echofleet.plans.loading import loaded_warehouse
from echofleet.plans.reports import modeling_table
from echofleet.sources.feeds import read_feed
from echofleet.sources.tables import path_exists
from echofleet.sources.warehouse import Warehouse
from echofleet.sources.writers import read_text_csv, write_single_csv

LR_PARAMS = {"penalty": "l2", "C": "1.0", "max_iter": "1000", "class_weight": "balanced"}
RF_PARAMS = {"n_estimators": "200", "max_depth": "8", "random_state": "42", "class_weight": "balanced"}
MODELS = ["logistic_regression", "random_forest"]


def _exam_wh(spark: SparkSession, landing_dir: str) -> Warehouse:
    return loaded_warehouse(spark, landing_dir, ("patients", "exams"))


def split_table(wh: Warehouse) -> DataFrame:
    md = modeling_table(wh)
    return wh.materialize("modeling_split", lambda: classify.stratified_split(md), ["modeling_dataset"])


def training_rows(wh: Warehouse) -> DataFrame:
    return split_table(wh).filter(F.col("split") == "train")


def selected_inputs(wh: Warehouse) -> DataFrame:
    """What each column of the exported modeling table is to the classifiers; stored."""
    table, path = modeling_table(wh), f"{wh.root}/exports/model_inputs"

    def build():
        write_single_csv(table, path)
        return input_selection(typed_by_values(read_text_csv(wh.spark, path)))

    return wh.materialize("model_input_selection", build, ["modeling_dataset"])


def training_inputs(wh: Warehouse) -> classify.Inputs:
    """The selected columns, in the table's order."""
    rows = selected_inputs(wh).orderBy("position").collect()
    return classify.Inputs(*[[r["column_name"] for r in rows if r["kind"] == kind] for kind in ("categorical", "numeric")])


def weights_table(wh: Warehouse) -> DataFrame:
    split = split_table(wh)
    return wh.materialize("class_weights", lambda: classify.class_weights(split.filter(F.col("split") == "train")),
                          ["modeling_split"])


def encoder(wh: Warehouse) -> PipelineModel:
    split_table(wh)
    path = wh.model_path("encoder")
    stamp = str(wh.version("modeling_split").number)
    marker = f"{path}/_built_from_{stamp}"
    if not path_exists(wh.spark, marker):
        classify.fit_encoder(training_rows(wh), training_inputs(wh)).write().overwrite().save(path)
        wh.spark.createDataFrame([(stamp,)], "v string").write.mode("overwrite").parquet(marker)
    return PipelineModel.load(path)


_FITTED: dict[tuple[str, str], dict] = {}


def train_models(wh: Warehouse) -> dict:
    """Both pipelines, fitted on weighted training rows; cached per split version.

    Fitted pipelines are saved in the warehouse and kept in memory for the
    rest of the application, so later jobs neither refit nor reload them.
    """
    split = split_table(wh)
    stamp = str(wh.version("modeling_split").number)
    key = (wh.root, stamp)
    if key in _FITTED:
        return _FITTED[key]
    paths = {m: wh.model_path(f"candidate_{m}") for m in MODELS}
    marker = f"{wh.model_path('candidates')}/_built_from_{stamp}"
    if path_exists(wh.spark, marker):
        _FITTED[key] = {m: PipelineModel.load(p) for m, p in paths.items()}
        return _FITTED[key]
    weights, inputs = weights_table(wh), training_inputs(wh)
    train = classify.with_weights(split.filter(F.col("split") == "train"), weights)
    stats = train.agg(F.sum("weight").alias("w"), F.count(F.lit(1)).alias("n")).first()
    cores = wh.spark.sparkContext.defaultParallelism
    train = train.repartition(classify.training_partitions(stats["n"], cores)).cache()
    # The regression runs many small iteration jobs; fitting the forest
    # beside it uses the cores those jobs leave idle. Both fits are seeded.
    with ThreadPoolExecutor(max_workers=2) as pool:
        lr_fit = pool.submit(classify.fit_classifier, train, classify.logistic_regression(stats["w"]), inputs=inputs)
        rf_fit = pool.submit(classify.fit_classifier, train, classify.random_forest(), inputs=inputs)
        fitted = {"logistic_regression": lr_fit.result(), "random_forest": rf_fit.result()}
    train.unpersist()
    for m, model in fitted.items():
        model.write().overwrite().save(paths[m])
    wh.spark.createDataFrame([(stamp,)], "v string").write.mode("overwrite").parquet(marker)
    _FITTED[key] = fitted
    return fitted


def test_predictions(wh: Warehouse, models: dict) -> DataFrame:
    test = split_table(wh).filter(F.col("split") == "test")
    parts = [classify.follow_up_probability(model, test).select(
        F.lit(name).alias("model"), "exam_id", "target", "p", (F.col("p") > 0.5).cast("int").alias("prediction"))
        for name, model in models.items()]
    return parts[0].unionByName(parts[1])


def evaluation(wh: Warehouse) -> DataFrame:
    """Test metrics per model with ROC AUC and the selected model; stored and exported."""
    def build():
        models = train_models(wh)
        wh.replace("test_predictions", test_predictions(wh, models))
        preds = wh.read("test_predictions")
        m = metrics.binary_metrics(metrics.confusion_matrix(preds))
        aucs = [metrics.roc_auc(preds.filter(F.col("model") == name)).select(F.lit(name).alias("model"), "auc")
                for name in MODELS]
        n_test = preds.groupBy("model").agg(F.count(F.lit(1)).alias("n_test"))
        best = metrics.select_best(m).first()["best_model"]
        return (m.join(n_test, "model").join(aucs[0].unionByName(aucs[1]), "model", "left")
                .select("model", "n_test", "accuracy", "precision", "recall", "f1_score",
                        F.col("auc").alias("roc_auc"), (F.col("model") == F.lit(best)).alias("selected")))

    split_table(wh)
    out = wh.materialize("model_evaluation", build, ["modeling_split"])
    v = wh.version("model_evaluation")
    if not v.meta.get("published"):
        write_single_csv(out, f"{wh.root}/exports/model_evaluation_results")
        saved = save_selected(wh)
        record_classifier_runs(wh, out)
        wh.set_meta("model_evaluation", {"published": saved})
    return out


def save_selected(wh: Warehouse) -> str:
    """Save the winner under a name that includes its model name; overwrites."""
    best = wh.read("model_evaluation").filter("selected").first()["model"]
    model = train_models(wh)[best]
    name = f"followup_{best}"
    model.write().overwrite().save(wh.model_path(name))
    return name


def find_saved_model(wh: Warehouse) -> tuple[str, PipelineModel]:
    """The saved model that the last evaluation selected; an error when none exists."""
    best = wh.read("model_evaluation").filter("selected").first() if wh.exists("model_evaluation") else None
    name = f"followup_{best['model']}" if best else ""
    if best and path_exists(wh.spark, f"{wh.model_path(name)}/metadata"):
        return name, PipelineModel.load(wh.model_path(name))
    raise FileNotFoundError(f"no saved follow-up model under {wh.model_path('')}")


# Runs table ------------------------------------------------------------------

RUNS_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()), T.StructField("experiment", T.StringType()),
    T.StructField("run_name", T.StringType()), T.StructField("started_at", T.TimestampNTZType()),
    T.StructField("params", T.MapType(T.StringType(), T.StringType())),
    T.StructField("metrics", T.MapType(T.StringType(), T.DoubleType())),
])


def append_runs(wh: Warehouse, runs: list[tuple]) -> None:
    """Append run rows; earlier rows never change."""
    wh.append("experiment_runs", wh.spark.createDataFrame(runs, RUNS_SCHEMA))


def record_classifier_runs(wh: Warehouse, evaluation_df: DataFrame) -> None:
    now = dt.datetime.now().replace(microsecond=0)
    rows = []
    for r in evaluation_df.collect():
        params = LR_PARAMS if r["model"] == "logistic_regression" else RF_PARAMS
        m = {k: float(r[k]) for k in ("accuracy", "precision", "recall", "f1_score") if r[k] is not None}
        if r["roc_auc"] is not None:
            m["roc_auc"] = float(r["roc_auc"])
        rows.append((uuid.uuid4().hex, "followup_prediction", r["model"], now, dict(params), m))
    append_runs(wh, rows)
    artifact = f"{wh.root}/artifacts/followup_prediction/{now:%Y%m%dT%H%M%S}"
    write_single_csv(evaluation_df, artifact)


# Queries ---------------------------------------------------------------------

def stratified_split(spark: SparkSession, landing_dir: str) -> DataFrame:
    return split_table(_exam_wh(spark, landing_dir)).select("exam_id", "target", "split")


def model_input_selection(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The classifiers' inputs: a column added to the modeling table becomes one by its type alone."""
    return selected_inputs(_exam_wh(spark, landing_dir))


def one_hot_features(spark: SparkSession, landing_dir: str) -> DataFrame:
    wh = _exam_wh(spark, landing_dir)
    return classify.one_hot_table(split_table(wh), encoder(wh))


def balanced_class_weights(spark: SparkSession, landing_dir: str) -> DataFrame:
    return weights_table(_exam_wh(spark, landing_dir))


def _standin(spark: SparkSession, landing_dir: str) -> DataFrame:
    return metrics.standin_predictions(modeling_table(_exam_wh(spark, landing_dir)))


def binary_metrics(spark: SparkSession, landing_dir: str) -> DataFrame:
    wh = _exam_wh(spark, landing_dir)
    out = metrics.binary_metrics(metrics.confusion_matrix(metrics.standin_predictions(modeling_table(wh))))
    write_single_csv(out, f"{wh.root}/exports/standin_evaluation")
    return out


def confusion_matrix(spark: SparkSession, landing_dir: str) -> DataFrame:
    return metrics.confusion_matrix(_standin(spark, landing_dir))


def classification_report(spark: SparkSession, landing_dir: str) -> DataFrame:
    return metrics.classification_report(metrics.confusion_matrix(_standin(spark, landing_dir)))


def _standin_scores(spark: SparkSession, landing_dir: str) -> DataFrame:
    md = modeling_table(_exam_wh(spark, landing_dir))
    return md.select("target", metrics.standin_probability().alias("p"))


def roc_curve(spark: SparkSession, landing_dir: str) -> DataFrame:
    return metrics.roc_curve(_standin_scores(spark, landing_dir))


def roc_auc(spark: SparkSession, landing_dir: str) -> DataFrame:
    return metrics.roc_auc(_standin_scores(spark, landing_dir))


def select_best_model(spark: SparkSession, landing_dir: str) -> DataFrame:
    return metrics.select_best(binary_metrics(spark, landing_dir))


def followup_model_training(spark: SparkSession, landing_dir: str) -> DataFrame:
    return evaluation(_exam_wh(spark, landing_dir))


def logistic_regression_fit(spark: SparkSession, landing_dir: str) -> DataFrame:
    wh = _exam_wh(spark, landing_dir)
    model = train_models(wh)["logistic_regression"]
    lr = model.stages[-1]
    names = classify.feature_names(model)
    rows = list(zip(names, [float(v) for v in lr.coefficients.toArray()])) + [("(intercept)", float(lr.intercept))]
    return spark.createDataFrame(rows, "feature string, coefficient double")


def random_forest_fit(spark: SparkSession, landing_dir: str) -> DataFrame:
    """One row per tree of the fitted forest: depth, node count and weight."""
    wh = _exam_wh(spark, landing_dir)
    rf = train_models(wh)["random_forest"].stages[-1]
    rows = [(i, int(t.depth), int(t.numNodes), float(w)) for i, (t, w) in enumerate(zip(rf.trees, rf.treeWeights))]
    return spark.createDataFrame(rows, "tree int, depth int, num_nodes int, tree_weight double")


def feature_importance(spark: SparkSession, landing_dir: str, k: int = 15) -> DataFrame:
    wh = _exam_wh(spark, landing_dir)
    model = train_models(wh)["random_forest"]
    imp = model.stages[-1].featureImportances.toArray()
    names = classify.feature_names(model)
    ranked = sorted(zip(names, [float(v) for v in imp]), key=lambda t: (-t[1], t[0]))[:k]
    return spark.createDataFrame([(i + 1, n, v) for i, (n, v) in enumerate(ranked)],
                                 "rank int, feature string, importance double")


def valid_requests(spark: SparkSession, landing_dir: str) -> DataFrame:
    return quality.validate_requests(read_feed(spark, landing_dir, "score_requests"))


def batch_followup_scoring(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Valid requests scored by the saved model; invalid ones written with their violations."""
    wh = _exam_wh(spark, landing_dir)
    evaluation(wh)
    name, model = find_saved_model(wh)
    checked = valid_requests(spark, landing_dir)
    wh.replace("rejected_requests", checked.filter(~F.col("valid")))
    valid = checked.filter("valid")
    scored = classify.follow_up_probability(model, valid)
    return scored.select("request_id", (F.col("p") > 0.5).alias("follow_up_required"),
                         F.bround("p", 4).alias("follow_up_probability"), F.lit(name).alias("model_used"))


def model_save_load(spark: SparkSession, landing_dir: str) -> DataFrame:
    wh = _exam_wh(spark, landing_dir)
    evaluation(wh)
    best = wh.read("model_evaluation").filter("selected").first()["model"]
    in_memory = train_models(wh)[best]
    name = save_selected(wh)
    found_name, reloaded = find_saved_model(wh)
    valid = valid_requests(spark, landing_dir).filter("valid")
    before = classify.follow_up_probability(in_memory, valid).select("request_id", F.col("p").alias("probability_before"))
    after = classify.follow_up_probability(reloaded, valid).select("request_id", F.col("p").alias("probability_after"))
    return before.join(after, "request_id").select("request_id", F.lit(found_name).alias("model_name"),
                                                   "probability_before", "probability_after")


def experiment_runs(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Classifier runs and one anomaly run per contamination level, in the runs table."""
    from echofleet.plans import anomaly_jobs

    wh = loaded_warehouse(spark, landing_dir)
    evaluation(wh)
    record_anomaly_runs(wh, anomaly_jobs)
    return wh.read("experiment_runs")


def record_anomaly_runs(wh: Warehouse, anomaly_jobs) -> None:
    """Add a run per contamination level for each newly fitted forest; one already recorded adds nothing."""
    from echofleet.functions.quantiles import exact_quantiles
    from echofleet.operators import anomaly

    scored = anomaly_jobs.forest_scored(wh)
    forest, recorded = wh.version("forest_scores").content(), wh.version("experiment_runs")
    if recorded and recorded.meta.get("anomaly_runs_of") == forest:
        return
    raw = scored.select("device_id", "raw_score")
    levels = anomaly.SWEEP_LEVELS
    offsets = exact_quantiles(raw, "raw_score", levels)
    now = dt.datetime.now().replace(microsecond=0)
    rows = []
    for c, off in zip(levels, offsets):
        flagged = raw.select("device_id", (F.col("raw_score") - F.lit(off)).alias("anomaly_score")).withColumn(
            "anomaly_flag", (F.col("anomaly_score") < 0).cast("int"))
        summary = anomaly.anomaly_summary(flagged)
        met = anomaly.run_metrics(flagged, summary).first()
        params = {"contamination": str(c), "n_estimators": str(anomaly_jobs.FOREST_PARAMS["n_estimators"]),
                  "feature_columns": json.dumps(anomaly_jobs.FOREST_FEATURES)}
        m = {"overall_anomaly_rate": float(met["overall_anomaly_rate"]),
             "mean_anomaly_score": float(met["mean_anomaly_score"]), "n_devices": float(met["n_devices"]),
             "max_device_anomaly_rate_pct": float(met["max_device_anomaly_rate_pct"])}
        run_id = uuid.uuid4().hex
        rows.append((run_id, "telemetry_anomaly_detection", f"contamination_{c}", now, params, m))
        write_single_csv(anomaly.order_summary(summary), f"{wh.root}/artifacts/anomaly/{run_id}")
    append_runs(wh, rows)
    wh.set_meta("experiment_runs", {"anomaly_runs_of": forest})


def compare_runs(runs: DataFrame) -> DataFrame:
    """One column per metric, one row per run."""
    long = runs.select("run_id", "experiment", "run_name", F.explode("metrics").alias("metric", "value"))
    return long.groupBy("run_id", "experiment", "run_name").pivot("metric").agg(F.first("value"))


def read_records_file(spark: SparkSession, path: str, inputs: classify.Inputs = classify.REQUEST_INPUTS) -> DataFrame:
    """A header CSV file with columns in any order; those of scoring requests get their types, others stay text.

    Fields that are empty or read NA, NaN or null are null. A value that its
    column's type can't hold is an error, as is a missing model input.
    """
    raw = read_text_csv(spark, path)
    absent = [c for c in inputs.categorical + inputs.numeric if c not in raw.columns]
    if absent:
        raise ValueError(f"{path} lacks the model inputs {', '.join(absent)}")
    kinds = {f.name: f.dataType for f in schemas.FEEDS["score_requests"].fields}
    return raw.select(*[F.col(f"`{c}`").cast(kinds.get(c, T.StringType())).alias(c) for c in raw.columns])


def score_records(wh: Warehouse, path: str) -> DataFrame:
    """Every record of a file with ``predicted_followup`` by the saved model added.

    Records aren't checked or merged. Unknown categories count as none of the
    known ones; without all of the model's numbers there is no prediction.
    """
    _, model = find_saved_model(wh)
    inputs = classify.inputs_of(model)
    records = read_records_file(wh.spark, path, inputs)
    scored = classify.follow_up_probability(model, records.select(F.struct("*").alias("record"), *inputs.categorical, *inputs.numeric))
    complete = F.forall(F.array(F.lit(0.0), *[F.col(f"record.{c}").cast("double") for c in inputs.numeric]), F.isnotnull)
    return scored.select("record.*", F.when(complete, (F.col("p") > 0.5).cast("int")).alias("predicted_followup"))
