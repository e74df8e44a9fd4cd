"""Training, comparing, saving and using delay models.

``train_delay_models`` fits every candidate on the same cached training
rows, scores them on the held-out rows, ranks them and saves the best
pipeline (with its name, feature lists and encoded feature names) for
scoring. Scoring loads that pipeline and runs a shuffle-free ``transform``.
"""

from __future__ import annotations

import json
from functools import reduce

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workpulse.operators import metrics, models
from workpulse.operators.planning import stand_in_risk
from workpulse.plans.dataset import engineered_history, output_root, read
from workpulse.schema import LABEL_COLUMN, MODEL_CATEGORICAL_FEATURES, MODEL_FEATURES, MODEL_NUMERIC_FEATURES
from workpulse.sources.sinks import stored, write_table

METRIC_COLUMNS = ["accuracy", "precision", "recall", "f1_score", "roc_auc"]
RANK_ORDER = ["f1_score", "recall", "roc_auc"]


def history_fingerprint(spark: SparkSession, data_dir: str) -> str:
    """Row count and content hash of the raw history, whatever its order."""
    history = read(spark, data_dir, "task_log")
    row = history.agg(F.count("*").alias("rows"), F.sum(F.xxhash64(*history.columns).cast("decimal(38,0)")).alias("content")).first()
    return f"{row['rows']}:{row['content']}"


def _prepared(spark: SparkSession, data_dir: str):
    frame = models.model_frame(engineered_history(spark, data_dir))
    split = models.stratified_split(frame).persist(StorageLevel.MEMORY_AND_DISK)
    train = split.where(F.col("split") == "train").drop("split")
    test = split.where(F.col("split") == "test").drop("split")
    stats_rows = models.feature_statistics(train).collect()
    return train, test, stats_rows


def _evaluate(model: PipelineModel, test: DataFrame) -> tuple[DataFrame, DataFrame]:
    scored = models.delay_probability(model, test).select(F.col(LABEL_COLUMN).alias("label"), F.col("delay_probability").alias("score"))
    scored = scored.persist(StorageLevel.MEMORY_AND_DISK)
    return metrics.evaluate_scores(scored), scored


def _single_model(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    train, test, stats_rows = _prepared(spark, data_dir)
    n_train = train.count()
    estimator = models.candidate_classifiers(n_train, include_subsampled=True)[name]
    model = models.fit_candidate(name, estimator, stats_rows, train)
    path = f"{output_root(spark, data_dir)}/models/{name}"
    model.write().overwrite().save(path)
    result, _ = _evaluate(model, test)
    return result


def model_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.model_frame(engineered_history(spark, data_dir))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.split_counts(models.stratified_split(model_frame(spark, data_dir)))


def feature_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.feature_statistics(model_frame(spark, data_dir))


def balanced_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.balanced_weights(model_frame(spark, data_dir))


def logistic_regression_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return _single_model(spark, data_dir, "logistic_regression")


def random_forest_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return _single_model(spark, data_dir, "random_forest")


def gradient_boosting_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return _single_model(spark, data_dir, "gradient_boosting")


def subsampled_boosting_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return _single_model(spark, data_dir, "subsampled_boosting")


def train_delay_models_to(spark: SparkSession, data_dir: str, out_dir: str, include_subsampled: bool = False) -> DataFrame:
    """Fit, compare and rank the candidates; save the best and write the comparison tables under ``out_dir``."""
    train, test, stats_rows = _prepared(spark, data_dir)
    train = train.persist(StorageLevel.MEMORY_AND_DISK)
    n_train = train.count()
    names = models.encoded_feature_names(stats_rows)
    results, fitted = [], {}
    for order, (name, estimator) in enumerate(models.candidate_classifiers(n_train, include_subsampled).items()):
        model = models.fit_candidate(name, estimator, stats_rows, train)
        fitted[name] = model
        result, scored = _evaluate(model, test)
        results.append(result.select(F.lit(name).alias("model_name"), *METRIC_COLUMNS, F.lit(order).alias("__order")))
        pred = scored.select("label", (F.col("score") >= 0.5).cast("int").alias("prediction"))
        counts = metrics.confusion_counts(pred)
        write_table(metrics.confusion_matrix(counts), f"{out_dir}/reports/confusion_matrix/{name}")
        write_table(metrics.classification_report(counts), f"{out_dir}/reports/classification_report/{name}")
        write_table(models.feature_importance(model, name, names), f"{out_dir}/reports/feature_importance/{name}")
    table = results[0]
    for r in results[1:]:
        table = table.unionByName(r)
    table = table.toDF(*table.columns)
    from pyspark.sql import Window

    order = [F.desc_nulls_last(c) for c in RANK_ORDER] + [F.asc("__order")]
    ranked = table.select("*", F.row_number().over(Window.orderBy(*order)).alias("rank")).drop("__order")
    ranked = ranked.checkpoint(eager=True)
    best = ranked.where(F.col("rank") == 1).first()["model_name"]
    bundle = {
        "model_name": best,
        "categorical_features": MODEL_CATEGORICAL_FEATURES,
        "numeric_features": MODEL_NUMERIC_FEATURES,
        "encoded_features": names,
        "trained_on": history_fingerprint(spark, data_dir),
    }
    write_table(ranked, f"{out_dir}/reports/model_comparison")
    write_table(models.feature_importance(fitted[best], best, names), f"{out_dir}/reports/feature_importance/best")
    save_model(spark, fitted[best], bundle, f"{out_dir}/best_model")
    return ranked


def train_delay_models(spark: SparkSession, data_dir: str) -> DataFrame:
    return train_delay_models_to(spark, data_dir, output_root(spark, data_dir))


def backtest(eng: DataFrame) -> DataFrame:
    """Per calendar quarter: a model trained on what was known before it, tested on the tasks that start in it.

    Known are tasks that had started and were loaded before the quarter began. ``always_delayed_f1``
    is what calling every task delayed would score. Quarters without training rows are left out;
    with training rows of one class there is no model and its scores are null.
    """
    began = F.trunc("Task_Start_Time", "quarter")
    tasks = stored(eng.where("Task_Start_Time is not null").select(LABEL_COLUMN, *MODEL_FEATURES, began.alias("began"), F.trunc("loaded_at", "quarter").alias("loaded")), "dated-tasks")
    results = []
    for quarter in sorted(r["began"] for r in tasks.select("began").distinct().collect()):
        start = F.lit(quarter)
        train = stored(tasks.where((F.col("began") < start) & (F.col("loaded") < start)).drop("began", "loaded"), "train")
        test = tasks.where(F.col("began") == start)
        classes = {r[LABEL_COLUMN]: r["count"] for r in train.groupBy(LABEL_COLUMN).count().collect()}
        if not classes:
            continue
        rate = F.avg(LABEL_COLUMN)
        facts = test.agg(F.count("*").alias("test_rows"), rate.alias("delay_rate"), (2 * rate / (1 + rate)).alias("always_delayed_f1"))
        if len(classes) > 1:
            estimator = models.candidate_classifiers(sum(classes.values()))["logistic_regression"]
            model = models.fit_candidate("logistic_regression", estimator, models.feature_statistics(train).collect(), train)
            scored = models.delay_probability(model, test).select(F.col(LABEL_COLUMN).alias("label"), F.col("delay_probability").alias("score"))
            scores = metrics.evaluate_scores(stored(scored, "scored"))
        else:
            scores = eng.sparkSession.range(1).select(*(F.lit(None).cast("double").alias(c) for c in METRIC_COLUMNS))
        # Both sides are a single row.
        row = facts.crossJoin(scores).select(
            start.alias("quarter_start"), F.lit(sum(classes.values())).cast("long").alias("train_rows"), "test_rows", "delay_rate", *METRIC_COLUMNS, "always_delayed_f1"
        )
        results.append(stored(row, "quarter"))
    if not results:
        schema = "quarter_start date, train_rows long, test_rows long, delay_rate double, " + ", ".join(f"{c} double" for c in [*METRIC_COLUMNS, "always_delayed_f1"])
        return eng.sparkSession.createDataFrame([], schema)
    return reduce(DataFrame.unionByName, results)


def backtest_delay_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Would the delay model have helped in practice, quarter by quarter?"""
    return backtest(engineered_history(spark, data_dir))


def save_model(spark: SparkSession, model: PipelineModel, bundle: dict, model_dir: str) -> None:
    """Save a pipeline, then its metadata, which marks the model as complete."""
    model.write().overwrite().save(f"{model_dir}/pipeline")
    spark.createDataFrame([(json.dumps(bundle),)], "bundle string").write.mode("overwrite").json(f"{model_dir}/bundle")


def load_model_bundle(spark: SparkSession, model_dir: str) -> tuple[PipelineModel, dict]:
    """The saved pipeline and its metadata; FileNotFoundError when absent, other errors as they come."""
    try:
        row = spark.read.schema("bundle string").json(f"{model_dir}/bundle").first()
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        row = None
    if row is None:
        raise FileNotFoundError(f"No saved delay model under {model_dir}; run train_delay_models first")
    return PipelineModel.load(f"{model_dir}/pipeline"), json.loads(row["bundle"])


def current_model(spark: SparkSession, data_dir: str) -> str:
    """The folder of the model trained on the dataset's present history; trains when there is none."""
    out_dir = output_root(spark, data_dir)
    try:
        trained_on = load_model_bundle(spark, f"{out_dir}/best_model")[1]["trained_on"]
    except FileNotFoundError:
        trained_on = None
    if trained_on != history_fingerprint(spark, data_dir):
        train_delay_models_to(spark, data_dir, out_dir)
    return f"{out_dir}/best_model"


def with_start_features(tasks: DataFrame) -> DataFrame:
    return tasks.withColumns({"Start_Hour": F.hour("Task_Start_Time"), "Start_DayOfWeek": F.weekday("Task_Start_Time")})


def score_tasks(spark: SparkSession, model_dir: str, tasks: DataFrame) -> DataFrame:
    """Delay probability and predicted class (probability >= 0.5) of each task, from the saved model."""
    model, _ = load_model_bundle(spark, model_dir)
    scored = models.delay_probability(model, with_start_features(tasks))
    return scored.select("Task_ID", "delay_probability", (F.col("delay_probability") >= 0.5).cast("int").alias("predicted_class"))


def score_new_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the open tasks with the model of the present history, training it first if needed."""
    return score_tasks(spark, current_model(spark, data_dir), read(spark, data_dir, "new_tasks"))


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importances of the saved best model, read back from its report."""
    current_model(spark, data_dir)
    return spark.read.parquet(f"{output_root(spark, data_dir)}/reports/feature_importance/best")


# Stand-in scorer evaluations: exact metric checks without training.

def _stand_in_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    eng = engineered_history(spark, data_dir)
    return eng.select(F.col(LABEL_COLUMN).alias("label"), stand_in_risk(F.col("Employee_Workload"), F.col("Cost_Per_Task")).alias("score"))


def _stand_in_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _stand_in_scores(spark, data_dir)
    return metrics.confusion_counts(s.select("label", (F.col("score") >= 0.5).cast("int").alias("prediction")))


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.classification_metrics(_stand_in_counts(spark, data_dir))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.roc_auc(_stand_in_scores(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.confusion_matrix(_stand_in_counts(spark, data_dir))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.classification_report(_stand_in_counts(spark, data_dir))
