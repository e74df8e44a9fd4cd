"""Metrics, split and preprocessing on small rows built here."""

import random
from bisect import bisect_left, bisect_right
from datetime import datetime, timedelta
from statistics import median

import pytest
from pyspark.ml import Estimator
from pyspark.ml.feature import SQLTransformer

from workpulse.functions.stats import exact_medians
from workpulse.operators import metrics, models
from workpulse.plans import model_jobs
from workpulse.schema import LABEL_COLUMN, MODEL_CATEGORICAL_FEATURES, MODEL_FEATURES


def test_small_case_metrics(spark):
    labels = [1, 1, 0, 1, 0, 0, 1, 0]
    scores = [0.9, 0.7, 0.7, 0.5, 0.4, 0.2, 0.2, 0.1]
    df = spark.createDataFrame(list(zip(labels, scores)), "label int, score double")
    row = metrics.evaluate_scores(df).first()
    for name in ("accuracy", "precision", "recall", "f1_score", "roc_auc"):
        assert row[name] == pytest.approx(0.75)


def test_auc_matches_pair_count(spark):
    rng = random.Random(7)
    data = [(rng.randint(0, 1), round(rng.random(), 2)) for _ in range(400)]
    pos = [s for y, s in data if y == 1]
    neg = [s for y, s in data if y == 0]
    want = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg) / (len(pos) * len(neg))
    got = metrics.roc_auc(spark.createDataFrame(data, "label int, score double")).first()
    assert got["roc_auc"] == pytest.approx(want)
    assert got["positives"] == len(pos)


def test_auc_of_scores_that_lie_close_together(spark):
    rng = random.Random(3)
    data = [(rng.randint(0, 1), 0.5 + rng.random() / 1000 if i % 100 else rng.random()) for i in range(3000)]
    frame = spark.createDataFrame(data, "label int, score double")
    negatives = sorted(s for y, s in data if y == 0)
    positives = [s for y, s in data if y == 1]
    want = sum((bisect_left(negatives, s) + bisect_right(negatives, s)) / 2 for s in positives) / (len(negatives) * len(positives))
    assert metrics.roc_auc(frame).first()["roc_auc"] == pytest.approx(want)
    assert max(r["count"] for r in metrics.in_ranges(frame, "score", 8).groupBy("bucket").count().collect()) < 2 * 3000 / 8


def test_auc_null_for_one_class(spark):
    df = spark.createDataFrame([(1, 0.3), (1, 0.4)], "label int, score double")
    assert metrics.roc_auc(df).first()["roc_auc"] is None


def test_stratified_split_quotas_and_stability(spark):
    rows = [(1 if i % 3 else 0, f"type{i % 4}", float(i % 17)) for i in range(1003)]
    frame = spark.createDataFrame(rows, "Is_Delayed_Binary int, Task_Type string, Employee_Workload double")
    split = models.stratified_split(frame)
    counts = {(r["split"], r["label"]): r["rows"] for r in models.split_counts(split).collect()}
    n1 = sum(1 for r in rows if r[0] == 1)
    n0 = len(rows) - n1
    total = -(-len(rows) * 2 // 10)
    assert counts[("test", 0)] + counts[("test", 1)] == total
    assert abs(counts[("test", 1)] - total * n1 / len(rows)) < 1
    again = models.stratified_split(frame.repartition(5))
    key = ["Is_Delayed_Binary", "Task_Type", "Employee_Workload", "split"]
    assert sorted(split.select(*key).collect()) == sorted(again.select(*key).collect())
    assert counts[("train", 0)] + counts[("test", 0)] == n0


def test_feature_statistics(spark):
    rows = [("a", "x", "p", "L1", 1.0, 10.0, 5.0, 1, 0), ("b", "x", None, "L1", 3.0, None, 5.0, 2, 1), ("b", None, "q", "L2", None, 30.0, 5.0, None, 2)]
    df = spark.createDataFrame(
        rows,
        "Task_Type string, Priority_Level string, Department string, Approval_Level string, Employee_Workload double, "
        "Estimated_Time_Minutes double, Cost_Per_Task double, Start_Hour int, Start_DayOfWeek int",
    )
    stats = {r["feature"]: r for r in models.feature_statistics(df).collect()}
    assert stats["Task_Type"]["fill_text"] == "b"
    assert stats["Department"]["fill_text"] == "p" and stats["Department"]["categories"] == ["p", "q"]
    assert stats["Employee_Workload"]["fill_number"] == 2.0
    assert stats["Employee_Workload"]["mean"] == pytest.approx(2.0)
    assert stats["Cost_Per_Task"]["scale"] == 1.0


def test_class_weights_balance_the_classes(spark):
    frame = spark.createDataFrame([(1,)] * 6 + [(0,)] * 2, f"{LABEL_COLUMN} int")
    assert {r["label"]: (r["rows"], r["weight"]) for r in models.balanced_weights(frame).collect()} == {1: (6, 8 / 12), 0: (2, 2.0)}


def test_confusion_matrix_and_report_of_a_worked_case(spark):
    # 3 delayed tasks found and 1 missed; 4 tasks on time, 2 of them called delayed.
    rows = [(1, 1)] * 3 + [(1, 0)] + [(0, 1)] * 2 + [(0, 0)] * 2
    counts = metrics.confusion_counts(spark.createDataFrame(rows, "label int, prediction int"))
    cells = {(r["actual"], r["predicted"]): r["tasks"] for r in metrics.confusion_matrix(counts).collect()}
    assert cells == {("Delayed", "Delayed"): 3, ("Delayed", "On Time"): 1, ("On Time", "Delayed"): 2, ("On Time", "On Time"): 2}
    report = {r["label"]: r for r in metrics.classification_report(counts).collect()}
    assert tuple(report["Delayed"])[1:] == pytest.approx((3 / 5, 3 / 4, 2 / 3, 4))
    assert tuple(report["On Time"])[1:] == pytest.approx((2 / 3, 1 / 2, 4 / 7, 4))
    assert report["accuracy"]["f1_score"] == pytest.approx(5 / 8)
    assert report["macro avg"]["recall"] == pytest.approx(5 / 8)


def test_backtest_trains_on_what_was_known_before_the_quarter(spark):
    # Made up: 30 tasks in each of three quarters, long estimates run late; ten rows of the first are loaded months later.
    rows = []
    for quarter, first in enumerate([datetime(2025, 1, 5), datetime(2025, 4, 5), datetime(2025, 7, 5)]):
        for i in range(30):
            start = first + timedelta(days=i)
            loaded = datetime(2025, 6, 1) if quarter == 0 and i < 10 else start + timedelta(days=1)
            features = ["x" if f in MODEL_CATEGORICAL_FEATURES else float(i if f == "Estimated_Time_Minutes" else 1) for f in MODEL_FEATURES]
            rows.append((int(i >= 15), *features, start, loaded))
    kinds = ", ".join(f"{f} {'string' if f in MODEL_CATEGORICAL_FEATURES else 'double'}" for f in MODEL_FEATURES)
    tasks = spark.createDataFrame(rows, f"{LABEL_COLUMN} int, {kinds}, Task_Start_Time timestamp_ntz, loaded_at timestamp_ntz")
    found = {r["quarter_start"].month: r for r in model_jobs.backtest(tasks).collect()}
    assert {month: (r["train_rows"], r["test_rows"]) for month, r in found.items()} == {4: (20, 30), 7: (60, 30)}
    assert found[7]["roc_auc"] > 0.95 and found[7]["always_delayed_f1"] == pytest.approx(2 / 3)


def test_medians_equal_sorting_however_few_values_fit_in_a_task(spark):
    rng = random.Random(11)
    columns = {
        "spread": [rng.gauss(0, 1) * 10 ** rng.randint(-5, 200) for _ in range(4000)],
        "tied": [float(rng.choice([1, 1, 1, 2, 3])) for _ in range(4000)],
        # The two middle values differ, and each is held by half of the rows.
        "split": [7.0] * 2000 + [9.0] * 2000,
        "gaps": [None if i % 3 else float(i) for i in range(4000)],
        "nothing": [None] * 4000,
    }
    frame = spark.createDataFrame(list(zip(*columns.values())), ", ".join(f"{c} double" for c in columns)).repartition(5)
    want = {c: median(known) if (known := [v for v in values if v is not None]) else None for c, values in columns.items()}
    for limit in (5, 300, 10_000):
        assert exact_medians(frame, list(columns), sorted_values=limit) == want
    assert exact_medians(frame.limit(0), ["tied"]) == {"tied": None}


def test_trees_treat_every_encoded_feature_as_a_number(spark):
    class Recorder(Estimator):
        def _fit(self, dataset):
            self.notes = dataset.schema["features"].metadata
            return SQLTransformer(statement="SELECT * FROM __THIS__")

    # Made-up tasks.
    rows = [(i % 2, *("xy"[i % 2] if f in MODEL_CATEGORICAL_FEATURES else float(i) for f in MODEL_FEATURES)) for i in range(20)]
    kinds = ", ".join(f"{f} {'string' if f in MODEL_CATEGORICAL_FEATURES else 'double'}" for f in MODEL_FEATURES)
    train = spark.createDataFrame(rows, f"{LABEL_COLUMN} int, {kinds}")
    recorder = Recorder()
    models.fit_candidate("gradient_boosting", recorder, models.feature_statistics(train).collect(), train)
    assert recorder.notes == {}
