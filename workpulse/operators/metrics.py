"""Classification metrics of a delay score, computed from counts and ranks on Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from workpulse.sources.sinks import stored


def confusion_counts(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: tp, fp, fn, tn for class 1."""
    y, p = F.col(label), F.col(prediction)
    return df.agg(
        F.count_if((y == 1) & (p == 1)).alias("tp"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"),
        F.count_if((y == 0) & (p == 0)).alias("tn"),
    )


def _ratio(num, den):
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def classification_metrics(counts: DataFrame) -> DataFrame:
    """Accuracy, and precision, recall and F1 of class 1, each 0 when undefined."""
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    return counts.select(
        "tp",
        "fp",
        "fn",
        "tn",
        _ratio(tp + tn, tp + fp + fn + tn).alias("accuracy"),
        _ratio(tp, tp + fp).alias("precision"),
        _ratio(tp, tp + fn).alias("recall"),
        _ratio(2 * tp, 2 * tp + fp + fn).alias("f1_score"),
    )


def in_ranges(values: DataFrame, by: str, ranges: int | None = None) -> DataFrame:
    """Add ``bucket``, the number of a row's range; their limits are drawn from a sample of the values themselves."""
    dealt = values.repartitionByRange(by) if ranges is None else values.repartitionByRange(ranges, by)
    return dealt.withColumn("bucket", F.spark_partition_id())


def roc_auc(df: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    """Exact area under the ROC curve, ties counting half; NULL when a class is absent.

    AUC = sum over positives of (negatives scoring lower + half the negatives
    scoring the same) / (P * N). Rows are first reduced to distinct scores
    with their class counts. These are dealt into ranges of about equal size,
    so the running count of negatives is a window per range plus the total of
    the ranges before it, however closely the scores lie together.
    """
    s = F.col(score).cast("double")
    by_score = df.where(s.isNotNull()).groupBy(s.alias("s")).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg")
    )
    bucketed = stored(in_ranges(by_score, "s"), "score-ranges")
    totals = bucketed.groupBy("bucket").agg(F.sum("neg").alias("bneg"))
    offsets = totals.select(
        "bucket", (F.sum("bneg").over(Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1))).alias("before")
    )
    within = Window.partitionBy("bucket").orderBy("s").rowsBetween(Window.unboundedPreceding, -1)
    ranked = bucketed.withColumn("below_in_bucket", F.coalesce(F.sum("neg").over(within), F.lit(0))).join(offsets, "bucket")
    below = F.coalesce(F.col("before"), F.lit(0)) + F.col("below_in_bucket")
    sums = ranked.agg(
        F.sum(F.col("pos") * (below + 0.5 * F.col("neg"))).alias("u"),
        F.sum("pos").alias("positives"),
        F.sum("neg").alias("negatives"),
    )
    return sums.select(
        F.coalesce("positives", F.lit(0)).cast("bigint").alias("positives"),
        F.coalesce("negatives", F.lit(0)).cast("bigint").alias("negatives"),
        F.when((F.col("positives") > 0) & (F.col("negatives") > 0), F.col("u") / (F.col("positives") * F.col("negatives"))).alias("roc_auc"),
    )


CLASS_NAMES = [(0, "On Time"), (1, "Delayed")]


def confusion_matrix(counts: DataFrame) -> DataFrame:
    """Four rows (actual, predicted, tasks), labelled On Time and Delayed."""
    cells = [("On Time", "On Time", "tn"), ("On Time", "Delayed", "fp"), ("Delayed", "On Time", "fn"), ("Delayed", "Delayed", "tp")]
    return counts.select(
        F.inline(F.array(*[F.struct(F.lit(a).alias("actual"), F.lit(p).alias("predicted"), F.col(c).alias("tasks")) for a, p, c in cells]))
    )


def classification_report(counts: DataFrame) -> DataFrame:
    """Per-class precision, recall, F1 and support, accuracy, and macro and weighted averages."""
    tp, fp, fn, tn = (F.col(c).cast("double") for c in ("tp", "fp", "fn", "tn"))
    n = tp + fp + fn + tn
    p1, r1 = _ratio(tp, tp + fp), _ratio(tp, tp + fn)
    f1 = _ratio(2 * tp, 2 * tp + fp + fn)
    p0, r0 = _ratio(tn, tn + fn), _ratio(tn, tn + fp)
    f0 = _ratio(2 * tn, 2 * tn + fn + fp)
    s1, s0 = tp + fn, tn + fp
    acc = _ratio(tp + tn, n)

    def row(label, p, r, f, s):
        return F.struct(F.lit(label).alias("label"), p.alias("precision"), r.alias("recall"), f.alias("f1_score"), s.cast("bigint").alias("support"))

    def weighted(a0, a1):
        return _ratio(a0 * s0 + a1 * s1, n)

    return counts.select(
        F.inline(
            F.array(
                row("On Time", p0, r0, f0, s0),
                row("Delayed", p1, r1, f1, s1),
                row("accuracy", F.lit(None).cast("double"), F.lit(None).cast("double"), acc, n),
                row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n),
                row("weighted avg", weighted(p0, p1), weighted(r0, r1), weighted(f0, f1), n),
            )
        )
    )


def evaluate_scores(df: DataFrame, label: str = "label", score: str = "score", threshold: float = 0.5) -> DataFrame:
    """One row of accuracy, precision, recall, f1_score and roc_auc; class 1 predicted when score >= threshold."""
    pred = df.select(F.col(label).alias("label"), F.col(score).alias("score"), (F.col(score) >= threshold).cast("int").alias("prediction"))
    m = classification_metrics(confusion_counts(pred))
    auc = roc_auc(pred, "label", "score")
    return m.select("accuracy", "precision", "recall", "f1_score", auc.select("roc_auc").scalar().alias("roc_auc"))
