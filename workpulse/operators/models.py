"""Delay prediction: model rows, seeded stratified split, fitted preprocessing and MLlib classifiers.

The preprocessing (fill values, one-hot categories, centre and scale) is
fitted on the training rows only, as aggregates, and persisted with the
model as a ``SQLTransformer`` holding the fitted constants plus MLlib's
``StringIndexer``/``OneHotEncoder``/``VectorAssembler``; no custom classes,
so a saved model loads anywhere MLlib runs.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from workpulse.functions.stats import exact_medians
from workpulse.operators.boosting import GradientBoosting, SubsampledBoosting
from workpulse.operators.forest import GroupedForest
from workpulse.schema import LABEL_COLUMN, MODEL_CATEGORICAL_FEATURES, MODEL_FEATURES, MODEL_NUMERIC_FEATURES

SEED = 42
TEST_FRACTION = 0.2
WEIGHT_COLUMN = "class_weight"
# Hash prefix buckets for the exact stratified split (leading 16 bits).
SPLIT_BUCKET_BITS = 16


def model_frame(eng: DataFrame) -> DataFrame:
    """Label and the nine model features; fails when the label has a single class."""
    frame = eng.select(F.col(LABEL_COLUMN), *MODEL_FEATURES)
    classes = frame.select(LABEL_COLUMN).distinct().limit(2).count()
    if classes < 2:
        raise ValueError(f"{LABEL_COLUMN} has a single class; a delay model needs both delayed and on-time tasks")
    return frame


def _test_quotas(n0: int, n1: int, fraction: float) -> dict[int, int]:
    n = n0 + n1
    total = math.ceil(fraction * n)
    exact = {0: total * n0 / n, 1: total * n1 / n}
    quota = {c: math.floor(v) for c, v in exact.items()}
    short = total - sum(quota.values())
    if short > 0:
        rem = {c: exact[c] - quota[c] for c in exact}
        winner = 1 if rem[1] >= rem[0] else 0
        quota[winner] += short
    return quota


def stratified_split(frame: DataFrame, seed: int = SEED, test_fraction: float = TEST_FRACTION) -> DataFrame:
    """Add ``split`` ('train' or 'test'): exactly ceil(fraction * n) test rows shared among classes in proportion.

    Membership depends on a seeded hash of each row's content, not on
    partitioning. Each class takes the rows with the smallest hashes: rows are
    counted per hash prefix (at most 2 x 65536 counts), running counts show
    the prefix at which each class reaches its quota, and only the rows with
    that prefix are ranked. All others are placed by comparing two numbers.
    """
    counts = {r[LABEL_COLUMN]: r["count"] for r in frame.groupBy(LABEL_COLUMN).count().collect()}
    quota = _test_quotas(counts.get(0, 0), counts.get(1, 0), test_fraction)
    label, prefix = F.col(LABEL_COLUMN), F.shiftrightunsigned("__hash", 64 - SPLIT_BUCKET_BITS)
    keyed = frame.withColumn("__hash", F.xxhash64(F.lit(seed), *frame.columns)).withColumn("__prefix", prefix)
    per_prefix = keyed.groupBy(LABEL_COLUMN, "__prefix").agg(F.count("*").alias("rows"))
    running = F.sum("rows").over(Window.partitionBy(LABEL_COLUMN).orderBy("__prefix"))
    wanted = F.when(label == 1, F.lit(quota[1])).otherwise(F.lit(quota[0]))
    reached = per_prefix.withColumn("total", running).where((F.col("total") >= wanted) & (F.col("total") - F.col("rows") < wanted))
    # Where a class gives no test row, no prefix is reached and all its rows train.
    edges = {r[LABEL_COLUMN]: (r["__prefix"], quota[r[LABEL_COLUMN]] - r["total"] + r["rows"]) for r in reached.collect()}
    (edge0, take0), (edge1, take1) = edges.get(0, (-1, 0)), edges.get(1, (-1, 0))
    edge, take = F.when(label == 1, F.lit(edge1)).otherwise(F.lit(edge0)), F.when(label == 1, F.lit(take1)).otherwise(F.lit(take0))
    rank = F.row_number().over(Window.partitionBy(LABEL_COLUMN).orderBy("__hash", *frame.columns))
    side = lambda is_test: F.when(is_test, "test").otherwise("train").alias("split")
    clear = keyed.where(F.col("__prefix") != edge).select(*frame.columns, side(F.col("__prefix") < edge))
    ranked = keyed.where(F.col("__prefix") == edge).withColumn("__rank", rank)
    return clear.unionByName(ranked.select(*frame.columns, side(F.col("__rank") <= take)))


def split_counts(split: DataFrame) -> DataFrame:
    return split.groupBy("split", F.col(LABEL_COLUMN).alias("label")).agg(F.count(F.lit(1)).alias("rows"))


def balanced_weights(frame: DataFrame) -> DataFrame:
    """Per class: rows and weight n / (2 n_c), so both classes weigh n / 2."""
    n = frame.agg(F.count(F.lit(1))).scalar()
    return frame.groupBy(F.col(LABEL_COLUMN).alias("label")).agg(F.count(F.lit(1)).alias("rows")).select(
        "label", "rows", (n / (F.lit(2.0) * F.col("rows"))).alias("weight")
    )


def with_balanced_weights(frame: DataFrame) -> DataFrame:
    w = balanced_weights(frame).select(F.col("label").alias(LABEL_COLUMN), F.col("weight").alias(WEIGHT_COLUMN))
    return frame.join(F.broadcast(w), LABEL_COLUMN)


FEATURE_STATISTICS_SCHEMA = T.StructType(
    [
        T.StructField("feature", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("fill_text", T.StringType()),
        T.StructField("fill_number", T.DoubleType()),
        T.StructField("mean", T.DoubleType()),
        T.StructField("scale", T.DoubleType()),
        T.StructField("categories", T.ArrayType(T.StringType())),
    ]
)


def feature_statistics(rows: DataFrame) -> DataFrame:
    """Fitted preprocessing constants, one row per feature.

    Categorical: the most frequent value (smallest on ties) and the sorted
    categories after filling. Numeric: exact median, then mean and population
    standard deviation after filling (scale 1 when 0).
    """
    modes = rows.agg(*[F.mode(c, True).alias(c) for c in MODEL_CATEGORICAL_FEATURES]).first()
    fills = modes.asDict() | exact_medians(rows, MODEL_NUMERIC_FEATURES)
    fill = {c: F.lit(fills[c]).cast("string" if c in MODEL_CATEGORICAL_FEATURES else "double") for c in MODEL_FEATURES}
    filled = rows.select(*[F.coalesce(F.col(c), fill[c]).alias(c) for c in MODEL_FEATURES])
    stats = filled.agg(
        *[F.array_sort(F.collect_set(c)).alias(f"cat_{c}") for c in MODEL_CATEGORICAL_FEATURES],
        *[F.avg(c).alias(f"mean_{c}") for c in MODEL_NUMERIC_FEATURES],
        *[F.stddev_pop(c).alias(f"sd_{c}") for c in MODEL_NUMERIC_FEATURES],
    )
    null_text, null_num = F.lit(None).cast("string"), F.lit(None).cast("double")
    structs = [
        F.struct(
            F.lit(c).alias("feature"),
            F.lit("categorical").alias("kind"),
            fill[c].alias("fill_text"),
            null_num.alias("fill_number"),
            null_num.alias("mean"),
            null_num.alias("scale"),
            F.col(f"cat_{c}").alias("categories"),
        )
        for c in MODEL_CATEGORICAL_FEATURES
    ] + [
        F.struct(
            F.lit(c).alias("feature"),
            F.lit("numeric").alias("kind"),
            null_text.alias("fill_text"),
            fill[c].alias("fill_number"),
            F.col(f"mean_{c}").alias("mean"),
            F.when(F.coalesce(F.col(f"sd_{c}"), F.lit(0.0)) == 0, F.lit(1.0)).otherwise(F.col(f"sd_{c}")).alias("scale"),
            F.lit(None).cast("array<string>").alias("categories"),
        )
        for c in MODEL_NUMERIC_FEATURES
    ]
    return stats.select(F.inline(F.array(*structs)))


def _sql_literal(v) -> str:
    if v is None:
        return "NULL"
    if isinstance(v, str):
        return "'" + v.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return repr(float(v))


def preprocessing_stages(stats_rows: list) -> list:
    """MLlib stages reproducing the fitted preprocessing; the constants live in a SQLTransformer."""
    by_name = {r["feature"]: r for r in stats_rows}
    exprs = []
    for c in MODEL_CATEGORICAL_FEATURES:
        exprs.append(f"coalesce(CAST(`{c}` AS STRING), {_sql_literal(by_name[c]['fill_text'])}) AS `{c}__filled`")
    for c in MODEL_NUMERIC_FEATURES:
        r = by_name[c]
        fill_number = r["fill_number"] if r["fill_number"] is not None else 0.0
        mean = r["mean"] if r["mean"] is not None else 0.0
        exprs.append(f"(coalesce(CAST(`{c}` AS DOUBLE), {_sql_literal(fill_number)}) - {_sql_literal(mean)}) / {_sql_literal(r['scale'])} AS `{c}__scaled`")
    fill = SQLTransformer(statement="SELECT *, " + ", ".join(exprs) + " FROM __THIS__")
    indexer = StringIndexer(
        inputCols=[f"{c}__filled" for c in MODEL_CATEGORICAL_FEATURES],
        outputCols=[f"{c}__index" for c in MODEL_CATEGORICAL_FEATURES],
        stringOrderType="alphabetAsc",
        handleInvalid="keep",
    )
    encoder = OneHotEncoder(
        inputCols=[f"{c}__index" for c in MODEL_CATEGORICAL_FEATURES],
        outputCols=[f"{c}__onehot" for c in MODEL_CATEGORICAL_FEATURES],
        dropLast=True,
    )
    assembler = VectorAssembler(
        inputCols=[f"{c}__onehot" for c in MODEL_CATEGORICAL_FEATURES] + [f"{c}__scaled" for c in MODEL_NUMERIC_FEATURES],
        outputCol="features",
    )
    return [fill, indexer, encoder, assembler]


def encoded_feature_names(stats_rows: list) -> list[str]:
    """Names of the assembled features: categorical__<Column>_<value>, then numeric__<Column>."""
    by_name = {r["feature"]: r for r in stats_rows}
    names = [f"categorical__{c}_{v}" for c in MODEL_CATEGORICAL_FEATURES for v in by_name[c]["categories"]]
    return names + [f"numeric__{c}" for c in MODEL_NUMERIC_FEATURES]


def candidate_classifiers(train_rows: int, include_subsampled: bool = False) -> dict:
    """The compared classifiers, in comparison order.

    Logistic regression minimises 1/2 ||w||^2 + C * weighted log loss with
    C = 1; MLlib divides the loss by the total weight (n with balanced
    weights), so the equivalent regParam is 1 / n.
    """
    label = LABEL_COLUMN
    models = {
        "logistic_regression": LogisticRegression(
            labelCol=label, weightCol=WEIGHT_COLUMN, maxIter=1000, regParam=1.0 / max(train_rows, 1), elasticNetParam=0.0, standardization=False
        ),
        "random_forest": GroupedForest(label, WEIGHT_COLUMN, trees=250, depth=10, leaf_rows=2, seed=SEED),
        "gradient_boosting": GradientBoosting(label, rounds=100, depth=3, step=0.1, seed=SEED),
    }
    if include_subsampled:
        models["subsampled_boosting"] = SubsampledBoosting(label, rounds=250, depth=4, step=0.08, rows=0.9, features=0.9, seed=SEED)
    return models


def uses_weights(name: str) -> bool:
    return name in ("logistic_regression", "random_forest")


def fit_candidate(name: str, estimator, stats_rows: list, train: DataFrame) -> PipelineModel:
    data = with_balanced_weights(train) if uses_weights(name) else train
    prepared = Pipeline(stages=preprocessing_stages(stats_rows)).fit(data)
    # Without the encoder's notes on which entries are 0 or 1, trees treat all entries as numbers: the same splits, found faster.
    rows = prepared.transform(data).withColumn("features", F.col("features").alias("features", metadata={}))
    return PipelineModel(stages=[*prepared.stages, estimator.fit(rows)])


def delay_probability(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Adds ``delay_probability``: the class-1 probability of the model."""
    missing = [c for c in MODEL_FEATURES if c not in rows.columns]
    for c in missing:
        rows = rows.withColumn(c, F.lit(None).cast("string" if c in MODEL_CATEGORICAL_FEATURES else "double"))
    scored = model.transform(rows)
    keep = [c for c in rows.columns]
    return scored.select(*keep, vector_to_array("probability")[1].alias("delay_probability"))


def model_scorer(model: PipelineModel):
    """A pair scorer for assignment that uses a trained delay model."""

    def score(pairs: DataFrame) -> DataFrame:
        return delay_probability(model, pairs).withColumnRenamed("delay_probability", "Base_Predicted_Delay_Risk")

    return score


def feature_importance(model: PipelineModel, model_name: str, names: list[str]) -> DataFrame:
    """Signed coefficients (logistic) or tree importances per encoded feature, ranked; empty otherwise."""
    spark = SparkSession.getActiveSession()
    last = model.stages[-1]
    if hasattr(last, "coefficients"):
        values = last.coefficients.toArray().tolist()
    elif hasattr(last, "featureImportances"):
        values = last.featureImportances.toArray().tolist()
    else:
        values = []
    schema = "model_name string, feature string, importance double"
    rows = [(model_name, n, float(v)) for n, v in zip(names, values)]
    df = spark.createDataFrame(rows, schema)
    return df.select("*", F.row_number().over(Window.orderBy(F.desc("importance"), F.asc("feature"))).alias("rank"))

