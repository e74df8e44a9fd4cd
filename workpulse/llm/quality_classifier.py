"""A quality score from regularised quadratic discriminant analysis of text statistics.

Each text is reduced to a dozen statistics, transformed so that they are roughly normal. For
each class a mean and a covariance are estimated from every labelled text; the covariances
are shrunk towards their pooled diagonal, so rare classes and constant statistics stay
usable. The score is the posterior share of the two normal densities, computed from Cholesky
factors that are derived once.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from workpulse.functions.shipping import ship_by_value
from workpulse.llm.tables import id_bucket, read_table, saved

ship_by_value(__name__)

SHRINKAGE = 0.2
STATISTICS = (
    "words",
    "word_length",
    "distinct_words",
    "repeated_next_words",
    "most_common_word",
    "capitals",
    "symbols",
    "digits",
    "punctuation",
    "duplicate_lines",
    "line_length",
    "compression",
)
CAPITAL = re.compile(r"[^\W\d_a-zß-öø-ÿ]")
SYMBOL = re.compile(r"[#*$%&|<>{}\[\]\\^~=_+@/]")
DIGIT = re.compile(r"\d")
PUNCTUATION = re.compile(r"[.,;:!?]")
COMPRESSED_BLOCK = 32_768


def text_statistics(text: str) -> list[float]:
    """The values of ``STATISTICS``; an empty text has zeros. The whole text is read."""
    words = text.split()
    if not words:
        return [0.0] * len(STATISTICS)
    n, chars = len(words), len(text)
    letters = sum(map(len, words))
    counts = Counter(words)
    lines = [line for line in text.split("\n") if line.strip()]
    data = text.encode()
    packed = sum(len(zlib.compress(data[i : i + COMPRESSED_BLOCK], 1)) for i in range(0, len(data), COMPRESSED_BLOCK))
    share = lambda count: np.sqrt(count / letters)
    return [
        np.log1p(n),
        np.log1p(letters / n),
        np.log(len(counts)) / np.log1p(n),
        np.sqrt(sum(a == b for a, b in zip(words, words[1:])) / n),
        np.sqrt(max(counts.values()) / n),
        share(len(CAPITAL.findall(text))),
        share(len(SYMBOL.findall(text))),
        share(len(DIGIT.findall(text))),
        share(len(PUNCTUATION.findall(text))),
        np.sqrt(1 - len(set(lines)) / len(lines)),
        np.log1p(chars / len(lines)),
        np.log(packed / len(data)),
    ]


def add_statistics(documents: DataFrame) -> DataFrame:
    @pandas_udf("array<double>")
    def statistics(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([[float(v) for v in text_statistics(t or "")] for t in texts])

    return documents.withColumn("statistics", statistics("text"))


@dataclass(frozen=True)
class Discriminant:
    """Per class: log prior, mean, inverse Cholesky factor of the covariance and its log determinant."""

    classes: tuple[tuple[float, np.ndarray, np.ndarray, float], ...]

    def probability(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row of ``x``, from the log-density difference."""
        densities = []
        for log_prior, mean, inverse_factor, log_det in self.classes:
            distance = (((x - mean) @ inverse_factor.T) ** 2).sum(axis=1)
            densities.append(log_prior - 0.5 * (distance + log_det))
        return 1 / (1 + np.exp(np.clip(densities[0] - densities[1], -500, 500)))


def fit_discriminant(labelled: DataFrame, shrinkage: float = SHRINKAGE) -> Discriminant | float:
    """Fit on columns ``statistics`` and ``label`` (0 or 1) of all rows.

    Only counts, sums and sums of products leave the partitions. With one class only, its
    share (1.0 or 0.0) is returned, and 0.5 without any row.
    """
    size = len(STATISTICS)

    def moments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for label, rows in batch.groupby("label"):
                x = np.stack(rows.statistics)
                yield pd.DataFrame({"label": [label], "moments": [np.concatenate([[len(x)], x.sum(0), (x.T @ x).ravel()])]})

    rows = labelled.mapInPandas(moments, "label int, moments array<double>")
    sums = rows.select("label", F.posexplode("moments")).groupBy("label", "pos").agg(F.sum("col").alias("value")).orderBy("label", "pos").collect()
    totals = {label: np.array([r.value for r in sums if r.label == label]) for label in {r.label for r in sums}}
    if len(totals) < 2:
        return float(next(iter(totals), 0.5))
    counts = {label: m[0] for label, m in totals.items()}
    means = {label: m[1 : 1 + size] / m[0] for label, m in totals.items()}
    spreads = {label: m[1 + size :].reshape(size, size) / m[0] - np.outer(means[label], means[label]) for label, m in totals.items()}
    everything = sum(counts.values())
    pooled = np.diag(sum(counts[k] * np.diag(spreads[k]) for k in counts) / everything) + 1e-4 * np.eye(size)
    classes = []
    for label in (0, 1):
        factor = np.linalg.cholesky((1 - shrinkage) * spreads[label] + shrinkage * pooled)
        log_det = 2 * np.log(np.diag(factor)).sum()
        classes.append((float(np.log(counts[label] / everything)), means[label], np.linalg.inv(factor), float(log_det)))
    return Discriminant(tuple(classes))


def score_statistics(documents: DataFrame, model: Discriminant | float, into: str = "quality") -> DataFrame:
    """Add the probability of class 1 to rows with a ``statistics`` column."""
    if not isinstance(model, Discriminant):
        return documents.withColumn(into, F.lit(model))

    @pandas_udf("double")
    def score(statistics: pd.Series) -> pd.Series:
        return pd.Series(model.probability(np.stack(statistics)) if len(statistics) else [], dtype="float64")

    return documents.withColumn(into, score("statistics"))


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How good is each document? A quarter of the ids is kept out of training to check the scores.

    Null and empty texts have zeros for statistics and are scored by them. Texts are read once;
    training and scoring share their statistics. Repeated rows get equal scores.
    """
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    measured = saved(add_statistics(documents).drop("text"), "text-statistics")
    held_out = id_bucket("doc_id", 4) == 2
    labels = read_table(spark, data_dir, "labels").where(~held_out & F.col("quality").isin(0, 1))
    labelled = measured.join(labels.select("doc_id", F.col("quality").cast("int").alias("label")), "doc_id")
    return score_statistics(measured, fit_discriminant(labelled), "score").select(
        "doc_id", held_out.alias("held_out"), "score", F.when(F.col("score") >= 0.7, 1).otherwise(0).alias("predicted")
    )
