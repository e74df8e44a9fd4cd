"""Mixing sources to target weights by Poisson replication.

Every document is repeated a Poisson-distributed number of times whose mean is the rate its
source needs to reach its target share. The draw inverts the distribution at a number in
[0, 1) hashed from the document and a seed, so a rerun gives the same mixture, and the copies
are then shuffled over the whole output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from workpulse.llm.tables import read_table, saved

TEMPERATURE = 0.7


def source_rates(
    documents: DataFrame,
    weights: dict[str | None, float] | None = None,
    source: str = "source",
    text: str = "text",
    epochs: float = 1.0,
    temperature: float = TEMPERATURE,
) -> DataFrame:
    """Mean repetitions per source: columns ``source``, ``bytes``, ``weight``, ``rate``.

    ``weights`` gives target shares of the output bytes; sources that it lacks get 0. Without
    it, a source weighs its bytes to the power ``temperature``, which lifts small sources.
    The output aims at ``epochs`` times the input bytes. Rates have no upper bound, so a small
    source reaches its weight by many repeats. A null source is a source.
    """
    sizes = documents.groupBy(F.col(source).alias("source")).agg(F.sum(F.coalesce(F.octet_length(text), F.lit(0)) + 1).alias("bytes"))
    if weights is None:
        weight = F.pow(F.col("bytes"), F.lit(temperature))
    else:
        weight = F.lit(0.0)
        for name, share in weights.items():
            weight = F.when(F.col("source").eqNullSafe(F.lit(name)), F.lit(float(share))).otherwise(weight)
    weighted = saved(sizes.withColumn("weight", weight), "source-sizes")
    all_bytes, all_weight = weighted.agg(F.sum("bytes"), F.sum("weight")).first()
    if not all_weight:
        return weighted.withColumn("rate", F.lit(0.0))
    share = F.col("weight") / all_weight
    rate = share * (epochs * all_bytes) / F.col("bytes")
    return weighted.select("source", "bytes", share.alias("weight"), rate.alias("rate"))


def poisson_steps(rate: Column) -> Column:
    """Cumulative probabilities of 0, 1, 2, ... events at a mean of ``rate``.

    What lies beyond the last step is less likely than the smallest step between two draws.
    Probabilities are carried as logarithms, as that of 0 events vanishes at high rates.
    """
    terms = F.ceil(rate + 9 * F.sqrt(rate) + 20)
    first = F.struct((-rate).alias("log_p"), F.array(F.exp(-rate)).alias("steps"))

    def extend(state: Column, k: Column) -> Column:
        log_p = state["log_p"] + F.when(rate > 0, F.log(rate / k)).otherwise(F.lit(float("-inf")))
        return F.struct(log_p.alias("log_p"), F.array_append(state["steps"], F.element_at(state["steps"], -1) + F.exp(log_p)).alias("steps"))

    return F.aggregate(F.sequence(F.lit(1).cast("long"), terms), first, extend, lambda s: s["steps"])


def unit_hash(*columns: str | Column) -> Column:
    """A number in [0, 1) hashed from the columns."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / F.lit(float(2**53))


def mix_sources(documents: DataFrame, rates: DataFrame, seed: int = 0, id_column: str = "doc_id", source: str = "source") -> DataFrame:
    """Repeat every document at its source's rate and shuffle all copies.

    The result has the columns of ``documents`` and ``copy``, which counts from 1 and replaces
    a column of that name. Repeated rows with one id are drawn alike. A document may be
    drawn zero times, more often the lower its source's rate. Null and empty texts are drawn
    like others; an empty table stays empty.
    """
    names = [c for c in documents.columns if c != "copy"]
    packed = documents.select(F.struct(*names).alias("row"), F.col(source).alias("of"), F.col(id_column).alias("id"))
    steps = saved(rates.select(F.col("source").alias("from"), poisson_steps(F.col("rate")).alias("steps")), "poisson-steps")
    drawn = packed.join(steps, F.col("of").eqNullSafe(F.col("from"))).withColumn("draw", unit_hash(F.lit(seed), "id"))
    repeats = F.size(F.filter("steps", lambda s: s <= F.col("draw")))
    copies = drawn.select("row", "id", repeats.alias("repeats")).where("repeats > 0").select("row", "id", F.explode(F.sequence(F.lit(1), "repeats")).alias("copy"))
    shuffled = copies.withColumn("place", F.xxhash64(F.lit(seed + 1), "id", "copy")).repartition("place").sortWithinPartitions("place")
    return shuffled.select("row.*", "copy")


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training mixture of all documents, with small sources lifted by temperature."""
    documents = read_table(spark, data_dir, "documents")
    return mix_sources(documents, source_rates(documents))
