"""From raw documents to training shards: filter, de-duplicate, decontaminate, mix and shard.

``run(spark, data_dir)`` reads the tables ``documents``, ``labels`` and ``benchmark`` below
``data_dir`` and returns the sharded corpus. Every stage's result is written to the folder in
``spark.checkpoint.dir`` and read back, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workpulse.llm.decontamination import contamination
from workpulse.llm.mixing import mix_sources, source_rates
from workpulse.llm.near_duplicates import drop_near_duplicates
from workpulse.llm.sharding import write_order
from workpulse.llm.tables import read_table, saved
from workpulse.llm.toxicity import score_toxicity, train_toxicity

SHARDS = 16
TOXIC_FROM = 0.5


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that score below ``TOXIC_FROM``; null and empty texts stay."""
    model = train_toxicity(docs, read_table(spark, data_dir, "labels"))
    names = [c for c in docs.columns if c != "text"]
    scored = score_toxicity(docs.select("text", *(docs[c].alias(f"kept {c}") for c in names)), model)
    kept = scored.where(scored["toxicity"] < TOXIC_FROM)
    return kept.select(*(kept["text"] if c == "text" else kept[f"kept {c}"].alias(c) for c in docs.columns))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group.

    Null and empty texts and rows without ``doc_id`` stay; of rows that repeat one, one stays.
    """
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark.

    Rows are judged by their ``doc_id``, repeated ones together; each row without one is judged
    by its own text. Null and empty texts stay.
    """
    benchmark = read_table(spark, data_dir, "benchmark")
    key = F.coalesce(F.col("doc_id").cast("string"), F.concat(F.lit("text "), F.sha2("text", 256)))
    found = contamination(docs.select(key.alias("doc_id"), "text"), benchmark).where("n_hit > 0")
    packed = docs.select(key.alias("key"), F.struct(*docs.columns).alias("row"))
    return packed.join(saved(found.select(F.col("doc_id").alias("key")), "contaminated-ids"), "key", "left_anti").select("row.*")


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat documents at the rates of their sources and shuffle them; null sources count as one."""
    return mix_sources(docs, source_rates(docs)).select(*docs.columns)


def shard(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut the mixture into ``SHARDS`` shards of equal bytes; every row stays, odd ones included."""
    return write_order(docs, SHARDS)


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
STAGES: list[tuple[str, Stage]] = [
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_contaminated),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), f"corpus-{name}")
    return docs
