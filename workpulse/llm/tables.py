"""Reading the document tables and keeping intermediate results on shared storage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from workpulse.functions.membership import mark_possible_members
from workpulse.session import scratch_path

__all__ = ["id_bucket", "mark_possible_members", "read_table", "saved"]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def saved(df: DataFrame, name: str, rows_per_file: int = 0) -> DataFrame:
    """Write a frame to the shared scratch folder and read it back.

    Later steps then start from files that outlive any executor instead of from the
    whole history of the frame. Readers hold up to some thousand rows of a file in memory, so
    rows of megabytes need few ``rows_per_file``; 0 sets no limit.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.option("maxRecordsPerFile", rows_per_file).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def id_bucket(column: str, buckets: int) -> Column:
    """Stable bucket of an id: the CRC-32 of its decimal text modulo ``buckets``."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % buckets
