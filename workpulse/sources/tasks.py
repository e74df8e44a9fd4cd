"""Read raw task exports: header mapping, validation and missing-value spellings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from workpulse.functions.text import null_if_missing, standard_header
from workpulse.schema import TASK_COLUMNS


def read_table(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read a table; CSV is read headed and all-text so nothing is guessed."""
    if fmt == "csv":
        return spark.read.option("header", True).option("escape", '"').option("inferSchema", False).csv(path)
    return spark.read.format(fmt).load(path)


def header_mapping(df: DataFrame) -> DataFrame:
    """One row per column: position from 1, stored header and its standard name."""
    spark = df.sparkSession
    rows = [(i + 1, name, standard_header(name, TASK_COLUMNS)) for i, name in enumerate(df.columns)]
    schema = T.StructType(
        [
            T.StructField("position", T.IntegerType(), False),
            T.StructField("source_name", T.StringType(), False),
            T.StructField("standard_name", T.StringType(), False),
        ]
    )
    return spark.createDataFrame(rows, schema)


def standardize_columns(df: DataFrame) -> DataFrame:
    """Rename every header to its standard name (see ``standard_header``)."""
    return df.toDF(*[standard_header(name, TASK_COLUMNS) for name in df.columns])


def missing_required_columns(df: DataFrame) -> list[str]:
    present = set(df.columns)
    return [name for name in TASK_COLUMNS if name not in present]


def validate_columns(df: DataFrame) -> DataFrame:
    """Fail naming every missing required column; else report each one present.

    Run after ``standardize_columns``. Extra columns are allowed.
    """
    missing = missing_required_columns(df)
    if missing:
        raise ValueError("Missing required columns: " + ", ".join(missing))
    present = set(df.columns)
    schema = T.StructType(
        [T.StructField("required_name", T.StringType(), False), T.StructField("present", T.BooleanType(), False)]
    )
    return df.sparkSession.createDataFrame([(name, name in present) for name in TASK_COLUMNS], schema)


def with_missing_as_null(df: DataFrame, columns: list[str]) -> DataFrame:
    """Turn missing-value spellings into NULL in the given text columns."""
    return df.withColumns({c: null_if_missing(F.col(c)) for c in columns})


def load_tasks(df: DataFrame) -> DataFrame:
    """The raw task export as text with standard headers and missing spellings as NULL.

    Every row is kept. Only the fifteen task columns are touched; other
    columns (lineage such as ``source_file``/``loaded_at``, comments) pass
    through unchanged after them.
    """
    df = standardize_columns(df)
    missing = missing_required_columns(df)
    if missing:
        raise ValueError("Missing required columns: " + ", ".join(missing))
    extras = [c for c in df.columns if c not in TASK_COLUMNS]
    typed = df.select(*[F.col(c).cast("string").alias(c) for c in TASK_COLUMNS], *extras)
    return with_missing_as_null(typed, TASK_COLUMNS)


def read_tasks(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read and load a raw task export in one call."""
    return load_tasks(read_table(spark, path, fmt))
