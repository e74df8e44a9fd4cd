"""Jobs over the raw task history: loading, header checks and cleaning reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from workpulse.operators import cleaning
from workpulse.plans import dataset
from workpulse.schema import NUMERIC_COLUMNS
from workpulse.sources import tasks
from workpulse.sources.sinks import write_table


def load_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw history as text with standard headers and missing spellings as NULL."""
    return dataset.raw_history(spark, data_dir)


def standardize_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Header mapping of the correction delivery: position, stored header, standard name."""
    return tasks.header_mapping(dataset.read(spark, data_dir, "task_upload"))


def validate_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Required-column check of the correction delivery after header mapping."""
    return tasks.validate_columns(tasks.standardize_columns(dataset.read(spark, data_dir, "task_upload")))


def column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name and type of each column of the cleaned history; only schemas are read."""
    fill_values = dict.fromkeys(NUMERIC_COLUMNS, 0.0)
    return cleaning.column_types(cleaning.clean_deduplicated(dataset.raw_history(spark, data_dir), fill_values))


def drop_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return dataset.deduplicated_history(spark, data_dir)


def column_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.column_medians(dataset.deduplicated_history(spark, data_dir))


def normalize_delay_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.delay_flag_spellings(dataset.raw_history(spark, data_dir))


def parse_task_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.time_spellings(dataset.raw_history(spark, data_dir))


def clean_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    return dataset.clean_history(spark, data_dir)


def derive_task_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return dataset.engineered_history(spark, data_dir)


def unparseable_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values that cleaning replaced; the list is written beside the engineered table."""
    path = f"{dataset.output_root(spark, data_dir)}/rejected_values"
    write_table(cleaning.unparseable_values(dataset.deduplicated_history(spark, data_dir)), path)
    return spark.read.parquet(path)
