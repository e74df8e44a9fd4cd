"""Locating the tables of a dataset folder and building the shared task views.

A dataset folder holds one Parquet table per name: ``task_log`` (raw task
history), ``task_upload`` (a correction delivery), ``new_tasks`` (open tasks)
and ``assignment_plans`` (proposed plans).
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from workpulse.operators.cleaning import clean_deduplicated, drop_duplicate_rows
from workpulse.operators.features import derive_task_features
from workpulse.session import checkpoint_root, scratch_path
from workpulse.sources.sinks import write_table
from workpulse.sources.tasks import load_tasks, read_table


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def output_root(spark: SparkSession, data_dir: str) -> str:
    """Default output folder of a dataset: under the shared checkpoint folder, stable per dataset path."""
    digest = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:16]
    return f"{checkpoint_root(spark)}/workpulse-output/{digest}"


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, table_path(data_dir, name))


def raw_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The task history as loaded text (standard headers, missing spellings NULL)."""
    return load_tasks(read(spark, data_dir, "task_log"))


_STORED: dict[tuple, DataFrame] = {}


def _history_files(spark: SparkSession, data_dir: str) -> tuple:
    """Name, size and time of every file of the raw history, which tell whether it has changed."""
    path = spark._jvm.org.apache.hadoop.fs.Path(table_path(data_dir, "task_log"))
    files = path.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(path)
    return tuple(sorted((f.getPath().getName(), f.getLen(), f.getModificationTime()) for f in files))


def _stored_once(spark: SparkSession, data_dir: str, name: str, build: Callable[[], DataFrame]) -> DataFrame:
    """A table written to shared storage on its first use in a session and read from there while the raw history stays the same.

    Readers load only the columns they need, executors hold none of it between jobs, and a
    lost executor costs no recomputation.
    """
    key = (spark.sparkContext.applicationId, data_dir.rstrip("/"), name, _history_files(spark, data_dir))
    if key not in _STORED:
        path = scratch_path(spark, name)
        write_table(build(), path)
        _STORED[key] = spark.read.parquet(path)
    return _STORED[key]


def deduplicated_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stored_once(spark, data_dir, "deduplicated-tasks", lambda: drop_duplicate_rows(raw_history(spark, data_dir)))


def clean_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_deduplicated(deduplicated_history(spark, data_dir))


def engineered_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned history with the nine derived features, from which every report, model and plan starts."""
    return _stored_once(spark, data_dir, "engineered-tasks", lambda: derive_task_features(clean_history(spark, data_dir)))
