"""Correction deliveries: merging cleaned upload rows into the stored clean task table by Task_ID."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workpulse.schema import TASK_COLUMNS, UNKNOWN

STORED_COLUMNS = TASK_COLUMNS + ["changed_at", "origin"]


def as_stored(clean: DataFrame, changed_at: str, origin: str) -> DataFrame:
    """Clean task rows in the stored layout: the 15 columns, when they changed and where they came from."""
    return clean.select(*TASK_COLUMNS, F.col(changed_at).cast("timestamp_ntz").alias("changed_at"), F.lit(origin).alias("origin"))


def merge_task_corrections(stored: DataFrame, delivery: DataFrame) -> DataFrame:
    """Replace every stored task that the delivery corrects and insert new ones.

    For each known Task_ID in the delivery, all stored rows with that ID give
    way to the delivery rows with the latest ``Uploaded_At`` (all of them on
    a tie). Delivery rows without an ID are appended unless already stored.
    Merging the same delivery again changes nothing. Keyed joins only: the
    latest upload time per ID is a partial aggregate.
    """
    source = as_stored(delivery, "Uploaded_At", "upload")
    known = source.where(F.col("Task_ID") != UNKNOWN)
    latest = known.groupBy("Task_ID").agg(F.max("changed_at").alias("__latest"))
    winners = known.join(latest, "Task_ID").where(F.col("changed_at") == F.col("__latest")).drop("__latest").select(*STORED_COLUMNS)
    # Rows without an ID can be many and match nothing, so they stay out of the join.
    kept = stored.where(F.col("Task_ID") != UNKNOWN).join(latest.select("Task_ID"), "Task_ID", "left_anti").select(*STORED_COLUMNS)
    unknown = source.where(F.col("Task_ID") == UNKNOWN).select(*STORED_COLUMNS)
    already = stored.where(F.col("Task_ID") == UNKNOWN).select(*STORED_COLUMNS)
    fresh_unknown = unknown.exceptAll(already)
    return kept.unionByName(winners).unionByName(already).unionByName(fresh_unknown)
