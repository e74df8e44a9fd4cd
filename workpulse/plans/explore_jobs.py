"""Exploration reports over the engineered task history, one job per report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from workpulse.operators import explore, timeline
from workpulse.plans.dataset import engineered_history


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.dataset_summary(engineered_history(spark, data_dir))


def missing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.missing_counts(engineered_history(spark, data_dir))


def delay_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.delay_distribution(engineered_history(spark, data_dir))


def task_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.task_kpis(engineered_history(spark, data_dir))


def department_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.department_utilization(engineered_history(spark, data_dir))


def department_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.department_summary(engineered_history(spark, data_dir))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.correlation_matrix(engineered_history(spark, data_dir))


def delay_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.delay_share(engineered_history(spark, data_dir))


def estimated_vs_actual_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.estimated_vs_actual_mean(engineered_history(spark, data_dir))


def delay_rate_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.delay_rate_by(engineered_history(spark, data_dir), "Department")


def delay_rate_by_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.delay_rate_by(engineered_history(spark, data_dir), "Priority_Level")


def delay_rate_by_task_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.delay_rate_by(engineered_history(spark, data_dir), "Task_Type")


def delay_rate_breakdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.delay_rate_breakdowns(engineered_history(spark, data_dir))


def top_workload_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.top_workload_employees(engineered_history(spark, data_dir))


def top_delayed_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.top_delayed_employees(engineered_history(spark, data_dir))


def cost_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.cost_by_department(engineered_history(spark, data_dir))


def delay_rate_by_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.delay_rate_by_workload(engineered_history(spark, data_dir))


def estimated_vs_actual_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.estimated_vs_actual_points(engineered_history(spark, data_dir))


def duration_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.duration_histogram(engineered_history(spark, data_dir))


def actual_time_boxplot(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.actual_time_boxplot(engineered_history(spark, data_dir))


def approx_actual_time_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.approx_actual_time_quartiles(engineered_history(spark, data_dir))


def approx_distinct_per_department(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.approx_distinct_per_department(engineered_history(spark, data_dir))


def employee_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeline.employee_overlap(engineered_history(spark, data_dir))


def department_handoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeline.department_handoffs(engineered_history(spark, data_dir))
