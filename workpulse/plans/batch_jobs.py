"""Whole batch runs that chain the operators and write their outputs.

Outputs go under an output folder (by default a stable folder per dataset
under the shared checkpoint folder); each table is overwritten per run.
"""

from __future__ import annotations

import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workpulse.operators import evaluation, explore, planning
from workpulse.plans import dataset, planning_jobs
from workpulse.plans.dataset import output_root
from workpulse.plans.model_jobs import current_model, load_model_bundle, train_delay_models_to
from workpulse.operators.models import model_scorer
from workpulse.sources.sinks import write_table

CHART_TABLES = {
    "department_summary": explore.department_summary,
    "correlation_matrix": explore.correlation_matrix,
    "delay_share": explore.delay_share,
    "estimated_vs_actual_mean": explore.estimated_vs_actual_mean,
    "delay_rate_by_department": lambda e: explore.delay_rate_by(e, "Department"),
    "delay_rate_by_priority": lambda e: explore.delay_rate_by(e, "Priority_Level"),
    "delay_rate_by_task_type": lambda e: explore.delay_rate_by(e, "Task_Type"),
    "top_workload_employees": explore.top_workload_employees,
    "top_delayed_employees": explore.top_delayed_employees,
    "cost_by_department": explore.cost_by_department,
    "delay_rate_by_workload": explore.delay_rate_by_workload,
    "estimated_vs_actual_points": explore.estimated_vs_actual_points,
    "duration_histogram": explore.duration_histogram,
    "actual_time_boxplot": explore.actual_time_boxplot,
}


def prepare_task_table_to(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Load, clean and derive the history, write the engineered table (overwriting) and return what was written."""
    path = f"{out_dir}/engineered_tasks"
    write_table(dataset.engineered_history(spark, data_dir), path)
    return spark.read.parquet(path)


def prepare_task_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare_task_table_to(spark, data_dir, output_root(spark, data_dir))


def explore_task_history_to(spark: SparkSession, eng: DataFrame, out_dir: str) -> DataFrame:
    """Write the KPI row and every chart table under ``out_dir``/reports; return the KPI row."""
    kpis = explore.task_kpis(eng)
    write_table(kpis, f"{out_dir}/reports/eda_kpis")
    for name, build in CHART_TABLES.items():
        write_table(build(eng), f"{out_dir}/reports/{name}")
    return spark.read.parquet(f"{out_dir}/reports/eda_kpis")


def explore_task_history(spark: SparkSession, data_dir: str) -> DataFrame:
    out_dir = output_root(spark, data_dir)
    eng = prepare_task_table_to(spark, data_dir, out_dir)
    return explore_task_history_to(spark, eng, out_dir)


def optimize(inst: planning_jobs.Instance) -> tuple[DataFrame, str]:
    """Best plan for the instance and its status: Infeasible when tasks are left over, Optimal when proven so, else Feasible.

    The plan has every task; those left over have no employee.
    """
    solved = planning_jobs.solve(inst)
    first = solved.first()
    return solved.select("problem", "Task_ID", "Employee_ID"), first["status"] if first else "Feasible"


def optimization_report(inst: planning_jobs.Instance, plan: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    before = planning.original_plan(inst.tasks)
    b = evaluation.price_plan(before, inst.tasks, inst.pairs, "Before")
    a = evaluation.price_plan(plan, inst.tasks, inst.pairs, "After")
    comparison = evaluation.employee_comparison(before, plan, inst.tasks, inst.candidates, inst.capacity)
    metrics = evaluation.plan_metrics(b.unionByName(a), comparison, inst.targets)
    return evaluation.assignment_report(inst.tasks, b, a), comparison, metrics


def optimize_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reassign the most recent tasks with the risks of the trained delay model and report both plans per task.

    Writes the report and the employees' workloads before and after. Tasks that no candidate
    has room for keep their row, without a new employee, and are named in a warning.
    """
    out_dir = output_root(spark, data_dir)
    model, _ = load_model_bundle(spark, current_model(spark, data_dir))
    inst = planning_jobs.build_instance(dataset.engineered_history(spark, data_dir), scorer=model_scorer(model))
    plan, status = optimize(inst)
    left = sorted(r["Task_ID"] for r in plan.where("Employee_ID is null").select("Task_ID").collect())
    if left:
        warnings.warn(f"Assignment status {status}: no candidate has room for {', '.join(left)}", stacklevel=2)
    report, comparison, _ = optimization_report(inst, plan)
    write_table(report.drop("problem"), f"{out_dir}/optimized_assignments")
    write_table(comparison.drop("problem"), f"{out_dir}/reports/employee_comparison")
    return spark.read.parquet(f"{out_dir}/optimized_assignments")


def run_workflow_analysis_to(spark: SparkSession, data_dir: str, out_dir: str, max_tasks: int = 25, max_employees: int = 12) -> DataFrame:
    """Whole run: prepare, explore, train, reassign with the best model, compare plans; writes every output, returns the run summary."""
    eng = prepare_task_table_to(spark, data_dir, out_dir)
    explore_task_history_to(spark, eng, out_dir)
    train_delay_models_to(spark, data_dir, out_dir)
    model, bundle = load_model_bundle(spark, f"{out_dir}/best_model")
    inst = planning_jobs.build_instance(eng, max_tasks, max_employees, scorer=model_scorer(model))
    plan, status = optimize(inst)
    summary = F.struct(
        F.lit(eng.count()).cast("bigint").alias("rows_analyzed"),
        F.lit(bundle["model_name"]).alias("best_model"),
        F.lit(inst.tasks.count()).cast("bigint").alias("tasks_optimized"),
        F.lit(inst.candidates.count()).cast("bigint").alias("candidate_employees"),
        F.lit(inst.enforced).alias("department_enforced"),
        F.lit(status).alias("plan_status"),
    )
    report, comparison, metrics = optimization_report(inst, plan)
    write_table(report.drop("problem"), f"{out_dir}/optimized_assignments")
    write_table(comparison.drop("problem"), f"{out_dir}/reports/employee_comparison")
    write_table(evaluation.compare_plan_metrics(metrics).drop("problem"), f"{out_dir}/reports/before_vs_after_metrics")
    m = {r["scenario"]: r for r in metrics.collect()}
    risk_b, risk_a = m["Before"]["total_predicted_delay_risk"], m["After"]["total_predicted_delay_risk"]
    cost_b, cost_a = m["Before"]["total_cost"], m["After"]["total_cost"]
    row = spark.range(1).select(
        summary.alias("s"),
        F.lit(risk_b).cast("double").alias("total_risk_before"),
        F.lit(risk_a).cast("double").alias("total_risk_after"),
        F.lit(cost_b).cast("double").alias("total_cost_before"),
        F.lit(cost_a).cast("double").alias("total_cost_after"),
    ).select("s.*", "total_risk_before", "total_risk_after", "total_cost_before", "total_cost_after")
    write_table(row, f"{out_dir}/reports/run_summary")
    return spark.read.parquet(f"{out_dir}/reports/run_summary")


def run_workflow_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_workflow_analysis_to(spark, data_dir, output_root(spark, data_dir))


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The one-row summary of a whole run over the dataset as it is now."""
    return run_workflow_analysis(spark, data_dir)
