"""The what-if reassignment of the most recent tasks, and the reports built on it.

The instance (tasks, candidates, pairs, capacity, targets) is assembled
once per call and its small tables are written to the session's
checkpoint folder, so every report and the search reuse them without
recomputing the history.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workpulse.operators import assignment, evaluation, planning
from workpulse.plans.dataset import engineered_history, output_root
from workpulse.sources.sinks import stored, write_table
from workpulse.schema import EMPLOYEE_SUMMARY_COLUMNS, ENGINEERED_COLUMNS

PAIR_COLUMNS = [
    "Task_ID",
    "Assigned_Employee_ID",
    "Department_Match",
    "Employee_Delay_Rate",
    "Current_Load_Minutes",
    "Current_Load_Normalized",
    "Estimated_Assignment_Cost",
    "Base_Predicted_Delay_Risk",
    "Adjusted_Predicted_Delay_Risk",
]


@dataclass
class Instance:
    tasks: DataFrame
    candidates: DataFrame
    pairs: DataFrame
    capacity: DataFrame
    targets: DataFrame
    enforced: bool

    def weights(self) -> DataFrame:
        return assignment.pair_weights(self.pairs, self.targets)

    def limits(self) -> DataFrame:
        return assignment.employee_limits(self.candidates, self.capacity)

    def scalars(self) -> DataFrame:
        return assignment.instance_scalars(self.targets)


def build_instance(
    eng: DataFrame,
    max_tasks: int = 25,
    max_employees: int = 12,
    scorer: Callable[[DataFrame], DataFrame] = planning.stand_in_scorer,
    enforce_department: bool = False,
    task_limit: int | None = planning.DEFAULT_TASK_LIMIT,
) -> Instance:
    """Select recent tasks and candidates from the history and price every allowed pair."""
    summary = planning.employee_summary(eng)
    tasks = stored(planning.with_problem(planning.recent_tasks(eng, max_tasks)), "tasks")
    candidates = stored(planning.with_problem(planning.candidate_employees(summary, tasks, max_employees)), "candidates")
    return price_instances(tasks, candidates, scorer, enforce_department, task_limit)


def price_instances(
    tasks: DataFrame,
    candidates: DataFrame,
    scorer: Callable[[DataFrame], DataFrame] = planning.stand_in_scorer,
    enforce_department: bool = False,
    task_limit: int | None = planning.DEFAULT_TASK_LIMIT,
) -> Instance:
    """Price every allowed pair of stored tasks and candidates and derive the limits, per ``problem``."""
    pairs = stored(planning.assignment_pairs(tasks, candidates, scorer, enforce_department), "pairs")
    enforced = bool(pairs.where(F.col("Department_Enforced")).limit(1).count())
    capacity = stored(planning.planning_capacity(tasks, candidates), "capacity")
    targets = stored(planning.planning_targets(tasks, candidates, pairs, task_limit), "targets")
    return Instance(tasks, candidates, pairs, capacity, targets, enforced)


def whatif_instance(spark: SparkSession, data_dir: str, **kwargs) -> Instance:
    return build_instance(engineered_history(spark, data_dir), **kwargs)


def _stand_in_plans(inst: Instance) -> tuple[DataFrame, DataFrame]:
    return planning.original_plan(inst.tasks), planning.round_robin_plan(inst.tasks, inst.candidates)


def employee_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return planning.employee_summary(engineered_history(spark, data_dir))


def recent_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    return planning.recent_tasks(engineered_history(spark, data_dir)).select(*ENGINEERED_COLUMNS)


def candidate_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    return whatif_instance(spark, data_dir).candidates.select(*EMPLOYEE_SUMMARY_COLUMNS)


def assignment_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return whatif_instance(spark, data_dir).pairs.select(*PAIR_COLUMNS)


def planning_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    return whatif_instance(spark, data_dir).capacity.drop("problem")


def planning_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    return whatif_instance(spark, data_dir).targets.drop("problem")


def _per_plan(inst: Instance, fn) -> DataFrame:
    original, fixed = _stand_in_plans(inst)
    return fn(original).withColumn("plan", F.lit("original")).unionByName(fn(fixed).withColumn("plan", F.lit("fixed")))


def plan_objective(spark: SparkSession, data_dir: str) -> DataFrame:
    """Objective terms of the original plan and of the round-robin stand-in plan."""
    inst = whatif_instance(spark, data_dir)
    out = _per_plan(inst, lambda p: planning.plan_objective(p, inst.tasks, inst.candidates, inst.pairs, inst.targets))
    return out.select("plan", "risk_term", "cost_term", "balance_term", "objective", "unpriced")


def plan_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule breaches of the original plan and of the round-robin stand-in plan."""
    inst = whatif_instance(spark, data_dir)
    out = _per_plan(inst, lambda p: planning.plan_violations(p, inst.tasks, inst.pairs, inst.capacity, inst.targets))
    return out.select("plan", "kind", "subject", "amount")


def _comparison_inputs(spark: SparkSession, data_dir: str):
    inst = whatif_instance(spark, data_dir)
    before, after = _stand_in_plans(inst)
    before_priced = evaluation.price_plan(before, inst.tasks, inst.pairs, "Before")
    after_priced = evaluation.price_plan(after, inst.tasks, inst.pairs, "After")
    comparison = evaluation.employee_comparison(before, after, inst.tasks, inst.candidates, inst.capacity)
    return inst, before_priced, after_priced, comparison


def price_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    _, b, a, _ = _comparison_inputs(spark, data_dir)
    return b.unionByName(a).drop("problem")


def employee_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return _comparison_inputs(spark, data_dir)[3].drop("problem")


def _metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    inst, b, a, comparison = _comparison_inputs(spark, data_dir)
    return evaluation.plan_metrics(b.unionByName(a), comparison, inst.targets)


def plan_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return _metrics(spark, data_dir).drop("problem")


def assignment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    inst, b, a, _ = _comparison_inputs(spark, data_dir)
    return evaluation.assignment_report(inst.tasks, b, a).drop("problem")


def compare_plan_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The plan metrics before and after, written over the table of an earlier comparison."""
    path = f"{output_root(spark, data_dir)}/reports/plan_comparison"
    write_table(evaluation.compare_plan_metrics(_metrics(spark, data_dir)).drop("problem"), path)
    return spark.read.parquet(path)


def top_loaded_after(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.top_loaded_after(_comparison_inputs(spark, data_dir)[3]).drop("problem")


def scenario_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.scenario_totals(_metrics(spark, data_dir)).drop("problem")


def workload_boxplot(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.workload_boxplot(_comparison_inputs(spark, data_dir)[3]).drop("problem")


# ---------------------------------------------------------------------------
# Search
# ---------------------------------------------------------------------------

def feasible(plan: DataFrame, inst: Instance) -> DataFrame:
    """The instances in which the plan breaks no rule, with its ``objective``."""
    breaches = planning.plan_violations(plan, inst.tasks, inst.pairs, inst.capacity, inst.targets)
    scored = planning.plan_objective(plan, inst.tasks, inst.candidates, inst.pairs, inst.targets)
    return scored.select("problem", "objective").join(breaches, "problem", "left_anti")


def known_plan(inst: Instance, plans: list[DataFrame]) -> DataFrame:
    """Per instance the plan with the lowest objective among those given that break no rule; no rows where all do."""
    scored = [feasible(plan, inst).withColumn("source", F.lit(i)) for i, plan in enumerate(plans)]
    best = reduce(DataFrame.unionByName, scored).groupBy("problem").agg(F.min(F.struct("objective", "source")).alias("best"))
    rows = reduce(DataFrame.unionByName, (plan.select("problem", "Task_ID", "Employee_ID", F.lit(i).alias("source")) for i, plan in enumerate(plans)))
    return rows.join(best.select("problem", "best.source"), ["problem", "source"]).drop("source")


def improve_plan_locally(spark: SparkSession, data_dir: str) -> DataFrame:
    """A local optimum under single moves and pairwise swaps, from the better of the original and the stand-in plan.

    Every selected task is returned; one that no candidate has room for has no employee.
    """
    return solve(whatif_instance(spark, data_dir)).select("Task_ID", "Employee_ID")


def solve(inst: Instance) -> DataFrame:
    """A locally optimal plan with its ``objective``, ``lower_bound`` and ``status``, started from the better known plan that breaks no rule."""
    start = stored(known_plan(inst, list(_stand_in_plans(inst))), "known-plan")
    return stored(assignment.solve_instances(inst.weights(), inst.limits(), inst.scalars(), start), "solution")


def instance_summary(solved: DataFrame) -> DataFrame:
    """Per instance how many tasks it has and how many are left over, with objective, lower bound, gap and status."""
    return solved.groupBy("problem", "objective", "lower_bound", "status").agg(
        F.count("*").alias("tasks"), F.count_if(F.col("Employee_ID").isNull()).alias("unplaced")
    ).withColumn("gap", F.col("objective") - F.col("lower_bound"))


def assignment_lower_bound(spark: SparkSession, data_dir: str) -> DataFrame:
    """A certified lower bound, the best feasible objective found, and their gap."""
    inst = whatif_instance(spark, data_dir)
    # Where tasks are left over no full plan exists, and any bound holds; each task's cheapest pair is the natural one.
    cheapest = inst.weights().groupBy("problem", "Task_ID").agg(F.min("w").alias("w")).groupBy("problem").agg(F.sum("w").alias("cheapest"))
    found = instance_summary(solve(inst)).join(cheapest, "problem")
    best = F.when(F.col("unplaced") == 0, F.col("objective"))
    return found.select(
        F.when(best.isNull(), F.greatest("lower_bound", "cheapest")).otherwise(F.col("lower_bound")).alias("lower_bound"),
        best.alias("best_known"),
        (best - F.col("lower_bound")).alias("gap"),
    )


SCENARIOS = {"default": (0.60, 0.15, 0.25), "risk_only": (1.0, 0.0, 0.0), "cost_only": (0.0, 1.0, 0.0), "balance_only": (0.0, 0.0, 1.0)}


def _scenario_scores(inst: Instance, plans: DataFrame, sources: list[str]) -> DataFrame:
    """Every plan under every scenario's weights: what it adds up to, and the weighted ``objective``."""
    named = plans.where("Employee_ID is not null")
    pairs = inst.pairs.select("Task_ID", F.col("Assigned_Employee_ID").alias("Employee_ID"), "Adjusted_Predicted_Delay_Risk", "Estimated_Assignment_Cost", "Estimated_Time_Minutes")
    priced = named.join(pairs, ["Task_ID", "Employee_ID"])
    sums = priced.groupBy("source").agg(F.sum("Adjusted_Predicted_Delay_Risk").alias("total_risk"), F.sum("Estimated_Assignment_Cost").alias("total_cost"), F.count("*").alias("placed"))
    minutes = priced.groupBy("source", F.col("Employee_ID").alias("Assigned_Employee_ID")).agg(F.sum("Estimated_Time_Minutes").alias("minutes"))
    loads = inst.candidates.join(inst.targets, "problem").withColumn("source", F.explode(F.array(*map(F.lit, sources))))
    deviation = F.abs(F.col("Current_Load_Minutes") + F.coalesce("minutes", F.lit(0.0)) - F.col("target_workload")) / F.col("balance_scale")
    spread = loads.join(minutes, ["source", "Assigned_Employee_ID"], "left").groupBy("source", "n_tasks", "max_pair_cost").agg(F.sum(deviation).alias("imbalance"))
    weights = F.array(*(F.struct(F.lit(n).alias("scenario"), *(F.lit(v).alias(f"{c}_weight") for c, v in zip(("risk", "cost", "balance"), w))) for n, w in SCENARIOS.items()))
    rows = spread.join(sums, "source", "left").fillna(0).select("*", F.inline(weights))
    cost = F.when(F.col("max_pair_cost") > 0, F.col("total_cost") / F.col("max_pair_cost")).otherwise(0.0)
    objective = F.col("risk_weight") * F.col("total_risk") + F.col("cost_weight") * cost + F.col("balance_weight") * F.col("imbalance")
    return rows.select("*", objective.alias("objective"), (F.col("n_tasks") - F.col("placed")).alias("unplaced"))


def compare_objective_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """What does the reassignment trade off? The best plan found under each scenario's weights.

    Plans are exchanged between the scenarios until none could gain by taking over another's.
    """
    inst = whatif_instance(spark, data_dir)
    numbered = lambda frames: stored(reduce(DataFrame.unionByName, (f.withColumn("problem", F.lit(i)) for i, f in enumerate(frames))), "scenarios")
    weights = numbered(assignment.pair_weights(inst.pairs, inst.targets, risk, cost) for risk, cost, _ in SCENARIOS.values())
    scalars = numbered(assignment.instance_scalars(inst.targets, balance) for _, _, balance in SCENARIOS.values())
    limits = numbered(inst.limits() for _ in SCENARIOS)
    names = F.array(*map(F.lit, SCENARIOS))
    plans = known_plan(inst, list(_stand_in_plans(inst))).select("Task_ID", "Employee_ID", F.lit("known").alias("source"))
    for searches in count():
        scores = stored(_scenario_scores(inst, plans, [*SCENARIOS, "known"]), "scenario-scores")
        best = scores.groupBy("scenario").agg(F.min(F.struct("unplaced", "objective", "source")).alias("best"))
        own = scores.where("source = scenario").select("scenario", F.struct("unplaced", "objective").alias("own"))
        better = (F.col("best.unplaced") < F.col("own.unplaced")) | (F.col("best.objective") < F.col("own.objective") - assignment.TOLERANCE)
        if searches and best.join(own, "scenario").where(better).isEmpty():
            break
        start = best.select((F.array_position(names, F.col("scenario")) - 1).cast("int").alias("problem"), "best.source").join(plans.where("Employee_ID is not null"), "source")
        solved = assignment.solve_instances(weights, limits, scalars, start.drop("source"))
        plans = stored(solved.select("Task_ID", "Employee_ID", F.get(names, F.col("problem")).alias("source")), "scenario-plans")
    kept = ["scenario", "risk_weight", "cost_weight", "balance_weight", "unplaced", "total_risk", "total_cost", "imbalance", "objective"]
    return scores.where("source = scenario").select(*kept)
