"""Assignment planning: employee profiles, task and candidate selection, pairs, limits, plan scoring and auditing.

An assignment *instance* is a set of tasks, a set of candidate employees and
the allowed (task, employee) pairs between them. Every table here carries a
``problem`` column so one job can hold many independent instances (one per
planning day, say) and every aggregate and join runs keyed by it. The
single what-if instance uses ``problem = 0``.

Pair tables are tasks x candidates within one instance; their size is set
by the selection parameters (tasks per instance times candidates), not by
the history, and instances are independent, so they spread over the cluster
by ``problem``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from workpulse.functions.stats import clip01, exact_medians
from workpulse.schema import EMPLOYEE_SUMMARY_COLUMNS, UNKNOWN
from workpulse.sources.sinks import stored

# Weights of the assignment objective and the risk adjustment.
RISK_WEIGHT = 0.60
COST_WEIGHT = 0.15
BALANCE_WEIGHT = 0.25
DELAY_RATE_PENALTY = 0.20
LOAD_PENALTY = 0.05
DEPARTMENT_MISMATCH_PENALTY = 0.05
# Capacity rule: base minutes per candidate and a bonus for reliable employees.
CAPACITY_SPREAD_FACTOR = 1.6
CAPACITY_MEDIAN_FACTOR = 2.5
CAPACITY_BONUS = 0.15
CAPACITY_BONUS_DELAY_SLOPE = 0.10
OVERLOAD_FACTOR = 1.15
DEFAULT_TASK_LIMIT = 4

Scorer = Callable[[DataFrame], Column]


# ---------------------------------------------------------------------------
# Employee profile and selection
# ---------------------------------------------------------------------------

def employee_summary(eng: DataFrame) -> DataFrame:
    """Per employee over all history: means, task count, primary department, cost rate and current load.

    One aggregate, stored; the primary department is the deterministic mode (the
    smallest text on ties). When an employee's mean actual time is 0, the
    cost rate falls back to the median employee cost over max(median task
    minutes, 1).
    """
    profiles = eng.groupBy("Assigned_Employee_ID").agg(
        F.avg("Employee_Workload").alias("Average_Workload"),
        F.avg("Actual_Time_Minutes").alias("Average_Actual_Task_Time"),
        F.avg("Is_Delayed_Binary").alias("Employee_Delay_Rate"),
        F.avg("Cost_Per_Task").alias("Average_Cost_Per_Task"),
        F.count(F.lit(1)).alias("Historical_Task_Count"),
        F.coalesce(F.mode("Department", True), F.lit(UNKNOWN)).alias("Primary_Department"),
    )
    g = stored(profiles, "employee-profiles")
    fallback = F.lit(None).cast("double")
    if not g.where(F.col("Average_Actual_Task_Time") == 0).isEmpty():
        median_cost = exact_medians(g, ["Average_Cost_Per_Task"])["Average_Cost_Per_Task"]
        median_minutes = exact_medians(eng, ["Actual_Time_Minutes"])["Actual_Time_Minutes"]
        fallback = F.lit(median_cost) / F.lit(max(median_minutes, 1.0))
    rate = F.when(F.col("Average_Actual_Task_Time") == 0, fallback).otherwise(
        F.try_divide(F.col("Average_Cost_Per_Task"), F.col("Average_Actual_Task_Time"))
    )
    return g.select(
        *EMPLOYEE_SUMMARY_COLUMNS[:7],
        rate.alias("Average_Cost_Per_Minute"),
        (F.col("Average_Workload") * F.col("Average_Actual_Task_Time")).alias("Current_Load_Minutes"),
    ).orderBy(F.desc("Historical_Task_Count"), F.asc("Employee_Delay_Rate"), F.asc("Assigned_Employee_ID"))


def latest_task_versions(eng: DataFrame) -> DataFrame:
    """Per known Task_ID its latest version: the latest load, then the larger flag.

    ``conflicting`` tells whether equally late rows differ in any column. One aggregate with
    map-side combination over a few narrow values; the rows themselves are not shuffled.
    """
    content = F.xxhash64(*eng.columns, *[F.col(c).isNull() for c in eng.columns])
    known = eng.where(F.col("Task_ID") != UNKNOWN).select("Task_ID", "loaded_at", "Delay_Flag", "Task_Start_Time", content.alias("content"))
    latest = known.groupBy("Task_ID").agg(
        F.max(F.struct("loaded_at", "Delay_Flag", "content", "Task_Start_Time")).alias("latest"),
        F.max(F.struct("loaded_at", "Delay_Flag", F.bitwise_not("content").alias("content"))).alias("opposite"),
    )
    conflicting = F.col("latest.content") != F.bitwise_not("opposite.content")
    return latest.select("Task_ID", "latest.loaded_at", "latest.Delay_Flag", "latest.Task_Start_Time", conflicting.alias("conflicting"))


def recent_tasks(eng: DataFrame, max_tasks: int = 25) -> DataFrame:
    """The ``max_tasks`` most recently started eligible tasks (NULL starts last, ties by Task_ID descending).

    Fails naming the Task_IDs whose latest versions disagree.
    """
    order = [F.desc_nulls_last("Task_Start_Time"), F.desc("Task_ID")]
    latest = latest_task_versions(eng)
    # Conflicting versions sort first, so one small result shows both them and the selection.
    chosen = stored(latest.orderBy(F.desc("conflicting"), *order).limit(max_tasks), "chosen")
    if not chosen.where("conflicting").isEmpty():
        names = sorted(r["Task_ID"] for r in latest.where("conflicting").select("Task_ID").collect())
        raise ValueError("Task_IDs with conflicting latest versions: " + ", ".join(names))
    rows = eng.join(F.broadcast(chosen.select("Task_ID", "loaded_at", "Delay_Flag")), ["Task_ID", "loaded_at", "Delay_Flag"], "left_semi")
    return rows.dropDuplicates(["Task_ID"]).orderBy(*order)


def candidate_employees(summary: DataFrame, tasks: DataFrame, max_employees: int = 12) -> DataFrame:
    """Candidates for the selected tasks, always including their original assignees.

    Pool: employees whose primary department occurs among the tasks, the
    tasks' assignees, and the first ``max_employees`` of the summary. Keep
    the best max(distinct assignees, max_employees) by delay rate, workload,
    count and ID, then add back any assignee left out.
    """
    listing = [F.desc("Historical_Task_Count"), F.asc("Employee_Delay_Rate"), F.asc("Assigned_Employee_ID")]
    by_department = summary.join(tasks.select(F.col("Department").alias("Primary_Department")).distinct(), "Primary_Department", "left_semi")
    assignees = tasks.select("Assigned_Employee_ID").distinct()
    originals = summary.join(assignees, "Assigned_Employee_ID", "left_semi")
    leaders = summary.orderBy(*listing).limit(max_employees)
    pool = by_department.unionByName(originals).unionByName(leaders).dropDuplicates(["Assigned_Employee_ID"])
    keep = max(assignees.count(), max_employees)
    best = pool.orderBy(
        F.asc("Employee_Delay_Rate"), F.asc("Average_Workload"), F.desc("Historical_Task_Count"), F.asc("Assigned_Employee_ID")
    ).limit(keep)
    missing = originals.join(best, "Assigned_Employee_ID", "left_anti")
    return best.unionByName(missing).select(*EMPLOYEE_SUMMARY_COLUMNS)


# ---------------------------------------------------------------------------
# Pairs, limits and targets (keyed by ``problem``)
# ---------------------------------------------------------------------------

def stand_in_risk(workload: Column, cost: Column) -> Column:
    """A fixed logistic delay score of workload and cost, for checks and dry runs."""
    return F.round(F.lit(1.0) / (F.lit(1.0) + F.exp(-(F.lit(0.5) * workload + F.lit(0.002) * cost - F.lit(3.0)))), 6)


def stand_in_scorer(pairs: DataFrame) -> DataFrame:
    return pairs.withColumn("Base_Predicted_Delay_Risk", stand_in_risk(F.col("Employee_Workload"), F.col("Cost_Per_Task")))


def with_problem(df: DataFrame, problem: int = 0) -> DataFrame:
    return df if "problem" in df.columns else df.withColumn("problem", F.lit(problem))


def assignment_pairs(
    tasks: DataFrame,
    candidates: DataFrame,
    scorer: Callable[[DataFrame], DataFrame] = stand_in_scorer,
    enforce_department: bool = False,
) -> DataFrame:
    """Every allowed (task, candidate) pair of each instance with cost, normalised load and risk.

    Both inputs carry ``problem``. ``scorer`` adds ``Base_Predicted_Delay_Risk``
    from the nine model features, where workload is the candidate's mean and
    cost the pair cost. With department enforcement only matching pairs stay,
    unless an instance has no matching pair at all; ``Department_Enforced``
    tells which rule applied per instance.
    """
    c = candidates.select(
        "problem",
        "Assigned_Employee_ID",
        "Primary_Department",
        "Employee_Delay_Rate",
        "Current_Load_Minutes",
        "Average_Cost_Per_Minute",
        "Average_Workload",
    )
    load_scale = c.groupBy("problem").agg(F.greatest(F.max("Current_Load_Minutes"), F.lit(1.0)).alias("__load_scale"))
    t = tasks.select(
        "problem",
        "Task_ID",
        F.col("Department").alias("__task_department"),
        "Task_Type",
        "Priority_Level",
        "Approval_Level",
        "Estimated_Time_Minutes",
        "Start_Hour",
        "Start_DayOfWeek",
    )
    pairs = (
        t.join(c, "problem")
        .join(F.broadcast(load_scale), "problem")
        .withColumn("Department_Match", F.col("__task_department") == F.col("Primary_Department"))
    )
    if enforce_department:
        matched = pairs.groupBy("problem").agg(F.max(F.col("Department_Match").cast("int")).alias("__any"))
        pairs = pairs.join(matched, "problem").where(F.col("Department_Match") | (F.col("__any") == 0))
        pairs = pairs.withColumn("Department_Enforced", F.col("__any") == 1).drop("__any")
    else:
        pairs = pairs.withColumn("Department_Enforced", F.lit(False))
    cost = F.col("Average_Cost_Per_Minute") * F.col("Estimated_Time_Minutes")
    features = pairs.select(
        "*",
        cost.alias("Estimated_Assignment_Cost"),
        (F.col("Current_Load_Minutes") / F.col("__load_scale")).alias("Current_Load_Normalized"),
        F.col("__task_department").alias("Department"),
        F.col("Average_Workload").alias("Employee_Workload"),
        cost.alias("Cost_Per_Task"),
    )
    scored = scorer(features)
    adjusted = (
        F.col("Base_Predicted_Delay_Risk")
        + DELAY_RATE_PENALTY * F.col("Employee_Delay_Rate")
        + LOAD_PENALTY * F.col("Current_Load_Normalized")
        + F.when(F.col("Department_Match"), F.lit(0.0)).otherwise(F.lit(DEPARTMENT_MISMATCH_PENALTY))
    )
    return scored.select(
        "problem",
        "Task_ID",
        "Assigned_Employee_ID",
        "Department_Match",
        "Employee_Delay_Rate",
        "Current_Load_Minutes",
        "Current_Load_Normalized",
        "Estimated_Assignment_Cost",
        "Base_Predicted_Delay_Risk",
        clip01(adjusted).alias("Adjusted_Predicted_Delay_Risk"),
        "Estimated_Time_Minutes",
        "Department_Enforced",
    )


def instance_totals(tasks: DataFrame, candidates: DataFrame) -> DataFrame:
    """Per instance: task count and minutes, median minutes, candidate count and mean current load."""
    t = tasks.groupBy("problem").agg(
        F.count(F.lit(1)).alias("n_tasks"),
        F.coalesce(F.sum("Estimated_Time_Minutes"), F.lit(0.0)).alias("total_minutes"),
        F.median("Estimated_Time_Minutes").alias("median_minutes"),
    )
    c = candidates.groupBy("problem").agg(
        F.count(F.lit(1)).alias("n_candidates"), F.avg("Current_Load_Minutes").alias("mean_load")
    )
    return t.join(c, "problem", "full_outer").select(
        "problem",
        F.coalesce("n_tasks", F.lit(0)).alias("n_tasks"),
        F.coalesce("total_minutes", F.lit(0.0)).alias("total_minutes"),
        "median_minutes",
        F.coalesce("n_candidates", F.lit(0)).alias("n_candidates"),
        "mean_load",
    )


def planning_capacity(tasks: DataFrame, candidates: DataFrame) -> DataFrame:
    """New minutes each candidate may take: a base from the instance's task minutes, plus a reliability bonus."""
    totals = instance_totals(tasks, candidates)
    base = F.greatest(
        CAPACITY_SPREAD_FACTOR * F.col("total_minutes") / F.greatest(F.col("n_candidates"), F.lit(1)),
        CAPACITY_MEDIAN_FACTOR * F.greatest(F.coalesce(F.col("median_minutes"), F.lit(0.0)), F.lit(1.0)),
    )
    bonus = F.greatest(F.lit(0.0), CAPACITY_BONUS - CAPACITY_BONUS_DELAY_SLOPE * F.col("Employee_Delay_Rate"))
    return candidates.join(totals.select("problem", base.alias("__base")), "problem").select(
        "problem", "Assigned_Employee_ID", (F.col("__base") * (F.lit(1.0) + bonus)).alias("Planning_Capacity_Minutes")
    )


def planning_targets(tasks: DataFrame, candidates: DataFrame, pairs: DataFrame, task_limit: int | None = DEFAULT_TASK_LIMIT) -> DataFrame:
    """Per instance: target workload, balance scale, largest pair cost, task limit and overload threshold."""
    totals = instance_totals(tasks, candidates)
    max_cost = pairs.groupBy("problem").agg(F.max("Estimated_Assignment_Cost").alias("max_pair_cost"))
    target = F.coalesce(F.col("mean_load"), F.lit(0.0)) + F.col("total_minutes") / F.greatest(F.col("n_candidates"), F.lit(1))
    per_employee = F.ceil(F.col("n_tasks") / F.greatest(F.col("n_candidates"), F.lit(1))).cast("int")
    limit = F.lit(None).cast("int") if task_limit is None else F.greatest(F.lit(task_limit), per_employee)
    return totals.join(max_cost, "problem", "left").select(
        "problem",
        F.col("n_tasks").cast("bigint").alias("n_tasks"),
        F.col("n_candidates").cast("bigint").alias("n_candidates"),
        target.alias("target_workload"),
        F.greatest(target, F.lit(1.0)).alias("balance_scale"),
        "max_pair_cost",
        limit.alias("task_limit"),
        (OVERLOAD_FACTOR * target).alias("overload_threshold"),
    )


# ---------------------------------------------------------------------------
# Plans: scoring and auditing
# ---------------------------------------------------------------------------

def original_plan(tasks: DataFrame) -> DataFrame:
    """Each task with its originally assigned employee."""
    return tasks.select("problem", "Task_ID", F.col("Assigned_Employee_ID").alias("Employee_ID"))


def round_robin_plan(tasks: DataFrame, candidates: DataFrame) -> DataFrame:
    """Tasks and candidates sorted by ID and numbered from 0; task i goes to candidate i mod n."""
    tw = Window.partitionBy("problem").orderBy("Task_ID")
    cw = Window.partitionBy("problem").orderBy("Assigned_Employee_ID")
    t = tasks.select("problem", "Task_ID", (F.row_number().over(tw) - 1).alias("__i"))
    c = candidates.select("problem", F.col("Assigned_Employee_ID").alias("Employee_ID"), (F.row_number().over(cw) - 1).alias("__j"))
    n = c.groupBy("problem").agg(F.count(F.lit(1)).alias("__n"))
    return (
        t.join(n, "problem")
        .withColumn("__j", F.pmod(F.col("__i"), F.col("__n")))
        .join(c, ["problem", "__j"])
        .select("problem", "Task_ID", "Employee_ID")
    )


def assigned_minutes(plan: DataFrame, tasks: DataFrame) -> DataFrame:
    """Per (problem, employee): minutes and task count the plan gives them (NULL minutes count 0)."""
    minutes = tasks.select("problem", "Task_ID", F.coalesce("Estimated_Time_Minutes", F.lit(0.0)).alias("__m"))
    return (
        plan.join(minutes, ["problem", "Task_ID"], "left")
        .groupBy("problem", "Employee_ID")
        .agg(F.coalesce(F.sum("__m"), F.lit(0.0)).alias("minutes"), F.count(F.lit(1)).alias("tasks"))
    )


def balance_terms(plan: DataFrame, tasks: DataFrame, candidates: DataFrame, targets: DataFrame) -> DataFrame:
    """Per plan instance: sum over candidates of abs(load + assigned - target) / scale, weighted."""
    loads = assigned_minutes(plan, tasks).withColumnRenamed("Employee_ID", "Assigned_Employee_ID")
    per_candidate = (
        candidates.select("problem", "Assigned_Employee_ID", "Current_Load_Minutes")
        .join(loads, ["problem", "Assigned_Employee_ID"], "left")
        .join(targets.select("problem", "target_workload", "balance_scale"), "problem")
    )
    deviation = F.abs(F.col("Current_Load_Minutes") + F.coalesce("minutes", F.lit(0.0)) - F.col("target_workload")) / F.col("balance_scale")
    return per_candidate.groupBy("problem").agg((BALANCE_WEIGHT * F.sum(deviation)).alias("balance_term"))


def plan_objective(plan: DataFrame, tasks: DataFrame, candidates: DataFrame, pairs: DataFrame, targets: DataFrame) -> DataFrame:
    """Weighted risk, cost and imbalance of a plan per instance; pairs not allowed count 0 and are counted."""
    priced = plan.join(
        pairs.select("problem", "Task_ID", F.col("Assigned_Employee_ID").alias("Employee_ID"), "Adjusted_Predicted_Delay_Risk", "Estimated_Assignment_Cost"),
        ["problem", "Task_ID", "Employee_ID"],
        "left",
    ).join(targets.select("problem", "max_pair_cost"), "problem", "left")
    cost_share = F.when(F.col("max_pair_cost") > 0, F.col("Estimated_Assignment_Cost") / F.col("max_pair_cost")).otherwise(F.lit(0.0))
    terms = priced.groupBy("problem").agg(
        (RISK_WEIGHT * F.coalesce(F.sum("Adjusted_Predicted_Delay_Risk"), F.lit(0.0))).alias("risk_term"),
        (COST_WEIGHT * F.coalesce(F.sum(cost_share), F.lit(0.0))).alias("cost_term"),
        F.count_if(F.col("Adjusted_Predicted_Delay_Risk").isNull()).alias("unpriced"),
    )
    balance = balance_terms(plan, tasks, candidates, targets)
    out = targets.select("problem").join(terms, "problem", "left").join(balance, "problem", "left")
    risk = F.coalesce("risk_term", F.lit(0.0))
    cost = F.coalesce("cost_term", F.lit(0.0))
    bal = F.coalesce("balance_term", F.lit(0.0))
    return out.select(
        "problem",
        risk.alias("risk_term"),
        cost.alias("cost_term"),
        bal.alias("balance_term"),
        (risk + cost + bal).alias("objective"),
        F.coalesce("unpriced", F.lit(0)).cast("bigint").alias("unpriced"),
    )


def plan_violations(plan: DataFrame, tasks: DataFrame, pairs: DataFrame, capacity: DataFrame, targets: DataFrame) -> DataFrame:
    """Every breach of the assignment rules by a plan, one row each: (problem, kind, subject, amount).

    Each task exactly once; only allowed pairs; assigned minutes within
    capacity (current load does not count); task count within the limit.
    """
    times = tasks.select("problem", "Task_ID").join(
        plan.groupBy("problem", "Task_ID").agg(F.count(F.lit(1)).alias("n")), ["problem", "Task_ID"], "left"
    )
    task_count = times.where(F.coalesce("n", F.lit(0)) != 1).select(
        "problem", F.lit("task_count").alias("kind"), F.col("Task_ID").alias("subject"), F.coalesce("n", F.lit(0)).cast("double").alias("amount")
    )
    allowed = pairs.select("problem", "Task_ID", F.col("Assigned_Employee_ID").alias("Employee_ID"))
    not_allowed = (
        plan.join(allowed, ["problem", "Task_ID", "Employee_ID"], "left_anti")
        .select("problem", F.lit("pair_not_allowed").alias("kind"), F.col("Task_ID").alias("subject"), F.lit(1.0).alias("amount"))
        .dropDuplicates(["problem", "kind", "subject"])
    )
    loads = assigned_minutes(plan, tasks).join(
        capacity.withColumnRenamed("Assigned_Employee_ID", "Employee_ID"), ["problem", "Employee_ID"], "left"
    ).join(targets.select("problem", "task_limit"), "problem", "left")
    over_capacity = loads.where(F.col("minutes") > F.col("Planning_Capacity_Minutes")).select(
        "problem", F.lit("over_capacity").alias("kind"), F.col("Employee_ID").alias("subject"), (F.col("minutes") - F.col("Planning_Capacity_Minutes")).alias("amount")
    )
    over_limit = loads.where(F.col("task_limit").isNotNull() & (F.col("tasks") > F.col("task_limit"))).select(
        "problem", F.lit("over_task_limit").alias("kind"), F.col("Employee_ID").alias("subject"), (F.col("tasks") - F.col("task_limit")).cast("double").alias("amount")
    )
    return task_count.unionByName(not_allowed).unionByName(over_capacity).unionByName(over_limit)
