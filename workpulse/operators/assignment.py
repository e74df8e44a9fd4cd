"""Solving assignment instances: who does which task.

Objective (per instance): ``sum w_te x_te + b * sum_e |L_e + m_e - T|`` with
``w_te`` the weighted risk and cost and ``b`` the weighted balance scale, subject to each task at
most once, ``m_e <= cap_e`` and at most ``K`` tasks each. Placing the most tasks comes first.

1. Every instance is cut into *neighbourhoods* of bounded size, some employees with their tasks.
   Tasks solve them side by side, exactly as to how many tasks fit, by local search as to cost.
   Most instances are a single neighbourhood.
2. Larger ones are dealt into other neighbourhoods a few times. Joins over the whole instance then
   place what is left over and apply every move and swap that still pays.
3. A Lagrangian lower bound tells how far the plan can be from the optimum.

All steps are keyed by ``problem``, so many instances are solved by the same jobs.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from workpulse.functions.shipping import ship_by_value
from workpulse.operators.neighbourhood import TOLERANCE, Neighbourhood
from workpulse.operators.planning import BALANCE_WEIGHT, COST_WEIGHT, RISK_WEIGHT
from workpulse.sources.sinks import stored

ship_by_value(__name__)

NEIGHBOURHOOD_EMPLOYEES = 128
NEIGHBOURHOOD_TASKS = 512
# How often large instances are dealt into neighbourhoods.
DEALS = 4
PLAN_KEY = ["problem", "Task_ID"]
PAIR_KEY = ["problem", "Task_ID", "Employee_ID"]
EMPLOYEE_KEY = ["problem", "Employee_ID"]


def pair_weights(pairs: DataFrame, targets: DataFrame, risk_weight: float = RISK_WEIGHT, cost_weight: float = COST_WEIGHT) -> DataFrame:
    """Per allowed pair: the linear objective weight ``w`` and the task minutes ``p``."""
    t = targets.select("problem", "max_pair_cost")
    cost_share = F.when(F.col("max_pair_cost") > 0, F.col("Estimated_Assignment_Cost") / F.col("max_pair_cost")).otherwise(F.lit(0.0))
    return pairs.join(t, "problem").select(
        "problem",
        "Task_ID",
        F.col("Assigned_Employee_ID").alias("Employee_ID"),
        # A task without minutes has no priced cost or risk; it still can be assigned.
        (risk_weight * F.coalesce("Adjusted_Predicted_Delay_Risk", F.lit(0.0)) + cost_weight * F.coalesce(cost_share, F.lit(0.0))).alias("w"),
        F.coalesce("Estimated_Time_Minutes", F.lit(0.0)).alias("p"),
    )


def employee_limits(candidates: DataFrame, capacity: DataFrame) -> DataFrame:
    return candidates.select("problem", F.col("Assigned_Employee_ID").alias("Employee_ID"), F.col("Current_Load_Minutes").alias("L")).join(
        capacity.select("problem", F.col("Assigned_Employee_ID").alias("Employee_ID"), F.col("Planning_Capacity_Minutes").alias("cap")),
        ["problem", "Employee_ID"],
    )


def instance_scalars(targets: DataFrame, balance_weight: float = BALANCE_WEIGHT) -> DataFrame:
    return targets.select(
        "problem", F.col("target_workload").alias("T"), (F.lit(balance_weight) / F.col("balance_scale")).alias("b"), F.col("task_limit").alias("kmax")
    )


def workloads(plan: DataFrame, weights: DataFrame, employees: DataFrame) -> DataFrame:
    """Every candidate with the minutes ``m`` and the number ``k`` of the tasks that the plan gives them."""
    used = plan.join(weights, PAIR_KEY).groupBy(*EMPLOYEE_KEY).agg(F.sum("p").alias("m"), F.count("*").alias("k"))
    return employees.join(used, EMPLOYEE_KEY, "left").fillna(0, ["m", "k"])


def _within(minutes: Column, capacity: Column, count: Column, limit: Column) -> Column:
    return (minutes <= capacity + TOLERANCE) & (limit.isNull() | (count <= limit))


def _imbalance(load: Column) -> Column:
    return F.col("b") * F.abs(load - F.col("T"))


def transfers(plan: DataFrame, weights: DataFrame, state: DataFrame) -> DataFrame:
    """Each placed ``task`` with every other employee it may go to: from ``e1`` to ``e2``, at linear cost ``dw``."""
    side = lambda n, *shared: state.select("problem", F.col("Employee_ID").alias(f"e{n}"), *(F.col(c).alias(f"{c}{n}") for c in ("L", "cap", "m", "k")), *shared)
    placed = plan.join(weights, PAIR_KEY).select("problem", "Task_ID", F.col("Employee_ID").alias("e1"), F.col("w").alias("w1"), "p")
    others = weights.select("problem", "Task_ID", F.col("Employee_ID").alias("e2"), F.col("w").alias("w2"))
    steps = placed.join(others, PLAN_KEY).where("e1 <> e2").join(side(1, "T", "b", "kmax"), ["problem", "e1"]).join(side(2), ["problem", "e2"])
    return steps.withColumnRenamed("Task_ID", "task").withColumn("dw", F.col("w2") - F.col("w1")).drop("w1", "w2")


def improving_changes(plan: DataFrame, weights: DataFrame, employees: DataFrame) -> DataFrame:
    """Every transfer and swap that keeps the limits and lowers the objective: ``problem`` and a ``change`` ordered by gain.

    A change sends ``t1`` from ``e1`` to ``e2`` and, in a swap, ``t2`` the other way.
    """
    steps = stored(transfers(plan, weights, stored(workloads(plan, weights, employees), "workloads")), "transfers")
    load1, load2, p = F.col("L1") + F.col("m1"), F.col("L2") + F.col("m2"), F.col("p")

    def priced(rows: DataFrame, linear: Column, shifted: Column, second: Column) -> DataFrame:
        delta = linear + _imbalance(load1 - shifted) - _imbalance(load1) + _imbalance(load2 + shifted) - _imbalance(load2)
        change = F.struct(delta.alias("delta"), F.col("task").alias("t1"), second.alias("t2"), "e1", "e2")
        return rows.select("problem", change.alias("change")).where(F.col("change.delta") < -TOLERANCE)

    moves = steps.where(_within(F.col("m2") + p, F.col("cap2"), F.col("k2") + 1, F.col("kmax")))
    back = steps.select("problem", F.col("e1").alias("e2"), F.col("e2").alias("e1"), F.col("task").alias("other"), F.col("p").alias("other_p"), F.col("dw").alias("other_dw"))
    shifted = p - F.col("other_p")
    swaps = steps.where("e1 < e2").join(back, ["problem", "e1", "e2"])
    swaps = swaps.where((F.col("m1") - shifted <= F.col("cap1") + TOLERANCE) & (F.col("m2") + shifted <= F.col("cap2") + TOLERANCE))
    return priced(moves, F.col("dw"), p, F.lit(None).cast("string")).unionByName(priced(swaps, F.col("dw") + F.col("other_dw"), shifted, F.col("other")))


def improve(plan: DataFrame, weights: DataFrame, employees: DataFrame) -> DataFrame:
    """Change a plan that keeps the limits until no transfer or swap lowers the objective by more than ``TOLERANCE``."""
    while True:
        touched = improving_changes(plan, weights, employees).select("problem", "change", F.explode(F.array("change.e1", "change.e2")).alias("employee"))
        best = touched.groupBy("problem", "employee").agg(F.min("change").alias("change"))
        chosen = best.groupBy("problem", "change").count().where("count = 2")
        sent = F.array(
            F.struct(F.col("change.t1").alias("Task_ID"), F.col("change.e2").alias("to")), F.struct(F.col("change.t2").alias("Task_ID"), F.col("change.e1").alias("to"))
        )
        updates = stored(chosen.select("problem", F.inline(sent)).where("Task_ID is not null"), "plan-changes")
        if updates.isEmpty():
            return plan
        plan = stored(plan.join(updates, PLAN_KEY, "left").select(*PLAN_KEY, F.coalesce("to", "Employee_ID").alias("Employee_ID")), "plan")


def place_open_tasks(plan: DataFrame, weights: DataFrame, employees: DataFrame) -> DataFrame:
    """Add open tasks to the plan, shortest first, until no employee has or can be given room for another one."""
    while True:
        state = stored(workloads(plan, weights, employees), "workloads")
        waiting = weights.join(plan, PLAN_KEY, "left_anti").join(state, EMPLOYEE_KEY)
        load, p = F.col("L") + F.col("m"), F.col("p")
        cost = F.col("w") + _imbalance(load + p) - _imbalance(load)
        roomy = waiting.where(_within(F.col("m") + p, F.col("cap"), F.col("k") + 1, F.col("kmax")))
        choice = F.min(F.struct(cost.alias("cost"), "Employee_ID", "p", "m", "k", "cap", "kmax")).alias("choice")
        queue = Window.partitionBy(*EMPLOYEE_KEY).orderBy("p", "cost", "Task_ID")
        queued = roomy.groupBy(*PLAN_KEY).agg(choice).select(*PLAN_KEY, "choice.*").select(
            "*", F.sum("p").over(queue.rowsBetween(Window.unboundedPreceding, 0)).alias("minutes"), F.row_number().over(queue).alias("place")
        )
        accepted = stored(queued.where(_within(F.col("m") + F.col("minutes"), F.col("cap"), F.col("k") + F.col("place"), F.col("kmax"))).select(*PAIR_KEY), "placements")
        if accepted.isEmpty():
            accepted = stored(make_room(plan, weights, state, waiting), "placements")
            if accepted.isEmpty():
                return plan
        plan = stored(plan.join(accepted, PLAN_KEY, "left_anti").unionByName(accepted), "plan")


def make_room(plan: DataFrame, weights: DataFrame, state: DataFrame, waiting: DataFrame) -> DataFrame:
    """Per instance, the shortest open task that fits once another task has moved away: new places of both."""
    movable = transfers(plan, weights, state).where(_within(F.col("m2") + F.col("p"), F.col("cap2"), F.col("k2") + 1, F.col("kmax")))
    movable = movable.select("problem", F.col("e1").alias("Employee_ID"), F.col("task").alias("moved"), F.col("p").alias("moved_p"), F.col("e2").alias("to"), "dw")
    freed = waiting.join(movable, EMPLOYEE_KEY).where(F.col("m") - F.col("moved_p") + F.col("p") <= F.col("cap") + TOLERANCE)
    best = freed.groupBy("problem").agg(F.min(F.struct("p", (F.col("w") + F.col("dw")).alias("cost"), "Task_ID", "Employee_ID", "moved", "to")).alias("best"))
    places = F.array(F.struct("best.Task_ID", "best.Employee_ID"), F.struct(F.col("best.moved").alias("Task_ID"), F.col("best.to").alias("Employee_ID")))
    return best.select("problem", F.inline(places))


def in_neighbourhoods(plan: DataFrame, weights: DataFrame, employees: DataFrame, deal: int) -> DataFrame:
    """All pairs within each neighbourhood: some employees of an instance, their tasks and a share of the open tasks.

    A neighbourhood has about ``NEIGHBOURHOOD_EMPLOYEES`` employees and ``NEIGHBOURHOOD_TASKS``
    tasks at most, so small instances are one. Each ``deal`` mixes the employees anew.
    """
    m = F.count("*")
    tasks = F.coalesce(F.max("kmax") * m, F.lit(NEIGHBOURHOOD_TASKS))
    parts = employees.groupBy("problem").agg(F.ceil(F.greatest(m / NEIGHBOURHOOD_EMPLOYEES, F.least(tasks, F.lit(10**9)) / NEIGHBOURHOOD_TASKS)).alias("parts"))
    dealt = lambda key: F.pmod(F.xxhash64(key, F.lit(deal)), "parts")
    staff = employees.join(parts, "problem").withColumn("part", dealt("Employee_ID"))
    homes = plan.join(staff.select(*EMPLOYEE_KEY, "part"), EMPLOYEE_KEY).select(*PLAN_KEY, F.col("Employee_ID").alias("present"), F.col("part").alias("home"))
    pairs = weights.join(homes, PLAN_KEY, "left").join(staff, EMPLOYEE_KEY)
    return pairs.where(F.col("part") == F.coalesce("home", dealt("Task_ID"))).drop("home")


def _neighbourhood(pairs: pd.DataFrame) -> tuple[Neighbourhood, np.ndarray, pd.Index, pd.Index]:
    """The pairs as a matrix, the present plan, and the names of rows and columns; the order of the pairs does not matter."""
    tasks, staff = pairs.drop_duplicates("Task_ID").set_index("Task_ID").sort_index(), pairs.drop_duplicates("Employee_ID").set_index("Employee_ID").sort_index()
    weights = np.full((len(tasks), len(staff)), np.inf)
    weights[tasks.index.get_indexer(pairs["Task_ID"]), staff.index.get_indexer(pairs["Employee_ID"])] = pairs["w"]
    limit = staff["kmax"].iloc[0]
    limits = staff["T"].iloc[0], staff["b"].iloc[0], len(tasks) if pd.isna(limit) else int(limit)
    here = Neighbourhood(weights, tasks["p"].to_numpy(float), staff["L"].to_numpy(float), staff["cap"].to_numpy(float), *limits)
    return here, staff.index.get_indexer(tasks["present"]), tasks.index, staff.index


def _solve_neighbourhood(pairs: pd.DataFrame) -> pd.DataFrame:
    here, start, tasks, staff = _neighbourhood(pairs)
    plan = here.solve(start)
    placed = plan >= 0
    return pd.DataFrame({"problem": pairs["problem"].iloc[0], "Task_ID": tasks[placed], "Employee_ID": staff[plan[placed]]})


def _price_neighbourhood(pairs: pd.DataFrame) -> pd.DataFrame:
    here, plan, _, staff = _neighbourhood(pairs)
    per_minute, per_task = here.prices(plan)
    return pd.DataFrame({"problem": pairs["problem"].iloc[0], "Employee_ID": staff, "per_minute": per_minute, "per_task": per_task})


def solve_instances(weights: DataFrame, limits: DataFrame, scalars: DataFrame, start: DataFrame | None = None) -> DataFrame:
    """A locally optimal plan for every instance: every task with its employee, and the plan's ``objective`` and ``lower_bound``.

    As many tasks as possible are placed. One that is left over has no employee and adds nothing
    to the objective. ``start`` is a plan to improve; it has to keep the limits. The bound holds
    for all plans that leave as few tasks over. ``status`` is 'Infeasible' when tasks are left
    over, 'Optimal' when the bound meets the objective, else 'Feasible'.
    """
    weights, employees = stored(weights, "pair-weights"), stored(limits.join(scalars, "problem"), "employees")
    plan = weights.select(*PAIR_KEY).limit(0) if start is None else start.select(*PAIR_KEY)
    solve = lambda deal: in_neighbourhoods(plan, weights, employees, deal).groupBy("problem", "part").applyInPandas(_solve_neighbourhood, weights.select(*PAIR_KEY).schema)
    plan = stored(solve(0), "plan")
    # Instances of several neighbourhoods go on with other employees side by side.
    divided = in_neighbourhoods(plan, weights, employees, 0).where("parts > 1").select("problem").distinct()
    divided = stored(divided, "divided-instances")
    if not divided.isEmpty():
        for deal in range(1, DEALS):
            plan = stored(solve(deal), "plan")
        large = weights.join(divided, "problem", "left_semi")
        rest = plan.join(divided, "problem", "left_anti")
        grown = place_open_tasks(plan.join(divided, "problem", "left_semi"), large, employees)
        plan = stored(rest.unionByName(improve(grown, large, employees)), "plan")
    linear = plan.join(weights, PAIR_KEY).groupBy("problem").agg(F.sum("w").alias("linear"))
    spread = workloads(plan, weights, employees).groupBy("problem").agg(F.sum(_imbalance(F.col("L") + F.col("m"))).alias("spread"))
    tasks = weights.select(*PLAN_KEY).distinct().join(plan, PLAN_KEY, "left")
    totals = tasks.groupBy("problem").agg(F.count_if(F.col("Employee_ID").isNull()).alias("unplaced")).join(spread, "problem").join(linear, "problem", "left")
    objective = F.coalesce("linear", F.lit(0.0)) + F.col("spread")
    totals = totals.join(lower_bound(plan, weights, employees), "problem").select("problem", "unplaced", objective.alias("objective"), F.least("lower_bound", objective).alias("lower_bound"))
    status = F.when(F.col("unplaced") > 0, "Infeasible").when(F.col("objective") - F.col("lower_bound") <= TOLERANCE, "Optimal").otherwise("Feasible")
    return tasks.join(totals.withColumn("status", status), "problem").select(*PAIR_KEY, "objective", "lower_bound", "status")


def lower_bound(plan: DataFrame, weights: DataFrame, employees: DataFrame) -> DataFrame:
    """Per instance, a lower bound on the objective of all plans that leave as few tasks over as ``plan``.

    The limits are relaxed at a price per minute and per task of each employee. Any prices give a
    bound: every task takes its cheapest employee, and every employee the most favourable load.
    Good prices come from the neighbourhoods; free minutes and tasks give a second bound.
    """
    found = in_neighbourhoods(plan, weights, employees, 0).groupBy("problem", "part").applyInPandas(
        _price_neighbourhood, "problem long, Employee_ID string, per_minute double, per_task double"
    )
    none = F.lit(0.0)
    priced = employees.join(stored(found, "prices"), EMPLOYEE_KEY, "left").fillna(0.0, ["per_minute", "per_task"])
    priced = priced.select("*", F.lit(True).alias("charged")).unionByName(priced.withColumns({"per_minute": none, "per_task": none, "charged": F.lit(False)}))
    level = F.least(F.greatest(F.col("T") - F.col("L"), none), F.col("cap"))
    load = F.least(*(_imbalance(F.col("L") + minutes) - F.col("per_minute") * minutes for minutes in (none, level, F.col("cap"))))
    side = priced.groupBy("problem", "charged").agg(F.sum(load - F.coalesce("kmax", none) * F.col("per_task")).alias("employees_part"))
    cheapest = weights.join(priced.select(*EMPLOYEE_KEY, "charged", "per_minute", "per_task"), EMPLOYEE_KEY).groupBy(*PLAN_KEY, "charged").agg(
        F.min(F.col("w") + F.col("per_minute") * F.col("p") + F.col("per_task")).alias("paid")
    )
    placed = cheapest.groupBy("problem", "charged").agg(F.count("*").alias("tasks")).join(plan.groupBy("problem").agg(F.count("*").alias("placed")), "problem", "left")
    left_over = placed.select("problem", "charged", (F.col("tasks") - F.coalesce("placed", F.lit(0))).alias("left_over"))
    # Tasks left over are taken to be the dearest; with none, no task has to be ranked.
    ranked = cheapest.join(left_over.where("left_over > 0"), ["problem", "charged"]).withColumn(
        "place", F.row_number().over(Window.partitionBy("problem", "charged").orderBy(F.desc("paid"), "Task_ID"))
    )
    spared = ranked.where(F.col("place") <= F.col("left_over")).groupBy("problem", "charged").agg(F.sum("paid").alias("spared"))
    sums = cheapest.groupBy("problem", "charged").agg(F.sum("paid").alias("paid")).join(side, ["problem", "charged"]).join(spared, ["problem", "charged"], "left")
    return sums.groupBy("problem").agg(F.max(F.col("paid") - F.coalesce("spared", none) + F.col("employees_part")).alias("lower_bound"))
