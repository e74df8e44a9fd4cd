"""Assignment on a five-task instance: search against brute force, bound and audits."""

import itertools
import random

import pytest
from pyspark.sql import functions as F

from workpulse.operators import assignment, planning


def _instance(spark):
    tasks = spark.createDataFrame(
        [
            (0, "T1", "IT", 120.0, "A"),
            (0, "T2", "IT", 60.0, "A"),
            (0, "T3", "HR", 90.0, "A"),
            (0, "T4", "HR", 30.0, "B"),
            (0, "T5", "IT", 45.0, "C"),
        ],
        "problem long, Task_ID string, Department string, Estimated_Time_Minutes double, Assigned_Employee_ID string",
    ).withColumns(
        {
            "Task_Type": F.lit("Review"),
            "Priority_Level": F.lit("High"),
            "Approval_Level": F.lit("Level 1"),
            "Start_Hour": F.lit(9),
            "Start_DayOfWeek": F.lit(0),
        }
    )
    candidates = spark.createDataFrame(
        [(0, "A", "IT", 0.8, 400.0, 1.5, 5.0), (0, "B", "HR", 0.5, 200.0, 2.0, 5.0), (0, "C", "IT", 0.2, 250.0, 1.0, 5.0)],
        "problem long, Assigned_Employee_ID string, Primary_Department string, Employee_Delay_Rate double, "
        "Current_Load_Minutes double, Average_Cost_Per_Minute double, Average_Workload double",
    )
    pairs = planning.assignment_pairs(tasks, candidates, lambda p: p.withColumn("Base_Predicted_Delay_Risk", F.lit(0.4)))
    capacity = planning.planning_capacity(tasks, candidates)
    targets = planning.planning_targets(tasks, candidates, pairs)
    return tasks, candidates, pairs, capacity, targets


def _brute_force(pairs, capacity, targets):
    w = {}
    t = targets.first()
    for r in pairs.collect():
        share = r["Estimated_Assignment_Cost"] / t["max_pair_cost"]
        w[(r["Task_ID"], r["Assigned_Employee_ID"])] = 0.6 * r["Adjusted_Predicted_Delay_Risk"] + 0.15 * share
    minutes = {"T1": 120, "T2": 60, "T3": 90, "T4": 30, "T5": 45}
    loads = {"A": 400.0, "B": 200.0, "C": 250.0}
    cap = {r["Assigned_Employee_ID"]: r["Planning_Capacity_Minutes"] for r in capacity.collect()}
    best, feasible = None, 0
    for plan in itertools.product("ABC", repeat=5):
        m = {e: sum(minutes[f"T{i + 1}"] for i, x in enumerate(plan) if x == e) for e in "ABC"}
        k = {e: plan.count(e) for e in "ABC"}
        if any(m[e] > cap[e] + 1e-9 or k[e] > t["task_limit"] for e in "ABC"):
            continue
        feasible += 1
        obj = sum(w[(f"T{i + 1}", x)] for i, x in enumerate(plan))
        obj += 0.25 * sum(abs(loads[e] + m[e] - t["target_workload"]) for e in "ABC") / t["balance_scale"]
        if best is None or obj < best[0]:
            best = (obj, plan)
    return best, feasible


def test_capacity_and_targets(spark):
    _, _, pairs, capacity, targets = _instance(spark)
    cap = {r["Assigned_Employee_ID"]: r["Planning_Capacity_Minutes"] for r in capacity.collect()}
    assert cap == pytest.approx({"A": 196.88, "B": 202.40, "C": 207.92})
    t = targets.first()
    assert t["target_workload"] == pytest.approx(398.3333, abs=1e-4)
    assert t["max_pair_cost"] == pytest.approx(240.0)


def test_lower_bound_is_below_the_optimum(spark):
    _, candidates, pairs, capacity, targets = _instance(spark)
    (best_obj, best_plan), feasible = _brute_force(pairs, capacity, targets)
    assert feasible == 126
    assert best_obj == pytest.approx(1.891638, abs=1e-6)
    assert best_plan == ("C", "B", "B", "B", "C")
    solved = assignment.solve_instances(assignment.pair_weights(pairs, targets), assignment.employee_limits(candidates, capacity), assignment.instance_scalars(targets)).first()
    assert solved["objective"] == pytest.approx(best_obj, abs=1e-9)
    assert best_obj - 0.1 < solved["lower_bound"] <= best_obj + 1e-9


def test_original_plan_is_audited(spark):
    tasks, candidates, pairs, capacity, targets = _instance(spark)
    original = planning.original_plan(tasks)
    assert planning.plan_objective(original, tasks, candidates, pairs, targets).first()["objective"] == pytest.approx(2.385504, abs=1e-6)
    kinds = {r["kind"] for r in planning.plan_violations(original, tasks, pairs, capacity, targets).collect()}
    assert kinds == {"over_capacity"}


class Problem:
    """A small instance in plain Python: weights by (task, employee), minutes by task, (load, capacity) by employee."""

    def __init__(self, weights, minutes, employees, target, scale, limit):
        self.weights, self.minutes, self.employees = weights, minutes, employees
        self.target, self.scale, self.limit = target, scale, limit

    def solve(self, spark):
        w = spark.createDataFrame([(0, t, e, v, self.minutes[t]) for (t, e), v in self.weights.items()], "problem long, Task_ID string, Employee_ID string, w double, p double")
        limits = spark.createDataFrame([(0, e, *v) for e, v in self.employees.items()], "problem long, Employee_ID string, L double, cap double")
        scalars = spark.createDataFrame([(0, self.target, self.scale, self.limit)], "problem long, T double, b double, kmax int")
        rows = assignment.solve_instances(w, limits, scalars).collect()
        assert len({(r["objective"], r["status"]) for r in rows}) == 1
        return {r["Task_ID"]: r["Employee_ID"] for r in rows}, rows[0]["objective"], rows[0]["status"]

    def objective(self, plan):
        """The plan's objective, or None when it breaks a limit."""
        total = 0.0
        for e, (load, cap) in self.employees.items():
            mine = [t for t, x in plan.items() if x == e]
            minutes = sum(self.minutes[t] for t in mine)
            if minutes > cap + 1e-9 or len(mine) > self.limit or any((t, e) not in self.weights for t in mine):
                return None
            total += sum(self.weights[t, e] for t in mine) + self.scale * abs(load + minutes - self.target)
        return total

    def neighbours(self, plan):
        placed = [t for t, e in plan.items() if e]
        for t in placed:
            yield from (plan | {t: e} for e in self.employees if e != plan[t])
            yield from (plan | {t: plan[u], u: plan[t]} for u in placed if plan[u] != plan[t])


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_search_ends_in_a_local_optimum(spark, seed):
    rng = random.Random(seed)
    tasks, employees = [f"T{i}" for i in range(9)], "ABCD"
    problem = Problem(
        {(t, e): rng.random() for t in tasks for e in employees if rng.random() < 0.8 or e == "A"},
        {t: float(rng.randint(0, 9) * 10) for t in tasks},
        {e: (float(rng.randint(0, 300)), 160.0) for e in employees},
        target=250.0, scale=0.002, limit=4,
    )
    plan, objective, status = problem.solve(spark)
    assert set(plan) == set(tasks) and all(plan.values()) and status != "Infeasible"
    assert objective == pytest.approx(problem.objective(plan))
    better = [n for n in problem.neighbours(plan) if (value := problem.objective(n)) is not None and value < objective - 1e-9]
    assert not better


def test_task_longer_than_every_capacity_is_left_over(spark):
    weights = {(t, e): 0.5 for t in ("long", "short", "none") for e in "AB"}
    plan, _, status = Problem(weights, {"long": 500.0, "short": 20.0, "none": 0.0}, {"A": (0.0, 100.0), "B": (0.0, 100.0)}, 50.0, 0.01, 4).solve(spark)
    assert plan["long"] is None and plan["short"] and plan["none"] and status == "Infeasible"


def test_another_task_moves_away_to_make_room(spark):
    # "any" is short and prefers A, the only employee who may take "picky".
    weights = {("any", "A"): 0.1, ("any", "B"): 0.9, ("picky", "A"): 0.5}
    plan, _, status = Problem(weights, {"any": 50.0, "picky": 60.0}, {"A": (0.0, 70.0), "B": (0.0, 70.0)}, 50.0, 0.0, 4).solve(spark)
    assert plan == {"any": "B", "picky": "A"} and status != "Infeasible"


def test_tasks_beyond_the_total_room_are_left_over(spark):
    weights = {(t, "A"): 0.5 for t in ("T1", "T2", "T3")}
    plan, _, status = Problem(weights, {"T1": 60.0, "T2": 30.0, "T3": 40.0}, {"A": (0.0, 80.0)}, 50.0, 0.01, 4).solve(spark)
    assert plan == {"T1": None, "T2": "A", "T3": "A"} and status == "Infeasible"


def test_missing_minutes_still_get_a_weight(spark):
    pairs = spark.createDataFrame([(0, "T", "A", None, None, None)], "problem long, Task_ID string, Assigned_Employee_ID string, Adjusted_Predicted_Delay_Risk double, Estimated_Assignment_Cost double, Estimated_Time_Minutes double")
    targets = spark.createDataFrame([(0, 10.0)], "problem long, max_pair_cost double")
    assert assignment.pair_weights(pairs, targets).first()[-2:] == (0.0, 0.0)


def _most_placed(problem, tasks, employees):
    """How many tasks the best of all plans places."""
    plans = (dict(zip(tasks, choice)) for choice in itertools.product([None, *employees], repeat=len(tasks)))
    return max(sum(e is not None for e in plan.values()) for plan in plans if problem.objective(plan) is not None)


def test_tasks_that_fill_the_room_exactly_are_all_placed(spark):
    minutes = {f"T{i}": m for i, m in enumerate([4.0, 6.0, 7.0, 7.0, 8.0, 8.0])}
    plan, _, _ = Problem({(t, e): 0.5 for t in minutes for e in "AB"}, minutes, {"A": (0.0, 20.0), "B": (0.0, 20.0)}, 20.0, 0.01, 4).solve(spark)
    assert all(plan.values())


def test_as_many_tasks_are_placed_as_brute_force_places(spark):
    rng = random.Random(11)
    problems = []
    for _ in range(12):
        tasks, employees = [f"T{i}" for i in range(6)], "ABC"
        minutes = {t: float(rng.randint(2, 12)) for t in tasks}
        room = sum(minutes.values()) / 3 + rng.choice([-1.0, 0.0, 1.0])
        weights = {(t, e): rng.random() for t in tasks for e in employees if e == "A" or rng.random() < 0.8}
        problems.append(Problem(weights, minutes, {e: (0.0, room) for e in employees}, room, 0.01, 3))
    rows = [(i, t, e, w, p.minutes[t]) for i, p in enumerate(problems) for (t, e), w in p.weights.items()]
    weights = spark.createDataFrame(rows, "problem long, Task_ID string, Employee_ID string, w double, p double")
    limits = spark.createDataFrame([(i, e, *v) for i, p in enumerate(problems) for e, v in p.employees.items()], "problem long, Employee_ID string, L double, cap double")
    scalars = spark.createDataFrame([(i, p.target, p.scale, p.limit) for i, p in enumerate(problems)], "problem long, T double, b double, kmax int")
    solved = assignment.solve_instances(weights, limits, scalars).collect()
    for i, problem in enumerate(problems):
        plan = {r["Task_ID"]: r["Employee_ID"] for r in solved if r["problem"] == i}
        objective, bound = next((r["objective"], r["lower_bound"]) for r in solved if r["problem"] == i)
        assert problem.objective(plan) == pytest.approx(objective) and bound <= objective
        assert sum(e is not None for e in plan.values()) == _most_placed(problem, list(plan), "ABC")


def test_large_instances_are_divided_and_leave_nothing_over(spark, monkeypatch):
    monkeypatch.setattr(assignment, "NEIGHBOURHOOD_EMPLOYEES", 12)
    rng = random.Random(3)
    tasks, employees = [f"T{i}" for i in range(60)], [f"E{i}" for i in range(20)]
    minutes = {t: float(rng.randint(5, 60)) for t in tasks}
    room = 1.3 * sum(minutes.values()) / len(employees)
    problem = Problem({(t, e): rng.random() for t in tasks for e in employees}, minutes, {e: (float(rng.randint(0, 300)), room) for e in employees}, 250.0, 0.002, 4)
    plan, objective, _ = problem.solve(spark)
    assert all(plan.values()) and objective == pytest.approx(problem.objective(plan))
    assert all(value is None or value > objective - 1e-9 for value in map(problem.objective, problem.neighbours(plan)))
