"""Employee profiles, selection, plan comparison and proposed plans, on rows whose results are worked out by hand."""

from datetime import datetime

import pytest

from workpulse.operators import planning
from workpulse.schema import EMPLOYEE_SUMMARY_COLUMNS

SUMMARY = (
    "Assigned_Employee_ID string, Average_Workload double, Average_Actual_Task_Time double, Employee_Delay_Rate double, Average_Cost_Per_Task double, "
    "Historical_Task_Count long, Primary_Department string, Average_Cost_Per_Minute double, Current_Load_Minutes double"
)


def values(df, *columns):
    return [tuple(r) for r in df.select(*columns).collect()]


def test_employee_summary(spark):
    rows = [
        ("A", "IT", 4.0, 10.0, 1, 20.0),
        ("A", "HR", 6.0, 30.0, 0, 60.0),
        ("B", "HR", 1.0, 0.0, 0, 50.0),
        ("C", "IT", 2.0, 20.0, 1, 90.0),
        ("C", "IT", 2.0, 20.0, 1, 90.0),
        ("C", "HR", 2.0, 20.0, 0, 90.0),
    ]
    eng = spark.createDataFrame(
        rows, "Assigned_Employee_ID string, Department string, Employee_Workload double, Actual_Time_Minutes double, Is_Delayed_Binary int, Cost_Per_Task double"
    )
    # B's mean time is 0, so its rate is the median employee cost (50) over the median task minutes (20).
    assert values(planning.employee_summary(eng), *EMPLOYEE_SUMMARY_COLUMNS) == [
        ("C", 2.0, 20.0, pytest.approx(2 / 3), 90.0, 3, "IT", 4.5, 40.0),
        ("A", 5.0, 20.0, 0.5, 40.0, 2, "HR", 2.0, 100.0),
        ("B", 1.0, 0.0, 0.0, 50.0, 1, "HR", 2.5, 0.0),
    ]


def versions(spark, rows):
    return spark.createDataFrame(rows, "Task_ID string, loaded_at timestamp_ntz, Delay_Flag double, Task_Start_Time timestamp_ntz, Department string")


def test_recent_tasks_take_the_latest_version(spark):
    day = lambda d: datetime(2026, 1, d)
    rows = [
        ("T1", day(1), 0.0, day(9), "old load"),
        ("T1", day(2), 0.0, day(3), "smaller flag"),
        ("T1", day(2), 1.0, day(3), "kept"),
        ("T1", day(2), 1.0, day(3), "kept"),
        ("T2", day(1), 0.0, day(3), "tie by start"),
        ("T3", day(1), 0.0, None, "no start"),
        ("T4", day(1), 0.0, day(1), "early"),
        ("Unknown", day(1), 0.0, day(30), "not eligible"),
    ]
    eng = versions(spark, rows)
    assert values(planning.recent_tasks(eng, 3), "Task_ID", "Department") == [("T2", "tie by start"), ("T1", "kept"), ("T4", "early")]
    assert [t for (t,) in values(planning.recent_tasks(eng, 9), "Task_ID")] == ["T2", "T1", "T4", "T3"]


@pytest.mark.parametrize("differing", [("IT", "HR"), ("IT", None)])
def test_recent_tasks_name_conflicting_versions(spark, differing):
    day = datetime(2026, 1, 1)
    rows = [("T1", day, 0.0, day, d) for d in differing] + [("T2", day, 0.0, datetime(2026, 2, 1), "IT")]
    with pytest.raises(ValueError, match="T1$"):
        planning.recent_tasks(versions(spark, rows), 1)


def test_candidates_keep_assignees_and_the_most_reliable(spark):
    rows = [
        # name, workload, delay rate, tasks, department
        ("assignee", 5.0, 0.9, 2, "IT"),
        ("steady", 5.0, 0.1, 3, "HR"),
        ("busy", 9.0, 0.1, 3, "HR"),
        ("veteran", 5.0, 0.5, 99, "IT"),
        ("elsewhere", 1.0, 0.0, 1, "IT"),
    ]
    summary = spark.createDataFrame([(n, w, 1.0, d, 1.0, c, dep, 1.0, w) for n, w, d, c, dep in rows], SUMMARY)
    tasks = spark.createDataFrame([("T", "HR", "assignee"), ("U", "HR", "newcomer")], "Task_ID string, Department string, Assigned_Employee_ID string")
    found = {e for (e,) in values(planning.candidate_employees(summary, tasks, 2), "Assigned_Employee_ID")}
    assert found == {"steady", "busy", "assignee"}


@pytest.fixture(scope="module")
def proposed(spark):
    summary = spark.createDataFrame([("A", 1.0, 1.0, 0.0, 1.0, 1, "IT", 2.0, 100.0), ("B", 1.0, 1.0, 1.0, 1.0, 1, "IT", 3.0, 20.0)], SUMMARY)
    tasks = spark.createDataFrame([(f"T{i}", 10.0) for i in range(1, 6)] + [("empty", None)], "Task_ID string, Estimated_Time_Minutes double")
    rows = [(1, "p", f"T{i}", "A") for i in range(1, 6)] + [(1, "p", "T1", "A"), (1, "p", "T1", "B"), (1, "p", "lost", "A"), (1, "p", "empty", None), (1, "p", "T2", "stranger")]
    plans = spark.createDataFrame(rows + [(2, "q", "T1", "stranger")], "plan_id long, plan_name string, Task_ID string, Employee_ID string")
    return plans, tasks, summary
