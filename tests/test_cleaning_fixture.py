"""Cleaning and features on a small dirty export, checked by hand."""

import os

import pytest
from pyspark.sql import functions as F

from workpulse.operators.cleaning import clean_tasks, column_medians, drop_duplicate_rows
from workpulse.operators.features import derive_task_features
from workpulse.schema import TASK_COLUMNS
from workpulse.sources.tasks import load_tasks, read_table, validate_columns, standardize_columns

# A made-up export: odd headers, an exact repeat, junk numbers, a missing id,
# a padded flag, an end before its start and a zero actual time.
DIRTY_CSV = """workflow id,Process_Name, TASK_ID ,task type,Priority_Level,Department,Assigned_Employee_ID,Task_Start_Time,Task_End_Time,Estimated_Time_Minutes,Actual_Time_Minutes,Delay_Flag,Approval_Level,Employee_Workload,Cost_Per_Task
W1,Billing,T1,Review,High,IT,E1,2024-01-01 09:00:00,2024-01-01 10:30:00,60,90,yes,L1,4,180
W1,Billing,T1,Review,High,IT,E1,2024-01-01 09:00:00,2024-01-01 10:30:00,60,90,yes,L1,4,180
W1,Billing,T2,Approval,Low,HR,E1,2024-01-02 14:00:00,2024-01-02 13:00:00,40,30, On Time ,L2,6,60
W2,Hiring,T3,Review,Medium,NA,E2,junk,2024-01-03 12:00:00,abc,120,,L1,2,240
W2,Hiring,T4,Data Entry,Low,HR,E3,2024-01-07 23:00:00,2024-01-07 23:00:00,20,0,-1,L1,8,50
W3,Hiring,,Review,High,IT,E2,2024-01-04 08:00:00,2024-01-04 08:45:30,100,,maybe,L3,,
W3,Billing,T6,Approval,Critical,IT,E2,2024-01-05 10:00:00,2024-01-05 10:50:00,80,50,2.5,,5,100
W3,Billing,T6,Approval,Critical,IT,E2,2024-01-05 10:00:00,2024-01-05 10:50:00,80,50,Y,,5,100
"""


@pytest.fixture()
def dirty(spark, workdir):
    path = os.path.join(workdir, "tasks.csv")
    with open(path, "w") as f:
        f.write(DIRTY_CSV)
    return load_tasks(read_table(spark, path, "csv"))


def test_headers_are_standardised(dirty):
    assert dirty.columns[:4] == ["Workflow_ID", "Process_Name", "Task_ID", "Task_Type"]


def test_missing_column_is_named(spark):
    df = spark.createDataFrame([("a", "b")], "Workflow_ID string, task_id string")
    with pytest.raises(ValueError, match="Process_Name"):
        validate_columns(standardize_columns(df))


def test_exact_repeat_removed_near_repeats_kept(dirty):
    assert drop_duplicate_rows(dirty).count() == 7


def test_medians(dirty):
    got = {r["column_name"]: r["median"] for r in column_medians(drop_duplicate_rows(dirty)).collect()}
    assert got == {"Estimated_Time_Minutes": 70.0, "Actual_Time_Minutes": 50.0, "Employee_Workload": 5.0, "Cost_Per_Task": 100.0}


def test_clean_and_features(dirty):
    eng = derive_task_features(clean_tasks(dirty))
    collected = eng.collect()
    assert len(collected) == 7
    assert [r["Delay_Flag"] for r in collected if r["Task_ID"] == "T6"] == [1.0, 1.0]
    rows = {(r["Task_ID"], r["Delay_Flag"]): r for r in collected}
    t1 = rows[("T1", 1.0)]
    assert (t1["Calculated_Delay_Minutes"], t1["Task_Duration_From_Timestamps"], t1["Start_Hour"], t1["Start_DayOfWeek"]) == (30.0, 90.0, 9, 0)
    assert t1["Cost_Per_Minute"] == 2.0 and t1["Start_Day_Name"] == "Monday"
    t2 = rows[("T2", 0.0)]
    assert t2["Task_Duration_From_Timestamps"] is None and t2["Start_DayOfWeek"] == 1
    t3 = rows[("T3", 1.0)]
    assert t3["Estimated_Time_Minutes"] == 70.0 and t3["Department"] == "Unknown" and t3["Start_Hour"] is None
    t4 = rows[("T4", 0.0)]
    assert t4["Task_Efficiency"] is None and t4["Task_Duration_From_Timestamps"] == 0.0 and t4["Start_DayOfWeek"] == 6
    unknown = rows[("Unknown", 0.0)]
    assert unknown["Actual_Time_Minutes"] == 50.0 and unknown["Task_Duration_From_Timestamps"] == 45.5
    assert rows[("T6", 1.0)]["Task_Efficiency"] == pytest.approx(1.6)


def test_only_possible_repeats_leave_their_place(spark):
    ids = spark.range(0, 400, 1, 4)
    rows = ids.select(*(F.format_string(f"{c} %d", "id").alias(c) for c in TASK_COLUMNS))
    kept = drop_duplicate_rows(rows).groupBy(F.spark_partition_id()).agg(F.array_sort(F.collect_list(F.regexp_extract("Task_ID", "[0-9]+", 0).cast("int"))).alias("ids"))
    assert sorted(r["ids"] for r in kept.collect()) == [list(range(n, n + 100)) for n in range(0, 400, 100)]
    assert drop_duplicate_rows(rows.unionByName(rows.where("Task_ID like '%7'"))).count() == 400
