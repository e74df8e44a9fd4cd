"""The nine per-task features, added in one projection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workpulse.schema import FEATURE_COLUMNS, TASK_COLUMNS


def derive_task_features(clean: DataFrame) -> DataFrame:
    """Add delay minutes, delayed flag, timestamp duration, start hour/weekday/name, efficiency, cost per minute, positive delay.

    Weekday counts Monday as 0. Ratios are NULL when Actual is 0. The
    duration is NULL when a time is missing or the end precedes the start.
    Columns beyond the fifteen task columns follow the features unchanged.
    """
    est = F.col("Estimated_Time_Minutes")
    act = F.col("Actual_Time_Minutes")
    start = F.col("Task_Start_Time")
    delay = act - est
    duration = F.timestamp_diff("MICROSECOND", start, F.col("Task_End_Time")) / F.lit(60_000_000.0)
    features = {
        "Calculated_Delay_Minutes": delay,
        "Is_Delayed_Binary": F.when(F.col("Delay_Flag") > 0, F.lit(1)).otherwise(F.lit(0)),
        "Task_Duration_From_Timestamps": F.when(duration >= 0, duration),
        "Start_Hour": F.hour(start),
        "Start_DayOfWeek": F.weekday(start),
        "Start_Day_Name": F.date_format(start, "EEEE"),
        "Task_Efficiency": F.try_divide(est, act),
        "Cost_Per_Minute": F.try_divide(F.col("Cost_Per_Task"), act),
        "Positive_Delay_Minutes": F.when(delay.isNull(), F.lit(None)).when(delay < 0, F.lit(0.0)).otherwise(delay),
    }
    extras = [c for c in clean.columns if c not in TASK_COLUMNS]
    return clean.select(*TASK_COLUMNS, *[features[c].alias(c) for c in FEATURE_COLUMNS], *extras)


def engineered_sql(clean_sql: str) -> str:
    """Reference SQL (DuckDB) for the features over a clean-task query."""
    return f"""WITH clean AS ({clean_sql})
SELECT {', '.join(TASK_COLUMNS)},
  Actual_Time_Minutes - Estimated_Time_Minutes AS Calculated_Delay_Minutes,
  CAST(CASE WHEN Delay_Flag > 0 THEN 1 ELSE 0 END AS INTEGER) AS Is_Delayed_Binary,
  CASE WHEN date_diff('microsecond', Task_Start_Time, Task_End_Time) >= 0
       THEN date_diff('microsecond', Task_Start_Time, Task_End_Time) / 60000000.0 END AS Task_Duration_From_Timestamps,
  CAST(hour(Task_Start_Time) AS INTEGER) AS Start_Hour,
  CAST(isodow(Task_Start_Time) - 1 AS INTEGER) AS Start_DayOfWeek,
  dayname(Task_Start_Time) AS Start_Day_Name,
  CASE WHEN Actual_Time_Minutes = 0 THEN NULL ELSE Estimated_Time_Minutes / Actual_Time_Minutes END AS Task_Efficiency,
  CASE WHEN Actual_Time_Minutes = 0 THEN NULL ELSE Cost_Per_Task / Actual_Time_Minutes END AS Cost_Per_Minute,
  greatest(Actual_Time_Minutes - Estimated_Time_Minutes, 0.0) AS Positive_Delay_Minutes,
  source_file, loaded_at
FROM clean"""


def _engineered_tasks_sql() -> str:
    from workpulse.operators.cleaning import CLEAN_TASKS_SQL

    return engineered_sql(CLEAN_TASKS_SQL)


# Reference SQL for derive_task_features over the task history.
ENGINEERED_TASKS_SQL = _engineered_tasks_sql()
