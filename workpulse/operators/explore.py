"""Profiling and exploration of the engineered task history.

Each function takes the engineered task table (``derive_task_features``)
and returns the table behind one KPI, breakdown or chart. Group keys compare
text exactly, so variant spellings and ``Unknown`` form their own groups.
All of them are single-pass aggregates with map-side partial aggregation;
the few global scalars (maxima, bounds) are scalar subqueries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from workpulse.functions.stats import box_statistics, box_statistics_sql, co_moments
from workpulse.operators.features import ENGINEERED_TASKS_SQL
from workpulse.schema import ENGINEERED_NUMERIC_COLUMNS

DELAYED = "Is_Delayed_Binary"


def dataset_summary(eng: DataFrame) -> DataFrame:
    """Row count and exact distinct workflows and employees."""
    return eng.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("Workflow_ID").alias("workflows"),
        F.count_distinct("Assigned_Employee_ID").alias("employees"),
    )


def missing_counts(eng: DataFrame) -> DataFrame:
    """Null count of every column, one row per column."""
    counts = eng.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in eng.columns])
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("missing")) for c in eng.columns])
    return counts.select(F.inline(rows))


def delay_distribution(eng: DataFrame) -> DataFrame:
    """Rows per cleaned Delay_Flag value."""
    return eng.groupBy("Delay_Flag").agg(F.count(F.lit(1)).alias("rows"))


def department_utilization(eng: DataFrame) -> DataFrame:
    """Each department's mean workload over the largest department mean (NULL if that is 0)."""
    means = eng.groupBy("Department").agg(F.avg("Employee_Workload").alias("mean_workload"))
    busiest = means.agg(F.max("mean_workload")).scalar()
    return means.select("Department", "mean_workload", F.try_divide(F.col("mean_workload"), busiest).alias("utilization"))


def task_kpis(eng: DataFrame) -> DataFrame:
    """Headline KPIs: cycle time, delay, efficiency, utilisation proxy, total cost, delayed share."""
    utilization = department_utilization(eng).agg(F.avg("utilization")).scalar()
    return eng.agg(
        F.avg("Actual_Time_Minutes").alias("average_cycle_time_minutes"),
        F.avg("Calculated_Delay_Minutes").alias("average_delay_minutes"),
        F.avg("Task_Efficiency").alias("average_task_efficiency"),
        F.sum("Cost_Per_Task").alias("total_operational_cost"),
        F.avg(F.col(DELAYED)).alias("percent_delayed_tasks"),
    ).select(
        "average_cycle_time_minutes",
        "average_delay_minutes",
        "average_task_efficiency",
        utilization.alias("average_department_utilization_proxy"),
        "total_operational_cost",
        "percent_delayed_tasks",
    )


def department_summary(eng: DataFrame) -> DataFrame:
    """Per department: task count, delay rate, mean actual time, total cost, mean workload."""
    return eng.groupBy("Department").agg(
        F.count(F.lit(1)).alias("task_count"),
        F.avg(F.col(DELAYED)).alias("delay_rate"),
        F.avg("Actual_Time_Minutes").alias("average_actual_time"),
        F.sum("Cost_Per_Task").alias("total_cost"),
        F.avg("Employee_Workload").alias("average_workload"),
    )


def correlation_matrix(eng: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Pearson correlation of every ordered pair of numeric columns, pairwise complete.

    NULL when a pair has fewer than two complete rows or a column is
    constant over them.
    """
    columns = columns or ENGINEERED_NUMERIC_COLUMNS
    n, x, y = F.col("n"), F.col("x"), F.col("y")
    spread = F.sqrt((n * F.col("xx") - x * x) * (n * F.col("yy") - y * y))
    value = F.least(F.greatest((n * F.col("xy") - x * y) / spread, F.lit(-1.0)), F.lit(1.0))
    varied = (F.col("x_low") < F.col("x_high")) & (F.col("y_low") < F.col("y_high"))
    names = F.array(*map(F.lit, columns))
    return co_moments(eng, columns).select(
        F.get(names, F.col("i")).alias("row_column"),
        F.get(names, F.col("j")).alias("column_column"),
        F.when(varied, F.when(F.col("i") == F.col("j"), 1.0).otherwise(value)).alias("correlation"),
    )


def delay_share(eng: DataFrame) -> DataFrame:
    """Shares of delayed and on-time tasks."""
    rate = F.avg(F.col(DELAYED))
    shares = eng.agg(rate.alias("d"))
    return shares.select(
        F.inline(
            F.array(
                F.struct(F.lit("On Time").alias("status"), (F.lit(1.0) - F.col("d")).alias("share")),
                F.struct(F.lit("Delayed").alias("status"), F.col("d").alias("share")),
            )
        )
    )


def estimated_vs_actual_mean(eng: DataFrame) -> DataFrame:
    """Mean estimated and mean actual minutes, as two rows."""
    means = eng.agg(F.avg("Estimated_Time_Minutes").alias("e"), F.avg("Actual_Time_Minutes").alias("a"))
    return means.select(
        F.inline(
            F.array(
                F.struct(F.lit("Estimated Time").alias("metric"), F.col("e").alias("minutes")),
                F.struct(F.lit("Actual Time").alias("metric"), F.col("a").alias("minutes")),
            )
        )
    )


def delay_rate_by(eng: DataFrame, column: str) -> DataFrame:
    """Delay rate per distinct value of ``column``, highest first."""
    return (
        eng.groupBy(column)
        .agg(F.avg(F.col(DELAYED)).alias("delay_rate"))
        .orderBy(F.desc("delay_rate"), F.asc(column))
    )


BREAKDOWN_DIMENSIONS = ["Department", "Priority_Level", "Task_Type"]


def delay_rate_breakdowns(eng: DataFrame, dimensions: list[str] | None = None) -> DataFrame:
    """Delay rates by each dimension plus the overall rate, from one scan.

    One grouping-sets aggregate replaces a pass per breakdown; the grouping
    id tells which dimension a row belongs to, so a NULL value never mixes
    with the overall row.
    """
    dims = dimensions or BREAKDOWN_DIMENSIONS
    grouped = eng.groupingSets([[F.col(d)] for d in dims] + [[]], *[F.col(d) for d in dims]).agg(
        F.count(F.lit(1)).alias("tasks"),
        F.avg(F.col(DELAYED)).alias("delay_rate"),
        F.grouping_id().alias("__gid"),
    )
    n = len(dims)
    dimension = F.lit("all")
    value = F.lit(None).cast("string")
    for i, d in enumerate(dims):
        # grouping_id has one bit per column, the first column most significant;
        # a set keeping only column i has every bit set except bit n-1-i.
        gid = (1 << n) - 1 - (1 << (n - 1 - i))
        dimension = F.when(F.col("__gid") == gid, F.lit(d)).otherwise(dimension)
        value = F.when(F.col("__gid") == gid, F.col(d).cast("string")).otherwise(value)
    return grouped.select(dimension.alias("dimension"), value.alias("value"), "tasks", "delay_rate")


def _ranked_top(grouped: DataFrame, key: str, measure: str, k: int) -> DataFrame:
    order = [F.desc(measure), F.asc(key)]
    top = grouped.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), key, measure)


def top_workload_employees(eng: DataFrame, k: int = 15) -> DataFrame:
    """The k employees with the highest mean workload, ties by ID."""
    grouped = eng.groupBy("Assigned_Employee_ID").agg(F.avg("Employee_Workload").alias("average_workload"))
    return _ranked_top(grouped, "Assigned_Employee_ID", "average_workload", k)


def top_delayed_employees(eng: DataFrame, k: int = 10) -> DataFrame:
    """The k employees with the most delayed tasks, ties by ID."""
    grouped = eng.where(F.col(DELAYED) == 1).groupBy("Assigned_Employee_ID").agg(F.count(F.lit(1)).alias("delayed_tasks"))
    return _ranked_top(grouped, "Assigned_Employee_ID", "delayed_tasks", k)


def cost_by_department(eng: DataFrame) -> DataFrame:
    """Total cost per department, largest first."""
    return eng.groupBy("Department").agg(F.sum("Cost_Per_Task").alias("total_cost")).orderBy(F.desc("total_cost"), "Department")


def delay_rate_by_workload(eng: DataFrame) -> DataFrame:
    """Delay rate at each exact workload value, by ascending workload."""
    return (
        eng.groupBy("Employee_Workload")
        .agg(F.count(F.lit(1)).alias("tasks"), F.avg(F.col(DELAYED)).alias("delay_rate"))
        .orderBy("Employee_Workload")
    )


def estimated_vs_actual_points(eng: DataFrame) -> DataFrame:
    """(Estimated, Actual) points weighted by count, with the end of the diagonal."""
    diagonal_end = eng.agg(F.greatest(F.max("Estimated_Time_Minutes"), F.max("Actual_Time_Minutes"))).scalar()
    return (
        eng.groupBy("Estimated_Time_Minutes", "Actual_Time_Minutes")
        .agg(F.count(F.lit(1)).alias("points"))
        .select("Estimated_Time_Minutes", "Actual_Time_Minutes", "points", diagonal_end.alias("diagonal_end"))
    )


def duration_histogram(eng: DataFrame, bins: int = 25) -> DataFrame:
    """Equal-width histogram of the timestamp duration, or Actual where that is missing.

    Bin i covers [lower, upper); the last bin also holds the maximum. A
    constant column is widened by 0.5 each way. Every bin is returned.
    """
    v = F.coalesce(F.col("Task_Duration_From_Timestamps"), F.col("Actual_Time_Minutes"))
    values = eng.select(v.alias("v")).where(F.col("v").isNotNull())
    bounds = values.agg(F.min("v").alias("lo"), F.max("v").alias("hi"))
    lo0, hi0 = bounds.select("lo").scalar(), bounds.select("hi").scalar()
    last = bins - 1

    def with_edges(df: DataFrame, b: str) -> DataFrame:
        step = (F.col("hi") - F.col("lo")) / F.lit(float(bins))
        return df.withColumns(
            {
                "lower": F.col("lo") + F.col(b) * step,
                "upper": F.when(F.col(b) == last, F.col("hi")).otherwise(F.col("lo") + (F.col(b) + 1) * step),
            }
        )

    ranged = values.select(
        "v",
        F.when(lo0 == hi0, lo0 - 0.5).otherwise(lo0).alias("lo"),
        F.when(lo0 == hi0, hi0 + 0.5).otherwise(hi0).alias("hi"),
    )
    guessed = ranged.withColumn(
        "g",
        F.least(
            F.greatest(F.floor((F.col("v") - F.col("lo")) * F.lit(float(bins)) / (F.col("hi") - F.col("lo"))).cast("int"), F.lit(0)),
            F.lit(last),
        ),
    )
    # The float guess can land one bin off at an edge; settle it against the edges themselves.
    edged = with_edges(guessed, "g")
    settled = edged.select(
        F.when(F.col("v") < F.col("lower"), F.col("g") - 1)
        .when((F.col("v") >= F.col("upper")) & (F.col("g") < last), F.col("g") + 1)
        .otherwise(F.col("g"))
        .alias("bin")
    )
    counts = settled.groupBy("bin").agg(F.count(F.lit(1)).alias("tasks"))
    grid = eng.sparkSession.range(bins).select(
        F.col("id").cast("int").alias("bin"),
        F.when(lo0 == hi0, lo0 - 0.5).otherwise(lo0).alias("lo"),
        F.when(lo0 == hi0, hi0 + 0.5).otherwise(hi0).alias("hi"),
    )
    return (
        with_edges(grid, "bin")
        .join(counts, "bin", "left")
        .select("bin", "lower", "upper", F.coalesce(F.col("tasks"), F.lit(0)).cast("bigint").alias("tasks"))
    )


def actual_time_boxplot(eng: DataFrame) -> DataFrame:
    """Box-plot statistics of actual minutes per department."""
    return box_statistics(eng, ["Department"], "Actual_Time_Minutes", "tasks")


def approx_actual_time_quartiles(eng: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of actual minutes per department (rank error about 1/accuracy).

    A fixed-size sketch per department, so memory does not grow with the
    history; every reported value occurs in the data.
    """
    q = F.percentile_approx("Actual_Time_Minutes", [0.25, 0.5, 0.75], accuracy)
    return (
        eng.groupBy("Department")
        .agg(F.count(F.lit(1)).alias("tasks"), q.alias("q"))
        .select("Department", "tasks", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q3"))
    )


def approx_distinct_per_department(eng: DataFrame, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog estimates of distinct workflows and employees per department."""
    return eng.groupBy("Department").agg(
        F.count(F.lit(1)).alias("tasks"),
        F.approx_count_distinct("Workflow_ID", rsd).alias("workflows"),
        F.approx_count_distinct("Assigned_Employee_ID", rsd).alias("employees"),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the exploration queries.
# ---------------------------------------------------------------------------

_E = f"WITH engineered AS ({ENGINEERED_TASKS_SQL})\n"

DATASET_SUMMARY_SQL = _E + "SELECT count(*) AS rows, count(DISTINCT Workflow_ID) AS workflows, count(DISTINCT Assigned_Employee_ID) AS employees FROM engineered"

DELAY_DISTRIBUTION_SQL = _E + "SELECT Delay_Flag, count(*) AS rows FROM engineered GROUP BY Delay_Flag"

DEPARTMENT_UTILIZATION_SQL = _E + """, m AS (SELECT Department, avg(Employee_Workload) AS mean_workload FROM engineered GROUP BY Department)
SELECT Department, mean_workload, CASE WHEN (SELECT max(mean_workload) FROM m) = 0 THEN NULL
  ELSE mean_workload / (SELECT max(mean_workload) FROM m) END AS utilization FROM m"""

TASK_KPIS_SQL = _E + """, m AS (SELECT Department, avg(Employee_Workload) AS mean_workload FROM engineered GROUP BY Department),
u AS (SELECT avg(CASE WHEN mx = 0 THEN NULL ELSE mean_workload / mx END) AS proxy FROM m, (SELECT max(mean_workload) AS mx FROM m))
SELECT avg(Actual_Time_Minutes) AS average_cycle_time_minutes, avg(Calculated_Delay_Minutes) AS average_delay_minutes,
  avg(Task_Efficiency) AS average_task_efficiency, (SELECT proxy FROM u) AS average_department_utilization_proxy,
  sum(Cost_Per_Task) AS total_operational_cost, avg(Is_Delayed_Binary) AS percent_delayed_tasks FROM engineered"""

DEPARTMENT_SUMMARY_SQL = _E + """SELECT Department, count(*) AS task_count, avg(Is_Delayed_Binary) AS delay_rate,
  avg(Actual_Time_Minutes) AS average_actual_time, sum(Cost_Per_Task) AS total_cost, avg(Employee_Workload) AS average_workload
FROM engineered GROUP BY Department"""

DELAY_SHARE_SQL = _E + """SELECT 'On Time' AS status, 1 - avg(Is_Delayed_Binary) AS share FROM engineered
UNION ALL SELECT 'Delayed', avg(Is_Delayed_Binary) FROM engineered"""

ESTIMATED_VS_ACTUAL_MEAN_SQL = _E + """SELECT 'Estimated Time' AS metric, avg(Estimated_Time_Minutes) AS minutes FROM engineered
UNION ALL SELECT 'Actual Time', avg(Actual_Time_Minutes) FROM engineered"""


def _rate_by_sql(column: str) -> str:
    return _E + f"SELECT {column}, avg(Is_Delayed_Binary) AS delay_rate FROM engineered GROUP BY {column}"


DELAY_RATE_BY_DEPARTMENT_SQL = _rate_by_sql("Department")
DELAY_RATE_BY_PRIORITY_SQL = _rate_by_sql("Priority_Level")
DELAY_RATE_BY_TASK_TYPE_SQL = _rate_by_sql("Task_Type")

DELAY_RATE_BREAKDOWNS_SQL = _E + """SELECT 'Department' AS dimension, Department AS value, count(*) AS tasks, avg(Is_Delayed_Binary) AS delay_rate FROM engineered GROUP BY Department
UNION ALL SELECT 'Priority_Level', Priority_Level, count(*), avg(Is_Delayed_Binary) FROM engineered GROUP BY Priority_Level
UNION ALL SELECT 'Task_Type', Task_Type, count(*), avg(Is_Delayed_Binary) FROM engineered GROUP BY Task_Type
UNION ALL SELECT 'all', NULL, count(*), avg(Is_Delayed_Binary) FROM engineered"""

TOP_WORKLOAD_EMPLOYEES_SQL = _E + """SELECT CAST(row_number() OVER (ORDER BY average_workload DESC, Assigned_Employee_ID) AS INTEGER) AS rank, Assigned_Employee_ID, average_workload
FROM (SELECT Assigned_Employee_ID, avg(Employee_Workload) AS average_workload FROM engineered GROUP BY Assigned_Employee_ID)
QUALIFY rank <= 15"""

TOP_DELAYED_EMPLOYEES_SQL = _E + """SELECT CAST(row_number() OVER (ORDER BY delayed_tasks DESC, Assigned_Employee_ID) AS INTEGER) AS rank, Assigned_Employee_ID, delayed_tasks
FROM (SELECT Assigned_Employee_ID, count(*) AS delayed_tasks FROM engineered WHERE Is_Delayed_Binary = 1 GROUP BY Assigned_Employee_ID)
QUALIFY rank <= 10"""

COST_BY_DEPARTMENT_SQL = _E + "SELECT Department, sum(Cost_Per_Task) AS total_cost FROM engineered GROUP BY Department"

DELAY_RATE_BY_WORKLOAD_SQL = _E + "SELECT Employee_Workload, count(*) AS tasks, avg(Is_Delayed_Binary) AS delay_rate FROM engineered GROUP BY Employee_Workload"

ESTIMATED_VS_ACTUAL_POINTS_SQL = _E + """SELECT Estimated_Time_Minutes, Actual_Time_Minutes, count(*) AS points,
  (SELECT greatest(max(Estimated_Time_Minutes), max(Actual_Time_Minutes)) FROM engineered) AS diagonal_end
FROM engineered GROUP BY Estimated_Time_Minutes, Actual_Time_Minutes"""

DURATION_HISTOGRAM_SQL = _E + """, vals AS (SELECT coalesce(Task_Duration_From_Timestamps, Actual_Time_Minutes) AS v FROM engineered),
b0 AS (SELECT min(v) AS lo0, max(v) AS hi0 FROM vals),
b AS (SELECT CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo, CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi FROM b0),
edges AS (SELECT CAST(i AS INTEGER) AS bin, lo + i * (hi - lo) / 25.0 AS lower,
  CASE WHEN i = 24 THEN hi ELSE lo + (i + 1) * (hi - lo) / 25.0 END AS upper FROM b, range(25) t(i))
SELECT e.bin, e.lower, e.upper, count(v.v) AS tasks
FROM edges e LEFT JOIN vals v ON v.v >= e.lower AND (v.v < e.upper OR (e.bin = 24 AND v.v <= e.upper))
GROUP BY e.bin, e.lower, e.upper"""

ACTUAL_TIME_BOXPLOT_SQL = _E + ", " + box_statistics_sql("engineered", ["Department"], "Actual_Time_Minutes", "tasks")


def _missing_counts_sql() -> str:
    from workpulse.schema import ENGINEERED_COLUMNS

    parts = " UNION ALL ".join(f"SELECT '{c}' AS column_name, count(*) - count({c}) AS missing FROM engineered" for c in ENGINEERED_COLUMNS)
    return _E + parts


MISSING_COUNTS_SQL = _missing_counts_sql()


def _correlation_sql() -> str:
    cols = ENGINEERED_NUMERIC_COLUMNS
    parts = []
    for a in cols:
        for b in cols:
            x, y = f"CAST({a} AS DOUBLE)", f"CAST({b} AS DOUBLE)"
            cond = f"{x} IS NOT NULL AND {y} IS NOT NULL"
            parts.append(
                f"SELECT '{a}' AS row_column, '{b}' AS column_column, "
                f"CASE WHEN count(*) FILTER (WHERE {cond}) >= 2 AND var_pop({x}) FILTER (WHERE {cond}) > 0 AND var_pop({y}) FILTER (WHERE {cond}) > 0 "
                f"THEN {'1.0' if a == b else f'corr({x}, {y}) FILTER (WHERE {cond})'} END AS correlation FROM engineered"
            )
    return _E + " UNION ALL ".join(parts)


CORRELATION_MATRIX_SQL = _correlation_sql()
