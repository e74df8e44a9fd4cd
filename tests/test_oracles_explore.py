"""Cleaning and exploration queries agree with their reference SQL."""

import pytest

from tests.oracle import assert_same_rows
from workpulse.operators import cleaning, explore
from workpulse.operators.features import ENGINEERED_TASKS_SQL
from workpulse.plans import cleaning_jobs, explore_jobs

CASES = [
    (cleaning_jobs.drop_duplicate_rows, cleaning.DEDUPLICATED_TASKS_SQL),
    (cleaning_jobs.column_medians, cleaning.COLUMN_MEDIANS_SQL),
    (cleaning_jobs.normalize_delay_flag, cleaning.DELAY_FLAG_SPELLINGS_SQL),
    (cleaning_jobs.parse_task_times, cleaning.TIME_SPELLINGS_SQL),
    (cleaning_jobs.clean_tasks, cleaning.CLEAN_TASKS_SQL),
    (cleaning_jobs.derive_task_features, ENGINEERED_TASKS_SQL),
    (cleaning_jobs.unparseable_values, cleaning.UNPARSEABLE_VALUES_SQL),
    (explore_jobs.dataset_summary, explore.DATASET_SUMMARY_SQL),
    (explore_jobs.missing_counts, explore.MISSING_COUNTS_SQL),
    (explore_jobs.delay_distribution, explore.DELAY_DISTRIBUTION_SQL),
    (explore_jobs.task_kpis, explore.TASK_KPIS_SQL),
    (explore_jobs.department_utilization, explore.DEPARTMENT_UTILIZATION_SQL),
    (explore_jobs.department_summary, explore.DEPARTMENT_SUMMARY_SQL),
    (explore_jobs.correlation_matrix, explore.CORRELATION_MATRIX_SQL),
    (explore_jobs.delay_share, explore.DELAY_SHARE_SQL),
    (explore_jobs.estimated_vs_actual_mean, explore.ESTIMATED_VS_ACTUAL_MEAN_SQL),
    (explore_jobs.delay_rate_by_department, explore.DELAY_RATE_BY_DEPARTMENT_SQL),
    (explore_jobs.delay_rate_by_priority, explore.DELAY_RATE_BY_PRIORITY_SQL),
    (explore_jobs.delay_rate_by_task_type, explore.DELAY_RATE_BY_TASK_TYPE_SQL),
    (explore_jobs.delay_rate_breakdowns, explore.DELAY_RATE_BREAKDOWNS_SQL),
    (explore_jobs.top_workload_employees, explore.TOP_WORKLOAD_EMPLOYEES_SQL),
    (explore_jobs.top_delayed_employees, explore.TOP_DELAYED_EMPLOYEES_SQL),
    (explore_jobs.cost_by_department, explore.COST_BY_DEPARTMENT_SQL),
    (explore_jobs.delay_rate_by_workload, explore.DELAY_RATE_BY_WORKLOAD_SQL),
    (explore_jobs.estimated_vs_actual_points, explore.ESTIMATED_VS_ACTUAL_POINTS_SQL),
    (explore_jobs.duration_histogram, explore.DURATION_HISTOGRAM_SQL),
    (explore_jobs.actual_time_boxplot, explore.ACTUAL_TIME_BOXPLOT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf_dir, job, sql):
    assert_same_rows(job(spark, sf_dir), sf_dir, sql)


@pytest.mark.parametrize("job,sql", CASES[:7], ids=[c[0].__name__ for c in CASES[:7]])
def test_matches_reference_sql_on_odd_rows(spark, data_root, job, sql):
    import os

    odd = os.path.join(data_root, "odd")
    assert_same_rows(job(spark, odd), odd, sql)
