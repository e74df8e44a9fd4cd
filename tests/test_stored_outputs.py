"""Tables and models that jobs store: read back, merged again, and missing."""

import pytest

from workpulse.operators import models
from workpulse.plans import cleaning_jobs, dataset, model_jobs, planning_jobs
from workpulse.schema import TASK_COLUMNS
from workpulse.sources.sinks import read_version, write_version


@pytest.fixture(scope="module")
def small_dir(data_root):
    return f"{data_root}/sf0.001"


def task_rows(spark, rows, time_column):
    """Clean tasks made up of an ID, a department and the time they were stored."""
    frame = spark.createDataFrame(rows, f"Task_ID string, Department string, {time_column} timestamp_ntz")
    return frame.selectExpr(*(c if c in ("Task_ID", "Department") else f"cast(null as string) {c}" for c in TASK_COLUMNS), time_column)


def test_an_unfinished_version_leaves_the_old_table(spark, workdir):
    path = f"{workdir}/versioned"
    with pytest.raises(FileNotFoundError):
        read_version(spark, path)
    write_version(spark.range(3), path)
    failing = spark.range(5).selectExpr("if(id = 4, raise_error('lost'), id) id")
    with pytest.raises(Exception, match="lost"):
        write_version(failing, path)
    assert read_version(spark, path).count() == 3
    assert write_version(read_version(spark, path).selectExpr("id + 1 id"), path).agg({"id": "sum"}).first()[0] == 6


def test_reports_are_stored(spark, small_dir):
    root = dataset.output_root(spark, small_dir)
    rejected = cleaning_jobs.unparseable_values(spark, small_dir)
    assert rejected.count() == spark.read.parquet(f"{root}/rejected_values").count() > 0
    for _ in range(2):
        planning_jobs.compare_plan_metrics(spark, small_dir)
    assert spark.read.parquet(f"{root}/reports/plan_comparison").count() == 6


def test_reports_follow_a_growing_history(spark, small_dir, workdir):
    log = dataset.read(spark, small_dir, "task_log").limit(200)
    for copies in (1, 2):
        # A later export of the same tasks: other rows in every report.
        log.selectExpr("* except (source_file)", f"'export {copies}' source_file").write.mode("append").parquet(f"{workdir}/task_log.parquet")
        before = dataset.engineered_history(spark, workdir).count()
        assert before == copies * log.drop("source_file").distinct().count()


def test_missing_model_is_an_error(spark, small_dir, workdir):
    with pytest.raises(FileNotFoundError, match="train_delay_models"):
        model_jobs.score_tasks(spark, workdir, dataset.read(spark, small_dir, "new_tasks"))


def test_reloaded_model_gives_equal_scores(spark, small_dir, workdir):
    train = models.model_frame(dataset.engineered_history(spark, small_dir))
    estimator = models.candidate_classifiers(train.count(), False)["logistic_regression"]
    model = models.fit_candidate("logistic_regression", estimator, models.feature_statistics(train).collect(), train)
    model_jobs.save_model(spark, model, {"model_name": "logistic_regression"}, workdir)
    tasks = dataset.read(spark, small_dir, "new_tasks")
    fresh = models.delay_probability(model, model_jobs.with_start_features(tasks)).select("Task_ID", "delay_probability")
    loaded = model_jobs.score_tasks(spark, workdir, tasks).select("Task_ID", "delay_probability")
    assert sorted(fresh.collect()) == sorted(loaded.collect())
