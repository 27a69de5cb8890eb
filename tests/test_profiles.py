"""Stage skew, task-run profiles, error groups and the stored telemetry."""

import statistics

from pyspark.sql import functions as F

from runscope.operators import logs
from runscope.operators.percentiles import exact_percentiles
from runscope.operators.spark_profile import stage_skew, task_run_profile
from runscope.plans import telemetry
from tests.rows import at


def test_medians_equal_sorting(spark):
    values = {"a": [5], "b": [1, 2], "c": [7, 7, 7, 1, 10**12], "d": [-5, 0, 3, 4], "e": list(range(0, 3000, 7)), "f": [None]}
    rows = spark.createDataFrame([(k, v) for k, vs in values.items() for v in vs], "k string, v long")
    assert dict(exact_percentiles(rows, "k", "v").collect()) == {k: statistics.median(v) for k, v in values.items() if k != "f"}


def test_a_slow_task_shows_as_skew(spark):
    tasks = [("app", 1, 0, "complete", "success", i, str(i % 2), d, d * 10, 0, 0) for i, d in enumerate([100, 100, 300, 900, 900])]
    tasks += [("app", 1, 0, "complete", "failed", 9, "9", 9999, 0, 0, 0), ("app", 2, 0, "complete", "success", 7, "1", 0, 0, 0, 0)]
    events = spark.createDataFrame(tasks, "app_id string, stage_id long, stage_attempt_id long, event string, status string, task_id long, "
                                   "executor_id string, duration long, input_read_bytes long, shuffle_read_remote_read_bytes long, "
                                   "shuffle_read_local_read_bytes long")
    got = sorted(tuple(r) for r in stage_skew(events).collect())
    assert got == [("app", 1, 0, 5, 300.0, 900, 3.0, 3000.0, 9000, 3.0, 3, "1"), ("app", 2, 0, 1, 0.0, 0, None, 0.0, 0, None, 7, "1")]


def test_spark_work_is_added_to_its_task_run(spark):
    make = spark.createDataFrame
    runs = make([(1, 10, "complete", at(5), 3, 4, "load", at(5), "SUCCESS", 50), (1, 10, "start", at(0), 3, 4, "load", None, None, None),
                 (1, 11, "complete", at(6), 3, 4, "idle", at(6), "SUCCESS", 5)],
                "workspace_id long, task_run_id long, event string, event_time timestamp, job_id long, run_id long, task_name string, "
                "end_time timestamp, termination_code string, duration long")
    jobs = make([(1, "a", 0, "complete", "failed"), (1, "a", 1, "complete", "succeeded"), (1, "a", 2, "start", "running")],
                "workspace_id long, app_id string, job_id long, event string, status string")
    job_ids = make([("a", 0, 10), ("a", 1, 10), ("a", 2, 10)], "app_id string, job_id long, task_run_id long")
    stages = make([(1, "a", 5, "complete", 200, 50, 1, 2, 3), (1, "a", 6, "complete", 200, 50, 1, 2, 3)],
                  "workspace_id long, app_id string, stage_id long, event string, executor_run_duration long, gc_duration long, "
                  "input_bytes long, shuffle_read_bytes long, disk_spilled_bytes long")
    stage_ids = make([("a", 5, 10), ("a", 6, None)], "app_id string, stage_id long, task_run_id long")
    got = {r.task_run_id: tuple(r)[8:] for r in task_run_profile(runs, jobs, job_ids, stages, stage_ids).collect()}
    assert got == {10: (2, 1, 1, 200, 50, 25.0, 1, 2, 3), 11: (0, 0, 0, 0, 0, None, 0, 0, 0)}


def test_errors_group_by_pattern(spark):
    log4j = "/logs/driver/logs/log4j-active.log"
    lines = [("h1", log4j, 1, "driver-log4j", at(1), "WARN", "took 15 ms", "c"), ("h1", log4j, 1, "driver-log4j", at(1), "WARN", "took 15 ms", "c"),
             ("h2", log4j, 1, "driver-log4j", at(3), "Warn", "took 7 ms", "c"), ("h2", log4j, 2, "driver-log4j", at(3), "INFO", "took 7 ms", "c")]
    parsed = spark.createDataFrame(lines, "hostname string, file_path string, line_no long, log_type string, log_time timestamp, level string, "
                                   "message string, cluster_id string")
    assert [tuple(r) for r in logs.log_error_groups(parsed).collect()] == [("c", "driver-log4j", "WARN", "took # ms", 2, 2, at(1), at(3))]
