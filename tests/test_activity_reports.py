"""Reports on Spark stages, pipeline flows and job runs, over small built events."""

from runscope.operators import pipelines, runs, sparkapp
from tests.rows import at, frame


def test_task_counts_of_each_stage_attempt(spark):
    events = spark.createDataFrame([
        ("a", "app", at(0), 1, 0, "start", at(1), 9, 0, 0, 0), ("a", "app", at(0), 1, 0, "complete", at(2), 9, 7, 2, 0),
        ("a", "app", at(3), 1, 1, "complete", at(4), 2, 2, 0, 0)],
        "app_id string, app_name string, submission_time timestamp, stage_id long, attempt_id long, event string, event_time timestamp,"
        "task_count long, completed_task_count long, failed_task_count long, killed_task_count long")
    got = sorted(tuple(r) for r in sparkapp.spark_child_counts(events, by_stage=True).collect())
    assert got == [("app", at(0), 1, 0, 9, 7, 2, 0), ("app", at(3), 1, 1, 2, 2, 0, 0)]


def test_flows_completed_last_come_first(spark):
    events = spark.createDataFrame(
        [(1, "p", "P", "update1", flow, event, "COMPLETED", at(s), 10) for flow, event, s in
         (("x", "complete", 5), ("y", "complete", 9), ("w", "complete", 9), ("z", "start", 20))],
        "workspace_id long, pipeline_id string, pipeline_name string, update_id string, flow_name string, event string, status string,"
        "completion_time timestamp, duration long")
    spaces = frame(spark, "workspaces", [{"workspace_id": 1, "url": "https://ws.example.com"}])
    top = pipelines.recent_update_activity(events, spaces, k=2, by_flow=True).collect()
    assert {(r.flow_name, r.short_update_id, r.link) for r in top} == {
        (f, "update", "https://ws.example.com/pipelines/p/updates/update1") for f in "wy"}


def run_events(spark):
    return spark.createDataFrame([
        (1, 7, 70, "n", "complete", at(0), 4000, 1000, "t", "TERMINATED", "SUCCESS"), (1, 7, 71, "n", "complete", at(60), 2000, None, "t", "TERMINATED", "SUCCESS"),
        (1, 7, 72, "n", "complete", at(86400), None, 3000, "t", "TERMINATED", None), (1, 7, 73, "n", "start", at(0), 9000, None, "t", "RUNNING", None),
        (1, 8, 80, None, "complete", at(0), 4000, None, None, "TERMINATED", "SUCCESS")],
        "workspace_id long, job_id long, run_id long, run_name string, event string, event_time timestamp, duration long, queue_duration long,"
        "task_name string, state string, termination_code string")


def test_run_and_task_durations_per_day(spark):
    day, after = at(-43200), at(43200)
    assert sorted(map(tuple, runs.run_duration_stats(run_events(spark)).collect()), key=repr) == sorted(
        [(day, "n", 2, 3.0), (day, None, 1, 4.0), (after, "n", 1, None)], key=repr)
    assert sorted(map(tuple, runs.task_duration_stats(run_events(spark)).collect()), key=repr) == sorted(
        [(day, "n", "t", 2, 3.0, 1.0), (day, None, None, 1, 4.0, None), (after, "n", "t", 1, None, 3.0)], key=repr)


def test_slowest_runs_break_ties_by_run(spark):
    assert [r.run_id for r in runs.slowest_job_runs(run_events(spark), 2).collect()] == [70, 80]
    assert [r.run_id for r in runs.slowest_job_runs(run_events(spark)).collect()] == [70, 80, 71]
