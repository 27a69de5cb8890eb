"""Workflow run snapshots: durations, window edges and repeated polls."""

from runscope.operators import runs
from tests.rows import at, frame, ms


def run(observed, state, start, end=0, tasks=None, cluster=None, **kw):
    return {"observed_at": at(observed), "workspace_id": 1, "job_id": 5, "run_id": 50,
            "original_attempt_run_id": 50, "run_name": "nightly", "attempt_number": 0,
            "start_time": start, "end_time": end, "status": {"state": state},
            "cluster_instance": {"cluster_id": cluster} if cluster else None,
            "tasks": tasks or [], **kw}


def test_single_task_duration_is_the_phase_sum(spark):
    snaps = frame(spark, "job_runs", [run(10, "TERMINATED", ms(0), ms(5), tasks=[{"run_id": 1}],
                                          queue_duration=1000, setup_duration=500,
                                          execution_duration=1000, cleanup_duration=300)])
    done = runs.job_run_events(snaps).where("event = 'complete'").first()
    assert (done.duration, done.queue_duration, done.setup_duration) == (1800, 1000, 500)


def test_multi_task_duration_is_the_run_duration(spark):
    snaps = frame(spark, "job_runs", [run(10, "TERMINATED", ms(0), ms(5), tasks=[{"run_id": 1}, {"run_id": 2}],
                                          queue_duration=250, run_duration=3500, setup_duration=0)])
    done = runs.job_run_events(snaps).where("event = 'complete'").first()
    assert (done.duration, done.queue_duration, done.setup_duration, done.execution_duration) == (3500, 250, None, None)


def test_repeated_polls_give_one_start_and_one_complete_per_end(spark):
    snaps = frame(spark, "job_runs", [
        run(1, "RUNNING", ms(0)),
        run(2, "TERMINATED", ms(0), ms(100), cluster="c"),
        run(3, "TERMINATED", ms(0), ms(100), cluster="c"),
        run(4, "TERMINATED", ms(0), ms(300), cluster="c")])
    ev = sorted((r.event, r.event_time, r.cluster_id, r.state) for r in runs.job_run_events(snaps).collect())
    assert ev == [("complete", at(100), "c", "TERMINATED"), ("complete", at(300), "c", "TERMINATED"),
                  ("start", at(0), None, None)]


def test_window_is_half_open_and_skips_runs_ended_before_it(spark):
    snaps = frame(spark, "job_runs", [
        run(1, "TERMINATED", ms(-50), ms(-20)),
        {**run(2, "TERMINATED", ms(10), ms(60)), "run_id": 51, "original_attempt_run_id": 50}])
    ev = runs.job_run_events(snaps, lo=at(0), hi=at(60)).collect()
    assert [(r.run_id, r.event, r.is_retry) for r in ev] == [(51, "start", True)]


def test_blocked_task_without_start_gives_nothing(spark):
    snaps = frame(spark, "job_runs", [run(1, "RUNNING", ms(0), tasks=[
        {"run_id": 7, "task_key": "t", "start_time": 0, "status": {"state": "BLOCKED"}}])])
    assert runs.task_run_events(snaps).count() == 0


def test_task_cluster_falls_back_to_the_run(spark):
    snaps = frame(spark, "job_runs", [run(1, "RUNNING", ms(0), cluster="run-c", tasks=[
        {"run_id": 7, "task_key": "a", "start_time": ms(1), "attempt_number": 1, "status": {"state": "RUNNING"}},
        {"run_id": 8, "task_key": "b", "start_time": ms(1), "status": {"state": "RUNNING"},
         "cluster_instance": {"cluster_id": "task-c"}}])])
    got = {r.task_run_id: (r.cluster_id, r.is_retry) for r in runs.task_run_events(snaps).collect()}
    assert got == {7: ("run-c", True), 8: ("task-c", False)}


def test_summary_counts_distinct_runs_and_keeps_idle_polls(spark):
    snaps = frame(spark, "job_runs", [
        run(1, "RUNNING", ms(0), tasks=[{"run_id": 7, "status": {"state": "BLOCKED"}}]),
        run(1, "RUNNING", ms(0), tasks=[{"run_id": 7, "status": {"state": "BLOCKED"}}]),
        run(2, "TERMINATED", ms(0), ms(1))])
    rows = {r.observed_at: r for r in runs.job_run_summary(snaps).collect()}
    assert rows[at(1)].running_job_run_count == 1 and rows[at(1)].blocked_task_run_count == 1
    assert sum(v for k, v in rows[at(2)].asDict().items() if k.endswith("_count")) == 0


def test_current_counts_take_each_workspace_latest_poll(spark):
    snaps = frame(spark, "job_runs", [
        run(10, "RUNNING", ms(0), tasks=[{"run_id": 1, "status": {"state": "RUNNING"}}]),
        run(20, "PENDING", ms(0), tasks=[{"run_id": 1, "status": {"state": "BLOCKED"}}]),
        {**run(15, "QUEUED", ms(0)), "workspace_id": 2, "run_id": 60}])
    current = runs.current_run_counts(runs.job_run_summary(snaps))
    assert current.columns[:4] == ["workspace_id", "observed_at", "running_job_run_count",
                                   "pending_job_run_count"]
    assert current.columns[8:10] == ["running_task_run_count", "pending_task_run_count"]
    rows = {r.workspace_id: r for r in current.collect()}
    assert (rows[1].observed_at, rows[1].pending_job_run_count, rows[1].running_job_run_count,
            rows[1].blocked_task_run_count, rows[1].running_task_run_count) == (at(20), 1, 0, 1, 0)
    assert (rows[2].queued_job_run_count, rows[2].running_job_run_count) == (1, 0)
