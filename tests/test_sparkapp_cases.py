"""Spark application snapshots: the job, stage, task and job-group cases."""


from runscope.operators import sparkapp as sa
from runscope.sources.tables import read_table
from tests.rows import at, frame, spark_text

APP = {"workspace_id": 1, "cluster_id": "c1", "app_id": "app-1", "app_name": "etl"}


def poll(spark, jobs=(), stages=(), executors=(), rdds=(), seconds=20, app=APP):
    return {**app, "observed_at": at(seconds), "jobs": list(jobs), "stages": list(stages),
            "executors": list(executors), "rdds": list(rdds)}


def test_job_groups(spark):
    # Group texts of the three recognised forms and of junk.
    groups = ["spark_job_job-12345-run-67890-action-54321",
              "  spark_job_job-12345-run-67890-action-54321  ",
              "spark_job_dlt-67890-54321", "12345#67890#54321", "spark_job_unrecognized-format",
              "spark_job_job-abc-run-67890-action-1", "", None,
              "spark_job_job-99999999999999999999-run-1-action-1"]
    jobs = [{"jobId": i, "jobGroup": g} for i, g in enumerate(groups)]
    polls = frame(spark, "spark_app_polls", [poll(spark, jobs=jobs)])
    got = {r.job_id: r for r in sa.job_group_ids(polls).collect()}
    assert (got[0].workflow_job_id, got[0].task_run_id) == (12345, 67890)
    assert (got[1].workflow_job_id, got[1].task_run_id) == (12345, 67890)
    assert got[2].pipeline_id == "67890-54321" and got[2].workflow_job_id is None
    assert (got[3].pipeline_id, got[3].flow_id, got[3].update_id) == ("12345", "67890", "54321")
    for i in (4, 5, 6, 7, 8):
        r = got[i]
        assert (r.workflow_job_id, r.task_run_id, r.pipeline_id, r.update_id, r.flow_id) == (None,) * 5


def test_spark_job_window(spark):
    lo = at(0)
    jobs = [
        {"jobId": 120, "submissionTime": spark_text(-15), "completionTime": spark_text(-15), "status": "SUCCEEDED"},
        {"jobId": 121, "submissionTime": spark_text(-15), "status": "RUNNING"},
        {"jobId": 122, "submissionTime": spark_text(-15), "completionTime": spark_text(15), "status": "SUCCEEDED"},
        {"jobId": 123, "submissionTime": spark_text(15), "status": "RUNNING"},
        {"jobId": 124, "submissionTime": spark_text(15), "completionTime": spark_text(15), "status": "FAILED"},
        {"jobId": 125, "submissionTime": "garbage", "completionTime": spark_text(15), "status": "SUCCEEDED"},
        {"jobId": 126, "submissionTime": spark_text(-15), "completionTime": "2026-13-01T00:00:00.000GMT"},
    ]
    polls = frame(spark, "spark_app_polls", [poll(spark, jobs=jobs)])
    ev = sa.spark_job_events(polls, lo=lo)
    got = sorted((r.job_id, r.event) for r in ev.collect())
    assert got == [(122, "complete"), (123, "start"), (124, "complete"), (124, "start")]
    failed = ev.where("job_id = 124 and event = 'complete'").first()
    assert failed.status == "failed" and failed.duration == 0


def test_stage_and_task_window(spark):
    lo = at(0)

    def task(tid, launch, dur_s, status):
        return {"taskId": tid, "launchTime": launch, "duration": int(dur_s * 1000), "status": status}

    stages = [
        {"stageId": 1, "attemptId": 0, "status": "COMPLETE", "firstTaskLaunchedTime": spark_text(-15),
         "completionTime": spark_text(-15), "tasks": [task(1000, spark_text(5), 5, "RUNNING")]},
        {"stageId": 2, "attemptId": 0, "status": "ACTIVE", "firstTaskLaunchedTime": spark_text(-15),
         "tasks": [task(1001, spark_text(-15), 5, "SUCCESS"), task(1002, spark_text(-15), 10, "RUNNING")]},
        {"stageId": 3, "attemptId": 0, "status": "COMPLETE", "firstTaskLaunchedTime": spark_text(-15),
         "completionTime": spark_text(15), "tasks": [task(1003, spark_text(-15), 20, "FAILED")]},
        {"stageId": 4, "attemptId": 0, "status": "ACTIVE", "firstTaskLaunchedTime": spark_text(15),
         "tasks": [task(1004, spark_text(5), 10, "RUNNING")]},
        {"stageId": 5, "attemptId": 0, "status": "COMPLETE", "firstTaskLaunchedTime": spark_text(15),
         "completionTime": spark_text(15),
         "tasks": [task(1005, spark_text(5), 10, "SUCCESS"), task(1006, "", 10, "SUCCESS"),
                   task(1007, "not a time", 10, "SUCCESS")]},
        {"stageId": 6, "attemptId": 0, "status": "ACTIVE", "firstTaskLaunchedTime": ""},
        {"stageId": 7, "attemptId": 0, "status": "COMPLETE", "firstTaskLaunchedTime": "bad",
         "completionTime": spark_text(15)},
        {"stageId": 8, "attemptId": 0, "status": "COMPLETE", "firstTaskLaunchedTime": spark_text(-15),
         "completionTime": "bad"},
        {"stageId": 9, "attemptId": 0, "status": "ACTIVE", "firstTaskLaunchedTime": spark_text(15)},
        {"stageId": 10, "attemptId": 0, "status": "COMPLETE", "firstTaskLaunchedTime": spark_text(15),
         "completionTime": spark_text(-15)},
        {"stageId": 11, "attemptId": 0, "status": "SKIPPED"},
        {"stageId": 12, "attemptId": 0, "status": "skipped"},
    ]
    jobs = [{"jobId": 1, "submissionTime": spark_text(1), "completionTime": spark_text(16),
             "stageIds": [5, 11], "status": "SUCCEEDED"},
            {"jobId": 2, "submissionTime": spark_text(1), "stageIds": [12], "status": "RUNNING"}]
    polls = frame(spark, "spark_app_polls", [poll(spark, jobs=jobs, stages=stages)])
    st = sorted((r.stage_id, r.event) for r in sa.spark_stage_events(polls, lo=lo).collect())
    assert st == [(3, "complete"), (4, "start"), (5, "complete"), (5, "start"), (9, "start")]
    tk = sorted((r.task_id, r.event) for r in sa.spark_task_events(polls, lo=lo).collect())
    assert tk == [(1003, "complete"), (1004, "start"), (1005, "complete"), (1005, "start")]
    jobs_ev = sa.spark_job_events(polls, lo=lo)
    sk = sa.skipped_stages(polls, jobs_ev).collect()
    assert [(r.stage_id, r.event, r.status) for r in sk] == [(11, "complete", "skipped")]
    assert sk[0].event_time == at(16)


def test_earliest_poll_supplies_values(spark):
    # Two polls show the same start; the first one's status is kept.
    j1 = {"jobId": 7, "submissionTime": spark_text(1), "status": "RUNNING", "numTasks": 4}
    j2 = {"jobId": 7, "submissionTime": spark_text(1), "completionTime": spark_text(9),
          "status": "SUCCEEDED", "numTasks": 4}
    polls = frame(spark, "spark_app_polls", [poll(spark, jobs=[j2], seconds=30), poll(spark, jobs=[j1], seconds=5)])
    ev = {r.event: r for r in sa.spark_job_events(polls).collect()}
    assert ev["start"].status == "running"
    assert ev["complete"].status == "succeeded" and ev["complete"].duration == 8000


def test_counter_deltas_treat_a_fall_as_restart(spark):
    polls = frame(spark, "spark_app_polls", [
        poll(spark, executors=[{"id": "1", "totalTasks": v}], seconds=s)
        for s, v in ((1, 500), (2, 5500), (3, 5500), (4, 20500), (5, 300))])
    d = sa.executor_counter_deltas(sa.executor_samples(polls)).orderBy("observed_at")
    assert [r.task_count_delta for r in d.collect()] == [500, 5000, 0, 15000, 300]
    one_second = sa.executor_counter_deltas(sa.executor_samples(polls), chunk_seconds=1)
    assert [r.task_count_delta for r in one_second.orderBy("observed_at").collect()] == [500, 5000, 0, 15000, 300]


def test_counter_deltas_do_not_depend_on_the_chunk_width(spark, sf001):
    polls = read_table(spark, sf001, "spark_app_polls")
    samples = sa.executor_counter_samples(polls)
    full = sa.executor_samples(polls).select(*samples.columns)
    assert samples.exceptAll(full).count() == 0 and full.exceptAll(samples).count() == 0
    whole = sa.executor_counter_deltas(samples, chunk_seconds=10**9)
    assert whole.count() == samples.count()
    for width in (1, 60, 3600):
        cut = sa.executor_counter_deltas(samples, chunk_seconds=width)
        assert cut.exceptAll(whole).count() == 0 and whole.exceptAll(cut).count() == 0


def test_attribution_prefers_latest_submission(spark):
    jobs = [{"jobId": 1, "submissionTime": spark_text(1), "stageIds": [3],
             "jobGroup": "a_b_job-11-run-21-action-1"},
            {"jobId": 2, "submissionTime": spark_text(5), "stageIds": [3],
             "jobGroup": "a_b_job-12-run-22-action-1"},
            {"jobId": 3, "submissionTime": spark_text(9), "stageIds": [3], "jobGroup": "junk"}]
    polls = frame(spark, "spark_app_polls", [poll(spark, jobs=jobs)])
    rows = sa.attribute_stages(polls).collect()
    assert [(r.stage_id, r.job_id, r.workflow_job_id, r.task_run_id) for r in rows] == [(3, 2, 12, 22)]


def test_rdd_partitions_join_executors(spark):
    rdds = [{"id": 1, "name": "r", "partitions": [{"blockName": "b0", "executors": ["1", "2"]},
                                                   {"blockName": "b1", "executors": []},
                                                   {"blockName": "b2"}],
             "dataDistribution": [{"memoryUsed": 5}, {"memoryUsed": None}]}]
    polls = frame(spark, "spark_app_polls", [poll(spark, rdds=rdds)])
    parts = {r.block_name: r.executor_ids for r in sa.rdd_partition_samples(polls).collect()}
    assert parts == {"b0": "1,2", "b1": "", "b2": ""}
    dist = sorted((r.distribution_index, r.memory_used_bytes) for r in sa.rdd_distribution_samples(polls).collect())
    assert dist == [(0, 5), (1, 0)]
    counts = sa.active_resource_counts(polls).first()
    assert (counts.active_executors, counts.rdd_partitions) == (0, 3)


def brute_force_restarts(rows):
    """Restarts counted one executor at a time in plain Python."""
    by_key = {}
    for r in rows:
        by_key.setdefault((r[0], r[1]), []).append(r)
    out = {}
    for key, samples in by_key.items():
        samples.sort(key=lambda r: (r[2], *r[3:]))
        falls = [b[2] for a, b in zip(samples, samples[1:]) if any(y < x for x, y in zip(a[3:], b[3:]))]
        out[key] = (len(samples), len(falls), max(falls) if falls else None)
    return out


def test_executor_restarts_match_brute_force(spark):
    from datetime import datetime, timedelta
    base = datetime(2024, 5, 1, 12, 0, 0)
    n = len(sa.COUNTERS)

    def row(app, ex, seconds, *values):
        vals = list(values) + [0] * (n - len(values))
        return (app, ex, base + timedelta(seconds=seconds), *vals)

    rows = [
        row("app-1", "1", 0, 5, 1), row("app-1", "1", 30, 9, 1), row("app-1", "1", 60, 2, 0),
        row("app-1", "1", 60, 2, 0), row("app-1", "1", 90, 4, 3), row("app-1", "1", 3700, 1, 3),
        row("app-1", "1", 7300, 1, 3), row("app-1", "1", 7330, 0, 0, 0, 0, 0, 0, 0, 5),
        row("app-1", "2", 10, 3), row("app-1", "2", 10, 7),
        row("app-2", "1", 20, 4),
        row("app-2", "driver", 0, 0, 0, 9), row("app-2", "driver", 4000, 0, 0, 8),
    ]
    schema = ", ".join(["app_id string", "executor_id string", "observed_at timestamp"]
                       + [f"{c} bigint" for c in sa.COUNTERS])
    samples = spark.createDataFrame(rows, schema)
    want = brute_force_restarts(rows)
    for width in (1, 3600, 10**9):
        got = {(r.app_id, r.executor_id): (r.sample_count, r.restart_count, r.last_restart_at)
               for r in sa.executor_restarts(samples, chunk_seconds=width).collect()}
        assert got == want
    assert want[("app-1", "1")][1] == 3
