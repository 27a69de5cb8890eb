"""Workflow runs: polled run snapshots become run and task-run lifecycle events.

Times in the snapshots are epoch milliseconds, 0 when unset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runscope.functions.times import ms_time
from runscope.operators.lifecycle import event_columns, first_sighting, in_window, transitions
from runscope.operators.joins import bounded_broadcast

ACTIVE_STATES = ("BLOCKED", "WAITING", "PENDING", "QUEUED", "RUNNING", "TERMINATING")


def read_job_runs(runs: DataFrame, since=None) -> DataFrame:
    """Snapshots of runs that started at or after ``since`` (the look-back)."""
    if since is None:
        return runs
    return runs.where(F.col("start_time") >= F.unix_millis(F.lit(since).cast("timestamp")))


def _terminated_before(state, end_ms, lo) -> F.Column:
    if lo is None:
        return F.lit(False)
    return F.coalesce((state == "TERMINATED") & (ms_time(end_ms) < F.lit(lo).cast("timestamp")), F.lit(False))


def job_run_events(runs: DataFrame, lo=None, hi=None, columns=None) -> DataFrame:
    """Run start and complete events, each transition once, window [lo, hi); all columns, or those given."""
    state = F.col("status.state")
    r = runs.where(~_terminated_before(state, F.col("end_time"), lo))
    start_t = ms_time("start_time")
    end_t = F.when(state == "TERMINATED", ms_time("end_time"))
    keep = ["workspace_id", "job_id", "run_id", "run_name", "run_type", "trigger",
            F.col("attempt_number").alias("attempt"),
            (F.col("original_attempt_run_id") != F.col("run_id")).alias("is_retry"),
            state.alias("state"), start_t.alias("start_time"), ms_time("end_time").alias("_end"),
            F.col("status.termination_details.code").alias("_code"),
            F.col("status.termination_details.type").alias("_type"),
            "queue_duration", "setup_duration", "execution_duration", "cleanup_duration",
            "run_duration", (F.size("tasks") > 1).alias("_multi"),
            F.col("cluster_instance.cluster_id").alias("cluster_id"), "observed_at"]
    ev = transitions(r, [("start", F.when(in_window(start_t, lo, hi), start_t)),
                         ("complete", F.when(in_window(end_t, lo, hi), end_t))], keep)
    done = F.col("event") == "complete"
    single = done & ~F.col("_multi")
    ev = ev.select(
        "workspace_id", "job_id", "run_id", "event", "event_time", "run_name", "run_type", "trigger",
        "attempt", "is_retry", F.when(done, F.col("state")).alias("state"), "start_time",
        F.when(done, F.col("_end")).alias("end_time"),
        F.when(done, F.col("_code")).alias("termination_code"),
        F.when(done, F.col("_type")).alias("termination_type"),
        F.when(done, F.col("queue_duration")).alias("queue_duration"),
        F.when(single, F.col("setup_duration")).alias("setup_duration"),
        F.when(single, F.col("execution_duration")).alias("execution_duration"),
        F.when(single, F.col("cleanup_duration")).alias("cleanup_duration"),
        F.when(done, F.when(F.col("_multi"), F.col("run_duration")).otherwise(
            F.col("setup_duration") + F.col("execution_duration") + F.col("cleanup_duration")))
        .alias("duration"),
        "cluster_id", "observed_at")
    return first_sighting(ev, ["workspace_id", "run_id", "event", "event_time"], columns=columns)


def task_run_events(runs: DataFrame, lo=None, hi=None, with_observed_at: bool = False, columns=None) -> DataFrame:
    """Task-run start and complete events, each transition once, window [lo, hi); all columns, or those given."""
    r = runs.where(~_terminated_before(F.col("status.state"), F.col("end_time"), lo)).select(
        "workspace_id", "job_id", "run_id", "run_name", "observed_at",
        F.col("cluster_instance.cluster_id").alias("_run_cluster"), F.explode("tasks").alias("t"))
    state = F.col("t.status.state")
    start_t = ms_time("t.start_time")
    end_t = F.when(state == "TERMINATED", ms_time("t.end_time"))
    keep = ["workspace_id", "job_id", "run_id", F.col("t.run_id").alias("task_run_id"),
            F.col("t.task_key").alias("task_name"), "run_name",
            F.col("t.attempt_number").alias("attempt"),
            (F.coalesce(F.col("t.attempt_number"), F.lit(0)) > 0).alias("is_retry"), state.alias("state"),
            start_t.alias("start_time"), ms_time("t.end_time").alias("_end"),
            F.col("t.status.termination_details.code").alias("_code"),
            F.col("t.queue_duration").alias("_queue"),
            (F.col("t.setup_duration") + F.col("t.execution_duration")
             + F.col("t.cleanup_duration")).alias("_duration"),
            F.coalesce(F.col("t.cluster_instance.cluster_id"), F.col("_run_cluster")).alias("cluster_id"),
            "observed_at"]
    ev = transitions(r, [("start", F.when(in_window(start_t, lo, hi), start_t)),
                         ("complete", F.when(in_window(end_t, lo, hi), end_t))], keep)
    done = F.col("event") == "complete"
    ev = ev.select(
        "workspace_id", "job_id", "run_id", "task_run_id", "task_name", "event", "event_time",
        "run_name", "attempt", "is_retry", "state", "start_time",
        F.when(done, F.col("_end")).alias("end_time"),
        F.when(done, F.col("_code")).alias("termination_code"),
        F.when(done, F.col("_queue")).alias("queue_duration"),
        F.when(done, F.col("_duration")).alias("duration"), "cluster_id", "observed_at")
    return first_sighting(ev, ["workspace_id", "task_run_id", "event", "event_time"],
                          columns=event_columns(ev, columns, with_observed_at))


def job_run_summary(runs: DataFrame) -> DataFrame:
    """Per poll (workspace, observed_at): distinct runs and task runs in each active state.

    Both counts come from one pass: run rows and exploded task rows are
    stacked, de-duplicated on (poll, kind, id, state) and counted by state.
    """
    polls = runs.select("workspace_id", "observed_at").distinct()
    run_rows = runs.select("workspace_id", "observed_at", F.lit("job").alias("kind"),
                           F.col("run_id").alias("id"), F.col("status.state").alias("state"))
    task_rows = runs.select("workspace_id", "observed_at", F.explode("tasks").alias("t")).select(
        "workspace_id", "observed_at", F.lit("task").alias("kind"), F.col("t.run_id").alias("id"),
        F.col("t.status.state").alias("state"))
    rows = run_rows.unionByName(task_rows).where(F.col("state").isin(*ACTIVE_STATES)) \
        .dropDuplicates(["workspace_id", "observed_at", "kind", "id", "state"])
    counts = []
    for s in ACTIVE_STATES:
        for kind, label in (("job", "job_run"), ("task", "task_run")):
            counts.append(F.count_if((F.col("kind") == kind) & (F.col("state") == s))
                          .alias(f"{s.lower()}_{label}_count"))
    agg = rows.groupBy("workspace_id", "observed_at").agg(*counts)
    names = [f"{s.lower()}_{label}_count" for label in ("job_run", "task_run") for s in ACTIVE_STATES]
    out = polls.join(agg, ["workspace_id", "observed_at"], "left").fillna(0, names)
    return out.select("workspace_id", "observed_at", *names)


# Column order of the current counts: the states as they are usually read, busiest first.
CURRENT_COUNT_STATES = ("RUNNING", "PENDING", "QUEUED", "BLOCKED", "WAITING", "TERMINATING")


def current_run_counts(summary: DataFrame) -> DataFrame:
    """The latest poll's counts of each workspace, runs then task runs."""
    values = [c for c in summary.columns if c != "workspace_id"]
    names = [f"{s.lower()}_{label}_count" for label in ("job_run", "task_run") for s in CURRENT_COUNT_STATES]
    return summary.groupBy("workspace_id").agg(
        F.max_by(F.struct(*values), "observed_at").alias("_v")).select(
        "workspace_id", "_v.observed_at", *[f"_v.{n}" for n in names])


def in_flight(events: DataFrame, key: list[str], start_cols: list[str],
              time_col: str = "event_time") -> DataFrame:
    """Entities with a start event and no complete event; columns from the start row."""
    g = events.groupBy(*key).agg(
        F.count_if(F.col("event") == "complete").alias("_done"),
        F.min_by(F.struct(*start_cols), F.when(F.col("event") == "start", F.col(time_col)))
        .alias("_s"),
        F.count_if(F.col("event") == "start").alias("_started"))
    return g.where((F.col("_started") > 0) & (F.col("_done") == 0)).select(*key, "_s.*")


def in_flight_job_runs(run_events: DataFrame) -> DataFrame:
    ev = run_events.withColumn("start_time", F.col("event_time"))
    return in_flight(ev, ["workspace_id", "run_id"], ["job_id", "run_name", "start_time"]).select(
        "workspace_id", "job_id", "run_id", "run_name", "start_time")


def with_cluster(events: DataFrame, resources: DataFrame, include_identity: bool = False) -> DataFrame:
    """Left lookup of cluster name, source and pool (and, optionally, creator and single user)."""
    cols = [F.col("resource_id").alias("_cid"), F.col("name").alias("cluster_name"),
            F.col("source").alias("cluster_source"),
            F.col("instance_pool_id").alias("cluster_instance_pool_id")]
    if include_identity:
        cols += [F.col("creator").alias("cluster_creator"),
                 F.col("single_user_name").alias("cluster_single_user_name")]
    clusters = bounded_broadcast(resources.where(F.col("resource_type") == "cluster").select(*cols))
    return events.join(clusters, F.col("cluster_id") == F.col("_cid"), "left").drop("_cid")


def task_runs_with_cluster(task_events: DataFrame, resources: DataFrame) -> DataFrame:
    return with_cluster(task_events, resources).select(
        "workspace_id", "task_run_id", "event", "event_time", "cluster_id", "cluster_name",
        "cluster_source", "cluster_instance_pool_id")


def run_duration_stats(run_events: DataFrame, bucket="1 day") -> DataFrame:
    """Mean run duration in seconds per UTC bucket of completion and run name."""
    from runscope.functions.times import bucket_start
    done = run_events.where(F.col("event") == "complete")
    return done.groupBy(bucket_start("event_time", bucket).alias("bucket_start"), "run_name").agg(
        F.count(F.lit(1)).alias("runs"), F.avg(F.col("duration") / 1000).alias("avg_duration_seconds"))


def task_duration_stats(task_events: DataFrame, bucket="1 day") -> DataFrame:
    """Mean task duration and queue time in seconds per bucket, run name and task name."""
    from runscope.functions.times import bucket_start
    done = task_events.where(F.col("event") == "complete")
    return done.groupBy(bucket_start("event_time", bucket).alias("bucket_start"), "run_name",
                        "task_name").agg(
        F.count(F.lit(1)).alias("tasks"),
        F.avg(F.col("duration") / 1000).alias("avg_duration_seconds"),
        F.avg(F.col("queue_duration") / 1000).alias("avg_queue_seconds"))


def slowest_job_runs(run_events: DataFrame, k: int = 100) -> DataFrame:
    """The k slowest completed runs; ties by workspace, run and event time."""
    done = run_events.where((F.col("event") == "complete") & F.col("duration").isNotNull())
    return done.orderBy(F.col("duration").desc(), "workspace_id", "run_id", "event_time").limit(k) \
        .select("workspace_id", "job_id", "run_id", "run_name", "event_time", "duration", "state",
                "termination_code")
