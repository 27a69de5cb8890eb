"""Spark application jobs over polled monitoring snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runscope.operators import logs, runs, spark_profile
from runscope.operators import sparkapp as sa
from runscope.sources.tables import Tables


def _polls(spark, tables_dir):
    return Tables(spark, tables_dir).spark_app_polls


def spark_job_events(spark: SparkSession, tables_dir: str, lo=None, hi=None) -> DataFrame:
    return sa.spark_job_events(_polls(spark, tables_dir), lo, hi)


def spark_stage_events(spark: SparkSession, tables_dir: str, lo=None, hi=None) -> DataFrame:
    return sa.spark_stage_events(_polls(spark, tables_dir), lo, hi)


def spark_task_events(spark: SparkSession, tables_dir: str, lo=None, hi=None) -> DataFrame:
    return sa.spark_task_events(_polls(spark, tables_dir), lo, hi)


def skipped_stages(spark: SparkSession, tables_dir: str, lo=None, hi=None) -> DataFrame:
    polls = _polls(spark, tables_dir)
    return sa.skipped_stages(polls, sa.spark_job_events(polls, lo, hi)).drop("app_name")


def job_group_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sa.job_group_ids(_polls(spark, tables_dir))


def attribute_stages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sa.attribute_stages(_polls(spark, tables_dir))


def executor_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sa.executor_samples(_polls(spark, tables_dir))


def executor_counter_deltas(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sa.executor_counter_deltas(sa.executor_counter_samples(_polls(spark, tables_dir)))


def executor_restarts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each executor's cumulative counters restarted from a lower value."""
    return sa.executor_restarts(sa.executor_counter_samples(_polls(spark, tables_dir)))


def rdd_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sa.rdd_samples(_polls(spark, tables_dir)).drop("app_name")


def rdd_distribution_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sa.rdd_distribution_samples(_polls(spark, tables_dir)).drop("app_name")


def rdd_partition_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sa.rdd_partition_samples(_polls(spark, tables_dir)).drop("app_name")


def spark_status_counts(spark: SparkSession, tables_dir: str, kind: str = "job") -> DataFrame:
    polls = _polls(spark, tables_dir)
    cols = ["app_name", "event", "status"]
    if kind == "job":
        return sa.spark_status_counts(sa.spark_job_events(polls, columns=cols))
    if kind == "stage":
        jobs = sa.spark_job_events(polls, columns=["app_id", "job_id", "event", "event_time"])
        stages = sa.spark_stage_events(polls, columns=cols).unionByName(sa.skipped_stages(polls, jobs).select(*cols))
        return sa.spark_status_counts(stages)
    if kind == "task":
        return sa.spark_status_counts(sa.spark_task_events(polls, columns=[*cols, "stage_id"]), by_stage=True)
    raise ValueError(f"kind must be 'job', 'stage' or 'task', not {kind!r}")


def spark_child_counts(spark: SparkSession, tables_dir: str, by_stage: bool = False) -> DataFrame:
    events = sa.spark_stage_events if by_stage else sa.spark_job_events
    columns = ["app_id", "app_name", "event", "event_time", "submission_time", *sa.child_count_columns(by_stage)]
    return sa.spark_child_counts(events(_polls(spark, tables_dir), columns=columns), by_stage)


def stage_task_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completed, failed and killed tasks of each completed stage attempt."""
    return spark_child_counts(spark, tables_dir, by_stage=True).select(
        "app_name", "stage_id", "attempt_id", "submission_time", "completed_task_count", "failed_task_count", "killed_task_count")


def stage_skew(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark_profile.stage_skew(sa.spark_task_events(_polls(spark, tables_dir), columns=[
        "app_id", "stage_id", "stage_attempt_id", "event", "status", "task_id", "executor_id", "duration", *spark_profile.READ_BYTES]))


SPARK_FACTS = ["workspace_id", "app_id", "event", "event_time", "status"]


def task_run_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    polls = _polls(spark, tables_dir)
    return spark_profile.task_run_profile(
        runs.task_run_events(Tables(spark, tables_dir).job_runs), sa.spark_job_events(polls, columns=[*SPARK_FACTS, "job_id"]),
        sa.job_group_ids(polls), sa.spark_stage_events(polls, columns=[*SPARK_FACTS, "stage_id", *spark_profile.STAGE_SUMS]),
        sa.attribute_stages(polls))


def task_slowdowns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Task runs beside the same task's earlier runs, from their profiles."""
    return spark_profile.task_slowdowns(task_run_profile(spark, tables_dir))


def failed_task_diagnosis(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    polls = t.spark_app_polls
    parsed = logs.parse_log_lines(logs.classify_logs(logs.read_cluster_logs(t.log_lines), t.host_samples, t.resources))
    return spark_profile.failed_task_diagnosis(
        runs.task_run_events(t.job_runs), sa.spark_job_events(polls, columns=[*SPARK_FACTS, "job_id"]), sa.job_group_ids(polls),
        sa.spark_stage_events(polls, columns=[*SPARK_FACTS, "stage_id", "attempt_id", "stage_name"]), sa.attribute_stages(polls),
        logs.problem_records(parsed, "ERROR", "FATAL"))


def executor_sizing(spark: SparkSession, tables_dir: str) -> DataFrame:
    polls = _polls(spark, tables_dir)
    return spark_profile.executor_sizing(
        sa.executor_samples(polls), sa.spark_stage_events(polls, columns=["app_id", "event", "disk_spilled_bytes"]))


def spark_job_duration_stats(spark: SparkSession, tables_dir: str, bucket="1 hour") -> DataFrame:
    return sa.spark_job_duration_stats(
        sa.spark_job_events(_polls(spark, tables_dir), columns=["app_name", "event", "event_time", "duration"]), bucket)


def spark_task_time_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    polls = _polls(spark, tables_dir)
    columns = ["app_name", "job_description", "event", "duration"]
    return sa.spark_task_time_stats(
        sa.spark_stage_events(polls, columns=columns),
        sa.spark_task_events_with_stage(polls, columns=[*columns, "executor_run_duration", "gc_duration"]))


def slowest_spark_tasks(spark: SparkSession, tables_dir: str, kind: str = "task", k: int = 100) -> DataFrame:
    polls = _polls(spark, tables_dir)
    find, ids = {"task": (sa.spark_task_events, ["task_id", "attempt_id", "stage_id"]),
                 "stage": (sa.spark_stage_events, ["stage_id", "attempt_id"]), "job": (sa.spark_job_events, ["job_id"])}[kind]
    return sa.slowest(find(polls, columns=["app_id", "app_name", "event", "event_time", "status", "duration", *ids]), kind, k)


def memory_timeseries(spark: SparkSession, tables_dir: str, level: str = "executor",
                      bucket="5 minutes") -> DataFrame:
    polls = _polls(spark, tables_dir)
    samples = {"executor": sa.executor_samples, "rdd": sa.rdd_samples,
               "block": sa.rdd_partition_samples}[level](polls)
    return sa.memory_timeseries(samples, level, bucket)


def active_executor_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sa.active_resource_counts(_polls(spark, tables_dir))


def approx_active_executors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sa.active_resource_counts(_polls(spark, tables_dir), approximate=True)


def spark_jobs_by_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    polls = t.spark_app_polls
    jobs = sa.spark_job_events(polls, columns=["workspace_id", "app_id", "app_name", "job_id", "event", "event_time", "status", "duration"])
    return sa.spark_jobs_by_run(jobs, sa.job_group_ids(polls), t.workspaces)


def in_flight_spark_jobs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sa.in_flight_spark_jobs(sa.spark_job_events(_polls(spark, tables_dir), columns=[
        "app_id", "app_name", "job_id", "job_name", "event", "event_time", "submission_time"]))
