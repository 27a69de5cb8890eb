"""Continuous lifecycle events of workflow runs and Spark applications.

Each micro-batch of snapshots goes through the batch operator, which keeps
the earliest snapshot of each transition within the batch; the sink appends
transitions it has not stored yet, or has stored only from a later snapshot.
"""

from __future__ import annotations

import datetime as dt
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runscope.functions.times import bucket_seconds
from runscope.operators import runs, sparkapp
from runscope.operators.lifecycle import first_sighting
from runscope.streaming.common import BatchFolderSink, SettlingSink, read_stream, run_until_caught_up, settled

RUN_STREAM_COLUMNS = ("workspace_id", "run_id", "event", "event_time", "job_id", "state", "duration",
                      "observed_at")
RUN_KEY = ["workspace_id", "run_id", "event", "event_time"]
TASK_KEY = ["workspace_id", "task_run_id", "event", "event_time"]


def job_run_event_sinks(out_dir: str, delay="7 days"):
    """The run sink and the task-run sink, as foreachBatch functions."""
    days = max(1, bucket_seconds(delay) // 86400)
    run_sink = SettlingSink(f"{out_dir}/job_run_events", RUN_KEY, "event_time", runs.job_run_events,
                            lookback_days=days, order="observed_at")
    task_sink = SettlingSink(f"{out_dir}/task_run_events", TASK_KEY, "event_time",
                             partial(runs.task_run_events, with_observed_at=True), lookback_days=days, order="observed_at")

    def both(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        run_sink(batch, batch_id)
        task_sink(batch, batch_id)
        batch.unpersist()

    return both


def stream_job_run_events(spark: SparkSession, source: str, schema, out_dir: str, checkpoint: str,
                          delay="7 days"):
    """Run and task-run events from run snapshots landing at ``source``."""
    snaps = read_stream(spark, source, schema)
    return run_until_caught_up(snaps, checkpoint, sink=job_run_event_sinks(out_dir, delay))


def stream_run_summaries(spark: SparkSession, source: str, schema, out_dir: str, checkpoint: str):
    """Per-poll state counts; each poll is assumed to arrive whole in one batch."""
    snaps = read_stream(spark, source, schema)
    sink = BatchFolderSink(f"{out_dir}/job_run_summary", runs.job_run_summary)
    return run_until_caught_up(snaps, checkpoint, sink=sink)


SPARK_STREAM_COLUMNS = ("app_id", "entity", "entity_id", "attempt_id", "event", "event_time", "status",
                        "workflow_job_id", "task_run_id")


# Per entity: what identifies its transitions, and the operator that finds them in polls.
SPARK_ENTITIES = {
    "job": (["app_id", "job_id", "event"], sparkapp.spark_job_events),
    "stage": (["app_id", "stage_id", "attempt_id", "event"], sparkapp.spark_stage_events),
    "task": (["app_id", "stage_id", "stage_attempt_id", "task_id", "event"], sparkapp.spark_task_events),
}


def job_links(polls: DataFrame) -> DataFrame:
    """What stages learn from jobs: each distinct group, submission time and stage list that polls show for a job."""
    return sparkapp.job_snapshots(polls).select(
        *sparkapp.POLL_CONTEXT, *[F.col(f"j.{c}").alias(c) for c in ("jobId", "jobGroup", "submissionTime", "stageIds")]
    ).dropDuplicates(LINK_KEY)


LINK_KEY = ["app_id", "jobId", "jobGroup", "submissionTime", "stageIds"]
SKIPPED_KEY = ["app_id", "stageId", "attemptId"]


def skipped_sightings(polls: DataFrame) -> DataFrame:
    """The first poll that shows each stage as skipped."""
    s = polls.select(*sparkapp.POLL_CONTEXT, F.explode("stages").alias("s")).select(
        *sparkapp.POLL_CONTEXT, "s.status", "s.stageId", "s.attemptId", "s.name")
    return first_sighting(s.where(F.lower("status") == "skipped"), SKIPPED_KEY)


def spark_lifecycle_sinks(out_dir: str, delay="7 days") -> list[SettlingSink]:
    """Sinks for the transitions of jobs, stages and tasks, and for what ties them together."""
    days = max(1, bucket_seconds(delay) // 86400)
    sinks = [SettlingSink(f"{out_dir}/{entity}_events", key, "event_time", partial(find, with_observed_at=True), days, "observed_at")
             for entity, (key, find) in SPARK_ENTITIES.items()]
    return [*sinks, SettlingSink(f"{out_dir}/job_links", LINK_KEY, "observed_at", job_links, days),
            SettlingSink(f"{out_dir}/skipped_stages", SKIPPED_KEY, "observed_at", skipped_sightings, days, "observed_at")]


def settled_spark_lifecycle(spark: SparkSession, out_dir: str) -> DataFrame:
    """Job, stage and task transitions in one layout, as all polls stored so far show them.

    Which workflow run a stage belongs to, and when a skipped one was done, depends on jobs that may
    be polled later or earlier. So both are worked out here, from the stored links, by the same
    operators as in a batch.
    """
    stored = lambda name: spark.read.parquet(f"{out_dir}/{name}")
    events = {entity: settled(stored(f"{entity}_events"), key, "observed_at") for entity, (key, _) in SPARK_ENTITIES.items()}
    links = settled(stored("job_links"), LINK_KEY).select(
        *sparkapp.POLL_CONTEXT, F.array(F.struct("jobId", "jobGroup", "submissionTime", "stageIds")).alias("jobs"))
    skipped = settled(stored("skipped_stages"), SKIPPED_KEY, "observed_at").select(
        *sparkapp.POLL_CONTEXT, F.array(F.struct("status", "stageId", "attemptId", "name")).alias("stages"))
    polls = links.unionByName(skipped, allowMissingColumns=True)

    none = F.lit(None).cast("bigint")
    shown = lambda rows, entity, entity_id, attempt, *more: rows.select(
        "app_id", F.lit(entity).alias("entity"), F.col(entity_id).alias("entity_id"), attempt.alias("attempt_id"),
        "event", "event_time", "status", *more)
    jobs = shown(events["job"], "job", "job_id", none).join(
        sparkapp.job_group_ids(links).select("app_id", F.col("job_id").alias("entity_id"), "workflow_job_id", "task_run_id"),
        ["app_id", "entity_id"], "left")
    attempt = F.col("attempt_id").cast("bigint")
    parts = shown(events["stage"], "stage", "stage_id", attempt, "stage_id").unionByName(
        shown(sparkapp.skipped_stages(polls, events["job"]), "stage", "stage_id", attempt, "stage_id")).unionByName(
        shown(events["task"], "task", "task_id", attempt, "stage_id"))
    owners = sparkapp.attribute_stages(links).select("app_id", "stage_id", "workflow_job_id", "task_run_id")
    return jobs.select(*SPARK_STREAM_COLUMNS).unionByName(
        parts.join(owners, ["app_id", "stage_id"], "left").select(*SPARK_STREAM_COLUMNS))


def stream_spark_lifecycle(spark: SparkSession, source: str, schema, out_dir: str, checkpoint: str,
                           delay="7 days", with_samples: bool = True):
    """Spark job, stage and task events (and executor and RDD samples) from
    status polls landing at ``source``."""
    polls = read_stream(spark, source, schema)
    lifecycle = spark_lifecycle_sinks(out_dir, delay)
    samples = {
        "executor_samples": sparkapp.executor_samples,
        "rdd_samples": sparkapp.rdd_samples,
        "rdd_partition_samples": sparkapp.rdd_partition_samples,
    }

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        for store in lifecycle:
            store(batch, batch_id)
        if with_samples:
            for name, fn in samples.items():
                BatchFolderSink(f"{out_dir}/{name}", fn)(batch, batch_id)
        batch.unpersist()

    return run_until_caught_up(polls, checkpoint, sink=sink)
