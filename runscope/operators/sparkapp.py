"""Spark applications: polled monitoring snapshots become job, stage and task
lifecycle events, executor and RDD samples, and the reports over them.

Each poll row repeats everything the application has shown so far, so every
event is the first sighting of its transition. Spark status times are text of
the exact form ``yyyy-MM-ddTHH:mm:ss.SSSGMT``; empty or NULL means unset.
Windows here are (lo, hi].
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runscope.functions.text import cut, https, url_host
from runscope.functions.times import bucket_start, is_unset, millis_between, spark_time, spark_time_invalid
from runscope.operators.joins import bounded_broadcast
from runscope.operators.lifecycle import event_columns, first_sighting, in_window, transitions

POLL_CONTEXT = ("workspace_id", "cluster_id", "app_id", "app_name", "observed_at")
DETAILS_LIMIT = 4096
TASK_DONE_STATUSES = ("success", "failed", "killed")


def _zero(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(0).cast("long"))


def _win(t: Column, lo, hi) -> Column:
    return in_window(t, lo, hi, closed="right")


# ---------------------------------------------------------------- jobs

JOB_COUNTS = (
    ("task_count", "numTasks"), ("active_task_count", "numActiveTasks"),
    ("completed_task_count", "numCompletedTasks"), ("skipped_task_count", "numSkippedTasks"),
    ("failed_task_count", "numFailedTasks"), ("killed_task_count", "numKilledTasks"),
    ("completed_index_count", "numCompletedIndices"), ("active_stage_count", "numActiveStages"),
    ("completed_stage_count", "numCompletedStages"), ("skipped_stage_count", "numSkippedStages"),
    ("failed_stage_count", "numFailedStages"),
)


def job_snapshots(polls: DataFrame) -> DataFrame:
    """One row per job element of each poll, with the poll's context."""
    return polls.select(*POLL_CONTEXT, F.explode("jobs").alias("j"))


def spark_job_events(polls: DataFrame, lo=None, hi=None, with_observed_at: bool = False, columns=None) -> DataFrame:
    """Spark job start and complete events, each once, window (lo, hi]; all columns, or those given."""
    j = job_snapshots(polls).where(
        ~spark_time_invalid("j.submissionTime") & ~spark_time_invalid("j.completionTime"))
    sub = spark_time("j.submissionTime")
    comp = spark_time("j.completionTime")
    keep = [*POLL_CONTEXT, F.col("j.jobId").alias("job_id"), sub.alias("submission_time"),
            comp.alias("completion_time"), F.col("j.name").alias("job_name"),
            F.col("j.jobGroup").alias("job_group"),
            F.array_join("j.jobTags", ",").alias("job_tags"), F.col("j.description").alias("description"),
            F.lower("j.status").alias("status"),
            *[_zero(f"j.{src}").alias(out) for out, src in JOB_COUNTS]]
    ev = transitions(j, [("start", F.when(_win(sub, lo, hi), sub)),
                         ("complete", F.when(_win(comp, lo, hi), comp))], keep)
    duration = F.when(F.col("event") == "complete",
                      millis_between("submission_time", "completion_time"))
    ev = ev.select("workspace_id", "cluster_id", "app_id", "app_name", "job_id", "event",
                   "event_time", "submission_time", "completion_time", "job_name", "job_group",
                   "job_tags", "description", "status", duration.alias("duration"),
                   *[out for out, _ in JOB_COUNTS], "observed_at")
    return first_sighting(ev, ["app_id", "job_id", "event"], columns=event_columns(ev, columns, with_observed_at))


def _trimmed(c: Column) -> Column:
    return F.regexp_replace(c, r"^\s+|\s+$", "")


WORKFLOW_GROUP = r"^[^_]+_[^_]+_job-(\d+)-run-(\d+)-action-(\d+)$"
PIPELINE_GROUP = r"^[^_]+_[^_]+_dlt-([a-fA-F0-9\-]+)$"
FLOW_GROUP = r"^([a-fA-F0-9\-]+)#([a-fA-F0-9\-]+)#([a-fA-F0-9\-]+)$"


def parse_job_group(group: Column) -> Column:
    """Workflow job and task-run ids, or pipeline, update and flow ids, in a job group."""
    g = _trimmed(group)
    is_wf = g.rlike(WORKFLOW_GROUP)
    j = F.regexp_extract(g, WORKFLOW_GROUP, 1).try_cast("bigint")
    r = F.regexp_extract(g, WORKFLOW_GROUP, 2).try_cast("bigint")
    wf_ok = is_wf & j.isNotNull() & r.isNotNull()
    is_dlt = g.rlike(PIPELINE_GROUP)
    is_flow = g.rlike(FLOW_GROUP)
    null_s = F.lit(None).cast("string")
    return F.struct(
        F.when(wf_ok, j).alias("workflow_job_id"),
        F.when(wf_ok, r).alias("task_run_id"),
        F.when(is_dlt, F.regexp_extract(g, PIPELINE_GROUP, 1))
        .when(is_flow, F.regexp_extract(g, FLOW_GROUP, 1)).otherwise(null_s).alias("pipeline_id"),
        F.when(is_flow, F.regexp_extract(g, FLOW_GROUP, 3)).alias("update_id"),
        F.when(is_flow, F.regexp_extract(g, FLOW_GROUP, 2)).alias("flow_id"))


def job_group_ids(polls: DataFrame) -> DataFrame:
    """Per (app_id, job_id): the ids recognised in the job's group text."""
    j = job_snapshots(polls).select("workspace_id", "app_id", F.col("j.jobId").alias("job_id"),
                                    F.col("j.jobGroup").alias("job_group"))
    g = j.groupBy("app_id", "job_id").agg(
        F.max_by(F.struct("workspace_id", "job_group"), F.col("job_group").isNotNull()).alias("_v"))
    return g.select("_v.workspace_id", "app_id", "job_id", "_v.job_group",
                    parse_job_group(F.col("_v.job_group")).alias("_ids")).select(
        "workspace_id", "app_id", "job_id", "job_group", "_ids.*")


ID_COLUMNS = ("workflow_job_id", "task_run_id", "pipeline_id", "update_id", "flow_id")


def attribute_stages(polls: DataFrame) -> DataFrame:
    """Per (app_id, stage_id): ids of the recognised job with the latest valid
    submission time listing the stage (ties: greatest job id)."""
    ids = job_group_ids(polls).where(
        F.coalesce(*[F.col(c).cast("string") for c in ID_COLUMNS]).isNotNull())
    j = job_snapshots(polls).select("app_id", F.col("j.jobId").alias("job_id"),
                                    spark_time("j.submissionTime").alias("submission_time"),
                                    F.explode("j.stageIds").alias("stage_id"))
    per_job = j.groupBy("app_id", "job_id", "stage_id").agg(F.max("submission_time").alias("submission_time"))
    cand = per_job.join(ids.drop("workspace_id", "job_group"), ["app_id", "job_id"], "inner")
    best = F.max_by(F.struct("job_id", *ID_COLUMNS), F.struct("submission_time", "job_id"))
    return cand.groupBy("app_id", "stage_id").agg(best.alias("_v")).select(
        "app_id", "stage_id", "_v.job_id", *[f"_v.{c}" for c in ID_COLUMNS])


def in_flight_spark_jobs(job_events: DataFrame) -> DataFrame:
    from runscope.operators.runs import in_flight
    return in_flight(job_events, ["app_id", "job_id"], ["app_name", "job_name", "submission_time"]) \
        .select("app_id", "app_name", "job_id", "job_name", "submission_time")


def spark_jobs_by_run(job_events: DataFrame, group_ids: DataFrame, workspaces: DataFrame) -> DataFrame:
    """Completed Spark jobs attributed to a workflow task run, with a link to the run."""
    from runscope.operators.cost import workspace_names
    done = job_events.where(F.col("event") == "complete")
    ids = group_ids.where(F.col("task_run_id").isNotNull()).select(
        "app_id", "job_id", "workflow_job_id", "task_run_id")
    j = done.join(ids, ["app_id", "job_id"], "inner").join(workspace_names(workspaces),
                                                          ["workspace_id"], "left")
    link = F.concat(F.col("workspace_url"), F.lit("/jobs/"), F.col("workflow_job_id").cast("string"),
                    F.lit("/runs/"), F.col("task_run_id").cast("string"))
    return j.select("workspace_id", "app_id", "app_name", "job_id", "workflow_job_id", "task_run_id",
                    "status", "event_time", "duration", link.alias("link"))


# ---------------------------------------------------------------- stages and tasks

STAGE_METRICS = (
    ("task_count", "numTasks"), ("completed_task_count", "numCompleteTasks"),
    ("failed_task_count", "numFailedTasks"), ("killed_task_count", "numKilledTasks"),
    ("executor_run_duration", "executorRunTime"), ("executor_cpu_duration", "executorCpuTime"),
    ("gc_duration", "jvmGcTime"), ("memory_spilled_bytes", "memoryBytesSpilled"),
    ("disk_spilled_bytes", "diskBytesSpilled"), ("input_bytes", "inputBytes"),
    ("input_records", "inputRecords"), ("output_bytes", "outputBytes"),
    ("output_records", "outputRecords"), ("shuffle_read_bytes", "shuffleReadBytes"),
    ("shuffle_read_records", "shuffleReadRecords"), ("shuffle_write_bytes", "shuffleWriteBytes"),
    ("shuffle_write_records", "shuffleWriteRecords"),
    ("peak_execution_memory_used_bytes", "peakExecutionMemory"),
)

TASK_METRICS = (
    ("scheduler_delay", "schedulerDelay"),
    ("executor_run_duration", "taskMetrics.executorRunTime"),
    ("executor_cpu_duration", "taskMetrics.executorCpuTime"),
    ("gc_duration", "taskMetrics.jvmGcTime"),
    ("result_size_bytes", "taskMetrics.resultSize"),
    ("memory_spilled_bytes", "taskMetrics.memoryBytesSpilled"),
    ("disk_spilled_bytes", "taskMetrics.diskBytesSpilled"),
    ("peak_execution_memory_used_bytes", "taskMetrics.peakExecutionMemory"),
    ("input_read_bytes", "taskMetrics.inputMetrics.bytesRead"),
    ("input_read_records", "taskMetrics.inputMetrics.recordsRead"),
    ("output_write_bytes", "taskMetrics.outputMetrics.bytesWritten"),
    ("output_write_records", "taskMetrics.outputMetrics.recordsWritten"),
    ("shuffle_read_remote_read_bytes", "taskMetrics.shuffleReadMetrics.remoteBytesRead"),
    ("shuffle_read_local_read_bytes", "taskMetrics.shuffleReadMetrics.localBytesRead"),
    ("shuffle_read_read_records", "taskMetrics.shuffleReadMetrics.recordsRead"),
    ("shuffle_write_write_bytes", "taskMetrics.shuffleWriteMetrics.bytesWritten"),
    ("shuffle_write_write_records", "taskMetrics.shuffleWriteMetrics.recordsWritten"),
)


def _zipped(array_col: str, fields) -> Column:
    """The array of structs ``array_col`` narrowed to ``fields``.

    The fields are taken as parallel arrays (``array_col.<field>``), which
    the scan can prune to, and zipped back into one struct per element.
    """
    wanted = list(dict.fromkeys(fields))
    return F.arrays_zip(*[F.col(f"{array_col}.{f}").alias(f) for f in wanted])


def _stage_rows(polls: DataFrame, fields) -> DataFrame:
    """One row ``s`` per stage element of each poll, carrying only ``fields``.

    The fields are taken as parallel arrays (``stages.<field>``) and zipped, so
    the scan reads just those nested columns and never the per-task arrays a
    stage-level job does not need.
    """
    return polls.select(*POLL_CONTEXT, F.explode(_zipped("stages", fields)).alias("s"))


def reported_stages(polls: DataFrame, fields, lo=None) -> DataFrame:
    """Stage snapshots that report events: not skipped, with a valid first task
    launch and a valid (or unset) completion, not completed at or before ``lo``.
    Each row carries the stage ``fields`` besides those the test reads."""
    fields = ["status", "firstTaskLaunchedTime", "completionTime", *fields]
    s = _stage_rows(polls, fields).where(F.coalesce(F.lower("s.status") != "skipped", F.lit(True)))
    s = s.where(spark_time("s.firstTaskLaunchedTime").isNotNull()
                & ~spark_time_invalid("s.completionTime"))
    if lo is not None:
        comp = spark_time("s.completionTime")
        s = s.where(comp.isNull() | (comp > F.lit(lo).cast("timestamp")))
    return s


def spark_stage_events(polls: DataFrame, lo=None, hi=None, with_observed_at: bool = False, columns=None) -> DataFrame:
    """Stage start (first task launch) and complete events, each once, window (lo, hi]; all columns, or those given."""
    s = reported_stages(polls, ["stageId", "attemptId", "name", "description", "details",
                                "submissionTime", *[src for _, src in STAGE_METRICS]], lo)
    launch = spark_time("s.firstTaskLaunchedTime")
    comp = spark_time("s.completionTime")
    keep = ["workspace_id", "app_id", "app_name", "observed_at",
            F.col("s.stageId").alias("stage_id"), F.col("s.attemptId").alias("attempt_id"),
            F.col("s.name").alias("stage_name"), F.col("s.description").alias("job_description"),
            cut("s.details", DETAILS_LIMIT).alias("details"), F.lower("s.status").alias("status"),
            spark_time("s.submissionTime").alias("submission_time"),
            launch.alias("first_task_launched_time"), comp.alias("completion_time"),
            *[_zero(f"s.{src}").alias(out) for out, src in STAGE_METRICS]]
    ev = transitions(s, [("start", F.when(_win(launch, lo, hi), launch)),
                         ("complete", F.when(_win(comp, lo, hi), comp))], keep)
    duration = F.when(F.col("event") == "complete",
                      millis_between("first_task_launched_time", "completion_time"))
    ev = ev.select("workspace_id", "app_id", "app_name", "stage_id", "attempt_id", "event",
                   "event_time", "stage_name", "job_description", "details", "status",
                   "submission_time", "first_task_launched_time", "completion_time",
                   duration.alias("duration"), *[out for out, _ in STAGE_METRICS], "observed_at")
    return first_sighting(ev, ["app_id", "stage_id", "attempt_id", "event"],
                          columns=event_columns(ev, columns, with_observed_at))


TASK_EVENT_COLUMNS = (
    "workspace_id", "app_id", "app_name", "stage_id", "stage_attempt_id", "stage_status", "task_id",
    "index", "attempt_id", "partition_id", "event", "event_time", "executor_id", "status",
    "locality", "speculative", "duration", *[out for out, _ in TASK_METRICS],
)


def spark_task_events_with_stage(polls: DataFrame, lo=None, hi=None, columns=None) -> DataFrame:
    """Task events plus the stage's job description, for reports by description."""
    s = reported_stages(polls, ["stageId", "attemptId", "description", "tasks"], lo).select(
        "workspace_id", "app_id", "app_name", "observed_at",
        F.col("s.stageId").alias("stage_id"), F.col("s.attemptId").alias("stage_attempt_id"),
        F.lower("s.status").alias("stage_status"), F.col("s.description").alias("job_description"),
        F.explode("s.tasks").alias("t"))
    launch = spark_time("t.launchTime")
    status = F.lower("t.status")
    end = F.when(status.isin(*TASK_DONE_STATUSES),
                 F.timestamp_micros(F.unix_micros(launch) + F.col("t.duration") * F.lit(1000)))
    keep = ["workspace_id", "app_id", "app_name", "observed_at", "stage_id", "stage_attempt_id",
            "stage_status", "job_description", F.col("t.taskId").alias("task_id"),
            F.col("t.index").alias("index"), F.col("t.attempt").alias("attempt_id"),
            F.col("t.partitionId").alias("partition_id"), F.col("t.executorId").alias("executor_id"),
            status.alias("status"), F.col("t.taskLocality").alias("locality"),
            F.col("t.speculative").alias("speculative"), F.col("t.duration").alias("_duration"),
            *[_zero(f"t.{src}").alias(out) for out, src in TASK_METRICS]]
    t = s.where(launch.isNotNull())
    ev = transitions(t, [("start", F.when(_win(launch, lo, hi), launch)),
                         ("complete", F.when(_win(end, lo, hi), end))], keep)
    ev = ev.withColumn("duration", F.when(F.col("event") == "complete", F.col("_duration")))
    return first_sighting(ev, ["app_id", "stage_id", "stage_attempt_id", "task_id", "event"],
                          columns=columns or [*TASK_EVENT_COLUMNS, "job_description", "observed_at"])


def spark_task_events(polls: DataFrame, lo=None, hi=None, with_observed_at: bool = False, columns=None) -> DataFrame:
    """Task start and complete events, each once, window (lo, hi]; all columns, or those given."""
    return spark_task_events_with_stage(polls, lo, hi, columns or [*TASK_EVENT_COLUMNS, *(["observed_at"] if with_observed_at else [])])


def skipped_stages(polls: DataFrame, job_events: DataFrame) -> DataFrame:
    """One complete event, without times, per skipped stage listed by a completed job.

    ``job_events`` are the Spark job events of the same window. The event time is
    the earliest completion among the jobs listing the stage.
    """
    s = _stage_rows(polls, ["status", "stageId", "attemptId", "name"]).where(
        F.lower("s.status") == "skipped").select(
        "workspace_id", "app_id", "app_name", "observed_at", F.col("s.stageId").alias("stage_id"),
        F.col("s.attemptId").alias("attempt_id"), F.col("s.name").alias("stage_name"))
    s = first_sighting(s, ["app_id", "stage_id", "attempt_id"])
    listed = job_snapshots(polls).select("app_id", F.col("j.jobId").alias("job_id"),
                                         F.explode("j.stageIds").alias("stage_id")).distinct()
    done = job_events.where(F.col("event") == "complete").select("app_id", "job_id", "event_time")
    when_done = listed.join(done, ["app_id", "job_id"], "inner").groupBy("app_id", "stage_id").agg(
        F.min("event_time").alias("event_time"))
    return s.join(when_done, ["app_id", "stage_id"], "inner").select(
        "workspace_id", "app_id", "app_name", "stage_id", "attempt_id",
        F.lit("complete").alias("event"), F.lit("skipped").alias("status"), "event_time",
        "stage_name")


# ---------------------------------------------------------------- executors and RDDs

EXECUTOR_FIELDS = (
    ("rdd_block_count", "rddBlocks"), ("memory_used_bytes", "memoryUsed"),
    ("disk_used_bytes", "diskUsed"), ("core_count", "totalCores"), ("max_tasks", "maxTasks"),
    ("active_task_count", "activeTasks"), ("failed_task_count", "failedTasks"),
    ("completed_task_count", "completedTasks"), ("task_count", "totalTasks"),
    ("task_duration", "totalDuration"), ("gc_duration", "totalGCTime"),
    ("input_bytes", "totalInputBytes"), ("shuffle_read_bytes", "totalShuffleRead"),
    ("shuffle_write_bytes", "totalShuffleWrite"), ("memory_total_bytes", "maxMemory"),
    ("on_heap_memory_used_bytes", "memoryMetrics.usedOnHeapStorageMemory"),
    ("off_heap_memory_used_bytes", "memoryMetrics.usedOffHeapStorageMemory"),
    ("on_heap_memory_total_bytes", "memoryMetrics.totalOnHeapStorageMemory"),
    ("off_heap_memory_total_bytes", "memoryMetrics.totalOffHeapStorageMemory"),
)
EXECUTOR_PEAKS = (
    ("peak_jvm_heap_memory_used_bytes", "JVMHeapMemory"),
    ("peak_jvm_off_heap_memory_used_bytes", "JVMOffHeapMemory"),
    ("peak_total_gc_duration", "TotalGCTime"),
)
COUNTERS = ("completed_task_count", "failed_task_count", "task_count", "task_duration",
            "gc_duration", "input_bytes", "shuffle_read_bytes", "shuffle_write_bytes")


def executor_samples(polls: DataFrame) -> DataFrame:
    """One row per executor per poll with usage, storage-memory and peak metrics."""
    e = polls.select("workspace_id", "app_id", "app_name", "observed_at", F.explode("executors").alias("e"))
    peak = F.col("e.peakMemoryMetrics")
    return e.select(
        "workspace_id", "app_id", "app_name", "observed_at", F.col("e.id").alias("executor_id"),
        F.col("e.isActive").alias("is_active"), F.col("e.isExcluded").alias("is_excluded"),
        spark_time("e.addTime").alias("add_time"),
        *[_zero(f"e.{src}").alias(out) for out, src in EXECUTOR_FIELDS],
        *[F.when(peak.isNotNull(), _zero(f"e.peakMemoryMetrics.{src}")).alias(out)
          for out, src in EXECUTOR_PEAKS])


def executor_counter_samples(polls: DataFrame) -> DataFrame:
    """Executor samples with just the cumulative counters, reading only those fields."""
    src = dict(EXECUTOR_FIELDS)
    e = polls.select("app_id", "observed_at",
                     F.explode(_zipped("executors", ["id", *[src[c] for c in COUNTERS]])).alias("e"))
    return e.select("app_id", "observed_at", F.col("e.id").alias("executor_id"),
                    *[_zero(f"e.{src[c]}").alias(c) for c in COUNTERS])


# Width, in seconds, of the time chunks the counter deltas are computed in.
COUNTER_CHUNK_SECONDS = 3600


def counter_steps(samples: DataFrame, chunk_seconds: int = COUNTER_CHUNK_SECONDS, also=()) -> DataFrame:
    """Each executor sample with the executor's previous counters and poll time (``_prev_<name>``).

    The previous sample is the one before by poll time, then counter values.
    So that one long-lived executor is not one window in one task, the
    samples are cut into chunks of ``chunk_seconds``: within a chunk the
    previous sample is a window lag, and the first sample of a chunk takes the
    last sample of the executor's previous non-empty chunk, found from a
    one-row-per-chunk summary. Columns named in ``also`` are kept.
    """
    key = ["app_id", "executor_id"]
    order = ["observed_at", *COUNTERS]
    s = samples.select(*key, *order, *also).withColumn(
        "_chunk", F.floor(F.unix_seconds("observed_at") / F.lit(chunk_seconds)))
    last = s.groupBy(*key, "_chunk").agg(
        F.max(F.struct(*order)).alias("_last"))
    carry = last.select(
        *[F.col(k).alias(f"_{k}") for k in key], F.col("_chunk").alias("_c"),
        F.lag("_last").over(Window.partitionBy(*key).orderBy("_chunk")).alias("_carry"))
    same = [s[k].eqNullSafe(carry[f"_{k}"]) for k in key] + [s["_chunk"].eqNullSafe(carry["_c"])]
    j = s.join(carry, same[0] & same[1] & same[2], "inner")
    w = Window.partitionBy(*key, "_chunk").orderBy(*order)
    first_in_chunk = F.row_number().over(w) == 1
    prev = [F.when(first_in_chunk, F.col(f"_carry.{c}")).otherwise(F.lag(c).over(w)).alias(f"_prev_{c}")
            for c in order]
    return j.select(*key, *order, *also, *prev)


def increment(counter: str) -> Column:
    """How much a cumulative counter grew since the previous sample; after a restart, its new value."""
    prev = F.col(f"_prev_{counter}")
    return F.when(prev.isNull() | (F.col(counter) < prev), F.col(counter)).otherwise(F.col(counter) - prev)


def executor_counter_deltas(samples: DataFrame, chunk_seconds: int = COUNTER_CHUNK_SECONDS) -> DataFrame:
    """Per-poll increments of cumulative executor counters; a fall is a restart,
    and the increment after a restart is the new value itself."""
    steps = counter_steps(samples, chunk_seconds)
    return steps.select("app_id", "executor_id", "observed_at", *[increment(c).alias(f"{c}_delta") for c in COUNTERS])


def executor_restarts(samples: DataFrame, chunk_seconds: int = COUNTER_CHUNK_SECONDS) -> DataFrame:
    """Per application and executor: samples, restarts (polls at which any
    cumulative counter fell below its previous value) and the last restart."""
    steps = counter_steps(samples, chunk_seconds)
    fell = None
    for c in COUNTERS:
        f = F.coalesce(F.col(c) < F.col(f"_prev_{c}"), F.lit(False))
        fell = f if fell is None else fell | f
    return steps.withColumn("_fell", fell).groupBy("app_id", "executor_id").agg(
        F.count(F.lit(1)).alias("sample_count"), F.count_if("_fell").alias("restart_count"),
        F.max(F.when(F.col("_fell"), F.col("observed_at"))).alias("last_restart_at"))


def rdd_rows(polls: DataFrame) -> DataFrame:
    return polls.select("workspace_id", "app_id", "app_name", "observed_at", F.explode("rdds").alias("r"))


def rdd_samples(polls: DataFrame) -> DataFrame:
    return rdd_rows(polls).select(
        "workspace_id", "app_id", "app_name", "observed_at", F.col("r.id").alias("rdd_id"),
        F.col("r.name").alias("rdd_name"), _zero("r.numPartitions").alias("partition_count"),
        _zero("r.numCachedPartitions").alias("cached_partition_count"),
        F.col("r.storageLevel").alias("storage_level"), _zero("r.memoryUsed").alias("memory_used_bytes"),
        _zero("r.diskUsed").alias("disk_used_bytes"))


def rdd_distribution_samples(polls: DataFrame) -> DataFrame:
    r = rdd_rows(polls).select("app_id", "app_name", "observed_at", F.col("r.id").alias("rdd_id"),
                               F.col("r.name").alias("rdd_name"),
                               F.posexplode("r.dataDistribution").alias("distribution_index", "d"))
    return r.select("app_id", "app_name", "observed_at", "rdd_id", "rdd_name", "distribution_index",
                    _zero("d.memoryUsed").alias("memory_used_bytes"),
                    _zero("d.memoryRemaining").alias("memory_free_bytes"),
                    _zero("d.diskUsed").alias("disk_used_bytes"))


def rdd_partition_samples(polls: DataFrame) -> DataFrame:
    r = rdd_rows(polls).select("app_id", "app_name", "observed_at", F.col("r.id").alias("rdd_id"),
                               F.col("r.name").alias("rdd_name"), F.explode("r.partitions").alias("p"))
    return r.select("app_id", "app_name", "observed_at", "rdd_id", "rdd_name",
                    F.col("p.blockName").alias("block_name"), F.col("p.storageLevel").alias("storage_level"),
                    _zero("p.memoryUsed").alias("memory_used_bytes"),
                    _zero("p.diskUsed").alias("disk_used_bytes"),
                    F.coalesce(F.array_join("p.executors", ","), F.lit("")).alias("executor_ids"))


# ---------------------------------------------------------------- reports

def spark_status_counts(events: DataFrame, by_stage: bool = False) -> DataFrame:
    """Completed jobs, stages or tasks per application name and status."""
    done = events.where(F.col("event") == "complete")
    stage = F.col("stage_id") if by_stage else F.lit(None).cast("bigint")
    return done.groupBy("app_name", stage.alias("stage_id"), "status").agg(
        F.count(F.lit(1)).alias("completed"))


CHILD_COUNTS = {
    False: (["job_id"], ["completed_stage_count", "skipped_stage_count", "failed_stage_count",
                         "completed_task_count", "skipped_task_count", "failed_task_count", "killed_task_count"]),
    True: (["stage_id", "attempt_id"], ["task_count", "completed_task_count", "failed_task_count", "killed_task_count"]),
}


def child_count_columns(by_stage: bool = False) -> list[str]:
    keys, counts = CHILD_COUNTS[by_stage]
    return [*keys, *counts]


def spark_child_counts(events: DataFrame, by_stage: bool = False) -> DataFrame:
    """Stages and tasks of each completed job or, from stage events, tasks of each stage attempt."""
    keys, counts = CHILD_COUNTS[by_stage]
    done = events.where(F.col("event") == "complete")
    return done.groupBy("app_name", "submission_time", *keys).agg(
        F.max_by(F.struct(*counts), F.struct("event_time", "app_id")).alias("_v")).select(
        "app_name", "submission_time", *keys, *[f"_v.{c}" for c in counts])


def spark_job_duration_stats(job_events: DataFrame, bucket="1 hour") -> DataFrame:
    done = job_events.where(F.col("event") == "complete")
    return done.groupBy("app_name", bucket_start("event_time", bucket).alias("bucket_start")).agg(
        F.count(F.lit(1)).alias("jobs"), F.avg(F.col("duration") / 1000).alias("avg_duration_seconds"))


def spark_task_time_stats(stage_events: DataFrame, task_events: DataFrame) -> DataFrame:
    """Per (app name, job description): stage and task counts and mean times.

    Stage and task rows are stacked and aggregated in one pass, so NULL
    descriptions form their own group without a null-safe outer join.
    """
    s = stage_events.where(F.col("event") == "complete").select(
        "app_name", "job_description", F.lit(True).alias("_stage"), "duration",
        F.lit(None).cast("long").alias("executor_run_duration"), F.lit(None).cast("long").alias("gc_duration"))
    t = task_events.where(F.col("event") == "complete").select(
        "app_name", "job_description", F.lit(False).alias("_stage"), "duration",
        "executor_run_duration", "gc_duration")
    rows = s.unionByName(t)
    is_stage, is_task = F.col("_stage"), ~F.col("_stage")
    return rows.groupBy("app_name", "job_description").agg(
        F.count_if(is_stage).alias("stages"),
        F.avg(F.when(is_stage, F.col("duration") / 1000)).alias("avg_stage_seconds"),
        F.count_if(is_task).alias("tasks"),
        F.avg(F.when(is_task, F.col("duration") / 1000)).alias("avg_task_seconds"),
        F.avg(F.when(is_task, F.col("executor_run_duration") / 1000)).alias("avg_executor_run_seconds"),
        F.avg(F.when(is_task, F.col("gc_duration") / 1000)).alias("avg_gc_seconds"))


def slowest(events: DataFrame, kind: str, k: int = 100) -> DataFrame:
    """The k slowest completed Spark jobs, stages or tasks."""
    done = events.where((F.col("event") == "complete") & F.col("duration").isNotNull())
    if kind == "task":
        entity, attempt, stage = F.col("task_id"), F.col("attempt_id"), F.col("stage_id")
    elif kind == "stage":
        entity, attempt, stage = F.col("stage_id"), F.col("attempt_id"), F.col("stage_id")
    elif kind == "job":
        entity, attempt, stage = F.col("job_id"), F.lit(None).cast("bigint"), F.lit(None).cast("bigint")
    else:
        raise ValueError(f"kind must be 'task', 'stage' or 'job', not {kind!r}")
    rows = done.select("app_id", "app_name", entity.alias("entity_id"), attempt.alias("attempt_id"),
                       stage.alias("stage_id"), "status", "event_time", "duration")
    return rows.orderBy(F.col("duration").desc(), "app_id", "entity_id", "attempt_id").limit(k)


def memory_timeseries(samples: DataFrame, level: str = "executor", bucket="5 minutes") -> DataFrame:
    """Mean memory and disk used per executor, RDD or RDD block in UTC buckets."""
    null_s, null_l = F.lit(None).cast("string"), F.lit(None).cast("bigint")
    keys = {
        "executor": (F.col("executor_id"), null_l, null_s, null_s),
        "rdd": (null_s, F.col("rdd_id"), F.col("rdd_name"), null_s),
        "block": (null_s, F.col("rdd_id"), F.col("rdd_name"), F.col("block_name")),
    }
    if level not in keys:
        raise ValueError(f"level must be one of {sorted(keys)}")
    ex, rid, rname, block = keys[level]
    return samples.groupBy(
        "app_name", bucket_start("observed_at", bucket).alias("bucket_start"), ex.alias("executor_id"),
        rid.alias("rdd_id"), rname.alias("rdd_name"), block.alias("block_name")).agg(
        F.count(F.lit(1)).alias("samples"), F.avg("memory_used_bytes").alias("avg_memory_used_bytes"),
        F.avg("disk_used_bytes").alias("avg_disk_used_bytes"))


def active_resource_counts(polls: DataFrame, approximate: bool = False, rsd: float = 0.02) -> DataFrame:
    """Distinct active executors and distinct cached RDD partitions per application name.

    Application, executor and partition rows are stacked and counted in one
    aggregate, so every application name appears, with 0 when it has nothing.
    """
    apps = polls.select("app_name", F.lit(None).cast("string").alias("kind"),
                        F.lit(None).alias("item"))
    ex = polls.select("app_name", "app_id", F.explode("executors").alias("e")).where(
        F.col("e.isActive")).select("app_name", F.lit("executor").alias("kind"),
                                    F.to_json(F.struct("app_id", F.col("e.id"))).alias("item"))
    parts = rdd_rows(polls).select("app_name", "app_id", F.col("r.id").alias("rid"),
                                   F.col("r.name").alias("rname"), F.explode("r.partitions").alias("p")) \
        .select("app_name", F.lit("rdd").alias("kind"),
                F.to_json(F.struct("app_id", "rid", "rname", F.col("p.blockName"))).alias("item"))
    rows = apps.withColumn("item", F.col("item").cast("string")).unionByName(ex).unionByName(parts)

    def distinct(kind: str) -> Column:
        c = F.when(F.col("kind") == kind, F.col("item"))
        return F.approx_count_distinct(c, rsd) if approximate else F.count_distinct(c)

    return rows.groupBy("app_name").agg(distinct("executor").alias("active_executors"),
                                        distinct("rdd").alias("rdd_partitions"))
