"""Where Spark time goes: skewed stages, oversized executors, and why workflow task runs fail or slow down."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runscope.functions.times import HOUR
from runscope.operators.percentiles import exact_percentiles
from runscope.operators.sparkapp import counter_steps, increment

READ_BYTES = ("input_read_bytes", "shuffle_read_remote_read_bytes", "shuffle_read_local_read_bytes")


def stage_skew(task_events: DataFrame) -> DataFrame:
    """Per stage attempt: how far its slowest and its largest task lie above the median one."""
    stage = ["app_id", "stage_id", "stage_attempt_id"]
    tasks = task_events.where("event = 'complete' AND status = 'success'").select(
        F.struct(*stage).alias("stage"), "task_id", "executor_id", "duration", sum(F.col(c) for c in READ_BYTES).alias("read_bytes"))
    measures = tasks.select(F.explode(F.array(*[
        F.struct(F.struct("stage", F.lit(m).alias("measure")).alias("key"), F.col(m).alias("value")) for m in ("duration", "read_bytes")])).alias("m"))
    median = exact_percentiles(measures.select("m.*"), "key", "value").withColumnRenamed("percentile", "median")
    middles = median.groupBy("key.stage").agg(*[
        F.max(F.when(F.col("key.measure") == m, F.col("median"))).alias(f"median_{m}") for m in ("duration", "read_bytes")])
    slowest = F.min_by(F.struct("task_id", "executor_id"), F.struct(-F.col("duration"), F.col("task_id")))
    tops = tasks.groupBy("stage").agg(F.count("*").alias("tasks"), F.max("duration").alias("max_duration"),
                                      F.max("read_bytes").alias("max_read_bytes"), slowest.alias("slowest"))
    skew = lambda m: F.when(F.col(f"median_{m}") != 0, F.col(f"max_{m}") / F.col(f"median_{m}"))
    return tops.join(middles, "stage", "left").select(
        "stage.*", "tasks", "median_duration", "max_duration", skew("duration").alias("duration_skew"), "median_read_bytes",
        "max_read_bytes", skew("read_bytes").alias("read_skew"), F.col("slowest.task_id").alias("slowest_task_id"),
        F.col("slowest.executor_id").alias("slowest_executor_id"))


STAGE_SUMS = ("executor_run_duration", "gc_duration", "input_bytes", "shuffle_read_bytes", "disk_spilled_bytes")


def task_run_profile(task_runs: DataFrame, job_events: DataFrame, job_ids: DataFrame, stage_events: DataFrame,
                     stage_ids: DataFrame) -> DataFrame:
    """Every completed workflow task run with the Spark jobs and stages it caused; zeros where there are none."""
    key = ["workspace_id", "task_run_id"]
    shown = ["job_id", "run_id", "task_name", "end_time", "termination_code", "duration"]
    runs = task_runs.where("event = 'complete'").groupBy(*key).agg(
        F.max_by(F.struct(*shown), "event_time").alias("run")).select(*key, "run.*")
    of_run = lambda ids, *on: ids.where("task_run_id IS NOT NULL").select(*on, "task_run_id")
    jobs = (job_events.where("event = 'complete'").select("workspace_id", "app_id", "job_id", "status")
            .join(of_run(job_ids, "app_id", "job_id"), ["app_id", "job_id"])
            .select(*key, F.lit(1).alias("spark_jobs"), (F.col("status") == "failed").cast("int").alias("failed_spark_jobs")))
    stages = (stage_events.where("event = 'complete'").select("workspace_id", "app_id", "stage_id", *STAGE_SUMS)
              .join(of_run(stage_ids, "app_id", "stage_id"), ["app_id", "stage_id"])
              .select(*key, F.lit(1).alias("stage_attempts"), *STAGE_SUMS))
    counts = ["spark_jobs", "failed_spark_jobs", "stage_attempts", *STAGE_SUMS]
    work = jobs.unionByName(stages, allowMissingColumns=True).groupBy(*key).agg(*[F.sum(c).alias(c) for c in counts])
    whole = runs.join(work, key, "left").withColumns({c: F.coalesce(c, F.lit(0)).cast("long") for c in counts})
    busy = F.col("executor_run_duration")
    return whole.select(
        *key, *shown, *counts[:5], F.when(busy != 0, 100 * F.col("gc_duration") / busy).alias("gc_percent"), *counts[5:])


def executor_sizing(samples: DataFrame, stage_events: DataFrame) -> DataFrame:
    """Per application: the cores and memory its executors held, and how much of them they used.

    A core counts as held between two polls of an executor if the later one shows it active. The driver is left out.
    """
    workers = samples.where("executor_id != 'driver'")
    kept = ["workspace_id", "app_name", "is_active", "core_count", "peak_jvm_heap_memory_used_bytes", "memory_used_bytes", "memory_total_bytes"]
    seconds = (F.unix_micros("observed_at") - F.unix_micros("_prev_observed_at")) / 1_000_000
    held = F.col("is_active") & F.col("_prev_observed_at").isNotNull()
    full = F.when(F.col("memory_total_bytes") != 0, 100 * F.col("memory_used_bytes") / F.col("memory_total_bytes"))
    executors = counter_steps(workers, also=kept).groupBy("app_id", "executor_id").agg(
        F.sum(F.when(held, F.col("core_count") * seconds)).alias("held"), F.sum(F.when(held, increment("task_duration"))).alias("busy"),
        F.max("peak_jvm_heap_memory_used_bytes").alias("heap"), F.max(full).alias("storage"),
        F.max(F.struct("observed_at", "workspace_id", "app_name")).alias("last"))
    apps = executors.groupBy("app_id").agg(
        F.count("*").alias("executors"), F.coalesce(F.sum("held"), F.lit(0.0)).alias("held_core_seconds"),
        (F.coalesce(F.sum("busy"), F.lit(0)) / 1000).alias("busy_core_seconds"), F.max("heap").alias("peak_heap_bytes"),
        F.max("storage").alias("peak_storage_percent"), F.max("last").alias("last"))
    spilled = stage_events.where("event = 'complete'").groupBy("app_id").agg(F.sum("disk_spilled_bytes").alias("disk_spilled_bytes"))
    use = F.when(F.col("held_core_seconds") != 0, 100 * F.col("busy_core_seconds") / F.col("held_core_seconds"))
    return apps.join(spilled, "app_id", "left").select(
        "app_id", "last.workspace_id", "last.app_name", "executors", "held_core_seconds", "busy_core_seconds", use.alias("core_use_percent"),
        "peak_heap_bytes", "peak_storage_percent", F.coalesce("disk_spilled_bytes", F.lit(0)).alias("disk_spilled_bytes"))


def task_slowdowns(profiles: DataFrame, days: int = 31) -> DataFrame:
    """Successful task runs beside the median duration and input of the same task's runs in the ``days`` before.

    A task's runs are cut into spans of ``days``, each also given the span before it, so a task
    with a long history is many windows of bounded length.
    """
    span, task = days * 24 * HOUR, ["workspace_id", "job_id", "task_name"]
    runs = profiles.where("termination_code = 'SUCCESS'").select(
        *task, "task_run_id", "end_time", "duration", "input_bytes", F.unix_micros("end_time").alias("at"))
    own = F.floor(F.col("at") / span)
    spans = runs.withColumn("span", F.explode(F.array(own, own + 1)))
    earlier = Window.partitionBy(*task, "span").orderBy("at").rangeBetween(-span, -1)
    usual = lambda value: F.percentile(value, F.lit(0.5)).over(earlier)
    compared = spans.select("*", F.count("*").over(earlier).alias("earlier_runs"), usual("duration").alias("usual_duration"),
                            usual("input_bytes").alias("usual_input_bytes")).where((F.col("span") == own) & (F.col("earlier_runs") > 0))
    growth = lambda value: F.when(F.col(f"usual_{value}") != 0, F.col(value) / F.col(f"usual_{value}"))
    return compared.select(
        "workspace_id", "task_run_id", "job_id", "task_name", "end_time", "earlier_runs", "duration", "usual_duration",
        growth("duration").alias("slowdown"), "input_bytes", "usual_input_bytes", growth("input_bytes").alias("input_growth"))


def failed_task_diagnosis(task_runs: DataFrame, job_events: DataFrame, job_ids: DataFrame, stage_events: DataFrame,
                          stage_ids: DataFrame, problems: DataFrame) -> DataFrame:
    """Each failed workflow task run with its failed Spark jobs, its first failed stage and its cluster's errors.

    ``problems`` are the clusters' logged errors. Log times are whole seconds, so errors are first
    gathered by second: a flood of them is at most 3,600 rows of an hour when they meet the task runs.
    """
    key = ["workspace_id", "task_run_id"]
    runs = task_runs.where("event = 'complete' AND termination_code != 'SUCCESS'").select(
        *key, "end_time", "start_time", "job_id", "run_id", "task_name", "cluster_id", "termination_code")
    failed = lambda events: events.where("event = 'complete' AND status = 'failed'")
    of_run = lambda ids, *on: ids.where("task_run_id IS NOT NULL").select(*on, "task_run_id")
    jobs = failed(job_events).join(of_run(job_ids, "app_id", "job_id"), ["app_id", "job_id"]).groupBy(*key).agg(
        F.count("*").alias("failed_spark_jobs"))
    first = F.min(F.struct("event_time", "app_id", "stage_id", "attempt_id", "stage_name"))["stage_name"]
    stages = failed(stage_events).join(of_run(stage_ids, "app_id", "stage_id"), ["app_id", "stage_id"]).groupBy(*key).agg(first.alias("failed_stage"))

    hour = lambda time: F.floor(F.unix_micros(time) / HOUR)
    seconds = problems.groupBy("cluster_id", "log_time").agg(
        F.count("*").alias("n"), F.min("message").alias("low"), F.max("message").alias("high")).withColumn("hour", hour("log_time"))
    ran = runs.where("start_time <= end_time").select(
        *key, "end_time", "start_time", "cluster_id", F.explode(F.sequence(hour("start_time"), hour("end_time"))).alias("hour"))
    errors = ran.join(seconds, ["cluster_id", "hour"]).where("log_time BETWEEN start_time AND end_time").groupBy(*key, "end_time").agg(
        F.sum("n").alias("error_records"), F.min(F.struct("log_time", "low"))["low"].alias("first_error"),
        F.max(F.struct("log_time", "high"))["high"].alias("last_error"))
    return runs.join(jobs, key, "left").join(stages, key, "left").join(errors, [*key, "end_time"], "left").select(
        *runs.columns, F.coalesce("failed_spark_jobs", F.lit(0)).alias("failed_spark_jobs"), "failed_stage",
        F.coalesce("error_records", F.lit(0)).alias("error_records"), "first_error", "last_error")
