"""The whole collection job: every telemetry dataset stored by day, and what each workspace delivered."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runscope.functions.times import utc_date
from runscope.operators.cost import redact_identity
from runscope.operators import pipelines as pl
from runscope.plans import pipelines, runs, sparkapp, sql_history
from runscope.session import fresh_output_dir
from runscope.sources.tables import Tables

# Each dataset's query and the column with the time of its rows; where that depends on the event, both columns.
DATASETS = {
    "job_run_events": (runs.job_run_events, "event_time"),
    "task_run_events": (runs.task_run_events, "event_time"),
    "job_run_summary": (runs.job_run_summary, "observed_at"),
    "spark_job_events": (sparkapp.spark_job_events, "event_time"),
    "spark_stage_events": (sparkapp.spark_stage_events, "event_time"),
    "spark_task_events": (sparkapp.spark_task_events, "event_time"),
    "skipped_stages": (sparkapp.skipped_stages, "event_time"),
    "executor_samples": (sparkapp.executor_samples, "observed_at"),
    "rdd_samples": (sparkapp.rdd_samples, "observed_at"),
    "query_events": (sql_history.query_events, "end_time"),
    "dataflow_logs": (pipelines.dataflow_logs, "timestamp"),
    "update_events": (pipelines.update_events, ("creation_time", "completion_time")),
    "flow_events": (pipelines.flow_events, ("queue_start_time", "completion_time")),
}


def _flow_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metrics and expectations of each completed flow, with its completion time."""
    done = pl.flow_events_from(pl.flows(Tables(spark, tables_dir).pipeline_events)).where("event = 'complete'")
    return done.select(*pl.FLOW_KEY, "completion_time", "backlog_bytes", "backlog_file_count", "output_row_count",
                       "dropped_record_count", "expectations")


# Stored beside the datasets above; they repeat samples or flows that are counted there.
DETAILS = {
    "rdd_distribution_samples": (sparkapp.rdd_distribution_samples, "observed_at"),
    "rdd_partition_samples": (sparkapp.rdd_partition_samples, "observed_at"),
    "flow_results": (_flow_results, "completion_time"),
}


def _store(rows: DataFrame, time, path: str) -> None:
    if isinstance(time, tuple):
        start, end = time
        rows = rows.withColumn("row_time", F.when(F.col("event") == "complete", F.col(end)).otherwise(F.col(start)))
    else:
        rows = rows.withColumn("row_time", F.col(time))
    (rows.where(F.col("row_time").isNotNull()).withColumn("date", utc_date("row_time"))
     .write.mode("overwrite").partitionBy("date").parquet(path))


def telemetry_refresh(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                      include_identity: bool = False) -> DataFrame:
    """Store every dataset below ``out_dir``, one folder each by UTC date, and count rows per workspace and day.

    Each dataset is replaced whole from everything landed, since a late poll can change or move
    rows of earlier days. So a repeated run changes nothing. Rows without a time aren't stored.
    """
    out = out_dir or fresh_output_dir(spark, "telemetry")
    for name, (query, time) in (DATASETS | DETAILS).items():
        _store(redact_identity(query(spark, tables_dir), include_identity), time, f"{out}/{name}")

    def delivered(name: str) -> DataFrame:
        return spark.read.parquet(f"{out}/{name}").groupBy("workspace_id", F.col("date").cast("date").alias("date")).agg(
            F.count("*").alias("row_count"), F.min("row_time").alias("first_time"), F.max("row_time").alias("last_time")).select(
            F.lit(name).alias("dataset"), "workspace_id", "date", "row_count", "first_time", "last_time")

    return reduce(DataFrame.unionByName, map(delivered, DATASETS))
