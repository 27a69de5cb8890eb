"""Continuous cluster-log and pipeline-log records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runscope.operators import logs as lg
from runscope.operators import pipelines as pl
from runscope.streaming.common import SettlingSink, read_stream, run_until_caught_up

LOG_STREAM_COLUMNS = ("source", "hostname", "file_path", "line_no", "event_id", "log_type", "log_time",
                      "level", "message")


def cluster_log_records(lines: DataFrame, host_samples: DataFrame, resources: DataFrame) -> DataFrame:
    """Classified and parsed lines; stateless, so it runs on a stream as on a table.
    Host attributes come from the host samples as they are when the job starts."""
    parsed = lg.parse_log_lines(lg.classify_logs(lg.read_cluster_logs(lines), host_samples, resources))
    return parsed.select(F.lit("cluster").alias("source"), "hostname", "file_path", "line_no",
                         F.lit(None).cast("string").alias("event_id"), "log_type", "log_time", "level",
                         "message")


def pipeline_log_records(events: DataFrame) -> DataFrame:
    """Pipeline events as log records, one per event id."""
    logs = pl.shape_dataflow_logs(events).dropDuplicates(["event_id"])
    return logs.select(F.lit("pipeline").alias("source"), F.lit(None).cast("string").alias("hostname"),
                       F.lit(None).cast("string").alias("file_path"), F.lit(None).cast("long").alias("line_no"),
                       "event_id", F.col("event_type").alias("log_type"), F.col("timestamp").alias("log_time"),
                       "level", "message")


def stream_logs(spark: SparkSession, lines_source: str, lines_schema, events_source: str, events_schema,
                host_samples: DataFrame, resources: DataFrame, out_dir: str, checkpoint: str):
    """Cluster-log and pipeline-log sinks fed by files landing at the two sources.

    Copies of a pipeline event share its time, so each batch looks its ids up in
    the stored dates from its own earliest on; no event is too old to be stored.
    """
    lines = read_stream(spark, lines_source, lines_schema)
    run_until_caught_up(cluster_log_records(lines, host_samples, resources), f"{checkpoint}/cluster",
                        path=f"{out_dir}/cluster_logs")
    events = read_stream(spark, events_source, events_schema)
    run_until_caught_up(events, f"{checkpoint}/pipeline", sink=SettlingSink(
        f"{out_dir}/pipeline_logs", ["event_id"], "log_time", pipeline_log_records))
