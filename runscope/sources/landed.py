"""Readers for landed monitoring payloads: Spark status polls, workflow runs,
pipeline event logs, SQL query history and billing.

Payloads land as Parquet or as JSON files (one document per line, or one per
file with ``multiline``). JSON needs its schema stated: inferring it would be
an extra full pass over the data. Each reader applies its time bounds right at
the scan, so they are pushed down to the files.
"""

from __future__ import annotations

from collections import namedtuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from runscope.functions.times import epoch_ms, pipeline_time
from runscope.sources.tables import read_table

# Poll context repeated on every element row of a Spark status payload.
POLL_CONTEXT = ("workspace_id", "cluster_id", "app_id", "app_name", "observed_at")
# Kinds of Spark status payload, each an array column of the poll rows.
SPARK_STATUS_KINDS = ("jobs", "stages", "executors", "rdds")


def read_landed(spark: SparkSession, path: str, fmt: str = "parquet",
                schema: T.StructType | str | None = None, multiline: bool = False) -> DataFrame:
    """Read one landed dataset (a file, a folder or a glob) as Parquet or JSON."""
    if fmt == "parquet":
        reader = spark.read if schema is None else spark.read.schema(schema)
        return reader.parquet(path)
    if fmt == "json":
        if schema is None:
            raise ValueError("JSON payloads need their schema stated")
        return spark.read.schema(schema).option("multiLine", multiline).option("mode", "PERMISSIVE").json(path)
    raise ValueError(f"unknown format {fmt!r}")


def read_spark_polls(spark: SparkSession, path: str, since=None, **read) -> DataFrame:
    """Spark status polls (one row per application per poll) observed at or after ``since``."""
    polls = read_landed(spark, path, **read)
    if since is not None:
        polls = polls.where(F.col("observed_at") >= F.lit(since).cast("timestamp"))
    return polls


def read_spark_status(spark: SparkSession, path: str, kind: str, since=None, **read) -> DataFrame:
    """One payload kind of the Spark status polls, one row per element.

    ``kind`` is ``applications`` (the poll rows without their arrays) or one
    of ``SPARK_STATUS_KINDS``; element fields become columns beside the poll
    context. Stages keep their nested ``tasks``.
    """
    polls = read_spark_polls(spark, path, since, **read)
    if kind == "applications":
        return polls.select(*POLL_CONTEXT)
    if kind not in SPARK_STATUS_KINDS:
        raise ValueError(f"unknown Spark status kind {kind!r}")
    return polls.select(*POLL_CONTEXT, F.explode(kind).alias("_e")).select(*POLL_CONTEXT, "_e.*")


def read_job_runs(spark: SparkSession, path: str, since=None, **read) -> DataFrame:
    """Workflow run snapshots whose run started at or after ``since`` (epoch ms start)."""
    runs = read_landed(spark, path, **read)
    if since is not None:
        runs = runs.where(F.col("start_time") >= epoch_ms(F.lit(since).cast("timestamp")))
    return runs


def read_pipeline_events(spark: SparkSession, path: str, since=None, **read) -> DataFrame:
    """Pipeline event log rows. ``since`` keeps events at or after it; the
    text timestamp is compared after parsing, so unparsable times are kept for
    the validity checks downstream to reject."""
    events = read_landed(spark, path, **read)
    if since is not None:
        t = pipeline_time("timestamp")
        events = events.where(t.isNull() | (t >= F.lit(since).cast("timestamp")))
    return events


def read_query_history(spark: SparkSession, path: str, since=None, until=None, **read) -> DataFrame:
    """Query history entries that started in [since, until) (epoch ms start)."""
    q = read_landed(spark, path, **read)
    start = F.col("query_start_time_ms")
    if since is not None:
        q = q.where(start >= epoch_ms(F.lit(since).cast("timestamp")))
    if until is not None:
        q = q.where(start < epoch_ms(F.lit(until).cast("timestamp")))
    return q


Billing = namedtuple("Billing", ["usage", "prices", "job_versions", "timeline"])


def read_billing(spark: SparkSession, tables_dir: str, day=None, workspace_id=None) -> Billing:
    """One usage day (all days when ``day`` is None), optionally one workspace,
    with the price list, job versions and run timeline beside it."""
    usage = read_table(spark, tables_dir, "billing_usage")
    timeline = read_table(spark, tables_dir, "job_run_timeline")
    jobs = read_table(spark, tables_dir, "job_versions")
    if day is not None:
        usage = usage.where(F.col("usage_date") == F.lit(str(day)).cast("date"))
    if workspace_id is not None:
        usage = usage.where(F.col("workspace_id") == F.lit(workspace_id))
        timeline = timeline.where(F.col("workspace_id") == F.lit(workspace_id))
        jobs = jobs.where(F.col("workspace_id") == F.lit(workspace_id))
    prices = read_table(spark, tables_dir, "list_prices")
    return Billing(usage, prices, jobs, timeline)
