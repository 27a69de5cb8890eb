"""Landed tables: one Parquet dataset per table name below a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The telemetry and billing tables the jobs read, as landed.
TABLE_NAMES = (
    "workspaces", "resources", "list_prices", "job_versions", "job_run_timeline",
    "billing_usage", "job_runs", "pipeline_events", "query_history",
    "spark_app_polls", "log_lines", "host_samples",
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one landed table. Filters and projections applied later reach the scan."""
    return spark.read.parquet(table_path(tables_dir, name))


class Tables:
    """Lazy accessor: ``Tables(spark, dir).billing_usage`` reads that table."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.tables_dir, name)

    def schema_of(self, name: str):
        return read_table(self.spark, self.tables_dir, name).schema

    def path(self, name: str) -> str:
        return table_path(self.tables_dir, name)
