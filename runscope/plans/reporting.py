"""Source coverage: rows received per dataset and workspace."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runscope.sources.tables import read_table

REPORTED_DATASETS = ("billing_usage", "job_runs", "pipeline_events", "query_history",
                     "spark_app_polls", "job_run_timeline", "job_versions")


def reporting_check(spark: SparkSession, tables_dir: str, datasets=REPORTED_DATASETS) -> DataFrame:
    """Per dataset and workspace, the number of rows received (copies included).

    Each table is counted by workspace first (a partial aggregate over the
    workspace column alone), so the union carries only small counts.
    """
    parts = [read_table(spark, tables_dir, name).groupBy("workspace_id")
             .agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("dataset"), "workspace_id", "rows")
             for name in datasets]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def cluster_reporting_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per cluster, the polls and executors received; listed clusters that sent nothing have zeros."""
    key = ["workspace_id", "cluster_id"]
    polls = read_table(spark, tables_dir, "spark_app_polls")
    received = polls.select(*key, F.struct("app_id", "observed_at").alias("poll"), "observed_at",
                            F.explode_outer(F.array_distinct("executors.id")).alias("executor"))
    listed = read_table(spark, tables_dir, "resources").where("resource_type = 'cluster'").select(
        "workspace_id", F.col("resource_id").alias("cluster_id"), F.col("name").alias("cluster_name"))
    return received.unionByName(listed, allowMissingColumns=True).groupBy(*key).agg(
        F.max("cluster_name").alias("cluster_name"), F.count_distinct("poll").alias("polls"),
        F.count_distinct("executor").alias("executors"), F.max("observed_at").alias("last_poll"))
