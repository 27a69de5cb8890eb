"""Cost attribution jobs over billing, prices, job versions and run timelines."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from runscope.operators import billing, chargeback, cost, cost_reports, pipelines, sql_history
from runscope.sources.tables import Tables

DEFAULT_DAY = dt.date(2026, 10, 15)
FORECAST_FROM = dt.date(2026, 11, 18)


def priced_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return cost.priced_usage(t.billing_usage, t.list_prices)


def sku_priced_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return cost.sku_priced_usage(t.billing_usage, t.list_prices)


def latest_job_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cost.latest_job_versions(Tables(spark, tables_dir).job_versions)


def cost_per_job_run(spark: SparkSession, tables_dir: str, day=DEFAULT_DAY,
                     include_identity: bool = True) -> DataFrame:
    t = Tables(spark, tables_dir)
    return cost.cost_per_job_run(t.billing_usage, t.list_prices, t.job_versions, day,
                                 include_identity)


def cost_per_job(spark: SparkSession, tables_dir: str, day=DEFAULT_DAY,
                 include_identity: bool = True) -> DataFrame:
    t = Tables(spark, tables_dir)
    return cost.cost_per_job(t.billing_usage, t.list_prices, t.job_versions, day, include_identity)


def usage_on_timeline(spark: SparkSession, tables_dir: str, day=DEFAULT_DAY) -> DataFrame:
    t = Tables(spark, tables_dir)
    return cost.usage_on_timeline(t.billing_usage, t.job_run_timeline, day)


def attempt_cost(spark: SparkSession, tables_dir: str, day=DEFAULT_DAY) -> DataFrame:
    t = Tables(spark, tables_dir)
    return cost.attempt_cost(t.billing_usage, t.list_prices, t.job_run_timeline, day)


def failure_cost(spark: SparkSession, tables_dir: str, day=DEFAULT_DAY,
                 include_identity: bool = True) -> DataFrame:
    t = Tables(spark, tables_dir)
    return cost.failure_cost(t.billing_usage, t.list_prices, t.job_run_timeline, t.job_versions,
                             day, include_identity)


def repair_cost(spark: SparkSession, tables_dir: str, day=DEFAULT_DAY,
                include_identity: bool = True) -> DataFrame:
    t = Tables(spark, tables_dir)
    return cost.repair_cost(t.billing_usage, t.list_prices, t.job_run_timeline, t.job_versions,
                            day, include_identity)


def usage_events(spark: SparkSession, tables_dir: str, day=DEFAULT_DAY,
                 include_identity: bool = True) -> DataFrame:
    t = Tables(spark, tables_dir)
    return cost.usage_events(t.billing_usage, t.job_versions, t.workspaces, t.resources, day,
                             include_identity)


def merged_tags(spark: SparkSession, tables_dir: str, day=DEFAULT_DAY) -> DataFrame:
    t = Tables(spark, tables_dir)
    return cost.merged_tags(t.billing_usage, t.job_versions, day)


def workspace_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cost.workspace_lookup(Tables(spark, tables_dir).workspaces)


def period_comparison(spark: SparkSession, tables_dir: str, as_of=None, measure="consumption",
                      jobs_only=False, by="none") -> DataFrame:
    t = Tables(spark, tables_dir)
    return cost_reports.period_comparison(t.billing_usage, t.list_prices, as_of, measure,
                                          jobs_only, by)


def daily_usage(spark: SparkSession, tables_dir: str, as_of=None, measure="consumption",
                by="total") -> DataFrame:
    t = Tables(spark, tables_dir)
    return cost_reports.daily_usage(t.billing_usage, t.list_prices, t.resources, as_of, measure, by)


def weekly_workspace_spend(spark: SparkSession, tables_dir: str, as_of=None, k=100) -> DataFrame:
    t = Tables(spark, tables_dir)
    return cost_reports.weekly_workspace_spend(t.billing_usage, t.list_prices, t.workspaces, as_of, k)


def daily_top_job_spend(spark: SparkSession, tables_dir: str, as_of=None, k=20) -> DataFrame:
    t = Tables(spark, tables_dir)
    return cost_reports.daily_top_job_spend(t.billing_usage, t.list_prices, t.job_versions,
                                            t.workspaces, as_of, k)


def top_jobs_by_user(spark: SparkSession, tables_dir: str, as_of=None, k=20) -> DataFrame:
    t = Tables(spark, tables_dir)
    return cost_reports.top_jobs_by_user(t.billing_usage, t.list_prices, t.job_versions,
                                         t.workspaces, as_of, k)


def most_expensive(spark: SparkSession, tables_dir: str, as_of=None, grain="job", k=100) -> DataFrame:
    t = Tables(spark, tables_dir)
    return cost_reports.most_expensive(t.billing_usage, t.list_prices, t.job_versions, as_of,
                                       grain, k)


def failure_leaders(spark: SparkSession, tables_dir: str, as_of=None, k=100) -> DataFrame:
    t = Tables(spark, tables_dir)
    return cost_reports.failure_leaders(t.billing_usage, t.list_prices, t.job_run_timeline,
                                        t.job_versions, as_of, k)


def repair_leaders(spark: SparkSession, tables_dir: str, as_of=None, k=100) -> DataFrame:
    t = Tables(spark, tables_dir)
    return cost_reports.repair_leaders(t.billing_usage, t.list_prices, t.job_run_timeline,
                                       t.job_versions, as_of, k)


def cost_deviation(spark: SparkSession, tables_dir: str, as_of=None, k=100) -> DataFrame:
    t = Tables(spark, tables_dir)
    return cost_reports.cost_deviation(t.billing_usage, t.list_prices, t.job_versions, as_of, k)


def approx_cost_deviation(spark: SparkSession, tables_dir: str, as_of=None, k=100) -> DataFrame:
    t = Tables(spark, tables_dir)
    return cost_reports.cost_deviation(t.billing_usage, t.list_prices, t.job_versions, as_of, k,
                                       approximate=True)


def weekly_cost_growth(spark: SparkSession, tables_dir: str, as_of=None, k=100) -> DataFrame:
    t = Tables(spark, tables_dir)
    return cost_reports.weekly_cost_growth(t.billing_usage, t.list_prices, t.job_versions, as_of, k)


def tag_chargeback(spark: SparkSession, tables_dir: str, tag: str = "team") -> DataFrame:
    t = Tables(spark, tables_dir)
    return chargeback.tag_chargeback(t.billing_usage, t.list_prices, t.job_versions, tag)


def warehouse_query_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    queries = sql_history.query_facts(t.query_history, "warehouse_id", "start_time", "end_time", "status")
    return chargeback.warehouse_query_cost(t.billing_usage, t.list_prices, queries)


def idle_cluster_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return chargeback.idle_cluster_cost(t.billing_usage, t.list_prices, t.host_samples)


def dataflow_unit_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return chargeback.dataflow_unit_cost(t.billing_usage, t.list_prices, pipelines.update_events(t.pipeline_events),
                                         pipelines.flow_events_from(pipelines.flows(t.pipeline_events)))


def usage_price_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return billing.usage_price_audit(t.billing_usage, t.list_prices)


def spend_forecast(spark: SparkSession, tables_dir: str, as_of: dt.date = FORECAST_FROM) -> DataFrame:
    t = Tables(spark, tables_dir)
    return billing.spend_forecast(t.billing_usage, t.list_prices, as_of)
