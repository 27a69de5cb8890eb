"""Publishing jobs: the daily cost refresh, the price lookup and event export.

Each writes below ``out_dir`` (by default a new folder below the session's
shared folder) and returns what it stored, read back.
"""

from __future__ import annotations

import datetime as dt
import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runscope.operators import chargeback, cost, cost_reports, runs
from runscope.plans.cost import DEFAULT_DAY
from runscope.session import fresh_output_dir
from runscope.sources import sinks
from runscope.sources.tables import Tables

log = logging.getLogger(__name__)


def price_lookup(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Replace the price lookup table whole and return it."""
    out = out_dir or fresh_output_dir(spark, "price_lookup")
    path = f"{out}/price_lookup"
    sinks.replace_table(cost.price_lookup(Tables(spark, tables_dir).list_prices), path)
    return spark.read.parquet(path)


def usage_reject_reason():
    """Why a usage row fails the checks the cost queries rely on; NULL when it passes."""
    return (F.when(F.col("usage_quantity").isNull(), F.lit("usage_quantity is missing"))
            .when(F.col("usage_start_time").isNull() | F.col("usage_end_time").isNull(),
                  F.lit("usage time is missing"))
            .when(F.col("sku_name").isNull() | F.col("cloud").isNull(), F.lit("sku or cloud is missing")))


JOB_COST_QUERIES = ("jobs_cost_list_cost_per_job_run", "jobs_cost_list_cost_per_job",
                    "jobs_cost_frequent_failures", "jobs_cost_most_retries")


def run_daily_cost_refresh(spark: SparkSession, tables_dir: str, out_dir: str, day=DEFAULT_DAY,
                           include_identity: bool = False, enabled=None) -> dict[str, bool]:
    """Recompute one usage day: usage events, the price lookup and the enabled cost results.

    All new results of the day are published at once; other days stay. A failing cost query is
    logged, keeps its published result and does not stop the others. Returns which queries succeeded.
    """
    t = Tables(spark, tables_dir)
    out = sinks.Publication(spark, out_dir)
    # The day's usage feeds every output below; it is read from the scan once.
    usage = cost.usage_for_day(t.billing_usage, day).persist()
    checked = usage.withColumn("reject_reason", usage_reject_reason())
    of_day = lambda rows: rows.withColumn("day", F.lit(str(day)).cast("date"))
    good = checked.where(F.col("reject_reason").isNull()).drop("reject_reason")
    out.write(of_day(checked.where(F.col("reject_reason").isNotNull())), "rejected_usage", [day])
    out.write(of_day(cost.usage_events(good, t.job_versions, t.workspaces, t.resources, None, include_identity)), "usage_events", [day])
    sinks.replace_table(cost.price_lookup(t.list_prices), f"{out_dir}/price_lookup")
    costs = (good, t.list_prices, t.job_run_timeline)
    attempts = None

    def shared_attempts() -> DataFrame:
        nonlocal attempts
        attempts = attempts or cost.attempt_costs(*costs, day).persist()
        return attempts

    builders = dict(zip(JOB_COST_QUERIES, (
        lambda: cost.cost_per_job_run(good, t.list_prices, t.job_versions, day, include_identity),
        lambda: cost.cost_per_job(good, t.list_prices, t.job_versions, day, include_identity),
        lambda: cost.failure_cost(*costs, t.job_versions, day, include_identity, shared_attempts()),
        lambda: cost.repair_cost(*costs, t.job_versions, day, include_identity, shared_attempts()))))
    status = {}
    for query_id in (enabled or builders):
        try:
            out.write(cost.tag_cost_result(builders[query_id](), query_id, day), query_id, [day])
            status[query_id] = True
        except Exception:
            log.exception("cost query %s failed for %s", query_id, day)
            status[query_id] = False
    out.publish()
    for rows in filter(None, (usage, attempts)):
        rows.unpersist()
    return status


def published_job_costs(spark: SparkSession, out_dir: str) -> DataFrame:
    """The published results of all cost queries and days, stacked."""
    columns = [F.col(n).cast(t).alias(n) for n, t in cost.JOB_COST_COLUMNS]
    found = [sinks.read_published(spark, out_dir, query_id) for query_id in JOB_COST_QUERIES]
    none = spark.createDataFrame([], ", ".join(f"{n} {t}" for n, t in cost.JOB_COST_COLUMNS))
    return reduce(DataFrame.unionByName, [rows.select(*columns) for rows in found if rows is not None], none)


def daily_cost_refresh(spark: SparkSession, tables_dir: str, day=DEFAULT_DAY,
                       out_dir: str | None = None, include_identity: bool = True) -> DataFrame:
    """Run the daily refresh and return the day's stored job-cost rows.

    Raises after all queries have run if one of them failed.
    """
    out = out_dir or fresh_output_dir(spark, "daily_cost_refresh")
    status = run_daily_cost_refresh(spark, tables_dir, out, day, include_identity)
    if failed := [query_id for query_id, done in status.items() if not done]:
        raise RuntimeError(f"cost queries failed for {day}: {', '.join(failed)}")
    return published_job_costs(spark, out).where(F.col("day") == F.lit(str(day)).cast("date"))


def late_usage_restatement(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                           include_identity: bool = True) -> DataFrame:
    """Publish all cost results of every day with late billing records anew, and return how far job costs moved.

    The results of other days stay.
    """
    t = Tables(spark, tables_dir)
    out = out_dir or fresh_output_dir(spark, "late_usage_restatement")
    chargeback.late_usage_restatement(t.billing_usage, t.list_prices).write.mode("overwrite").parquet(f"{out}/restatement")
    moved = spark.read.parquet(f"{out}/restatement")
    days = sorted(r["usage_date"] for r in moved.select("usage_date").distinct().collect())
    if not days:
        return moved
    lo, hi = days[0], days[-1] + dt.timedelta(days=1)
    usage = t.billing_usage.where(F.col("usage_date").isin(days))
    results = dict(zip(JOB_COST_QUERIES, (
        cost_reports.cost_per_job_run_daily(usage, t.list_prices, t.job_versions, lo, hi),
        cost_reports.cost_per_job_daily(usage, t.list_prices, t.job_versions, lo, hi),
        cost_reports.failure_cost_daily(usage, t.list_prices, t.job_run_timeline, t.job_versions, lo, hi).where(F.col("day").isin(days)),
        cost_reports.repair_cost_daily(usage, t.list_prices, t.job_run_timeline, t.job_versions, days))))
    publication = sinks.Publication(spark, out)
    for query_id, result in results.items():
        publication.write(cost.tag_cost_result(cost.redact_identity(result, include_identity), query_id, F.col("day")), query_id, days)
    publication.publish()
    return moved


def export_events(spark: SparkSession, tables_dir: str, event_type: str = "WorkflowJobRunEvent",
                  out_dir: str | None = None, static_tags: dict[str, str] | None = None, export: str = "all") -> DataFrame:
    """Append run events to an event store by type and date and return the store; a repeated ``export`` adds nothing."""
    out = out_dir or fresh_output_dir(spark, "events")
    sinks.write_events(runs.job_run_events(Tables(spark, tables_dir).job_runs), event_type,
                       f"{out}/events", static_tags=static_tags, export=export)
    return sinks.read_events(spark, f"{out}/events")
