"""Spend reports over a period of usage days.

A period ``a..b`` relative to ``as_of`` covers usage dates from ``as_of - a``
days (inclusive) to ``as_of - b`` days (exclusive). Reports that stack a daily
cost query over every day of a period group by ``usage_date`` as well, which is
the same result as evaluating the query day by day, in one plan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runscope.functions.times import day_start, utc_date, whole_seconds_between
from runscope.operators.cost import (
    ATTEMPT_CHUNK_SECONDS, FAILED_STATES, _earliest, _timeline_match, is_job_sku, job_names, price_usage, terminal_attempt_costs,
    prices_for_join, resource_names, usage_in_period, workspace_names,
)
from runscope.operators.percentiles import exact_percentiles

DEFAULT_AS_OF = dt.date(2026, 12, 2)


def as_date(value) -> dt.date:
    if value is None:
        return DEFAULT_AS_OF
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value)[:10])


def period(as_of, a: int, b: int) -> tuple[dt.date, dt.date]:
    """The [lo, hi) usage dates of period a..b before as_of."""
    d = as_date(as_of)
    return d - dt.timedelta(days=a), d - dt.timedelta(days=b)


def _in(c: Column, lo: dt.date, hi: dt.date) -> Column:
    return (c >= F.lit(lo)) & (c < F.lit(hi))


def top_k(df: DataFrame, k: int, *order: Column) -> DataFrame:
    """Top ``k`` rows by ``order``: a per-partition top-k merged on one task."""
    return df.orderBy(*order).limit(k)


def _measure_value(usage: DataFrame, prices: DataFrame, measure: str) -> DataFrame:
    """Adds ``_value``: the quantity, or its list cost summed over every valid price
    (an unpriced record adds 0)."""
    if measure == "consumption":
        return usage.withColumn("_value", F.col("usage_quantity"))
    if measure != "cost":
        raise ValueError(f"measure must be 'consumption' or 'cost', not {measure!r}")
    p = prices_for_join(prices)
    cond = (
        (F.col("cloud") == F.col("_p_cloud")) & (F.col("sku_name") == F.col("_p_sku"))
        & (F.col("usage_start_time") >= F.col("price_start_time"))
        & (F.col("price_end_time").isNull() | (F.col("usage_end_time") <= F.col("price_end_time")))
    )
    return usage.join(p, cond, "left").withColumn(
        "_value", F.coalesce(F.col("usage_quantity") * F.col("list_price"),
                             F.lit(0).cast("decimal(37,12)")))


def period_comparison(usage: DataFrame, prices: DataFrame, as_of=None, measure: str = "consumption",
                      jobs_only: bool = False, by: str = "none") -> DataFrame:
    """Consumption or list cost of the last 31 days against the span 61 days earlier,
    in one scan of both periods."""
    cur_lo, cur_hi = period(as_of, 31, 0)
    prev_lo, prev_hi = period(as_of, 92, 61)
    d = F.col("usage_date")
    u = usage.where(_in(d, cur_lo, cur_hi) | _in(d, prev_lo, prev_hi))
    if jobs_only:
        u = u.where(is_job_sku(F.col("sku_name")))
    u = u.select("sku_name", "cloud", "usage_start_time", "usage_end_time", "usage_date",
                 "usage_quantity")
    v = _measure_value(u, prices, measure)
    zero = F.lit(0)
    sums = [
        F.sum(F.when(_in(d, cur_lo, cur_hi), F.col("_value")).otherwise(zero)).alias("current_value"),
        F.sum(F.when(_in(d, prev_lo, prev_hi), F.col("_value")).otherwise(zero)).alias("previous_value"),
    ]
    if by == "sku":
        out = v.groupBy("sku_name").agg(*sums)
    else:
        # A global aggregate: exactly one row, also when neither period has usage.
        out = v.agg(*sums).fillna(0).withColumn("sku_name", F.lit(None).cast("string"))
    return out.select("sku_name", F.col("current_value").cast("double").alias("current_value"),
                      F.col("previous_value").cast("double").alias("previous_value"))


def daily_usage(usage: DataFrame, prices: DataFrame, resources: DataFrame, as_of=None,
                measure: str = "consumption", by: str = "total") -> DataFrame:
    """Daily consumption or cost over 31 days: total, by SKU, warehouse, job cluster
    or other cluster."""
    lo, hi = period(as_of, 31, 0)
    u = usage.where(_in(F.col("usage_date"), lo, hi)).select(
        "sku_name", "cloud", "usage_start_time", "usage_end_time", "usage_date", "usage_quantity",
        F.col("usage_metadata.cluster_id").alias("cluster_id"),
        F.col("usage_metadata.warehouse_id").alias("warehouse_id"))
    if by == "total":
        group = F.lit(None).cast("string")
    elif by == "sku":
        group = F.col("sku_name")
    elif by == "warehouse":
        u = u.join(resource_names(resources, "warehouse", "warehouse"),
                   F.col("warehouse_id") == F.col("_warehouse_id"), "inner")
        u = u.where(F.col("warehouse_name").isNotNull())
        group = F.col("warehouse_name")
    elif by in ("job_cluster", "cluster"):
        u = u.join(resource_names(resources, "cluster", "cluster"),
                   F.col("cluster_id") == F.col("_cluster_id"), "inner")
        is_job = F.col("cluster_name").startswith("job")
        u = u.where(F.col("cluster_name").isNotNull() & (is_job if by == "job_cluster" else ~is_job))
        group = F.col("cluster_name")
    else:
        raise ValueError(f"unknown grouping {by!r}")
    v = _measure_value(u, prices, measure)
    return v.groupBy(F.col("usage_date").alias("day"), group.alias("group_value")).agg(
        F.sum("_value").cast("double").alias("value"))


def _priced_job_usage(usage: DataFrame, prices: DataFrame, lo, hi, need_run: bool) -> DataFrame:
    u = usage_in_period(usage, lo, hi).where(
        is_job_sku(F.col("sku_name")) & F.col("usage_metadata.job_id").isNotNull())
    if need_run:
        u = u.where(F.col("usage_metadata.job_run_id").isNotNull())
    u = u.select("record_id", "workspace_id", "sku_name", "cloud", "usage_start_time",
                 "usage_end_time", "usage_date", "usage_quantity",
                 F.col("usage_metadata.job_id").alias("job_id"),
                 F.col("usage_metadata.job_run_id").alias("run_id"),
                 F.col("identity_metadata.run_as").alias("run_as"))
    return price_usage(u, prices)


def cost_per_job_daily(usage: DataFrame, prices: DataFrame, job_versions: DataFrame,
                       lo, hi) -> DataFrame:
    """cost_per_job for every usage day in [lo, hi), stacked, with a ``day`` column."""
    priced = _priced_job_usage(usage, prices, lo, hi, need_run=False)
    agg = priced.groupBy(F.col("usage_date").alias("day"), "workspace_id", "job_id").agg(
        F.count_distinct("run_id").alias("runs"), F.sum("list_cost").alias("list_cost"),
        _earliest("run_as", "usage_start_time", "record_id").alias("run_as"),
        F.max("usage_end_time").alias("last_seen_date"))
    return agg.join(job_names(job_versions), ["workspace_id", "job_id"], "left").select(
        "day", "workspace_id", "job_id", "job_name", "runs", "run_as",
        F.col("list_cost").cast("double").alias("list_cost"), "last_seen_date")


def cost_per_job_run_daily(usage: DataFrame, prices: DataFrame, job_versions: DataFrame,
                           lo, hi, exact: bool = False) -> DataFrame:
    """cost_per_job_run for every usage day in [lo, hi), stacked, with a ``day`` column.

    ``exact`` keeps ``list_cost`` as the exact DECIMAL sum, for callers that
    aggregate it further and cast to double last.
    """
    priced = _priced_job_usage(usage, prices, lo, hi, need_run=True)
    agg = priced.groupBy(F.col("usage_date").alias("day"), "workspace_id", "job_id", "run_id").agg(
        F.sum("list_cost").alias("list_cost"),
        _earliest("run_as", "usage_start_time", "record_id").alias("run_as"),
        F.max("usage_end_time").alias("last_seen_date"))
    return agg.join(job_names(job_versions), ["workspace_id", "job_id"], "left").select(
        "day", "workspace_id", "job_id", "run_id", "job_name", "run_as",
        F.col("list_cost") if exact else F.col("list_cost").cast("double").alias("list_cost"),
        "last_seen_date")


def attempt_costs_daily(usage: DataFrame, prices: DataFrame, timeline: DataFrame, lo, hi,
                        chunk_seconds: int = ATTEMPT_CHUNK_SECONDS) -> DataFrame:
    """attempt_cost for every usage day in [lo, hi); each day's running sums are separate."""
    u = usage_in_period(usage, lo, hi).where(is_job_sku(F.col("sku_name"))).select(
        "record_id", "workspace_id", "sku_name", "cloud", "usage_start_time", "usage_end_time",
        "usage_date", "usage_quantity", F.col("usage_metadata.job_id").alias("job_id"),
        F.col("usage_metadata.job_run_id").alias("run_id"),
        F.col("identity_metadata.run_as").alias("run_as"))
    m = price_usage(_timeline_match(u, timeline), prices)
    return terminal_attempt_costs(m, ["usage_date", "workspace_id", "job_id", "run_id"], chunk_seconds).select(
        F.col("usage_date").alias("day"), "workspace_id", "job_id", "run_id", "record_id",
        "result_state", "usage_end_time", "period_end_time", "run_as", "attempt_cost")


def failure_cost_daily(usage: DataFrame, prices: DataFrame, timeline: DataFrame,
                       job_versions: DataFrame, lo, hi) -> DataFrame:
    """failure_cost for every day in [lo, hi), stacked, with a ``day`` column."""
    terminal = timeline.where(
        F.col("result_state").isNotNull()
        & (F.col("period_end_time") >= day_start(F.lit(lo)))
        & (F.col("period_end_time") < day_start(F.lit(hi))))
    counts = terminal.groupBy(utc_date("period_end_time").alias("day"), "workspace_id", "job_id").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(F.col("result_state").isin(*FAILED_STATES)).alias("failures"),
        F.max("period_end_time").alias("last_seen_date"))
    failed = attempt_costs_daily(usage, prices, timeline, lo, hi).where(
        F.col("result_state").isin(*FAILED_STATES))
    cost = failed.groupBy("day", "workspace_id", "job_id").agg(
        F.sum("attempt_cost").alias("list_cost"),
        _earliest("run_as", "usage_end_time", "record_id").alias("run_as"))
    return (counts.join(cost, ["day", "workspace_id", "job_id"], "left")
            .join(job_names(job_versions), ["workspace_id", "job_id"], "left")
            .select("day", "workspace_id", "job_id", "job_name", "runs", "run_as", "failures",
                    F.col("list_cost").cast("double").alias("list_cost"), "last_seen_date"))


def _repaired_runs(timeline: DataFrame) -> DataFrame:
    """Runs with more than one terminal row in all history."""
    terminal = timeline.where(F.col("result_state").isNotNull())
    return terminal.groupBy("workspace_id", "job_id", "run_id").agg(
        F.count(F.lit(1)).alias("_terminal_rows"), F.min("period_end_time").alias("_first_end"),
        F.max(F.when(F.col("result_state") == "SUCCEEDED", F.col("period_end_time"))).alias("_success"),
    ).where(F.col("_terminal_rows") > 1)


def _unsuccessful_cost_daily(usage: DataFrame, prices: DataFrame, timeline: DataFrame, lo, hi) -> DataFrame:
    unsuccessful = attempt_costs_daily(usage, prices, timeline, lo, hi).where(
        F.col("result_state") != "SUCCEEDED")
    return unsuccessful.groupBy("day", "workspace_id", "job_id", "run_id").agg(
        F.sum("attempt_cost").alias("list_cost"),
        _earliest("run_as", "usage_end_time", "record_id").alias("run_as"))


def repair_cost_daily(usage: DataFrame, prices: DataFrame, timeline: DataFrame,
                      job_versions: DataFrame, days: list[dt.date]) -> DataFrame:
    """repair_cost for each of ``days``, stacked, with a ``day`` column; every day lists all repaired runs."""
    runs = _repaired_runs(timeline).withColumn("day", F.explode(F.array(*map(F.lit, days))))
    cost = _unsuccessful_cost_daily(usage, prices, timeline, min(days), max(days) + dt.timedelta(days=1))
    return (runs.join(cost, ["day", "workspace_id", "job_id", "run_id"], "left")
            .join(job_names(job_versions), ["workspace_id", "job_id"], "left")
            .select("day", "workspace_id", "job_id", "run_id", "job_name", "run_as",
                    (F.col("_terminal_rows") - 1).alias("repairs"),
                    F.col("list_cost").cast("double").alias("list_cost"),
                    whole_seconds_between("_first_end", "_success").alias("repair_time_seconds")))


def most_expensive(usage: DataFrame, prices: DataFrame, job_versions: DataFrame, as_of=None,
                   grain: str = "job", k: int = 100) -> DataFrame:
    """Dearest jobs or runs over 31 days with the latest run count and last seen time."""
    lo, hi = period(as_of, 31, 0)
    if grain == "job":
        rows = cost_per_job_daily(usage, prices, job_versions, lo, hi).withColumn(
            "run_id", F.lit(None).cast("string"))
        runs = F.max_by("runs", "last_seen_date")
    elif grain == "run":
        rows = cost_per_job_run_daily(usage, prices, job_versions, lo, hi).withColumn(
            "runs", F.lit(None).cast("bigint"))
        runs = F.lit(None).cast("bigint")
    else:
        raise ValueError(f"grain must be 'job' or 'run', not {grain!r}")
    key = ["workspace_id", "job_id", "run_id", "job_name", "run_as"]
    g = rows.groupBy(*key).agg(F.sum("list_cost").alias("list_cost"), runs.alias("runs"),
                               F.max("last_seen_date").alias("last_seen_date"))
    return top_k(g, k, F.col("list_cost").desc(), *[F.col(c).asc_nulls_first() for c in key]).select(
        *key[:3], "job_name", "run_as", "list_cost", "runs", "last_seen_date")


def failure_leaders(usage: DataFrame, prices: DataFrame, timeline: DataFrame,
                    job_versions: DataFrame, as_of=None, k: int = 100) -> DataFrame:
    """Jobs with the most terminal runs over 31 days, with failures and failure cost."""
    lo, hi = period(as_of, 31, 0)
    rows = failure_cost_daily(usage, prices, timeline, job_versions, lo, hi)
    key = ["workspace_id", "job_id", "job_name", "run_as"]
    g = rows.groupBy(*key).agg(F.sum("runs").alias("runs"), F.sum("failures").alias("failures"),
                               F.sum("list_cost").alias("list_cost"),
                               F.max("last_seen_date").alias("last_seen_date"))
    return top_k(g, k, F.col("runs").desc(), *[F.col(c).asc_nulls_first() for c in key]).select(
        *key, F.col("runs").cast("bigint"), F.col("failures").cast("bigint"), "list_cost",
        "last_seen_date")


def repair_leaders(usage: DataFrame, prices: DataFrame, timeline: DataFrame,
                   job_versions: DataFrame, as_of=None, k: int = 100) -> DataFrame:
    """Runs with the most repairs over 31 days, with repair time and unsuccessful cost.

    The daily repair query lists every repaired run of all history on each day,
    so repairs, repair time and job name are the same on every day; cost is
    summed over the days, and run-as comes from the period's last day.
    """
    lo, hi = period(as_of, 31, 0)
    last_day = hi - dt.timedelta(days=1)
    runs = _repaired_runs(timeline)
    per_day = _unsuccessful_cost_daily(usage, prices, timeline, lo, hi)
    cost = per_day.groupBy("workspace_id", "job_id", "run_id").agg(
        F.sum("list_cost").alias("list_cost"),
        F.max(F.when(F.col("day") == F.lit(last_day), F.col("run_as"))).alias("run_as"))
    g = (runs.join(cost, ["workspace_id", "job_id", "run_id"], "left")
         .join(job_names(job_versions), ["workspace_id", "job_id"], "left")
         .select("workspace_id", "job_id", "run_id", "job_name", "run_as",
                 (F.col("_terminal_rows") - 1).alias("repairs"),
                 whole_seconds_between("_first_end", "_success").alias("repair_time_seconds"),
                 F.col("list_cost").cast("double").alias("list_cost")))
    key = ["workspace_id", "job_id", "run_id"]
    return top_k(g, k, F.col("repairs").desc(), *[F.col(c).asc_nulls_first() for c in key])


def cost_deviation(usage: DataFrame, prices: DataFrame, job_versions: DataFrame, as_of=None,
                   k: int = 100, approximate: bool = False, accuracy: int = 10_000) -> DataFrame:
    """Per job over 31 days: run-day count, total, mean, max and 90th percentile of run cost.

    The exact percentile interpolates between closest ranks and never gathers a
    job's costs in one task. ``approximate``
    uses ``percentile_approx`` instead, whose rank error is at most
    ``runs / accuracy`` and whose memory per job is bounded. Totals and means
    are taken over exact decimals and cast to double last, so they do not
    depend on the order rows are summed in.
    """
    lo, hi = period(as_of, 31, 0)
    rows = cost_per_job_run_daily(usage, prices, job_versions, lo, hi, exact=True)
    key = ["workspace_id", "job_id", "job_name"]
    # The exact percentile is joined below.
    p90 = F.percentile_approx("list_cost", 0.9, accuracy) if approximate else F.lit(None)
    g = rows.groupBy(*key).agg(
        F.count(F.lit(1)).alias("runs"), F.sum("list_cost").cast("double").alias("total_cost"),
        F.avg("list_cost").cast("double").alias("mean_cost"),
        F.max("list_cost").cast("double").alias("max_cost"),
        p90.cast("double").alias("p90_cost"))
    if not approximate:
        job = F.struct(*key).alias("job")
        p90 = exact_percentiles(rows.select(job, "list_cost"), "job", "list_cost", 0.9)
        g = g.withColumn("job", job).join(p90, "job", "left").withColumn("p90_cost", F.col("percentile")).drop("job", "percentile")
    g = g.withColumn("max_minus_p90", F.col("max_cost") - F.col("p90_cost"))
    return top_k(g, k, F.col("runs").desc(), *[F.col(c).asc_nulls_first() for c in key])


def weekly_cost_growth(usage: DataFrame, prices: DataFrame, job_versions: DataFrame, as_of=None,
                       k: int = 100) -> DataFrame:
    """Jobs whose list cost grew from the week before last to last week."""
    lo, mid = period(as_of, 15, 8)
    _, hi = period(as_of, 8, 0)
    rows = cost_per_job_daily(usage, prices, job_versions, lo, hi)
    recent = F.col("day") >= F.lit(mid)
    g = rows.groupBy("workspace_id", "job_id").agg(
        F.sum(F.when(recent, F.col("list_cost"))).alias("recent_cost"),
        F.sum(F.when(~recent, F.col("list_cost"))).alias("previous_cost"),
        F.count_if(recent).alias("_n_recent"), F.count_if(~recent).alias("_n_previous"),
    ).where((F.col("_n_recent") > 0) & (F.col("_n_previous") > 0))
    g = g.join(job_names(job_versions), ["workspace_id", "job_id"], "left").select(
        "workspace_id", "job_id", "job_name", "recent_cost", "previous_cost",
        (F.col("recent_cost") - F.col("previous_cost")).alias("growth"))
    return top_k(g, k, F.col("recent_cost").desc(), F.col("workspace_id").asc_nulls_first(),
                 F.col("job_id").asc_nulls_first())


def top_jobs_by_user(usage: DataFrame, prices: DataFrame, job_versions: DataFrame,
                     workspaces: DataFrame, as_of=None, k: int = 20) -> DataFrame:
    """The k dearest (job name, workspace, run-as) groups of job usage over 31 days."""
    lo, hi = period(as_of, 31, 0)
    u = usage_in_period(usage, lo, hi).where(
        is_job_sku(F.col("sku_name")) & F.col("usage_metadata.job_id").isNotNull()).select(
        "workspace_id", "sku_name", "cloud", "usage_start_time", "usage_end_time", "usage_quantity",
        F.col("usage_metadata.job_id").alias("job_id"),
        F.col("identity_metadata.run_as").alias("run_as"))
    v = _measure_value(u, prices, "cost")
    per_job = v.groupBy("workspace_id", "job_id", "run_as").agg(F.sum("_value").alias("cost"))
    named = (per_job.join(job_names(job_versions), ["workspace_id", "job_id"], "left")
             .join(workspace_names(workspaces), ["workspace_id"], "left"))
    key = ["job_name", "workspace_name", "run_as"]
    g = named.groupBy(*key).agg(F.sum("cost").cast("double").alias("cost"))
    return top_k(g, k, F.col("cost").desc(), *[F.col(c).asc_nulls_first() for c in key])


def weekly_workspace_spend(usage: DataFrame, prices: DataFrame, workspaces: DataFrame,
                           as_of=None, k: int = 100) -> DataFrame:
    """Weekly list cost of job SKUs by workspace over 3 months beside the same weeks
    6 months earlier (moved forward 182 days)."""
    cur_lo, cur_hi = period(as_of, 91, 0)
    prev_lo, prev_hi = period(as_of, 273, 182)
    d = F.col("usage_date")
    u = usage.where((_in(d, cur_lo, cur_hi) | _in(d, prev_lo, prev_hi))
                    & is_job_sku(F.col("sku_name"))).select(
        "workspace_id", "sku_name", "cloud", "usage_start_time", "usage_end_time", "usage_date",
        "usage_quantity")
    v = price_usage(u, prices)
    current = _in(d, cur_lo, cur_hi)
    series = F.when(current, F.lit("current")).otherwise(F.lit("previous"))
    moved = F.when(current, d).otherwise(F.date_add(d, 182))
    per_ws = v.groupBy(series.alias("series"), F.trunc(moved, "week").alias("week_start"),
                       "workspace_id").agg(F.sum("list_cost").alias("cost"))
    named = per_ws.join(workspace_names(workspaces), ["workspace_id"], "left")
    g = named.groupBy("series", "week_start", "workspace_name").agg(F.sum("cost").alias("cost"))
    rank = g.groupBy("workspace_name").agg(
        F.sum(F.when(F.col("series") == "current", F.col("cost"))).alias("_current"))
    keep = top_k(rank, k, F.coalesce(F.col("_current"), F.lit(0)).desc(),
                 F.col("workspace_name").asc_nulls_first()).select("workspace_name")
    return g.join(keep, g.workspace_name.eqNullSafe(keep.workspace_name), "left_semi").select(
        "series", "week_start", "workspace_name", F.col("cost").cast("double").alias("cost"))


def daily_top_job_spend(usage: DataFrame, prices: DataFrame, job_versions: DataFrame,
                        workspaces: DataFrame, as_of=None, k: int = 20) -> DataFrame:
    """Daily cost of the k dearest (job name, workspace) keys over 8 days, beside the
    same days 15 days earlier."""
    cur_lo, cur_hi = period(as_of, 8, 0)
    prev_lo, prev_hi = period(as_of, 23, 15)
    rows = cost_per_job_daily(usage, prices, job_versions, prev_lo, cur_hi).where(
        _in(F.col("day"), cur_lo, cur_hi) | _in(F.col("day"), prev_lo, prev_hi))
    current = _in(F.col("day"), cur_lo, cur_hi)
    named = rows.join(workspace_names(workspaces), ["workspace_id"], "left").select(
        F.when(current, F.lit("current")).otherwise(F.lit("previous")).alias("series"),
        F.when(current, F.col("day")).otherwise(F.date_add("day", 15)).alias("day"),
        "job_name", "workspace_name", "list_cost")
    key = ["job_name", "workspace_name"]
    rank = named.where(F.col("series") == "current").groupBy(*key).agg(
        F.sum("list_cost").alias("_total"))
    keep = top_k(rank, k, F.col("_total").desc(), *[F.col(c).asc_nulls_first() for c in key])
    cond = named.job_name.eqNullSafe(keep.job_name) & named.workspace_name.eqNullSafe(keep.workspace_name)
    kept = named.join(keep.select(*key), cond, "left_semi")
    return kept.groupBy("series", "day", *key).agg(F.sum("list_cost").alias("cost"))
