"""Cost attribution: list prices, billed usage, job versions and run timelines.

Money stays DECIMAL until the final projection: DECIMAL(18,6) quantity times
DECIMAL(18,6) price is an exact DECIMAL(37,12), and sums and differences of it
are exact, so results do not depend on the order rows are added in.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runscope.functions.maps import overlay_tags
from runscope.functions.text import https, url_host
from runscope.functions.times import bucket_start, day_start, epoch_ms, whole_seconds_between
from runscope.operators.joins import bounded_broadcast

JOB_SKU_MARK = "JOBS"
FAILED_STATES = ("ERROR", "FAILED", "TIMED_OUT")

# Ids and titles under which the four job-cost results are published.
COST_QUERIES = {
    "jobs_cost_list_cost_per_job_run": "List cost per job run for prior day",
    "jobs_cost_list_cost_per_job": "List cost per job for prior day",
    "jobs_cost_frequent_failures": "Jobs with frequent and costly failures for prior day",
    "jobs_cost_most_retries": "Jobs with the highest number of retries for prior day",
}

IDENTITY_COLUMNS = ("run_as", "creator", "single_user_name", "user_id", "user_name",
                    "run_as_user_id", "run_as_user_name", "warehouse_creator")


def _date(day) -> Column:
    if isinstance(day, (dt.date, str)):
        return F.lit(str(day)).cast("date")
    return day


def is_job_sku(sku: Column) -> Column:
    return sku.contains(JOB_SKU_MARK)


def usage_for_day(usage: DataFrame, day) -> DataFrame:
    """One usage day; the equality on the date column reaches the scan."""
    return usage.where(F.col("usage_date") == _date(day))


def usage_in_period(usage: DataFrame, lo_day, hi_day) -> DataFrame:
    """Usage with lo_day <= usage_date < hi_day."""
    return usage.where((F.col("usage_date") >= _date(lo_day)) & (F.col("usage_date") < _date(hi_day)))


def redact_identity(df: DataFrame, include: bool = False) -> DataFrame:
    """Drop identity columns (run-as, creators, users) unless ``include``."""
    if include:
        return df
    return df.drop(*[c for c in IDENTITY_COLUMNS if c in df.columns])


def prices_for_join(prices: DataFrame) -> DataFrame:
    """The price catalogue reduced to the join keys, validity and price."""
    p = prices.select(
        F.col("cloud").alias("_p_cloud"), F.col("sku_name").alias("_p_sku"),
        F.col("price_start_time").alias("price_start_time"),
        F.col("price_end_time").alias("price_end_time"),
        F.col("currency_code"), F.col("pricing.default").alias("list_price"),
    )
    return bounded_broadcast(p)


def in_price_period() -> Column:
    """Whether usage joined to a price falls in the price's validity; an open end matches everything later."""
    return ((F.col("usage_start_time") >= F.col("price_start_time"))
            & (F.col("price_end_time").isNull() | (F.col("usage_end_time") <= F.col("price_end_time"))))


def price_usage(usage: DataFrame, prices: DataFrame) -> DataFrame:
    """Inner equi + range join of usage to every price valid for it.

    Same cloud and SKU, ``usage_start_time >= price_start_time`` and the usage
    ending by the price's end (an open end matches everything later). Currency
    is not a key, so a SKU priced in two currencies yields two rows. Adds
    ``currency_code``, ``list_price`` and the exact ``list_cost``.
    """
    p = prices_for_join(prices)
    cond = (F.col("cloud") == F.col("_p_cloud")) & (F.col("sku_name") == F.col("_p_sku")) & in_price_period()
    return (usage.join(p, cond, "inner")
            .drop("_p_cloud", "_p_sku")
            .withColumn("list_cost", F.col("usage_quantity") * F.col("list_price")))


def priced_usage(usage: DataFrame, prices: DataFrame) -> DataFrame:
    """Each billing record with each list price valid for it and its list cost."""
    cols = ["record_id", "workspace_id", "sku_name", "cloud", "usage_start_time",
            "usage_end_time", "usage_date", "usage_quantity"]
    return price_usage(usage.select(*cols), prices).select(
        *cols, "currency_code", "list_price", "list_cost")


def sku_priced_usage(usage: DataFrame, prices: DataFrame) -> DataFrame:
    """Price by SKU alone, as dashboards do: one row per usage row and price row of its SKU."""
    p = bounded_broadcast(prices.select(
        F.col("sku_name").alias("_p_sku"), "price_start_time", "currency_code",
        F.col("pricing.default").alias("list_price")))
    u = usage.select("record_id", "workspace_id", "sku_name", "usage_date", "usage_quantity")
    return (u.join(p, F.col("sku_name") == F.col("_p_sku"), "inner")
            .select("record_id", "workspace_id", "sku_name", "usage_date", "usage_quantity",
                    "price_start_time", "currency_code", "list_price",
                    (F.col("usage_quantity") * F.col("list_price")).alias("list_cost")))


def latest_job_versions(job_versions: DataFrame,
                        columns=("name", "tags", "change_time", "delete_time")) -> DataFrame:
    """Newest definition of each (workspace_id, job_id), with ``columns`` of it.

    Greatest ``change_time`` wins, then the greatest name (NULL lowest). This is
    a partial aggregate, so a job with very many versions is reduced on the map
    side before the shuffle; only the named columns are read.
    """
    order = F.struct("change_time", "name")
    best = F.max_by(F.struct(*columns), order)
    return (job_versions.groupBy("workspace_id", "job_id").agg(best.alias("v"))
            .select("workspace_id", "job_id", *[f"v.{c}" for c in columns]))


def job_names(job_versions: DataFrame) -> DataFrame:
    return latest_job_versions(job_versions, ("name",)).select(
        "workspace_id", "job_id", F.col("name").alias("job_name"))


def _earliest(value: str, *order: str, where: Column | None = None) -> Column:
    """Value of the row that is first by ``order``, among rows where ``value`` is set."""
    cond = F.col(value).isNotNull()
    if where is not None:
        cond = cond & where
    return F.min(F.when(cond, F.struct(*order, value)))[value]


def job_usage(usage: DataFrame, day, need_run: bool) -> DataFrame:
    u = usage_for_day(usage, day).where(
        is_job_sku(F.col("sku_name")) & F.col("usage_metadata.job_id").isNotNull())
    if need_run:
        u = u.where(F.col("usage_metadata.job_run_id").isNotNull())
    return u.select(
        "record_id", "workspace_id", "sku_name", "cloud", "usage_start_time",
        "usage_end_time", "usage_quantity",
        F.col("usage_metadata.job_id").alias("job_id"),
        F.col("usage_metadata.job_run_id").alias("run_id"),
        F.col("identity_metadata.run_as").alias("run_as"))


def cost_per_job_run(usage: DataFrame, prices: DataFrame, job_versions: DataFrame, day,
                     include_identity: bool = True) -> DataFrame:
    """List cost per job run of one usage day, with run-as and last usage end."""
    priced = price_usage(job_usage(usage, day, need_run=True), prices)
    agg = priced.groupBy("workspace_id", "job_id", "run_id").agg(
        F.sum("list_cost").alias("list_cost"),
        _earliest("run_as", "usage_start_time", "record_id").alias("run_as"),
        F.max("usage_end_time").alias("last_seen_date"))
    out = agg.join(job_names(job_versions), ["workspace_id", "job_id"], "left").select(
        "workspace_id", "job_id", "run_id", "job_name", "run_as",
        F.col("list_cost").cast("double").alias("list_cost"), "last_seen_date")
    return redact_identity(out, include_identity)


def cost_per_job(usage: DataFrame, prices: DataFrame, job_versions: DataFrame, day,
                 include_identity: bool = True) -> DataFrame:
    """List cost per job of one usage day, with its distinct run count."""
    priced = price_usage(job_usage(usage, day, need_run=False), prices)
    agg = priced.groupBy("workspace_id", "job_id").agg(
        F.count_distinct("run_id").alias("runs"),
        F.sum("list_cost").alias("list_cost"),
        _earliest("run_as", "usage_start_time", "record_id").alias("run_as"),
        F.max("usage_end_time").alias("last_seen_date"))
    out = agg.join(job_names(job_versions), ["workspace_id", "job_id"], "left").select(
        "workspace_id", "job_id", "job_name", "runs", "run_as",
        F.col("list_cost").cast("double").alias("list_cost"), "last_seen_date")
    return redact_identity(out, include_identity)


def timeline_around(timeline: DataFrame, usage: DataFrame) -> DataFrame:
    """The run periods that any of the ``usage`` can fall in.

    The earliest and latest usage are looked up first, so that the bounds are constants which
    reach the timeline's scan: a day of usage doesn't read years of runs.
    """
    first, last = usage.agg(F.min("usage_start_time"), F.max("usage_start_time")).first()
    hour = lambda t: bucket_start(F.lit(t).cast("timestamp"), "1 hour")
    return timeline.where((F.col("period_end_time") >= hour(first)) & (F.col("period_start_time") < hour(last) + F.expr("INTERVAL 1 HOUR")))


def _timeline_match(u: DataFrame, timeline: DataFrame) -> DataFrame:
    t = timeline_around(timeline, u).select(
        F.col("workspace_id").alias("_t_ws"), F.col("job_id").alias("_t_job"),
        F.col("run_id").alias("_t_run"), "period_start_time", "period_end_time", "result_state")
    cond = (
        (F.col("workspace_id") == F.col("_t_ws")) & (F.col("job_id") == F.col("_t_job"))
        & (F.col("run_id") == F.col("_t_run"))
        & (bucket_start("period_start_time", "1 hour") <= F.col("usage_start_time"))
        & (F.col("usage_start_time")
           < bucket_start("period_end_time", "1 hour") + F.expr("INTERVAL 1 HOUR"))
    )
    return u.join(t, cond, "inner").drop("_t_ws", "_t_job", "_t_run")


def _day_job_usage(usage: DataFrame, day) -> DataFrame:
    return usage_for_day(usage, day).where(is_job_sku(F.col("sku_name"))).select(
        "record_id", "workspace_id", "sku_name", "cloud", "usage_start_time", "usage_end_time",
        "usage_quantity", F.col("usage_metadata.job_id").alias("job_id"),
        F.col("usage_metadata.job_run_id").alias("run_id"),
        F.col("identity_metadata.run_as").alias("run_as"))


def usage_on_timeline(usage: DataFrame, timeline: DataFrame, day) -> DataFrame:
    """Job usage of a day matched to the run periods it falls in, widened to whole hours.

    Inner equi-join on workspace, job and run (NULLs never match) with the
    residual ``hour(period_start) <= usage_start < hour(period_end) + 1 hour``.
    """
    m = _timeline_match(_day_job_usage(usage, day), timeline)
    return m.select("record_id", "workspace_id", "job_id", "run_id", "usage_start_time",
                    "usage_end_time", "usage_quantity", "period_start_time",
                    "period_end_time", "result_state")


# Width, in seconds, of the usage-end-time chunks the attempt costs are summed in.
ATTEMPT_CHUNK_SECONDS = 3600
_ATTEMPT_ORDER = ("usage_end_time", "period_end_time", "period_start_time", "result_state", "record_id")
# Rows equal in the order above (repeated records) are further ordered by
# their other values, so which of them takes which cost never varies.
_ATTEMPT_TIES = ("usage_start_time", "usage_quantity", "list_price", "sku_name", "cloud", "run_as")


def terminal_attempt_costs(m: DataFrame, run_key: list[str],
                           chunk_seconds: int = ATTEMPT_CHUNK_SECONDS) -> DataFrame:
    """Terminal rows of priced run rows ``m``, each with ``attempt_cost``: the
    cost of the run's rows after its previous terminal row, up to and including it.

    Rows are ordered by usage end, period end, period start, result state and
    record id (NULLs first), ties broken by the rows' other values; a row is
    terminal when it has a result state. A row without a price costs nothing.
    So that one big run is not one window in one task, the rows are cut into
    chunks of usage end time. Within a chunk, costs are summed cumulatively.
    A chunk's first terminal row also takes the cost left open before the
    chunk: a one-row-per-chunk summary gives each chunk's cost after its last
    terminal row (or all of it, without one), and those add up from the last
    chunk with a terminal row.
    """
    order = [F.col(c).asc_nulls_first() for c in (*_ATTEMPT_ORDER, *_ATTEMPT_TIES)]
    chunk = F.coalesce(F.floor(F.unix_seconds("usage_end_time") / F.lit(chunk_seconds)),
                       F.lit(-(2 ** 62)).cast("long"))
    in_chunk = Window.partitionBy(*run_key, "_chunk").orderBy(*order)
    terminal = F.col("result_state").isNotNull()
    rows = m.withColumn("_chunk", chunk).withColumn(
        "_running", _or_zero(F.sum("list_cost").over(in_chunk.rowsBetween(Window.unboundedPreceding, 0)))
    ).withColumn("_n", F.row_number().over(in_chunk))
    summary = rows.groupBy(*run_key, "_chunk").agg(
        _or_zero(F.sum("list_cost")).alias("_total"),
        F.count_if(terminal).alias("_terminals"),
        F.max_by(F.when(terminal, F.col("_running")), F.when(terminal, F.col("_n"))).alias("_at_last_terminal"))
    by_chunk = Window.partitionBy(*run_key).orderBy("_chunk")
    summary = summary.withColumn(
        "_open", F.when(F.col("_terminals") > 0, _exact("_total") - _exact("_at_last_terminal"))
        .otherwise(F.col("_total"))).withColumn(
        "_segment", F.sum((F.col("_terminals") > 0).cast("int")).over(
            by_chunk.rowsBetween(Window.unboundedPreceding, 0)))
    open_after = F.sum("_open").over(
        Window.partitionBy(*run_key, "_segment").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, 0))
    carry = summary.withColumn("_open_after", open_after).select(
        *run_key, "_chunk",
        F.coalesce(F.lag("_open_after").over(by_chunk), F.lit(0).cast("decimal(38,12)")).alias("_carry"))
    # Run keys come from an inner equi-join and the chunk is never NULL, so a
    # plain equi-join on the window's own keys keeps its partitioning.
    ends = rows.where(terminal).join(carry, [*run_key, "_chunk"], "inner")
    first_in_chunk = F.row_number().over(in_chunk) == 1
    prev = F.coalesce(F.lag("_running").over(in_chunk), F.lit(0)).cast("decimal(37,12)")
    return ends.withColumn("attempt_cost", F.when(first_in_chunk, _exact("_running") + _exact("_carry"))
                           .otherwise(_exact("_running") - prev))


def _or_zero(total: Column) -> Column:
    """A sum of costs, 0 while none of its rows has a price."""
    return F.coalesce(total, F.lit(0).cast("decimal(38,12)"))


def _exact(name: str) -> Column:
    """A cost narrowed to DECIMAL(37,12), so that a sum or difference of two
    stays exact at twelve decimals instead of losing a digit of scale."""
    return F.col(name).cast("decimal(37,12)")


def attempt_costs(usage: DataFrame, prices: DataFrame, timeline: DataFrame, day,
                  chunk_seconds: int = ATTEMPT_CHUNK_SECONDS) -> DataFrame:
    """Cost of each terminal attempt of a run, exact DECIMAL in ``attempt_cost``.

    Each terminal row of the run's matched and priced rows takes the cost of
    the run's rows since its previous terminal row (see
    :func:`terminal_attempt_costs`); runs never mix.
    """
    m = price_usage(_timeline_match(_day_job_usage(usage, day), timeline), prices)
    return terminal_attempt_costs(m, ["workspace_id", "job_id", "run_id"], chunk_seconds).select(
        "workspace_id", "job_id", "run_id", "record_id", "result_state",
        "usage_end_time", "period_end_time", "run_as", "attempt_cost")


def attempt_cost(usage: DataFrame, prices: DataFrame, timeline: DataFrame, day,
                 chunk_seconds: int = ATTEMPT_CHUNK_SECONDS) -> DataFrame:
    """Per terminal timeline row of a run: the cost of that attempt, as a double."""
    return attempt_costs(usage, prices, timeline, day, chunk_seconds).withColumn(
        "attempt_cost", F.col("attempt_cost").cast("double"))


def failure_cost(usage: DataFrame, prices: DataFrame, timeline: DataFrame,
                 job_versions: DataFrame, day, include_identity: bool = True, attempts: DataFrame | None = None) -> DataFrame:
    """Per job for one day: terminal runs, failures and list cost of failed attempts.

    ``attempts`` are the day's :func:`attempt_costs`, where they are already known.
    """
    lo = day_start(_date(day))
    terminal = timeline.where(
        F.col("result_state").isNotNull() & (F.col("period_end_time") >= lo)
        & (F.col("period_end_time") < lo + F.expr("INTERVAL 1 DAY")))
    counts = terminal.groupBy("workspace_id", "job_id").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(F.col("result_state").isin(*FAILED_STATES)).alias("failures"),
        F.max("period_end_time").alias("last_seen_date"))
    failed = (attempts or attempt_costs(usage, prices, timeline, day)).where(
        F.col("result_state").isin(*FAILED_STATES))
    cost = failed.groupBy("workspace_id", "job_id").agg(
        F.sum("attempt_cost").alias("list_cost"),
        _earliest("run_as", "usage_end_time", "record_id").alias("run_as"))
    out = (counts.join(cost, ["workspace_id", "job_id"], "left")
           .join(job_names(job_versions), ["workspace_id", "job_id"], "left")
           .select("workspace_id", "job_id", "job_name", "runs", "run_as", "failures",
                   F.col("list_cost").cast("double").alias("list_cost"), "last_seen_date"))
    return redact_identity(out, include_identity)


def repair_cost(usage: DataFrame, prices: DataFrame, timeline: DataFrame,
                job_versions: DataFrame, day, include_identity: bool = True, attempts: DataFrame | None = None) -> DataFrame:
    """Per repaired run: repairs over all history, repair time, and the day's cost
    of its unsuccessful attempts (``attempts`` as in :func:`failure_cost`)."""
    terminal = timeline.where(F.col("result_state").isNotNull())
    runs = terminal.groupBy("workspace_id", "job_id", "run_id").agg(
        F.count(F.lit(1)).alias("_terminal_rows"),
        F.min("period_end_time").alias("_first_end"),
        F.max(F.when(F.col("result_state") == "SUCCEEDED", F.col("period_end_time"))).alias("_success"),
    ).where(F.col("_terminal_rows") > 1)
    unsuccessful = (attempts or attempt_costs(usage, prices, timeline, day)).where(
        F.col("result_state") != "SUCCEEDED")
    cost = unsuccessful.groupBy("workspace_id", "job_id", "run_id").agg(
        F.sum("attempt_cost").alias("list_cost"),
        _earliest("run_as", "usage_end_time", "record_id").alias("run_as"))
    out = (runs.join(cost, ["workspace_id", "job_id", "run_id"], "left")
           .join(job_names(job_versions), ["workspace_id", "job_id"], "left")
           .select("workspace_id", "job_id", "run_id", "job_name", "run_as",
                   (F.col("_terminal_rows") - 1).alias("repairs"),
                   F.col("list_cost").cast("double").alias("list_cost"),
                   whole_seconds_between("_first_end", "_success").alias("repair_time_seconds")))
    return redact_identity(out, include_identity)


def workspace_lookup(workspaces: DataFrame) -> DataFrame:
    """Workspace id with its instance name (lower-cased URL host) and normalised URL."""
    host = url_host("url")
    return workspaces.select("workspace_id", host.alias("instance_name"),
                             https(host).alias("workspace_url"))


def workspace_names(workspaces: DataFrame) -> DataFrame:
    return bounded_broadcast(workspace_lookup(workspaces).select(
        "workspace_id", F.col("instance_name").alias("workspace_name"), "workspace_url"))


def resource_names(resources: DataFrame, kind: str, prefix: str,
                   with_creator: bool = False) -> DataFrame:
    cols = [F.col("resource_id").alias(f"_{prefix}_id"), F.col("name").alias(f"{prefix}_name")]
    if with_creator:
        cols.append(F.col("creator").alias(f"{prefix}_creator"))
    return bounded_broadcast(resources.where(F.col("resource_type") == kind).select(*cols))


USAGE_METADATA_FIELDS = (
    "cluster_id", "warehouse_id", "instance_pool_id", "node_type", "job_id", "job_run_id",
    "job_name", "notebook_id", "notebook_path", "dlt_pipeline_id", "dlt_update_id",
    "dlt_maintenance_id", "run_name", "endpoint_name", "endpoint_id", "central_clean_room_id",
)
PRODUCT_FEATURE_FIELDS = ("jobs_tier", "sql_tier", "dlt_tier", "is_serverless", "is_photon",
                          "serving_type")
USAGE_TOP_COLUMNS = ("record_id", "account_id", "workspace_id", "sku_name", "cloud",
                     "usage_start_time", "usage_end_time", "usage_date", "custom_tags",
                     "usage_unit", "usage_quantity", "record_type", "ingestion_date",
                     "billing_origin_product", "usage_type")


def flatten_usage(usage: DataFrame) -> DataFrame:
    """Billing records with the three metadata structs flattened into columns."""
    meta = [F.col(f"usage_metadata.{f}").alias("serverless_job_name" if f == "job_name" else f)
            for f in USAGE_METADATA_FIELDS]
    feats = [F.col(f"product_features.{f}").alias(f) for f in PRODUCT_FEATURE_FIELDS]
    return usage.select(*USAGE_TOP_COLUMNS, *meta, F.col("identity_metadata.run_as").alias("run_as"),
                        *feats)


def usage_events(usage: DataFrame, job_versions: DataFrame, workspaces: DataFrame,
                 resources: DataFrame, day=None, include_identity: bool = True) -> DataFrame:
    """Wide usage events: flattened records with latest job name and tags and the
    workspace, cluster and warehouse names. ``day=None`` keeps all days."""
    u = usage if day is None else usage_for_day(usage, day)
    flat = flatten_usage(u)
    jobs = latest_job_versions(job_versions, ("name", "tags")).select(
        "workspace_id", "job_id", F.col("name").alias("job_name"), F.col("tags").alias("job_tags"))
    clusters = resource_names(resources, "cluster", "cluster")
    warehouses = resource_names(resources, "warehouse", "warehouse")
    out = (flat.join(jobs, ["workspace_id", "job_id"], "left")
           .join(workspace_names(workspaces), ["workspace_id"], "left")
           .join(clusters, F.col("cluster_id") == F.col("_cluster_id"), "left")
           .join(warehouses, F.col("warehouse_id") == F.col("_warehouse_id"), "left")
           .drop("_cluster_id", "_warehouse_id"))
    ordered = [*USAGE_TOP_COLUMNS,
               *["serverless_job_name" if f == "job_name" else f for f in USAGE_METADATA_FIELDS],
               "run_as", *PRODUCT_FEATURE_FIELDS, "job_name", "job_tags", "workspace_name",
               "workspace_url", "cluster_name", "warehouse_name"]
    return redact_identity(out.select(*ordered), include_identity)


def merged_tags(usage: DataFrame, job_versions: DataFrame, day=None) -> DataFrame:
    """One tag map per usage record: custom tags with the latest job tags laid over them."""
    u = usage if day is None else usage_for_day(usage, day)
    jobs = latest_job_versions(job_versions, ("tags",)).select(
        "workspace_id", "job_id", F.col("tags").alias("job_tags"))
    return (u.select("record_id", "workspace_id", "custom_tags",
                     F.col("usage_metadata.job_id").alias("job_id"))
            .join(jobs, ["workspace_id", "job_id"], "left")
            .select("record_id", "workspace_id", "job_id",
                    overlay_tags("custom_tags", "job_tags").alias("tags")))


def price_lookup(prices: DataFrame) -> DataFrame:
    """The price catalogue as an eight-column lookup; rows without start or price drop."""
    return prices.where(F.col("price_start_time").isNotNull() & F.col("pricing.default").isNotNull()) \
        .select("account_id", "sku_name", "cloud", "currency_code", "usage_unit",
                F.col("pricing.default").cast("double").alias("list_price"),
                epoch_ms("price_start_time").alias("price_start_time"),
                F.coalesce(epoch_ms("price_end_time"), F.lit(0).cast("long")).alias("price_end_time"))


JOB_COST_COLUMNS = (
    ("query_id", "string"), ("query_title", "string"), ("day", "date"),
    ("workspace_id", "bigint"), ("job_id", "string"), ("run_id", "string"),
    ("job_name", "string"), ("run_as", "string"), ("runs", "bigint"), ("failures", "bigint"),
    ("repairs", "bigint"), ("list_cost", "double"), ("last_seen_date", "timestamp"),
    ("repair_time_seconds", "bigint"),
)


def tag_cost_result(df: DataFrame, query_id: str, day) -> DataFrame:
    """Tag one cost result with its query id, title and day, in the stacked layout."""
    cols = []
    for name, typ in JOB_COST_COLUMNS:
        if name == "query_id":
            cols.append(F.lit(query_id).alias(name))
        elif name == "query_title":
            cols.append(F.lit(COST_QUERIES[query_id]).alias(name))
        elif name == "day":
            cols.append(_date(day).alias(name))
        elif name in df.columns:
            cols.append(F.col(name).cast(typ).alias(name))
        else:
            cols.append(F.lit(None).cast(typ).alias(name))
    return df.select(*cols)
