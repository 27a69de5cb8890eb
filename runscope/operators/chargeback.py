"""Spreading list cost over its causes: tags, warehouse queries and late billing records."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runscope.functions.maps import overlay_tags
from runscope.functions.times import HOUR, touched_hours, utc_date
from runscope.operators.cost import is_job_sku, latest_job_versions, price_usage

PRICE_KEYS = ("workspace_id", "sku_name", "cloud", "usage_start_time", "usage_end_time", "usage_quantity")


def tag_chargeback(usage: DataFrame, prices: DataFrame, job_versions: DataFrame, tag: str = "team") -> DataFrame:
    """Monthly list cost of each value of one tag, with its share; untagged cost has a NULL value.

    The tags of a record are its custom tags with the latest tags of its job laid over them.
    """
    jobs = latest_job_versions(job_versions, ("tags",)).select("workspace_id", "job_id", F.col("tags").alias("job_tags"))
    tagged = (usage.select("record_id", "usage_date", *PRICE_KEYS, "custom_tags", F.col("usage_metadata.job_id").alias("job_id"))
              .join(jobs, ["workspace_id", "job_id"], "left")
              .withColumn("tag_value", F.try_element_at(overlay_tags("custom_tags", "job_tags"), F.lit(tag)))
              .drop("custom_tags", "job_tags"))
    costs = price_usage(tagged, prices).groupBy(F.trunc("usage_date", "month").alias("month"), "currency_code", "tag_value").agg(
        F.count_distinct("record_id").alias("records"), F.coalesce(F.sum("list_cost"), F.lit(0)).alias("cost"))
    total = F.sum("cost").over(Window.partitionBy("month", "currency_code"))
    return costs.withColumn("total", total).select(
        "month", "currency_code", "tag_value", "records", F.col("cost").cast("double").alias("list_cost"),
        F.when(F.col("total") != 0, 100 * F.col("cost").cast("double") / F.col("total").cast("double")).alias("share_percent"))


def late_usage_restatement(usage: DataFrame, prices: DataFrame) -> DataFrame:
    """Per usage day and job with late billing records: its cost as first published, and as it is now.

    A record is late when it was ingested more than a day after its usage day, when the
    next morning's cost run had passed.
    """
    jobs = usage.where(is_job_sku(F.col("sku_name")) & F.col("usage_metadata.job_id").isNotNull()).select(
        "record_id", "usage_date", "ingestion_date", *PRICE_KEYS, F.col("usage_metadata.job_id").alias("job_id"))
    late = F.coalesce(F.datediff("ingestion_date", "usage_date") > 1, F.lit(False))
    zero = F.lit(0).cast("decimal(38,12)")
    part = lambda rows: F.coalesce(F.sum(F.when(rows, F.col("list_cost"))), zero)
    moved = (price_usage(jobs, prices).withColumn("late", late).groupBy("usage_date", "workspace_id", "job_id").agg(
        F.count_distinct(F.when(F.col("late"), F.col("record_id"))).alias("late_records"), F.count_if("late").alias("late_rows"),
        part(~F.col("late")).alias("published"), part(F.col("late")).alias("added"),
        F.max(F.when(F.col("late"), F.col("ingestion_date"))).alias("last_ingestion_date")).where("late_rows > 0"))
    return moved.select(
        "usage_date", "workspace_id", "job_id", "late_records", F.col("published").cast("double").alias("published_cost"),
        F.col("added").cast("double").alias("late_cost"), (F.col("published") + F.col("added")).cast("double").alias("restated_cost"),
        "last_ingestion_date")


def _hours(start: str, end: str):
    return F.explode(touched_hours(start, end)).alias("hour")


def warehouse_query_cost(usage: DataFrame, prices: DataFrame, queries: DataFrame) -> DataFrame:
    """Split the cost of each SQL warehouse among its queries by how long they ran in each billed period.

    ``queries`` has workspace_id, id, warehouse_id, start_time, end_time and status. Cost of periods
    without a query is one more row of the warehouse, without a query id. Periods and queries meet by
    hour, so a long query or a busy warehouse is many small join keys.
    """
    house, period = ["workspace_id", "warehouse_id"], ["workspace_id", "warehouse_id", "usage_start_time", "usage_end_time"]
    billed = usage.where(F.col("usage_metadata.warehouse_id").isNotNull()).select(
        *PRICE_KEYS, F.col("usage_metadata.warehouse_id").alias("warehouse_id"))
    periods = price_usage(billed, prices).groupBy(*period).agg(F.coalesce(F.sum("list_cost"), F.lit(0)).cast("double").alias("cost"))
    ran = queries.where(F.col("start_time") < F.col("end_time")).select(
        *house, F.col("id").alias("query_id"), "status", "start_time", "end_time", _hours("start_time", "end_time"))

    micros = F.unix_micros
    begin = F.greatest(micros("start_time"), micros("usage_start_time"), F.col("hour") * HOUR)
    end = F.least(micros("end_time"), micros("usage_end_time"), (F.col("hour") + 1) * HOUR)
    # A period without length has no overlap to weigh: its queries share alike.
    moment = F.col("usage_start_time") == F.col("usage_end_time")
    uses = (F.col("start_time") < F.col("usage_end_time")) & (F.col("end_time") > F.col("usage_start_time"))
    used = (ran.join(periods.select(*period, _hours("usage_start_time", "usage_end_time")), [*house, "hour"]).where(uses)
            .withColumn("weight", F.when(moment, F.lit(1)).otherwise(end - begin)).where("weight > 0")
            .groupBy(*period, "query_id", "status").agg(F.sum("weight").alias("weight")))
    rates = periods.join(used.groupBy(*period).agg(F.sum("weight").alias("total")), period, "left")
    shares = (used.join(rates.where("total IS NOT NULL"), period).groupBy(*house, "query_id", "status")
              .agg(F.sum(F.col("cost") * F.col("weight") / F.col("total")).alias("list_cost")))
    idle = rates.where("total IS NULL").groupBy(*house).agg(F.sum("cost").alias("list_cost"))
    return shares.unionByName(idle, allowMissingColumns=True).select(*house, "query_id", "status", "list_cost")


def idle_cluster_cost(usage: DataFrame, prices: DataFrame, host_samples: DataFrame) -> DataFrame:
    """List cost of each cluster, and the part of it that paid for idle processors.

    A billed period's load is the mean CPU of all samples of the cluster's hosts in it. Periods without
    a sample count as unmeasured. Periods and samples meet by hour, so a busy cluster is many small join keys.
    """
    period = ["workspace_id", "cluster_id", "usage_start_time", "usage_end_time"]
    billed = usage.where(F.col("usage_metadata.cluster_id").isNotNull()).select(
        *PRICE_KEYS, F.col("usage_metadata.cluster_id").alias("cluster_id"))
    periods = price_usage(billed, prices).groupBy(*period).agg(F.coalesce(F.sum("list_cost"), F.lit(0)).alias("cost"))
    samples = (host_samples.distinct().where("cpu_percent IS NOT NULL").groupBy("cluster_id", "observed_at")
               .agg(F.sum("cpu_percent").alias("cpu"), F.count("*").alias("samples"))
               .withColumn("sample_hour", F.floor(F.unix_micros("observed_at") / HOUR)).withColumnRenamed("cluster_id", "sampled_id"))
    inside = ((F.col("cluster_id") == F.col("sampled_id")) & (F.col("hour") == F.col("sample_hour"))
              & (F.col("usage_start_time") <= F.col("observed_at")) & (F.col("observed_at") < F.col("usage_end_time")))
    loads = (periods.withColumn("hour", _hours("usage_start_time", "usage_end_time")).join(samples, inside, "left")
             .groupBy(*period, "cost").agg((F.sum("cpu") / F.sum("samples")).alias("cpu")))
    measured = F.col("cpu").isNotNull()
    return loads.groupBy("workspace_id", "cluster_id").agg(
        F.sum("cost").cast("double").alias("list_cost"),
        F.coalesce(F.sum(F.when(measured, F.col("cost"))), F.lit(0)).cast("double").alias("measured_cost"),
        F.sum(F.col("cost").cast("double") * (1 - F.col("cpu") / 100)).alias("idle_cost")).withColumn(
        "idle_percent", F.when(F.col("measured_cost") != 0, 100 * F.col("idle_cost") / F.col("measured_cost")))


def dataflow_unit_cost(usage: DataFrame, prices: DataFrame, update_events: DataFrame, flow_events: DataFrame) -> DataFrame:
    """Monthly list cost of each data pipeline beside its updates and the rows it wrote.

    ``flow_events`` carry output_row_count. A pipeline is listed in a month when any of the three is found there.
    """
    key = ["month", "workspace_id", "pipeline_id"]
    month = lambda date: F.trunc(date, "month").alias("month")
    billed = usage.select("usage_date", *PRICE_KEYS, F.col("usage_metadata.dlt_pipeline_id").alias("pipeline_id")).where("pipeline_id IS NOT NULL")
    done = lambda events: events.where("event = 'complete' AND pipeline_id IS NOT NULL AND completion_time IS NOT NULL")
    found = [price_usage(billed, prices).select(month("usage_date"), *key[1:], "list_cost"),
             done(update_events).select(month(utc_date("completion_time")), *key[1:], F.lit(1).alias("update"),
                                        (F.col("status") == "FAILED").cast("int").alias("failed")),
             done(flow_events).select(month(utc_date("completion_time")), *key[1:], F.col("output_row_count").cast("double").alias("rows"))]
    stacked = found[0].unionByName(found[1], allowMissingColumns=True).unionByName(found[2], allowMissingColumns=True)
    total = lambda column, kind: F.coalesce(F.sum(column), F.lit(0)).cast(kind)
    return stacked.groupBy(*key).agg(
        total("list_cost", "double").alias("list_cost"), total("update", "long").alias("updates"),
        total("failed", "long").alias("failed_updates"), total("rows", "double").alias("output_rows")).withColumn(
        "cost_per_million_rows", F.when(F.col("output_rows") != 0, 1_000_000 * F.col("list_cost") / F.col("output_rows")))
