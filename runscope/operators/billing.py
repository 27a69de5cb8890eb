"""Looking after the bill: usage without a clear price, and the cost to expect."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runscope.operators.cost import in_price_period, price_usage, prices_for_join
from runscope.operators.chargeback import PRICE_KEYS

RECORD = ("record_id", "usage_date", "cloud", "sku_name", "usage_start_time", "usage_end_time", "usage_quantity")


def usage_price_audit(usage: DataFrame, prices: DataFrame) -> DataFrame:
    """Usage records by month, SKU and how many prices they have, with the cost that reports give them.

    Reports leave out a record without a valid price, and count one again for each further
    price and each repeated row. Every record has one finding, so the records add up to the bill.
    """
    records = usage.groupBy(*RECORD).agg(F.count("*").alias("rows"))
    offered = records.join(prices_for_join(prices), (F.col("cloud") == F.col("_p_cloud")) & (F.col("sku_name") == F.col("_p_sku")), "left")
    valid = F.coalesce(in_price_period() & F.col("_p_sku").isNotNull(), F.lit(False))
    # Narrow enough that the cost times the number of rows stays exact.
    cost = F.coalesce(F.sum(F.when(valid, F.col("usage_quantity") * F.col("list_price"))), F.lit(0)).cast("decimal(28,12)")
    matched = offered.groupBy(*RECORD, "rows").agg(
        F.count_if(valid).alias("prices"), F.count_if(valid & F.col("list_price").isNull()).alias("null_prices"),
        F.count("_p_sku").alias("sku_prices"), cost.alias("cost"))
    finding = (F.when(F.col("prices") > 1, "several_prices").when(F.col("null_prices") == 1, "null_price")
               .when(F.col("prices") == 1, "priced").when(F.col("sku_prices") > 0, "no_valid_price").otherwise("unknown_sku"))
    times = lambda rows: F.sum(F.col("cost") * rows.cast("decimal(9,0)")).cast("double")
    return matched.groupBy(F.trunc("usage_date", "month").alias("month"), "cloud", "sku_name", finding.alias("finding")).agg(
        F.count("*").alias("records"), F.sum(F.col("rows") - 1).alias("repeated_rows"),
        F.sum("usage_quantity").cast("double").alias("usage_quantity"), times(F.col("rows")).alias("reported_cost"),
        times(F.col("rows") - 1).alias("repeated_cost"))


def spend_forecast(usage: DataFrame, prices: DataFrame, as_of: dt.date, days: int = 14, weeks: int = 8) -> DataFrame:
    """Expected list cost of each workspace on each of the ``days`` from ``as_of`` on.

    It is the median cost of the same weekday over the last ``weeks`` weeks, so that single odd days
    don't count. A workspace younger than that is judged by the days since its first usage.
    """
    past = usage.where(F.col("usage_date") < F.lit(as_of))
    daily = price_usage(past.select("usage_date", *PRICE_KEYS), prices).groupBy("workspace_id", "usage_date").agg(
        F.coalesce(F.sum("list_cost"), F.lit(0)).cast("double").alias("cost"))
    ago = lambda day: F.datediff(F.lit(as_of), day)
    # The days to judge by: missing ones cost nothing, so the totals of each weekday are filled up with zeros.
    seen = daily.groupBy("workspace_id").agg(
        F.least(F.max(ago("usage_date")), F.lit(7 * weeks)).alias("history"),
        F.map_from_entries(F.collect_list(F.when(ago("usage_date") <= 7 * weeks, F.struct(ago("usage_date"), "cost")))).alias("costs"))
    ahead = seen.select("workspace_id", "history", "costs", F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("ahead"))
    same_weekday = F.filter(F.sequence(F.lit(1), F.col("history")), lambda n: (n + F.col("ahead")) % 7 == 0)
    judged = F.when(F.size(same_weekday) > 0, same_weekday).otherwise(F.sequence(F.lit(1), F.col("history")))
    costs = F.array_sort(F.transform(judged, lambda n: F.coalesce(F.try_element_at("costs", n), F.lit(0.0))))
    middle = lambda values: (F.get(values, F.floor((F.size(values) - 1) / 2)) + F.get(values, F.floor(F.size(values) / 2))) / 2
    return ahead.select("workspace_id", F.date_add(F.lit(as_of), F.col("ahead")).alias("date"), middle(costs).alias("forecast_cost"))
