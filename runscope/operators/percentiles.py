"""Exact percentiles of groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_percentiles(rows: DataFrame, key: str, value: str, share: float = 0.5) -> DataFrame:
    """(key, percentile): the exact percentile of ``value`` for each ``key``, between the closest ranks.

    Equal values are counted first. The counts of value ranges then tell which ranges hold the wanted
    ranks, and only those are ordered, so no task has to hold all values of a key.
    """
    span = F.floor(F.signum(value) * F.log2(F.abs(F.col(value)) + 1) * 64)
    counts = rows.where(F.col(value).isNotNull()).groupBy(key, value).agg(F.count("*").alias("n")).withColumn("span", span)
    spans = Window.partitionBy(key)
    wanted = (counts.groupBy(key, "span").agg(F.sum("n").alias("held"))
              .withColumn("before", F.coalesce(F.sum("held").over(spans.orderBy("span").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
              .withColumn("place", (F.sum("held").over(spans) - 1) * F.lit(share))
              .withColumn("low", F.floor("place") + 1).withColumn("high", F.ceil("place") + 1)
              .where("before < high AND before + held >= low").drop("held"))
    upto = F.col("before") + F.sum("n").over(Window.partitionBy(key, "span").orderBy(value))
    places = counts.join(wanted, [key, "span"]).withColumn("upto", upto)
    holds = lambda rank: ((F.col("upto") - F.col("n") < F.col(rank)) & (F.col(rank) <= F.col("upto"))).cast("int")
    above = F.col("place") - F.floor("place")
    return places.groupBy(key).agg(F.sum(F.col(value).cast("double") * (holds("low") * (1 - above) + holds("high") * above)).alias("percentile"))
