"""Groups of rows: stored steps, joins to large groups, and connected components."""

from __future__ import annotations

import math
import uuid

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from runscope.session import fresh_output_dir

HOT_SHARE = 1000


def stored(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it from there, whatever executor is lost later."""
    path = fresh_output_dir(spark, name) + "/rows"
    df.write.parquet(path)
    return spark.read.parquet(path)


def sampled(rows: DataFrame, count: int, most: int, *keys: str) -> DataFrame:
    """About ``most`` of ``count`` rows, picked by the full 64-bit hash of ``keys``; all where there are no more."""
    if count <= most:
        return rows
    return rows.where(F.xxhash64(*keys) < F.lit(int(most / count * 2 ** 64) - 2 ** 63))


def bucketed(spark: SparkSession, df: DataFrame, name: str, key: str, buckets: int) -> DataFrame:
    """Like ``stored``, but laid out by ``key``, so that later joins on it need not move these rows."""
    table = f"{name.replace('-', '_')}_{uuid.uuid4().hex[:12]}"
    (df.write.bucketBy(buckets, key).option("path", fresh_output_dir(spark, name) + "/rows").saveAsTable(table))
    return spark.table(table)


def join_group(rows: DataFrame, groups: DataFrame, key: str, size: str) -> DataFrame:
    """Inner join of ``rows`` with ``groups`` (one row for each ``key``, ``size`` its row count).

    Fewer than ``HOT_SHARE`` groups can hold more than that fraction of all rows.
    These are broadcast, so their rows stay where they are; the rest is shuffled,
    and no key left there is large. ``groups`` is read three times: store it first.
    """
    total = groups.agg(F.sum(size)).first()[0] or 0
    hot = F.col(size) * HOT_SHARE > total
    large = F.broadcast(groups.where(hot))
    small = rows.join(F.broadcast(groups.where(hot).select(key)), key, "left_anti")
    return rows.join(large, key).unionByName(small.join(groups.where(~hot), key))


def with_next(spark: SparkSession, rows: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Add ``next_*``: the ``columns`` of the following row by the number ``key``, then by ``columns``.

    After the last row comes the first, and nulls come before it. No task sorts all rows: they are cut
    into ranges of ``key``, four for each shuffle partition, and the first row of each range is
    also sent to the range before it.
    """
    ranges = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    number = rows.select(key, F.col(key).cast("double").alias("_number"))
    cuts = number.select("_number").na.drop().approxQuantile("_number", [i / ranges for i in range(1, ranges)], 0.2 / ranges)
    cutter = Bucketizer(splits=[-math.inf, *sorted(set(cuts) or {0.0}), math.inf], inputCol="_number", outputCol="_range")
    ranged = lambda df: (cutter.transform(df.withColumn("_number", F.col(key).cast("double")))
                         .withColumn("_range", F.coalesce(F.col("_range").cast("int"), F.lit(-1))).drop("_number"))
    # One row for each range that has any.
    firsts = sorted(ranged(rows.select(key)).groupBy("_range").agg(F.min(key)).collect())
    before = [(first, firsts[i - 1][0]) for i, (_, first) in enumerate(firsts)]
    before = spark.createDataFrame(before, T.StructType([T.StructField("_first", rows.schema[key].dataType), T.StructField("_before", T.IntegerType())]))
    placed = ranged(rows).join(F.broadcast(before), F.col(key).eqNullSafe(F.col("_first")), "left")
    own, sent = F.struct("_range", F.lit(False).alias("sent")), F.struct(F.col("_before").alias("_range"), F.lit(True).alias("sent"))
    placed = placed.withColumn("_at", F.explode(F.when(F.col("_before").isNull(), F.array(own)).otherwise(F.array(own, sent))))
    order = Window.partitionBy("_at._range").orderBy("_at.sent", key, *columns)
    following = placed.select("*", *[F.lead(c).over(order).alias(f"next_{c}") for c in columns])
    return following.where("not _at.sent").drop("_range", "_first", "_before", "_at")


def _to_smallest(spark: SparkSession, pairs: DataFrame) -> DataFrame:
    """For pairs (u, v): attach m, the smallest of u and all its partners."""
    low = stored(spark, pairs.groupBy("u").agg(F.least("u", F.min("v")).alias("m"), F.count("*").alias("n")), "smallest")
    return join_group(pairs, low, "u", "n").select("u", "v", "m")


def components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """(node, component): the smallest node reachable over ``edges`` (a, b), for every node on an edge.

    Alternates between hanging larger neighbours and smaller ones on a node's
    smallest neighbour until only stars are left, in a logarithmic number of turns.
    """
    edges = stored(spark, edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                   .where("u > v").distinct(), "edges")
    state = None
    while True:
        both = edges.union(edges.select("v", "u"))
        large = stored(spark, _to_smallest(spark, both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                       .where("u > v").distinct(), "edges")
        small = _to_smallest(spark, large)
        edges = stored(spark, small.select(F.col("v").alias("u"), F.col("m").alias("v"))
                       .union(small.select("u", F.col("m").alias("v"))).where("u > v").distinct(), "edges")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        edges.select("v", "v").distinct())
