"""Writing results: typed event stores, whole-table replacement and results published by day."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from runscope.functions.maps import RESERVED_TAG_KEYS
from runscope.functions.times import utc_date

EVENT_STORE_SCHEMA = "timestamp BIGINT, attributes STRING, type STRING, date DATE"


def _attribute(field: T.StructField) -> Column:
    """A column as it appears in an event's attributes: times as epoch ms."""
    c = F.col(f"`{field.name}`")
    if isinstance(field.dataType, (T.TimestampType, T.TimestampNTZType)):
        return F.unix_millis(c).alias(field.name)
    if isinstance(field.dataType, T.DateType):
        return F.unix_millis(c.cast("timestamp")).alias(field.name)
    return c.alias(field.name)


def as_events(df: DataFrame, event_type: str, time_col: str = "event_time",
              static_tags: dict[str, str] | None = None) -> DataFrame:
    """Wrap rows as events: (type, timestamp ms, UTC date, JSON attributes).

    The attribute object holds every non-NULL column (NULL ones are omitted,
    never written as null) plus the configured static tags, except the
    reserved keys; a computed attribute wins over a tag of the same name.
    """
    tags = {k: v for k, v in (static_tags or {}).items()
            if k not in RESERVED_TAG_KEYS and k not in df.columns}
    attrs = [_attribute(f) for f in df.schema.fields] + [F.lit(str(v)).alias(k) for k, v in tags.items()]
    t = F.col(time_col)
    return df.select(
        F.lit(event_type).alias("type"), F.unix_millis(t).alias("timestamp"),
        utc_date(t).alias("date"),
        F.to_json(F.struct(*attrs), {"ignoreNullFields": "true"}).alias("attributes"))


def write_events(df: DataFrame, event_type: str, path: str, time_col: str = "event_time",
                 static_tags: dict[str, str] | None = None, export: str = "all") -> None:
    """Append events to the store at ``path``, organised by type and date.

    ``export`` names what is exported, such as a day or a batch. Writing an export again, after a
    failure or by mistake, replaces its own events and so adds nothing.
    """
    as_events(df, event_type, time_col, static_tags).withColumn("export", F.lit(export)).write.mode("overwrite") \
        .option("partitionOverwriteMode", "dynamic").partitionBy("type", "date", "export").parquet(path)


def read_events(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(EVENT_STORE_SCHEMA).parquet(path).select(
        "type", "timestamp", "date", "attributes")


def replace_table(df: DataFrame, path: str) -> None:
    """Replace the table at ``path`` whole."""
    df.write.mode("overwrite").parquet(path)


class Publication:
    """Results of whole days, replaced all at once.

    Each run writes to folders of its own. :meth:`publish` then adds one small file that names them,
    so a reader sees either all of a run's results or none, and a run that fails leaves the
    published ones as they were.
    """

    POINTERS = "dataset string, day date, version string, has_rows boolean"

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")
        self.version = f"{dt.datetime.now(dt.UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
        self.pointers: list[tuple] = []

    def write(self, rows: DataFrame, dataset: str, days: list[dt.date]) -> None:
        """Store ``rows``, which have a ``day``, as the whole of ``dataset`` on ``days``."""
        folder = f"{self.path}/{dataset}/version={self.version}"
        rows.write.partitionBy("day").parquet(folder)
        found = {r["day"] for r in self.spark.read.schema(rows.schema).parquet(folder).select("day").distinct().collect()}
        self.pointers += [(dataset, day, self.version, day in found) for day in days]

    def publish(self) -> None:
        pointers = self.spark.createDataFrame(self.pointers, self.POINTERS)
        pointers.coalesce(1).write.mode("append").parquet(f"{self.path}/published")


def read_published(spark: SparkSession, path: str, dataset: str) -> DataFrame | None:
    """The published rows of ``dataset``, the latest version of each day; nothing if no day has any."""
    pointers = spark.read.schema(Publication.POINTERS).parquet(f"{path}/published").where(F.col("dataset") == dataset)
    latest = pointers.groupBy("day").agg(F.max(F.struct("version", "has_rows")).alias("last")).where("last.has_rows").collect()
    base = f"{path}/{dataset}"
    folders = [f"{base}/version={r['last']['version']}/day={r['day']}" for r in latest]
    return spark.read.option("basePath", base).parquet(*folders).drop("version") if folders else None
