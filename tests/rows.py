"""Building small input tables for tests in the landed tables' schemas."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

from tests.conftest import data_root

T0 = dt.datetime(2026, 10, 15, 12, 0, 0)


def at(seconds: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


def spark_text(seconds: float) -> str:
    """A Spark status time ``seconds`` after T0, in the monitoring API's form."""
    t = at(seconds)
    return t.strftime("%Y-%m-%dT%H:%M:%S.") + f"{t.microsecond // 1000:03d}GMT"


def pipeline_text(seconds: float) -> str:
    t = at(seconds)
    return t.strftime("%Y-%m-%dT%H:%M:%S.") + f"{t.microsecond // 1000:03d}Z"


def ms(seconds: float) -> int:
    return int((at(seconds) - dt.datetime(1970, 1, 1)).total_seconds() * 1000)


def fill(dtype, value):
    if value is None:
        return None
    if isinstance(dtype, T.StructType):
        return {f.name: fill(f.dataType, value.get(f.name)) for f in dtype.fields}
    if isinstance(dtype, T.ArrayType):
        return [fill(dtype.elementType, v) for v in value]
    return value


def table_schema(spark, name: str) -> T.StructType:
    return spark.read.parquet(str(data_root() / "sf0.001" / f"{name}.parquet")).schema


def frame(spark, name: str, rows: list[dict]):
    schema = table_schema(spark, name)
    return spark.createDataFrame([fill(schema, r) for r in rows], schema)
