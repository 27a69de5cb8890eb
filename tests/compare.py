"""Comparing a Spark result with a DuckDB result as multisets of normalised rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

from runscope.sources.tables import TABLE_NAMES


def normalise(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, decimal.Decimal):
        return normalise(float(v))
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, dict):
        return tuple(sorted((normalise(k), normalise(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(normalise(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(normalise(x) for x in v)
    return v


def duckdb_result(sql: str, tables_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLE_NAMES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def rows_equal(spark_rows, duck_rows):
    a = sorted((normalise(tuple(r)) for r in spark_rows), key=_key)
    b = sorted((normalise(tuple(r)) for r in duck_rows), key=_key)
    return a == b, a, b


def diff(a, b, limit=5):
    sa, sb = set(a), set(b)
    return {"only_spark": sorted(sa - sb, key=_key)[:limit], "only_duckdb": sorted(sb - sa, key=_key)[:limit],
            "spark_rows": len(a), "duckdb_rows": len(b)}
