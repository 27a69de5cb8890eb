"""Shared shape of the lifecycle operators.

Each polled snapshot shows zero or more transitions of an entity (a start, a
completion). A transition is kept once: the row of the earliest poll that
shows it, chosen by a partial ``min_by`` aggregate, so repeated polls of the
same entity are reduced on the map side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def in_window(t: Column, lo=None, hi=None, closed: str = "left") -> Column:
    """``t`` within the optional window: [lo, hi) when closed='left', (lo, hi] when 'right'."""
    cond = t.isNotNull()
    if lo is not None:
        lo_c = F.lit(lo).cast("timestamp")
        cond = cond & ((t >= lo_c) if closed == "left" else (t > lo_c))
    if hi is not None:
        hi_c = F.lit(hi).cast("timestamp")
        cond = cond & ((t < hi_c) if closed == "left" else (t <= hi_c))
    return cond


def transitions(df: DataFrame, events: list[tuple[str, Column]], keep) -> DataFrame:
    """Explode each row into its transitions: rows of ``(event, event_time)``.

    ``events`` pairs an event name with its time, NULL when the row does not
    show that transition.
    """
    arr = F.filter(
        F.array(*[F.struct(F.lit(name).alias("event"), t.alias("event_time")) for name, t in events]),
        lambda e: e["event_time"].isNotNull())
    exploded = df.select(*keep, F.explode(arr).alias("_t"))
    names = [c for c in exploded.columns if c != "_t"]
    return exploded.select(*names, "_t.event", "_t.event_time")


def event_columns(events: DataFrame, columns=None, with_observed_at: bool = False) -> list[str]:
    """The wanted columns of an event layout; the poll time is left out unless asked for."""
    return list(columns or [c for c in events.columns if with_observed_at or c != "observed_at"])


def orderable(dt: T.DataType) -> bool:
    """Whether Spark can compare values of this type (maps and variants it cannot)."""
    if isinstance(dt, (T.MapType, T.VariantType)):
        return False
    if isinstance(dt, T.ArrayType):
        return orderable(dt.elementType)
    if isinstance(dt, T.StructType):
        return all(orderable(f.dataType) for f in dt.fields)
    return True


def first_sighting(df: DataFrame, key: list[str], order: str = "observed_at", columns=None) -> DataFrame:
    """One row per ``key``: the values of the row with the smallest ``order``.

    Only the key, the order and the given ``columns`` (default: all) are read and shuffled.

    Rows of one poll that disagree (a repeated snapshot with other values) are
    ordered by their comparable values, so the row kept does not depend on
    the input's order or partitioning. A row without an order value is never
    chosen.
    """
    shown = list(columns or df.columns)
    values = list(dict.fromkeys(c for c in [*shown, order] if c not in key))
    ties = [c for c in values if c != order and orderable(df.schema[c].dataType)]
    rest = [c for c in values if c != order and c not in ties]
    ranking = F.when(F.col(order).isNotNull(), F.struct(F.col(order), *ties))
    if rest:
        best = F.min_by(F.struct(*values), ranking)
    else:
        # The ranking holds every value already, so the smallest one is the row.
        best = F.min(ranking)
    return df.groupBy(*key).agg(best.alias("_v")).select(*[c if c in key else F.col(f"_v.{c}").alias(c) for c in shown])
