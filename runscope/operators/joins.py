"""Join helpers shared by the operators."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension, in rows, that is shipped whole to every task.
BROADCAST_MAX_ROWS = 200_000

# How long a size check is trusted, in seconds, before tables are counted again.
CHECK_LIFETIME = 600.0

_checked: dict[tuple[int, int, int], tuple[float, bool]] = {}


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only when it provably has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows; its answer is reused for
    the same plan in the same session for ``CHECK_LIFETIME`` seconds, since
    landed tables grow. A larger side is left to a shuffle join, which Spark
    (with adaptive execution) plans by its own size statistics.
    """
    key = (id(df.sparkSession), df.semanticHash(), max_rows)
    now = time.monotonic()
    hit = _checked.get(key)
    if hit is None or now - hit[0] > CHECK_LIFETIME:
        hit = (now, df.limit(max_rows + 1).count() <= max_rows)
        _checked[key] = hit
    return F.broadcast(df) if hit[1] else df
