"""Time parsing and bucketing.

Every parser here is strict: a value must have the exact textual form of its
source, because Spark's parsers also accept shorter forms (one fraction digit,
bare dates) that the sources never send and that must count as invalid.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark monitoring API times, e.g. 2026-11-11T02:32:49.833GMT (always UTC).
SPARK_TIME_FORM = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}GMT$"
# Pipeline event times, e.g. 2026-10-02T03:04:05.123Z or ...123+00:00.
PIPELINE_TIME_FORM = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}(Z|[+-]\d{2}:\d{2})$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_unset(c) -> Column:
    """Empty or NULL text: the field was never set."""
    c = _col(c)
    return c.isNull() | (c == "")


def spark_time(c) -> Column:
    """Parse a Spark status time; NULL when unset or not of the exact form."""
    c = _col(c)
    return F.when(
        c.rlike(SPARK_TIME_FORM),
        F.try_to_timestamp(F.concat(F.substring(c, 1, 23), F.lit("Z")), F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSX")),
    )


def spark_time_invalid(c) -> Column:
    """True when the text is set but is not a valid Spark status time."""
    return ~is_unset(c) & spark_time(c).isNull()


def pipeline_time(c) -> Column:
    """Parse a pipeline event time with its zone; NULL unless of the exact form."""
    c = _col(c)
    return F.when(
        c.rlike(PIPELINE_TIME_FORM),
        F.try_to_timestamp(c, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSXXX")),
    )


def ms_time(c) -> Column:
    """Epoch milliseconds to a timestamp, with 0 (the sources' unset) as NULL."""
    c = _col(c)
    return F.when(c != 0, F.timestamp_millis(c))


def epoch_ms(c) -> Column:
    return F.unix_millis(_col(c))


_UNITS = {"second": 1, "minute": 60, "hour": 3600, "day": 86400, "week": 604800}


def bucket_seconds(bucket) -> int:
    """Bucket width in seconds from an int or text such as '5 minutes'."""
    if isinstance(bucket, (int, float)):
        return int(bucket)
    m = re.fullmatch(r"\s*(\d+)\s*([a-z]+?)s?\s*", str(bucket).lower())
    if not m or m.group(2) not in _UNITS:
        raise ValueError(f"unsupported bucket width: {bucket!r}")
    return int(m.group(1)) * _UNITS[m.group(2)]


def bucket_start(c, bucket) -> Column:
    """Start of the tumbling UTC bucket, aligned to 1970-01-01, holding the time."""
    width = bucket_seconds(bucket) * 1_000_000
    micros = F.unix_micros(_col(c))
    return F.timestamp_micros(F.floor(micros / F.lit(width)).cast("long") * F.lit(width))


def whole_seconds_between(start, end) -> Column:
    """Whole seconds from start to end, fraction dropped."""
    diff = F.unix_micros(_col(end)) - F.unix_micros(_col(start))
    return (diff / F.lit(1_000_000)).cast("long")


def millis_between(start, end) -> Column:
    return F.unix_millis(_col(end)) - F.unix_millis(_col(start))


def day_start(day) -> Column:
    """Midnight UTC of a DATE (column or 'YYYY-MM-DD' text) as a timestamp."""
    d = F.to_date(F.lit(day)) if isinstance(day, str) else _col(day)
    return F.timestamp_seconds(F.unix_date(d).cast("long") * 86400)


def utc_date(c) -> Column:
    """The UTC date of a time, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(c)) / F.lit(86400)).cast("int"))


HOUR = 3_600_000_000


def touched_hours(start, end) -> Column:
    """The hours since 1970 that the period [start, end) touches; an empty period touches one."""
    first = F.floor(F.unix_micros(_col(start)) / HOUR)
    return F.sequence(first, F.greatest(first, F.floor((F.unix_micros(_col(end)) - 1) / HOUR)))
