"""Text helpers: URL hosts, links and cuts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def url_host(c) -> Column:
    """Lower-cased host of a URL, NULL when it has none."""
    c = F.col(c) if isinstance(c, str) else c
    host = F.lower(F.try_parse_url(c, F.lit("HOST")))
    return F.when(host != "", host)


def https(host: Column) -> Column:
    """'https://' + host; NULL with the host."""
    return F.concat(F.lit("https://"), host)


def cut(c, n: int) -> Column:
    """The first n characters."""
    c = F.col(c) if isinstance(c, str) else c
    return F.substring(c, 1, n)
