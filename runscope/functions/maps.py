"""Tag map helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F



def empty_tags() -> Column:
    return F.create_map().cast("map<string,string>")


def overlay_tags(base, top) -> Column:
    """Merge two string maps; on an equal key the value of ``top`` wins.

    ``map_concat`` raises on duplicate keys, so the maps are zipped instead.
    NULL maps add nothing.
    """
    base = F.col(base) if isinstance(base, str) else base
    top = F.col(top) if isinstance(top, str) else top
    b = F.coalesce(base, empty_tags())
    t = F.coalesce(top, empty_tags())
    return F.map_zip_with(
        b, t, lambda k, v1, v2: F.when(F.map_contains_key(t, k), v2).otherwise(v1)
    )


# Legacy tag keys removed from configured static tags before they are attached.
RESERVED_TAG_KEYS = (
    "databricksworkspacehost",
    "databricksclusterid",
    "databricksclustername",
    "databricksisdrivernode",
    "databricksisjobcluster",
)


def static_tags_column(tags: dict[str, str] | None) -> Column:
    """A literal map of configured static tags, without the reserved keys."""
    kept = {k: v for k, v in (tags or {}).items() if k not in RESERVED_TAG_KEYS}
    if not kept:
        return empty_tags()
    parts = []
    for k, v in kept.items():
        parts += [F.lit(k), F.lit(str(v))]
    return F.create_map(*parts)
