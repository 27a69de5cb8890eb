"""Row enrichment: typed decoding of text result rows, JSON tag flattening,
static tags and the workspace and warehouse lookups.

Every step is a column expression or a size-checked broadcast join, so it
runs inside the scan's stage and never moves rows through one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runscope.functions.maps import empty_tags, overlay_tags, static_tags_column
from runscope.operators.cost import latest_job_versions, resource_names, workspace_lookup
from runscope.operators.joins import bounded_broadcast

# ---------------------------------------------------------------- tags


def json_tag_map(text) -> Column:
    """The scalar members of a JSON object text as a string map.

    Strings keep their text, numbers and booleans their JSON text, and a JSON
    null becomes a NULL value; nested objects and arrays are left out. Empty or
    NULL text, and the JSON literal ``null``, give no tags (NULL).
    """
    text = F.col(text) if isinstance(text, str) else text
    v = F.try_parse_json(text)
    members = F.try_variant_get(v, "$", "map<string,variant>")
    scalars = F.map_filter(members, lambda k, x: ~F.schema_of_variant(x).rlike("^(OBJECT|ARRAY)"))
    return F.transform_values(scalars, lambda k, x: F.try_variant_get(x, "$", "string"))


def json_tags_invalid(text) -> Column:
    """True when non-empty tag text is not a JSON object (nor the literal ``null``)."""
    text = F.col(text) if isinstance(text, str) else text
    v = F.try_parse_json(text)
    kind = F.schema_of_variant(v)
    is_object = kind.startswith("OBJECT") | (kind == "VOID")
    present = F.coalesce(text, F.lit("")) != ""
    return present & ~F.coalesce(is_object, F.lit(False))


def _merged(tag_cols) -> Column:
    merged = empty_tags()
    for c in tag_cols:
        merged = overlay_tags(merged, F.coalesce(json_tag_map(c), empty_tags()))
    return merged


def flatten_tags(df: DataFrame, *tag_cols: str, out: str = "tags") -> DataFrame:
    """Merge JSON tag columns into one map column ``out``; later columns win.

    A row with a tag column that is not a JSON object is rejected (see
    :func:`flatten_tags_rejects`). The source columns are dropped.
    """
    bad = F.lit(False)
    for c in tag_cols:
        bad = bad | json_tags_invalid(c)
    return (df.where(~bad).withColumn(out, _merged(tag_cols))
            .drop(*[c for c in tag_cols if c != out]))


def flatten_tags_rejects(df: DataFrame, *tag_cols: str) -> DataFrame:
    """The rows :func:`flatten_tags` rejects, with the first offending column."""
    reason = F.lit(None).cast("string")
    for c in reversed(tag_cols):
        reason = F.when(json_tags_invalid(c), F.lit(f"{c} is not a JSON object")).otherwise(reason)
    return df.withColumn("reject_reason", reason).where(F.col("reject_reason").isNotNull())


def usage_tags_from_text(usage: DataFrame, job_versions: DataFrame) -> DataFrame:
    """One tag map per usage record from JSON tag text: the record's custom tags
    with its job's latest tags laid over them.

    ``usage`` has ``record_id``, ``workspace_id``, ``job_id`` and JSON text
    ``custom_tags``; ``job_versions`` has JSON text ``tags``. Records whose
    tag text is not a JSON object are left out (see :func:`usage_tag_rejects`).
    """
    return flatten_tags(_with_job_tag_text(usage, job_versions), "custom_tags", "job_tags")


def usage_tag_rejects(usage: DataFrame, job_versions: DataFrame) -> DataFrame:
    """The usage records :func:`usage_tags_from_text` leaves out, with the reason."""
    return flatten_tags_rejects(_with_job_tag_text(usage, job_versions), "custom_tags", "job_tags")


def _with_job_tag_text(usage: DataFrame, job_versions: DataFrame) -> DataFrame:
    jobs = latest_job_versions(job_versions, ("tags",)).select(
        "workspace_id", "job_id", F.col("tags").alias("job_tags"))
    return usage.select("record_id", "workspace_id", "job_id", "custom_tags").join(
        jobs, ["workspace_id", "job_id"], "left")


def with_static_tags(df: DataFrame, tags: dict[str, str] | None, col: str = "tags") -> DataFrame:
    """Lay the row's own tags in ``col`` over configured static tags.

    The reserved legacy keys are never attached; on an equal key the row's
    computed value wins. Rows without ``col`` get the static tags alone.
    """
    static = static_tags_column(tags)
    own = F.col(col) if col in df.columns else empty_tags()
    return df.withColumn(col, overlay_tags(static, own))


# ---------------------------------------------------------------- lookups


def with_workspace(df: DataFrame, workspaces: DataFrame) -> DataFrame:
    """Left lookup of the workspace URL and instance name (the URL's host)."""
    w = bounded_broadcast(workspace_lookup(workspaces).select(
        F.col("workspace_id").alias("_wid"), "workspace_url",
        F.col("instance_name").alias("workspace_instance_name")))
    return df.join(w, F.col("workspace_id") == F.col("_wid"), "left").drop("_wid")


def with_warehouse(df: DataFrame, resources: DataFrame, include_identity: bool = False) -> DataFrame:
    """Left lookup of the SQL warehouse name (and creator); a miss keeps the row."""
    w = resource_names(resources, "warehouse", "warehouse", with_creator=include_identity)
    return df.join(w, F.col("warehouse_id") == F.col("_warehouse_id"), "left").drop("_warehouse_id")


# ---------------------------------------------------------------- typed rows

# Kinds of text result columns and what each becomes.
COLUMN_KINDS = ("string", "long", "double", "time", "tags", "id", "ignore")

# Text times must be RFC 3339: a 'T' separator, optional fraction, and a zone.
RFC3339 = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$"


def _decoded(text: Column, kind: str) -> tuple[Column, Column]:
    """(typed value, invalid flag) of one text value; empty text is absent and valid."""
    present = F.coalesce(text, F.lit("")) != ""
    if kind in ("string", "id"):
        return F.when(present, text), F.lit(False)
    if kind == "long":
        value = F.trim(text).try_cast("bigint")
    elif kind == "double":
        value = F.trim(text).try_cast("double")
    elif kind == "time":
        value = F.when(text.rlike(RFC3339), F.unix_millis(text.try_cast("timestamp")))
    else:
        raise ValueError(f"unknown column kind {kind!r}")
    return F.when(present, value), present & value.isNull()


def _typed(raw: DataFrame, spec, values: str, include_identity: bool):
    arr = F.col(values)
    cols, bad, tag_cols = [], [], []
    for i, (name, kind) in enumerate(spec):
        if kind not in COLUMN_KINDS:
            raise ValueError(f"unknown column kind {kind!r} for {name}")
        text = F.try_element_at(arr, F.lit(i + 1))
        if kind == "ignore" or (kind == "id" and not include_identity):
            continue
        if kind == "tags":
            tag_cols.append(text)
            bad.append(F.when(json_tags_invalid(text), F.lit(name)))
            continue
        value, invalid = _decoded(text, kind)
        cols.append(value.alias(name))
        bad.append(F.when(invalid, F.lit(name)))
    if tag_cols:
        cols.append(_merged(tag_cols).alias("tags"))
    invalid = F.filter(F.array(*bad), lambda x: x.isNotNull()) if bad else F.array().cast("array<string>")
    return cols, invalid


def typed_rows(raw: DataFrame, spec, values: str = "values", keep_invalid: bool = False,
               include_identity: bool = False, query_id: str | None = None,
               query_title: str | None = None) -> DataFrame:
    """Decode rows of text values into typed columns by ``spec``.

    ``raw`` holds one ``array<string>`` column ``values`` per row; ``spec`` is a
    list of ``(name, kind)`` pairs, kinds as in ``COLUMN_KINDS``: text, 64-bit
    integer, double, RFC 3339 time as epoch milliseconds, JSON tags (merged
    into one ``tags`` map, later columns winning), identity text (kept only
    with ``include_identity``) or ignored. Empty text is an absent value. A
    row with another number of values than ``spec`` is dropped; a row with a
    value that does not decode is dropped unless ``keep_invalid``, which keeps
    it with that value NULL. Other columns of ``raw`` are kept in front.
    """
    cols, invalid = _typed(raw, spec, values, include_identity)
    head = []
    if query_id is not None:
        head.append(F.lit(query_id).alias("query_id"))
    if query_title is not None:
        head.append(F.lit(query_title).alias("query_title"))
    keep = [c for c in raw.columns if c != values]
    rows = raw.where(F.size(values) == len(spec))
    if not keep_invalid:
        rows = rows.where(F.size(invalid) == 0)
    return rows.select(*head, *keep, *cols)


def typed_row_rejects(raw: DataFrame, spec, values: str = "values") -> DataFrame:
    """Rows :func:`typed_rows` drops, with the reason: wrong arity or the bad columns."""
    _, invalid = _typed(raw, spec, values, include_identity=True)
    reason = (F.when(F.size(values) != len(spec),
                     F.format_string("%d values for %d columns", F.size(values), F.lit(len(spec))))
              .when(F.size(invalid) > 0, F.concat(F.lit("invalid "), F.array_join(invalid, ", "))))
    return raw.withColumn("reject_reason", reason).where(F.col("reject_reason").isNotNull())


# Text result rows of a usage query: one value per column, in this order.
USAGE_ROW_SPEC = (
    ("record_id", "string"), ("account_id", "string"), ("workspace_id", "long"), ("sku_name", "string"),
    ("cloud", "string"), ("usage_start_time", "time"), ("usage_end_time", "time"),
    ("usage_unit", "string"), ("usage_quantity", "double"), ("custom_tags", "tags"),
    ("job_id", "string"), ("job_run_id", "string"), ("cluster_id", "string"), ("warehouse_id", "string"),
    ("run_as", "id"),
)


def typed_usage_rows(raw: DataFrame, include_identity: bool = False, keep_invalid: bool = False) -> DataFrame:
    """Usage result rows given as text (``values``), decoded by ``USAGE_ROW_SPEC``:
    times as epoch milliseconds, the quantity as a double, tags as a map."""
    return typed_rows(raw, USAGE_ROW_SPEC, keep_invalid=keep_invalid, include_identity=include_identity)
