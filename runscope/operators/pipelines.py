"""Pipeline event logs: validation, the update and flow fold, metrics,
expectations, state summaries and flattened log records.

The fold is an aggregate, not a replay: every phase time is the earliest
matching event, status is the latest non-empty one, and names come from the
latest event, with events ordered by ``pos = (event_time, sequence, id)``.
All folds are partial aggregates keyed by update or flow, so a hot update is
reduced on the map side before its shuffle. Windows are (lo, hi].
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runscope.functions.text import cut
from runscope.functions.times import bucket_start, millis_between, pipeline_time
from runscope.operators.lifecycle import in_window

PROGRESS_TYPES = ("create_update", "update_progress", "flow_progress")
UPDATE_TERMINAL = ("COMPLETED", "CANCELED", "FAILED")
FLOW_TERMINAL = ("COMPLETED", "STOPPED", "SKIPPED", "FAILED", "EXCLUDED")
UPDATE_KEY = ["workspace_id", "pipeline_id", "update_id"]
FLOW_KEY = ["workspace_id", "pipeline_id", "update_id", "flow_name"]
ORIGIN_FIELDS = ("batch_id", "cloud", "cluster_id", "dataset_name", "flow_id", "flow_name", "host",
                 "maintenance_id", "materialization_name", "org_id", "pipeline_id", "pipeline_name",
                 "region", "request_id", "table_id", "uc_resource_id", "update_id")

PIPELINE_STATES = ("deleted", "deploying", "failed", "idle", "recovering", "resetting", "running",
                   "starting", "stopping")
UPDATE_STATES = ("created", "initializing", "queued", "resetting", "running", "setting_up_tables",
                 "stopping", "waiting_for_resources")
FLOW_STATES = ("idle", "planning", "queued", "running", "starting")


def _hi(hi) -> Column | None:
    return None if hi is None else F.lit(hi).cast("timestamp")


def classify_progress_events(events: DataFrame, hi=None) -> DataFrame:
    """Every event with its parsed time and ``reject_reason`` (NULL when valid)."""
    et = F.lower("event_type")
    t = pipeline_time("timestamp")
    reason = (
        F.when(~et.isin(*PROGRESS_TYPES), F.lit("not a progress event"))
        .when(F.col("origin").isNull(), F.lit("no origin"))
        .when(F.col("details").isNull(), F.lit("no details"))
        .when((et == "update_progress") & F.col("details.update_progress").isNull(),
              F.lit("no update progress details"))
        .when((et == "flow_progress") & F.col("details.flow_progress").isNull(),
              F.lit("no flow progress details"))
        .when(t.isNull(), F.lit("invalid timestamp")))
    if hi is not None:
        reason = reason.when(t > _hi(hi), F.lit("after the time limit"))
    return events.withColumn("event_time", t).withColumn("reject_reason", reason)


def rejected_progress_events(events: DataFrame, hi=None) -> DataFrame:
    """Events left out of the fold, with the reason."""
    return classify_progress_events(events, hi).where(F.col("reject_reason").isNotNull())


def progress_events(events: DataFrame, hi=None, *origin: str) -> DataFrame:
    """Valid progress events in the fold's layout, copies not yet removed, with further ``origin`` fields."""
    v = classify_progress_events(events, hi).where(F.col("reject_reason").isNull())
    return v.select(
        "id", "workspace_id", F.lower("event_type").alias("event_type"), "event_time", "sequence",
        *[F.col(f"origin.{c}").alias(c) for c in ("pipeline_id", "pipeline_name", "update_id",
                                                  "flow_id", "flow_name", *origin)],
        F.col("details.update_progress.state").alias("update_state"),
        F.upper("details.flow_progress.status").alias("flow_status"),
        F.col("details.flow_progress.metrics").alias("_metrics"),
        F.col("details.flow_progress.data_quality").alias("_dq"))


def valid_progress_events(events: DataFrame, hi=None) -> DataFrame:
    """One row per distinct valid progress event id."""
    return progress_events(events, hi).drop("_metrics", "_dq").dropDuplicates(["id"])


def _pos() -> Column:
    return F.struct("event_time", "sequence", "id")


def _null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str) -> DataFrame:
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[f"_r_{k}"])
        cond = c if cond is None else cond & c
    return left.join(right, cond, how).drop(*[f"_r_{k}" for k in keys])


def _cut_before(v: DataFrame, lo) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Apply the cut-offs of a window starting at ``lo``.

    Returns the remaining events and the updates and flows that have a
    cut-off of their own (never emitted): per update, events up to its last
    terminal event before ``lo`` are dropped, with its flows' events; then the
    same per flow on what is left.
    """
    lo_c = F.lit(lo).cast("timestamp")
    spark = v.sparkSession
    if lo is None:
        empty_u = spark.createDataFrame([], "workspace_id bigint, pipeline_id string, update_id string")
        empty_f = spark.createDataFrame(
            [], "workspace_id bigint, pipeline_id string, update_id string, flow_name string")
        return v, empty_u, empty_f
    u_term = (F.col("event_type") == "update_progress") & F.col("update_state").isin(*UPDATE_TERMINAL)
    u_cut = v.groupBy(*UPDATE_KEY).agg(F.max(F.when(u_term & (F.col("event_time") < lo_c), _pos()))
                                       .alias("_cut")).where(F.col("_cut").isNotNull())
    r = u_cut.select(*[F.col(k).alias(f"_r_{k}") for k in UPDATE_KEY], "_cut")
    v1 = _null_safe_join(v, r, UPDATE_KEY, "left").where(
        F.col("_cut").isNull() | (_pos() > F.col("_cut"))).drop("_cut")
    f_term = (F.col("event_type") == "flow_progress") & F.col("flow_status").isin(*FLOW_TERMINAL)
    f_cut = v1.where(F.col("event_type") == "flow_progress").groupBy(*FLOW_KEY).agg(
        F.max(F.when(f_term & (F.col("event_time") < lo_c), _pos())).alias("_cut")).where(
        F.col("_cut").isNotNull())
    r = f_cut.select(*[F.col(k).alias(f"_r_{k}") for k in FLOW_KEY], "_cut")
    v2 = _null_safe_join(v1, r, FLOW_KEY, "left").where(
        F.col("_cut").isNull() | (_pos() > F.col("_cut")) | (F.col("event_type") != "flow_progress")
    ).drop("_cut")
    return v2, u_cut.select(*UPDATE_KEY), f_cut.select(*FLOW_KEY)


def _latest_nonempty(value: str) -> Column:
    ok = F.col(value).isNotNull() & (F.col(value) != "")
    return F.max_by(F.col(value), F.when(ok, _pos()))


def update_steps(v: DataFrame) -> DataFrame:
    return v.where(F.col("event_type").isin("create_update", "update_progress"))


def flow_steps(v: DataFrame) -> DataFrame:
    return v.where(F.col("event_type") == "flow_progress")


def fold_updates(u: DataFrame, *within: Column) -> DataFrame:
    """One row per update from its steps: phase times, latest status and name. A stream also groups by a window, ``within``."""
    state = F.col("update_state")
    t = F.col("event_time")
    return u.groupBy(*UPDATE_KEY, *within).agg(
        F.min(F.when(F.col("event_type") == "create_update", t)).alias("creation_time"),
        F.min(F.when(state == "WAITING_FOR_RESOURCES", t)).alias("wait_start_time"),
        F.min(F.when(state == "INITIALIZING", t)).alias("start_time"),
        F.min(F.when(state.isin(*UPDATE_TERMINAL), t)).alias("completion_time"),
        _latest_nonempty("update_state").alias("status"),
        F.max_by("pipeline_name", _pos()).alias("pipeline_name"))


def fold_flows(f: DataFrame, *within: Column) -> DataFrame:
    """One row per flow from its steps: phase times, latest status, flow id and name, and its
    metrics and expectations from events up to its newest terminal event."""
    status = F.col("flow_status")
    t = F.col("event_time")
    aggs = [
        F.min(F.when(status == "QUEUED", t)).alias("queue_start_time"),
        F.min(F.when(status == "PLANNING", t)).alias("plan_start_time"),
        F.min(F.when(status == "STARTING", t)).alias("start_time"),
        F.min(F.when(status.isin(*FLOW_TERMINAL), t)).alias("completion_time"),
        _latest_nonempty("flow_status").alias("status"),
        F.max_by("flow_id", _pos()).alias("flow_id"),
        F.max_by("pipeline_name", _pos()).alias("pipeline_name"),
        F.max(F.when(status.isin(*FLOW_TERMINAL), _pos())).alias("_last_terminal"),
    ]
    metrics = {"backlog_bytes": F.col("_metrics.backlog_bytes"),
               "backlog_file_count": F.col("_metrics.backlog_files"),
               "output_row_count": F.col("_metrics.num_output_rows"),
               "dropped_record_count": F.col("_dq.dropped_records")}
    for name, c in metrics.items():
        aggs.append(F.min(F.when(c.isNotNull(), F.struct(_pos().alias("p"), c.alias("v")))).alias(f"_{name}"))
    aggs.append(F.min_by(F.col("_dq.expectations"), F.when(F.col("_dq").isNotNull(), _pos())).alias("_exp"))
    aggs.append(F.min(F.when(F.col("_dq").isNotNull(), _pos())).alias("_exp_pos"))
    extra = ["cluster_id"] if "cluster_id" in f.columns else []
    g = f.groupBy(*FLOW_KEY, *within).agg(*aggs, *[F.max_by(c, _pos()).alias(c) for c in extra])
    upto = F.col("_last_terminal")
    cols = [F.when(F.col(f"_{n}.p") <= upto, F.col(f"_{n}.v")).alias(n) for n in metrics]
    return g.select(*FLOW_KEY, "queue_start_time", "plan_start_time", "start_time", "completion_time",
                    "status", "flow_id", "pipeline_name", *extra, *cols,
                    F.when(F.col("_exp_pos") <= upto, F.col("_exp")).alias("expectations"))


def _emit(df: DataFrame, start_time: str, lo, hi) -> tuple[Column, Column]:
    return (in_window(F.col(start_time), lo, hi, closed="right"),
            in_window(F.col("completion_time"), lo, hi, closed="right"))


def update_events(events: DataFrame, lo=None, hi=None) -> DataFrame:
    """Update start and complete events with status and total, wait and run durations."""
    v, cut_u, _ = _cut_before(progress_events(events, hi), lo)
    u = fold_updates(update_steps(v)).where(F.col("creation_time").isNotNull())
    u = u.join(cut_u, UPDATE_KEY, "left_anti") if lo is not None else u
    return update_events_from(u, lo, hi)


def update_events_from(u: DataFrame, lo=None, hi=None) -> DataFrame:
    """The start and complete rows of folded updates."""
    start_ok, done_ok = _emit(u, "creation_time", lo, hi)
    arr = F.filter(F.array(F.when(start_ok, F.lit("start")), F.when(done_ok, F.lit("complete"))),
                   lambda e: e.isNotNull())
    x = u.select("*", F.explode(arr).alias("event"))
    done = F.col("event") == "complete"
    wait = F.col("wait_start_time")
    return x.select(
        "workspace_id", "pipeline_id", "pipeline_name", "update_id", "event", "creation_time",
        F.when(done, F.col("status")).alias("status"),
        F.when(done, F.col("completion_time")).alias("completion_time"),
        F.when(done, millis_between("creation_time", "completion_time")).alias("duration"),
        F.when(done, wait).alias("wait_start_time"),
        F.when(done & wait.isNotNull(),
               millis_between(wait, F.coalesce("start_time", "completion_time"))).alias("wait_duration"),
        F.when(done, F.col("start_time")).alias("start_time"),
        F.when(done, millis_between("start_time", "completion_time")).alias("run_duration"))


def flows(events: DataFrame, lo=None, hi=None) -> DataFrame:
    """Folded flows that may be emitted: with a QUEUED event and no cut-off of their own."""
    v, _, cut_f = _cut_before(progress_events(events, hi), lo)
    f = fold_flows(flow_steps(v)).where(F.col("queue_start_time").isNotNull())
    if lo is not None:
        r = cut_f.select(*[F.col(k).alias(f"_r_{k}") for k in FLOW_KEY])
        f = _null_safe_join(f, r, FLOW_KEY, "left_anti")
    return f


FLOW_EVENT_COLUMNS = ("workspace_id", "pipeline_id", "pipeline_name", "update_id", "flow_id",
                      "flow_name", "event", "queue_start_time", "status", "completion_time",
                      "queue_duration", "plan_start_time", "plan_duration", "start_time", "duration")


def flow_events_from(f: DataFrame, lo=None, hi=None) -> DataFrame:
    start_ok, done_ok = _emit(f, "queue_start_time", lo, hi)
    arr = F.filter(F.array(F.when(start_ok, F.lit("start")), F.when(done_ok, F.lit("complete"))),
                   lambda e: e.isNotNull())
    x = f.select("*", F.explode(arr).alias("event"))
    done = F.col("event") == "complete"
    plan = F.col("plan_start_time")
    return x.select(
        *FLOW_KEY[:3], "flow_name", "flow_id", "pipeline_name", "event", "queue_start_time",
        F.when(done, F.col("status")).alias("status"),
        F.when(done, F.col("completion_time")).alias("completion_time"),
        F.when(done, millis_between(
            "queue_start_time", F.coalesce(plan, F.col("start_time"), F.col("completion_time"))))
        .alias("queue_duration"),
        F.when(done, plan).alias("plan_start_time"),
        F.when(done & plan.isNotNull(), millis_between(plan, F.coalesce("start_time", "completion_time")))
        .alias("plan_duration"),
        F.when(done, F.col("start_time")).alias("start_time"),
        F.when(done, millis_between("start_time", "completion_time")).alias("duration"),
        "backlog_bytes", "backlog_file_count", "output_row_count", "dropped_record_count",
        "expectations")


def flow_events(events: DataFrame, lo=None, hi=None) -> DataFrame:
    """Flow start and complete events with status and queue, plan and run durations."""
    return flow_events_from(flows(events, lo, hi), lo, hi).select(*FLOW_EVENT_COLUMNS)


def flow_metrics(events: DataFrame, lo=None, hi=None) -> DataFrame:
    """Backlog, output rows and dropped records of each flow completed in the window."""
    return flow_metrics_from(flows(events, lo, hi), lo, hi)


def flow_metrics_from(f: DataFrame, lo=None, hi=None) -> DataFrame:
    x = flow_events_from(f, lo, hi).where(F.col("event") == "complete")
    return x.select(*FLOW_KEY, "backlog_bytes", "backlog_file_count", "output_row_count",
                    "dropped_record_count")


def flow_expectations(events: DataFrame, lo=None, hi=None) -> DataFrame:
    """Passed and failed records per expectation of each flow completed in the window."""
    return flow_expectations_from(flows(events, lo, hi), lo, hi)


def flow_expectations_from(f: DataFrame, lo=None, hi=None) -> DataFrame:
    x = flow_events_from(f, lo, hi).where(F.col("event") == "complete")
    e = x.select(*FLOW_KEY, F.explode("expectations").alias("e"))
    return e.select(*FLOW_KEY, F.col("e.name").alias("name"), F.col("e.dataset").alias("dataset"),
                    F.coalesce(F.col("e.passed_records"), F.lit(0.0)).alias("passed_record_count"),
                    F.coalesce(F.col("e.failed_records"), F.lit(0.0)).alias("failed_record_count"))


# Layout of the latest-state rows behind the pipeline summary.
STATE_KEY = ["workspace_id", "kind", "pipeline_id", "update_id", "flow_name"]


def latest_progress_states(v: DataFrame) -> DataFrame:
    """Latest state of each update and flow among valid progress events ``v``.

    Rows are ``STATE_KEY`` plus ``pos`` (the latest event's position) and
    ``state``; one extra ``seen`` row per workspace records that it has
    events. Two such tables merge with :func:`merge_progress_states`, which is
    how the streaming summary carries states across micro-batches.
    """
    upd = v.where(F.col("event_type") == "update_progress").groupBy(*UPDATE_KEY).agg(
        F.max(_pos()).alias("pos"), F.max_by("update_state", _pos()).alias("state")).select(
        "workspace_id", F.lit("update").alias("kind"), "pipeline_id", "update_id",
        F.lit(None).cast("string").alias("flow_name"), "pos", "state")
    flo = v.where(F.col("event_type") == "flow_progress").groupBy(*FLOW_KEY).agg(
        F.max(_pos()).alias("pos"), F.max_by("flow_status", _pos()).alias("state")).select(
        "workspace_id", F.lit("flow").alias("kind"), "pipeline_id", "update_id", "flow_name",
        "pos", "state")
    seen = v.groupBy("workspace_id").agg(F.max(_pos()).alias("pos")).select(
        "workspace_id", F.lit("seen").alias("kind"), *[F.lit(None).cast("string").alias(c)
                                                      for c in ("pipeline_id", "update_id", "flow_name")],
        "pos", F.lit(None).cast("string").alias("state"))
    return upd.unionByName(flo).unionByName(seen)


def merge_progress_states(states: DataFrame) -> DataFrame:
    """Reduce stacked latest-state tables to one row per key: the latest wins."""
    return states.groupBy(*STATE_KEY).agg(
        F.max("pos").alias("pos"), F.max_by("state", "pos").alias("state"))


def summary_from_states(resources: DataFrame, states: DataFrame) -> DataFrame:
    """Per workspace: pipelines (from ``resources``), updates and flows counted by state."""
    pipes = resources.where(F.col("resource_type") == "pipeline").select(
        "workspace_id", F.lit("pipeline").alias("kind"), F.lower("state").alias("state"))
    rows = pipes.unionByName(states.select("workspace_id", "kind", F.lower("state").alias("state")))
    counts = []
    for kind, names in (("pipeline", PIPELINE_STATES), ("update", UPDATE_STATES), ("flow", FLOW_STATES)):
        for name in names:
            counts.append(F.count_if((F.col("kind") == kind) & (F.col("state") == name))
                          .alias(f"{name}_{kind}_count"))
    return rows.groupBy("workspace_id").agg(*counts)


def pipeline_counts(resources: DataFrame) -> DataFrame:
    """Per workspace with pipelines, the pipeline count of each state."""
    pipes = resources.where(F.col("resource_type") == "pipeline").select(
        "workspace_id", F.lower("state").alias("state"))
    return pipes.groupBy("workspace_id").agg(
        *[F.count_if(F.col("state") == name).alias(f"{name}_pipeline_count") for name in PIPELINE_STATES])


def summary_from_counts(pipelines: DataFrame, counts: DataFrame) -> DataFrame:
    """The summary from pipeline counts and update and flow counts per workspace."""
    cols = [f"{name}_{kind}_count" for kind, names in
            (("pipeline", PIPELINE_STATES), ("update", UPDATE_STATES), ("flow", FLOW_STATES))
            for name in names]
    both = pipelines.join(counts, "workspace_id", "full")
    return both.select("workspace_id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                                         for c in cols])


def dataflow_summary(resources: DataFrame, events: DataFrame, hi=None) -> DataFrame:
    """Per workspace: pipelines, updates and flows counted by current state.

    Updates and flows take the state of their latest valid event; all kinds
    are stacked as (workspace, kind, state) rows and counted in one aggregate.
    """
    return summary_from_states(resources, latest_progress_states(progress_events(events, hi)))


def dataflow_logs(events: DataFrame, lo=None, hi=None) -> DataFrame:
    """Every pipeline event as a flattened log record, one per event id, window [lo, hi)."""
    return shape_dataflow_logs(events, lo, hi).dropDuplicates(["event_id"])


def shape_dataflow_logs(events: DataFrame, lo=None, hi=None) -> DataFrame:
    """Pipeline events with a valid time as log records, copies not removed."""
    t = pipeline_time("timestamp")
    e = events.withColumn("_t", t).where(in_window(F.col("_t"), lo, hi, closed="left"))
    exceptions = F.coalesce(
        F.transform(F.col("error.exceptions"), lambda x, i: F.struct(
            (i + 1).cast("int").alias("n"), x["class_name"].alias("class_name"),
            x["message"].alias("message"))),
        F.array().cast("array<struct<n:int,class_name:string,message:string>>"))
    return e.select(
        F.col("id").alias("event_id"), "workspace_id", F.col("_t").alias("timestamp"), "message",
        "event_type", "level", "maturity_level", F.col("error").isNotNull().alias("error"),
        F.col("error.fatal").alias("error_fatal"), exceptions.alias("exceptions"),
        *[F.col(f"origin.{c}").alias(c) for c in ORIGIN_FIELDS])


def in_flight_updates(upd_events: DataFrame) -> DataFrame:
    from runscope.operators.runs import in_flight
    return in_flight(upd_events, UPDATE_KEY, ["pipeline_name", "creation_time"],
                     time_col="creation_time").select(
        *UPDATE_KEY[:2], "pipeline_name", "update_id", "creation_time")


def recent_update_activity(events: DataFrame, workspaces: DataFrame, k: int = 100, by_flow: bool = False) -> DataFrame:
    """The k updates completed last, with a link or, from flow events, the k flows completed last."""
    from runscope.operators.cost import workspace_names
    flow = ["flow_name"] if by_flow else []
    done = events.where(F.col("event") == "complete")
    top = done.orderBy(F.col("completion_time").desc(), *UPDATE_KEY, *flow).limit(k)
    j = top.join(workspace_names(workspaces), ["workspace_id"], "left")
    link = F.concat(F.col("workspace_url"), F.lit("/pipelines/"), F.col("pipeline_id"),
                    F.lit("/updates/"), F.col("update_id"))
    return j.select("workspace_id", "pipeline_id", "pipeline_name", "update_id", *flow,
                    cut("update_id", 6).alias("short_update_id"), "status", "completion_time",
                    "duration", link.alias("link"))


def recent_flow_activity(events: DataFrame, workspaces: DataFrame, resources: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` flows completed last, with their cluster's name and a link to their update."""
    from runscope.operators.cost import resource_names, workspace_names
    folded = fold_flows(flow_steps(progress_events(events, None, "cluster_id")))
    done = folded.where(F.col("queue_start_time").isNotNull() & F.col("completion_time").isNotNull())
    top = done.orderBy(F.col("completion_time").desc(), *FLOW_KEY).limit(k)
    link = F.concat(F.col("workspace_url"), F.lit("/pipelines/"), F.col("pipeline_id"), F.lit("/updates/"), F.col("update_id"))
    return (top.join(workspace_names(workspaces), "workspace_id", "left")
            .join(resource_names(resources, "cluster", "cluster"), F.col("cluster_id") == F.col("_cluster_id"), "left")
            .select("workspace_id", "cluster_name", "pipeline_id", "pipeline_name", "update_id", cut("update_id", 6).alias("short_update_id"),
                    "flow_name", "queue_start_time", "completion_time", "status",
                    millis_between("start_time", "completion_time").alias("duration"), link.alias("link")))


def flow_stats(flow_rows: DataFrame) -> DataFrame:
    """Mean queue time, output rows and backlog per workspace, pipeline and flow name."""
    done = flow_rows.where(F.col("event") == "complete")
    return done.groupBy("workspace_id", "pipeline_name", "flow_name").agg(
        F.count(F.lit(1)).alias("flows"), F.avg(F.col("queue_duration") / 1000).alias("avg_queue_seconds"),
        F.avg("output_row_count").alias("avg_output_rows"), F.avg("backlog_bytes").alias("avg_backlog_bytes"))


def update_duration_stats(upd_events: DataFrame, bucket="1 hour") -> DataFrame:
    done = upd_events.where(F.col("event") == "complete")
    return done.groupBy(bucket_start("completion_time", bucket).alias("bucket_start"), "workspace_id",
                        "pipeline_name").agg(
        F.count(F.lit(1)).alias("updates"), F.avg(F.col("duration") / 1000).alias("avg_duration_seconds"))


def failed_expectations(expectations: DataFrame, k: int = 100) -> DataFrame:
    order = [F.col("failed_record_count").desc()] + [
        F.col(c).asc_nulls_first() for c in ("workspace_id", "pipeline_id", "update_id", "flow_name",
                                             "name", "dataset")]
    return expectations.where(F.col("failed_record_count") > 0).orderBy(*order).limit(k)
