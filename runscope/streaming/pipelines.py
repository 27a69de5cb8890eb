"""The pipeline event log as a stream: updates and flows as they close, and counts of their states.

Updates and flows are folded by the same aggregates as in a batch, within a
session window: the window of an update ends ``ttl`` after its last event, and
its row is emitted once, when the watermark has passed that end.
"""

from __future__ import annotations

from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from runscope.functions.times import bucket_seconds
from runscope.operators import pipelines as pl
from runscope.session import ship_package
from runscope.streaming.common import BatchFolderSink, close_replay, read_sink, read_stream, run_until_caught_up, with_heartbeats


def closed_updates(steps: DataFrame, ttl=86_400) -> DataFrame:
    """Each update, folded once nothing more of it can arrive: ``ttl`` after its last event, plus the delay."""
    return pl.fold_updates(steps, F.session_window("event_time", f"{bucket_seconds(ttl)} seconds"))


def closed_flows(steps: DataFrame, ttl=86_400) -> DataFrame:
    """Each flow, folded once nothing more of it can arrive."""
    return pl.fold_flows(steps, F.session_window("event_time", f"{bucket_seconds(ttl)} seconds"))


def flow_outputs(out_dir: str):
    """foreachBatch sink writing flow events, flow metrics and expectations."""
    sinks = [BatchFolderSink(f"{out_dir}/flow_events", lambda f: pl.flow_events_from(f).select(*pl.FLOW_EVENT_COLUMNS)),
             BatchFolderSink(f"{out_dir}/flow_metrics", pl.flow_metrics_from),
             BatchFolderSink(f"{out_dir}/flow_expectations", pl.flow_expectations_from)]

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.where(F.col("queue_start_time").isNotNull()).persist()
        for sink in sinks:
            sink(batch, batch_id)
        batch.unpersist()
    return write


def stream_update_flow_events(spark: SparkSession, source: str, schema, out_dir: str, checkpoint: str,
                              delay="7 days", ttl=86_400, close: bool = False):
    """Write the events, metrics and expectations of updates and flows as they close.

    An update or flow is held until the watermark, ``delay`` behind the newest event, is ``ttl`` past
    its last event. It is then emitted whole, once, so the order in which its events landed doesn't
    matter. ``close`` ends a replay: it also emits what is still held after the last landed event.
    """
    beats = f"{out_dir}/heartbeats"

    def steps(kind) -> DataFrame:
        return with_heartbeats(kind(pl.progress_events(read_stream(spark, source, schema))), "event_time", delay, beats)

    def catch_up():
        updates = closed_updates(steps(pl.update_steps), ttl)
        run_until_caught_up(updates, f"{checkpoint}/updates", sink=BatchFolderSink(
            f"{out_dir}/update_events", lambda u: pl.update_events_from(u.where(F.col("creation_time").isNotNull()))))
        flows = closed_flows(steps(pl.flow_steps), ttl)
        run_until_caught_up(flows, f"{checkpoint}/flows", sink=flow_outputs(out_dir))

    catch_up()
    if close:
        landed = pl.progress_events(spark.read.schema(schema).parquet(source))
        close_replay(spark, beats, landed.agg(F.max("event_time")).first()[0], delay, ttl)
        catch_up()


# The pipeline state summary as a stream. A fold keyed by update or flow (and
# by update for the "seen" marker) keeps the latest (pos, state) and emits a
# row only when the key first appears or its state changes; the sink turns
# those transitions into per-workspace count deltas and adds them to the
# previous batch's counts. Each batch costs what it lands, not the history.

LATEST_STATE_SCHEMA = "t long, s_flag int, s long, i_flag int, i string, state string"
TRANSITION_SCHEMA = ("workspace_id bigint, kind string, old_state string, new_state string, "
                     "first boolean")
POSITION = ("t", "s_flag", "s", "i_flag", "i")
_MIN_LONG = -(2 ** 63)


def state_rows(events: DataFrame) -> DataFrame:
    """Valid progress events as (key, pos, state) rows for the latest-state fold.

    ``pos`` is spelled out as flags and values so nulls order first, as they do
    in Spark's struct ordering. An update or flow's first change already names
    its workspace; other valid events (update creations) get a ``seen`` row
    keyed by their update, so no key gathers a whole workspace's events.
    """
    kind = F.when(F.col("event_type") == "update_progress", F.lit("update")) \
        .when(F.col("event_type") == "flow_progress", F.lit("flow"))
    pos = [(F.unix_micros("event_time")).alias("t"),
           F.col("sequence").isNotNull().cast("int").alias("s_flag"),
           F.coalesce(F.col("sequence").cast("long"), F.lit(_MIN_LONG)).alias("s"),
           F.col("id").isNotNull().cast("int").alias("i_flag"),
           F.coalesce(F.col("id").cast("string"), F.lit("")).alias("i")]
    null = F.lit(None).cast("string")
    progress = events.where(kind.isNotNull()).select(
        "workspace_id", kind.alias("kind"), "pipeline_id", "update_id",
        F.when(kind == "flow", F.col("flow_name")).alias("flow_name"), *pos,
        F.when(kind == "update", F.col("update_state")).otherwise(F.col("flow_status")).alias("state"))
    seen = events.where(kind.isNull()).select(
        "workspace_id", F.lit("seen").alias("kind"), "pipeline_id", "update_id", null.alias("flow_name"),
        *pos, null.alias("state"))
    return progress.unionByName(seen)


def _lower(value):
    return None if value is None else value.lower()


def latest_state_fold(key, pdfs, state):
    """Keep a key's latest (pos, state); emit its first appearance and state changes."""
    # Plain values: most keys have a few rows, for which sorting a frame costs more than all else.
    rows = (row for pdf in pdfs for row in zip(*(pdf[c].tolist() for c in POSITION), pdf["state"].tolist()))
    *pos, new = reduce(lambda last, row: row if row[:-1] >= last[:-1] else last, rows)
    pos, new = tuple(pos), None if pd.isna(new) else str(new)
    if state.exists:
        t, s_flag, s, i_flag, i, old = state.get
        if pos <= (t, s_flag, s, i_flag, i):
            return
        first = False
    else:
        old, first = None, True
    state.update((*pos, new))
    if first or _lower(old) != _lower(new):
        yield pd.DataFrame({"workspace_id": [key[0]], "kind": [key[1]], "old_state": [_lower(old)],
                            "new_state": [_lower(new)], "first": [first]})


def state_transitions(events: DataFrame) -> DataFrame:
    """Streaming: each key's latest-state changes; state is kept per update and flow."""
    ship_package(events.sparkSession)
    return state_rows(events).groupBy(*pl.STATE_KEY).applyInPandasWithState(
        latest_state_fold, TRANSITION_SCHEMA, LATEST_STATE_SCHEMA, "update", GroupStateTimeout.NoTimeout)


def count_deltas(transitions: DataFrame) -> DataFrame:
    """Per workspace, the change in each update and flow state count."""
    cols = []
    for kind, names in (("update", pl.UPDATE_STATES), ("flow", pl.FLOW_STATES)):
        for name in names:
            is_kind = F.col("kind") == kind
            gained = F.count_if(is_kind & (F.col("new_state") == name))
            lost = F.count_if(is_kind & ~F.col("first") & (F.col("old_state") == name))
            cols.append((gained - lost).alias(f"{name}_{kind}_count"))
    return transitions.groupBy("workspace_id").agg(*cols)


class SummarySink:
    """foreachBatch sink keeping the per-workspace update and flow counts.

    Batch N adds its deltas to the counts stored by the latest earlier batch and
    writes them as version N, with the summary joined to the pipeline counts of
    ``resources``. A re-run batch reads the same earlier version and overwrites
    its own, so no delta is counted twice.
    """

    def __init__(self, out_dir: str, resources: DataFrame):
        self.counts = f"{out_dir.rstrip('/')}/_state_counts"
        self.summary = f"{out_dir.rstrip('/')}/dataflow_summary"
        self.resources = resources

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        deltas = count_deltas(batch)
        stored = read_sink(spark, self.counts)
        if stored is not None:
            prev_id = stored.where(F.col("batch") < batch_id).agg(F.max("batch")).first()[0]
            if prev_id is not None:
                prev = stored.where(F.col("batch") == prev_id).drop("batch")
                deltas = prev.unionByName(deltas).groupBy("workspace_id").agg(
                    *[F.sum(c).alias(c) for c in deltas.columns if c != "workspace_id"])
        counts_path = f"{self.counts}/batch={batch_id}"
        deltas.write.mode("overwrite").parquet(counts_path)
        counts = spark.read.parquet(counts_path)
        summary = pl.summary_from_counts(pl.pipeline_counts(self.resources), counts)
        summary.write.mode("overwrite").parquet(f"{self.summary}/batch={batch_id}")


def stream_dataflow_summary(spark: SparkSession, source: str, schema, resources: DataFrame,
                            out_dir: str, checkpoint: str, max_files_per_trigger: int | None = None):
    """Pipeline, update and flow state counts per workspace, one version per
    micro-batch of events landing at ``source``."""
    events = pl.progress_events(read_stream(spark, source, schema, max_files_per_trigger))
    run_until_caught_up(state_transitions(events), checkpoint, sink=SummarySink(out_dir, resources),
                        output_mode="update")


def latest_summary(spark: SparkSession, out_dir: str) -> DataFrame:
    """The summary written by the latest micro-batch."""
    versions = spark.read.parquet(f"{out_dir.rstrip('/')}/dataflow_summary")
    last = versions.agg(F.max("batch")).first()[0]
    return versions.where(F.col("batch") == last).drop("batch")
