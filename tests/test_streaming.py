"""Streams equal their batch results, also when stopped and restarted between batches."""

import tempfile

import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from runscope.operators import pipelines as pl
from runscope.operators import sparkapp
from runscope.streaming import lifecycle, pipelines
from tests.conftest import data_root


def land_in_parts(spark, name: str, order_col, parts: int = 2, table: str = "sf0.001"):
    """Copy a landed table into a landing folder in ``parts`` files by time, and
    return the folder, the schema and the function that lands part ``i``."""
    src = spark.read.parquet(str(data_root() / table / f"{name}.parquet"))
    folder = tempfile.mkdtemp(prefix="run-landing-")
    ranked = src.withColumn("_part", F.ntile(parts).over(Window.orderBy(order_col)))

    def land(i: int):
        ranked.where(F.col("_part") == i + 1).drop("_part").write.mode("append").parquet(folder)

    return folder, src.schema, src, land


def same(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture()
def out():
    return tempfile.mkdtemp(prefix="run-stream-")


@pytest.mark.parametrize("table", ["sf0.001", "odd"])
def test_spark_events_settle_on_the_batch_however_polls_land(spark, out, table):
    folder, schema, src, land = land_in_parts(spark, "spark_app_polls", F.xxhash64("app_id", "observed_at"), table=table)
    for i in range(2):
        land(i)
        lifecycle.stream_spark_lifecycle(spark, folder, schema, out, f"{out}/cp", with_samples=False)
    got = lifecycle.settled_spark_lifecycle(spark, out)
    jobs = sparkapp.spark_job_events(src)
    groups = sparkapp.job_group_ids(src).select("app_id", "job_id", "workflow_job_id", "task_run_id")
    owners = sparkapp.attribute_stages(src).select("app_id", "stage_id", "workflow_job_id", "task_run_id")
    cols = ["event", "event_time", "status", "workflow_job_id", "task_run_id"]
    same(got.where("entity = 'job'").select("app_id", "entity_id", *cols),
         jobs.join(groups, ["app_id", "job_id"], "left").select("app_id", "job_id", *cols))
    stage = ["app_id", "stage_id", "attempt_id", "event", "event_time", "status"]
    stages = sparkapp.spark_stage_events(src).select(*stage).union(sparkapp.skipped_stages(src, jobs).select(*stage))
    same(got.where("entity = 'stage'").select("app_id", "entity_id", "attempt_id", *cols),
         stages.join(owners, ["app_id", "stage_id"], "left").select("app_id", "stage_id", F.col("attempt_id").cast("bigint"), *cols))
    same(got.where("entity = 'task'").select("app_id", "entity_id", *cols),
         sparkapp.spark_task_events(src).join(owners, ["app_id", "stage_id"], "left").select("app_id", "task_id", *cols))


def test_updates_are_emitted_once_they_can_no_longer_change(spark, out):
    folder, schema, src, land = land_in_parts(spark, "pipeline_events", "timestamp", parts=4)
    batch, seen = pl.update_events(src), 0
    for i in range(4):
        land(i)
        pipelines.stream_update_flow_events(spark, folder, schema, out, f"{out}/cp", delay="1 day", close=i == 3)
        emitted = spark.read.schema(batch.schema).parquet(f"{out}/update_events").drop("batch")
        assert emitted.exceptAll(batch).count() == 0
        assert emitted.count() > seen or i == 0
        seen = emitted.count()
    same(emitted, batch)


def test_pipeline_summary_stream_matches_batch_at_each_landing(spark, out):
    folder, schema, src, land = land_in_parts(spark, "pipeline_events", "timestamp", parts=3)
    res = spark.read.parquet(str(data_root() / "sf0.001" / "resources.parquet"))
    landed = spark.read.schema(schema).parquet
    for i in range(3):
        land(i)
        pipelines.stream_dataflow_summary(spark, folder, schema, res, out, f"{out}/cp", max_files_per_trigger=1)
        same(pipelines.latest_summary(spark, out), pl.dataflow_summary(res, landed(folder)))
    versions = spark.read.parquet(f"{out}/dataflow_summary").select("batch").distinct().count()
    pipelines.stream_dataflow_summary(spark, folder, schema, res, out, f"{out}/cp")
    assert spark.read.parquet(f"{out}/dataflow_summary").select("batch").distinct().count() == versions
    same(pipelines.latest_summary(spark, out), pl.dataflow_summary(res, src))


def test_pipeline_summary_stream_on_odd_rows(spark, out):
    odd = data_root() / "odd"
    if not odd.exists():
        pytest.skip("no odd tables")
    events = spark.read.parquet(str(odd / "pipeline_events.parquet"))
    res = spark.read.parquet(str(odd / "resources.parquet"))
    folder = tempfile.mkdtemp(prefix="run-landing-")
    events.write.mode("overwrite").parquet(folder)
    pipelines.stream_dataflow_summary(spark, folder, events.schema, res, out, f"{out}/cp")
    same(pipelines.latest_summary(spark, out), pl.dataflow_summary(res, events))


def test_summary_sink_rerun_batch_counts_once(spark, out):
    # Made-up state transitions, as the latest-state fold would emit them.
    schema = pipelines.TRANSITION_SCHEMA
    first = spark.createDataFrame([(1, "update", None, "running", True), (1, "flow", None, "queued", True),
                                   (2, "seen", None, None, True)], schema)
    second = spark.createDataFrame([(1, "update", "running", "completed", False),
                                    (1, "flow", "queued", "running", False)], schema)
    res = spark.createDataFrame([(1, "pipeline", "RUNNING")], "workspace_id bigint, resource_type string, state string")
    sink = pipelines.SummarySink(out, res)
    sink(first, 0)
    sink(second, 1)
    once = pipelines.latest_summary(spark, out).collect()
    sink(second, 1)
    again = pipelines.latest_summary(spark, out).collect()
    assert sorted(map(tuple, once)) == sorted(map(tuple, again))
    rows = {r.workspace_id: r for r in again}
    assert rows[1].running_pipeline_count == 1 and rows[1].running_update_count == 0
    assert rows[1].running_flow_count == 1 and rows[1].queued_flow_count == 0
    assert rows[2].running_flow_count == 0


def test_the_latest_state_of_a_key_is_found_without_sorting_frames(monkeypatch):
    class State:
        exists = False

        def update(self, value):
            self.value = value
    rows = pd.DataFrame({"t": [3, 9, 9], "s_flag": [1, 1, 0], "s": [1, 2, 3], "i_flag": 1, "i": ["a", "b", "c"], "state": ["QUEUED", "RUNNING", None]})
    monkeypatch.setattr(pd.DataFrame, "sort_values", None)
    state = State()
    [change] = pipelines.latest_state_fold((1, "flow"), iter([rows[:1], rows[1:]]), state)
    assert state.value == (9, 1, 2, 1, "b", "RUNNING")
    assert change.to_dict("records") == [{"workspace_id": 1, "kind": "flow", "old_state": None, "new_state": "running", "first": True}]
