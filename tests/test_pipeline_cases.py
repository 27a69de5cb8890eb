"""The pipeline event fold: the whole-poll case, cut-offs and restarts."""

from runscope.operators import pipelines as pl
from tests.rows import at, frame, pipeline_text

_seq = iter(range(1, 10_000))


def ev(update, seconds, kind, state=None, flow=None, metrics=None, dq=None, pipeline="p1", name="pipe"):
    n = next(_seq)
    details = {}
    if kind == "update_progress":
        details["update_progress"] = {"state": state}
    if kind == "flow_progress":
        details["flow_progress"] = {"status": state, "metrics": metrics, "data_quality": dq}
    return {"id": f"e{n}", "workspace_id": 1, "event_type": kind, "timestamp": pipeline_text(seconds),
            "sequence": n, "origin": {"pipeline_id": pipeline, "pipeline_name": name, "update_id": update,
                                      "flow_name": flow, "flow_id": f"{update}-{flow}" if flow else None},
            "details": details}


def flow(update, name, *steps):
    return [ev(update, t, "flow_progress", s, flow=name, **extra) for t, s, extra in steps]


def whole_poll():
    rows = [
        ev("u1", -10, "create_update"), ev("u1", -9, "update_progress", "WAITING_FOR_RESOURCES"),
        ev("u3", 5, "update_progress", "COMPLETED"),
        ev("u2", 0, "create_update"), ev("u2", 1, "update_progress", "WAITING_FOR_RESOURCES"),
        ev("u2", 2, "update_progress", "INITIALIZING"), ev("u2", 2, "update_progress", "RUNNING"),
        ev("u2", 5, "update_progress", "COMPLETED"),
        ev("u4", -10, "create_update"), ev("u4", -9, "update_progress", "INITIALIZING"),
        ev("u4", -9, "update_progress", "RUNNING"), ev("u4", 25, "update_progress", "COMPLETED"),
        ev("u5", 26, "create_update"), ev("u5", 27, "update_progress", "INITIALIZING"),
        ev("u5", 27, "update_progress", "RUNNING"),
    ]
    m = lambda b, f, o, d: {"metrics": {"backlog_bytes": b, "backlog_files": f, "num_output_rows": o},
                            "dq": {"dropped_records": d, "expectations": []}}
    rows += flow("u2", "flow_1", (2, "QUEUED", {}), (3, "STARTING", {}), (3, "RUNNING", {}),
                 (4, "COMPLETED", m(1024.0, 10.0, 100.0, 5.0)))
    rows += flow("u4", "flow_1", (-8, "QUEUED", {}), (-7, "STARTING", {}), (-7, "RUNNING", {}),
                 (-6, "COMPLETED", {}))
    exp2 = m(2048.0, 20.0, 200.0, 10.0)
    exp2["dq"]["expectations"] = [{"name": "a", "dataset": "d", "passed_records": 100.0, "failed_records": 5.0},
                                  {"name": "b", "dataset": "d", "passed_records": 200.0, "failed_records": 10.0}]
    rows += flow("u4", "flow_2", (-8, "QUEUED", {}), (-6, "PLANNING", {}), (-5, "STARTING", {}),
                 (-5, "RUNNING", {}), (2, "COMPLETED", exp2))
    exp3 = m(4096.0, 40.0, 300.0, 15.0)
    exp3["dq"]["expectations"] = [{"name": "c", "dataset": "d", "passed_records": 300.0, "failed_records": 15.0}]
    rows += flow("u4", "flow_3", (1, "QUEUED", {}), (2, "STARTING", {}), (2, "RUNNING", {}),
                 (8, "COMPLETED", exp3))
    rows += flow("u5", "flow_1", (28, "QUEUED", {}), (29, "PLANNING", {}))
    return rows


def test_whole_poll(spark):
    events = frame(spark, "pipeline_events", whole_poll())
    lo, hi = at(-5), at(55)
    upd = {(r.update_id, r.event): r for r in pl.update_events(events, lo, hi).collect()}
    assert sorted(upd) == [("u2", "complete"), ("u2", "start"), ("u4", "complete"), ("u5", "start")]
    u2 = upd[("u2", "complete")]
    assert (u2.duration, u2.wait_duration, u2.run_duration, u2.status) == (5000, 1000, 3000, "COMPLETED")
    u4 = upd[("u4", "complete")]
    assert (u4.duration, u4.run_duration, u4.wait_duration) == (35000, 34000, None)
    flows = {(r.update_id, r.flow_name, r.event): r for r in pl.flow_events(events, lo, hi).collect()}
    assert sorted(flows) == [("u2", "flow_1", "complete"), ("u2", "flow_1", "start"),
                             ("u4", "flow_2", "complete"), ("u4", "flow_3", "complete"),
                             ("u4", "flow_3", "start"), ("u5", "flow_1", "start")]
    f2 = flows[("u4", "flow_2", "complete")]
    assert (f2.queue_duration, f2.plan_duration, f2.duration) == (2000, 1000, 7000)
    f1 = flows[("u2", "flow_1", "complete")]
    assert (f1.queue_duration, f1.plan_duration, f1.duration) == (1000, None, 1000)
    metrics = {(r.update_id, r.flow_name): (r.backlog_bytes, r.backlog_file_count, r.output_row_count,
                                            r.dropped_record_count)
               for r in pl.flow_metrics(events, lo, hi).collect()}
    assert metrics == {("u2", "flow_1"): (1024, 10, 100, 5), ("u4", "flow_2"): (2048, 20, 200, 10),
                       ("u4", "flow_3"): (4096, 40, 300, 15)}
    exp = sorted((r.flow_name, r.name, r.passed_record_count, r.failed_record_count)
                 for r in pl.flow_expectations(events, lo, hi).collect())
    assert exp == [("flow_2", "a", 100, 5), ("flow_2", "b", 200, 10), ("flow_3", "c", 300, 15)]


def test_summary_counts_latest_states(spark):
    events = frame(spark, "pipeline_events", whole_poll())
    resources = frame(spark, "resources", [
        {"resource_id": f"p{i}", "resource_type": "pipeline", "workspace_id": 1, "state": s, "observed_at": at(0)}
        for i, s in enumerate(["RUNNING", "running", "IDLE", "IDLE"])])
    row = pl.dataflow_summary(resources, events).first()
    assert (row.running_pipeline_count, row.idle_pipeline_count) == (2, 2)
    assert (row.waiting_for_resources_update_count, row.running_update_count) == (1, 1)
    assert row.planning_flow_count == 1


def test_restarted_flow_is_cut_off_before_the_window(spark):
    events = frame(spark, "pipeline_events", [
        ev("u9", 1, "create_update"),
        *flow("u9", "f", (1, "QUEUED", {}), (5, "FAILED", {}), (20, "QUEUED", {}), (30, "RUNNING", {}))])
    lo, hi = at(10), at(70)
    assert pl.flow_events(events, lo, hi).count() == 0


def test_flow_completes_once_at_first_terminal_event(spark):
    events = frame(spark, "pipeline_events", flow(
        "u8", "f", (11, "QUEUED", {}), (12, "STARTING", {}), (15, "FAILED", {}), (20, "STARTING", {}),
        (21, "RUNNING", {})))
    got = {r.event: r for r in pl.flow_events(events, at(10), at(70)).collect()}
    assert sorted(got) == ["complete", "start"]
    done = got["complete"]
    assert (done.completion_time, done.duration, done.status) == (at(15), 3000, "RUNNING")


def test_metrics_are_earliest_non_null(spark):
    m = lambda o: {"metrics": {"num_output_rows": o}}
    events = frame(spark, "pipeline_events", flow("u7", "f", (1, "QUEUED", {}), (2, "RUNNING", m(10.0)),
                                                  (3, "COMPLETED", m(30.0))))
    assert pl.flow_metrics(events).first().output_row_count == 10


def test_invalid_events_are_rejected_with_a_reason(spark):
    good = ev("u6", 1, "create_update")
    bad_time = {**ev("u6", 2, "update_progress", "RUNNING"), "timestamp": "2026-10-15T12:00:02.5Z"}
    no_details = {**ev("u6", 3, "update_progress", "RUNNING"), "details": None}
    copy = dict(good)
    events = frame(spark, "pipeline_events", [good, copy, bad_time, no_details])
    assert pl.valid_progress_events(events).count() == 1
    reasons = sorted(r.reject_reason for r in pl.rejected_progress_events(events).collect())
    assert reasons == ["invalid timestamp", "no details"]
