"""Cluster log parsing and SQL query events."""

import datetime as dt

from runscope.operators import logs
from tests.rows import at, frame, ms


def line(path, no, text, host="h1"):
    return {"hostname": host, "file_path": path, "line_no": no, "line": text, "ingested_at": at(0)}


def test_log_types_and_formats(spark):
    lines = frame(spark, "log_lines", [
        line("/platform/driver/logs/stdout", 1, "2026-10-02T03:04:05.123+0100: hello  "),
        line("/platform/driver/logs/stderr", 1, "Fri Oct  2 03:04:05 2026   started"),
        line("/platform/driver/logs/log4j-active.log", 1, "26/10/02 03:04:05 WARN Foo: careful"),
        line("/platform/driver/logs/log4j-active.log", 2, "\tat com.example.Foo(Foo.java:1)"),
        line("/x/spark/work/app-123-0001/7/stderr", 1, "26/10/02 03:04:06 INFO Executor: ok"),
        line("/platform/init_scripts/setup.sh.stdout.log", 1, "+ echo step"),
        line("/platform/init_scripts/setup.sh.stdout.log", 1, "+ echo step", host="unknown"),
        line("/platform/other.txt", 1, "x"),
    ])
    hosts = frame(spark, "host_samples", [
        {"hostname": "h1", "observed_at": at(0), "cluster_id": "c1", "is_driver_node": False, "is_job_cluster": True},
        {"hostname": "h1", "observed_at": at(5), "cluster_id": "c1", "is_driver_node": True, "is_job_cluster": True}])
    resources = frame(spark, "resources", [{"resource_id": "c1", "resource_type": "cluster", "workspace_id": 9,
                                            "name": "job-1-run-2", "observed_at": at(0)}])
    parsed = logs.parse_log_lines(logs.classify_logs(logs.read_cluster_logs(lines), hosts, resources))
    got = {(r.file_path, r.line_no, r.hostname): r for r in parsed.collect()}
    so = got[("/platform/driver/logs/stdout", 1, "h1")]
    assert (so.log_type, so.log_time, so.message, so.workspace_id) == (
        "driver-stdout", dt.datetime(2026, 10, 2, 2, 4, 5, 123000), "hello  ", 9)
    se = got[("/platform/driver/logs/stderr", 1, "h1")]
    assert (se.log_time, se.message) == (dt.datetime(2026, 10, 2, 3, 4, 5), "started")
    l4 = got[("/platform/driver/logs/log4j-active.log", 1, "h1")]
    assert (l4.level, l4.message) == ("WARN", "Foo: careful")
    cont = got[("/platform/driver/logs/log4j-active.log", 2, "h1")]
    assert (cont.log_time, cont.level, cont.message) == (None, None, "\tat com.example.Foo(Foo.java:1)")
    ex = got[("/x/spark/work/app-123-0001/7/stderr", 1, "h1")]
    assert (ex.log_type, ex.app_id, ex.executor_id) == ("executor-stderr", "app-123-0001", "7")
    init = got[("/platform/init_scripts/setup.sh.stdout.log", 1, "h1")]
    assert (init.log_type, init.script) == ("driver-init-script-stdout", "setup.sh")
    assert got[("/platform/init_scripts/setup.sh.stdout.log", 1, "unknown")].log_type is None
    assert got[("/platform/other.txt", 1, "h1")].log_type is None


def test_overlong_lines_are_skipped(spark):
    lines = frame(spark, "log_lines", [line("/d/driver/logs/stdout", 1, "é" * 65_537),
                                       line("/d/driver/eventlogs/1/eventlog", 1, "x" * 200_000)])
    kept = logs.read_cluster_logs(lines).collect()
    assert [r.file_path for r in kept] == ["/d/driver/eventlogs/1/eventlog"]
    assert logs.skipped_line_counts(lines).first().skipped_lines == 1


def test_multiline_records_span_chunks(spark):
    path = "/platform/driver/logs/log4j-active.log"
    rows = [line(path, 1, "orphan continuation"), line(path, 2, "26/10/02 03:04:05 ERROR A: boom"),
            *[line(path, n, f"\tat frame {n}") for n in range(3, 8)],
            line(path, 8, "26/10/02 03:04:09 INFO B: fine"), line(path, 9, "\tmore")]
    classified = logs.classify_logs(frame(spark, "log_lines", rows), frame(spark, "host_samples", []),
                                    frame(spark, "resources", []))
    recs = sorted((r.first_line_no, r.line_count, r.level, r.text.split("\n")[-1])
                  for r in logs.multiline_records(classified, chunk_lines=3).collect())
    assert recs == [(1, 1, None, "orphan continuation"), (2, 6, "ERROR", "\tat frame 7"), (8, 2, "INFO", "\tmore")]


def test_eventlog_fields_check_json_types(spark):
    path = "/platform/driver/eventlogs/9/eventlog"
    rows = [line(path, 1, '{"Event": "SparkListenerJobStart", "Job ID": 4, "App Name": "a"}'),
            line(path, 2, '{"Event": 5, "Job ID": "4", "Stage ID": 1.5}'), line(path, 3, "[1, 2]"),
            line(path, 4, "not json")]
    classified = logs.classify_logs(frame(spark, "log_lines", rows), frame(spark, "host_samples", []),
                                    frame(spark, "resources", []))
    got = {r.line_no: (r.event, r.app_name, r.job_id, r.stage_id) for r in logs.spark_eventlog_fields(classified).collect()}
    assert got == {1: ("SparkListenerJobStart", "a", 4, None), 2: (None, None, None, None),
                   3: (None, None, None, None), 4: (None, None, None, None)}


def query(qid, status, end_s, **kw):
    return {"query_id": qid, "workspace_id": 1, "status": status, "query_text": "select 1",
            "user_id": 1, "query_start_time_ms": ms(end_s - 1), "query_end_time_ms": ms(end_s),
            "metrics": {}, **kw}
