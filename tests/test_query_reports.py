"""Reports on SQL queries, over small built histories."""

from runscope.operators import logs
from tests.rows import at, frame, ms, spark_text
from runscope.functions.times import day_start, spark_time, utc_date


def query(qid, status, end_s, text="select 1", duration=1000, **metrics):
    return {"query_id": qid, "workspace_id": 1, "status": status, "query_text": text, "duration": duration,
            "user_name": "u", "warehouse_id": "w", "query_start_time_ms": ms(end_s - 1), "query_end_time_ms": ms(end_s),
            "metrics": metrics}


def history(spark):
    return frame(spark, "query_history", [
        query("a", "FINISHED", 1, duration=2000, rows_read_count=10, rows_produced_count=5),
        query("a", "FAILED", 0),  # an earlier end of the same query: never counts
        query("b", "FAILED", 2, duration=4000, spill_to_disk_bytes=7, rows_read_count=0, rows_produced_count=1),
        query("c", "CANCELED", 61, text="select 2", duration=None, network_sent_bytes=3, rows_read_count=100, rows_produced_count=1),
        query("d", "RUNNING", 2),
        query("e", "FINISHED", 62, text=None, duration=1000, spill_to_disk_bytes=9, pruned_files_count=1),
    ])


COLUMNS = ("query", "status", "end_time", "duration", "user_name", "warehouse_id", "start_time", "error_message", "disk_bytes_spilled",
           "network_bytes_sent", "bytes_pruned", "files_pruned", "overloading_queue_start_time", "rows_read", "rows_returned")


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_log_text_stays_in_place_for_few_hosts(spark, sf0001):
    from runscope.plans import logs as log_jobs
    listed = plan(log_jobs.spark_eventlog_fields(spark, sf0001))
    assert "SortMergeJoin" not in listed
    assert listed.rindex("RLIKE") > listed.rindex("BroadcastHashJoin")  # the path test lies below the host join


def test_times_do_not_follow_the_session_zone(spark):
    line = "26/10/15 12:00:05 WARN A: x"
    df = spark.createDataFrame([(spark_text(5), line, "Thu Oct 15 12:00:05 2026 x")], "t string, l string, e string")
    parsed = [logs._parsed_parts(df[c], kind)[0].cast("double") for c, kind in
              (("l", logs.F.lit("driver-log4j")), ("e", logs.F.lit("driver-stderr")))]
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = df.select(spark_time("t").cast("double"), *parsed, day_start("2026-10-15").cast("double"),
                        utc_date(day_start("2026-10-15")).cast("string")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert tuple(got) == (*[ms(5) / 1000] * 3, ms(-12 * 3600) / 1000, "2026-10-15")
