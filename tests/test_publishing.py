"""Published days, restated costs and the event store."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from runscope.operators import chargeback, cost
from runscope.plans import publish
from runscope.session import fresh_output_dir
from runscope.sources import sinks
from runscope.sources.tables import Tables
from tests.conftest import data_root
from tests.rows import at

DAY = publish.DEFAULT_DAY


def results(df):
    return sorted(map(repr, df.collect()))


def publish_old(spark, out, day, queries=publish.JOB_COST_QUERIES):
    """Publish a made-up earlier result of each query."""
    old = sinks.Publication(spark, out)
    row = spark.range(1).select(F.lit(-1.0).alias("list_cost"))
    for query_id in queries:
        old.write(cost.tag_cost_result(row, query_id, day), query_id, [day])
    old.publish()


def test_a_failed_query_keeps_its_result_and_a_failed_run_all_of_them(spark, sf0001, monkeypatch):
    out, fresh = fresh_output_dir(spark, "refreshed"), fresh_output_dir(spark, "refreshed")
    publish_old(spark, out, DAY)
    old = results(publish.published_job_costs(spark, out))
    broken = lambda *_, **__: 1 / 0
    with monkeypatch.context() as patch:
        patch.setattr(cost, "price_lookup", broken)
        with pytest.raises(ZeroDivisionError):
            publish.run_daily_cost_refresh(spark, sf0001, out)
    assert results(publish.published_job_costs(spark, out)) == old

    want = publish.daily_cost_refresh(spark, sf0001, out_dir=fresh)
    with monkeypatch.context() as patch:
        patch.setattr(cost, "repair_cost", broken)
        with pytest.raises(RuntimeError, match="most_retries"):
            publish.daily_cost_refresh(spark, sf0001, out_dir=out)
    repairs = F.col("query_id") == "jobs_cost_most_retries"
    now = publish.published_job_costs(spark, out)
    assert results(now.where(~repairs)) == results(want.where(~repairs)) and [r.list_cost for r in now.where(repairs).collect()] == [-1.0]


def test_a_day_that_lost_its_rows_reads_as_empty(spark):
    out = fresh_output_dir(spark, "refreshed")
    other = DAY + dt.timedelta(days=1)
    publish_old(spark, out, DAY)
    publish_old(spark, out, other)
    emptied = sinks.Publication(spark, out)
    for query_id in publish.JOB_COST_QUERIES:
        emptied.write(publish.published_job_costs(spark, out).limit(0), query_id, [DAY])
    assert publish.published_job_costs(spark, out).count() == 8
    emptied.publish()
    assert {r.day for r in publish.published_job_costs(spark, out).collect()} == {other}


def test_a_restatement_replaces_all_results_of_the_days_it_touches(spark, sf0001):
    out, fresh = fresh_output_dir(spark, "restated"), fresh_output_dir(spark, "refreshed")
    tables, other = Tables(spark, sf0001), dt.date(1999, 1, 1)
    day = chargeback.late_usage_restatement(tables.billing_usage, tables.list_prices).agg(F.max("usage_date")).first()[0]
    publish_old(spark, out, day)
    publish_old(spark, out, other)
    moved = publish.late_usage_restatement(spark, sf0001, out).collect()
    stored = publish.published_job_costs(spark, out)
    assert {r.day for r in stored.select("day").distinct().collect()} == {other, *(r.usage_date for r in moved)}
    assert stored.where(F.col("day") == F.lit(other)).count() == 4
    assert results(stored.where(F.col("day") == F.lit(day))) == results(publish.daily_cost_refresh(spark, sf0001, day, fresh))
    costs = {(r.day, r.workspace_id, r.job_id): r.list_cost or 0
             for r in stored.where("query_id = 'jobs_cost_list_cost_per_job'").collect()}
    assert all(abs(costs[r.usage_date, r.workspace_id, r.job_id] - r.restated_cost) < 1e-9 for r in moved)


def test_a_repeated_export_adds_nothing(spark):
    store = fresh_output_dir(spark, "events") + "/events"
    rows = spark.createDataFrame([(1, at(0), None), (2, at(90_000), "x")], "run_id long, event_time timestamp, state string")
    for export in ("monday", "monday", "tuesday", "tuesday"):
        sinks.write_events(rows, "Run", store, static_tags={"team": "a"}, export=export)
    got = [(r.type, str(r.date), r.attributes) for r in sinks.read_events(spark, store).collect()]
    first, second = (int((at(s) - dt.datetime(1970, 1, 1)).total_seconds() * 1000) for s in (0, 90_000))
    assert sorted(got) == 2 * [("Run", "2026-10-15", f'{{"run_id":1,"event_time":{first},"team":"a"}}')] + 2 * [
        ("Run", "2026-10-16", f'{{"run_id":2,"event_time":{second},"state":"x","team":"a"}}')]


def test_the_timeline_scan_is_bounded_by_the_usage(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", "5000")
    tables = Tables(spark, str(data_root() / "sf0.01"))
    plan = cost.usage_on_timeline(tables.billing_usage, tables.job_run_timeline, DAY)._jdf.queryExecution().executedPlan().toString()
    [scan] = [line for line in plan.splitlines() if "PushedFilters" in line and "period_start_time" in line]
    assert "GreaterThanOrEqual(period_end_time,2026-10-1" in scan and "LessThan(period_start_time,2026-10-1" in scan
