"""Cost attribution cases: price validity, timelines, attempts and repairs."""

import pytest
import datetime as dt
from decimal import Decimal

from runscope.operators import cost
from tests.rows import frame

D = dt.date(2026, 10, 15)


def t(h, m=0):
    return dt.datetime(2026, 10, 15, h, m)


def usage(rid, start, end, qty="1", job="j1", run="r1", sku="PREMIUM_JOBS_COMPUTE", run_as="alice"):
    return {"record_id": rid, "account_id": "a", "workspace_id": 1, "sku_name": sku, "cloud": "AWS",
            "usage_start_time": start, "usage_end_time": end, "usage_date": D,
            "usage_quantity": Decimal(qty), "record_type": "ORIGINAL", "ingestion_date": D,
            "usage_unit": "DBU", "usage_metadata": {"job_id": job, "job_run_id": run},
            "identity_metadata": {"run_as": run_as}, "product_features": {}}


def price(start, end, value, currency="USD"):
    return {"account_id": "a", "sku_name": "PREMIUM_JOBS_COMPUTE", "cloud": "AWS", "currency_code": currency,
            "usage_unit": "DBU", "price_start_time": start, "price_end_time": end,
            "pricing": {"default": Decimal(value) if value else None}}


def prices(spark):
    return frame(spark, "list_prices", [price(t(0), t(12, 30), "2"), price(t(12, 30), None, "3")])


def test_price_validity_drops_straddling_usage(spark):
    u = frame(spark, "billing_usage", [usage("a", t(11), t(12)), usage("b", t(12), t(13)), usage("c", t(13), t(14))])
    got = {r.record_id: r.list_cost for r in cost.priced_usage(u, prices(spark)).collect()}
    assert got == {"a": Decimal(2), "c": Decimal(3)}


def test_sku_only_pricing_repeats_usage_per_price(spark):
    u = frame(spark, "billing_usage", [usage("a", t(11), t(12)), usage("b", t(12), t(13)), usage("c", t(13), t(14))])
    rows = cost.sku_priced_usage(u, prices(spark)).collect()
    assert len(rows) == 6 and sum(r.list_cost for r in rows) == 15


def timeline(spark, rows):
    return frame(spark, "job_run_timeline", [
        {"workspace_id": 1, "job_id": j, "run_id": r, "period_start_time": s, "period_end_time": e,
         "result_state": st} for j, r, s, e, st in rows])


def test_usage_matches_every_period_of_its_hour(spark):
    u = frame(spark, "billing_usage", [usage("a", t(10), t(11))])
    tl = timeline(spark, [("j1", "r1", t(10, 5), t(10, 20), None), ("j1", "r1", t(10, 30), t(10, 50), "SUCCEEDED"),
                          ("j1", None, t(10, 5), t(10, 20), None)])
    assert cost.usage_on_timeline(u, tl, D).count() == 2


def test_attempt_cost_never_mixes_runs(spark):
    u = frame(spark, "billing_usage", [
        usage("a", t(1), t(2), "2", run="r1"), usage("b", t(2), t(3), "3", run="r1"),
        usage("c", t(3), t(4), "4", run="r1"), usage("d", t(4), t(5), "5", run="r2"),
        usage("e", t(5), t(6), "7", run="r3")])
    one_price = frame(spark, "list_prices", [price(t(0), None, "1")])
    tl = timeline(spark, [("j1", "r1", t(1), t(1, 30), None), ("j1", "r1", t(2), t(2, 30), "FAILED"),
                          ("j1", "r1", t(3), t(3, 30), "SUCCEEDED"), ("j1", "r2", t(4), t(4, 30), None),
                          ("j1", "r3", t(5), t(5, 30), "FAILED")])
    got = sorted((r.run_id, r.result_state, r.attempt_cost) for r in cost.attempt_cost(u, one_price, tl, D).collect())
    assert got == [("r1", "FAILED", 5.0), ("r1", "SUCCEEDED", 4.0), ("r3", "FAILED", 7.0)]


def test_repairs_and_repair_time(spark):
    u = frame(spark, "billing_usage", [usage("a", t(9), t(10))])
    versions = frame(spark, "job_versions", [
        {"workspace_id": 1, "job_id": "j1", "name": "b", "change_time": t(1)},
        {"workspace_id": 1, "job_id": "j1", "name": "a", "change_time": t(2)},
        {"workspace_id": 1, "job_id": "j1", "name": "c", "change_time": t(2)},
        {"workspace_id": 1, "job_id": "j1", "name": None, "change_time": t(2)}])
    tl = timeline(spark, [("j1", "r1", t(9), t(10), "FAILED"), ("j1", "r1", t(10, 30), t(11), "FAILED"),
                          ("j1", "r1", t(12), t(12, 30), "SUCCEEDED"), ("j1", "r2", t(9), t(10), "SUCCEEDED")])
    rows = cost.repair_cost(u, prices(spark), tl, versions, D).collect()
    assert [(r.run_id, r.repairs, r.repair_time_seconds, r.job_name) for r in rows] == [("r1", 2, 9000, "c")]


def test_run_as_is_earliest_non_null(spark):
    u = frame(spark, "billing_usage", [usage("b", t(1), t(2), run_as=None), usage("c", t(3), t(4), run_as="late"),
                                       usage("a", t(2), t(3), run_as="early")])
    versions = frame(spark, "job_versions", [])
    row = cost.cost_per_job_run(u, prices(spark), versions, D).first()
    assert (row.run_as, row.list_cost, row.job_name) == ("early", 6.0, None)


def test_merged_tags_let_job_tags_win(spark):
    u = frame(spark, "billing_usage", [{**usage("a", t(1), t(2)), "custom_tags": {"team": "x", "env": "dev"}},
                                       {**usage("b", t(1), t(2), job="j2"), "custom_tags": None}])
    versions = frame(spark, "job_versions", [
        {"workspace_id": 1, "job_id": "j1", "name": "n", "change_time": t(1), "tags": {"env": "prod"}}])
    got = {r.record_id: r.tags for r in cost.merged_tags(u, versions, D).collect()}
    assert got == {"a": {"team": "x", "env": "prod"}, "b": {}}


def test_workspace_host_is_normalised(spark):
    ws = frame(spark, "workspaces", [{"workspace_id": 1, "url": "https://WS-1.Example.com/?o=1", "cloud": "AWS"},
                                     {"workspace_id": 2, "url": "https://ws-2.example.com/", "cloud": "AWS"}])
    got = {r.workspace_id: (r.instance_name, r.workspace_url) for r in cost.workspace_lookup(ws).collect()}
    assert got == {1: ("ws-1.example.com", "https://ws-1.example.com"),
                   2: ("ws-2.example.com", "https://ws-2.example.com")}


def nulls_first_order(r):
    """The attempt order of a matched row, NULLs first, for plain Python sorting."""
    return tuple((v is not None, v) for v in (
        r.usage_end_time, r.period_end_time, r.period_start_time, r.result_state, r.record_id))


@pytest.mark.parametrize("first_price", ["1", None])
def test_attempt_cost_carries_open_cost_across_chunks(spark, first_price):
    u = frame(spark, "billing_usage", [
        usage("a", t(1), t(2), "2"), usage("b", t(2), t(3), "3"), usage("c", t(3), t(4), "4"),
        usage("d", t(4), t(5), "5"), usage("e", t(5), t(6), "6"), usage("f", t(6), t(7), "7"),
        usage("g", t(7), t(8), "8")])
    # Without a first price, nothing up to the first terminal row costs anything.
    one_price = frame(spark, "list_prices", [price(t(0), t(3), first_price), price(t(3), None, "1")])
    tl = timeline(spark, [("j1", "r1", t(1), t(1, 30), "FAILED"), ("j1", "r1", t(2), t(4, 30), None),
                          ("j1", "r1", t(5), t(5, 30), "FAILED"), ("j1", "r1", t(6), t(6, 30), "FAILED"),
                          ("j1", "r1", t(6, 40), t(6, 50), "SUCCEEDED")])
    matched = cost.price_usage(cost._timeline_match(cost._day_job_usage(u, D), tl), one_price).collect()
    assert sum(1 for r in matched if r.result_state) >= 4
    want, open_cost = [], 0
    for r in sorted(matched, key=nulls_first_order):
        open_cost += r.list_cost or 0
        if r.result_state is not None:
            want.append((r.record_id, r.period_end_time, float(open_cost)))
            open_cost = 0
    for width in (1, 3600, 7200, 10**9):
        got = [(r.record_id, r.period_end_time, r.attempt_cost)
               for r in cost.attempt_cost(u, one_price, tl, D, chunk_seconds=width).collect()]
        assert sorted(got) == sorted(want), width


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_attempt_costs_do_not_depend_on_chunk_width(spark, sf):
    from runscope.operators import cost_reports
    from runscope.plans.cost import DEFAULT_DAY
    from tests.conftest import data_root
    tables = {n: spark.read.parquet(str(data_root() / sf / f"{n}.parquet"))
              for n in ("billing_usage", "list_prices", "job_run_timeline")}
    args = (tables["billing_usage"], tables["list_prices"], tables["job_run_timeline"])
    runs = [cost.attempt_costs(*args, DEFAULT_DAY, chunk_seconds=w) for w in (1, 3600, 10**9)]
    lo, hi = DEFAULT_DAY - dt.timedelta(days=3), DEFAULT_DAY + dt.timedelta(days=1)
    daily = [cost_reports.attempt_costs_daily(*args, lo, hi, chunk_seconds=w) for w in (1, 3600, 10**9)]
    for group in (runs, daily):
        first = group[0]
        for other in group[1:]:
            assert first.exceptAll(other).count() == 0 and other.exceptAll(first).count() == 0
