"""Tag flattening, static tags, typed text rows, lookups, and the payload readers."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from runscope.operators import enrich
from runscope.sources import landed
from runscope.sources.tables import read_table, table_path

# ---------------------------------------------------------------- tags


def test_flatten_tags_keeps_scalars_later_columns_win(spark):
    rows = [
        (1, '{"team": "a", "n": 2, "ok": true, "gone": null, "deep": {"x": 1}, "list": [1]}', '{"team": "b"}'),
        (2, "", None),
        (3, "null", '{"k": "v"}'),
        (4, "not json", '{"k": "v"}'),
        (5, '{"k": "v"}', "[1, 2]"),
        (6, '"text"', None),
    ]
    df = spark.createDataFrame(rows, "id int, usage_tags string, job_tags string")
    out = {r["id"]: r["tags"] for r in enrich.flatten_tags(df, "usage_tags", "job_tags").collect()}
    assert out == {1: {"team": "b", "n": "2", "ok": "true", "gone": None}, 2: {}, 3: {"k": "v"}}
    rejects = {r["id"]: r["reject_reason"]
               for r in enrich.flatten_tags_rejects(df, "usage_tags", "job_tags").collect()}
    assert rejects == {4: "usage_tags is not a JSON object", 5: "job_tags is not a JSON object",
                       6: "usage_tags is not a JSON object"}


def test_static_tags_skip_reserved_keys_and_lose_to_row_tags(spark):
    df = spark.createDataFrame([(1, {"env": "row"}), (2, None)], "id int, tags map<string,string>")
    static = {"env": "static", "owner": "ops", "databricksclusterid": "c1"}
    out = {r["id"]: r["tags"] for r in enrich.with_static_tags(df, static).collect()}
    assert out == {1: {"env": "row", "owner": "ops"}, 2: {"env": "static", "owner": "ops"}}
    bare = enrich.with_static_tags(spark.createDataFrame([(1,)], "id int"), static).collect()
    assert bare[0]["tags"] == {"env": "static", "owner": "ops"}


# ---------------------------------------------------------------- typed rows

SPEC = [("name", "string"), ("count", "long"), ("rate", "double"), ("at", "time"),
        ("tags", "tags"), ("user", "id"), ("skip", "ignore")]


def raw_rows(spark):
    rows = [
        (1, ["a", "3", "1.5", "2026-10-15T12:00:00Z", '{"k": "v"}', "alice", "x"]),
        (2, ["", "", "", "", "", "", ""]),
        (3, ["c", "three", "1", "2026-10-15T12:00:00.250+02:00", "", "bob", "x"]),
        (4, ["d", "4", "2", "2026-10-15 12:00:00", "", "", ""]),
        (5, ["e", "5"]),
        (6, ["f", "6", "nan-ish", "", "{bad", "", ""]),
    ]
    return spark.createDataFrame(rows, "row int, values array<string>")


def test_typed_rows_decode_and_drop(spark):
    out = enrich.typed_rows(raw_rows(spark), SPEC, query_id="q1", query_title="Title")
    assert out.columns == ["query_id", "query_title", "row", "name", "count", "rate", "at", "tags"]
    got = {r["row"]: r.asDict() for r in out.collect()}
    assert sorted(got) == [1, 2]
    t = int((dt.datetime(2026, 10, 15, 12) - dt.datetime(1970, 1, 1)).total_seconds() * 1000)
    assert got[1] == {"query_id": "q1", "query_title": "Title", "row": 1, "name": "a", "count": 3,
                      "rate": 1.5, "at": t, "tags": {"k": "v"}}
    assert got[2]["name"] is None and got[2]["count"] is None and got[2]["tags"] == {}


def test_typed_rows_keep_invalid_and_identity(spark):
    out = enrich.typed_rows(raw_rows(spark), SPEC, keep_invalid=True, include_identity=True)
    got = {r["row"]: r.asDict() for r in out.collect()}
    assert sorted(got) == [1, 2, 3, 4, 6]
    assert got[3]["count"] is None and got[3]["user"] == "bob"
    assert got[3]["at"] == int((dt.datetime(2026, 10, 15, 10, 0, 0, 250000)
                                - dt.datetime(1970, 1, 1)).total_seconds() * 1000)
    assert got[4]["at"] is None and got[6]["rate"] is None and got[6]["tags"] == {}
    reasons = {r["row"]: r["reject_reason"] for r in enrich.typed_row_rejects(raw_rows(spark), SPEC).collect()}
    assert reasons == {3: "invalid count", 4: "invalid at", 5: "2 values for 7 columns",
                       6: "invalid rate, tags"}


# ---------------------------------------------------------------- lookups


def test_lookups_are_left_joins_matching_a_plain_dictionary(spark, sf001):
    queries = read_table(spark, sf001, "query_history").select("query_id", "workspace_id", "warehouse_id")
    workspaces = read_table(spark, sf001, "workspaces")
    resources = read_table(spark, sf001, "resources")
    out = enrich.with_warehouse(enrich.with_workspace(queries, workspaces), resources)
    assert out.count() == queries.count()
    hosts = {r["workspace_id"]: r["url"] for r in workspaces.collect()}
    names = {r["resource_id"]: r["name"] for r in resources.where("resource_type = 'warehouse'").collect()}
    for r in out.collect():
        url = hosts.get(r["workspace_id"])
        if url is None:
            assert r["workspace_instance_name"] is None
        else:
            host = url.split("://")[-1].split("/")[0].lower()
            assert r["workspace_instance_name"] == host
        assert r["warehouse_name"] == names.get(r["warehouse_id"])


# ---------------------------------------------------------------- readers


def as_json_rows(df):
    return df.select(F.to_json(F.struct(*df.columns)).alias("j"))


@pytest.mark.parametrize("table", ["spark_app_polls", "job_runs", "pipeline_events", "query_history"])
def test_json_payloads_round_trip(spark, sf001, tmp_path, table):
    src = read_table(spark, sf001, table)
    path = str(tmp_path / table)
    src.write.json(path)
    back = landed.read_landed(spark, path, fmt="json", schema=src.schema)
    a, b = as_json_rows(src), as_json_rows(back)
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_json_needs_schema(spark, tmp_path):
    with pytest.raises(ValueError):
        landed.read_landed(spark, str(tmp_path), fmt="json")


def test_spark_status_kinds(spark, sf001):
    path = table_path(sf001, "spark_app_polls")
    polls = read_table(spark, sf001, "spark_app_polls")
    for kind in landed.SPARK_STATUS_KINDS:
        expected = polls.select(F.sum(F.size(F.coalesce(kind, F.array())))).first()[0]
        got = landed.read_spark_status(spark, path, kind)
        assert got.count() == expected
        assert set(landed.POLL_CONTEXT) <= set(got.columns)
    assert landed.read_spark_status(spark, path, "applications").count() == polls.count()
    stages = landed.read_spark_status(spark, path, "stages")
    assert "tasks" in stages.columns


def test_since_bounds_match_brute_force(spark, sf001):
    runs = read_table(spark, sf001, "job_runs").select("start_time").toPandas()
    since = dt.datetime(2026, 1, 1)
    cut = pd_ms(since)
    starts = sorted(runs["start_time"].dropna())
    mid = dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=int(starts[len(starts) // 2]))
    got = landed.read_job_runs(spark, table_path(sf001, "job_runs"), since=mid).count()
    assert got == int((runs["start_time"] >= pd_ms(mid)).sum())
    assert landed.read_job_runs(spark, table_path(sf001, "job_runs"), since=since).count() == int(
        (runs["start_time"] >= cut).sum())
    q = read_table(spark, sf001, "query_history").select("query_start_time_ms").toPandas()["query_start_time_ms"]
    qs = sorted(q.dropna())
    lo = dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=int(qs[len(qs) // 4]))
    hi = dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=int(qs[3 * len(qs) // 4]))
    got = landed.read_query_history(spark, table_path(sf001, "query_history"), since=lo, until=hi).count()
    assert got == int(((q >= pd_ms(lo)) & (q < pd_ms(hi))).sum())


def pd_ms(t: dt.datetime) -> int:
    return int((t - dt.datetime(1970, 1, 1)).total_seconds() * 1000)


def test_billing_day_and_workspace(spark, sf001):
    usage = read_table(spark, sf001, "billing_usage")
    day, ws = usage.groupBy("usage_date", "workspace_id").count().orderBy(F.desc("count")).first()[:2]
    b = landed.read_billing(spark, sf001, day=day, workspace_id=ws)
    expected = usage.where((F.col("usage_date") == F.lit(day)) & (F.col("workspace_id") == ws)).count()
    assert b.usage.count() == expected > 0
    assert b.timeline.where(F.col("workspace_id") != ws).count() == 0
    assert b.prices.count() == read_table(spark, sf001, "list_prices").count()
