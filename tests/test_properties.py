"""Properties every batch job keeps: plan shape, order independence, cost conservation."""

import contextlib
import inspect
import io
import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from runscope.operators import cost
from runscope.plans import cost as cost_plans
from runscope.sources.tables import Tables
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def formatted_plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def same_rows(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def spread(df):
    """The same rows in one partition, and scattered over thirteen."""
    return df.coalesce(1), df.repartition(13)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_attempt_costs_conserve_each_runs_cost(spark, folder):
    from tests.conftest import data_root
    t = Tables(spark, str(data_root() / folder))
    day = cost_plans.DEFAULT_DAY
    matched = cost.price_usage(cost._timeline_match(cost._day_job_usage(t.billing_usage, day),
                                                    t.job_run_timeline), t.list_prices)
    key = ["workspace_id", "job_id", "run_id"]
    order = F.struct(*[F.col(c) for c in ("usage_end_time", "period_end_time", "period_start_time",
                                         "result_state", "record_id")])
    # Cost of each run, and the part of it after the run's last terminal row.
    last_end = matched.where(F.col("result_state").isNotNull()).groupBy(*key).agg(F.max(order).alias("_last"))
    totals = matched.join(last_end, key, "left").groupBy(*key).agg(
        F.sum("list_cost").alias("total"),
        F.sum(F.when(F.col("_last").isNull() | (order > F.col("_last")), F.col("list_cost"))).alias("open"))
    attempts = cost.attempt_costs(t.billing_usage, t.list_prices, t.job_run_timeline, day) \
        .groupBy(*key).agg(F.sum("attempt_cost").alias("charged"))
    rows = totals.join(attempts, key, "left").collect()
    assert rows
    for r in rows:
        assert (r.charged or Decimal(0)) + (r.open or Decimal(0)) == r.total, r
