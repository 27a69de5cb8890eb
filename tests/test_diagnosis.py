"""Failed and slow task runs, executor sizing, pipeline unit cost and the spend forecast, on small built rows."""

import datetime as dt
import random
import statistics
from decimal import Decimal

from runscope.operators.billing import spend_forecast
from runscope.operators.chargeback import dataflow_unit_cost
from runscope.operators.spark_profile import executor_sizing, failed_task_diagnosis, task_slowdowns
from runscope.operators.sparkapp import executor_samples
from tests.rows import at, frame

DAY = 86_400
SPARK_EVENT = "workspace_id long, app_id string, event string, event_time timestamp, status string"


def test_slowdowns_equal_a_search_of_earlier_runs(spark):
    random.seed(5)
    rows = [(1, n, random.choice([7, 8]), random.choice(["load", None]), at(random.randrange(0, 120 * DAY, DAY // 2)),
             random.choice(["SUCCESS", "SUCCESS", "FAILED"]), random.choice([None, 0, 10, 25, 400]), random.choice([0, 5, 9])) for n in range(150)]
    profiles = spark.createDataFrame(rows, "workspace_id long, task_run_id long, job_id long, task_name string, end_time timestamp, "
                                     "termination_code string, duration long, input_bytes long")
    want = set()
    for ws, run, job, task, end, code, duration, size in rows:
        earlier = [r for r in rows if r[2] == job and r[3] == task and r[5] == "SUCCESS" and end - dt.timedelta(days=31) <= r[4] < end]
        if code == "SUCCESS" and earlier:
            middle = lambda i: (lambda v: statistics.median(v) if v else None)([r[i] for r in earlier if r[i] is not None])
            usual, usual_size = middle(6), middle(7)
            want.add((ws, run, job, task, end, len(earlier), duration, usual, duration / usual if usual and duration is not None else None,
                      size, usual_size, size / usual_size if usual_size else None))
    assert {tuple(r) for r in task_slowdowns(profiles).collect()} == want and want


def test_a_failed_task_run_shows_its_first_failed_stage_and_errors(spark):
    make = spark.createDataFrame
    runs = make([(1, 10, at(100), at(0), 3, 4, "load", "c", "RUN_EXECUTION_ERROR", "complete"), (1, 11, at(100), at(90), 3, 4, "idle", None, "CANCELED", "complete"),
                 (1, 12, at(100), at(0), 3, 4, "fine", "c", "SUCCESS", "complete"), (1, 10, None, at(0), 3, 4, "load", "c", None, "start")],
                "workspace_id long, task_run_id long, end_time timestamp, start_time timestamp, job_id long, run_id long, task_name string, "
                "cluster_id string, termination_code string, event string")
    jobs = make([(1, "a", "complete", at(5), "failed", 0), (1, "a", "complete", at(6), "succeeded", 1)], SPARK_EVENT + ", job_id long")
    stages = make([(1, "a", "complete", at(9), "failed", 2, 0, "late"), (1, "a", "complete", at(7), "failed", 3, 1, "second try"),
                   (1, "a", "complete", at(7), "failed", 3, 0, "first try"), (1, "a", "complete", at(1), "complete", 1, 0, "fine")],
                  SPARK_EVENT + ", stage_id long, attempt_id long, stage_name string")
    job_ids = make([("a", 0, 10), ("a", 1, 10)], "app_id string, job_id long, task_run_id long")
    stage_ids = make([("a", s, 10) for s in (1, 2, 3)], "app_id string, stage_id long, task_run_id long")
    problems = make([("c", at(0), "b"), ("c", at(0), "a"), ("c", at(50), "middle"), ("c", at(100), "y"), ("c", at(100), "z"), ("c", at(101), "after"),
                     ("d", at(50), "elsewhere"), ("c", None, "no time")], "cluster_id string, log_time timestamp, message string")
    got = {r.task_run_id: tuple(r)[9:] for r in failed_task_diagnosis(runs, jobs, job_ids, stages, stage_ids, problems).collect()}
    assert got == {10: (1, "first try", 5, "a", "z"), 11: (0, None, 0, None, None)}


def test_held_and_busy_cores_of_executors(spark):
    def poll(seconds, *executors):
        return {"workspace_id": 1, "cluster_id": "c", "app_id": "a", "app_name": "etl", "observed_at": at(seconds), "jobs": [], "stages": [], "rdds": [],
                "executors": [{"id": i, "isActive": active, "totalCores": 4, "totalDuration": ms, "memoryUsed": used, "maxMemory": most}
                              for i, active, ms, used, most in executors]}
    # Executor 1 restarts at 7,200 s and is inactive at 7,300 s; executor 2 is seen once.
    polls = frame(spark, "spark_app_polls", [
        poll(0, ("driver", True, 9, 9, 9), ("1", True, 1000, 10, 100), ("2", True, 50, 0, 0)), poll(100, ("1", True, 41_000, 50, 100)),
        poll(7200, ("1", True, 500, 20, 100)), poll(7300, ("1", False, 900, 20, 100))])
    stages = spark.createDataFrame([("a", "complete", 7), ("a", "start", 9), ("b", "complete", 1)], "app_id string, event string, disk_spilled_bytes long")
    held, busy = 4 * 7200.0, 40.5
    assert [tuple(r) for r in executor_sizing(executor_samples(polls), stages).collect()] == [
        ("a", 1, "etl", 2, held, busy, 100 * busy / held, None, 50.0, 7)]


def usage(day, cost, pipeline=None, workspace=1):
    start = dt.datetime.combine(day, dt.time(5))
    return {"record_id": f"{day}{cost}{pipeline}", "workspace_id": workspace, "sku_name": "S", "cloud": "AWS", "usage_date": day, "usage_start_time": start,
            "usage_end_time": start + dt.timedelta(hours=1), "usage_quantity": Decimal(cost), "usage_metadata": {"dlt_pipeline_id": pipeline}}


def price(spark):
    return frame(spark, "list_prices", [{"sku_name": "S", "cloud": "AWS", "price_start_time": dt.datetime(2020, 1, 1), "pricing": {"default": Decimal(1)}}])


def test_pipeline_cost_beside_its_output(spark):
    october, november = dt.date(2026, 10, 1), dt.date(2026, 11, 1)
    billed = frame(spark, "billing_usage", [usage(dt.date(2026, 10, 31), 6, "p"), usage(november, 2, "q"), usage(november, 5)])
    key = "workspace_id long, pipeline_id string, event string, completion_time timestamp, "
    updates = spark.createDataFrame([(1, "p", "complete", at(0), "FAILED"), (1, "p", "complete", at(9), "COMPLETED"), (1, "p", "start", None, None),
                                     (1, None, "complete", at(0), "FAILED")], key + "status string")
    flows = spark.createDataFrame([(1, "p", "complete", at(0), 3_000_000), (1, "p", "complete", at(0), None), (1, "r", "complete", at(0), 5)],
                                  key + "output_row_count long")
    got = {tuple(r) for r in dataflow_unit_cost(billed, price(spark), updates, flows).collect()}
    assert got == {(october, 1, "p", 6.0, 2, 1, 3_000_000.0, 2.0), (november, 1, "q", 2.0, 0, 0, 0.0, None), (october, 1, "r", 0.0, 0, 0, 5.0, 0.0)}


def test_forecast_is_the_usual_cost_of_the_weekday(spark):
    as_of = dt.date(2026, 11, 18)
    before = lambda n: as_of - dt.timedelta(days=n)
    # Workspace 1 has ten weeks with one odd day, and later usage that must not count; workspace 2 has only three days.
    rows = [usage(before(n), 500 if n == 7 else 10 + n % 7) for n in range(1, 71)] + [usage(before(-1), 9999)]
    rows += [usage(before(3), 4, workspace=2), usage(before(1), 8, workspace=2)]
    got = {(r.workspace_id, (r.date - as_of).days): r.forecast_cost for r in spend_forecast(frame(spark, "billing_usage", rows), price(spark), as_of).collect()}
    assert all(got[1, n] == 10 + -n % 7 for n in range(14)) and len(got) == 28
    # Three, two and one days ago cost 4, 0 and 8; other weekdays take the median of these.
    assert [got[2, n] for n in range(7)] == [4, 4, 4, 4, 4, 0, 8]
