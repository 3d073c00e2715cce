"""Operational feeds: approvals, run monitoring and the weekly report."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pytest

from salesmart import schemas
from salesmart.operators import feeds, runs
from salesmart.plans import ops_jobs
from salesmart.plans.lakehouse import Lakehouse
from tests.conftest import scale_dir

T = dt.datetime(2025, 6, 1, 9, 0)


@pytest.fixture()
def directory(spark):
    # made-up people for the test
    return spark.createDataFrame([
        ("req@x.example", "Req", " MGR@x.example ", "dir@x.example", "vp@x.example", "Read", None),
        ("solo@x.example", "Solo", "boss@x.example", "boss@x.example", None, "Read", None),
    ], schemas.STAFF_DIRECTORY)


def po(number, amount, requester="req@x.example", created=T):
    return (number, (requester, "R"), "Vendor", Decimal(amount) if amount is not None else None,
            "d", "Pending", None, None, created)


def answer(number, who, outcome, minutes, comment=None):
    return (number, who, outcome, comment, T + dt.timedelta(minutes=minutes))


def test_run_parsing_and_monitor(spark):
    entries = [
        {"runId": "r1", "pipelineName": "a", "status": "Failed", "runStart": "2024-01-01T09:40:00Z",
         "runEnd": "2024-01-01T09:50:00.5Z", "durationInMs": 600500, "message": "boom"},
        {"runId": "r2", "pipelineName": "a", "status": "InProgress", "runStart": "2024-01-01 09:55:00",
         "runEnd": None, "durationInMs": 59999, "message": None},
        {"runId": "r3", "pipelineName": "b", "status": "Cancelled", "runStart": "2024-01-01T08:00:00Z",
         "runEnd": "2024-01-01T09:00:00Z", "durationInMs": None, "message": None},
        {"runId": "r4", "pipelineName": "b", "status": None, "runStart": "01/01/2024",
         "runEnd": None, "durationInMs": 120000, "message": None},
    ]
    payloads = spark.createDataFrame([
        (1, dt.datetime(2024, 1, 1, 10, 0), json.dumps({"value": entries})),
        (2, dt.datetime(2024, 1, 1, 10, 30), '{"value": []}'),
        (3, dt.datetime(2024, 1, 1, 11, 0), '{"value": [{"runId": "r5"'),   # cut off
        (4, dt.datetime(2024, 1, 1, 11, 30), '{"error": {"code": "x"}}'),
        (5, dt.datetime(2024, 1, 1, 12, 0), None),
    ], schemas.RUN_PAYLOADS)
    parsed = runs.parse_runs(payloads)
    log = {r.run_id: r for r in runs.run_log(parsed).collect()}
    assert set(log) == {"r2", "r4"}
    assert log["r2"].duration_minutes == 0 and log["r2"].run_start == dt.datetime(2024, 1, 1, 9, 55)
    assert log["r4"].run_start is None and log["r4"].duration_minutes == 2
    inc = runs.run_failure_monitor(parsed).collect()
    assert len(inc) == 1 and inc[0].run_ids == ["r1"] and inc[0].failed_count == 1
    assert inc[0].title == "Pipeline Failure Alert — 2024-01-01 10:00:00"


def test_weekly_report_cap_and_amount(spark):
    rows = ops_jobs.weekly_sales_report(spark, scale_dir("sf0.001")).collect()
    lh = Lakehouse(spark, scale_dir("sf0.001"))
    capped = feeds.weekly_report_rows(lh.sales, lh.customers, lh.products, cap=3).collect()
    assert len(capped) == 3
    assert all(r.amount == r.quantity * r.unit_price for r in rows)
    assert all(r.order_date >= dt.date(2025, 6, 23) for r in rows)
    keys = [(-r.order_date.toordinal(), r.order_id) for r in rows]
    assert keys == sorted(keys)


def test_outbox_has_one_report_row(spark):
    out = ops_jobs.notification_outbox(spark, scale_dir("sf0.001"))
    kinds = {}
    for r in out.collect():
        kinds.setdefault(r.kind, []).append(r)
    assert len(kinds["report"]) == 1
    assert kinds["report"][0].subject == "Weekly Sales Report - Jun 30, 2025"
    assert all(r.subject.startswith("PO ") and r.importance == "High" for r in kinds.get("decision", []))
