"""Physical plans have the shape the design relies on."""

from __future__ import annotations

import contextlib
import io

from starmart.jobs import pipelines, reports
from starmart.plans.rides.pipelines import newer_than_mark
from starmart.sources.tables import read_source


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_report_plan_is_jvm_only_broadcast_and_pruned(spark, sf001):
    plan = plan_of(reports.revenue_by_city(spark, sf001))
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    # Latest-version choice keeps one row per key on the map side too.
    assert "WindowGroupLimit" in plan and "Partial" in plan
    scan = [line for line in plan.splitlines() if "ReadSchema" in line and "booking_id" in line][0]
    assert "customer_rating" not in scan and "reason_for_cancelling_by_customer" not in scan


def test_mark_filter_reaches_the_parquet_scan(spark, sf001):
    bookings = read_source(spark, sf001, "ride_bookings")
    plan = plan_of(newer_than_mark(bookings, "2025-01-01 00:00:00"))
    assert "GreaterThan(event_timestamp,2025-01-01T00:00)" in plan
    assert "GreaterThanOrEqual(date,2025-01-01)" in plan


def test_date_layout_prunes_partitions_below_the_mark(spark, sf0001):
    df = pipelines.time_partitioned_write(spark, sf0001)
    plan = plan_of(df)
    line = [x for x in plan.splitlines() if "PartitionFilters" in x][0]
    assert "isnotnull(date" in line and ">= " in line
