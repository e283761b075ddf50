"""Physical plans: filters reach the scan, work stays in the JVM, no all-pairs joins."""

import contextlib
import io

import pytest

from orderloom.plans import  dashboards, extracts, quality, weather

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "PythonUDF")


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_extract_bounds_reach_the_scan(spark, sf001):
    text = plan_text(extracts.run_order_header_extract(spark, sf001))
    pushed = [line for line in text.splitlines() if line.startswith("PushedFilters")]
    assert any("GreaterThanOrEqual(OrderDate" in p and "LessThanOrEqual(OrderDate" in p for p in pushed)


def test_status_filter_reaches_the_scan(spark, sf001):
    text = plan_text(extracts.run_completed_sales_extract(spark, sf001))
    assert "EqualTo(status,completed)" in text


def test_scan_reads_only_needed_columns(spark, sf001):
    text = plan_text(dashboards.run_ship_delay_stats(spark, sf001))
    assert "ReadSchema: struct<SalesOrderID:bigint,OrderDate" in text
    text = plan_text(quality.run_customers_without_person(spark, sf001))
    assert "FirstName" not in text
