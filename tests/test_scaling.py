"""How jobs deal out their rows: what keeps memory, shuffles and files in proportion to the input."""

import glob
import os

from pyspark.sql import Observation
from pyspark.sql import functions as F

from orderloom.operators.cleaning import distinct_rows
from orderloom.plans import quality, warehouse
from orderloom.plans.cleaned import cleaned_order_header
from orderloom.sources.tables import read_table


def steps(df) -> list[str]:
    """The operators of the physical plan before it runs, from the last to the first."""
    lines = df._jdf.queryExecution().executedPlan().toString().splitlines()
    return [line.lstrip(" :+-*()0123456789") for line in lines]


def test_repeats_are_compared_after_rows_are_dealt_out(spark):
    order = steps(distinct_rows(spark.range(10).select("id", (F.col("id") % 3).alias("b"))))
    dealt = max(i for i, s in enumerate(order) if s.startswith("Exchange"))
    assert not any("Aggregate" in s for s in order[dealt:])


def test_column_profile_in_parts(spark):
    rows = spark.createDataFrame([(i % 7 or None, str(i % 11), i) for i in range(200)] * 2, "a int, b string, c bigint")
    found = {r.column_name: (r.row_count, r.null_count, r.distinct_count) for r in quality.column_profile("t", rows, cells_per_task=100).collect()}
    assert found == {"a": (400, 58, 6), "b": (400, 0, 11), "c": (400, 0, 200)}


def test_fact_rows_come_from_staged_lines_without_another_shuffle(spark, scratch_dir):
    headers = spark.createDataFrame([(1, 7), (2, 7), (2, 8), (None, 9)], "SalesOrderID bigint, CustomerID bigint").selectExpr(
        "*", "1L AS TerritoryID", "timestamp_ntz'2024-05-06 07:08:09' AS OrderDate", "true AS OnlineOrderFlag")
    lines = spark.createDataFrame([(10, 1), (10, 1), (11, 2), (12, 3)], "SalesOrderDetailID bigint, SalesOrderID bigint").selectExpr(
        "*", "5L AS ProductID", "1 AS OrderQty", "2.5 AS UnitPrice", "2.5 AS LineTotal")
    orders = warehouse.order_values(distinct_rows(headers, by="SalesOrderID"))
    assert sum(s.startswith("Exchange") for s in steps(orders)) == 1
    staged = warehouse.replace_table(spark, warehouse.lines_with_orders(lines, orders), f"{scratch_dir}/lines")
    left_out = Observation()
    fact = warehouse.sales_fact(staged, left_out)
    assert not any(s.startswith("Exchange") for s in steps(fact))
    assert [(r.SalesOrderDetailID, r.CustomerID, r.date_key) for r in fact.collect()] == [(10, 7, 20240506)]
    assert left_out.get["lines"] == 2


def test_fact_lines_and_their_orders_are_dealt_out_once(spark, sf001):
    orders = warehouse.order_values(cleaned_order_header(spark, sf001, by="SalesOrderID").dropDuplicates())
    order = steps(warehouse.lines_with_orders(read_table(spark, sf001, "order_detail"), orders))
    assert sum(s.startswith("Exchange") for s in order) == 2
