"""The cleaned extracts the wide sales table is built from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderloom.functions.text import sql_strip
from orderloom.operators.cleaning import clean_table
from orderloom.plans.extracts import (
    load_customer_extract,
    order_detail_extract,
    order_header_extract,
)
from orderloom.sources.tables import read_table

# Reference SQL: exact repeats dropped first, then text stripped.
CLEAN_ORDER_HEADER_SQL = f"""
SELECT SalesOrderID, OrderDate, DueDate, ShipDate, Status, OnlineOrderFlag,
       {sql_strip("SalesOrderNumber")} AS SalesOrderNumber, CustomerID, TerritoryID, TotalDue
FROM (SELECT DISTINCT SalesOrderID, OrderDate, DueDate, ShipDate, Status, OnlineOrderFlag,
             SalesOrderNumber, CustomerID, TerritoryID, TotalDue FROM order_header) h
"""

CLEAN_ORDER_DETAIL_SQL = """
SELECT DISTINCT SalesOrderID, SalesOrderDetailID, ProductID, OrderQty, UnitPrice, LineTotal FROM order_detail
"""


def cleaned_order_header(spark: SparkSession, folder: str, by: str | None = None) -> DataFrame:
    """All order headers, exact repeats once, SalesOrderNumber stripped; dealt out by the column
    ``by`` if given."""
    return clean_table(order_header_extract(read_table(spark, folder, "order_header"), ordered=False), by=by)


def cleaned_order_detail(spark: SparkSession, folder: str) -> DataFrame:
    """All order lines, each distinct line once."""
    return clean_table(order_detail_extract(read_table(spark, folder, "order_detail")))


def cleaned_customer_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Customer profiles, exact repeats once, then names, city and territory stripped."""
    return clean_table(load_customer_extract(spark, folder))


def run_clean_order_header(spark: SparkSession, folder: str) -> DataFrame:
    return cleaned_order_header(spark, folder)


def run_clean_order_detail(spark: SparkSession, folder: str) -> DataFrame:
    return cleaned_order_detail(spark, folder)


def run_clean_customer_profile(spark: SparkSession, folder: str) -> DataFrame:
    return cleaned_customer_profile(spark, folder)
