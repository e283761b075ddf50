"""Reruns, restarts and merges of the warehouse loads, with small rows built here."""

import datetime as dt
import decimal
import os
import random

import pytest

from orderloom.plans import warehouse
from orderloom.schemas import ORDER_HEADER, SALES_TRANSACTIONS


def _sales(spark):
    d = dt.datetime
    rows = [
        (1, 10, d(2024, 1, 1, 9), decimal.Decimal("5.00"), None, "completed", d(2024, 1, 1, 9)),
        (1, 10, d(2024, 1, 1, 9), decimal.Decimal("5.00"), None, "refunded", d(2024, 1, 9)),
        (2, 11, d(2024, 1, 2, 23, 59, 59), None, 3, " completed ", d(2024, 1, 3)),
        (2, 11, d(2024, 1, 2, 23, 59, 59), None, 3, " completed ", d(2024, 1, 3)),
        (3, 12, d(2023, 12, 20), decimal.Decimal("-1.5"), 3, None, d(2023, 12, 20)),
        (4, 12, d(2024, 1, 2), decimal.Decimal("7"), 1, "pending", d(2024, 1, 2)),
    ]
    return spark.createDataFrame(rows, SALES_TRANSACTIONS)


def test_scheduled_run_day():
    assert warehouse.scheduled_run_day(dt.datetime(2024, 3, 1, 6, 0)) == dt.date(2024, 2, 29)


def _header(spark, number, total="1.0"):
    d = dt.datetime(2024, 1, 1)
    return spark.createDataFrame(
        [(7, d, d, None, 1, False, number, 1, 1, decimal.Decimal(total))], ORDER_HEADER
    )


def test_date_dimension_calendar(spark):
    header = spark.createDataFrame(
        [(1, dt.datetime(2024, 2, 27, 13)), (2, dt.datetime(2024, 3, 3)), (3, None)],
        "SalesOrderID bigint, OrderDate timestamp_ntz",
    )
    rows = warehouse.date_dimension(header).orderBy("day").collect()
    assert [r.date_key for r in rows] == [20240227, 20240228, 20240229, 20240301, 20240302, 20240303]
    assert [r.day_of_week for r in rows] == [2, 3, 4, 5, 6, 7]
    assert [r.is_weekend for r in rows] == [False, False, False, False, True, True]
    assert rows[3].month_start == dt.date(2024, 3, 1) and rows[0].quarter == 1


class Stopped(Exception):
    """Stands for a lost driver."""


def test_customer_dimension_worked_by_hand(spark):
    accounts = spark.createDataFrame([(1, 10), (2, 11), (3, None), (4, 99)], "CustomerID bigint, PersonID bigint")
    person = spark.createDataFrame([(10, None, " Ada "), (10, "\u2003", "Ada"), (11, "Bo ", "Li")],
                                   "BusinessEntityID bigint, FirstName string, LastName string")
    links = spark.createDataFrame([(10, 7), (10, 5), (10, 3), (99, 5)], "BusinessEntityID bigint, AddressID bigint")
    address = spark.createDataFrame([(5, " Rome", 1), (7, "Oslo", 2)], "AddressID bigint, City string, StateProvinceID bigint")
    states = spark.createDataFrame([(1, 4), (2, None)], "StateProvinceID bigint, TerritoryID bigint")
    territories = spark.createDataFrame([(4, "South ")], "TerritoryID bigint, Name string")
    found = warehouse.customer_dimension(accounts, person, links, address, states, territories).collect()
    assert sorted(map(tuple, found)) == [
        (1, 10, None, "Ada", 5, "Rome", 1, "South"),
        (2, 11, "Bo", "Li", None, None, None, None),
        (3, None, None, None, None, None, None, None),
        (4, 99, None, None, 5, "Rome", 1, "South"),
    ]


def test_a_day_that_lost_its_rows_becomes_empty(spark, scratch_dir):
    path = os.path.join(scratch_dir, "daily")
    first, second = dt.date(2024, 1, 1), dt.date(2024, 1, 2)

    def sale(day):
        return spark.createDataFrame([(1, 1, dt.datetime(2024, 1, day, 9), None, None, "x", dt.datetime(2024, 1, 5))], SALES_TRANSACTIONS)

    warehouse.ingest_sales_days(sale(1), path, first)
    for day in (first, second):
        warehouse.ingest_sales_days(sale(2), path, day)
    assert [r.sale_day for r in spark.read.schema(warehouse.DAILY_SALES).parquet(path).collect()] == [second]
