import datetime as dt
import decimal
import logging

import pytest

from orderloom.operators.cleaning import clean_table
from orderloom.operators.filters import date_range_filter, id_list_filter, status_date_filter
from orderloom.operators.versions import latest_version
from orderloom.plans.extracts import customer_extract, sales_since_extract
from orderloom.schemas import (
    ADDRESS,
    CUSTOMER_ACCOUNT,
    ENTITY_ADDRESS,
    PERSON,
    SALES_TERRITORY,
    STATE_PROVINCE,
    WEATHER_DAILY,
)


def test_dedup_runs_before_strip(spark):
    # Made-up rows: two exact copies and one padded copy.
    df = spark.createDataFrame([(1, "a"), (1, "a"), (1, " a ")], "k int, s string")
    assert sorted(tuple(r) for r in clean_table(df).collect()) == [(1, "a"), (1, "a")]


def test_clean_parses_text_order_date_only(spark):
    df = spark.createDataFrame([("2024-01-05", "2024-01-05"), ("2024-02-30", "x"), ("junk", "y")],
                               "OrderDate string, DueDate string")
    rows = clean_table(df).orderBy("DueDate").collect()
    assert [r.OrderDate for r in rows] == [dt.datetime(2024, 1, 5), None, None]
    assert [r.DueDate for r in rows] == ["2024-01-05", "x", "y"]


def test_date_range_inclusive_midnight_end(spark):
    df = spark.sql(
        "SELECT * FROM VALUES (timestamp_ntz'2024-06-30 00:00:00'), (timestamp_ntz'2024-06-30 13:30:00'), "
        "(CAST(NULL AS timestamp_ntz)) AS t(OrderDate)"
    )
    assert date_range_filter(df, "OrderDate", None, "2024-06-30").count() == 1
    assert date_range_filter(df, "OrderDate", "", None).count() == 3
    with pytest.raises(ValueError):
        date_range_filter(df, "OrderDate", "not a date", None)


def test_id_list_filter_rules(spark):
    lines = spark.createDataFrame([(1, 10), (2, 20), (2, 21), (2, 21)], "SalesOrderID bigint, d int")
    assert id_list_filter(lines, "SalesOrderID", None).count() == 4
    assert id_list_filter(lines, "SalesOrderID", []).count() == 4
    assert id_list_filter(lines, "SalesOrderID", [2, 2]).count() == 3
    ids = spark.createDataFrame([(2,), (2,), (9,)], "id bigint")
    assert id_list_filter(lines, "SalesOrderID", ids).count() == 3
    many = list(range(3, 20_000)) + [1]
    assert id_list_filter(lines, "SalesOrderID", many).count() == 1


def test_sales_since_requires_start(spark):
    df = spark.createDataFrame([], "order_id bigint, customer_id bigint, sale_date timestamp_ntz, "
                                   "amount decimal(19,4), campaign_id int")
    with pytest.raises(ValueError):
        sales_since_extract(df, None)


def test_status_filter_is_exact(spark):
    df = spark.sql(
        "SELECT * FROM VALUES ('completed', timestamp_ntz'2024-01-01 00:00:00'), "
        "('Completed', timestamp_ntz'2024-02-01 00:00:00'), (' completed', timestamp_ntz'2024-02-01 00:00:00'), "
        "(CAST(NULL AS string), timestamp_ntz'2024-02-01 00:00:00'), ('completed', timestamp_ntz'2023-12-31 23:59:59') "
        "AS t(status, sale_date)"
    )
    assert status_date_filter(df, "status", "sale_date", "completed", "2024-01-01").count() == 1


def _weather(spark, rows):
    base = (1, 45.0, -120.0, 2024, 1, 1, 1.0, 30, 0.5, 20, -1.0, 50, 3, 90)
    out = []
    for station, year, month, day in rows:
        r = list(base)
        r[0], r[3], r[4], r[5] = station, year, month, day
        out.append(tuple(r))
    return spark.createDataFrame(out, WEATHER_DAILY)


def test_latest_version_keeps_newest(spark):
    df = spark.sql(
        "SELECT * FROM VALUES (1, 'pending', timestamp_ntz'2024-01-01 00:00:00'), "
        "(1, 'completed', timestamp_ntz'2024-01-03 00:00:00'), (1, 'completed', timestamp_ntz'2024-01-03 00:00:00'), "
        "(2, 'refunded', timestamp_ntz'2024-01-02 00:00:00') AS t(order_id, status, updated_at)"
    )
    got = sorted((r.order_id, r.status) for r in latest_version(df, "order_id", "updated_at").collect())
    assert got == [(1, "completed"), (2, "refunded")]


def _profile_inputs(spark):
    accounts = spark.createDataFrame([(1, 101, None, 1, "AW1"), (2, None, 7, 1, "AW2"), (3, 103, None, 1, "AW3")],
                                     CUSTOMER_ACCOUNT)
    person = spark.createDataFrame([(101, "Ann", "Lee", None), (103, "Bo", "Ng", None)], PERSON)
    links = spark.createDataFrame([(101, 11, 2), (101, 12, 2)], ENTITY_ADDRESS)
    address = spark.createDataFrame([(11, "x", "Oakford", 5, "1"), (12, "y", "Elm", 6, "2")], ADDRESS)
    states = spark.createDataFrame([(5, "A", "S5", "XA", 1), (6, "B", "S6", "XA", 99)], STATE_PROVINCE)
    territories = spark.createDataFrame([(1, "North", "XA", "G")], SALES_TERRITORY)
    return accounts, person, links, address, states, territories


def test_customer_extract_joins(spark):
    rows = customer_extract(*_profile_inputs(spark)).collect()
    got = sorted((r.CustomerID, r.City, r.Territory) for r in rows)
    assert got == [(1, "Elm", None), (1, "Oakford", "North"), (3, None, None)]
