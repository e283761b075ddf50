"""Extracts, profiles and the tables built on them, over a company small enough to work
out every result by hand."""

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from orderloom.operators.filters import id_list_filter
from orderloom.plans import cleaned, dashboards, extracts, quality
from orderloom.schemas import SOURCE_TABLES


def at(*when):
    return dt.datetime(*when)


TABLES = {
    "customer_account": [(1, 10, None, 1, "A1"), (2, None, 5, 1, "A2"), (3, 11, None, 2, "A3"), (4, 99, None, 2, "A4")],
    "person": [(10, " Ana", "Ruiz", None), (10, " Ana", "Ruiz", None), (11, "Bo", "Li ", None)],
    "entity_address": [(10, 100, 2), (10, 101, 5), (11, 999, 2)],
    "address": [(100, "1 Elm", "Oakford ", 7, "1"), (101, "2 Elm", "Lund", 8, "2")],
    "state_province": [(7, "OA", "Oa", "US", 1), (8, "LU", "Lu", "SE", None)],
    "sales_territory": [(1, " North", "US", "NA"), (2, "South", "US", "NA")],
    "order_header": [
        (501, at(2024, 1, 5), at(2024, 1, 17), None, 1, True, "SO501 ", 1, 1, Decimal("10")),
        (501, at(2024, 1, 5), at(2024, 1, 17), None, 1, True, "SO501 ", 1, 1, Decimal("10")),
        (502, at(2024, 6, 30), at(2024, 7, 12), None, 1, True, "SO502", 2, 2, Decimal("20")),
        (503, at(2024, 6, 30, 0, 0, 1), at(2024, 7, 12), None, 1, True, "SO503", 3, 2, Decimal("30")),
        (504, None, at(2024, 7, 12), None, 1, True, "SO504", 3, 2, None),
    ],
    "order_detail": [(501, 1, 870, 1, Decimal("2"), Decimal("2")), (501, 1, 870, 1, Decimal("2"), Decimal("2")),
                     (501, 2, 871, 2, Decimal("4"), Decimal("8")), (777, 3, 870, 1, Decimal("2"), Decimal("2"))],
    "weather_daily": [(9, 1.0, 2.0, 2024, 1, 5, 3.5, None, None, None, None, 80, None, None),
                      (9, 1.0, 2.0, 2024, 2, 30, 4.5, None, None, None, None, 80, None, None)],
    "sales_transactions": [
        (1, 50, at(2023, 12, 31, 23, 59, 59), Decimal("1"), None, "completed", at(2024, 1, 1)),
        (2, 50, at(2024, 1, 1), Decimal("2"), 3, "completed", at(2024, 1, 1)),
        (2, 50, at(2024, 1, 1), Decimal("2"), 3, "completed", at(2024, 1, 1)),
        (3, 50, at(2024, 1, 9), None, None, "Completed", at(2024, 1, 9)),
        (4, 51, at(2024, 2, 1), None, None, "completed", at(2024, 2, 1)),
        (5, 52, at(2024, 2, 1), Decimal("7"), None, "completed", at(2024, 2, 1)),
    ],
    "buyers": [(50, "Kim", "north"), (51, None, None)],
}


@pytest.fixture(scope="module")
def company(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("company"))
    for name, rows in TABLES.items():
        spark.createDataFrame(rows, SOURCE_TABLES[name]).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_customer_profiles(spark, company):
    ana = [(1, " Ana", "Ruiz", "Lund", 8, None), (1, " Ana", "Ruiz", "Oakford ", 7, " North")]
    assert rows(extracts.run_customer_extract(spark, company)) == sorted(2 * ana + [(3, "Bo", "Li ", None, None, None)], key=str)
    assert rows(cleaned.run_clean_customer_profile(spark, company)) == [
        (1, "Ana", "Ruiz", "Lund", 8, None), (1, "Ana", "Ruiz", "Oakford", 7, "North"), (3, "Bo", "Li", None, None, None)]
    assert rows(quality.run_customer_profile_fanout(spark, company)) == [(1, 2, 2)]
    assert rows(quality.run_territory_mismatch_report(spark, company)) == [(501, 1, "North", ["North"], True)]


def test_second_source_extracts(spark, company):
    since = [r[0] for r in rows(extracts.run_sales_since_extract(spark, company))]
    assert since == [2, 2, 3, 4, 5]
    sale = (2, at(2024, 1, 1), Decimal("2.0000"), "Kim", "north")
    assert rows(extracts.run_completed_sales_extract(spark, company)) == [sale, sale, (4, at(2024, 2, 1), None, None, None)]
    assert rows(dashboards.run_region_monthly_completed_sales(spark, company)) == [
        ("north", dt.date(2024, 1, 1), 2, Decimal("4.0000")), (None, dt.date(2024, 2, 1), 1, None)]


def test_headers_come_newest_first(spark, company):
    assert [r.SalesOrderID for r in extracts.run_order_header_extract(spark, company).collect()] == [502, 501, 501]


def test_no_listed_ids_means_every_line(spark, company):
    lines = spark.read.parquet(f"{company}/order_detail.parquet")
    assert id_list_filter(lines, "SalesOrderID", spark.createDataFrame([], "id long")).count() == 4


def test_means_and_sums_are_exact(spark):
    cents = [(1, i, 870, 1, Decimal(p), Decimal(p)) for i, p in enumerate(["0.01", "0.01", "0.02"])]
    lines = spark.createDataFrame(cents, SOURCE_TABLES["order_detail"])
    assert dashboards.product_sales_summary(lines).first().mean_unit_price == pytest.approx(0.04 / 3, rel=1e-12)
    spans = spark.range(40).select(F.lit("0001-01-01").cast("timestamp_ntz").alias("a"), F.lit("9999-12-31").cast("timestamp_ntz").alias("b"))
    assert spans.agg(dashboards.mean_days(F.col("a"), F.col("b"))).first()[0] == (at(9999, 12, 31) - at(1, 1, 1)).days
