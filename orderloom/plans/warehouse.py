"""Loads into the staging zone and the warehouse: staged headers, the daily
incremental sales load, keyed merges and the star schema (sales fact, customer and
date dimensions).

Every load is safe to rerun: tables are replaced (whole, or partition by partition)
through Spark's commit protocol, and merges write new copies of the key buckets they touch and
then switch to them in one step.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderloom.functions.dates import date_key, month_start, ntz_literal, timestamp_to_date
from orderloom.functions.text import sql_strip, strip_whitespace
from orderloom.operators.cleaning import distinct_rows
from orderloom.operators.versions import merge_latest
from orderloom.plans.cleaned import CLEAN_ORDER_HEADER_SQL, cleaned_order_header
from orderloom.plans.dashboards import distinct_orders, latest_sales
from orderloom.plans.reconciliation import all_sales_fact
from orderloom.schemas import HEADER_COLUMNS, ORDER_HEADER, SALES_TRANSACTIONS, struct
from orderloom.session import zone_path
from orderloom.sources.parquet import BucketedTable, read_partitioned, replace_partitions, write_partitioned
from orderloom.sources.tables import read_table

log = logging.getLogger(__name__)

STAGED_HEADER = T.StructType(ORDER_HEADER.fields + [T.StructField("order_day", T.DateType())])
DAILY_SALES = T.StructType(SALES_TRANSACTIONS.fields + [T.StructField("sale_day", T.DateType())])
SALES_FACT_COLUMNS = [
    "SalesOrderDetailID", "SalesOrderID", "CustomerID", "TerritoryID", "ProductID", "date_key",
    "OnlineOrderFlag", "OrderQty", "UnitPrice", "LineTotal",
]
CUSTOMER_DIMENSION = struct(
    "CustomerID bigint, PersonID bigint, FirstName string, LastName string, AddressID bigint, City string, "
    "StateProvinceID bigint, Territory string")

# ---------------------------------------------------------------------------
# Reference SQL
# ---------------------------------------------------------------------------

STAGING_ORDER_HEADER_LOAD_SQL = f"""
SELECT *, CAST(OrderDate AS DATE) AS order_day FROM ({CLEAN_ORDER_HEADER_SQL}) h
"""

DAILY_INCREMENTAL_INGEST_SQL = f"""
SELECT order_id, customer_id, sale_date, amount, campaign_id, {sql_strip("status")} AS status, updated_at,
       CAST(sale_date AS DATE) AS sale_day
FROM (SELECT DISTINCT * FROM sales_transactions) s
"""

SALES_TRANSACTIONS_UPSERT_SQL = """
SELECT order_id, customer_id, sale_date, amount, campaign_id, status, updated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) AS rn FROM sales_transactions
) t WHERE rn = 1
"""

ORDER_HEADER_UPSERT_SQL = f"SELECT DISTINCT * FROM ({CLEAN_ORDER_HEADER_SQL}) h"

SALES_FACT_LOAD_SQL = f"""
SELECT l.SalesOrderDetailID, l.SalesOrderID, o.CustomerID, o.TerritoryID, l.ProductID,
       CAST(strftime(o.OrderDate, '%Y%m%d') AS INTEGER) AS date_key, o.OnlineOrderFlag, l.OrderQty,
       l.UnitPrice, l.LineTotal
FROM (SELECT DISTINCT * FROM order_detail) l
JOIN (SELECT DISTINCT * FROM ({CLEAN_ORDER_HEADER_SQL}) h) o ON l.SalesOrderID = o.SalesOrderID
"""

CUSTOMER_DIMENSION_LOAD_SQL = f"""
WITH p AS (SELECT DISTINCT BusinessEntityID, nullif({sql_strip("FirstName")}, '') AS FirstName,
                  nullif({sql_strip("LastName")}, '') AS LastName FROM person),
a AS (SELECT DISTINCT AddressID, City, StateProvinceID FROM address),
l AS (SELECT BusinessEntityID, min(AddressID) AS AddressID FROM entity_address
      WHERE AddressID IN (SELECT AddressID FROM address) GROUP BY 1)
SELECT c.CustomerID, c.PersonID, p.FirstName, p.LastName, l.AddressID, {sql_strip("a.City")} AS City,
       a.StateProvinceID, {sql_strip("t.Name")} AS Territory
FROM customer_account c
LEFT JOIN p ON c.PersonID = p.BusinessEntityID
LEFT JOIN l ON c.PersonID = l.BusinessEntityID
LEFT JOIN a ON l.AddressID = a.AddressID
LEFT JOIN state_province s ON a.StateProvinceID = s.StateProvinceID
LEFT JOIN sales_territory t ON s.TerritoryID = t.TerritoryID
"""

DATE_DIMENSION_LOAD_SQL = """
SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, d AS day, CAST(year(d) AS INTEGER) AS year,
       CAST(quarter(d) AS INTEGER) AS quarter, CAST(month(d) AS INTEGER) AS month,
       CAST(day(d) AS INTEGER) AS day_of_month, CAST(isodow(d) AS INTEGER) AS day_of_week,
       isodow(d) >= 6 AS is_weekend, CAST(date_trunc('month', d) AS DATE) AS month_start
FROM (SELECT CAST(unnest(generate_series(min(CAST(OrderDate AS DATE)), max(CAST(OrderDate AS DATE)),
                                         INTERVAL 1 DAY)) AS DATE) AS d
      FROM order_header WHERE OrderDate IS NOT NULL) x
"""


# ---------------------------------------------------------------------------
# Checks
# ---------------------------------------------------------------------------

def fail_on_conflicting_copies(df: DataFrame, key: str, what: str) -> None:
    """Raise when some ``key`` has rows that still differ (after the caller's cleaning)."""
    fail_on_several_rows(distinct_rows(df).groupBy(key).count(), key, "count", what)


def fail_on_several_rows(counted: DataFrame, key: str, count: str, what: str) -> None:
    """Raise when some ``key`` has a ``count`` of more than one differing row."""
    sample = [r[key] for r in counted.where(F.col(count) > 1).select(key).limit(5).collect()]
    if sample:
        raise ValueError(f"{what}: copies of {key} {sample} differ after cleaning")


# ---------------------------------------------------------------------------
# Staging
# ---------------------------------------------------------------------------

def staged_headers(header: DataFrame) -> DataFrame:
    """Cleaned headers with ``order_day``, the calendar day of OrderDate."""
    return header.withColumn("order_day", timestamp_to_date("OrderDate"))


def load_staging_headers(spark: SparkSession, header: DataFrame, path: str) -> DataFrame:
    """Replace the staging table with the cleaned headers, partitioned by order day
    (null days in their own partition), and return it read back."""
    write_partitioned(staged_headers(header), path, "order_day", ["SalesOrderID"], overwrite_all=True)
    return read_partitioned(spark, path, STAGED_HEADER)


# ---------------------------------------------------------------------------
# Daily incremental load
# ---------------------------------------------------------------------------

def scheduled_run_day(now: dt.datetime | None = None) -> dt.date:
    """The day a daily run loads: the day before the run's start (the schedule runs
    once a day after midnight, when the previous day is complete)."""
    now = now or dt.datetime.now()
    return (now - dt.timedelta(days=1)).date()


def daily_sales_rows(sales: DataFrame, first_day: dt.date, end_day: dt.date) -> DataFrame:
    """Sales with ``first_day 00:00 <= sale_date < end_day 00:00``, exact repeats once,
    status stripped, with ``sale_day``. The window bounds reach the Parquet scan."""
    lo = dt.datetime(first_day.year, first_day.month, first_day.day)
    hi = dt.datetime(end_day.year, end_day.month, end_day.day)
    window = sales.where(
        (F.col("sale_date") >= ntz_literal(lo)) & (F.col("sale_date") < ntz_literal(hi))
    )
    cleaned = distinct_rows(window.select(SALES_TRANSACTIONS.fieldNames())).withColumn(
        "status", strip_whitespace("status")
    )
    return cleaned.withColumn("sale_day", timestamp_to_date("sale_date"))


def ingest_sales_days(sales: DataFrame, target: str, first_day: dt.date, end_day: dt.date | None = None) -> None:
    """Load the days ``[first_day, end_day)`` (one day by default) into the
    day-partitioned ``target``, replacing those days' partitions and leaving the rest.

    A rerun replaces the same partitions with the same rows, and a run stopped midway
    commits nothing, so reruns and restarts leave no duplicates and no gaps. A stored day
    of which the source has no rows any more becomes empty.
    """
    end_day = end_day or first_day + dt.timedelta(days=1)
    spark, rows = sales.sparkSession, daily_sales_rows(sales, first_day, end_day)
    replace_partitions(rows, target, "sale_day")
    stored = read_partitioned(spark, target, DAILY_SALES).where(
        (F.col("sale_day") >= F.lit(first_day)) & (F.col("sale_day") < F.lit(end_day)))
    left_over = stored.select("sale_day").distinct().join(rows.select("sale_day").distinct(), "sale_day", "left_anti")
    for day in sorted(r.sale_day for r in left_over.collect()):
        spark.createDataFrame([], SALES_TRANSACTIONS).write.mode("overwrite").parquet(f"{target}/sale_day={day}")


# ---------------------------------------------------------------------------
# Keyed merges
# ---------------------------------------------------------------------------

def merge_latest_versions(target: BucketedTable, batch: DataFrame, key: str, version: str, note: str | None = None) -> None:
    """Merge a batch into a keyed target, keeping for each key the version with the
    greatest ``version``: new keys are inserted, newer versions replace stored ones,
    equal or older ones change nothing. Merging the same batch again changes nothing.
    Only the key buckets the batch touches are read and rewritten. A faulty batch merged with
    a ``note`` can be undone by ``target.undo(note)``."""
    if key != target.key:
        raise ValueError(f"{target.path} is keyed by {target.key}, not by {key}")
    merge_latest(target, batch, version, note)


def merge_replacing(target: BucketedTable, batch: DataFrame, key: str) -> None:
    """Merge a batch into a keyed target: stored rows of keys the batch holds are
    replaced, other stored rows stay, new keys are inserted. The batch must hold one
    row per key."""
    fail_on_conflicting_copies(batch, key, "merge batch")

    def combine(stored: DataFrame, rows: DataFrame) -> DataFrame:
        kept = stored.join(rows.select(key), key, "left_anti")
        return kept.unionByName(rows.select(stored.columns))

    target.merge(distinct_rows(batch), combine)


def cleaned_header_batch(header: DataFrame) -> DataFrame:
    """Header rows with SalesOrderNumber stripped, exact repeats once."""
    return distinct_rows(header.select(HEADER_COLUMNS).withColumn("SalesOrderNumber", strip_whitespace("SalesOrderNumber")))


# ---------------------------------------------------------------------------
# Star schema
# ---------------------------------------------------------------------------

def order_values(headers: DataFrame) -> DataFrame:
    """One row per order with the values that its lines take over, and ``order_rows``, the number
    of its rows. ``headers`` holds no repeats, so an order with several rows has differing ones."""
    taken = headers.select("SalesOrderID", "CustomerID", "TerritoryID", date_key("OrderDate").alias("date_key"), "OnlineOrderFlag")
    values = [F.first(c).alias(c) for c in taken.columns[1:]]
    return taken.groupBy("SalesOrderID").agg(*values, F.count(F.lit(1)).alias("order_rows"))


def lines_with_orders(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Distinct order lines with their ``order_values``, which are null for lines without an order.
    Lines are dealt out by their order once, for the comparison and the join."""
    return distinct_rows(lines, by="SalesOrderID").join(orders, "SalesOrderID", "left")


def sales_fact(lines: DataFrame, orphans: Observation) -> DataFrame:
    """The line-level fact rows of ``lines_with_orders``. Lines without an order, or with one whose
    rows differ, are left out; ``orphans`` counts them as ``lines`` while the rows are computed."""
    clear = F.coalesce(F.col("order_rows") == 1, F.lit(False))
    return lines.observe(orphans, F.count_if(~clear).alias("lines")).where(clear).select(SALES_FACT_COLUMNS)


def load_sales_fact(spark: SparkSession, header: DataFrame, lines: DataFrame, path: str) -> DataFrame:
    """Replace the fact table and report lines without an order instead of loading them. An order
    whose rows differ is an error, raised before the earlier table is touched. Headers that are
    dealt out by SalesOrderID are not moved again."""
    orphans = Observation("lines without an order")
    orders = order_values(header.dropDuplicates()).persist()
    try:
        fail_on_several_rows(orders, "SalesOrderID", "order_rows", "order headers")
        sales_fact(lines_with_orders(lines, orders), orphans).write.mode("overwrite").parquet(path)
    finally:
        orders.unpersist()
    missing = orphans.get["lines"]
    if missing:
        log.warning("sales fact: %d order lines have no order header and were not loaded", missing)
    return spark.read.parquet(path).select(SALES_FACT_COLUMNS)


def cleaned_people(person: DataFrame) -> DataFrame:
    """Persons with stripped names; a name that is then empty counts as missing."""
    names = [F.nullif(strip_whitespace(n), F.lit("")).alias(n) for n in ("FirstName", "LastName")]
    return person.select(F.col("BusinessEntityID").alias("PersonID"), *names)


def customer_dimension(accounts: DataFrame, person: DataFrame, links: DataFrame, address: DataFrame,
                       states: DataFrame, territories: DataFrame) -> DataFrame:
    """One row per customer account with cleaned name and one chosen address: the
    smallest linked AddressID that exists in the address table. A name that is empty once
    stripped counts as missing."""
    people = cleaned_people(person)
    fail_on_conflicting_copies(people, "PersonID", "persons")
    people = distinct_rows(people)
    places = address.groupBy("AddressID").agg(
        F.min(F.struct(strip_whitespace("City").alias("City"), F.col("StateProvinceID"))).alias("__a")
    ).select("AddressID", F.col("__a.City").alias("City"), F.col("__a.StateProvinceID").alias("StateProvinceID"))
    chosen = (
        links.join(places.select("AddressID"), "AddressID", "left_semi")
        .groupBy(F.col("BusinessEntityID").alias("PersonID")).agg(F.min("AddressID").alias("AddressID"))
    )
    state_territory = states.select("StateProvinceID", F.col("TerritoryID").alias("__tid"))
    names = territories.select(F.col("TerritoryID").alias("__tid"), strip_whitespace("Name").alias("Territory"))
    out = (
        accounts.select("CustomerID", "PersonID")
        .join(people, "PersonID", "left")
        .join(chosen, "PersonID", "left")
        .join(places, "AddressID", "left")
        .join(state_territory, "StateProvinceID", "left")
        .join(names, "__tid", "left")
    )
    return out.select(CUSTOMER_DIMENSION.fieldNames())


def date_dimension(header: DataFrame) -> DataFrame:
    """Every calendar day from the first to the last order day, with calendar
    attributes. The day list is generated from two numbers, the first and last day."""
    span = header.where(F.col("OrderDate").isNotNull()).agg(
        F.min(timestamp_to_date("OrderDate")).alias("lo"), F.max(timestamp_to_date("OrderDate")).alias("hi")
    )
    days = span.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("day")
    )
    iso_dow = ((F.dayofweek("day") + 5) % 7 + 1).cast("int")
    return days.select(
        date_key("day").alias("date_key"), "day", F.year("day").alias("year"), F.quarter("day").alias("quarter"),
        F.month("day").alias("month"), F.dayofmonth("day").alias("day_of_month"), iso_dow.alias("day_of_week"),
        (iso_dow >= 6).alias("is_weekend"), month_start("day").alias("month_start"),
    )


def replace_table(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Replace the table at ``path`` with ``df`` and return it read back."""
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select(df.columns)


# ---------------------------------------------------------------------------
# Runs over a folder of source tables
# ---------------------------------------------------------------------------

def run_staging_order_header_load(spark: SparkSession, folder: str) -> DataFrame:
    return load_staging_headers(
        spark, cleaned_order_header(spark, folder), zone_path(spark, "staging", "order_header", folder)
    )


def run_daily_incremental_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill every day of the sales history in one run, then rerun the latest day
    as the daily schedule would, and return the target table."""
    sales = read_table(spark, folder, "sales_transactions")
    target = zone_path(spark, "warehouse", "sales_daily", folder)
    lo, hi = sales.agg(F.min(timestamp_to_date("sale_date")), F.max(timestamp_to_date("sale_date"))).first()
    if lo is not None:
        ingest_sales_days(sales, target, lo, hi + dt.timedelta(days=1))
        ingest_sales_days(sales, target, hi)
    return read_partitioned(spark, target, DAILY_SALES)


def run_sales_transactions_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the whole sales table into the keyed target, then merge it again (which
    changes nothing), and return the target."""
    sales = read_table(spark, folder, "sales_transactions")
    target = BucketedTable(spark, zone_path(spark, "warehouse", "sales_latest", folder), SALES_TRANSACTIONS, "order_id")
    merge_latest_versions(target, sales, "order_id", "updated_at")
    merge_latest_versions(target, sales, "order_id", "updated_at")
    return target.read()


def run_order_header_upsert(spark: SparkSession, folder: str) -> DataFrame:
    batch = cleaned_header_batch(read_table(spark, folder, "order_header"))
    target = BucketedTable(spark, zone_path(spark, "warehouse", "order_header", folder), ORDER_HEADER, "SalesOrderID")
    merge_replacing(target, batch, "SalesOrderID")
    merge_replacing(target, batch, "SalesOrderID")
    return target.read()


def run_sales_fact_load(spark: SparkSession, folder: str) -> DataFrame:
    return load_sales_fact(
        spark, cleaned_order_header(spark, folder, by="SalesOrderID"), read_table(spark, folder, "order_detail"),
        zone_path(spark, "warehouse", "sales_fact", folder),
    )


def run_customer_dimension_load(spark: SparkSession, folder: str) -> DataFrame:
    names = ["customer_account", "person", "entity_address", "address", "state_province", "sales_territory"]
    dim = customer_dimension(*[read_table(spark, folder, n) for n in names])
    return replace_table(spark, dim, zone_path(spark, "warehouse", "customer_dimension", folder))


def run_date_dimension_load(spark: SparkSession, folder: str) -> DataFrame:
    dim = date_dimension(read_table(spark, folder, "order_header"))
    return replace_table(spark, dim, zone_path(spark, "warehouse", "date_dimension", folder))


def run_all_sales_fact_load(spark: SparkSession, folder: str) -> DataFrame:
    fact = all_sales_fact(distinct_orders(spark, folder), latest_sales(spark, folder), read_table(spark, folder, "buyer_account"))
    return replace_table(spark, fact, zone_path(spark, "warehouse", "all_sales_fact", folder))
