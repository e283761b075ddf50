"""Extracts from the operational sales systems.

Each extract takes DataFrames rather than connections, so the same logic runs over
Parquet, CSV or JDBC sources; filters and column choices reach the source scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.operators.filters import date_range_filter, id_list_filter, status_date_filter
from orderloom.operators.joins import inner_join, sql_left_join
from orderloom.schemas import DETAIL_COLUMNS, HEADER_COLUMNS, PROFILE_COLUMNS, SALE_COLUMNS
from orderloom.sources.tables import read_table

# Reference SQL over the source tables, stating what each extract returns.
ORDER_HEADER_EXTRACT_SQL = """
SELECT SalesOrderID, OrderDate, DueDate, ShipDate, Status, OnlineOrderFlag,
       SalesOrderNumber, CustomerID, TerritoryID, TotalDue
FROM order_header
WHERE OrderDate >= TIMESTAMP '2024-01-01 00:00:00' AND OrderDate <= TIMESTAMP '2024-06-30 00:00:00'
ORDER BY OrderDate DESC NULLS LAST
"""

ORDER_DETAIL_EXTRACT_SQL = """
SELECT SalesOrderID, SalesOrderDetailID, ProductID, OrderQty, UnitPrice, LineTotal
FROM order_detail
WHERE SalesOrderID IN (
    SELECT SalesOrderID FROM order_header
    WHERE OrderDate >= TIMESTAMP '2024-06-01 00:00:00' AND OrderDate < TIMESTAMP '2024-07-01 00:00:00'
    UNION SELECT 0)
"""

NEWEST_ORDERS_PREVIEW_SQL = """
SELECT CAST(row_number() OVER (ORDER BY OrderDate DESC NULLS LAST, SalesOrderID, SalesOrderNumber) AS INTEGER) AS rank,
       SalesOrderID, OrderDate, DueDate, ShipDate, Status, OnlineOrderFlag, SalesOrderNumber, CustomerID,
       TerritoryID, TotalDue
FROM order_header
ORDER BY rank LIMIT 5
"""


def newest_first(column: str, tiebreak: list[str] | None = None) -> list:
    return [F.desc_nulls_last(column)] + [F.asc_nulls_last(c) for c in (tiebreak or [])]


def sort_newest_first(df: DataFrame, column: str = "OrderDate", tiebreak: list[str] | None = None) -> DataFrame:
    """Order rows by ``column`` newest first, nulls last; ``tiebreak`` columns make the
    order of equal dates repeatable and spread a crowded date over several range
    partitions of the sort."""
    return df.orderBy(*newest_first(column, tiebreak))


def order_header_extract(header: DataFrame, start=None, end=None, ordered: bool = True) -> DataFrame:
    """The ten header columns of orders with ``start <= OrderDate <= end`` (each bound
    optional and inclusive; a date-only bound means its midnight), newest first."""
    rows = date_range_filter(header.select(HEADER_COLUMNS), "OrderDate", start, end)
    return sort_newest_first(rows, "OrderDate", ["SalesOrderID"]) if ordered else rows


def order_detail_extract(detail: DataFrame, order_ids=None) -> DataFrame:
    """The six line columns, optionally only for lines of the listed orders (a Python
    list or a one-column DataFrame of ids; absent or empty means every line)."""
    return id_list_filter(detail.select(DETAIL_COLUMNS), "SalesOrderID", order_ids)


def customer_extract(
    customer_account: DataFrame,
    person: DataFrame,
    entity_address: DataFrame,
    address: DataFrame,
    state_province: DataFrame,
    sales_territory: DataFrame,
) -> DataFrame:
    """Customer profiles: one row per customer, matching person and address link.

    Customers without a matching person are dropped (inner join); the address link,
    address, state and territory are optional (left joins). Equality is plain, so null
    keys never match. The territory is that of the address's state, not the
    customer's or the order's. Repeated input rows multiply output rows.
    """
    c = customer_account.select("CustomerID", "PersonID")
    p = person.select(F.col("BusinessEntityID").alias("PersonID"), "FirstName", "LastName")
    link = entity_address.select(F.col("BusinessEntityID").alias("PersonID"), "AddressID")
    a = address.select("AddressID", "City", "StateProvinceID")
    s = state_province.select("StateProvinceID", F.col("TerritoryID").alias("StateTerritoryID"))
    t = sales_territory.select(F.col("TerritoryID").alias("StateTerritoryID"), F.col("Name").alias("Territory"))

    profiles = inner_join(c, p, "PersonID")
    profiles = sql_left_join(profiles, link, "PersonID")
    profiles = sql_left_join(profiles, a, "AddressID")
    profiles = sql_left_join(profiles, s, "StateProvinceID")
    profiles = sql_left_join(profiles, t, "StateTerritoryID")
    return profiles.select(PROFILE_COLUMNS)


def sales_since_extract(sales: DataFrame, start) -> DataFrame:
    """Second-source sales with ``sale_date >= start``; all versions and repeats kept.
    The start date is required."""
    if start is None or (isinstance(start, str) and not start.strip()):
        raise ValueError("sales_since_extract needs a start date")
    return date_range_filter(sales.select(SALE_COLUMNS), "sale_date", start, None)


def completed_sales_extract(
    sales: DataFrame,
    buyers: DataFrame,
    since="2024-01-01",
    status: str = "completed",
) -> DataFrame:
    """Sales with status exactly ``status`` on or after ``since``, with the buyer's
    name and region; sales without a buyer are dropped."""
    s = status_date_filter(sales, "status", "sale_date", status, since).select(
        "order_id", "customer_id", "sale_date", "amount"
    )
    b = buyers.select("customer_id", "customer_name", "region")
    return inner_join(s, b, "customer_id").select("order_id", "sale_date", "amount", "customer_name", "region")


def preview_top_k(df: DataFrame, order: list, n: int = 5) -> DataFrame:
    """The first ``n`` rows in ``order`` with their rank 1..n. Planned as a top-k
    (each task keeps its best n, the final step merges them), never a full sort."""
    top = df.orderBy(*order).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(_rank_window(order)).cast("int"))
    return ranked.select(["rank"] + df.columns)


def _rank_window(order: list):
    from pyspark.sql import Window

    return Window.orderBy(*order)


# ---------------------------------------------------------------------------
# Runs over a folder of source tables
# ---------------------------------------------------------------------------

def load_customer_extract(spark: SparkSession, folder: str) -> DataFrame:
    names = ["customer_account", "person", "entity_address", "address", "state_province", "sales_territory"]
    return customer_extract(*[read_table(spark, folder, n) for n in names])


def run_order_header_extract(spark: SparkSession, folder: str, start="2024-01-01", end="2024-06-30") -> DataFrame:
    """Order headers dated 2024-01-01 00:00 to 2024-06-30 00:00, newest first."""
    return order_header_extract(read_table(spark, folder, "order_header"), start, end)


def june_2024_order_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct ids of orders dated on a day of June 2024, plus the id 0 (which has no
    lines): the id list used to exercise the detail extract."""
    header = read_table(spark, folder, "order_header")
    june = header.where(
        (F.col("OrderDate") >= F.lit("2024-06-01").cast("timestamp_ntz"))
        & (F.col("OrderDate") < F.lit("2024-07-01").cast("timestamp_ntz"))
    ).select("SalesOrderID")
    return june.union(spark.range(1).select(F.lit(0).cast("bigint").alias("SalesOrderID"))).distinct()


def run_order_detail_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of the orders dated in June 2024 (ids taken from the header table)."""
    return order_detail_extract(read_table(spark, folder, "order_detail"), june_2024_order_ids(spark, folder))


def run_customer_extract(spark: SparkSession, folder: str) -> DataFrame:
    return load_customer_extract(spark, folder)


def run_sales_since_extract(spark: SparkSession, folder: str, start="2024-01-01") -> DataFrame:
    return sales_since_extract(read_table(spark, folder, "sales_transactions"), start)


def run_completed_sales_extract(spark: SparkSession, folder: str) -> DataFrame:
    return completed_sales_extract(
        read_table(spark, folder, "sales_transactions"), read_table(spark, folder, "buyers")
    )


def run_newest_orders_preview(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """The five newest raw header rows (repeats may fill several ranks), ties broken by
    SalesOrderID and then SalesOrderNumber by code point."""
    header = read_table(spark, folder, "order_header").select(HEADER_COLUMNS)
    order = [F.desc_nulls_last("OrderDate"), F.asc_nulls_last("SalesOrderID"),
             F.asc_nulls_last(F.col("SalesOrderNumber").cast("binary"))]
    return preview_top_k(header, order, n)
