"""Analysis datasets: approximate aggregates for cheap dashboards at scale, a
repeatable stratified sample, and households found as connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.dates import timestamp_to_date
from orderloom.operators.cleaning import distinct_rows
from orderloom.operators.components import component_sizes, connected_components
from orderloom.operators.sketches import approx_distinct, approx_quantiles, heavy_hitters, sample_by_key
from orderloom.plans.dashboards import distinct_orders
from orderloom.plans.cleaned import cleaned_order_header
from orderloom.schemas import HEADER_COLUMNS
from orderloom.sources.tables import read_table

SAMPLE_SEED = 20240101

# Exact statements of the approximated quantities, for checking the estimates.
EXACT_DISTINCT_BUYERS_DAILY_SQL = """
SELECT CAST(sale_date AS DATE) AS day, count(*) AS rows, count(DISTINCT customer_id) AS buyers
FROM sales_transactions GROUP BY 1
"""

EXACT_PRODUCT_LINE_SHARES_SQL = """
SELECT ProductID, count(*) AS lines, count(*) / sum(count(*)) OVER () AS share
FROM (SELECT DISTINCT * FROM order_detail) d GROUP BY ProductID
"""


def approx_distinct_buyers_daily(sales: DataFrame) -> DataFrame:
    """Rows per sale day (exact) and distinct buyers per day (estimated, about 1%
    relative error)."""
    return sales.groupBy(timestamp_to_date("sale_date").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"), approx_distinct("customer_id").alias("approx_buyers")
    )


def approx_order_value_quantiles(orders: DataFrame) -> DataFrame:
    """Median, 90th and 99th percentile of order value per order territory."""
    valued = orders.where(F.col("TotalDue").isNotNull())
    out = valued.groupBy("TerritoryID").agg(
        F.count(F.lit(1)).alias("orders"), approx_quantiles("TotalDue", [0.5, 0.9, 0.99]).alias("q")
    )
    return out.select(
        "TerritoryID", "orders",
        *[F.col("q")[i].cast("decimal(19,4)").alias(name) for i, name in enumerate(["p50", "p90", "p99"])],
    )


def approx_top_products(lines: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Products on at least ``min_share`` of the distinct order lines.

    Rows with equal SalesOrderDetailID are copies, so distinct lines are counted as
    distinct line ids per product; the counts reported are exact.
    """
    hits = heavy_hitters(lines, "ProductID", "SalesOrderDetailID", min_share)
    return hits.select("ProductID", F.col("lines").alias("approx_lines"))


def stratified_order_sample(orders: DataFrame, fraction: float = 0.01, seed: int = SAMPLE_SEED) -> DataFrame:
    """Each distinct order taken independently with probability ``fraction``, in
    every territory alike; the same seed and input give the same orders.

    The draw is a hash of the order id, so it is made before any shuffle and only the
    sampled orders move; one cleaned row is kept per sampled order.
    """
    picked = sample_by_key(orders, "SalesOrderID", fraction, seed)
    others = [c for c in HEADER_COLUMNS if c != "SalesOrderID"]
    one = picked.groupBy("SalesOrderID").agg(F.min(F.struct(*others)).alias("__row"))
    return one.select("SalesOrderID", *[F.col("__row")[c].alias(c) for c in others])


def shared_address_households(person: DataFrame, links: DataFrame) -> DataFrame:
    """Persons grouped into households: persons connected by any chain of shared
    addresses. household_id is the smallest person id of the household."""
    labels = connected_components(
        person.select("BusinessEntityID"), links.select("BusinessEntityID", "AddressID"),
        node="BusinessEntityID", via="AddressID",
    )
    sized = component_sizes(labels, "BusinessEntityID")
    return sized.select(
        "BusinessEntityID", F.col("component").alias("household_id"), F.col("component_size").alias("household_size")
    )


# ---------------------------------------------------------------------------
# Runs over a folder of source tables
# ---------------------------------------------------------------------------

def run_approx_distinct_buyers_daily(spark: SparkSession, folder: str) -> DataFrame:
    return approx_distinct_buyers_daily(read_table(spark, folder, "sales_transactions"))


def run_approx_order_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return approx_order_value_quantiles(distinct_orders(spark, folder))


def run_approx_top_products(spark: SparkSession, folder: str) -> DataFrame:
    return approx_top_products(read_table(spark, folder, "order_detail"))


def run_stratified_order_sample(spark: SparkSession, folder: str) -> DataFrame:
    return stratified_order_sample(distinct_rows(cleaned_order_header(spark, folder)))


def run_shared_address_households(spark: SparkSession, folder: str) -> DataFrame:
    return shared_address_households(read_table(spark, folder, "person"), read_table(spark, folder, "entity_address"))
