"""Reports that read history or both sales systems together: the backlog of open orders,
months restated after they closed, and revenue per customer across systems."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderloom.functions.dates import date_key, month_start, timestamp_to_date
from orderloom.functions.text import sql_strip, strip_whitespace
from orderloom.plans.cleaned import CLEAN_ORDER_HEADER_SQL
from orderloom.plans.dashboards import distinct_orders, latest_sales
from orderloom.sources.tables import read_table

SHIPPED = 5
WAITING = [1, 2, 3]  # in process, approved, backordered
COMPLETED = "completed"
ALL_SALES_COLUMNS = ["source", "sale_id", "CustomerID", "sold_at", "date_key", "amount", "status"]

_ORDERS_SQL = f"SELECT DISTINCT * FROM ({CLEAN_ORDER_HEADER_SQL}) ch"
_VERSIONS_SQL = "SELECT DISTINCT * FROM sales_transactions"
_LATEST_SALES_SQL = f"""
SELECT * FROM ({_VERSIONS_SQL}) v QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
"""

ORDER_BACKLOG_DAILY_SQL = f"""
WITH o AS (SELECT *, CAST(OrderDate AS DATE) AS placed, CAST(ShipDate AS DATE) AS shipped
           FROM ({_ORDERS_SQL}) x WHERE OrderDate IS NOT NULL),
d AS (SELECT CAST(unnest(generate_series(min(placed), max(placed), INTERVAL 1 DAY)) AS DATE) AS day FROM o)
SELECT day, count(SalesOrderID) AS open_orders, CAST(coalesce(sum(TotalDue), 0) AS DECIMAL(29,4)) AS open_amount
FROM d LEFT JOIN o ON placed <= day AND (Status IN (1, 2, 3) OR Status = 5 AND day < shipped)
GROUP BY day
"""

MONTHLY_SALES_RESTATEMENT_SQL = f"""
WITH v AS ({_VERSIONS_SQL}),
m AS (SELECT DISTINCT CAST(date_trunc('month', sale_date) AS DATE) AS month FROM v WHERE sale_date IS NOT NULL),
known AS (SELECT m.month, v.*, row_number() OVER (PARTITION BY m.month, order_id ORDER BY updated_at DESC) AS rn
          FROM m JOIN v ON updated_at < m.month + INTERVAL 1 MONTH),
closed AS (SELECT month, count(*) AS n, sum(amount) AS amount FROM known
           WHERE rn = 1 AND status = 'completed' AND date_trunc('month', sale_date) = month GROUP BY 1),
latest AS (SELECT CAST(date_trunc('month', sale_date) AS DATE) AS month, count(*) AS n, sum(amount) AS amount
           FROM ({_LATEST_SALES_SQL}) l WHERE status = 'completed' GROUP BY 1)
SELECT m.month, coalesce(c.n, 0) AS sales_at_close, CAST(c.amount AS DECIMAL(29,4)) AS amount_at_close,
       coalesce(l.n, 0) AS sales_now, CAST(l.amount AS DECIMAL(29,4)) AS amount_now
FROM m LEFT JOIN closed c ON m.month = c.month LEFT JOIN latest l ON m.month = l.month
"""

CUSTOMER_REVENUE_BOTH_SOURCES_SQL = f"""
WITH o AS (SELECT CustomerID, count(DISTINCT SalesOrderID) AS orders, sum(TotalDue) AS revenue FROM ({_ORDERS_SQL}) x GROUP BY 1),
s AS (SELECT b.CustomerID, count(*) AS sales, sum(amount) AS amount
      FROM ({_LATEST_SALES_SQL}) l LEFT JOIN buyer_account b USING (customer_id) WHERE status = 'completed' GROUP BY 1)
SELECT coalesce(o.CustomerID, s.CustomerID) AS CustomerID, coalesce(orders, 0) AS orders,
       CAST(revenue AS DECIMAL(29,4)) AS order_revenue, coalesce(sales, 0) AS sales, CAST(amount AS DECIMAL(29,4)) AS sales_amount
FROM o FULL JOIN s ON o.CustomerID IS NOT DISTINCT FROM s.CustomerID
"""

ALL_SALES_FACT_LOAD_SQL = f"""
SELECT 'orders' AS source, SalesOrderID AS sale_id, CustomerID, OrderDate AS sold_at,
       CAST(strftime(OrderDate, '%Y%m%d') AS INTEGER) AS date_key, TotalDue AS amount, CAST(Status AS VARCHAR) AS status
FROM ({_ORDERS_SQL}) x
UNION ALL
SELECT 'sales', order_id, b.CustomerID, sale_date, CAST(strftime(sale_date, '%Y%m%d') AS INTEGER), amount, {sql_strip("status")}
FROM ({_LATEST_SALES_SQL}) l LEFT JOIN buyer_account b USING (customer_id)
"""


def order_backlog_daily(orders: DataFrame) -> DataFrame:
    """Orders placed but not yet shipped, and their value, on each day from the first to the
    last order day.

    An order adds to the day it is placed and subtracts from the day it ships; running
    sums over the days give the backlog. So no order is expanded into the days it is open, and
    only one row a day reaches the sum. A shipped order without a later ship day was never
    open, and neither was a rejected, cancelled or unknown one."""
    placed, shipped = timestamp_to_date("OrderDate"), timestamp_to_date("ShipDate")
    leaves = (F.col("Status") == SHIPPED) & (shipped > placed)
    opens = F.coalesce(leaves | F.col("Status").isin(WAITING), F.lit(False))
    value = F.coalesce("TotalDue", F.lit(0)).cast("decimal(19,4)")

    def event(day, sign, is_order_day):
        return F.struct(day.alias("day"), sign.alias("orders"), (value * sign).cast("decimal(19,4)").alias("amount"),
                        F.lit(is_order_day).alias("is_order_day"))

    events = F.array(event(placed, opens.cast("int"), True),
                     event(F.when(F.coalesce(leaves, F.lit(False)), shipped), F.lit(-1), False))
    changes = orders.where(F.col("OrderDate").isNotNull()).select(F.inline(events)).where(F.col("day").isNotNull()).groupBy("day").agg(
        F.sum("orders").alias("orders"), F.sum("amount").alias("amount"), F.bool_or("is_order_day").alias("is_order_day"))
    span = changes.where("is_order_day").agg(F.min("day").alias("first"), F.max("day").alias("last"))
    days = span.where(F.col("first").isNotNull()).select(F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 DAY"))).alias("day"))
    until = Window.orderBy("day")
    return days.join(changes, "day", "left").select(
        "day", F.coalesce(F.sum("orders").over(until), F.lit(0)).alias("open_orders"),
        F.coalesce(F.sum("amount").over(until), F.lit(0)).cast("decimal(29,4)").alias("open_amount"))


def monthly_sales_restatement(sales: DataFrame) -> DataFrame:
    """Completed sales per month of sale, as known when the month closed and as known now.

    A version of a sale is valid from its ``updated_at`` until that of the next one. It was known
    at a month's close if it was valid then, and is known now if no other follows. As a
    version counts only for the month of its own sale date, one comparison with that
    month's close decides it, and a sale whose date moves counts for each month while it was there."""
    following = F.lead("updated_at").over(Window.partitionBy("order_id").orderBy("updated_at"))
    # Of equal copies of a version, the last one stands for all.
    versions = sales.withColumn("until", following).where(F.col("until").isNull() | (F.col("until") != F.col("updated_at")))
    close = F.add_months(month_start("sale_date"), 1).cast("timestamp_ntz")
    done = F.col("status") == COMPLETED
    at_close = done & (F.col("updated_at") < close) & (F.col("until").isNull() | (F.col("until") >= close))
    now = done & F.col("until").isNull()

    def amount(condition):
        return F.sum(F.when(condition, F.col("amount"))).cast("decimal(29,4)")

    return versions.where(F.col("sale_date").isNotNull()).groupBy(month_start("sale_date").alias("month")).agg(
        F.count_if(at_close).alias("sales_at_close"), amount(at_close).alias("amount_at_close"),
        F.count_if(now).alias("sales_now"), amount(now).alias("amount_now"))


def linked_sales(latest: DataFrame, links: DataFrame) -> DataFrame:
    """Second-source sales with the ``CustomerID`` their buyer is linked to, null without one."""
    return latest.join(links.select("customer_id", F.col("CustomerID").alias("linked")), "customer_id", "left")


def customer_revenue_both_sources(orders: DataFrame, latest: DataFrame, links: DataFrame) -> DataFrame:
    """Order revenue beside completed second-source sales for every customer of either system;
    sales without a linked customer share the row with a null CustomerID, so each system's
    rows add up to its total."""
    bought = orders.groupBy("CustomerID", "SalesOrderID").agg(F.sum("TotalDue").alias("due")).groupBy("CustomerID").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("due").alias("order_revenue"))
    # Sales are summed by buyer first: one with a large share of them is one row in the join.
    by_buyer = latest.where(F.col("status") == COMPLETED).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("sales"), F.sum("amount").alias("sales_amount"))
    sold = linked_sales(by_buyer, links).select(F.col("linked").alias("CustomerID"), "sales", "sales_amount")
    both = bought.unionByName(sold, allowMissingColumns=True).groupBy("CustomerID").agg(
        *[F.sum(c).alias(c) for c in ("orders", "order_revenue", "sales", "sales_amount")])
    return both.select("CustomerID", F.coalesce("orders", F.lit(0)).alias("orders"), F.col("order_revenue").cast("decimal(29,4)"),
                       F.coalesce("sales", F.lit(0)).alias("sales"), F.col("sales_amount").cast("decimal(29,4)"))


def all_sales_fact(orders: DataFrame, latest: DataFrame, links: DataFrame) -> DataFrame:
    """Sales of both systems with common columns: one row per order, and one per
    second-source sale in its latest version."""
    own = orders.select(F.lit("orders").alias("source"), F.col("SalesOrderID").alias("sale_id"), "CustomerID",
                        F.col("OrderDate").alias("sold_at"), F.col("TotalDue").alias("amount"), F.col("Status").cast("string").alias("status"))
    other = linked_sales(latest, links).select(
        F.lit("sales").alias("source"), F.col("order_id").alias("sale_id"), F.col("linked").alias("CustomerID"),
        F.col("sale_date").alias("sold_at"), "amount", strip_whitespace("status").alias("status"))
    return own.unionByName(other).withColumn("date_key", date_key("sold_at")).select(ALL_SALES_COLUMNS)


# ---------------------------------------------------------------------------
# Runs over a folder of source tables
# ---------------------------------------------------------------------------

def run_order_backlog_daily(spark: SparkSession, folder: str) -> DataFrame:
    return order_backlog_daily(distinct_orders(spark, folder))


def run_monthly_sales_restatement(spark: SparkSession, folder: str) -> DataFrame:
    return monthly_sales_restatement(read_table(spark, folder, "sales_transactions"))


def run_customer_revenue_both_sources(spark: SparkSession, folder: str) -> DataFrame:
    return customer_revenue_both_sources(distinct_orders(spark, folder), latest_sales(spark, folder), read_table(spark, folder, "buyer_account"))
