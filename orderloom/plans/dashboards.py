"""Dashboard datasets: rollups computed before any join fan-out.

Order-level measures are taken from the cleaned headers with rows equal after
cleaning counted once, so repeated copies never double a total. Counts of distinct
orders are computed in two steps (first per order, then per group), which keeps the
first shuffle keyed by order id: a group holding a large share of the orders is spread
over many tasks rather than landing in one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderloom.functions.dates import date_from_parts, days_between, month_start, timestamp_to_date
from orderloom.functions.text import sql_strip, strip_whitespace
from orderloom.operators.cleaning import distinct_rows
from orderloom.operators.sequences import lower_median, previous_event, value_runs
from orderloom.operators.versions import latest_version
from orderloom.plans.cleaned import (
    CLEAN_ORDER_DETAIL_SQL,
    CLEAN_ORDER_HEADER_SQL,
    cleaned_order_detail,
    cleaned_order_header,
)
from orderloom.plans.extracts import completed_sales_extract
from orderloom.sources.tables import read_table

# ---------------------------------------------------------------------------
# Reference SQL
# ---------------------------------------------------------------------------

_ORDERS_SQL = f"SELECT DISTINCT * FROM ({CLEAN_ORDER_HEADER_SQL}) ch"

_LATEST_SALES_SQL = """
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) AS rn FROM sales_transactions
) t WHERE rn = 1
"""

CAMPAIGN_SALES_ROLLUP_SQL = f"""
SELECT campaign_id, count(*) AS sales, sum(amount) AS amount, count(DISTINCT customer_id) AS buyers
FROM ({_LATEST_SALES_SQL}) s WHERE status = 'completed' GROUP BY campaign_id
"""

ONLINE_SHARE_MONTHLY_SQL = f"""
SELECT CAST(date_trunc('month', OrderDate) AS DATE) AS month, count(DISTINCT SalesOrderID) AS orders,
       count(DISTINCT CASE WHEN OnlineOrderFlag THEN SalesOrderID END) AS online_orders,
       CAST(count(DISTINCT CASE WHEN OnlineOrderFlag THEN SalesOrderID END) AS DOUBLE)
         / count(DISTINCT SalesOrderID) AS online_share
FROM ({_ORDERS_SQL}) o WHERE OrderDate IS NOT NULL GROUP BY 1
"""

ORDER_STATUS_BREAKDOWN_SQL = f"""
SELECT Status, count(DISTINCT SalesOrderID) AS orders, sum(TotalDue) AS total_due,
       count(DISTINCT CASE WHEN OrderDate IS NULL THEN SalesOrderID END) AS undated
FROM ({_ORDERS_SQL}) o GROUP BY Status
"""

BUYER_SALES_SUMMARY_SQL = f"""
SELECT s.customer_id, {sql_strip("b.customer_name")} AS customer_name, {sql_strip("b.region")} AS region,
       count(*) AS sales, count(*) FILTER (WHERE s.status = 'completed') AS completed,
       sum(s.amount) FILTER (WHERE s.status = 'completed') AS completed_amount, max(s.sale_date) AS last_sale
FROM ({_LATEST_SALES_SQL}) s LEFT JOIN buyers b ON s.customer_id = b.customer_id
GROUP BY s.customer_id, b.customer_name, b.region
"""

DAILY_WEATHER_SALES_SQL = f"""
WITH o AS (
  SELECT CAST(OrderDate AS DATE) AS day, count(DISTINCT SalesOrderID) AS orders, sum(TotalDue) AS revenue
  FROM ({_ORDERS_SQL}) x WHERE OrderDate IS NOT NULL GROUP BY 1),
w AS (
  SELECT d AS valid_day, count(DISTINCT StationID) AS stations,
         CAST(avg(CAST(DryBulbCelsius AS DECIMAL(20,10))) AS DOUBLE) AS mean_dry_bulb,
         avg(RelativeHumidity) AS mean_humidity
  FROM (SELECT DISTINCT *, try(make_date(Year, Month, Day)) AS d FROM weather_daily) y
  WHERE d IS NOT NULL GROUP BY 1)
SELECT o.day, o.orders, o.revenue, coalesce(w.stations, 0) AS stations, w.mean_dry_bulb, w.mean_humidity
FROM o LEFT JOIN w ON o.day = w.valid_day
"""

SALES_BY_TEMPERATURE_BAND_SQL = f"""
SELECT CAST(floor(mean_dry_bulb / 5) * 5 AS INTEGER) AS band, count(*) AS days, sum(orders) AS orders,
       sum(revenue) AS revenue, CAST(sum(revenue) AS DOUBLE) / count(*) AS revenue_per_day
FROM ({DAILY_WEATHER_SALES_SQL}) d WHERE mean_dry_bulb IS NOT NULL GROUP BY 1
"""

DAILY_REVENUE_ROLLUP_SQL = f"""
WITH o AS ({_ORDERS_SQL}),
per_day AS (SELECT CAST(OrderDate AS DATE) AS day, count(DISTINCT SalesOrderID) AS orders, sum(TotalDue) AS revenue
            FROM o GROUP BY 1),
day_ids AS (SELECT DISTINCT CAST(OrderDate AS DATE) AS day, SalesOrderID FROM o),
l AS ({CLEAN_ORDER_DETAIL_SQL}),
per_day_lines AS (SELECT di.day, count(*) AS lines, sum(l.OrderQty) AS units
                  FROM day_ids di JOIN l ON di.SalesOrderID = l.SalesOrderID GROUP BY di.day)
SELECT p.day, p.orders, p.revenue, coalesce(q.lines, 0) AS lines, coalesce(q.units, 0) AS units
FROM per_day p LEFT JOIN per_day_lines q ON p.day IS NOT DISTINCT FROM q.day
"""

TERRITORY_MONTHLY_REVENUE_SQL = f"""
SELECT CAST(date_trunc('month', o.OrderDate) AS DATE) AS month, o.TerritoryID, {sql_strip("t.Name")} AS territory,
       count(DISTINCT o.SalesOrderID) AS orders, sum(o.TotalDue) AS revenue
FROM ({_ORDERS_SQL}) o LEFT JOIN sales_territory t ON o.TerritoryID = t.TerritoryID
WHERE o.OrderDate IS NOT NULL GROUP BY 1, 2, 3
"""

CUSTOMER_ORDER_SUMMARY_SQL = f"""
SELECT CustomerID, count(DISTINCT SalesOrderID) AS orders,
       count(DISTINCT CASE WHEN OnlineOrderFlag THEN SalesOrderID END) AS online_orders,
       min(OrderDate) AS first_order, max(OrderDate) AS last_order, sum(TotalDue) AS total_due
FROM ({_ORDERS_SQL}) o GROUP BY CustomerID
"""

PRODUCT_SALES_SUMMARY_SQL = f"""
SELECT ProductID, count(*) AS lines, count(DISTINCT SalesOrderID) AS orders, sum(OrderQty) AS units,
       sum(LineTotal) AS revenue, avg(CAST(UnitPrice AS DOUBLE)) AS mean_unit_price
FROM ({CLEAN_ORDER_DETAIL_SQL}) l GROUP BY ProductID
"""

TOP_PRODUCTS_BY_REVENUE_SQL = f"""
WITH l AS (SELECT * FROM ({CLEAN_ORDER_DETAIL_SQL}) d
           WHERE SalesOrderID IN (SELECT SalesOrderID FROM order_header)),
p AS (SELECT ProductID, sum(LineTotal) AS revenue FROM l GROUP BY ProductID)
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, ProductID) AS INTEGER) AS rank, ProductID, revenue,
       CAST(revenue AS DOUBLE) / (SELECT CAST(sum(LineTotal) AS DOUBLE) FROM l) AS share
FROM p ORDER BY rank LIMIT 10
"""

SHIP_DELAY_STATS_SQL = f"""
SELECT CAST(date_trunc('month', OrderDate) AS DATE) AS month, count(*) AS shipped,
       count(*) FILTER (WHERE ShipDate > DueDate) AS late,
       CAST(sum(epoch_us(ShipDate) - epoch_us(OrderDate)) AS DOUBLE) / count(*) / 86400000000.0 AS mean_days_to_ship
FROM ({_ORDERS_SQL}) o
WHERE Status = 5 AND OrderDate IS NOT NULL AND ShipDate IS NOT NULL GROUP BY 1
"""


TERRITORY_QUARTERLY_GROWTH_SQL = f"""
WITH q AS (
  SELECT CAST(date_trunc('quarter', OrderDate) AS DATE) AS quarter, TerritoryID,
         count(DISTINCT SalesOrderID) AS orders, sum(TotalDue) AS revenue
  FROM ({_ORDERS_SQL}) o WHERE OrderDate IS NOT NULL GROUP BY 1, 2)
SELECT c.quarter, c.TerritoryID, c.orders, c.revenue, p.orders AS prior_orders, p.revenue AS prior_revenue,
       CASE WHEN p.revenue IS NULL OR p.revenue = 0 OR c.revenue IS NULL THEN NULL
            ELSE (CAST(c.revenue AS DOUBLE) - CAST(p.revenue AS DOUBLE)) / CAST(p.revenue AS DOUBLE) END
         AS revenue_growth
FROM q c LEFT JOIN q p
  ON p.quarter = CAST(c.quarter - INTERVAL 3 MONTH AS DATE) AND p.TerritoryID IS NOT DISTINCT FROM c.TerritoryID
"""

CUSTOMER_COHORT_RETENTION_SQL = f"""
WITH a AS (SELECT DISTINCT CustomerID, CAST(date_trunc('month', OrderDate) AS DATE) AS month
           FROM ({_ORDERS_SQL}) o WHERE OrderDate IS NOT NULL),
f AS (SELECT CustomerID, min(month) AS cohort FROM a GROUP BY 1),
s AS (SELECT cohort, count(*) AS cohort_size FROM f GROUP BY 1)
SELECT f.cohort, CAST(datediff('month', f.cohort, a.month) AS INTEGER) AS months_since,
       s.cohort_size, count(*) AS active_customers, CAST(count(*) AS DOUBLE) / s.cohort_size AS retention
FROM a JOIN f ON a.CustomerID = f.CustomerID JOIN s ON f.cohort = s.cohort
GROUP BY 1, 2, 3
"""


_LINE_SEQUENCE = "OrderDate, SalesOrderID, SalesOrderDetailID NULLS FIRST, UnitPrice"

# Reference SQL: runs of one unit price per product, lines in order of the order's
# earliest date, then order id, line id (null first) and price.
PRODUCT_PRICE_PERIODS_SQL = f"""
WITH d AS (
  SELECT SalesOrderID, min(OrderDate) AS OrderDate FROM ({CLEAN_ORDER_HEADER_SQL}) h
  WHERE OrderDate IS NOT NULL GROUP BY SalesOrderID
), l AS (
  SELECT c.SalesOrderID, c.SalesOrderDetailID, c.ProductID, c.OrderQty, c.UnitPrice, c.LineTotal, d.OrderDate
  FROM ({CLEAN_ORDER_DETAIL_SQL}) c JOIN d ON c.SalesOrderID = d.SalesOrderID
  WHERE c.ProductID IS NOT NULL AND c.UnitPrice IS NOT NULL
), s AS (
  SELECT *, lag(UnitPrice) OVER (PARTITION BY ProductID ORDER BY {_LINE_SEQUENCE}) AS prev FROM l
), f AS (
  SELECT *, CASE WHEN prev IS NULL OR prev <> UnitPrice THEN 1 ELSE 0 END AS starts FROM s
), r AS (
  SELECT *, sum(starts) OVER (PARTITION BY ProductID ORDER BY {_LINE_SEQUENCE} ROWS UNBOUNDED PRECEDING) AS period
  FROM f
)
SELECT ProductID, min(UnitPrice) AS UnitPrice, max(CASE WHEN starts = 1 THEN prev END) AS previous_price,
       min(OrderDate) AS first_order_date, max(CASE WHEN starts = 1 THEN SalesOrderID END) AS first_order_id,
       max(OrderDate) AS last_order_date, count(*) AS lines, sum(OrderQty) AS units, sum(LineTotal) AS revenue
FROM r GROUP BY ProductID, period
"""

# Reference SQL: consecutive distinct statuses (stripped, lower case; null is a status
# of its own) of each sale's versions in updated_at order.
SALE_STATUS_TRANSITIONS_SQL = f"""
WITH v AS (
  SELECT DISTINCT order_id, updated_at, lower({sql_strip("status")}) AS s FROM sales_transactions
  WHERE order_id IS NOT NULL AND updated_at IS NOT NULL
), p AS (
  SELECT order_id, s, lag(s) OVER w AS prev, lag(1) OVER w AS has_prev
  FROM v WINDOW w AS (PARTITION BY order_id ORDER BY updated_at, s NULLS FIRST)
)
SELECT prev AS from_status, s AS to_status, count(*) AS transitions, count(DISTINCT order_id) AS sales
FROM p WHERE has_prev = 1 AND prev IS DISTINCT FROM s GROUP BY 1, 2
"""

REPEAT_PURCHASE_INTERVAL_SQL = f"""
WITH o AS (SELECT DISTINCT CustomerID, SalesOrderID, OrderDate FROM ({_ORDERS_SQL}) x WHERE OrderDate IS NOT NULL),
g AS (SELECT CustomerID, OrderDate,
             lag(OrderDate) OVER (PARTITION BY CustomerID ORDER BY OrderDate, SalesOrderID) AS prev FROM o)
SELECT CustomerID, count(*) AS orders, count(prev) AS repeat_orders,
       CAST(sum(epoch_us(OrderDate) - epoch_us(prev)) AS DOUBLE) / count(prev) / 86400000000.0 AS mean_gap_days,
       quantile_disc((epoch_us(OrderDate) - epoch_us(prev)) / 86400000000.0, 0.5) AS median_gap_days
FROM g GROUP BY CustomerID
"""


# ---------------------------------------------------------------------------
# Building blocks
# ---------------------------------------------------------------------------

def distinct_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned header rows with rows equal after cleaning counted once."""
    return distinct_rows(cleaned_order_header(spark, folder))


def latest_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Each second-source sale in its latest version (greatest updated_at)."""
    return latest_version(read_table(spark, folder, "sales_transactions"), "order_id", "updated_at")


def mean_days(start: F.Column, end: F.Column) -> F.Column:
    """Mean of (end - start) in days over rows where both are set, from an exact sum of
    microseconds, so the result does not depend on the order rows are added in."""
    micros = F.timestamp_diff("MICROSECOND", start, end).cast("decimal(38,0)")
    return (F.sum(micros).cast("double") / F.count(micros)) / F.lit(86_400_000_000.0)


def exact_mean(c: str) -> F.Column:
    """Mean of a double column summed in decimal, so the result does not depend on the
    order rows are added in (a mean on a band edge stays on it)."""
    return F.avg(F.col(c).cast("decimal(20,10)")).cast("double")


def dated_weather(weather: DataFrame) -> DataFrame:
    """Add ``__day``, the reading's calendar day (null for an impossible date); a plain
    ``day`` would replace the ``Day`` part, as names resolve without regard to case."""
    return weather.withColumn("__day", timestamp_to_date(date_from_parts("Year", "Month", "Day")))


# ---------------------------------------------------------------------------
# Datasets
# ---------------------------------------------------------------------------

def campaign_sales_rollup(latest: DataFrame) -> DataFrame:
    completed = latest.where(F.col("status") == "completed")
    return completed.groupBy("campaign_id").agg(
        F.count(F.lit(1)).alias("sales"),
        F.sum("amount").alias("amount"),
        F.countDistinct("customer_id").alias("buyers"),
    )


def region_monthly_completed_sales(completed: DataFrame) -> DataFrame:
    return completed.groupBy("region", month_start("sale_date").alias("month")).agg(
        F.count(F.lit(1)).alias("sales"), F.sum("amount").alias("amount")
    )


def online_share_monthly(orders: DataFrame) -> DataFrame:
    dated = orders.where(F.col("OrderDate").isNotNull()).withColumn("month", month_start("OrderDate"))
    per_order = dated.groupBy("month", "SalesOrderID").agg(F.max(F.col("OnlineOrderFlag").cast("int")).alias("online"))
    out = per_order.groupBy("month").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count(F.when(F.col("online") == 1, True)).alias("online_orders"),
    )
    return out.withColumn("online_share", F.col("online_orders").cast("double") / F.col("orders"))


def order_status_breakdown(orders: DataFrame) -> DataFrame:
    per_order = orders.groupBy("Status", "SalesOrderID").agg(
        F.sum("TotalDue").alias("due"),
        F.max(F.col("OrderDate").isNull().cast("int")).alias("undated"),
    )
    return per_order.groupBy("Status").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("due").cast("decimal(29,4)").alias("total_due"),
        F.count(F.when(F.col("undated") == 1, True)).alias("undated"),
    )


def buyer_sales_summary(latest: DataFrame, buyers: DataFrame) -> DataFrame:
    is_done = F.col("status") == "completed"
    per_buyer = latest.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("sales"),
        F.count(F.when(is_done, True)).alias("completed"),
        F.sum(F.when(is_done, F.col("amount"))).alias("completed_amount"),
        F.max("sale_date").alias("last_sale"),
    )
    names = buyers.select(
        "customer_id",
        strip_whitespace("customer_name").alias("customer_name"),
        strip_whitespace("region").alias("region"),
    )
    joined = per_buyer.join(names, "customer_id", "left")
    return joined.select("customer_id", "customer_name", "region", "sales", "completed", "completed_amount", "last_sale")


def daily_weather_sales(orders: DataFrame, weather: DataFrame) -> DataFrame:
    dated = orders.where(F.col("OrderDate").isNotNull()).withColumn("day", timestamp_to_date("OrderDate"))
    per_order = dated.groupBy("day", "SalesOrderID").agg(F.sum("TotalDue").alias("due"))
    per_day = per_order.groupBy("day").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("due").cast("decimal(29,4)").alias("revenue")
    )
    readings = dated_weather(distinct_rows(weather)).where(F.col("__day").isNotNull())
    daily = readings.groupBy(F.col("__day").alias("day")).agg(
        F.countDistinct("StationID").alias("stations"),
        exact_mean("DryBulbCelsius").alias("mean_dry_bulb"),
        F.avg("RelativeHumidity").alias("mean_humidity"),
    )
    out = per_day.join(daily, "day", "left")
    return out.select(
        "day", "orders", "revenue", F.coalesce("stations", F.lit(0)).cast("bigint").alias("stations"),
        "mean_dry_bulb", "mean_humidity",
    )


def sales_by_temperature_band(days: DataFrame) -> DataFrame:
    banded = days.where(F.col("mean_dry_bulb").isNotNull()).withColumn(
        "band", (F.floor(F.col("mean_dry_bulb") / 5) * 5).cast("int")
    )
    out = banded.groupBy("band").agg(
        F.count(F.lit(1)).alias("days"),
        F.sum("orders").alias("orders"),
        F.sum("revenue").cast("decimal(38,4)").alias("revenue"),
    )
    return out.withColumn("revenue_per_day", F.col("revenue").cast("double") / F.col("days"))


def daily_revenue_rollup(orders: DataFrame, lines: DataFrame) -> DataFrame:
    dated = orders.withColumn("day", timestamp_to_date("OrderDate"))
    per_order = dated.groupBy("day", "SalesOrderID").agg(F.sum("TotalDue").alias("due"))
    per_day = per_order.groupBy("day").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("due").cast("decimal(29,4)").alias("revenue")
    )
    per_order_lines = lines.groupBy("SalesOrderID").agg(
        F.count(F.lit(1)).alias("n_lines"), F.sum("OrderQty").alias("n_units")
    )
    day_lines = per_order.select("day", "SalesOrderID").join(per_order_lines, "SalesOrderID", "inner")
    per_day_lines = day_lines.groupBy("day").agg(F.sum("n_lines").alias("lines"), F.sum("n_units").alias("units"))
    out = per_day.join(per_day_lines, per_day["day"].eqNullSafe(per_day_lines["day"]), "left")
    return out.select(
        per_day["day"], "orders", "revenue",
        F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce("units", F.lit(0)).cast("bigint").alias("units"),
    )


def territory_monthly_revenue(orders: DataFrame, territories: DataFrame) -> DataFrame:
    dated = orders.where(F.col("OrderDate").isNotNull()).withColumn("month", month_start("OrderDate"))
    per_order = dated.groupBy("month", "TerritoryID", "SalesOrderID").agg(F.sum("TotalDue").alias("due"))
    per_group = per_order.groupBy("month", "TerritoryID").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("due").cast("decimal(29,4)").alias("revenue")
    )
    names = territories.select("TerritoryID", strip_whitespace("Name").alias("territory"))
    out = per_group.join(names, "TerritoryID", "left")
    return out.select("month", "TerritoryID", "territory", "orders", "revenue")


def customer_order_summary(orders: DataFrame) -> DataFrame:
    per_order = orders.groupBy("CustomerID", "SalesOrderID").agg(
        F.max(F.col("OnlineOrderFlag").cast("int")).alias("online"),
        F.min("OrderDate").alias("first"),
        F.max("OrderDate").alias("last"),
        F.sum("TotalDue").alias("due"),
    )
    return per_order.groupBy("CustomerID").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count(F.when(F.col("online") == 1, True)).alias("online_orders"),
        F.min("first").alias("first_order"),
        F.max("last").alias("last_order"),
        F.sum("due").cast("decimal(29,4)").alias("total_due"),
    )


def product_sales_summary(lines: DataFrame) -> DataFrame:
    per_order = lines.groupBy("ProductID", "SalesOrderID").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("OrderQty").alias("qty"),
        F.sum("LineTotal").alias("total"),
        F.sum("UnitPrice").alias("price_sum"),
        F.count("UnitPrice").alias("price_n"),
    )
    out = per_order.groupBy("ProductID").agg(
        F.sum("n").alias("lines"),
        F.count(F.lit(1)).alias("orders"),
        F.sum("qty").alias("units"),
        F.sum("total").cast("decimal(38,6)").alias("revenue"),
        (F.sum("price_sum").cast("double") / F.sum("price_n").cast("double")).alias("mean_unit_price"),
    )
    return out


def top_products_by_revenue(lines: DataFrame, headers: DataFrame, n: int = 10) -> DataFrame:
    kept = lines.join(headers.select("SalesOrderID"), "SalesOrderID", "left_semi")
    per_product = kept.groupBy("ProductID").agg(F.sum("LineTotal").cast("decimal(38,6)").alias("revenue"))
    total = per_product.select(F.sum("revenue").cast("double"))
    order = [F.desc("revenue"), F.asc("ProductID")]
    top = per_product.orderBy(*order).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select(
        "rank", "ProductID", "revenue", (F.col("revenue").cast("double") / total.scalar()).alias("share")
    )


def territory_quarterly_growth(orders: DataFrame) -> DataFrame:
    """Orders and revenue per calendar quarter and order territory, beside the same
    territory's previous calendar quarter and the relative revenue change."""
    dated = orders.where(F.col("OrderDate").isNotNull()).withColumn(
        "quarter", F.trunc(F.to_date("OrderDate"), "quarter")
    )
    per_order = dated.groupBy("quarter", "TerritoryID", "SalesOrderID").agg(F.sum("TotalDue").alias("due"))
    per_group = per_order.groupBy("quarter", "TerritoryID").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("due").cast("decimal(29,4)").alias("revenue")
    )
    prior = per_group.select(
        F.add_months("quarter", 3).alias("quarter"), F.col("TerritoryID").alias("__tid"),
        F.col("orders").alias("prior_orders"), F.col("revenue").alias("prior_revenue"),
    )
    joined = per_group.join(
        prior, (per_group["quarter"] == prior["quarter"]) & per_group["TerritoryID"].eqNullSafe(prior["__tid"]), "left"
    )
    base = F.col("prior_revenue").cast("double")
    growth = F.when(base.isNull() | (base == 0) | F.col("revenue").isNull(), F.lit(None)).otherwise(
        (F.col("revenue").cast("double") - base) / base
    )
    return joined.select(
        per_group["quarter"], "TerritoryID", "orders", "revenue", "prior_orders", "prior_revenue",
        growth.alias("revenue_growth"),
    )


def customer_cohort_retention(orders: DataFrame) -> DataFrame:
    """Customers grouped by the month of their first order: for each later month, how
    many of them ordered again, and that share of the cohort."""
    active = orders.where(F.col("OrderDate").isNotNull()).select(
        "CustomerID", month_start("OrderDate").alias("month")
    ).distinct()
    first = active.groupBy("CustomerID").agg(F.min("month").alias("cohort"))
    sizes = first.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    offsets = active.join(first, "CustomerID").select(
        "cohort", F.months_between("month", "cohort").cast("int").alias("months_since")
    )
    counts = offsets.groupBy("cohort", "months_since").agg(F.count(F.lit(1)).alias("active_customers"))
    out = counts.join(sizes, "cohort")
    return out.select(
        "cohort", "months_since", "cohort_size", "active_customers",
        (F.col("active_customers") / F.col("cohort_size")).alias("retention"),
    )


def repeat_purchase_interval(orders: DataFrame) -> DataFrame:
    """Per customer: dated orders, orders that follow an earlier one, and the mean and
    (lower) median days between consecutive orders. The previous order is found with a
    range-partitioned scan and so is the middle gap, so a customer with a large share of
    the orders is spread over many tasks."""
    events = orders.where(F.col("OrderDate").isNotNull()).select(
        "CustomerID", F.struct("OrderDate", "SalesOrderID").alias("__at")
    ).distinct()
    with_prev = previous_event(events, "CustomerID", "__at")
    gap = days_between(F.col("__at.OrderDate"), F.col("previous.OrderDate"))
    per_customer = with_prev.groupBy("CustomerID").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count("previous").alias("repeat_orders"),
        mean_days(F.col("previous.OrderDate"), F.col("__at.OrderDate")).alias("mean_gap_days"),
    )
    middle = lower_median(with_prev.select(F.col("CustomerID").alias("__customer"), gap.alias("gap")), "__customer", "gap")
    return per_customer.join(middle, F.col("CustomerID").eqNullSafe(F.col("__customer")), "left").select(
        "CustomerID", "orders", "repeat_orders", "mean_gap_days", F.col("median").alias("median_gap_days"))


def product_price_periods(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Per product, each period in which its lines sold at one unit price: the price,
    the price before it, the first and last order date, the first order id, and the
    lines, units and revenue of the period.

    Lines are taken in order of their order's date, then order id, line id and price;
    a period starts at a product's first line and wherever the price differs from the
    line before. An order whose copies carry different dates counts at its earliest
    date. Lines without a product, a price or a dated order are left out. The runs are
    found over range partitions, so a product with a large share of the lines is
    spread over many tasks, and each period's totals are combined before the shuffle.
    """
    dated = orders.where(F.col("OrderDate").isNotNull()).groupBy("SalesOrderID").agg(
        F.min("OrderDate").alias("OrderDate")
    )
    priced = lines.where(F.col("ProductID").isNotNull() & F.col("UnitPrice").isNotNull()).join(dated, "SalesOrderID")
    at = F.struct("OrderDate", "SalesOrderID", "SalesOrderDetailID", "UnitPrice")
    events = priced.select("ProductID", at.alias("__at"), "UnitPrice", "OrderQty", "LineTotal")
    runs = value_runs(events, "ProductID", "__at", "UnitPrice")
    starts = F.col("previous_value").isNull() | (F.col("previous_value") != F.col("UnitPrice"))
    return runs.groupBy("ProductID", "run_start").agg(
        F.min("UnitPrice").alias("UnitPrice"),
        F.max(F.when(starts, F.col("previous_value"))).alias("previous_price"),
        F.max("__at.OrderDate").alias("last_order_date"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("OrderQty").alias("units"),
        F.sum("LineTotal").alias("revenue"),
    ).select(
        "ProductID", "UnitPrice", "previous_price",
        F.col("run_start.OrderDate").alias("first_order_date"),
        F.col("run_start.SalesOrderID").alias("first_order_id"),
        "last_order_date", "lines", "units", "revenue",
    )



def sale_status_transitions(sales: DataFrame) -> DataFrame:
    """How sales move between statuses: for each pair of consecutive, different
    statuses among a sale's versions in ``updated_at`` order, the number of such
    changes and of sales that made them.

    Statuses are compared after stripping white space and lower-casing; a null status is
    a status of its own and is reported as null. Exact repeats of a version count once,
    versions without an order id or ``updated_at`` are left out, and versions of one
    sale at the same moment are taken in status order. The runs are found over range
    partitions, so a sale with very many versions is not gathered in one task.
    """
    norm = F.lower(strip_whitespace("status"))
    tagged = F.when(norm.isNull(), F.lit("null")).otherwise(F.concat(F.lit("s:"), norm))
    versions = (
        sales.where(F.col("order_id").isNotNull() & F.col("updated_at").isNotNull())
        .select("order_id", "updated_at", tagged.alias("__status"))
        .distinct()
    )
    events = versions.select("order_id", F.struct("updated_at", "__status").alias("__at"), "__status")
    runs = value_runs(events, "order_id", "__at", "__status")
    changes = runs.where(F.col("previous_value").isNotNull() & (F.col("previous_value") != F.col("__status")))

    def untagged(c: str):
        return F.when(F.col(c) != "null", F.substr(F.col(c), F.lit(3)))

    per_sale = changes.groupBy(
        untagged("previous_value").alias("from_status"), untagged("__status").alias("to_status"), "order_id"
    ).agg(F.count(F.lit(1)).alias("n"))
    return per_sale.groupBy("from_status", "to_status").agg(
        F.sum("n").alias("transitions"), F.count(F.lit(1)).alias("sales")
    )



def ship_delay_stats(orders: DataFrame) -> DataFrame:
    shipped = orders.where(
        (F.col("Status") == 5) & F.col("OrderDate").isNotNull() & F.col("ShipDate").isNotNull()
    )
    return shipped.groupBy(month_start("OrderDate").alias("month")).agg(
        F.count(F.lit(1)).alias("shipped"),
        F.count(F.when(F.col("ShipDate") > F.col("DueDate"), True)).alias("late"),
        mean_days(F.col("OrderDate"), F.col("ShipDate")).alias("mean_days_to_ship"),
    )


# ---------------------------------------------------------------------------
# Runs over a folder of source tables
# ---------------------------------------------------------------------------

def run_campaign_sales_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return campaign_sales_rollup(latest_sales(spark, folder))


def run_region_monthly_completed_sales(spark: SparkSession, folder: str) -> DataFrame:
    completed = completed_sales_extract(
        read_table(spark, folder, "sales_transactions"), read_table(spark, folder, "buyers")
    )
    return region_monthly_completed_sales(completed)


def run_online_share_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return online_share_monthly(distinct_orders(spark, folder))


def run_order_status_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    return order_status_breakdown(distinct_orders(spark, folder))


def run_buyer_sales_summary(spark: SparkSession, folder: str) -> DataFrame:
    return buyer_sales_summary(latest_sales(spark, folder), read_table(spark, folder, "buyers"))


def run_daily_weather_sales(spark: SparkSession, folder: str) -> DataFrame:
    return daily_weather_sales(distinct_orders(spark, folder), read_table(spark, folder, "weather_daily"))


def run_sales_by_temperature_band(spark: SparkSession, folder: str) -> DataFrame:
    return sales_by_temperature_band(run_daily_weather_sales(spark, folder))


def run_daily_revenue_rollup(spark: SparkSession, folder: str) -> DataFrame:
    lines = distinct_rows(read_table(spark, folder, "order_detail"))
    return daily_revenue_rollup(distinct_orders(spark, folder), lines)


def run_territory_monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return territory_monthly_revenue(distinct_orders(spark, folder), read_table(spark, folder, "sales_territory"))


def run_customer_order_summary(spark: SparkSession, folder: str) -> DataFrame:
    return customer_order_summary(distinct_orders(spark, folder))


def run_product_sales_summary(spark: SparkSession, folder: str) -> DataFrame:
    return product_sales_summary(distinct_rows(read_table(spark, folder, "order_detail")))


def run_top_products_by_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return top_products_by_revenue(
        distinct_rows(read_table(spark, folder, "order_detail")), read_table(spark, folder, "order_header")
    )


def run_territory_quarterly_growth(spark: SparkSession, folder: str) -> DataFrame:
    return territory_quarterly_growth(distinct_orders(spark, folder))


def run_customer_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    return customer_cohort_retention(distinct_orders(spark, folder))


def run_repeat_purchase_interval(spark: SparkSession, folder: str) -> DataFrame:
    return repeat_purchase_interval(distinct_orders(spark, folder))


def run_ship_delay_stats(spark: SparkSession, folder: str) -> DataFrame:
    return ship_delay_stats(distinct_orders(spark, folder))


def run_product_price_periods(spark: SparkSession, folder: str) -> DataFrame:
    return product_price_periods(cleaned_order_header(spark, folder), cleaned_order_detail(spark, folder))


def run_sale_status_transitions(spark: SparkSession, folder: str) -> DataFrame:
    return sale_status_transitions(read_table(spark, folder, "sales_transactions"))
