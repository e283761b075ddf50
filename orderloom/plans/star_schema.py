"""The scheduled warehouse load: stage, validate and load the whole star schema in one run.

Rows that cannot be loaded go to quarantine with the reason, and the run goes on without them. The
three tables change together in one step at the end, so a run that fails leaves the
tables of the run before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.text import sql_strip
from orderloom.operators.cleaning import distinct_rows
from orderloom.plans import warehouse
from orderloom.plans.cleaned import CLEAN_ORDER_HEADER_SQL, cleaned_order_header
from orderloom.session import zone_path
from orderloom.sources.parquet import TableSet
from orderloom.sources.tables import read_table

NAMES_DIFFER = "the person's names differ"
NO_ORDER = "no order"
ORDERS_DIFFER = "the order's rows differ"

STAR_SCHEMA_LOAD_SQL = f"""
WITH h AS (SELECT DISTINCT * FROM ({CLEAN_ORDER_HEADER_SQL}) x),
l AS (SELECT DISTINCT * FROM order_detail),
p AS (SELECT DISTINCT BusinessEntityID, nullif({sql_strip("FirstName")}, '') AS f, nullif({sql_strip("LastName")}, '') AS l FROM person),
a AS (SELECT DISTINCT * FROM customer_account),
c AS (SELECT * FROM a WHERE PersonID IS NULL
      OR PersonID NOT IN (SELECT BusinessEntityID FROM p GROUP BY 1 HAVING count(*) > 1)),
f AS (SELECT l.LineTotal, h.CustomerID FROM l JOIN h ON l.SalesOrderID = h.SalesOrderID
      WHERE h.SalesOrderID NOT IN (SELECT SalesOrderID FROM h GROUP BY 1 HAVING count(*) > 1)),
d AS (SELECT coalesce(date_diff('day', min(CAST(OrderDate AS DATE)), max(CAST(OrderDate AS DATE))) + 1, 0) AS n FROM order_header)
SELECT 'customer_dimension' AS table_name, (SELECT count(*) FROM a) AS rows_read, (SELECT count(*) FROM c) AS rows_loaded,
       (SELECT count(*) FROM a) - (SELECT count(*) FROM c) AS rows_rejected, NULL AS unknown_customers, NULL AS line_total
UNION ALL SELECT 'date_dimension', n, n, 0, NULL, NULL FROM d
UNION ALL SELECT 'sales_fact', (SELECT count(*) FROM l), count(*), (SELECT count(*) FROM l) - count(*),
       count(*) FILTER (WHERE CustomerID IS NULL OR CustomerID NOT IN (SELECT CustomerID FROM c)), sum(LineTotal) FROM f
"""


def rows_per_key(df: DataFrame, key: str) -> DataFrame:
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("__rows"))


def load_star_schema(spark: SparkSession, folder: str, target: TableSet, staging: str, quarantine: str) -> DataFrame:
    """Load ``customer_dimension``, ``date_dimension`` and ``sales_fact`` from a folder of source
    tables, and report what each received. Equal input rows count once."""

    def stage(name: str, df: DataFrame) -> DataFrame:
        return warehouse.replace_table(spark, df, f"{staging}/{name}")

    def reject(name: str, df: DataFrame) -> DataFrame:
        return warehouse.replace_table(spark, df, f"{quarantine}/{name}")

    headers = stage("order_header", distinct_rows(cleaned_order_header(spark, folder), by="SalesOrderID"))
    source_lines = read_table(spark, folder, "order_detail")
    # Staged with their orders, so that quarantine and fact table need no further join.
    lines = stage("order_detail", warehouse.lines_with_orders(source_lines, warehouse.order_values(headers)))
    people = stage("person", distinct_rows(warehouse.cleaned_people(read_table(spark, folder, "person"))))
    accounts = stage("customer_account", distinct_rows(read_table(spark, folder, "customer_account")))

    unclear = rows_per_key(people, "PersonID").where("__rows > 1").select("PersonID")
    bad_accounts = reject("customers", accounts.join(unclear, "PersonID", "left_semi").select(*accounts.columns, F.lit(NAMES_DIFFER).alias("reason")))
    reason = F.when(F.col("order_rows").isNull(), NO_ORDER).when(F.col("order_rows") > 1, ORDERS_DIFFER)
    bad_lines = reject("lines", lines.select(*source_lines.columns, reason.alias("reason")).where("reason IS NOT NULL"))

    places = [read_table(spark, folder, n) for n in ("entity_address", "address", "state_province", "sales_territory")]
    clear_people = people.join(unclear, "PersonID", "left_anti").withColumnRenamed("PersonID", "BusinessEntityID")
    target.replace({
        "customer_dimension": warehouse.customer_dimension(accounts.join(unclear, "PersonID", "left_anti"), clear_people, *places),
        "date_dimension": warehouse.date_dimension(headers),
        "sales_fact": warehouse.sales_fact(lines, Observation("lines without a loaded order")),
    })

    customers, days, fact = (target.read(n) for n in ("customer_dimension", "date_dimension", "sales_fact"))
    known = customers.select("CustomerID", F.lit(True).alias("__known"))
    totals = fact.join(known, "CustomerID", "left").agg(
        F.count(F.lit(1)), F.count_if(F.col("__known").isNull()), F.sum("LineTotal").cast("decimal(38,6)")).first()
    n_days = days.count()
    report = [
        ("customer_dimension", accounts.count(), customers.count(), bad_accounts.count(), None, None),
        ("date_dimension", n_days, n_days, 0, None, None),
        ("sales_fact", lines.count(), totals[0], bad_lines.count(), totals[1], totals[2]),
    ]
    return spark.createDataFrame(report, "table_name string, rows_read bigint, rows_loaded bigint, rows_rejected bigint, "
                                         "unknown_customers bigint, line_total decimal(38,6)")


def run_star_schema_load(spark: SparkSession, folder: str) -> DataFrame:
    return load_star_schema(
        spark, folder, TableSet(spark, zone_path(spark, "warehouse", "star_schema", folder)),
        zone_path(spark, "staging", "star_schema", folder), zone_path(spark, "quarantine", "star_schema", folder))
