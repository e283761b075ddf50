"""Data-quality reports over the source tables.

Every report is an aggregate or an anti join, so the work is spread over the cluster
and only small result tables come back. Grouped counts are taken over distinct rows
with their multiplicity, which collapses copies on each executor before the shuffle.
"""

from __future__ import annotations

import logging
import math
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderloom.functions.text import sql_strip, strip_whitespace, text_columns
from orderloom.operators.cleaning import distinct_rows
from orderloom.plans.cleaned import (
    CLEAN_ORDER_HEADER_SQL,
    cleaned_customer_profile,
    cleaned_order_header,
)
from orderloom.schemas import DETAIL_COLUMNS, HEADER_COLUMNS, SOURCE_TABLES
from orderloom.session import checkpoint_dir, zone_path
from orderloom.sources.tables import read_table

log = logging.getLogger(__name__)

SOURCE_TABLE_NAMES = list(SOURCE_TABLES)

# The identifying column of each table, checked for repeats and conflicts.
KEY_COLUMNS = [
    ("order_header", "SalesOrderID"),
    ("order_detail", "SalesOrderDetailID"),
    ("customer_account", "CustomerID"),
    ("person", "BusinessEntityID"),
    ("address", "AddressID"),
    ("state_province", "StateProvinceID"),
    ("sales_territory", "TerritoryID"),
    ("sales_transactions", "order_id"),
    ("buyers", "customer_id"),
]

# Every link the jobs join on: (child table, column) -> (parent table, column).
LINKS = [
    ("order_header", "CustomerID", "customer_account", "CustomerID"),
    ("order_detail", "SalesOrderID", "order_header", "SalesOrderID"),
    ("customer_account", "PersonID", "person", "BusinessEntityID"),
    ("entity_address", "BusinessEntityID", "person", "BusinessEntityID"),
    ("entity_address", "AddressID", "address", "AddressID"),
    ("address", "StateProvinceID", "state_province", "StateProvinceID"),
    ("state_province", "TerritoryID", "sales_territory", "TerritoryID"),
    ("order_header", "TerritoryID", "sales_territory", "TerritoryID"),
    ("sales_transactions", "customer_id", "buyers", "customer_id"),
]

PADDING_TABLES = [
    "order_header", "customer_account", "person", "address", "state_province", "sales_territory",
    "sales_transactions", "buyers",
]

# ---------------------------------------------------------------------------
# Reference SQL
# ---------------------------------------------------------------------------

ROW_COUNT_BY_TABLE_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}" for t in SOURCE_TABLE_NAMES
)

KEY_DUPLICATE_REPORT_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, '{k}' AS key_column, sum(n) AS row_count, count(*) AS distinct_keys,
       count(*) FILTER (WHERE n > 1) AS repeated_keys, sum(n) - sum(v) AS repeat_rows,
       count(*) FILTER (WHERE v > 1) AS conflicting_keys
FROM (SELECT {k}, sum(c) AS n, count(*) AS v
      FROM (SELECT *, count(*) AS c FROM {t} GROUP BY ALL) g GROUP BY {k}) x"""
    for t, k in KEY_COLUMNS
)

ORPHAN_REFERENCES_REPORT_SQL = " UNION ALL ".join(
    f"""SELECT '{c}.{cc}' AS child, '{p}.{pc}' AS parent, count(*) AS child_rows,
       count(*) FILTER (WHERE x.{cc} IS NULL) AS null_refs,
       count(*) FILTER (WHERE x.{cc} IS NOT NULL AND x.{cc} NOT IN (SELECT {pc} FROM {p} WHERE {pc} IS NOT NULL))
         AS orphan_rows,
       count(DISTINCT x.{cc}) FILTER (WHERE x.{cc} IS NOT NULL
         AND x.{cc} NOT IN (SELECT {pc} FROM {p} WHERE {pc} IS NOT NULL)) AS orphan_keys
FROM {c} x"""
    for c, cc, p, pc in LINKS
)

ORPHAN_ORDER_LINES_SQL = f"""
SELECT {', '.join(DETAIL_COLUMNS)} FROM order_detail d
WHERE NOT EXISTS (SELECT 1 FROM order_header h WHERE h.SalesOrderID = d.SalesOrderID)
"""

ORDERS_WITHOUT_LINES_SQL = """
SELECT SalesOrderID, count(*) AS header_rows FROM order_header h
WHERE NOT EXISTS (SELECT 1 FROM order_detail d WHERE d.SalesOrderID = h.SalesOrderID)
GROUP BY SalesOrderID
"""

CUSTOMERS_WITHOUT_PERSON_SQL = """
SELECT CustomerID, PersonID, StoreID,
       CASE WHEN PersonID IS NULL THEN 'no_person_id' ELSE 'unknown_person' END AS reason
FROM customer_account c
WHERE NOT EXISTS (SELECT 1 FROM person p WHERE p.BusinessEntityID = c.PersonID)
"""

LINE_DISCOUNT_REPORT_SQL = """
SELECT SalesOrderDetailID, SalesOrderID, ProductID, list_total, LineTotal,
       CASE WHEN list_total = 0 THEN NULL
            ELSE CAST(round(1 - CAST(LineTotal AS DECIMAL(38,18)) / list_total, 4) AS DECIMAL(9,4)) END
         AS discount_rate
FROM (SELECT DISTINCT *, CAST(UnitPrice * OrderQty AS DECIMAL(38,6)) AS list_total FROM order_detail) d
WHERE OrderQty IS NOT NULL AND LineTotal <> list_total
"""

ORDER_TOTAL_RECONCILIATION_SQL = """
WITH h AS (SELECT SalesOrderID, max(TotalDue) AS total_due FROM order_header GROUP BY 1),
l AS (SELECT SalesOrderID, count(*) AS line_count, sum(LineTotal) AS lines_total
      FROM (SELECT DISTINCT * FROM order_detail) d GROUP BY 1)
SELECT h.SalesOrderID, h.total_due, coalesce(l.line_count, 0) AS line_count,
       coalesce(l.lines_total, 0) AS lines_total,
       CASE WHEN h.total_due IS NULL OR coalesce(l.lines_total, 0) = 0 THEN NULL
            ELSE CAST(h.total_due AS DOUBLE) / CAST(l.lines_total AS DOUBLE) END AS ratio
FROM h LEFT JOIN l ON h.SalesOrderID = l.SalesOrderID
"""

LATE_ORDERS_REPORT_SQL = """
WITH o AS (SELECT SalesOrderID, max(OrderDate) AS OrderDate FROM order_header
           WHERE OrderDate IS NOT NULL GROUP BY 1),
p AS (SELECT SalesOrderID, OrderDate,
             max(OrderDate) OVER (ORDER BY SalesOrderID ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
      FROM o)
SELECT SalesOrderID, OrderDate, prior_max,
       (epoch_us(prior_max) - epoch_us(OrderDate)) / 86400000000.0 AS days_behind
FROM p WHERE epoch_us(prior_max) - epoch_us(OrderDate) > 86400000000
"""

UNMATCHED_SALES_BUYERS_SQL = """
SELECT customer_id, count(*) AS sale_rows, min(sale_date) AS first_sale, max(sale_date) AS last_sale
FROM sales_transactions s
WHERE NOT EXISTS (SELECT 1 FROM buyers b WHERE b.customer_id = s.customer_id)
GROUP BY customer_id
"""

STATUS_VALUE_PROFILE_SQL = f"""
SELECT status, count(*) AS rows, lower({sql_strip("status")}) AS normalized,
       coalesce(status = 'completed', false) AS exact_completed
FROM sales_transactions GROUP BY status
"""

ORDER_HEADER_QUARANTINE_SQL = f"""
SELECT SalesOrderID, SalesOrderNumber, len(reasons) = 0 AS valid, reasons FROM (
  SELECT h.SalesOrderID, h.SalesOrderNumber,
         list_filter([
           CASE WHEN h.OrderDate IS NULL THEN 'null_order_date' END,
           CASE WHEN h.TotalDue IS NULL THEN 'null_total_due' END,
           CASE WHEN h.TotalDue < 0 THEN 'negative_total_due' END,
           CASE WHEN c.CustomerID IS NULL THEN 'unknown_customer' END,
           CASE WHEN h.Status IS NULL OR h.Status NOT BETWEEN 1 AND 6 THEN 'bad_status' END,
           CASE WHEN h.ShipDate < h.OrderDate THEN 'shipped_before_order' END,
           CASE WHEN (h.ShipDate IS NULL AND h.Status = 5) OR (h.ShipDate IS NOT NULL AND h.Status <> 5)
                THEN 'ship_date_mismatch' END], lambda x: x IS NOT NULL) AS reasons
  FROM ({CLEAN_ORDER_HEADER_SQL}) h
  LEFT JOIN (SELECT DISTINCT CustomerID FROM customer_account) c ON h.CustomerID = c.CustomerID) q
"""


def _padding_sql() -> str:
    parts = []
    for t in PADDING_TABLES:
        for col in [f.name for f in SOURCE_TABLES[t].fields if f.dataType.simpleString() == "string"]:
            q = f'"{col}"'
            parts.append(
                f"SELECT '{t}' AS table_name, '{col}' AS column_name, count({q}) AS non_null, "
                f"count(*) FILTER (WHERE {sql_strip(q)} <> {q}) AS padded, "
                f"count(*) FILTER (WHERE {sql_strip(q)} = '') AS empty_after_strip FROM {t}"
            )
    return " UNION ALL ".join(parts)


PADDING_VARIANTS_REPORT_SQL = _padding_sql()


def _column_profile_sql() -> str:
    parts = []
    for t in SOURCE_TABLE_NAMES:
        for col in SOURCE_TABLES[t].fieldNames():
            q = f'"{col}"'
            parts.append(
                f"SELECT '{t}' AS table_name, '{col}' AS column_name, count(*) AS row_count, "
                f"count(*) - count({q}) AS null_count, count(DISTINCT {q}) AS distinct_count FROM {t}"
            )
    return " UNION ALL ".join(parts)


COLUMN_PROFILE_SQL = _column_profile_sql()


# ---------------------------------------------------------------------------
# Reports
# ---------------------------------------------------------------------------

def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def row_count_by_table(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows of each table, repeats and rows with nulls counted."""
    return _union([
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name, df in tables.items()
    ])


def column_profile(name: str, df: DataFrame, cells_per_task: int = 2_000_000) -> DataFrame:
    """Rows, nulls and distinct non-null values of every column of one table.

    One aggregate per table; the exact distinct counts are planned by Spark with one
    expansion of the rows per column and a partial aggregate before the shuffle. A task
    remembers the values of all columns of its rows, so a large table is dealt out first, in
    parts of ``cells_per_task`` cells. Doubles compare by value (-0.0 equals 0.0), text exactly.
    """
    parts = math.ceil(df.count() * len(df.columns) / cells_per_task)
    if parts > 1:
        df = df.repartition(parts, *[F.col(f"`{c}`") for c in df.columns])
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, c in enumerate(df.columns):
        aggs.append(F.count(F.col(f"`{c}`")).alias(f"n{i}"))
        aggs.append(F.countDistinct(F.col(f"`{c}`")).alias(f"d{i}"))
    wide = df.agg(*aggs)
    entries = [
        F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("non_null"), F.col(f"d{i}").alias("distinct"))
        for i, c in enumerate(df.columns)
    ]
    long = wide.select("__rows", F.inline(F.array(*entries)))
    return long.select(
        F.lit(name).alias("table_name"), "column_name", F.col("__rows").alias("row_count"),
        (F.col("__rows") - F.col("non_null")).alias("null_count"), F.col("distinct").alias("distinct_count"),
    )


def key_duplicate_report(name: str, df: DataFrame, key: str) -> DataFrame:
    """Repeated keys, exact repeat rows and keys whose rows conflict, for one table."""
    rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__n"))
    per_key = rows.groupBy(key).agg(F.sum("__n").alias("rows"), F.count(F.lit(1)).alias("variants"))
    out = per_key.agg(
        F.sum("rows").alias("row_count"),
        F.count(F.lit(1)).alias("distinct_keys"),
        F.count(F.when(F.col("rows") > 1, True)).alias("repeated_keys"),
        (F.sum("rows") - F.sum("variants")).alias("repeat_rows"),
        F.count(F.when(F.col("variants") > 1, True)).alias("conflicting_keys"),
    )
    return out.select(
        F.lit(name).alias("table_name"), F.lit(key).alias("key_column"),
        F.coalesce(F.col("row_count"), F.lit(0)).cast("bigint").alias("row_count"), "distinct_keys",
        "repeated_keys", F.coalesce(F.col("repeat_rows"), F.lit(0)).cast("bigint").alias("repeat_rows"),
        "conflicting_keys",
    )


def orphan_references(child_name: str, child: DataFrame, ref: str,
                      parent_name: str, parent: DataFrame, key: str) -> DataFrame:
    """Child rows whose reference is null or points at no parent row, for one link.

    The child side is first reduced to one row per reference value with its count, so
    a hot reference value costs one row in the join.
    """
    refs = child.groupBy(F.col(ref).alias("__ref")).agg(F.count(F.lit(1)).alias("__n"))
    keys = parent.select(F.col(key).alias("__key")).where(F.col("__key").isNotNull()).distinct()
    flagged = refs.join(keys, F.col("__ref") == F.col("__key"), "left")
    orphan = F.col("__ref").isNotNull() & F.col("__key").isNull()
    out = flagged.agg(
        F.sum("__n").alias("child_rows"),
        F.sum(F.when(F.col("__ref").isNull(), F.col("__n"))).alias("null_refs"),
        F.sum(F.when(orphan, F.col("__n"))).alias("orphan_rows"),
        F.count(F.when(orphan, True)).alias("orphan_keys"),
    )
    return out.select(
        F.lit(f"{child_name}.{ref}").alias("child"), F.lit(f"{parent_name}.{key}").alias("parent"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("child_rows", "null_refs", "orphan_rows")],
        "orphan_keys",
    )


def orphan_order_lines(detail: DataFrame, header: DataFrame) -> DataFrame:
    """Order lines (repeats kept) whose order header is missing."""
    ids = header.select("SalesOrderID").where(F.col("SalesOrderID").isNotNull())
    return detail.select(DETAIL_COLUMNS).join(ids, "SalesOrderID", "left_anti").select(DETAIL_COLUMNS)


def orders_without_lines(header: DataFrame, detail: DataFrame) -> DataFrame:
    """Order ids with no line, with how many header rows carry the id."""
    per_order = header.groupBy("SalesOrderID").agg(F.count(F.lit(1)).alias("header_rows"))
    line_ids = detail.select("SalesOrderID").where(F.col("SalesOrderID").isNotNull())
    return per_order.join(line_ids, "SalesOrderID", "left_anti")


def customers_without_person(accounts: DataFrame, person: DataFrame) -> DataFrame:
    """Customer accounts that no person row matches, which the profile extract drops."""
    ids = person.select(F.col("BusinessEntityID").alias("PersonID")).where(F.col("PersonID").isNotNull())
    dropped = accounts.join(ids, "PersonID", "left_anti")
    return dropped.select(
        "CustomerID", "PersonID", "StoreID",
        F.when(F.col("PersonID").isNull(), F.lit("no_person_id")).otherwise(F.lit("unknown_person")).alias("reason"),
    )


def padding_variants(name: str, df: DataFrame) -> DataFrame | None:
    """Per text column: non-null cells, cells changed by stripping, cells empty after it."""
    cols = text_columns(df)
    if not cols:
        return None
    aggs = []
    for i, c in enumerate(cols):
        v, s = F.col(f"`{c}`"), strip_whitespace(f"`{c}`")
        aggs += [
            F.count(v).alias(f"n{i}"),
            F.count(F.when(s != v, True)).alias(f"p{i}"),
            F.count(F.when(s == "", True)).alias(f"e{i}"),
        ]
    wide = df.agg(*aggs)
    entries = [
        F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("non_null"),
                 F.col(f"p{i}").alias("padded"), F.col(f"e{i}").alias("empty_after_strip"))
        for i, c in enumerate(cols)
    ]
    return wide.select(F.lit(name).alias("table_name"), F.inline(F.array(*entries)))


def customer_profile_fanout(profiles: DataFrame) -> DataFrame:
    """Customers with several cleaned profile rows, whose sales repeat in the wide table."""
    out = profiles.groupBy("CustomerID").agg(
        F.count(F.lit(1)).alias("profile_rows"), F.countDistinct("City").alias("distinct_cities")
    )
    return out.where(F.col("profile_rows") > 1)


def line_discount_report(lines: DataFrame) -> DataFrame:
    """Lines whose total differs from unit price times quantity, with the implied
    discount rate, computed exactly in decimal."""
    list_total = (F.col("UnitPrice") * F.col("OrderQty").cast("decimal(10,0)")).cast("decimal(38,6)")
    rows = lines.where(F.col("OrderQty").isNotNull()).withColumn("list_total", list_total)
    rows = rows.where(F.col("LineTotal") != F.col("list_total"))
    ratio = F.col("LineTotal").cast("decimal(20,6)") / F.col("list_total").cast("decimal(20,6)")
    rate = F.when(F.col("list_total") == 0, F.lit(None)).otherwise(F.round(F.lit(1) - ratio, 4))
    return rows.select(
        "SalesOrderDetailID", "SalesOrderID", "ProductID", "list_total", "LineTotal",
        rate.cast("decimal(9,4)").alias("discount_rate"),
    )


def order_total_reconciliation(header: DataFrame, lines: DataFrame) -> DataFrame:
    """Each order's total due beside the sum of its distinct line totals."""
    orders = header.groupBy("SalesOrderID").agg(F.max("TotalDue").alias("total_due"))
    per_order = lines.groupBy("SalesOrderID").agg(
        F.count(F.lit(1)).alias("line_count"), F.sum("LineTotal").alias("lines_total")
    )
    out = orders.join(per_order, "SalesOrderID", "left")
    lines_total = F.coalesce(F.col("lines_total"), F.lit(0).cast("decimal(38,6)")).cast("decimal(38,6)")
    ratio = F.when(F.col("total_due").isNull() | (lines_total == 0), F.lit(None)).otherwise(
        F.col("total_due").cast("double") / lines_total.cast("double")
    )
    return out.select(
        "SalesOrderID", "total_due", F.coalesce(F.col("line_count"), F.lit(0)).cast("bigint").alias("line_count"),
        lines_total.alias("lines_total"), ratio.alias("ratio"),
    )


def running_max_before(df: DataFrame, order_col: str, value_col: str, partitions: int | None = None) -> DataFrame:
    """Add ``prior_max``: the greatest ``value_col`` over rows with a smaller
    ``order_col`` (null for the first row), computed without moving all rows to one task.
    ``order_col`` values should be distinct.

    Rows are range-partitioned on ``order_col`` into blocks of about equal row counts,
    however unevenly the values are spread. Within a block a window gives the running
    maximum; a small table of the block maxima gives, for each block, the maximum of all
    earlier blocks. That table has one row per block, so it is small enough to broadcast
    whatever the data size. Range bounds are sampled from the input, so the blocked rows
    are checkpointed once to the session's reliable folder before they are used twice.
    """
    checkpoint_dir(df.sparkSession)
    ranged = df.repartitionByRange(*([partitions] if partitions else []), F.col(order_col))
    ranged = ranged.withColumn("__block", F.spark_partition_id())
    in_block = Window.partitionBy("__block").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    blocked = ranged.withColumn("__within", F.max(value_col).over(in_block)).checkpoint()
    block_max = blocked.groupBy("__block").agg(F.max(value_col).alias("__bmax"))
    earlier = Window.orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    block_prior = block_max.select("__block", F.max("__bmax").over(earlier).alias("__before"))
    out = blocked.join(F.broadcast(block_prior), "__block", "left")
    prior = F.greatest(F.col("__within"), F.col("__before"))
    return out.withColumn("prior_max", prior).drop("__block", "__within", "__before")


def late_orders_report(header: DataFrame, min_days: float = 1.0) -> DataFrame:
    """Orders dated more than ``min_days`` before the latest order with a smaller id."""
    orders = header.where(F.col("OrderDate").isNotNull()).groupBy("SalesOrderID").agg(
        F.max("OrderDate").alias("OrderDate")
    )
    with_prior = running_max_before(orders, "SalesOrderID", "OrderDate")
    behind = F.timestamp_diff("MICROSECOND", F.col("OrderDate"), F.col("prior_max"))
    late = with_prior.where(behind > F.lit(int(min_days * 86_400_000_000)))
    return late.select(
        "SalesOrderID", "OrderDate", "prior_max", (behind.cast("double") / F.lit(86_400_000_000.0)).alias("days_behind")
    )


def unmatched_sales_buyers(sales: DataFrame, buyers: DataFrame) -> DataFrame:
    """Buyers of second-source sales that have no buyers row."""
    per_buyer = sales.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("sale_rows"), F.min("sale_date").alias("first_sale"),
        F.max("sale_date").alias("last_sale"),
    )
    known = buyers.select("customer_id").where(F.col("customer_id").isNotNull())
    return per_buyer.join(known, "customer_id", "left_anti")


def status_value_profile(sales: DataFrame) -> DataFrame:
    """Spellings of sale status: rows, normalised form and whether an exact
    'completed' filter keeps them."""
    out = sales.groupBy("status").agg(F.count(F.lit(1)).alias("rows"))
    return out.select(
        "status", "rows", F.lower(strip_whitespace("status")).alias("normalized"),
        F.coalesce(F.col("status") == "completed", F.lit(False)).alias("exact_completed"),
    )


def territory_mismatch_report(orders: DataFrame, profiles: DataFrame, territories: DataFrame) -> DataFrame:
    """Each order's own territory beside the territories of its customer's addresses."""
    own = orders.select("SalesOrderID", "CustomerID", "TerritoryID").distinct()
    names = territories.select("TerritoryID", strip_whitespace("Name").alias("order_territory"))
    per_customer = (
        profiles.where(F.col("Territory").isNotNull()).select("CustomerID", "Territory").distinct()
        .groupBy("CustomerID").agg(F.array_sort(F.collect_list("Territory")).alias("profile_territories"))
    )
    out = own.join(per_customer, "CustomerID", "inner").join(names, "TerritoryID", "left")
    matches = F.coalesce(F.array_contains("profile_territories", F.col("order_territory")), F.lit(False))
    return out.select("SalesOrderID", "CustomerID", "order_territory", "profile_territories", matches.alias("matches"))


# ---------------------------------------------------------------------------
# Validation and quarantine
# ---------------------------------------------------------------------------

def header_reasons(header: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add ``reasons``, the failed rules of each header row in a fixed order, and
    ``valid`` (no rule failed)."""
    known = accounts.select(F.col("CustomerID").alias("__known")).where(F.col("__known").isNotNull()).distinct()
    rows = header.join(known, F.col("CustomerID") == F.col("__known"), "left")
    status_ok = F.coalesce(F.col("Status").between(1, 6), F.lit(False))
    shipped = F.col("Status") == 5
    rules = [
        ("null_order_date", F.col("OrderDate").isNull()),
        ("null_total_due", F.col("TotalDue").isNull()),
        ("negative_total_due", F.col("TotalDue") < 0),
        ("unknown_customer", F.col("__known").isNull()),
        ("bad_status", ~status_ok),
        ("shipped_before_order", F.col("ShipDate") < F.col("OrderDate")),
        ("ship_date_mismatch", (F.col("ShipDate").isNull() & shipped) | (F.col("ShipDate").isNotNull() & ~shipped)),
    ]
    flags = F.array(*[F.when(cond, F.lit(name)) for name, cond in rules])
    reasons = F.filter(flags, lambda x: x.isNotNull())
    out = rows.withColumn("reasons", reasons).drop("__known")
    return out.withColumn("valid", F.size("reasons") == 0)


def quarantine_headers(header: DataFrame, accounts: DataFrame, staging_path: str, quarantine_path: str,
                       spark: SparkSession) -> DataFrame:
    """Write valid header rows to staging and failed rows with their reasons to the
    quarantine table, log both counts, and return every row with ``valid`` and
    ``reasons`` as read back from the two tables. The validated rows are kept on the
    executors between the two writes (recomputed from the source if one is lost)."""
    checked = header_reasons(header, accounts).persist()
    checked.where("valid").select(HEADER_COLUMNS).write.mode("overwrite").parquet(staging_path)
    checked.where("NOT valid").select(*HEADER_COLUMNS, "reasons").write.mode("overwrite").parquet(quarantine_path)
    checked.unpersist()
    staged = spark.read.parquet(staging_path)
    held = spark.read.parquet(quarantine_path)
    log.info("order headers: %d staged, %d quarantined", staged.count(), held.count())
    return staged.select(
        "SalesOrderID", "SalesOrderNumber", F.lit(True).alias("valid"),
        F.array().cast("array<string>").alias("reasons"),
    ).unionByName(held.select("SalesOrderID", "SalesOrderNumber", F.lit(False).alias("valid"), "reasons"))


# ---------------------------------------------------------------------------
# Runs over a folder of source tables
# ---------------------------------------------------------------------------

def run_row_count_by_table(spark: SparkSession, folder: str) -> DataFrame:
    return row_count_by_table({t: read_table(spark, folder, t) for t in SOURCE_TABLE_NAMES})


def run_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    return _union([column_profile(t, read_table(spark, folder, t)) for t in SOURCE_TABLE_NAMES])


def run_key_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    return _union([key_duplicate_report(t, read_table(spark, folder, t), k) for t, k in KEY_COLUMNS])


def run_orphan_references_report(spark: SparkSession, folder: str) -> DataFrame:
    return _union([
        orphan_references(c, read_table(spark, folder, c), cc, p, read_table(spark, folder, p), pc)
        for c, cc, p, pc in LINKS
    ])


def run_orphan_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    return orphan_order_lines(read_table(spark, folder, "order_detail"), read_table(spark, folder, "order_header"))


def run_orders_without_lines(spark: SparkSession, folder: str) -> DataFrame:
    return orders_without_lines(read_table(spark, folder, "order_header"), read_table(spark, folder, "order_detail"))


def run_customers_without_person(spark: SparkSession, folder: str) -> DataFrame:
    return customers_without_person(read_table(spark, folder, "customer_account"), read_table(spark, folder, "person"))


def run_padding_variants_report(spark: SparkSession, folder: str) -> DataFrame:
    frames = [padding_variants(t, read_table(spark, folder, t)) for t in PADDING_TABLES]
    return _union([f for f in frames if f is not None])


def run_customer_profile_fanout(spark: SparkSession, folder: str) -> DataFrame:
    return customer_profile_fanout(cleaned_customer_profile(spark, folder))


def run_line_discount_report(spark: SparkSession, folder: str) -> DataFrame:
    return line_discount_report(distinct_rows(read_table(spark, folder, "order_detail")))


def run_order_total_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return order_total_reconciliation(
        read_table(spark, folder, "order_header"), distinct_rows(read_table(spark, folder, "order_detail"))
    )


def run_late_orders_report(spark: SparkSession, folder: str) -> DataFrame:
    return late_orders_report(read_table(spark, folder, "order_header"))


def run_unmatched_sales_buyers(spark: SparkSession, folder: str) -> DataFrame:
    return unmatched_sales_buyers(read_table(spark, folder, "sales_transactions"), read_table(spark, folder, "buyers"))


def run_status_value_profile(spark: SparkSession, folder: str) -> DataFrame:
    return status_value_profile(read_table(spark, folder, "sales_transactions"))


def run_territory_mismatch_report(spark: SparkSession, folder: str) -> DataFrame:
    return territory_mismatch_report(
        cleaned_order_header(spark, folder), cleaned_customer_profile(spark, folder),
        read_table(spark, folder, "sales_territory"),
    )


def run_order_header_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    return quarantine_headers(
        cleaned_order_header(spark, folder), read_table(spark, folder, "customer_account"),
        zone_path(spark, "staging", "order_header_valid", folder),
        zone_path(spark, "staging", "order_header_quarantine", folder),
        spark,
    )
