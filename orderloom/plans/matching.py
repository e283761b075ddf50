"""Customer accounts proposed by name for buyers that have none.

Names are compared once each, however many buyers or customers bear them. Two names that are one
edit apart become equal when a character is left out of one or both. So each short name is looked up
by itself and by all its forms with one character left out. A long name has many such
forms, but long halves, one of which the edit leaves alone: it is looked up by these. What
meets this way is then checked exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.text import WHITESPACE, sql_strip
from orderloom.sources.tables import read_table

LONG_NAME = 65


def _sql_name(expr: str) -> str:
    spaces = "[" + "".join(f"\\x{{{ord(c):04X}}}" for c in WHITESPACE) + "]+"
    return f"nullif({sql_strip(f'''regexp_replace(lower({expr}), '{spaces}', ' ', 'g')''')}, '')"


BUYER_ACCOUNT_MATCHING_SQL = f"""
WITH b AS (SELECT customer_id, {_sql_name("customer_name")} AS name FROM buyers
           WHERE customer_id NOT IN (SELECT customer_id FROM buyer_account WHERE CustomerID IS NOT NULL)),
c AS (SELECT DISTINCT CustomerID AS account, {_sql_name("coalesce(FirstName, '') || ' ' || LastName")} AS name
      FROM customer_account JOIN person ON PersonID = BusinessEntityID),
n AS (SELECT name FROM b UNION SELECT name FROM c),
d AS (SELECT name, i, left(name, i - 1) || substr(name, i + 1) AS rest
      FROM (SELECT name, unnest(generate_series(1, length(name))) AS i FROM n WHERE name IS NOT NULL) s),
near AS (SELECT name AS x, name AS y, 0 AS distance FROM n
         UNION SELECT p.name, q.name, 1 FROM d p JOIN d q ON p.i = q.i AND p.rest = q.rest AND p.name <> q.name
         UNION SELECT d.name, n.name, 1 FROM d JOIN n ON d.rest = n.name
         UNION SELECT n.name, d.name, 1 FROM d JOIN n ON d.rest = n.name),
m AS (SELECT customer_id, distance, count(DISTINCT account) AS candidates, min(account) AS account
      FROM b JOIN near ON b.name = x JOIN c ON c.name = y GROUP BY 1, 2
      QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY distance) = 1)
SELECT b.customer_id, distance, coalesce(candidates, 0) AS candidates, CASE WHEN candidates = 1 THEN account END AS CustomerID
FROM b LEFT JOIN m ON b.customer_id = m.customer_id
"""


def comparable_name(name: Column) -> Column:
    """A name in lower case, with single spaces between its words; null if nothing is left."""
    return F.nullif(F.btrim(F.regexp_replace(F.lower(name), f"[{WHITESPACE}]+", " ")), F.lit(""))


def lookup_keys(name: str, long_name: int = LONG_NAME) -> Column:
    """Hashes of which two names share one if they are at most one inserted, deleted or replaced
    character apart. Names of exactly ``long_name`` characters have the keys of short and of long ones."""
    text, size = F.col(name), F.length(name)
    shorter = F.transform(F.sequence(F.lit(1), size), lambda i: F.xxhash64(
        F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, size))))
    short = F.when(size <= long_name, F.concat(F.array(F.xxhash64(text)), shorter))
    # The shorter of two names has as many characters as this one, or one less.
    halves = [F.xxhash64(F.lit(side), least, part(F.floor(least / 2).cast("int")))
              for least in (size, size - 1)
              for side, part in (("begin", lambda n: F.left(text, n)), ("end", lambda n: F.right(text, n)))]
    long = F.when(size >= long_name, F.array(*halves))
    none = F.array().cast("array<bigint>")
    return F.array_distinct(F.concat(F.coalesce(short, none), F.coalesce(long, none)))


def near_names(wanted: DataFrame, known: DataFrame, long_name: int = LONG_NAME) -> DataFrame:
    """Pairs of different names, ``wanted`` and ``known``, that are one character apart."""
    left = wanted.select(F.col("name").alias("wanted"), F.explode(lookup_keys("name", long_name)).alias("key"))
    right = known.select(F.col("name").alias("known"), F.explode(lookup_keys("name", long_name)).alias("key"))
    return left.join(right, "key").where(F.levenshtein("wanted", "known", 1) == 1).select("wanted", "known").distinct()


def propose_accounts(buyers: DataFrame, links: DataFrame, accounts: DataFrame, person: DataFrame,
                     long_name: int = LONG_NAME) -> DataFrame:
    """For each buyer without a linked account, the customers of the same name or, if there are
    none, of a name one character apart: their ``distance``, their number, and the customer if
    there is only one. A customer whose person rows give several names is found by each and counted once."""
    linked = links.where(F.col("CustomerID").isNotNull()).select("customer_id")
    open_buyers = buyers.join(linked, "customer_id", "left_anti").select("customer_id", comparable_name(F.col("customer_name")).alias("name"))
    full_name = comparable_name(F.concat(F.coalesce("FirstName", F.lit("")), F.lit(" "), F.col("LastName")))
    names = person.select(F.col("BusinessEntityID").alias("PersonID"), full_name.alias("name")).where(F.col("name").isNotNull())
    named = accounts.select("CustomerID", "PersonID").join(names.distinct(), "PersonID").groupBy("CustomerID").agg(
        F.collect_set("name").alias("names"))
    # Customers of one name are added up by name; the few of several names stay apart.
    single = named.where(F.size("names") == 1).groupBy(F.col("names")[0].alias("known")).agg(
        F.count(F.lit(1)).alias("customers"), F.min("CustomerID").alias("CustomerID"))
    several = named.where(F.size("names") > 1).select(F.explode("names").alias("known"), F.lit(1).cast("bigint").alias("customers"), "CustomerID")
    holders = single.unionByName(several)

    known = holders.select(F.col("known").alias("name")).distinct()
    wanted = open_buyers.where(F.col("name").isNotNull()).select("name").distinct()
    equal = wanted.join(known, "name", "left_semi").select(F.col("name").alias("wanted"), F.col("name").alias("known"), F.lit(0).alias("distance"))
    near = near_names(wanted.join(known, "name", "left_anti"), known, long_name).withColumn("distance", F.lit(1))
    found = equal.unionByName(near).join(holders, "known").groupBy("wanted", "distance", "CustomerID").agg(F.max("customers").alias("customers"))
    best = found.groupBy(F.col("wanted").alias("name"), "distance").agg(
        F.sum("customers").alias("candidates"), F.min("CustomerID").alias("CustomerID"))
    return open_buyers.join(best, "name", "left").select(
        "customer_id", "distance", F.coalesce("candidates", F.lit(0)).alias("candidates"),
        F.when(F.col("candidates") == 1, F.col("CustomerID")).alias("CustomerID"))


def run_buyer_account_matching(spark: SparkSession, folder: str) -> DataFrame:
    return propose_accounts(*[read_table(spark, folder, n) for n in ("buyers", "buyer_account", "customer_account", "person")])
