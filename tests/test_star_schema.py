"""The whole warehouse load, the history of the customer dimension and accounts proposed by name."""

import datetime as dt
import os
import random

import pytest
from pyspark.sql import types as T
from orderloom.plans import matching, warehouse
from orderloom.sources.tables import read_table

SMALL = T.StructType([T.StructField("k", T.LongType()), T.StructField("v", T.StringType())])


class Stopped(Exception):
    """Stands for a lost driver."""


def periods(loads):
    """Unbroken series of loads with equal values, from the last state of each day."""
    days, found = sorted(loads), []
    for key in {k for state in loads.values() for k in state}:
        start = None
        for i, day in enumerate(days):
            state, before = loads[day], loads[days[i - 1]] if i else {}
            if start and (key not in state or state[key] != before[key]):
                found.append((key, before[key], start, day))
                start = None
            if key in state and start is None:
                start = day
        if start:
            found.append((key, loads[days[-1]][key], start, None))
    return sorted(found, key=str)


def one_apart(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return any(b[:i] + b[i + 1:] == a for i in range(len(b)))


@pytest.mark.parametrize("long_name", [0, 4, 65])
def test_near_names_equal_a_plain_comparison(spark, long_name):
    rng = random.Random(long_name)
    names = sorted({"".join(rng.choices("abé🙂", k=rng.randint(1, 8))) for _ in range(500)})
    left, right = names[::2], names[1::2]
    found = matching.near_names(spark.createDataFrame([(n,) for n in left], "name string"),
                                spark.createDataFrame([(n,) for n in right], "name string"), long_name)
    assert sorted(map(tuple, found.collect())) == [(a, b) for a in left for b in right if one_apart(a, b)]


def test_accounts_proposed_by_name(spark):
    buyers = spark.createDataFrame([(1, "ADA  Li"), (2, "Ada Lo"), (3, "Bo"), (4, " "), (5, None), (6, "Ada Li"), (7, "Cy Fox")],
                                   "customer_id long, customer_name string")
    links = spark.createDataFrame([(6, 10), (1, None)], "customer_id long, CustomerID long")
    accounts = spark.createDataFrame([(10, 100), (11, 101), (12, 102), (13, 102), (14, None)], "CustomerID long, PersonID long")
    person = spark.createDataFrame([(100, "Ada", "Li "), (100, " Ada", "Li"), (101, None, "Boo"), (102, "Cy", "Fox")],
                                   "BusinessEntityID long, FirstName string, LastName string")
    found = matching.propose_accounts(buyers, links, accounts, person).collect()
    assert sorted(map(tuple, found)) == [
        (1, 0, 1, 10), (2, 1, 1, 10), (3, 1, 1, 11), (4, None, 0, None), (5, None, 0, None), (7, 0, 2, None)]


def test_no_buyers_and_no_customers(spark, sf001):
    tables = [read_table(spark, sf001, n).where("false") for n in ("buyers", "buyer_account", "customer_account", "person")]
    assert matching.propose_accounts(*tables).isEmpty()
    found = matching.propose_accounts(read_table(spark, sf001, "buyers"), *tables[1:])
    assert found.where("candidates != 0 OR distance IS NOT NULL").isEmpty() and not found.isEmpty()
