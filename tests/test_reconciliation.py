"""Backlog, restated months, revenue of both systems and products bought together, on rows made up here."""

import datetime as dt
import decimal
import itertools
import random
from collections import Counter

from orderloom.plans import reconciliation
from orderloom.schemas import ORDER_HEADER, SALES_TRANSACTIONS


def money(value):
    return None if value is None else decimal.Decimal(value).quantize(decimal.Decimal("0.0001"))


def test_backlog_counts_each_open_day(spark):
    rng = random.Random(5)
    start, rows = dt.datetime(2024, 2, 20), []
    for i in range(300):
        placed = None if i % 40 == 0 else start + dt.timedelta(days=rng.choice([0, 1, 2, 9, 10, 25]), hours=rng.randint(0, 23))
        shipped = None if rng.random() < 0.3 else start + dt.timedelta(days=rng.randint(0, 60), hours=5)
        rows.append((i, placed, start, shipped, rng.choice([0, 1, 2, 3, 4, 5, 5, 5, 6]), False, f"SO{i}", 1, 1,
                     None if i % 9 == 0 else decimal.Decimal(rng.randint(-50, 500))))
    expected = {}
    dated = [r for r in rows if r[1]]
    day, last = min(r[1] for r in dated).date(), max(r[1] for r in dated).date()
    while day <= last:
        held = [r for r in dated if r[1].date() <= day and (r[4] in (1, 2, 3) or r[4] == 5 and r[3] and day < r[3].date())]
        expected[day] = (len(held), money(sum(r[9] or 0 for r in held)))
        day += dt.timedelta(days=1)
    found = reconciliation.order_backlog_daily(spark.createDataFrame(rows, ORDER_HEADER)).collect()
    assert {r.day: (r.open_orders, r.open_amount) for r in found} == expected and len(found) == len(expected)
    assert reconciliation.order_backlog_daily(spark.createDataFrame([], ORDER_HEADER)).count() == 0


def sale(order_id, sold, updated, status="completed", amount="1.00", buyer=7):
    return (order_id, buyer, sold, amount and decimal.Decimal(amount), None, status, updated)


def test_restated_months(spark):
    d = dt.datetime
    rows = [
        sale(1, d(2024, 1, 5), d(2024, 1, 5), amount="10"),
        sale(1, d(2024, 1, 5), d(2024, 2, 9), status="refunded", amount="10"),  # completed at the close, not now
        sale(2, d(2024, 1, 31, 23), d(2024, 2, 1), amount="20"),  # known only after the close
        sale(3, d(2024, 1, 7), d(2024, 1, 8), amount="5"),
        sale(3, d(2024, 2, 7), d(2024, 2, 8), amount="6"),  # moved to another month
        sale(3, d(2024, 2, 7), d(2024, 2, 8), amount="6"),
        sale(4, d(2024, 3, 1), d(2024, 3, 1), status=" completed"),
        sale(5, d(2024, 2, 1), d(2024, 2, 1), amount=None),
    ]
    found = reconciliation.monthly_sales_restatement(spark.createDataFrame(rows, SALES_TRANSACTIONS)).collect()
    assert sorted(map(tuple, found)) == [
        (dt.date(2024, 1, 1), 2, money(15), 1, money(20)),
        (dt.date(2024, 2, 1), 2, money(6), 2, money(6)),
        (dt.date(2024, 3, 1), 0, None, 0, None),
    ]


def test_revenue_of_both_systems_keeps_their_totals(spark):
    d = dt.datetime(2024, 1, 1)
    orders = [(i, d, d, d, 5, True, "x", customer, 1, due and decimal.Decimal(due))
              for i, (customer, due) in enumerate([(1, "5"), (1, "7"), (2, None)])]
    sales = [sale(1, d, d, buyer=10), sale(2, d, d, buyer=11), sale(3, d, d, buyer=12), sale(4, d, d, buyer=13, amount=None),
             sale(5, d, d, buyer=14), sale(6, d, d, buyer=10, status="pending")]
    links = spark.createDataFrame([(10, 1), (11, 1), (12, 9), (13, None)], "customer_id bigint, CustomerID bigint")
    tables = spark.createDataFrame(orders, ORDER_HEADER), spark.createDataFrame(sales, SALES_TRANSACTIONS), links
    found = {r.CustomerID: tuple(r)[1:] for r in reconciliation.customer_revenue_both_sources(*tables).collect()}
    assert found == {1: (2, money(12), 2, money(2)), 2: (1, None, 0, None), 9: (0, None, 1, money(1)), None: (0, None, 2, money(1))}
    fact = reconciliation.all_sales_fact(*tables).collect()
    assert Counter(r.source for r in fact) == {"orders": 3, "sales": 6}
    assert {r.sale_id: r.CustomerID for r in fact if r.source == "sales"} == {1: 1, 2: 1, 3: 9, 4: None, 5: None, 6: 1}
