"""Approximate and model jobs checked against exact or brute-force computations."""

import datetime as dt
import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderloom.operators.components import component_sizes, connected_components
from orderloom.plans import analysis, dashboards, models
from reference import duckdb_rows


def test_distinct_buyers_estimate_within_bounds(spark, sf01):
    got = analysis.run_approx_distinct_buyers_daily(spark, sf01).collect()
    _, exact = duckdb_rows(sf01, analysis.EXACT_DISTINCT_BUYERS_DAILY_SQL)
    truth = {r[0]: (r[1], r[2]) for r in exact}
    assert {r.day for r in got} == set(truth)
    errors = [abs(r.approx_buyers - truth[r.day][1]) / truth[r.day][1] for r in got]
    assert all(r.rows == truth[r.day][0] for r in got)
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)
    again = analysis.run_approx_distinct_buyers_daily(spark, sf01).collect()
    assert sorted(got) == sorted(again)


def test_quantiles_are_group_values_at_the_right_rank(spark, sf01):
    got = analysis.run_approx_order_value_quantiles(spark, sf01).collect()
    orders = dashboards.distinct_orders(spark, sf01).where(F.col("TotalDue").isNotNull())
    values = defaultdict(list)
    for r in orders.select("TerritoryID", "TotalDue").collect():
        values[r.TerritoryID].append(r.TotalDue)
    for row in got:
        vals = sorted(values[row.TerritoryID])
        n = len(vals)
        assert row.orders == n
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            positions = [i + 1 for i, x in enumerate(vals) if x == v]
            assert positions, "quantile is not a value of the group"
            lo, hi = max(1, q * n - 0.01 * n), min(n, q * n + 0.01 * n)
            assert any(lo - 1 <= p <= hi + 1 for p in positions)


def test_heavy_hitters(spark, sf01):
    got = {r.ProductID: r.approx_lines for r in analysis.run_approx_top_products(spark, sf01).collect()}
    _, exact = duckdb_rows(sf01, analysis.EXACT_PRODUCT_LINE_SHARES_SQL)
    total = sum(r[1] for r in exact)
    for product, lines, share in exact:
        if share >= 0.01:
            assert product in got and abs(got[product] - lines) <= 0.001 * total
        if share < 0.009:
            assert product not in got


def test_stratified_sample(spark, sf01):
    sample = analysis.run_stratified_order_sample(spark, sf01)
    rows = sample.collect()
    ids = [r.SalesOrderID for r in rows]
    assert len(ids) == len(set(ids))
    population = dashboards.distinct_orders(spark, sf01)
    assert sample.subtract(population).count() == 0
    strata = Counter(r.TerritoryID for r in population.select("SalesOrderID", "TerritoryID").distinct().collect())
    taken = Counter(r.TerritoryID for r in rows)
    for stratum, n in strata.items():
        assert abs(taken.get(stratum, 0) - 0.01 * n) <= 4 * math.sqrt(0.0099 * n) + 1
    assert sorted(ids) == sorted(r.SalesOrderID for r in analysis.run_stratified_order_sample(spark, sf01).collect())


def _union_find(nodes, links):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_via = defaultdict(list)
    for n, v in links:
        if n in parent and v is not None:
            by_via[v].append(n)
    for members in by_via.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = defaultdict(list)
    for n in nodes:
        groups[find(n)].append(n)
    return {n: (min(g), len(g)) for g in groups.values() for n in g}


def test_components_long_chain_and_star(spark):
    # A chain 1-2-...-40 through addresses, a star of 20 persons on one address, and a loner.
    links = [(i, 1000 + i) for i in range(1, 40)] + [(i + 1, 1000 + i) for i in range(1, 40)]
    links += [(100 + i, 5000) for i in range(20)] + [(999, None), (12345, 7)]
    nodes = list(range(1, 41)) + [100 + i for i in range(20)] + [999]
    node_df = spark.createDataFrame([(n,) for n in nodes], "p bigint")
    link_df = spark.createDataFrame(links, "p bigint, a bigint")
    got = component_sizes(connected_components(node_df, link_df, "p", "a"), "p").collect()
    expected = _union_find(nodes, links)
    assert {r.p: (r.component, r.component_size) for r in got} == expected


def test_households_match_union_find(spark, sf001):
    got = analysis.run_shared_address_households(spark, sf001).collect()
    person = spark.read.parquet(f"{sf001}/person.parquet").select("BusinessEntityID").distinct().collect()
    links = spark.read.parquet(f"{sf001}/entity_address.parquet").select("BusinessEntityID", "AddressID").collect()
    expected = _union_find([r[0] for r in person], [(r[0], r[1]) for r in links])
    assert {r.BusinessEntityID: (r.household_id, r.household_size) for r in got} == expected


def test_linear_model_matches_least_squares(spark, sf001):
    fit = {r.term: r.value for r in models.run_daily_revenue_weather_model(spark, sf001).collect()}
    days = dashboards.run_daily_weather_sales(spark, sf001).where(
        F.col("revenue").isNotNull() & F.col("mean_dry_bulb").isNotNull() & F.col("mean_humidity").isNotNull()
    ).collect()
    y = np.array([float(r.revenue) for r in days])
    x = np.array([[1.0, r.mean_dry_bulb, r.mean_humidity] for r in days])
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    resid = y - x @ beta
    r2 = 1 - (resid @ resid) / ((y - y.mean()) @ (y - y.mean()))
    assert fit["days"] == len(days)
    assert fit["intercept"] == pytest.approx(beta[0], rel=1e-6, abs=1e-6)
    assert fit["mean_dry_bulb"] == pytest.approx(beta[1], rel=1e-6, abs=1e-6)
    assert fit["mean_humidity"] == pytest.approx(beta[2], rel=1e-6, abs=1e-6)
    assert fit["r_squared"] == pytest.approx(r2, rel=1e-6, abs=1e-9)


def test_segments_cover_every_customer(spark, sf001):
    seg = models.run_customer_segments_kmeans(spark, sf001)
    rows = seg.collect()
    customers = dashboards.distinct_orders(spark, sf001).select("CustomerID").distinct().count()
    assert len(rows) == customers == len({r.CustomerID for r in rows})
    assert {r.segment for r in rows} <= set(range(4))
    spend = defaultdict(list)
    for r in rows:
        spend[r.segment].append(r.monetary)
    means = [np.mean(spend[s]) for s in sorted(spend)]
    assert means == sorted(means)


def test_late_shipment_model_held_out(spark, sf01):
    # In these tables lateness is about equally likely for every order attribute, so
    # the held-out check is calibration and accuracy against always predicting the
    # majority class, not separation.
    scored = models.run_late_shipment_model(spark, sf01).collect()
    assert scored
    rate = sum(r.late for r in scored) / len(scored)
    mean_p = sum(r.probability for r in scored) / len(scored)
    accuracy = sum(r.late == r.predicted_late for r in scored) / len(scored)
    assert abs(mean_p - rate) < 0.03
    assert accuracy >= max(rate, 1 - rate) - 0.01
    assert all(0.0 <= r.probability <= 1.0 for r in scored)


def test_forecast_covers_next_thirty_days(spark, sf001):
    out = models.run_daily_revenue_forecast(spark, sf001).orderBy("day").collect()
    last = dashboards.run_daily_weather_sales(spark, sf001).agg(F.max("day")).first()[0]
    assert len(out) == 30
    assert [(r.day - last).days for r in out] == list(range(1, 31))
    assert all(r.forecast_revenue is not None and math.isfinite(r.forecast_revenue) for r in out)


def made_up_days(first, n):
    """Invented daily revenue that follows the weekday and the temperature, with its weather."""
    noise = np.random.default_rng(5).normal(0, 20, n).tolist()
    days = [first + dt.timedelta(days=i) for i in range(n)]
    warmth = [10 + 10 * math.sin(d.timetuple().tm_yday / 58) for d in days]
    revenue = [1000 + 300 * (d.weekday() >= 5) + 20 * w + e for d, w, e in zip(days, warmth, noise, strict=True)]
    return days, warmth, revenue


def test_forecast_beats_the_average_on_held_out_days(spark):
    days, warmth, revenue = made_up_days(dt.date(2021, 1, 1), 760)
    known = len(days) - 30
    history = spark.createDataFrame(list(zip(days[:known], revenue[:known], warmth[:known], strict=True)),
                                    "day date, revenue double, mean_dry_bulb double")
    weather = spark.createDataFrame([(d.year, d.month, d.day, w) for d, w in zip(days[:known], warmth[:known], strict=True)],
                                    "Year int, Month int, Day int, DryBulbCelsius double")
    got = {r.day: r.forecast_revenue for r in models.revenue_forecast(history, weather).collect()}
    assert sorted(got) == days[known:]
    error = np.mean([abs(got[d] - y) for d, y in zip(days[known:], revenue[known:], strict=True)])
    average = np.mean([abs(np.mean(revenue[:known]) - y) for y in revenue[known:]])
    assert error < average / 3


def test_weather_fit_has_every_term_for_two_days(spark):
    days = spark.createDataFrame([(1.0, 2.0, 3.0), (2.0, 3.0, 5.0)], "revenue double, mean_dry_bulb double, mean_humidity double")
    assert {r.term: r.value for r in models.revenue_weather_fit(days).collect()} == {
        "intercept": None, "mean_dry_bulb": None, "mean_humidity": None, "r_squared": None, "days": 2.0}


def test_undated_orders_count_for_frequency_and_spend(spark):
    day = dt.datetime(2024, 1, 1)
    orders = spark.createDataFrame([(1, 10, day, 5.0), (1, 11, None, 7.0), (2, 12, None, 1.0), (3, 13, day + dt.timedelta(3), None)],
                                   "CustomerID int, SalesOrderID int, OrderDate timestamp_ntz, TotalDue double")
    assert sorted(map(tuple, models.customer_rfm(orders).collect())) == [(1, 3, 2, 12.0), (2, None, 1, 1.0), (3, 0, 1, 0.0)]
    assert models.customer_segments(orders, k=2).where("segment is not null").count() == 3


def test_lower_median_with_a_hot_key(spark):
    from orderloom.operators.sequences import lower_median

    rng = np.random.default_rng(3)
    rows = [(1, int(v)) for v in rng.integers(0, 4000, 20_001)] + [(2, 7)] * 500 + [(2, 8)] * 500 + [(None, 3), (None, 1), (4, None)]
    rows += [(int(k), int(v)) for k, v in zip(rng.integers(5, 40, 300), rng.integers(0, 9, 300), strict=True)]
    by_key = defaultdict(list)
    for k, v in rows:
        if v is not None:
            by_key[k].append(v)
    df = spark.createDataFrame(rows, "k int, v int")
    got = {r.k: r["median"] for r in lower_median(df, "k", "v", partitions=8).collect()}
    assert got == {k: sorted(vs)[(len(vs) - 1) // 2] for k, vs in by_key.items()}


def test_previous_event_of_a_null_key_across_ranges(spark):
    from orderloom.operators.sequences import previous_event

    df = spark.range(2000).selectExpr("cast(null as bigint) as k", "id as t")
    got = {r.t: r.previous for r in previous_event(df, "k", "t", partitions=8).collect()}
    assert got == {t: t - 1 if t else None for t in range(2000)}


def test_previous_event_with_a_hot_key(spark):
    from orderloom.operators.sequences import previous_event

    rows = [(1, t) for t in range(0, 3000, 3)] + [(k, t) for k in range(2, 40) for t in (5, 1, 9)] + [(99, 4)]
    df = spark.createDataFrame(rows, "k bigint, t bigint")
    got = {(r.k, r.t): r.previous for r in previous_event(df, "k", "t", partitions=8).collect()}
    expected = {}
    by_key = defaultdict(list)
    for k, t in rows:
        by_key[k].append(t)
    for k, ts in by_key.items():
        ts = sorted(ts)
        for i, t in enumerate(ts):
            expected[(k, t)] = ts[i - 1] if i else None
    assert got == expected


def test_value_runs_match_a_sorted_scan(spark):
    from orderloom.operators.sequences import value_runs

    # A hot key whose runs span several ranges and return to an earlier value, small
    # keys, a key with one event, and rows that tie on time (one of them repeated).
    rows = [(1, t, (t // 700) % 2) for t in range(3000)]
    rows += [(k, t, v) for k in range(2, 30) for t, v in ((5, 7), (1, 7), (9, 8))]
    rows += [(99, 4, 1), (50, 3, 1), (50, 3, 1), (50, 3, 2), (50, 8, 2)]
    df = spark.createDataFrame(rows, "k bigint, t bigint, v int").withColumn("at", F.struct("t", "v"))
    out = value_runs(df, "k", "at", "v", partitions=8)
    got = Counter((r.k, r.t, r.v, r.previous_value, (r.run_start.t, r.run_start.v)) for r in out.collect())
    expected = Counter()
    by_key = defaultdict(list)
    for k, t, v in rows:
        by_key[k].append((t, v))
    for k, events in by_key.items():
        prev, start = None, None
        for t, v in sorted(events):
            if prev is None or prev != v:
                start = (t, v)
            expected[(k, t, v, prev, start)] += 1
            prev = v
    assert got == expected


def test_running_max_across_many_blocks(spark, sf001):
    from orderloom.plans.quality import running_max_before

    header = spark.read.parquet(f"{sf001}/order_header.parquet")
    orders = header.where(F.col("OrderDate").isNotNull()).groupBy("SalesOrderID").agg(F.max("OrderDate").alias("OrderDate"))
    got = {r.SalesOrderID: r.prior_max for r in running_max_before(orders, "SalesOrderID", "OrderDate", partitions=40).collect()}
    rows = sorted((r.SalesOrderID, r.OrderDate) for r in orders.collect())
    expected, best = {}, None
    for oid, when in rows:
        expected[oid] = best
        best = when if best is None or when > best else best
    assert got == expected


def test_running_max_with_unevenly_spread_ids(spark):
    from orderloom.plans.quality import running_max_before

    # Dense ids, a few far outliers and falling values, so every block boundary matters.
    rows = [(i, (i * 37) % 101) for i in range(1, 2001)] + [(10**12, 5), (10**12 + 7, 200), (-(10**9), 50)]
    df = spark.createDataFrame(rows, "id bigint, v int")
    blocked = running_max_before(df, "id", "v", partitions=16)
    got = {r.id: r.prior_max for r in blocked.collect()}
    expected, best = {}, None
    for i, v in sorted(rows):
        expected[i] = best
        best = v if best is None else max(best, v)
    assert got == expected
