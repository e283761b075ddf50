"""Streaming jobs over small files landed by the test, with a stop and restart."""

import datetime as dt
import decimal
import os
import random

import pytest

from orderloom.schemas import SALES_TRANSACTIONS
from orderloom.streaming import sales_feed


def _land(spark, folder, name, rows):
    spark.createDataFrame(rows, SALES_TRANSACTIONS).coalesce(1).write.parquet(os.path.join(folder, name))


def _sale(order_id, status, updated_day, amount="1.00", sale_day=1):
    return (order_id, 7, dt.datetime(2024, 1, sale_day, 10), decimal.Decimal(amount) if amount else None,
            None, status, dt.datetime(2024, 1, updated_day))


def test_dedup_survives_restart(spark, scratch_dir):
    landing, sink, ck = (os.path.join(scratch_dir, p) for p in ("landing", "sink", "ck"))
    _land(spark, landing, "a", [_sale(1, "pending", 1), _sale(1, "pending", 1), _sale(2, "completed", 2)])
    sales_feed.run_to_end(sales_feed.dedup_sales(sales_feed.sales_stream(spark, landing), sink, ck))
    _land(spark, landing, "b", [_sale(1, "pending", 1), _sale(1, "completed", 3)])
    sales_feed.run_to_end(sales_feed.dedup_sales(sales_feed.sales_stream(spark, landing), sink, ck))
    got = sorted((r.order_id, r.status) for r in spark.read.parquet(sink).collect())
    assert got == [(1, "completed"), (1, "pending"), (2, "completed")]


def test_ingest_appends_each_row_once(spark, scratch_dir):
    landing, sink, ck = (os.path.join(scratch_dir, p) for p in ("landing", "sink", "ck"))
    _land(spark, landing, "a", [_sale(1, "pending", 1), _sale(1, "pending", 1)])
    sales_feed.run_to_end(sales_feed.ingest_sales(sales_feed.sales_stream(spark, landing), sink, ck))
    sales_feed.run_to_end(sales_feed.ingest_sales(sales_feed.sales_stream(spark, landing), sink, ck))
    _land(spark, landing, "b", [_sale(3, "pending", 1, sale_day=2)])
    sales_feed.run_to_end(sales_feed.ingest_sales(sales_feed.sales_stream(spark, landing), sink, ck))
    rows = spark.read.parquet(sink).collect()
    assert sorted(r.order_id for r in rows) == [1, 1, 3]
    assert {r.sale_day for r in rows} == {dt.date(2024, 1, 1), dt.date(2024, 1, 2)}


def test_latest_version_and_daily_totals_follow_corrections(spark, scratch_dir):
    landing, ck1, ck2 = (os.path.join(scratch_dir, p) for p in ("landing", "ck1", "ck2"))
    latest = sales_feed.latest_sales_table(spark, os.path.join(scratch_dir, "latest"), ids_per_bucket=2)
    latest_b = sales_feed.latest_sales_table(spark, os.path.join(scratch_dir, "latest_b"), ids_per_bucket=2)
    totals = os.path.join(scratch_dir, "totals")

    def run():
        stream = sales_feed.sales_stream(spark, landing)
        sales_feed.run_to_end(sales_feed.latest_sales(stream, latest, ck1))
        stream = sales_feed.sales_stream(spark, landing)
        sales_feed.run_to_end(sales_feed.completed_sales_daily(stream, latest_b, totals, ck2))

    _land(spark, landing, "a", [_sale(1, "completed", 2, "5.00"), _sale(2, "completed", 2, None, sale_day=2),
                                _sale(3, "completed", 2, "1.50")])
    run()
    _land(spark, landing, "b", [_sale(1, "refunded", 5), _sale(3, "pending", 1), _sale(4, "completed", 3, "2.00")])
    run()
    assert {r.order_id: r.status for r in latest.read().collect()} == {
        1: "refunded", 2: "completed", 3: "completed", 4: "completed"
    }
    days = {r.day: (r.sales, r.amount) for r in sales_feed.read_daily_totals(spark, totals).collect()}
    assert days == {
        dt.date(2024, 1, 1): (2, decimal.Decimal("3.5000")),
        dt.date(2024, 1, 2): (1, None),
    }


def test_daily_totals_replay_after_a_stop_between_the_writes(spark, scratch_dir, monkeypatch):
    latest = sales_feed.latest_sales_table(spark, os.path.join(scratch_dir, "latest"), ids_per_bucket=2)
    totals = os.path.join(scratch_dir, "totals")
    first = spark.createDataFrame([_sale(1, "completed", 2, "5.00"), _sale(2, "completed", 2, "1.00")], SALES_TRANSACTIONS)
    second = spark.createDataFrame([_sale(1, "refunded", 4), _sale(5, "completed", 4, "2.00")], SALES_TRANSACTIONS)
    sales_feed.apply_completed_batch(first, 0, latest, totals, "a")

    def stop(*args):
        raise RuntimeError("stopped between the two writes")

    with monkeypatch.context() as patch:
        patch.setattr(latest, "merge", stop)
        with pytest.raises(RuntimeError):
            sales_feed.apply_completed_batch(second, 1, latest, totals, "a")
    for _ in range(2):
        sales_feed.apply_completed_batch(second, 1, latest, totals, "a")
    days = {r.day: (r.sales, r.amount) for r in sales_feed.read_daily_totals(spark, totals).collect()}
    assert days == {dt.date(2024, 1, 1): (2, decimal.Decimal("3.0000"))}


def test_a_new_checkpoint_loses_no_sales(spark, scratch_dir):
    landing, totals = (os.path.join(scratch_dir, p) for p in ("landing", "totals"))
    latest = sales_feed.latest_sales_table(spark, os.path.join(scratch_dir, "latest"))
    other = sales_feed.latest_sales_table(spark, os.path.join(scratch_dir, "other"))
    for n in (1, 2):
        _land(spark, landing, f"f{n}", [_sale(n, "completed", 2, "5.00")])
        stream = sales_feed.sales_stream(spark, landing)
        sales_feed.run_to_end(sales_feed.latest_sales(stream, latest, os.path.join(scratch_dir, f"a{n}")))
        sales_feed.run_to_end(sales_feed.completed_sales_daily(stream, other, totals, os.path.join(scratch_dir, f"b{n}")))
    assert sorted(r.order_id for r in latest.read().collect()) == [1, 2]
    assert [r.sales for r in sales_feed.read_daily_totals(spark, totals).collect()] == [2]


def test_compaction_keeps_totals_and_the_number_of_files(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(sales_feed, "BATCH_FOLDERS", 3)
    latest = sales_feed.latest_sales_table(spark, os.path.join(scratch_dir, "latest"))
    totals, rng, now, sizes = os.path.join(scratch_dir, "totals"), random.Random(1), {}, set()
    for epoch in range(10):
        rows = [_sale(i, rng.choice(["completed", "completed", "pending"]), 2 + epoch, rng.choice(["1.00", "2.50", None]), rng.randint(1, 3))
                for i in rng.sample(range(6), 2)]
        now |= {r[0]: r for r in rows}
        batch = spark.createDataFrame(rows, SALES_TRANSACTIONS)
        sales_feed.apply_completed_batch(batch, epoch, latest, totals, "a")
        if epoch in (4, 9):
            before = sorted(sales_feed.read_daily_totals(spark, totals).collect())
            sales_feed.compact_daily_totals(spark, totals)
            assert sorted(sales_feed.read_daily_totals(spark, totals).collect()) == before
            sales_feed.apply_completed_batch(batch, epoch, latest, totals, "a")  # the batch arrives again
            sizes.add(sum(f.endswith(".parquet") for _, _, files in os.walk(totals) for f in files))
    expected = {}
    for r in now.values():
        if r[5] == "completed":
            sales, amount = expected.get(r[2].date(), (0, None))
            expected[r[2].date()] = (sales + 1, amount if r[3] is None else (amount or 0) + r[3])
    assert {r.day: (r.sales, r.amount) for r in sales_feed.read_daily_totals(spark, totals).collect()} == expected
    assert len(sizes) == 1


def test_daily_totals_replay_after_a_stop_before_the_merge_counts(spark, scratch_dir, monkeypatch):
    latest = sales_feed.latest_sales_table(spark, os.path.join(scratch_dir, "latest"), ids_per_bucket=2)
    totals = os.path.join(scratch_dir, "totals")
    first = spark.createDataFrame([_sale(1, "completed", 2, "5.00"), _sale(2, "completed", 2, "1.00")], SALES_TRANSACTIONS)
    second = spark.createDataFrame([_sale(1, "refunded", 4), _sale(5, "completed", 4, "2.00")], SALES_TRANSACTIONS)
    sales_feed.apply_completed_batch(first, 0, latest, totals, "a")

    def stop(*args):
        raise RuntimeError("stopped after the changes are written")

    with monkeypatch.context() as patch:
        patch.setattr(latest, "_commit", stop)
        with pytest.raises(RuntimeError):
            sales_feed.apply_completed_batch(second, 1, latest, totals, "a")
    assert sorted(r.order_id for r in latest.read().collect()) == [1, 2]
    sales_feed.apply_completed_batch(second, 1, latest, totals, "a")
    days = {r.day: (r.sales, r.amount) for r in sales_feed.read_daily_totals(spark, totals).collect()}
    assert days == {dt.date(2024, 1, 1): (2, decimal.Decimal("3.0000"))}
    assert {r.order_id: r.status for r in latest.read().collect()} == {1: "refunded", 2: "completed", 5: "completed"}
