"""Ordered events of each key (the previous event, runs of one value, the middle value),
without gathering a key's events in one task.

A window partitioned by key would put every event of a hot key (one customer may place
a large share of all orders) in a single task. Instead the events are range-partitioned
on (key, time), so a hot key spreads over several consecutive ranges. Within a range a
window finds the previous event; the first event of a key in a range takes the last
event of the nearest earlier non-empty range when that event has the same key. That
table has one row per range, so it stays small whatever the data size.

Range bounds are sampled from the input, and input that comes out of a shuffle can
arrive in another order when it is computed again, so the ranged rows are checkpointed
once to the session's reliable folder before they are used twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderloom.session import checkpoint_dir


def previous_event(events: DataFrame, key: str, time: str, partitions: int | None = None) -> DataFrame:
    """Add ``previous``: the greatest ``time`` of the same ``key`` below this row's
    ``time`` (null for a key's first event). Rows should be distinct in (key, time).
    A null key is a key of its own."""
    ranged = events.repartitionByRange(*( [partitions] if partitions else []), F.col(key), F.col(time))
    ranged = ranged.withColumn("__range", F.spark_partition_id())
    within = Window.partitionBy("__range", key).orderBy(time)
    checkpoint_dir(events.sparkSession)
    ranged = ranged.withColumn("__prev", F.lag(time).over(within)).checkpoint()
    last = ranged.groupBy("__range").agg(F.max(F.struct(F.col(key).alias("k"), F.col(time).alias("t"))).alias("__last"))
    ordered = Window.orderBy("__range")
    before = last.select("__range", F.lag("__last").over(ordered).alias("__before"))
    out = ranged.join(F.broadcast(before), "__range", "left")
    carried = F.when(F.col("__before.k").eqNullSafe(F.col(key)), F.col("__before.t"))
    return out.withColumn("previous", F.coalesce(F.col("__prev"), carried)).drop("__range", "__prev", "__before")


def value_runs(events: DataFrame, key: str, order: str, value: str, partitions: int | None = None) -> DataFrame:
    """Split each key's events, taken in ``order``, into runs of equal ``value``.

    Adds ``previous_value`` (the value of the key's event just before this one, null for
    the key's first event) and ``run_start`` (the ``order`` of the first event of this
    row's run). A run starts at a key's first event and wherever the value differs from
    the one before. ``order`` and ``value`` must not be null; give ``order`` as a struct
    that ends with the value when events can tie, so ties are taken in a fixed order.

    As in ``previous_event``, rows are range-partitioned on (key, order), so a key with
    a large share of the events spans several ranges. Only the first key of a range can
    continue from earlier ranges, so two tables with one row per range carry the last
    value and the latest run start forward; they stay small whatever the data size.
    The range bounds are sampled from the input, so the ranged rows are checkpointed
    once to the session's reliable folder: every later step sees the same ranges.
    """
    ranged = events.repartitionByRange(*([partitions] if partitions else []), F.col(key), F.col(order))
    ranged = ranged.withColumn("__range", F.spark_partition_id())
    within = Window.partitionBy("__range", key).orderBy(order)
    so_far = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    starts_in_range = F.col("__prev").isNull() | (F.col("__prev") != F.col(value))
    checkpoint_dir(events.sparkSession)
    ranged = (
        ranged.withColumn("__prev", F.lag(value).over(within))
        .withColumn("__first_o", F.first(order).over(so_far))
        .withColumn("__first_v", F.first(value).over(so_far))
        .withColumn("__inner", F.last(F.when(starts_in_range, F.col(order)), ignorenulls=True).over(so_far))
        .checkpoint()
    )
    ordered = Window.orderBy("__range")

    last_rows = ranged.groupBy("__range").agg(
        F.max(F.struct(F.col(key).alias("k"), F.col(order).alias("o"), F.col(value).alias("v"))).alias("__last")
    )
    before = last_rows.select("__range", F.lag("__last").over(ordered).alias("__before"))
    out = ranged.join(F.broadcast(before), "__range", "left")
    carried_value = F.when(F.col("__before.k").eqNullSafe(F.col(key)), F.col("__before.v"))
    out = out.withColumn("__carried", carried_value).drop("__before")
    first_starts = F.col("__carried").isNull() | (F.col("__carried") != F.col("__first_v"))
    out = out.withColumn("__first_starts", first_starts)
    out = out.withColumn("previous_value", F.coalesce(F.col("__prev"), F.col("__carried")))

    starts = F.when(F.col("__prev").isNull(), F.col("__first_starts")).otherwise(F.col("__prev") != F.col(value))
    out = out.withColumn("__start", F.when(starts, F.struct(F.col(key).alias("k"), F.col(order).alias("o"))))
    latest_starts = out.groupBy("__range").agg(F.max("__start").alias("__starts"))
    earlier = ordered.rowsBetween(Window.unboundedPreceding, -1)
    began = latest_starts.select("__range", F.last("__starts", ignorenulls=True).over(earlier).alias("__began"))
    out = out.join(F.broadcast(began), "__range", "left")
    run_start = (
        F.when(F.col("__inner") != F.col("__first_o"), F.col("__inner"))
        .when(F.col("__first_starts"), F.col("__first_o"))
        .when(F.col("__began.k").eqNullSafe(F.col(key)), F.col("__began.o"))
    )
    out = out.withColumn("run_start", run_start)
    return out.drop("__range", "__prev", "__first_o", "__first_v", "__inner", "__carried", "__first_starts",
                    "__start", "__began")


def lower_median(rows: DataFrame, key: str, value: str, partitions: int | None = None) -> DataFrame:
    """The exact lower median of each key's values: ``key`` and ``median``. Null values do
    not count, and a key of nothing else has no row; a null key is a key of its own.

    Equal values are counted together first. The counts are then range-partitioned on (key,
    value) and summed up within each range. Only the first key of a range can continue from
    earlier ones, so a table with one row per range carries its sum forward.
    """
    counted = rows.where(F.col(value).isNotNull()).groupBy(F.col(key).alias("k"), F.col(value).alias("v")).agg(
        F.count(F.lit(1)).alias("n"))
    ranged = counted.repartitionByRange(*([partitions] if partitions else []), F.col("k"), F.col("v"))
    ranged = ranged.withColumn("range", F.spark_partition_id())
    so_far = Window.partitionBy("range", "k").orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    checkpoint_dir(rows.sparkSession)
    ranged = ranged.withColumn("upto", F.sum("n").over(so_far)).checkpoint()

    last = ranged.groupBy("range").agg(F.max(F.struct("k", "upto")).alias("last"))
    same_key = Window.partitionBy("last.k").orderBy("range").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    carried = last.select("range", F.struct("last.k", F.sum("last.upto").over(same_key).alias("upto")).alias("last"))
    before = carried.select("range", F.lag("last").over(Window.orderBy("range")).alias("before"))
    continued = F.col("before").isNotNull() & F.col("before.k").eqNullSafe(F.col("k"))
    placed = ranged.join(F.broadcast(before), "range").select(
        "k", "v", (F.col("upto") + F.when(continued, F.col("before.upto")).otherwise(0)).alias("upto"))
    totals = ranged.groupBy(F.col("k").alias("of")).agg(F.sum("n").alias("total"))
    upper = placed.join(totals, F.col("k").eqNullSafe(F.col("of"))).where(2 * F.col("upto") >= F.col("total"))
    return upper.groupBy(F.col("k").alias(key)).agg(F.min("v").alias("median"))
