"""Histories of tables that are loaded whole: every version of a row with its period of validity."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderloom.sources.parquet import BucketedTable


def history_schema(schema: T.StructType) -> T.StructType:
    """Columns of the history of a table with these columns."""
    period = [T.StructField("valid_from", T.DateType()), T.StructField("valid_to", T.DateType())]
    return T.StructType([*schema.fields, *period])


def add_load(target: BucketedTable, rows: DataFrame, day: dt.date) -> None:
    """Add the state that a table had at its load on ``day`` to its history.

    ``rows`` has one row per key. A version starts with the first load that holds it
    (``valid_from``) and ends with the first later load that changes or drops it
    (``valid_to``, null while it lasts). Null equals null. A second load on the same day takes the place
    of the first; a load dated before the last change is refused. Only the key buckets with
    changes are rewritten, all in one step.
    """
    stored = target.read()
    last = stored.agg(F.max(F.greatest("valid_from", "valid_to"))).first()[0]
    if last is not None and day < last:
        raise ValueError(f"the history already holds changes of {last}; a load of {day} comes too late")
    key, values = target.key, [c for c in rows.columns if c != target.key]
    today = F.lit(day)

    def same_row() -> Column:
        pairs = [F.col(f"new.`{c}`").eqNullSafe(F.col(f"old.`{c}`")) for c in values]
        return reduce(Column.__and__, pairs, F.col(f"new.`{key}`") == F.col(f"old.`{key}`"))

    current = stored.where(F.col("valid_to").isNull())
    both = rows.alias("new").join(current.alias("old"), F.col(f"new.`{key}`") == F.col(f"old.`{key}`"), "full")
    changes = both.where(~F.coalesce(same_row(), F.lit(False))).select(
        F.coalesce(F.col(f"new.`{key}`"), F.col(f"old.`{key}`")).alias(key),
        F.col(f"new.`{key}`").isNotNull().alias("__held"), *[F.col(f"new.`{c}`").alias(c) for c in values],
    ).persist()

    def combine(versions: DataFrame, changed: DataFrame) -> DataFrame:
        others = versions.join(changed, key, "left_anti")
        # The changed keys' versions as they stood before any load of this day.
        earlier = versions.join(changed, key, "left_semi").where(F.col("valid_from") < today).withColumn(
            "valid_to", F.when(F.col("valid_to") != today, F.col("valid_to")))
        held = changed.where("__held")
        lasting = F.col("old.valid_to").isNull() & same_row()
        ended = earlier.alias("old").join(held.alias("new"), lasting, "left").select(
            *[F.col(f"old.`{c}`").alias(c) for c in (*rows.columns, "valid_from")],
            F.when(F.col(f"new.`{key}`").isNull(), F.coalesce("old.valid_to", today)).alias("valid_to"))
        begun = held.alias("new").join(earlier.alias("old"), lasting, "left_anti").select(
            *rows.columns, today.alias("valid_from"), F.lit(None).cast("date").alias("valid_to"))
        return others.unionByName(ended).unionByName(begun)

    try:
        target.merge(changes, combine)
    finally:
        changes.unpersist()
