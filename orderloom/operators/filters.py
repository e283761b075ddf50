"""Row filters of the extracts. Bounds are bound as literals so that Spark pushes the
predicates into the Parquet scan or the JDBC query."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.dates import ntz_literal, strict_timestamp

# Id lists up to this length are tested with an in-list; longer ones with a semi join.
INLIST_LIMIT = 10_000


def all_of(conditions: Iterable[Column | None]) -> Column:
    """AND the given conditions, skipping absent ones; with none, every row passes."""
    present = [c for c in conditions if c is not None]
    if not present:
        return F.lit(True)
    return reduce(lambda a, b: a & b, present)


def date_range_filter(df: DataFrame, column: str, start=None, end=None) -> DataFrame:
    """Keep rows with ``start <= column <= end``; an absent or empty bound is no bound.

    A date-only bound means its midnight, so an end date excludes later times of that
    day. A null value fails any given bound. A malformed bound raises.
    """
    lo = strict_timestamp(start)
    hi = strict_timestamp(end)
    cond = all_of([
        F.col(column) >= ntz_literal(lo) if lo is not None else None,
        F.col(column) <= ntz_literal(hi) if hi is not None else None,
    ])
    return df if (lo is None and hi is None) else df.where(cond)


def id_list_filter(df: DataFrame, column: str, ids) -> DataFrame:
    """Keep rows whose ``column`` is in ``ids``.

    ``ids`` is a Python iterable or a one-column DataFrame. Absent or empty means no
    filter. Each row is kept once however often its id is listed; rows repeated in
    ``df`` stay repeated. Short lists become an in-list pushed to the scan; long lists
    and DataFrames become a left semi join, which Spark broadcasts when the id side is
    small and shuffles otherwise.
    """
    if ids is None:
        return df
    if isinstance(ids, DataFrame):
        if ids.isEmpty():
            return df
        id_col = ids.columns[0]
        keys = ids.select(F.col(id_col).alias("__id")).where(F.col("__id").isNotNull())
        return df.join(keys, F.col(column) == F.col("__id"), "left_semi")
    listed = list(ids)
    if not listed:
        return df
    values = list(dict.fromkeys(v for v in listed if v is not None))
    if not values:
        return df.where(F.lit(False))
    if len(values) <= INLIST_LIMIT:
        return df.where(F.col(column).isin(values))
    spark = df.sparkSession
    keys = spark.createDataFrame([(v,) for v in values], f"__id {df.schema[column].dataType.simpleString()}")
    return df.join(keys, F.col(column) == F.col("__id"), "left_semi")


def status_date_filter(df: DataFrame, status_column: str, date_column: str, status: str, since) -> DataFrame:
    """Keep rows whose status equals ``status`` exactly (case and spaces matter, null
    fails) and whose date is on or after ``since``."""
    lo = strict_timestamp(since)
    cond = F.col(status_column) == F.lit(status)
    if lo is not None:
        cond = cond & (F.col(date_column) >= ntz_literal(lo))
    return df.where(cond)
