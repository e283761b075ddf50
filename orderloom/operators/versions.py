"""Picking one version of each keyed record, and tables that keep it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.sources.parquet import BucketedTable


def latest_version(df: DataFrame, key: str, version: str) -> DataFrame:
    """One row per ``key``: its row with the greatest ``version``.

    Planned as an aggregate with a map-side partial step (``max_by`` over a struct of
    the row), so a key with many versions is reduced before the shuffle; no window
    sort is needed. Rows equal in key and version are expected to be identical; when
    they are not, the one with the greatest other values is kept, so the pick is
    repeatable.
    """
    others = [c for c in df.columns if c != key]
    ordered = [version] + [c for c in others if c != version]
    packed = F.struct(*[F.col(f"`{c}`") for c in ordered])
    picked = df.groupBy(key).agg(F.max(packed).alias("__row"))
    return picked.select(key, *[F.col("__row")[c].alias(c) for c in others]).select(df.columns)


def merge_latest(target: BucketedTable, batch: DataFrame, version: str, note: str | None = None, before_commit=None) -> None:
    """Merge a batch into a keyed table that keeps, for each key, the row with the greatest ``version``.

    Stored rows move once: they are dealt out by ranges of the key, which serves both the comparison
    with the batch and the layout of the table. ``note`` and ``before_commit`` are those of ``BucketedTable.merge``.
    """

    def combine(stored: DataFrame, rows: DataFrame) -> DataFrame:
        # The batch is reduced first, since one key may have many versions in it.
        newest = latest_version(rows.select(stored.columns), target.key, version)
        return latest_version(stored.unionByName(newest).repartitionByRange(target.key), target.key, version)

    target.merge(batch, combine, note, before_commit, True)
