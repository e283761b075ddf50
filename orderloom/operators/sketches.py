"""Approximate aggregates and repeatable sampling.

The sketches are Spark's own mergeable aggregates (HyperLogLog++ for distinct counts,
Greenwald-Khanna summaries for quantiles): each task builds a small sketch of its rows
and only the sketches are shuffled, so a group holding a large share of the rows costs
no more than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-count sketch: about 1%.
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile summary: an error of about 1/accuracy of the group size.
QUANTILE_ACCURACY = 10_000


def approx_distinct(c: str | Column, rsd: float = DISTINCT_RSD) -> Column:
    return F.approx_count_distinct(c, rsd)


def approx_quantiles(c: str, quantiles: list[float], accuracy: int = QUANTILE_ACCURACY) -> Column:
    """Quantiles of ``c``; each returned value is a value of the column."""
    return F.percentile_approx(c, quantiles, accuracy)


def uniform_from_key(key: str | Column, seed: int) -> Column:
    """A number in [0, 1) that depends only on ``key`` and ``seed``, so a sample drawn
    with it is the same on every run and on every retried task."""
    k = F.col(key) if isinstance(key, str) else key
    h = F.xxhash64(F.lit(seed).cast("bigint"), k)
    return F.pmod(h, F.lit(1 << 52)).cast("double") / float(1 << 52)


def sample_by_key(df: DataFrame, key: str, fraction: float, seed: int) -> DataFrame:
    """Keep each distinct ``key`` independently with probability ``fraction``."""
    return df.where(uniform_from_key(key, seed) < F.lit(fraction))


def heavy_hitters(df: DataFrame, item: str, row_id: str, min_share: float) -> DataFrame:
    """Items on at least ``min_share`` of the distinct rows, with their row counts.

    Rows with equal ``row_id`` count once. The first aggregate is keyed by
    (item, row id), so an item on a large share of the rows is spread over many tasks.
    """
    per_item = df.select(item, row_id).distinct().groupBy(item).agg(F.count(F.lit(1)).alias("lines"))
    total = per_item.select(F.sum("lines"))
    return per_item.where(F.col("lines") >= F.lit(min_share) * total.scalar())
