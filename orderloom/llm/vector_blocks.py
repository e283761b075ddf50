"""Integer vectors in blocks, and the meeting of two sets of blocks across a cluster.

Searches compare a set of queries with all rows of a table. Both sides are packed into
blocks, a few thousand vectors each, so that a task compares block with block and never
holds more than one of each.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.rows import arrow_batch, schema_of, staged

PAIRS_PER_TASK = 256


def usable(vector: Column) -> Column:
    """Whether a vector has components and all of them are numbers of finite size."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & ~F.coalesce(bad, F.lit(False)) & (F.size(vector) > 0)


def integer_blocks(rows: DataFrame, vector: str, units: int, most: int, longs: Sequence[str]) -> DataFrame:
    """Pack the vectors of each partition into blocks of at most ``most`` vectors of one length.

    A component x becomes floor(``units`` * x). A block holds ``dim``, its ``place`` among the
    blocks, and packed 64-bit integers: ``values`` and one column for each of ``longs``.
    """
    columns = {"dim": "int", "place": "long", "values": "binary"} | dict.fromkeys(longs, "binary")

    def run(batches):
        from pyspark import TaskContext

        place, waiting = TaskContext.get().partitionId(), {}

        def pack(dim):
            nonlocal place
            packed = [np.concatenate(held).tobytes() for held in zip(*waiting.pop(dim), strict=True)]
            place += 1
            return arrow_batch(columns, [[dim], [place - 1], *[[p] for p in packed]])

        for batch in batches:
            lists = batch.column(0)
            others = [c.to_numpy(zero_copy_only=False).astype(np.int64) for c in batch.columns[1:]]
            sizes = np.diff(lists.offsets.to_numpy())
            flat = np.floor(lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * units).astype(np.int64)
            starts = np.cumsum(sizes) - sizes
            for dim in np.unique(sizes).tolist():
                mine = np.flatnonzero(sizes == dim)
                for at in range(0, len(mine), most):
                    part = mine[at:at + most]
                    held = waiting.setdefault(dim, [])
                    if held and sum(len(h[0]) for h in held) + len(part) > most:
                        yield pack(dim)
                        held = waiting.setdefault(dim, [])
                    held.append((flat[starts[part][:, None] + np.arange(dim)], *[o[part] for o in others]))
        for dim in list(waiting):
            yield pack(dim)

    chosen = rows.select(F.col(vector).cast("array<double>"), *[F.col(c).cast("long") for c in longs])
    return chosen.mapInArrow(run, schema_of(columns))


def row_blocks(rows: DataFrame, count: int, vector: str, units: int, most: int, longs: Sequence[str], name: str) -> DataFrame:
    """``integer_blocks`` of about ``count`` rows to search. Small partitions are read together, so
    that blocks are full and a query gets few lists to merge."""
    return staged(integer_blocks(rows.coalesce(1 + count // most), vector, units, most, longs), name)


def query_blocks(rows: DataFrame, count: int, vector: str, units: int, most: int, longs: Sequence[str], name: str) -> DataFrame:
    """``integer_blocks`` of the ``count`` queries of a search, which may lie scattered over many partitions."""
    gathered = rows.repartition(1 + count // most, longs[0])
    return staged(integer_blocks(gathered, vector, units, most, longs), name)


def meet(shards: DataFrame, tiles: DataFrame) -> DataFrame:
    """Every block of ``shards`` beside every block of ``tiles`` with vectors of its length.

    Both sides are dealt into groups, and each pair of groups meets in one place. So a side
    is copied once for each group of the other, not for each of its blocks; the numbers of
    groups are those with the fewest copies for the tasks wanted. The columns of ``tiles``
    come back with the prefix ``query_``.
    """
    many, few = max(1, shards.count()), max(1, tiles.count())
    tasks = min(many * few, max(2 * shards.sparkSession.sparkContext.defaultParallelism, many * few // PAIRS_PER_TASK))
    across = min(many, max(1, round(math.sqrt(tasks * many / few)), -(-tasks // few)))
    down = min(few, -(-tasks // across))

    def every(groups: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))

    left = shards.withColumn("across", F.pmod("place", F.lit(across)).cast("int")).withColumn("down", every(down))
    right = tiles.select(*[F.col(c).alias(f"query_{c}") for c in tiles.columns])
    right = right.withColumn("to_down", F.pmod("query_place", F.lit(down)).cast("int")).withColumn("to_across", every(across))
    same = (left["across"] == right["to_across"]) & (left["down"] == right["to_down"]) & (left["dim"] == right["query_dim"])
    return left.join(right, same).drop("across", "down", "to_across", "to_down")
