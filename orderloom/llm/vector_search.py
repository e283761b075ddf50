"""Exact top-k search by inner product, in tiles.

Vectors are turned into integers and laid out in shards of rows; the queries form tiles.
Every shard meets every tile in one matrix product, keeps each query's best rows by partial
selection, and the short lists are merged per query, first where they are made.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderloom.llm.rows import arrow_batch, schema_of
from orderloom.llm.vector_blocks import meet, query_blocks, row_blocks, usable

FOUND = {"query_id": "long", "vec_id": "long", "score": "long"}
SHARD_ROWS, TILE_ROWS = 8192, 1024


def best_rows(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, row_ids: np.ndarray, k: int):
    """The ``k`` best rows of each query, less its own, by score and then smaller id."""
    order = np.argsort(row_ids, kind="stable")
    rows, row_ids = rows[order], row_ids[order]
    largest = float(np.abs(queries).max(initial=0)) * float(np.abs(rows).max(initial=0)) * rows.shape[1]
    if largest < 2 ** 53:  # sums of doubles are exact up to there
        scores = (queries.astype(np.float64) @ rows.T.astype(np.float64)).astype(np.int64)
    else:
        scores = queries @ rows.T
    take = min(len(rows), k + 1)  # one more, as the query itself may be among them
    found = [[], [], []]
    places = np.arange(len(rows))
    for query, own in zip(query_ids.tolist(), scores, strict=True):
        least = np.partition(own, len(own) - take)[len(own) - take]
        above = np.flatnonzero(own > least)
        level = places[own == least][: 2 * take]
        chosen = np.concatenate([above, level])
        chosen = chosen[row_ids[chosen] != query]
        chosen = chosen[np.lexsort((row_ids[chosen], -own[chosen]))][:k]
        found[0] += [query] * len(chosen)
        found[1] += row_ids[chosen].tolist()
        found[2] += own[chosen].tolist()
    return found


def search_vectors(vectors: DataFrame, queries: DataFrame, key: str = "vec_id", vector: str = "embedding",
                   k: int = 10, units: int = 1024) -> DataFrame:
    """For each row of ``queries``, the ``k`` rows of ``vectors`` with other keys and the
    highest inner product of floor(``units`` * component): ``query_id``, ``rank`` from 1,
    ``vec_id`` and ``score``. Ties go to the smaller id.

    Rows with a null key or a vector that is null, empty or holds a null or non-finite
    component take no part; vectors of different lengths do not meet. Rows of ``vectors``
    with the same key and vector count once. A search over no rows finds nothing.
    """
    def clean(table):
        used = table.select(F.col(key).cast("long").alias("id"), F.col(vector).alias("vector"))
        return used.where(F.col("id").isNotNull() & usable(F.col("vector"))).dropDuplicates()

    asked = clean(queries)
    shards = row_blocks(clean(vectors), vectors.count(), "vector", units, SHARD_ROWS, ["id"], "vector-shards")
    tiles = query_blocks(asked, asked.count(), "vector", units, TILE_ROWS, ["id"], "query-tiles")

    def run(batches):
        for batch in batches:
            for row in batch.to_pylist():
                rows, asked = (np.frombuffer(row[c], np.int64).reshape(-1, row["dim"]) for c in ("values", "query_values"))
                ids, asked_ids = (np.frombuffer(row[c], np.int64) for c in ("id", "query_id"))
                yield arrow_batch(FOUND, best_rows(asked, asked_ids, rows, ids, k))

    pairs = meet(shards, tiles).select("dim", "id", "values", "query_id", "query_values")
    lists = pairs.mapInArrow(run, schema_of(FOUND))
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    # Equal rows share a dense rank, so each task cuts its own lists to k before they are shuffled.
    return (lists.withColumn("rank", F.dense_rank().over(ranked)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score").distinct())
