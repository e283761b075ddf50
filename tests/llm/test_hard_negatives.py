"""Hard negatives against all scores of all rows."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderloom.llm import hard_negatives
from orderloom.llm.hard_negatives import MultiIndex, fit_codebook, mine_hard_negatives


def brute(rows, anchors, positives=5, negatives=10):
    whole = {i: (label, np.floor(np.float32(v).astype(float) * 256).astype(int)) for i, v, label in rows}
    found = set()
    for a in anchors:
        scores = sorted((-int(v @ whole[a][1]), i, label) for i, (label, v) in whole.items() if i != a and len(v) == len(whole[a][1]))
        for s, p, _ in [x for x in scores if x[2] == whole[a][0]][:positives]:
            inside = [x for x in scores if x[2] != whole[a][0] and -30 * s <= -100 * x[0] <= -90 * s][:negatives]
            found |= {(a, p, rank, n, -s, -t) for rank, (t, n, _) in enumerate(inside, 1)}
    return found


@pytest.mark.parametrize("shard_rows", [16_384, 60])
def test_mining_matches_brute_force(spark, monkeypatch, shard_rows):
    monkeypatch.setattr(hard_negatives, "SHARD_ROWS", shard_rows)
    monkeypatch.setattr(hard_negatives, "TILE_ROWS", 7)
    monkeypatch.setattr(hard_negatives, "FIRST_VISIT", 20)
    rng = random.Random(3)
    centres = [[rng.gauss(0, 1) for _ in range(6)] for _ in range(5)]
    rows = [(i, [c + rng.gauss(0, 0.3) for c in rng.choice(centres)], rng.randrange(4)) for i in range(400)]
    rows += [(i, [0.5, -0.25, 0.0, 1.0, 0.5, 0.5], i % 3) for i in range(400, 480)]  # ties
    rows += [(480, [0.0] * 6, 1), (500, [9.0, 1.0], 1), (501, [8.0, 1.0], 1), (502, [5.0, 1.0], 2)]
    odd = [(600, None, 1), (610, [], 1), (620, [1.0, None, 1.0, 1.0, 1.0, 1.0], 1), (630, [math.nan] * 6, 1),
           (640, [-math.inf] * 6, 1), (None, [1.0] * 6, 1), (650, [1.0] * 6, None)]
    table = spark.createDataFrame([(*r, 0) for r in rows + rows[:50] + odd], "vec_id long, embedding array<float>, label int, rank int")
    found = mine_hard_negatives(table.repartition(5), F.col("vec_id") % 20 == 0).collect()
    expected = brute(rows, [i for i, _, _ in rows if i % 20 == 0])
    assert len(found) == len(expected) > 500
    assert {tuple(r) for r in found} == expected


def test_no_rows(spark):
    table = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert mine_hard_negatives(table, F.lit(True)).count() == 0


def test_certain_lists_stop_the_visit():
    rng = np.random.default_rng(4)
    centres = rng.integers(-200, 200, (8, 8)) * 10
    values = (np.repeat(centres, 500, axis=0) + rng.integers(-9, 9, (4000, 8))).astype(np.int64)
    books = {8: (fit_codebook(values[:, :4].astype(float)), fit_codebook(values[:, 4:].astype(float)))}
    index = MultiIndex(np.arange(4000), np.zeros(4000, np.int64), values, books)
    visited = []
    cells = index.cells
    index.cells = lambda anchor: (visited.append(c) or c for c in cells(anchor))
    (ids, scores), = index.best(0, 0, values[0], True, [(-2 ** 62, 2 ** 62)], 5)
    every = values @ values[0]
    every[0] = -2 ** 62
    assert scores.tolist() == sorted(every.tolist(), reverse=True)[:5] and every[ids].tolist() == scores.tolist()
    assert sum(end - first for _, first, end in visited) < 2000
