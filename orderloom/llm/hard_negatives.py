"""Hard negatives for contrastive training, found through an inverted multi-index.

A vector is split into two halves, each with a small codebook; the pairs of nearest centres
form cells. An anchor's score with a row is at most the sum of two half scores: anchor half
times centre, plus the anchor half's length times the centre's radius. A heap visits the
cells by falling bound (the multi-sequence order), and the visit stops once no unvisited cell
can change any list. So the lists are exact, whatever the codebooks.

Two searches are made. The first finds each anchor's positives, the best rows of its label.
Their scores set the windows in which the second looks for rows of other labels: similar
enough to be hard, but not so similar that the label is in doubt.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.llm.rows import arrow_batch, schema_of, staged
from orderloom.llm.vector_blocks import meet, query_blocks, row_blocks, usable

CENTRES = 16
SAMPLE_ROWS = 10_000
SHARD_ROWS, TILE_ROWS = 8192, 512
FIRST_VISIT = 1024
FOUND = {"anchor_id": "long", "window": "int", "vec_id": "long", "score": "long"}
NO_LIMIT = 2 ** 62

Codebooks = dict[int, tuple[np.ndarray, np.ndarray]]


def nearest(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin((centres ** 2).sum(1) - 2 * rows @ centres.T, axis=1)


def fit_codebook(rows: np.ndarray, rounds: int = 8) -> np.ndarray:
    """Centres of at most ``CENTRES`` groups of ``rows``, by k-means from rows spread over the sample."""
    different = np.unique(rows, axis=0)
    centres = different[np.linspace(0, len(different) - 1, min(CENTRES, len(different))).astype(int)]
    for _ in range(rounds):
        own = nearest(rows, centres)
        held = np.bincount(own, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, own, rows)
        centres = np.where(held[:, None] > 0, sums / np.maximum(held, 1)[:, None], centres)
    return centres


def fit_codebooks(rows: DataFrame, key: str, vector: str, units: int) -> Codebooks:
    """The two codebooks for each length of vector in a sample of ``SAMPLE_ROWS`` rows."""
    sample = rows.select(F.col(vector).cast("array<double>").alias("v")).orderBy(F.xxhash64(key)).limit(SAMPLE_ROWS)
    by_length: dict[int, list] = {}
    for row in sample.collect():
        by_length.setdefault(len(row.v), []).append(row.v)
    halves = {n: np.floor(np.array(v) * units) for n, v in by_length.items()}
    return {n: (fit_codebook(v[:, :n // 2]), fit_codebook(v[:, n // 2:])) for n, v in halves.items()}


class MultiIndex:
    """The rows of one shard, in the order of their cells."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, values: np.ndarray, codebooks: Codebooks):
        dim = values.shape[1]
        self.half = dim // 2
        parts = (values[:, :self.half].astype(float), values[:, self.half:].astype(float))
        # A length that the sample lacks has one cell.
        self.centres = codebooks.get(dim) or tuple(np.zeros((1, p.shape[1])) for p in parts)
        own = [nearest(p, c) for p, c in zip(parts, self.centres, strict=True)]
        self.radii = []
        for part, centres, mine in zip(parts, self.centres, own, strict=True):
            radii = np.full(len(centres), -1.0)
            np.maximum.at(radii, mine, np.sqrt(((part - centres[mine]) ** 2).sum(1)))
            self.radii.append(radii)
        self.across = len(self.centres[1])
        cells = own[0] * self.across + own[1]
        order = np.lexsort((ids, cells))
        self.ids, self.labels, self.values = ids[order], labels[order], values[order]
        self.starts = np.searchsorted(cells[order], np.arange(len(self.centres[0]) * self.across + 1)).tolist()
        self.floats = self.values.astype(float)
        self.largest = float(np.abs(values).max(initial=0))

    def cells(self, anchor: np.ndarray) -> Iterator[tuple[float, int, int]]:
        """Cells with rows as (bound of their scores with ``anchor``, first row, end), highest bound first."""
        sides = []
        for part, centres, radii in zip((anchor[:self.half], anchor[self.half:]), self.centres, self.radii, strict=True):
            bounds = centres @ part + np.sqrt((part ** 2).sum()) * radii
            used = np.flatnonzero(radii >= 0)
            order = used[np.argsort(-bounds[used])]
            sides.append((bounds[order].tolist(), order.tolist()))
        (first, rows), (second, columns) = sides
        heap = [(-first[0] - second[0], 0, 0)]
        while heap:
            bound, i, j = heapq.heappop(heap)
            cell = rows[i] * self.across + columns[j]
            if self.starts[cell] < self.starts[cell + 1]:
                yield -bound, self.starts[cell], self.starts[cell + 1]
            if j + 1 < len(second):
                heapq.heappush(heap, (-first[i] - second[j + 1], i, j + 1))
            if j == 0 and i + 1 < len(first):
                heapq.heappush(heap, (-first[i + 1] - second[0], i + 1, 0))

    def best(self, anchor_id: int, label: int, anchor: np.ndarray, same: bool, windows: list[tuple[int, int]],
             k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each window of scores (both ends included), the ids and scores of the ``k`` best
        other rows whose label is the anchor's (or is not, unless ``same``)."""
        # Sums of doubles are exact up to 2 ** 53.
        exact = self.largest * float(np.abs(anchor).max(initial=0)) * len(anchor) < 2 ** 53
        values, asked = (self.floats, anchor.astype(float)) if exact else (self.values, anchor)
        none = np.empty(0, np.int64)
        lists = [(none, none)] * len(windows)
        waiting, held, size = [], 0, FIRST_VISIT
        cells = self.cells(anchor.astype(float))
        following = next(cells, None)
        while following is not None:
            waiting.append(np.arange(following[1], following[2]))
            held += following[2] - following[1]
            following = next(cells, None)
            if held < size and following is not None:
                continue
            rows = np.concatenate(waiting)
            waiting, held, size = [], 0, 2 * size
            rows = rows[((self.labels[rows] == label) == same) & (self.ids[rows] != anchor_id)]
            scores = (values[rows] @ asked).astype(np.int64)
            # The bound is a rounded sum, so it is raised a little.
            bound = -np.inf if following is None else following[0] + 1 + 1e-9 * abs(following[0])
            certain = True
            for w, (low, high) in enumerate(windows):
                inside = np.flatnonzero((scores >= low) & (scores <= high))
                if len(inside) > k:
                    least = np.partition(scores[inside], len(inside) - k)[len(inside) - k]
                    inside = inside[scores[inside] >= least]
                ids, own = np.concatenate([lists[w][0], self.ids[rows[inside]]]), np.concatenate([lists[w][1], scores[inside]])
                order = np.lexsort((ids, -own))[:k]
                lists[w] = ids[order], own[order]
                certain = certain and (high < low or bound < low or len(order) == k and own[order[-1]] > bound)
            if certain:
                break
        return lists


def search(shards: DataFrame, tiles: DataFrame, codebooks: Codebooks, k: int, positives: int = 0,
           percents: tuple[int, int] = (0, 0)) -> DataFrame:
    """The ``k`` best rows in each window of each anchor, as ``FOUND``.

    With ``positives``, the tiles hold that many scores of each anchor in ``score<i>``, and
    window i has the rows of other labels from the one to the other of ``percents`` of it.
    Without, the only window has all rows of the anchor's label."""
    given = [f"query_score{i}" for i in range(positives)]

    def windows_of(scores):
        return [(-(-percents[0] * s // 100), percents[1] * s // 100) for s in scores] or [(-NO_LIMIT, NO_LIMIT)]

    def run(batches):
        for batch in batches:
            for row in batch.to_pylist():
                ids, labels, asked, asked_labels, *scores = (np.frombuffer(row[c], np.int64) for c in (
                    "vec_id", "label", "query_vec_id", "query_label", *given))
                values, anchors = (np.frombuffer(row[c], np.int64).reshape(-1, row["dim"]) for c in ("values", "query_values"))
                index = MultiIndex(ids, labels, values, codebooks)
                found = [[], [], [], []]
                for i, (anchor, label) in enumerate(zip(asked.tolist(), asked_labels.tolist(), strict=True)):
                    windows = windows_of([int(s[i]) for s in scores])
                    for w, (others, own) in enumerate(index.best(anchor, label, anchors[i], not positives, windows, k)):
                        for column, held in zip(found, ([anchor] * len(others), [w] * len(others), others, own), strict=True):
                            column.extend(held)
                yield arrow_batch(FOUND, found)

    pairs = meet(shards, tiles).select("dim", "vec_id", "label", "values", "query_vec_id", "query_label", "query_values", *given)
    ranked = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "vec_id")
    # Spark cuts each task's own lists to k before it shuffles them.
    return pairs.mapInArrow(run, schema_of(FOUND)).withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)


def mine_hard_negatives(vectors: DataFrame, anchors: Column, key: str = "vec_id", vector: str = "embedding",
                        label: str = "label", positives: int = 5, negatives: int = 10, least_percent: int = 30,
                        most_percent: int = 90, units: int = 256) -> DataFrame:
    """Hard negatives for each row of ``vectors`` that meets the condition ``anchors``.

    A score is the inner product of two rows, after each component x became floor(``units`` * x).
    The positives of an anchor are the ``positives`` best other rows of its label; the negatives
    for a positive are the ``negatives`` best rows of other labels that score between
    ``least_percent`` and ``most_percent`` of it, both included. Ties go to the smaller key.
    Returns ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``, ``positive_score``
    and ``negative_score``. A positive with a score below zero has no negatives.

    Rows with a null key, label or vector, an empty vector or a component that is null or not
    finite take no part; equal rows count once. Vectors of different lengths do not meet.
    Keys and labels are integers, and scores must fit 64 bits.
    """
    used = (vectors.where(usable(F.col(vector)) & F.col(key).isNotNull() & F.col(label).isNotNull())
            .select(F.col(key).cast("long").alias("vec_id"), F.col(label).cast("long").alias("label"),
                    F.col(vector).alias("vector"), F.coalesce(anchors, F.lit(False)).alias("is_anchor")).dropDuplicates())
    codebooks = fit_codebooks(used, "vec_id", "vector", units)
    shards = row_blocks(used, vectors.count(), "vector", units, SHARD_ROWS, ["vec_id", "label"], "negative-shards")
    asked = used.where("is_anchor")
    count = asked.count()
    tiles = query_blocks(asked, count, "vector", units, TILE_ROWS, ["vec_id", "label"], "anchors")
    best = staged(search(shards, tiles, codebooks, positives), "positives")

    # A score below zero stands for a positive that an anchor lacks: its window is empty.
    scores = [F.coalesce(F.max(F.when(F.col("rank") == i + 1, F.col("score"))), F.lit(-1)).alias(f"score{i}") for i in range(positives)]
    windowed = asked.join(best.groupBy(F.col("anchor_id").alias("vec_id")).agg(*scores), "vec_id")
    tiles = query_blocks(windowed, count, "vector", units, TILE_ROWS, ["vec_id", "label", *[f"score{i}" for i in range(positives)]],
                         "anchor-windows")
    hard = search(shards, tiles, codebooks, negatives, positives, (least_percent, most_percent))
    chosen = best.select("anchor_id", (F.col("rank") - 1).alias("window"), F.col("vec_id").alias("positive_id"),
                         F.col("score").alias("positive_score"))
    return hard.join(chosen, ["anchor_id", "window"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
