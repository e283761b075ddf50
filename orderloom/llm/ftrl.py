"""Sparse logistic regression on hashed features, fitted by follow-the-regularised-leader
updates, and the bounded labelled sample that it is fitted on."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 20


@dataclass
class FtrlLogistic:
    """Per-coordinate FTRL-proximal learner. An example is an array of distinct feature
    indices, each with the value ``scale``; index 0 is the intercept."""

    alpha: float = 0.3
    beta: float = 1.0
    l1: float = 0.5
    l2: float = 0.1
    z: np.ndarray = field(default_factory=lambda: np.zeros(1 << BITS))
    n: np.ndarray = field(default_factory=lambda: np.zeros(1 << BITS))

    def weights(self, at=slice(None)) -> np.ndarray:
        z, n = self.z[at], self.n[at]
        l1 = np.full(z.shape, self.l1)
        if isinstance(at, slice):
            l1[0] = 0.0
        else:
            l1[at == 0] = 0.0
        shrunk = np.sign(z) * np.maximum(np.abs(z) - l1, 0.0)
        return -shrunk / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def step(self, at: np.ndarray, gradient) -> None:
        weights = self.weights(at)
        squared = gradient * gradient
        sigma = (np.sqrt(self.n[at] + squared) - np.sqrt(self.n[at])) / self.alpha
        self.z[at] += gradient - sigma * weights
        self.n[at] += squared


def sigmoid(x):
    return 1.0 / (1.0 + np.exp(-np.clip(x, -35.0, 35.0)))


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, key: str, max_rows: int) -> DataFrame:
    """The documents of at most ``max_rows`` labelled keys, half of them from each class
    where both have enough, with the columns ``label`` and ``weight`` (rows of that class in
    ``labels`` for each one taken, so that the sample stands for the whole class mix).

    Keys are taken in the order of their hash, which makes the choice repeatable. Labels
    other than 0 and 1 and null keys are left out; of a key with several labels, the larger
    counts. Only the chosen keys are broadcast, so their number is bounded.
    """
    usable = (labels.where(F.col(key).isNotNull() & F.col(label).isin(0, 1))
              .groupBy(F.col(key).alias("__key")).agg(F.max(label).cast("int").alias("label")))
    sizes = {r["label"]: r["count"] for r in usable.groupBy("label").count().collect()}
    half = max_rows // 2
    chosen = None
    for value in (0, 1):
        size = sizes.get(value, 0)
        take = min(size, max(half, max_rows - sizes.get(1 - value, 0)))
        one = (usable.where(F.col("label") == value).orderBy(F.xxhash64("__key"), "__key").limit(take)
               .withColumn("weight", F.lit(size / max(take, 1))))
        chosen = one if chosen is None else chosen.unionByName(one)
    spare = documents.drop("label", "weight", "__key")
    return spare.join(F.broadcast(chosen), spare[key] == F.col("__key")).drop("__key")
