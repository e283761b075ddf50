"""Text quality scores: logistic regression over hashed word n-grams, fitted by
follow-the-regularised-leader updates and applied as a sparse dot product.

Each word counts twice: as itself, and as its form (runs of letters, capitals, digits and
each symbol), so that shouting, tables and stray symbols are known from words never seen.
Features are the single words and the pairs of neighbours of both kinds.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from orderloom.llm.ftrl import BITS, FtrlLogistic, labelled_sample, sigmoid
from orderloom.llm.rows import WordMemory, map_texts

FORMS = ((re.compile(r"[^\W\d_]+"), lambda m: "A" if m[0].isupper() and len(m[0]) > 1 else "a"),
         (re.compile(r"\d+"), lambda m: "0"),
         (re.compile(r"([^\w\s])\1+"), lambda m: m[1] * 2))


class WordHashes(WordMemory):
    """Two packed 32-bit hashes of a word: of itself in lower case and of its form."""

    def work_out(self, word: str) -> bytes:
        form = word
        for pattern, repl in FORMS:
            form = pattern.sub(repl, form)
        pair = [zlib.crc32(x.encode("utf-8", "replace")) for x in (word.lower(), "form " + form[:40])]
        return np.array(pair, np.uint32).tobytes()


def ngram_features(words: list[str], known: WordHashes) -> np.ndarray:
    """Distinct hashed indices of single words and neighbouring pairs; 0 is the intercept."""
    hashed = np.frombuffer(b"".join(map(known.__getitem__, words)), np.uint32).reshape(-1, 2)
    pairs = hashed[:-1] * np.uint32(2654435761) + hashed[1:] * np.uint32(40503) + np.uint32(1)
    mixed = np.concatenate([hashed.ravel(), pairs.ravel()])
    mixed = (mixed ^ (mixed >> np.uint32(15))) * np.uint32(2246822519)
    return np.unique(np.append(mixed >> np.uint32(32 - BITS), np.uint32(0)))


@dataclass(frozen=True)
class QualityModel:
    weights: np.ndarray

    def score(self, words: list[str], known: WordHashes) -> float:
        at = ngram_features(words, known)
        return float(sigmoid(self.weights[at].sum() * scale(at)))


def scale(at: np.ndarray) -> float:
    """Value of each feature: texts of any length get vectors of one length."""
    return 8.0 / np.sqrt(len(at))


def fit_quality(documents: DataFrame, labels: DataFrame, label: str = "quality", key: str = "doc_id",
                text: str = "text", max_rows: int = 6_000, passes: int = 4,
                settings: Mapping[str, float] | None = None) -> QualityModel:
    """Fit on at most ``max_rows`` labelled texts (see ``labelled_sample``). Features are
    made in the tasks that read the texts; the driver receives those of the bounded sample
    only. A text weighs at most 20 times, however rare its class in the sample. Without any
    labelled text every score is 0.5."""

    def make_step():
        known = WordHashes()
        return lambda texts: ([ngram_features(t.split(), known).tobytes() for t in texts],)

    sample = labelled_sample(documents.select(key, text), labels, label, key, max_rows)
    featured = map_texts(sample, text, {"own": "binary"}, make_step, keep=[key, "label", "weight"])
    rows = featured.dropDuplicates([key]).drop(key).toArrow().to_pylist()
    rows.sort(key=lambda r: zlib.crc32(r["own"]))
    learner = FtrlLogistic(**{"alpha": 0.3, "l1": 0.3, **(settings or {})})
    for _ in range(passes):
        for r in rows:
            at = np.frombuffer(r["own"], np.uint32)
            value = scale(at)
            error = sigmoid(learner.weights(at).sum() * value) - r["label"]
            learner.step(at, min(r["weight"], 20.0) * error * value)
    return QualityModel(learner.weights().astype(np.float32))


def score_quality(documents: DataFrame, model: QualityModel, text: str = "text", score: str = "quality",
                  keep=None) -> DataFrame:
    """Add ``score`` (0 to 1, higher is likelier good) of each whole text. An empty or null
    text gets the score of the intercept alone; an input column named like ``score`` gives
    way to it."""

    def make_step():
        known = WordHashes()
        return lambda texts: ([model.score(t.split(), known) for t in texts],)

    return map_texts(documents, text, {score: "double"}, make_step, keep)
