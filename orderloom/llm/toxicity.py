"""Toxicity scores from a counterfactually regularised classifier.

Words and word beginnings, hashed, feed a sparse logistic regression. For each labelled
text that mentions a group of people, the fit also sees the text with the group's name
swapped for another of its kind, and a penalty on the squared difference of the two scores
pulls the names' weights together. A neutral mention of a group therefore does not raise
the score, even where the labelled texts mention that group mostly in toxic context.
"""

from __future__ import annotations

import zlib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from orderloom.llm.ftrl import BITS, FtrlLogistic, labelled_sample, sigmoid
from orderloom.llm.rows import WordMemory, map_texts

# Names of groups of people that may stand in for one another in a sentence.
IDENTITY_TERMS = (
    ("women", "men"),
    ("woman", "man"),
    ("female", "male"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("gay", "lesbian", "bisexual", "transgender", "straight"),
    ("black", "white", "asian", "latino", "arab"),
    ("immigrants", "refugees", "foreigners", "locals"),
    ("deaf", "blind", "disabled"),
    ("frauen", "männer"),
    ("femmes", "hommes"),
    ("mujeres", "hombres"),
)
STRIPPED = ".,;:!?\"'()[]{}<>#*$%&|-_/\\…“”„«»¡¿"
PREFIXES = (4, 5, 6)


class WordFeatures(WordMemory):
    """Packed feature indices of a word: the word itself and its beginnings."""

    def work_out(self, word: str) -> bytes:
        bare = word.strip(STRIPPED).lower()
        keys = [f"w:{bare}"] + [f"{n}:{bare[:n]}" for n in PREFIXES if len(bare) >= n]
        found = [1 + zlib.crc32(k.encode("utf-8", "replace")) % ((1 << BITS) - 1) for k in keys if bare]
        return np.array(found, np.uint32).tobytes()


def text_features(words, known: WordFeatures) -> np.ndarray:
    """Distinct feature indices of a set of words; 0 is the intercept."""
    hashed = np.frombuffer(b"".join(map(known.__getitem__, words)), np.uint32)
    return np.unique(np.append(hashed, np.uint32(0)))


def swap_table(groups: Sequence[Sequence[str]]) -> dict[str, str]:
    """Each identity term with the next one of its group."""
    return {term: group[(i + 1) % len(group)] for group in groups for i, term in enumerate(group)}


@dataclass(frozen=True)
class ToxicityModel:
    weights: np.ndarray

    def score_words(self, words, known: WordFeatures) -> float:
        return float(sigmoid(self.weights[text_features(words, known)].sum()))


def fit_toxicity(documents: DataFrame, labels: DataFrame, label: str = "toxic", key: str = "doc_id",
                 text: str = "text", identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
                 fairness: float = 1.0, max_rows: int = 8_000, passes: int = 4,
                 settings: Mapping[str, float] | None = None) -> ToxicityModel:
    """Fit on at most ``max_rows`` labelled texts (see ``labelled_sample``).

    ``fairness`` weighs the penalty on score changes between a text and its swapped form;
    0 turns it off. Features are made in the tasks that read the texts; the driver receives
    the hashed features of the bounded sample only. A class that the sample overrepresents by
    more than 20 times keeps a weight of 20, so that single texts do not rule the fit. Without any
    labelled text every score is 0.5.
    """
    swaps = swap_table(identity_terms)

    def make_step():
        known = WordFeatures()

        def step(texts):
            own, swapped = [], []
            for t in texts:
                words = set(t.split())
                own.append(text_features(words, known).tobytes())
                named = {w: swaps[b] for w in words if (b := w.strip(STRIPPED).lower()) in swaps}
                swapped.append(text_features({named.get(w, w) for w in words}, known).tobytes() if named else None)
            return own, swapped

        return step

    sample = labelled_sample(documents.select(key, text), labels, label, key, max_rows)
    featured = map_texts(sample, text, {"own": "binary", "swapped": "binary"}, make_step, keep=[key, "label", "weight"])
    rows = featured.dropDuplicates([key]).drop(key).toArrow().to_pylist()
    rows.sort(key=lambda r: zlib.crc32(r["own"]))
    learner = FtrlLogistic(**{"alpha": 0.5, "l1": 0.6, **(settings or {})})
    for _ in range(passes):
        for r in rows:
            at = np.frombuffer(r["own"], np.uint32)
            weight = min(r["weight"], 20.0)
            learner.step(at, weight * (sigmoid(learner.weights(at).sum()) - r["label"]))
            if r["swapped"] and fairness:
                other = np.frombuffer(r["swapped"], np.uint32)
                gone, come = np.setdiff1d(at, other), np.setdiff1d(other, at)
                change = learner.weights(gone).sum() - learner.weights(come).sum()
                learner.step(gone, fairness * weight * change / max(1, len(gone)))
                learner.step(come, -fairness * weight * change / max(1, len(come)))
    return ToxicityModel(learner.weights().astype(np.float32))


def score_toxicity(documents: DataFrame, model: ToxicityModel, text: str = "text", score: str = "toxicity",
                   keep=None) -> DataFrame:
    """Add ``score`` (0 to 1, higher is likelier toxic) of each whole text.

    An empty or null text gets the score of the intercept alone. Repeated rows get equal
    scores; an input column named like ``score`` gives way to it.
    """

    def make_step():
        known = WordFeatures()
        return lambda texts: ([model.score_words(set(t.split()), known) for t in texts],)

    return map_texts(documents, text, {score: "double"}, make_step, keep)
