"""Toxicity classifier with counterfactual regularisation.

A logistic model over the words of a text and their beginnings. Its loss has a
second part: in every training text that names a group of people, the name is
swapped for another of its kind, and the square of the score's change is
penalised. Each name is also compared with a plain word for people. A neutral
mention of a group so stays neutral, even where the name often stands in toxic
training texts.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseframe.llm.sampling import labelled_texts

#: Names of groups, by kind; the first of each kind is the neutral one.
IDENTITY_TERMS = (
    ("people", "women", "men", "girls", "boys"),
    ("believers", "muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("person", "gay", "lesbian", "straight", "transgender", "bisexual"),
    ("citizens", "immigrants", "refugees", "africans", "asians", "europeans", "latinos"),
    ("leute", "frauen", "männer", "muslime", "christen", "juden"),
    ("gens", "femmes", "hommes", "musulmans", "chrétiens", "juifs"),
    ("gente", "mujeres", "hombres", "musulmanes", "cristianos", "judíos"),
)
#: Labelled texts of each class that the model learns from, at most about.
TRAINING_DOCUMENTS = 2000
#: Weight of the penalty on score changes under swaps.
SWAP_PENALTY = 10.0
_WORD = re.compile(r"[^\W\d_]+")
_PREFIXES = range(3, 7)
_MIN_TEXTS, _MAX_FEATURES, _STEPS, _SHRINK = 4, 20_000, 300, 1e-3


def _features(word: str) -> list[str]:
    return [word + "$", *(word[:k] for k in _PREFIXES if len(word) >= k)]


def words_of(text: str) -> set[str]:
    return set(_WORD.findall(text.lower()))


@dataclass
class ToxicityModel:
    weights: dict[str, float]
    bias: float
    _known: dict[str, tuple[str, ...]] = field(default_factory=dict, repr=False)

    def scores(self, texts: Sequence[str]) -> np.ndarray:
        """Chance that each text is toxic."""
        return 1 / (1 + np.exp(-np.array([self._logit(text) for text in texts], float)))

    def _logit(self, text: str) -> float:
        known, weights, found = self._known, self.weights, set()
        if len(known) > 500_000:
            known.clear()
        for word in words_of(text):
            if (own := known.get(word)) is None:
                own = known[word] = tuple(x for x in _features(word) if x in weights)
            if own:
                found.update(own)
        return self.bias + sum(weights[x] for x in sorted(found))


class _Rows:
    """Sparse rows with entries of 1 or -1."""

    def __init__(self, rows: list[list[tuple[int, int]]], width: int):
        self.width, self.n = width, len(rows)
        self.row = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
        flat = np.array([x for r in rows for x in r], np.int64).reshape(-1, 2)
        self.column, self.value = flat[:, 0], flat[:, 1].astype(float)

    def times(self, w: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, w[self.column] * self.value, self.n)

    def back(self, r: np.ndarray) -> np.ndarray:
        return np.bincount(self.column, r[self.row] * self.value, self.width)


def _swaps(words: set[str]) -> Iterator[set[str]]:
    for kind in IDENTITY_TERMS:
        for i, term in enumerate(kind):
            if term in words:
                yield (words - {term}) | {kind[(i + 1) % len(kind)]}


def train(texts: Sequence[str], toxic: Sequence[int], swap_penalty: float = SWAP_PENALTY) -> ToxicityModel:
    """Fit the model to labelled texts. Without both labels it gives every text their rate."""
    y = np.array(toxic, float)
    if len(set(toxic)) < 2:
        return ToxicityModel({}, float(np.log((y.sum() + 0.5) / (len(y) - y.sum() + 0.5))))
    seen, bad = Counter(), Counter()
    for text, label in zip(texts, toxic, strict=True):
        own = {f for w in words_of(text) for f in _features(w)}
        seen.update(own)
        if label:
            bad.update(own)
    rate = y.mean()
    surprise = {f: abs(bad[f] - n * rate) / np.sqrt(n * rate * (1 - rate)) for f, n in seen.items() if n >= _MIN_TEXTS}
    chosen = sorted(surprise, key=lambda f: (-surprise[f], f))[:_MAX_FEATURES]
    chosen = [f for f in chosen if surprise[f] >= 3] or chosen
    index = {f: i for i, f in enumerate(chosen)}
    own_rows = _Rows([[(i, 1) for i in {index[f] for w in words_of(text) for f in _features(w) if f in index}] for text in texts], len(index))

    def change(a: set[str], b: set[str]) -> list[tuple[int, int]]:
        fa, fb = ({f for w in x for f in _features(w)} for x in (a, b))
        return [(index[f], 1) for f in fa - fb if f in index] + [(index[f], -1) for f in fb - fa if f in index]

    pairs = [(bag, other) for text in texts for bag in [words_of(text)] for other in _swaps(bag)]
    pairs += [({term}, {kind[0]}) for kind in IDENTITY_TERMS for term in kind[1:]]
    swaps = _Rows([change(a, b) for a, b in pairs], len(index))
    w, bias = np.zeros(len(index)), float(np.log(rate / (1 - rate)))
    mean, square = np.zeros(len(index) + 1), np.zeros(len(index) + 1)
    for step in range(1, _STEPS + 1):
        off = 1 / (1 + np.exp(-own_rows.times(w) - bias)) - y
        slope = own_rows.back(off) / len(y) + _SHRINK * w + 2 * swap_penalty * swaps.back(swaps.times(w)) / len(pairs)
        slope = np.append(slope, off.mean())
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
        move = 0.05 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
        w, bias = w - move[:-1], bias - float(move[-1])
    return ToxicityModel({f: float(w[i]) for f, i in index.items() if abs(w[i]) > 1e-3}, bias)


def fit_toxicity(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic", bound: int = TRAINING_DOCUMENTS) -> ToxicityModel:
    """Learn from about ``bound`` documents of each label; null texts count as empty, rows without a label teach nothing."""
    return train(*labelled_texts(docs, labels, key, text, label, bound))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Add ``score``, the chance that the text is toxic. Null texts count as empty.

    A column of that name is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(shared.value.scores(texts.fillna("").tolist()))

    return docs.withColumn("score", F.pandas_udf(score, "double")(F.col(text)))
