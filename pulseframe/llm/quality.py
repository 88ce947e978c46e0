"""Quality classifier by attention-based multiple-instance learning.

A document is a bag of passages of ``PASSAGE_WORDS`` words, and only the bag
has a label. Every passage is encoded, a gated attention learned from the
document labels weighs the passages, and the document's score comes from their
weighted mean. Passages are described by how kinds of characters follow one
another and by how often words repeat, so the model works in any language.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseframe.llm.sampling import labelled_texts
from pulseframe.llm.texts import slices, word_hashes

PASSAGE_WORDS = 50
#: Labelled texts of each class that the model learns from, at most about.
TRAINING_DOCUMENTS = 2000
_HIDDEN, _GATES, _STEPS, _SHRINK, _SPEED = 16, 8, 250, 1e-4, 0.02


def _kinds() -> np.ndarray:
    """Kind of each byte: letters a-z, A-Z, digits, space, line end, full stops and commas, quotes and brackets, other signs, bytes of other scripts."""
    kinds = np.full(256, 7)
    kinds[97:123], kinds[65:91], kinds[48:58], kinds[32], kinds[10], kinds[128:] = 0, 1, 2, 3, 4, 8
    kinds[list(b".,;:?")] = 5
    kinds[list(b"\"'()[]{}")] = 6
    return kinds


_KINDS = _kinds()
_PAIRS = 81
N_FEATURES = _PAIRS + 4


def passages(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Features of all passages in order, and the number of each text's; a text without words has one."""
    words, counts = word_hashes(texts)
    runs = np.maximum(-(-counts // PASSAGE_WORDS), 1)
    out = np.zeros((runs.sum(), N_FEATURES))
    first_word, first_run = np.cumsum(counts) - counts, np.cumsum(runs) - runs
    of_word = np.repeat(first_run, counts) + (np.arange(len(words)) - np.repeat(first_word, counts)) // PASSAGE_WORDS
    total = np.maximum(np.bincount(of_word, minlength=len(out)), 1)
    order = np.lexsort((words, of_word))
    fresh = np.ones(len(words), bool)
    fresh[1:] = (words[order][1:] != words[order][:-1]) | (of_word[order][1:] != of_word[order][:-1])
    again = np.zeros(len(words), bool)
    again[1:] = (words[1:] == words[:-1]) & (of_word[1:] == of_word[:-1])
    parts = [text.encode("utf-8", "replace") for text in texts]
    data = np.frombuffer(b" " + b" ".join(parts) + b" ", np.uint8)
    blank = (data == 32) | ((data >= 9) & (data <= 13))
    starts = np.flatnonzero(blank[:-1] & ~blank[1:]) + 1
    opens = np.ones(len(words), bool)
    opens[1:] = of_word[1:] != of_word[:-1]
    of_byte = np.zeros(len(data), np.int64)
    if len(words):
        at = starts[opens]
        of_byte = np.repeat(np.concatenate((of_word[:1], of_word[opens])), np.diff(np.concatenate(([0], at, [len(data)]))))
    kinds = _KINDS[data]
    pairs = np.bincount(of_byte[:-1] * _PAIRS + kinds[:-1] * 9 + kinds[1:], minlength=len(out) * _PAIRS).reshape(-1, _PAIRS)
    size = np.maximum(pairs.sum(1), 1)
    out[:, :_PAIRS] = np.sqrt(pairs / size[:, None])
    out[:, _PAIRS] = np.bincount(of_word[order][fresh], minlength=len(out)) / total
    out[:, _PAIRS + 1] = np.bincount(of_word, again, len(out)) / total
    out[:, _PAIRS + 2] = np.log(size / total)
    out[:, _PAIRS + 3] = np.log(total)
    return out, runs


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


class QualityModel:
    """Encoder, gated attention and output of the classifier."""

    def __init__(self, weights: dict[str, np.ndarray], centre: np.ndarray, spread: np.ndarray):
        self.weights, self.centre, self.spread = weights, centre, spread

    def attend(self, features: np.ndarray, runs: np.ndarray) -> dict[str, np.ndarray]:
        """Encoded passages, their attention weights, which sum to 1 in each document, and the scores."""
        w, starts = self.weights, np.cumsum(runs) - runs
        x = np.clip((features - self.centre) / self.spread, -5, 5)
        code = np.tanh(x @ w["encode"] + w["shift"])
        view, gate = np.tanh(code @ w["view"]), _sigmoid(code @ w["gate"])
        pull = (view * gate) @ w["pull"]
        share = np.exp(pull - np.repeat(np.maximum.reduceat(pull, starts), runs))
        share /= np.repeat(np.add.reduceat(share, starts), runs)
        bag = np.add.reduceat(code * share[:, None], starts)
        return {"x": x, "code": code, "view": view, "gate": gate, "share": share, "bag": bag, "score": _sigmoid(bag @ w["out"] + w["bias"])}

    def scores(self, texts: Sequence[str]) -> np.ndarray:
        """Chance that each text is of good quality."""
        out = [self.attend(*passages(texts[part]))["score"] for part in slices(texts)]
        return np.concatenate(out) if out else np.zeros(0)


def _slopes(model: QualityModel, features: np.ndarray, runs: np.ndarray, y: np.ndarray, weight: np.ndarray) -> dict[str, np.ndarray]:
    """Gradient of the weighted log loss."""
    w, s, starts = model.weights, model.attend(features, runs), np.cumsum(runs) - runs
    off = (s["score"] - y) * weight
    to_bag = np.repeat(off[:, None] * w["out"], runs, axis=0)
    to_share = (to_bag * s["code"]).sum(1)
    to_pull = s["share"] * (to_share - np.repeat(np.add.reduceat(s["share"] * to_share, starts), runs))
    both = to_pull[:, None] * w["pull"]
    to_view, to_gate = both * s["gate"] * (1 - s["view"] ** 2), both * s["view"] * s["gate"] * (1 - s["gate"])
    to_code = to_bag * s["share"][:, None] + to_view @ w["view"].T + to_gate @ w["gate"].T
    inner = to_code * (1 - s["code"] ** 2)
    return {"encode": s["x"].T @ inner, "shift": inner.sum(0), "view": s["code"].T @ to_view, "gate": s["code"].T @ to_gate,
            "pull": (s["view"] * s["gate"]).T @ to_pull, "out": s["bag"].T @ off, "bias": off.sum(keepdims=True)}


def train(texts: Sequence[str], good: Sequence[int]) -> QualityModel:
    """Fit encoder and attention to labelled texts; both classes weigh alike."""
    y = np.array(good, float)
    parts = [passages(texts[part]) for part in slices(texts)] or [(np.zeros((0, N_FEATURES)), np.zeros(0, np.int64))]
    features, runs = np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])
    rng = np.random.Generator(np.random.PCG64(7))
    sizes = {"encode": (N_FEATURES, _HIDDEN), "shift": (_HIDDEN,), "view": (_HIDDEN, _GATES), "gate": (_HIDDEN, _GATES), "pull": (_GATES,), "out": (_HIDDEN,), "bias": (1,)}
    w = {k: rng.normal(0, 1 / np.sqrt(n[0]), n) for k, n in sizes.items()}
    w["bias"][:] = w["shift"][:] = 0
    if len(set(good)) < 2:
        w["out"][:] = 0
        w["bias"][:] = np.log((y.sum() + 0.5) / (len(y) - y.sum() + 0.5))
        return QualityModel(w, np.zeros(N_FEATURES), np.ones(N_FEATURES))
    model = QualityModel(w, features.mean(0), features.std(0) + 1e-2)
    weight = np.where(y == 1, 0.5 / y.sum(), 0.5 / (len(y) - y.sum()))
    mean, square = ({k: np.zeros_like(v) for k, v in w.items()} for _ in range(2))
    for step in range(1, _STEPS + 1):
        for k, slope in _slopes(model, features, runs, y, weight).items():
            slope = slope + _SHRINK * w[k]
            mean[k] = 0.9 * mean[k] + 0.1 * slope
            square[k] = 0.99 * square[k] + 0.01 * slope ** 2
            w[k] = w[k] - _SPEED * (mean[k] / (1 - 0.9 ** step)) / (np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-8)
    return model


def fit_quality(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality", bound: int = TRAINING_DOCUMENTS) -> QualityModel:
    """Learn from about ``bound`` documents of each label; null texts count as empty, rows without a label teach nothing."""
    return train(*labelled_texts(docs, labels, key, text, label, bound))


def score_quality(docs: DataFrame, model: QualityModel, text: str = "text") -> DataFrame:
    """Add ``score``, the chance that the text is of good quality. Null texts count as empty.

    A column of that name is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(shared.value.scores(texts.fillna("").tolist()))

    return docs.withColumn("score", F.pandas_udf(score, "double")(F.col(text)))
