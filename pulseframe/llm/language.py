"""Language identification by prediction by partial matching (PPM).

Each language has a tree of byte contexts of up to ``ORDER`` bytes. A byte seen
after a context costs its share there; any other pays the context's escape
probability and is predicted by the next shorter context among the bytes not
yet excluded (escape method C). The counts are frozen after training, so every
text gets an exact code length in bits per language, and the shortest wins.

The trees become one table of code lengths by context, byte and language. Texts
are looked up in it whole, many at a time.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseframe.llm.sampling import bounded_sample
from pulseframe.llm.texts import slices

ORDER = 3
#: Documents of each language that the trees are learned from, at most about.
TRAINING_DOCUMENTS = 500
#: Answer for texts without a letter.
UNDETERMINED = "und"
#: How many deviations above nearly all of its training documents a text may take, and by how many bits single bytes vary.
DEVIATIONS, BYTE_SPREAD = 4, 3.0


@dataclass
class LanguageModel:
    """Frozen context trees of several languages.

    ``codes`` maps bytes to symbols (0: never seen in training), ``context``
    the last ``ORDER`` symbols to the longest known context, and ``bits`` a
    context and the next symbol to its code length in each language. ``usual``
    has the training documents' bits per byte: what 99 % keep to, and the deviation.
    """

    languages: list[str]
    codes: np.ndarray
    context: np.ndarray
    bits: np.ndarray
    usual: np.ndarray

    def code_lengths(self, texts: Sequence[str]) -> np.ndarray:
        """Bits that each text takes in each language."""
        out = [self._code_lengths(texts[part]) for part in slices(texts)]
        return np.concatenate(out) if out else np.zeros((0, len(self.languages)))

    def fits(self, texts: Sequence[str], bits: np.ndarray, language: np.ndarray) -> np.ndarray:
        """Whether each text's bits in its language are usual there. Short texts may vary more."""
        size = np.maximum([len(text.encode("utf-8", "replace")) for text in texts], 1)
        most, deviation = self.usual[language].T
        return bits / size <= most + DEVIATIONS * np.hypot(deviation, BYTE_SPREAD / np.sqrt(size))

    def _code_lengths(self, texts: Sequence[str]) -> np.ndarray:
        symbols, starts, pads = _symbols(texts, self.codes)
        known = self.context[_contexts(symbols, len(self.codes_used))]
        bits = self.bits[known * len(self.codes_used) + symbols]
        bits[pads] = 0
        return np.add.reduceat(bits, starts, axis=0, dtype=np.float64)

    @property
    def codes_used(self) -> range:
        return range(int(self.codes.max()) + 1)


def _symbols(texts: Sequence[str], codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Symbols of all texts, each after ``ORDER`` unseen ones; where texts start; where those pads are."""
    parts = [text.encode("utf-8", "replace") for text in texts]
    gap = bytes(ORDER)
    symbols = codes[np.frombuffer(gap + gap.join(parts) + gap, np.uint8)]
    sizes = np.array([len(p) + ORDER for p in parts])
    starts = ORDER + np.cumsum(sizes) - sizes
    pads = (np.concatenate((starts, [len(symbols)]))[:, None] - np.arange(1, ORDER + 1)).ravel()
    symbols[pads] = 0
    return symbols, starts, pads


def _contexts(symbols: np.ndarray, n: int, order: int = ORDER) -> np.ndarray:
    """Number of the ``order`` symbols before each place."""
    out = np.zeros(len(symbols), np.int64)
    for k in range(order, 0, -1):
        out *= n
        out[k:] += symbols[:-k]
    return out


def train(texts: Mapping[str, Sequence[str]]) -> LanguageModel:
    """Context trees of the given languages' texts."""
    if not texts:
        return LanguageModel([], np.zeros(256, np.int64), np.zeros(1, np.int32), np.zeros((1, 0), np.float32), np.zeros((0, 2)))
    languages = sorted(texts)
    seen = np.zeros(256, bool)
    for own in texts.values():
        for text in own:
            seen[np.frombuffer(text.encode("utf-8", "replace"), np.uint8)] = True
    codes = np.where(seen, np.cumsum(seen), 0).astype(np.int32)
    n = int(seen.sum()) + 1
    runs = {name: _symbols(texts[name], codes)[0] for name in languages}
    chance = np.full((len(languages), 1, n), 1.0 / 256)
    chance[:, :, 0] = (257 - n) / 256
    numbers, offset = np.zeros(1, np.int64), 0
    levels, context = [], np.zeros((n,) * ORDER, np.int32)
    for order in range(ORDER + 1):
        shorter = numbers
        numbers = np.unique(np.concatenate([np.unique(_grams(runs[name], n, order) // n) for name in languages])) if order else np.zeros(1, np.int64)
        parent = np.searchsorted(shorter, numbers % n ** max(order - 1, 0))
        chance = np.stack([_predict(_counts(_grams(runs[name], n, order), numbers, n), chance[i][parent]) for i, name in enumerate(languages)])
        for at, number in enumerate(numbers.tolist() if order else []):
            suffix = [number // n ** k % n for k in range(order)][::-1]
            context[(..., *suffix)] = offset + at
        offset += len(numbers)
        levels.append(-np.log2(chance).transpose(1, 2, 0).reshape(-1, len(languages)).astype(np.float32))
    model = LanguageModel(languages, codes, context.ravel(), np.concatenate(levels), np.zeros((len(languages), 2)))
    for i, name in enumerate(languages):
        own = [text for text in texts[name] if text]
        if own:
            rates = model.code_lengths(own)[:, i] / [len(text.encode("utf-8", "replace")) for text in own]
            model.usual[i] = np.quantile(rates, 0.99), 1.4826 * np.median(np.abs(rates - np.median(rates)))
    return model


def _counts(grams: np.ndarray, numbers: np.ndarray, n: int) -> np.ndarray:
    """How often each symbol follows each of the contexts."""
    kinds, often = np.unique(grams, return_counts=True)
    out = np.zeros((len(numbers), n), np.int32)
    out[np.searchsorted(numbers, kinds // n), kinds % n] = often
    return out


def _grams(symbols: np.ndarray, n: int, order: int) -> np.ndarray:
    """Numbers of all runs of ``order`` + 1 symbols inside texts."""
    out, inside = np.zeros(max(len(symbols) - order, 0), np.int64), np.ones(max(len(symbols) - order, 0), bool)
    for k in range(order + 1):
        own = symbols[k:len(symbols) - order + k]
        out = out * n + own
        inside &= own > 0
    return out[inside]


def _predict(counts: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Chance of each symbol after each context, given its counts there and its chance after the shorter one."""
    total, kinds = counts.sum(1, keepdims=True), (counts > 0).sum(1, keepdims=True)
    left = np.where(counts > 0, 0, shorter)
    escape = np.where(total > 0, kinds / np.maximum(total + kinds, 1), 1.0)
    return np.where(counts > 0, counts / np.maximum(total + kinds, 1), escape * left / np.maximum(left.sum(1, keepdims=True), 1e-300))


def fit_languages(rows: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang", bound: int = TRAINING_DOCUMENTS) -> LanguageModel:
    """Learn the languages in ``lang`` from about ``bound`` documents of each.

    Rows without text or language teach nothing.
    """
    sample = bounded_sample(rows.where(F.col(text).isNotNull()), key, lang, bound)
    texts: dict[str, list[str]] = {}
    for row in sample.select(text, lang).toLocalIterator():
        texts.setdefault(row[1], []).append(row[0])
    return train(texts)


def identify_languages(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score``, the share of that language among the likelihoods of all, and ``fits``.

    ``fits`` tells whether the text takes about as many bits per byte as the
    documents that the language was learned from; texts in other languages take more.

    Texts that are null or have no letter get ``und`` with score 0, and so do
    all texts if the model knows no language.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        own = shared.value
        names = np.array(own.languages, dtype=object)
        for texts in batches:
            bits = own.code_lengths(texts.fillna("").tolist())
            share = np.exp2(bits.min(1, keepdims=True) - bits)
            yield pd.DataFrame({"lang_pred": names[bits.argmin(1)], "score": 1 / share.sum(1),
                                "fits": own.fits(texts.fillna("").tolist(), bits.min(1), bits.argmin(1))})

    if not model.languages:
        return docs.withColumns({"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0), "fits": F.lit(False)})
    found = F.pandas_udf(predict, "lang_pred string, score double, fits boolean")(F.col(text))
    written = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    return (docs.withColumn("_found", found)
            .withColumns({"lang_pred": F.when(written, F.col("_found.lang_pred")).otherwise(UNDETERMINED),
                          "score": F.when(written, F.col("_found.score")).otherwise(0.0),
                          "fits": written & F.col("_found.fits")})
            .drop("_found"))
