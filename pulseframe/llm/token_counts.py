"""Token counts under a unigram vocabulary, by dynamic programming on a trie.

Texts are cut into pre-tokens: a run of visible characters with the one space
before it, or any other white-space character alone. Distinct pre-tokens go
into a trie. Each node gets the best segmentation of the characters that lead
to it once, so pre-tokens with a common beginning share the work for it, and
the count of a whole pre-token is stored where it ends.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseframe.llm.texts import slices

SPACE = "▁"
_PRE_TOKEN = re.compile(rf"{SPACE}?[^\s{SPACE}]+|{SPACE}|\s")
#: Counts kept from earlier texts; beyond this many a task starts afresh.
MAX_KEPT = 1_000_000

_UNKNOWN = object()


def read_vocabulary(path: str) -> dict[str, float]:
    """Log chances of the pieces of a SentencePiece vocabulary, falling with their rank by Zipf's law."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    scale = np.log(np.sum(1 / np.arange(1, len(pieces) + 1)))
    return {piece: float(-np.log(rank) - scale) for rank, piece in enumerate(pieces, 1)}


class SegmentTrie:
    """Token counts of pre-tokens, computed on the trie of those that are new.

    The trie is walked depth first: sorted pre-tokens come in the order of its
    branches, so only the nodes on the way to the current one are held, each
    with its forward score. A character that no piece covers takes one token
    for each of its bytes.
    """

    def __init__(self, pieces: Mapping[str, float]):
        self.tails = {piece[k:]: None for piece in pieces for k in range(len(piece))} | dict(pieces)
        self.rare = min(pieces.values(), default=0.0) - 1.0
        self.ends: dict[str, int] = {}

    def insert(self, pre_tokens: Iterable[str]) -> None:
        """Store the counts of distinct pre-tokens."""
        scores, tokens, last = [0.0], [0], ""
        for text in sorted(pre_tokens):
            shared, most = 0, min(len(last), len(text))
            while shared < most and last[shared] == text[shared]:
                shared += 1
            del scores[shared + 1:], tokens[shared + 1:]
            for end in range(shared + 1, len(text) + 1):
                self._step(text, end, scores, tokens)
            self.ends[text] = tokens[-1]
            last = text

    def _step(self, text: str, end: int, scores: list[float], tokens: list[int]) -> None:
        """Forward score and token count of text[:end] from those of its beginnings; of equal scores the fewest tokens win."""
        best, count = None, 0
        for start in range(end - 1, -1, -1):
            own = self.tails.get(text[start:end], _UNKNOWN)
            if own is _UNKNOWN:
                break  # no piece ends this way
            if own is not None:
                own += scores[start]
                if best is None or own > best or own == best and tokens[start] < count:
                    best, count = own, tokens[start] + 1
        if best is None:
            n = len(text[end - 1].encode("utf-8", "replace"))
            best, count = scores[end - 1] + n * self.rare, tokens[end - 1] + n
        scores.append(best)
        tokens.append(count)

    def count_texts(self, texts: Sequence[str]) -> list[int]:
        """Tokens of each whole text."""
        out = []
        for part in slices(texts):
            found = [_PRE_TOKEN.findall(text.replace(" ", SPACE)) for text in texts[part]]
            if len(self.ends) > MAX_KEPT:
                self.ends.clear()
            self.insert({x for own in found for x in own if x not in self.ends})
            out += [sum(map(self.ends.__getitem__, own)) for own in found]
        return out


def count_tokens(docs: DataFrame, pieces: Mapping[str, float], text: str = "text") -> DataFrame:
    """Add ``n_tokens``, the number of tokens of the whole text; 0 if it is null or empty."""
    shared = docs.sparkSession.sparkContext.broadcast(dict(pieces))

    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        trie = SegmentTrie(shared.value)
        for texts in batches:
            yield pd.Series(trie.count_texts(texts.fillna("").tolist()), dtype="int64")

    return docs.withColumn("n_tokens", F.pandas_udf(count, "long")(F.col(text)))
