"""A text quality classifier over learned subword embeddings.

Every word has the vectors of itself and of its character n-grams, found by
hashing into one table; a word that repeats the one before it adds the vector
that all such pairs share.  A document is the average of all its vectors, and a
softmax layer turns that into class probabilities.  Vectors and layer are
learned together by stochastic gradient descent.

The layer is linear, so after training each table row is reduced to what it
adds to the class scores, and scoring a text is a sum over its words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import islice
from operator import eq

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from epiroll.llm.text import words_of

BUCKETS = 1 << 17
NGRAMS = (3, 4)
#: Words turned into table rows at once, to bound the memory of a very long text.
_CHUNK = 1 << 18
#: Table row of every pair of equal neighbouring words.
SAME = xxhash.xxh32_intdigest(b"same word again") % BUCKETS


def repeats(words: list[bytes]) -> int:
    """How many words equal the one before."""
    return sum(map(eq, words, islice(words, 1, None)))


def table_rows(words: list[bytes]) -> Iterator[np.ndarray]:
    """Table rows of a text's words, of their n-grams with a space as end mark, and of repeated words, in parts."""
    for at in range(0, len(words), _CHUNK):
        part = words[at:at + _CHUNK]
        yield np.fromiter(map(xxhash.xxh32_intdigest, part), np.uint32, len(part)) % BUCKETS
        data = np.frombuffer(b" " + b" ".join(part) + b" ", dtype=np.uint8)
        letter = data != 32
        for n in NGRAMS:
            count = len(data) - n + 1
            code, inside = np.zeros(max(count, 0), dtype=np.uint32), np.ones(max(count, 0), dtype=bool)
            for k in range(n) if count > 0 else ():
                code = code * np.uint32(257) + data[k:k + count]
                if 0 < k < n - 1:
                    inside &= letter[k:k + count]
            yield (code[inside] * np.uint32(2654435761)) >> np.uint32(15)
    yield np.full(repeats(words), SAME, dtype=np.uint32)


@dataclass(frozen=True)
class QualityModel:
    """``gains``: what each table row adds to the logit of class 1; ``bias``: the logit of an empty text."""

    gains: np.ndarray
    bias: float

    def scores(self, texts: Iterable[str | None]) -> list[float]:
        """Probability of class 1 for each text."""
        logits = []
        for text in texts:
            total = count = 0
            for rows in table_rows(words_of(text)):
                total += self.gains[rows].sum()
                count += len(rows)
            logits.append(self.bias + total / max(count, 1))
        return (1 / (1 + np.exp(-np.clip(logits, -30, 30)))).tolist()

    def score(self, text: Column) -> Column:
        """``scores`` of a text column."""

        @F.pandas_udf("double")
        def quality(texts: pd.Series) -> pd.Series:
            return pd.Series(self.scores(texts), dtype=float)

        return quality(text)


def fit(texts: Sequence[tuple[str, int]], size: int = 8, epochs: int = 8, rate: float = 0.3, batch: int = 8,
        seed: int = 0) -> QualityModel:
    """Fit on ``(text, label)`` pairs with labels 0 and 1, one step for every ``batch`` texts.

    An average over a long text moves little when its rows move, so each text's
    step is scaled to move its own average by ``rate`` times the gradient.
    """
    draw = np.random.default_rng(seed)
    table = draw.uniform(-1 / size, 1 / size, (BUCKETS, size)).astype(np.float32)
    layer = np.zeros((size, 2), dtype=np.float32)
    labels = np.array([label for _, label in texts], dtype=np.int64)
    shares = (np.bincount(labels, minlength=2) + 0.5) / (len(labels) + 1)
    bias = np.log(shares).astype(np.float32)
    documents = []
    for text, _ in texts:
        rows, times = np.unique(np.concatenate([*table_rows(words_of(text))]), return_counts=True)
        documents.append((rows, (times / max(times.sum(), 1)).astype(np.float32)))
    steps, step = epochs * -(-len(documents) // batch), 0
    for _ in range(epochs):
        for chosen in np.array_split(draw.permutation(len(documents)), -(-len(documents) // batch)) if documents else []:
            pace = rate * (1 - step / steps)
            step += 1
            means = np.stack([documents[k][1] @ table[documents[k][0]] for k in chosen])
            logits = means @ layer + bias
            chances = np.exp(logits - logits.max(axis=1, keepdims=True))
            errors = chances / chances.sum(axis=1, keepdims=True)
            errors[np.arange(len(chosen)), labels[chosen]] -= 1
            pulls = errors @ layer.T
            layer -= pace / len(chosen) * means.T @ errors
            bias -= pace / len(chosen) * errors.sum(axis=0)
            for k, pull in zip(chosen, pulls):
                rows, weights = documents[k]
                if len(rows):
                    table[rows] -= np.outer(pace / (weights @ weights) * weights, pull)
    return QualityModel((table @ (layer[:, 1] - layer[:, 0])).astype(np.float64), float(bias[1] - bias[0]))
