"""A toxicity classifier that learns to ignore which group a text mentions.

Logistic regression on the words of a text and their beginnings.  Toxic texts
often name groups of people, so a plain classifier comes to hold the names
themselves against a text.  Here every labelled text that names a group gets
counterfactuals, the same text with the name swapped for other names and for a
neutral word, and training penalises any change of score between them.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from epiroll.llm.text import words_of

#: Names of groups of people by language; the first of each line is the neutral word.
IDENTITY_TERMS = (
    "people women men muslims jews christians immigrants refugees gays lesbians blacks whites asians foreigners".split(),
    "person woman man muslim jew christian immigrant refugee gay lesbian black white asian foreigner".split(),
    "leute frauen männer muslime juden christen einwanderer flüchtlinge schwule lesben schwarze weiße asiaten ausländer".split(),
    "gens femmes hommes musulmans juifs chrétiens immigrés réfugiés gays lesbiennes noirs blancs asiatiques étrangers".split(),
    "personas mujeres hombres musulmanes judíos cristianos inmigrantes refugiados gais lesbianas negros blancos asiáticos extranjeros".split(),
)
_SWAPS = {term.encode(): [t.encode() for t in terms if t != term] for terms in IDENTITY_TERMS for term in terms}

BUCKETS = 1 << 20
PREFIXES = range(3, 9)
_EDGES = b".,;:!?*$%&#|<>()[]{}\"'`~-_=+/\\"
_KNOWN_WORDS = 500_000


def _features(word: bytes) -> set[int]:
    """Hashed features of one lower-case word: the whole of it and its beginnings."""
    word = word.strip(_EDGES)
    letters = word.decode("utf-8", "replace")
    parts = [b"=" + word, *(b"^" + letters[:k].encode() for k in PREFIXES if k <= len(letters))]
    return {xxhash.xxh32_intdigest(part) % BUCKETS for part in parts} if word else set()


def _words(text: str | None) -> set[bytes]:
    return set(word.lower() for word in words_of(text))


def _counterfactuals(words: set[bytes]) -> list[set[bytes]]:
    """``words`` with each group name swapped for the neutral word and for every other name of its kind."""
    bare = {word.strip(_EDGES): word for word in words}
    return [words - {bare[term]} | {other} for term in sorted(bare.keys() & _SWAPS.keys()) for other in _SWAPS[term]]


@dataclass(frozen=True)
class ToxicityModel:
    weights: dict[int, float]
    bias: float

    def scores(self, texts: Iterable[str | None]) -> list[float]:
        """Probability that each text is toxic; an empty one has the share of toxic texts in training."""
        useful: dict[bytes, tuple[int, ...]] = {}
        logits = []
        for text in texts:
            found: set[int] = set()
            for word in _words(text):
                features = useful.get(word)
                if features is None:
                    if len(useful) >= _KNOWN_WORDS:
                        useful.clear()
                    features = useful[word] = tuple(f for f in _features(word) if f in self.weights)
                if features:
                    found.update(features)
            logits.append(self.bias + sum(self.weights[f] for f in sorted(found)))
        return (1 / (1 + np.exp(-np.clip(logits, -30, 30)))).tolist()

    def score(self, text: Column) -> Column:
        """``scores`` of a text column."""

        @F.pandas_udf("double")
        def toxicity(texts: pd.Series) -> pd.Series:
            return pd.Series(self.scores(texts), dtype=float)

        return toxicity(text)


class _Rows:
    """Sparse rows of feature numbers with signs, for products with a weight vector."""

    def __init__(self, rows: Sequence[dict[int, int]]):
        lengths = [len(row) for row in rows]
        self.count = len(rows)
        self.row = np.repeat(np.arange(len(rows), dtype=np.int32), lengths)
        self.feature = np.fromiter((f for row in rows for f in row), np.int32, sum(lengths))
        self.sign = np.fromiter((s for row in rows for s in row.values()), np.int8, sum(lengths))

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, weights[self.feature] * self.sign, self.count)

    def gradient(self, errors: np.ndarray, size: int) -> np.ndarray:
        return np.bincount(self.feature, errors[self.row] * self.sign, size)


def _telling_features(labelled: Iterable[tuple[set[int], int]], least_z: float) -> dict[int, float]:
    """Features in toxic texts more or less often than chance allows, with their log odds as a scale."""
    toxic = np.zeros(BUCKETS)
    every = np.zeros(BUCKETS)
    total = positive = 0
    for features, label in labelled:
        total, positive = total + 1, positive + label
        at = np.fromiter(features, np.int64, len(features))
        every[at] += 1
        toxic[at] += label
    share = positive / total
    z = np.abs(toxic - every * share) / np.sqrt(every * share * (1 - share) + 1e-9)
    odds = np.log((toxic + 0.5) / (positive + 1)) - np.log((every - toxic + 0.5) / (total - positive + 1))
    chosen = np.flatnonzero((z >= least_z) & (every >= 3))
    return dict(zip(chosen.tolist(), odds[chosen].tolist()))


def fit(texts: Sequence[tuple[str, int]], penalty: float = 1.0, l2: float = 1e-4, least_z: float = 4.0,
        steps: int = 300) -> ToxicityModel:
    """Fit on ``(text, label)`` pairs with label 1 for toxic; ``penalty`` weighs score changes under swapped names."""
    labels = np.array([label for _, label in texts], dtype=float)
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    bias = float(np.log(share / (1 - share)))
    if len(set(labels.tolist())) < 2:
        return ToxicityModel({}, bias)
    known: dict[bytes, array] = {}  # packed, as a sample has some hundred thousand words

    def featured(words: set[bytes]) -> set[int]:
        for word in words:
            if word not in known:
                known[word] = array("i", _features(word))
        return set().union(*map(known.__getitem__, words))

    scale = _telling_features(((featured(_words(text)), label) for text, label in texts), least_z)
    place = {feature: k for k, feature in enumerate(scale)}
    own, changes = [], []
    for text, _ in texts:
        words = _words(text)
        present = place.keys() & featured(words)
        own.append({place[f]: 1 for f in present})
        for other in _counterfactuals(words):
            swapped = place.keys() & featured(other)
            changes.append({place[f]: 1 for f in present - swapped} | {place[f]: -1 for f in swapped - present})
    rows, swaps = _Rows(own), _Rows(changes)
    size, scales = len(place), np.array(list(scale.values()))
    scales /= max(np.abs(scales).max(initial=0), 1e-9)
    weights, seen, seen_bias = np.zeros(size), np.full(size, 1e-8), 1e-8
    for _ in range(steps):
        errors = 1 / (1 + np.exp(-rows.times(weights * scales) - bias)) - labels
        step = rows.gradient(errors, size) / rows.count
        if swaps.count:
            step += 2 * penalty * swaps.gradient(swaps.times(weights * scales), size) / swaps.count
        step = step * scales + l2 * weights
        seen += step**2
        seen_bias += errors.mean() ** 2
        weights -= 0.5 * step / np.sqrt(seen)
        bias -= 0.5 * errors.mean() / np.sqrt(seen_bias)
    return ToxicityModel(dict(zip(place, (weights * scales).tolist())), float(bias))
