import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from epiroll.llm import katz
from epiroll.llm.text import remainder_of_id


def tokens(text):
    return [w for w in (text or "").lower().split()] + [None]


def counted_rare(counts):
    times = Counter(counts.values())
    return katz.discounts([times[r] for r in range(1, katz.RARE + 2)])


def histories(text):
    """Each token of a text with up to two before it; the first has the end of a text before it."""
    own = [None, *tokens(text)]
    return [(tuple(own[max(at - 2, 0):at]), own[at]) for at in range(1, len(own))]


class PlainKatz:
    """The same model with plain dictionaries."""

    def __init__(self, texts):
        self.counts = [Counter(), Counter(), Counter()]
        for text in texts:
            for history, word in histories(text):
                for n in range(len(history) + 1):
                    self.counts[n][(*history[len(history) - n:], word)] += 1
        self.words = Counter({w: n for (w,), n in self.counts[0].items()})
        self.total = sum(self.words.values())
        self.shares = list(map(counted_rare, self.counts))
        self.unknown = 1 - sum(self.probability((), w) for w in self.words)

    def probability(self, history, word):
        n, own = len(history), (*history, word)
        if own in self.counts[n]:
            return katz.discounted(np.array(self.counts[n][own]), self.shares[n]) / (self.counts[n - 1][history] if n else self.total)
        if not n:
            return self.unknown
        seen = [s[-1] for s in self.counts[n] if s[:-1] == history]
        weight = (1 - sum(self.probability(history, w) for w in seen)) / (1 - sum(self.probability(history[1:], w) for w in seen))
        return weight * self.probability(history[1:], word)


@pytest.mark.parametrize("chunk, bucket", [(katz.CHUNK, katz.BUCKET), (40, 100)])
def test_scores_match_a_plain_model_token_by_token(spark, monkeypatch, chunk, bucket):
    monkeypatch.setattr(katz, "CHUNK", chunk)
    monkeypatch.setattr(katz, "BUCKET", bucket)
    texts = [f"the {'cat' if k % 3 else 'dog'} w{k % 17} sat on the x{k} {'mat' if k % 2 else 'MAT'}" for k in range(60)]
    probes = ["The cat sat on a zebra", "", None, texts[5], "zebra zebra", "sat dog the the", "on the x1 sat on the cat w1 sat", "the cat w3 sat"]
    docs = spark.createDataFrame(list(enumerate(texts + probes)), "doc_id long, text string").repartition(3)
    got = {r.doc_id: r for r in katz.scored(docs, F.col("doc_id") >= 60).collect()}
    plain = PlainKatz(texts)
    for history in {h for text in texts[:9] + probes for h, _ in histories(text)}:
        assert sum(plain.probability(history, w) for w in [*plain.words, "never seen"]) == pytest.approx(1)
    for number, text in enumerate(texts + probes):
        own, row = tokens(text), got[number]
        assert row.score == pytest.approx(sum(math.log10(plain.probability(h, w)) for h, w in histories(text)))
        assert row.base_score == pytest.approx(sum(math.log10((plain.words[t] + 1) / (plain.total + len(plain.words) + 1)) for t in own))
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(own), sum(t in plain.words for t in own), plain.total)


def test_odd_rows_and_held_out_texts(odd_docs, no_docs):
    rows = katz.scored(odd_docs, remainder_of_id("doc_id", 7) == 2).collect()
    assert len(rows) == odd_docs.count() and all(r.score < 0 for r in rows)
    assert katz.scored(no_docs, remainder_of_id("doc_id", 7) == 2).count() == 0
    assert all(r.train_tokens == 0 for r in katz.scored(odd_docs, F.lit(True)).collect())


def test_held_out_texts_are_likelier_than_by_word_counts(spark, small_dir):
    from epiroll.llm import jobs

    own, base = jobs.language_model_scores(spark, small_dir).where("held_out").selectExpr("sum(score)", "sum(base_score)").first()
    assert base < own < 0
