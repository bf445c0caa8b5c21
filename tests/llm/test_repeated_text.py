import hashlib
import random
from collections import Counter

import pytest

from epiroll.llm import repeated_text


def cut_by_counting(texts, length):
    strings = Counter(t[k:k + length] for t in texts for k in range(len(t) - length + 1))
    for t in texts:
        gone = [any(strings[t[s:s + length]] > 1 for s in range(max(0, k - length + 1), min(k, len(t) - length) + 1)) for k in range(len(t))]
        yield bytes(b for b, g in zip(t, gone) if not g), sum(g and not before for g, before in zip(gone, [False, *gone]))


@pytest.mark.parametrize("length, chunk", [(20, 1 << 22), (33, 64)])
def test_cut_matches_a_count_of_all_strings(spark, monkeypatch, length, chunk):
    monkeypatch.setattr(repeated_text, "CHUNK", chunk)
    draw = random.Random(length)
    passages = ["".join(draw.choices("abé ", k=draw.randrange(10, 90))) for _ in range(12)]
    texts = ["".join(draw.choice(passages) if draw.random() < 0.5 else "".join(draw.choices("xyz ", k=25)) for _ in range(6)) for _ in range(40)]
    texts += ["ab" * 60, "a" * 200, "", None, "short", texts[0], texts[0]]
    ids = [*range(len(texts) - 1), len(texts) - 2]  # the last row repeats the one before
    docs = spark.createDataFrame(list(zip(ids, texts, ids)), "doc_id long, text string, key long")
    rows = repeated_text.without_repeats(docs, length).collect()
    data = [(t or "").encode() for t in texts]
    want = sorted((i, len(t), len(t) - len(k), n, hashlib.sha256(k).hexdigest(), k) for i, t, (k, n) in zip(ids, data, cut_by_counting(data, length)))
    assert sorted((*r[:5], bytes(r.kept)) for r in rows) == want


def test_no_documents(no_docs):
    assert repeated_text.without_repeats(no_docs).count() == 0
