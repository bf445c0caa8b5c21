import random

import numpy as np
import pytest
import xxhash

from epiroll.llm import simhash


def plain_fingerprint(text, shingle=4):
    """Bit by bit, as the definition reads."""
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = [w for w in lowered.translate(dict.fromkeys(map(ord, "\t\n\x0b\x0c\r"), " ")).split(" ") if w]
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[k:k + shingle]).encode(), 42) for k in range(max(1, len(words) - shingle + 1))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def roots_by_all_pairs(prints, bits):
    root = {p: p for p in prints}

    def find(p):
        while root[p] != p:
            p = root[p]
        return p

    for a in prints:
        for b in prints:
            if (a ^ b).bit_count() <= bits:
                root[max(find(a), find(b))] = min(find(a), find(b))
    return {p: find(p) for p in prints}


def test_fingerprints(odd_docs):
    got = odd_docs.select("text", simhash.fingerprints(odd_docs.text, 4).alias("print")).collect()
    assert all(r.print % 2**64 == plain_fingerprint(r.text) for r in got)


def scattered(seed, count):
    """Clusters whose members drift away a few bits at a time, among unrelated fingerprints."""
    draw, prints = random.Random(seed), [0]
    for _ in range(count):
        one = draw.choice(prints) if draw.random() < 0.7 else draw.getrandbits(64)
        prints.append(one ^ sum(1 << b for b in draw.sample(range(64), draw.choice([1, 3, 4, 5, 6]))))
    return sorted(set(prints))


@pytest.mark.parametrize("block", [2_000, 7])
def test_groups_match_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(simhash, "BLOCK", block)
    prints = scattered(block, 300)
    frame = spark.createDataFrame([(int(p),) for p in np.array(prints, dtype=np.uint64).view(np.int64)], "print long")
    links = [(r.a % 2**64, r.b % 2**64) for r in simhash.links(frame, bits=4).collect()]
    assert all((a ^ b).bit_count() <= 4 for a, b in links)
    want, root = roots_by_all_pairs(prints, 4), {p: p for p in prints}
    for _ in prints:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    assert root == want


def test_documents_and_their_groups(spark, odd_docs, no_docs):
    found = simhash.near_duplicates(odd_docs).collect()
    assert len(found) == odd_docs.count()
    group = {r.doc_id: r.component_id for r in found if r.doc_id != 3}
    assert group == {1: 1, 2: 1, 4: 4, 5: 4, 6: 4, 7: 7, 8: 8, None: None}
    assert {r.component_id for r in found if r.doc_id == 3} == {1, 3}
    kept = simhash.one_of_each_group(odd_docs)
    assert kept.schema == odd_docs.schema
    assert sorted((r.doc_id or 0) for r in kept.collect()) == [0, 1, 3, 4, 7, 8]
    assert simhash.one_of_each_group(no_docs).count() == 0


def test_components_of_a_long_chain(spark):
    from epiroll.llm.components import components

    order = list(range(60))
    random.Random(5).shuffle(order)
    links = spark.createDataFrame(list(zip(order, order[1:])) + [(100, 101), (100, 100)], "a long, b long")
    assert dict(components(links).collect()) == {k: 0 for k in range(1, 60)} | {101: 100}
