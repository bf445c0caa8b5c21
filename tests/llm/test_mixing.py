import random

import pytest

from epiroll.llm import mixing


def fill_by_rounds(sizes, share=1.5, most=2.0, weights=(5, 2, 1)):
    """Targets found by dividing, cutting off and dividing the excess again until nothing is above its cap."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[k % len(weights)] for k, s in enumerate(names)}
    fixed, budget = {}, share * sum(sizes.values())
    while True:
        rest = [s for s in names if s not in fixed]
        left = budget - sum(fixed.values())
        goal = {s: left * weight[s] / sum(weight[x] for x in rest) for s in rest}
        above = [s for s in rest if goal[s] > most * sizes[s]]
        if not above:
            return fixed | goal
        fixed |= {s: most * sizes[s] for s in above}


@pytest.mark.parametrize("seed", range(4))
def test_targets_match_division_in_rounds(spark, seed):
    draw = random.Random(seed)
    sizes = {name: draw.choice([0, 5, 100, 1_000, 50_000]) + 1 for name in ["a", "B", "é", "z", "", None, "m"]}
    frame = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    got = {r.source: r.target for r in mixing.targets(frame).collect()}
    assert got == pytest.approx(fill_by_rounds(sizes))


@pytest.mark.parametrize("broadcast_sources", [50_000, 0])
def test_words_taken_come_near_the_targets(spark, monkeypatch, broadcast_sources):
    monkeypatch.setattr(mixing, "BROADCAST_SOURCES", broadcast_sources)
    docs = spark.range(6_000).selectExpr("id AS doc_id", "repeat('w ', 5 + id % 7) AS text", "if(id % 3 = 0, 'hot', 's' || id % 5) AS source")
    mix = mixing.mixed(docs).selectExpr("source", "mix.*").cache()
    for row in mix.selectExpr("source", "size * copies AS taken", "target", "source_size").groupBy("source", "target").sum("taken").collect():
        assert row["sum(taken)"] == pytest.approx(row.target, rel=0.1)
    assert mix.where("copies > 2").count() == 0 and mix.count() == 6_000
    again = mixing.repeated(docs)
    assert again.schema == docs.schema
    assert sorted(again.collect()) == sorted(mixing.repeated(docs).collect())


def test_odd_rows(odd_docs, no_docs):
    mix = mixing.mixed(odd_docs)
    assert mix.count() == odd_docs.count()
    assert {r.doc_id: r.mix["size"] for r in mix.where("doc_id IN (4, 5, 6)").collect()} == {4: 0, 5: 0, 6: 0}
    assert mixing.repeated(odd_docs).schema == odd_docs.schema
    assert mixing.repeated(no_docs).count() == 0
