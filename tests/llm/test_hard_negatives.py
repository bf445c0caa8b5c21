import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from epiroll.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, score int"


def by_hand(rows, scale=256):
    whole = [(i, lab, [math.floor(scale * float(np.float32(x))) for x in v]) for i, v, lab in rows
             if None not in (i, v, lab) and all(x is not None and math.isfinite(x) for x in v)]
    most = 1 << 62
    out = []
    for a, label, vector in whole:
        if a % 10:
            continue
        scored = sorted((-max(-most, min(most, sum(x * y for x, y in zip(vector, w)))), i, lab) for i, lab, w in whole)
        for ps, p, _ in [s for s in scored if s[2] == label and s[1] != a][:5]:
            fit = [s for s in scored if s[2] != label and 30 * -ps <= 100 * -s[0] <= 90 * -ps][:10]
            out += [(a, p, k, i, -ps, -ns) for k, (ns, i, _) in enumerate(fit, 1)]
    return sorted(out)


@pytest.mark.parametrize("block_rows, group, step", [(25_000, 2_000, 1_024), (30, 2, 8)])
def test_equals_brute_force_on_odd_rows(spark, monkeypatch, block_rows, group, step):
    for name, value in (("BLOCK_ROWS", block_rows), ("GROUP_ANCHORS", group), ("STEP", step), ("CLUSTERS", 3)):
        monkeypatch.setattr(hard_negatives, name, value)
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(4, 6))
    # made-up vectors near four centres, with ties, zeros, short and unusable ones
    rows = [(i, (centres[i % 4] + draw.normal(size=6) / 2).tolist(), int(draw.integers(3))) for i in range(240)]
    rows += [(300 + i, rows[i][1], rows[i][2]) for i in range(40)]
    rows += [(400, [0.0] * 6, 1), (410, [1.0, 2.0], 0), (420, [], 0), (430, None, 1), (440, [1.0, None, 0.0, 0.0, 0.0, 0.0], 1),
             (450, [float("nan")] * 6, 1), (460, [float("inf")] + [0.0] * 5, 2), (470, rows[0][1], None), (480, [1e4] * 6, 7), (490, [1e30, 0.0, 0.0], 8), (491, [1e30, 0.0, 0.0], 8)]
    vectors = spark.createDataFrame([(*r, 0) for r in rows], SCHEMA)
    assert sorted(map(tuple, hard_negatives.mined(vectors, F.col("vec_id") % 10 == 0).collect())) == by_hand(rows)


def test_no_rows_and_no_anchors(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert hard_negatives.mined(empty, F.lit(True)).count() == 0
    one = spark.createDataFrame([(1, [1.0], 1, 0)], SCHEMA)
    assert hard_negatives.mined(one, F.lit(False)).count() == hard_negatives.mined(one, F.lit(True)).count() == 0


def test_scores_beyond_doubles_are_exact():
    big = np.array([[2.0**31, 1.0]])
    assert hard_negatives._scores(big, np.array([[2.0**30, 3.0]])).tolist() == [[2**61 + 3]]


def test_a_walk_stops_early():
    draw = np.random.default_rng(5)
    anchors = np.array([[1000.0, 0, 0], [990, 30, 0]])
    vectors = np.round(draw.normal(size=(5_000, 3)) * 100)
    shared = hard_negatives.SharedList(np.arange(5_000), np.zeros(5_000, dtype=int), vectors, anchors)
    read = []
    shared.best(anchors[0], lambda ids, labels: read.append(len(ids)) or np.ones(len(ids), dtype=bool), [(-(1 << 62), 1 << 62)], 5)
    assert sum(read) < 2_100
