"""Hard negatives for contrastive training: rows of another label that score a little below a true match.

Anchors are clustered by direction.  No row can score more with an anchor than
with the nearest direction inside the anchor's cluster, so each cluster sorts
the rows once by that upper bound, and all its anchors walk the one list.  An
anchor stops as soon as the bound certifies that no row further down can enter its result.

Rows are dealt into blocks and anchors into groups of one cluster each; every
pair of block and group is one such list, and the best of an anchor's blocks are merged.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epiroll.llm.text import written

#: Rows of a block and anchors of a group, about.
BLOCK_ROWS = 25_000
GROUP_ANCHORS = 2_000
#: Clusters, anchors they are fitted on at most, and steps of fitting.
CLUSTERS = 16
FITTED_ANCHORS = 5_000
FITTING_STEPS = 8
#: Rows of a list that are scored together.
STEP = 1_024


def _matrix(vectors: list[np.ndarray]) -> np.ndarray:
    """Vectors as rows; shorter ones end with zeros."""
    out = np.zeros((len(vectors), max(map(len, vectors), default=0)))
    for row, vector in zip(out, vectors):
        row[:len(vector)] = vector
    return out


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-300)


def directions(vectors: np.ndarray, clusters: int) -> np.ndarray:
    """Centres of up to ``clusters`` groups of vectors by angle."""
    units = _unit(vectors)
    centres = units[:: max(1, len(units) // clusters)][:clusters]
    for _ in range(FITTING_STEPS):
        nearest = (units @ centres.T).argmax(axis=1)
        centres = _unit(np.array([units[nearest == k].sum(axis=0) if (nearest == k).any() else centres[k] for k in range(len(centres))]))
    return centres


def _scores(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Exact integer inner products; those beyond 62 bits count as the largest of their sign."""
    most = np.abs(anchors).max(initial=0) * np.abs(rows).max(initial=0) * anchors.shape[1]
    if most < 1 << 53:
        return (anchors @ rows.T).astype(np.int64)
    whole = np.frompyfunc(int, 1, 1)
    return np.clip(whole(anchors) @ whole(rows).T, -(1 << 62), 1 << 62).astype(np.int64)


class SharedList:
    """The rows of a block in the order of the highest score that any anchor of a cluster may give them."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, anchors: np.ndarray):
        centre = _unit(_unit(anchors).sum(axis=0, keepdims=True))[0]
        angle = lambda rows: np.arccos(np.clip(_unit(rows) @ centre, -1, 1))
        lengths = np.linalg.norm(vectors, axis=1)
        bound = lengths * np.cos(np.maximum(0, angle(vectors) - angle(anchors).max()))
        order = np.argsort(-bound, kind="stable")
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        self.bound = bound[order] + lengths.max(initial=0) * 1e-7  # more than rounding can take away

    def best(self, anchor: np.ndarray, wanted, bands: list[tuple[int, int]], most: int) -> list[list[tuple[int, int]]]:
        """For each band of scores, the ``most`` best (score, id) of the rows that ``wanted`` (a function of ids and labels) picks."""
        length, found = np.linalg.norm(anchor), [(np.zeros(0, dtype=np.int64),) * 2 for _ in bands]
        floors = [low for low, _ in bands]  # a score below this can't enter
        for at in range(0, len(self.ids), STEP):
            if length * self.bound[at] < min(floors):
                break
            part = slice(at, at + STEP)
            scores = _scores(anchor[None], self.vectors[part])[0]
            usable = wanted(self.ids[part], self.labels[part])
            for k, (_, high) in enumerate(bands):
                hits = np.flatnonzero(usable & (scores >= floors[k]) & (scores <= high))
                if len(hits):
                    score, ids = np.append(found[k][0], scores[hits]), np.append(found[k][1], self.ids[part][hits])
                    order = np.lexsort((ids, -score))[:most]
                    found[k] = score[order], ids[order]
                    if len(order) == most:
                        floors[k] = int(score[order[-1]])
        return [list(zip(score.tolist(), ids.tolist())) for score, ids in found]


def _searched(rows: DataFrame, anchors: DataFrame, blocks: int, groups: int, search, schema: pa.Schema, ddl: str) -> DataFrame:
    """``search(list, anchor)`` for every anchor and block; it returns rows of ``schema``."""
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    def walk(members: pa.Table, block: pa.Table) -> pa.Table:
        out = []
        if len(members) and len(block):
            both = _matrix(members["vector"].to_pylist() + [v.values.to_numpy() for v in block["vector"]])
            own, vectors = both[:len(members)], both[len(members):]
            shared = SharedList(block["id"].to_numpy(), block["label"].to_numpy(), vectors, own)
            for anchor, vector in zip(members.drop_columns(["vector"]).to_pylist(), own):
                out += search(shared, anchor, vector)
        return pa.Table.from_pydict(dict(zip(schema.names, map(list, zip(*out)))) if out else {n: [] for n in schema.names}, schema=schema)

    keys = ["group", "block"]
    return anchors.withColumn("block", every(blocks)).groupBy(*keys).cogroup(
        rows.withColumn("group", every(groups)).groupBy(*keys)).applyInArrow(walk, ddl)


def mined(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, band: tuple[int, int] = (30, 90), scale: int = 256,
          vec_id: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """The ``negatives`` best rows of another label for every anchor and each of its positives.

    Components are rounded down to whole ``1 / scale``; a score is the inner
    product of these integers.  Of equal scores the smaller id comes first.  An
    anchor's positives are the best rows of its label with another id.  A negative
    scores at least ``band[0]`` and at most ``band[1]`` percent of the positive.
    Columns: ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score``, ``negative_score``.

    Rows without an id, label or vector, or with a component that is null or not
    finite, take no part.  Shorter vectors count as ending with zeros.  Rows that repeat an id count each.
    """
    def component(x: Column) -> Column:
        scaled = x.cast("double") * scale
        return F.when(F.abs(scaled) < 2.0**53, F.floor(scaled).cast("double")).otherwise(scaled)  # larger doubles are whole

    finite = F.forall(F.col(vector), lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    rows = written(vectors.where(F.col(vec_id).isNotNull() & F.col(label).isNotNull() & F.col(vector).isNotNull() & finite).select(
        F.col(vec_id).cast("long").alias("id"), F.col(label).cast("long").alias("label"), F.transform(F.col(vector), component).alias("vector"),
        F.coalesce(is_anchor, F.lit(False)).alias("anchor")), "whole-vectors")
    n_rows, n_anchors = rows.agg(F.count("*"), F.count_if("anchor")).first()
    blocks = max(math.ceil(n_rows / BLOCK_ROWS), min(math.ceil(n_rows / 1_000), vectors.sparkSession.sparkContext.defaultParallelism))
    blocks, parts = max(blocks, 1), math.ceil(n_anchors / CLUSTERS / GROUP_ANCHORS) or 1

    sample = rows.where("anchor").orderBy(F.xxhash64("id"), "id").select("vector").limit(FITTED_ANCHORS).collect()
    centres = directions(_matrix([np.array(r.vector) for r in sample]), CLUSTERS) if sample else np.zeros((1, 0))

    @F.pandas_udf("int")
    def cluster(vectors: pd.Series) -> pd.Series:
        width = centres.shape[1]
        return pd.Series((_matrix([v[:width] for v in vectors] + [np.zeros(width)])[:-1] @ centres.T).argmax(axis=1))

    group = cluster("vector") * parts + F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int")
    anchors = written(rows.where("anchor").select("id", "label", "vector", group.alias("group")), "anchors")
    dealt = rows.select("id", "label", "vector", F.pmod(F.xxhash64("id", "vector"), F.lit(blocks)).cast("int").alias("block"))
    anything = [(-(1 << 62), 1 << 62)]

    def matches(shared: SharedList, anchor: dict, own: np.ndarray) -> list[tuple]:
        (best,) = shared.best(own, lambda ids, labels: (labels == anchor["label"]) & (ids != anchor["id"]), anything, positives)
        return [(anchor["id"], score, other) for score, other in best]

    found = pa.schema([("id", pa.int64()), ("score", pa.int64()), ("other", pa.int64())])
    best_first = Window.partitionBy("id").orderBy(F.desc("score"), "other")
    pairs = _searched(dealt, anchors, blocks, CLUSTERS * parts, matches, found, "id long, score long, other long")
    true = written(pairs.withColumn("place", F.row_number().over(best_first)).where(F.col("place") <= positives).groupBy("id").agg(
        F.sort_array(F.collect_list(F.struct("place", "other", "score"))).alias("positives")), "positives")

    def negatives_of(shared: SharedList, anchor: dict, own: np.ndarray) -> list[tuple]:
        scores = [p["score"] for p in anchor["positives"]]
        bands = [(-(-band[0] * s // 100), band[1] * s // 100) for s in scores]
        best = shared.best(own, lambda ids, labels: labels != anchor["label"], bands, negatives)
        return [(anchor["id"], p["place"], p["other"], p["score"], score, other) for p, some in zip(anchor["positives"], best) for score, other in some]

    schema = pa.schema([(n, pa.int32() if n == "place" else pa.int64()) for n in ("anchor_id", "place", "positive_id", "positive_score", "negative_score", "negative_id")])
    ranked = Window.partitionBy("anchor_id", "place").orderBy(F.desc("negative_score"), "negative_id")
    candidates = _searched(dealt, anchors.join(true, "id"), blocks, CLUSTERS * parts, negatives_of, schema,
                           "anchor_id long, place int, positive_id long, positive_score long, negative_score long, negative_id long")
    return candidates.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
