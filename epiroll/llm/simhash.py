"""SimHash near-duplicates, compared through tables of distances to reference fingerprints.

A document's 64-bit fingerprint holds, for each bit, the majority over the
hashes of its word shingles.  Documents within a few differing bits are linked,
and linked documents form groups.

Distances between bit strings obey the triangle inequality: two fingerprints
at most ``d`` bits apart differ by at most ``d`` in their distance to any third.
So each fingerprint gets a row of distances to fixed reference fingerprints,
pairs whose rows differ by more than ``d`` in any place are discarded, and only
the others are compared bit by bit.

Which fingerprints meet at all is decided by their parts: cut into six parts,
two fingerprints at most four bits apart agree in two parts at least, so it is
enough to look among those that share two parts.  Equal fingerprints are
compared once.  A bucket of many fingerprints is split into blocks, and every
two of its blocks meet in a task of their own.
"""

from __future__ import annotations

from itertools import combinations, islice, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epiroll.llm.components import components
from epiroll.llm.text import rows_marked, words_of, written

#: Fixed reference fingerprints.
REFERENCES = np.random.default_rng(64).integers(0, 2**64, 16, dtype=np.uint64)
#: A bucket with more fingerprints than this is split into blocks of about this size.
BLOCK = 2_000

_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)


def fingerprint(text: str | None, shingle: int) -> int:
    """The SimHash of a text's ``shingle``-word shingles (XXH64, seed 42), as an unsigned integer.

    ASCII letters are lower-cased.  A text of fewer words is one shingle; without words the result is 0.
    """
    words = [word.lower() for word in words_of(text)]
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[k:] for k in range(min(shingle, len(words))))))
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(42))
    ones, total = np.zeros((8, 8), dtype=np.int64), 0
    while len(part := np.fromiter(islice(hashes, 1 << 18), dtype=">u8")):
        for place, column in enumerate(part.view(np.uint8).reshape(-1, 8).T):
            ones[place] += np.bincount(column, minlength=256) @ _BITS
        total += len(part)
    return int.from_bytes(np.packbits(2 * ones.ravel() > total).tobytes(), "big")


def fingerprints(text: Column, shingle: int) -> Column:
    """``fingerprint`` of a column, as a signed 64-bit integer."""

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle) for t in texts], dtype=np.uint64).view(np.int64))

    return simhash(text)


def spanning_links(prints: np.ndarray, bits: int) -> list[tuple[int, int]]:
    """Links that join the same fingerprints as all pairs at most ``bits`` apart would, at most one per fingerprint."""
    unsigned = prints.view(np.uint64)
    table = np.bitwise_count(unsigned[:, None] ^ REFERENCES).astype(np.int8)
    left, links = np.arange(len(prints)), []
    while len(left):
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            one = reached.pop()
            near = np.abs(table[left] - table[one]).max(axis=1) <= bits
            near[near] = np.bitwise_count(unsigned[left[near]] ^ unsigned[one]) <= bits
            links += [(int(prints[one]), int(prints[other])) for other in left[near]]
            reached += left[near].tolist()
            left = left[~near]
    return links


def _shared_parts(prints: DataFrame, parts: int, agree: int) -> DataFrame:
    """Each fingerprint once for every choice of ``agree`` of its ``parts`` parts: ``print``, ``choice``, ``value``."""
    edges = [round(64 * k / parts) for k in range(parts + 1)]
    masks = [((1 << high) - 1) ^ ((1 << low) - 1) for low, high in zip(edges, edges[1:])]
    chosen = np.array([sum(c) for c in combinations(masks, agree)], dtype=np.uint64).view(np.int64).tolist()
    values = [F.struct(F.lit(k).alias("choice"), F.col("print").bitwiseAND(F.lit(m)).alias("value")) for k, m in enumerate(chosen)]
    return prints.select("print", F.inline(F.array(*values)))


def links(prints: DataFrame, bits: int = 4, parts: int = 6) -> DataFrame:
    """``(a, b)``: links that connect all distinct fingerprints ``print`` at most ``bits`` bits apart.

    ``parts`` must exceed ``bits``.  More parts mean smaller buckets and more
    rows: 6 suit up to some hundred million distinct fingerprints, 8 a hundred times as many.
    """
    shared = _shared_parts(prints, parts, parts - bits)
    sizes = written(shared.groupBy("choice", "value").agg(F.count("*").alias("size")).where("size > 1"), "bucket-sizes")
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("print"), F.col("blocks")).cast("int")
    met = (
        shared.join(sizes.select("choice", "value", blocks.alias("blocks")), ["choice", "value"])
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .groupBy("choice", "value", F.least("own", "other").alias("first"), F.greatest("own", "other").alias("second"))
        .agg(F.collect_list("print").alias("prints"))
        .where(F.size("prints") > 1)
    )

    @F.pandas_udf("array<struct<a: long, b: long>>")
    def near(buckets: pd.Series) -> pd.Series:
        return pd.Series([[{"a": a, "b": b} for a, b in spanning_links(np.asarray(p, dtype=np.int64), bits)] for p in buckets])

    return met.select(F.inline(near("prints"))).distinct()


def near_duplicates(docs: DataFrame, shingle: int = 4, bits: int = 4, parts: int = 6,
                    doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``print``, ``component_id`` and ``kept``.

    ``component_id`` is the smallest id that links lead to, the row's own
    included.  One row of each group is kept: the one with that id (of several,
    the one whose text hashes lowest).  ``mark`` tells id and text apart.
    """
    rows = written(docs.select(
        F.col(doc_id).cast("long").alias("doc_id"), fingerprints(F.col(text), shingle).alias("print"),
        _mark(doc_id, text).alias("mark"),
    ), "fingerprints")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "mark"))
    prints = written(rows.groupBy("print").agg(first.alias("first")), "distinct-fingerprints")
    roots = components(links(prints.select("print"), bits, parts)).withColumnRenamed("node", "print")
    rooted = written(prints.join(roots, "print", "left").withColumn("root", F.coalesce("root", "print")), "rooted-fingerprints")
    groups = written(rooted.groupBy("root").agg(F.min("first").alias("first")), "fingerprint-groups")
    grouped = written(rooted.select("root", "print").join(groups, "root").select("print", "first"), "grouped-fingerprints")
    return rows.join(grouped, "print").select(
        "doc_id", "print", F.col("first.doc_id").alias("component_id"),
        (F.col("mark") == F.col("first.mark")).alias("kept"), "mark",
    )


def _mark(doc_id: str, text: str) -> Column:
    return F.concat_ws(":", F.xxhash64(F.col(text)), F.col(doc_id).cast("long"))


def one_of_each_group(docs: DataFrame, shingle: int = 4, bits: int = 4, parts: int = 6,
                      doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` that are kept, with all their columns unchanged."""
    kept = near_duplicates(docs, shingle, bits, parts, doc_id, text).where("kept").select("mark")
    return rows_marked(docs, _mark(doc_id, text), kept)
