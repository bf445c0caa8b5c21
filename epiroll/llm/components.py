"""Connected components of a large set of links, as repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiroll.llm.text import written


def _downward(pairs: DataFrame) -> DataFrame:
    return pairs.where("node > low").distinct()


def components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links`` (``a``, ``b``) that isn't the smallest of its component.

    Alternates two steps until nothing changes: every link's lower end is
    replaced by the smallest node known below it, then all lower ends of a node
    are tied to the smallest of them.  The longest chain shrinks by a constant
    factor each time.  Every round is stored, so a lost executor costs one round at most.
    """
    links = written(_downward(links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("low"))), "links")
    before = None
    while True:
        state = links.agg(F.count("*"), F.expr("bit_xor(xxhash64(node, low))")).first()
        if state == before or not state[0]:
            return links.withColumnRenamed("low", "root")
        before = state
        links = written(_lower_ends(links), "links")
        links = written(_tied_ends(links), "links")


def _lowest(links: DataFrame) -> DataFrame:
    return written(links.groupBy("node").agg(F.min("low").alias("lowest")), "lowest")


def _lower_ends(links: DataFrame) -> DataFrame:
    lowest = _lowest(links).withColumnRenamed("node", "low")
    return _downward(links.join(lowest, "low", "left").select("node", F.coalesce("lowest", "low").alias("low")))


def _tied_ends(links: DataFrame) -> DataFrame:
    lowest = _lowest(links)
    tied = links.join(lowest, "node").select(F.col("low").alias("node"), F.col("lowest").alias("low"))
    return _downward(tied.unionByName(lowest.withColumnRenamed("lowest", "low")))
