"""Mixing sources to target weights by repeating and sampling whole documents.

Words are summed per source, each source gets a target from its weight, and
target over size is the source's repetition rate.  A document is then taken
``floor(rate)`` times plus once more with a probability equal to the fraction,
decided by a hash of the seed and its id.  No document is moved or compared:
the second pass over the documents is a projection.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epiroll.llm.text import word_count, written

#: Up to so many sources their targets are sent to every executor (a few MB); beyond, rows meet them in a salted join.
BROADCAST_SOURCES = 50_000
SALTS = 32


def targets(sizes: DataFrame, share: float = 1.5, most: float = 2.0, weights: tuple[int, ...] = (5, 2, 1)) -> DataFrame:
    """Target words per source from ``sizes`` (``source``, ``source_size``; one row per source).

    Sources in code point order, null last, get ``weights`` in turn and divide
    ``share`` of all words by weight.  None gets more than ``most`` times its own
    size; what is cut off is divided again by weight among the others.  That
    ends in a common level ``target = min(most * size, level * weight)``: with the
    sources ordered by ``most * size / weight``, the level follows from running
    sums over the sources that are full before each one, and is the highest that
    the source it was computed for can still take.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    by_room = Window.orderBy("room", F.col("source").asc_nulls_last())
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy()
    weight = F.element_at(F.array(*map(F.lit, weights)), ((F.row_number().over(in_order) - 1) % len(weights) + 1).cast("int"))
    ranked = (
        sizes.withColumn("weight", weight.cast("double"))
        .withColumn("cap", F.col("source_size") * F.lit(float(most)))
        .withColumn("room", F.col("cap") / F.col("weight"))
        .withColumn("full", F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
        .withColumn("open", F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
        .withColumn("level", (F.sum("source_size").over(every) * F.lit(float(share)) - F.col("full")) / F.col("open"))
    )
    level = F.max(F.when(F.col("level") <= F.col("room"), F.col("level"))).over(every)
    return ranked.select(
        "source", "source_size",
        F.least("cap", F.coalesce(level * F.col("weight"), F.col("cap"))).alias("target"),
    )


def _draw(seed: int, doc_id: str) -> Column:
    """A number in [0, 1) that depends on the seed and the id alone."""
    return F.pmod(F.xxhash64(F.lit(seed), F.col(doc_id)), F.lit(1 << 52)) / F.lit(float(1 << 52))


def mixed(docs: DataFrame, seed: int = 0, share: float = 1.5, most: float = 2.0, weights: tuple[int, ...] = (5, 2, 1),
          doc_id: str = "doc_id", text: str = "text", source: str = "source", into: str = "mix") -> DataFrame:
    """``docs`` with a struct column ``into``: ``size``, ``source_size``, ``target`` and ``copies``.

    A null text has size 0; documents without a source form a source of their
    own; rows that repeat an id are taken equally often.  An existing column
    named ``into`` is replaced.
    """
    sizes = docs.select(F.col(source).alias("source"), word_count(F.col(text)).alias("size"))
    goals = written(targets(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), share, most, weights),
                    "source-targets")
    goal = F.struct("source", "source_size", "target")
    if goals.count() <= BROADCAST_SOURCES:
        goals = F.broadcast(goals.select(goal.alias(into)))
        joined = docs.drop(into).join(goals, docs[source].eqNullSafe(goals[into]["source"]))
    else:  # spread each source over several tasks, as one may hold a third of all documents
        salts = F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)))
        goals = goals.select(goal.alias(into), salts.alias(f"{into}_salt"))
        salt = F.pmod(F.hash(docs[doc_id]), F.lit(SALTS))
        joined = docs.drop(into).join(
            goals, docs[source].eqNullSafe(goals[into]["source"]) & (salt == goals[f"{into}_salt"])
        ).drop(f"{into}_salt")
    rate = F.col(into)["target"] / F.greatest(F.col(into)["source_size"], F.lit(1))
    copies = F.floor(rate) + (_draw(seed, doc_id) < rate - F.floor(rate)).cast("long")
    return joined.withColumn(into, F.struct(
        word_count(F.col(text)).alias("size"), F.col(into)["source_size"].alias("source_size"),
        F.col(into)["target"].alias("target"), copies.alias("copies"),
    ))


def repeated(docs: DataFrame, **how) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as it is taken, columns unchanged."""
    into = f"mix_{uuid.uuid4().hex[:8]}"
    return (mixed(docs, into=into, **how).where(F.col(into)["copies"] > 0)
            .withColumn(into, F.explode(F.sequence(F.lit(1), F.col(into)["copies"]))).drop(into))
