"""Keyed writes over an explicit source order.

``first_by_order`` and ``last_by_order`` pick one row per key with
``min_by`` / ``max_by`` over a struct of the order columns.  Both are
aggregates with a partial (map-side) phase, so a key delivered many times --
a station re-sent in overlapping windows, a series fetched hundreds of times --
is reduced to one candidate per task before the shuffle.  Nothing depends on
the order in which a shuffle delivers rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _pick(df: DataFrame, keys: Sequence[str], order: Sequence[str], values: Sequence[str], agg) -> DataFrame:
    picked = df.groupBy(*keys).agg(agg(F.struct(*values), F.struct(*order)).alias("_row"))
    return picked.select(*keys, *[F.col(f"_row.{v}").alias(v) for v in values])


def first_by_order(df: DataFrame, keys: Sequence[str], order: Sequence[str], values: Sequence[str]) -> DataFrame:
    """One row per key holding ``values`` of the key's earliest row in ``order``.

    NULL values of the earliest row are kept: a later non-NULL does not win.
    """
    return _pick(df, keys, order, values, F.min_by)


def last_by_order(df: DataFrame, keys: Sequence[str], order: Sequence[str], values: Sequence[str]) -> DataFrame:
    """One row per key holding ``values`` of the key's latest row in ``order``."""
    return _pick(df, keys, order, values, F.max_by)


def insert_if_absent(
    stored: DataFrame, batch: DataFrame, keys: Sequence[str], order: Sequence[str], values: Sequence[str]
) -> DataFrame:
    """Rows of ``batch`` to append: first row per new key; stored keys win, those with NULL parts too.

    Stored keys and new rows meet in the aggregate that picks the first row, so both are shuffled once.
    """
    offered = batch.select(*keys, F.struct(*values).alias("_row"), F.struct(*order).alias("_order"))
    known = stored.select(*keys, *[F.lit(None).cast(offered.schema[c].dataType).alias(c) for c in ("_row", "_order")])
    first = offered.unionByName(known).groupBy(*keys).agg(
        F.min_by("_row", "_order").alias("_row"), F.bool_or(F.col("_order").isNull()).alias("_stored"))
    return first.filter(~F.col("_stored")).select(*keys, *[F.col(f"_row.{v}").alias(v) for v in values])


def upsert_by_key(stored: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Whole-row replace by key: updates win, new keys are added, other rows stay."""
    kept = stored.join(updates.select(*keys), list(keys), "left_anti")
    return kept.unionByName(updates)


def apply_upserts_in_order(updates: DataFrame, keys: Sequence[str], order: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Result of applying many upserts in ``order``: the latest write of each key wins."""
    return last_by_order(updates, keys, order, values)
