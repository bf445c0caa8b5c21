"""The tree of shared beginnings of conversations, and what caching them would save.

Conversations that start with the same turns share the nodes of those turns.
Distinct conversations are sorted by their turns and cut into shards of
neighbours, so only the nodes on the path between two neighbouring shards are in
more than one.  Each shard numbers its turns densely and packs its tree into the
BASE and CHECK arrays of a double-array trie: the child of node ``s`` by turn
``t`` is ``BASE[s] + t`` if ``CHECK`` there says ``s``.  Every figure is a sum
over conversations and over nodes, and a node counts in the first shard that has
it, so the parts of a shared node are simply added up.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epiroll.llm.text import written

#: Turns of distinct conversations in a shard; small inputs are cut finer, as long as there are cores for more shards.
SHARD_TURNS = 500_000
LEAST_TURNS = 5_000

NODE = pa.schema([
    ("node", pa.binary()), ("parent", pa.binary()), ("conv_id", pa.int64()), ("parent_conv_id", pa.int64()), ("depth", pa.int64()),
    ("n_convs", pa.int64()), ("n_children", pa.int64()), ("n_leaves", pa.int64()), ("saved_tokens", pa.int64()), ("shared", pa.bool_()),
])
NODE_DDL = ("node binary, parent binary, conv_id long, parent_conv_id long, depth long, n_convs long, n_children long, "
            "n_leaves long, saved_tokens long, shared boolean")


class DoubleArray:
    """A trie over dense turn numbers; node 0 is the root."""

    def __init__(self, turns: int):
        self.full = self.end = 1  # every place before ``full`` is taken, none from ``end`` on
        self.base = np.zeros(turns + 2, dtype=np.int64)
        self.check = np.full(turns + 2, -1, dtype=np.int64)
        self.check[0] = 0

    def _reach(self, size: int) -> None:
        if size > len(self.check):
            more = max(size, 2 * len(self.check)) - len(self.check)
            self.base = np.concatenate([self.base, np.zeros(more, dtype=np.int64)])
            self.check = np.concatenate([self.check, np.full(more, -1, dtype=np.int64)])

    def _free(self, count: int) -> np.ndarray:
        """The first ``count`` free places."""
        while self.full < len(self.check) and self.check[self.full] >= 0:
            self.full += 1
        size = 2 * count + 64
        while True:
            self._reach(self.full + size)
            free = np.flatnonzero(self.check[self.full:self.full + size] < 0)
            if len(free) >= count:
                return free[:count] + self.full
            size *= 2

    def add(self, parents: np.ndarray, turns: np.ndarray) -> None:
        """Add the child by each turn to each parent; a parent's children come together and only once."""
        starts = np.flatnonzero(np.diff(parents, prepend=-1))
        counts = np.diff(np.append(starts, len(parents)))
        for start, count in zip(starts[counts > 1].tolist(), counts[counts > 1].tolist()):
            children, parent = turns[start:start + count], parents[start]
            low, span = children.min(), children.max() - children.min() + 1
            for first in [*self._free(64).tolist(), self.end]:
                self._reach(first + span)
                places = first - low + children
                if (self.check[places] < 0).all():
                    break
            self.base[parent], self.check[places], self.end = first - low, parent, max(self.end, places.max() + 1)
        alone = starts[counts == 1]
        places = self._free(len(alone))
        self.base[parents[alone]], self.check[places] = places - turns[alone], parents[alone]
        self.end = max(self.end, places.max(initial=0) + 1)

    def child(self, parents: np.ndarray, turns: np.ndarray) -> np.ndarray:
        """The child of each parent by each turn, or -1."""
        places = self.base[parents] + turns
        found = (places > 0) & (places < len(self.check))
        return np.where(found & (self.check[np.where(found, places, 0)] == parents), places, -1)


def _sequence(turns: str) -> Column:
    """16 bytes for each turn, which tell its role and text."""
    def mark(turn: Column) -> Column:
        role, text = (F.coalesce(turn[part], F.lit("")) for part in ("role", "text"))
        return F.md5(F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text).cast("binary"))

    return F.unhex(F.array_join(F.transform(F.coalesce(turns, F.array()), mark), ""))


def ends(conversations: DataFrame, conv_id: str = "conv_id", turns: str = "turns") -> DataFrame:
    """``conv_id`` of every conversation and the ``node`` of its last turn."""
    return conversations.where(F.col(conv_id).isNotNull()).select(
        F.col(conv_id).cast("long").alias("conv_id"), F.unhex(F.md5(_sequence(turns))).alias("node"))


def _shard_nodes(rows: pa.Table) -> pa.Table:
    """The nodes of one shard.  Its neighbours' nearest conversations are among the rows, with no members (``side`` -1 and 1)."""
    rows = rows.sort_by("sequence")
    sequences, side = rows["sequence"].to_pylist(), rows["side"].to_numpy()
    members, lowest = rows["members"].to_numpy(), rows["conv_id"].to_numpy()
    sizes = np.array([len(s) // 16 for s in sequences])
    marks = pa.FixedSizeBinaryArray.from_buffers(pa.binary(16), int(sizes.sum()), [None, pa.py_buffer(b"".join(sequences))])
    turns = marks.dictionary_encode().indices.to_numpy().astype(np.int64)
    chars = rows["chars"].combine_chunks().flatten().to_numpy().astype(np.int64)
    begins = np.cumsum(sizes) - sizes

    trie = DoubleArray(len(marks))
    levels, at = [(np.arange(len(sizes)), np.zeros(len(sizes), dtype=np.int64))], np.zeros(len(sizes), dtype=np.int64)
    longer = np.flatnonzero(sizes > 0)
    while len(longer):
        depth = len(levels)
        parents, by = at[longer], turns[begins[longer] + depth - 1]
        new = (np.diff(parents, prepend=-1) != 0) | (np.diff(by, prepend=-1) != 0)  # sorted: equal beginnings stand together
        trie.add(parents[new], by[new])
        at[longer] = trie.child(parents, by)
        levels.append((longer, at[longer]))
        longer = longer[sizes[longer] > depth]

    size = len(trie.check)
    count, first = np.zeros(size, dtype=np.int64), np.full(size, np.iinfo(np.int64).max)
    children, leaves, saved = (np.zeros(size, dtype=np.int64) for _ in range(3))
    earlier, later = np.zeros(size, dtype=bool), np.zeros(size, dtype=bool)
    nodes = []  # of each depth: places, and a conversation that has each
    for owner, place in levels:
        np.add.at(count, place, members[owner])
        own = members[owner] > 0
        np.minimum.at(first, place[own], lowest[owner[own]])
        earlier[place[side[owner] < 0]] = later[place[side[owner] > 0]] = True
        which, example = np.unique(place, return_index=True)
        nodes.append((which, owner[example]))
    inner = np.zeros(size, dtype=bool)  # has a child
    for depth in range(len(nodes) - 1, -1, -1):
        which, owner = nodes[depth]
        counted = (~earlier[which] & (count[which] > 0)).astype(np.int64)
        leaves[which] += counted * ~inner[which]
        if depth:
            saved[which] += (count[which] - counted) * chars[begins[owner] + depth - 1]
            parents = trie.check[which]
            inner[parents] = True
            for of, part in ((children, counted), (leaves, leaves[which]), (saved, saved[which])):
                np.add.at(of, parents, part)

    names = {}
    for which, owner in nodes:
        for place, row in zip(which.tolist(), owner.tolist()):
            names.setdefault(row, []).append(place)
    digest = np.empty(size, dtype=object)
    for row, places in names.items():  # a conversation names the nodes that no earlier one has: the last of its path
        fresh = sizes[row] + 1 - len(places)
        running = hashlib.md5(sequences[row][:16 * fresh])
        for k, place in enumerate(places):
            if k:
                running.update(sequences[row][16 * (fresh + k - 1):16 * (fresh + k)])
            digest[place] = running.digest()

    shared = earlier | later
    out = []
    for depth, (which, _) in enumerate(nodes):
        which = which[count[which] > 0]
        parents = trie.check[which]
        above = [None] * len(which) if not depth else pa.array(first[parents], mask=shared[parents])
        columns = (digest[which], digest[parents] if depth else [None] * len(which), first[which], above, np.full(len(which), depth),
                   count[which], children[which], leaves[which], saved[which], shared[which])
        out.append(pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, NODE)], schema=NODE))
    return pa.Table.from_batches(out, schema=NODE)


def nodes(conversations: DataFrame, conv_id: str = "conv_id", turns: str = "turns") -> DataFrame:
    """One row for each distinct beginning of the ``conversations``, whose ``turns`` are arrays of ``role`` and ``text``.

    ``node`` and ``parent`` name the beginning and the one a turn shorter (null
    for the root, which has no turns), ``conv_id`` and ``parent_conv_id`` are their smallest members.
    ``n_convs`` conversations start with it, ``n_children`` turns follow it and
    ``n_leaves`` beginnings in its subtree are followed by none.
    ``saved_tokens`` is what a cache of beginnings saves in the subtree, counted
    in code points: each node's text once for every member but one.

    Null roles, texts and arrays count as empty; a conversation without an id
    takes no part, and rows that repeat an id count each.  A task holds about 30
    bytes for each turn of its shard, or of one conversation if that is longer.
    """
    convs = conversations.where(F.col(conv_id).isNotNull()).select(
        F.col(conv_id).cast("long").alias("conv_id"), _sequence(turns).alias("sequence"),
        F.transform(F.coalesce(turns, F.array()), lambda t: F.coalesce(F.char_length(t["text"]), F.lit(0))).alias("chars"))
    distinct = written(convs.groupBy("sequence").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("members"), F.first("chars").alias("chars")), "distinct-conversations")
    total = distinct.agg(F.sum(F.size("chars") + 1)).first()[0] or 0
    shards = max(math.ceil(total / SHARD_TURNS), min(math.ceil(total / LEAST_TURNS), 2 * convs.sparkSession.sparkContext.defaultParallelism), 1)
    placed = written(distinct.repartitionByRange(shards, "sequence").withColumn("shard", F.spark_partition_id()), "conversation-shards")

    row = F.struct("sequence", "chars")
    edges = placed.groupBy("shard").agg(F.min_by(row, "sequence").alias("first"), F.max_by(row, "sequence").alias("last"))
    in_order = Window.orderBy("shard")
    near = edges.select("shard", F.lag("last").over(in_order).alias("before"), F.lead("first").over(in_order).alias("after"))
    guests = [near.where(F.col(which).isNotNull()).select(
        f"{which}.sequence", F.lit(None).cast("long").alias("conv_id"), F.lit(0).cast("long").alias("members"), f"{which}.chars", "shard", F.lit(side).alias("side"))
        for which, side in (("before", -1), ("after", 1))]
    parts = written(placed.withColumn("side", F.lit(0)).unionByName(guests[0]).unionByName(guests[1])
                    .withColumn("conv_id", F.coalesce("conv_id", F.lit(0))).groupBy("shard").applyInArrow(_shard_nodes, NODE_DDL), "tree-parts")

    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    shared = written(parts.where("shared").groupBy("node").agg(
        F.first("parent").alias("parent"), F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), *sums), "shared-nodes")
    columns = ["node", "parent", "conv_id", "parent_conv_id", "depth", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    every = parts.where("NOT shared").select(columns).unionByName(shared.withColumn("parent_conv_id", F.lit(None).cast("long")).select(columns))
    above = shared.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    known = F.col("parent_conv_id").isNotNull() | (F.col("depth") == 0)
    return every.where(known).unionByName(every.where(~known).drop("parent_conv_id").join(above, "parent").select(columns))
