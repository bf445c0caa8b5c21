"""Removal of long passages that occur more than once, byte for byte.

A suffix array would sort every position of the corpus.  Bucket-pointer
refinement gets the groups of equal strings without it: positions are put into
buckets by their first bytes, and a bucket is refined by the bucket
identifiers of later offsets, which doubles the compared length each time.
Identifiers are hashes of two identifiers, so tasks agree on them without
sharing a sorted order, and Spark's grouping takes the place of the sort.

Few positions have to leave their task.  All strings of the wanted length that
share their smallest bucket of a third of that length (their anchor) form a run.
So long an anchor is rarely found twice but in copied text.  A run that
occurs again as a whole is settled at once, and so is one whose anchor occurs
in no other run.  Only the runs in between are refined string by string.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiroll.llm.text import written

#: Positions looked at together, to bound the memory of a very long text.
CHUNK = 1 << 22

#: Bytes of the first buckets.
GRAM = 16


def _mixed(one: np.ndarray, later: np.ndarray) -> np.ndarray:
    """Bucket identifiers of longer strings from those of their beginnings and of a later offset."""
    both = (one ^ (later >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + later * np.uint64(0xC2B2AE3D27D4EB4F)
    return both ^ (both >> np.uint64(32))


def gram_buckets(data: np.ndarray) -> np.ndarray:
    """Identifier of the ``GRAM`` bytes that start at each position."""
    ids, length = data.astype(np.uint64) + np.uint64(1), 1
    while length < GRAM:
        ids, length = _mixed(ids[:-length], ids[length:]), 2 * length
    return ids


def refined(ids: np.ndarray, length: int, have: int = GRAM) -> np.ndarray:
    """Identifiers of the ``length`` bytes that start at each position, from those of ``have`` bytes."""
    while have < length:
        step = min(have, length - have)
        ids, have = _mixed(ids[:-step], ids[step:]), have + step
    return ids


def anchors(ids: np.ndarray, width: int) -> np.ndarray:
    """For each run of ``width`` positions, the one with the smallest identifier, the first of equals."""
    places = np.arange(len(ids), dtype=np.uint64)
    low = (ids & ~np.uint64((1 << 24) - 1)) | places
    have = 1
    while have < width:
        step = min(have, width - have)
        low, have = np.minimum(low[:-step], low[step:]), have + step
    return (low & np.uint64((1 << 24) - 1)).astype(np.int64)


def runs_of(data: np.ndarray, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Start, number of strings, anchor and content identifier of every run of ``length``-byte strings in a text."""
    for at in range(0, len(data) - length + 1, CHUNK):
        part = max(GRAM, length // 3)
        ids = refined(gram_buckets(data[at:at + CHUNK + length - 1]), part)
        strings = refined(ids, length, part)
        anchor = anchors(ids, length - part + 1)
        first = np.concatenate([[0], np.flatnonzero(np.diff(anchor)) + 1])
        count = np.diff(np.append(first, len(anchor)))
        content = _mixed(strings[first], strings[first + count - 1]) + count.astype(np.uint64)
        yield first + at, count, ids[anchor[first]], content


def removed_bytes(size: int, length: int, runs: list[dict]) -> np.ndarray:
    """Which of a text's bytes lie in a repeated string; ``places`` null stands for every string of its run."""
    edges = np.zeros(size + 1, dtype=np.int64)
    for run in runs:
        starts = run["start"] + np.arange(run["count"]) if run["places"] is None else run["start"] + np.array(run["places"])
        np.add.at(edges, starts, 1)
        np.add.at(edges, starts + length, -1)
    return np.cumsum(edges[:-1]) > 0


def _table(columns: dict) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in columns.values()], names=list(columns))


def without_repeats(docs: DataFrame, length: int = 200, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without each byte that lies in a string of ``length`` bytes found anywhere else too.

    One row per row of ``docs``: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans``
    (runs of removed bytes), ``kept_sha256`` and ``kept``, the bytes that stay.
    Null counts as empty; ``length`` must exceed 16.
    """
    content = F.coalesce(F.col(text), F.lit("")).cast("binary")
    texts = docs.select(F.col(doc_id).cast("long").alias("doc_id"), content.alias("data")).select(
        "doc_id", "data", F.xxhash64("doc_id", "data").alias("key"))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [
                (np.full(len(start), key), start, count, anchor, whole)
                for key, data in zip(batch.column(0).to_pylist(), batch.column(1))
                for start, count, anchor, whole in runs_of(np.frombuffer(data.as_py(), dtype=np.uint8), length)
            ]
            if found:
                key, start, count, anchor, whole = map(np.concatenate, zip(*found))
                yield _table({"key": (key, pa.int64()), "start": (start, pa.int64()), "count": (count, pa.int32()),
                              "anchor": (anchor.view(np.int64), pa.int64()), "content": (whole.view(np.int64), pa.int64())})

    runs = written(texts.where(F.length("data") >= length).select("key", "data")
                   .mapInArrow(find, "key long, start long, count int, anchor long, content long"), "runs")
    shared = written(runs.groupBy("anchor").agg(F.count("*").alias("times"), F.min("content").alias("low"), F.max("content").alias("high"))
                     .where("times > 1"), "shared-anchors")
    contents = written(runs.join(shared.where("low != high"), "anchor", "left_semi").groupBy("content").agg(
        F.count("*").alias("times"), F.min(F.struct("key", "start", "count")).alias("first")), "run-contents")
    unsettled = contents.select(
        "first.key", F.struct("first.start", "first.count", "content", (F.col("times") > 1).alias("settled")).alias("run"))

    def refine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data, runs in zip(batch.column(0), batch.column(1)):
                data, runs = np.frombuffer(data.as_py(), dtype=np.uint8), runs.as_py()
                parts = [data[run["start"]:run["start"] + run["count"] + length - 1] for run in runs]
                strings = np.concatenate([refined(gram_buckets(part), length) for part in parts])
                counts = [run["count"] for run in runs]
                own = pa.array([None if run["settled"] else run["content"] for run in runs], pa.int64())
                yield _table({"string": (strings.view(np.int64), pa.int64()),
                              "content": (own.take(pa.array(np.repeat(np.arange(len(runs)), counts))), pa.int64()),
                              "place": (np.concatenate([np.arange(n) for n in counts]), pa.int32())})

    strings = written(
        texts.select("key", "data").join(unsettled.groupBy("key").agg(F.collect_list("run").alias("runs")), "key")
        .select("data", "runs").mapInArrow(refine, "string long, content long, place int"), "run-strings")
    again = written(strings.groupBy("string").agg(F.count("*").alias("times")).where("times > 1").select("string"), "repeated-strings")
    partly = (strings.where("content IS NOT NULL").join(again, "string").groupBy("content")
              .agg(F.collect_list("place").alias("places")))
    wholly = (shared.where("low = high").select(F.col("low").alias("content")).unionByName(contents.where("times > 1").select("content"))
              .withColumn("places", F.lit(None).cast("array<int>")))
    repeated = written(wholly.unionByName(partly), "repeated-runs")
    spans = runs.select("key", "start", "count", "content").join(repeated, "content").groupBy("key").agg(
        F.collect_set(F.struct("start", "count", "places")).alias("runs"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for number, data, runs in zip(*(batch.column(k) for k in range(3))):
                data = np.frombuffer(data.as_py(), dtype=np.uint8)
                gone = removed_bytes(len(data), length, runs.as_py() or [])
                kept = data[~gone].tobytes()
                spans = int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1))
                rows.append((number.as_py(), len(data), len(data) - len(kept), spans, hashlib.sha256(kept).hexdigest(), kept))
            types = [pa.int64()] * 4 + [pa.string(), pa.binary()]
            names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"]
            yield _table({n: (c, t) for n, c, t in zip(names, zip(*rows) if rows else [[]] * 6, types)})

    return texts.join(spans, "key", "left").select("doc_id", "data", "runs").mapInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")
