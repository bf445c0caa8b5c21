"""Token ids of a corpus as raw binary files, with constant-time access by document id.

Documents are sorted by id and cut into shards.  A shard file holds the ids of
its documents one after the other, each ended by id 0, and behind them an
index: a minimal perfect hash gives every document id of the shard a slot of
its own, without gaps, and the slot holds a fingerprint and the document's
place.  The fingerprint tells an id that the shard lacks from one that it has.

The files are written by Spark's text writer, whose line separator is the end id.

Layout of a file, little-endian: ids of two or four bytes; the arrays of
``INDEX`` in order; their lengths as 64-bit integers; the number of bytes of an
id; one more id 0.  The table ``_shards`` beside them has the size and the last id of every shard.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import AccumulatorParam, TaskContext
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

#: Bytes of text for one shard.
SHARD_BYTES = 64 << 20
#: Small corpora are still cut into so many bytes of text, as long as there are cores for more shards.
LEAST_BYTES = 4 << 20
CACHED_PARTS = 600_000
#: Marks that are tokenised apart from the letter or digit before them.
MARKS = ".,;:!?%$&#*|<>"

#: Arrays of a shard's index: where documents start, counted in ids; the hash's levels, bits and numbers of bits before
#: each word; and for each slot the fingerprint, the first document with that id and the number of such documents.
INDEX = {"starts": "<u8", "levels": "<u8", "bits": "<u8", "before": "<u8", "prints": "<u8", "first": "<u4", "rows": "<u4"}

SHARDS = "shard long, size long, last_id long"

_SPACE_RUN = re.compile(r" \s|\s ")
_SINGLE_SPACE = re.compile(r"(?<=\S) (?=\S)")


def mixed(keys: np.ndarray) -> np.ndarray:
    """Scrambled 64-bit integers; no two of them become equal."""
    x = keys.astype(np.uint64)
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


def _on_level(prints: np.ndarray, level: int, size: int) -> np.ndarray:
    """The bit of each print on a level of ``size`` bits."""
    return mixed(prints + np.uint64(level * 0x9E3779B97F4A7C15 % (1 << 64))) % np.uint64(size)


def unmixed(prints: np.ndarray) -> np.ndarray:
    """What ``mixed`` was given."""
    x = prints ^ prints >> np.uint64(31) ^ prints >> np.uint64(62)
    x = x * np.uint64(0x319642B2D24D8EC3)
    x = (x ^ x >> np.uint64(27) ^ x >> np.uint64(54)) * np.uint64(0x96DE1B173F119089)
    return x ^ x >> np.uint64(30) ^ x >> np.uint64(60)


def perfect_hash(prints: np.ndarray) -> dict[str, np.ndarray]:
    """A minimal perfect hash of distinct ``prints``.

    Each level is a row of bits, twice as many as keys are left.  A key that is
    alone on its bit stays there; the others go on to the next level.  A key's
    slot is the number of bits set before its own.
    """
    levels, rows, rest = [], [], prints
    while len(rest):
        size = 64 * math.ceil(len(rest) / 32)
        place = _on_level(rest, len(levels), size)
        alone = np.bincount(place.astype(np.int64), minlength=size) == 1
        levels.append(size)
        rows.append(alone)
        rest = rest[~alone[place]]
    bits = np.packbits(np.concatenate([*rows, np.zeros(0, dtype=bool)]), bitorder="little").view("<u8")
    return {"levels": np.array(levels, "<u8"), "bits": bits, "before": np.cumsum(np.bitwise_count(bits), dtype="<u8") - np.bitwise_count(bits)}


def slots_of(prints: np.ndarray, index: dict[str, np.ndarray]) -> np.ndarray:
    """The slot of each print, or -1 where the shard is sure to lack it; others may get any slot."""
    slots, rest, start = np.full(len(prints), -1, dtype=np.int64), np.arange(len(prints)), 0
    for level, size in enumerate(index["levels"].tolist()):
        place = _on_level(prints[rest], level, size) + np.uint64(start)
        word, bit = place >> np.uint64(6), place & np.uint64(63)
        bits = index["bits"][word]
        here = (bits >> bit & np.uint64(1)).astype(bool)
        under = np.bitwise_count(bits & (np.uint64(1) << bit) - np.uint64(1))
        slots[rest[here]] = (index["before"][word] + under)[here]
        rest, start = rest[~here], start + size
    return slots


class ByteTokenizer:
    """Token ids of whole texts as bytes, for byte-level vocabularies.

    Such a vocabulary never joins what a single space parts, except the space to
    what follows it.  So a text's ids are those of its parts between single
    spaces, and each worker keeps the ids of parts it has seen.
    """

    _loaded: dict[str, ByteTokenizer] = {}

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.special = [str(token) for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.opening = np.zeros(self.tokenizer.get_vocab_size(), dtype=bool)
        self.opening[[number for token, number in self.tokenizer.get_vocab().items() if token[0] == "\u0120"]] = True  # stands for a space
        self.marks: dict[str, bytes] = {}
        self.known: dict[str, bytes] = {}  # by the part without the space before it

    @classmethod
    def load(cls, path: str) -> ByteTokenizer:
        if path not in cls._loaded:
            cls._loaded[path] = cls(path)
        return cls._loaded[path]

    def whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype=self.dtype).tobytes()

    def learn(self, parts: set[str]) -> None:
        """Tokenise the parts not seen before, many as one text: each begins where a token begins with its space."""
        new = [part for part in parts if part not in self.known]
        if new and len(self.known) + len(new) > CACHED_PARTS:
            self.known.clear()
            self.marks.clear()
            new = list(parts)
        marked = {part: stem for part in new if (stem := part.rstrip(MARKS)) != part and stem and stem[-1] < "\u0250" and stem[-1].isalnum() and " " not in part}
        plain = [part for part in {*new, *marked.values()} if part not in marked and part not in self.known and " " not in part]
        for at in range(0, len(plain), 1_000):
            some = plain[at:at + 1_000]
            ids = np.array(self.tokenizer.encode_batch_fast([" " + " ".join(some)], add_special_tokens=False)[0].ids, dtype=self.dtype)
            edges = [*(self.dtype.itemsize * np.flatnonzero(self.opening[ids])).tolist(), ids.nbytes]
            self.known.update(zip(some, map(ids.tobytes().__getitem__, map(slice, edges, edges[1:]))))
        for part, stem in marked.items():
            marks = part[len(stem):]
            if marks not in self.marks:
                self.marks[marks] = self.whole(marks)
            self.known[part] = self.known[stem] + self.marks[marks]
        self.known.update((part, self.whole(" " + part)) for part in new if " " in part)

    def encode(self, text: str | None) -> bytes:
        if not text or any(token in text for token in self.special):
            return self.whole(text or "")
        parts = _SINGLE_SPACE.split(text) if _SPACE_RUN.search(text) or text[0] == " " or text[-1] == " " else text.split(" ")
        self.learn(set(parts[1:]))
        return self.whole(parts[0]) + b"".join(map(self.known.__getitem__, parts[1:]))


class Shard:
    """The index at the end of a shard file."""

    #: More bytes than what follows the arrays.
    TAIL = 1 + 8 * len(INDEX) + 4

    def __init__(self, end_of_file: bytes):
        self.width, lengths, at = self.layout(end_of_file)
        self.arrays = {}
        for (name, kind), length in zip(INDEX.items(), lengths):
            self.arrays[name] = np.frombuffer(end_of_file, kind, length, at)
            at += self.arrays[name].nbytes

    @staticmethod
    def layout(end_of_file: bytes) -> tuple[int, list[int], int]:
        """Bytes of an id, lengths of the arrays and where they start (negative: so many more bytes are needed)."""
        width = 2 if end_of_file[-3] == 2 else 4
        end = len(end_of_file) - width - 1 - 8 * len(INDEX)
        lengths = np.frombuffer(end_of_file, "<u8", len(INDEX), end).tolist()
        return width, lengths, end - sum(n * np.dtype(kind).itemsize for n, kind in zip(lengths, INDEX.values()))

    @staticmethod
    def index_of(keys: list[int | None], sizes: list[int], width: int) -> bytes:
        """The index for documents with these ids, ascending and nulls first, and these numbers of token ids."""
        nulls = sum(key is None for key in keys)
        prints, first, rows = np.unique(mixed(np.array(keys[nulls:], dtype=np.int64)), return_index=True, return_counts=True)
        arrays = perfect_hash(prints) | {"starts": np.cumsum([0, *sizes])}
        order = np.argsort(slots_of(prints, arrays))
        arrays |= {"prints": prints[order], "first": first[order] + nulls, "rows": rows[order]}
        data = [arrays[name].astype(kind) for name, kind in INDEX.items()]
        return b"".join([*(a.tobytes() for a in data), np.array([len(a) for a in data], "<u8").tobytes(), bytes([width])])

    @property
    def keys(self) -> np.ndarray:
        """The distinct document ids of the shard, ascending."""
        return np.sort(unmixed(self.arrays["prints"]).view(np.int64))

    def documents(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the first document with each of ``keys``, and how many follow each other under it; 0 if absent."""
        prints = mixed(keys)
        slots = slots_of(prints, self.arrays)
        if not len(self.arrays["prints"]):
            return slots, np.zeros(len(keys), dtype=np.int64)
        found = (slots >= 0) & (self.arrays["prints"][slots] == prints)
        return self.arrays["first"][slots].astype(np.int64), np.where(found, self.arrays["rows"][slots], 0).astype(np.int64)


class _Facts(AccumulatorParam):
    """Facts by shard; a task that runs twice says the same."""

    def zero(self, value: dict) -> dict:
        return {}

    def addInPlace(self, one: dict, other: dict) -> dict:
        return one | other


def write(docs: DataFrame, path: str, tokenizer: str, doc_id: str = "doc_id", text: str = "text") -> None:
    """Tokenise ``docs`` and write the token files to the new folder ``path``.

    Null texts count as empty and are the end id alone.  Rows that repeat an id
    follow each other; rows without one come first and are found by reading only.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = max(math.ceil(size / SHARD_BYTES), min(math.ceil(size / LEAST_BYTES), 16 * spark.sparkContext.defaultParallelism), 1)

    facts = spark.sparkContext.accumulator({}, _Facts())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, keys, sizes = ByteTokenizer.load(tokenizer), [], []
        for batch in batches:
            for at in range(0, len(batch), 500):
                some = batch.slice(at, 500)
                ids = [encoder.encode(content.as_py()) for content in some.column(1)]
                keys += some.column(0).to_pylist()
                sizes += [len(i) // encoder.dtype.itemsize + 1 for i in ids]
                yield pa.RecordBatch.from_arrays([pa.array(ids, pa.binary())], ["line"])
        if keys:
            facts.add({TaskContext.get().partitionId(): (sum(sizes), keys[-1])})
            yield pa.RecordBatch.from_arrays([pa.array([Shard.index_of(keys, sizes, encoder.dtype.itemsize)], pa.binary())], ["line"])

    order = ["doc_id", F.xxhash64("text")]
    lines = texts.repartitionByRange(shards, *order).sortWithinPartitions(*order).mapInArrow(encode, "line binary")
    end = "\0" * ByteTokenizer.load(tokenizer).dtype.itemsize
    lines.select(F.col("line").cast("string")).write.option("lineSep", end).text(path)
    rows = [(shard, *fact) for shard, fact in sorted(facts.value.items())]
    spark.createDataFrame(rows, SHARDS).coalesce(1).write.parquet(f"{path}/_shards")


def _shards(spark: SparkSession, path: str) -> list[Row]:
    """Size and last id of every shard in order; a shard holds much text, so the driver can hold a row for each."""
    return spark.read.schema(SHARDS).parquet(f"{path}/_shards").orderBy("shard").collect()


def read(spark: SparkSession, path: str) -> DataFrame:
    """Every document in the token files under ``path``: ``doc_id``, ``start`` and ``ids``.

    ``start`` counts the ids of all documents before it; ``ids`` are those of the
    document with its end, as little-endian 32-bit integers.  Each document is found through its shard's index.
    """
    shard = F.regexp_extract("path", r"part-(\d+)[^/]*$", 1).cast("long").alias("shard")
    files = spark.read.format("binaryFile").load(path).select(shard, "length", "content")
    shards = _shards(spark, path)
    before = dict(zip([s["shard"] for s in shards], np.cumsum([0, *(s["size"] for s in shards)]).tolist()))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                data = memoryview(content.as_buffer())
                shard = Shard(data)
                starts, keys = shard.arrays["starts"].astype(np.int64), shard.keys
                first, rows = shard.documents(keys)
                places = np.repeat(first - np.cumsum(rows) + rows, rows) + np.arange(rows.sum())
                nulls = len(starts) - 1 - len(places)
                places, owners = np.concatenate([np.arange(nulls), places]), [None] * nulls + np.repeat(keys, rows).tolist()
                ids = np.frombuffer(data, f"<u{shard.width}", int(starts[-1]))
                for at in range(0, len(places), 1_000):
                    some = places[at:at + 1_000]
                    found = [ids[i:j].astype("<u4").tobytes() for i, j in zip(starts[some], starts[some + 1])]
                    columns = [pa.array(owners[at:at + 1_000], pa.int64()), pa.array(starts[some] + before[number]), pa.array(found, pa.binary())]
                    yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "ids"])

    return files.where("length > 0").select("shard", "content").mapInArrow(documents, "doc_id long, start long, ids binary")


class TokenFiles:
    """Token ids of single documents, for a program that draws them one by one.

    The index of a shard is read when it is first needed and kept; after that an
    id costs a look into the hash and one read of exactly its document.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.jvm, folder = spark._jvm, spark._jvm.org.apache.hadoop.fs.Path(path)
        self.storage = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        found = {f.getPath().getName().split("-")[1]: f for f in self.storage.listStatus(folder) if f.getPath().getName().startswith("part-")}
        shards = _shards(spark, path)
        self.files = [(found[f"{s['shard']:05}"].getPath(), found[f"{s['shard']:05}"].getLen()) for s in shards]
        self.last = [-1 << 63 if s["last_id"] is None else s["last_id"] for s in shards]
        self.shards: dict[int, Shard] = {}

    def _bytes(self, number: int, start: int, size: int) -> bytes:
        stream = self.storage.open(self.files[number][0])
        try:
            stream.seek(start)
            return bytes(self.jvm.org.apache.commons.io.IOUtils.toByteArray(stream, size))
        finally:
            stream.close()

    def _shard(self, number: int) -> Shard:
        if number not in self.shards:
            size = self.files[number][1]
            missing = -Shard.layout(self._bytes(number, size - Shard.TAIL, Shard.TAIL))[2]
            self.shards[number] = Shard(self._bytes(number, size - Shard.TAIL - missing, Shard.TAIL + missing))
        return self.shards[number]

    def ids(self, doc_id: int) -> list[np.ndarray]:
        """The token ids, end included, of every document with this id; none if there is none."""
        found = []
        for number in range(bisect_left(self.last, doc_id), len(self.files)):
            shard = self._shard(number)
            (first,), (rows,) = shard.documents(np.array([doc_id]))
            if not rows:
                break
            for start, end in zip(shard.arrays["starts"][first:first + rows].tolist(), shard.arrays["starts"][first + 1:first + rows + 1].tolist()):
                found.append(np.frombuffer(self._bytes(number, start * shard.width, (end - start) * shard.width), f"<u{shard.width}"))
        return found
