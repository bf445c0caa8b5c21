"""Packing tokenised documents into training sequences of a fixed length.

Bounded-space online packing: each partition reads its documents once and keeps
a fixed number of windows open.  A document fills whole windows first; its
tail goes to the open window it fits best.  When it fits none and no further
window may be opened, the fullest is topped up with the tail's head and
emitted, and the rest starts a new window.  What stays open at the end of a
partition is merged, first within it and then across partitions.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiroll.llm.text import written

#: Partitions whose last, unfilled windows are merged by one task.
MERGED_PARTITIONS = 512
#: Sequence numbers within one partition have so many bits.
SEQUENCE_BITS = 33
CACHED_WORDS = 1_000_000

PIECE = pa.schema([
    ("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64()),
    ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64()), ("row", pa.int64()), ("ids", pa.binary()),
])
PIECE_DDL = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, "
             "offset long, row long, ids binary")


class WordTokenizer:
    """Token ids of whole texts as little-endian 32-bit integers, for vocabularies that drop white space.

    Such a vocabulary splits at white space and ignores case, so a text's ids
    are those of its words in turn.  Each worker keeps the ids of words it has
    seen, up to ``CACHED_WORDS``, and runs the tokenizer on new words only.
    """

    _loaded: dict[str, WordTokenizer] = {}

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[bytes, bytes] = {}
        #: Id of a zero byte, which tells words apart that are encoded together; -1 if the vocabulary has none.
        mark = self.ids_of("\0")
        self.mark = int(mark[0]) if len(mark) == 1 else -1

    @classmethod
    def load(cls, path: str) -> WordTokenizer:
        if path not in cls._loaded:
            cls._loaded[path] = cls(path)
        return cls._loaded[path]

    def ids_of(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, dtype="<u4")

    def learn(self, words: set[bytes]) -> None:
        new = words.difference(self.known)
        if not new:
            return
        if len(self.known) + len(new) > CACHED_WORDS:
            self.known.clear()
            new = words
        new = list(new)
        for at in range(0, len(new), 10_000):
            part = new[at:at + 10_000]
            ids = self.ids_of(b" \0 ".join(part).decode())
            ends = np.flatnonzero(ids == self.mark)
            if len(ends) != len(part) - 1:  # no such id, or a word holds zero bytes of its own
                self.known.update((word, self.ids_of(word.decode()).tobytes()) for word in part)
                continue
            data, ends = ids.tobytes(), (4 * ends).tolist()
            self.known.update(zip(part, map(data.__getitem__, map(slice, [0, *(end + 4 for end in ends)], [*ends, len(data)]))))

    def encode(self, text: str | None) -> bytes:
        data = (text or "").encode("utf-8", "replace")
        words = (data if b"<|" in data else data.lower()).split()  # special tokens are matched with their case
        self.learn(set(words))
        return b"".join(map(self.known.__getitem__, words))


class Windows:
    """The open windows of one partition and the pieces of those it has emitted."""

    def __init__(self, first_sequence: int, size: int, most_open: int):
        self.next, self.size, self.most_open = first_sequence, size, most_open
        self.open: list[list] = []  # [free tokens, [((doc_id, row), start, ids, doc_tokens), ...]]
        self.done: list[tuple] = []

    def add(self, doc, ids: bytes) -> None:
        total = len(ids) // 4
        whole = total - total % self.size
        for start in range(0, whole, self.size):
            self.emit([0, [(doc, start, ids[4 * start:4 * (start + self.size)], total)]])
        if whole < total:
            self.place(doc, whole, ids[4 * whole:], total)

    def place(self, doc, start: int, ids: bytes, total: int) -> None:
        length = len(ids) // 4
        best = min((w for w in self.open if w[0] >= length), key=lambda w: w[0], default=None)
        if best is None and len(self.open) >= self.most_open:
            fullest = min(self.open, key=lambda w: w[0])
            head = fullest[0]
            fullest[1].append((doc, start, ids[:4 * head], total))
            self.close(fullest)
            start, ids, length = start + head, ids[4 * head:], length - head
        if best is None:
            best = [self.size, []]
            self.open.append(best)
        best[1].append((doc, start, ids, total))
        best[0] -= length
        if not best[0]:
            self.close(best)

    def close(self, window: list) -> None:
        self.open = [w for w in self.open if w is not window]
        self.emit(window)

    def emit(self, window: list) -> None:
        offset = 0
        for doc, start, ids, total in window[1]:
            self.done.append((doc[0], start, len(ids) // 4, zlib.crc32(ids), total, self.next, offset, doc[1], ids))
            offset += len(ids) // 4
        self.next += 1

    def merge(self) -> list[tuple]:
        """Fill windows with what the open ones hold; the pieces of the last, unfilled one are returned."""
        left, self.open, self.most_open = self.open, [], 1
        for _, pieces in sorted(left, key=lambda w: w[0]):
            for piece in pieces:
                self.place(*piece)
        return [piece for _, pieces in self.open for piece in pieces]


def _batch(pieces: list[tuple], with_ids: bool) -> pa.RecordBatch:
    columns = list(zip(*pieces)) or [[] for _ in PIECE]
    if not with_ids:
        columns[-1] = [None] * len(pieces)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, PIECE)], schema=PIECE)


def packed(docs: DataFrame, tokenizer: str, size: int = 2048, end_id: int = 1, most_open: int = 16,
           with_ids: bool = False, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The pieces of ``docs`` in sequences of at most ``size`` tokens.

    A document is its text's ids and ``end_id``.  Each piece says where it
    starts in its document and in its sequence; ``ids_crc32`` is the checksum of
    its ids as little-endian 32-bit integers, and ``ids`` holds them if
    ``with_ids`` is set.  Empty and null texts are the end token alone.  Rows
    that repeat an id are packed each for itself; ``row``, a number that no other
    row of ``docs`` has, tells their pieces apart.
    """
    end = np.array([end_id], dtype="<u4").tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordTokenizer.load(tokenizer)
        windows = Windows(TaskContext.get().partitionId() << SEQUENCE_BITS, size, most_open)
        row = windows.next
        for batch in batches:
            for doc, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                windows.add((doc, row), encoder.encode(content.as_py()) + end)
                row += 1
                if len(windows.done) >= 10_000:
                    yield _batch(windows.done, with_ids)
                    windows.done = []
        left = windows.merge()
        yield _batch(windows.done, with_ids)
        group = TaskContext.get().partitionId() // MERGED_PARTITIONS
        yield _batch([(doc[0], start, len(ids) // 4, None, total, -1 - group, None, doc[1], ids) for doc, start, ids, total in left], True)

    def finish(key: tuple[pa.Scalar, ...], pieces: pa.Table) -> pa.Table:
        windows = Windows(((1 << 29) - key[0].as_py()) << SEQUENCE_BITS, size, 1)
        rows = pieces.sort_by([("row", "ascending"), ("start", "ascending")]).to_pylist()
        for row in rows:
            windows.place((row["doc_id"], row["row"]), row["start"], row["ids"], row["doc_tokens"])
        for window in list(windows.open):
            windows.close(window)
        return pa.Table.from_batches([_batch(windows.done, with_ids)])

    pieces = written(docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
                     .mapInArrow(pack, PIECE_DDL), "packed-pieces")
    left = pieces.where("sequence_id < 0").groupBy("sequence_id").applyInArrow(finish, PIECE_DDL)
    every = pieces.where("sequence_id >= 0").unionByName(left)
    return every if with_ids else every.drop("ids")
