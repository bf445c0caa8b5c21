"""Language-model scores from a Katz backoff model of up to three words in a row.

Good-Turing discounts take some probability from rare sequences.  A word never
seen after two others gets its probability after the second of them, times a
backoff weight, and so on down to its own probability.  Weights are chosen for
each history so that its probabilities add up to one exactly.  Words never seen
share one unknown word, which gets what discounting leaves over.

Long sequences hardly repeat, so a table with a row for each would outgrow the
corpus.  Texts are therefore cut into chunks of about ``CHUNK`` tokens.  For one
length after the other, a chunk sends its distinct sequences, as sorted 64-bit
hashes, to buckets by range of hash; each bucket adds up the counts of all chunks
and replies to each.  A sequence that holds a shorter one found in no other chunk
can't be in another chunk either, so its own chunk counts it and sends nothing.
One chunk is told to be the first with a sequence, so that it alone adds it to its
history's sums.  Only histories found in texts outside training need weights:
training texts hold nothing unseen.

The end of a text is a token, and the history of its first word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from epiroll.llm.text import words_of, written
from epiroll.session import passing_tables

#: Counts up to this get a Good-Turing discount; larger ones lose half a count, so that every history leaves something to unseen words.
RARE = 5
#: Tokens of a chunk (more only if one text has more), and tokens for each bucket of counts.
CHUNK = 500_000
BUCKET = 2_000_000
#: Words of the longest sequences counted.
ORDERS = 3
#: What a chunk is told of a sequence: it answers for it, other chunks have it too, a text outside training has it.
FIRST, SHARED, HELD_OUT = np.uint8(1), np.uint8(2), np.uint8(4)
#: No word is empty, so the end of a text is known by the hash of nothing.
END = xxhash.xxh64_intdigest(b"", 0)


def _lists(**types: pa.DataType) -> dict[str, pa.DataType]:
    return {name: pa.list_(of) for name, of in types.items()}


LONG, DOUBLE, BOOL = pa.int64(), pa.float64(), pa.bool_()
BYTES = pa.binary()
CHUNKS = pa.schema({"chunk": LONG, "words": BYTES, "common": BYTES, "places": BYTES} | _lists(doc_ids=LONG, held_out=BOOL, sizes=LONG))
SENT = pa.schema({"bucket": LONG, "chunk": LONG, "hashes": BYTES, "counts": BYTES} | _lists(rare=LONG))
REPLIES = pa.schema({"words": LONG, "bucket": LONG, "chunk": LONG, "types": LONG, "counts": BYTES, "facts": BYTES} | _lists(rare=LONG))
#: Rows of three kinds: a text's scores; a history's sums over the sequences its chunk answers for; how often a text meets a history with something unseen after it.
DOC = {"doc_id": LONG, "held_out": BOOL, "n_tokens": LONG, "n_known": LONG, "base_score": DOUBLE, "score": DOUBLE}
PARTS = pa.schema({"chunk": LONG, "place": LONG} | DOC | {"history": LONG, "kept": DOUBLE, "covered": DOUBLE, "times": LONG})


def token_hashes(text: str | None) -> np.ndarray:
    """Hashes of the words of a text, ASCII letters lower-cased, and of its end."""
    words = [*words_of(text), b""]
    return np.fromiter(map(xxhash.xxh64_intdigest, map(bytes.lower, words), repeat(0)), np.uint64, len(words))


def discounts(times: list[int]) -> np.ndarray:
    """Share that counts of 0 to ``RARE`` keep; ``times[r - 1]`` things were counted r times, for r up to ``RARE + 1``.

    Where the Good-Turing formula gives no usable value, as in small or odd corpora, half a count is taken off.
    """
    cut = (RARE + 1) * times[RARE] / max(times[0], 1)
    found = [0.0]
    for r in range(1, RARE + 1):
        ratio = (r + 1) * times[r] / (r * max(times[r - 1], 1))
        share = (ratio - cut) / (1 - cut) if cut < 1 else 0.0
        found.append(share if 0 < share < 1 else 1 - 0.5 / r)
    return np.array(found)


def discounted(counts: np.ndarray, shares: np.ndarray) -> np.ndarray:
    """What is left of ``counts``."""
    return np.where(counts <= RARE, counts * shares[np.minimum(counts, RARE)], counts - 0.5)


def _packed(values: np.ndarray) -> bytes:
    """Numbers with their first bytes side by side, then their second ones, and so on, compressed; the size before comes first."""
    data = values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()
    return len(data).to_bytes(8, "little") + pa.compress(data, codec="zstd", asbytes=True)


def _unpacked(data: pa.Scalar, dtype: type) -> np.ndarray:
    size, packed = int.from_bytes(data.as_buffer()[:8].to_pybytes(), "little"), data.as_buffer()[8:]
    columns = np.frombuffer(pa.decompress(packed, size, codec="zstd"), np.uint8).reshape(np.dtype(dtype).itemsize, size // np.dtype(dtype).itemsize)
    return np.ascontiguousarray(columns.T).view(dtype).ravel()


def _packed_hashes(hashes: np.ndarray) -> bytes:
    """Sorted hashes, as differences."""
    return _packed(np.diff(hashes, prepend=np.uint64(0)))


def _unpacked_hashes(data: pa.Scalar) -> np.ndarray:
    return _unpacked(data, np.uint64).cumsum(dtype=np.uint64)


def _rows(schema: pa.Schema, rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows) if rows else [[]] * len(schema), schema)], schema=schema)


def _part(chunk: int, **columns: np.ndarray) -> pa.Table:
    """Rows of ``PARTS`` with these columns, the others null."""
    size = len(next(iter(columns.values())))
    return pa.Table.from_arrays([
        pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(size, f.type) if f.name != "chunk" else pa.repeat(pa.scalar(chunk, f.type), size)
        for f in PARTS], schema=PARTS)


def _mixed(one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """Hashes of sequences from those of their beginnings and of their ends, each shorter by a word."""
    both = (one ^ (two >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + two * np.uint64(0xC2B2AE3D27D4EB4F)
    return both ^ (both >> np.uint64(32))


def _times(counts: np.ndarray) -> np.ndarray:
    """How many of ``counts`` are 1, 2, and so on up to ``RARE + 1``."""
    return np.bincount(np.minimum(counts, RARE + 2), minlength=RARE + 3)[1:RARE + 2]


@dataclass
class Sequences:
    """The distinct sequences of one length in a chunk, by hash."""

    hashes: np.ndarray
    #: Tokens that end one; for each, its sequence and its history (none for single words), as places in the lists of distinct ones.
    ends: np.ndarray
    which: np.ndarray
    history: np.ndarray
    #: For each sequence, the place in ``ends`` of one that ends it, whether buckets count it, its count in training, and what is known of it.
    example: np.ndarray
    sent: np.ndarray
    counts: np.ndarray
    facts: np.ndarray


class Chunk:
    """The tokens of one chunk, the ``place`` of their texts, and their sequences of up to ``words`` words with what buckets replied."""

    def __init__(self, chunk: pa.Table, replies: pa.Table, words: int):
        row = {name: chunk[name][0] for name in chunk.column_names}
        self.number, self.doc_ids = row["chunk"].as_py(), row["doc_ids"].values
        self.held_out, self.sizes = (row[k].values.to_numpy(zero_copy_only=False) for k in ("held_out", "sizes"))
        self.place = np.repeat(np.arange(len(self.sizes)), self.sizes)
        self.outside = self.held_out[self.place]
        hashes, which = _unpacked_hashes(row["words"]), _unpacked(row["common"], np.int32)[_unpacked(row["places"], np.int32)]
        every, none = np.arange(len(which)), np.empty(0, dtype=np.int64)
        self.replies, self.sequences = replies.sort_by([("words", "ascending"), ("bucket", "ascending")]), []
        self._add(hashes, every, which, none, none, np.ones(len(hashes), dtype=bool))
        while len(self.sequences) < words:
            self._add_longer()

    def _add_longer(self) -> None:
        last = self.sequences[-1]
        at = np.full(len(self.place), -1)
        at[last.ends] = last.which
        before = np.roll(at, 1)  # every text ends with END, and so does the one before
        if len(self.sequences) > 1:
            before[np.diff(self.place, prepend=-1) > 0] = -1
        ends = np.flatnonzero(before >= 0)
        history, end = before[ends], at[ends]
        hashes, example, which = np.unique(_mixed(last.hashes[history], last.hashes[end]), return_index=True, return_inverse=True)
        sent = (last.facts[history[example]] & last.facts[end[example]] & SHARED) > 0
        self._add(hashes, ends, which, history, example, sent)

    def _add(self, hashes, ends, which, history, example, sent) -> None:
        outside = self.outside[ends]
        counts = np.bincount(which[~outside], minlength=len(hashes))
        facts = (counts > 0) * FIRST | (np.bincount(which[outside], minlength=len(hashes)) > 0) * HELD_OUT
        mine = self.replies.filter(pc.equal(self.replies["words"], len(self.sequences) + 1))
        if len(mine):
            facts[sent] = np.concatenate([_unpacked(f, np.uint8) for f in mine["facts"]])
            if "counts" in mine.column_names:
                counts[sent] = np.concatenate([_unpacked(c, np.int64) for c in mine["counts"]])
        self.sequences.append(Sequences(hashes, ends, which, history, example, sent, counts, facts))


def _chunks(texts: DataFrame) -> DataFrame:
    """``texts`` (``doc_id``, ``text``, ``held_out``) as chunks of tokens."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, docs, size = TaskContext.get().partitionId() << 32, [], 0

        def chunk() -> pa.RecordBatch:
            words, places, times = np.unique(np.concatenate([d[2] for d in docs]), return_inverse=True, return_counts=True)
            common = np.argsort(-times, kind="stable").astype(np.int32)  # frequent words get small numbers, which pack well
            rank = np.empty_like(common)
            rank[common] = np.arange(len(common))
            return _rows(CHUNKS, [(number, _packed_hashes(words), _packed(common), _packed(rank[places]),
                                   [d[0] for d in docs], [d[1] for d in docs], [len(d[2]) for d in docs])])

        for batch in batches:
            for doc_id, text, held_out in zip(*batch.columns):
                docs.append((doc_id.as_py(), held_out.as_py(), token_hashes(text.as_py())))
                size += len(docs[-1][2])
                if size >= CHUNK:
                    yield chunk()
                    number, docs, size = number + 1, [], 0
        if docs:
            yield chunk()

    return texts.select("doc_id", "text", "held_out").mapInArrow(cut, from_arrow_schema(CHUNKS))


def _counted(chunks: DataFrame, replies: DataFrame, words: int, buckets: int) -> DataFrame:
    """For each chunk and bucket, the training counts in all chunks of the chunk's sequences of ``words`` words; ``replies`` are those for shorter ones."""
    edges = np.array([(b << 64) // buckets for b in range(1, buckets)], dtype=np.uint64)

    def send(chunk: pa.Table, replies: pa.Table) -> pa.Table:
        own = Chunk(chunk, replies, words)
        last = own.sequences[-1]
        hashes, counts = last.hashes[last.sent], 2 * last.counts[last.sent] + ((last.facts[last.sent] & HELD_OUT) > 0)
        ends, alone = [0, *np.searchsorted(hashes, edges), len(hashes)], _times(last.counts[~last.sent])
        return pa.Table.from_batches([_rows(SENT, [
            (b, own.number, _packed_hashes(hashes[i:j]), _packed(counts[i:j]), [] if b else alone)
            for b, (i, j) in enumerate(zip(ends, ends[1:])) if i < j or not b])])

    def add_up(key: tuple[pa.Scalar, ...], sent: pa.Table) -> pa.Table:
        parts = list(map(_unpacked_hashes, sent["hashes"]))
        _, example, which = np.unique(np.concatenate(parts), return_index=True, return_inverse=True)
        counts = np.concatenate([_unpacked(c, np.int64) for c in sent["counts"]])
        totals = np.bincount(which, weights=counts >> 1).astype(np.int64)
        facts = (np.bincount(which) > 1) * SHARED | (np.bincount(which, weights=counts & 1) > 0) * HELD_OUT
        totals, facts = totals[which], facts[which]
        facts[example] |= (totals[example] > 0) * FIRST
        rows, at = [], 0
        for chunk, part, alone in zip(sent["chunk"].to_pylist(), parts, sent["rare"].to_pylist()):
            total, fact = totals[at:at + len(part)], facts[at:at + len(part)]
            new = total[(fact & FIRST) > 0]
            rows.append((words, key[0].as_py(), chunk, len(new), _packed(total), _packed(fact), _times(new) + np.array(alone or 0)))
            at += len(part)
        return pa.Table.from_batches([_rows(REPLIES, rows)])

    return (chunks.groupBy("chunk").cogroup(replies.select("chunk", "words", "bucket", "facts").groupBy("chunk"))
            .applyInArrow(send, from_arrow_schema(SENT)).groupBy("bucket").applyInArrow(add_up, from_arrow_schema(REPLIES)))


def scored(docs: DataFrame, held_out: Column, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Scores of every row of ``docs`` under a model of the rows that are not ``held_out``; null texts count as empty.

    ``score`` is the text's log10 probability, ``base_score`` that under word counts with one added to each,
    ``n_known`` the number of its tokens seen in training, and ``train_tokens`` the size of the training texts.
    """
    texts = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"), F.coalesce(held_out, F.lit(False)).alias("held_out"))
    with passing_tables(docs.sparkSession) as passing:
        chunks = passing(_chunks(texts), "token-chunks")
        sizes = chunks.select(F.inline(F.arrays_zip("sizes", "held_out")))
        every, trained = sizes.agg(F.coalesce(F.sum("sizes"), F.lit(0)), F.coalesce(F.sum(F.when(~F.col("held_out"), F.col("sizes"))), F.lit(0))).first()
        counts = chunks.sparkSession.createDataFrame([], from_arrow_schema(REPLIES))
        for words in range(1, ORDERS + 1):
            counts = counts.unionByName(passing(_counted(chunks, counts, words, 1 + every // BUCKET), "token-counts"))
        facts = {row["words"]: row for row in counts.groupBy("words").agg(
            F.sum("types").alias("types"), F.array(*[F.sum(F.col("rare")[r]) for r in range(RARE + 1)]).alias("rare")).collect()}
        types = facts[1]["types"] if facts else 0
        rare = [facts[words]["rare"] if words in facts else [0] * (RARE + 1) for words in range(1, ORDERS + 1)]
        shares = list(map(discounts, rare))
        lost = sum(r * n * (1 - shares[0][r]) for r, n in enumerate(rare[0][:RARE], 1)) + (types - sum(rare[0][:RARE])) / 2
        unknown = lost / trained if trained else 1.0

        def score(chunk: pa.Table, replies: pa.Table) -> pa.Table:
            own = Chunk(chunk, replies, ORDERS)
            single = own.sequences[0]
            counts, word = single.counts, single.which
            p = np.where(counts > 0, discounted(counts, shares[0]) / max(trained, 1), unknown)[word]
            parts = []
            for shorter, longer, share in zip(own.sequences, own.sequences[1:], shares[1:]):
                left = discounted(longer.counts, share)
                new = np.flatnonzero(longer.facts & FIRST)  # sequences that this chunk answers for
                new = new[(shorter.facts[longer.history[longer.example[new]]] & HELD_OUT) > 0]
                token = longer.example[new]
                history = longer.history[token]
                kept, covered = (np.bincount(history, weights=w, minlength=len(shorter.hashes)) for w in (left[new], p[longer.ends[token]]))
                met, names = np.unique(history), shorter.hashes.view(np.int64)
                parts.append(_part(own.number, history=names[met], kept=kept[met] / shorter.counts[met], covered=covered[met]))

                before, seen = shorter.counts[longer.history], longer.counts[longer.which] > 0
                p[longer.ends[seen]] = left[longer.which[seen]] / before[seen]
                backed = ~seen & (before > 0)
                keys, times = np.unique(own.place[longer.ends[backed]] * len(names) + longer.history[backed], return_counts=True)
                parts.append(_part(own.number, place=keys // len(names), history=names[keys % len(names)], times=times))
            base = np.log10((counts + 1) / (trained + types + 1))[word]
            known, base, logs = (np.bincount(own.place, weights=w, minlength=len(own.sizes)) for w in (counts[word] > 0, base, np.log10(p)))
            parts.append(_part(own.number, place=np.arange(len(own.sizes)), doc_id=own.doc_ids, held_out=own.held_out, n_tokens=own.sizes,
                               n_known=known.astype(np.int64), base_score=base, score=logs))
            return pa.concat_tables(parts)

        parts = written(chunks.groupBy("chunk").cogroup(counts.select("chunk", "words", "bucket", "counts", "facts").groupBy("chunk"))
                        .applyInArrow(score, from_arrow_schema(PARTS)), "scored-chunks", "zstd")
    backoff = F.log10((1 - F.col("kept")) / F.greatest(1 - F.col("covered"), F.lit(1e-15)))
    weights = written(parts.where("kept IS NOT NULL").groupBy("history").agg(F.sum("kept").alias("kept"), F.sum("covered").alias("covered"))
                      .select("history", backoff.alias("backoff")), "backoff-weights", "zstd")
    backed = written(parts.where("times IS NOT NULL").select("chunk", "place", "history", "times").join(weights, "history")
                     .groupBy("chunk", "place").agg(F.sum(F.col("times") * F.col("backoff")).alias("more")), "backed-off", "zstd")
    return parts.where("n_tokens IS NOT NULL").select("chunk", "place", *DOC).join(backed, ["chunk", "place"], "left").select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(trained).cast("long").alias("train_tokens"), "base_score",
        (F.col("score") + F.coalesce("more", F.lit(0.0))).alias("score"))
