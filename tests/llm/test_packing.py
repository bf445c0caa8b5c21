import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from epiroll.llm import packing


@pytest.fixture(scope="module")
def vocabulary():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "word_bpe_49k.json")


def ids_of(path, text):
    return Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids + [1]


def test_words_give_the_ids_of_the_whole_text(vocabulary, spark, small_dir):
    encoder, whole = packing.WordTokenizer(vocabulary), Tokenizer.from_file(vocabulary)
    texts = [r.text for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()]
    # made up: case, marks that join letters, foreign spaces, special tokens
    texts += ["It's A B é ΣΑΣ İx don't", "<|endoftext|>x <|EndOfText|>", "\x00 \x1c\x85 a", ""]
    for text in texts:
        assert np.frombuffer(encoder.encode(text), dtype="<u4").tolist() == whole.encode(text, add_special_tokens=False).ids


def test_words_with_zero_bytes_and_vocabularies_without_them(vocabulary):
    encoder, whole = packing.WordTokenizer(vocabulary), Tokenizer.from_file(vocabulary)
    plain = packing.WordTokenizer(vocabulary)
    plain.mark = -1
    for text in ("a\0b c \0 \0\0 d", "one two, three"):  # made up for the test
        want = whole.encode(text, add_special_tokens=False).ids
        assert [np.frombuffer(e.encode(text), dtype="<u4").tolist() for e in (encoder, plain)] == [want, want]


@pytest.mark.parametrize("partitions, size", [(1, 64), (5, 64), (3, 2048)])
def test_round_trip_and_little_padding(odd_docs, vocabulary, partitions, size):
    docs = odd_docs.repartition(partitions)
    pieces = packing.packed(docs, vocabulary, size=size, most_open=2, with_ids=True).collect()
    sequences, documents = defaultdict(list), defaultdict(list)
    for p in pieces:
        ids = np.frombuffer(p.ids, dtype="<u4").tolist()
        assert (p.length, p.ids_crc32) == (len(ids), zlib.crc32(p.ids)) and ids
        sequences[p.sequence_id].append((p.offset, p.length))
        documents[p.doc_id].append((p.doc_tokens, p.start, ids))
    for placed in sequences.values():
        ends = 0
        for offset, length in sorted(placed):
            assert offset == ends
            ends += length
        assert ends <= size
    assert sum(sum(length for _, length in s) < size for s in sequences.values()) <= 1
    for row in odd_docs.where("doc_id <> 3").collect():
        want = ids_of(vocabulary, row.text)
        assert [i for _, _, ids in sorted(documents[row.doc_id]) for i in ids] == want
        assert {total for total, _, _ in documents[row.doc_id]} == {len(want)}
    assert sum(len(ids) for _, _, ids in documents[3]) == sum(len(ids_of(vocabulary, r.text)) for r in odd_docs.where("doc_id = 3").collect())


def test_no_documents(no_docs, vocabulary):
    assert packing.packed(no_docs, vocabulary).count() == 0
