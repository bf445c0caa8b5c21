import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from epiroll.llm import token_files
from epiroll.session import fresh_store_dir


@pytest.fixture(scope="module")
def vocabulary():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_50k.json")


def test_parts_give_the_ids_of_the_whole_text(vocabulary, spark, small_dir):
    encoder, whole = token_files.ByteTokenizer(vocabulary), Tokenizer.from_file(vocabulary)
    texts = [r.text for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()]
    # made up: runs of spaces, foreign and odd white space, contractions, special tokens
    texts += ["", " ", "  a", "a  b", "a \n b", "a\n b c", "it's 's  x", " a b ", "a　b c  d", "x <|endoftext|> y",
              "a\x1c b\x85 c", "\x00 a b", "don 't a'll b", "a b\t", "é😀 😀 ü1 2ab", "a\xa0 b \xa0c"]
    for text in texts:
        want = whole.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode(text), dtype=encoder.dtype).tolist() == want


@pytest.mark.parametrize("size", [0, 1, 2, 1000, 50_000])
def test_every_key_has_a_slot_of_its_own(size):
    keys = np.random.default_rng(size).choice(1 << 40, size, replace=False) - (1 << 39)
    prints = token_files.mixed(keys)
    assert (token_files.unmixed(prints).view(np.int64) == keys).all()
    assert sorted(token_files.slots_of(prints, token_files.perfect_hash(prints)).tolist()) == list(range(size))


def test_round_trip_and_access_by_id(spark, odd_docs, vocabulary, monkeypatch):
    monkeypatch.setattr(token_files, "LEAST_BYTES", 20_000)  # several shards for few rows
    path = fresh_store_dir(spark, "token-files") + "/ids"
    token_files.write(odd_docs, path, vocabulary)
    whole = Tokenizer.from_file(vocabulary)
    want = sorted((row.doc_id is not None, row.doc_id or 0, whole.encode(row.text or "", add_special_tokens=False).ids + [0])
                  for row in odd_docs.collect())
    rows = sorted(token_files.read(spark, path).collect(), key=lambda row: row.start)
    got = [(row.doc_id is not None, row.doc_id or 0, np.frombuffer(row.ids, "<u4").tolist()) for row in rows]
    assert [g[:2] for g in got] == [w[:2] for w in want] and sorted(got) == want
    assert [row.start for row in rows] == np.cumsum([0, *(len(g[2]) for g in got)])[:-1].tolist()

    files = token_files.TokenFiles(spark, path)
    for doc_id in {row.doc_id for row in odd_docs.collect() if row.doc_id is not None}:
        assert sorted(ids.tolist() for ids in files.ids(doc_id)) == [w[2] for w in want if w[:2] == (True, doc_id)]
    assert files.ids(999) == files.ids(-5) == []


def test_no_documents(spark, no_docs, vocabulary):
    path = fresh_store_dir(spark, "token-files") + "/ids"
    token_files.write(no_docs, path, vocabulary)
    assert token_files.read(spark, path).count() == 0
    assert token_files.TokenFiles(spark, path).ids(1) == []
