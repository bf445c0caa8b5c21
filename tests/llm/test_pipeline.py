import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from epiroll.llm import jobs
from epiroll.session import fresh_store_dir


@pytest.fixture(autouse=True)
def vocabulary():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")


def test_every_kept_document_can_be_rebuilt_from_its_pieces(spark, odd_docs, data_root):
    good = spark.read.parquet(f"{data_root}/odd/documents.parquet").select("doc_id", "text", "source").limit(150)
    docs = good.unionByName(odd_docs.select("doc_id", "text", "source"))
    folder = fresh_store_dir(spark, "pipeline-input")
    docs.write.parquet(f"{folder}/documents.parquet")
    kept = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, folder)
        assert kept.columns == docs.columns
        kept = spark.createDataFrame(kept.collect(), kept.schema)
    pieces = defaultdict(list)
    for p in corpus_pipeline.run(spark, folder).collect():
        pieces[p.row].append((p.start, p.doc_id, p.doc_tokens, np.frombuffer(p.ids, "<u4").tolist()))
    tokenizer = Tokenizer.from_file(jobs.tokenizer_file())
    want = Counter((r.doc_id, *tokenizer.encode(r.text or "", add_special_tokens=False).ids, 1) for r in kept.collect())
    found = Counter()
    for parts in pieces.values():
        ids = [i for part in sorted(parts) for i in part[3]]
        assert {part[2] for part in parts} == {len(ids)}
        found[(parts[0][1], *ids)] += 1
    assert found == want and len(want) > 50


def test_no_documents(spark, no_docs):
    folder = fresh_store_dir(spark, "pipeline-input")
    no_docs.write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).count() == 0
