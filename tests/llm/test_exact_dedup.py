import hashlib
import re
import uuid
from collections import defaultdict

import pytest

from epiroll.llm import exact_dedup
from epiroll.session import shared_dir


def new_index(spark):
    return exact_dedup.DigestIndex(spark, f"{shared_dir(spark)}/test-{uuid.uuid4().hex}", buckets=4)


def digest(text):
    return hashlib.sha256(re.sub(r"[\x20\x09-\x0D]", "", text or "").encode()).hexdigest()


def test_longest_then_smallest_id_stands_for_each_text(spark, odd_docs):
    groups = defaultdict(list)
    docs = odd_docs.collect()
    for row in docs:
        groups[digest(row.text)].append((-len(row.text or ""), row.doc_id or 0, row.doc_id))
    got = exact_dedup.decide(odd_docs, new_index(spark)).collect()
    want = sorted((row.doc_id or 0, min(groups[digest(row.text)])[2] or 0, len(groups[digest(row.text)]), digest(row.text)) for row in docs)
    assert sorted((r.doc_id or 0, r.keep_id or 0, r.group_size, r.digest) for r in got) == want
    assert sorted(r.digest for r in got if r.kept) == sorted(groups)


def test_later_batches_lose_what_the_index_holds_and_a_replay_decides_the_same(spark):
    index = new_index(spark)
    first = spark.createDataFrame([(5, "a b"), (6, "ab"), (7, "c")], "doc_id long, text string")
    later = spark.createDataFrame([(1, "a  b"), (2, "d")], "doc_id long, text string")
    kept = lambda docs: sorted(r.doc_id for r in exact_dedup.distinct_texts(docs, index).collect())
    assert kept(first) == [5, 7]
    assert kept(later) == [2]
    assert kept(first) == [5, 7]
    assert index.rows().count() == 3


def test_kept_rows_are_unchanged(spark, odd_docs, no_docs):
    kept = exact_dedup.distinct_texts(odd_docs, new_index(spark))
    assert kept.schema == odd_docs.schema
    assert kept.count() == len({digest(r.text) for r in odd_docs.collect()})
    assert exact_dedup.distinct_texts(no_docs, new_index(spark)).count() == 0


def test_the_index_is_read_in_buckets(spark):
    index = new_index(spark)
    texts = spark.createDataFrame([("x", 1)], "digest string, keep_id long")
    index.append_new(texts)
    plan = texts.join(index.rows().hint("merge"), "digest", "left_anti")._jdf.queryExecution().toString()
    assert "SortMergeJoin" in plan and "Bucketed: true" in plan


def test_an_index_keeps_its_number_of_buckets(spark):
    path = f"{shared_dir(spark)}/test-{uuid.uuid4().hex}"
    assert exact_dedup.DigestIndex(spark, path, texts=40_500_000).buckets == 41
    path = f"{shared_dir(spark)}/test-{uuid.uuid4().hex}"
    kept = lambda rows, index: sorted(r.doc_id for r in exact_dedup.distinct_texts(spark.createDataFrame(rows, "doc_id long, text string"), index).collect())
    assert kept([(1, "a"), (2, "b")], exact_dedup.DigestIndex(spark, path, buckets=4)) == [1, 2]
    again = exact_dedup.DigestIndex(spark, path)
    assert again.buckets == 4 and kept([(3, "a"), (4, "c")], again) == [4]
    with pytest.raises(ValueError, match="4 buckets"):
        exact_dedup.DigestIndex(spark, path, buckets=8)


def test_the_longest_row_of_a_repeated_id_stays(spark):
    docs = spark.createDataFrame([(1, "ab"), (1, " a  b "), (1, "a b")], "doc_id long, text string").repartition(3)
    assert [r.text for r in exact_dedup.distinct_texts(docs, new_index(spark)).collect()] == [" a  b "]
