"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, input_dir)`` and returns the documents that it
keeps, with the columns they came with; the last returns the packed pieces.
Null texts count as empty, which the quality rules reject.  Of rows that repeat
an id each is judged for itself.  Empty inputs give empty results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from epiroll.llm import exact_dedup, jobs, mixing, packing, quality_rules, simhash
from epiroll.llm.text import table, written


def quality(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality_rules.passing(docs)


def exact_copies(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """One document of each text."""
    return exact_dedup.distinct_texts(docs, jobs.new_index(docs))


def near_copies(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: four-word shingles, at most four differing bits."""
    return simhash.one_of_each_group(docs, shingle=4, bits=4)


def source_mix(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Documents repeated and sampled so that each source comes near its target."""
    return mixing.repeated(docs)


def packed(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Pieces of the documents, with their token ids, in sequences of at most 2048 tokens."""
    return packing.packed(docs, jobs.tokenizer_file(), with_ids=True)


STAGES = [
    ("quality rules", quality),
    ("exact dedup", exact_copies),
    ("near dedup", near_copies),
    ("source mix", source_mix),
    ("packing", packed),
]


def run(spark: SparkSession, input_dir: str) -> DataFrame:
    """All stages over the ``documents`` table, each starting from the stored result of the one before."""
    docs = table(spark, input_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, input_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, input_dir)
