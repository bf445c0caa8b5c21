"""The text operators applied to whole tables: ``job(spark, input_dir) -> DataFrame``.

``input_dir`` holds ``documents`` (``doc_id``, ``text``, ``source``), ``labels``
(``doc_id``, ``quality``, ``toxic``) and ``pages`` (``page_id``, ``url``, ``html``) as Parquet.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epiroll.llm import exact_dedup, katz, mixing, packing, page_text, quality_classifier, quality_rules, repeated_text, simhash, token_files, toxicity
from epiroll.llm.labelled import labelled_texts
from epiroll.llm.text import remainder_of_id, table
from epiroll.session import shared_dir


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def new_index(docs: DataFrame) -> exact_dedup.DigestIndex:
    """An empty digest index in the session's shared folder, large enough for ``docs``."""
    spark = docs.sparkSession
    return exact_dedup.DigestIndex(spark, f"{shared_dir(spark)}/epiroll/text-digests-{uuid.uuid4().hex[:12]}", texts=docs.count())


def quality_verdicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether the quality rules keep it."""
    docs = table(spark, input_dir, "documents")
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    judge = quality_rules.cascade(quality_rules.ordered_rules(docs), counts)
    facts = docs.select("doc_id", judge("text").alias("facts")).select("doc_id", "facts.*")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return facts.select("doc_id", *counts, failed.alias("base_failed"), "kept")


def text_copies(spark: SparkSession, input_dir: str) -> DataFrame:
    """For every document, which document stands for its text in the digest index."""
    docs = table(spark, input_dir, "documents")
    decided = exact_dedup.decide(docs, new_index(docs))
    return decided.select("doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))


def near_copies(spark: SparkSession, input_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(table(spark, input_dir, "documents"), shingle=4, bits=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def source_mix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Words taken of every document when sources are mixed to their target weights."""
    mix = mixing.mixed(table(spark, input_dir, "documents").select("doc_id", "text", "source"))
    return mix.select("doc_id", "mix.size", "mix.source_size", "mix.target",
                      (F.col("mix.size") * F.col("mix.copies")).alias("taken"))


def packed_sequences(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every document's pieces in sequences of at most 2048 tokens."""
    return packing.packed(table(spark, input_dir, "documents"), tokenizer_file())


#: Labelled rows that the classifiers are fitted on, at most.
TOXICITY_ROWS = 6_000
QUALITY_ROWS = 3_000
#: A document counts as toxic, or as good, from this score.
THRESHOLD = 0.3


def _scored(docs: DataFrame, held_out: Column, score: Column) -> DataFrame:
    return docs.select("doc_id", held_out.alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= THRESHOLD).cast("int"))


def toxicity_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Toxicity of every document; a quarter of the labels, by id, is held out of training."""
    docs, held_out = table(spark, input_dir, "documents"), remainder_of_id("doc_id", 4) == 2
    texts = labelled_texts(docs, table(spark, input_dir, "labels"), "toxic", ~held_out, TOXICITY_ROWS)
    return _scored(docs, held_out, toxicity.fit(texts).score(docs.text))


def quality_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Quality of every document; a fifth of the labels, by id, is held out of training."""
    docs, held_out = table(spark, input_dir, "documents"), remainder_of_id("doc_id", 5) == 0
    texts = labelled_texts(docs, table(spark, input_dir, "labels"), "quality", ~held_out, QUALITY_ROWS)
    return _scored(docs, held_out, quality_classifier.fit(texts).score(docs.text))


def page_texts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Main text of every web page."""
    texts = page_text.main_texts(table(spark, input_dir, "pages"))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))


def repeated_passages(spark: SparkSession, input_dir: str) -> DataFrame:
    """What stays of every document without its passages of 200 bytes or more that occur elsewhere."""
    return repeated_text.without_repeats(table(spark, input_dir, "documents"), length=200).drop("kept")


def language_model_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """log10 probability of every document under a model of all but the held-out seventh, by id."""
    return katz.scored(table(spark, input_dir, "documents"), remainder_of_id("doc_id", 7) == 2)


def token_file_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Place, size and checksum of every document in raw token files, written and read back."""
    path = f"{shared_dir(spark)}/epiroll/token-files-{uuid.uuid4().hex[:12]}"
    token_files.write(table(spark, input_dir, "documents"), path, tokenizer_file("byte_bpe_50k.json"))
    return token_files.read(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
