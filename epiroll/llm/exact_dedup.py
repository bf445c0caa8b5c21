"""Exact deduplication against a persistent digest index.

Two texts are equal when they are identical after deleting ASCII white space.
The index is a Parquet table with one row per distinct text, bucketed and
sorted by digest.  A batch is first reduced to one row per digest, then a
sort-merge anti-join against the index finds the texts never seen before, and
only those are appended.  Everything runs as DataFrame operations.
"""

from __future__ import annotations

import math
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epiroll.llm.text import rows_marked, written


def text_digest(text) -> Column:
    """Lower-case hex SHA-256 of a text without its white space; null counts as empty."""
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", "").cast("binary"), 256)


#: Distinct texts in a bucket of the index, about, and the fewest buckets.
BUCKET_TEXTS = 1_000_000
FEWEST_BUCKETS = 32


class DigestIndex:
    """The distinct texts kept so far: ``digest`` and ``keep_id``, the document that stands for the text.

    ``path`` must be on storage that every executor reaches.  A new index gets
    as many ``buckets`` as ``texts``, the number of texts expected in the end,
    asks for.  The number is stored with the index and can't change; reopening with another raises ValueError.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None, texts: int = 0):
        self.spark, self.path = spark, path.rstrip("/")
        self.buckets = self._stored_buckets()
        if self.buckets is None:
            self.buckets = buckets or max(FEWEST_BUCKETS, math.ceil(texts / BUCKET_TEXTS))
            spark.range(1).select(F.lit(self.buckets).alias("buckets")).write.parquet(f"{self.path}/_buckets")
        elif buckets not in (None, self.buckets):
            raise ValueError(f"the index at {path} has {self.buckets} buckets, not {buckets}")
        self.table = f"text_digests_{uuid.uuid4().hex[:12]}"
        spark.sql(
            f"CREATE TABLE {self.table} (digest STRING, keep_id BIGINT) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS LOCATION '{self.path}'"
        )

    def _stored_buckets(self) -> int | None:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.path}/_buckets/_SUCCESS")
        if not path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(path):
            return None
        return self.spark.read.parquet(f"{self.path}/_buckets").first()["buckets"]

    def rows(self) -> DataFrame:
        return self.spark.table(self.table)

    def append_new(self, texts: DataFrame) -> None:
        """Append the rows of ``texts`` (one per digest) whose digest the index lacks."""
        new = texts.join(self.rows().hint("merge"), "digest", "left_anti").select("digest", "keep_id")
        new.repartition(self.buckets, "digest").write.insertInto(self.table)
        self.spark.catalog.refreshTable(self.table)


def decide(docs: DataFrame, index: DigestIndex, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: which document stands for its text, and whether this row stays.

    Columns: ``doc_id``, ``keep_id``, ``group_size`` (rows of ``docs`` with that
    text), ``kept``, ``digest`` and ``chars``, the text's length.  Of equal texts the one with the most code
    points stays, then the smallest id; of rows equal in both, one stays.  A
    text that the index holds from an earlier batch stays only as the same
    document, so running a batch again after a failure decides the same.
    """
    rows = written(
        docs.select(
            F.col(doc_id).cast("long").alias("doc_id"),
            text_digest(F.col(text)).alias("digest"),
            F.coalesce(F.char_length(text), F.lit(0)).alias("chars"),
        ).withColumn("row", F.monotonically_increasing_id()),
        "digest-rows",
    )
    texts = rows.groupBy("digest").agg(
        F.min(F.struct(-F.col("chars"), F.col("doc_id"), F.col("row"))).alias("best"), F.count("*").alias("group_size")
    ).select("digest", F.col("best.doc_id").alias("keep_id"), F.col("best.row").alias("best_row"), "group_size")
    index.append_new(texts)
    standing = written(
        texts.withColumnRenamed("keep_id", "batch_id").join(index.rows(), "digest")
        .select("digest", "keep_id", "group_size",
                F.when(F.col("batch_id").eqNullSafe(F.col("keep_id")), F.col("best_row")).alias("best_row")),
        "digest-standing",
    )
    return rows.join(standing, "digest").select(
        "doc_id", "keep_id", "group_size",
        F.coalesce(F.col("row") == F.col("best_row"), F.lit(False)).alias("kept"), "digest", "chars",
    )


def distinct_texts(docs: DataFrame, index: DigestIndex, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns unchanged.

    Rows meet their decision on digest, length and id together, so the copies of
    a very common text spread over all tasks, and of rows that repeat an id the longest stays.
    """
    def mark(digest, doc_id, chars) -> Column:
        return F.concat_ws(":", digest, doc_id, chars)

    kept = decide(docs, index, doc_id, text).where("kept").select(mark("digest", "doc_id", "chars"))
    own = mark(text_digest(F.col(text)), F.col(doc_id).cast("long"), F.coalesce(F.char_length(text), F.lit(0)))
    return rows_marked(docs, own, kept)
