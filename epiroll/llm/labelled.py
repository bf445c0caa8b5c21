"""Labelled documents for fitting a classifier: a bounded sample, the same on every run."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, trainable: Column, most_rows: int,
                   doc_id: str = "doc_id", text: str = "text") -> list[tuple[str, int]]:
    """Up to ``most_rows`` ``(text, label)`` pairs of the documents for which ``trainable`` (a condition on the id) holds.

    The rows are those whose id hashes lowest, so they are spread over the whole
    table.  They are chosen among the labels alone; as ``most_rows`` bounds them,
    they are then sent to the documents.  Rows without a label or an id are left out.
    """
    chosen = (
        labels.where(F.col(label).isNotNull() & F.col(doc_id).isNotNull() & trainable)
        .select(F.col(doc_id).alias("chosen_id"), F.col(label).cast("int").alias("chosen_label"))
        .orderBy(F.xxhash64("chosen_id"), "chosen_id", "chosen_label").limit(most_rows)
    )
    texts = docs.select(F.col(doc_id).alias("text_id"), F.col(text).alias("text"))
    found = texts.join(F.broadcast(chosen), F.col("text_id") == F.col("chosen_id")).select("text_id", "text", "chosen_label")
    rows = sorted(found.collect(), key=lambda row: (row.text_id, row.chosen_label, row.text or ""))
    return [(row.text or "", row.chosen_label) for row in rows]
