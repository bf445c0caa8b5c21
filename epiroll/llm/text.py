"""Words, lines and shared column helpers of the text operators.

A word is a maximal run of characters other than the six ASCII white-space
characters (space and ``\\t`` to ``\\r``), so every language is cut the same way.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epiroll.session import input_table as table
from epiroll.session import written

#: The ASCII white-space characters that separate words.
SPACES = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def word_count(text) -> Column:
    """Number of words of a text column; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def words_of(text: str | None) -> list[bytes]:
    """The words of one text as UTF-8 bytes (``bytes.split`` cuts at exactly the six white-space characters)."""
    return (text or "").encode("utf-8", "replace").split()


def remainder_of_id(doc_id, divisor: int) -> Column:
    """crc32 of the id written as text, modulo ``divisor``: a stable way to hold rows out of training."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % divisor


def rows_marked(docs: DataFrame, mark: Column, marks: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``mark`` is in the one column of ``marks``, one row for each mark, columns unchanged.

    ``mark`` should tell nearly every row apart, so that the shuffle spreads them evenly.
    """
    name = f"mark_{uuid.uuid4().hex[:8]}"
    wanted = marks.toDF(name)
    return docs.withColumn(name, mark).join(wanted, name, "left_semi").dropDuplicates([name]).drop(name)
