"""Columns and words of documents, as all text operators see them."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A word is a longest run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def doc_texts(docs: DataFrame) -> DataFrame:
    """``doc_id`` as a long integer and ``text`` with '' for a missing text; other columns go."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))


def words(text: str) -> list[bytes]:
    """The words of a text, as UTF-8 (``bytes.split`` knows exactly the ASCII white space)."""
    return text.encode().split()


def word_count(text):
    """Column expression: number of words of a text column, 0 for a missing one."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def slices(batches, max_bytes: int, column: str = "text"):
    """Cut Arrow batches so that the texts of one slice hold about ``max_bytes`` (one row at least)."""
    for batch in batches:
        if not batch.num_rows:
            continue
        i = batch.schema.get_field_index(column)
        sizes = np.array([len(x) for x in _buffers(batch.column(i))], dtype=np.int64)
        part = (np.cumsum(sizes) - sizes) // max_bytes
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            yield batch.slice(a, b - a)


def _buffers(column: pa.Array):
    return (x.as_buffer() if x.is_valid else b"" for x in column)
