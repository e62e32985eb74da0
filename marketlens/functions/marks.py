"""Finding the rows of a large table that a small one names, without moving the large one.

The small table's ids are marked in a fixed number of bits, which every task gets.  All
rows with one of the ids pass, and a few others whose place is marked by chance; an exact
join of the few that are left follows.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MARKS = 1 << 25  # more places let fewer other rows through


def _mark(key: Column) -> tuple[Column, Column]:
    """The place of an id among ``MARKS`` bits, as a word of 64 bits and the bit in it."""
    place = F.pmod(F.xxhash64(key), F.lit(MARKS))
    return F.floor(place / 64), (place % 64).cast("int")


def marked_rows(rows: DataFrame, keys: Mapping[str, DataFrame]) -> DataFrame:
    """Rows of which a column is among its ids in ``keys``, and a few others, found without moving any row."""
    found, columns = F.lit(False), rows.columns
    for i, (column, ids) in enumerate(keys.items()):
        word, bit = _mark(ids[ids.columns[0]])
        marks = ids.select(word.alias(f"_word{i}"), F.call_function("shiftleft", F.lit(1).cast("long"), bit).alias("_bit")) \
            .groupBy(f"_word{i}").agg(F.bit_or("_bit").alias(f"_bits{i}"))  # MARKS / 64 rows at most
        word, bit = _mark(F.col(column))
        rows = rows.join(F.broadcast(marks), word == F.col(f"_word{i}"), "left")
        found = found | (F.coalesce(F.getbit(f"_bits{i}", bit), F.lit(0)) == 1)
    return rows.where(found).select(columns)
