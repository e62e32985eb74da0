"""Raw rows with values that don't fit their staged type.

A value is bad if it is there but cannot be typed as its staging model does.  The
test doesn't depend on the session's ANSI setting.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators.staging import STAGING_MODELS, staged_columns

BAD_VALUES = "table_name string, column_name string, bad_rows bigint"


def typed_columns(spark: SparkSession) -> dict[str, dict[str, str]]:
    """For each raw table, the staged type of every column; text columns stay text."""
    return {source: {raw: kind for raw, _, kind in staged_columns(spark, model)} for model, (source, _) in STAGING_MODELS.items()}


def is_bad(column: str, kind: str) -> Column:
    return F.col(column).isNotNull() & F.col(column).try_cast(kind).isNull()


def bad_columns(types: dict[str, str]) -> Column:
    """Names of a row's columns whose values cannot be typed, in the table's order."""
    marks = [F.when(is_bad(c, kind), F.lit(c)) for c, kind in types.items() if kind != "string"]
    return F.array_compact(F.array(*marks)) if marks else F.array().cast("array<string>")


def good_rows(raw: DataFrame, types: dict[str, str]) -> DataFrame:
    """The rows without a bad value, already typed, so that nothing that reads them can fail on a value."""
    return raw.where(F.size(bad_columns(types)) == 0).select(*(F.col(c).try_cast(kind).alias(c) for c, kind in types.items()))


def bad_rows(raw, types: dict[str, dict[str, str]]) -> DataFrame:
    """The other rows of all tables: ``table_name, bad_columns, raw_row``, where ``raw_row`` has the raw text by column."""
    parts = []
    for table, kinds in types.items():
        if set(kinds.values()) != {"string"}:
            text = F.create_map(*(x for c in kinds for x in (F.lit(c), F.col(c).cast("string"))))
            parts.append(raw[table].select(F.lit(table).alias("table_name"), bad_columns(kinds).alias("bad_columns"), text.alias("raw_row"))
                         .where(F.size("bad_columns") > 0))
    return reduce(DataFrame.unionByName, parts)


def bad_values(quarantined: DataFrame) -> DataFrame:
    """``table_name, column_name, bad_rows``: how many quarantined rows each column is to blame for."""
    return quarantined.select("table_name", F.explode("bad_columns").alias("column_name")) \
        .groupBy("table_name", "column_name").agg(F.count(F.lit(1)).alias("bad_rows"))
