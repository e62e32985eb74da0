"""Resolving declared raw sources to DataFrames.

A *location* is a folder holding one Parquet table per raw source, named
``<source>.parquet`` (a single file or a folder of part files).  Reading a source
projects its declared columns in declared order, so a scan never depends on how
the files happen to order their columns, and Spark prunes every column a
downstream model does not use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.sources.schemas import RAW_COLUMNS, RAW_TABLES


def source_path(location: str, table: str) -> str:
    """Path of one raw source under a location."""
    return f"{location.rstrip('/')}/{table}.parquet"


def scan_source(spark: SparkSession, location: str, table: str) -> DataFrame:
    """Read the declared raw source ``table`` under ``location`` unchanged.

    Every row is returned as stored: no trimming, casting, filtering or
    deduplication; only the column order is fixed to the declared one.  An
    undeclared source name fails before anything is read.
    """
    if table not in RAW_COLUMNS:
        raise KeyError(f"unknown raw source {table!r}; declared sources: {', '.join(RAW_TABLES)}")
    df = spark.read.parquet(source_path(location, table))
    missing = [c for c in RAW_COLUMNS[table] if c not in df.columns]
    if missing:
        raise ValueError(f"raw source {table!r} lacks declared columns {missing}")
    return df.select(*RAW_COLUMNS[table])


class RawTables:
    """Lazy accessor for the raw sources of one location: ``raw["market_orders"]``."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self._cache:
            self._cache[table] = scan_source(self.spark, self.location, table)
        return self._cache[table]
