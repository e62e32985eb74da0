"""Loading the raw CSV exports into raw tables.

Each export is read under its declared all-text schema with the header checked
against the declared column names (a mismatch fails the load).  CSV options
keep the text exact: doubled quotes inside quoted fields, no whitespace
trimming, and an empty unquoted field read as NULL while a quoted empty
string stays an empty string.  Only tables whose free text may hold newlines
are read in multi-line mode, since that mode reads each file as one split.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.plans.storage import child_names, has_empty_file, new_version_stamp, path_exists
from marketlens.session import COMPACT
from marketlens.sources.schemas import RAW_TABLES, raw_schema
from marketlens.sources.tables import source_path

LOAD_PREFIX = "load="

# Raw tables whose text fields may contain line breaks.
MULTILINE_TABLES = frozenset({"order_reviews"})

CSV_READ_OPTIONS = {
    "header": "true",
    "enforceSchema": "false",  # check the header against the declared columns
    "mode": "FAILFAST",
    "quote": '"',
    "escape": '"',
    # An unquoted empty field is NULL; a quoted "" is the empty string.
    "nullValue": "\u0000",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}

CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def csv_path(location: str, table: str) -> str:
    """Where the export of ``table`` lives under ``location``: ``<table>.csv`` (a file or a folder)."""
    return f"{location.rstrip('/')}/{table}.csv"


def load_raw_csv(spark: SparkSession, path: str, table: str, multiline: bool | None = None) -> DataFrame:
    """Read one CSV export of ``table`` under its declared all-text schema."""
    reader = spark.read.schema(raw_schema(table)).options(**CSV_READ_OPTIONS)
    if multiline if multiline is not None else table in MULTILINE_TABLES:
        reader = reader.option("multiLine", "true")
    return reader.csv(path)


@contextmanager
def exact_headers(spark: SparkSession):
    """Let headers that differ from the declared columns in upper and lower case fail too."""
    key = "spark.sql.caseSensitive"
    before = spark.conf.get(key)
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        spark.conf.set(key, before)


def raw_csv_load(spark: SparkSession, csv_location: str, raw_root: str, tables=RAW_TABLES) -> DataFrame:
    """Load every export under ``csv_location`` as a new set of raw Parquet tables under ``raw_root``.

    Each load writes a fresh folder ``raw_root/load=<stamp>`` holding one
    ``<table>.parquet`` per raw source; :func:`latest_raw_load` finds the newest
    complete one, so a rerun replaces what readers see without deleting the
    previous load.  Returns one row per table with the number of rows loaded,
    read back from the stored table.
    """
    location = f"{raw_root.rstrip('/')}/{LOAD_PREFIX}{new_version_stamp()}"
    counts = []
    for table in tables:
        path = csv_path(csv_location, table)
        if has_empty_file(spark, path):
            raise ValueError(f"an export of {table} has no header line")
        with exact_headers(spark):
            load_raw_csv(spark, path, table).write.mode("errorifexists").options(**COMPACT).parquet(source_path(location, table))
        stored = spark.read.parquet(source_path(location, table))
        counts.append(stored.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(table).alias("table_name"), "rows"))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def latest_raw_load(spark: SparkSession, raw_root: str, tables=RAW_TABLES) -> str | None:
    """Location of the newest load under ``raw_root`` in which every raw table was completed."""
    loads = sorted((n for n in child_names(spark, raw_root) if n.startswith(LOAD_PREFIX)), reverse=True)
    for name in loads:
        location = f"{raw_root.rstrip('/')}/{name}"
        if all(path_exists(spark, source_path(location, t) + "/_SUCCESS") for t in tables):
            return location
    return None
