"""Raw tables that grow by export files, each taken in exactly once, by its name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.plans.storage import GrowingTable, has_empty_file
from marketlens.sources.csv_load import exact_headers, load_raw_csv
from marketlens.sources.schemas import RAW_COLUMNS


def landed_table(spark: SparkSession, root: str, table: str) -> GrowingTable:
    """The raw table ``table`` of the landing area ``root``."""
    return GrowingTable(spark, f"{root.rstrip('/')}/{table}")


def land_file(spark: SparkSession, root: str, table: str, path: str, name: str | None = None) -> bool:
    """Append the CSV export at ``path`` to a raw table; False if a file of that ``name`` has landed before.

    ``name`` is by default the last part of the path.  A file whose header isn't
    exactly the table's declared columns, or that has no header, raises an error
    and leaves the table as it was.
    """
    name = name or path.rstrip("/").rsplit("/", 1)[-1]
    if has_empty_file(spark, path):
        raise ValueError(f"{name} has no header line")
    with exact_headers(spark):
        return landed_table(spark, root, table).append(name, load_raw_csv(spark, path, table))


def landed_source(spark: SparkSession, root: str):
    """How SQL names a raw table that grows by landed files, for views that stay current."""
    return lambda table: landed_table(spark, root, table).relation(RAW_COLUMNS[table])


def read_landed(spark: SparkSession, root: str, table: str) -> DataFrame:
    """The rows of all landed files of one raw table."""
    return landed_table(spark, root, table).read(RAW_COLUMNS[table])
