"""Raw marketplace sources: declared schemas, scans and the CSV loader."""

from marketlens.sources.schemas import RAW_COLUMNS, RAW_TABLES, raw_schema
from marketlens.sources.tables import RawTables, scan_source, source_path

__all__ = ["RAW_COLUMNS", "RAW_TABLES", "RawTables", "raw_schema", "scan_source", "source_path"]
