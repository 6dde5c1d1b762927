"""Readers: typed Parquet and catalog tables, and JDBC databases."""
from mailroll.sources.jdbc import read_by_key, read_query
from mailroll.sources.tables import (
    ReportTables,
    SchemaMismatchError,
    check_compatible,
    conform,
    read_catalog_table,
    read_table,
    table_path,
)

__all__ = [
    "ReportTables",
    "SchemaMismatchError",
    "check_compatible",
    "conform",
    "read_catalog_table",
    "read_by_key",
    "read_query",
    "read_table",
    "table_path",
]
