"""Readers for raw extracts and published tables, and the table writer."""

from shiftwise.sources.raw import RAW_TABLES, RAW_TYPES, read_raw, read_raw_tables
from shiftwise.sources.tables import TableStore, read_published

__all__ = ["RAW_TABLES", "RAW_TYPES", "TableStore", "read_published", "read_raw", "read_raw_tables"]
