"""Declared schemas, readers and writers for the raw inputs and outputs."""

from fieldlens.sources.readers import conform, read_table, table_path

__all__ = ["conform", "read_table", "table_path"]
