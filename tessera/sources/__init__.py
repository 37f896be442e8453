"""Readers: parquet tables with declared schemas, and raw text files."""

from tessera.sources.tables import SCHEMAS, read_table
from tessera.sources.text import read_lines, read_whole_files

__all__ = ["SCHEMAS", "read_table", "read_lines", "read_whole_files"]
