"""Readers: Parquet tables with fixed schemas, JDBC, and streaming sources."""

from natlens.sources.tables import read_table, table_path

__all__ = ["read_table", "table_path"]
