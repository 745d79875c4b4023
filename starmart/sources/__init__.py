"""Readers for the warehouse's inputs: Parquet tables, CSV and JDBC."""

from starmart.sources.tables import read_source, table_path

__all__ = ["read_source", "table_path"]
