"""Readers and writers: Parquet tables, CSV, JDBC, shard datasets and pickle files."""

from seqkiln.sources.tables import read_table, table_path, write_table

__all__ = ["read_table", "table_path", "write_table"]
