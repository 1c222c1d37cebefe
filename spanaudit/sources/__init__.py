"""Readers and writers at the edges of the jobs."""

from spanaudit.sources.tables import read_table, read_stream, table_path

__all__ = ["read_table", "read_stream", "table_path"]
