"""Typed scans of the chain tables the jobs read."""

from poolscope.sources.tables import SCHEMAS, TABLE_NAMES, Tables, load_table, stream_table, table_path

__all__ = ["SCHEMAS", "TABLE_NAMES", "Tables", "load_table", "stream_table", "table_path"]
