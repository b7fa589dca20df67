"""Table sources and sinks."""

from rainmill.sources.tables import read_table, table_path, write_table

__all__ = [ "read_table", "table_path", "write_table"]
