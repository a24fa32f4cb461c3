"""Where data comes from and goes to: tables, broker topics and the feed lake."""

from roadlake.sources.tables import read_table, table_path

__all__ = ["read_table", "table_path"]
