"""Source tables and file-system helpers."""

from vitrine.sources.tables import SOURCE_TABLES, read_source

__all__ = ["SOURCE_TABLES", "read_source"]
