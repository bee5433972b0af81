"""Readers for the stored tables and for delivered CSV text."""

from reelcat.sources.tables import (
    SCHEMAS,
    TABLE_NAMES,
    read_table,
    read_tables,
    register_views,
)

__all__ = ["SCHEMAS", "TABLE_NAMES", "read_table", "read_tables", "register_views"]
