"""Reading, writing and ingesting the stored tables."""

from paceline.sources.tables import TableSet, read_table

__all__ = ["TableSet", "read_table"]
