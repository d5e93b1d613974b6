"""Sources: Parquet tables, semicolon CSV files and raw held-out lines."""

from shelfsort.sources.tables import load_table

__all__ = ["load_table"]
