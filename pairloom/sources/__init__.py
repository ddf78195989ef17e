"""Sources: driver-side collections, text files and Parquet tables."""

from pairloom.sources.collections import from_pairs, from_values
from pairloom.sources.files import read_lines, read_table, write_lines

__all__ = ["from_values", "from_pairs", "read_lines", "read_table", "write_lines"]
