"""Text templates for formatted record output.

Templates use ``%s`` placeholders. A null field is written as ``null``, like string
concatenation on the JVM, and integers are written in decimal.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pairloom.operators._cols import as_col


def render(template: str, *fields: str | Column) -> Column:
    """Fill ``template`` with ``fields`` in order; nulls become ``null``."""
    return F.format_string(template, *[as_col(f) for f in fields])


def list_text(values: str | Column) -> Column:
    """Render an array as ``[a, b, c]``; null elements as ``null``, an empty array as ``[]``."""
    arr = as_col(values)
    return F.concat(F.lit("["), F.array_join(arr.cast("array<string>"), ", ", "null"), F.lit("]"))
