"""Row-wise operators: map, filter, flat map and ungrouping.

All take native column expressions, so they stay inside whole-stage code generation and
pipeline with the scan; only ``repeat_counted`` shuffles.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairloom.operators._cols import as_names


def map_rows(df: DataFrame, expr: Column, name: str, *, keep: Sequence[str] = ()) -> DataFrame:
    """Exactly one output row per input row: the ``keep`` columns plus ``expr`` as ``name``."""
    return df.select(*keep, expr.alias(name))


def filter_rows(df: DataFrame, predicate: Column) -> DataFrame:
    """Keep rows whose predicate is true (null counts as false)."""
    return df.where(predicate)


def flat_map(
    df: DataFrame,
    items: Column,
    name: str,
    *,
    keep: Sequence[str] = (),
    position: str | None = None,
) -> DataFrame:
    """Zero or more rows per input row: one per element of the array ``items``.

    An empty or null array gives no row. With ``position`` the 0-based element index is
    returned as well.
    """
    if position:
        return df.select(*keep, F.posexplode(items).alias(position, name))
    return df.select(*keep, F.explode(items).alias(name))


def ungroup(df: DataFrame, keys: str | Sequence[str], values: str, name: str) -> DataFrame:
    """Turn (key, list of values) back into one row per element, nulls included."""
    return df.select(*as_names(keys), F.explode(values).alias(name))


def repeat_counted(df: DataFrame, columns: str | Sequence[str], count: str, *, piece: int = 10_000) -> DataFrame:
    """One row of ``columns`` for each of the ``count`` times that a row stands for.

    Large counts are cut into pieces that spread over all tasks before they are expanded,
    so neither an array nor a task grows with the most frequent row.
    """
    columns = as_names(columns)
    last = F.floor((F.col(count) - 1) / piece)
    pieces = df.where(F.col(count) > 0).select(*columns, count, F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("__piece"))
    times = F.least(F.lit(piece), F.col(count) - F.col("__piece") * piece).cast("int")
    spread = pieces.repartition(*columns, "__piece")
    return spread.select(*columns, F.explode(F.array_repeat(F.lit(0), times)).alias("__copy")).select(*columns)
