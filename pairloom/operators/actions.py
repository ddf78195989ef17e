"""Actions: counting, caching, storing rows for later steps, per-row side effects."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Row

from pairloom.workspace import shared_dir


def count_rows(df: DataFrame) -> int:
    """Number of rows (blank and repeated rows included)."""
    return df.count()


@contextmanager
def cached(df: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK) -> Iterator[DataFrame]:
    """Persist ``df`` for the duration of the block and release it afterwards.

    The first action inside the block fills the cache; later actions read the stored
    partitions (an ``InMemoryTableScan`` in the plan). Partitions that do not fit in
    memory spill to local disk, and lost ones are recomputed from lineage.
    """
    stored = df.persist(level)
    try:
        yield stored
    finally:
        stored.unpersist()


def stored(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and drop its lineage.

    Order and partitioning are kept, so several outputs can follow from one sort. The rows
    are persisted first, so writing the checkpoint does not recompute them.
    """
    shared_dir(df.sparkSession)
    with cached(df) as held:
        return held.checkpoint(eager=True)


def accumulate(df: DataFrame, amount: Callable[[Row], int]) -> tuple[int, int]:
    """Add every row into two shared counters from a per-row action on the executors.

    Returns (rows, sum of ``amount(row)``). Accumulator updates made inside an action are
    applied once per successful task, so retried or speculative tasks do not change the
    totals.
    """
    sc = df.sparkSession.sparkContext
    rows = sc.accumulator(0)
    total = sc.accumulator(0)

    def add(row: Row) -> None:
        rows.add(1)
        total.add(amount(row))

    df.foreach(add)
    return rows.value, total.value
