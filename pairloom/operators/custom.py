"""User-function surface: map, filter, flat map, key derivation and reduce with Python code.

Native column expressions are the fast path; these exist for logic that has none. Each
function ships the user's Python callable to the executors and moves data to and from
Python in Arrow batches (never the row-at-a-time pickled path). The callable must be
importable on the workers or picklable by value.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from pairloom.operators._cols import as_names


def map_with(
    df: DataFrame,
    fn: Callable,
    column: str,
    return_type: T.DataType | str,
    name: str,
    *,
    keep: Sequence[str] = (),
) -> DataFrame:
    """One output per row: ``fn(value)`` of the declared type (Arrow-optimised UDF).

    Values travel as Arrow arrays and reach ``fn`` as Python objects, so 64-bit integers
    beyond 2**53 pass through exactly.
    """
    udf = F.udf(fn, returnType=return_type, useArrow=True)
    return df.select(*keep, udf(F.col(column)).alias(name))


def filter_with(df: DataFrame, predicate: Callable[[object], bool], column: str) -> DataFrame:
    """Keep rows for which ``predicate(value)`` is true; it also receives nulls (as None)."""
    udf = F.udf(predicate, returnType=T.BooleanType(), useArrow=True)
    return df.where(udf(F.col(column)))


def flat_map_with(
    df: DataFrame,
    generator: Callable[[object], Iterable],
    column: str,
    name: str,
    element_type: str = "string",
    *,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Zero or more rows per input row: one per item yielded by ``generator(value)``.

    The generator runs as a Python table function (UDTF) joined laterally to each row,
    so every input row can produce any number of output rows.
    """

    class _Generate:
        def eval(self, value):
            for item in generator(value):
                yield (item,)

    udtf = F.udtf(_Generate, returnType=f"{name} {element_type}", useArrow=True)
    generated = df.select(*keep, F.col(column).alias("__in")).lateralJoin(udtf(F.col("__in").outer()))
    return generated.select(*keep, name)


def pair_with(
    df: DataFrame,
    fn: Callable[..., tuple],
    columns: Sequence[str],
    key_type: str,
    value_type: str,
) -> DataFrame:
    """Derive (key, value) from each row with ``fn(*values)`` returning a two-field record."""
    udf = F.udf(fn, returnType=f"struct<key:{key_type},value:{value_type}>", useArrow=True)
    return df.select(udf(*[F.col(c) for c in columns]).alias("__pair")).select("__pair.key", "__pair.value")


def _reduce_partition(
    batches: Iterator[pa.RecordBatch], keys: list[str], value: str, fn: Callable, schema: pa.Schema, flush_at: int
) -> Iterator[pa.RecordBatch]:
    """Fold the rows of one partition into one value per key, flushing when the table grows."""
    acc: dict = {}

    def emit() -> pa.RecordBatch:
        cols = {k: [key[i] for key in acc] for i, k in enumerate(keys)}
        cols[value] = list(acc.values())
        return pa.RecordBatch.from_pydict(cols, schema=schema)

    for batch in batches:
        key_lists = [batch.column(k).to_pylist() for k in keys]
        values = batch.column(value).to_pylist()
        for i, v in enumerate(values):
            if v is None:
                continue
            key = tuple(kl[i] for kl in key_lists)
            if key in acc:
                acc[key] = fn(acc[key], v)
            else:
                acc[key] = v
        if len(acc) >= flush_at:
            yield emit()
            acc = {}
    if acc:
        yield emit()


def reduce_with(
    df: DataFrame,
    keys: str | Sequence[str],
    value: str,
    fn: Callable,
    *,
    flush_at: int = 100_000,
) -> DataFrame:
    """Reduce each key's non-null values with the associative, commutative ``fn(a, b)``.

    Like a combining reduce: every partition first folds its rows per key (at most
    ``flush_at`` keys held at once), the partial values are shuffled by key, and each key
    is folded again. A hot key therefore ships one partial value per partition and flush,
    not its rows. Keys whose values are all null have no row. The result does not depend
    on partitioning as long as ``fn`` is associative and commutative.
    """
    keys = as_names(keys)
    out_schema = df.select(*keys, value).schema
    arrow_schema = to_arrow_schema(out_schema)

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _reduce_partition(batches, keys, value, fn, arrow_schema, flush_at)

    def fold_group(table: pa.Table) -> pa.Table:
        batches = iter(table.to_batches())
        out = list(_reduce_partition(batches, keys, value, fn, arrow_schema, 1 << 62))
        return pa.Table.from_batches(out, schema=arrow_schema) if out else arrow_schema.empty_table()

    partial = df.select(*keys, value).mapInArrow(fold, out_schema)
    return partial.groupBy(*keys).applyInArrow(fold_group, out_schema)
