"""Distribute collections held by the caller (the ``parallelize`` family).

The collection already lives in the caller's memory, so it necessarily passes through the
Spark driver once. It is handed to Spark as Arrow record batches with a declared type:
no per-element Python objects are created on the JVM side, and integers are never widened
(PySpark would otherwise infer a Python ``int`` as ``bigint``).
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type


def _arrow_type(spark_type: T.DataType) -> pa.DataType:
    return to_arrow_type(spark_type)


def from_values(
    spark: SparkSession,
    values: Sequence,
    element_type: T.DataType | str = "int",
    *,
    column: str = "value",
    num_slices: int | None = None,
) -> DataFrame:
    """One row per element of ``values`` in a single column of the declared type.

    ``num_slices`` asks for that many partitions; otherwise Spark decides. Partitioning
    never changes the multiset of rows.
    """
    if isinstance(element_type, str):
        element_type = T._parse_datatype_string(element_type)
    schema = T.StructType([T.StructField(column, element_type, True)])
    table = pa.table({column: pa.array(list(values), type=_arrow_type(element_type))})
    df = spark.createDataFrame(table, schema=schema)
    return df.repartition(num_slices) if num_slices else df


def from_pairs(
    spark: SparkSession,
    pairs: Sequence[tuple],
    schema: T.StructType | str = "key string, value int",
    *,
    num_slices: int | None = None,
) -> DataFrame:
    """One row per (key, value) tuple, with the declared two-column schema."""
    if isinstance(schema, str):
        schema = T._parse_datatype_string(schema)
    names = [f.name for f in schema.fields]
    columns = list(zip(*pairs)) if pairs else [[] for _ in names]
    table = pa.table(
        {
            name: pa.array(list(col), type=_arrow_type(field.dataType))
            for name, col, field in zip(names, columns, schema.fields)
        }
    )
    df = spark.createDataFrame(table, schema=schema)
    return df.repartition(num_slices) if num_slices else df
