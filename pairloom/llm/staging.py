"""Tables written once and read again, so that later steps neither recompute nor differ."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pairloom.workspace import run_dir, ship_package


def written(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` under the session's shared folder and return it read back from there.

    Unlike a cached or locally checkpointed table it survives lost executors, and unlike
    ``checkpoint`` it is computed once.
    """
    ship_package(df.sparkSession)
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)
