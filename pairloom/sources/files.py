"""File sources and sinks: Parquet tables and line-oriented text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``{folder}/{name}.parquet``.

    Columns and filters applied later are pushed into the Parquet scan by Catalyst.
    """
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_lines(spark: SparkSession, path: str, *, column: str = "line") -> DataFrame:
    """One row per line of the text file(s) at ``path`` (a file, folder or glob).

    LF, CRLF and CR end a line and are not part of it; blank lines are kept. A missing
    path fails when the DataFrame is created, not at the first action.
    """
    return spark.read.text(path).withColumnRenamed("value", column)


def write_lines(df: DataFrame, line: str | Column, path: str) -> str:
    """Write one text line per row of ``df`` to the new folder ``path``.

    Rows keep their order: an ordered DataFrame writes its range partitions to part files
    whose names sort in the same order. Returns ``path``.
    """
    col = df[line] if isinstance(line, str) else line
    df.select(col.alias("value")).write.mode("errorifexists").text(path)
    return path


def write_table(df: DataFrame, path: str, *, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a Parquet table at the new folder ``path`` and return a reader of it.

    Materialising a result once lets later outputs derived from it (text renderings,
    splits) read the stored rows instead of recomputing the whole plan.
    """
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)
