"""Jobs over a list of integers (``numbers``: seq, value).

Arithmetic is done in 64-bit integers, so doubling the extremes of the 32-bit range gives
the mathematically right value instead of wrapping around or raising an overflow error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairloom.operators.custom import filter_with, map_with
from pairloom.operators.rows import filter_rows, map_rows
from pairloom.sources.files import read_table
from pairloom.workspace import ship_package


def _numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "numbers")


def is_even(value: str = "value"):
    """Non-null and divisible by two (negative evens and zero included)."""
    return F.col(value).isNotNull() & (F.col(value) % 2 == 0)


DOUBLE_NUMBERS_SQL = "SELECT seq, value::BIGINT * 2 AS doubled FROM numbers"


def double_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every value times two, as a 64-bit integer; null stays null."""
    return map_rows(_numbers(spark, data_dir), F.col("value").cast("long") * 2, "doubled", keep=["seq"])


EVEN_NUMBERS_SQL = "SELECT seq, value FROM numbers WHERE value % 2 = 0"


def even_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose value is even."""
    return filter_rows(_numbers(spark, data_dir), is_even()).select("seq", "value")


EVEN_DOUBLED_SUM_SQL = """
SELECT count(*) AS n_even, sum(value::BIGINT * 2)::BIGINT AS sum_doubled FROM numbers WHERE value % 2 = 0
"""


def even_doubled_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep even values, double them, add them up (filter -> map -> reduce)."""
    evens = filter_rows(_numbers(spark, data_dir), is_even())
    return evens.agg(F.count(F.lit(1)).alias("n_even"), F.sum(F.col("value").cast("long") * 2).alias("sum_doubled"))


VALUE_FREQUENCY_SQL = "SELECT value, count(*) AS n FROM numbers GROUP BY value"


def value_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each value (null is one key)."""
    return _numbers(spark, data_dir).groupBy("value").agg(F.count(F.lit(1)).alias("n"))


def double_value(value: int | None) -> int | None:
    """User function: twice the value (Python integers do not wrap)."""
    return None if value is None else 2 * value


UDF_DOUBLE_NUMBERS_SQL = DOUBLE_NUMBERS_SQL


def udf_double_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Double every value through a Python function (Arrow-batched UDF)."""
    ship_package(spark)
    return map_with(_numbers(spark, data_dir), double_value, "value", "bigint", "doubled", keep=["seq"])


def even_value(value: int | None) -> bool:
    """User predicate: true for a non-null even value."""
    return value is not None and value % 2 == 0


UDF_EVEN_NUMBERS_SQL = EVEN_NUMBERS_SQL


def udf_even_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep even values with a Python predicate."""
    ship_package(spark)
    return filter_with(_numbers(spark, data_dir), even_value, "value").select("seq", "value")
