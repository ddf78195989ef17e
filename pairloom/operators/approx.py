"""Approximate aggregates: distinct counts, quantiles, frequent items and sampling.

All are mergeable summaries computed per partition and combined after the exchange, so
their cost does not depend on how many rows a hot key holds.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairloom.operators._cols import as_names


def approx_distinct(df: DataFrame, keys: str | Sequence[str], column: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-null ``column`` values per key (``estimate``
    as double); ``rsd`` is the relative standard error."""
    return df.groupBy(*as_names(keys)).agg(F.approx_count_distinct(column, rsd).cast("double").alias("estimate"))


def approx_quantiles(
    df: DataFrame,
    keys: str | Sequence[str],
    column: str,
    probabilities: Sequence[float],
    names: Sequence[str],
    accuracy: int = 10_000,
) -> DataFrame:
    """Per key, quantiles of the non-null values; each result is a stored value whose rank
    is within ``1/accuracy`` of the requested one (Greenwald-Khanna summaries). Keys with
    no non-null value are dropped."""
    q = F.percentile_approx(column, list(probabilities), accuracy)
    out = df.where(F.col(column).isNotNull()).groupBy(*as_names(keys)).agg(q.alias("__q"))
    return out.select(*as_names(keys), *[F.col("__q")[i].alias(n) for i, n in enumerate(names)])


def heavy_hitters(df: DataFrame, column: str, share: float, *, error: float | None = None) -> DataFrame:
    """Values whose frequency is at least ``share`` of all rows, with estimated counts.

    Each task keeps a frequent-items sketch, and only sketches are exchanged. Estimates
    exceed true counts by at most ``error`` x total, so every value at or above ``share`` is
    returned and none below ``share - error``. Default ``error`` is ``share / 10``. Null
    values are not counted as items.
    """
    error = error or share / 10
    tracked = math.ceil(3 / error)  # the sketch errs by at most 2.7 / tracked of all rows
    most = math.ceil(1 / (share - error))  # no more values can reach the share
    top = df.where(F.col(column).isNotNull()).agg(F.call_function("approx_top_k", F.col(column), F.lit(most), F.lit(tracked)).alias("top"), F.count("*").alias("total"))
    found = top.select("total", F.inline("top").alias("item", "n_est"))
    return found.where(F.col("n_est") >= F.col("total") * share).select(F.col("item").alias(column), "n_est")


def sampled_group_mean(
    df: DataFrame,
    keys: str | Sequence[str],
    column: str,
    fraction: float,
    seed: int,
) -> DataFrame:
    """Estimate the per-key mean of ``column`` from a Bernoulli row sample.

    Returns the sample size, the sample mean and its standard error. Sampling happens in
    the scan stage, before any exchange, so only sampled rows are shuffled.
    """
    sample = df.sample(withReplacement=False, fraction=fraction, seed=seed)
    return sample.groupBy(*as_names(keys)).agg(
        F.count(column).alias("n_sample"),
        F.avg(column).alias("mean_estimate"),
        (F.stddev_samp(column) / F.sqrt(F.count(column))).alias("std_error"),
    )
