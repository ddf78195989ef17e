"""Additive effects: how much of a value is due to its unit, and how much to its test."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pairloom.operators.graph import LINKS_PER_TASK, placed, stepping_session
from pairloom.sources.files import write_table
from pairloom.workspace import run_dir


def adjusted_means(results: DataFrame, unit: str, test: Sequence[str], value: str, *, tolerance: float = 1e-14) -> DataFrame:
    """Level of each unit once the offsets of the tests that it took are removed.

    Levels and offsets minimise the sum of (value - level - offset)² over all rows. Among units
    and tests linked through rows, the offsets have mean 0 over the rows, which makes the levels
    unique. Returns ``unit, n, mean, level``; ``unit`` and ``value`` must not be null.

    Levels follow from offsets, so only the equations of the offsets are solved, by conjugate
    gradients scaled by each test's number of rows. Starting from 0, this scaling keeps the mean
    offset of every linked group at 0, so the groups needn't be found. Each step joins the
    vector of tests to the stored row counts, which stay partitioned by unit.
    """
    spark = results.sparkSession
    folder = run_dir(spark, "effects")
    named = results.select(F.col(unit).alias("unit"), F.struct(*test).alias("test"), F.col(value).cast("double").alias("value"))
    counted = named.groupBy("unit", "test").agg(F.count("*").alias("n"), F.sum("value").alias("total"))
    size, scale = write_table(counted, f"{folder}/counts").agg(F.count("*"), F.sum(F.col("total") ** 2 / F.col("n"))).first()
    partitions = max(1, math.ceil(size / LINKS_PER_TASK))
    session = stepping_session(spark, partitions)
    counts = placed(session.read.parquet(f"{folder}/counts"), partitions, "unit")

    def beyond_means(rows: DataFrame, total: Column) -> DataFrame:
        """Sum for each test of what its rows' totals exceed their units' means by."""
        own = Window.partitionBy("unit")
        mean = F.sum(total).over(own) / F.sum("n").over(own)
        return rows.withColumn("excess", total - F.col("n") * mean).groupBy("test").agg(F.sum("n").alias("n"), F.sum("excess").alias("excess"))

    start = beyond_means(counts, F.col("total"))
    state = start.select("test", "n", F.lit(0.0).alias("offset"), F.col("excess").alias("rest"), (F.col("excess") / F.col("n")).alias("way"))
    state, step = write_table(state, f"{folder}/start"), 0
    scaled = F.col("rest") / F.col("n")
    while True:
        moved = beyond_means(counts.join(state.select("test", "way"), "test"), F.col("n") * F.col("way"))
        step += 1
        stepped = write_table(state.join(moved.select("test", "excess"), "test"), f"{folder}/step={step}")
        rest, bend, cross, square = stepped.agg(
            F.sum(F.col("rest") * scaled), F.sum(F.col("way") * F.col("excess")),
            F.sum(F.col("excess") * scaled), F.sum(F.col("excess") ** 2 / F.col("n")),
        ).first()
        if not rest or rest <= tolerance**2 * scale or bend <= 0:
            break
        length = rest / bend
        turn = max(rest - 2 * length * cross + length**2 * square, 0.0) / rest
        left = F.col("rest") - length * F.col("excess")
        state = stepped.select(
            "test", "n", (F.col("offset") + length * F.col("way")).alias("offset"),
            left.alias("rest"), (left / F.col("n") + turn * F.col("way")).alias("way"),
        )
    sums = counts.join(stepped.select("test", "offset"), "test").groupBy("unit").agg(
        F.sum("n").alias("n"), F.sum("total").alias("total"), F.sum(F.col("n") * F.col("offset")).alias("offsets")
    )
    levels = sums.select(F.col("unit").alias(unit), "n", (F.col("total") / F.col("n")).alias("mean"), ((F.col("total") - F.col("offsets")) / F.col("n")).alias("level"))
    write_table(levels, f"{folder}/levels")
    return spark.read.parquet(f"{folder}/levels")
