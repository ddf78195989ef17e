"""Keyed operators: group, reduce, sort, join, cogroup and rank by key.

Null is an ordinary key everywhere unless a function says otherwise, as for keyed
datasets. Grouping operators pre-aggregate repeated (key, value) pairs before the key
shuffle, so a key holding a large share of all rows sends only its distinct values and
their counts across the network, never every row.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pairloom.operators._cols import as_names

_COUNT = "__n"
#: Tasks that the ranks of one group can spread over.
BANDS = 200


def _expand(counted: Column) -> Column:
    """Array of (v, n) structs -> array with each v repeated n times, in array order."""
    return F.flatten(F.transform(counted, lambda e: F.array_repeat(e["v"], e["n"].cast("int"))))


def _ordered(counted: Column, order: str | None) -> Column:
    if order is None:
        return counted
    if order not in ("asc", "desc"):
        raise ValueError("order must be 'asc', 'desc' or None")
    return F.sort_array(counted, asc=order == "asc")


def group_by_key(
    df: DataFrame,
    keys: str | Sequence[str],
    value: str,
    *,
    out: str = "values",
    order: str | None = "asc",
) -> DataFrame:
    """One row per key with the list of all its values, repeats and nulls included.

    ``order`` sorts each list ascending (nulls first) or descending (nulls last); with
    ``None`` the element order is unspecified. Plan: partial count of (key, value) ->
    exchange on (key, value) -> exchange on key with one (value, count) per distinct
    value -> expand. A hot key is spread over tasks by the first exchange.
    """
    keys = as_names(keys)
    counted = df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias(_COUNT))
    grouped = counted.groupBy(*keys).agg(
        F.collect_list(F.struct(F.col(value).alias("v"), F.col(_COUNT).alias("n"))).alias("__vc")
    )
    return grouped.select(*keys, _expand(_ordered(F.col("__vc"), order)).alias(out))


def reduce_by_key(
    df: DataFrame,
    keys: str | Sequence[str],
    value: str,
    *,
    out: str | None = None,
) -> DataFrame:
    """Sum the values of each key as 64-bit integers (partial sums before the shuffle).

    Null values are skipped; a key whose values are all null gets a null total.
    """
    return df.groupBy(*as_names(keys)).agg(F.sum(F.col(value).cast("long")).alias(out or value))


def sort_by_key(
    df: DataFrame,
    keys: str | Sequence[str],
    *,
    ascending: bool = True,
    tiebreak: Sequence[str] = (),
) -> DataFrame:
    """Global order by key: nulls first ascending, last descending.

    Plans as a range-partitioned exchange plus a per-partition sort, so partition i holds
    keys before those of partition i+1 and a text write keeps the order across files.
    ``tiebreak`` columns order rows with equal keys; besides fixing that order they let
    the range partitioner split a large group of equal keys over several partitions,
    which matters when the key has few distinct values.
    """
    order = [F.col(k).asc_nulls_first() if ascending else F.col(k).desc_nulls_last() for k in as_names(keys)]
    return df.orderBy(*order, *[F.col(t).asc_nulls_first() for t in tiebreak])


def join_by_key(
    left: DataFrame,
    right: DataFrame,
    keys: str | Sequence[str],
    *,
    null_safe: bool = True,
    how: str = "inner",
) -> DataFrame:
    """Equi-join on ``keys``, returning each key column once, then the other columns.

    ``null_safe`` makes null keys match each other (as keyed datasets do); it still plans
    as a hash or sort-merge equi-join. With ``null_safe=False`` SQL equality is used and
    null keys never match. A key with m left and n right rows gives m x n rows.
    """
    keys = as_names(keys)
    lhs, rhs = left.alias("__l"), right.alias("__r")
    if null_safe:
        cond = reduce(lambda a, b: a & b, [F.col(f"__l.{k}").eqNullSafe(F.col(f"__r.{k}")) for k in keys])
    else:
        cond = reduce(lambda a, b: a & b, [F.col(f"__l.{k}") == F.col(f"__r.{k}") for k in keys])
    joined = lhs.join(rhs, cond, how)
    if how in ("inner", "left", "left_outer", "leftouter"):
        key_cols = [F.col(f"__l.{k}").alias(k) for k in keys]
    elif how in ("right", "right_outer", "rightouter"):
        key_cols = [F.col(f"__r.{k}").alias(k) for k in keys]
    else:
        key_cols = [F.coalesce(F.col(f"__l.{k}"), F.col(f"__r.{k}")).alias(k) for k in keys]
    rest = [F.col(f"__l.{c}") for c in left.columns if c not in keys]
    rest += [F.col(f"__r.{c}") for c in right.columns if c not in keys]
    return joined.select(*key_cols, *rest)


def cogroup(
    left: DataFrame,
    right: DataFrame,
    keys: str | Sequence[str],
    left_value: str,
    right_value: str,
    *,
    left_out: str = "left_values",
    right_out: str = "right_values",
    order: str | None = "asc",
) -> DataFrame:
    """One row per key found on either side, with each side's values as a list.

    A side without rows for the key gives an empty list (never null); repeats and null
    values are kept, null keys form one key. Both sides are unioned and grouped together,
    so there is no join and no m x n product.
    """
    keys = as_names(keys)
    lt = left.schema[left_value].dataType
    rt = right.schema[right_value].dataType
    lhs = left.select(*keys, F.lit(0).alias("__side"), F.col(left_value).alias("__lv"), F.lit(None).cast(rt).alias("__rv"))
    rhs = right.select(*keys, F.lit(1).alias("__side"), F.lit(None).cast(lt).alias("__lv"), F.col(right_value).alias("__rv"))
    counted = lhs.unionByName(rhs).groupBy(*keys, "__side", "__lv", "__rv").agg(F.count(F.lit(1)).alias(_COUNT))
    grouped = counted.groupBy(*keys).agg(
        F.collect_list(F.when(F.col("__side") == 0, F.struct(F.col("__lv").alias("v"), F.col(_COUNT).alias("n")))).alias("__l"),
        F.collect_list(F.when(F.col("__side") == 1, F.struct(F.col("__rv").alias("v"), F.col(_COUNT).alias("n")))).alias("__r"),
    )
    return grouped.select(
        *keys,
        _expand(_ordered(F.col("__l"), order)).alias(left_out),
        _expand(_ordered(F.col("__r"), order)).alias(right_out),
    )


def rank_within(
    df: DataFrame,
    groups: str | Sequence[str],
    value: str,
    *,
    out: str = "rank",
) -> DataFrame:
    """Add ``out`` = 1 + number of rows of the same group with a strictly larger ``value``.

    Ties share a rank and leave gaps (SQL ``rank`` by ``value`` descending). Instead of a
    window over all rows of a group, which puts a hot group in one task, the distinct values
    of each group are cut into ``BANDS`` bands of about equal size by approximate quantiles.
    Ranks are counted inside each band, start after the bands above it, and are joined back
    on (group, value). ``value`` is numeric; rows where it is null get a null rank.
    """
    groups = as_names(groups)
    hist = df.where(F.col(value).isNotNull()).groupBy(*groups, value).agg(F.count(F.lit(1)).alias(_COUNT))
    cuts = hist.groupBy(*groups).agg(F.percentile_approx(value, [i / BANDS for i in range(1, BANDS)], 10 * BANDS).alias("__cuts"))
    band = F.size(F.filter("__cuts", lambda cut: cut > F.col(value))).alias("__band")
    banded = join_by_key(hist, cuts, groups).select(*groups, value, _COUNT, band)
    earlier = (Window.unboundedPreceding, -1)
    bands_above = Window.partitionBy(*groups).orderBy("__band").rowsBetween(*earlier)
    starts = banded.groupBy(*groups, "__band").agg(F.sum(_COUNT).alias(_COUNT)).select(
        *groups, "__band", F.coalesce(F.sum(_COUNT).over(bands_above), F.lit(0)).alias("__start")
    )
    above = Window.partitionBy(*groups, "__band").orderBy(F.col(value).desc()).rowsBetween(*earlier)
    placed = banded.select(*groups, "__band", value, F.coalesce(F.sum(_COUNT).over(above), F.lit(0)).alias("__above"))
    ranks = join_by_key(placed, starts, [*groups, "__band"]).select(
        *groups, value, (F.col("__start") + F.col("__above") + 1).cast("int").alias(out)
    )
    return join_by_key(df, ranks, [*groups, value], how="left")
