"""Operators on rows in order of time: version histories, as-of joins, sessions and running sums."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pairloom.sources.files import write_table
from pairloom.workspace import run_dir


def versions(df: DataFrame, key: Sequence[str], at: str, value: str, *, start: str = "valid_from", end: str = "valid_to") -> DataFrame:
    """Every value that a key has had, with the time span in which it held.

    From each ``at`` on, the value that came then holds; of several at one instant the largest,
    null being the smallest. A value equal to the one before starts no new version. Returns
    ``*key, start, end, value``; ``end`` is null for the version that still holds. Nulls in the
    key are values like any other, and repeated rows change nothing.

    The rows are exchanged once, by key.
    """
    key = list(key)
    arrived = df.select(*key, at, value).repartition(*key).groupBy(*key, at).agg(F.max(value).alias(value))
    order = Window.partitionBy(*key).orderBy(at)
    changed = (F.row_number().over(order) == 1) | ~F.col(value).eqNullSafe(F.lag(value).over(order))
    kept = arrived.withColumn("__changed", changed).where("__changed")
    return kept.select(*key, F.col(at).alias(start), F.lead(at).over(order).alias(end), value)


def latest_before(left: DataFrame, right: DataFrame, by: Sequence[str], at: str, *, prefer: Sequence[str] = (), out: str = "latest") -> DataFrame:
    """As-of join: add to each row of ``left`` the last row of ``right`` that is strictly earlier.

    Rows meet if all columns ``by`` are equal and not null; ``at`` is a timestamp column of both
    sides. Of several rows at the latest instant the one greatest in ``prefer``, in that order and
    with nulls smallest, is taken, then by the remaining columns. It is added as the struct
    ``out``, which is null where there is none. ``left`` keeps all its rows, repeated ones too.

    Both sides are sorted together by time within their key, so no pairs are formed; rows that
    can't meet any aren't exchanged.
    """
    by, found = list(by), [at, *prefer, *[c for c in right.columns if c not in (at, *prefer)]]
    known = F.lit(True)
    for column in by:
        known = known & F.col(column).isNotNull()
    row = F.struct(*[F.col(c) for c in left.columns])
    latest = F.struct(*[F.col(c) for c in found])
    micros = F.unix_micros(F.col(at).cast("timestamp")).alias("__at")
    lhs = left.select(*by, micros, row.alias("__row"))
    rhs = right.where(known).select(*by, micros, latest.alias("__latest"))
    both = lhs.where(known).unionByName(rhs, allowMissingColumns=True)
    earlier = Window.partitionBy(*by).orderBy("__at").rangeBetween(Window.unboundedPreceding, -1)
    joined = both.withColumn(out, F.max("__latest").over(earlier)).where("__row is not null").select("__row", out)
    none = lhs.where(~known).select("__row", F.lit(None).cast(rhs.schema["__latest"].dataType).alias(out))
    return joined.unionByName(none).select("__row.*", out)


def sessions(events: DataFrame, user: str, at: str, pause_seconds: int) -> DataFrame:
    """Spans of each user's events that no pause longer than ``pause_seconds`` interrupts: ``user, slot, start, end``.

    ``at`` is a column of microseconds (see :func:`micros`), and ``slot`` its quotient by the
    pause. Events of one slot are never parted, so a slot belongs to one session, and only its first and
    last event are looked at: a user with any number of events sends one row a slot.
    """
    pause = pause_seconds * 1_000_000
    slots = events.groupBy(user, F.floor(F.col(at) / pause).alias("slot")).agg(F.min(at).alias("first"), F.max(at).alias("last"))
    order = Window.partitionBy(user).orderBy("slot")
    starts = F.when(F.coalesce(F.col("first") - F.lag("last").over(order) > pause, F.lit(True)), F.col("first"))
    begun = slots.withColumn("starts", starts).withColumn("start", F.last("starts", ignorenulls=True).over(order))
    return begun.select(user, "slot", "start", F.max("last").over(Window.partitionBy(user, "start")).alias("end"))


def micros(at: str) -> Column:
    """Microseconds since 1970 of a timestamp without time zone, whatever the session's zone."""
    return F.expr(f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01 00:00:00', `{at}`)")


def from_micros(value: str | Column) -> Column:
    """The timestamp without time zone that :func:`micros` came from."""
    seconds = (F.col(value) if isinstance(value, str) else value).cast("decimal(20,0)") / F.lit(1_000_000).cast("decimal(7,0)")
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + F.make_dt_interval(secs=seconds.cast("decimal(18,6)"))


def running_sum(df: DataFrame, order: Sequence[Column], value: Column, *, out: str) -> DataFrame:
    """Add the sum of ``value`` over a row and all rows before it in one order of the whole table.

    ``order`` should part all rows. The table is stored in ranges of that order. Each range is
    summed on its own and starts from the sum of those before it, so no task sees all rows.
    """
    ranged = df.withColumn("__value", value).repartitionByRange(*order).withColumn("__range", F.spark_partition_id())
    ranged = write_table(ranged, run_dir(df.sparkSession, "running_sum"))
    before = Window.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)  # one row a range
    sums = ranged.groupBy("__range").agg(F.sum("__value").alias("__sum"))
    starts = sums.select("__range", F.coalesce(F.sum("__sum").over(before), F.lit(0)).alias("__start"))
    within = Window.partitionBy("__range").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    summed = ranged.withColumn("__sum", F.sum("__value").over(within)).join(starts, "__range")
    return summed.select(*df.columns, (F.col("__start") + F.col("__sum")).alias(out))
