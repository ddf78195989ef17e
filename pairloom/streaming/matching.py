"""Streaming jobs that match rows with later ones of the same key: corrections and funnels."""

from __future__ import annotations

import contextlib
from collections.abc import Iterator

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from pairloom.operators.timeline import from_micros, micros
from pairloom.operators.upsert import committed_ids
from pairloom.streaming.jobs import _aggregate_to_table, _start, read_running
from pairloom.workspace import ship_package

RESULT_KEY = ["student_id", "class_name", "exam", "recorded_at"]


def score_corrections(
    scores: DataFrame, corrections: DataFrame, path: str, checkpoint: str, *, hours: int = 168, disorder: str = "1 hour", available_now: bool = True
) -> StreamingQuery:
    """Append each pair of a score and a different one for the same result that arrives within ``hours``.

    Both streams are score rows, as a rule the same feed read twice; nulls in the key or score are
    values. Rows delivered again change nothing. A row is kept until no correction can match it
    any more. ``disorder`` is how far a row may come behind the latest arrival time of earlier
    batches; later ones are dropped.

    The rows kept after each batch are a table in ``{checkpoint}/kept``, where a row that came in both
    streams stands once. A batch is joined to them as a whole, and only results with several rows
    are. A batch that runs again adds just the pairs that ``path`` lacks.
    """
    columns, roles = [*RESULT_KEY, "score", "ingested_at"], ["old", "new", "was_old", "was_new"]
    kept, at, span = f"{checkpoint}/kept", F.col("ingested_at"), F.expr(f"INTERVAL {hours} HOURS")

    def side(rows: DataFrame, role: str) -> DataFrame:
        return rows.select(*columns, *[F.lit(r == role).alias(r) for r in roles])

    def keep(batch: DataFrame, batch_id: int, earlier: list[int]) -> None:
        rows = batch
        if earlier:
            known = batch.sparkSession.read.parquet(f"{kept}/id={earlier[-1]}").select(*columns, "old", "new")
            latest = known.agg(*[F.max(F.when(F.col(r), F.unix_micros(at))) for r in ("old", "new")]).first()
            if None not in latest:
                passed = F.timestamp_micros(F.lit(min(latest))) - F.expr(f"INTERVAL {disorder}")
                known = known.withColumns({"old": F.col("old") & (at + span >= passed), "new": F.col("new") & (at >= passed)}).where("old or new")
                rows = rows.where(at >= passed)
            rows = rows.unionByName(known.withColumns({"was_old": F.col("old"), "was_new": F.col("new")}))
        rows = rows.withColumn("result", F.xxhash64(*RESULT_KEY)).repartition("result")
        rows = rows.groupBy("result", *columns).agg(*[F.max(r).alias(r) for r in roles])
        several = F.count("*").over(Window.partitionBy("result")) > 1
        rows.withColumn("several", several).write.mode("append").parquet(f"{kept}/id={batch_id}")

    def match(batch: DataFrame, batch_id: int) -> None:
        spark, done = batch.sparkSession, committed_ids(batch.sparkSession, kept)
        if batch_id not in done:
            keep(batch, batch_id, [i for i in done if i < batch_id])
        rows = spark.read.parquet(f"{kept}/id={batch_id}").where("several")
        old, new = (rows.where(r).select("result", *[F.col(c).alias(f"{r}_{c}") for c in columns], f"was_{r}") for r in ("old", "new"))
        pair = (F.col("new_ingested_at") > F.col("old_ingested_at")) & (F.col("new_ingested_at") <= F.col("old_ingested_at") + span)
        pair = pair & ~F.col("old_score").eqNullSafe(F.col("new_score")) & ~(F.col("was_old") & F.col("was_new"))
        for column in RESULT_KEY:
            pair = pair & F.col(f"old_{column}").eqNullSafe(F.col(f"new_{column}"))
        found = old.join(new.hint("merge"), "result").where(pair)
        found = found.select(*[F.col(f"old_{c}").alias(c) for c in RESULT_KEY], "old_score", "old_ingested_at", "new_score", "new_ingested_at").distinct()
        if batch_id in done:  # this batch ran before, perhaps up to its end
            with contextlib.suppress(AnalysisException):  # nothing was written yet
                found = found.subtract(spark.read.schema(found.schema).parquet(path))
        found.write.mode("append").parquet(path)

    both = side(scores, "old").unionByName(side(corrections, "new"))
    return _start(both.writeStream.outputMode("append").foreachBatch(match), checkpoint, available_now)


#: Steps of the funnel, in the order in which events of one instant count.
STEPS = ["purchase", "click", "view"]
FUNNEL_SCHEMA = T.StructType([T.StructField(name, T.LongType()) for name in ("user_id", "view_at", "click_at", "purchase_at")])


def follow(view: int | None, click: int | None, steps: dict[int, int], limit: int):
    """Follow one user through ``steps``: which of ``STEPS``, as bits, happened at which instant.

    ``view`` and ``click`` are those of the attempt open before. Returns the attempts that began
    or changed, by their view, and the open attempt before and after the last instant.
    """
    attempts: dict[int, tuple[int | None, int | None]] = {}
    before = view, click
    for at in sorted(steps):
        before = view, click
        purchased, clicked, viewed = (steps[at] >> i & 1 for i in range(3))
        if view is not None and at >= view + limit:
            view = click = None
        if purchased and click is not None:
            attempts[view] = click, at
            view = click = None
        if clicked and view is not None and click is None:
            click = at
            attempts[view] = click, None
        if viewed and view is None:
            view = at
            attempts[view] = None, None
    return attempts, before, (view, click)


def event_funnel(
    events: DataFrame, path: str, checkpoint: str, *, hours: int = 72, disorder: str = "1 hour", groups: int = 1024, available_now: bool = True
) -> StreamingQuery:
    """Follow each user from a view over a click to a purchase, and keep all attempts in the table at ``path``.

    ``events`` (``user_id``, ``ts``, ``event_type``) come in order of time from batch to batch. A view opens an
    attempt if none is open; the first click after it and the first purchase after that belong to
    it. A purchase closes it, and so does its end ``hours`` after the view. At one instant
    purchases count before clicks, and clicks before views, also when they come in different
    batches. Other events, and those without a user or time, are ignored.

    What is kept of a user is the open attempt and the steps of the latest instant. It is released
    once the watermark, ``disorder`` behind the latest event, has passed the attempt's end. Users
    share the state and the function calls of one of ``groups``, since a call costs far more than
    the few events of a user. A restart from a checkpoint needs the same number of groups.
    """
    ship_package(events.sparkSession)
    limit = hours * 3_600_000_000

    def advance(key: tuple, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        kept = {user: own for user, *own in zip(*state.get)} if state.exists else {}
        came: dict[int, dict[int, int]] = {}
        for batch in () if state.hasTimedOut else batches:
            for user, at, step in zip(*(batch[c].tolist() for c in ("user_id", "at", "step"))):
                steps = came.setdefault(user, {})
                steps[at] = steps.get(at, 0) | step
        rows = []
        for user, steps in came.items():
            if user in kept:
                view, click, last, seen, _ = kept[user]
                steps[last] = steps.get(last, 0) | seen
            else:
                view = click = None
            attempts, before, after = follow(view, click, steps, limit)
            last = max(steps)
            kept[user] = *before, last, steps[last], last if after[0] is None else after[0] + limit
            rows += [(user, at, *reached) for at, reached in attempts.items()]
        passed = state.getCurrentWatermarkMs()
        kept = {user: own for user, own in kept.items() if own[-1] // 1000 >= passed}
        if kept:
            state.update(tuple(map(list, zip(*((user, *own) for user, own in kept.items())))))
            state.setTimeoutTimestamp(min(own[-1] for own in kept.values()) // 1000 + 1)
        elif state.exists:
            state.remove()
        if rows:
            yield pd.DataFrame(rows, columns=FUNNEL_SCHEMA.names).astype("Int64")

    step = F.element_at(F.create_map(*[F.lit(x) for i, name in enumerate(STEPS) for x in (name, 1 << i)]), F.col("event_type"))
    known = events.where(F.col("event_type").isin(STEPS) & F.col("user_id").isNotNull() & F.col("ts").isNotNull())
    timed = known.select("user_id", step.alias("step"), micros("ts").alias("at")).withColumn("time", F.timestamp_micros("at"))
    grouped = timed.withColumn("group", F.pmod(F.xxhash64("user_id"), F.lit(groups))).withWatermark("time", disorder).groupBy("group")
    state = ", ".join(f"{name} array<long>" for name in ("user", "view", "click", "last", "seen", "ends"))
    funnel = grouped.applyInPandasWithState(advance, FUNNEL_SCHEMA, state, "update", "EventTimeTimeout")
    return _aggregate_to_table(funnel, ["user_id", "view_at"], path, checkpoint, available_now)


def read_funnel(spark: SparkSession, path: str) -> DataFrame:
    """All attempts in a table written by :func:`event_funnel`, those still open included."""
    rows = read_running(spark, path, ["user_id", "view_at"], FUNNEL_SCHEMA)
    return rows.select("user_id", *[from_micros(c).alias(c) for c in FUNNEL_SCHEMA.names[1:]])
