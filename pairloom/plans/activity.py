"""Jobs over customers' activity: visits in a stream of ``events`` and revenue of ``orders``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairloom.operators.timeline import from_micros, micros, running_sum, sessions
from pairloom.sources.files import read_table

EVENT_SESSIONS_SQL = """
WITH kept AS (SELECT * FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
marked AS (SELECT *, coalesce(ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) > INTERVAL 6 HOURS, true)::INT AS starts FROM kept),
numbered AS (SELECT *, sum(starts) OVER (PARTITION BY user_id ORDER BY ts) AS session FROM marked)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(DISTINCT event_id) AS n_events,
       count(DISTINCT event_id) FILTER (WHERE event_type = 'purchase') AS n_purchases
FROM numbered GROUP BY user_id, session
"""


def event_sessions(spark: SparkSession, data_dir: str, pause_seconds: int = 6 * 3600) -> DataFrame:
    """Each user's visits: events without a pause of over six hours, and how many are purchases.

    Events without a user or time are left out; an event delivered twice counts once.
    """
    events = read_table(spark, data_dir, "events").where("user_id is not null and ts is not null")
    events = events.select("user_id", "event_id", micros("ts").alias("at"), F.coalesce(F.col("event_type") == "purchase", F.lit(False)).alias("bought"))
    spans = sessions(events, "user_id", "at", pause_seconds)
    slot = F.floor(F.col("at") / (pause_seconds * 1_000_000))
    placed = events.withColumn("slot", slot).join(spans, ["user_id", "slot"])
    each = placed.groupBy("user_id", "start", "end", "event_id").agg(F.max("bought").alias("bought"))
    found = each.groupBy("user_id", "start", "end").agg(F.count("event_id").alias("n_events"), F.count_if("bought").alias("n_purchases"))
    return found.select("user_id", from_micros("start").alias("session_start"), from_micros("end").alias("session_end"), "n_events", "n_purchases")


RUNNING_ORDER_TOTAL_SQL = """
SELECT o_orderkey, o_orderdate, o_totalprice,
       (sum(CASE WHEN isfinite(o_totalprice) THEN o_totalprice ELSE 0 END::DECIMAL(28, 6))
         OVER (ORDER BY o_orderdate NULLS LAST, o_orderkey ROWS UNBOUNDED PRECEDING))::DOUBLE AS running_total
FROM orders
"""


def running_order_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each order, the price of all orders up to and including it, by date and then by key.

    Orders without a date come last. A price that is null or not finite adds nothing. Prices are
    summed as decimals, so the totals don't depend on how the orders are split.
    """
    orders = read_table(spark, data_dir, "orders").select("o_orderkey", "o_orderdate", "o_totalprice")
    price = F.when(F.abs("o_totalprice") < float("inf"), F.col("o_totalprice")).otherwise(0.0)
    order = [F.col("o_orderdate").asc_nulls_last(), F.col("o_orderkey").asc()]
    summed = running_sum(orders, order, price.cast("decimal(28,6)"), out="running_total")
    return summed.withColumn("running_total", F.col("running_total").cast("double"))
