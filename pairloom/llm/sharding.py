"""Shards of near-equal bytes by Karmarkar-Karp differencing of indivisible groups."""

from __future__ import annotations

import heapq
import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pairloom.llm.staging import written

#: Pieces a shard that small groups are added up into: 1,000 for up to 16 shards, fewer for more.
PIECES = 1000


def difference(sizes: list[int], bins: int) -> list[int]:
    """Put sizes into bins whose sums are as equal as differencing gets them; returns the bin of each.

    Every size starts as a partition of its own, with all other bins empty. The two
    partitions of largest spread are combined over and over, the fullest bins of one with
    the emptiest of the other. Only filled bins are kept, fullest first.
    """
    # a bin is its sum and a tree of what it holds: a place in ``sizes`` or a pair of trees
    heap = [(-size if bins > 1 else 0, i, [(size, i)]) for i, size in enumerate(sizes)]
    heapq.heapify(heap)
    while len(heap) > 1:
        _, _, a = heapq.heappop(heap)
        _, i, b = heapq.heappop(heap)
        alone = min(len(a), bins - len(b))  # fullest bins of a that meet empty ones of b
        both = [(x + y, (p, q)) for (x, p), (y, q) in zip(a[alone:], reversed(b))]
        both += a[:alone] + b[: bins - len(a)]
        both.sort(key=lambda s: -s[0])
        heapq.heappush(heap, ((both[-1][0] if len(both) == bins else 0) - both[0][0], i, both))
    out = [0] * len(sizes)
    for end, (_, tree) in enumerate(heap[0][2] if heap else []):
        todo = [tree]
        while todo:
            node = todo.pop()
            if isinstance(node, tuple):
                todo.extend(node)
            else:
                out[node] = end
    return out


def shard_groups(groups: DataFrame, shards: int) -> DataFrame:
    """Put groups (``key``, ``size``) into shards; returns ``key`` and ``shard``.

    All are differenced at once, so that small groups make up for large ones. Those below a
    thousandth of a shard are first added up by hash into pieces of about that size, so there
    are at most about 2,000 pieces a shard, however many groups.
    """
    total = groups.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    pieces = shards * max(16, PIECES // -(-shards // 16))
    small = F.col("size") * pieces < total
    hashed = F.xxhash64("key")
    dealt = groups.select("key", "size", F.when(small, F.pmod(hashed, F.lit(pieces))).otherwise(hashed).alias("piece"))
    sums = dealt.groupBy("piece").agg(F.sum("size").alias("size")).orderBy("size", "piece").collect()
    ends = difference([r["size"] for r in sums], shards)
    places = groups.sparkSession.createDataFrame([(r["piece"], end) for r, end in zip(sums, ends)], "piece long, shard int")
    return dealt.join(F.broadcast(places), "piece").select("key", "shard")


def text_key(text_col: str):
    """128-bit key that equal texts share; null texts share one too."""
    return F.coalesce(F.md5(F.col(text_col).cast("binary")), F.lit(""))


def text_size(text_col: str):
    """UTF-8 bytes of a text plus one; null counts as empty."""
    return (F.coalesce(F.octet_length(text_col), F.lit(0)) + 1).cast("long")


def shard(docs: DataFrame, shards: int = 16, id_col: str = "doc_id", text_col: str = "text", rows_per_run: int = 5000) -> DataFrame:
    """Split documents into shards of near-equal bytes, keeping equal texts together.

    Returns one row per input row: ``id_col``, ``size`` (UTF-8 bytes plus 1), ``text_crc32``,
    ``shard`` from 0 and ``slot``, its place in the shard, without gaps from 0. Null texts
    are one group of size 1 each, like empty ones but apart from them. A text whose copies
    hold more than a shard's share stays whole, and its shard is the larger for it. Other
    columns are ignored.

    Slots are numbered in short runs that are dealt by hash and start where the runs before
    them end, so that no task sorts a whole shard.
    """
    crc = F.crc32(F.coalesce(F.col(text_col).cast("binary"), F.lit(b"")))
    narrow = written(
        docs.select(F.col(id_col).alias("id"), text_size(text_col).alias("size"), crc.alias("text_crc32"), text_key(text_col).alias("key")), "document_sizes"
    )
    groups = written(narrow.groupBy("key").agg(F.sum("size").alias("size")), "text_groups")
    placed = shard_groups(groups, shards)
    per_shard = max(1, math.ceil(narrow.count() / shards / rows_per_run))
    run = F.pmod(F.xxhash64("id", "text_crc32"), F.lit(per_shard))
    rows = written(narrow.join(placed, "key").select("id", "size", "text_crc32", "shard", run.alias("run")), "sharded_documents")
    before = Window.partitionBy("shard").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("shard", "run").count().select("shard", "run", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    place = F.row_number().over(Window.partitionBy("shard", "run").orderBy("id", "text_crc32", "size"))
    return rows.withColumn("place", place).join(starts, ["shard", "run"]).select(
        F.col("id").alias(id_col), "size", "text_crc32", "shard", (F.col("start") + F.col("place") - 1).cast("long").alias("slot")
    )
