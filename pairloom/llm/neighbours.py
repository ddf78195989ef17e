"""Nearest neighbours by blocks of int8 products with error bounds."""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pairloom.llm.staging import written

QUERY_ROWS, CANDIDATE_ROWS, SLICE = 512, 4096, 2048


def quantised(vectors: np.ndarray):
    """int8 vectors, their scales, and the lengths of what is kept and what is lost."""
    scale = np.abs(vectors).max(axis=1) / 127
    small = np.rint(vectors / scale[:, None]).astype(np.int8)
    kept = small * scale[:, None]
    return small, scale, np.linalg.norm(kept, axis=1), np.linalg.norm(vectors - kept, axis=1)


def nearest_in_tile(query_ids, queries, ids, vectors, k: int) -> list[list[tuple[float, int]]]:
    """For each query, (-score, id) of the ``k`` vectors of largest inner product but its own.

    Products of int8 values bound the true ones from both sides. Only pairs whose upper bound
    reaches the k-th best lower bound, or the worst in a full heap, are computed in double
    precision.
    """
    small_q, scale_q, kept_q, lost_q = quantised(queries)
    whole_q = small_q.astype(np.float32 if queries.shape[1] <= 1000 else np.float64)  # sums of int8 products stay exact
    heaps: list[list[tuple[float, int]]] = [[] for _ in query_ids]  # (score, -id), the worst first
    for start in range(0, len(ids), SLICE):
        some, own = vectors[start : start + SLICE], ids[start : start + SLICE]
        small, scale, kept, lost = quantised(some)
        about = (whole_q @ small.T.astype(whole_q.dtype)).astype(np.float64) * scale_q[:, None] * scale
        error = (kept_q[:, None] * lost + lost_q[:, None] * (kept + lost)) * (1 + 1e-9) + 1e-12 * (np.abs(about) + 1)
        about[query_ids[:, None] == own] = -np.inf
        least = about - error
        for i, heap in enumerate(heaps):
            floor = np.partition(least[i], len(own) - k)[len(own) - k] if len(own) > k else -np.inf
            if len(heap) == k:
                floor = max(floor, heap[0][0])
            near = np.flatnonzero((about[i] + error[i] >= floor) & (about[i] > -np.inf))
            scores = (some[near] * queries[i]).sum(axis=1)
            for item in zip(scores.tolist(), (-own[near]).tolist()):
                if len(heap) < k:
                    heapq.heappush(heap, item)
                elif item > heap[0]:
                    heapq.heapreplace(heap, item)
    return [[(-score, -negative) for score, negative in heap] for heap in heaps]


def nearest(vectors: DataFrame, is_query, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` rows of largest inner product for every row that ``is_query`` selects.

    Queries meet all rows in blocks: the table is cut into blocks by a hash of the id, and
    every block of queries is sent to every block of rows, so a task holds about 512 queries
    and 4,096 vectors, whatever the table's size. The result is exact.

    Returns ``query_id``, ``rank`` from 1, ``id_col`` and ``score`` in double precision; ties go
    to the smaller id, and a query's own id is left out. Vectors that are null, empty, zero or
    hold null or non-finite components, and rows without an id, take no part. Only vectors of
    equal length meet. Repeated rows are listed as often as they occur. Other columns are
    ignored.
    """
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"), is_query.alias("is_query"))
    rows = written(rows.where(F.col("id").isNotNull() & finite & F.exists("vector", lambda x: x != 0)), "vectors").withColumn("length", F.size("vector"))
    sizes = rows.groupBy("length").agg(F.count("*").alias("n"), F.count_if("is_query").alias("queries"))
    blocks = F.ceil(F.col("n") / CANDIDATE_ROWS).cast("int"), F.ceil(F.col("queries") / QUERY_ROWS).cast("int")
    grid = sizes.where("queries > 0").select("length", blocks[0].alias("row_blocks"), blocks[1].alias("query_blocks"))
    placed = rows.join(F.broadcast(grid), "length")  # one row for each length of vectors
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    own = lambda n, salt: F.pmod(F.xxhash64("id", F.lit(salt)), F.col(n)).cast("int")
    queries = placed.where("is_query").dropDuplicates(["id", "vector"]).withColumn("qb", own("query_blocks", 1)).withColumn("rb", every("row_blocks"))
    candidates = placed.withColumn("rb", own("row_blocks", 2)).withColumn("qb", every("query_blocks"))
    tile, fields = ["length", "qb", "rb"], "query_id long, id long, score double"

    def matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        flat = table["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
        return table["id"].to_numpy(), flat.astype(np.float64).reshape(len(table), -1)

    def meet(left: pa.Table, right: pa.Table) -> pa.Table:
        found = []
        if len(left) and len(right):
            query_ids, q = matrix(left)
            found = [(int(i), j, -s) for i, near in zip(query_ids, nearest_in_tile(query_ids, q, *matrix(right), k)) for s, j in near]
        columns = list(zip(*found)) or [[], [], []]
        return pa.table({"query_id": pa.array(columns[0], pa.int64()), "id": pa.array(columns[1], pa.int64()), "score": pa.array(columns[2], pa.float64())})

    def grouped(df: DataFrame):
        columns = [*tile, "id", "vector"]
        return df.select(columns).toDF(*columns).groupBy(*tile)  # both sides come from one table

    met = grouped(queries).cogroup(grouped(candidates)).applyInArrow(meet, fields)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return met.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_col), "score")
