"""Iterative graph jobs: connected components and random-walk (PageRank) centrality.

Each iteration is a join plus an aggregation. Iterations run until a distributed
convergence test says so; the per-iteration state is checkpointed to the session's
shared folder so lineage stays short and a lost executor recomputes at most one step.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pairloom.operators.actions import stored
from pairloom.sources.files import write_table
from pairloom.workspace import run_dir, ship_package

LINKS_PER_TASK = 200_000
#: Links between two blocks of nodes, on average, and nodes of a block at most, or nearly so.
LINKS_PER_PAIR = 1_000_000
NODES_PER_BLOCK = 500_000


def stepping_session(spark: SparkSession, partitions: int) -> SparkSession:
    """A session for loops over one stored table of links.

    Adaptive execution forgets how a checkpoint is partitioned. Without it, and with as many
    shuffle partitions as the links have, a step exchanges only what it joins to them.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", str(partitions))
    return session


def placed(links: DataFrame, partitions: int, *keys: str) -> DataFrame:
    """Store links partitioned and sorted by ``keys``, as joins on these need them."""
    return stored(links.repartition(partitions, *keys).sortWithinPartitions(*keys))


def bipartite_components(links: DataFrame, node: str, via: str) -> DataFrame:
    """Connected components of ``node`` values linked through shared ``via`` values.

    Two nodes are connected when a chain of (node, via) links joins them. Returns
    ``node, component, component_size`` where component is the smallest node id of the
    component. Min-label propagation alternates node -> via -> node; it never builds
    node-to-node pairs, so a ``via`` value shared by many nodes costs one row per link.

    The links are stored once by node and once by ``via``, there with the links of a very
    common value cut into several pieces.
    """
    spark = links.sparkSession
    folder = run_dir(spark, "components")
    known = links.select(F.col(node).alias("node"), F.col(via).alias("via")).where("node is not null and via is not null")
    total = write_table(known.distinct(), f"{folder}/links").count()
    partitions = max(1, math.ceil(total / LINKS_PER_TASK))
    edges = stepping_session(spark, partitions).read.parquet(f"{folder}/links")
    pieces = stored(edges.groupBy("via").agg(F.ceil(F.count("*") * partitions / max(total, 1)).cast("int").alias("k")))
    salted = edges.join(pieces, "via").select("node", "via", F.pmod(F.xxhash64("node"), "k").cast("int").alias("salt"))
    by_node, by_via = placed(edges, partitions, "node"), placed(salted, partitions, "via", "salt")
    labels = stored(by_node.select("node").distinct().withColumn("label", F.col("node")))
    while True:
        via_label = by_node.join(labels, "node").groupBy("via").agg(F.min("label").alias("proposed")).join(pieces, "via")
        spread = via_label.select("via", F.explode(F.sequence(F.lit(0), F.col("k") - 1)).alias("salt"), "proposed")
        proposed = by_via.join(spread, ["via", "salt"]).groupBy("node").agg(F.min("proposed").alias("proposed"))
        updated = stored(labels.join(proposed, "node").select("node", F.least("label", "proposed").alias("label"), (F.col("proposed") < F.col("label")).alias("changed")))
        labels = updated.select("node", "label")
        if updated.where("changed").isEmpty():
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    found = labels.join(sizes, "label").select(F.col("node").alias(node), F.col("label").alias("component"), "component_size")
    write_table(found, f"{folder}/components")
    return spark.read.parquet(f"{folder}/components")


def packed_links(links: pa.Table) -> pa.Table:
    """The links between two blocks of nodes as arrays, in rows of at most ``LINKS_PER_PAIR``."""
    columns = [links[c].to_numpy() for c in ("from", "to", "s")]
    starts = range(0, len(links), LINKS_PER_PAIR)
    arrays = [pa.array([column[i : i + LINKS_PER_PAIR].tobytes() for i in starts], pa.binary()) for column in columns]
    return pa.table([links["src"].slice(0, len(starts)), links["dst"].slice(0, len(starts)), *arrays], ["src", "dst", "from", "to", "s"])


def state_row(block: int, sq: np.ndarray, x: np.ndarray, r: np.ndarray, p: np.ndarray, change: float) -> pa.Table:
    """State of all nodes of one block."""
    vectors = {name: pa.array([v.tobytes()], pa.binary()) for name, v in (("sq", sq), ("x", x), ("r", r), ("p", p))}
    return pa.table({"block": pa.array([block], pa.int32()), **vectors, "change": pa.array([change], pa.float64())})


def textrank(
    pairs: DataFrame,
    a: str,
    b: str,
    *,
    damping: float = 0.85,
    tolerance: float = 1e-12,
    node: str = "word",
    checkpoint_every: int = 5,
) -> DataFrame:
    """PageRank with uniform teleport over the undirected weighted graph of ``pairs``.

    Each (a, b) row adds 1 to the weight of the undirected edge {a, b}. Returns the
    unique solution of r(v) = (1 - d)/N + d * sum_u r(u) w(u, v) / W(u) as ``node, score``
    (scores sum to 1).

    Because the graph is undirected, the system is similar to the symmetric positive
    definite one (I - d S) z = c with S = D^-1/2 W D^-1/2, r = D^1/2 z, whose spectrum lies
    in [1 - d, 1 + d]. Chebyshev iteration on that interval needs one distributed
    matrix-vector product per step and no inner products, and contracts the error by
    about 0.56 per step for d = 0.85 (power iteration: 0.85). It starts from the degree
    distribution and stops when a step changes the scores by less than ``tolerance`` in
    L1.

    Nodes are dealt into blocks by hash, and the links between each two blocks are stored
    together as arrays. A step joins each block of the node vector with the links that leave it,
    and adds up one partial vector for each pair of blocks. So it exchanges a few copies of the
    vector, however many links there are, and the links stay where they are.
    """
    # Count each undirected edge once under a canonical (lo, hi) orientation.
    lo, hi = F.least(F.col(a), F.col(b)), F.greatest(F.col(a), F.col(b))
    spark = pairs.sparkSession
    ship_package(spark)
    folder = run_dir(spark, "textrank")
    edges = write_table(pairs.where(F.col(a) != F.col(b)).groupBy(lo.alias("lo"), hi.alias("hi")).agg(F.count("*").cast("double").alias("w")), f"{folder}/edges")
    degree = edges.select(F.explode(F.array("lo", "hi")).alias("node"), "w").groupBy("node").agg(F.sum("w").alias("deg"))
    degree = write_table(degree, f"{folder}/degrees")
    n, total = degree.agg(F.count("*"), F.sum("deg")).first()
    if not n:
        return spark.createDataFrame([], f"{node} string, score double")
    blocks = max(math.ceil(math.sqrt(2 * edges.count() / LINKS_PER_PAIR)), math.ceil(n / NODES_PER_BLOCK))
    place = F.row_number().over(Window.partitionBy("block").orderBy("node")) - 1
    nodes = degree.select("node", F.sqrt("deg").alias("sq"), F.pmod(F.xxhash64("node"), F.lit(blocks)).cast("int").alias("block"))
    nodes = write_table(nodes.withColumn("place", place), f"{folder}/nodes")

    low, high = (nodes.select(F.col("node").alias(end), F.struct("block", "place", "sq").alias(f"{end}_at")) for end in ("lo", "hi"))
    ends = edges.join(low, "lo").join(high, "hi").withColumn("s", F.col("w") / (F.col("lo_at.sq") * F.col("hi_at.sq")))
    both = F.array(*[F.struct(F.col(x).alias("src"), F.col(y).alias("dst")) for x, y in (("lo_at", "hi_at"), ("hi_at", "lo_at"))])
    links = ends.select(F.explode(both).alias("link"), "s")
    links = links.select(*[F.col(f"link.{x}.{y}").alias(z) for x, y, z in (("src", "block", "src"), ("dst", "block", "dst"), ("src", "place", "from"), ("dst", "place", "to"))], "s")
    write_table(links.groupBy("src", "dst").applyInArrow(packed_links, "src int, dst int, from binary, to binary, s binary"), f"{folder}/links")

    d, base, vectors = damping, (1.0 - damping) / n, ["sq", "x", "r", "p"]
    state_type = "block int, sq binary, x binary, r binary, p binary, change double"

    def begin(block: pa.Table) -> pa.Table:
        # Start from the degree distribution r = deg / total, i.e. z = sq / total.
        sq = block.sort_by("place")["sq"].to_numpy()
        x = sq / total
        return state_row(block["block"][0].as_py(), sq, x, np.zeros(len(x)), x, 0.0)

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = []
            for v, *link in zip(*[batch[c] for c in ("v", "from", "to", "s")]):
                if link[0].is_valid:
                    source, target, s = (np.frombuffer(x.as_buffer(), kind) for x, kind in zip(link, (np.int32, np.int32, np.float64)))
                    sums.append(np.bincount(target, s * np.frombuffer(v.as_buffer())[source]).tobytes())
                else:
                    sums.append(b"")
            yield pa.RecordBatch.from_arrays([batch["dst"], pa.array(sums, pa.binary()), *[batch[c] for c in vectors]], ["block", "sums", *vectors])

    def updated(alpha: float | None, beta: float):
        """Add up s * v of each node and update its state; ``alpha`` None computes the initial residual and direction."""

        def update(parts: pa.Table) -> pa.Table:
            own = parts.filter(parts["sq"].is_valid())
            sq, x, r, p = (np.frombuffer(own[c][0].as_buffer()) for c in vectors)
            sv = np.zeros(len(sq))
            for part in parts["sums"]:
                part = np.frombuffer(part.as_buffer())
                sv[: len(part)] += part
            if alpha is None:
                r = base / sq - x + d * sv
                return state_row(parts["block"][0].as_py(), sq, x, r, r, 0.0)
            change = float(np.sum(np.abs(alpha * p) * sq))
            x, r = x + alpha * p, r - alpha * (p - d * sv)
            return state_row(parts["block"][0].as_py(), sq, x, r, r + beta * p, change)

        return update

    session = stepping_session(spark, blocks * blocks)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "8")  # a row holds a whole block
    links = placed(session.read.parquet(f"{folder}/links"), blocks * blocks, "src", "dst")

    def step_through(state: DataFrame, alpha: float | None, beta: float = 0.0) -> DataFrame:
        """Multiply the direction ``p`` by all links and update the state, which goes along with one copy of it."""
        sent = state.withColumn("dst", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
        own = [F.when(F.col("block") == F.col("dst"), F.col(c)).alias(c) for c in vectors]
        joined = sent.select(F.col("block").alias("src"), "dst", F.col("p").alias("v"), *own).join(links, ["src", "dst"], "left")
        sums = joined.mapInArrow(multiply, "block int, sums binary, sq binary, x binary, r binary, p binary")
        return sums.where("sq is not null or length(sums) > 0").groupBy("block").applyInArrow(updated(alpha, beta), state_type)

    write_table(nodes.groupBy("block").applyInArrow(begin, state_type), f"{folder}/start")
    state = stored(step_through(session.read.parquet(f"{folder}/start"), None))
    step, alpha = 1, 1.0
    while True:
        # A block of steps is one lazy chain (each step reads the previous vector once),
        # run as one job and checkpointed; convergence is tested once per block.
        for _ in range(checkpoint_every):
            beta = 0.5 * (d * alpha) ** 2 if step == 1 else (d * alpha / 2) ** 2
            state = step_through(state, alpha, beta)
            alpha = 1.0 / (1.0 - beta / alpha)
            step += 1
        state = stored(state)
        if state.agg(F.sum("change")).first()[0] < tolerance:
            break

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, sq, x in zip(batch["block"].to_pylist(), batch["sq"], batch["x"]):
                score = np.frombuffer(sq.as_buffer()) * np.frombuffer(x.as_buffer())
                yield pa.record_batch({"block": np.full(len(score), block, np.int32), "place": np.arange(len(score), dtype=np.int32), "score": score})

    write_table(state.mapInArrow(scores, "block int, place int, score double"), f"{folder}/scores")
    found = nodes.join(spark.read.parquet(f"{folder}/scores"), ["block", "place"])
    return found.select(F.col("node").alias(node), "score")
