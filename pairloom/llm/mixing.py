"""Mix sources to target weights by pivotal dependent rounding of copy counts."""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairloom.llm.staging import written


def water_fill(sizes: dict, weights: dict, most: float) -> dict:
    """Share out the sum of all sizes by weight, no source getting over ``most`` times its size.

    What a source can't take goes to the others by weight, until none is above.
    """
    targets, left, free = {}, float(sum(sizes.values())), set(sizes)
    while free:
        total = sum(weights[s] for s in free)
        full = {s for s in free if left * weights[s] / total > most * sizes[s]}
        if not full:
            return targets | {s: left * weights[s] / total for s in free}
        targets |= {s: most * float(sizes[s]) for s in full}
        left -= sum(targets[s] for s in full)
        free -= full
    return targets


def pivot(sizes: list[int], shares: list[float], draws: list[float]) -> list[float]:
    """Round the shares of a list of documents to 0 or 1 so that shares x sizes keep their sum.

    Two open documents at a time trade words until one of them has all or none; which way
    is drawn so that each document's expected share stays as it was. At most one share
    stays open.
    """
    out, held = list(shares), None
    for i, draw in enumerate(draws):
        if not 0 < out[i] < 1 or not sizes[i]:
            out[i] = float(round(out[i]))
            continue
        if held is None:
            held = i
            continue
        a, b, p, q = sizes[held], sizes[i], out[held], out[i]
        gain, loss = min((1 - p) * a, q * b), min(p * a, (1 - q) * b)  # words that held can take, or give
        if draw * (gain + loss) < loss:
            fills, drains = (1 - p) * a <= q * b, q * b <= (1 - p) * a
            out[held], out[i] = (1.0 if fills else p + gain / a), (0.0 if drains else q - gain / b)
        else:
            drains, fills = p * a <= (1 - q) * b, (1 - q) * b <= p * a
            out[held], out[i] = (0.0 if drains else p - loss / a), (1.0 if fills else q + loss / b)
        held = held if 0 < out[held] < 1 else i if 0 < out[i] < 1 else None
    return out


def pivoted(groups: pa.Array) -> pa.Array:
    out = []
    for group in (g.as_py() for g in groups):
        out.append(pivot([d["size"] for d in group], [d["share"] for d in group], [d["draw"] for d in group]))
    return pa.array(out, pa.list_(pa.float64()))


def mix(
    docs: DataFrame,
    weights: dict | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    most: float = 3.0,
    seed: int = 0,
    group: int = 1000,
) -> DataFrame:
    """Decide how many times a mix repeats each document, so that sources meet their weights.

    A document's size is its number of words (runs of anything but ASCII white space; null:
    0). The mix is as large as all documents together. ``weights`` names each source's
    weight (null is a source); without it they are 1, 2, 3, repeating, in code-point order,
    null last. No source gets more than ``most`` times its size.

    Every document gets its source's ratio rounded down, and the remaining fraction by
    pivotal rounding: groups of about ``group`` documents, dealt by hash, settle all but one
    document each, those left over meet in groups again, and so on up to one per source.
    Large documents are settled first and the last one of a source goes to the nearer side,
    so a source's words miss its target by at most half a document, as a rule a small one.

    Returns one row per input row: ``id_col``, ``source``, ``size``, ``source_size``,
    ``target``, ``copies``, ``taken`` (copies x size). Results depend on rows and ``seed``
    alone, not on partitions. Repeated rows are rounded one by one. Other columns are
    ignored.
    """
    size = F.coalesce(F.regexp_count(F.col(text_col), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    sized = written(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), size.alias("size")), "document_sizes")
    found = sized.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()
    sizes = {r["source"]: r["size"] for r in found}
    ordered = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = weights or {s: 1 + i % 3 for i, s in enumerate(ordered)}
    targets = water_fill(sizes, weights, most)
    plan = docs.sparkSession.createDataFrame(
        [(r["source"], r["size"], targets[r["source"]], targets[r["source"]] / r["size"] if r["size"] else 0.0, math.ceil(r["n"] / group)) for r in found],
        f"source {sized.schema['source'].dataType.simpleString()}, source_size long, target double, ratio double, groups long",
    )

    def draw(purpose: str):
        """A number from 0 to 1 that depends on the row, the seed and what it decides."""
        return F.pmod(F.xxhash64("id", "size", F.lit(seed), F.lit(purpose)), F.lit(1 << 52)) / float(1 << 52)

    open_rows = sized.join(plan.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).select(
        "source",
        F.floor(draw("bucket") * F.col("groups")).alias("bucket"),
        "id",
        "size",
        F.floor("ratio").alias("whole"),
        (F.col("ratio") - F.floor("ratio")).alias("share"),
    )
    settled, groups = [], max([1, *(math.ceil(r["n"] / group) for r in found)])
    while True:
        document = F.struct("size", "id", "whole", "share", draw(f"trade {groups}").alias("draw"))
        lists = open_rows.groupBy("source", "bucket").agg(F.sort_array(F.collect_list(document), asc=False).alias("docs"))
        rounded = lists.select("source", "bucket", F.inline(F.arrays_zip("docs", F.arrow_udf(pivoted, "array<double>")("docs").alias("share"))))
        level = written(rounded.select("source", "bucket", "docs.id", "docs.size", "docs.whole", "share"), "rounded_copies")
        if groups == 1:
            settled.append(level.withColumn("share", F.rint("share")))
            break
        is_open = (F.col("share") > 0) & (F.col("share") < 1)
        settled.append(level.where(~is_open))
        open_rows = level.where(is_open).withColumn("bucket", F.floor(F.col("bucket") / group))
        groups = math.ceil(groups / group)
    every = settled[0]
    for level in settled[1:]:
        every = every.unionByName(level)
    copies = (F.col("whole") + F.col("share")).cast("long")
    return (
        every.join(plan.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
        .select(F.col("id").alias(id_col), "source", "size", "source_size", "target", copies.alias("copies"), (copies * F.col("size")).alias("taken"))
    )
