"""Near-duplicate documents by SimHash fingerprints and multi-index hashing."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairloom.llm.components import connected_components
from pairloom.llm.staging import written

SEED = 42
LANES = np.uint64(0x0101010101010101)


def simhash(text: bytes | None, shingle: int = 3) -> int:
    """64-bit SimHash of the word shingles of one text, repeats included.

    Words are runs of anything but ASCII white space, with A-Z lower-cased. A text of fewer
    words than a shingle is one shingle; a text without words, or null, gives zero.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) >= shingle else [b" ".join(words)]
    hashes = np.array([xxhash.xxh64_intdigest(s, SEED) for s in shingles], np.uint64)
    counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 255):  # a byte of each lane counts up to 255
        block = hashes[start : start + 255]
        for bit in range(8):
            lanes = ((block >> np.uint64(bit)) & LANES).sum(dtype=np.uint64)
            counts[bit::8] += np.frombuffer(lanes.tobytes(), np.uint8)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint(text, shingle: int = 3):
    """Column of :func:`simhash` values as signed 64-bit integers."""

    @F.arrow_udf("long")
    def of_batch(texts: pa.Array) -> pa.Array:
        return pa.array([simhash(t.as_py(), shingle) for t in texts], pa.int64())

    return of_batch(F.col(text).cast("binary"))


def ball(low: int, width: int, radius: int) -> list[int]:
    """Masks that flip up to ``radius`` of the ``width`` bits from ``low`` on, as signed 64-bit integers."""
    masks = [sum(1 << (low + b) for b in bits) for r in range(radius + 1) for bits in combinations(range(width), r)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def near_fingerprints(prints: DataFrame, distance: int, segments: int = 2, dense: int = 1000) -> DataFrame:
    """Links that connect all fingerprints within ``distance`` bits of each other.

    ``prints`` has one column of distinct 64-bit integers. Fingerprints are cut into
    segments. Two that differ in at most ``distance`` bits are, in at least one segment,
    within that segment's share of the distance, so each looks up the ball of that radius
    in the segment's table, and the whole distance is verified on every match.

    Where over ``dense`` fingerprints share a segment, comparing all of them would grow with
    their square. These are linked through the values between them instead: two
    fingerprints are within the distance exactly if some value lies within half of it from
    both, and all that surround a value link to the smallest of its nearer ones. That gives
    the same components, not every single pair.
    """
    (name,) = prints.columns
    prints = prints.select(F.col(name).alias("print"))
    segments = min(segments, distance + 1)
    width, spare = 64 // segments, distance - segments + 1
    bounds = [(i * width, width if i < segments - 1 else 64 - i * width, (spare + segments - 1 - i) // segments) for i in range(segments)]

    def signed(mask: int) -> int:
        return mask - (1 << 64) if mask >> 63 else mask

    def part(i: int):
        low, size, _ = bounds[i]
        return F.col("print").bitwiseAND(F.lit(signed(((1 << size) - 1) << low)))

    def flipped(masks, value):
        return F.explode(F.transform(F.array(*map(F.lit, masks)), lambda m: value.bitwiseXOR(m)))

    def union(frames: list[DataFrame]) -> DataFrame:
        out = frames[0]
        for f in frames[1:]:
            out = out.unionAll(f)
        return out

    table = union([prints.select(F.lit(i).alias("segment"), part(i).alias("key"), F.col("print").alias("match")) for i in range(segments)])
    probes = union([prints.select(F.lit(i).alias("segment"), "print", flipped(ball(*bounds[i]), part(i)).alias("key")) for i in range(segments)])
    crowded = written(table.groupBy("segment", "key").count().where(F.col("count") > dense).drop("count"), "crowded_segments")
    some_crowded = not crowded.isEmpty()
    # Spark takes the exploded probes for as small as the fingerprints and would broadcast them all
    links = (
        (table.join(crowded, ["segment", "key"], "left_anti") if some_crowded else table)
        .join(probes.hint("merge"), ["segment", "key"])
        .where((F.col("print") != F.col("match")) & (F.bit_count(F.col("print").bitwiseXOR(F.col("match"))) <= distance))
        .select(F.least("print", "match").alias("a"), F.greatest("print", "match").alias("b"))
    )
    if not some_crowded:
        return links
    around = union([crowded.where(F.col("segment") == i).select("segment", flipped(ball(*bounds[i]), F.col("key")).alias("key")) for i in range(segments)])
    close = table.join(around.distinct(), ["segment", "key"], "left_semi").select(F.col("match").alias("print")).distinct()
    near, far = distance // 2, distance - distance // 2
    rings = close.select("print", flipped(ball(0, 64, far), F.col("print")).alias("between"))
    inner = F.when(F.bit_count(F.col("print").bitwiseXOR(F.col("between"))) <= near, F.col("print"))
    stars = rings.groupBy("between").agg(F.min(inner).alias("a"), F.collect_set("print").alias("all"))
    return links.unionAll(stars.where("a is not null and size(all) > 1").select("a", F.explode("all").alias("b")).where("a != b"))


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, distance: int = 2, dense: int = 1000
) -> DataFrame:
    """Group documents whose SimHash fingerprints link up within ``distance`` bits.

    Returns one row per input row: ``id_col``, ``fingerprint`` (signed 64-bit) and
    ``component``, the smallest id reachable. Null and empty texts have fingerprint zero and
    link like any other. Repeated rows stay repeated; rows with a null id belong to their
    group, whose component is null only if no member has an id. Other columns are ignored.

    Copies collapse to one fingerprint before any search, so a large group of copies costs
    no more than one document.
    """
    prints = written(docs.select(F.col(id_col).alias("id"), fingerprint(text_col, shingle).alias("fingerprint")), "fingerprints")
    groups = written(prints.groupBy("fingerprint").agg(F.min("id").alias("least")), "fingerprints")
    roots = connected_components(near_fingerprints(groups.select("fingerprint"), distance, dense=dense))
    # stored fingerprints take many times their files' size in a broadcast, so these tables are merged
    linked = groups.join(roots.withColumnRenamed("node", "fingerprint").hint("merge"), "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    least = linked.groupBy("root").agg(F.min("least").alias("component"))
    component = linked.join(least, "root").select("fingerprint", "component")
    return prints.join(component.hint("merge"), "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component")
