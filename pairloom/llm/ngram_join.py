"""Documents that share most of their word n-grams, by a blocked product of the document by n-gram matrix."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pairloom.llm.components import connected_components
from pairloom.llm.staging import written

#: Documents in a block, and the columns of n-grams that are multiplied at once.
BLOCK, COLUMNS = 512, 4096
#: Columns held by more documents of a tile than this are multiplied as a dense matrix.
SPARSE = 16
#: Share of the hash space whose n-grams tell most sets without a partner; over a fifth.
SEEN = 0.3
#: Leaves out the low 16 bits of an n-gram's hash. Where two then agree, a set is kept that could have gone.
SHORT = -1 << 16
#: Bits of the map of likely texts: 16 MB.
BITS = 1 << 27
#: Odd multiplier that tells the places of a word in an n-gram apart.
PLACE = np.uint64(0x9E3779B97F4A7C15)


def gram_set(text: bytes | None, size: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct word n-grams of a text; of fewer words, the whole sequence is one.

    Words are runs of anything but ASCII white space, with A-Z lower-cased.
    """
    words = np.fromiter(map(xxhash.xxh3_64_intdigest, (text or b"").lower().split()), np.uint64)
    if not len(words):
        return words
    size = min(size, len(words))
    hashes = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        hashes = (hashes ^ hashes >> np.uint64(29)) * PLACE + words[i : i + len(hashes)]
    return np.unique((hashes ^ hashes >> np.uint64(32)) * PLACE)


def gram_sets(text: str, size: int, share: float = 1):
    """Column of the set of each text: its ``key`` and size ``n``, and the ``grams`` that lie in a share of the hash space."""

    @F.arrow_udf("key long, n long, grams array<long>")
    def of_batch(texts: pa.Array) -> pa.Array:
        found = [gram_set(t.as_py(), size) for t in texts]
        keys = np.array([xxhash.xxh3_64_intdigest(s.tobytes()) for s in found], np.uint64).view(np.int64)
        some = [s[: np.searchsorted(s, np.uint64(share * 2**64))] if share < 1 else s for s in found]
        ends = np.cumsum([0, *map(len, some)])
        grams = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([np.zeros(0, np.uint64), *some]).view(np.int64)))
        return pa.StructArray.from_arrays([pa.array(keys), pa.array(list(map(len, found)), pa.int64()), grams], ["key", "n", "grams"])

    return of_batch(F.col(text).cast("binary"))


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Number of n-grams that every two sets share: the product of their incidence matrix with its transpose."""
    n = len(sets)
    owner = np.repeat(np.arange(n), list(map(len, sets)))
    grams = np.concatenate(sets)
    order = np.argsort(grams, kind="stable")
    grams, owner = grams[order], owner[order]
    starts = np.flatnonzero(np.concatenate([[True], grams[1:] != grams[:-1]]))
    held = np.diff(starts, append=len(grams))
    column = np.repeat(np.arange(len(starts)), held)
    counts = np.zeros(n * n, np.int64)
    few = (held <= SPARSE)[column]
    some, own = column[few], owner[few]
    for step in range(1, SPARSE):  # owners of a column stand side by side
        both = some[step:] == some[:-step]
        if not both.any():
            break
        counts += np.bincount(own[:-step][both] * n + own[step:][both], minlength=n * n)
    counts = counts.reshape(n, n)
    counts = counts + counts.T
    place = np.cumsum(held > SPARSE) - 1
    some, own = place[column[~few]], owner[~few]
    for start in range(0, int(place[-1]) + 1, COLUMNS):
        a, b = np.searchsorted(some, [start, start + COLUMNS])
        dense = np.zeros((n, COLUMNS), np.float32)
        dense[own[a:b], some[a:b] - start] = 1
        counts += (dense @ dense.T).astype(np.int64)
    return counts


def tile_links(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the first one of the tile that it reaches over pairs sharing ``percent`` of their union."""
    sizes = np.array(list(map(len, sets)))
    near = (100 + percent) * overlaps(sets) >= percent * (sizes[:, None] + sizes)
    np.fill_diagonal(near, True)
    labels = np.arange(len(sets))
    while True:
        least = np.where(near, labels, len(sets)).min(axis=1)
        least = np.minimum(least, least[least])
        if (least == labels).all():
            return labels
        labels = least


def without_loners(grams: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of ``sets`` (``key``, ``n``) that may have a partner, given some or all ``grams`` (``key``, ``gram``) of all sets.

    A linked set has at most 100 - ``percent`` of a hundred n-grams that its partner lacks, so
    one with more that no other set has can't be linked.
    """
    ends = grams.groupBy("gram").agg(F.min("key").alias("key"), F.max("key").alias("last"))
    alone = ends.where("key = last").groupBy("key").agg(F.count("*").alias("alone"))
    return sets.join(alone, "key", "left").where(100 * F.coalesce("alone", F.lit(0)) <= (100 - percent) * F.col("n")).drop("alone")


def perhaps_in(hashes: DataFrame):
    """A function from a column of hashes to whether they may be among ``hashes``, by one bitmap of fixed size.

    It spares most rows the exchange of an exact join that follows. With more hashes than bits it
    lets more rows through, but never holds one back.
    """
    bit = F.col("hash").bitwiseAND(BITS - 1)
    words = hashes.select(F.shiftright(bit, 6).alias("word"), F.expr("shiftleft(1L, cast(hash & 63 as int))").alias("bits"))
    found = words.groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow()  # at most BITS / 64 rows
    bitmap = np.zeros(BITS // 64, np.int64)
    bitmap[found["word"].to_numpy()] = found["bits"].to_numpy()
    shared = hashes.sparkSession.sparkContext.broadcast(bitmap)

    @F.arrow_udf("boolean")
    def known(column: pa.Array) -> pa.Array:
        own = column.to_numpy()
        return pa.array(shared.value[(own & (BITS - 1)) >> 6] >> (own & 63) & 1 == 1)

    return known


def candidate_groups(sets: DataFrame, percent: int) -> DataFrame:
    """Groups of sets, as ``node`` and ``root``, such that linked sets are always in the same one.

    With n-grams ordered from rare to common, two linked sets share one of the first few of
    each. All sets that have such an n-gram among their first are connected through the least.
    Where no other set has any of the first few, a set is in no group.
    """
    grams = sets.select("key", F.size("grams").alias("n"), F.explode("grams").alias("gram"))
    counts = grams.groupBy("gram").agg(F.count("*").alias("sets"))
    own = Window.partitionBy("key")
    # those of no other set come first, so only their number is needed
    place = F.col("n") - F.count("*").over(own) + F.row_number().over(own.orderBy("sets", "gram"))
    first = grams.join(counts.where("sets > 1"), "gram").withColumn("place", place)
    first = written(first.where(100 * (F.col("place") - 1) <= (100 - percent) * F.col("n")).select("gram", "key"), "rare_grams")
    least = first.groupBy("gram").agg(F.min("key").alias("least"))
    return connected_components(first.join(least, "gram").where("key != least").select("key", "least").distinct())


def set_links(sets: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Links that connect all sets of which two share ``percent`` of a hundred n-grams: ``a``, ``b``.

    Small groups are dealt together into tiles of about a block. A larger one is cut into
    blocks by hash, and every two blocks meet in a tile. A tile returns at most one link a set.
    """
    sizes = groups.groupBy("root").agg(F.count("*").alias("members"))
    small = sizes.where(F.col("members") <= BLOCK // 2).agg(F.coalesce(F.sum("members"), F.lit(0))).first()[0]
    blocks = F.when(F.col("members") > BLOCK // 2, F.ceil(F.col("members") / (BLOCK // 2))).otherwise(1).cast("int")
    tile = F.when(F.col("blocks") > 1, F.col("root")).otherwise(F.pmod(F.xxhash64("root"), F.lit(1 + 2 * small // BLOCK)))
    own = F.pmod(F.xxhash64("node", F.lit(1)), F.col("blocks")).cast("int")
    placed = groups.join(sizes.withColumn("blocks", blocks), "root").select(F.col("node").alias("key"), "blocks", tile.alias("tile"), own.alias("own"))
    met = sets.join(placed, "key").withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    met = met.select("key", "grams", "tile", "blocks", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))

    def link(rows: pa.Table) -> pa.Table:
        keys = rows["key"].to_numpy()
        to = tile_links([g.values.to_numpy() for g in rows["grams"]], percent)
        some = to != np.arange(len(keys))
        return pa.table({"a": keys[some], "b": keys[to[some]]})

    return met.groupBy("tile", "blocks", "i", "j").applyInArrow(link, "a long, b long")


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 5, percent: int = 80) -> DataFrame:
    """Group documents linked by sharing at least ``percent`` of a hundred distinct word n-grams of both.

    Returns one row per input row: ``id_col``, ``n_shingles`` (distinct n-grams) and ``component``,
    the smallest id reachable over links, its own included. No link between different sets of
    n-grams is lost; n-grams and sets go by 64-bit hashes. Documents with fewer words than an
    n-gram have their whole word sequence as the only one. Null and empty texts, and those of
    white space only, have none and are linked with nothing. Repeated rows stay repeated and are
    linked like copies. Rows with a null id belong to their group, whose component is null only if
    no member has an id. Other columns are ignored.

    Documents with equal sets count as one from the start. Sets with too many n-grams of their
    own leave before any two are compared.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("hash"), F.col(text_col).alias("text"))
    rows = written(texts.select("id", "hash", gram_sets("text", size, 0).alias("set")).select("id", "hash", "set.key", "set.n"), "gram_sets")
    sets = rows.where("n > 0").groupBy("key").agg(F.max("n").alias("n"), F.min("hash").alias("hash"))
    seen = texts.select(gram_sets("text", size, SEEN).alias("set")).select("set.key", F.explode("set.grams").alias("gram"))
    seen = seen.withColumn("gram", F.col("gram").bitwiseAND(SHORT))
    likely = written(without_loners(seen, sets, percent).select("hash"), "likely_sets")
    near = texts.select("hash", "text").where(perhaps_in(likely)("hash"))
    likely = near.join(likely, "hash", "left_semi").groupBy("hash").agg(F.any_value("text").alias("text"))
    likely = written(likely.select(gram_sets("text", size).alias("set")).select("set.key", "set.grams"), "likely_sets")
    links = written(set_links(likely, written(candidate_groups(likely, percent), "candidate_groups"), percent), "set_links")
    roots = connected_components(links).select(F.col("node").alias("key"), "root")
    least = rows.where("n > 0").groupBy("key").agg(F.min("id").alias("least"))
    linked = written(least.join(roots, "key", "left").withColumn("root", F.coalesce("root", "key")), "linked_sets")
    component = linked.join(linked.groupBy("root").agg(F.min("least").alias("component")), "root").select("key", "component")
    found = rows.where("n > 0").join(component, "key").select("id", "n", "component")
    found = found.unionAll(rows.where("n = 0").select("id", "n", F.col("id").alias("component")))
    return found.toDF(id_col, "n_shingles", "component")
