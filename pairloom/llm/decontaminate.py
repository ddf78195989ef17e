"""Find benchmark passages in documents by winnowed word n-gram fingerprints."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairloom.llm.staging import written

#: A-Z become a-z; ASCII that is neither letter nor digit becomes a space.
WORDS = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))
MIX = np.uint64(0x9E3779B97F4A7C15)
#: Bits of the filter that every task holds: 8 MB, whatever the size of the benchmark.
FILTER_BITS = 1 << 26


def words_of(text: bytes | None) -> list[bytes]:
    """Lower-cased runs of ASCII letters, digits and all characters beyond ASCII."""
    return (text or b"").translate(WORDS).split()


def runs(hashes: np.ndarray, length: int) -> np.ndarray:
    """One hash for every run of ``length`` consecutive words."""
    n = max(0, len(hashes) - length + 1)
    out = np.full(n, length, np.uint64)
    for i in range(length):
        out = (out ^ hashes[i : i + n]) * MIX
        out ^= out >> np.uint64(29)
    return out


def winnow(hashes: np.ndarray, window: int) -> np.ndarray:
    """Positions of the least hash in each window of consecutive hashes, the last one if equal."""
    if len(hashes) < window:
        return np.zeros(0, np.int64)
    views = np.lib.stride_tricks.sliding_window_view(hashes, window)[:, ::-1]
    return np.unique(np.arange(len(views)) + window - 1 - views.argmin(1))


def slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes % np.uint64(FILTER_BITS)).astype(np.int64)


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.array([xxhash.xxh64_intdigest(w) for w in words], np.uint64)


def passages(benchmark: DataFrame, id_col: str, text_col: str, span: int, gram: int) -> DataFrame:
    """Every window of ``span`` words of each item, with the filter slots that lead to it.

    Items of fewer words are one window. Slots are those of the window's own hash and, for
    a full window, of its winnowed fingerprint.
    """

    @F.arrow_udf("array<struct<passage: binary, words: int, slots: array<long>>>")
    def cut(texts: pa.Array) -> pa.Array:
        out = []
        for text in texts:
            words = words_of(text.as_py())
            hashes, length = word_hashes(words), min(span, len(words))
            own = slots(runs(hashes, length)) if words else []
            prints = slots(runs(hashes, gram))
            found = []
            for i, slot in enumerate(own):
                least = winnow(runs(hashes[i : i + span], gram), span - gram + 1)
                found.append({"passage": b" ".join(words[i : i + length]), "words": length, "slots": [slot, *prints[i + least]]})
            out.append(found)
        return pa.array(out, pa.list_(pa.struct({"passage": pa.binary(), "words": pa.int32(), "slots": pa.list_(pa.int64())})))

    return benchmark.select(F.col(id_col).cast("string").alias("item"), F.explode(cut(F.col(text_col).cast("binary"))).alias("w")).select("item", "w.*")


def slot_filter(windows: DataFrame) -> np.ndarray:
    """All slots of the benchmark as one bitmap of ``FILTER_BITS`` bits."""
    slot = windows.select(F.explode("slots").alias("slot")).select((F.col("slot") + 1).alias("slot"))
    pieces = slot.groupBy(F.bitmap_bucket_number("slot").alias("piece")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits"))
    out = np.zeros(FILTER_BITS // 8, np.uint8)
    for row in pieces.toLocalIterator():
        out[(row["piece"] - 1) * 4096 : row["piece"] * 4096] = np.frombuffer(row["bits"], np.uint8)
    return out


def contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    span: int = 10,
    gram: int = 5,
) -> DataFrame:
    """Mark the words of each document that lie in a passage of the benchmark.

    A passage is ``span`` consecutive words of an item, or all words of a shorter item that
    has any. Both sides keep the least ``gram``-word hash of every window, so that each
    shared passage shares a fingerprint. Where a document's fingerprint is in the
    benchmark's, it is extended to all passages around it, and these are joined with the
    benchmark's by their words.

    Returns one row per input row: ``id_col``, ``n_words``, ``n_hit`` (words inside any
    passage), ``items`` (sorted ids, as strings, of the items whose passages occur; items
    without an id aren't listed) and ``contaminated``. Null and empty texts have no words.
    Other columns are ignored.
    """
    spark = docs.sparkSession
    windows = written(passages(benchmark, item_col, item_text_col, span, gram), "benchmark_passages")
    shorter = [r["words"] for r in windows.where(F.col("words") < span).select("words").distinct().collect()]
    bits = spark.sparkContext.broadcast(slot_filter(windows))

    def known(hashes: np.ndarray) -> np.ndarray:
        slot = slots(hashes)
        return (bits.value[slot >> 3] >> (slot & 7)) & 1 == 1

    @F.arrow_udf("struct<n_words: long, found: array<struct<passage: binary, words: int, starts: array<int>>>>")
    def scan(texts: pa.Array) -> pa.Array:
        out = []
        for text in texts:
            words, found = words_of(text.as_py()), {}
            hashes = word_hashes(words)
            grams = runs(hashes, gram)
            at = winnow(grams, span - gram + 1)
            at = at[known(grams[at])]
            around = np.unique((at[:, None] - np.arange(span - gram + 1)).ravel()) if len(at) else at
            full = runs(hashes, span) if len(at) else grams[:0]
            around = around[(around >= 0) & (around < len(full))]
            for length, starts in [(span, around[known(full[around])]), *((n, np.flatnonzero(known(runs(hashes, n)))) for n in shorter)]:
                for i in starts.tolist():
                    found.setdefault((b" ".join(words[i : i + length]), length), []).append(i)
            out.append({"n_words": len(words), "found": [{"passage": p, "words": n, "starts": s} for (p, n), s in found.items()]})
        one = pa.struct({"passage": pa.binary(), "words": pa.int32(), "starts": pa.list_(pa.int32())})
        return pa.array(out, pa.struct({"n_words": pa.int64(), "found": pa.list_(one)}))

    scanned = written(
        docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), scan(F.col(text_col).cast("binary")).alias("s")).select(
            "row", "id", "s.*"
        ),
        "scanned_documents",
    )
    items = windows.groupBy("passage", "words").agg(F.collect_set("item").alias("items"))
    hit = F.flatten(F.transform("starts", lambda s: F.sequence(s, s + F.col("words") - 1)))
    matched = (
        scanned.select("row", F.explode("found").alias("f"))
        .select("row", "f.*")
        .join(items, ["passage", "words"])
        .groupBy("row")
        .agg(
            F.size(F.array_distinct(F.flatten(F.collect_list(hit)))).cast("long").alias("n_hit"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
        )
    )
    suspects = scanned.where(F.size("found") > 0).select("row", "id", "n_words").join(matched, "row", "left")
    others = scanned.where(F.size("found") == 0).select("row", "id", "n_words", F.lit(None).cast("long").alias("n_hit"), F.lit(None).cast("array<string>").alias("items"))
    n_hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    return suspects.unionByName(others).select(
        F.col("id").alias(id_col),
        "n_words",
        n_hit.alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        (n_hit > 0).alias("contaminated"),
    )
