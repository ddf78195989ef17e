"""Language identification with bit-sliced Bloom filters of byte n-grams."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairloom.workspace import ship_package

UNKNOWN = "und"
GRAM = 5
PIECE = 1 << 18
#: A-Z become a-z, everything else in ASCII that is no letter becomes a space.
FOLD = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c > 127 else 32 for c in range(256))
#: Odd multipliers that spread a packed n-gram over the rows of the filter.
SPREAD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)
#: The bits of every byte value.
BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def grams(text: bytes):
    """The n-grams of a whole text as packed integers, in pieces of bounded size."""
    folded = b" " + text.translate(FOLD) + b" "
    for start in range(0, len(folded) - GRAM + 1, PIECE):
        piece = folded[start : start + PIECE + GRAM - 1]
        padded = piece + bytes(8 - GRAM)
        # every byte starts an overlapping 8-byte integer, of which the n-gram is the low end
        yield np.ndarray(len(piece) - GRAM + 1, "<u8", padded, strides=(1,)) & np.uint64((1 << 8 * GRAM) - 1)


def distinct_grams(texts: pa.Array) -> np.ndarray:
    """The different n-grams of some texts, gathered piece by piece."""
    known, more = np.zeros(0, np.uint64), []
    for text in texts:
        for packed in grams(text.as_py()):
            more.append(np.unique(packed))
            if len(more) == 64:
                known, more = np.unique(np.concatenate([known, *more])), []
    return np.unique(np.concatenate([known, *more]))


@dataclass
class LanguageFilter:
    """Bloom filters of all languages side by side: one row of bits holds a bit for each language."""

    languages: list[str]
    rows: np.ndarray  # 2**size rows of bytes, one bit for each language

    @classmethod
    def of(cls, grams_by_language: dict[str, np.ndarray], rows_per_gram: int = 8) -> LanguageFilter:
        languages = sorted(grams_by_language)
        most = max([1, *map(len, grams_by_language.values())])
        rows = np.zeros((1 << (most * rows_per_gram).bit_length(), (len(languages) + 7) // 8), np.uint8)
        found = cls(languages, rows)
        for i, language in enumerate(languages):
            for at in found.places(grams_by_language[language].astype(np.uint64)):
                rows[at, i // 8] |= np.uint8(1 << i % 8)
        return found

    def places(self, packed: np.ndarray):
        shift = np.uint64(64 - (len(self.rows) - 1).bit_length())
        for factor in SPREAD:
            yield (packed * factor) >> shift

    def false_rates(self) -> np.ndarray:
        """Share of unknown n-grams that each language's filter takes for its own."""
        filled = np.array([np.bincount(self.rows[:, i // 8], minlength=256) @ BITS[:, i % 8] for i in range(len(self.languages))])
        return (filled / len(self.rows)) ** len(SPREAD)

    def identify(self, text: bytes, false_rates: np.ndarray) -> tuple[str, float]:
        """The language whose filter holds most n-grams of the text, and the share that it holds."""
        hits, total = np.zeros(8 * self.rows.shape[1], np.int64), 0
        for packed in grams(text):
            first, *others = self.places(packed)
            masks = self.rows[first]
            for at in others:
                masks &= self.rows[at]
            for byte in range(masks.shape[1]):
                hits[8 * byte : 8 * byte + 8] += np.bincount(masks[:, byte], minlength=256) @ BITS
            total += len(packed)
        known = (hits[: len(self.languages)] / max(total, 1) - false_rates) / (1 - false_rates)
        best = int(np.argmax(known))
        return self.languages[best], float(np.clip(known[best], 0, 1))


def learn(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", sample: int = 2000) -> LanguageFilter:
    """Fit the filters to labelled texts; rows without a text or a language are left out.

    About ``sample`` texts of each language are read, picked by a hash of the text; copies
    count once, so a text repeated over and over can't crowd out the others. A language's
    filter holds all n-grams of its sample, and its size follows from their number.
    """
    spark = labelled.sparkSession
    ship_package(spark)
    rows = labelled.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.col(lang_col).alias("lang"), F.col(text_col).cast("binary").alias("text")
    )
    distinct = F.approx_count_distinct(F.xxhash64("text")).alias("n")
    counts = {r["lang"]: max(1, r["n"]) for r in rows.groupBy("lang").agg(distinct).collect()}
    if not counts:
        return LanguageFilter.of({})
    share = F.create_map(*(F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, sample / n))))
    picked = rows.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < F.element_at(share, F.col("lang")) * (1 << 20)).distinct()

    def list_grams(batches):
        for batch in batches:
            for lang in batch["lang"].unique().to_pylist():
                found = distinct_grams(batch.filter(pa.compute.equal(batch["lang"], lang))["text"])
                yield pa.record_batch({"lang": pa.array([lang] * len(found), pa.string()), "gram": found.astype(np.int64)})

    found = picked.mapInArrow(list_grams, "lang string, gram long").distinct().toPandas()
    return LanguageFilter.of({lang: found.loc[found["lang"] == lang, "gram"].to_numpy(np.int64) for lang in counts})


def predict(docs: DataFrame, filters: LanguageFilter, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Name the language of every whole text.

    Returns one row per input row: ``id_col``, ``lang_pred`` and ``score``, the share of the
    text's n-grams that the language's filter holds, less what it would hold by chance.
    Texts that are null or have no letter get ``und`` and 0, as do all if no language was
    learned; of equal languages the first by name wins. Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(filters)
    rates = filters.false_rates()

    @F.arrow_udf("struct<lang_pred: string, score: double>")
    def identified(texts: pa.Array) -> pa.Array:
        found = [(UNKNOWN, 0.0) if t is None else shared.value.identify(t, rates) for t in (x.as_py() for x in texts)]
        return pa.StructArray.from_arrays([pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())], ["lang_pred", "score"])

    readable = F.when(F.col(text_col).rlike(r"\p{L}"), F.col(text_col).cast("binary")) if filters.languages else F.lit(None).cast("binary")
    return docs.select(F.col(id_col), identified(readable).alias("found")).select(id_col, "found.*")
