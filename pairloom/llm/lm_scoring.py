"""Score documents by the cross-entropy difference of two matched bigram models."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairloom.llm.staging import written
from pairloom.workspace import ship_package

#: Weight of the bigram estimate; the rest goes to the word's own.
BIGRAM_WEIGHT = 0.7
#: Bytes of text for each part that the keys of words and bigrams are dealt into.
PART_BYTES = 16 << 20
#: Bytes of text that are scored at once.
PACK_BYTES = 8 << 20
#: Bits of the keys of words and bigrams; among 10 billion, one in 30,000 shares its key.
KEY_BITS = 48
#: Odd multiplier that tells the first word of a bigram from the second.
FIRST = np.uint64(0x9E3779B97F4A7C15)


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").lower().split()


def pairs_of(words: np.ndarray) -> np.ndarray:
    return words[:-1] * FIRST + words[1:] >> np.uint64(64 - KEY_BITS) | np.uint64(1)


def keys_of(texts: pa.Array) -> tuple[list[np.ndarray], np.ndarray]:
    """Keys of the words of each text, all even, and the sorted keys of all words and bigrams, which are odd."""
    hashed = xxhash.xxh3_64_intdigest
    found = [np.fromiter(map(hashed, words_of(t.as_py())), np.uint64) >> np.uint64(64 - KEY_BITS) & ~np.uint64(1) for t in texts]
    every = np.zeros(2 * sum(map(len, found)), np.uint64)
    end = 0
    for words in found:
        for keys in (words, pairs_of(words)):
            every[end : end + len(keys)] = keys
            end += len(keys)
    every = every[:end]
    every.sort()
    return found, every


def firsts(every: np.ndarray) -> np.ndarray:
    """Where each distinct key starts in a sorted list."""
    return np.flatnonzero(np.concatenate([np.ones(min(1, len(every)), bool), every[1:] != every[:-1]]))


def packed(numbers: np.ndarray) -> bytes:
    """64-bit integers as compressed bytes, those of equal weight side by side."""
    planes = np.ascontiguousarray(numbers).view(np.uint8).reshape(-1, 8).T.tobytes()
    return len(numbers).to_bytes(8, "little") + (pa.compress(planes, "zstd", asbytes=True) if planes else b"")


def unpacked(data: bytes) -> np.ndarray:
    n = int.from_bytes(data[:8], "little")
    planes = pa.decompress(data[8:], 8 * n, "zstd", asbytes=True) if n else b""
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(8, n).T).view(np.uint64).reshape(n)


def packed_keys(keys: np.ndarray) -> bytes:
    """Sorted keys by their steps, which are shorter."""
    return packed(np.diff(keys, prepend=np.uint64(0)))


def unpacked_keys(data: bytes) -> np.ndarray:
    return np.cumsum(unpacked(data), dtype=np.uint64)


def slices(keys: np.ndarray, parts: int):
    """The non-empty stretches of sorted keys that fall into each part of the key space."""
    starts = np.array([i * (1 << KEY_BITS) // parts for i in range(parts)], np.uint64)
    ends = [*np.searchsorted(keys, starts).tolist(), len(keys)]
    return [(i, slice(a, b)) for i, (a, b) in enumerate(zip(ends, ends[1:])) if a < b]


@dataclass
class MatchedModels:
    """Counts of every word and bigram of a target and a background corpus, stored by parts of the key space."""

    counts: DataFrame  # part, keys, target, background
    parts: int
    totals: np.ndarray  # words of the target and of the background
    vocabulary: int  # distinct words of both


def counted(texts: DataFrame, text_col: str, side: int, parts: int) -> DataFrame:
    """How often each word and bigram occurs in each batch of texts, by parts of the key space."""

    def count(batches):
        for batch in batches:
            every = keys_of(batch["text"])[1]
            starts = firsts(every)
            keys, n = every[starts], np.diff(starts, append=len(every))
            rows = [{"part": i, "side": side, "keys": packed_keys(keys[s]), "n": packed(n[s])} for i, s in slices(keys, parts)]
            yield pa.RecordBatch.from_pylist(rows, pa.schema({"part": pa.int32(), "side": pa.int32(), "keys": pa.binary(), "n": pa.binary()}))

    return texts.select(F.col(text_col).cast("binary").alias("text")).mapInArrow(count, "part int, side int, keys binary, n binary")


def summed(rows: pa.Table) -> pa.Table:
    """Add up the counts of one part of the key space."""
    keys = [unpacked_keys(k.as_py()) for k in rows["keys"]]
    every = np.unique(np.concatenate(keys))
    sums = np.zeros((2, len(every)), np.int64)
    for side, own, n in zip(rows["side"].to_pylist(), keys, rows["n"]):
        sums[side, np.searchsorted(every, own)] += unpacked(n.as_py()).astype(np.int64)
    words = every & np.uint64(1) == 0
    target, background = sums[:, words].sum(axis=1).tolist()
    row = {"part": rows["part"][0].as_py(), "keys": packed_keys(every), "target": packed(sums[0]), "background": packed(sums[1])}
    row |= {"words": int(words.sum()), "target_words": target, "background_words": background}
    kinds = [pa.int32(), pa.binary(), pa.binary(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
    return pa.Table.from_pylist([row], pa.schema(list(zip(row, kinds))))


def fit(target: DataFrame, background: DataFrame, text_col: str = "text") -> MatchedModels:
    """Count every word and bigram of both corpora, however rare, for two models that smooth alike.

    Words and bigrams go by hashes. The counts stay in a stored table, in parts that
    grow in number with the corpora, so no task and no process holds a whole model.
    """
    ship_package(background.sparkSession)
    size = F.coalesce(F.sum(F.octet_length(text_col)), F.lit(0))
    parts = 1 + sum(texts.agg(size).first()[0] for texts in (target, background)) // PART_BYTES
    sides = counted(target, text_col, 0, parts).unionAll(counted(background, text_col, 1, parts))
    fields = "part int, keys binary, target binary, background binary, words long, target_words long, background_words long"
    counts = written(sides.groupBy("part").applyInArrow(summed, fields), "corpus_counts")
    words, *totals = (n or 0 for n in counts.agg(F.sum("words"), F.sum("target_words"), F.sum("background_words")).first())
    return MatchedModels(counts.select("part", "keys", "target", "background"), parts, np.array(totals, np.float64), words)


def looked_up(asked: pa.Table, known: pa.Table) -> pa.Table:
    """Counts, in both corpora, of the keys that each pack of documents asks for; 0 if unknown."""
    keys = unpacked_keys(known["keys"][0].as_py()) if len(known) else np.zeros(0, np.uint64)
    sides = {side: np.append(unpacked(known[side][0].as_py()) if len(known) else keys, np.uint64(0)) for side in ("target", "background")}
    out = {"target": [], "background": []}
    for own in asked["keys"]:
        own = unpacked_keys(own.as_py())
        at = np.searchsorted(keys, own)
        at[np.append(keys, np.uint64(0))[at] != own] = len(keys)
        for side, counts in sides.items():
            out[side].append(packed(counts[at]))
    return pa.table({"pack": asked["pack"], "part": asked["part"], **{side: pa.array(x, pa.binary()) for side, x in out.items()}})


def losses(words: np.ndarray, keys: np.ndarray, counts: np.ndarray, models: tuple[np.ndarray, int]) -> np.ndarray:
    """Loss of every word of a text, in nats, under both models, as two rows; ``counts`` are those of the sorted ``keys``."""
    totals, vocabulary = models
    seen = counts[:, np.searchsorted(keys, words)].astype(np.float64)
    chances = (seen + 1) / (totals[:, None] + vocabulary + 1)
    both = counts[:, np.searchsorted(keys, pairs_of(words))]
    chances[:, 1:] = BIGRAM_WEIGHT * both / np.maximum(seen[:, :-1], 1) + (1 - BIGRAM_WEIGHT) * chances[:, 1:]
    return -np.log(chances)


def score(docs: DataFrame, models: MatchedModels, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cross-entropy difference of every whole text.

    Returns one row per input row: ``id_col``, ``n_tokens``, ``target_loss`` and
    ``background_loss`` (mean nats a word) and ``score``, the background's loss less the
    target's: the higher, the more a text is like the target. Texts that are null or have
    no word get null losses and score. Other columns are ignored.

    Documents are stored in packs. Each pack asks the parts of the models for the counts of
    its distinct words and bigrams, so a common word is asked for once a pack.
    """
    ship_package(docs.sparkSession)
    parts, sizes = models.parts, (models.totals, models.vocabulary)

    def pack(batches):
        for batch in batches:
            before = np.cumsum(pa.compute.binary_length(batch["text"]).fill_null(0).to_numpy(zero_copy_only=False)) // PACK_BYTES
            starts = np.flatnonzero(np.diff(before, prepend=-1)).tolist()  # a text longer than a pack is one by itself or ends one
            for start, end in zip(starts, [*starts[1:], len(batch)]):
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
                    stream.write_batch(batch.slice(start, end - start))
                yield pa.record_batch({"pack": pa.array([uuid.uuid4().hex]), "docs": pa.array([sink.getvalue().to_pybytes()], pa.binary())})

    def ask(batches):
        for batch in batches:
            for name, docs in zip(batch["pack"].to_pylist(), batch["docs"]):
                every = keys_of(pa.ipc.open_stream(docs.as_buffer()).read_all()["text"])[1]
                keys = every[firsts(every)]
                rows = [{"pack": name, "part": i, "keys": packed_keys(keys[s])} for i, s in slices(keys, parts)]
                yield pa.RecordBatch.from_pylist(rows, pa.schema({"pack": pa.string(), "part": pa.int32(), "keys": pa.binary()}))

    def scored(pack: pa.Table, found: pa.Table) -> pa.Table:
        docs = pa.ipc.open_stream(pack["docs"][0].as_buffer()).read_all()
        words, every = keys_of(docs["text"])
        keys, found = every[firsts(every)], found.sort_by("part")
        none = np.zeros(0, np.uint64)
        counts = np.stack([np.concatenate([none, *(unpacked(x.as_py()) for x in found[side])]) for side in ("target", "background")])
        means = [losses(own, keys, counts, sizes).mean(axis=1).tolist() if len(own) else (None, None) for own in words]
        columns = [[a for a, _ in means], [b for _, b in means], [None if a is None else b - a for a, b in means]]
        lengths = pa.array(map(len, words), pa.int64())
        return pa.table([docs["id"], lengths, *(pa.array(x, pa.float64()) for x in columns)], [id_col, "n_tokens", "target_loss", "background_loss", "score"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    packs = written(rows.mapInArrow(pack, "pack string, docs binary"), "document_packs")
    asked = packs.mapInArrow(ask, "pack string, part int, keys binary")
    found = asked.groupBy("part").cogroup(models.counts.groupBy("part")).applyInArrow(looked_up, "pack string, part int, target binary, background binary")
    fields = docs.select(id_col).schema
    for name, kind in (("n_tokens", "long"), ("target_loss", "double"), ("background_loss", "double"), ("score", "double")):
        fields = fields.add(name, kind)
    return packs.groupBy("pack").cogroup(found.groupBy("pack")).applyInArrow(scored, fields)
