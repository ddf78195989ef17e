"""Token ids of documents in blocks of small compressed frames with a shared dictionary."""

from __future__ import annotations

import hashlib
import os
import zlib

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pairloom.llm.tokens import WordEncoder, read_model
from pairloom.workspace import ship_package

BLOCK_DOCS = 1000
BLOCK_BYTES = 4 << 20
#: Fields of a block that describe it; its documents' ids come first and ``frames`` last.
FIELDS = "part int, first_token long, n_tokens array<long>, offsets array<long>, dictionary string, frames binary"


def train_dictionary(samples: list[bytes], size: int = 16 << 10) -> bytes:
    """A zstandard dictionary for serialized ids; too few samples serve as they are."""
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[:size] or bytes(8)


def write_tokens(
    docs: DataFrame, path: str, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", end_id: int = 0, sample: int = 200
) -> None:
    """Encode every whole text, end it with ``end_id`` and store all in ascending id order.

    ``path`` gets ``blocks``, Parquet rows of up to 1,000 documents or 4 MB each, and
    ``dictionary``, one row. A document is a zstandard frame of unsigned 32-bit ids of its own;
    its block lists where it begins, how many ids it has, how many come before the block in
    its part, and the SHA-256 of the dictionary. One document is so read by its block's id
    range and one frame. The dictionary is trained on ``sample`` documents, picked by a hash.

    Null texts are empty; rows with a null id come first; repeated ids stay, ordered by a hash
    of their texts. Other columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    model = spark.sparkContext.broadcast(read_model(tokenizer))
    end = np.array([end_id], "<u4").tobytes()
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))

    encoder = WordEncoder(model.value)
    place = F.xxhash64("id")
    last = rows.select(place.alias("place")).orderBy("place").limit(sample).agg(F.max("place")).first()[0]
    picked = rows.where(place <= last).select("text").limit(sample).collect() if last is not None else []
    dictionary = train_dictionary([encoder.ids(r["text"]) + end for r in picked])
    digest = hashlib.sha256(dictionary).hexdigest()
    spark.createDataFrame([(digest, bytearray(dictionary))], "digest string, dictionary binary").coalesce(1).write.parquet(f"{path}/dictionary")
    shared = spark.sparkContext.broadcast(dictionary)

    ids_type = docs.schema[id_col].dataType

    def encode(batches):
        encoder = WordEncoder.of(model.value)
        pack = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(shared.value)).compress
        part, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            start, frames, counts, size = 0, [], [], 0
            for i, text in enumerate(batch["text"]):
                ids = encoder.ids(text.as_py()) + end
                frames.append(pack(ids))
                counts.append(len(ids) // 4)
                size += len(frames[-1])
                if size >= BLOCK_BYTES or len(frames) == BLOCK_DOCS or i == len(batch) - 1:
                    offsets = np.cumsum([0, *map(len, frames)])
                    yield pa.record_batch(
                        {
                            "ids": pa.ListArray.from_arrays([0, len(frames)], batch["id"].slice(start, len(frames))),
                            "part": pa.array([part], pa.int32()),
                            "first_token": pa.array([before], pa.int64()),
                            "n_tokens": pa.array([counts], pa.list_(pa.int64())),
                            "offsets": pa.array([offsets.tolist()], pa.list_(pa.int64())),
                            "dictionary": pa.array([digest]),
                            "frames": pa.array([b"".join(frames)], pa.binary()),
                        }
                    )
                    before += sum(counts)
                    start, frames, counts, size = i + 1, [], [], 0

    order = (F.col("id").asc_nulls_first(), F.xxhash64("text"))
    blocks = rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(encode, f"ids array<{ids_type.simpleString()}>, {FIELDS}")
    blocks.withColumns({"first_id": F.col("ids")[0], "last_id": F.element_at("ids", -1)}).write.option("compression", "none").parquet(f"{path}/blocks")


def read_tokens(spark: SparkSession, path: str, id_col: str = "doc_id", with_ids: bool = True) -> DataFrame:
    """Documents of a token store: ``id_col``, ``start`` (ids of all documents before it),
    ``n_tokens``, ``ids_crc32`` (of the ids as little-endian unsigned 32-bit integers) and,
    if asked for, ``ids`` (array<long>). A filter on ``first_id`` and ``last_id`` of the
    blocks finds single documents without reading the others.
    """
    ship_package(spark)
    dictionaries = {r["digest"]: bytes(r["dictionary"]) for r in spark.read.parquet(f"{path}/dictionary").collect()}
    blocks = spark.read.parquet(f"{path}/blocks")
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    total = F.sum(F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, b: a + b))
    parts = blocks.groupBy("part").agg(total.alias("n")).select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("part_start"))
    kind = pa.struct({"n_tokens": pa.int64(), "before": pa.int64(), "ids_crc32": pa.int64()} | ({"ids": pa.list_(pa.int64())} if with_ids else {}))

    def decode(digests: pa.Array, offsets: pa.Array, frames: pa.Array) -> pa.Array:
        out = []
        for digest, at, data in zip(digests.to_pylist(), offsets, frames):
            unpack = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionaries[digest])).decompress
            at, data, docs, before = at.as_py(), data.as_py(), [], 0
            for start, stop in zip(at, at[1:]):
                ids = unpack(data[start:stop])
                docs.append({"n_tokens": len(ids) // 4, "before": before, "ids_crc32": zlib.crc32(ids)})
                if with_ids:
                    docs[-1]["ids"] = np.frombuffer(ids, "<u4").astype(np.int64)
                before += len(ids) // 4
            out.append(docs)
        return pa.array(out, pa.list_(kind))

    fields = "n_tokens: long, before: long, ids_crc32: long" + ", ids: array<long>" * with_ids
    read = blocks.select("ids", "part", "first_token", F.arrow_udf(decode, f"array<struct<{fields}>>")("dictionary", "offsets", "frames").alias("docs"))
    docs = read.select("part", "first_token", F.inline(F.arrays_zip(F.col("ids").alias("id"), F.col("docs").alias("d")))).join(parts, "part")
    start = F.col("part_start") + F.col("first_token") + F.col("d.before")
    return docs.select(F.col("id").alias(id_col), start.alias("start"), "d.n_tokens", "d.ids_crc32", *(["d.ids"] if with_ids else []))


def default_tokenizer() -> str:
    """The byte-level BPE file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
