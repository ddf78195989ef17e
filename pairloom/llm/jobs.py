"""Jobs over a folder of corpus tables, each applying one operator to its whole table.

All take ``(spark, folder)``, read ``<folder>/<table>.parquet`` and return a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairloom.llm import decontaminate, filter_audit, language, mixing, neighbours, ngram_join, sharding, simhash, whitening
from pairloom.llm import lm_scoring as lm
from pairloom.llm import token_store as store
from pairloom.llm.staging import written
from pairloom.sources.files import read_table
from pairloom.workspace import run_dir

SHARDS = 16


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from two thirds of the labelled ones.

    ``held_out`` marks the documents that nothing was learned from.
    """
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    found = language.predict(docs, language.learn(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of every document and the smallest id of its near-duplicates."""
    found = simhash.near_duplicates(read_table(spark, folder, "documents"), shingle=3, distance=2)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), F.col("component").alias("component_id"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that repeat ten-word passages of the benchmark, and whose."""
    found = decontaminate.contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"), span=10)
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix weighted 1, 2, 3, repeating, takes of every document."""
    return mixing.mix(read_table(spark, folder, "documents")).select("doc_id", "size", "source_size", "target", "taken")


def byte_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Sixteen shards of near-equal bytes, with equal texts kept together."""
    found = sharding.shard(read_table(spark, folder, "documents"), SHARDS)
    return found.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty nearest vectors, by inner product, of every twentieth vector."""
    vectors = read_table(spark, folder, "embeddings")
    found = neighbours.nearest(vectors, F.col("vec_id") % 20 == 0, k=20)
    return found.select("query_id", "rank", "vec_id", "score")


def texts_of(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Texts of the documents whose ``doc_id`` is among ``ids``; hardly any others are exchanged to find them."""
    key = F.xxhash64(F.col("doc_id").cast("string"))
    likely = docs.select("doc_id", "text").where(ngram_join.perhaps_in(ids.select(key.alias("hash")))(key))
    return likely.join(ids, "doc_id", "left_semi").select("text")


def lm_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """How much more every document is like those labelled as good than like all documents."""
    docs = read_table(spark, folder, "documents")
    good = read_table(spark, folder, "labels").where("quality = 1").select("doc_id")
    target = written(texts_of(docs, good), "target_texts", compression="zstd")
    return lm.score(docs, lm.fit(target, docs))


def token_store(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of all documents and read them back: place, number and checksum."""
    path = run_dir(spark, "token_store")
    store.write_tokens(read_table(spark, folder, "documents"), path, store.default_tokenizer())
    return store.read_tokens(spark, path, with_ids=False)


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five text filters remove from each language, in every order of applying them."""
    return filter_audit.audit(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def embedding_whitening(spark: SparkSession, folder: str) -> DataFrame:
    """The sixteen strongest components of every embedding, scaled to unit variance."""
    return whitening.whiten(read_table(spark, folder, "embeddings"), components=16)


def ngram_similarity(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct five-word shingles of every document and the smallest id it is linked to, at 0.8 or more of both."""
    found = ngram_join.similar_documents(read_table(spark, folder, "documents"), size=5, percent=80)
    return found.withColumnRenamed("component", "component_id")
