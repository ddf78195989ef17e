"""Prepare a training corpus from raw documents, one stage after another.

``run`` applies ``STAGES`` to the ``documents`` table. Every stage takes the documents that
the one before it left, as stored rows, and returns documents with the same columns; the
last one adds ``shard``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pairloom.llm import decontaminate, language, mixing, sharding, simhash
from pairloom.llm.staging import written
from pairloom.sources.files import read_table

#: Least share of a text's letter groups that a language must account for.
LEAST_LANGUAGE_SHARE = 0.1
SHARDS = 16


def keyed(docs: DataFrame) -> DataFrame:
    """Rows with an identity of their own: equal ids and texts share it, nothing else does."""
    key = F.struct(F.col("doc_id").alias("id"), F.xxhash64("text").alias("hash"))
    return docs.select(key.alias("key"), F.struct("*").alias("document"), F.col("text").alias("text"))


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a letter or of no language that the labelled ones teach."""
    filters = language.learn(docs)
    rows = docs.select(F.struct("*").alias("document"), F.col("text").alias("text"))
    found = language.predict(rows, filters, id_col="document")
    kept = F.col("lang_pred") != language.UNKNOWN
    return found.where(kept & (F.col("score") >= LEAST_LANGUAGE_SHARE)).select("document.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document, by id, of each group of near-duplicates; repeated rows count as copies."""
    rows = keyed(docs)
    found = simhash.near_duplicates(rows, id_col="key", shingle=3, distance=2)
    first = found.where(F.col("key") == F.col("component")).select("key").distinct()
    copy = F.row_number().over(Window.partitionBy("key").orderBy(F.lit(0)))
    return rows.select("key", "document").join(first, "key").withColumn("copy", copy).where("copy = 1").select("document.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    rows = keyed(docs)
    found = decontaminate.contamination(rows, read_table(spark, folder, "benchmark"), id_col="key", span=10)
    hit = written(found.where("contaminated").select("key").distinct(), "contaminated")
    return rows.select("key", "document").join(hit, "key", "left_anti").select("document.*")


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that the sources meet their weights."""
    rows = keyed(docs).withColumn("source", F.col("document.source"))
    planned = mixing.mix(rows, id_col="key").groupBy("key", "source").agg(F.sum("copies").alias("copies"), F.count("*").alias("rows"))
    planned = planned.where("copies > 0").withColumnRenamed("key", "of").withColumnRenamed("source", "from")
    same = (F.col("key") == F.col("of")) & F.col("source").eqNullSafe(F.col("from"))
    place = F.row_number().over(Window.partitionBy("key", "source").orderBy(F.lit(0)))
    # rows of one key share its copies as evenly as they can
    share = F.floor((F.col("copies") + F.col("rows") - F.col("place")) / F.col("rows")).cast("int")
    taken = rows.select("key", "source", "document").join(planned, same).withColumn("place", place)
    return taken.select("document", F.explode(F.array_repeat(F.lit(0), share))).select("document.*")


def deal_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add the shard of each document; equal texts share one, and all have near-equal bytes."""
    rows = docs.select(F.struct("*").alias("document"), sharding.text_key("text").alias("key"), sharding.text_size("text").alias("size"))
    groups = written(rows.groupBy("key").agg(F.sum("size").alias("size")), "text_groups")
    placed = rows.select("key", "document").join(sharding.shard_groups(groups, SHARDS), "key")
    return placed.select(F.col("document").withField("shard", F.col("shard")).alias("document")).select("document.*")


STAGES = [
    ("language", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("sharding", deal_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``, storing the rows after each."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name)
    return docs
