"""Positional word index of text lines, and phrases found from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairloom.operators.text import words

#: Lines of a file that share a row of the index for each word.
BLOCK_LINES = 1000


def write_index(lines: DataFrame, path: str) -> None:
    """Store where each word stands: one row for each word and block of a file's lines.

    ``lines`` has ``file_name``, ``line_no`` and ``line``. Words are parted at U+0020, without
    empty ones. Rows are sorted by word, so a look-up reads only the row groups that may hold its
    words. A common word is spread over many blocks, and over as many tasks. Lines that share a file name and number
    but differ are told apart by their hash.
    """
    kept = lines.select("file_name", "line_no", F.xxhash64("line").alias("row"), F.regexp_replace(F.trim("line"), " +", " ").alias("line"))
    placed = words(kept.where("line != ''"), keep=["file_name", "line_no", "row"], position="word_no")
    key = ["word", "file_name", F.floor(F.col("line_no") / BLOCK_LINES).alias("block")]
    place = F.struct("line_no", "row", (F.col("word_no") + 1).cast("int").alias("word_no"))
    index = placed.groupBy(*key).agg(F.array_sort(F.collect_set(place)).alias("places"))
    index.repartitionByRange("word", "file_name", "block").sortWithinPartitions("word", "file_name", "block").write.parquet(path)


def find(spark: SparkSession, path: str, phrases: list[str]) -> DataFrame:
    """Places of each phrase in the indexed lines: ``phrase, file_name, line_no, word_no``.

    A phrase stands where all its words follow one another in one line, each exactly equal;
    ``word_no`` is the first one's place from 1. Places may overlap. Phrases without a word, and
    those found nowhere, give no rows.

    Every occurrence of a phrase's word votes for the place where the phrase would start, and
    the places with a vote from each of its words are returned.
    """
    parts = {phrase: [w for w in phrase.split(" ") if w] for phrase in phrases}
    wanted = [(phrase, len(ws), i, w) for phrase, ws in parts.items() for i, w in enumerate(ws)]
    asked = spark.createDataFrame(wanted, "phrase string, size int, at int, word string")
    found = spark.read.parquet(path).where(F.col("word").isin(sorted({w for *_, w in wanted})))
    votes = found.join(F.broadcast(asked), "word").select("phrase", "size", "file_name", "at", F.explode("places").alias("place"))
    starts = votes.groupBy("phrase", "size", "file_name", "place.line_no", "place.row", (F.col("place.word_no") - F.col("at")).alias("word_no"))
    whole = starts.agg(F.count("*").alias("votes")).where("votes = size")
    return whole.select("phrase", "file_name", "line_no", "word_no").distinct()
