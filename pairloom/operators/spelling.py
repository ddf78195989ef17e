"""Spelling: words one edit apart, found without comparing pairs of words."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def suggestions(words: DataFrame, word: str = "word", n: str = "n") -> DataFrame:
    """For each word, the most frequent word that is one edit away and more frequent than it.

    An edit inserts, deletes or replaces one character, or swaps two neighbours. ``words`` has
    one row per word with its number of occurrences. Returns ``word, n, suggestion,
    suggestion_n`` for words that have a suggestion; of equally frequent ones the first by code
    points is taken.

    Each word is listed under every spelling that it has without one character, and under
    every one with two neighbours in sorted order. Words that lack the same character place, or
    differ in the order of one pair, stand together there, and each only looks at the most
    frequent of them. Such a group is no larger than the alphabet times the word's length.
    Spellings are compared by 128-bit hashes.
    """
    words, text = words.select(F.col(word).alias("word"), F.col(n).alias("n")).where("word != ''"), F.col("word")
    places = F.sequence(F.lit(1), F.char_length(text))

    def listed(spelling, place):
        return F.struct(F.unhex(F.md5(spelling)).alias("spelling"), place.cast("int").alias("place"))

    def shorter(i):
        return listed(F.concat(F.substr(text, F.lit(1), i - 1), F.substr(text, i + 1)), i)

    def swapped(i):
        one, two = F.substr(text, i, F.lit(1)), F.substr(text, i + 1, F.lit(1))
        return listed(F.concat(F.substr(text, F.lit(1), i - 1), F.least(one, two), F.greatest(one, two), F.substr(text, i + 2)), -i)

    pairs = F.slice(places, F.lit(1), F.char_length(text) - 1)
    spellings = F.concat(F.array(listed(text, F.lit(0))), F.transform(places, shorter), F.transform(pairs, swapped))
    rows = words.select("word", "n", F.explode(spellings).alias("at")).select("word", "n", "at.spelling", "at.place")

    rank = F.struct((-F.col("n")).alias("less"), F.col("word").alias("word"))  # the least is the most frequent
    same, same_place = Window.partitionBy("spelling"), Window.partitionBy("spelling", "place")
    ranked = rows.select(
        "word", "n", "place",
        F.min(F.when(F.col("place") == 0, rank)).over(same).alias("whole"),
        F.min(F.when(F.col("place") > 0, rank)).over(same).alias("longer"),
        F.min(rank).over(same_place).alias("alike"),
    )
    best = F.when(F.col("place") == 0, F.col("longer")).when(F.col("place") > 0, F.least("whole", "alike")).otherwise(F.col("alike"))
    found = ranked.groupBy("word", "n").agg(F.min(best).alias("best")).where(-F.col("best.less") > F.col("n"))
    return found.select("word", "n", F.col("best.word").alias("suggestion"), (-F.col("best.less")).alias("suggestion_n"))
