"""How text filters overlap, and what each removes in every order of applying them."""

from __future__ import annotations

import json
from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pairloom.llm.staging import written


def text_checks(text: Column) -> dict[str, Column]:
    """Failure conditions by letter: few words, many repeats of words, many capitals, special characters."""
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    return {
        "A": F.size(words) < 100,
        "B": 100 * F.size(F.array_distinct(words)) < 80 * F.size(words),
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > 10 * F.char_length(text),
        "D": text.rlike(r"[#$%&*|]"),
    }


def later_copies(docs: DataFrame) -> DataFrame:
    """Rows of ``docs`` (``id``, ``text``, others) for which a smaller id has exactly the same text.

    Only texts whose hash occurs under several ids are compared. They meet the smallest id of
    each text, so the other side of the join has one row a text, however many copies there are.
    """
    hashed = docs.withColumn("hash", F.xxhash64("text"))
    several = hashed.groupBy("hash").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    some = written(hashed.join(written(several.select("hash"), "repeated_hashes"), "hash", "left_semi"), "repeated_texts", compression="zstd")
    first = some.groupBy("hash", "text").agg(F.min("id").alias("id"))
    first = written(first, "first_copies", compression="zstd").toDF("of_hash", "of_text", "of_id")
    same = (F.col("hash") == F.col("of_hash")) & (F.col("text") == F.col("of_text")) & (F.col("of_id") < F.col("id"))
    return some.join(first, same, "left_semi")


def failure_counts(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, part_col: str, checks=text_checks, copies: str = "E") -> DataFrame:
    """Number of documents for each part and combination of failed filters: ``part``, ``failed``, ``n``, ``good``, ``toxic``.

    Bit i of ``failed`` stands for the i-th letter.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"), F.coalesce(F.col(part_col), F.lit("")).alias("part"))
    bits = sum((F.when(fails, 1 << i).otherwise(0) for i, fails in enumerate(checks(F.col("text")).values())), F.lit(0))
    key = ["id", "hash", "part"]
    failures = rows.select("id", F.xxhash64("text").alias("hash"), "part", bits.alias("failed"), F.lit(1).alias("rows"))
    copied = later_copies(rows).select(*key, F.lit(1 << ord(copies) - ord("A")).alias("failed"), F.lit(0).alias("rows"))
    each = failures.unionAll(copied).groupBy(*key).agg(F.bit_or("failed").alias("failed"), F.sum("rows").alias("rows"))
    known = labels.groupBy(F.col("doc_id").alias("id")).agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    of = lambda label: F.sum(F.when(F.col(label), F.col("rows")).otherwise(0)).alias(label)
    return each.join(known, "id", "left").groupBy("part", "failed").agg(F.sum("rows").alias("n"), of("good"), of("toxic"))


def audit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "lang") -> DataFrame:
    """What each of five filters removes from every part of a corpus, in every order of applying them.

    Filters A to D are those of :func:`text_checks`; E fails texts that a smaller id has too,
    whether that one is removed or not. ``labels`` has ``doc_id``, ``quality`` and ``toxic``.

    Returns one row for each ``part``, ``filter_order`` and ``step``, zeros included, with the
    documents ``kept`` after the step, ``removed`` by it, ``redundant`` (they fail its filter, but
    an earlier one removed them), ``unique_fails`` (they fail no other), ``good_lost`` and
    ``toxic_lost`` among the removed, and ``shapley``, what its filter removes summed over all orders.

    Null texts count as empty, and so are copies of each other and of empty ones. Null parts are
    the part ''. Every row counts, repeated ones as well; rows without an id are copies of
    nothing. Unlabelled documents are neither good nor toxic. An empty table gives no rows. Other
    columns are ignored.
    """
    letters = "ABCDE"
    steps = [
        {"filter_order": "".join(order), "step": i + 1, "own": 1 << letters.index(order[i]), "before": sum(1 << letters.index(x) for x in order[:i])}
        for order in permutations(letters)
        for i in range(len(letters))
    ]
    step = F.explode(F.from_json(F.lit(json.dumps(steps)), "array<struct<filter_order: string, step: int, own: int, before: int>>"))
    counts = failure_counts(docs, labels, id_col, text_col, part_col)
    parts = counts.groupBy("part").agg(F.collect_list(F.struct("failed", "n", "good", "toxic")).alias("counts"))  # at most 32 a part
    own, before = F.col("own"), F.col("before")

    def total(of: str, chosen) -> Column:
        return F.aggregate("counts", F.lit(0).cast("long"), lambda sum, c: sum + F.when(chosen(c["failed"]), c[of]).otherwise(0))

    fails, gone = lambda failed: failed.bitwiseAND(own) != 0, lambda failed: failed.bitwiseAND(before) != 0
    removed = lambda failed: fails(failed) & ~gone(failed)
    rows = parts.select("part", "counts", step.alias("at")).select("part", "counts", "at.*").select(
        "part",
        "filter_order",
        "step",
        "own",
        total("n", lambda failed: ~fails(failed) & ~gone(failed)).alias("kept"),
        total("n", removed).alias("removed"),
        total("n", lambda failed: fails(failed) & gone(failed)).alias("redundant"),
        total("n", lambda failed: failed == own).alias("unique_fails"),
        total("good", removed).alias("good_lost"),
        total("toxic", removed).alias("toxic_lost"),
    )
    return rows.withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", "own"))).drop("own")
