"""Row validation with a quarantine: every row gets the first failed check as ``reason``
(null when it passes), and the two outcomes are written as separate tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairloom.sources.files import write_table

# Failure reasons, in the order the checks run.
REASONS = ["missing_student_id", "unknown_student", "unknown_class", "missing_score", "score_out_of_range"]


def validate_scores(scores: DataFrame, students: DataFrame, classes: DataFrame) -> DataFrame:
    """Add ``reason`` to each feed row: missing or unknown student id, class name null or
    not exactly a known class, missing score, score outside 0..100.

    Roster and class ids are de-duplicated and joined with a marker column (left outer
    joins), so no feed row is multiplied or lost; the class table is a small dimension
    that the planner broadcasts from its measured size. Rows without a student id match none
    and are spread by a hash, so they don't meet in one task.
    """
    columns = scores.columns
    roster = students.select(F.col("student_id").alias("__student")).dropDuplicates().withColumn("__known_student", F.lit(True))
    student = F.coalesce("student_id", F.xxhash64(*[c for c in columns if c != "student_id"]))
    known = (F.col("__student") == student) & F.col("student_id").isNotNull()
    known_classes = classes.select("class_name").dropDuplicates().withColumn("__known_class", F.lit(True))
    joined = scores.join(roster, known, "left").join(known_classes, "class_name", "left")
    reason = (
        F.when(F.col("student_id").isNull(), F.lit(REASONS[0]))
        .when(F.col("__known_student").isNull(), F.lit(REASONS[1]))
        .when(F.col("class_name").isNull() | F.col("__known_class").isNull(), F.lit(REASONS[2]))
        .when(F.col("score").isNull(), F.lit(REASONS[3]))
        .when((F.col("score") < 0) | (F.col("score") > 100), F.lit(REASONS[4]))
    )
    return joined.select(*columns, reason.alias("reason"))


def outcome(reason: str = "reason"):
    return F.when(F.col(reason).isNull(), F.lit("clean")).otherwise(F.lit("quarantine"))


def route(checked: DataFrame, path: str) -> DataFrame:
    """Write clean rows to ``{path}/outcome=clean`` and failing rows to
    ``{path}/outcome=quarantine`` in one pass; return both read back."""
    return write_table(checked.withColumn("outcome", outcome()), path, partition_by=["outcome"])
