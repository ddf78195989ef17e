"""Jobs over the school records: the roster (``students``), its ``classes`` and the raw
feed of exam ``scores``.

Each job takes the folder holding the tables and returns a DataFrame; jobs that also
produce files take an output folder (a fresh folder under the session's shared folder by
default). Keys are exact strings: spelling variants of class names are separate keys and
null is a key of its own, as for keyed datasets.

Where a result can be stated in SQL, the SQL sits next to the job as a ``*_SQL`` constant
over tables registered under their own names; tests compare the two.

Scale notes: the feed is the big table and one class holds a tenth of its rows. Every
aggregation here is combinable (partial aggregation before the exchange), list-building
jobs pre-count repeated (key, value) pairs, ranks are computed over per-class histograms,
and joins against the roster use the equi-join planner (sort-merge with adaptive skew
splitting, or a broadcast only when Spark has measured the side as small).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pairloom.functions.render import list_text, render
from pairloom.operators import actions, keyed
from pairloom.operators.custom import pair_with, reduce_with
from pairloom.operators.rows import repeat_counted
from pairloom.sources.files import read_table, write_lines, write_table
from pairloom.workspace import run_dir, ship_package

# Exam values of the feed, in column order for the per-student pivot.
EXAMS = ["quiz-01", "quiz-02", "quiz-03", "quiz-04", "midterm", "lab", "final", "makeup"]

FEED_COLUMNS = ["student_id", "class_name", "exam", "score", "recorded_at", "ingested_at"]


def _scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "scores")


def _students(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "students")


def _classes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "classes")


def _out(spark: SparkSession, out_dir: str | None, name: str) -> str:
    return out_dir or run_dir(spark, name)


def valid_score(score: str | Column = "score") -> Column:
    """A score inside the valid range 0..100 (null is not valid)."""
    s = F.col(score) if isinstance(score, str) else score
    return s.between(0, 100)


def utc_day(ts: str) -> Column:
    """Calendar date of a timestamp in UTC, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(ts)) / F.lit(86_400_000_000)).cast("int"))


# ---------------------------------------------------------------------------------------
# Grouping, reducing and formatted output (the keyed-pair jobs)
# ---------------------------------------------------------------------------------------

CLASS_SCORE_GROUPS_SQL = """
SELECT class_name, list(score ORDER BY score NULLS FIRST) AS scores, count(*) AS n_values
FROM scores GROUP BY class_name
"""


def class_score_groups(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """All scores of each class as one list (ascending, nulls first), written as text
    blocks: the class name, one line per value, then ``=====``."""
    out = _out(spark, out_dir, "class_score_groups")
    grouped = keyed.group_by_key(_scores(spark, data_dir), "class_name", "score", out="scores")
    result = write_table(grouped.select("class_name", "scores", F.size("scores").cast("long").alias("n_values")), f"{out}/table")
    block = F.concat_ws(
        "\n",
        F.coalesce(F.col("class_name"), F.lit("null")),
        F.transform("scores", lambda v: F.coalesce(v.cast("string"), F.lit("null"))),
        F.lit("====="),
    )
    write_lines(result, block, f"{out}/text")
    return result


CLASS_SCORE_TOTALS_SQL = """
SELECT class_name, sum(score)::BIGINT AS total,
       coalesce(class_name, 'null') || '===' || coalesce(sum(score)::BIGINT::VARCHAR, 'null') AS line
FROM scores GROUP BY class_name
"""


def class_score_totals(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Total score per exact class name (64-bit, nulls skipped), written as ``class===total``."""
    out = _out(spark, out_dir, "class_score_totals")
    totals = keyed.reduce_by_key(_scores(spark, data_dir), "class_name", "score", out="total")
    result = write_table(totals.withColumn("line", render("%s===%s", "class_name", "total")), f"{out}/table")
    write_lines(result, "line", f"{out}/text")
    return result


UNGROUP_CLASS_SCORES_SQL = "SELECT class_name, score FROM scores"


def ungroup_class_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group scores by class, then visit every element again: one row per score.

    A group is held as its distinct scores with their counts, not as one list.
    """
    groups = _scores(spark, data_dir).groupBy("class_name", "score").agg(F.count("*").alias("n"))
    return repeat_counted(groups, ["class_name", "score"], "n")


CLASS_SCORE_SORTED_LISTS_SQL = """
SELECT class_name, list(score ORDER BY score DESC NULLS LAST) AS scores, count(*) AS n_values
FROM scores GROUP BY class_name
"""


def class_score_sorted_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of each class as a list sorted high to low, nulls last."""
    grouped = keyed.group_by_key(_scores(spark, data_dir), "class_name", "score", out="scores", order="desc")
    return grouped.select("class_name", "scores", F.size("scores").cast("long").alias("n_values"))


SCORE_RANKING_DESC_SQL = "SELECT score, student_id FROM scores ORDER BY score DESC NULLS LAST"


def score_ranking_desc(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """All (score, student_id) pairs sorted by score high to low, nulls last, also written
    in that order as ``score==student_id`` lines (part files follow the order)."""
    out = _out(spark, out_dir, "score_ranking_desc")
    pairs = _scores(spark, data_dir).select("score", "student_id")
    ranked = actions.stored(keyed.sort_by_key(pairs, "score", ascending=False, tiebreak=["student_id"]))
    write_lines(ranked, render("%s==%s", "score", "student_id"), f"{out}/text")
    return ranked


SCORE_RANKING_ASC_SQL = "SELECT score, student_id FROM scores ORDER BY score ASC NULLS FIRST"


def score_ranking_asc(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """All (score, student_id) pairs sorted by score low to high, nulls first, written as
    ``score===student_id`` lines in order."""
    out = _out(spark, out_dir, "score_ranking_asc")
    pairs = _scores(spark, data_dir).select("score", "student_id")
    ranked = actions.stored(keyed.sort_by_key(pairs, "score", ascending=True, tiebreak=["student_id"]))
    write_lines(ranked, render("%s===%s", "score", "student_id"), f"{out}/text")
    return ranked


def _roster_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join of roster (student_id, student_name) with every score row (student_id,
    score); null and unknown ids drop out, repeated score rows repeat."""
    students = _students(spark, data_dir).select("student_id", "student_name")
    scores = _scores(spark, data_dir).select("student_id", "score")
    return keyed.join_by_key(students, scores, "student_id", null_safe=False)


STUDENT_SCORE_JOIN_REPORT_SQL = """
SELECT s.student_id, s.student_name, c.score,
       s.student_id::VARCHAR || '===' || coalesce(s.student_name, 'null') || '=='
       || coalesce(c.score::VARCHAR, 'null') AS line
FROM students s JOIN scores c ON s.student_id = c.student_id
"""


def student_score_join_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each roster student paired with each of their score rows, written as
    ``id===name==score`` lines."""
    out = _out(spark, out_dir, "student_score_join_report")
    joined = _roster_join(spark, data_dir)
    result = write_table(joined.withColumn("line", render("%s===%s==%s", "student_id", "student_name", "score")), f"{out}/table")
    write_lines(result, "line", f"{out}/text")
    return result


STUDENT_SCORE_JOIN_BLOCKS_SQL = """
SELECT s.student_id, s.student_name, c.score,
       'sid' || s.student_id::VARCHAR || chr(10) || 'sname' || coalesce(s.student_name, 'null') || chr(10)
       || 'score' || coalesce(c.score::VARCHAR, 'null') || chr(10) || '=======' AS block
FROM students s JOIN scores c ON s.student_id = c.student_id
"""


def student_score_join_blocks(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The roster/score join written as four-line blocks ``sid…``, ``sname…``, ``score…``,
    ``=======``."""
    out = _out(spark, out_dir, "student_score_join_blocks")
    joined = _roster_join(spark, data_dir)
    block = render("sid%s\nsname%s\nscore%s\n=======", "student_id", "student_name", "score")
    result = write_table(joined.withColumn("block", block), f"{out}/table")
    write_lines(result, "block", f"{out}/text")
    return result


NESTED_PAIR_FIELDS_SQL = """
SELECT s.student_id, s.student_name, c.score
FROM students s JOIN scores c ON s.student_id = c.student_id
"""


def nested_pair_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold each joined row as the nested pair (id, (name, score)) and read the three
    fields back by position."""
    joined = _roster_join(spark, data_dir)
    nested = joined.select(
        F.struct(
            F.col("student_id").alias("_1"),
            F.struct(F.col("student_name").alias("_1"), F.col("score").alias("_2")).alias("_2"),
        ).alias("pair")
    )
    return nested.select(
        F.col("pair._1").alias("student_id"),
        F.col("pair._2._1").alias("student_name"),
        F.col("pair._2._2").alias("score"),
    )


STUDENT_SCORE_COGROUP_REPORT_SQL = """
WITH l AS (SELECT student_id, list(student_name ORDER BY student_name NULLS FIRST) AS names
           FROM students GROUP BY student_id),
     r AS (SELECT student_id, list(score ORDER BY score NULLS FIRST) AS scores
           FROM scores GROUP BY student_id),
     j AS (SELECT coalesce(l.student_id, r.student_id) AS student_id,
                  coalesce(l.names, []::VARCHAR[]) AS names, coalesce(r.scores, []::INT[]) AS scores
           FROM l FULL JOIN r ON l.student_id IS NOT DISTINCT FROM r.student_id)
SELECT student_id, names, scores,
       coalesce(student_id::VARCHAR, 'null') || '===['
       || array_to_string(list_transform(names, lambda x: coalesce(x, 'null')), ', ') || ']====['
       || array_to_string(list_transform(scores, lambda x: coalesce(x::VARCHAR, 'null')), ', ') || ']' AS line
FROM j
"""


def student_score_cogroup_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """For each student id on either side, the roster names and the scores side by side
    (lists sorted ascending, empty when a side has no rows), written as
    ``id===[names]====[scores]`` lines."""
    out = _out(spark, out_dir, "student_score_cogroup_report")
    students = _students(spark, data_dir).select("student_id", "student_name")
    scores = _scores(spark, data_dir).select("student_id", "score")
    grouped = keyed.cogroup(students, scores, "student_id", "student_name", "score", left_out="names", right_out="scores")
    line = F.concat(
        F.coalesce(F.col("student_id").cast("string"), F.lit("null")),
        F.lit("==="),
        list_text("names"),
        F.lit("===="),
        list_text("scores"),
    )
    result = write_table(grouped.withColumn("line", line), f"{out}/table")
    write_lines(result, "line", f"{out}/text")
    return result


def homeroom_subjects(students: DataFrame, classes: DataFrame) -> DataFrame:
    """Join (class_name, student_id) of the roster to (class_name, subject) pairs where
    null class names match each other; other names must be exactly equal."""
    left = students.select("class_name", "student_id")
    right = classes.select("class_name", "subject")
    return keyed.join_by_key(left, right, "class_name", null_safe=True).select("class_name", "student_id", "subject")


JOIN_NULL_KEYS_SQL = """
WITH r AS (SELECT class_name, subject FROM classes UNION ALL SELECT NULL, 'unassigned')
SELECT s.class_name, s.student_id, r.subject
FROM students s JOIN r ON s.class_name IS NOT DISTINCT FROM r.class_name
"""


# ---------------------------------------------------------------------------------------
# Aggregates over the feed
# ---------------------------------------------------------------------------------------

CLASS_EXAM_TOTALS_SQL = """
SELECT class_name, exam, count(*) AS n_rows, sum(score)::BIGINT AS total
FROM scores GROUP BY class_name, exam
"""


def class_exam_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and 64-bit score total per (class, exam); partial sums before the
    exchange keep the class holding a tenth of the rows from skewing a task."""
    return (
        _scores(spark, data_dir)
        .groupBy("class_name", "exam")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.sum(F.col("score").cast("long")).alias("total"))
    )


CLASS_SCORE_AVERAGE_SQL = """
SELECT class_name, count(score) AS n, sum(score)::BIGINT AS total, sum(score)::DOUBLE / count(score) AS average
FROM scores GROUP BY class_name HAVING count(score) > 0
"""


def class_score_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of the stored (non-null) scores per class, invalid values included."""
    agg = _scores(spark, data_dir).groupBy("class_name").agg(
        F.count("score").alias("n"), F.sum(F.col("score").cast("long")).alias("total")
    )
    return agg.where(F.col("n") > 0).withColumn("average", F.col("total").cast("double") / F.col("n"))


CLASS_SCORE_STATS_SQL = """
SELECT class_name, count(*) AS n_rows, count(score) AS n_scored, min(score) AS min_score,
       max(score) AS max_score, avg(score) AS mean_score, count(DISTINCT student_id) AS n_students
FROM scores GROUP BY class_name
"""


def class_score_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, scored rows, lowest, highest and mean score, and distinct students per class."""
    return _scores(spark, data_dir).groupBy("class_name").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("score").alias("n_scored"),
        F.min("score").alias("min_score"),
        F.max("score").alias("max_score"),
        F.avg("score").alias("mean_score"),
        F.countDistinct("student_id").alias("n_students"),
    )


DISTINCT_STUDENTS_PER_CLASS_SQL = """
SELECT class_name, count(DISTINCT student_id) AS n_students FROM scores GROUP BY class_name
"""


def distinct_students_per_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct non-null student ids per class (two-phase distinct aggregation)."""
    return _scores(spark, data_dir).groupBy("class_name").agg(F.countDistinct("student_id").alias("n_students"))


CLASS_SCORE_HISTOGRAM_SQL = """
SELECT class_name, (score // 10)::INT AS band, count(*) AS n
FROM scores WHERE class_name IS NOT NULL AND score BETWEEN 0 AND 100 GROUP BY 1, 2
"""


def class_score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid scores per class in ten-point bands (100 is band 10)."""
    rows = _scores(spark, data_dir).where(F.col("class_name").isNotNull() & valid_score())
    return rows.groupBy("class_name", F.floor(F.col("score") / 10).cast("int").alias("band")).agg(
        F.count(F.lit(1)).alias("n")
    )


MEDIAN_SCORE_PER_CLASS_SQL = """
SELECT class_name, count(score) AS n, quantile_cont(score, 0.5) AS median
FROM scores WHERE score IS NOT NULL GROUP BY class_name
"""


def median_score_per_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median per class (mean of the two middle values for even counts).

    ``percentile`` keeps a value -> count map per group, which is combinable and bounded by
    the number of distinct scores, so the hot class does not ship its rows.
    """
    rows = _scores(spark, data_dir).where(F.col("score").isNotNull())
    return rows.groupBy("class_name").agg(
        F.count("score").alias("n"), F.percentile(F.col("score"), F.lit(0.5)).cast("double").alias("median")
    )


HOMEROOM_SIZES_SQL = """
SELECT class_name, count(*) AS n_students, count(*) FILTER (WHERE status = 'active') AS n_active
FROM students GROUP BY class_name
"""


def homeroom_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roster students and active students per homeroom class."""
    return _students(spark, data_dir).groupBy("class_name").agg(
        F.count(F.lit(1)).alias("n_students"),
        F.count(F.when(F.col("status") == "active", F.lit(1))).alias("n_active"),
    )


DAILY_CLASS_COUNTS_SQL = """
SELECT CAST(recorded_at AT TIME ZONE 'UTC' AS DATE) AS day, class_name, count(*) AS n_rows, avg(score) AS mean_score
FROM scores GROUP BY 1, 2
"""


def daily_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and mean score per UTC grading day and class."""
    return _scores(spark, data_dir).groupBy(utc_day("recorded_at").alias("day"), "class_name").agg(
        F.count(F.lit(1)).alias("n_rows"), F.avg("score").alias("mean_score")
    )


ARRIVAL_DELAY_STATS_SQL = """
SELECT CAST(recorded_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS n_rows,
       count(*) FILTER (WHERE ingested_at - recorded_at > INTERVAL 24 HOUR) AS n_late,
       max(floor(epoch_us(ingested_at - recorded_at) / 1000000))::BIGINT AS max_delay_seconds
FROM scores GROUP BY 1
"""


def arrival_delay_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per grading day: rows, rows that arrived more than 24 hours late, largest delay in
    whole seconds (rounded down)."""
    delay_us = F.unix_micros("ingested_at") - F.unix_micros("recorded_at")
    return _scores(spark, data_dir).groupBy(utc_day("recorded_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(delay_us > F.lit(86_400_000_000), F.lit(1))).alias("n_late"),
        F.max(F.floor(delay_us / F.lit(1_000_000))).cast("long").alias("max_delay_seconds"),
    )


SUBJECT_SCORE_AVERAGE_SQL = """
SELECT c.subject, c.grade_level, count(*) AS n, avg(s.score) AS average
FROM scores s JOIN classes c ON s.class_name = c.class_name
WHERE s.score BETWEEN 0 AND 100 GROUP BY 1, 2
"""


def subject_score_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean valid score per (subject, grade level) of exactly matching classes.

    The feed is pre-aggregated per class name before it meets the class table, so the
    join sees one row per (class name) instead of every score row.
    """
    per_class = (
        _scores(spark, data_dir)
        .where(valid_score())
        .groupBy("class_name")
        .agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("score").cast("long")).alias("total"))
    )
    classes = _classes(spark, data_dir).select("class_name", "subject", "grade_level")
    joined = per_class.join(classes, "class_name")
    return joined.groupBy("subject", "grade_level").agg(
        F.sum("n").alias("n"), (F.sum("total") / F.sum("n")).cast("double").alias("average")
    )


TEACHER_SCORE_REPORT_SQL = """
SELECT c.teacher_name, count(DISTINCT c.class_name) AS n_classes, count(*) AS n, avg(s.score) AS mean_score
FROM scores s JOIN classes c ON s.class_name = c.class_name
WHERE s.score BETWEEN 0 AND 100 GROUP BY 1
"""


def teacher_score_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes with kept scores, kept score count and mean valid score per teacher (null
    teacher is one key). Pre-aggregated per class before the class-table join."""
    per_class = (
        _scores(spark, data_dir)
        .where(valid_score())
        .groupBy("class_name")
        .agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("score").cast("long")).alias("total"))
    )
    classes = _classes(spark, data_dir).select("class_name", "teacher_name")
    joined = per_class.join(classes, "class_name")
    return joined.groupBy("teacher_name").agg(
        F.countDistinct("class_name").alias("n_classes"),
        F.sum("n").alias("n"),
        (F.sum("total") / F.sum("n")).cast("double").alias("mean_score"),
    )


CLASS_NAME_VARIANTS_SQL = """
WITH raw AS (SELECT class_name AS raw_name, count(*) AS n_rows FROM scores
             WHERE class_name IS NOT NULL GROUP BY 1)
SELECT r.raw_name, c.class_name, r.n_rows
FROM raw r JOIN classes c ON lower(trim(r.raw_name, ' ')) = c.class_name
WHERE r.raw_name NOT IN (SELECT class_name FROM classes)
"""


def class_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed class names that are not a known class but become one after trimming spaces
    and lower-casing, with their row counts."""
    raw = (
        _scores(spark, data_dir)
        .where(F.col("class_name").isNotNull())
        .groupBy(F.col("class_name").alias("raw_name"))
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )
    known = _classes(spark, data_dir).select("class_name")
    unknown = raw.join(known, raw.raw_name == known.class_name, "left_anti")
    matched = unknown.join(known, F.lower(F.trim(unknown.raw_name)) == known.class_name, "inner")
    return matched.select("raw_name", "class_name", "n_rows")


STUDENT_TOTAL_SCORES_SQL = """
SELECT s.student_id, s.student_name, count(*) AS n_rows, sum(c.score)::BIGINT AS total
FROM students s JOIN scores c ON s.student_id = c.student_id GROUP BY 1, 2
"""


def student_total_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and total score per roster student. The feed is reduced per student id first
    (partial aggregation), so the roster join handles one row per id."""
    per_student = (
        _scores(spark, data_dir)
        .where(F.col("student_id").isNotNull())
        .groupBy("student_id")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.sum(F.col("score").cast("long")).alias("total"))
    )
    students = _students(spark, data_dir).select("student_id", "student_name")
    return students.join(per_student, "student_id").select("student_id", "student_name", "n_rows", "total")


STUDENTS_WITHOUT_SCORES_SQL = """
SELECT student_id, student_name, class_name FROM students
WHERE student_id NOT IN (SELECT student_id FROM scores WHERE student_id IS NOT NULL)
"""


def students_without_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roster students whose id appears on no score row (anti join). The feed's ids are
    de-duplicated first, so the exchange carries distinct ids, not every score row."""
    ids = _scores(spark, data_dir).select("student_id").where(F.col("student_id").isNotNull()).distinct()
    students = _students(spark, data_dir).select("student_id", "student_name", "class_name")
    return students.join(ids, "student_id", "left_anti")


ORPHAN_SCORES_SQL = """
SELECT student_id, count(*) AS n_rows, min(recorded_at) AS first_recorded FROM scores
WHERE student_id IS NOT NULL AND student_id NOT IN (SELECT student_id FROM students)
GROUP BY student_id
"""


def orphan_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed student ids missing from the roster, with row counts and first grading time.
    Aggregated per id before the anti join, so each id crosses the join once."""
    per_id = (
        _scores(spark, data_dir)
        .where(F.col("student_id").isNotNull())
        .groupBy("student_id")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.min("recorded_at").alias("first_recorded"))
    )
    roster = _students(spark, data_dir).select("student_id")
    return per_id.join(roster, "student_id", "left_anti")


STUDENT_EXAM_PIVOT_SQL = """
SELECT student_id,
       max(score) FILTER (WHERE exam = 'quiz-01') AS quiz_01,
       max(score) FILTER (WHERE exam = 'quiz-02') AS quiz_02,
       max(score) FILTER (WHERE exam = 'quiz-03') AS quiz_03,
       max(score) FILTER (WHERE exam = 'quiz-04') AS quiz_04,
       max(score) FILTER (WHERE exam = 'midterm') AS midterm,
       max(score) FILTER (WHERE exam = 'lab') AS lab,
       max(score) FILTER (WHERE exam = 'final') AS final,
       max(score) FILTER (WHERE exam = 'makeup') AS makeup
FROM scores WHERE student_id IS NOT NULL GROUP BY student_id
"""


def student_exam_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per student with the best stored score of each exam as its own column."""
    rows = _scores(spark, data_dir).where(F.col("student_id").isNotNull())
    best = [F.max(F.when(F.col("exam") == e, F.col("score"))).alias(e.replace("-", "_")) for e in EXAMS]
    return rows.groupBy("student_id").agg(*best)


def _class_student_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _scores(spark, data_dir).where(
        F.col("student_id").isNotNull() & F.col("class_name").isNotNull() & F.col("score").isNotNull()
    )
    return rows.groupBy("class_name", "student_id").agg(F.sum(F.col("score").cast("long")).alias("total"))


CLASS_RANK_STUDENTS_SQL = """
WITH t AS (SELECT class_name, student_id, sum(score)::BIGINT AS total FROM scores
           WHERE student_id IS NOT NULL AND class_name IS NOT NULL AND score IS NOT NULL GROUP BY 1, 2)
SELECT class_name, student_id, total,
       (rank() OVER (PARTITION BY class_name ORDER BY total DESC))::INT AS rank FROM t
"""


def class_rank_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank of each student within each class by total score (ties share a rank)."""
    ranked = keyed.rank_within(_class_student_totals(spark, data_dir), "class_name", "total")
    return ranked.select("class_name", "student_id", "total", "rank")


TOP_STUDENTS_PER_CLASS_SQL = """
WITH t AS (SELECT class_name, student_id, sum(score)::BIGINT AS total FROM scores
           WHERE student_id IS NOT NULL AND class_name IS NOT NULL AND score IS NOT NULL GROUP BY 1, 2),
     r AS (SELECT *, (rank() OVER (PARTITION BY class_name ORDER BY total DESC))::INT AS rank FROM t)
SELECT r.class_name, r.student_id, s.student_name, r.total, r.rank
FROM r LEFT JOIN students s ON r.student_id = s.student_id WHERE r.rank <= 3
"""


def top_students_per_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three best students of each class by total score, ties included, with names."""
    # a limit on the rank lets Spark trim every class before the exchange
    place = F.rank().over(Window.partitionBy("class_name").orderBy(F.desc("total")))
    ranked = _class_student_totals(spark, data_dir).withColumn("rank", place).where(F.col("rank") <= 3)
    names = _students(spark, data_dir).select("student_id", "student_name")
    return ranked.join(names, "student_id", "left").select("class_name", "student_id", "student_name", "total", "rank")


LATE_ARRIVAL_REPORT_SQL = """
SELECT class_name, count(*) AS n_rows, count(*) FILTER (WHERE ingested_at > recorded_at + INTERVAL 24 HOURS) AS n_late,
       count(*) FILTER (WHERE ingested_at > recorded_at + INTERVAL 24 HOURS) / count(*) AS late_share
FROM scores GROUP BY class_name
"""


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per class, the score rows that arrived over 24 hours after grading, and their share."""
    late = F.unix_micros("ingested_at") - F.unix_micros("recorded_at") > 86_400_000_000
    counts = _scores(spark, data_dir).groupBy("class_name").agg(F.count("*").alias("n_rows"), F.count_if(late).alias("n_late"))
    return counts.withColumn("late_share", F.col("n_late") / F.col("n_rows"))


CLASS_COGROUP_REPORT_SQL = """
WITH t AS (SELECT class_name, list(teacher_name ORDER BY teacher_name NULLS FIRST) AS teachers FROM classes GROUP BY 1),
     s AS (SELECT class_name, list(score ORDER BY score NULLS FIRST) AS scores FROM scores GROUP BY 1),
     b AS (SELECT coalesce(t.class_name, s.class_name) AS class_name, coalesce(teachers, []) AS teachers, coalesce(scores, []) AS scores
           FROM t FULL JOIN s ON t.class_name IS NOT DISTINCT FROM s.class_name)
SELECT class_name, teachers, scores, coalesce(class_name, 'null') || '===['
       || coalesce(array_to_string(list_transform(teachers, lambda x: coalesce(x, 'null')), ', '), '') || ']====['
       || coalesce(array_to_string(list_transform(scores, lambda x: coalesce(x::VARCHAR, 'null')), ', '), '') || ']' AS line FROM b
"""


def class_cogroup_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Teachers and scores of every class name on either side, written as
    ``class===[teachers]====[scores]`` lines."""
    out = _out(spark, out_dir, "class_cogroup_report")
    classes, scores = _classes(spark, data_dir).select("class_name", "teacher_name"), _scores(spark, data_dir).select("class_name", "score")
    grouped = keyed.cogroup(classes, scores, "class_name", "teacher_name", "score", left_out="teachers", right_out="scores")
    name = F.coalesce("class_name", F.lit("null"))
    line = F.concat(name, F.lit("==="), list_text("teachers"), F.lit("===="), list_text("scores"))
    result = write_table(grouped.withColumn("line", line), f"{out}/table")
    write_lines(result, "line", f"{out}/text")
    return result


SCORE_OUTLIERS_SQL = """
WITH v AS (SELECT * FROM scores WHERE student_id IS NOT NULL AND class_name IS NOT NULL
           AND score BETWEEN 0 AND 100),
     m AS (SELECT class_name, exam, avg(score) AS mu, stddev_pop(score) AS sd FROM v GROUP BY 1, 2)
SELECT v.student_id, v.class_name, v.exam, v.score, v.recorded_at, (v.score - m.mu) / m.sd AS z
FROM v JOIN m USING (class_name, exam) WHERE m.sd > 0 AND abs(v.score - m.mu) > 3 * m.sd
"""


def score_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid scores more than three population standard deviations from their
    (class, exam) mean. The per-group statistics are a small aggregate joined back."""
    rows = _scores(spark, data_dir).where(
        F.col("student_id").isNotNull() & F.col("class_name").isNotNull() & valid_score()
    )
    stats = rows.groupBy("class_name", "exam").agg(F.avg("score").alias("__mu"), F.stddev_pop("score").alias("__sd"))
    joined = rows.join(stats, ["class_name", "exam"])
    flagged = joined.where((F.col("__sd") > 0) & (F.abs(F.col("score") - F.col("__mu")) > 3 * F.col("__sd")))
    return flagged.select(
        "student_id", "class_name", "exam", "score", "recorded_at",
        ((F.col("score") - F.col("__mu")) / F.col("__sd")).alias("z"),
    )


def student_score_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each student's score records as one list ordered by grading then arrival time."""
    rows = _scores(spark, data_dir).where(F.col("student_id").isNotNull())
    grouped = rows.groupBy("student_id").agg(
        F.sort_array(
            F.collect_list(F.struct("recorded_at", "ingested_at", "exam", "class_name", "score"))
        ).alias("__h")
    )
    history = F.transform(
        "__h", lambda r: F.struct(r["recorded_at"].alias("recorded_at"), r["exam"].alias("exam"),
                                  r["class_name"].alias("class_name"), r["score"].alias("score"))
    )
    return grouped.select("student_id", history.alias("history"), F.size("__h").cast("long").alias("n"))


STUDENT_SCORE_HISTORY_SQL = """
SELECT student_id,
       list({'recorded_at': recorded_at, 'exam': exam, 'class_name': class_name, 'score': score}
            ORDER BY recorded_at, ingested_at, exam, class_name NULLS FIRST, score NULLS FIRST) AS history,
       count(*) AS n
FROM scores WHERE student_id IS NOT NULL GROUP BY student_id
"""


# ---------------------------------------------------------------------------------------
# Cleaning: dedupe, upsert, validation
# ---------------------------------------------------------------------------------------

DEDUPE_SCORES_SQL = "SELECT DISTINCT * FROM scores"


def dedupe_scores(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One copy of each exactly repeated feed row (nulls equal), written as a table."""
    out = _out(spark, out_dir, "dedupe_scores")
    distinct = _scores(spark, data_dir).select(*FEED_COLUMNS).dropDuplicates()
    return write_table(distinct, f"{out}/table")


LATEST_SCORE_PER_EXAM_SQL = """
SELECT student_id, class_name, exam, recorded_at, score, ingested_at FROM scores
QUALIFY row_number() OVER (PARTITION BY student_id, class_name, exam, recorded_at
                           ORDER BY ingested_at DESC, score DESC NULLS LAST) = 1
"""


def latest_score_per_exam(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Upsert the feed into a keyed table holding, per (student, class, exam, grading
    time), the last-arrived score (larger score on an arrival tie, null smallest)."""
    from pairloom.operators.upsert import LatestTable

    out = _out(spark, out_dir, "latest_score_per_exam")
    table = LatestTable.create(spark, f"{out}/table", key=["student_id", "class_name", "exam", "recorded_at"],
                               order=["ingested_at", "score"], schema=_scores(spark, data_dir).select(*FEED_COLUMNS).schema)
    table.merge(_scores(spark, data_dir).select(*FEED_COLUMNS), batch_id=0)
    return table.read().select("student_id", "class_name", "exam", "recorded_at", "score", "ingested_at")


SCORE_VALIDATION_QUARANTINE_SQL = """
SELECT s.*, CASE
    WHEN s.student_id IS NULL THEN 'missing_student_id'
    WHEN s.student_id NOT IN (SELECT student_id FROM students) THEN 'unknown_student'
    WHEN s.class_name IS NULL OR s.class_name NOT IN (SELECT class_name FROM classes) THEN 'unknown_class'
    WHEN s.score IS NULL THEN 'missing_score'
    WHEN s.score < 0 OR s.score > 100 THEN 'score_out_of_range'
  END AS reason
FROM scores s
"""


def score_validation_quarantine(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Check every feed row against roster, classes and score range; write passing rows
    to a clean table and failing rows, with the first failed check, to a quarantine."""
    from pairloom.operators.validate import route, validate_scores

    out = _out(spark, out_dir, "score_validation_quarantine")
    checked = validate_scores(_scores(spark, data_dir).select(*FEED_COLUMNS), _students(spark, data_dir), _classes(spark, data_dir))
    return route(checked, out).select(*FEED_COLUMNS, "reason")


# ---------------------------------------------------------------------------------------
# Side effects and user functions
# ---------------------------------------------------------------------------------------

FOREACH_ACCUMULATE_SQL = "SELECT count(*) AS n, coalesce(sum(score), 0)::BIGINT AS total FROM scores"


def _score_or_zero(row) -> int:
    return row["score"] if row["score"] is not None else 0


def foreach_accumulate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add every feed row into a row counter and a score counter from a per-row action on
    the executors, then report the two counters."""
    ship_package(spark)
    n, total = actions.accumulate(_scores(spark, data_dir).select("score"), _score_or_zero)
    return spark.createDataFrame([(n, total)], "n bigint, total bigint")


UDF_KEY_PAIRS_SQL = "SELECT exam AS key, score AS value FROM scores"


def exam_score_pair(exam: str, score: int | None) -> tuple[str, int | None]:
    """User function: the (key, value) pair of one feed row."""
    return (exam, score)


def udf_key_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive (exam, score) pairs from every feed row with a Python function."""
    ship_package(spark)
    return pair_with(_scores(spark, data_dir), exam_score_pair, ["exam", "score"], "string", "int")


UDAF_CLASS_TOTALS_SQL = """
SELECT class_name, sum(score)::BIGINT AS total FROM scores WHERE score IS NOT NULL GROUP BY class_name
"""


def add_scores(a: int, b: int) -> int:
    """User reducer: 64-bit addition (Python integers do not wrap)."""
    return a + b


def udaf_class_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reduce each class's scores with a Python reducer (partial per partition, final per
    key), matching the native sum."""
    ship_package(spark)
    pairs = _scores(spark, data_dir).select("class_name", F.col("score").cast("long").alias("total"))
    return reduce_with(pairs, "class_name", "total", add_scores)


def write_formatted_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Render each roster row as ``id===name`` (null name as ``null``, no trimming), write
    the lines as text to a new folder and return the lines read back."""
    from pairloom.sources.files import read_lines

    out = _out(spark, out_dir, "write_formatted_lines")
    students = _students(spark, data_dir)
    write_lines(students, render("%s===%s", "student_id", "student_name"), f"{out}/text")
    return read_lines(spark, f"{out}/text")


WRITE_FORMATTED_LINES_SQL = """
SELECT student_id::VARCHAR || '===' || coalesce(student_name, 'null') AS line FROM students
"""


SCORE_RANKING_WITH_NAMES_SQL = """
SELECT c.score, s.student_name,
       coalesce(c.score::VARCHAR, 'null') || '===' || coalesce(s.student_name, 'null') AS line
FROM scores c JOIN students s ON c.student_id = s.student_id
ORDER BY c.score DESC NULLS LAST
"""


def score_ranking_with_names(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Score rows joined to roster names, sorted by score high to low (nulls last) and
    written in that order as ``score===name`` lines."""
    out = _out(spark, out_dir, "score_ranking_with_names")
    joined = _roster_join(spark, data_dir).select("score", "student_name")
    lines = joined.withColumn("line", render("%s===%s", "score", "student_name"))
    ranked = actions.stored(keyed.sort_by_key(lines, "score", ascending=False, tiebreak=["student_name"]))
    write_lines(ranked, "line", f"{out}/text")
    return ranked


# ---------------------------------------------------------------------------------------
# Approximate, sampled, graph
# ---------------------------------------------------------------------------------------


def approx_distinct_students_per_class(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct students per class (0 when no row has an id)."""
    from pairloom.operators.approx import approx_distinct

    return approx_distinct(_scores(spark, data_dir), "class_name", "student_id", rsd)


def approx_class_quartiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate lower quartile, median and upper quartile of each class's stored
    scores; every value is a stored score within 1/accuracy of the exact rank."""
    from pairloom.operators.approx import approx_quantiles

    q = approx_quantiles(_scores(spark, data_dir), "class_name", "score", [0.25, 0.5, 0.75], ["q25", "q50", "q75"], accuracy)
    return q.select("class_name", *[F.col(c).cast("int").alias(c) for c in ("q25", "q50", "q75")])


def sampled_mean_score(spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = 17) -> DataFrame:
    """Estimate each class's mean valid score from a ``fraction`` Bernoulli sample of the
    feed, with the sample size and the standard error of the estimate."""
    from pairloom.operators.approx import sampled_group_mean

    valid = _scores(spark, data_dir).where(valid_score()).select("class_name", "score")
    return sampled_group_mean(valid, "class_name", "score", fraction, seed)


def student_class_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected groups of students linked through the classes they have scores in;
    component = smallest student id of the group."""
    from pairloom.operators.graph import bipartite_components

    links = _scores(spark, data_dir).select("student_id", "class_name")
    return bipartite_components(links, "student_id", "class_name")


# SQL for the final state of the streaming versions of feed jobs.
CLASS_TOTALS_WITH_ROWS_SQL = """
SELECT class_name, count(*) AS n_rows, sum(score)::BIGINT AS total FROM scores GROUP BY class_name
"""

DAILY_WINDOW_COUNTS_SQL = """
SELECT date_trunc('day', recorded_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS window_start, class_name,
       count(*) AS n_rows
FROM scores GROUP BY 1, 2
"""

SCORE_ENRICH_SQL = """
SELECT c.student_id, c.exam, c.score, c.recorded_at, s.student_name, s.class_name AS home_class
FROM scores c JOIN students s ON c.student_id = s.student_id
"""
