"""Reports of a school term: report cards, version histories, exam clashes and subtotals.

Each job takes the folder holding the tables and returns a DataFrame. Where a result can be
stated in SQL, it stands next to the job as a ``*_SQL`` constant, and the tests compare the two.
"""

from __future__ import annotations

import datetime as dt
from itertools import batched

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pairloom.operators import timeline, validate
from pairloom.operators.upsert import BucketedLatestTable
from pairloom.plans.school import utc_day, valid_score
from pairloom.sources.files import read_table, write_table
from pairloom.workspace import run_dir

RESULT_KEY = ["student_id", "class_name", "exam", "recorded_at"]

TERM_REPORT_CARDS_SQL = """
WITH known AS (
  SELECT s.student_id, coalesce(c.class_name, t.class_name) AS class_name, exam, recorded_at, ingested_at, score
  FROM scores s LEFT JOIN classes c ON s.class_name = c.class_name LEFT JOIN classes t ON lower(trim(s.class_name, ' ')) = t.class_name),
results AS (
  SELECT student_id, class_name, arg_max(score, (ingested_at, score)) AS score
  FROM known WHERE class_name IS NOT NULL AND score BETWEEN 0 AND 100 AND student_id IN (SELECT student_id FROM students)
  GROUP BY student_id, class_name, exam, recorded_at)
SELECT r.student_id, r.class_name, any_value(s.student_name) AS student_name, any_value(c.subject) AS subject,
       count(*) AS n_results, avg(score) AS mean_score
FROM results r JOIN students s ON r.student_id = s.student_id JOIN classes c ON r.class_name = c.class_name
GROUP BY r.student_id, r.class_name
"""


def with_known_class(scores: DataFrame, classes: DataFrame) -> DataFrame:
    """Replace ``class_name`` by the known class that it means: exactly, or trimmed and in lower case.

    Names that mean none stay as they are. Only the different names are looked up.
    """
    known = classes.select(F.col("class_name").alias("known")).distinct()
    names = scores.select("class_name").distinct().where("class_name is not null").withColumn("plain", F.lower(F.trim("class_name")))
    exact = names.join(known, F.col("class_name") == F.col("known"), "left_semi").withColumn("plain", F.col("class_name"))
    meant = names.join(exact, "class_name", "left_anti").unionByName(exact).join(known, F.col("plain") == F.col("known"))
    found = scores.join(meant.select("class_name", "known"), "class_name", "left")
    return found.withColumn("class_name", F.coalesce("known", "class_name")).select(*scores.columns)


def term_report_cards(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each student's number of results and mean score in each class, with names.

    Rows without a known class, a student of the roster or a score from 0 to 100 are set aside,
    with the reason, in ``{out_dir}/feed/outcome=quarantine``; the others stand in ``outcome=clean``. Of rows that
    state one result (student, class, exam and grading time) the last to arrive counts, and of
    those that arrived together the highest score.
    """
    out = out_dir or run_dir(spark, "term_report_cards")
    students, classes = read_table(spark, data_dir, "students"), read_table(spark, data_dir, "classes")
    feed = with_known_class(read_table(spark, data_dir, "scores"), classes)
    checked = validate.route(validate.validate_scores(feed, students, classes), f"{out}/feed").where("outcome = 'clean'")
    last = F.max(F.struct("ingested_at", "score")).alias("last")
    results = checked.groupBy(*RESULT_KEY).agg(last).groupBy("student_id", "class_name")
    cards = results.agg(F.count("*").alias("n_results"), F.avg("last.score").alias("mean_score"))
    named = cards.join(students.select("student_id", "student_name"), "student_id").join(classes.select("class_name", "subject"), "class_name")
    return named.select("student_id", "class_name", "student_name", "subject", "n_results", "mean_score")


SCORE_VERSION_HISTORY_SQL = """
WITH arrived AS (SELECT student_id, class_name, exam, recorded_at, ingested_at, max(score) AS score FROM scores GROUP BY ALL),
marked AS (
  SELECT *, row_number() OVER w = 1 OR score IS DISTINCT FROM lag(score) OVER w AS changed
  FROM arrived WINDOW w AS (PARTITION BY student_id, class_name, exam, recorded_at ORDER BY ingested_at))
SELECT student_id, class_name, exam, recorded_at, ingested_at AS valid_from,
       lead(ingested_at) OVER (PARTITION BY student_id, class_name, exam, recorded_at ORDER BY ingested_at) AS valid_to, score
FROM marked WHERE changed
"""


def score_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each exam score with the span of arrival times in which it was on record.

    The scores known at a moment are the rows with ``valid_from <= moment`` and ``valid_to`` later or null.
    """
    return timeline.versions(read_table(spark, data_dir, "scores"), RESULT_KEY, "ingested_at", "score")


EXAM_CLASH_PAIRS_SQL = """
WITH sat AS (SELECT DISTINCT student_id, class_name FROM scores
             WHERE student_id IS NOT NULL AND class_name IN (SELECT class_name FROM classes))
SELECT a.class_name AS class_a, b.class_name AS class_b, count(*) AS n_students
FROM sat a JOIN sat b ON a.student_id = b.student_id AND a.class_name < b.class_name GROUP BY ALL
"""


def exam_clash_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every two classes, the number of students who sit exams in both.

    Students are first counted by their whole set of classes, and each different set is expanded
    into its pairs once. The feed isn't joined with itself.
    """
    classes = read_table(spark, data_dir, "classes").select("class_name")
    sat = read_table(spark, data_dir, "scores").where("student_id is not null").select("student_id", "class_name").join(classes, "class_name", "left_semi")
    sets = sat.groupBy("student_id").agg(F.sort_array(F.collect_set("class_name")).alias("all")).groupBy("all").agg(F.count("*").alias("n"))
    later = lambda i: F.slice("all", i + 2, F.size("all"))
    pairs = F.flatten(F.transform("all", lambda a, i: F.transform(later(i), lambda b: F.struct(a.alias("class_a"), b.alias("class_b")))))
    return sets.select(F.explode(pairs).alias("pair"), "n").groupBy("pair.class_a", "pair.class_b").agg(F.sum("n").alias("n_students"))


FINAL_WITH_LATEST_QUIZ_SQL = """
WITH finals AS (SELECT *, row_number() OVER () AS i FROM scores WHERE exam = 'final'),
matched AS (
  SELECT i, arg_max({'exam': q.exam, 'at': q.recorded_at, 'score': q.score}, (q.recorded_at, q.ingested_at, coalesce(q.score, -2147483648), q.exam)) AS q
  FROM finals f JOIN scores q ON q.exam LIKE 'quiz-%' AND q.student_id = f.student_id AND q.class_name = f.class_name AND q.recorded_at < f.recorded_at
  GROUP BY i)
SELECT student_id, class_name, recorded_at, score AS final_score, q.exam AS quiz, q."at" AS quiz_recorded_at, q.score AS quiz_score
FROM finals LEFT JOIN matched USING (i)
"""


def final_with_latest_quiz(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each final exam score beside the student's last quiz in the same class before it.

    Of quizzes graded at the same time the last to arrive counts, then the higher score, then the
    later name. Finals without such a quiz have nulls.
    """
    scores = read_table(spark, data_dir, "scores")
    finals = scores.where("exam = 'final'").select("student_id", "class_name", "recorded_at", F.col("score").alias("final_score"))
    quizzes = scores.where(F.col("exam").startswith("quiz-")).select("student_id", "class_name", "recorded_at", "ingested_at", "score", "exam")
    joined = timeline.latest_before(finals, quizzes, ["student_id", "class_name"], "recorded_at", prefer=["ingested_at", "score", "exam"], out="quiz")
    quiz = {"quiz": "exam", "quiz_recorded_at": "recorded_at", "quiz_score": "score"}
    return joined.select(*finals.columns, *[F.col(f"quiz.{field}").alias(name) for name, field in quiz.items()])


SCORE_CUBE_SQL = """
SELECT grade_level, subject, exam, count(*) AS n, sum(score)::BIGINT AS total, sum(score)::DOUBLE / count(*) AS average
FROM scores s JOIN classes c ON s.class_name = c.class_name WHERE score BETWEEN 0 AND 100
GROUP BY CUBE (grade_level, subject, exam)
"""


def score_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number, total and mean of valid scores for all combinations of grade level, subject and exam.

    Null means all of a column's values. The feed is summed once, by class and exam; all
    subtotals come from that small table.
    """
    classes = read_table(spark, data_dir, "classes").select("class_name", "grade_level", "subject")
    scores = read_table(spark, data_dir, "scores").where(valid_score())
    summed = scores.groupBy("class_name", "exam").agg(F.count("*").alias("n"), F.sum(F.col("score").cast("long")).alias("total"))
    cube = summed.join(classes, "class_name").cube("grade_level", "subject", "exam").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    return cube.where("n > 0").withColumn("average", F.col("total").cast("double") / F.col("n"))


#: Each score with every different one for the same result that arrived within a week after it.
SCORE_CORRECTIONS_SQL = """
SELECT DISTINCT o.student_id, o.class_name, o.exam, o.recorded_at, o.score AS old_score, o.ingested_at AS old_ingested_at,
       n.score AS new_score, n.ingested_at AS new_ingested_at
FROM scores o JOIN scores n
  ON o.student_id IS NOT DISTINCT FROM n.student_id AND o.class_name IS NOT DISTINCT FROM n.class_name
 AND o.exam = n.exam AND o.recorded_at = n.recorded_at AND o.score IS DISTINCT FROM n.score
 AND n.ingested_at > o.ingested_at AND n.ingested_at <= o.ingested_at + INTERVAL 168 HOURS
"""


RESTATED_DAILY_RESULTS_SQL = """
WITH feed AS (
  SELECT *, CAST(ingested_at AT TIME ZONE 'UTC' AS DATE) AS load_day, CAST(recorded_at AT TIME ZONE 'UTC' AS DATE) AS exam_day FROM scores),
known AS (
  SELECT e.load_day, e.exam_day, arg_max({'score': f.score}, (f.ingested_at, coalesce(f.score, -2147483648))) AS last
  FROM (SELECT DISTINCT load_day, exam_day FROM feed) e JOIN feed f ON f.exam_day = e.exam_day AND f.load_day <= e.load_day
  GROUP BY e.load_day, e.exam_day, student_id, class_name, exam, recorded_at)
SELECT load_day, exam_day, count(*) AS n_results, avg(last.score) AS mean_score FROM known GROUP BY ALL
"""

#: Loads restated with one read of the current results, whose table is then folded into one folder again.
LOADS_PER_COMPACTION = 20
#: Rows of the whole feed for each bucket of the table of current results.
ROWS_PER_BUCKET = 2_000_000
EDITIONS_SCHEMA = "load_day date, exam_day date, n_results long, mean_score double"
FIRST_DAY = dt.date(1970, 1, 1)


def restate_days(arrivals: DataFrame, loads: dict[dt.date, set[dt.date]], results: BucketedLatestTable, folder: str) -> None:
    """Take in the scores of each load day, one after another, and restate every exam day that they touch.

    ``loads`` gives the exam days that each load day touches, in the order of load days. ``results``
    holds the current score of each result, by exam day, and ``{folder}/editions/load_day=...``
    what was known after each load. No edition is changed later.

    A late score restates a whole exam day. To catch up on several loads, the results are read once
    after the last of them: each edition is the one before it and what its own load changed.
    """
    numbers = [(day - FIRST_DAY).days for day in loads]
    for number, day in zip(numbers, loads):
        results.merge(arrivals.where(F.col("load_day") == day), number)
    touched = set().union(*loads.values())
    versions, so_far = Window.partitionBy(*results.key).orderBy("batch"), Window.partitionBy("exam_day").orderBy("batch")
    stated = {"n_results": F.lit(1), "n_scores": F.col("score").isNotNull().cast("int"), "total": F.coalesce(F.col("score").cast("long"), F.lit(0))}
    changes = {name: value - F.coalesce(F.lag(value).over(versions), F.lit(0)) for name, value in stated.items()}
    by_load = results.versions().where(F.col("exam_day").isin(touched)).withColumns(changes).groupBy("exam_day", "batch")
    known = by_load.agg(*[F.sum(name).alias(name) for name in stated]).withColumns({name: F.sum(name).over(so_far) for name in stated})
    editions = known.where(F.col("batch").isin(numbers)).select(
        F.date_add(F.lit(FIRST_DAY), F.col("batch")).alias("load_day"), "exam_day", "n_results", F.try_divide("total", "n_scores").alias("mean_score"))
    editions.write.mode("append").partitionBy("load_day").parquet(f"{folder}/editions")


def restated_daily_results(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every edition of the daily exam results, as published after each day's arrivals.

    The feed is taken in one day of arrival after another (see :func:`restate_days`). An edition
    gives the number of all results of its exam day known by then and the mean of their scores.
    """
    out = out_dir or run_dir(spark, "restated_daily_results")
    feed = read_table(spark, data_dir, "scores").select(utc_day("recorded_at").alias("exam_day"), *RESULT_KEY, "ingested_at", "score")
    feed = write_table(feed.withColumn("load_day", utc_day("ingested_at")), f"{out}/arrivals", partition_by=["load_day"])
    counted = feed.groupBy("load_day", "exam_day").count().sort("load_day").collect()  # at most one row for each two days
    buckets = 1 + sum(n for _, _, n in counted) // ROWS_PER_BUCKET
    key, order = ["exam_day", *RESULT_KEY], ["ingested_at", "score"]
    results = BucketedLatestTable(spark, f"{out}/results", key, order, feed.drop("load_day").schema, buckets)
    touched: dict[dt.date, set[dt.date]] = {}
    for load_day, exam_day, _ in counted:
        touched.setdefault(load_day, set()).add(exam_day)
    for days in batched(touched, LOADS_PER_COMPACTION):
        results.compact()
        restate_days(feed, {day: touched[day] for day in days}, results, out)
    results.forget()
    return spark.read.schema(EDITIONS_SCHEMA).parquet(f"{out}/editions").select("load_day", "exam_day", "n_results", "mean_score")
