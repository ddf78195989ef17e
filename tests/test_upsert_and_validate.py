"""Keyed upsert table and row validation."""

import datetime as dt
import random
from collections import Counter
from pairloom.operators.validate import validate_scores

SCHEMA = "student_id bigint, class_name string, exam string, recorded_at timestamp, score int, ingested_at timestamp"
KEY = ["student_id", "class_name", "exam", "recorded_at"]


def _feed():
    rng = random.Random(5)
    base = dt.datetime(2026, 9, 1)
    rows = []
    for i in range(400):
        sid = rng.choice([1, 2, 3, None])
        cls = rng.choice(["a", "b", None])
        rec = base + dt.timedelta(days=rng.randint(0, 3))
        score = rng.choice([None, 10, 50, 90])
        ing = rec + dt.timedelta(hours=rng.randint(0, 3))
        rows.append((sid, cls, "quiz-01", rec, score, ing))
    rows += rows[:40]
    return rows


def _expected(rows):
    best = {}
    for r in rows:
        k = r[:4]
        rank = (r[5], r[4] is not None, r[4] if r[4] is not None else 0)
        if k not in best or rank > best[k][0]:
            best[k] = (rank, r)
    return Counter(v[1] for v in best.values())


def test_validation_reasons_follow_check_order(spark):
    students = spark.createDataFrame([(1,), (2,)], "student_id bigint")
    classes = spark.createDataFrame([("a",)], "class_name string")
    scores = spark.createDataFrame(
        [(None, "a", 50), (9, "a", 50), (1, "A ", 50), (1, None, 50), (1, "a", None), (1, "a", -1), (1, "a", 101),
         (2, "a", 0), (2, "a", 100), (2, "a", 100)],
        "student_id bigint, class_name string, score int",
    )
    got = [r.reason for r in validate_scores(scores, students, classes).collect()]
    assert Counter(got) == Counter(["missing_student_id", "unknown_student", "unknown_class", "unknown_class",
                                    "missing_score", "score_out_of_range", "score_out_of_range", None, None, None])
