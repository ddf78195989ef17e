"""Corrections and funnels as streams cut into batches, against loops over all rows; phrases and keywords on made-up lines."""

import datetime as dt
import math
import os
import random

import pytest

from pairloom.operators import phrases
from pairloom.plans import terms, text

EVENTS = "event_id long, user_id long, ts timestamp_ntz, event_type string"
SCORES = "student_id long, class_name string, exam string, score int, recorded_at timestamp, ingested_at timestamp"
START = dt.datetime(2026, 3, 1)


def attempts_of(events):
    """All attempts of one user, from events sorted by time with purchases before clicks before views."""
    found = []
    for at, step in events:
        opened = found[-1] if found and found[-1][2] is None and at < found[-1][0] + dt.timedelta(hours=72) else None
        if step == "view" and opened is None:
            found.append([at, None, None])
        elif step == "click" and opened and opened[1] is None:
            opened[1] = at
        elif step == "purchase" and opened and opened[1] is not None:
            opened[2] = at
    return found


def lines_table(spark, folder, rows):
    spark.createDataFrame(rows, "file_name string, line_no int, line string").write.parquet(f"{folder}/text_lines.parquet")


def test_keywords_of_equal_weight_are_ordered_by_word(spark, scratch_dir):
    # of 100 files, "zz" stands once in one of them and "aa" twice in ten: ln 100 equals 2 ln 10, but not as computed
    rows = [("f0", 1, "zz aa aa")] + [(f"f{i}", 1, "aa") for i in range(1, 10)] + [(f"f{i}", 1, "") for i in range(10, 100)]
    lines_table(spark, scratch_dir, rows)
    found = [r["word"] for r in text.file_keywords(spark, scratch_dir).where("file_name = 'f0'").orderBy("rank").collect()]
    assert found == ["aa", "zz"]


def test_keywords_of_a_longer_text_are_sorted_in_more_parts(spark, scratch_dir, monkeypatch):
    lines_table(spark, scratch_dir, [(f"f{i}", 1, f"all w{i} w{i} x{i % 3}") for i in range(20)])
    whole = text.file_keywords(spark, scratch_dir)
    monkeypatch.setattr(text, "CHARACTERS_PER_TASK", 50)
    parted = text.file_keywords(spark, scratch_dir)
    assert len(whole.inputFiles()) == 1 < len(parted.inputFiles())
    assert sorted(map(tuple, whole.collect())) == sorted(map(tuple, parted.collect()))


def test_keywords_split_the_text_into_words_once(spark, scratch_dir, monkeypatch):
    # made up: lines without a file or text, and a line that comes twice
    lines_table(spark, scratch_dir, [("f", 1, "a b b c"), ("f", 1, "a b b c"), ("g", 1, "a"), ("g", 2, None), (None, 1, "b d"), ("h", 1, " ")])
    plans, write_table = [], text.write_table
    monkeypatch.setattr(text, "write_table", lambda df, path: plans.append(df._jdf.queryExecution().executedPlan().toString()) or write_table(df, path))
    found = text.file_keywords(spark, scratch_dir)
    assert sum(plan.count("Generate explode") for plan in plans) == 1
    got = [(r["file_name"], r["rank"], r["word"], round(r["weight"], 9)) for r in found.orderBy("file_name", "rank").collect()]
    of_three, of_two = math.log(3), math.log(3 / 2)  # lines without a file count as one more that holds their words
    want = [("f", 1, "c", of_three / 4), ("f", 2, "b", of_two / 2), ("f", 3, "a", of_two / 4), ("g", 1, "a", of_two)]
    assert got == [(*r[:3], round(r[3], 9)) for r in want]


def test_phrases_stay_within_a_line_and_may_overlap(spark, scratch_dir):
    # made up: lines that share a name and number, doubled spaces, and a phrase over a line's end
    rows = [("f", 1, " a  b a b a"), ("f", 1, " a  b a b a"), ("f", 2, "x a"), ("f", 2, "b y"), ("f", 3, "b a"), ("f", 2500, "a b.")]
    phrases.write_index(spark.createDataFrame(rows, "file_name string, line_no int, line string"), f"{scratch_dir}/index")
    found = phrases.find(spark, f"{scratch_dir}/index", ["a b a", "a b", "nowhere", " "]).collect()
    assert sorted((r["phrase"], r["line_no"], r["word_no"]) for r in found) == [("a b", 1, 1), ("a b", 1, 3), ("a b a", 1, 1), ("a b a", 1, 3)]


def test_report_cards_set_aside_every_other_row(spark, scratch_dir):
    day = dt.timedelta(days=1)
    rows = [(1, "a", "final", 50, START, START), (1, " A ", "final", 70, START, START + day), (1, "a", "final", 101, START, START + 2 * day)]
    rows += [(None, "a", "final", 50, START, START), (9, "a", "final", 50, START, START), (1, "b", "final", 50, START, START), (1, None, "final", 50, START, START)]
    spark.createDataFrame(rows, SCORES).write.parquet(f"{scratch_dir}/scores.parquet")
    spark.createDataFrame([(1, "Ann")], "student_id long, student_name string").write.parquet(f"{scratch_dir}/students.parquet")
    spark.createDataFrame([("a", "art")], "class_name string, subject string").write.parquet(f"{scratch_dir}/classes.parquet")
    cards = terms.term_report_cards(spark, scratch_dir, f"{scratch_dir}/out").collect()
    assert [tuple(r) for r in cards] == [(1, "a", "Ann", "art", 1, 70.0)]
    kept = {r["outcome"]: r["count"] for r in spark.read.parquet(f"{scratch_dir}/out/feed").groupBy("outcome").count().collect()}
    assert kept == {"clean": 2, "quarantine": 5}
