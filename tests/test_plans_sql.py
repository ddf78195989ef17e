"""Every job that has SQL beside it, compared with DuckDB on the small odd-rows
copy of the tables (nulls, repeats, repeated keys) and on sf0.001; plus plan shapes."""

import glob
import os
import unicodedata
from collections import Counter

import duckdb
import pytest
import regex
from pyspark.sql import functions as F

from pairloom.operators import graph, keyed, spelling
from pairloom.plans import activity, numbers, school, terms, text
from tests.sqlcheck import assert_matches_sql, multiset

MODULES = {module.__name__.rsplit(".", 1)[-1]: module for module in (school, terms, text, numbers, activity)}
PAIRS = []
for module in MODULES.values():
    for attr in dir(module):
        if attr.endswith("_SQL") and hasattr(module, attr[:-4].lower()):
            PAIRS.append((module.__name__.rsplit(".", 1)[-1], attr[:-4].lower(), getattr(module, attr)))


def test_pairs_found():
    assert len(PAIRS) >= 55


# Takes in every day of arrival on its own, so it is tested below on a feed of a few days.
PAIRS = [pair for pair in PAIRS if pair[1] != "restated_daily_results"]


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize("module,name,sql", PAIRS, ids=[f"{m}.{n}" for m, n, _ in PAIRS])
def test_job_matches_sql(spark, data_root, folder, module, name, sql):
    path = os.path.join(data_root, folder)
    job = getattr(MODULES[module], name)
    assert_matches_sql(job(spark, path), sql, path)


def _normalized(line):
    out = []
    for tok in regex.split(r"[\p{White_Space}]+", line):
        tok = tok.lower()
        keep = [unicodedata.category(c)[0] in "LN" for c in tok]
        if any(keep):
            first = keep.index(True)
            last = len(keep) - 1 - keep[::-1].index(True)
            out.append(tok[first:last + 1])
    return out


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_normalized_word_count_matches_python(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    lines = [r.line for r in spark.read.parquet(os.path.join(path, "text_lines.parquet")).collect()]
    want = Counter(w for line in lines for w in _normalized(line))
    got = {r.word: r.n for r in text.normalized_word_count(spark, path).collect()}
    assert got == dict(want)
    assert all(w and not regex.search(r"\p{White_Space}", w) for w in got)


def test_made_up_lines_normalize(spark):
    # Made-up lines mixing tabs, no-break and ideographic spaces, case and punctuation.
    df = spark.createDataFrame([("Hello,\tWORLD hello!　(world)  ...",)], "line string")
    from pairloom.functions.text import normalized_tokens

    assert df.select(normalized_tokens("line").alias("t")).first().t == ["hello", "world", "hello", "world"]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_native_jobs_have_no_python_or_cartesian_steps(spark, data_root):
    path = os.path.join(data_root, "sf0.001")
    for job in (text.word_count, text.bigram_count, school.class_score_totals, school.student_total_scores,
                school.top_students_per_class, school.score_outliers, numbers.double_numbers):
        plan = _plan(job(spark, path))
        for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert bad not in plan, (job.__name__, bad)


def test_scans_prune_columns_and_push_filters(spark, data_root):
    path = os.path.join(data_root, "sf0.001")
    plan = _plan(text.word_count(spark, path))
    assert "ReadSchema: struct<line:string>" in plan
    plan = _plan(school.class_score_histogram(spark, path))
    assert "IsNotNull(class_name)" in plan and "GreaterThanOrEqual(score,0)" in plan
    assert "ReadSchema: struct<class_name:string,score:int>" in plan


def test_group_lists_shuffle_counts_not_rows(spark, data_root):
    path = os.path.join(data_root, "sf0.001")
    plan = _plan(school.class_score_sorted_lists(spark, path))
    assert "partial_count" in plan and plan.count("Exchange hashpartitioning") == 2


def test_ranking_sort_splits_ties_with_a_second_key(spark, data_root):
    pairs = spark.read.parquet(os.path.join(data_root, "sf0.01", "scores.parquet")).select("score", "student_id")
    plan = _plan(keyed.sort_by_key(pairs, "score", ascending=False, tiebreak=["student_id"]))
    sort = next(line for line in plan.splitlines() if "Sort [score" in line)
    assert "student_id" in sort and "ASC NULLS FIRST" in sort
    for line in plan.splitlines():
        if "rangepartitioning(" in line:
            assert "student_id" in line


@pytest.mark.parametrize("job, mark, descending", [("score_ranking_desc", "==", True), ("score_ranking_asc", "===", False), ("score_ranking_with_names", "===", True)])
def test_ranking_rows_and_text_follow_one_sort(spark, data_root, scratch_dir, job, mark, descending):
    ranked = getattr(school, job)(spark, os.path.join(data_root, "sf0.001"), scratch_dir)
    assert "Sort" not in _plan(ranked)
    rows = [tuple("null" if x is None else str(x) for x in r[:2]) for r in ranked.collect()]
    lines = [r.value for part in sorted(glob.glob(f"{scratch_dir}/text/part-*")) for r in spark.read.text(part).collect()]
    assert lines == [mark.join(r) for r in rows]
    scores = [-1000 if score == "null" else int(score) for score, _ in rows]
    assert scores == sorted(scores, reverse=descending)


def test_graph_steps_exchange_no_stored_links(spark):
    session = graph.stepping_session(spark, 3)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    links = session.range(100).selectExpr("id % 10 as src", "id as dst")
    edges = graph.placed(links, 3, "src")
    vector = session.range(10).selectExpr("id as src", "1.0 as v")
    plan = _plan(edges.join(vector, "src"))
    assert plan.count("Exchange hashpartitioning") == 1 and plan.count("Sort [") == 1


def test_word_counts_with_other_line_ends_come_back(spark, scratch_dir):
    lines = ["a\u2028b c", "x\x85y", "p\rq c", "=="]  # made up: characters that some readers end lines at
    spark.createDataFrame([("f", i, x) for i, x in enumerate(lines)], "file_name string, line_no int, line string").write.parquet(f"{scratch_dir}/text_lines.parquet")
    got = {r.word: r.n for r in text.word_count_roundtrip(spark, scratch_dir).collect()}
    assert got == Counter(w for x in lines for w in x.split(" "))


def test_cached_word_counts_agree_with_plain_ones(spark, data_root):
    path = os.path.join(data_root, "odd")
    got = text.cached_word_count_reuse(spark, path).collect()
    assert {r.name: r.n for r in got if r.kind == "word"} == {r.word: r.n for r in text.word_count(spark, path).collect()}
    assert sum(r.n for r in got if r.kind == "file") == sum(r.n for r in got if r.kind == "word")


@pytest.mark.parametrize("at_once", [1, 3, 20])
def test_restated_results_match_sql_over_a_few_loads(spark, scratch_dir, monkeypatch, at_once):
    monkeypatch.setattr(terms, "LOADS_PER_COMPACTION", at_once)
    # Made-up scores: late ones, corrections, a tie on arrival, repeats and nulls.
    rows = [
        (1, "a", "lab", "2026-09-01 10:00", "2026-09-01 23:59:59", 50),
        (1, "a", "lab", "2026-09-01 10:00", "2026-09-02 00:00:00", 70),
        (1, "a", "lab", "2026-09-01 10:00", "2026-09-02 00:00:00", 60),
        (None, "a", "lab", "2026-09-01 10:00", "2026-09-01 12:00", None),
        (None, "a", "lab", "2026-09-01 10:00", "2026-09-04 12:00", 999),
        (2, None, "quiz-01", "2026-09-02 10:00", "2026-09-02 12:00", None),
        (2, None, "quiz-01", "2026-09-02 10:00", "2026-09-02 12:00", None),
        (3, "b", "final", "2026-09-01 11:00", "2026-09-04 13:00", -1),
        (3, "b", "final", "2026-09-03 11:00", "2026-09-21 13:00", 10),
        (2, None, "quiz-01", "2026-09-02 10:00", "2026-09-21 12:00", 30),
    ]
    table = spark.createDataFrame(rows, "student_id long, class_name string, exam string, recorded_at string, ingested_at string, score int")
    table = table.withColumn("recorded_at", F.to_timestamp("recorded_at")).withColumn("ingested_at", F.to_timestamp("ingested_at"))
    table.write.parquet(f"{scratch_dir}/scores")
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW scores AS SELECT * FROM read_parquet('{scratch_dir}/scores/*.parquet')")
    spark.read.parquet(f"{scratch_dir}/scores").write.parquet(f"{scratch_dir}/tables/scores.parquet")
    got = terms.restated_daily_results(spark, f"{scratch_dir}/tables")
    want = con.execute(terms.RESTATED_DAILY_RESULTS_SQL).fetchall()
    assert len(want) == 6 and multiset(got.collect()) == multiset(want)


def test_results_are_not_read_again_for_every_load(spark, scratch_dir):
    # Made-up scores: each day one of that day and a late one of the first day.
    rows = [(i, "a", "lab", day, f"2026-09-{i:02d} 12:00", i) for i in range(1, 9) for day in {"2026-09-01 10:00", f"2026-09-{i:02d} 10:00"}]
    table = spark.createDataFrame(rows, "student_id long, class_name string, exam string, recorded_at string, ingested_at string, score int")
    table = table.withColumn("recorded_at", F.to_timestamp("recorded_at")).withColumn("ingested_at", F.to_timestamp("ingested_at"))
    table.write.parquet(f"{scratch_dir}/scores.parquet")
    before = _jobs_so_far(spark)
    editions = terms.restated_daily_results(spark, scratch_dir)
    assert _jobs_so_far(spark) - before < 4 * 8
    assert [tuple(r) for r in editions.where("exam_day = '2026-09-01'").orderBy("load_day").select("n_results", "mean_score").collect()] == [
        (i, (i + 1) / 2) for i in range(1, 9)]


def _jobs_so_far(spark):
    context = spark.sparkContext
    context.setJobGroup("counted", "a job whose number tells how many came before")
    context.parallelize([0], 1).count()
    context.setLocalProperty("spark.jobGroup.id", None)
    return max(context.statusTracker().getJobIdsForGroup("counted"))


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_suggestions_match_pairs_of_words(spark, data_root, folder):
    lines = [r.line for r in spark.read.parquet(os.path.join(data_root, folder, "text_lines.parquet")).collect()]
    counts = Counter(w for line in lines for w in _normalized(line))
    assert _suggested(text.spelling_suggestions(spark, os.path.join(data_root, folder))) == _one_edit_away(counts)


def test_suggestions_for_made_up_words(spark):
    # Made-up words: each kind of edit, runs of a letter, ties, one-letter words and an emoji.
    counts = dict(abcd=1, abdc=5, abc=3, abbc=4, abxd=5, a=2, b=7, aa=1, é=1, e=9, ba=2, ab=2, word=8, wrod=1, wdro=1, words=8)
    counts["wo😀rd"] = 2
    words = spark.createDataFrame(list(counts.items()), "word string, n long")
    assert _suggested(spelling.suggestions(words)) == _one_edit_away(counts)


def _suggested(df):
    return {(r.word, r.n, r.suggestion, r.suggestion_n) for r in df.collect()}


def _one_edit_away(counts):
    """Try every edit of every word with every letter there is."""
    letters, found = sorted({c for w in counts for c in w}), set()
    for word, n in counts.items():
        cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
        near = {a + b[1:] for a, b in cuts if b} | {a + b[1] + b[0] + b[2:] for a, b in cuts if len(b) > 1}
        near |= {a + c + b for a, b in cuts for c in letters} | {a + c + b[1:] for a, b in cuts if b for c in letters}
        more = [(-counts[w], w) for w in near if counts.get(w, 0) > n]
        if more:
            found.add((word, n, min(more)[1], -min(more)[0]))
    return found
