"""Jobs without a single exact answer checked against brute force or held-out data."""

import math
import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from pairloom.operators.approx import approx_quantiles, heavy_hitters
from pairloom.operators.effects import adjusted_means
from pairloom.operators.graph import bipartite_components, textrank
from pairloom.plans import school, text
from pairloom.workspace import run_dir


@pytest.fixture(scope="module")
def sf(data_root):
    return os.path.join(data_root, "sf0.01")


def _words(spark, sf):
    return [r.word for r in text.lines_to_words(spark, sf).collect()]


def test_heavy_words_bounds(spark, sf):
    words = _words(spark, sf)
    exact, total = Counter(words), len(words)
    got = {r.word: r.n_est for r in text.approx_heavy_words(spark, sf).collect()}
    for w, c in exact.items():
        if c >= 0.01 * total:
            assert w in got
        if c < 0.005 * total:
            assert w not in got
    for w, n in got.items():
        assert abs(n - exact[w]) <= 0.001 * total


def test_heavy_hitters_with_skewed_small_input(spark):
    items = ["hot"] * 400 + ["warm"] * 40 + [f"cold{i}" for i in range(560)]
    df = spark.createDataFrame([(x,) for x in items], "word string").repartition(4)
    got = {r.word: r.n_est for r in heavy_hitters(df, "word", 0.03, error=0.005).collect()}
    assert set(got) == {"hot", "warm"} and abs(got["hot"] - 400) <= 5 and abs(got["warm"] - 40) <= 5


def test_approx_distinct_words_within_five_percent(spark, sf):
    est = text.approx_distinct_words(spark, sf).first().estimate
    exact = len(set(_words(spark, sf)))
    assert abs(est - exact) <= 0.05 * exact


def test_approx_distinct_students_within_five_percent(spark, sf):
    exact = {r.class_name: r.n_students for r in school.distinct_students_per_class(spark, sf).collect()}
    for r in school.approx_distinct_students_per_class(spark, sf).collect():
        assert abs(r.estimate - exact[r.class_name]) <= 0.05 * exact[r.class_name]


def test_quartiles_are_stored_values_near_the_exact_rank(spark, sf):
    scores = {}
    for r in spark.read.parquet(os.path.join(sf, "scores.parquet")).where("score is not null").collect():
        scores.setdefault(r.class_name, []).append(r.score)
    got = school.approx_class_quartiles(spark, sf).collect()
    assert len(got) == len(scores)
    for r in got:
        xs = sorted(scores[r.class_name])
        n = len(xs)
        assert r.q25 <= r.q50 <= r.q75
        for p, q in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            target = math.ceil(p * n)
            slack = math.ceil(0.01 * n)
            window = xs[max(target - slack, 1) - 1: min(target + slack, n)]
            assert q in window


def test_quantiles_skip_null_only_keys(spark):
    df = spark.createDataFrame([("a", 1), ("a", 3), ("b", None)], "k string, v int")
    assert [r.k for r in approx_quantiles(df, "k", "v", [0.5], ["m"]).collect()] == ["a"]


def test_sampled_mean_full_sample_is_exact(spark, sf):
    feed = spark.read.parquet(os.path.join(sf, "scores.parquet"))
    exact = {r.class_name: r.average for r in feed.where(school.valid_score())
             .groupBy("class_name").agg(F.avg("score").alias("average")).collect()}
    for r in school.sampled_mean_score(spark, sf, fraction=1.0).collect():
        assert r.mean_estimate == pytest.approx(exact[r.class_name])
    part = school.sampled_mean_score(spark, sf, fraction=0.3).collect()
    within = sum(abs(r.mean_estimate - exact[r.class_name]) <= 4 * r.std_error for r in part if r.std_error)
    assert within >= 0.9 * len(part)


def _union_find(links):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for node, via in links:
        a, b = find(("n", node)), find(("v", via))
        if a != b:
            parent[a] = b
    groups = {}
    for node, _ in links:
        groups.setdefault(find(("n", node)), set()).add(node)
    return {n: (min(g), len(g)) for g in groups.values() for n in g}


def test_components_match_union_find(spark):
    links = [(1, "a"), (2, "a"), (3, "b"), (4, "b"), (4, "c"), (5, "c"), (6, "d"), (7, "e"), (7, "e"), (2, "f"), (8, "f")]
    df = spark.createDataFrame(links + [(None, "a"), (9, None)], "student_id long, class_name string")
    got = {r.student_id: (r.component, r.component_size) for r in bipartite_components(df, "student_id", "class_name").collect()}
    assert got == _union_find(links)


def test_components_on_feed_match_union_find(spark, sf):
    links = [(r.student_id, r.class_name) for r in spark.read.parquet(os.path.join(sf, "scores.parquet"))
             .where("student_id is not null and class_name is not null").select("student_id", "class_name").distinct().collect()]
    got = {r.student_id: (r.component, r.component_size) for r in school.student_class_components(spark, sf).collect()}
    assert got == _union_find(links)


def _dense_pagerank(pairs, d=0.85):
    words = sorted({w for p in pairs for w in p})
    ix = {w: i for i, w in enumerate(words)}
    w = np.zeros((len(words), len(words)))
    for a, b in pairs:
        w[ix[a], ix[b]] += 1
        w[ix[b], ix[a]] += 1
    p = w / w.sum(axis=1, keepdims=True)
    n = len(words)
    r = np.linalg.solve(np.eye(n) - d * p.T, np.full(n, (1 - d) / n))
    return dict(zip(words, r))


def test_textrank_solves_the_linear_system(spark):
    lines = ["a b c a", "b c", "c d", "e f e", "a  a b"]
    df = spark.createDataFrame([(s,) for s in lines], "line string")
    from pairloom.operators.text import adjacent_pairs

    pairs_df = adjacent_pairs(df, drop_empty=True).where(F.col("first") != F.col("second"))
    pairs = [(r.first, r.second) for r in pairs_df.collect()]
    got = {r.word: r.score for r in textrank(pairs_df, "first", "second").collect()}
    want = _dense_pagerank(pairs)
    assert set(got) == set(want)
    for k in want:
        assert got[k] == pytest.approx(want[k], rel=1e-8)
    assert sum(got.values()) == pytest.approx(1.0, abs=1e-9)


def test_textrank_over_many_blocks_solves_the_linear_system(spark, monkeypatch):
    monkeypatch.setattr("pairloom.operators.graph.NODES_PER_BLOCK", 8)
    draw = np.random.default_rng(4)
    pairs = [("hub", f"w{i}") for i in range(40)] + [(f"w{a}", f"w{b}") for a, b in draw.integers(0, 40, (60, 2)) if a != b]
    got = {r.word: r.score for r in textrank(spark.createDataFrame(pairs, "a string, b string"), "a", "b").collect()}
    assert got == pytest.approx(_dense_pagerank(pairs), rel=1e-8)


@pytest.fixture(scope="module")
def school_with_a_pattern(spark):
    """Made-up marks: three levels of students, whose final follows their midterm."""
    folder, draw, exams = run_dir(spark, "test"), np.random.default_rng(3), school.EXAMS
    marks = {i: np.clip(draw.normal((15, 50, 85)[i % 3], 4, len(exams)), 0, 100).round() for i in range(300)}
    for m in marks.values():
        m[exams.index("final")] = np.clip(m[exams.index("midterm")] + draw.integers(-2, 3), 0, 100)
    rows = [(i, "c", exam, int(x)) for i, m in marks.items() for exam, x in zip(exams, m)]
    spark.createDataFrame(rows, "student_id long, class_name string, exam string, score int").write.parquet(f"{folder}/scores.parquet")
    spark.createDataFrame([(i, "c") for i in marks], "student_id long, class_name string").write.parquet(f"{folder}/students.parquet")
    return folder, marks


@pytest.mark.parametrize("rows", [
    # Made-up results: two groups that share no test, a test taken twice, one taken once.
    [("a", "x", 50), ("a", "y", 70), ("b", "x", 40), ("b", "y", 90), ("b", "y", 80), ("c", "y", 10), ("c", "z", 99), ("d", "v", 5), ("d", "w", 6), ("e", "w", 60)],
    [("a", "x", 50), ("b", "y", 70), ("b", "y", 71)],
    [("a", "x", 50), ("a", "y", 50), ("b", "x", 0), ("b", "y", 0)],
    [],
])
def test_adjusted_means_match_least_squares(spark, rows):
    df = spark.createDataFrame(rows, "who string, test string, score int")
    got = {r.who: (r.n, r.mean, r.level) for r in adjusted_means(df, "who", ["test"], "score").collect()}
    assert got == {who: (n, pytest.approx(mean), pytest.approx(level, abs=1e-8)) for who, (n, mean, level) in _least_squares(rows).items()}


def _least_squares(rows):
    """Levels by a dense solver, with one more equation for each group linked through rows."""
    units, tests = sorted({r[0] for r in rows}), sorted({r[1] for r in rows})
    group = {t: i for i, t in enumerate(tests)}
    for unit in units:
        linked = {group[t] for u, t, _ in rows if u == unit}
        group = {t: min(linked) if g in linked else g for t, g in group.items()}
    matrix = np.zeros((len(rows) + len(tests), len(units) + len(tests)))
    for i, (unit, test, _) in enumerate(rows):
        matrix[i, units.index(unit)] = matrix[i, len(units) + tests.index(test)] = 1
        matrix[len(rows) + group[test], len(units) + tests.index(test)] += 1
    values = np.array([r[2] for r in rows] + [0] * len(tests), float)
    solved = np.linalg.lstsq(matrix, values, rcond=None)[0] if rows else []
    own = {u: [v for w, _, v in rows if w == u] for u in units}
    return {u: (len(own[u]), np.mean(own[u]), solved[i]) for i, u in enumerate(units)}
