"""Filter audit, whitening and n-gram join against brute-force versions on small, odd tables."""

import random
from collections import Counter
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from pairloom.llm import filter_audit, ngram_join, whitening

WORDS = [f"w{i}" for i in range(400)]


def fails(text, earlier):
    """Letters of the filters that a text fails, by their definition."""
    words = [w for w in "".join(" " if c in "\t\n\v\f\r" else c for c in text).split(" ") if w]
    found = {"A"} if len(words) < 100 else set()
    found |= {"B"} if 100 * len(set(words)) < 80 * len(words) else set()
    found |= {"C"} if 100 * sum("A" <= c <= "Z" for c in text) > 10 * len(text) else set()
    found |= {"D"} if set(text) & set("#$%&*|") else set()
    return found | ({"E"} if text in earlier else set())


@pytest.fixture(scope="module")
def audited():
    pick = random.Random(6)
    texts = [" ".join(pick.choices(WORDS, k=pick.choice([5, 99, 100, 130, 300]))) for _ in range(60)]
    texts += [t.upper() for t in texts[:10]] + [t + " é|" for t in texts[10:20]] + texts[:25] + ["", None, " \t\n ", "É" * 9 + "A"]
    return [(i * 7 % 131, t, pick.choice(["en", "de", "", None])) for i, t in enumerate(texts)]


def test_audit_matches_brute_force(spark, audited):
    labels = [(i, i % 4 // 2, int(i % 3 == 0)) for i in range(0, 131, 2)] + [(5, None, None), (9999, 1, 1)]
    rows = [(i, t, p, 0, 0) for i, t, p in audited]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, failed int, hash int")
    found = filter_audit.audit(docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).collect()
    good, toxic = ({row[0] for row in labels if row[side] == 1} for side in (1, 2))
    expected, shapley = {}, Counter()
    failed = {i: fails(t or "", {u or "" for j, u, _ in audited if j < i}) for i, t, _ in audited}
    for part in {p or "" for _, _, p in audited}:
        for order in map("".join, permutations("ABCDE")):
            left = [i for i, _, p in audited if (p or "") == part]
            every = list(left)
            for step, letter in enumerate(order, 1):
                out = [i for i in left if letter in failed[i]]
                left = [i for i in left if letter not in failed[i]]
                gone = sum(letter in failed[i] for i in every) - len(out)
                only = sum(failed[i] == {letter} for i in every)
                expected[part, order, step] = [len(left), len(out), gone, only, len(good & set(out)), len(toxic & set(out))]
                shapley[part, letter] += len(out)
    got = {tuple(r)[:3]: list(r)[3:] for r in found}
    assert got == {k: [*v, shapley[k[0], k[1][k[2] - 1]]] for k, v in expected.items()} and len(found) == len(got)


def test_audit_counts_repeated_rows_and_rows_without_an_id(spark):
    rows = [(2, "a b", "en")] * 2 + [(1, "a b", "en"), (None, "a b", "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    found = filter_audit.audit(docs, labels).where("filter_order = 'EABCD' and step = 1").collect()
    assert [(r["removed"], r["kept"]) for r in found] == [(2, 2)]
    assert filter_audit.audit(docs.limit(0), labels).count() == 0


@pytest.mark.parametrize("spread", [1.0, 1e-5])
def test_whitening_matches_the_covariance(spark, spread):
    draw = np.random.default_rng(3)
    values = draw.normal(size=(300, 6)) * [3e5, 1e3, 1, 1, 1, 1] if spread < 1 else draw.normal(size=(300, 6))
    values[:, 5] = 2.0  # no variance
    rows = [(i, v.tolist(), 1) for i, v in enumerate(values)] + [(500 + i, values[0].tolist(), 1) for i in range(40)]
    odd = [(600, None, 1), (601, [None, *[1.0] * 5], 1), (602, [float("inf")] * 6, 1), (603, [1.0], 1), (604, [], 1), (None, values[1].tolist(), 1)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, n int")
    found = whitening.whiten(table, components=4).collect()
    x = np.floor(64 * np.array([v for _, v, _ in rows])).astype(np.int64) + 1_000_000
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    away = fit - sums / n
    e, axes = np.linalg.eigh(away.T @ away / n)
    assert len(found) == 4 * (len(rows) + 1) and {r["n"] for r in found} == {n}
    assert max(r["identity_error"] for r in found) < 1e-8
    own = {(r["vec_id"], r["component"]): r for r in found}
    for k in range(1, 5):
        expected = (x - sums / n) @ axes[:, -k] / np.sqrt(e[-k])
        got = np.array([own[row[0], k]["whitened"] for row in rows])
        assert np.abs(got * np.sign(got[0] * expected[0]) - expected).max() < 1e-5
        assert own[0, k]["explained"] == pytest.approx(e[-k] / e.sum(), rel=1e-6)
    for row, v in zip(rows, x):
        exact = sum((n * int(a) - int(s)) ** 2 for a, s in zip(v, sums))
        assert own[row[0], 1]["deviation"] == (exact if exact < 2**62 else None)


def test_whitening_without_variance_gives_no_rows(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<double>")
    assert whitening.whiten(table).count() == whitening.whiten(table.limit(0)).count() == 0


def edited(words, changes, pick):
    words = list(words)
    for _ in range(changes):
        words[pick.randrange(len(words))] = pick.choice(WORDS)
    return words


def similar_by_hand(texts, size=5, percent=80):
    sets = []
    for t in texts:
        w = (t or "").translate({c: c + 32 for c in range(65, 91)}).replace("\t", " ").split(" ")
        w = [x for x in w if x]
        sets.append({tuple(w[i : i + size]) for i in range(max(1, len(w) - size + 1))} if w else set())
    root = list(range(len(texts)))
    for _ in texts:
        before = list(root)
        for i, a in enumerate(sets):
            for j in range(i):
                if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                    root[i] = root[j] = min(root[i], root[j])
        if root == before:
            return sets, root


@pytest.mark.parametrize("block", [512, 8])
def test_similar_documents_match_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(ngram_join, "BLOCK", block)
    pick = random.Random(block)
    passage = pick.choices(WORDS, k=40)  # stands in half of all texts
    texts = []
    for _ in range(12):
        base = pick.choices(WORDS, k=pick.randint(6, 120))
        texts += [" ".join(edited(base, pick.randint(0, 4), pick) + (passage if pick.random() < 0.5 else [])) for _ in range(pick.choice([1, 3, 25]))]
    texts += [texts[0].upper(), texts[1], "", None, " \t ", "one two", "One  two", "one two three", "É é", "é é", "one two three four five"]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, n int")
    rows = ngram_join.similar_documents(docs).collect()
    sets, root = similar_by_hand(texts)
    assert len(rows) == len(texts)
    assert {r["doc_id"]: (r["n_shingles"], r["component"]) for r in rows} == {i: (len(s), r) for i, (s, r) in enumerate(zip(sets, root))}


def test_similar_documents_with_repeated_rows_and_null_ids(spark):
    text = " ".join(WORDS[:60])
    rows = [(3, text), (3, text), (None, text), (None, "alone in here"), (4, text + " end")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = Counter((r["doc_id"], r["component"]) for r in ngram_join.similar_documents(docs).collect())
    assert found == {(3, 3): 2, (None, 3): 1, (None, None): 1, (4, 3): 1}
    assert ngram_join.similar_documents(docs.limit(0)).count() == 0


def test_overlaps_count_common_and_rare_columns():
    draw = np.random.default_rng(0)
    sets = [np.unique(draw.integers(0, 60 if i % 2 else 5000, 90)) for i in range(50)]
    expected = [[len(set(a.tolist()) & set(b.tolist())) for b in sets] for a in sets]
    got = ngram_join.overlaps(sets)
    np.fill_diagonal(got, list(map(len, sets)))
    assert got.tolist() == expected
