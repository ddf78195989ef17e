"""Operators on small rows built here: the classic keyed-pair examples plus odd rows
(null keys and values, repeated keys, 32-bit extremes, irregular spacing)."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from pairloom.functions.render import list_text, render
from pairloom.functions.text import single_space_split
from pairloom.operators import keyed, rows, text
from pairloom.sources.collections import from_pairs, from_values


def bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_map_doubles_without_wrapping(spark):
    df = from_values(spark, [1, 2, 3, 4, 5, 2147483647, -2147483648, None], "int")
    out = rows.map_rows(df, F.col("value").cast("long") * 2, "doubled")
    assert sorted([r.doubled for r in out.collect()], key=lambda v: (v is None, v)) == [
        -4294967296, 2, 4, 6, 8, 10, 4294967294, None
    ]


@pytest.mark.parametrize("values,expected", [(range(1, 11), [2, 4, 6, 8, 10]), (range(1, 6), [2, 4])])
def test_filter_keeps_evens(spark, values, expected):
    df = from_values(spark, list(values), "int")
    assert sorted(r.value for r in rows.filter_rows(df, F.col("value") % 2 == 0).collect()) == expected


def test_negative_remainder_keeps_sign(spark):
    df = from_values(spark, [-4, -3, -1, 0, None, -2147483648], "int")
    kept = rows.filter_rows(df, F.col("value").isNotNull() & (F.col("value") % 2 == 0))
    assert sorted(r.value for r in kept.collect()) == [-2147483648, -4, 0]


def test_lines_to_words(spark):
    lines = from_values(spark, ["hello you", "hello me", "hello world"], "string", column="line")
    assert Counter(r.word for r in text.words(lines).collect()) == Counter(
        {"hello": 3, "you": 1, "me": 1, "world": 1}
    )


SPLIT_CASES = [
    ("a b", ["a", "b"]),
    ("a  b", ["a", "", "b"]),
    (" a", ["", "a"]),
    ("a ", ["a"]),
    ("", [""]),
    (" ", []),
    ("   ", []),
    ("a\tb", ["a\tb"]),
    (" a  b ", ["", "a", "", "b"]),
    ("x y 　", ["x y", "　"]),
    (None, None),
]


def test_single_space_split_matches_line_reader_split(spark):
    df = spark.createDataFrame([(s,) for s, _ in SPLIT_CASES], "line string")
    got = [r.t for r in df.select(single_space_split("line").alias("t")).collect()]
    assert got == [e for _, e in SPLIT_CASES]


def test_split_law_rejoin_gives_rtrimmed_line(spark):
    cases = ["a  b  ", " x", "", "  ", "k\t ", "été \U0001f600 "]
    df = spark.createDataFrame([(s,) for s in cases], "line string")
    for r in df.select("line", single_space_split("line").alias("t")).collect():
        assert " ".join(r.t) == r.line.rstrip(" ")


R5 = [("class1", 70), ("class2", 89), ("class1", 80), ("class2", 90)]
R6 = [("class1", 80), ("class2", 70), ("class1", 60), ("class2", 90)]


@pytest.mark.parametrize("pairs,expected", [
    (R5, {"class1": [70, 80], "class2": [89, 90]}),
    (R6, {"class1": [60, 80], "class2": [70, 90]}),
])
def test_group_by_key(spark, pairs, expected):
    df = from_pairs(spark, pairs, "key string, value int")
    got = {r.key: r.values for r in keyed.group_by_key(df, "key", "value").collect()}
    assert got == expected


@pytest.mark.parametrize("pairs,expected", [
    ([("class1", 70), ("class2", 60), ("class1", 80), ("class2", 90)], {"class1": 150, "class2": 150}),
    (R6, {"class1": 140, "class2": 160}),
    ([("hello", 1), ("hello", 1), ("hello", 1), ("word", 1)], {"hello": 3, "word": 1}),
])
def test_reduce_by_key(spark, pairs, expected):
    df = from_pairs(spark, pairs, "key string, value int")
    assert {r.key: r.value for r in keyed.reduce_by_key(df, "key", "value").collect()} == expected


def test_sort_by_key_both_directions(spark):
    desc = from_pairs(spark, [(70, "leo"), (50, "tom"), (80, "marry"), (60, "cool")], "key int, value string")
    assert [tuple(r) for r in keyed.sort_by_key(desc, "key", ascending=False).collect()] == [
        (80, "marry"), (70, "leo"), (60, "cool"), (50, "tom")
    ]
    asc = from_pairs(spark, [(70, "leo3"), (50, "leo1"), (80, "leo4"), (60, "leo2")], "key int, value string")
    assert [tuple(r) for r in keyed.sort_by_key(asc, "key").collect()] == [
        (50, "leo1"), (60, "leo2"), (70, "leo3"), (80, "leo4")
    ]


STUDENTS = [(1, "leo"), (2, "jack"), (3, "tom")]
SCORES = [(1, 100), (2, 90), (3, 60), (1, 10), (2, 60)]


def test_join_and_cogroup_of_the_classic_example(spark):
    left = from_pairs(spark, STUDENTS, "key int, name string")
    right = from_pairs(spark, SCORES, "key int, score int")
    joined = keyed.join_by_key(left, right, "key")
    assert bag(joined) == Counter([(1, "leo", 100), (1, "leo", 10), (3, "tom", 60), (2, "jack", 90), (2, "jack", 60)])
    lines = keyed.cogroup(left, right, "key", "name", "score", order=None).select(
        F.concat(F.col("key").cast("string"), F.lit("==="), list_text("left_values"), F.lit("===="),
                 list_text("right_values")).alias("line")
    )
    got = {r.line.split("===")[0]: r.line for r in lines.collect()}
    assert got["3"] == "3===[tom]====[60]"
    assert got["1"] in ("1===[leo]====[100, 10]", "1===[leo]====[10, 100]")


def test_join_scala_example(spark):
    left = from_pairs(spark, [(1, "leo3"), (2, "leo1"), (3, "leo4"), (4, "leo2")], "key int, name string")
    right = from_pairs(spark, [(1, 100), (2, 60), (3, 70), (4, 64), (4, 65), (3, 90)], "key int, score int")
    assert bag(keyed.join_by_key(left, right, "key")) == Counter(
        [(1, "leo3", 100), (2, "leo1", 60), (3, "leo4", 70), (3, "leo4", 90), (4, "leo2", 64), (4, "leo2", 65)]
    )


@pytest.fixture()
def odd_sides(spark):
    left = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (None, "n"), (4, None)], "key int, value string")
    right = spark.createDataFrame([(1, 10), (1, 10), (3, 30), (None, 99), (4, None)], "key int, score int")
    return left, right


def test_join_null_keys_match_unless_sql_equality(spark, odd_sides):
    left, right = odd_sides
    expected = Counter([(1, "a", 10)] * 2 + [(1, "b", 10)] * 2 + [(None, "n", 99), (4, None, None)])
    assert bag(keyed.join_by_key(left, right, "key")) == expected
    expected.pop((None, "n", 99))
    assert bag(keyed.join_by_key(left, right, "key", null_safe=False)) == expected


def test_cogroup_keeps_nulls_and_empty_sides(spark, odd_sides):
    left, right = odd_sides
    got = {r.key: (r.left_values, r.right_values) for r in keyed.cogroup(left, right, "key", "value", "score").collect()}
    assert got == {
        1: (["a", "b"], [10, 10]), 2: (["c"], []), 3: ([], [30]), 4: ([None], [None]), None: (["n"], [99])
    }


def test_group_sum_sort_with_null_keys_and_values(spark, odd_sides):
    _, right = odd_sides
    groups = {r.key: r.values for r in keyed.group_by_key(right, "key", "score").collect()}
    assert groups == {1: [10, 10], 3: [30], 4: [None], None: [99]}
    sums = {r.key: r.score for r in keyed.reduce_by_key(right, "key", "score").collect()}
    assert sums == {1: 20, 3: 30, 4: None, None: 99}
    assert [r.key for r in keyed.sort_by_key(right, "key").collect()] == [None, 1, 1, 3, 4]
    assert [r.key for r in keyed.sort_by_key(right, "key", ascending=False).collect()] == [4, 3, 1, 1, None]


def test_group_results_do_not_depend_on_partitioning(spark):
    pairs = [(f"k{i % 7}" if i % 11 else None, (i * 37) % 13 if i % 5 else None) for i in range(500)]
    base = from_pairs(spark, pairs, "key string, value int")
    results = []
    for parts in (1, 3, 17):
        df = base.repartition(parts)
        results.append(sorted((r.key or "", tuple(r.values)) for r in keyed.group_by_key(df, "key", "value").collect()))
    assert results[0] == results[1] == results[2]


def test_ungroup_undoes_group(spark):
    pairs = [("a", 1), ("a", 1), ("b", None), (None, 3), ("a", 2)]
    df = from_pairs(spark, pairs, "key string, value int")
    back = rows.ungroup(keyed.group_by_key(df, "key", "value", order=None), "key", "values", "value")
    assert bag(back) == Counter(pairs)


def test_counted_rows_repeat_in_pieces(spark):
    counted = spark.createDataFrame([("a", 1, 7), ("a", None, 1), (None, 2, 3), ("b", 5, 0)], "key string, value int, n long")
    back = rows.repeat_counted(counted, ["key", "value"], "n", piece=3)
    assert bag(back) == Counter({("a", 1): 7, ("a", None): 1, (None, 2): 3})


def test_join_equals_exploded_cogroup(spark, odd_sides):
    left, right = odd_sides
    cg = keyed.cogroup(left, right, "key", "value", "score")
    exploded = cg.select("key", F.explode("left_values").alias("value"), "right_values").select(
        "key", "value", F.explode("right_values").alias("score")
    )
    assert bag(exploded) == bag(keyed.join_by_key(left, right, "key"))


def test_rank_within_matches_brute_force(spark):
    data = [("c1", i, t) for i, t in enumerate([50, 70, 70, 20, 90, 70])] + [("c2", 100, 5), ("c2", 101, 5)]
    data += [("c3", i, i * i % 1009) for i in range(1500)]
    df = spark.createDataFrame(data, "g string, id int, total long")
    got = {(r.g, r.id): r.rank for r in keyed.rank_within(df, "g", "total").collect()}
    for g, i, t in data:
        assert got[(g, i)] == 1 + sum(1 for g2, _, t2 in data if g2 == g and t2 > t)


def test_render_writes_null_as_text(spark):
    df = spark.createDataFrame([("a", None, [100, None])], "k string, v int, xs array<int>")
    r = df.select(render("%s==%s", "k", "v").alias("a"), list_text("xs").alias("b")).first()
    assert (r.a, r.b) == ("a==null", "[100, null]")


def test_adjacent_pairs_stay_within_lines(spark):
    lines = spark.createDataFrame([("a b c",), ("d",), ("x  y ",), ("",)], "line string")
    got = [tuple(r) for r in text.adjacent_pairs(lines).collect()]
    assert Counter(got) == Counter([("a", "b"), ("b", "c"), ("x", ""), ("", "y")])
