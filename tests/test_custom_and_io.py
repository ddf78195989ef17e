"""User-function surface, text sources and sinks, caching and accumulators."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from pairloom.operators import actions, custom
from pairloom.plans.numbers import double_value, even_value
from pairloom.plans.school import add_scores
from pairloom.plans.text import java_split
from pairloom.sources.collections import from_pairs, from_values
from pairloom.sources.files import read_lines, write_lines
from pairloom.workspace import ship_package


def test_map_with_keeps_large_integers_exact(spark):
    ship_package(spark)
    df = spark.createDataFrame([(1, 9007199254740993), (2, None), (3, -2147483648)], "seq long, v long")
    out = {r.seq: r.d for r in custom.map_with(df, double_value, "v", "bigint", "d", keep=["seq"]).collect()}
    assert out == {1: 18014398509481986, 2: None, 3: -4294967296}


def test_filter_with_sees_nulls_and_negatives(spark):
    ship_package(spark)
    df = from_values(spark, [0, -1, -3, -4, None, 2147483647, -2147483648], "int")
    assert sorted(r.value for r in custom.filter_with(df, even_value, "value").collect()) == [-2147483648, -4, 0]


def test_flat_map_with_generator_matches_native_split(spark):
    ship_package(spark)
    lines = spark.createDataFrame([(1, "a b  c "), (2, "   "), (3, ""), (4, None), (5, " x")], "id int, line string")
    got = Counter(tuple(r) for r in custom.flat_map_with(lines, java_split, "line", "word", keep=["id"]).collect())
    assert got == Counter([(1, "a"), (1, "b"), (1, ""), (1, "c"), (3, ""), (5, ""), (5, "x")])


def test_pair_with_returns_two_field_record(spark):
    ship_package(spark)
    df = spark.createDataFrame([("quiz-01", 5), ("final", None)], "exam string, score int")
    got = custom.pair_with(df, lambda e, s: (e, s), ["exam", "score"], "string", "int")
    assert got.columns == ["key", "value"] and Counter(tuple(r) for r in got.collect()) == Counter([("quiz-01", 5), ("final", None)])


@pytest.mark.parametrize("parts,flush", [(1, 100_000), (7, 100_000), (5, 2)])
def test_reduce_with_equals_native_sum_for_any_partitioning(spark, parts, flush):
    ship_package(spark)
    pairs = [(f"k{i % 5}" if i % 9 else None, (i * 7919) % 1000 - 500 if i % 13 else None) for i in range(2000)]
    pairs.append(("all-null", None))
    df = from_pairs(spark, pairs, "key string, value bigint").repartition(parts)
    got = {r.key: r.value for r in custom.reduce_with(df, "key", "value", add_scores, flush_at=flush).collect()}
    want = {}
    for k, v in pairs:
        if v is not None:
            want[k] = want.get(k, 0) + v
    assert got == want


def test_from_values_keeps_type_and_elements(spark):
    values = [3, None, 2147483647, -2147483648, 3]
    for slices in (None, 1, 4):
        df = from_values(spark, values, "int", num_slices=slices)
        assert df.schema["value"].dataType.simpleString() == "int"
        assert Counter(r.value for r in df.collect()) == Counter(values)


def test_read_lines_handles_line_endings_and_empty_files(spark, scratch_dir):
    folder = scratch_dir.replace("file:", "")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.txt"), "wb") as f:
        f.write(b"a b\r\n\nc \rd")
    open(os.path.join(folder, "empty.txt"), "wb").close()
    assert sorted(r.line for r in read_lines(spark, folder).collect()) == ["", "a b", "c ", "d"]
    assert read_lines(spark, os.path.join(folder, "empty.txt")).count() == 0
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        read_lines(spark, os.path.join(folder, "missing"))


def test_written_lines_read_back_unchanged(spark, scratch_dir):
    texts = ["x\ty", "  lead", "trail  ", "", "a==b==3", "naïve 😀"]
    df = spark.createDataFrame([(t,) for t in texts], "line string")
    write_lines(df, "line", f"{scratch_dir}/out")
    assert Counter(r.line for r in read_lines(spark, f"{scratch_dir}/out").collect()) == Counter(texts)


def test_sorted_write_keeps_order_across_files(spark, scratch_dir):
    df = spark.range(0, 5000).select(((F.col("id") * 7919) % 5000).alias("k")).repartition(6)
    ordered = df.orderBy(F.col("k").desc())
    write_lines(ordered, F.col("k").cast("string"), f"{scratch_dir}/sorted")
    folder = f"{scratch_dir}/sorted".replace("file:", "")
    values = []
    for name in sorted(os.listdir(folder)):
        if name.startswith("part-"):
            with open(os.path.join(folder, name)) as f:
                values += [int(x) for x in f.read().split()]
    assert values == sorted(values, reverse=True) and len(values) == 5000


def test_cached_block_scans_memory_and_releases(spark):
    df = spark.range(0, 1000).select((F.col("id") % 10).alias("v"))
    with actions.cached(df) as c:
        assert actions.count_rows(c) == 1000 and actions.count_rows(c) == 1000
        assert "InMemoryTableScan" in c._jdf.queryExecution().executedPlan().toString()
        assert c.is_cached
    assert not df.is_cached


def test_accumulate_counts_every_row_once(spark):
    ship_package(spark)
    df = spark.createDataFrame([(i if i % 4 else None,) for i in range(1000)], "score int").repartition(5)
    from pairloom.plans.school import _score_or_zero

    assert actions.accumulate(df, _score_or_zero) == (1000, sum(i for i in range(1000) if i % 4))
