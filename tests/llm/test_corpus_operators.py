"""Operators across documents against brute-force versions on small, odd tables."""

import random
import re
from collections import Counter
from itertools import product

import numpy as np
import pytest

from pairloom.llm import decontaminate, mixing, neighbours, sharding, simhash
from pairloom.llm.components import connected_components
from pairloom.llm.staging import written

WORDS = "the of and cat dog runs home fast slow red blue".split()


@pytest.fixture(scope="module")
def docs(spark):
    pick = random.Random(4)
    texts = [" ".join(pick.choices(WORDS, k=pick.randint(1, 60))) for _ in range(120)]
    rows = [(i, t, f"s{i % 4}", 0) for i, t in enumerate(texts)] + [(200 + i, texts[0], "s0", 0) for i in range(60)]
    rows += [(300, None, None, 0), (301, "", "s1", 0), (5, texts[5], "s1", 0), (302, "  ", None, 0)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size int")


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 140)] + [(7, 7)]
    found = {r["node"]: r["root"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(21)} | {i: 100 for i in range(100, 140)}


@pytest.mark.parametrize("dense", [1000, 3])
@pytest.mark.parametrize("distance", [1, 2, 3])
def test_near_fingerprints_connect_what_is_close(spark, distance, dense):
    pick = random.Random(distance)
    base = [pick.getrandbits(64) for _ in range(4)]
    values = {b ^ sum(1 << pick.randrange(64) for _ in range(pick.randint(0, 4))) % (1 << 64) for b in base for _ in range(15)}
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    links = simhash.near_fingerprints(spark.createDataFrame([(v,) for v in signed], "p long"), distance, dense=dense)
    found = {r["node"]: r["root"] for r in connected_components(links).collect()}
    root = {v: v for v in signed}
    for _ in signed:
        for a in signed:
            for b in signed:
                if ((a ^ b) % (1 << 64)).bit_count() <= distance:
                    root[a] = root[b] = min(root[a], root[b])
    assert {v: found.get(v, v) for v in signed} == root


def test_near_fingerprints_broadcast_no_probes(spark, capsys):
    """Each fingerprint is looked up in dozens of places, so a broadcast of these would fill the driver's memory."""
    simhash.near_fingerprints(written(spark.range(100), "prints"), 2).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_near_duplicates_keep_every_row(docs):
    rows = simhash.near_duplicates(docs).collect()
    found = {r["doc_id"]: r["component"] for r in rows}
    assert len(rows) == docs.count()
    assert {found[200 + i] for i in range(60)} == {0}
    assert found[300] == found[301] == found[302] == 300


def test_contamination_matches_brute_force(spark, docs):
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    long = max((t for t in texts.values() if t), key=len)
    items = [(1, " ".join(long.split()[3:20])), (2, "Red, BLUE"), (3, None), (4, "..."), (None, "cat dog"), (5, "red blue")]
    found = decontaminate.contamination(docs, spark.createDataFrame(items, "item_id int, text string")).collect()
    split = lambda t: re.findall(r"[0-9a-z]+", (t or "").lower())
    for row in found:
        words, hit, ids = split(texts[row["doc_id"]]), set(), set()
        for item, text in items:
            item_words = split(text)
            n = min(10, len(item_words))
            for i in range(len(item_words) - n + 1 if n else 0):
                for j in range(len(words) - n + 1):
                    if words[j : j + n] == item_words[i : i + n]:
                        hit.update(range(j, j + n))
                        ids |= {str(item)} if item is not None else set()
        assert (row["n_words"], row["n_hit"], row["items"]) == (len(words), len(hit), sorted(ids))


def test_mix_meets_targets_and_reruns_agree(docs):
    found = mixing.mix(docs, group=10)
    rows = found.collect()
    assert len(rows) == docs.count()
    for source in {r["source"] for r in rows}:
        own = [r for r in rows if r["source"] == source]
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= max(r["size"] for r in own)
    assert all(r["taken"] <= 3 * r["size"] for r in rows)
    again = mixing.mix(docs.repartition(7), group=10)
    assert again.exceptAll(found).isEmpty()


def test_pivot_keeps_words_and_expected_shares():
    draw = random.Random(2)
    sizes, total = [draw.randint(1, 90) for _ in range(12)], np.zeros(12)
    for _ in range(4000):
        shares = mixing.pivot(sizes, [0.3] * 12, [draw.random() for _ in sizes])
        assert sum(0 < s < 1 for s in shares) <= 1
        assert sum(a * b for a, b in zip(shares, sizes)) == pytest.approx(0.3 * sum(sizes))
        total += shares
    assert np.abs(total / 4000 - 0.3).max() < 0.04


def test_water_filling_reshares_what_is_over():
    assert mixing.water_fill({"a": 10, "b": 80, None: 10}, {"a": 8, "b": 1, None: 1}, 3) == {"a": 30, "b": 40, None: 30}


def test_shards_are_even_and_keep_copies_together(docs):
    rows = sharding.shard(docs, 4, rows_per_run=10).collect()
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert len(rows) == docs.count()
    assert all(len({r["shard"] for r in rows if texts[r["doc_id"]] == t}) == 1 for t in set(texts.values()))
    for s in range(4):
        assert sorted(r["slot"] for r in rows if r["shard"] == s) == list(range(sum(r["shard"] == s for r in rows)))


def test_groups_of_several_sizes_are_level(spark):
    groups = spark.createDataFrame([(f"k{i}", 1 + i * 7 % 101) for i in range(400)], "key string, size long")
    placed = sharding.shard_groups(groups, 4).join(groups, "key").groupBy("shard").sum("size").collect()
    sums = [r["sum(size)"] for r in placed]
    assert len(sums) == 4 and max(sums) - min(sums) <= 2


def test_differencing_is_near_the_best_split():
    pick = random.Random(8)
    for _ in range(6):
        sizes = [pick.randint(1, 60) for _ in range(9)]
        ends = sharding.difference(sizes, 3)
        best = min(max(sum(x for x, e in zip(sizes, at) if e == b) for b in range(3)) for at in product(range(3), repeat=9))
        most = max(sum(x for x, e in zip(sizes, ends) if e == b) for b in range(3))
        assert best <= most <= 1.2 * best
    assert sharding.difference([5, 1], 4) != [0, 0] and sharding.difference([], 3) == [] and sharding.difference([7, 7], 1) == [0, 0]


def test_thousands_of_shards_are_level():
    sizes = [1000 + i * 37 % 101 for i in range(32_000)]
    sums = Counter()
    for size, end in zip(sizes, sharding.difference(sizes, 2000)):
        sums[end] += size
    assert len(sums) == 2000 and max(sums.values()) < 1.01 * sum(sizes) / 2000


def test_small_groups_make_up_for_a_large_one(spark):
    groups = spark.range(20_000).selectExpr("cast(id as string) as key", "if(id = 7, 2500000, 2000 + id * 37 % 1001) as size")
    placed = sharding.shard_groups(groups, 16).join(groups, "key").groupBy("shard").sum("size").collect()
    sums = [r["sum(size)"] for r in placed]
    assert len(sums) == 16 and max(sums) < 1.001 * sum(sums) / 16


def test_nearest_match_brute_force(spark):
    draw = np.random.default_rng(1)
    vectors = [(i, draw.normal(size=8).tolist()) for i in range(200)] + [(200 + i, [1.0] * 8) for i in range(30)]
    odd = [(300, None), (301, [0.0] * 8), (302, [float("nan")] * 8), (303, [1.0, None]), (304, [1.0, 2.0]), (None, [1.0] * 8)]
    table = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>")
    found = neighbours.nearest(table, table.vec_id % 20 == 0, k=5).collect()
    assert {r["query_id"] for r in found} == set(range(0, 221, 20))
    for i, v in vectors[::20]:
        best = sorted((-(np.array(v) * w).sum(), j) for j, w in vectors if j != i)[:5]
        assert [r["vec_id"] for r in sorted(found, key=lambda r: r["rank"]) if r["query_id"] == i] == [j for _, j in best]


def test_empty_tables_give_empty_results(spark, docs):
    none = docs.limit(0)
    items = spark.createDataFrame([], "item_id int, text string")
    assert simhash.near_duplicates(none).count() == mixing.mix(none).count() == sharding.shard(none).count() == 0
    assert decontaminate.contamination(none, items).count() == 0
    assert decontaminate.contamination(docs, items).where("contaminated").count() == 0
