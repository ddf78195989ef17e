"""Each stage of the corpus pipeline on small tables with odd rows, and all of them in a row."""

import random

import pytest

import corpus_pipeline as pipeline

FIELDS = "doc_id long, text string, lang string, source string, key string"
ENGLISH = "the river was cold and the people walked home through quiet streets with their dogs while evening lights came on".split()
GERMAN = "der fluss war kalt und die leute gingen durch ruhige strassen mit ihren hunden nach hause als abends lichter angingen".split()


def texts(words, n, seed):
    pick = random.Random(seed)
    return [" ".join(pick.choices(words, k=40)) for _ in range(n)]


@pytest.fixture(scope="module")
def rows():
    """Documents of two languages; ``key`` is a column of the caller's that clashes with the stages' own names."""
    english = [(i, t, "en", "web", "a") for i, t in enumerate(texts(ENGLISH, 40, 1))]
    return english + [(100 + i, t, "de", "books", None) for i, t in enumerate(texts(GERMAN, 40, 2))]


@pytest.fixture(scope="module")
def benchmark_folder(spark):
    """A folder of tables whose benchmark has one passage, one text without words and one null."""
    from pairloom.workspace import run_dir

    folder = run_dir(spark, "test")
    items = [(1, " ".join(f"question{i}" for i in range(14))), (2, "..."), (3, None)]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def ids(found):
    return sorted(r["doc_id"] for r in found.collect())


def test_language_stage_drops_what_has_no_known_language(spark, rows):
    odd = [(200, None, "en", "web", "a"), (201, "", None, "web", "a"), (202, "12 34 !", "de", None, "a"), (203, "жълта дюля беше щастлива", None, None, "a")]
    docs = spark.createDataFrame([*rows, rows[0], *odd], FIELDS)
    found = pipeline.identify_language(spark, docs, "")
    assert found.columns == docs.columns
    assert ids(found) == sorted([*(r[0] for r in rows), rows[0][0]])


def test_near_duplicate_stage_keeps_one_of_each_group(spark, rows):
    copies = [(300 + i, rows[5][1].upper(), "en", f"s{i}", None) for i in range(20)]
    empty = [(400, None, None, None, None), (401, "", "en", "web", "a"), (402, " ", "en", "web", "a")]
    found = pipeline.drop_near_duplicates(spark, spark.createDataFrame([*rows, rows[0], *copies, *empty], FIELDS), "")
    assert ids(found) == [*(r[0] for r in rows), 400]


def test_decontamination_stage_drops_passages_of_the_benchmark(spark, rows, benchmark_folder):
    passage = " ".join(f"Question{i}" for i in range(2, 13))
    held = [(500, f"{rows[0][1]} {passage}, {rows[1][1]}", "en", "web", "a"), (501, " ".join(passage.split()[:9]), "en", "web", "a")]
    odd = [(502, None, None, None, None), (503, "", None, None, None)]
    found = pipeline.drop_contaminated(spark, spark.createDataFrame([*rows, rows[0], *held, *odd], FIELDS), benchmark_folder)
    assert ids(found) == sorted([*(r[0] for r in rows), rows[0][0], 501, 502, 503])


def test_mixing_stage_repeats_and_leaves_out_whole_documents(spark, rows):
    docs = spark.createDataFrame([*rows, (600, None, None, None, None), (601, "", None, "web", None)], FIELDS)
    found = [r for r in pipeline.mix_sources(spark, docs, "").collect() if r["text"]]
    words = {s: sum(len(r["text"].split()) for r in found if r["source"] == s) for s in ("books", "web")}
    # the sources are equally long and weigh 1 and 2; documents are 40 words long
    assert abs(words["books"] - 3200 / 3) <= 40 and abs(words["web"] - 6400 / 3) <= 40
    assert {tuple(r) for r in found} <= set(rows)


def test_sharding_stage_keeps_equal_texts_together(spark, rows):
    odd = [(700, None, None, None, None), (701, None, "en", None, None), (702, "", None, None, None)]
    docs = spark.createDataFrame([*rows, rows[0], (703, *rows[0][1:]), *odd], FIELDS)
    found = pipeline.deal_shards(spark, docs, "")
    assert found.columns == [*docs.columns, "shard"]
    found = found.collect()
    shards = {}
    for r in found:
        shards.setdefault(r["text"], set()).add(r["shard"])
    assert len(found) == docs.count() and all(len(s) == 1 for s in shards.values())
    assert {r["shard"] for r in found} == set(range(pipeline.SHARDS))


def test_all_stages_in_a_row(spark, rows, benchmark_folder):
    copies = [(800 + i, rows[3][1], "en", "web", "a") for i in range(5)]
    spark.createDataFrame([*rows, *copies, (900, None, None, None, None)], FIELDS).write.parquet(f"{benchmark_folder}/documents.parquet")
    found = pipeline.run(spark, benchmark_folder)
    assert found.columns == [*(f.split()[0] for f in FIELDS.split(", ")), "shard"]
    assert found.count() > 0 and set(ids(found)) <= {r[0] for r in rows}


def test_stages_take_an_empty_table(spark, benchmark_folder):
    none = spark.createDataFrame([], FIELDS)
    for name, stage in pipeline.STAGES:
        assert stage(spark, none, benchmark_folder).isEmpty(), name
