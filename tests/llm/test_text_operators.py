"""Operators on single texts against brute-force versions and exact round trips."""

import math
import os
import random
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from pairloom.llm import chat, decontaminate, jobs, language, lm_scoring, simhash, token_counts, token_store
from pairloom.llm.tokens import WordEncoder, read_model

# made up for the tests: odd spacing, control strings and letters of several scripts
ODD = ["a", "Bc", "é", " ", "  ", "\n", "\n\n", ".", ",", "'s", "12", "\t", " the", " of", "ß", "<|im_end|>", "<\\|", "\x85", "\r\n", "中"]


def odd_texts(n, seed=1):
    pick = random.Random(seed)
    return ["", *("".join(pick.choices(ODD, k=pick.randint(1, 60))) for _ in range(n))]


@pytest.fixture(scope="module")
def model():
    return read_model(token_store.default_tokenizer())


def test_word_encoder_gives_the_tokenizers_ids(model):
    encoder = WordEncoder(model)
    for text in odd_texts(3000):
        assert encoder.ids(text) == encoder.encode(text), repr(text)


def test_edits_keep_counts_and_text_right(model):
    encoder, pick = WordEncoder(model), random.Random(3)
    for text in odd_texts(60, seed=5):
        text = text * 40
        chars, tokens = token_counts.build_tree(text, encoder)
        for _ in range(6):
            start = pick.randint(0, len(text))
            stop = pick.randint(start, min(len(text), start + 900))
            new = "".join(pick.choices(ODD, k=pick.randint(0, 5)))
            expected = text[:start] + new + text[stop:]
            text, _ = token_counts.edit(text, chars, tokens, start, stop, new, encoder)
            assert text == expected
            assert (chars[1], tokens[1]) == (len(text), len(encoder.encode(text)) // 4)


def test_few_characters_are_encoded_for_an_edit(model):
    encoder, text = WordEncoder(model), "one two three four " * 2000
    chars, tokens = token_counts.build_tree(text, encoder)
    _, encoded = token_counts.edit(text, chars, tokens, 20_000, 20_003, "six", encoder)
    assert encoded < 4 * token_counts.LEAF_CHARS


def test_token_store_round_trip(spark, scratch_dir, model):
    texts = [*odd_texts(40), None, "word " * 30_000]
    docs = spark.createDataFrame([(len(texts) - i, t, "x") for i, t in enumerate(texts)] + [(1, "again", "x"), (None, "no id", "x")], "doc_id long, text string, start string")
    token_store.write_tokens(docs, scratch_dir, token_store.default_tokenizer())
    rows = token_store.read_tokens(spark, scratch_dir).collect()
    rows = sorted(rows, key=lambda r: r["start"])
    encoder, at = WordEncoder(model), 0
    by_id = {}
    for r in docs.collect():
        by_id.setdefault(r["doc_id"], []).append([*np.frombuffer(encoder.encode(r["text"] or ""), "<u4").tolist(), 0])
    assert [r["doc_id"] for r in rows] == sorted((d["doc_id"] for d in docs.collect()), key=lambda i: (i is not None, i))
    for r in rows:
        assert r["start"] == at and r["n_tokens"] == len(r["ids"])
        by_id[r["doc_id"]].remove(list(r["ids"]))
        at += r["n_tokens"]


def test_token_store_of_no_documents(spark, scratch_dir):
    token_store.write_tokens(spark.createDataFrame([], "doc_id long, text string"), scratch_dir, token_store.default_tokenizer())
    assert token_store.read_tokens(spark, scratch_dir).count() == 0


def test_chat_masks_cover_assistant_texts_only(spark):
    texts = odd_texts(30, seed=9)
    turns = [(i, t, ["user", "assistant", None][(i + t) % 3], texts[i + t]) for i in range(20) for t in range(5)] + [(None, 0, "assistant", None)]
    rows = chat.format_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"), token_store.default_tokenizer())
    found = {r["conv_id"]: r for r in rows.collect()}
    assert len(found) == 21
    for conv, row in found.items():
        said = [(r or "", x or "") for c, _, r, x in turns if c == conv]
        assert chat.parse(row["formatted"]) == said
        marked = "".join(chat.unescape(row["formatted"][a:b]) for a, b in row["loss_spans"])
        assert marked == "".join(x for r, x in said if r == "assistant")
        assert len(row["loss_mask"]) == len(row["input_ids"])


def test_simhash_bits_are_majorities():
    for text in odd_texts(50):
        words = text.encode().lower().split()
        shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert simhash.simhash(text.encode()) % (1 << 64) == expected


def test_winnowing_meets_every_shared_span():
    draw = np.random.default_rng(0)
    a, b = draw.integers(0, 50, 400).astype(np.uint64), draw.integers(0, 50, 400).astype(np.uint64)
    b[100:110] = a[200:210]
    grams = [decontaminate.runs(x, 5) for x in (a, b)]
    picked = [set(g[decontaminate.winnow(g, 6)].tolist()) for g in grams]
    assert picked[0] & picked[1] & set(grams[1][100:106].tolist())


def test_languages_are_told_apart_on_held_out_texts(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.001", "documents.parquet"))
    learned = F.col("doc_id") % 2 == 0
    found = language.predict(docs.where(~learned), language.learn(docs.where(learned)))
    joined = found.join(docs.where("lang is not null"), "doc_id")
    assert joined.where("lang = lang_pred").count() > 0.95 * joined.count()


def test_languages_of_odd_rows(spark):
    rows = spark.createDataFrame([(1, None), (2, ""), (3, "12 !?"), (4, "the end"), (4, "the end")], "doc_id long, text string")
    labelled = spark.createDataFrame([("the end of the day", "en"), (None, "en"), ("le jour", None)], "text string, lang string")
    found = sorted((r["doc_id"], r["lang_pred"]) for r in language.predict(rows, language.learn(labelled)).collect())
    assert found == [(1, "und"), (2, "und"), (3, "und"), (4, "en"), (4, "en")]
    nothing = language.predict(rows, language.learn(labelled.limit(0)))
    assert {r["lang_pred"] for r in nothing.collect()} == {"und"}


def test_copies_leave_a_language_its_other_texts(spark):
    copies = spark.range(50_000).selectExpr("'le jour se leve' as text", "'fr' as lang")
    others = spark.range(40).selectExpr("concat('bonjour tout le monde ', id) as text", "'fr' as lang")
    english = spark.createDataFrame([("the end of the day", "en")], "text string, lang string")
    filters = language.learn(copies.unionAll(others).unionAll(english), sample=20)
    found = language.predict(spark.createDataFrame([(1, "bonjour tout le monde")], "doc_id int, text string"), filters).first()
    assert found["lang_pred"] == "fr" and found["score"] > 0.9


def test_model_scores_prefer_texts_like_the_target(spark):
    like = [("the cat sat on the mat " * 5,)] * 20
    other = [("buy cheap pills now at once " * 5,)] * 20
    target, background = spark.createDataFrame(like, "text string"), spark.createDataFrame(like + other, "text string")
    models = lm_scoring.fit(target, background)
    docs = spark.createDataFrame([(1, "the cat sat on the mat"), (2, "buy cheap pills now"), (3, None), (4, " ")], "doc_id int, text string")
    score = {r["doc_id"]: r["score"] for r in lm_scoring.score(docs, models).collect()}
    assert score[1] > 0 > score[2] and score[3] is score[4] is None


def exchanged_rows(plan):
    children = plan.children()
    below = sum(exchanged_rows(children.apply(i)) for i in range(children.size()))
    own = plan.metrics().get("shuffleRecordsWritten")
    return below + (own.get().value() if plan.nodeName() == "Exchange" else 0)


def test_texts_of_other_documents_are_not_exchanged(spark):
    docs = spark.createDataFrame([(i, f"text {i}") for i in range(2000)] + [(7, "again"), (8, None)], "doc_id long, text string")
    ids = spark.createDataFrame([(i,) for i in [*range(10), 3, 5000]], "doc_id int")
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        found = jobs.texts_of(docs, ids)
        assert Counter(r["text"] for r in found.collect()) == Counter([*(f"text {i}" for i in range(10)), "again", None])
        assert exchanged_rows(found._jdf.queryExecution().executedPlan()) < 50
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


@pytest.mark.parametrize("part_bytes", [1 << 26, 1 << 14])
def test_rare_words_and_pairs_move_model_scores(spark, monkeypatch, part_bytes):
    monkeypatch.setattr(lm_scoring, "PART_BYTES", part_bytes)
    common, rare = "one two three " * 40_000, "a quokka naps one two"
    corpora = [[rare, "one two"], [common, rare, "two quokka", None, ""]]
    texts = ["a quokka naps", "naps quokka a", "one", "two never seen", "", None, "one two three one"]
    models = lm_scoring.fit(*(spark.createDataFrame([(t,) for t in c], "text string") for c in corpora))
    found = {r["doc_id"]: r for r in lm_scoring.score(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"), models).collect()}
    split = [[(t or "").split() for t in c] for c in corpora]
    words = [Counter(w for t in c for w in t) for c in split]
    pairs = [Counter(p for t in c for p in zip(t, t[1:])) for c in split]
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        own, means = (text or "").split(), []
        for w, p in zip(words, pairs):
            chance = lambda x: (w[x] + 1) / (w.total() + len(words[0] | words[1]) + 1)
            each = [chance(x) if a is None else 0.7 * p[a, x] / max(w[a], 1) + 0.3 * chance(x) for a, x in zip([None, *own], own)]
            means.append(-sum(map(math.log, each)) / len(own) if own else None)
        assert found[i]["n_tokens"] == len(own)
        assert [found[i]["target_loss"], found[i]["background_loss"]] == (pytest.approx(means) if own else means)
        assert found[i]["score"] == (pytest.approx(means[1] - means[0]) if own else None)


def test_edits_keep_all_other_columns(spark):
    # made up: columns named like those that the operator works with, a repeated row and nulls
    rows = [(1, "one two", 5, 6)] * 2 + [(None, None, None, 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, updated int, new int")
    trees = token_counts.count_tokens(docs.select("doc_id", "text"), token_store.default_tokenizer())
    edits = F.expr("array(named_struct('start', 0, 'stop', 0, 'new', 'so '))")
    counted = trees.withColumn("updated", F.lit(5)).withColumn("new", F.lit(6)).withColumn("kept", F.lit(7)).withColumn("edits", edits)
    found = token_counts.apply_edits(counted, token_store.default_tokenizer()).collect()
    assert Counter((r["doc_id"], r["text"], r["updated"], r["new"], r["kept"]) for r in found) == {(1, "so one two", 5, 6, 7): 2, (None, "so ", 5, 6, 7): 1}


def test_languages_agree_with_exact_sets_of_grams(spark, monkeypatch):
    monkeypatch.setattr(language, "PIECE", 50)  # so that texts are read in many pieces
    pick = random.Random(9)
    words = {lang: ["".join(pick.choices(letters, k=pick.randint(2, 7))) for _ in range(300)] for lang, letters in {"a": "abcdefgh", "b": "efghijkl", "c": "ijklmnop"}.items()}
    say = lambda lang, n: " ".join(pick.choices(words[lang], k=n))
    taught = [(lang, say(lang, 80)) for lang in words for _ in range(30)]
    filters = language.learn(spark.createDataFrame(taught, "lang string, text string"))
    exact = {lang: {int(g) for l, t in taught if l == lang for piece in language.grams(t.encode()) for g in piece} for lang in words}
    texts = [say(pick.choice("abc"), 12) + " " + say(pick.choice("abc"), 8) for _ in range(60)]
    for row in language.predict(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"), filters).collect():
        own = [int(g) for piece in language.grams(texts[row["doc_id"]].encode()) for g in piece]
        shares = {lang: sum(g in known for g in own) / len(own) for lang, known in exact.items()}
        assert row["score"] == pytest.approx(shares[row["lang_pred"]], abs=0.03)
        assert shares[row["lang_pred"]] >= max(shares.values()) - 0.03
