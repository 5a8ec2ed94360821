"""Each stage of the pipeline keeps and drops the rows it should.  All texts and addresses are made up for the tests."""

import random

import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"
KINDS = {"aa": ["kuta", "moru", "sil"], "bb": ["weth", "grind", "osk"], "cc": ["ñalé", "çion", "érà"]}


def table(spark, texts, lang="aa"):
    return spark.createDataFrame([(i, t, lang, "s", len(t or "")) for i, t in texts], SCHEMA)


def ids(df):
    return sorted(r.doc_id for r in df.collect())


def test_languages(spark):
    rng = random.Random(1)
    known = [(i, " ".join(rng.choices(KINDS[k], k=60)), k, "s", 9) for i, k in enumerate(list(KINDS) * 100)]
    odd = [(900, None, None, "s", 0), (901, "12 ## 7", "aa", "s", 7), (902, "", "bb", "s", 0)]
    docs = spark.createDataFrame(known + odd, SCHEMA)
    kept = pipeline.keep_known_languages(spark, docs, "")
    assert kept.columns == docs.columns
    assert ids(kept) == list(range(300))
    assert pipeline.keep_known_languages(spark, docs.limit(0), "").count() == 0


def test_one_of_each_group_stays(spark):
    rng = random.Random(2)
    text, other = (" ".join(f"w{rng.randrange(10**6)}" for _ in range(80)) for _ in "ab")
    docs = table(spark, [(5, text), (3, text + " more"), (3, text + " more"), (7, other), (8, None), (9, ""), (9, "")])
    assert ids(pipeline.keep_one_of_each_group(spark, docs, "")) == [3, 7, 8, 9]


def test_benchmark_texts_go(spark, scratch):
    rng = random.Random(3)
    item = " ".join(f"w{rng.randrange(10**6)}" for _ in range(20))
    spark.createDataFrame([("a", item)], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs = table(spark, [(1, f"before {item} after"), (2, "before after"), (3, None)])
    assert ids(pipeline.drop_benchmark_texts(spark, docs, scratch)) == [2, 3]


def test_personal_data_is_masked(spark):
    docs = table(spark, [(1, "Mail jo@mail.example.com."), (2, "clean"), (3, None)])
    got = {r.doc_id: (r.text, r.n_chars) for r in pipeline.mask_personal_data(spark, docs, "").collect()}
    assert got == {1: ("Mail [email].", 13), 2: ("clean", 5), 3: (None, None)}


def test_packing_takes_every_document(spark):
    docs = table(spark, [(i, "la mi " * i) for i in range(50)])
    pieces = pipeline.pack_sequences(spark, docs, "").collect()
    assert {p.doc_id for p in pieces} == set(range(50))
    assert [name for name, _ in pipeline.STAGES] == ["language", "near copies", "benchmark texts", "personal data", "packing"]
    assert sum(p.length for p in pieces) == pytest.approx(max(p.sequence_id * 4096 + p.offset + p.length for p in pieces))
