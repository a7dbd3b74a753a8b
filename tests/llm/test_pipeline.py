"""The corpus pipeline as a whole, and what it may not hold in memory, on texts made up for the tests."""

import random

import corpus_pipeline
from quarry.llm import language

SENTENCES = {"en": "the cat and the dog walked over there while nobody was looking at them",
             "de": "der hund und die katze gingen nicht weit weil niemand auf sie wartete"}


def prose(lang, seed, n):
    draw = random.Random(seed)
    return " ".join(draw.choice(SENTENCES[lang].split()) + draw.choice(["", "", str(seed)]) for _ in range(n))


def test_each_stage_takes_effect_and_clean_documents_stay(spark, tmp_path):
    clean = [(i, prose(lang, i, 120), lang) for i, lang in enumerate(["en", "de"] * 20)]
    shared = prose("en", 900, 70)
    docs = clean + [(100, clean[3][1], "de"), (101, clean[3][1] + " x", "de"),  # copies
                    (102, "123 456 !!", "en"), (103, None, None), (104, "", "en"),  # no language
                    (105, prose("en", 901, 100) + " " + shared, "en"), (106, prose("en", 902, 100) + " " + shared, "en"),
                    (107, prose("en", 903, 100) + " password = 'hunter2000'", "en")]  # a secret made up for the test
    rows = [(i, t, lang, "web", len(t or ""), "kept", i, 1.5, "s") for i, t, lang in docs]
    extra = "language string, group_id long, n_removed double, secrets string"  # names that operators use
    spark.createDataFrame(rows, f"doc_id long, text string, lang string, source string, n_chars int, {extra}") \
        .repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    before = spark.read.parquet(f"{tmp_path}/documents.parquet")
    seen, table = {}, before
    for i, (name, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, table, str(tmp_path)).write.parquet(f"{tmp_path}/{i}")
        table = spark.read.parquet(f"{tmp_path}/{i}")
        assert table.schema == before.schema
        assert table.filter("language != 'kept' or group_id != doc_id or n_removed != 1.5 or secrets != 's'").count() == 0
        seen[name] = {r.doc_id: r.text for r in table.collect()}
    ids = {i for i, *_ in clean}
    assert set(seen["language_id"]) == ids | {100, 101, 105, 106, 107}
    assert set(seen["near_duplicates"]) == ids | {105, 106, 107}
    assert shared in seen["substring_dedup"][105] and shared not in seen["substring_dedup"][106]
    assert "hunter2000" not in seen["secret_scans"][107] and all(seen["secret_scans"][i] == t for i, t, _ in clean)
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in packed} == ids | {105, 106, 107}


def test_empty_tables(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars int").write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_junk_in_place_of_a_language_is_not_learned(spark):
    rows = [(prose("en", i, 9), f"junk{i}") for i in range(5000)] + [(prose("de", 1, 9), "de-AT"), (prose("en", 2, 9), "EN")]
    model = language.fit_language_model(spark.createDataFrame(rows, "text string, lang string"))
    assert model.languages == ("de", "en") and model.weights.nbytes < 2 << 20
