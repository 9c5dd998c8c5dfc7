"""Stages of the corpus pipeline on rows that are made up for the tests."""

import random

import corpus_pipeline
from corpus_pipeline import identify_language


def test_language_stage_keeps_every_row_with_letters(spark):
    schema = "doc_id long, text string, lang string, source string"
    rows = [(None, "some words", None, "a"), (1, "some words", None, "a"), (1, "other words", None, "b"), (2, "12 !", None, "a"), (3, None, None, "a")]
    for known, lang in (([], "und"), ([(4, "more words", "en", "a")], "en")):
        docs = spark.createDataFrame(rows + known, schema)
        got = [tuple(r) for r in identify_language(spark, docs, "").collect()]
        assert sorted(got, key=str) == sorted([(i, t, lang, s) for i, t, _, s in rows[:3] + known], key=str)


def test_language_stage_with_a_column_of_the_same_name(spark):
    docs = spark.createDataFrame([(1, "some words", None, "a", 7)], "doc_id long, text string, lang string, source string, lang_pred int")
    assert [tuple(r) for r in identify_language(spark, docs, "").collect()] == [(1, "some words", "und", "a", 7)]


def test_all_stages_in_a_row(spark, out_dir):
    rng = random.Random(8)

    def words(n):
        return [f"{rng.choice('bdfgklmn')}{rng.choice('aeiou')}{rng.choice('bdfgklmn')}{rng.choice('aeiou')}{rng.choice('st')}" for _ in range(n)]

    question = " ".join(words(60))
    base = words(200)
    rows = [(i, " ".join(words(80)), "en", "a") for i in range(40)]
    rows += [(100 + i, " ".join([*base[: 190 + i], *words(2)]), "en", "a") for i in range(4)]  # near copies of each other
    rows += [(200, " ".join([*words(20), question, *words(20)]), "en", "a"), (300, "1 2 3", "en", "a"), (301, None, "en", "a")]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").write.parquet(f"{out_dir}/documents.parquet")
    spark.createDataFrame([("q", question)], "item_id string, text string").write.parquet(f"{out_dir}/benchmark.parquet")
    got = corpus_pipeline.run(spark, out_dir).collect()
    ids = {r.doc_id for r in got}
    assert len(ids) == len(got) and ids <= {*range(40), 100} and len(ids) >= 25
    assert all(r.n_tokens > 80 for r in got)
