"""Language prediction on texts of invented words, made up for the tests."""

import random

from tidemark.llm.language_id import fit_languages, is_held_out, language_of, predicted_languages

SYLLABLES = {"en": "the th ing ea sh wh ly", "de": "sch ung keit der ü ei ch", "fr": "eau ç ê que oi la é", "es": "ción ñ rr os el ue ll", "ja": "日 本 語 の は を に"}


def corpus(n):
    rng = random.Random(1)
    word = lambda lang: "".join(rng.choice(SYLLABLES[lang].split()) for _ in range(rng.randrange(1, 4)))
    langs = [rng.choice(list(SYLLABLES)) for _ in range(n)]
    return [(i, " ".join(word(lang) for _ in range(rng.randrange(5, 60))), lang) for i, lang in enumerate(langs)]


def test_held_out_accuracy_and_texts_without_letters(spark):
    rows = corpus(800) + [(1000, None, "en"), (1001, "12 _ !?", "en"), (1002, "", None), (1003, corpus(5)[0][1], None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = fit_languages(docs.where(~is_held_out()), per_language=60)
    truth = {r.doc_id: (r.lang, r.h) for r in docs.select("doc_id", "lang", is_held_out().alias("h")).collect()}
    got = {r.doc_id: r for r in predicted_languages(docs, model).collect()}
    assert len(got) == len(rows)
    held = [k for k, (_, h) in truth.items() if h and k < 800]
    assert len(held) > 100 and sum(got[k].lang_pred == truth[k][0] for k in held) >= 0.98 * len(held)
    assert all(0 <= r.score <= 1 for r in got.values())
    assert [(got[k].lang_pred, got[k].score) for k in (1000, 1001, 1002)] == [("und", 0.0)] * 3


def test_few_labels(spark):
    schema = "doc_id long, text string, lang string"
    nothing = fit_languages(spark.createDataFrame([], schema))
    assert language_of(nothing, "some words") == ("und", 0.0)
    single = fit_languages(spark.createDataFrame([(1, "some words", "en")], schema))
    assert language_of(single, "other words") == ("en", 1.0)
    assert language_of(single, "½ ² 3 _ !") == ("und", 0.0)
