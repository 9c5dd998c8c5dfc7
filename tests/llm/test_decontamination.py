"""Benchmark matches on small texts that are made up for the tests."""

import re

from tidemark.llm.decontamination import benchmark_matches

ITEMS = [
    (1, "A train leaves the old station at 60 km per hour and meets Anna after 3 hours. How far did Anna travel by then?"),
    (2, "Name the river that flows through the capital of the northern province."),
    (3, "too short"),
    (4, None),
    (5, "A train leaves the old station at 60 km per hour and meets Anna after 3 hours. How far did Anna travel by then?"),
]
FILLER = "Nothing in this sentence belongs to any test and it goes on for a while. "


def matches(spark, docs):
    docs = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, item_id string")
    return {(r.doc_id, r.item_id): round(r.share, 2) for r in benchmark_matches(docs, spark.createDataFrame(ITEMS, "item_id long, text string")).collect()}


def test_verbatim_recased_and_refilled_copies(spark):
    first, second = ITEMS[0][1], ITEMS[1][1]
    changed = first.replace("60", "85.5").replace("3 hours", "12 minutes").replace("Anna", "Bertil")
    docs = [
        (10, FILLER + first + " " + FILLER),
        (11, FILLER + second.upper().replace(" ", "\n") + " " + FILLER),
        (12, FILLER + changed),
        (13, changed.replace("Bertil", "Clara", 1)),
        (14, FILLER),
        (15, None),
        (16, ""),
        (17, "Name the river that flows backwards."),
        (18, "too short"),
        (19, (FILLER + first + " ") * 3),
        (None, first),
    ]
    got = matches(spark, docs)
    assert got == {(d, i): 1.0 for d, i in [(10, 1), (10, 5), (11, 2), (12, 1), (12, 5), (19, 1), (19, 5)]}


def test_names_that_begin_sentences(spark):
    item = "Anna has 5 apples. Ben has 7 apples. Cara has 9. How many apples do they have?"
    changed = "Dora has 12 apples. Emil has 3 apples. Fay has 4. How many apples do they have?"
    docs = [(1, FILLER + item), (2, FILLER + changed), (3, changed), (4, "Question:\n" + changed), (5, item.lower()), (6, FILLER)]
    found = benchmark_matches(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert {r.doc_id: r.share for r in found.collect()} == dict.fromkeys(range(1, 6), 1.0)


def test_equals_a_plain_search_on_texts_without_slots(spark):
    words = lambda t: re.findall(r"[a-z]+", (t or "").lower())
    item = words(ITEMS[1][1])
    docs = [(n, " ".join(words(FILLER) + item[:n] + words(FILLER))) for n in range(len(item) + 1)]
    want = {(n, 2): round((n - 4) / (len(item) - 4), 2) for n in range(5, len(item) + 1) if (n - 4) / (len(item) - 4) >= 0.5}
    assert matches(spark, docs) == want


def test_empty_tables(spark):
    nothing = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    assert benchmark_matches(nothing, items).collect() == []
    assert benchmark_matches(spark.createDataFrame([(1, FILLER)], "doc_id long, text string"), items.limit(0)).collect() == []


def test_only_documents_that_may_match_are_marked_again(spark):
    text = "The farmer sells twelve fresh eggs at the market every single morning"
    docs = spark.createDataFrame([(1, text), (2, "Nothing of that kind is written here")], "doc_id long, text string")
    found = benchmark_matches(docs, spark.createDataFrame([(5, text)], "item_id long, text string"))
    assert [(r["doc_id"], r["item_id"]) for r in found.collect()] == [(1, 5)]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("regexp_replace") < plan.index("LeftSemi")
    assert "regexp_replace" not in plan[plan.index("LeftSemi") :]
