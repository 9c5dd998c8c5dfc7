"""Ranking against a plain count over all pairs.  All texts are made up for the tests."""

import math
import random
import re
from collections import Counter

import pytest

from tidemark.llm import lexical_search
from tidemark.llm.lexical_search import ranked_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def by_all_pairs(docs, items, top):
    counts = [(i, Counter(terms(t))) for i, t in docs]
    n_docs, total = sum(bool(c) for _, c in counts), sum(sum(c.values()) for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    rows = []
    for item, text in items:
        scored = []
        for doc, c in counts:
            score = 0
            for t in set(terms(text)) & set(c):
                m = 100 - 50 + (50 * sum(c.values()) * n_docs) // total
                w = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
                score += w * ((1000000000 * c[t]) // (1000 * c[t] + 20 * m))
            if score > 0:
                scored.append((-score, doc))
        rows += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scored)[:top], 1)]
    return sorted(rows)


@pytest.mark.parametrize("cells", [2_000_000, 40])
def test_equals_all_pairs(spark, monkeypatch, cells):
    monkeypatch.setattr(lexical_search, "CELLS", cells)
    monkeypatch.setattr(lexical_search, "BLOCK_ITEMS", 4)
    rng = random.Random(3)
    vocabulary = ["the", "The", "a", "B2", "été", "ÉTÉ", "x\x85y", "no\xa0break", "日本", "𝄞", "cat", "cats", "ca", "t", "rare1", "rare2"]
    marks = [" ", "  ", ",", "\n", "_", "-", "'"]

    def text(n):
        return "".join(rng.choice(vocabulary) + rng.choice(marks) for _ in range(rng.randrange(n)))

    docs = [(i, text(30)) for i in range(300)] + [(400 + i, "the same cat") for i in range(20)] + [(500, None), (501, ""), (502, "!?"), (503, "cat " * 50_000)]
    items = [(f"q{i}", text(6)) for i in range(9)] + [("null", None), ("none", "absent"), ("same", "the cat")]
    got = ranked_documents(
        spark.createDataFrame([(*d, 0) for d in docs], "doc_id long, text string, score int").repartition(5),
        spark.createDataFrame([(*i, 0) for i in items], "item_id string, text string, doc_id int"),
        top=7,
    )
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, got.collect())) == by_all_pairs(docs, items, 7)


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a word")], "doc_id long, text string"), spark.createDataFrame([("q", "word")], "item_id string, text string")
    assert ranked_documents(docs, items).count() == 1
    assert ranked_documents(docs.limit(0), items).count() == 0
    assert ranked_documents(docs, items.limit(0)).count() == 0


def test_repeated_ids(spark):
    docs = spark.createDataFrame([(1, "one cat"), (1, "one cat"), (None, "cat"), (2, "dog")], "doc_id long, text string")
    items = spark.createDataFrame([("q", "cat"), ("q", "dog")], "item_id string, text string")
    assert [(r.rank, r.doc_id) for r in ranked_documents(docs, items).orderBy("rank").collect()] == [(1, 2), (2, 1), (3, 1)]
