"""Near duplicates against a comparison of every two texts.  All texts are made up for the tests."""

import random
import re

import pytest

from tidemark.llm.near_duplicates import bands_for, near_duplicates

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text):
    words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORDS.findall(text or "")]
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def expected(rows, percent):
    sets = [shingles(t) for _, t in rows]
    parent = list(range(len(rows)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in range(len(rows)):
        for j in range(i):
            common = len(sets[i] & sets[j])
            if common and 100 * common >= percent * len(sets[i] | sets[j]):
                parent[root(i)] = root(j)
    least = {}
    for i, (k, _) in enumerate(rows):
        least[root(i)] = min(least.get(root(i), k), k)
    return {k: (len(sets[i]), least[root(i)], k == least[root(i)]) for i, (k, _) in enumerate(rows)}


def corpus():
    rng = random.Random(5)
    vocabulary = ["w%d" % i for i in range(400)] + ["É", "ß", "日本", "Ab"]
    text = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    rows = [(1, None), (2, ""), (3, " \t\n"), (4, "one two"), (5, "One\ttwo"), (6, "one"), (7, "a b c d e")]
    shared = text(60)
    for group in range(12):
        base = text(rng.choice([40, 150, 300]))
        for _ in range(rng.choice([2, 3, 40])):
            words = list(base)
            for _ in range(rng.randrange(6)):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
            rows.append((len(rows) + 1, rng.choice([" ", "\n", "  "]).join(words)))
    rows += [(len(rows) + 1 + i, " ".join(shared + text(100))) for i in range(40)]
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("percent", [80, 85])
def test_components_equal_those_of_all_pairs(spark, percent):
    rows = corpus()
    docs = spark.createDataFrame([(k, t, 0) for k, t in rows], "doc_id long, text string, component_id int")
    got = {r[0]: (r[1], r[2], r[3]) for r in near_duplicates(docs, percent).collect()}
    assert got == expected(rows, percent)


def test_groups_larger_than_a_block(spark, monkeypatch):
    monkeypatch.setattr("tidemark.llm.near_duplicates.BLOCK_NODES", 7)
    rows = corpus()
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r[0]: (r[1], r[2], r[3]) for r in near_duplicates(docs, 85).collect()} == expected(rows, 85)


def test_empty_table_null_ids_and_repeated_rows(spark):
    schema = "doc_id long, text string"
    assert near_duplicates(spark.createDataFrame([], schema)).collect() == []
    text = "one two three four five six"
    rows = near_duplicates(spark.createDataFrame([(None, text), (3, text), (3, text), (9, text)], schema)).collect()
    assert sorted(((r.doc_id or 0), r.component_id, r.kept) for r in rows if r.doc_id) == [(3, 3, True), (3, 3, True), (9, 3, False)]
    assert len(rows) == 4


def test_tables_grow_as_the_threshold_falls():
    assert bands_for(0.85) < bands_for(0.8)
    assert 2 * (1 - 0.85**3) ** bands_for(0.85) <= 1e-5
