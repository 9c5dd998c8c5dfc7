"""Removal of repeated passages against a direct search.  All lines are made up for the tests."""

import random

from tidemark.llm.line_windows import without_repeated_passages


def expected(docs):
    seen, gone = set(), {}
    for k, text in sorted((d for d in docs if d[0] is not None), key=lambda d: d[0]):
        lines = (text or "").split("\n")
        full = [i for i, line in enumerate(lines) if line.strip(" ")]
        cut = gone.setdefault(k, set())
        for a in range(len(full) - 2):
            key = tuple(lines[i].strip(" ") for i in full[a : a + 3])
            if key in seen:
                cut.update(range(full[a], full[a + 2] + 1))
            seen.add(key)
    return {
        k: None if t is None else "\n".join(line for i, line in enumerate(t.split("\n")) if i not in gone.get(k, ())) for k, t in docs
    }


def test_equals_a_direct_search(spark):
    rng = random.Random(1)
    pool = ["line %d" % i for i in range(9)] + ["", "  ", " line 1 "]
    docs = [(i, "\n".join(rng.choice(pool) for _ in range(rng.randrange(12)))) for i in range(60)]
    docs += [(90, None), (91, ""), (92, "a\na\na\na\na"), (None, "a\na\na\na\na")]
    frame = spark.createDataFrame([(k, t, 1) for k, t in docs], "doc_id long, text string, id int")
    got = {r.doc_id: r for r in without_repeated_passages(frame).collect()}
    want = expected(docs)
    assert {k: r.text for k, r in got.items()} == want
    assert got[92].text == "a" and (got[92].n_lines, got[92].n_removed) == (5, 4)
    assert sum(r.n_removed for r in got.values()) > 50


def test_no_line_disappears(spark):
    passage = "first\nsecond\n\nthird\nfourth"
    docs = [(1, "own 1\n" + passage), (2, passage + "\nown 2"), (2, passage + "\nown 2"), (3, "second\nthird\nfourth\nown 2"), (4, "first\nsecond")]
    got = without_repeated_passages(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.text) for r in got) == [(1, docs[0][1]), (2, "own 2"), (2, "own 2"), (3, ""), (4, "first\nsecond")]


def test_empty_table(spark):
    assert without_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_long_passages_within_lines(spark):
    rng = random.Random(2)
    prose = lambda n: " ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(n))
    paragraph, endless, phrase = f"{prose(12)}. {prose(30)}. {prose(15)}.", prose(51), prose(12)
    docs = [
        (1, f"{paragraph}\n{phrase}"),
        (2, paragraph),
        (3, f"Own start. {paragraph} Own end.\nlast"),
        (4, f"{prose(20)} {endless} {prose(20)}"),
        (5, f"{prose(9)} {endless} {prose(9)}"),
        (6, f"{prose(9)} {phrase} {prose(9)}"),
        (7, f"Other start. {paragraph}\nlast"),
    ]
    got = {r.doc_id: r for r in without_repeated_passages(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert [got[k].text for k in (1, 4, 6)] == [docs[k - 1][1] for k in (1, 4, 6)]
    assert (got[2].text, got[2].n_removed) == ("", 1)
    assert (got[3].text, got[3].n_removed) == ("Own start. Own end.\nlast", 0)
    assert got[7].text == "Other start. \nlast"
    assert len(got[5].text.split()) <= 18 + 51 - 20
