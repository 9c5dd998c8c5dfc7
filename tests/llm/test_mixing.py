"""Raking against NumPy, and sampling to the fitted weights.  All rows are made up for the tests."""

import numpy as np
import pytest

from tidemark.llm.mixing import mixed, raked_weights

SCHEMA = "doc_id long, text string, lang string, source string"


def test_weights_equal_a_direct_fit(spark):
    tokens = np.random.default_rng(1).integers(1, 1000, (3, 2)).astype(float)
    goals = [np.array([0.2, 0.3, 0.5]), np.array([0.6, 0.4])]
    fitted = tokens.copy()
    for _ in range(500):
        fitted *= (goals[0] / fitted.sum(1))[:, None]
        fitted *= goals[1] / fitted.sum(0)
    cells = spark.createDataFrame([(str(i), str(j), int(tokens[i, j])) for i in range(3) for j in range(2)], "x string, y string, tokens long")
    targets = {d: spark.createDataFrame([(str(i), float(s)) for i, s in enumerate(g)], "value string, share double") for d, g in zip("xy", goals, strict=True)}
    got = {(int(r.x), int(r.y)): r.weight for r in raked_weights(cells, targets, tolerance=1e-4).collect()}
    assert got == {(i, j): pytest.approx(fitted[i, j], rel=1e-3) for i in range(3) for j in range(2)}


def test_sample_meets_the_targets(spark):
    rows = [(i, "word " * 20, ["en", "en", "en", None][i % 4], "hot" if i % 10 else "rare") for i in range(8000)]
    docs = spark.createDataFrame(rows, SCHEMA)
    shares = {
        "source": [("hot", 0.5), ("rare", 0.5)],
        "lang": [("en", 0.5), ("(none)", 0.5)],
        "topic": [("general", 1.0)],
    }
    targets = {d: spark.createDataFrame(v, "value string, share double") for d, v in shares.items()}
    got = mixed(docs, targets=targets, keep=0.1).collect()
    assert len(got) > 500 and len({r.doc_id for r in got}) == len(got)
    assert sum(r.source == "rare" for r in got) / len(got) == pytest.approx(0.5, abs=0.06)
    assert sum(r.lang is None for r in got) / len(got) == pytest.approx(0.5, abs=0.06)
    assert len(got) / len(rows) == pytest.approx(0.1, abs=0.02)


def test_odd_rows_and_empty_table(spark):
    rows = [(1, None, None, None), (1, None, None, None), (None, "", "en", "s"), (3, "a | b | c | d | e", "en", "s")]
    got = mixed(spark.createDataFrame(rows, SCHEMA), power=1.0, keep=1.0)
    assert got.columns == ["doc_id", "text", "lang", "source", "mix_topic", "mix_probability"]
    assert sorted(map(str, (r.doc_id for r in got.collect()))) == ["1", "1", "3", "None"]
    assert mixed(spark.createDataFrame([], SCHEMA)).collect() == []


def test_a_rare_source_does_not_thin_the_corpus(spark):
    rows = [(i, "word " * 20, ["en", "de"][i % 2], f"s{i % 7}") for i in range(6000)]
    common = {r.doc_id for r in mixed(spark.createDataFrame(rows, SCHEMA)).collect()}
    more = {r.doc_id for r in mixed(spark.createDataFrame([*rows, (6000, "word", "en", "only one")], SCHEMA)).collect()}
    assert 0.77 < len(common) / 6000 < 0.83
    assert len(common ^ more) <= 60 and 6000 in more


def test_columns_of_the_same_names(spark):
    docs = spark.createDataFrame([(1, "a", "en", "s", "sport", 9, "x")], SCHEMA + ", topic string, mix_topic int, mix_source string")
    got = mixed(docs, power=1.0, keep=1.0)
    assert got.columns == ["doc_id", "text", "lang", "source", "topic", "mix_source", "mix_topic", "mix_probability"]
    assert [(r.mix_topic, r.mix_source) for r in got.collect()] == [("sport", "x")]
