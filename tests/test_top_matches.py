"""Top matches against all pairs.  All vectors and records are made up for the tests."""

import random

import numpy as np
import pandas as pd
import pytest

from tidemark.operators import top_matches as T
from tidemark.plans.hiring import APPLICANT_SCHEMA, JOB_SCHEMA, PROSPECT_SCHEMA, recommend


def test_vectors_do_not_pass_through_the_driver(spark, monkeypatch):
    def refuse(*_, **__):
        raise AssertionError("rows were fetched")

    vectors = spark.createDataFrame([("a", [(0, 1.0)], None), ("b", [(1, 1.0)], ["b"])], "id string, entries array<struct<i: int, w: double>>, barred array<string>")
    with monkeypatch.context() as patch:
        for name in ("collect", "toLocalIterator", "toPandas"):
            patch.setattr(type(vectors), name, refuse)
        found = T.top_matches(vectors.withColumnRenamed("id", "query"), vectors.withColumnRenamed("id", "row"), 2, 1, "query", "row")
    assert [tuple(r) for r in found.collect()] == [("a", 1, "a", 1.0)]


@pytest.mark.parametrize("slab, block", [(512, 5000), (3, 7)])
def test_equals_all_pairs(spark, monkeypatch, slab, block):
    monkeypatch.setattr(T, "SLAB", slab)
    monkeypatch.setattr(T, "QUERY_BLOCK", block)
    monkeypatch.setattr(T, "ROW_BLOCK", 8 * block)
    rng = random.Random(slab)

    def vector():
        return [(i, rng.choice([0.25, 0.5, 0.9])) for i in sorted(rng.sample(range(9), rng.randrange(1, 5)))]

    queries = [(f"q{n}", vector()) for n in range(20)]
    rows = [(f"r{n}", vector(), rng.choice([None, [], ["q1", "q2", "other"]])) for n in range(150)]
    entries = "entries array<struct<i: int, w: double>>"
    got = T.top_matches(
        spark.createDataFrame(queries, f"query string, {entries}"),
        spark.createDataFrame(rows, f"row string, {entries}, barred array<string>").repartition(3), 9, 4, "query", "row",
    )
    want = []
    for query, q in queries:
        scored = [(-round(sum(w * dict(r).get(i, 0) for i, w in q), 6), row) for row, r, barred in rows if query not in (barred or ())]
        want += [(query, n, row, -s) for n, (s, row) in enumerate(sorted(scored)[:4], 1) if s < 0]
    assert sorted(map(tuple, got.collect())) == sorted(want)


def test_only_a_slab_of_rows_is_held_as_a_matrix(monkeypatch):
    monkeypatch.setattr(T, "SLAB", 4)
    sizes, dense = [], T._dense
    monkeypatch.setattr(T, "_dense", lambda vectors, size: sizes.append(len(vectors)) or dense(vectors, size))

    def vectors(name, entries):
        lists = {"i": [np.array(list(e), np.int32) for e in entries], "w": [np.array(list(e.values()), float) for e in entries]}
        return pd.DataFrame({name: [f"{name}{n}" for n in range(len(entries))], **lists})

    # The rows of a whole slab have no entries.
    rows = vectors("row", [{}] * 5 + [{1: 0.5}, {0: 0.2, 1: 0.4}, {2: 1.0}, {1: 0.5}]).assign(barred=None)
    best = T._best_of_block(vectors("query", [{1: 1.0}, {}]), rows, 3, 2)
    assert [tuple(r) for r in best[["query", "row", "score"]].to_numpy()] == [("query0", "row5", 0.5), ("query0", "row8", 0.5)]
    assert sizes == [2, 4, 4, 1]


def test_recommendations(spark):
    def row(schema, **values):
        return tuple(values.get(f.name) for f in schema.fields)

    def job(name, text):
        profile = tuple(text if f.name == "principais_atividades" else None for f in JOB_SCHEMA["perfil_vaga"].dataType.fields)
        return row(JOB_SCHEMA, job_id=name, perfil_vaga=profile)

    jobs = spark.createDataFrame([job("1", "JAVA e dados"), job("2", "cobol"), job("3", None), job("4", "outra coisa")], JOB_SCHEMA)
    cvs = {"a": "java dados", "b": "Java", "c": "cobol cobol", "d": None, "e": "dados", "f": "vazio"}
    people = spark.createDataFrame([row(APPLICANT_SCHEMA, applicant_id=k, cv_pt=v) for k, v in cvs.items()], APPLICANT_SCHEMA)
    applied = [("1", None, None, [(None, "a", None, None, None, None, None)]), ("2", None, None, [])]
    vocab = spark.createDataFrame([("java", 1.0, 0), ("dados", 1.0, 1), ("cobol", 2.0, 2), ("vazio", 1.0, 3)], "term string, idf double, index int")
    got = recommend(spark.createDataFrame(applied, PROSPECT_SCHEMA), jobs, people, vocab).collect()
    half = round(float(np.sqrt(0.5)), 6)
    assert sorted(map(tuple, got)) == [("1", 1, "b", half), ("1", 2, "e", half), ("2", 1, "c", 1.0)]
