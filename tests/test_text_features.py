"""TF-IDF cosine checked against a direct NumPy computation on rows the test builds."""

import math
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tidemark.operators import text_features as TF

ROWS = [
    ("a", 1, "python spark dados python", "dados spark engenharia"),
    ("a", 2, "vendas atendimento cliente", "spark python"),
    ("b", 1, "", "dados dados dados"),
    ("b", 2, "python python python", "python"),
    ("c", 1, "x y z", "gestao de projetos"),
    ("c", 2, "python spark dados python", "dados spark engenharia"),
]


def _brute(rows, max_features):
    docs = [(k, p, side, text) for k, p, left, right in rows for side, text in (("l", left), ("r", right))]
    tfs = [Counter(re.findall(r"\b\w\w+\b", t.lower())) for *_, t in docs]
    total, df = Counter(), Counter()
    for c in tfs:
        total.update(c)
        df.update(set(c))
    vocab = sorted(total, key=lambda t: (-total[t], t))[:max_features]
    n = len(docs)
    idf = {t: math.log((1 + n) / (1 + df[t])) + 1 for t in vocab}
    vecs = []
    for c in tfs:
        v = np.array([c[t] * idf[t] for t in vocab], dtype=float)
        norm = np.linalg.norm(v)
        vecs.append(v / norm if norm > 0 else v)
    return {(rows[i][0], rows[i][1]): float(vecs[2 * i] @ vecs[2 * i + 1]) for i in range(len(rows))}


def test_pair_cosine_matches_direct_computation(spark):
    df = spark.createDataFrame(ROWS, "k string, p int, left string, right string")
    for max_features in (3, 500):
        scores, vocab = TF.pair_cosine(df, ["k", "p"], "left", "right", max_features)
        got = {(r["k"], r["p"]): r["cosine"] for r in scores.collect()}
        want = _brute(ROWS, max_features)
        assert set(got) == set(want)
        for key, value in want.items():
            assert abs(got[key] - value) < 1e-12, (key, got[key], value)
        assert vocab.count() == min(max_features, len({t for r in ROWS for s in r[2:] for t in s.split() if len(t) > 1}))


def test_pair_cosine_joins_the_texts_of_repeated_keys(spark):
    rows = [("a", 1, "red", None), ("a", 1, "blue", "red blue"), ("a", 2, "red", "red"), (None, 1, "blue", "red"), (None, 1, "red", "red"), ("b", 1, None, "")]
    df = spark.createDataFrame(rows, "k string, n int, l string, r string")
    scores, vocab = TF.pair_cosine(df, ["k", "n"], "l", "r")
    assert sorted((r["k"] or "", r["n"], round(r["cosine"], 9)) for r in scores.collect()) == [
        ("", 1, 0.0), ("", 1, 0.0), ("a", 1, 1.0), ("a", 1, 1.0), ("a", 2, 1.0), ("b", 1, 0.0)]
    assert {r["term"]: (r["total"], r["df"]) for r in vocab.collect()} == {"red": (7, 6), "blue": (3, 3)}


def test_texts_of_a_single_key_stay_in_their_partition(spark):
    df = spark.createDataFrame([(f"k{i % 19}", f"text {i}", None) for i in range(20)], "k string, l string, r string")
    at = {r["k"]: r["at"] for r in df.select("k", F.spark_partition_id().alias("at")).collect()}
    docs = TF._pairs(df, ["k"], "l", "r").select("k", F.spark_partition_id().alias("at")).collect()
    assert len(set(at.values())) > 1 and len(docs) == 19
    assert all(r["at"] == at[r["k"]] for r in docs if r["k"] != "k0")


def test_unit_vectors_equal_the_weights_and_do_not_depend_on_other_rows(spark):
    # Made-up texts with many equal sums in another order.
    words = ["ab", "cd", "ef", "gh", "ij"]
    texts = [(i, " ".join(words[(i + j) % 5] for j in range(i % 7))) for i in range(40)] + [(40, None)]
    docs = spark.createDataFrame(texts, "k int, text string")
    counts = TF.term_counts(docs, ["k"], "text")
    vocab = TF.fit_vocabulary(counts, 41, 4).cache()
    weights = {(r["k"], r["term"]): r["weight"] for r in TF.tfidf_weights(counts, vocab, ["k"]).collect()}
    terms = [r["term"] for r in vocab.orderBy("index").collect()]
    every = {r["k"]: r["v"] for r in TF.with_unit_vector(docs, "text", vocab, "v").collect()}
    assert len(every) == 41
    for k, vector in every.items():
        assert all(abs(x - weights.get((k, t), 0.0)) < 1e-12 for x, t in zip(vector, terms, strict=True))
    some = TF.with_unit_vector(docs.where("k % 3 = 0").repartition(7), "text", vocab, "v").collect()
    assert all(r["v"] == every[r["k"]] for r in some)
