"""Text features as relational jobs: per-document keywords, TF-IDF vocabularies and weights, pair cosine.

A fitted vocabulary is a small table of at most ``max_features`` terms, so
joining or broadcasting it is of a proven size.  Terms are counted with partial
aggregates.  Document vectors are sparse (document, term, weight) rows, or an
array column that depends on the row's own text alone.
"""

from __future__ import annotations

from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import materialize, written_once

TOKEN_PATTERN = r"(?U)\b\w\w+\b"


def top_keywords(docs: DataFrame, key: str, text: str, stopwords: list[str], n: int = 20, min_len: int = 3) -> DataFrame:
    """The ``n`` most frequent tokens per document (ties: first occurrence), as an ordered array.

    The text is lower-cased, characters other than a-z, à-ú, digits and white
    space are deleted, tokens in ``stopwords`` or shorter than ``min_len`` dropped.
    """
    # Joining what is kept takes a fifth of the time of replacing what is not.
    t = F.array_join(F.regexp_extract_all(F.lower(F.col(text)), F.lit(r"[a-zà-ú0-9\s]+"), 0), "")
    toks = docs.select(key, F.posexplode(F.split(F.trim(t), r"\s+")).alias("pos", "tok"))
    toks = toks.where((F.length("tok") >= min_len) & ~F.col("tok").isin(stopwords))
    counts = toks.groupBy(key, "tok").agg(F.count(F.lit(1)).alias("cnt"), F.min("pos").alias("first"))
    ranked = counts.withColumn(
        "_r", F.row_number().over(Window.partitionBy(key).orderBy(F.col("cnt").desc(), F.col("first")))
    ).where(F.col("_r") <= n)
    agg = ranked.groupBy(key).agg(F.array_sort(F.collect_list(F.struct("_r", "tok"))).alias("_k"))
    out = docs.select(key).distinct().join(agg, key, "left")
    return out.select(key, F.coalesce(F.transform("_k", lambda s: s["tok"]), F.array().cast("array<string>")).alias("keywords"))


def tokens(text: F.Column) -> F.Column:
    return F.regexp_extract_all(F.lower(text), F.lit(TOKEN_PATTERN), 0)


def term_counts(docs: DataFrame, doc_keys: list[str], text: str, pattern: str = TOKEN_PATTERN) -> DataFrame:
    """(doc_keys..., term, tf): token counts per document over the lower-cased text."""
    toks = docs.select(*doc_keys, F.explode(F.regexp_extract_all(F.lower(F.col(text)), F.lit(pattern), 0)).alias("term"))
    return toks.groupBy(*doc_keys, "term").agg(F.count(F.lit(1)).alias("tf"))


def fit_vocabulary(tf: DataFrame, n_docs, max_features: int) -> DataFrame:
    """Top ``max_features`` terms by corpus count (ties alphabetical), with df, idf and alphabetical index.

    ``idf = ln((1 + N) / (1 + df)) + 1`` (smoothed), N the number of documents.
    """
    return most_used(tf.groupBy("term").agg(F.sum("tf").alias("total"), F.count(F.lit(1)).alias("df")), n_docs, max_features)


def most_used(per_term: DataFrame, n_docs, max_features: int) -> DataFrame:
    """The vocabulary of :func:`fit_vocabulary` from ``total`` and ``df`` of every term."""
    top = per_term.orderBy(F.col("total").desc(), F.col("term")).limit(max_features)
    n = F.lit(n_docs) if not hasattr(n_docs, "alias") else n_docs
    vocab = top.select("term", "total", "df", (F.log((1 + n) / (1 + F.col("df"))) + 1).alias("idf"))
    return vocab.withColumn("index", (F.row_number().over(Window.orderBy("term")) - 1).cast("int"))


def tfidf_weights(tf: DataFrame, vocab: DataFrame, doc_keys: list[str]) -> DataFrame:
    """(doc_keys..., term, weight): tf * idf over vocabulary terms, scaled to unit length per document."""
    j = tf.join(F.broadcast(vocab.select("term", "idf")), "term")
    j = j.withColumn("w", F.col("tf") * F.col("idf"))
    norm = F.sqrt(F.sum(F.col("w") * F.col("w")).over(Window.partitionBy(*doc_keys)))
    return j.select(*doc_keys, "term", (F.col("w") / norm).alias("weight"))


def with_unit_vector(rows: DataFrame, text: str, vocab: DataFrame, out: str) -> DataFrame:
    """``rows`` with the weights of :func:`tfidf_weights` of their ``text`` as an array in vocabulary order.

    A row's array depends on its own text only, to the last bit; it is all 0 for null text.
    """
    terms = vocab.orderBy("index").select("term", "idf").collect()  # at most as many as were asked for when fitting
    if not terms:
        return rows.withColumn(out, F.array().cast("array<double>"))
    steps = [
        CountVectorizerModel.from_vocabulary([t["term"] for t in terms], inputCol="_tokens", outputCol="_counts"),
        ElementwiseProduct(scalingVec=Vectors.dense([t["idf"] for t in terms]), inputCol="_counts", outputCol="_weights"),
        Normalizer(inputCol="_weights", outputCol="_unit"),
    ]
    d = rows.withColumn("_tokens", tokens(F.coalesce(text, F.lit(""))))
    for step in steps:
        d = step.transform(d)
    return d.withColumn(out, vector_to_array("_unit")).drop("_tokens", "_counts", "_weights", "_unit")


def _pairs(rows: DataFrame, keys: list[str], left: str, right: str) -> DataFrame:
    """Both texts of each key; those of repeated keys are joined, and only these texts need to be brought together."""
    sides = ((left, "_l"), (right, "_r"))
    repeated = written_once(rows.groupBy(*keys).count().where("count > 1").select(*[F.col(k).alias(f"_{k}") for k in keys]), "repeated-keys")
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
    single = rows.join(repeated, same, "left_anti").select(*keys, *[F.coalesce(c, F.lit("")).alias(side) for c, side in sides])
    joined = rows.join(repeated, same, "left_semi").groupBy(*keys).agg(*[F.array_join(F.collect_list(c), " ").alias(side) for c, side in sides])
    return single.unionByName(joined)


def _cosines(rows: DataFrame, docs: DataFrame, keys: list[str], vocab: DataFrame) -> DataFrame:
    d = with_unit_vector(with_unit_vector(docs, "_l", vocab, "_lv"), "_r", vocab, "_rv")
    dot = F.aggregate(F.zip_with("_lv", "_rv", lambda a, b: a * b), F.lit(0.0), lambda total, x: total + x)
    return rows.select(*keys).join(d.select(*keys, dot.alias("cosine")), keys, "left").select(
        *keys, F.coalesce("cosine", F.lit(0.0)).alias("cosine"))


def pair_cosine(rows: DataFrame, keys: list[str], left: str, right: str, max_features: int = 500):
    """Cosine between the ``left`` and ``right`` texts of each row in one TF-IDF space fitted on both.

    Returns (scores, vocabulary).  The corpus stacks both texts of every row
    (repeats included); a row with no vocabulary term on a side scores 0.
    """
    docs = materialize(_pairs(rows, keys, left, right))
    vocab = fit_pair_vocabulary(docs, rows.count() * 2, max_features)
    return _cosines(rows, docs, keys, vocab), vocab


def fit_pair_vocabulary(docs: DataFrame, n_docs: int, max_features: int) -> DataFrame:
    """The vocabulary of both texts of ``docs``.  A term leaves a task once, not once for each document that has it."""
    found = docs.select(F.explode(F.array("_l", "_r")).alias("_text")).select(tokens(F.col("_text")).alias("_t"))
    uses = F.concat(F.transform("_t", lambda t: F.struct(t.alias("term"), F.lit(0).alias("first"))),
                    F.transform(F.array_distinct("_t"), lambda t: F.struct(t.alias("term"), F.lit(1).alias("first"))))
    per_term = found.select(F.explode(uses).alias("u")).groupBy("u.term").agg(
        F.count_if(F.col("u.first") == 0).alias("total"), F.sum("u.first").alias("df"))
    return materialize(most_used(per_term, n_docs, max_features))


def apply_pair_cosine(rows: DataFrame, keys: list[str], left: str, right: str, vocab: DataFrame) -> DataFrame:
    """Cosine of each row's two texts in an already fitted TF-IDF space (no refit)."""
    return _cosines(rows, _pairs(rows, keys, left, right), keys, vocab)
