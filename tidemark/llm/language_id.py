"""Language of whole texts: the language family first, then the language within it.

Every decision is a vote of linear support vector machines, one for each two
families, or each two languages of a family.  They see hashed counts of
three-byte letter sequences of the whole text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LinearSVC
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.storage import stored
from tidemark.session import ship_package

UNKNOWN = "und"
SHARES = 64
BUCKETS = 2048
SAMPLE_PER_LANGUAGE = 400
# Language codes by family; a language in none of them is a family of its own.
FAMILIES = {
    "romance": "ca es fr gl it oc pt ro",
    "germanic": "af da de en fy is lb nb nl nn no sv",
    "slavic": "be bg cs hr mk pl ru sk sl sr uk",
    "uralic": "et fi hu",
    "turkic": "az kk ky tr uz",
    "indic": "bn gu hi mr ne pa ur",
}
FAMILY_OF = {language: family for family, languages in FAMILIES.items() for language in languages.split()}
# ASCII characters other than a-z become spaces.
LETTERS_ONLY = bytes(c if c >= 128 or 97 <= c <= 122 else 32 for c in range(256))


@dataclass(frozen=True)
class Decision:
    """Weights of one machine: positive scores speak for ``yes``."""

    yes: str
    no: str
    weights: np.ndarray
    offset: float


@dataclass(frozen=True)
class LanguageModel:
    """Decisions between families (under None) and between the languages of each family."""

    languages: dict[str, list[str]]
    decisions: dict[str | None, list[Decision]]


def text_features(text: str) -> np.ndarray:
    """Square roots of the counts of hashed three-byte sequences, scaled to length 1."""
    letters = np.frombuffer(b" " + text.lower().encode("utf-8", "surrogatepass").translate(LETTERS_ONLY) + b" ", np.uint8).astype(np.uint32)
    letters = letters[1:][(letters[1:] != 32) | (letters[:-1] != 32)]
    if len(letters) < 3:
        return np.zeros(BUCKETS)
    code = letters[:-2] * np.uint32(65536) + letters[1:-1] * np.uint32(256) + letters[2:]
    counts = np.sqrt(np.bincount((code * np.uint32(2654435761)) >> np.uint32(21), minlength=BUCKETS))
    return counts / np.linalg.norm(counts)


def fit_languages(docs: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Fit all machines on at most ``per_language`` rows of each language, chosen by a hash of their id.

    Rows without a language or without text are left out.
    """
    ship_package(docs.sparkSession)
    labelled = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    # Ranked within shares of a language first, so that no task gets all rows of a frequent one.
    chosen = labelled.select(id_col, lang_col, F.pmod(F.crc32(F.col(id_col).cast("string")), F.lit(SHARES)).alias("share"))
    for group in ([lang_col, "share"], [lang_col]):
        first = Window.partitionBy(*group).orderBy(F.xxhash64(id_col), id_col)
        chosen = chosen.withColumn("place", F.row_number().over(first)).where(F.col("place") <= per_language)
    chosen = chosen.drop("share")
    sample = labelled.select(id_col, text_col).join(F.broadcast(chosen), id_col).select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [text_features(text) for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.list_(pa.float64()))], names=["lang", "features"])

    rows = stored(sample.mapInArrow(features, "lang string, features array<double>")).withColumn("features", array_to_vector("features"))
    languages: dict[str, list[str]] = {}
    for (lang,) in rows.select("lang").distinct().orderBy("lang").collect():
        languages.setdefault(FAMILY_OF.get(lang, lang), []).append(lang)

    def decide(yes: str, yes_langs: list[str], no: str, no_langs: list[str]) -> Decision:
        two = rows.where(F.col("lang").isin(yes_langs + no_langs)).withColumn("label", F.col("lang").isin(yes_langs).cast("double"))
        model = LinearSVC(regParam=1e-3, maxIter=15, standardization=False).fit(two.coalesce(4).cache())
        return Decision(yes, no, model.coefficients.toArray(), model.intercept)

    families = combinations(sorted(languages), 2)
    decisions: dict[str | None, list[Decision]] = {None: [decide(a, languages[a], b, languages[b]) for a, b in families]}
    for family, members in languages.items():
        decisions[family] = [decide(a, [a], b, [b]) for a, b in combinations(members, 2)]
    return LanguageModel(languages, decisions)


def _vote(decisions: list[Decision], only: str, features: np.ndarray) -> tuple[str, float]:
    """The choice with most votes, margins breaking ties, and how sure its weakest vote was, from 0 to 1."""
    support: dict[str, list[float]] = {}
    for d in decisions:
        margin = float(features @ d.weights + d.offset)
        support.setdefault(d.yes, []).append(margin)
        support.setdefault(d.no, []).append(-margin)
    if not support:
        return only, 1.0
    best = max(sorted(support), key=lambda c: (sum(m > 0 for m in support[c]), sum(support[c])))
    return best, float(1 / (1 + np.exp(-4 * np.clip(min(support[best]), -20, 20))))


def language_of(model: LanguageModel, text: str | None) -> tuple[str, float]:
    """Predicted language and score; ``und`` and 0 for a text without a letter, or if no language was learned."""
    if not text or not model.languages or not any(map(str.isalpha, text)):
        return UNKNOWN, 0.0
    features = text_features(text)
    family, sure = _vote(model.decisions[None], next(iter(model.languages)), features)
    language, surer = _vote(model.decisions[family], model.languages[family][0], features)
    return language, min(sure, surer)


def predicted_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``lang_pred`` and ``score`` of every row, from its whole text alone."""
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return docs.select(id_col, text_col).mapInArrow(_predictor(shared), f"{id_col} {dict(docs.dtypes)[id_col]}, lang_pred string, score double")


def with_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text", name: str = "lang_pred") -> DataFrame:
    """All rows and columns of ``docs``, and the language as ``name``, which must be new; ids play no part."""
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    frame = docs.select("*", F.col(text_col).cast("string").alias(name))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([language_of(shared.value, text.as_py())[0] for text in batch.column(batch.num_columns - 1)], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], found], names=batch.schema.names)

    return frame.mapInArrow(predict, frame.schema)


def _predictor(shared) -> Callable:
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [language_of(shared.value, text.as_py()) for text in batch.column(1)]
            columns = [batch.column(0), pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, names=[batch.schema.names[0], "lang_pred", "score"])

    return predict


def is_held_out(id_col: str = "doc_id"):
    """Whether a row belongs to the fifth of the documents that nothing is learned from."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0
