"""From raw documents to token ids: a chain of stages, each written as a table and read by the next.

Every stage takes the session, the documents that are left, and the folder of
landed tables, and works on all of them.  All but the last return whole rows of
documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.decontamination import benchmark_matches
from tidemark.llm.language_id import fit_languages, with_languages
from tidemark.llm.mixing import mixed
from tidemark.llm.near_duplicates import near_duplicates
from tidemark.llm.storage import new_folder, sized, stored
from tidemark.llm.token_store import token_checksums, write_token_store
from tidemark.sources.tables import load_table


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null or has no letter; fill in missing languages.

    Without any document of a known language, missing ones become ``und``.
    """
    name = "predicted" + "_" * max(map(len, docs.columns))  # longer than any column
    found = with_languages(docs, fit_languages(docs), name=name).where(F.col("text").rlike(r"\p{L}"))
    return found.withColumn("lang", F.coalesce("lang", name)).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word shingles."""
    gone = stored(near_duplicates(docs, percent=80).where("not kept").select("doc_id").distinct(), "copies")
    return docs.join(sized(gone), "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    leaks = stored(benchmark_matches(docs, load_table(spark, sf_dir, "benchmark")).select("doc_id").distinct(), "leaks")
    return docs.join(sized(leaks), "doc_id", "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents so that rare sources, languages and topics weigh more."""
    return mixed(docs).select(*docs.columns)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token store and return the place, length and checksum of each document's ids."""
    path = new_folder(spark, "tokens")
    write_token_store(docs, path)
    return token_checksums(spark, path)


STAGES = [
    ("language", identify_language),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("tokens", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = load_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
