"""The operators applied to the landed text tables with production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.chats import chat_texts
from tidemark.llm.decontamination import benchmark_matches
from tidemark.llm.fill_in_middle import fill_in_middle
from tidemark.llm.language_id import fit_languages, is_held_out, predicted_languages
from tidemark.llm.lexical_search import ranked_documents
from tidemark.llm.licences import licence_matches
from tidemark.llm.line_quality import clean_lines
from tidemark.llm.line_windows import without_repeated_passages
from tidemark.llm.main_text import main_texts
from tidemark.llm.mixing import mixed
from tidemark.llm.near_duplicates import near_duplicates
from tidemark.llm.pieces import piece_ids, piece_texts
from tidemark.llm.storage import new_folder
from tidemark.llm.text_frames import write_text_frames
from tidemark.llm.token_store import token_checksums, write_token_store
from tidemark.sources.tables import load_table


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their five-word shingles, and the one kept of each."""
    return near_duplicates(load_table(spark, data_dir, "documents"), percent=85)


def token_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place, length and checksum of every document's token ids, read back from a new token store."""
    path = new_folder(spark, "tokens")
    write_token_store(load_table(spark, data_dir, "documents"), path)
    return token_checksums(spark, path)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the share of the item found."""
    return benchmark_matches(load_table(spark, data_dir, "documents"), load_table(spark, data_dir, "benchmark"))


def texts_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Document texts without the passages that an earlier document has."""
    return without_repeated_passages(load_table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return main_texts(load_table(spark, data_dir, "pages").select("page_id", "url", "html"))


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones."""
    docs = load_table(spark, data_dir, "documents")
    found = predicted_languages(docs, fit_languages(docs.where(~is_held_out())))
    return found.select("doc_id", is_held_out().alias("held_out"), "lang_pred", "score")


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged conversations as training texts, without those that a longer one begins with."""
    return chat_texts(load_table(spark, data_dir, "conversations"))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents sampled so that rare sources, languages and topics weigh more."""
    return mixed(load_table(spark, data_dir, "documents"))


def licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that are, or have lines that are, a known licence or licence notice."""
    return licence_matches(load_table(spark, data_dir, "documents"))


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics of every document, and whether it stays after cleaning by line."""
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "lost"]
    return clean_lines(load_table(spark, data_dir, "documents")).select(*columns)


def piece_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and digest of every document's sentencepiece ids, and the digest of the text they decode to."""
    encoded = piece_texts(piece_ids(load_table(spark, data_dir, "documents")))
    ids = F.concat_ws(" ", F.col("ids").cast("array<string>"))
    digests = F.sha2(ids, 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256")
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), *digests)


def middles_to_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each document is rearranged for filling in its middle, with digests of the output and the rebuilt text."""
    path = new_folder(spark, "texts")
    write_text_frames(load_table(spark, data_dir, "documents"), path)
    return fill_in_middle(spark.read.parquet(path)).drop("frames", "ends")


def documents_like_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that share the most telling terms with each benchmark item."""
    return ranked_documents(load_table(spark, data_dir, "documents"), load_table(spark, data_dir, "benchmark"))
