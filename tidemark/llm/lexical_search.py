"""Ranks all documents for each of a set of short texts by the terms they share.

The terms of the searched items form one Aho-Corasick automaton.  It counts
them directly in each text, so no index of the documents is built: a first scan
finds how many documents hold each term, a second one scores.

A term is a longest run of ASCII letters, digits and non-ASCII characters, with
only A-Z in lower case.  With N documents that have a term, L terms in them
with repeats, n terms in one document, df documents that hold a term and tf
occurrences of it in the document, the score of an item is the sum over its
distinct terms of ``w * (10**9 * tf // (1000 * tf + 20 * m))``, where ``w`` is
``floor(1000 * ln((2 * N + 2) / (2 * df + 1)))`` and ``m`` is
``50 + 50 * n * N // L``.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import ship_package

FOLD = bytes(c + 32 if 65 <= c <= 90 else c if chr(c).isalnum() or c > 127 else 32 for c in range(256))
BLOCK_ITEMS = 1_000
BLOCK_CHARS = 4_000_000
CELLS = 2_000_000
DOCUMENTS, WORDS = -1, -2
Block = tuple[list, list[str], np.ndarray, np.ndarray]


def _folded(text: str | None) -> bytes:
    return (text or "").encode("utf-8").translate(FOLD)


def _blocks(items: DataFrame) -> Iterator[Block]:
    """Items with their terms, as many at a time as one automaton and one score table should hold."""
    held: dict[object, set[bytes]] = {}
    size = 0
    for item, text in items.toLocalIterator():
        terms = set(_folded(text).split())
        if not terms:
            continue
        if held and item not in held and (len(held) >= BLOCK_ITEMS or size > BLOCK_CHARS):
            yield _block(held)
            held, size = {}, 0
        held[item] = held.get(item, set()) | terms
        size += len(text or "")
    if held:
        yield _block(held)


def _block(held: dict[object, set[bytes]]) -> Block:
    terms = sorted(set().union(*held.values()))
    place = {term: n for n, term in enumerate(terms)}
    pairs = sorted((place[term], n) for n, own in enumerate(held.values()) for term in own)
    of_term, item = np.array(pairs, np.int64).reshape(-1, 2).T
    return list(held), [t.decode("utf-8") for t in terms], np.searchsorted(of_term, np.arange(len(terms) + 1)), item


class TermCounter:
    """Counts given terms in whole texts with an automaton that accepts them only between boundaries."""

    def __init__(self, terms: list[str]):
        self.automaton = ahocorasick.Automaton()
        for n, term in enumerate(terms):
            self.automaton.add_word(f" {term} ", n)
        self.automaton.make_automaton()

    def count(self, text: str | None) -> tuple[int, Counter]:
        """All terms of ``text`` with repeats, and the occurrences of each given one."""
        raw = _folded(text)
        return len(raw.split()), Counter(map(itemgetter(1), self.automaton.iter(f" {raw.decode('utf-8')} ")))


def _statistics(texts: DataFrame, block) -> dict[int, int]:
    """Documents that hold each term of the block, all documents with a term, and all their terms."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, counter = Counter(), TermCounter(block.value[1])
        for batch in batches:
            for text in batch.column(1):
                n, found = counter.count(text.as_py())
                total.update(found.keys())
                total[DOCUMENTS] += n > 0
                total[WORDS] += n
        yield pa.RecordBatch.from_arrays([pa.array(total.keys(), pa.int32()), pa.array(total.values(), pa.int64())], names=["term", "n"])

    return dict(texts.mapInArrow(count, "term int, n long").groupBy("term").agg(F.sum("n")).collect())


class _Best:
    """The highest-scoring documents of each item among those seen so far."""

    def __init__(self, items: int, top: int):
        self.top, self.floor = top, np.ones(items, np.int64)
        self.item, self.score, self.doc = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)

    def add(self, scores: np.ndarray, docs: np.ndarray) -> None:
        """Take in ``scores``, one row for each document and one column for each item."""
        floor = self.floor
        if len(docs) > self.top:
            floor = np.maximum(floor, np.partition(scores, -self.top, axis=0)[-self.top])
        row, item = np.nonzero(scores >= floor)
        item = np.concatenate((self.item, item))
        score, doc = np.concatenate((self.score, scores[row, item[len(self.item) :]])), np.concatenate((self.doc, docs[row]))
        order = np.lexsort((doc, -score, item))
        item, score, doc = item[order], score[order], doc[order]
        place = np.arange(len(item)) - np.searchsorted(item, item)
        keep = place < self.top
        self.item, self.score, self.doc = item[keep], score[keep], doc[keep]
        last = place == self.top - 1
        self.floor[item[last]] = score[last]


def ranked_documents(docs: DataFrame, items: DataFrame, top: int = 50, id_col: str = "doc_id", item_col: str = "item_id") -> DataFrame:
    """The ``top`` documents of each item: ``item_col``, ``rank`` from 1, ``id_col`` (a long) and ``score``.

    Equal scores are in order of document id.  Scores of 0 are left out, so an
    item without terms, or whose terms occur nowhere, has no row.  Both tables
    need a column ``text``; a null text has no terms.  Rows with one item id
    count as one item; rows with one document id count as documents of their
    own.  Documents without an id are not searched but count in the statistics.

    Items are searched in blocks of at most ``BLOCK_ITEMS``, each in two scans
    of the documents, so their number is not limited by memory.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts, found = docs.select(F.col(id_col).cast("long").alias("doc"), "text"), None
    for block in _blocks(items.select(item_col, "text")):
        shared = spark.sparkContext.broadcast(block)
        best = _block_scores(texts, shared, _statistics(texts, shared), top)
        names = spark.createDataFrame(list(enumerate(block[0])), f"item int, name {items.schema[item_col].dataType.simpleString()}")
        named = best.join(F.broadcast(names), "item").select(F.col("name").alias(item_col), "doc", "score")
        found = named if found is None else found.unionByName(named)
    if found is None:
        no_item = F.lit(None).cast(items.schema[item_col].dataType).alias(item_col)
        found = texts.select(no_item, "doc", F.lit(0).cast("long").alias("score")).limit(0)
    order = Window.partitionBy(item_col).orderBy(F.desc("score"), "doc")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select(item_col, "rank", F.col("doc").alias(id_col), "score")


def _block_scores(texts: DataFrame, block, statistics: dict[int, int], top: int) -> DataFrame:
    """The best documents of each task for each item of the block."""
    n_docs, n_words = statistics.get(DOCUMENTS, 0), statistics.get(WORDS, 0)
    weights = [math.floor(1000 * math.log((2 * n_docs + 2) / (2 * statistics.get(t, 0) + 1))) for t in range(len(block.value[1]))]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, _, starts, item_of = block.value
        counter, weight, best = TermCounter(block.value[1]), np.array(weights, np.int64), _Best(len(names), top)
        size = max(1, CELLS // len(names))

        def close(ids: list[int], lengths: list[int], counts: list[Counter]) -> None:
            row = np.repeat(np.arange(len(ids)), [len(c) for c in counts])
            term = np.fromiter((t for c in counts for t in c), np.int64, len(row))
            tf = np.fromiter((n for c in counts for n in c.values()), np.int64, len(row))
            m = 50 + 50 * np.array(lengths, np.int64) * n_docs // max(n_words, 1)
            value = weight[term] * (10**9 * tf // (1000 * tf + 20 * m[row]))
            times = starts[term + 1] - starts[term]
            first = np.repeat(starts[term] - np.cumsum(times) + times, times)
            cell = np.repeat(row, times) * len(names) + item_of[first + np.arange(len(first))]
            scores = np.zeros(len(ids) * len(names), np.int64)
            np.add.at(scores, cell, np.repeat(value, times))
            best.add(scores.reshape(len(ids), -1), np.array(ids, np.int64))

        ids, lengths, counts = [], [], []
        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                n, found = counter.count(text.as_py())
                if found and doc is not None:
                    ids.append(doc)
                    lengths.append(n)
                    counts.append(found)
                if len(ids) == size:
                    close(ids, lengths, counts)
                    ids, lengths, counts = [], [], []
        if ids:
            close(ids, lengths, counts)
        yield pa.RecordBatch.from_arrays([pa.array(best.item, pa.int32()), pa.array(best.doc), pa.array(best.score)], names=["item", "doc", "score"])

    return texts.mapInArrow(score, "item int, doc long, score long")
