"""For each of many short vectors, the most similar rows of a large table, without listing all pairs."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import ship_package, written_once

QUERY_BLOCK = 10_000
ROW_BLOCK = 20_000
SLAB = 256
DIGITS = 6


def sparse_vectors(weights: DataFrame, key: str, index: str = "index", weight: str = "weight") -> DataFrame:
    """``key`` with its non-zero entries as ``entries``, from one row for each entry."""
    return weights.groupBy(key).agg(F.collect_list(F.struct(F.col(index).alias("i"), F.col(weight).alias("w"))).alias("entries"))


def _dense(vectors: pd.DataFrame, size: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), size))
    row = np.repeat(np.arange(len(vectors)), [len(i) for i in vectors["i"]])
    matrix[row, np.concatenate([*vectors["i"]])] = np.concatenate([*vectors["w"]])
    return matrix


def top_matches(queries: DataFrame, rows: DataFrame, size: int, top: int, query_key: str, row_key: str) -> DataFrame:
    """The ``top`` rows with the highest dot product for each query: ``query_key``, ``rank``, ``row_key``, ``score``.

    Both tables hold non-negative vectors as ``entries`` over ``size``
    dimensions; ``rows`` also has ``barred``, the queries a row may not answer.
    Scores are rounded to six decimals, those of 0 are left out, and equal ones
    are in text order of ``row_key``.

    Both tables are dealt into blocks, and every block of queries meets every
    block of rows in a task of its own.  It sorts the rows by their heaviest
    dimension and looks at them in slabs.  The largest entries of a slab bound
    its scores: queries that already have ``top`` better rows skip it.
    """
    ship_package(queries.sparkSession)
    queries = written_once(queries.select(F.col(query_key).alias("query"), "entries.i", "entries.w"), "vectors")
    rows = written_once(rows.select(F.col(row_key).alias("row"), "entries.i", "entries.w", "barred"), "vectors")
    query_blocks, row_blocks = queries.count() // QUERY_BLOCK + 1, rows.count() // ROW_BLOCK + 1

    def dealt(table: DataFrame, key: str, own: str, blocks: int, other: str, others: int) -> DataFrame:
        every = F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other)
        return table.select("*", F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int").alias(own), every).groupBy("query_block", "row_block")

    asked = dealt(queries, "query", "query_block", query_blocks, "row_block", row_blocks)
    held = dealt(rows, "row", "row_block", row_blocks, "query_block", query_blocks)
    found = asked.cogroup(held).applyInPandas(lambda q, r: _best_of_block(q, r, size, top), "query string, row string, score double")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "row")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select(F.col("query").alias(query_key), "rank", F.col("row").alias(row_key), "score")


def _best_of_block(queries: pd.DataFrame, rows: pd.DataFrame, size: int, top: int) -> pd.DataFrame:
    """The ``top`` best of ``rows`` for each of ``queries``: ``query``, ``row``, ``score``."""
    best = pd.DataFrame({"query": np.empty(0, np.int64), "row": np.empty(0, object), "score": np.empty(0)})
    if not len(queries) or not len(rows):
        return best.astype({"query": object})
    names, ids, barred = queries["query"].to_numpy(), rows["row"].to_numpy(), rows["barred"].to_numpy()
    place = pd.Series(range(len(names))).groupby(names).agg(list).to_dict()
    wanted = _dense(queries, size)
    floor = np.full(len(names), 10.0**-DIGITS)
    order = np.argsort([i[w.argmax()] if len(i) else 0 for i, w in zip(rows["i"], rows["w"], strict=True)], kind="stable")
    for at in range(0, len(order), SLAB):
        slab = order[at : at + SLAB]
        vectors = _dense(rows.iloc[slab], size)
        live = np.flatnonzero(wanted @ vectors.max(axis=0) + 10.0**-DIGITS >= floor)
        if not len(live):
            continue
        scores = np.zeros((len(slab), len(names)))
        scores[:, live] = np.round(vectors @ wanted[live].T, DIGITS)
        for n, row in enumerate(slab):
            if barred[row] is not None:
                scores[n, [p for b in barred[row] for p in place.get(b, ())]] = 0
        row, query = np.nonzero(scores >= floor)
        new = pd.DataFrame({"query": query, "row": ids[slab[row]], "score": scores[row, query]})
        best = pd.concat([best, new]).sort_values(["query", "score", "row"], ascending=[True, False, True])
        best = best[best.groupby("query").cumcount() < top]
        full = best.groupby("query")["score"].agg(["size", "min"])
        full = full[full["size"] == top]
        floor[full.index] = full["min"]
    return best.assign(query=names[best["query"].to_numpy()])
