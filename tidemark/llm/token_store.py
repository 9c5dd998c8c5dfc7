"""Token ids of a corpus in compressed binary files that can be searched without unpacking.

The store is a folder of Parquet files, read and written by Spark on any file
system it knows.  Each row is a shard: consecutive documents in ascending id
order with about ``SHARD_TOKENS`` ids (more only where one document has more).

=============  ===============================================================
``part, seq``  the shard's place in the whole order
``n_tokens``   ids in the shard, end ids included
``doc_ids``    ids of its documents
``doc_tokens`` number of token ids of each, with the end id
``planes``     the bit planes of a wavelet matrix over the token ids
``ranks``      set bits before each 64-byte block of each plane, unsigned 32-bit
``zeros``      clear bits of each plane
=============  ===============================================================
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.storage import sized, stored
from tidemark.llm.tokenize import TextEncoder
from tidemark.llm.wavelet import WaveletMatrix
from tidemark.session import ship_package

SHARD_TOKENS = 1 << 20
SHARD = (
    "part int, seq int, n_tokens long, doc_ids array<long>, doc_tokens array<long>, "
    "planes array<binary>, ranks array<binary>, zeros array<long>"
)
_encoders: dict[str, TextEncoder] = {}


def write_token_store(
    docs: DataFrame, path: str, tokenizer_file: str | None = None, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Encode every whole text, append ``end_id`` to each, and write the ids to the new folder ``path``.

    ``tokenizer_file`` is a file of the tokenizers library; the default is
    ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names.  Null texts
    count as empty.  Null ids come first; rows with equal ids are in text order.
    """
    file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    ship_package(docs.sparkSession)
    specification = docs.sparkSession.sparkContext.broadcast(Path(file).read_text(encoding="utf-8"))
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    shards = texts.repartitionByRange("id").sortWithinPartitions("id", "text").mapInArrow(_sharder(specification, end_id), SHARD)
    shards.write.option("compression", "zstd").parquet(path)


def _sharder(specification, end_id: int) -> Callable:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = _encoders.setdefault(file := specification.value, _encoders.get(file) or TextEncoder(file))
        end, part, seq = np.array([end_id], encoder.kind).tobytes(), TaskContext.get().partitionId(), 0
        doc_ids, texts, size = [], [], 0

        def shard() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(texts), encoder.kind)
            matrix = WaveletMatrix.build(ids, encoder.bits)
            lengths = [len(t) // encoder.kind.itemsize for t in texts]
            row = [part, seq, len(ids), doc_ids, lengths, matrix.planes, matrix.ranks, matrix.zeros]
            kinds = [pa.int32(), pa.int32(), pa.int64(), *[pa.list_(pa.int64())] * 2, *[pa.list_(pa.binary())] * 2, pa.list_(pa.int64())]
            names = ["part", "seq", "n_tokens", "doc_ids", "doc_tokens", "planes", "ranks", "zeros"]
            return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row, kinds, strict=True)], names=names)

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = encoder.encode(text.as_py()) + end
                if texts and size + len(ids) > SHARD_TOKENS * encoder.kind.itemsize:
                    yield shard()
                    doc_ids, texts, size, seq = [], [], 0, seq + 1
                doc_ids.append(doc_id)
                texts.append(ids)
                size += len(ids)
        if texts:
            yield shard()

    return encode


def _matrix(row: dict) -> WaveletMatrix:
    return WaveletMatrix(row["n_tokens"], row["planes"], row["ranks"], row["zeros"])


def _shard_starts(store: DataFrame) -> DataFrame:
    """Ids before each shard: a running sum within each part, over one total per part."""
    sizes = stored(store.select("part", "seq", "n_tokens"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = sizes.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    parts = parts.select("part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("ahead"))
    within = Window.partitionBy("part").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    inner = sizes.select("part", "seq", F.coalesce(F.sum("n_tokens").over(within), F.lit(0)).alias("inner"))
    return stored(inner.join(parts, "part").select("part", "seq", (F.col("ahead") + F.col("inner")).alias("shard_start")))


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """Decode a store: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids``.

    ``ids`` are little-endian unsigned 32-bit integers in one binary value.
    """
    ship_package(spark)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.to_pylist():
                ids = _matrix(shard).ids().astype("<u4")
                ends = np.cumsum(shard["doc_tokens"])
                starts = ends - shard["doc_tokens"]
                columns = [
                    pa.array([shard["part"]] * len(ends), pa.int32()),
                    pa.array([shard["seq"]] * len(ends), pa.int32()),
                    pa.array(shard["doc_ids"], pa.int64()),
                    pa.array(starts, pa.int64()),
                    pa.array(shard["doc_tokens"], pa.int64()),
                    pa.array([ids[a:b].tobytes() for a, b in zip(starts, ends, strict=True)], pa.binary()),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=["part", "seq", "doc_id", "at", "n_tokens", "ids"])

    store = spark.read.schema(SHARD).parquet(path)
    docs = store.mapInArrow(decode, "part int, seq int, doc_id long, at long, n_tokens long, ids binary")
    start = (F.col("shard_start") + F.col("at")).alias("start")
    return docs.join(sized(_shard_starts(store)), ["part", "seq"]).select("doc_id", start, "n_tokens", "ids")


def token_positions(spark: SparkSession, path: str, token: int) -> DataFrame:
    """Every place of ``token``: ``doc_id`` and ``position`` in the document, from rank and select alone."""
    ship_package(spark)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.to_pylist():
                matrix = _matrix(shard)
                ends = np.cumsum(shard["doc_tokens"])
                places = np.array([matrix.select(token, n) for n in range(matrix.rank(token))], np.int64)
                doc = np.searchsorted(ends, places, "right")
                starts = (ends - shard["doc_tokens"])[doc]
                doc_ids = pa.array(shard["doc_ids"], pa.int64()).take(pa.array(doc))
                yield pa.RecordBatch.from_arrays([doc_ids, pa.array(places - starts)], names=["doc_id", "position"])

    return spark.read.schema(SHARD).parquet(path).mapInArrow(find, "doc_id long, position long")


def token_checksums(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32`` of every document in a store."""
    return read_token_store(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
