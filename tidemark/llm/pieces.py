"""Ids of whole texts with a sentencepiece model, and the texts of ids.

Words repeat, so a task keeps the ids of those it has met and sends only new
ones through the merge rounds, those of many texts together.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tidemark.llm.merge_rounds import SPACE, PieceModel
from tidemark.session import ship_package

CACHED_WORDS = 500_000
CHUNK_CHARS = 2_000_000
_encoders: dict[bytes, PieceEncoder] = {}


class PieceEncoder:
    """Encodes texts as sentencepiece does, with the end id after each."""

    def __init__(self, model: bytes):
        self.model = PieceModel(model)
        self.words: dict[str, bytes] = {}
        self.space = np.array([self.model.space], "<i4").tobytes()
        self.end = np.array([self.model.end_id], "<i4").tobytes()

    def _run(self, length: int) -> bytes:
        full, rest = divmod(length, self.model.longest_run)
        return np.array(self.model.run_ids[-1] * full + self.model.run_ids[rest], "<i4").tobytes()

    def _learn(self, texts: list[list[str]]) -> None:
        new = [w for w in set().union(*texts) if w and w not in self.words]
        if len(self.words) + len(new) > CACHED_WORDS:
            self.words.clear()
            new = list(set().union(*texts) - {""})
        ids, ends = self.model.encode_words([SPACE + w for w in new])
        raw, start = ids.astype("<i4").tobytes(), 0
        for word, end in zip(new, (ends * 4).tolist(), strict=True):
            self.words[word], start = raw[start:end], end

    def _ids(self, words: list[str]) -> bytes:
        if "" not in words:
            return b"".join(map(self.words.__getitem__, words)) + self.end
        parts, spaces = [], 0
        for word in words:
            if not word:
                spaces += 1
                continue
            ids = self.words[word]
            if spaces:
                if ids.startswith(self.space):  # the word left its own space alone, which joins those before it
                    ids, spaces = ids[len(self.space) :], spaces + 1
                parts.append(self._run(spaces))
                spaces = 0
            parts.append(ids)
        return b"".join(parts) + self._run(spaces) + self.end

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian 32-bit integers."""
        split = [text.replace(SPACE, " ").split(" ") for text in texts]
        self._learn(split)
        return [self._ids(words) if text else self.end for text, words in zip(texts, split, strict=True)]


def _chunks(texts: Iterator[str]) -> Iterator[list[str]]:
    held, size = [], 0
    for text in texts:
        if held and size + len(text) > CHUNK_CHARS:
            yield held
            held, size = [], 0
        held.append(text)
        size += len(text)
    if held:
        yield held


def _model(docs: DataFrame, model_file: str | None):
    file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    ship_package(docs.sparkSession)
    return docs.sparkSession.sparkContext.broadcast(Path(file).read_bytes())


def piece_ids(docs: DataFrame, model_file: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``ids``, the piece ids of each whole text with the end id, one row for each row of ``docs``.

    ``model_file`` is a BPE model of the sentencepiece library; the default is
    ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names.  A null or
    empty text has the end id only.  Ids may be null or repeat; other columns
    are left out.
    """
    texts = docs.select(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")).alias("ids"))
    schema = texts.select(id_col, F.array(F.lit(0)).alias("ids")).schema
    return texts.mapInArrow(_encode(_model(docs, model_file)), schema)


def _encode(model) -> Callable:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoders.setdefault(model.value, _encoders.get(model.value) or PieceEncoder(model.value))
        for batch in batches:
            done = 0
            for texts in _chunks(t.as_py() for t in batch.column(1)):
                ids = encoder.encode(texts)
                offsets = np.cumsum([0, *(len(i) // 4 for i in ids)]).astype(np.int32)
                values = pa.array(np.frombuffer(b"".join(ids), "<i4"))
                column = pa.ListArray.from_arrays(pa.array(offsets), values)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(done, len(texts)), column], names=batch.schema.names)
                done += len(texts)

    return encode


def piece_texts(encoded: DataFrame, model_file: str | None = None) -> DataFrame:
    """``encoded`` with ``text``, what its column ``ids`` decodes to, in place of any column of that name."""
    model = _model(encoded, model_file)

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        processor = SentencePieceProcessor(model_proto=model.value)
        for batch in batches:
            yield pa.array((processor.decode(ids.values.to_numpy().tolist()) for ids in batch), pa.string())

    return encoded.withColumn("text", decode("ids"))
