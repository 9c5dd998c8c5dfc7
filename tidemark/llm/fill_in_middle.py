"""Rearranges texts so that a model learns to fill in a middle part from what is before and after it.

=========  ===============================================================
``psm``    ``<P>`` prefix ``<S>`` suffix ``<M>`` middle
``spm``    ``<S>`` suffix ``<P>`` prefix ``<M>`` middle
``plain``  the text as it is
=========  ===============================================================
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.text_frames import FramedText
from tidemark.session import ship_package

PREFIX, SUFFIX, MIDDLE = MARKS = "<P>", "<S>", "<M>"


def plan(doc_id: object, text: FramedText, seed: int, plain: int, spm: int) -> tuple[str, int | None, int | None]:
    """The form of a text, and where its prefix and its middle end; all follow from its id and the seed."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    one, two, is_plain, is_spm = struct.unpack(">4I", digest[:16])
    if not len(text) or is_plain % 100 >= 100 - plain or any(text.find(mark) >= 0 for mark in MARKS):
        return "plain", None, None
    first, second = sorted((one % (len(text) + 1), two % (len(text) + 1)))
    return "spm" if is_spm % 100 < spm else "psm", first, second


def rearranged(text: FramedText, form: str, first: int | None, second: int | None) -> Iterator[str]:
    """The pieces of the output, in order."""
    if form == "plain":
        yield from text.read()
        return
    before, after = (PREFIX, text.read(0, first)), (SUFFIX, text.read(second))
    for mark, part in (*((before, after) if form == "psm" else (after, before)), (MIDDLE, text.read(first, second))):
        yield mark
        yield from part


def restored(output: FramedText, form: str) -> Iterator[str]:
    """The pieces of the text that ``output`` was made from."""
    if form == "plain":
        yield from output.read()
        return
    second, middle = output.find(SUFFIX if form == "psm" else PREFIX), output.find(MIDDLE)
    parts = [output.read(len(PREFIX), second), output.read(second + len(SUFFIX), middle)]
    before, after = parts if form == "psm" else reversed(parts)
    yield from before
    yield from output.read(middle + len(MIDDLE))
    yield from after


def _digest(pieces: Iterable[str]) -> str:
    whole = hashlib.sha256()
    for piece in pieces:
        whole.update(piece.encode("utf-8"))
    return whole.hexdigest()


def fill_in_middle(texts: DataFrame, id_col: str = "doc_id", seed: int = 1, plain: int = 10, spm: int = 20) -> DataFrame:
    """Rearrange stored texts (rows of ``write_text_frames``), one output for each row.

    ``plain`` of 100 texts stay as they are, and so do empty ones and those
    that hold a mark; ``spm`` of 100 others have their suffix first.  Columns:
    the id, ``n`` (code points of the text), ``form``, ``prefix_chars`` and
    ``middle_chars`` (null if plain), digests of the output and of the text
    rebuilt from it, and the output itself as ``frames`` and ``ends``.  Rows
    without an id are all cut by the same numbers.
    """
    ship_package(texts.sparkSession)
    columns = "n long, form string, prefix_chars long, middle_chars long, output_sha256 string, restored_sha256 string"
    texts = texts.select(id_col, "frames", "ends")
    new = [F.lit(None).cast(c.split()[1]).alias(c.split()[0]) for c in columns.split(", ")]
    schema = texts.select(id_col, *new, "frames", "ends").schema
    kinds = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.list_(pa.binary()), pa.list_(pa.int64())]

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, frames, ends in zip(*batch.columns, strict=True):
                text = FramedText(frames.as_py(), ends.as_py())
                form, first, second = plan(doc_id.as_py(), text, seed, plain, spm)
                output = FramedText.of(rearranged(text, form, first, second))
                middle = None if first is None else second - first
                rows.append((len(text), form, first, middle, _digest(output.read()), _digest(restored(output, form)), output.frames, output.ends))
            made = [pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), kinds, strict=True)] if rows else [pa.array([], k) for k in kinds]
            yield pa.RecordBatch.from_arrays([batch.column(0), *made], names=schema.names)

    return texts.mapInArrow(transform, schema)


def unpacked(framed: DataFrame) -> DataFrame:
    """``framed`` with the whole text of its frames as ``text`` instead of ``frames`` and ``ends``."""
    ship_package(framed.sparkSession)

    @F.arrow_udf("string")
    def read(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for frames, ends in batches:
            yield pa.array(("".join(FramedText(f.as_py(), e.as_py()).read()) for f, e in zip(frames, ends, strict=True)), pa.string())

    return framed.withColumn("text", read("frames", "ends")).drop("frames", "ends")
