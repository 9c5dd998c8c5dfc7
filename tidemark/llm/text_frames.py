"""Texts as independent zstandard frames, so that any stretch can be read without unpacking the rest.

A text is a list of frames of ``FRAME_CHARS`` code points (the last may be
shorter) and a list with the number of code points up to the end of each.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterable, Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import ship_package

FRAME_CHARS = 1 << 16


class FramedText:
    """A compressed text that reads only the frames asked for, one at a time."""

    def __init__(self, frames: list[bytes], ends: list[int]):
        self.frames, self.ends = frames, ends

    @classmethod
    def of(cls, pieces: Iterable[str]) -> FramedText:
        """Pack the text that ``pieces`` make up in their order."""
        pack, text = zstandard.ZstdCompressor().compress, cls([], [])
        held, size = [], 0

        def close(frame: str) -> None:
            text.frames.append(pack(frame.encode("utf-8")))
            text.ends.append(len(text) + len(frame))

        for piece in pieces:
            held.append(piece)
            size += len(piece)
            if size >= FRAME_CHARS:
                joined = "".join(held)
                cut = size - size % FRAME_CHARS
                for start in range(0, cut, FRAME_CHARS):
                    close(joined[start : start + FRAME_CHARS])
                held, size = [joined[cut:]], size - cut
        if size:
            close("".join(held))
        return text

    def __len__(self) -> int:
        return self.ends[-1] if self.ends else 0

    def read(self, start: int = 0, stop: int | None = None) -> Iterator[str]:
        """The code points from ``start`` to before ``stop``, one piece for each frame they touch."""
        stop, unpack = len(self) if stop is None else stop, zstandard.ZstdDecompressor().decompress
        n = bisect_right(self.ends, start)
        while start < stop:
            first = self.ends[n - 1] if n else 0
            yield unpack(self.frames[n]).decode("utf-8")[start - first : stop - first]
            start, n = self.ends[n], n + 1

    def find(self, mark: str) -> int:
        """The place of the first ``mark``, or -1."""
        before, tail = 0, ""
        for piece in self.read():
            joined = tail + piece
            if (at := joined.find(mark)) >= 0:
                return before - len(tail) + at
            before += len(piece)
            tail = joined[max(0, len(joined) - len(mark) + 1) :]
        return -1


def write_text_frames(docs: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write each row's whole text to the new folder ``path``: ``id_col``, ``frames`` and ``ends``.

    A null text counts as empty and has no frame.  Ids may be null or repeat.
    """
    ship_package(docs.sparkSession)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [FramedText.of([text.as_py() or ""]) for text in batch.column(1)]
            frames = pa.array([t.frames for t in texts], pa.list_(pa.binary()))
            yield pa.RecordBatch.from_arrays([batch.column(0), frames, pa.array([t.ends for t in texts], pa.list_(pa.int64()))], names=names)

    texts = docs.select(id_col, text_col)
    names = [id_col, "frames", "ends"]
    schema = texts.select(id_col, F.lit(None).cast("array<binary>").alias("frames"), F.lit(None).cast("array<long>").alias("ends")).schema
    texts.mapInArrow(pack, schema).write.option("compression", "none").parquet(path)
