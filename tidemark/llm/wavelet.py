"""A wavelet matrix over token ids: one bit plane per binary digit, with counts for rank and select.

Plane ``k`` holds digit ``bits - 1 - k`` of every id, in an order in which each
plane moves the ids with digit 0 before those with digit 1.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BLOCK_BYTES = 64


@dataclass(frozen=True)
class WaveletMatrix:
    length: int
    planes: list[bytes]
    ranks: list[bytes]
    zeros: list[int]

    @staticmethod
    def build(ids: np.ndarray, bits: int) -> WaveletMatrix:
        planes, ranks, zeros = [], [], []
        for digit in range(bits - 1, -1, -1):
            one = (ids & ids.dtype.type(1 << digit)) != 0
            low, high = np.flatnonzero(~one), np.flatnonzero(one)
            packed = np.packbits(one, bitorder="little")
            packed = np.pad(packed, (0, -len(packed) % BLOCK_BYTES))
            counts = np.bitwise_count(packed).reshape(-1, BLOCK_BYTES).sum(axis=1, dtype=np.uint32)
            planes.append(packed.tobytes())
            ranks.append((np.cumsum(counts, dtype=np.uint32) - counts).astype("<u4").tobytes())
            zeros.append(len(low))
            ids = np.concatenate((ids[low], ids[high]))
        return WaveletMatrix(int(len(ids)), planes, ranks, zeros)

    def ids(self) -> np.ndarray:
        """All ids in their first order."""
        kind = np.uint16 if len(self.planes) <= 16 else np.uint32
        out = np.zeros(self.length, kind)
        for digit, (plane, zeros) in enumerate(zip(reversed(self.planes), reversed(self.zeros), strict=True)):
            one = np.unpackbits(np.frombuffer(plane, np.uint8), count=self.length, bitorder="little").view(bool)
            before = np.empty_like(out)
            before[np.flatnonzero(~one)] = out[:zeros]
            before[np.flatnonzero(one)] = out[zeros:] | kind(1 << digit)
            out = before
        return out

    def _ones(self, k: int, i: int) -> int:
        """Set bits among the first ``i`` of plane ``k``."""
        block, rest = divmod(i, 8 * BLOCK_BYTES)
        if block * BLOCK_BYTES == len(self.planes[k]):
            return self.length - self.zeros[k]
        word = int.from_bytes(self.planes[k][block * BLOCK_BYTES : (block + 1) * BLOCK_BYTES], "little")
        return int.from_bytes(self.ranks[k][4 * block : 4 * block + 4], "little") + (word & ((1 << rest) - 1)).bit_count()

    def access(self, i: int) -> int:
        """The id at position ``i``."""
        out = 0
        for k, zeros in enumerate(self.zeros):
            one = self.planes[k][i >> 3] >> (i & 7) & 1
            ones = self._ones(k, i)
            i = zeros + ones if one else i - ones
            out = out << 1 | one
        return out

    def _span(self, token: int, end: int) -> tuple[int, int]:
        """Where the copies of ``token`` before position ``end`` lie after the last plane."""
        start, bits = 0, len(self.planes)
        if token >> bits:
            return 0, 0
        for k, zeros in enumerate(self.zeros):
            a, b = self._ones(k, start), self._ones(k, end)
            start, end = (zeros + a, zeros + b) if token >> (bits - 1 - k) & 1 else (start - a, end - b)
        return start, end

    def rank(self, token: int, end: int | None = None) -> int:
        """How often ``token`` occurs before position ``end``, or at all."""
        start, stop = self._span(token, self.length if end is None else end)
        return stop - start

    def select(self, token: int, nth: int) -> int:
        """The position of occurrence ``nth`` of ``token``, from 0."""
        start, stop = self._span(token, self.length)
        if not 0 <= nth < stop - start:
            raise IndexError(nth)
        at = start + nth
        for k in range(len(self.planes) - 1, -1, -1):
            one = at >= self.zeros[k]
            at = self._find(k, at - self.zeros[k] if one else at, one)
        return at

    def _find(self, k: int, nth: int, one: bool) -> int:
        """Position in plane ``k`` of set or clear bit number ``nth``, from 0."""
        ones = np.frombuffer(self.ranks[k], "<u4").astype(np.int64)
        before = ones if one else np.arange(len(ones)) * 8 * BLOCK_BYTES - ones
        block = int(np.searchsorted(before, nth, "right")) - 1
        bits = np.unpackbits(np.frombuffer(self.planes[k], np.uint8, BLOCK_BYTES, block * BLOCK_BYTES), bitorder="little")
        return block * 8 * BLOCK_BYTES + int(np.flatnonzero(bits == one)[nth - int(before[block])])
