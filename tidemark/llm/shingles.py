"""Word shingles of whole texts as 64-bit hashes, computed for many texts at a time with NumPy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# A-Z to a-z, and the white space 0x09-0x0D to a space; all other bytes stay.
FOLD = bytes(c + 32 if 65 <= c <= 90 else 32 if 9 <= c <= 13 else c for c in range(256))
CHUNK_BYTES = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (the splitmix64 finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def constants(n: int, seed: int) -> np.ndarray:
    """``n`` odd 64-bit factors that depend only on ``seed``."""
    start = np.uint64(seed) << np.uint64(40)
    return mix(np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + start) | np.uint64(1)


def _word_hashes(buffer: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of each run of non-space bytes; ``buffer`` ends with a space."""
    inside = np.concatenate(([False], buffer != 32))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return starts, np.empty(0, np.uint64)
    lengths = ends - starts
    first = np.cumsum(lengths) - lengths
    place = np.arange(lengths.sum()) - np.repeat(first, lengths)
    factors = constants(int(lengths.max()), seed=1)
    letters = buffer[inside[1:]].astype(np.uint64) + np.uint64(1)
    return starts, mix(np.add.reduceat(letters * factors[place], first))


def _chunks(texts: list[str | None]) -> Iterator[list[bytes]]:
    held, size = [], 0
    for text in texts:
        raw = (text or "").encode("utf-8", "surrogatepass").translate(FOLD)
        if held and size + len(raw) > CHUNK_BYTES:
            yield held
            held, size = [], 0
        held.append(raw)
        size += len(raw) + 1
    if held:
        yield held


def shingle_sets(texts: list[str | None], width: int) -> Iterator[np.ndarray]:
    """The sorted distinct ``width``-word shingle hashes of each text, in order.

    Words are runs of characters other than white space 0x09-0x0D and 0x20,
    with A-Z in lower case.  A text with fewer words gives one hash of its whole
    sequence; a null text or one without words gives an empty array.
    """
    factors = constants(width, seed=2)
    for chunk in _chunks(texts):
        buffer = np.frombuffer(b" ".join(chunk) + b" ", np.uint8)
        starts, words = _word_hashes(buffer)
        limits = np.cumsum([len(raw) + 1 for raw in chunk])
        ends = np.searchsorted(starts, limits)
        padded = np.concatenate((words, np.zeros(width, np.uint64)))
        rolled = np.zeros(len(words), np.uint64)
        for k in range(width):
            rolled += padded[k : k + len(words)] * factors[k]
        rolled = mix(rolled)
        begin = 0
        for end in ends.tolist():
            n = end - begin
            if n >= width:
                yield np.unique(rolled[begin : end - width + 1])
            elif n:
                yield mix((words[begin:end] * factors[:n]).sum(keepdims=True, dtype=np.uint64) + np.uint64(n))
            else:
                yield np.empty(0, np.uint64)
            begin = end
