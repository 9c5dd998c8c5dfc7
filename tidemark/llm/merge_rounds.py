"""Byte-pair encoding of many words at once: merge rounds over flat NumPy arrays.

All characters of all words lie in one array of symbols.  In each round every
word finds the best-ranked pair of neighbours it has, its leftmost occurrences
are merged in all words at the same time, and the arrays close up.  Words
without a pair left drop out; the rounds end when none remains.
"""

from __future__ import annotations

import numpy as np
from sentencepiece import sentencepiece_model_pb2

SPACE = "▁"  # stands for a space in pieces
NONE = np.int32(2**31 - 1)
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6


class _PairTable:
    """A hash table from pairs of symbols to a number, probed for whole arrays."""

    def __init__(self, pairs: dict[tuple[int, int], int]):
        self.bits = max(4, (len(pairs) * 4).bit_length())
        size = 1 << self.bits
        self.keys, self.values = np.full(size, -1, np.int64), np.full(size, NONE, np.int32)
        left, right = np.array(list(pairs), np.int64).reshape(-1, 2).T
        keys, values = left << 32 | right, np.array(list(pairs.values()), np.int32)
        slots, self.probes = self._slots(keys), 0
        while len(keys):
            free = self.keys[slots] == -1
            first = np.zeros(len(keys), bool)
            first[np.unique(slots, return_index=True)[1]] = True
            placed = free & first
            self.keys[slots[placed]], self.values[slots[placed]] = keys[placed], values[placed]
            keys, values, slots = keys[~placed], values[~placed], (slots[~placed] + 1) & (size - 1)
            self.probes += 1

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        mixed = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (mixed >> np.uint64(64 - self.bits)).astype(np.int64)

    def get(self, left: np.ndarray, right: np.ndarray, missing: int) -> np.ndarray:
        """The numbers of the pairs, ``missing`` where a pair is not in the table."""
        keys = left.astype(np.int64) << 32 | right
        slots = self._slots(keys)
        found = self.keys[slots]
        values = np.where(found == keys, self.values[slots], np.int32(missing))
        open_ = np.flatnonzero((found != keys) & (found != -1))
        for _ in range(self.probes):
            if not len(open_):
                break
            slots[open_] = (slots[open_] + 1) & (len(self.keys) - 1)
            found = self.keys[slots[open_]]
            hit = found == keys[open_]
            values[open_[hit]] = self.values[slots[open_[hit]]]
            open_ = open_[~hit & (found != -1)]
        return values


def _without_overlaps(at: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Which of the pairs at ``at`` to merge, from the left, so that none shares a symbol with another."""
    order = np.arange(len(at))
    new_run = np.append(True, (at[1:] != at[:-1] + 1) | (word[1:] != word[:-1]))
    return (order - np.maximum.accumulate(np.where(new_run, order, 0))) % 2 == 0


class PieceModel:
    """The merges of a sentencepiece BPE model with byte fallback and no text normalisation.

    Raises ValueError for a model whose results these rounds would not equal.
    """

    def __init__(self, model: bytes):
        proto = sentencepiece_model_pb2.ModelProto()
        proto.ParseFromString(model)
        rules, kinds = proto.normalizer_spec, {p.type for p in proto.pieces}
        plain = not rules.precompiled_charsmap and rules.add_dummy_prefix and not rules.remove_extra_whitespaces
        if proto.trainer_spec.model_type != 2 or not proto.trainer_spec.byte_fallback or not plain or kinds - {NORMAL, UNKNOWN, CONTROL, BYTE}:
            raise ValueError("needs a BPE model with byte fallback, a leading space and no normalisation or own symbols")
        pieces = {p.piece: (i, p.score) for i, p in enumerate(proto.pieces) if p.type == NORMAL}
        self.space = pieces[SPACE][0]
        self.byte_ids = np.array([i for i, p in enumerate(proto.pieces) if p.type == BYTE], np.int32)
        self.end_id = next(i for i, p in enumerate(proto.pieces) if p.piece == proto.trainer_spec.eos_piece)
        self._read_runs(pieces)
        self._read_merges({p: v for p, v in pieces.items() if p.strip(SPACE) or p == SPACE}, len(proto.pieces))

    def _read_runs(self, pieces: dict) -> None:
        """Runs of spaces merge after everything else, all alike: the leftmost pair first."""
        runs = {len(p): v for p, v in pieces.items() if not p.strip(SPACE)}
        self.longest_run = longest = max(runs)
        others = min(score for p, (_, score) in pieces.items() if p.strip(SPACE))
        if len({score for n, (_, score) in runs.items() if n > 1} | {others}) > 2 or runs[longest][1] >= others:
            raise ValueError("needs runs of spaces that rank alike and last")

        def merged(length: int) -> list[int]:
            parts = [1] * length
            while (at := next((i for i in range(len(parts) - 1) if sum(parts[i : i + 2]) in runs), None)) is not None:
                parts[at : at + 2] = [sum(parts[at : at + 2])]
            return parts

        if any(merged(longest + n) != [longest, *merged(n)] for n in range(longest)):
            raise ValueError("needs runs of spaces that merge to the longest one first")
        self.run_ids = [[runs[n][0] for n in merged(length)] for length in range(longest + 1)]

    def _read_merges(self, pieces: dict, size: int) -> None:
        if any(SPACE in p[1:] for p in pieces):
            raise ValueError("needs pieces that hold a space only at their start")
        symbols = {p: i for p, (i, _) in pieces.items()}
        for char in sorted({c for p in pieces for c in p} - set(symbols)):
            symbols[char] = size + len(symbols)  # only known inside longer pieces
        self.known = size
        longer = sorted((p for p in pieces if len(p) > 1), key=lambda p: -pieces[p][1])
        if len({pieces[p][1] for p in longer}) < len(longer):
            raise ValueError("needs a different score for each piece")
        rank = {p: n for n, p in enumerate(longer)}
        self.merged = np.array([symbols[p] for p in longer], np.int32)
        pairs, joined = {}, {}
        self.risky = np.zeros(len(longer), bool)  # pieces whose merge can make a pair that ranks before them
        for piece, n in rank.items():
            for cut in range(1, len(piece)):
                a, b = piece[:cut], piece[cut:]
                joined[ord(piece[cut - 1]), ord(piece[cut])] = 1
                if a in symbols and b in symbols:
                    pairs[symbols[a], symbols[b]] = n
                    for part in (a, b):
                        if rank.get(part, -1) > n:
                            self.risky[rank[part]] = True
        self.pairs, self.joined = _PairTable(pairs), _PairTable(joined)
        self.symbol_of = np.full(0x110000, -1, np.int32)
        for char, i in symbols.items():
            if len(char) == 1:
                self.symbol_of[ord(char)] = i

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in a row, and where each word's ids end.

        A word is not empty and holds ``SPACE`` only as its first character, if at all.
        """
        chars = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.int64)
        ends = np.cumsum([len(w) for w in words], dtype=np.int64)
        symbols, places = self._merge(chars, ends)
        if len(lost := np.flatnonzero((symbols < 0) | (symbols >= self.known))):
            symbols, places = self._with_bytes(symbols, places, lost, chars)
        return symbols, np.searchsorted(places, ends)

    def _merge(self, chars: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The symbols left and the place of each one's first character."""
        symbols = self.symbol_of[chars]
        final, alive = symbols.copy(), np.ones(len(chars), bool)
        if len(chars) < 2:
            return final, np.arange(len(chars))
        # No piece spans some neighbours: words fall apart there, so that long ones need few rounds.
        apart = self.joined.get(chars[:-1], chars[1:], missing=0) == 0
        apart[ends[ends < len(chars)][:] - 1] = True
        last = np.append(apart, True)
        word = np.cumsum(last, dtype=np.int32) - last.astype(np.int32)
        place = np.arange(len(chars), dtype=np.int32)
        best = np.full(len(chars), NONE, np.int32)
        inner = np.flatnonzero(~last)
        best[inner] = self.pairs.get(symbols[inner], symbols[inner + 1], missing=NONE)
        while len(symbols):
            starts = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            lowest = np.repeat(np.minimum.reduceat(best, starts), np.diff(np.append(starts, len(word))))
            busy = lowest != NONE
            if not busy.all():
                final[place[~busy]] = symbols[~busy]
                symbols, word, place, best, lowest = (x[busy] for x in (symbols, word, place, best, lowest))
                if not len(symbols):
                    break
            at = np.flatnonzero(best == lowest)
            at = at[_without_overlaps(at, word[at])]
            if self.risky[best[at]].any():
                at = at[self._in_order(at, symbols, word, best[at])]
            symbols[at] = self.merged[best[at]]
            alive[place[at + 1]] = False
            keep = np.ones(len(symbols), bool)
            keep[at + 1] = False
            at = at - np.arange(len(at))
            symbols, word, place, best = symbols[keep], word[keep], place[keep], best[keep]
            best[at] = NONE
            changed = np.concatenate((at[at < len(word) - 1], at[at > 0] - 1))
            changed = changed[word[changed] == word[changed + 1]]
            best[changed] = self.pairs.get(symbols[changed], symbols[changed + 1], missing=NONE)
        places = np.flatnonzero(alive)
        return final[places], places

    def _in_order(self, at: np.ndarray, symbols: np.ndarray, word: np.ndarray, rank: np.ndarray) -> np.ndarray:
        """Which merges at ``at`` come before any pair that an earlier one of them makes and that ranks higher."""
        merged, size = self.merged[rank], len(symbols)
        after, before = np.minimum(at + 2, size - 1), np.maximum(at - 1, 0)
        left = np.where(np.append(False, at[1:] == at[:-1] + 2), merged, symbols[before])
        clash = (self.pairs.get(merged, symbols[after], missing=NONE) < rank) & (at + 2 < size) & (word[after] == word[at])
        clash |= (self.pairs.get(left, merged, missing=NONE) < rank) & (at > 0) & (word[before] == word[at])
        earlier = np.cumsum(clash) - clash
        first = np.append(True, word[at[1:]] != word[at[:-1]])
        return earlier == np.maximum.accumulate(np.where(first, earlier, 0))

    def _with_bytes(self, symbols: np.ndarray, places: np.ndarray, lost: np.ndarray, chars: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Replace single characters without an id by the ids of their UTF-8 bytes."""
        raw = [chr(c).encode("utf-8", "surrogatepass") for c in chars[places[lost]].tolist()]
        times = np.ones(len(symbols), np.int64)
        times[lost] = [len(r) for r in raw]
        is_lost = np.zeros(len(symbols), bool)
        is_lost[lost] = True
        symbols, places = np.repeat(symbols, times), np.repeat(places, times)
        symbols[np.repeat(is_lost, times)] = self.byte_ids[np.frombuffer(b"".join(raw), np.uint8)]
        return symbols, places
