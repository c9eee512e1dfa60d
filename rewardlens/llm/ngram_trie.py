"""A language model in compact sorted levels, for the words of one shard.

The first level has the words, the second the contexts in which each was seen. Both are sequences of rising
numbers in Elias-Fano code: low bits are stored as they are, high bits in unary. A context is stored
relative to its word, so that the level rises throughout and a successor search in the word's range finds it.
Beside each entry stands its smoothed probability, quantised. All arrays of a level lie in one memory map.
"""

from __future__ import annotations

import mmap

import numpy as np

STEPS = 1 << 16
LOWEST = -20.0


def mapped(values: np.ndarray) -> np.ndarray:
    """A read-only copy of ``values`` in a memory map of its own."""
    if not values.nbytes:
        return values
    place = mmap.mmap(-1, values.nbytes)
    out = np.frombuffer(place, values.dtype)
    out[:] = values
    out.flags.writeable = False
    return out


class Rising:
    """A strictly rising sequence of unsigned 64-bit numbers."""

    def __init__(self, values: np.ndarray):
        self.size = len(values)
        spread = int(values[-1]) // max(1, self.size) if self.size else 0
        self.shift = np.uint64(max(0, spread.bit_length() - 1))
        kind = next(kind for bits, kind in ((8, np.uint8), (16, np.uint16), (32, np.uint32), (64, np.uint64)) if int(self.shift) <= bits)
        self.low = mapped((values & ((np.uint64(1) << self.shift) - np.uint64(1))).astype(kind))
        high = (values >> self.shift).astype(np.int64)
        self.tops = int(high[-1]) + 1 if self.size else 0
        bits = np.zeros(-(-(self.size + self.tops + 1) // 64) * 64, np.uint8)
        bits[high + np.arange(self.size)] = 1
        bits[self.size + self.tops :] = 1
        self.unary = mapped(np.packbits(bits, bitorder="little").view("<u8"))
        self.zeros = mapped(np.cumsum(64 - np.bitwise_count(self.unary).astype(np.int64)))

    def before(self, top: np.ndarray) -> np.ndarray:
        """How many numbers have high bits below ``top``: the place of the top-th zero in the unary code, less the zeros."""
        rank = np.maximum(top, 1) - 1
        word = np.searchsorted(self.zeros, rank, "right")
        rank = rank - np.where(word > 0, self.zeros[np.maximum(word, 1) - 1], 0)
        empty, place = ~self.unary[word], np.zeros(len(top), np.int64)
        for step in (32, 16, 8, 4, 2, 1):  # halve the word around the zero that is looked for
            part = empty >> place.astype(np.uint64) & np.uint64((1 << step) - 1)
            count = np.bitwise_count(part).astype(np.int64)
            over = count <= rank
            rank, place = np.where(over, rank - count, rank), np.where(over, place + step, place)
        return np.where(top > 0, 64 * word + place - (np.maximum(top, 1) - 1), 0)

    def find(self, values: np.ndarray) -> np.ndarray:
        """The place of each value, or -1."""
        top = (values >> self.shift).astype(np.int64)
        inside = top < self.tops
        top = np.where(inside, top, 0)
        if not self.size:
            return np.full(len(values), -1)
        at, end = self.before(top), self.before(top + 1)
        end = np.where(inside, end, at)
        low = (values & ((np.uint64(1) << self.shift) - np.uint64(1))).astype(self.low.dtype)
        while True:  # halve the range of equal high bits until its first number is the successor
            middle = (at + end) // 2
            less = (at < end) & (self.low[np.minimum(middle, self.size - 1)] < low)
            if not (at < end).any():
                break
            at, end = np.where(less, middle + 1, at), np.where((at < end) & ~less, middle, end)
        place = np.minimum(at, self.size - 1)
        last = self.before(top + 1)
        return np.where(inside & (at < last) & (self.low[place] == low), at, -1)


def quantised(logs: np.ndarray) -> np.ndarray:
    return mapped(np.round((logs / LOWEST).clip(0, 1) * (STEPS - 1)).astype(np.uint16))


class Trie:
    """log10 probabilities of words after contexts.

    ``words`` rise, ``seen`` are their probabilities without context. ``pairs`` are rising numbers
    (place of the word) * ``contexts`` + context, and ``pair_logs`` their smoothed log10 probabilities.
    """

    def __init__(self, words: np.ndarray, word_logs: np.ndarray, pairs: np.ndarray, pair_logs: np.ndarray, contexts: int):
        self.words, self.pairs, self.contexts = Rising(words), Rising(pairs), contexts
        self.word_logs, self.pair_logs = quantised(word_logs), quantised(pair_logs)

    def score(self, words: np.ndarray, contexts: np.ndarray, unknown: float, backoff: float) -> np.ndarray:
        """log10 probability of each word after its context; ``backoff`` is added where the pair is new."""
        place = self.words.find(words)
        known = place >= 0
        pair = np.where(known, self.pairs.find(np.maximum(place, 0).astype(np.uint64) * np.uint64(self.contexts) + contexts.astype(np.uint64)), -1)
        out = np.full(len(words), unknown + backoff)
        alone = known & (pair < 0)
        out[alone] = self.word_logs[place[alone]] * (LOWEST / (STEPS - 1)) + backoff
        out[pair >= 0] = self.pair_logs[pair[pair >= 0]] * (LOWEST / (STEPS - 1))
        return out
