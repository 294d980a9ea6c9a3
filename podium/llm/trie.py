"""A compact bigram trie: Elias-Fano levels with quantised log-probabilities.

The first level holds words, the second the contexts of each word.  Both are
increasing sequences in Elias-Fano code, and so are the pointers from a word to
its contexts.  All parts are flat arrays that can be used straight from a
memory-mapped file or a buffer.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Log-probabilities are stored in steps of 1 / STEPS.
STEPS = 4096
#: Leading bits of a context's key that are kept.
CONTEXT_BITS = 40


class EliasFano:
    """An increasing sequence: low bits as they are, high bits in unary with counts per 64 bits."""

    def __init__(self, values: np.ndarray, universe: int):
        values = values.astype(np.uint64)
        wanted = max(universe // max(len(values), 1), 1).bit_length() - 1
        self.low_bits = next(b for b in (8, 16, 32) if b >= min(wanted, 32))
        self.low = values.astype(f"u{self.low_bits // 8}")
        high = (values >> np.uint64(self.low_bits)).astype(np.int64)
        self.highest = universe >> self.low_bits
        bits = np.zeros(-(-(len(values) + self.highest + 2) // 64) * 64, np.uint8)
        bits[high + np.arange(len(values))] = 1
        self.high = np.packbits(bits, bitorder="little").view("<u8")
        ones = np.bitwise_count(self.high).astype(np.int64)
        self.ones = np.concatenate([[0], np.cumsum(ones)])
        self.zeros = np.concatenate([[0], np.cumsum(64 - ones)])

    def __len__(self) -> int:
        return len(self.low)

    def get(self, at: np.ndarray) -> np.ndarray:
        """The values at some positions."""
        high = self._select(self.high, self.ones, at) - at
        return (high.astype(np.uint64) << np.uint64(self.low_bits)) | self.low[at]

    def find(self, values: np.ndarray, begins: np.ndarray | int = 0, ends: np.ndarray | None = None) -> np.ndarray:
        """Where each value stands between its ``begins`` and ``ends``; -1 if it does not."""
        high = (values >> np.uint64(self.low_bits)).astype(np.int64)
        inside = high <= self.highest
        high = np.where(inside, high, 0)
        left = np.where(high > 0, self._select(~self.high, self.zeros, np.maximum(high - 1, 0)) - high + 1, 0)
        right = self._select(~self.high, self.zeros, high) - high
        left = np.maximum(left, begins)
        right = right if ends is None else np.minimum(right, ends)
        low = values.astype(self.low.dtype)
        last, stop = len(self.low) - 1, right
        while len(values) and (open_ := left < right).any():
            middle = (left + right) // 2
            less = open_ & (self.low[np.minimum(middle, last)] < low)
            left, right = np.where(less, middle + 1, left), np.where(open_ & ~less, middle, right)
        if last < 0:
            return np.full(len(values), -1)
        hit = inside & (left < stop) & (self.low[np.minimum(left, last)] == low)
        return np.where(hit, left, -1)

    @staticmethod
    def _select(words: np.ndarray, before: np.ndarray, rank: np.ndarray) -> np.ndarray:
        """Positions of the set bits of some ranks; ``before`` counts those ahead of each word."""
        word = np.searchsorted(before, rank, "right") - 1
        left = rank - before[word]
        bits, at = words[word], np.zeros(len(rank), np.int64)
        for width in (32, 16, 8, 4, 2, 1):
            count = np.bitwise_count(bits & np.uint64((1 << width) - 1)).astype(np.int64)
            skip = left >= count
            left = np.where(skip, left - count, left)
            bits = np.where(skip, bits >> np.uint64(width), bits)
            at += skip * width
        return 64 * word + at


def quantised(logs: np.ndarray) -> np.ndarray:
    """Negative log-probabilities down to -15 as 16-bit steps."""
    return np.rint(np.clip(-logs, 0, 15.9) * STEPS).astype(np.uint16)


@dataclass(frozen=True)
class ContextTrie:
    """Words and, below each, the words seen before it."""

    words: EliasFano         # 48-bit word keys
    word_logs: np.ndarray    # of each word after one never seen before it
    pointers: EliasFano      # per word the first of its contexts, and the end
    contexts: EliasFano      # number of the word * 2 ** CONTEXT_BITS + context
    context_logs: np.ndarray

    def logs(self, words: np.ndarray, contexts: np.ndarray, unknown: float) -> np.ndarray:
        """The value of each word in its context; ``unknown`` for words that the trie lacks."""
        number = self.words.find(words)
        known = np.flatnonzero(number >= 0)
        number = number[known]
        out = np.full(len(words), unknown)
        out[known] = self.word_logs[number] / -STEPS
        begin, end = (self.pointers.get(number + k).astype(np.int64) for k in (0, 1))
        at = self.contexts.find(_below(number, contexts[known]), begin, end)
        out[known[at >= 0]] = self.context_logs[at[at >= 0]] / -STEPS
        return out


def _below(number: np.ndarray, contexts: np.ndarray) -> np.ndarray:
    return (number.astype(np.uint64) << np.uint64(CONTEXT_BITS)) | (contexts >> np.uint64(48 - CONTEXT_BITS))


def build(words: np.ndarray, word_logs: np.ndarray, number: np.ndarray, contexts: np.ndarray, context_logs: np.ndarray
          ) -> ContextTrie:
    """Make a trie from sorted 48-bit word keys and, sorted as well, the number of a word and the key of one before it."""
    return ContextTrie(
        EliasFano(words, 1 << 48), quantised(word_logs),
        EliasFano(np.searchsorted(number, np.arange(len(words) + 1)), len(number) + 1),
        EliasFano(_below(number, contexts), max(len(words), 1) << CONTEXT_BITS), quantised(context_logs))
