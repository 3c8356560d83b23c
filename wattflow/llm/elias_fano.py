"""Sorted numbers in Elias-Fano form, laid out for memory mapping.

The low bits of each number are packed side by side; the high bits are written
in unary, so that the numbers with equal high bits lie between two zeros.  A
search finds those zeros and then looks among the few low parts in between; the
number at a given index is read by finding its one.  All searches run on whole
arrays of keys, and are fastest if those ascend.
"""

from __future__ import annotations

import numpy as np

#: 1 in every byte, and each byte's highest bit.
ONES, HIGHEST = np.uint64(0x0101010101010101), np.uint64(0x8080808080808080)
PAIRS, FOURS, EIGHTS = np.uint64(0x5555555555555555), np.uint64(0x3333333333333333), np.uint64(0x0F0F0F0F0F0F0F0F)
#: Position of the one with a given number (second index) in a byte (first index).
ONE_IN_BYTE = np.array([([i for i in range(8) if byte >> i & 1] + [0] * 8)[:8] for byte in range(256)], np.int64).ravel()


def build(keys: np.ndarray) -> dict[str, np.ndarray]:
    """Arrays that hold keys: distinct, ascending, not negative, at least one."""
    n, base = len(keys), int(keys[0])
    rest = (keys - base).astype(np.uint64)
    low_bits = max(0, int((int(rest[-1]) + 1) // n).bit_length() - 1)
    high = (rest >> np.uint64(low_bits)).astype(np.int64)
    words = -(-(int(high[-1]) + n + 1) // 64)
    ones = high + np.arange(n)
    flags = np.zeros(words * 64, np.uint8)
    flags[ones] = 1
    unary = np.packbits(flags, bitorder="little").view(np.uint64)
    zeros = 64 - np.bitwise_count(unary).astype(np.int64)
    low = rest & np.uint64((1 << low_bits) - 1)
    at = np.arange(n) * low_bits
    packed = np.zeros(((n * low_bits) >> 6) + 2, np.uint64)
    np.bitwise_or.at(packed, at >> 6, low << (at & 63).astype(np.uint64))
    over = np.flatnonzero((at & 63) + low_bits > 64)
    np.bitwise_or.at(packed, (at[over] >> 6) + 1, low[over] >> (64 - (at[over] & 63)).astype(np.uint64))
    return {"about": np.array([n, base, low_bits, int(high[-1])], np.int64), "unary": unary,
            "zeros": np.cumsum(zeros) - zeros, "low": packed}


class Sequence:
    """Finds keys in arrays made by build."""

    def __init__(self, arrays: dict[str, np.ndarray]):
        self.n, self.base, self.low_bits, self.highest = map(int, arrays["about"])
        self.unary, self.zeros, self.packed = arrays["unary"], arrays["zeros"], arrays["low"]
        self.ones = np.arange(len(self.zeros)) * 64 - self.zeros

    def _place(self, number: np.ndarray, before: np.ndarray, flip: np.uint64) -> np.ndarray:
        """Positions of the ones with these numbers, from 0, once the bits in flip are turned over."""
        word = np.searchsorted(before, number, "right") - 1
        left = (number - before[word]).astype(np.uint64)
        bits = self.unary[word] ^ flip
        # In each byte, the ones up to its end: added in pairs, fours and eights, then along the word.
        ones = bits - ((bits >> np.uint64(1)) & PAIRS)
        ones = (ones & FOURS) + ((ones >> np.uint64(2)) & FOURS)
        ones = ((ones + (ones >> np.uint64(4))) & EIGHTS) * ONES
        # Bytes that end before the wanted one keep their highest bit.
        at = np.bitwise_count(((left * ONES | HIGHEST) - ones) & HIGHEST).astype(np.uint64) << np.uint64(3)
        left -= ((ones << np.uint64(8)) >> at) & np.uint64(255)
        inside = ONE_IN_BYTE[(((bits >> at) & np.uint64(255)) << np.uint64(3)) | left]
        return word * 64 + at.astype(np.int64) + inside

    def _zero(self, number: np.ndarray) -> np.ndarray:
        return self._place(number, self.zeros, np.uint64(2**64 - 1))

    def at(self, i: np.ndarray) -> np.ndarray:
        """The numbers at these indexes."""
        high = self._place(i, self.ones, np.uint64(0)) - i
        return self.base + ((high << self.low_bits) | self._low(i).astype(np.int64))

    def _low(self, i: np.ndarray) -> np.ndarray:
        at = i * self.low_bits
        word, inside = at >> 6, (at & 63).astype(np.uint64)
        value = self.packed[word] >> inside
        value |= np.where(inside > 0, self.packed[word + 1] << ((np.uint64(64) - inside) & np.uint64(63)), np.uint64(0))
        return value & np.uint64((1 << self.low_bits) - 1)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Index of each key, or -1."""
        out = np.full(len(keys), -1, np.int64)
        rest = keys - self.base
        asked = np.flatnonzero((rest >= 0) & (rest >> self.low_bits <= self.highest))
        if not len(asked):
            return out
        high = rest[asked] >> self.low_bits
        wanted = (rest[asked] & ((1 << self.low_bits) - 1)).astype(np.uint64)
        end = self._zero(high) - high
        begin = np.where(high > 0, self._zero(np.maximum(high - 1, 0)) - high + 1, 0)
        full = begin < end
        asked, wanted, begin, end = asked[full], wanted[full], begin[full], end[full] - 1
        wide = np.flatnonzero(begin < end)
        while len(wide):
            first, last = begin[wide], end[wide]
            middle = (first + last) >> 1
            after = self._low(middle) < wanted[wide]
            begin[wide], end[wide] = first, last = np.where(after, middle + 1, first), np.where(after, last, middle)
            wide = wide[first < last]
        hit = self._low(begin) == wanted
        out[asked[hit]] = begin[hit]
        return out
