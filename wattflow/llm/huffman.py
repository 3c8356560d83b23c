"""Canonical Huffman codes of limited length for token ids.

Bits are packed into 32-bit words.  Every 1,024 tokens the bit offset is noted,
so blocks decode independently; all blocks of a file advance together, one
table look-up per token.
"""

from __future__ import annotations

import numpy as np

LONGEST = 20
BLOCK = 1024


def code_lengths(counts: np.ndarray, longest: int = LONGEST) -> np.ndarray:
    """The bits of each symbol in the best prefix code of limited length (0: not used), by package-merge.

    Packages of two are merged with the symbols, once per bit.  What a level
    takes is always the cheapest part of its list, so it is enough to remember
    which entries were symbols.
    """
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.uint8)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    if len(used) > 1 << longest:
        raise ValueError(f"{len(used)} symbols do not fit into {longest} bits")
    by_count = used[np.argsort(counts[used], kind="stable")]
    weights = counts[by_count].astype(np.int64)
    levels, packages = [], np.zeros(0, np.int64)
    for _ in range(longest):
        merged = np.concatenate([weights, packages])
        order = np.argsort(merged, kind="stable")
        levels.append(order < len(weights))
        merged = merged[order]
        packages = merged[: len(merged) // 2 * 2].reshape(-1, 2).sum(axis=1)
    take = 2 * len(used) - 2
    for is_symbol in reversed(levels):
        symbols = int(is_symbol[:take].sum())
        lengths[by_count[:symbols]] += 1
        take = 2 * (take - symbols)
    return lengths


class Code:
    """Code words and the decoding table for given lengths."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths.astype(np.int64)
        symbols = np.lexsort((np.arange(len(lengths)), lengths))
        symbols = symbols[lengths[symbols] > 0]
        spans = 1 << (LONGEST - self.lengths[symbols])
        self.words = np.zeros(len(lengths), np.uint64)
        self.words[symbols] = (np.cumsum(spans) - spans) >> (LONGEST - self.lengths[symbols])
        self.symbol = np.zeros(1 << LONGEST, np.uint16)
        self.symbol[: spans.sum()] = np.repeat(symbols, spans)

    def encode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Packed 32-bit words, and the bit offset of every block."""
        lengths = self.lengths[ids]
        ends = np.cumsum(lengths)
        starts = ends - lengths
        word, inside = starts >> 5, starts & 31
        shifted = self.words[ids] << (64 - lengths - inside).astype(np.uint64)
        total = int(ends[-1] >> 5) + 2 if len(ids) else 1
        # Codes never overlap, so sums of their parts stay below 2**32 and are exact.
        packed = np.bincount(word, shifted >> np.uint64(32), total)
        packed[1:] += np.bincount(word, shifted & np.uint64(0xFFFFFFFF), total)[:-1]
        return packed.astype(np.uint32), starts[::BLOCK]

    def decode(self, packed: np.ndarray, offsets: np.ndarray, n: int) -> np.ndarray:
        """The n ids behind packed words and block offsets."""
        if not n:
            return np.zeros(0, np.uint16)
        pairs = packed.astype(np.uint64) << np.uint64(32)
        pairs[:-1] |= packed[1:]
        out = np.empty((BLOCK, len(offsets)), np.uint16)
        at, last = offsets.astype(np.int64), len(pairs) - 1
        for i in range(BLOCK):  # a short last block reads on into what is cut off below
            window = pairs[np.minimum(at >> 5, last)] << (at & 31).astype(np.uint64)
            found = self.symbol[window >> np.uint64(64 - LONGEST)]
            out[i] = found
            at += self.lengths[found]
        return out.T.reshape(-1)[:n]
