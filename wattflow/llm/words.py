"""Vectorised word hashing over Arrow string columns.

A batch of texts stays one flat byte array; words are runs of bytes that are
not separators, found for the whole batch at once.  Each word gets a 64-bit
hash (a polynomial over random byte values, then mixed), so later steps work on
integer arrays and never build Python strings.  A-Z count as a-z.  Null texts
count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE = np.uint64(0x9E3779B97F4A7C15)  # odd, so it has an inverse modulo 2**64
BASE_INVERSE = np.uint64(pow(int(BASE), -1, 2**64))
_TABLE = np.random.Generator(np.random.PCG64(20240611)).integers(1, 2**63, 256, dtype=np.uint64)
_TABLE[ord("A"): ord("Z") + 1] = _TABLE[ord("a"): ord("z") + 1]

#: Words end at ASCII white space only.
SPACED = np.ones(256, bool)
SPACED[[0x20, *range(0x09, 0x0E)]] = False
#: Words are letters, digits and anything outside ASCII.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Finalise 64-bit values so that every input bit reaches every output bit."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    if n:
        out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def runs(data: np.ndarray, bounds: np.ndarray, word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every run of the given bytes; none runs on into the next text."""
    inside = word_bytes[data]
    change = np.empty(len(data) + 1, bool)
    change[0] = len(data) > 0 and inside[0]
    change[1:-1] = inside[1:] & ~inside[:-1]
    change[-1] = False
    firsts = bounds[:-1][bounds[:-1] < len(data)]
    change[firsts] = inside[firsts]
    stop = np.empty(len(data) + 1, bool)
    stop[0] = False
    stop[1:-1] = inside[:-1] & ~inside[1:]
    stop[-1] = len(data) > 0 and inside[-1]
    lasts = bounds[1:][bounds[1:] > 0]
    stop[lasts] = inside[lasts - 1]
    return np.flatnonzero(change), np.flatnonzero(stop)


class SpanHashes:
    """Hashes of any spans of some bytes."""

    def __init__(self, data: np.ndarray):
        self.total = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_TABLE[data] * powers(BASE, len(data)), out=self.total[1:])
        self.scale = powers(BASE_INVERSE, len(data) + 1)

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.total[end] - self.total[start]) * self.scale[start])


class Words:
    """The words of some texts: hash, byte span and first word of each text."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray, word_bytes: np.ndarray):
        """data: all bytes; bounds: byte offsets of the texts, one more than there are texts."""
        self.start, self.end = runs(data, bounds, word_bytes)
        self.first = np.searchsorted(self.start, bounds)  # of each text, and the total
        self.hash = SpanHashes(data).of(self.start, self.end)

    @property
    def counts(self) -> np.ndarray:
        """Words in each text."""
        return np.diff(self.first)

    @property
    def text(self) -> np.ndarray:
        """Number of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def value_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary column and the offsets of its values; nulls are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset: column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[bounds[0]: bounds[-1]], bounds - bounds[0]


def slices(batch: pa.RecordBatch, text: str = "text", most_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part holds about most_bytes of text, whole rows only."""
    lengths = pc.binary_length(batch.column(text)).fill_null(0).to_numpy(zero_copy_only=False)
    part = np.cumsum(lengths, dtype=np.int64) // most_bytes
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    for a, b in zip(cuts[:-1], cuts[1:]):
        if b > a:
            yield batch.slice(a, b - a)


def words_of(column: pa.Array, word_bytes: np.ndarray = SPACED) -> Words:
    data, bounds = value_bytes(column)
    return Words(data, bounds, word_bytes)


class HashIndex:
    """Finds which hashes of a long array occur in a fixed table, a bitmap first."""

    def __init__(self, table: np.ndarray):
        """table: sorted 64-bit hashes; values may repeat."""
        self.table = table
        self.shift = np.uint64(64 - max(10, min(26, int(len(table)).bit_length() + 5)))
        self.seen = np.zeros(1 << (64 - int(self.shift)), bool)
        self.seen[table >> self.shift] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions in hashes that the table holds, and the first table row of each."""
        at = np.flatnonzero(self.seen[hashes >> self.shift])
        row = np.searchsorted(self.table, hashes[at])
        row[row == len(self.table)] = 0
        same = self.table[row] == hashes[at] if len(self.table) else np.zeros(len(at), bool)
        return at[same], row[same]
