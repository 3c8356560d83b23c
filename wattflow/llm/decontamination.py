"""Benchmark decontamination with spaced seeds.

A seed hashes some of the words in a short stretch and skips the others, by a
fixed mask, so a passage is still found where a skipped word was replaced.
Seeds of the benchmark items are looked up in every document; around each hit
the two word sequences are compared along the same alignment, and an overlap
counts if it shares enough words with few substitutions in between, or most of
the item.

The benchmark is used in blocks of bounded size, one pass over the documents for
each, so it may be of any length.  Short items have finer seeds: one replaced
word hides no item of five or more words, and two hide none of 15 or more.  Null or wordless texts match nothing; rows with the same id are examined
one by one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from wattflow.llm.words import ALPHANUMERIC, HashIndex, Words, mix, slices, words_of
from wattflow.session import read_table, ship_package

#: 1 marks a word that counts.  Any single substitution, and most pairs, leave one mask intact nearby.
MASKS = ("11101101011", "11011011101", "1111100111")
#: For items in which two substitutions may leave no stretch as long as a mask.
SHORT_MASK = "11111"
SHORT_ITEM = 30
#: Shared words that make an overlap, with few substitutions in between.
LEAST_WORDS = 13
#: Share of an item's words that makes an overlap, wherever the others stand.
LEAST_SHARE = 0.8
#: What one substituted word costs against shared words.
SUBSTITUTION = 3
#: Bytes of benchmark text in one block.
BLOCK_BYTES = 16 << 20


def seeds(words: Words, mask: str) -> tuple[np.ndarray, np.ndarray]:
    """Hash of the counted words from each position on, and those positions."""
    span = len(mask)
    if len(words.hash) < span:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    text = words.text
    last = len(text) - span + 1
    total = np.zeros(last, np.uint64)
    for i, counted in enumerate(mask):
        if counted == "1":
            total = (total ^ words.hash[i: i + last]) * np.uint64(0x9E3779B97F4A7C15)
    at = np.flatnonzero(text[:last] == text[span - 1:])
    return mix(total[at]), at


def needed_words(length: int) -> int:
    """Words that a text must share with an item of this length, counted over the whole item."""
    return math.ceil(LEAST_SHARE * length - 1e-9)


def masks_for(length: int) -> tuple[str, ...]:
    """The masks by which items of this many words are sought."""
    if length >= min(map(len, MASKS)):
        return (*MASKS, SHORT_MASK) if length < SHORT_ITEM else MASKS
    if needed_words(length) == length:
        return ("1" * length,) if length else ()
    return tuple("1" * i + "0" + "1" * (length - i - 1) for i in range(length))


class SeedIndex:
    """The seeds of a block of benchmark items."""

    def __init__(self, ids: list, texts: list[str]):
        self.ids, self.words = ids, words_of(pa.array(texts, pa.string()), ALPHANUMERIC)
        counts = self.words.counts
        self.masks: list[tuple[str, HashIndex, np.ndarray]] = []
        lengths: dict[str, list[int]] = {}
        for n in np.unique(counts).tolist():
            for mask in masks_for(n):
                lengths.setdefault(mask, []).append(n)
        for mask in sorted(lengths):
            hashes, at = seeds(self.words, mask)
            own = np.isin(counts[self.words.text[at]], lengths[mask])
            hashes, at = hashes[own], at[own]
            order = np.argsort(hashes, kind="stable")
            self.masks.append((mask, HashIndex(hashes[order]), at[order]))

    def overlaps(self, words: Words) -> list[tuple[int, int, int, int, int]]:
        """(text, item, first word, last word, shared words) of the best overlap of each text and item."""
        hits = []
        for mask, index, places in self.masks:
            hashes, at = seeds(words, mask)
            found, row = index.find(hashes)
            while len(found):  # and the further table rows with the same hash
                hits.append(np.stack([at[found], places[row]]))
                row = row + 1
                more = row < len(index.table)
                found, row = found[more], row[more]
                more = index.table[row] == hashes[found]
                found, row = found[more], row[more]
        if not hits:
            return []
        mine, theirs = np.concatenate(hits, axis=1)
        text, item, lengths = words.text[mine], self.words.text[theirs], self.words.counts
        best: dict[tuple[int, int], tuple[int, int, int]] = {}
        for t, i, shift in np.unique(np.stack([text, item, mine - theirs], axis=1), axis=0).tolist():
            begin = max(words.first[t], self.words.first[i] + shift)
            end = min(words.first[t + 1], self.words.first[i + 1] + shift)
            same = words.hash[begin:end] == self.words.hash[begin - shift: end - shift]
            score = np.concatenate([[0], np.cumsum(np.where(same, 1, -SUBSTITUTION))])
            gain = score - np.minimum.accumulate(score)
            stop = int(gain.argmax())
            start = int(score[: stop + 1].argmin())
            shared = int(same[start:stop].sum())
            if shared < LEAST_WORDS:
                places = np.flatnonzero(same)
                if len(places) < needed_words(int(lengths[i])):
                    continue
                start, stop, shared = int(places[0]), int(places[-1]) + 1, len(places)
            if shared > best.get((t, i), (0, 0, 0))[2]:
                own = int(begin - words.first[t])
                best[t, i] = own + start, own + stop - 1, shared
        return [(t, i, *found) for (t, i), found in best.items()]


def _blocks(benchmark: DataFrame) -> Iterator[SeedIndex]:
    ids, texts, size = [], [], 0
    for item_id, text in benchmark.select("item_id", "text").toLocalIterator():
        ids.append(item_id)
        texts.append(text)
        size += len(text or "")
        if size >= BLOCK_BYTES:
            yield SeedIndex(ids, texts)
            ids, texts, size = [], [], 0
    if ids:
        yield SeedIndex(ids, texts)


def benchmark_overlaps(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """doc_id, item_id, first_word, last_word and shared_words of each document and item that overlap."""
    spark = documents.sparkSession
    ship_package(spark)
    schema = "doc_id bigint, item_id bigint, first_word bigint, last_word bigint, shared_words bigint"
    result = spark.createDataFrame([], schema)
    for block in _blocks(benchmark):
        shared = spark.sparkContext.broadcast(block)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            index = shared.value
            for batch in batches:
                for part in slices(batch):
                    found = index.overlaps(words_of(part.column("text"), ALPHANUMERIC))
                    text, item, first, last, same = zip(*found) if found else [()] * 5
                    yield pa.RecordBatch.from_arrays(
                        [part.column("doc_id").take(pa.array(text, pa.int64())), pa.array([index.ids[i] for i in item], pa.int64()),
                         *(pa.array(x, pa.int64()) for x in (first, last, same))],
                        ["doc_id", "item_id", "first_word", "last_word", "shared_words"])

        result = result.union(documents.select("doc_id", "text").mapInArrow(run, schema))
    return result


def without_benchmark(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that share no passage with the benchmark, all columns kept."""
    ship_package(documents.sparkSession)
    for block in _blocks(benchmark):
        shared = documents.sparkSession.sparkContext.broadcast(block)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in slices(batch):
                    clean = np.ones(part.num_rows, bool)
                    clean[[t for t, *_ in shared.value.overlaps(words_of(part.column("text"), ALPHANUMERIC))]] = False
                    yield part.filter(pa.array(clean))

        documents = documents.mapInArrow(run, documents.schema)
    return documents


def benchmark_overlaps_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds a passage of a benchmark item, with the item and the place."""
    return benchmark_overlaps(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
