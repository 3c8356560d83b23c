"""Licence scan: a set-similarity join of text blocks with licence templates.

Documents are cut into blocks of words that overlap by half, long enough that a
notice of a template's length lies whole in one of them.  A block carries a
template if it holds at least four fifths of the template's distinct words.
Words are ordered by how rare they are in the whole corpus, so only blocks with
one of a template's rarest words are compared (prefix filter); blocks with too
few template words (length) or too few behind the shared one (position) are
passed over.  The filters drop no block that meets the threshold.  Short notices
of different licences share most words, so a template that names its licence
counts only where the block names it too.

Fixed phrases are found beside that, as words that stand in a row.  Null and
wordless texts have no places, no labels and score 0.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from wattflow.llm.words import ALPHANUMERIC, HashIndex, Words, slices, words_of
from wattflow.session import read_table, ship_package

PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Usual short notices and their labels.
TEMPLATES = (
    ("apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."),
    ("mit", "Released under the MIT License."),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("gpl", "This work is licensed under the GNU General Public License, version 3."),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation"),
    ("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("cc-by", "Licensed under CC BY 4.0."),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0."),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0."),
    ("cc0", "Released into the public domain under CC0 1.0 Universal."),
)
#: Words in a row that name a label's licence; one of them is enough.
NAMES = {
    "apache-2.0": ("apache",), "mit": ("mit license", "mit licence"), "gpl": ("general public",), "mpl-2.0": ("mozilla",),
    "cc-by": ("cc by", "creative commons attribution"), "cc-by-nc": ("by nc",), "cc-by-sa": ("by sa", "nc sa"), "cc0": ("cc0",),
}
THRESHOLD = 0.8


def _hashes(text: str) -> np.ndarray:
    return words_of(pa.array([text]), ALPHANUMERIC).hash


def template_word_counts(documents: DataFrame, vocabulary: np.ndarray) -> np.ndarray:
    """How often each template word occurs in all documents."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, total = HashIndex(vocabulary), np.zeros(len(vocabulary), np.int64)
        for batch in batches:
            for part in slices(batch):
                total += np.bincount(index.find(words_of(part.column("text"), ALPHANUMERIC).hash)[1], minlength=len(total))
        yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int64()), pa.array(total)], ["word", "n"])

    rows = documents.select("text").mapInArrow(run, "word bigint, n bigint").groupBy("word").agg(F.sum("n")).collect()
    counts = np.zeros(len(vocabulary), np.int64)
    for word, n in rows:
        counts[word] = n
    return counts


class TemplateJoin:
    """Joins text blocks with templates; words are numbered from the rarest in the corpus."""

    def __init__(self, templates: list[tuple[str, np.ndarray]], vocabulary: np.ndarray, counts: np.ndarray, threshold: float):
        self.labels = [label for label, _ in templates]
        rank = np.empty(len(vocabulary), np.int64)
        rank[np.lexsort((vocabulary, counts))] = np.arange(len(vocabulary))
        self.index, self.rank = HashIndex(vocabulary), rank
        self.words = [np.sort(rank[np.searchsorted(vocabulary, np.unique(words))]) for _, words in templates]
        self.needed = [math.ceil(threshold * len(words) - 1e-9) for words in self.words]
        self.names = [self._names(label, words) for label, words in templates]
        self.step = max(len(words) for _, words in templates)  # blocks hold twice as many words
        self.by_prefix: dict[int, list[tuple[int, int]]] = {}
        for t, words in enumerate(self.words):
            for i, word in enumerate(words[: len(words) - self.needed[t] + 1].tolist()):
                self.by_prefix.setdefault(word, []).append((t, i))
        self.starts_join = np.zeros(len(vocabulary), bool)
        self.starts_join[list(self.by_prefix)] = True

    @staticmethod
    def _names(label: str, template: np.ndarray) -> list[np.ndarray]:
        """The label's names, if the template holds one of them."""
        names = [_hashes(name) for name in NAMES.get(label, ())]
        return names if any(np.isin(name, template).all() for name in names) else []

    def matches(self, words: Words) -> dict[int, dict[int, float]]:
        """For each text with a matching block: the templates found and their best containment."""
        at, row = self.index.find(words.hash)
        rank, text = self.rank[row], words.text[at]
        place = (at - words.first[text]) // self.step
        found: dict[int, dict[int, float]] = {}
        named: dict[int, np.ndarray] = {}  # places of each template's names, once they are needed

        def names_it(template: int, t: int, p: int) -> bool:
            if not self.names[template]:
                return True
            if template not in named:
                named[template] = np.sort(np.concatenate([phrase_places(words, name) for name in self.names[template]]))
            begin = words.first[t] + p * self.step
            first, last = np.searchsorted(named[template], [begin, min(begin + 2 * self.step, words.first[t + 1])])
            return bool(first < last)

        rare = np.flatnonzero(self.starts_join[rank])
        # A word in step p belongs to the blocks that start at steps p - 1 and p.
        blocks = {(t, p - back) for t, p in set(zip(text[rare].tolist(), place[rare].tolist())) for back in (0, 1) if p >= back}
        key = text * (1 << 40) + place
        for t, p in blocks:
            begin, end = np.searchsorted(key, [t * (1 << 40) + p, t * (1 << 40) + p + 2])
            block = np.unique(rank[begin:end])
            tried = set()
            for j, word in enumerate(block.tolist()):
                for template, i in self.by_prefix.get(word, ()):
                    own, needed = self.words[template], self.needed[template]
                    if template in tried or len(block) < needed:
                        continue
                    tried.add(template)  # this is their first shared word
                    if 1 + min(len(own) - i - 1, len(block) - j - 1) < needed:
                        continue
                    shared = len(np.intersect1d(own, block, assume_unique=True))
                    if shared >= needed and names_it(template, t, p):
                        best = found.setdefault(t, {})
                        best[template] = max(best.get(template, 0.0), shared / len(own))
        return found


def phrase_places(words: Words, phrase: np.ndarray) -> np.ndarray:
    """Positions where the phrase's words follow each other within one text."""
    last = len(words.hash) - len(phrase) + 1
    at = np.flatnonzero(words.hash[:max(last, 0)] == phrase[0])
    for i, word in enumerate(phrase[1:], 1):
        at = at[words.hash[at + i] == word]
    text = words.text
    return at[text[at] == text[at + len(phrase) - 1]]


def licence_scan(documents: DataFrame, templates: tuple = TEMPLATES, phrases: dict[str, str] = PHRASES,
                 threshold: float = THRESHOLD) -> DataFrame:
    """One row per document: words, phrase places and labels, template labels and the best containment."""
    ship_package(documents.sparkSession)
    hashed = [(label, _hashes(text)) for label, text in templates]
    vocabulary = np.unique(np.concatenate([words for _, words in hashed]))
    join = TemplateJoin(hashed, vocabulary, template_word_counts(documents, vocabulary), threshold)
    sought = [(_hashes(phrase), label) for phrase, label in phrases.items()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                words = words_of(part.column("text"), ALPHANUMERIC)
                base: dict[int, tuple[list[int], set[str]]] = {}
                for phrase, label in sought:
                    at = phrase_places(words, phrase)
                    for t, place in zip(words.text[at].tolist(), (at - words.first[words.text[at]]).tolist()):
                        places, labels = base.setdefault(t, ([], set()))
                        places.append(place)
                        labels.add(label)
                found = join.matches(words)
                rows = []
                for t in range(part.num_rows):
                    places, labels = base.get(t, ((), set()))
                    more = found.get(t, {})
                    rows.append((len(places), min(places, default=None), max(places, default=None), ",".join(sorted(labels)),
                                 ",".join(sorted(labels | {join.labels[x] for x in more})),
                                 1.0 if places else max(more.values(), default=0.0)))
                kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.float64())
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(words.counts, pa.int64()), *(pa.array(x, k) for x, k in zip(zip(*rows), kinds))],
                    ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"])

    return documents.select("doc_id", "text").mapInArrow(
        run, "doc_id bigint, n_words bigint, n_base bigint, first_word bigint, last_word bigint, "
             "base_labels string, labels string, score double")


def licence_scan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices in every document."""
    return licence_scan(read_table(spark, tables_dir, "documents"))
