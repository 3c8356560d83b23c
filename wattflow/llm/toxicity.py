"""Toxicity scores from a bidirectional recurrent network over words and characters.

Each word enters as two numbers learned from labelled documents: how much more
often toxic documents hold the word, and the same averaged over its character
triples.  The network reads windows of 32 words that overlap by eight; the
highest window decides about the document, on a scale fitted to the labels.

Learning takes at most SAMPLE labelled documents, chosen by a hash of their id.
While the network is trained, each half of them gets its word numbers from the
other half, so a word that occurs once can't give a label away.

Null, empty and wordless texts get the score of an empty window.  Without
labelled documents of both kinds every score is 0.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from wattflow.llm.recurrent import fit, logits
from wattflow.llm.words import ALPHANUMERIC, HashIndex, Words, slices, value_bytes
from wattflow.session import read_table, ship_package

WINDOW = 32
STEP = 24
SAMPLE = 6000
TRIPLE_BITS = 18
REJECTED = 0.7
_LOWER = np.arange(256, dtype=np.uint32)
_LOWER[65:91] += 32


class Text:
    """Words of a column, with a number for the character triple at every byte."""

    def __init__(self, column: pa.Array):
        self.data, bounds = value_bytes(column)
        self.words = Words(self.data, bounds, ALPHANUMERIC)

    def triples(self) -> np.ndarray:
        padded = np.zeros(len(self.data) + 2, np.uint32)
        padded[:-2] = _LOWER[self.data]
        joined = padded[:-2] | padded[1:-1] << np.uint32(8) | padded[2:] << np.uint32(16)
        return (joined * np.uint32(2654435761)) >> np.uint32(32 - TRIPLE_BITS)


def _log_odds(toxic: np.ndarray, clean: np.ndarray, documents: tuple[int, int]) -> np.ndarray:
    """Log ratio of the shares of toxic and clean documents, less two standard errors; 0 where they outweigh it."""
    ratio = np.log((toxic + 0.5) / (documents[1] + 1)) - np.log((clean + 0.5) / (documents[0] + 1))
    doubt = 2 * np.sqrt(1 / (toxic + 0.5) + 1 / (clean + 0.5))
    return (np.sign(ratio) * np.maximum(np.abs(ratio) - doubt, 0)).astype(np.float32)


class Signs:
    """What single words and character triples say about a document."""

    def __init__(self, texts: list[Text], labels: np.ndarray):
        """Each text is one document."""
        documents = (int((labels == 0).sum()), int((labels == 1).sum()))
        hashes = [np.unique(text.words.hash) for text in texts]
        self.hashes, at = np.unique(np.concatenate(hashes), return_inverse=True)
        label = np.repeat(labels, [len(h) for h in hashes])
        toxic, clean = (np.bincount(at[label == kind], minlength=len(self.hashes)) for kind in (1, 0))
        self.word = _log_odds(toxic, clean, documents)
        triples = np.zeros((2, 1 << TRIPLE_BITS))
        for text, kind in zip(texts, labels):
            triples[kind, np.unique(text.triples())] += 1
        self.triple = _log_odds(triples[1], triples[0], documents)

    def inputs(self, text: Text) -> np.ndarray:
        """Two numbers for every word, and a row of zeros behind the last for padding."""
        words = text.words
        if not hasattr(self, "index"):
            self.index = HashIndex(self.hashes)
        out = np.zeros((len(words.hash) + 1, 3), np.float32)
        at, row = self.index.find(words.hash)
        out[at, 0] = self.word[row]
        total = np.zeros(len(text.data) + 1)
        np.cumsum(self.triple[text.triples()], out=total[1:])
        last = np.maximum(words.end - 2, words.start + 1)
        out[:-1, 1] = (total[last] - total[words.start]) / (last - words.start)
        out[:-1, 2] = 1
        return out


def windows(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word numbers (steps, windows), which of them are real, and the first window of each text."""
    counts = words.counts
    each = np.maximum(-(-(counts - WINDOW) // STEP), 0) + 1
    first = np.cumsum(each) - each
    text = np.repeat(np.arange(len(counts)), each)
    begin = words.first[text] + (np.arange(len(text)) - first[text]) * STEP
    at = begin + np.arange(WINDOW)[:, None]
    real = at < words.first[text + 1]
    return np.where(real, at, len(words.hash)), real, first


class Classifier:
    """Scores the texts of a column."""

    def __init__(self, texts: pa.Array, labels: np.ndarray):
        self.ready = len(set(labels.tolist())) == 2
        if not self.ready:
            return
        parsed = [Text(texts.slice(i, 1)) for i in range(len(texts))]
        half = np.arange(len(labels)) % 2
        signs = [Signs([t for t, h in zip(parsed, half) if h == k], labels[half == k]) for k in (0, 1)]
        inputs, real, kinds, owner = [], [], [], []
        for i, (text, label) in enumerate(zip(parsed, labels)):
            values = signs[1 - half[i]].inputs(text)
            at, there, _ = windows(text.words)
            inputs.append(values[at])
            real.append(there)
            owner += [i] * at.shape[1]
        x, there, owner = np.concatenate(inputs, axis=1), np.concatenate(real, axis=1), np.array(owner)
        # Only some windows of a toxic document are toxic: learn from the most suspicious, and from all clean ones.
        strength = np.maximum(x[:, :, 0], 0).sum(axis=0)
        order = np.lexsort((-strength, owner))
        rank = np.empty(len(order), np.int64)
        rank[order] = np.arange(len(order)) - np.searchsorted(owner[order], owner[order])
        chosen = (labels[owner] == 0) | (rank == 0)
        self.weights = fit(x[:, chosen], there[:, chosen], labels[owner[chosen]])
        best = np.full(len(labels), -np.inf)
        np.maximum.at(best, owner, _window_logits(self.weights, lambda part: x[:, part], there))
        self.scale, self.shift = _calibrated(best, labels)
        self.signs = Signs(parsed, labels)

    def scores(self, column: pa.Array) -> np.ndarray:
        if not self.ready:
            return np.zeros(len(column))
        text = Text(column)
        values = self.signs.inputs(text)
        at, real, first = windows(text.words)
        found = _window_logits(self.weights, lambda part: values[at[:, part]], real)
        best = np.maximum.reduceat(found, first).astype(np.float64)
        return 1 / (1 + np.exp(-np.clip(self.scale * best + self.shift, -50, 50)))


def _window_logits(weights: dict, inputs: Callable[[slice], np.ndarray], real: np.ndarray) -> np.ndarray:
    """Logits of all windows, some thousands at a time, as their states take far more memory than their words."""
    parts = [slice(i, i + 4096) for i in range(0, real.shape[1], 4096)]
    return np.concatenate([logits(weights, inputs(part), real[:, part]) for part in parts])


def _calibrated(best: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic fit of the labels on documents' highest logits, by Newton's method."""
    middle, spread = best.mean(), best.std() + 1e-6
    x = np.stack([(best - middle) / spread, np.ones(len(best))], axis=1).astype(np.float64)
    w = np.zeros(2)
    for _ in range(60):
        p = 1 / (1 + np.exp(-x @ w))
        slope = x.T @ (p - labels) + 0.1 * w
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(2), slope)
        w = w - step / max(1.0, np.abs(step).max())
    return float(w[0] / spread), float(w[1] - w[0] * middle / spread)


def learn(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Classifier:
    """Train on at most sample labelled documents, in a task. labels: doc_id and toxic (0 or 1)."""
    ship_package(documents.sparkSession)
    chosen = (labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))
    rows = (documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .orderBy(F.xxhash64("doc_id"), F.xxhash64("text")).limit(sample).select("text", F.col("toxic").cast("bigint").alias("toxic")))

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = list(batches)
        if parts:
            examples = pa.Table.from_batches(parts).combine_chunks()
            texts = examples.column("text").cast(pa.large_string()).combine_chunks()
            classifier = Classifier(texts, examples.column("toxic").to_numpy())
            yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(classifier)], pa.binary())], ["classifier"])

    trained = rows.mapInArrow(train, "classifier binary").collect()
    return pickle.loads(trained[0].classifier) if trained else Classifier(pa.array([], pa.string()), np.zeros(0, np.int64))


def with_toxicity(documents: DataFrame, classifier: Classifier, name: str = "toxicity") -> DataFrame:
    """documents with a score from 0 to 1 in one more column, which replaces any of that name."""
    spark = documents.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(classifier)
    kept = documents.drop(name)
    names = [*kept.columns, name]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(shared.value.scores(part.column("text")))], names)

    return kept.mapInArrow(run, StructType([*kept.schema, StructField(name, DoubleType())]))


def held_out(column: str = "doc_id") -> Column:
    """The third of the documents that is kept from learning."""
    return F.coalesce(F.crc32(F.col(column).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def toxicity_scores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of all documents, learned from two thirds of the labelled ones."""
    documents = read_table(spark, tables_dir, "documents")
    classifier = learn(documents, read_table(spark, tables_dir, "labels").where(~held_out()))
    scored = with_toxicity(documents.select("doc_id", "text"), classifier, "score")
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= REJECTED).cast("int").alias("predicted"))
