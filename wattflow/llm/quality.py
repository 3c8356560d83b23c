"""Quality scores from a regularised quadratic discriminant over document statistics.

A document is described by some statistics of its characters, words and lines,
transformed so that they are roughly normal.  Each label gets a normal distribution
whose covariance is shrunk towards that of both labels and towards a multiple of the
identity.  The score compares the two densities, from Mahalanobis distances with
Cholesky factors that are computed once.

Means and covariances come from all labelled documents: each task adds up products
of statistics, so learning takes one pass and a few kilobytes a task.

Null, empty and wordless texts are scored by the same statistics.  Repeated rows
count as often as they occur.  Without labelled documents of both kinds every score
is 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from wattflow.llm.ordering import written
from wattflow.llm.words import SPACED, Words, slices, value_bytes
from wattflow.session import read_table, ship_package

#: A document scored below this is poor.
GOOD = 0.3
#: Weights of the common covariance, and of the identity, in each label's covariance.
COMMON, ROUND = 0.5, 0.01
#: Log-density differences are divided by this, as statistics of one text are not independent.
SOFTENED = 4.0

_BYTES = np.arange(256)
#: Kinds of bytes whose shares describe a text.
KINDS = {
    "lower": (_BYTES >= 97) & (_BYTES <= 122),
    "upper": (_BYTES >= 65) & (_BYTES <= 90),
    "digit": (_BYTES >= 48) & (_BYTES <= 57),
    "stop": np.isin(_BYTES, list(b".?!")),
    "comma": np.isin(_BYTES, list(b",;:'\"()-")),
    "symbol": np.isin(_BYTES, list(b"#$%&*+/<=>@[\\]^_`{|}~")),
    "line end": _BYTES == 10,
    "other": _BYTES >= 128,
}
LINE = _BYTES != 10


def _repeats(parts: Words) -> tuple[np.ndarray, np.ndarray]:
    """For each text: the shares of different parts, and of the most common one."""
    counts = parts.counts
    order = np.lexsort((parts.hash, parts.text))
    text, value = parts.text[order], parts.hash[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (value[1:] != value[:-1])
    begins = np.flatnonzero(new)
    most = np.zeros(len(counts))
    np.maximum.at(most, text[begins], np.diff(np.append(begins, len(text))))
    different = np.bincount(text[begins], minlength=len(counts))
    return different / np.maximum(counts, 1), most / np.maximum(counts, 1)


def _log_share(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """Log of a share; a few made-up counts keep short texts near the middle."""
    return np.log((part + 0.5) / (whole + 50))


def statistics(texts: pa.Array) -> np.ndarray:
    """One row of transformed statistics for each text; nulls count as empty."""
    data, bounds = value_bytes(texts)
    size = np.diff(bounds).astype(float)
    columns = [np.log1p(size)]
    for kind in KINDS.values():
        total = np.zeros(len(data) + 1, np.int64)
        np.cumsum(kind[data], out=total[1:])
        columns.append(_log_share(np.diff(total[bounds]), size))
    words, lines = Words(data, bounds, SPACED), Words(data, bounds, LINE)
    counts = np.maximum(words.counts, 1)
    length = (words.end - words.start).astype(float)
    mean = np.bincount(words.text, length, len(size)) / counts
    spread = np.bincount(words.text, (length - mean[words.text]) ** 2, len(size)) / counts
    different, most = _repeats(words)
    lines_different, _ = _repeats(lines)
    expected = np.log1p(counts)  # long texts repeat more words
    columns += [np.log1p(mean), np.log1p(spread), different * expected, np.log(most + 0.01), lines_different]
    return np.stack(columns, axis=1)


class Discriminant:
    """Two normal distributions with shrunk covariances."""

    def __init__(self, counts: np.ndarray, sums: np.ndarray, products: np.ndarray):
        """For labels 0 and 1: number of documents, sums of statistics and of their products."""
        self.ready = bool((counts > 1).all())
        if not self.ready:
            return
        self.means = sums / counts[:, None]
        own = products / counts[:, None, None] - np.einsum("ki,kj->kij", self.means, self.means)
        common = np.einsum("k,kij->ij", counts / counts.sum(), own)
        self.scale = np.sqrt(np.maximum(np.diag(common), 1e-6))  # statistics in like units
        self.factors, self.constants = [], []
        for covariance in own:
            mixed = ((1 - COMMON) * covariance + COMMON * common) / np.outer(self.scale, self.scale)
            mixed = (1 - ROUND) * mixed + ROUND * max(np.trace(mixed) / len(mixed), 1e-6) * np.eye(len(mixed))
            lower = np.linalg.cholesky(mixed)
            self.factors.append(np.linalg.inv(lower))
            self.constants.append(-np.log(np.diag(lower)).sum())
        self.prior = float(np.log(counts[1] / counts[0]))

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """How likely label 1 is, from 0 to 1."""
        if not self.ready:
            return np.full(len(rows), 0.5)
        poor, good = (constant - 0.5 * (((rows - mean) / self.scale @ factor.T) ** 2).sum(axis=1)
                      for mean, factor, constant in zip(self.means, self.factors, self.constants))
        return 1 / (1 + np.exp(-np.clip((good - poor) / SOFTENED + self.prior, -700, 700)))


def described(documents: DataFrame) -> DataFrame:
    """doc_id and statistics of each text: some numbers in place of the text, so that joins move little."""
    ship_package(documents.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                rows = statistics(part.column("text"))
                ends = pa.array(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1])
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.ListArray.from_arrays(ends, pa.array(rows.ravel()))],
                                                 ["doc_id", "statistics"])

    columns = documents.select("doc_id", "text")
    return columns.mapInArrow(run, StructType([columns.schema["doc_id"], StructField("statistics", ArrayType(DoubleType()))]))


def _rows(column: pa.ListArray) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def learn(described: DataFrame, labels: DataFrame, learned: Column | None = None) -> Discriminant:
    """Learn from described documents whose row in labels (doc_id, quality) says 0 or 1.

    learned: which documents may be learned from; all by default.
    """
    known = labels.where(F.col("quality").isin(0, 1)).select("doc_id", "quality")
    rows = described.where(F.lit(True) if learned is None else learned).join(known, "doc_id")

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if not batch.num_rows:
                continue
            found, label = _rows(batch.column("statistics")), batch.column("quality").to_numpy()
            for kind in (0, 1):
                mine = np.column_stack([np.ones((label == kind).sum()), found[label == kind]])
                total = np.zeros((2, mine.shape[1], mine.shape[1])) if total is None else total
                total[kind] += mine.T @ mine
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["total"])

    parts = [np.frombuffer(row[0]) for row in rows.select("statistics", "quality").mapInArrow(add_up, "total binary").collect()]
    if not parts:
        return Discriminant(np.zeros(2), np.zeros((2, 1)), np.zeros((2, 1, 1)))
    size = int(np.sqrt(len(parts[0]) // 2))
    total = sum(parts).reshape(2, size, size)
    return Discriminant(total[:, 0, 0], total[:, 0, 1:], total[:, 1:, 1:])


def scored(described: DataFrame, model: Discriminant) -> DataFrame:
    """doc_id and score of described documents."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(model.scores(_rows(batch.column("statistics"))))],
                                                 ["doc_id", "score"])

    return described.mapInArrow(run, StructType([described.schema["doc_id"], StructField("score", DoubleType())]))


def with_quality(documents: DataFrame, model: Discriminant, name: str = "score") -> DataFrame:
    """All columns of documents and the score of each text; a column of that name is replaced."""
    ship_package(documents.sparkSession)
    kept = documents.drop(name)
    place = kept.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, batch.schema.names[place]):
                score = model.scores(statistics(part.column(place)))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(score, pa.float64())], [*part.schema.names, name])

    return kept.mapInArrow(run, StructType([*kept.schema, StructField(name, DoubleType())]))


def quality_scores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of all documents, learned from four fifths of the labelled ones."""
    documents = written(described(read_table(spark, tables_dir, "documents")), "statistics")
    held_out = F.crc32(F.encode(F.col("doc_id").cast("string"), "UTF-8")) % 5 == 0
    model = learn(documents, read_table(spark, tables_dir, "labels"), ~held_out)
    return scored(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))
