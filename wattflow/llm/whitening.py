"""Whitens embeddings: uncorrelated components of variance one, largest first.

Golub-Kahan-Lanczos bidiagonalisation of the centred vectors X.  Each step is one
pass over the table: a task multiplies its rows by a direction (Xv) and the result
by the rows again (X'u).  The long left vectors are never stored; each is X times a
short coefficient vector, so both sides are reorthogonalised in full with short
vectors only.  The singular value decomposition of the small bidiagonal matrix gives
components and deviations.

Entries are taken as whole steps of 1/64, and equal vectors count once when the
components are fitted.  Sums are exact, so results don't depend on partitioning.

Vectors that are null or hold null or non-finite entries are left out.  Shorter
vectors are filled up with zeros.  Components without any variance are left out, so
a table whose vectors are all equal, or an empty one, gives no rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F

from wattflow.llm.ordering import written
from wattflow.session import read_table, ship_package

STEPS_PER_UNIT = 64
ZERO = 1_000_000  # what an entry of 0 becomes
COMPONENTS = 16
#: Entries further from 0 count as this many steps.
MOST_STEPS = 2**53
#: Relative size below which a number is rounding error.
TINY = 1e-12
#: Whole numbers up to this size fit a signed 64-bit sum of squares over a few thousand entries.
SAFE_ROOT = 2**25
WIDTHS = {1: np.int8, 2: np.int16, 4: np.int32, 8: np.int64}


def whole_steps(column: pa.ListArray, dimensions: int) -> tuple[np.ndarray, np.ndarray]:
    """Which vectors are usable, and their entries as steps from 0 (rows, dimensions)."""
    lengths = pc.list_value_length(column).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
    entries = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)  # nulls become NaN
    row = np.repeat(np.arange(len(lengths)), lengths)
    usable = column.is_valid().to_numpy(zero_copy_only=False)
    usable = usable & (np.bincount(row, ~np.isfinite(entries), len(lengths)) == 0)
    place = np.arange(len(entries)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    steps = np.zeros((len(lengths), dimensions), np.int64)
    kept = usable[row]
    steps[row[kept], place[kept]] = np.clip(np.floor(entries[kept] * STEPS_PER_UNIT), -MOST_STEPS, MOST_STEPS)
    return usable, steps[usable]


def _packed(steps: np.ndarray) -> list[bytes]:
    """Each vector in the narrowest whole numbers that hold it; equal vectors give equal bytes."""
    most = np.abs(steps).max(axis=1, initial=0)
    out = np.empty(len(steps), object)
    for width, kind in WIDTHS.items():
        rows = np.flatnonzero((most <= np.iinfo(kind).max) & (most > (np.iinfo(WIDTHS[width // 2]).max if width > 1 else -1)))
        data, size = steps[rows].astype(kind).tobytes(), steps.shape[1] * width
        out[rows] = [data[i * size:(i + 1) * size] for i in range(len(rows))]
    return out.tolist()


def distinct_vectors(vectors: DataFrame, dimensions: int) -> DataFrame:
    """The different usable vectors in blocks: width (bytes an entry) and steps (entries, row by row)."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(_packed(whole_steps(batch.column(0), dimensions)[1]), pa.binary())], ["steps"])

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            by_width: dict[int, list[bytes]] = {}
            for vector in batch.column(0).to_pylist():
                by_width.setdefault(len(vector) // dimensions, []).append(vector)
            yield pa.RecordBatch.from_arrays([pa.array(list(by_width), pa.int32()), pa.array(map(b"".join, by_width.values()), pa.binary())],
                                             ["width", "steps"])

    return vectors.mapInArrow(pack, "steps binary").distinct().mapInArrow(join, "width int, steps binary")


def over_blocks(blocks: DataFrame, dimensions: int, work: Callable[[np.ndarray], np.ndarray]) -> list[np.ndarray]:
    """What work returns for the rows of each task's blocks, added up by task; one short vector a task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for width, steps in zip(batch.column(0).to_pylist(), batch.column(1)):
                part = work(np.frombuffer(steps.as_buffer(), WIDTHS[width]).reshape(-1, dimensions).astype(np.int64))
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["total"])

    return [np.frombuffer(row[0]) for row in blocks.mapInArrow(run, "total binary").collect()]


def exact_sum(parts: list[np.ndarray]) -> np.ndarray:
    """The correctly rounded sum, whatever the order of the parts."""
    return np.array([math.fsum(column) for column in zip(*parts)])


@dataclass
class Centre:
    """Number of vectors, and sums of entries and of their squares, all exact."""

    count: int
    sums: list[int]  # of steps from 0
    squares: int

    @classmethod
    def of(cls, blocks: DataFrame, dimensions: int) -> Centre:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            count, sums, squares = 0, [0] * dimensions, 0
            for batch in batches:
                for width, steps in zip(batch.column(0).to_pylist(), batch.column(1)):
                    x = np.frombuffer(steps.as_buffer(), WIDTHS[width]).reshape(-1, dimensions)
                    x = x.astype(np.int64 if width < 4 else object)  # a block holds some thousand rows
                    count += len(x)
                    sums = [a + int(b) for a, b in zip(sums, x.sum(axis=0))]
                    squares += int((x * x).sum())
            yield pa.RecordBatch.from_arrays([pa.array([[str(v) for v in (count, squares, *sums)]])], ["totals"])

        totals = [list(map(int, row[0])) for row in blocks.mapInArrow(run, "totals array<string>").collect()]
        count, squares, *sums = map(sum, zip(*totals)) if totals else [0] * (dimensions + 2)
        return cls(count, sums, squares)

    @property
    def variance(self) -> float:
        """Sum of the variances of all dimensions."""
        return (self.count * self.squares - sum(s * s for s in self.sums)) / self.count**2

    def deviations(self, steps: np.ndarray) -> np.ndarray:
        """count * x - sum, exact: in 64 bits where these suffice, else as Python numbers."""
        most = int(np.abs(steps).max(initial=0)) * self.count + max(map(abs, self.sums))
        kind = np.int64 if most < 2**62 else object
        return steps.astype(kind) * self.count - np.array(self.sums, kind)

    def centred(self, steps: np.ndarray) -> np.ndarray:
        return (self.deviations(steps) / self.count).astype(np.float64)


class Spans:
    """Vectors of length one, each at right angles to those before it."""

    def __init__(self, dimensions: int):
        self.vectors = np.zeros((0, dimensions))
        self.random = np.random.default_rng(dimensions)

    def rest(self, v: np.ndarray) -> np.ndarray:
        """What the vectors don't span of v; taken twice, so that rounding leaves nothing."""
        for _ in range(2):
            v = v - self.vectors.T @ (self.vectors @ v)
        return v

    def add(self, v: np.ndarray, scale: float) -> float:
        """Take in the direction of what is new in v, or a random one if there is nothing; return the length of the new part."""
        new = self.rest(v)
        length = float(np.linalg.norm(new))
        if length <= TINY * scale:
            length, new = 0.0, self.rest(self.random.standard_normal(len(v)))
        self.vectors = np.vstack([self.vectors, new / np.linalg.norm(new)])
        return length


def bidiagonalised(blocks: DataFrame, centre: Centre, dimensions: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest singular values of the centred vectors, and their directions as rows."""
    scale = math.sqrt(centre.variance * centre.count)
    right = Spans(dimensions)
    right.add(np.zeros(dimensions), 1.0)
    # The left vectors are X @ coefficients; images are X' times them.
    coefficients, images = np.zeros((0, dimensions)), np.zeros((0, dimensions))
    matrix = np.zeros((dimensions, dimensions))
    for step in range(dimensions):
        q = right.vectors[step]
        for _ in range(2):
            q = q - coefficients.T @ (images @ q)

        def multiply(steps: np.ndarray, q: np.ndarray = q) -> np.ndarray:
            x = centre.centred(steps)
            u = x @ q
            return np.append(x.T @ u, u @ u)

        *image, square = exact_sum(over_blocks(blocks, dimensions, multiply))
        alpha = math.sqrt(square)
        if alpha <= TINY * scale:  # the vectors have no part in this direction
            alpha, q, image = 0.0, np.zeros(dimensions), np.zeros(dimensions)
        else:
            q, image = q / alpha, np.array(image) / alpha
        coefficients, images = np.vstack([coefficients, q]), np.vstack([images, image])
        matrix[step, step] = alpha
        if step + 1 == dimensions:
            break
        beta = right.add(image, scale)
        matrix[step, step + 1] = beta
        left = np.linalg.svd(matrix[: step + 1, : step + 1])[0]
        # Done when what is still to come can't turn the wanted directions.
        if beta and step >= wanted and np.all(beta * np.abs(left[-1, :wanted]) <= TINY / 100 * scale):
            break
    size = step + 1
    _, values, turned = np.linalg.svd(matrix[:size, :size])
    found = (turned @ right.vectors[:size])[:wanted]
    real = values[:wanted] > 1e-9 * scale
    return values[:wanted][real], found[real]


@dataclass
class Whitening:
    """What turns vectors into whitened components."""

    dimensions: int
    centre: Centre
    variances: np.ndarray
    directions: np.ndarray  # (components, dimensions)

    def apply(self, steps: np.ndarray) -> np.ndarray:
        return self.centre.centred(steps) @ (self.directions / np.sqrt(self.variances)[:, None]).T


def fit(vectors: DataFrame, components: int = COMPONENTS) -> tuple[Whitening | None, float]:
    """The whitening of a column of vectors, and the largest error of its covariance; None if nothing varies."""
    ship_package(vectors.sparkSession)
    vectors = vectors.select(F.col(vectors.columns[0]).cast("array<double>").alias("vector"))
    dimensions = vectors.agg(F.max(F.size("vector"))).first()[0] or 0
    if dimensions < 1:
        return None, 0.0
    blocks = written(distinct_vectors(vectors, dimensions), "distinct-vectors")
    centre = Centre.of(blocks, dimensions)
    if not centre.count or not centre.variance:
        return None, 0.0
    values, directions = bidiagonalised(blocks, centre, dimensions, min(components, dimensions))
    model = Whitening(dimensions, centre, values**2 / centre.count, directions)

    def moments(steps: np.ndarray) -> np.ndarray:
        white = model.apply(steps)
        return np.append(white.sum(axis=0), white.T @ white)

    totals = exact_sum(over_blocks(blocks, dimensions, moments)) / centre.count
    mean, product = totals[: len(values)], totals[len(values):].reshape(len(values), -1)
    return model, float(np.abs(product - np.outer(mean, mean) - np.eye(len(values))).max())


def _squares(deviations: np.ndarray) -> list[int | None]:
    """Exact sums of squares; null beyond 64 bits."""
    if np.abs(deviations).max(initial=0) < SAFE_ROOT and deviations.shape[1] < 4096:
        return np.einsum("ij,ij->i", deviations.astype(np.int64), deviations.astype(np.int64)).tolist()
    whole = deviations.astype(object)
    return [s if s < 2**63 else None for s in map(int, (whole * whole).sum(axis=1))]


def whitened(embeddings: DataFrame, components: int = COMPONENTS, vector: str = "embedding", key: str = "vec_id") -> DataFrame:
    """One row for each usable vector and component.

    key, component (from 1), n (vectors fitted), deviation (sum of squares of
    n * x - sum, null beyond 64 bits), whitened, explained (share of all variance),
    identity_error (largest error of the whitened covariance).
    """
    columns = embeddings.select(F.col(key).alias("key"), F.col(vector).cast("array<double>").alias("vector"))
    kind = columns.schema["key"].dataType.simpleString()
    schema = (f"`{key}` {kind}, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double")
    model, error = fit(columns.select("vector"), components)
    if model is None:
        return embeddings.sparkSession.createDataFrame([], schema)
    explained = model.variances / model.centre.variance
    found = len(explained)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            usable, steps = whole_steps(batch.column(1), model.dimensions)
            rows = np.repeat(np.flatnonzero(usable), found)
            total = len(rows)
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(rows)),
                pa.array(np.tile(np.arange(1, found + 1, dtype=np.int32), len(steps))),
                pa.array(np.full(total, model.centre.count)),
                pa.array(_squares(model.centre.deviations(steps)), pa.int64()).take(pa.array(np.repeat(np.arange(len(steps)), found))),
                pa.array(model.apply(steps).ravel()), pa.array(np.tile(explained, len(steps))), pa.array(np.full(total, error))],
                [key, "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return columns.mapInArrow(run, schema)


def whitened_embeddings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sixteen whitened components of every embedding."""
    return whitened(read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding"))
