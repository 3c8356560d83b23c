"""Whitened embeddings against a plain eigendecomposition."""

import numpy as np
import pytest

from wattflow.llm.whitening import whitened

SCHEMA = "vec_id bigint, embedding array<float>, component string"


def _table(spark, vectors):
    rows = [(i, None if v is None else [None if x is None else float(x) for x in v], "clash") for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def _by_component(df):
    rows = sorted(df.collect(), key=lambda r: (r.vec_id, r.component))
    size = max((r.component for r in rows), default=0)
    return rows, np.array([r.whitened for r in rows]).reshape(-1, size) if size else None


def test_components_equal_an_eigendecomposition(spark):
    random = np.random.default_rng(5)
    vectors = (random.standard_normal((300, 20)) * np.linspace(0.5, 4, 20)).round(3)
    odd = [None, [None] * 20, [float("nan")] * 20, [float("inf")] + [0.0] * 19]
    given = [*vectors, *odd, *vectors[:40], *[vectors[7]] * 200]
    rows, got = _by_component(whitened(_table(spark, given)))

    usable = np.array([*vectors, *vectors[:40], *[vectors[7]] * 200], np.float32).astype(float)
    x = np.floor(64 * usable).astype(np.int64) + 1_000_000
    distinct = np.unique(x, axis=0)
    n, total = len(distinct), distinct.sum(axis=0)
    centred = (n * distinct - total) / n
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    values, directions = values[::-1], directions[:, ::-1][:, :16]
    want = (n * x - total) / n @ directions / np.sqrt(values[:16])
    assert got.shape == want.shape
    assert np.abs(got * np.sign((got * want).sum(axis=0)) - want).max() < 1e-9
    assert {r.n for r in rows} == {n}
    assert [r.deviation for r in rows[::16]] == ((n * x - total) ** 2).sum(axis=1).tolist()
    assert np.allclose([r.explained for r in rows[:16]], values[:16] / values.sum(), rtol=1e-9)
    assert max(r.identity_error for r in rows) < 1e-9


def test_equal_variances_and_missing_directions(spark):
    """Four directions of the same variance, two without any, and a vector that is too short."""
    vectors = [sign * np.eye(6)[i] for i in range(4) for sign in (1, -1)]
    rows, got = _by_component(whitened(_table(spark, [*vectors, [0.0, 0.0]])))
    assert got.shape == (9, 4)
    assert np.allclose(got[:8].T @ got[:8] / 9, np.eye(4), atol=1e-9)
    assert np.allclose(got[8], 0, atol=1e-12)


@pytest.mark.parametrize("vectors", [[], [None], [[]], [[0.5, 1.0]] * 3])
def test_nothing_varies(spark, vectors):
    assert whitened(_table(spark, vectors)).collect() == []


def test_very_large_entries(spark):
    rows, got = _by_component(whitened(_table(spark, [[1e12, 0.0], [-1e12, 1.0], [3e12, 5.0], [1e30, 2.0]])))
    assert np.isfinite(got).all()
    assert {r.deviation for r in rows} == {None}
