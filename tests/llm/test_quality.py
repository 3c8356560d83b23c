"""Quality scores: statistics, densities and held-out accuracy."""

import numpy as np
import pyarrow as pa
import pytest

from wattflow.llm.quality import GOOD, Discriminant, described, learn, quality_scores_job, statistics, with_quality


def test_densities_equal_the_formula():
    random = np.random.default_rng(1)
    rows = [random.standard_normal((80, 3)) @ random.standard_normal((3, 3)) + shift for shift in (0, 2)]
    model = Discriminant(np.array([80.0, 80.0]), np.array([r.sum(axis=0) for r in rows]), np.array([r.T @ r for r in rows]))
    scale = np.diag(model.scale)
    for kind in (0, 1):
        inverse = np.linalg.inv(scale) @ model.factors[kind].T @ model.factors[kind] @ np.linalg.inv(scale)
        far = rows[0] - model.means[kind]
        plain = np.einsum("ri,ij,rj->r", far, inverse, far)
        assert np.allclose(plain, ((far / model.scale @ model.factors[kind].T) ** 2).sum(axis=1))
    assert model.scores(rows[1]).mean() > 0.7 > 0.3 > model.scores(rows[0]).mean()


def test_statistics_do_not_depend_on_the_batch():
    texts = ["", None, " ", "One two two.\nOne two two.\n", "x" * 100_000, "é 😀 # $ %", "A B C"]
    together = statistics(pa.array(texts))
    assert np.isfinite(together).all()
    assert np.allclose(together, np.vstack([statistics(pa.array([text], pa.string())) for text in texts]))
    assert (together[0] == together[1]).all()


def test_held_out_accuracy(spark, data_root):
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{data_root}/sf0.1/labels.parquet").where("quality IS NOT NULL").collect()}
    rows = quality_scores_job(spark, f"{data_root}/sf0.1").collect()
    assert len(rows) == spark.read.parquet(f"{data_root}/sf0.1/documents.parquet").count()
    judged = [(labels[r.doc_id], r.predicted) for r in rows if r.held_out and r.doc_id in labels]
    for kind in (0, 1):
        assert np.mean([predicted == kind for quality, predicted in judged if quality == kind]) > 0.95


@pytest.mark.parametrize("labels", [[], [(1, 1, 0)], [(1, None, 0), (2, 1, 1)]])
def test_no_labels_of_both_kinds(spark, labels):
    documents = spark.createDataFrame([(1, "a b", 0.1), (2, None, None), (2, None, None)], "doc_id bigint, text string, score double")
    known = spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int")
    scored = with_quality(documents, learn(described(documents), known))
    assert scored.columns == ["doc_id", "text", "score"]
    assert [r.score for r in scored.collect()] == [0.5] * 3 and GOOD < 0.5
    assert with_quality(documents.limit(0), learn(described(documents), known)).collect() == []
