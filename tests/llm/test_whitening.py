"""Whitening of small vectors that are made up for these tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from martforge.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, vector string, parts string"


def vectors(spark, rows):
    """Rows with extra columns whose names the operator might use itself."""
    return spark.createDataFrame([(i, v, "x", "y") for i, v in rows], SCHEMA)


def test_eigenvectors_match_numpy():
    random = np.random.default_rng(2)
    spread = random.standard_normal((30, 12))
    basis, _ = np.linalg.qr(random.standard_normal((12, 12)))
    for matrix in (spread.T @ spread, basis @ np.diag([5, 5, 5, 3, 3 - 1e-9, 2, 1, 1, 0, 0, 0, 0]) @ basis.T, np.eye(12), np.zeros((12, 12)),
                   np.diag(np.arange(12.0)), np.array([[2.0]])):
        count = min(8, len(matrix))
        values, found = whitening.leading_eigenvectors(matrix, count)
        assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][:count], atol=1e-12)
        assert np.allclose(found @ found.T, np.eye(count), atol=1e-12)
        assert np.allclose(matrix @ found.T, found.T * values, atol=1e-11)


def test_whitened_vectors_match_numpy(spark):
    random = np.random.default_rng(1)
    rows = np.round(random.standard_normal((200, 6)) @ random.standard_normal((6, 6)) * 50) + 1_000_000
    odd = [(900, None), (901, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (902, [float("nan")] * 6), (903, [float("inf")] * 6), (904, []), (905, [1.0])]
    # one vector holds a third of all rows, and counts once
    table = vectors(spark, [(i, row.tolist()) for i, row in enumerate(rows)] + [(500 + i, rows[0].tolist()) for i in range(100)] + odd)
    model, error = whitening.fit_whitening(table, most=4)
    different = np.unique(rows, axis=0)
    values, components = np.linalg.eigh(np.cov(different.T, bias=True))
    assert model.count == len(different) and model.sums.tolist() == different.sum(axis=0).tolist()
    assert np.allclose(model.variances, values[::-1][:4]) and np.allclose(model.explained, values[::-1][:4] / values.sum())
    assert error < 1e-9
    found = {row.vec_id: row.found for row in table.select("vec_id", model.whiten(F.col("embedding")).alias("found")).collect()}
    expected = (rows - different.mean(axis=0)) @ components[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    assert np.allclose(np.abs([found[i] for i in range(200)]), np.abs(expected), atol=1e-6)
    assert found[500] == found[0] and all(found[i] is None for i, _ in odd)


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [])], [(1, [2.0, 3.0])], [(1, [2.0, 3.0]), (2, [2.0, 3.0])]])
def test_tables_without_variance_have_no_components(spark, rows):
    model, error = whitening.fit_whitening(vectors(spark, rows))
    assert len(model.components) == 0 and error == 0


def test_directions_without_variance_are_left_out(spark):
    model, error = whitening.fit_whitening(vectors(spark, [(i, [float(i), float(i), 7.0]) for i in range(9)]))
    assert len(model.components) == 1 and model.explained[0] == pytest.approx(1) and error < 1e-12
