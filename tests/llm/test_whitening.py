"""Whitened components against eigenvectors of the covariance matrix built in full."""

import numpy as np
import pytest

from sojourn.llm.whitening import fit_whitening, leading_pairs, whiten

SCHEMA = "vec_id long, v array<double>, Whitened string"


def covariance(matrix):
    centred = matrix - matrix.mean(axis=0)
    return centred.T @ centred / len(matrix)


def made(spark, matrix, odd=()):
    rows = [(i, v.tolist(), "old") for i, v in enumerate(matrix)] + [(-1 - i, v, "old") for i, v in enumerate(odd)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def matrix():
    """Far from zero, so that products that are not centred go wrong."""
    random = np.random.default_rng(3)
    return np.floor(random.standard_normal((900, 24)) * np.linspace(50, 300, 24)) + 100_000


def test_components_equal_those_of_the_whole_covariance_matrix(spark, matrix):
    odd = [None, [1.0, None] * 12, [float("nan")] * 24, [float("inf")] * 24]
    vectors = made(spark, matrix, odd)
    model = fit_whitening(vectors, "v")
    values, directions = np.linalg.eigh(covariance(matrix))
    assert model.n == 900 and (model.sums == matrix.sum(axis=0)).all()
    assert np.allclose(model.values, values[::-1][:8], rtol=1e-12)
    assert np.allclose(model.explained, values[::-1][:8] / values.sum(), rtol=1e-12)
    assert model.identity_error < 1e-10
    rows = {r.vec_id: r.whitened for r in whiten(vectors, model, "v").collect()}
    assert sorted(rows) == list(range(900))
    expected = (matrix - matrix.mean(axis=0)) @ directions[:, ::-1][:, :8] / np.sqrt(values[::-1][:8])
    got = np.array([rows[i] for i in range(900)])
    assert np.allclose(got * np.sign((got * expected).sum(axis=0)), expected, atol=1e-8)


def test_new_column_replaces_one_of_its_name(spark, matrix):
    vectors = made(spark, matrix[:50])
    assert whiten(vectors, fit_whitening(vectors, "v", 2), "v").columns == ["vec_id", "v", "whitened"]


@pytest.mark.parametrize(
    ("rows", "components"),
    [
        ([], 0),
        ([None], 0),
        ([[]], 0),
        ([[1.0, 2.0]] * 5, 0),  # no variance
        ([[1.0, 2.0], [3.0, 2.0], [4.0, 2.0]], 1),  # along one direction only
        ([[1.0], [1.0, 5.0], [], [7.0, 1.0]], 2),  # short vectors are filled up with zeros
    ],
)
def test_tables_with_little_variance_have_fewer_components(spark, rows, components):
    vectors = spark.createDataFrame([(i, v, "") for i, v in enumerate(rows)], SCHEMA)
    model = fit_whitening(vectors, "v")
    assert len(model.values) == components
    whitened = whiten(vectors, model, "v").collect()
    assert len(whitened) == sum(v is not None for v in rows)
    assert all(len(r.whitened) == components for r in whitened)


def test_search_starts_again_when_its_space_is_full():
    random = np.random.default_rng(0)
    matrix = covariance(random.standard_normal((2000, 300)) * np.linspace(1, 1.3, 300))
    products = []

    def product(directions):
        products.append(directions.shape[1])
        return matrix @ directions

    values, vectors = leading_pairs(product, 300, 5, largest=20)
    assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][:5], rtol=1e-13)
    assert np.abs(matrix @ vectors - vectors * values).max() < 1e-13
    assert np.abs(vectors.T @ vectors - np.eye(5)).max() < 1e-13
