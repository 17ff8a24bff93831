"""Whitened coordinates against numpy's eigenvectors and exact sums."""

import numpy as np
import pytest

from marketlens.llm.whitening import count_above, leading_components, tridiagonal, whiten


def matrices():
    draw = np.random.default_rng(6)
    turn = np.linalg.qr(draw.normal(size=(24, 24)))[0]
    for values in (np.arange(24.0), np.ones(24), np.repeat([5.0, 5.0, 2.0, 1e-9], 6), 10.0 ** -np.arange(24), np.r_[1 + 1e-9 * np.arange(12), np.zeros(12)]):
        yield turn @ np.diag(values) @ turn.T, np.sort(values)[::-1]
    yield np.diag([3.0, 1.0, 2.0]), np.array([3.0, 2.0, 1.0])
    yield np.array([[4.0]]), np.array([4.0])


def test_counts_match_eigenvalues():
    for matrix, values in matrices():
        form = tridiagonal((matrix + matrix.T) / 2)
        for shift in (2e-3, 0.5, 1.5, 4.5, 100.0):
            assert count_above(*form, shift) == (values > shift).sum()


def test_components_match_eigenvectors():
    for matrix, known in matrices():
        matrix = (matrix + matrix.T) / 2
        values, vectors = leading_components(matrix, 16)
        wanted = known[known > 1e-12 * known[0]][:16]
        assert len(values) >= len(wanted) - 1 and np.allclose(values, known[: len(values)], rtol=1e-9, atol=1e-13 * known[0])
        assert np.allclose(vectors @ vectors.T, np.eye(len(values)), atol=1e-12)
        assert np.allclose(matrix @ vectors.T, vectors.T * values, atol=1e-12 * known[0])
    assert len(leading_components(np.zeros((4, 4)), 3)[0]) == 0


def test_whitened_rows(spark):
    draw = np.random.default_rng(2)
    x = (draw.normal(size=(400, 12)) @ draw.normal(size=(12, 12))).astype(np.float32)
    rows = [(i, v.tolist(), "a") for i, v in enumerate(np.vstack([x, np.repeat(x[:1], 200, axis=0)]))]
    odd = [(900, None, ""), (901, [float("nan")] * 12, ""), (902, [None] * 12, ""), (903, [], ""), (904, [1.0] * 5, "")]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, component string").repartition(6)
    out = whiten(vectors, components=5, scale=64, offset=1000).toPandas().sort_values(["vec_id", "component"])
    assert len(out) == 5 * len(rows)

    whole = np.floor(x.astype(float) * 64).astype(int) + 1000
    fitted = np.unique(whole, axis=0)
    centre = fitted.mean(axis=0)
    covariance = (fitted - centre).T @ (fitted - centre) / len(fitted)
    values, axes = np.linalg.eigh(covariance)
    values, axes = values[::-1][:5], axes[:, ::-1][:, :5]
    got = out.whitened.to_numpy().reshape(-1, 5)
    plain = (whole - centre) @ axes / np.sqrt(values)
    signs = np.sign((got[:400] * plain).sum(axis=0))
    assert np.allclose(got[:400] * signs, plain, atol=1e-9) and np.allclose(got[400:], got[0])
    assert np.allclose(out.explained[:5], values / np.trace(covariance), rtol=1e-10)
    assert out.identity_error.nunique() == 1 and out.identity_error.iloc[0] < 1e-9 and (out.n == len(fitted)).all()
    n, sums = len(fitted), fitted.sum(axis=0)
    assert (out.deviation.to_numpy().reshape(-1, 5)[:400, 0] == ((n * whole - sums) ** 2).sum(axis=1)).all()


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [1.0, 2.0]), (2, [1.0, 2.0])]])
def test_nothing_to_whiten(spark, rows):
    assert whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).count() == 0
