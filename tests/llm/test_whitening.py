"""Whitened vectors against the eigenvectors of the plain covariance."""

import numpy as np
import pytest

from strata.llm.whitening import triangular_factor, whiten

SCHEMA = "vec_id long, embedding array<float>, label int, n int, point int"


def _expected(vectors, components):
    x = np.floor(1024 * np.array(vectors, np.float64)).astype(np.int64) + 100_000
    n, total = len(x), x.sum(axis=0)
    centred = (n * x - total) / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    values, axes = values[::-1][:components], axes[:, ::-1][:, :components]
    return [sum((n * int(a) - int(s)) ** 2 for a, s in zip(row, total)) for row in x], centred @ axes / np.sqrt(values), values / np.trace(centred.T @ centred / n)


def test_matches_plain_covariance(spark):
    draw = np.random.default_rng(3)
    vectors = (draw.normal(size=(400, 12)) * np.geomspace(1, 1e-2, 12) @ np.linalg.qr(draw.normal(size=(12, 12)))[0]).astype(np.float32)
    vectors[100:250] = vectors[99]  # a third of the rows are alike
    odd = [None, [], [float("nan")] * 12, [float("inf")] + [1.0] * 11, [1.0] * 11 + [None], [1e30] * 12]
    rows = [(i, v.tolist(), 1, 5, 6) for i, v in enumerate(vectors)] + [(1000 + i, v, 1, 5, 6) for i, v in enumerate(odd)]
    got = whiten(spark.createDataFrame(rows, SCHEMA).repartition(3), offset=100_000).collect()
    deviation, whitened, explained = _expected(vectors, 8)
    assert len(got) == 400 * 8 and {r["n"] for r in got} == {400}
    sign = np.zeros(9)
    for r in sorted(got, key=lambda r: -abs(r["whitened"])):
        i, c = r["vec_id"], r["component"]
        sign[c] = sign[c] or np.sign(r["whitened"] * whitened[i, c - 1])
        assert r["deviation"] == deviation[i]
        assert r["whitened"] * sign[c] == pytest.approx(whitened[i, c - 1], abs=1e-8)
        assert r["explained"] == pytest.approx(explained[c - 1], rel=1e-9)
        assert r["identity_error"] < 1e-9


def test_dependent_dimensions_and_mixed_lengths(spark):
    """Components without variance are left out; each vector length is fitted alone."""
    draw = np.random.default_rng(5)
    flat = draw.integers(-4, 5, size=(50, 2)) @ np.array([[1, 0, 2, 0], [0, 1, 1, 0]])
    rows = [(i, v.astype(float).tolist(), 1, 0, 0) for i, v in enumerate(flat)] + [(100 + i, [float(i)], 1, 0, 0) for i in range(5)] + [(None, [7.0] * 3, 1, 0, 0)] * 4
    got = whiten(spark.createDataFrame(rows, SCHEMA)).collect()
    found = {(r["n"], r["component"]) for r in got}
    assert found == {(50, 1), (50, 2), (5, 1)}
    assert len(got) == 105 and max(r["identity_error"] for r in got) < 1e-9


def test_factor_of_nearly_dependent_columns():
    tall = np.vander(np.linspace(0, 1, 200), 12)
    factor = triangular_factor(tall.T @ tall, 200, shifted=True)
    assert np.allclose(factor.T @ factor, tall.T @ tall, atol=1e-9) and np.allclose(factor, np.triu(factor))


def test_empty_table(spark):
    assert whiten(spark.createDataFrame([], SCHEMA)).count() == 0
