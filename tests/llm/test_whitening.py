"""Whitening against a plain double-precision eigendecomposition, and its exact parts against whole-number arithmetic."""

from fractions import Fraction

import numpy as np
import pytest

from analogcast.llm import whitening
from analogcast.llm.queries import whitened_embeddings


def vectors_of(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")


@pytest.mark.parametrize("size,count", [(12, 300), (3, 40), (1, 5)])
def test_matches_an_eigendecomposition(spark, tmp_path, size, count):
    rng = np.random.default_rng(size)
    values = np.float32(rng.normal(size=(count, size)) @ rng.normal(size=(size, size)) * np.geomspace(1, 0.05, size))
    rows = [(i, v.tolist(), 1) for i, v in enumerate(values)]
    odd = [None, [], [None] * size, [float("nan")] * size, [float("inf")] * size, [1.0] * (size + 1), [3e38] * size]
    vectors_of(spark, rows + [(1000 + i, v, None) for i, v in enumerate(odd)]).write.parquet(f"{tmp_path}/embeddings.parquet")
    got = whitened_embeddings(spark, str(tmp_path)).collect()

    x = np.floor(values.astype(float) * 1024).astype(np.int64) + 100000
    centred = count * x - x.sum(0)
    e, axes = np.linalg.eigh(np.cov(x.T, bias=True).reshape(size, size))
    e, axes = e[::-1], axes[:, ::-1]
    want = centred / count @ axes / np.sqrt(e)
    kept = min(8, size)
    assert len(got) == count * kept and {r.n for r in got} == {count}
    found = np.zeros((count, kept))
    for r in got:
        found[r.vec_id, r.component - 1] = r.whitened
        assert r.deviation == int((centred[r.vec_id] ** 2).sum())
        assert abs(r.explained / (e[r.component - 1] / e.sum()) - 1) < 1e-9 and r.identity_error < 1e-9
    assert np.abs(np.abs(found) - np.abs(want[:, :kept])).max() < 1e-8


def test_equal_variances_and_missing_ones(spark):
    steps = np.vstack([np.eye(5), -np.eye(5)])[:, :4]  # four equal variances
    rows = [(i, [*v, 1.0], 1) for i, v in enumerate((steps / 1024).tolist())]  # and an entry without any
    model = whitening.fit_whitening(vectors_of(spark, rows))
    assert len(model.roots) == 4 and np.allclose(model.axes.T @ model.axes, np.eye(4))
    assert whitening.identity_error(whitening.with_whitened(vectors_of(spark, rows), model), 4) < 1e-12
    flat = whitening.fit_whitening(vectors_of(spark, [(1, [1.0, 2.0], 1), (1, [1.0, 2.0], 1)]))
    assert flat.roots == [] and whitening.fit_whitening(vectors_of(spark, rows).limit(0)) is None


def test_polynomial_is_exact(spark):
    rng = np.random.default_rng(2)
    a = rng.integers(-(10**6), 10**6, (6, 6)).astype(object)
    matrix = (a @ a.T).tolist()
    polynomial = whitening._characteristic_polynomial(spark, matrix)
    for x in (-3, 0, 1, 10**12):
        rest, det = [[Fraction(x * (i == j) - matrix[i][j]) for j in range(6)] for i in range(6)], Fraction(1)
        for k in range(6):  # plain elimination
            pivot = next(i for i in range(k, 6) if rest[i][k])
            if pivot != k:
                rest[k], rest[pivot], det = rest[pivot], rest[k], -det
            det *= rest[k][k]
            for i in range(k + 1, 6):
                times = rest[i][k] / rest[k][k]
                rest[i] = [p - times * q for p, q in zip(rest[i], rest[k])]
        assert sum(c * x**k for k, c in enumerate(polynomial)) == det


def test_roots_are_counted_and_found():
    roots = [1, 5, 5, 9, 40]
    polynomial = [1]
    for r in roots:
        polynomial = [a - r * b for a, b in zip([0, *polynomial], [*polynomial, 0])]
    assert [whitening._roots_above(polynomial, p) for p in (0, 1, 4, 5, 39, 40)] == [5, 4, 4, 2, 1, 0]
    assert [r / 2**whitening.ROOT_BITS for r in whitening._largest_roots(polynomial, 60, 9)] == roots[::-1]
