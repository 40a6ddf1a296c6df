"""Whitening against numpy's own decompositions; all vectors are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from logtide.llm import whitening


@pytest.mark.parametrize("kind", ["random", "graded", "close", "equal", "deficient", "constant column", "one row"])
def test_axes_of_a_factor_equal_a_decomposition(kind):
    random = np.random.default_rng(3)
    a = random.standard_normal((24, 24))
    if kind == "graded":
        a *= 10.0 ** -np.arange(24)[:, None] * 1e3
    elif kind in ("close", "equal"):
        q, r = np.linalg.qr(a)[0], np.linalg.qr(a.T)[0]
        a = q @ np.diag(np.repeat([3.0, 2.0, 1.0], 8) * (1 + (kind == "close") * 1e-9 * np.arange(24))) @ r
    elif kind == "deficient":
        a[:, 9] = a[:, 2] + a[:, 5]
    elif kind == "constant column":
        a[:, [0, 7, 23]] = 0
    elif kind == "one row":
        a[1:] = 0
    factor = np.linalg.qr(a, mode="r")
    squares, axes = whitening.principal_axes(factor, 16)
    want = np.linalg.svd(factor, compute_uv=False) ** 2
    want = want[want > 1e-25 * want[0]][:16] if kind != "graded" else want[: len(squares)]
    assert len(squares) == len(want)
    good = want > 1e-18 * want[0]
    assert np.allclose(squares[good], want[good], rtol=1e-9)
    assert np.allclose(axes.T @ axes, np.eye(len(want)), atol=1e-10)
    assert np.allclose(factor.T @ (factor @ axes), axes * squares, atol=1e-11 * want[0])


def test_whitened_vectors_equal_a_plain_calculation(spark):
    random = np.random.default_rng(7)
    mixed = random.standard_normal((400, 20)) @ random.standard_normal((20, 20))
    rows = [(i, v.tolist(), 1.5) for i, v in enumerate(mixed.astype(np.float32))]
    rows += [(1000 + i, rows[5][1], 0.0) for i in range(300)]  # repeated vectors count once
    rows += [(-1, None, 0.0), (-2, [None] * 20, 0.0), (-3, [float("nan")] * 20, 0.0), (-4, [float("inf")] * 20, 0.0), (-5, [1.0], 0.0), (-6, [], 0.0)]
    rows += [(None, rows[0][1], None)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, whitened double").repartition(7)
    found = whitening.whiten(vectors).collect()

    x = {r[0]: np.floor(64 * np.array(r[1], float)).astype(int) + 1_000_000 for r in rows if r[0] is None or r[0] >= 0}
    fit = np.unique(np.stack([*x.values()]), axis=0)
    n, total = len(fit), fit.sum(axis=0)
    covariance = (fit - fit.mean(axis=0)).T @ (fit - fit.mean(axis=0)) / n
    values, axes = np.linalg.eigh(covariance)
    values, axes = values[::-1], axes[:, ::-1]
    assert len(found) == 16 * len(x) and {r.n for r in found} == {n}
    signs = {}
    for r in found:
        k = r.component - 1
        assert r.deviation == int(((n * x[r.vec_id] - total) ** 2).sum())
        white = (x[r.vec_id] - total / n) @ axes[:, k] / np.sqrt(values[k])
        if abs(white) > 1e-6:
            assert signs.setdefault(k, np.sign(white * r.whitened)) == np.sign(white * r.whitened)
        assert abs(abs(r.whitened) - abs(white)) < 1e-9
        assert r.explained == pytest.approx(values[k] / covariance.trace(), rel=1e-10)
        assert r.identity_error < 1e-10


def test_tables_without_variance_have_no_components(spark):
    for rows in ([], [(1, [2.0, 3.0])], [(1, [2.0, 3.0]), (2, [2.0, 3.0])]):
        assert whitening.whiten(spark.createDataFrame(rows, "vec_id int, embedding array<double>")).count() == 0
    two = whitening.whiten(spark.createDataFrame([(1, [2.0, 3.0]), (2, [2.0, 5.0])], "vec_id int, embedding array<double>")).collect()
    assert sorted((r.vec_id, r.component, round(abs(r.whitened), 9), round(r.explained, 9)) for r in two) == [(1, 1, 1.0, 1.0), (2, 1, 1.0, 1.0)]


def test_sums_beyond_64_bits_are_exact():
    x = np.array([[2**45, -(2**45)], [3, 4]])
    total = [2**70, 5]
    far = whitening.deviations(x, 10**9, total)
    assert far == [None, None] and whitening.deviations(x[1:], 2, [7, 7]) == [2]
    assert whitening.centred(x, 10**9, total)[0, 0] == (10**9 * 2**45 - 2**70) / 10**9
