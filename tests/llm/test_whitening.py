"""Whitening of made-up vectors against a plain eigenvalue solver and exact integers."""

import numpy as np
import pytest

from ledgermatch.llm.whitening import below, leading_eigenpairs, whiten


def spread(values, seed=0):
    axes = np.linalg.qr(np.random.default_rng(seed).normal(size=(len(values),) * 2))[0]
    return axes * np.asarray(values, float) @ axes.T


@pytest.mark.parametrize("values", [
    np.arange(1, 65) ** 3.0,
    [5.0] * 20 + [5.0 + 1e-13] * 4 + [1e-3] * 16,
    [1e9, 1.0, 0.0, 0.0],
    np.linspace(1, 1.0001, 40),
    [3.0],
    [0.0, 0.0],
])
def test_eigenpairs(values):
    matrix, top = spread(values), max(values)
    want = np.sort([v for v in values if v > 1e-11 * top])[::-1][:32]
    found, axes = leading_eigenpairs(matrix, 32)
    assert len(found) == len(want) and np.allclose(found, want, rtol=1e-12, atol=1e-14 * top)
    assert np.allclose(axes.T @ axes, np.eye(len(found)), atol=1e-12)
    assert np.allclose(matrix @ axes, axes * found, atol=1e-12 * max(top, 1e-9))


def test_counts_below():
    rng = np.random.default_rng(2)
    for _ in range(30):
        a = rng.integers(-2, 3, (9, 9))
        a = (a + a.T).astype(float)
        shift = rng.normal()
        assert below(a, shift) == (np.linalg.eigvalsh(a) < shift).sum()
    assert below(np.array([[0.0, 1.0], [1.0, 0.0]]), 0.0) == 1


SCHEMA = "vec_id long, embedding array<float>, n string, component string"


def test_whitened_vectors(spark):
    rng = np.random.default_rng(4)
    good = (rng.normal(size=(300, 40)) @ rng.normal(size=(40, 40)) + 3).astype(np.float32)
    good[100:140] = good[0]
    rows = [(i % 290, v.tolist(), "x", "y") for i, v in enumerate(good)]
    bad = [None, [], [None] * 40, [float("nan")] * 40, [float("inf")] + [0.0] * 39, [1e30] * 40, [1.0, 2.0]]
    table = spark.createDataFrame(rows + [(900 + i, v, None, None) for i, v in enumerate(bad)], SCHEMA).repartition(7)
    found = whiten(table).collect()
    x = np.floor(64 * good.astype(float)).astype(np.int64) + 1_000_000
    n, total = len(x), x.sum(0)
    assert len(found) == n * 32 and {r.n for r in found} == {n}
    exact = sorted((i % 290, sum((n * int(a) - int(s)) ** 2 for a, s in zip(v, total))) for i, v in enumerate(x))
    assert sorted((r.vec_id, r.deviation) for r in found if r.component == 32) == exact
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    for k in (1, 2, 32):
        own = {r.vec_id: r.whitened for r in found if r.component == k and 10 <= r.vec_id < 290}
        want = (x - total / n) @ axes[:, -k] / np.sqrt(values[-k])
        got = np.array([own[i] for i in range(10, 290)])
        assert min(np.abs(got - want[10:290]).max(), np.abs(got + want[10:290]).max()) < 1e-8
        assert np.isclose(next(r.explained for r in found if r.component == k), values[-k] / values.sum(), rtol=1e-9)
    assert {r.identity_error for r in found} == {found[0].identity_error} and found[0].identity_error < 1e-9


def test_nothing_to_whiten(spark):
    for rows in ([], [(1, None, "", "")], [(1, [1.0, 2.0], "", "")] * 3):
        assert whiten(spark.createDataFrame(rows, SCHEMA)).collect() == []
    one_line = whiten(spark.createDataFrame([(i, [float(i), 2.0 * i], "", "") for i in range(5)], SCHEMA)).collect()
    assert {r.component for r in one_line} == {1}
