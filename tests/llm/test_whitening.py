"""Whitened embeddings against a plain eigenvalue decomposition."""

import numpy as np
import pytest

from shelfrank.llm import whitening

SCHEMA = "vec_id bigint, embedding array<float>, component string"


def whole(vectors):
    return np.floor(1024 * np.asarray(vectors, np.float32).astype(float)).astype(int) + 100_000


def check(got, ids, x, components=8):
    """``got`` has every row of ``x`` once for each of its components, with exact and close values."""
    n = len(x)
    covariance = np.cov(x.T, bias=True)
    values, directions = np.linalg.eigh(covariance)
    values, directions = values[::-1], directions[:, ::-1]
    k = min(components, int((values > values[0] * 1e-10).sum()))
    assert len(got) == n * k
    whitened = np.zeros((n, k))
    place = {i: at for at, i in enumerate(ids)}
    deviations = [sum((n * int(v) - int(s)) ** 2 for v, s in zip(row, x.sum(axis=0))) for row in x]
    for r in got:
        at = place[r.vec_id]
        whitened[at, r.component - 1] = r.whitened
        assert r.n == n and r.exact_deviation == str(deviations[at])
        assert r.deviation == (deviations[at] if deviations[at] < 2**63 else None)
        assert r.explained == pytest.approx(values[r.component - 1] / values.sum(), rel=1e-9)
        assert r.identity_error < 1e-9
    want = (x - x.mean(axis=0)) @ directions[:, :k] / np.sqrt(values[:k])
    signs = np.sign((want * whitened).sum(axis=0))
    assert np.allclose(whitened * signs, want, atol=1e-7)


def test_matches_eigenvectors(spark):
    draw = np.random.default_rng(1)
    vectors = draw.normal(size=(300, 12)) @ draw.normal(size=(12, 12)) * 0.1
    vectors[:, 3] = vectors[:, 5]
    odd = [(900, None, ""), (901, [], ""), (902, [None] * 12, ""), (903, [float("nan")] + [0.0] * 11, ""), (904, [float("inf")] * 12, "")]
    table = spark.createDataFrame([(i, v.tolist(), "x") for i, v in enumerate(vectors)] + odd, SCHEMA)
    check(whitening.whiten(table.repartition(5)).collect(), range(300), whole(vectors))
    assert whitening.whiten(table.limit(0)).count() == 0


def test_few_directions_large_entries_and_other_lengths(spark):
    """Vectors on a line have one component, equal ones none; long entries stay exact."""
    line = [[a * 1e9, -a * 2e9, 5.0] for a in range(-20, 30)]
    alike = [[1.0, 2.0]] * 7
    rows = [(i, v, None) for i, v in enumerate(line)] + [(100 + i, v, None) for i, v in enumerate(alike)]
    got = whitening.whiten(spark.createDataFrame(rows, SCHEMA)).collect()
    check(got, range(len(line)), whole(line))


def test_factor_and_rotation():
    draw = np.random.default_rng(2)
    for rank in (0, 1, 4, 9):
        base = draw.normal(size=(9, rank))
        factor = whitening.pivoted_cholesky(base @ base.T)
        assert factor.shape == (9, rank) and np.allclose(factor @ factor.T, base @ base.T)
        turned = whitening.orthogonal_columns(factor)
        assert np.allclose(turned @ turned.T, base @ base.T)
        gram = turned.T @ turned
        assert np.allclose(gram, np.diag(np.diag(gram)), atol=1e-12)
