"""Whitened embeddings: against double-precision numpy, close eigenvalues and odd rows."""

import math

import numpy as np
import pytest

from marketlake.llm import whitening


@pytest.mark.parametrize("values", [
    np.arange(40, 0, -1.0), np.r_[5, 5, 5, 5 - 1e-9, 1, 1 + 1e-7, np.linspace(0.1, 0.9, 34)],
    np.r_[np.ones(20), np.full(20, 1e-3)], np.r_[3, 2, np.zeros(38)], np.linspace(1, 1.001, 40), np.zeros(40)])
def test_eigenvectors_in_double_precision(values):
    turn, _ = np.linalg.qr(np.random.default_rng(1).normal(size=(40, 40)))
    a = (turn * values) @ turn.T
    a = (a + a.T) / 2
    value, vector = whitening.eigenvectors(a)
    assert np.abs(value - np.sort(values)[::-1]).max() < 1e-13 * 40
    assert np.abs(vector.T @ vector - np.eye(40)).max() < 1e-12
    assert np.abs(a @ vector - vector * value).max() < 1e-13 * 40


def rows():
    random = np.random.default_rng(2)
    found = [(k, v.tolist()) for k, v in enumerate(random.normal(size=(80, 6)) * [4, 3, 2, 1, .5, .2] + 1)]
    return found + [(200, found[0][1])] * 50 + [
        (None, found[3][1]), (90, None), (91, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (92, [math.nan] * 6),
        (93, [math.inf] + [1.0] * 5), (94, [1.0, 2.0]), (95, [])]


def test_against_numpy(spark):
    vectors = spark.createDataFrame([(*r, "x") for r in rows()], "vec_id long, embedding array<double>, n string")
    out = whitening.whitened(vectors)
    assert set(out.columns) == {"vec_id", "embedding", *whitening.RESULTS}
    out = out.collect()
    good = [np.floor(np.array(v) * 256).astype(int) for k, v in rows() if k is None or k not in range(90, 96)]
    fit = np.unique(good, axis=0)
    covariance = np.cov(fit.T, bias=True)
    value, vector = np.linalg.eigh(covariance)
    want = ((good - fit.mean(0)) @ vector[:, ::-1] / np.sqrt(value[::-1]))[:, :4]
    found = np.array([r.whitened for r in out])
    assert found.shape == want.shape == (len(good), 4)
    assert np.abs(np.abs(found) - np.abs(want)).max() < 1e-9
    assert {(r.n, r.identity_error < 1e-9) for r in out} == {(len(fit), True)}
    assert [int(r.deviation) for r in out] == [int(((len(fit) * x - fit.sum(0)) ** 2).sum()) for x in good]
    assert np.allclose(out[0].explained, value[::-1][:4] / np.trace(covariance))


def test_large_sums_stay_exact():
    model = whitening.Whitening(10 ** 9, np.array([7, -3]), np.eye(2), np.ones(2))
    assert [int(d) for d in whitening.deviations(np.array([[999, -5]]), model)] == [
        (999 * 10 ** 9 - 7) ** 2 + (-5 * 10 ** 9 + 3) ** 2]


def test_no_variance_and_no_rows(spark):
    one = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<float>")
    assert whitening.whitened(one).count() == 0
    assert whitening.whitened(one.limit(0)).count() == 0
