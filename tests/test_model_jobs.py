"""Model jobs on the sf0.01 tables satisfy their laws (exact optimum, moments, fold balance)."""

from __future__ import annotations

import math

import numpy as np
import pytest

from paneljet.jobs import models as jm


@pytest.fixture(scope="module")
def matrix(spark, sf001):
    pdf = jm.feature_matrix(spark, sf001).toPandas()
    x = np.array(pdf["features"].tolist(), dtype=float)
    y = pdf["label"].to_numpy(dtype=float)
    return x, y


def test_folds_and_split_laws(spark, sf001, matrix):
    folds = jm.stratified_kfold(spark, sf001).toPandas()
    assert sorted(folds["seed"].unique()) == [0, 1, 2, 3, 4]
    for _, part in folds.groupby(["seed", "label"]):
        sizes = part.groupby("fold").size().reindex(range(5), fill_value=0)
        assert sizes.max() - sizes.min() <= 1
    split = jm.stratified_split(spark, sf001).toPandas()
    for _, part in split.groupby("label"):
        assert (part["part"] == "test").sum() == math.floor(0.3 * len(part) + 0.5)
    assert len(split) == len(matrix[1])


def test_logistic_job_reaches_optimum(spark, sf001, matrix):
    x, y = matrix
    got = {r.term: r.coefficient for r in jm.logistic_fit(spark, sf001).collect()}
    xa = np.hstack([x, np.ones((len(x), 1))])
    w = np.zeros(xa.shape[1])
    pen = np.eye(xa.shape[1])
    pen[-1, -1] = 0.0
    for _ in range(100):
        p = 1 / (1 + np.exp(-xa @ w))
        step = np.linalg.solve((xa * (p * (1 - p))[:, None]).T @ xa + pen, xa.T @ (p - y) + pen @ w)
        w -= step
        if np.abs(step).max() < 1e-13:
            break
    names = [n for n in got if n != "intercept"]
    coef = np.array([got[n] for n in names] + [got["intercept"]])
    assert np.all((np.abs(coef - w) <= 1e-4) | (np.abs(coef - w) <= 1e-3 * np.abs(w)))


def test_gaussian_bayes_job_moments(spark, sf001, matrix):
    x, y = matrix
    rows = jm.gaussian_nb_fit(spark, sf001).toPandas()
    eps = 1e-9 * x.var(axis=0).max()
    for c in (0, 1):
        part = rows[rows["label"] == c].reset_index(drop=True)
        xc = x[y == c]
        assert np.allclose(part["prior"], len(xc) / len(x), rtol=1e-9)
        assert np.allclose(part["mean"], xc.mean(axis=0), rtol=1e-9, atol=1e-12)
        assert np.allclose(part["variance"], xc.var(axis=0) + eps, rtol=1e-6)
