"""Logistic regressions that are fitted together.

Newton's method needs few passes over the rows, and every pass serves all fits: tasks
return only each fit's log-loss with its gradient and Hessian.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator, Sequence
from functools import reduce

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paneljet.models.features import KEY
from paneljet.models.splits import ready_to_fit, stratified_kfold

# Ship the batch functions and their helpers to Python workers by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def loss_sums(x: np.ndarray, y: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Log-loss of rows under ``weights``, its gradient and its Hessian, as one flat row."""
    odds = x @ weights
    p = 1 / (1 + np.exp(-np.clip(odds, -700, 700)))
    hessian = (x * (p * (1 - p))[:, None]).T @ x
    return np.concatenate([[np.sum(np.logaddexp(0, odds) - y * odds)], x.T @ (p - y), hessian.ravel()])


def added_up(parts: DataFrame, fits: int, size: int) -> np.ndarray:
    """Per fit the total of the tasks' sums; ``parts`` has ``i int, sums array<double>``."""
    out = np.zeros((fits, 1 + size + size * size))
    for row in parts.select("i", F.posexplode("sums").alias("at", "value")).groupBy("i", "at").agg(F.sum("value").alias("value")).collect():
        out[row["i"], row["at"]] = row["value"]
    return out


def minimise(sums: Callable[[np.ndarray], np.ndarray], penalty: np.ndarray, tolerance: float = 1e-8, passes: int = 100) -> np.ndarray:
    """Each fit's weights with the least log-loss plus half its ``penalty`` times the squared weights.

    ``sums`` makes one pass over the rows for the given weights of all fits. A step that makes
    a fit worse is halved. The last weight is the intercept; it is infinite, and the others are
    0, where the rows have one class only.
    """
    fits, size = penalty.shape
    best, loss = np.zeros((fits, size)), np.full(fits, np.inf)
    step, tried = np.zeros_like(best), np.zeros_like(best)
    one_class = np.zeros(fits)
    for number in range(passes):
        found = sums(tried)
        if number == 0:
            # Under weights of 0 every row adds 1/4 to the intercept's curvature and 1/2 - y to its slope.
            rows, slope = 4 * found[:, -1], found[:, size]
            one_class = np.where(slope >= rows / 2, -np.inf, np.where(slope <= -rows / 2, np.inf, 0))
        for i in np.flatnonzero(one_class == 0):
            new_loss = found[i, 0] + 0.5 * penalty[i] @ tried[i] ** 2
            if new_loss <= loss[i] + 1e-12 * abs(new_loss):
                best[i], loss[i] = tried[i], new_loss
                gradient = found[i, 1 : 1 + size] + penalty[i] * tried[i]
                hessian = found[i, 1 + size :].reshape(size, size) + np.diag(penalty[i])
                step[i] = -np.linalg.lstsq(hessian, gradient, rcond=None)[0]
            else:
                step[i] /= 2
        if np.abs(step * np.sqrt(np.maximum(penalty, penalty == 0))).max() < tolerance:
            break
        tried = best + step
    best[:, -1] += one_class
    return best


def score_folds(trains: Sequence[DataFrame], seeds: Sequence[int], k: int = 5, keys: Sequence[str] = KEY) -> DataFrame:
    """Each row's class-1 probability from a model that was fitted on the other folds, per table and seed.

    Every table of ``trains`` has the keys, ``label`` (double) and ``features`` (vector), and gets
    ``k`` stratified folds for each seed. The result has ``table`` (its position), ``seed``,
    ``fold``, ``label`` and ``proba``. The penalty is half the sum of squared weights.
    """
    parts = [
        train.select(*keys, "label", vector_to_array("features").alias("features"), F.lit(t).alias("table"))
        for t, train in enumerate(trains)
    ]
    # One plan deals the folds of all tables and seeds.
    each_seed = F.posexplode(F.array(*(F.lit(int(seed)) for seed in seeds))).alias("at", "seed")
    runs = reduce(DataFrame.unionByName, parts).select("*", each_seed).withColumn("run", F.col("table") * len(seeds) + F.col("at"))
    folded = stratified_kfold(runs, "label", keys, k, F.col("seed"), by=["run"])
    rows = ready_to_fit(folded, ["run", *keys]).select("table", "seed", "run", "fold", "label", "features")
    width = rows.agg(F.max(F.size("features"))).first()[0] or 0
    fits = len(trains) * len(seeds) * k

    def matrix(batch: pd.DataFrame) -> np.ndarray:
        """Features with zeros where a table has fewer than others, and a last column of ones."""
        x = np.zeros((len(batch), width + 1))
        for i, features in enumerate(batch["features"]):
            x[i, : len(features)] = features
        x[:, -1] = 1
        return x

    def sums(weights: np.ndarray) -> np.ndarray:
        def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            total = np.zeros((fits, 1 + weights.shape[1] + weights.shape[1] ** 2))
            for batch in batches:
                for run, part in batch.groupby("run"):
                    x, y, fold = matrix(part), part["label"].to_numpy(float), part["fold"].to_numpy()
                    for f in range(k):
                        total[run * k + f] += loss_sums(x[fold != f], y[fold != f], weights[run * k + f])
            used = np.flatnonzero(total.any(axis=1))
            yield pd.DataFrame({"i": used, "sums": list(total[used])})

        return added_up(rows.mapInPandas(add, "i int, sums array<double>"), fits, weights.shape[1])

    weights = minimise(sums, np.tile(np.append(np.ones(width), 0.0), (fits, 1)))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            own = weights[batch["run"].to_numpy() * k + batch["fold"].to_numpy()]
            odds = np.clip((matrix(batch) * own).sum(axis=1), -700, 700)
            yield batch[["table", "seed", "fold", "label"]].assign(proba=1 / (1 + np.exp(-odds)))

    return rows.mapInPandas(score, "table int, seed int, fold int, label double, proba double").checkpoint()
