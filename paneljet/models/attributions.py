"""Exact tree-path (path-dependent TreeSHAP) attributions of a boosted-tree model.

For a tree, the expected prediction given the features in a set S follows each
row down the splits on features in S and averages both children, weighted by
training cover, at splits on other features. That value is a sum over leaves
of ``leaf value x prod_j (o_j if j in S else z_j)`` over the distinct features
j on the leaf's path, where ``o_j`` is 1 when the row satisfies every split on
j along the path and ``z_j`` is the product of the cover fractions of those
splits. Each leaf is therefore a product game, whose Shapley value for a path
feature i is

    (o_i - z_i) x sum_k  k! (m-1-k)! / m!  x  e_k

with m the number of distinct path features and e_k the coefficient of t^k in
prod_{j != i} (z_j + o_j t). This is exact, vectorises over all rows of an
Arrow batch with NumPy, and sums with the base value (the cover-weighted mean
of the leaves) to the model's margin.

The trees come from the saved model (bounded by the model's size, not the
data's) and travel to the executors with the batch function; rows are
processed by ``mapInPandas`` where the data lives.
"""

from __future__ import annotations

import math
import os
import sys
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Ship the batch function and its helpers to Python workers by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass
class Leaf:
    value: float
    features: list[int]  # distinct path features
    zero: list[float]  # z_j per distinct feature
    conditions: list[list[tuple[float, bool]]]  # per feature: (threshold, goes_left)


def _leaves_of_tree(nodes: dict[int, dict]) -> tuple[list[Leaf], float]:
    """Leaves of one tree and its cover-weighted mean prediction."""
    leaves: list[Leaf] = []

    def walk(node_id: int, path: list[tuple[int, float, bool, float]]):
        node = nodes[node_id]
        if node["leftChild"] < 0:
            merged: dict[int, tuple[float, list]] = {}
            for feat, thr, left, frac in path:
                z, conds = merged.get(feat, (1.0, []))
                merged[feat] = (z * frac, conds + [(thr, left)])
            feats = sorted(merged)
            leaves.append(
                Leaf(float(node["prediction"]), feats, [merged[f][0] for f in feats], [merged[f][1] for f in feats])
            )
            return
        split = node["split"]
        feat, thr = int(split["featureIndex"]), float(split["leftCategoriesOrThreshold"][0])
        if split["numCategories"] != -1:
            raise ValueError("categorical splits are not supported by the attribution job")
        total = float(node["rawCount"])
        left, right = nodes[node["leftChild"]], nodes[node["rightChild"]]
        walk(node["leftChild"], path + [(feat, thr, True, float(left["rawCount"]) / total)])
        walk(node["rightChild"], path + [(feat, thr, False, float(right["rawCount"]) / total)])

    walk(min(nodes), [])
    base = sum(leaf.value * math.prod(leaf.zero) for leaf in leaves)
    return leaves, base


def tree_ensemble(spark: SparkSession, model, path: str) -> tuple[list[tuple[float, list[Leaf]]], float]:
    """Save a GBT classification model to ``path`` (which must be new) and read
    back its trees.

    Returns [(scale, leaves)] with scale = 2 x tree weight (MLlib's log-odds are
    twice its weighted tree sum) and the base value on the log-odds scale.
    """
    model.write().save(path)
    weights = list(model.treeWeights)
    rows = spark.read.parquet(os.path.join(path, "data")).select("treeID", "nodeData").collect()
    by_tree: dict[int, dict[int, dict]] = {}
    for r in rows:
        nd = r["nodeData"].asDict(recursive=True)
        by_tree.setdefault(int(r["treeID"]), {})[int(nd["id"])] = nd
    ensemble, base = [], 0.0
    for tree_id in sorted(by_tree):
        leaves, tree_base = _leaves_of_tree(by_tree[tree_id])
        scale = 2.0 * float(weights[tree_id])
        ensemble.append((scale, leaves))
        base += scale * tree_base
    return ensemble, base


def _leave_one_out_weights(o: np.ndarray, z: np.ndarray) -> np.ndarray:
    """For each path feature i: sum_k w_k e_k of prod_{j != i} (z_j + o_j t).

    o: (n, m) of 0/1, z: (m,). Returns (n, m).
    """
    n, m = o.shape
    weights = np.array([math.factorial(k) * math.factorial(m - 1 - k) / math.factorial(m) for k in range(m)])
    out = np.empty((n, m))
    for i in range(m):
        coef = np.zeros((n, m))
        coef[:, 0] = 1.0
        deg = 0
        for j in range(m):
            if j == i:
                continue
            nxt = np.zeros((n, m))
            nxt[:, : deg + 1] += coef[:, : deg + 1] * z[j]
            nxt[:, 1 : deg + 2] += coef[:, : deg + 1] * o[:, j : j + 1]
            coef, deg = nxt, deg + 1
        out[:, i] = coef @ weights
    return out


def shap_values(x: np.ndarray, ensemble: list[tuple[float, list[Leaf]]]) -> np.ndarray:
    """Attributions (n, n_features) of the rows ``x`` on the log-odds scale."""
    n, _ = x.shape
    phi = np.zeros_like(x, dtype=float)
    for scale, leaves in ensemble:
        for leaf in leaves:
            m = len(leaf.features)
            if m == 0:
                continue
            o = np.ones((n, m))
            for pos, (feat, conds) in enumerate(zip(leaf.features, leaf.conditions)):
                col = x[:, feat]
                ok = np.ones(n, dtype=bool)
                for thr, left in conds:
                    ok &= (col <= thr) if left else (col > thr)
                o[:, pos] = ok
            z = np.asarray(leaf.zero)
            contrib = (o - z) * _leave_one_out_weights(o, z) * (scale * leaf.value)
            phi[:, leaf.features] += contrib
    return phi


def margin(x: np.ndarray, ensemble: list[tuple[float, list[Leaf]]]) -> np.ndarray:
    """The ensemble's log-odds for the rows (sum over trees of the reached leaf)."""
    out = np.zeros(x.shape[0])
    for scale, leaves in ensemble:
        for leaf in leaves:
            ok = np.ones(x.shape[0], dtype=bool)
            for feat, conds in zip(leaf.features, leaf.conditions):
                for thr, left in conds:
                    ok &= (x[:, feat] <= thr) if left else (x[:, feat] > thr)
            out += np.where(ok, scale * leaf.value, 0.0)
    return out


def attributions(
    rows: DataFrame,
    ensemble: list[tuple[float, list[Leaf]]],
    base_value: float,
    feature_names: Sequence[str],
    keys: Sequence[str],
) -> DataFrame:
    """Long table (keys..., feature, value, phi, base_value), one row per row and feature.

    ``rows`` holds the keys and one double column per feature, in model order.
    """
    names = list(feature_names)
    keys = list(keys)
    key_types = dict(rows.dtypes)
    schema = ", ".join([f"{k} {key_types[k]}" for k in keys] + ["feature string", "value double", "phi double", "base_value double"])

    def explain(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            x = pdf[names].to_numpy(dtype=float)
            phi = shap_values(x, ensemble)
            n, m = x.shape
            out = {k: np.repeat(pdf[k].to_numpy(), m) for k in keys}
            out["feature"] = np.tile(np.array(names, dtype=object), n)
            out["value"] = x.reshape(-1)
            out["phi"] = phi.reshape(-1)
            out["base_value"] = np.full(n * m, base_value)
            yield pd.DataFrame(out)

    return rows.select(*keys, *names).mapInPandas(explain, schema)


def attribution_ranking(attrs: DataFrame) -> DataFrame:
    """Features ranked by mean |phi| (rank 1 largest; ties by name)."""
    means = attrs.groupBy("feature").agg(F.avg(F.abs("phi")).alias("mean_abs_phi"))
    w = Window.orderBy(F.col("mean_abs_phi").desc(), F.col("feature").asc())
    # One row per feature: the ranking window runs over a handful of rows.
    return means.withColumn("rank", F.row_number().over(w).cast("int"))
