"""Model invariants, checked against brute force on small tables the tests build."""

from __future__ import annotations

import itertools
import math
import os
import random
import tempfile

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler

from paneljet.models import logistic
from paneljet.models.logistic import score_folds
from paneljet.models.splits import stratified_kfold, stratified_split


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(7)
    rows = []
    for i in range(240):
        x1, x2, x3 = rng.gauss(0, 1), rng.gauss(0, 2), rng.random()
        label = 1.0 if x1 + 0.5 * x2 + rng.gauss(0, 0.5) > 0.3 else 0.0
        rows.append((f"p{i % 7}", 2015 + i // 12 % 10, i % 12 + 1, i, x1, x2, x3, label))
    df = spark.createDataFrame(rows, "province string, year int, month int, id int, x1 double, x2 double, x3 double, label double")
    return VectorAssembler(inputCols=["x1", "x2", "x3"], outputCol="features").transform(df).cache()


def test_folds_are_complete_disjoint_and_balanced(labelled):
    keys = ["id"]
    for seed in (0, 1):
        folded = stratified_kfold(labelled, "label", keys, 5, seed).select("id", "label", "fold").collect()
        assert len(folded) == 240 and len({r.id for r in folded}) == 240
        for cls in (0.0, 1.0):
            sizes = [sum(1 for r in folded if r.label == cls and r.fold == f) for f in range(5)]
            assert max(sizes) - min(sizes) <= 1
    a = {r.id: r.fold for r in stratified_kfold(labelled, "label", keys, 5, 0).collect()}
    b = {r.id: r.fold for r in stratified_kfold(labelled, "label", keys, 5, 1).collect()}
    assert a != b
    again = {r.id: r.fold for r in stratified_kfold(labelled, "label", keys, 5, 0).collect()}
    assert a == again


def test_split_holds_rounded_share_of_each_class(labelled):
    parts = stratified_split(labelled, "label", ["id"], 0.3, 42).groupBy("label", "part").count().collect()
    counts = {(r.label, r.part): r["count"] for r in parts}
    for cls in (0.0, 1.0):
        n = counts.get((cls, "test"), 0) + counts.get((cls, "train"), 0)
        assert counts.get((cls, "test"), 0) == math.floor(0.3 * n + 0.5)


def _brute_auc(pairs):
    pos = [s for y, s in pairs if y == 1]
    neg = [s for y, s in pairs if y == 0]
    wins = sum(1.0 if p > q else 0.5 if p == q else 0.0 for p in pos for q in neg)
    return wins / (len(pos) * len(neg))


def test_folds_of_several_tables_and_seeds_are_dealt_in_one_plan(labelled, monkeypatch):
    dealt = []

    def counted(*args, **kwargs):
        dealt.append(stratified_kfold(*args, **kwargs))
        return dealt[-1]

    monkeypatch.setattr(logistic, "stratified_kfold", counted)
    few = labelled.where("id < 100")
    score_folds([labelled, few], seeds=(3, 4), k=3, keys=["id"])
    assert len(dealt) == 1
    together = {(r.table, r.seed, r.id): r.fold for r in dealt[0].collect()}
    alone = {
        (table, seed, r.id): r.fold
        for table, train in enumerate((labelled, few))
        for seed in (3, 4)
        for r in stratified_kfold(train, "label", ["id"], 3, seed).collect()
    }
    assert together == alone


def _path_value(nodes, node_id, x, subset):
    """Cover-weighted expected prediction given the features in ``subset``."""
    node = nodes[node_id]
    if node["leftChild"] < 0:
        return node["prediction"]
    f = node["split"]["featureIndex"]
    thr = node["split"]["leftCategoriesOrThreshold"][0]
    if f in subset:
        nxt = node["leftChild"] if x[f] <= thr else node["rightChild"]
        return _path_value(nodes, nxt, x, subset)
    left, right = nodes[node["leftChild"]], nodes[node["rightChild"]]
    total = node["rawCount"]
    return (left["rawCount"] * _path_value(nodes, node["leftChild"], x, subset) + right["rawCount"] * _path_value(nodes, node["rightChild"], x, subset)) / total
