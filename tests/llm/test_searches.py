"""Exact searches and whitening against brute force. All vectors and texts are made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from paneljet.llm import lexical_search
from paneljet.llm.jobs import benchmark_matches, nearest_vectors, whitened_vectors
from paneljet.llm.lexical_search import rank_documents
from paneljet.llm.tables import read_corpus, whole_components
from paneljet.llm.vector_search import search_page, top_k
from paneljet.llm.whitening import polar_factor, principal_components, whiten


def rows_of(df, *columns) -> list[tuple]:
    return sorted(tuple(r[c] for c in columns) for r in df.collect())


def plain_top_k(vectors: list[tuple[int, list[int]]], asks, k: int) -> list[tuple]:
    found = []
    for query_id, q in vectors:
        if asks(query_id):
            scores = [(-sum(a * b for a, b in zip(q, v, strict=True)), i) for i, v in vectors if i != query_id and len(v) == len(q)]
            found += [(query_id, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(found)


@pytest.mark.parametrize("page_rows, query_rows", [(16_384, 16_384), (150, 9)])
def test_vector_search_against_brute_force(spark, page_rows, query_rows):
    rng = np.random.default_rng(1)
    vectors = [(i, rng.integers(-9, 9, 6).tolist()) for i in range(400)]
    vectors += [(400 + i, [3, -2, 5, 0, 0, 1]) for i in range(300)]  # many ties
    table = spark.createDataFrame(vectors, "id long, vector array<long>")
    found = top_k(table, F.col("id") % 7 == 0, k=5, page_rows=page_rows, query_rows=query_rows)
    assert rows_of(found, "query_id", "rank", "vec_id", "score") == plain_top_k(vectors, lambda i: i % 7 == 0, 5)


def test_vector_search_on_odd_rows(spark):
    rows = [(1, [1, 2], "x"), (2, None, None), (3, [], "x"), (4, [None, 1], "x"), (None, [1, 1], "x"), (5, [2, 2], "x"), (5, [2, 2], "x"), (6, [1, 1, 1], None)]
    table = spark.createDataFrame(rows, "id long, vector array<long>, score string")
    found = rows_of(top_k(table, F.lit(True)), "query_id", "rank", "vec_id", "score")
    assert found == [(1, 1, 5, 6), (5, 1, 1, 6)]
    assert top_k(table.limit(0), F.lit(True)).count() == 0


def test_blocks_below_the_limit_are_not_scored():
    rng = np.random.default_rng(2)
    # Each block of 256 rows points into a direction of its own.
    rows = np.repeat(np.eye(8, dtype=np.int64) * 50, 256, axis=0) + rng.integers(0, 5, (2048, 8))
    query, row, scores, scored = search_page(rows[:1], np.array([-1]), np.array([np.iinfo(np.int64).min]), rows, np.arange(2048), 10)
    assert scored == 1 and len(row) == 10 and row.max() < 256
    assert sorted(scores) == sorted(rows[:1] @ rows.T, key=None)[0][np.argsort((rows[:1] @ rows.T)[0])[-10:]].tolist()


def test_vector_search_of_a_table(spark, sf0001):
    table = read_corpus(spark, sf0001, "embeddings").select("vec_id", whole_components(F.col("embedding"), 64).alias("v"))
    vectors = [(r["vec_id"], r["v"]) for r in table.collect()]
    found = rows_of(nearest_vectors(spark, sf0001), "query_id", "rank", "vec_id", "score")
    assert found == plain_top_k(vectors, lambda i: i % 20 == 0, 20)


@pytest.mark.parametrize("size", [1, 2, 7, 40])
def test_components_match_a_direct_decomposition(size):
    rng = np.random.default_rng(size)
    a = rng.normal(size=(size, 3 * size))
    a = a @ a.T
    values, vectors = principal_components(a)
    expected, directions = np.linalg.eigh(a)
    assert np.allclose(values, expected[::-1], rtol=1e-11)
    assert np.allclose(np.abs(np.sum(vectors * directions[:, ::-1], axis=0)), 1, atol=1e-11)


def test_components_of_degenerate_matrices():
    for a in (np.zeros((4, 4)), np.eye(4) * 3, np.diag([5.0, 5, 1, 1]), np.ones((6, 6)), np.diag([2.0, 0, -2])):
        values, vectors = principal_components(a)
        assert np.allclose(vectors @ np.diag(values) @ vectors.T, a, atol=1e-12)
        assert np.allclose(vectors.T @ vectors, np.eye(len(a)), atol=1e-12)
    assert np.allclose(np.linalg.eigvalsh(polar_factor(np.diag([3.0, 1e-9, -4]))), [-1, 1, 1])


def test_whitened_table_against_direct_formulas(spark, sf0001):
    table = read_corpus(spark, sf0001, "embeddings").select("vec_id", whole_components(F.col("embedding"), 1024, 100_000).alias("v"))
    x = {r["vec_id"]: r["v"] for r in table.collect()}
    ids, x = list(x), np.array(list(x.values()))
    n, sums = len(x), x.sum(0)
    values, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    expected = (x - x.mean(0)) @ directions[:, ::-1][:, :8] / np.sqrt(values[::-1][:8])
    rows = whitened_vectors(spark, sf0001).collect()
    assert len(rows) == 8 * n
    found = np.zeros((n, 8))
    for r in rows:
        at = ids.index(r["vec_id"])
        found[at, r["component"] - 1] = r["whitened"]
        assert r["n"] == n and r["deviation"] == sum((n * int(a) - int(s)) ** 2 for a, s in zip(x[at], sums, strict=True))
        assert r["identity_error"] < 1e-9
        assert math.isclose(r["explained"], values[::-1][r["component"] - 1] / values.sum(), rel_tol=1e-9)
    signs = np.sign(np.sum(found * expected, axis=0))
    assert np.allclose(found * signs, expected, atol=1e-8)


def test_whitening_of_odd_rows(spark):
    rows = [(1, [1, 2], "x"), (2, None, "x"), (3, [], "x"), (4, [None, 1], "x"), (None, [1, 5], "x"), (5, [1, 5], None), (6, [7], "x")]
    table = spark.createDataFrame(rows, "id long, vector array<long>, n string")
    found = whiten(table).collect()
    assert sorted((r["id"] or 0, r["n"], r["deviation"]) for r in found) == [(0, 3, 9), (1, 3, 36), (5, 3, 9)]
    assert all(len(r["whitened"]) == 2 and r["whitened"][1] == 0 for r in found)  # no variance left
    alone = whiten(table.where("id = 6")).first()
    assert alone["whitened"] == [0] and alone["identity_error"] is None
    assert whiten(table.limit(0)).count() == 0


def plain_ranking(documents: list[tuple], items: list[tuple], k: int) -> list[tuple]:
    """The score, written out for each item and document."""

    def terms(text):
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)

    counts = {i: Counter(terms(t)) for i, t in documents if i is not None and terms(t)}
    n, length = len(counts), sum(sum(c.values()) for c in counts.values())
    df = Counter(t for c in counts.values() for t in c)
    found = []
    for item, text in items:
        scores = []
        for doc, c in counts.items():
            m = 25 + 75 * sum(c.values()) * n // length
            score = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in terms(text) if c[t]
            )
            if score > 0:
                scores.append((-score, doc))
        found += [(item, rank, doc, -s) for rank, (s, doc) in enumerate(sorted(scores)[:k], 1)]
    return sorted(found)


WORDS = "sun River stone Été über 漢字 letter x1 9 green morning paper window bread".split()


def made_up(seed: int, count: int, longest: int) -> list[tuple]:
    rng = random.Random(seed)
    return [(i, rng.choice(", _ -".split()).join(rng.choice(WORDS) + str(rng.randrange(40)) * (rng.random() < 0.7) for _ in range(rng.randrange(longest)))) for i in range(count)]


@pytest.mark.parametrize("item_characters", [2_000_000, 700])
def test_ranking_against_brute_force(spark, monkeypatch, item_characters):
    documents, items = made_up(1, 500, 60), made_up(2, 40, 12)
    documents += [(900 + i, "stone stone river") for i in range(50)]  # ties
    table = spark.createDataFrame(documents, "id long, text string")
    found = rank_documents(table, spark.createDataFrame(items, "id long, text string"), 4, item_characters)
    assert rows_of(found, "item_id", "rank", "doc_id", "score") == plain_ranking(documents, items, 4)


def test_ranking_of_odd_rows(spark):
    documents = [(1, None, "x"), (2, "", "x"), (3, "--", None), (4, "word " * 50_000, "x"), (None, "word", "x"), (5, "Word other", "x"), (6, "third", "x"), (7, "x" * 100_000, "x")]
    items = [(1, "word word"), (2, None), (3, "..."), (None, "word"), (4, "absent")]
    table = spark.createDataFrame(documents, "id long, text string, score string")
    asked = spark.createDataFrame(items, "id long, text string")
    found = rows_of(rank_documents(table, asked), "item_id", "rank", "doc_id", "score")
    assert found == plain_ranking([d[:2] for d in documents], [i for i in items if i[0]], 10) and len(found) == 2
    assert rank_documents(table.limit(0), asked).count() == 0
    assert rank_documents(table, asked.limit(0)).count() == 0


def test_ranking_of_a_table_and_its_pruning(spark, sf0001):
    documents = [tuple(r) for r in read_corpus(spark, sf0001, "documents").select("doc_id", "text").collect()]
    items = [tuple(r) for r in read_corpus(spark, sf0001, "benchmark").select("item_id", "text").collect()]
    found = rows_of(benchmark_matches(spark, sf0001), "item_id", "rank", "doc_id", "score")
    assert found == plain_ranking(documents, items, 10)


def test_node_pairs_below_the_kth_score_are_dropped_whole():
    tree = lexical_search.item_tree([{0: 100}] * 8 + [{1: 100}] * 8)
    best = lexical_search.BestDocuments(16, 2)
    # The first leaf of documents has term 0, the others term 1 with less and less earned.
    terms = np.repeat([0, 1], [32, 96])
    earned = np.concatenate([np.full(32, 9), np.repeat([8, 7, 6], 32)])
    lexical_search.search_group(tree, best, np.arange(128), np.arange(1, 129), terms, earned, 2)
    assert best.pairs_scored == 2 * 8 * 32
    assert best.ids.tolist() == [[0, 1]] * 8 + [[32, 33]] * 8
