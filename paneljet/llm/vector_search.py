"""Exact top-k search by inner product over whole-number vectors, a block at a time.

The vectors are put in an order in which those with the same strongest
coordinates stand together, and are cut into pages and blocks of that order. A
block knows the maxima and minima of its coordinates. Summed over a query's
coordinates they bound every score in the block. A query takes the blocks of a
page from the highest bound down and scores them through their rows until the
bounds fall below its k-th best score.

Every query searches its own page first. Its k-th score there is a limit that
the other pages start from, so they score only blocks that may still matter and
return only rows that reach the limit. Pages and query batches have a bounded
size and meet in a task of their own; nothing is broadcast or gathered.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paneljet.llm.tables import stored

BLOCK_ROWS = 256
NOTHING = np.iinfo(np.int64).min
RESULT = "query_id long, vec_id long, score long"


def exact_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b.T`` of whole numbers; in floating point where that is exact, as it is much faster."""
    largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    if largest < 2**53:
        return (a.astype(np.float64) @ b.T.astype(np.float64)).astype(np.int64)
    return a @ b.T


def search_page(
    queries: np.ndarray, query_ids: np.ndarray, limits: np.ndarray, rows: np.ndarray, ids: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """The best ``k`` rows of a page for each query among those that reach its limit.

    ``rows`` are in page order. Returns the positions of the queries, the positions of the
    rows, the scores, and how many pairs of a query and a block were scored.
    """
    # A row's key sorts by score, then by smaller id: score * rows - (rank of the id).
    n = len(rows)
    rank = np.empty(n, np.int64)
    rank[np.argsort(ids, kind="stable")] = np.arange(n)
    starts = np.arange(0, n, BLOCK_ROWS)
    highest, lowest = np.maximum.reduceat(rows, starts), np.minimum.reduceat(rows, starts)
    bounds = exact_products(np.maximum(queries, 0), highest) + exact_products(np.minimum(queries, 0), lowest)
    order = np.argsort(-bounds, axis=1, kind="stable")
    best = np.full((len(queries), k), NOTHING)
    least = np.where(limits == NOTHING, NOTHING, limits * n - (n - 1))
    everyone, scored = np.arange(len(queries)), 0
    for step in range(len(starts)):
        block = order[:, step]
        go_on = bounds[everyone, block] * n >= np.maximum(least, best[:, 0])
        if not go_on.any():
            break
        scored += int(go_on.sum())
        for number in np.unique(block[go_on]):
            who = np.flatnonzero(go_on & (block == number))
            at = slice(starts[number], starts[number] + BLOCK_ROWS)
            keys = exact_products(queries[who], rows[at]) * n - rank[at]
            keys[query_ids[who, None] == ids[None, at]] = NOTHING
            merged = np.concatenate([best[who], keys], axis=1)
            best[who] = np.partition(merged, -k, axis=1)[:, -k:]
    query, column = np.nonzero((best > NOTHING) & (best >= least[:, None]))
    keys = best[query, column]
    scores = -(-keys // n)
    return query, np.argsort(rank)[scores * n - keys], scores, scored


def _found(queries: pd.DataFrame, page: pd.DataFrame, k: int) -> pd.DataFrame:
    if queries.empty or page.empty:
        return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype=np.int64)
    page = page.sort_values(["peak", "trough", "id"])
    query_ids, ids = queries["id"].to_numpy(np.int64), page["id"].to_numpy(np.int64)
    limits = queries["least"].to_numpy(np.int64)
    query, row, scores, _ = search_page(np.stack(queries["vector"]), query_ids, limits, np.stack(page["vector"]), ids, k)
    return pd.DataFrame({"query_id": query_ids[query], "vec_id": ids[row], "score": scores})


def top_k(table: DataFrame, query: Column, k: int = 20, page_rows: int = 16_384, query_rows: int = 16_384) -> DataFrame:
    """The ``k`` rows with the highest inner product for each row where ``query`` is true.

    ``table`` has ``id`` (long) and ``vector`` (array of long); other columns only serve
    ``query``. Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; equal scores
    go to the smaller id. A query with fewer than ``k`` partners gets all of them, one
    without partners no row.

    Rows with a null id, a null or empty vector or a null component take no part, neither
    as queries nor as partners. Vectors of different lengths have no product. Rows that
    repeat an id count once, with the greatest vector. Scores must stay below 2**48.
    """
    usable = F.col("id").isNotNull() & (F.size("vector") > 0) & F.forall("vector", lambda x: x.isNotNull())
    vector = F.struct(F.col("vector").cast("array<long>").alias("vector"), F.coalesce(query, F.lit(False)).alias("asks"))
    single = table.where(F.coalesce(usable, F.lit(False))).groupBy(F.col("id").cast("long").alias("id")).agg(F.max(vector).alias("row"))
    rows = single.select("id", "row.*").select(
        "*",
        F.size("vector").alias("width"),
        F.array_position("vector", F.array_max("vector")).alias("peak"),
        F.array_position("vector", F.array_min("vector")).alias("trough"),
    )
    count, asking = rows.agg(F.count("*"), F.count_if("asks")).first()
    pages = max(1, -(-count // page_rows))
    ordered = rows.repartitionByRange(pages, "width", "peak", "trough", "id")
    placed = stored(ordered.withColumn("page", F.spark_partition_id()))

    def at_home(page: pd.DataFrame) -> pd.DataFrame:
        return _found(page[page["asks"]].assign(least=NOTHING), page, k)

    def elsewhere(queries: pd.DataFrame, page: pd.DataFrame) -> pd.DataFrame:
        return _found(queries, page, k)

    first = stored(placed.groupBy("width", "page").applyInPandas(at_home, RESULT))
    limits = first.groupBy(F.col("query_id").alias("id")).agg(
        F.when(F.count("*") >= k, F.min("score")).alias("least")
    )
    last_page = placed.agg(F.max("page")).first()[0] or 0
    batches = max(1, -(-asking // query_rows))
    queries = (
        placed.where("asks")
        .join(limits, "id", "left")
        .select(
            "id", "vector", "width", F.coalesce("least", F.lit(NOTHING)).alias("least"),
            F.pmod(F.xxhash64("id"), F.lit(batches)).alias("batch"), F.col("page").alias("home"),
            F.explode(F.sequence(F.lit(0), F.lit(last_page))).alias("page"),
        )
        .where("page <> home")
    )
    everywhere = placed.select(
        *(F.col(c).alias(c) for c in ("id", "vector", "width", "peak", "trough", "page")),
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(batches - 1).cast("long"))).alias("batch"),
    )
    keys = ["width", "page", "batch"]
    rest = queries.groupBy(*keys).cogroup(everywhere.groupBy(*keys)).applyInPandas(elsewhere, RESULT)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = first.union(rest).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
