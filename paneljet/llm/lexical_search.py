"""Ranked lexical search of many items over all documents, with a tree on either side.

Documents are read once and reduced to their length and the counts of terms that
occur in some item. Spark sums these to the collection's statistics, from which
each term's weight follows. The search then reads the reduced documents in groups:

* Items stand in a tree. A node holds, for each term, the largest weight among its items.
* The documents of a group stand in another. A node holds, for each term, the largest
  share of the score that one of its documents can earn.
* The product of two nodes bounds the score of every item and document below them. If it
  is less than the weakest k-th score among the node's items, no document below can enter
  any of their lists, and the pair is dropped whole. Otherwise its parts are compared,
  down to the leaves, where documents are scored.

A task keeps its items' lists from one group to the next, and Spark merges the
lists of all tasks.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paneljet.llm.tables import stored

# Terms are runs of ASCII letters and digits and of all characters beyond ASCII, with A-Z in lower case.
_TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()

LEAF_ITEMS = 8
LEAF_DOCUMENTS = 32
GROUP_DOCUMENTS = 1_024


def terms_of(text: bytes | None) -> list[bytes]:
    return text.translate(_TERM_BYTES).split() if text else []


@dataclass
class ItemNode:
    """Items from ``first`` to before ``last``, with their terms and each term's largest weight."""

    first: int
    last: int
    terms: np.ndarray
    highest: np.ndarray
    parts: tuple[ItemNode, ...] = ()
    weights: np.ndarray | None = None


def item_tree(items: list[dict[int, int]]) -> ItemNode:
    """A tree over the items' weights by term; items with like terms should stand together."""
    # Sums of products are exact in floating point up to 2**53.
    number = np.float64 if max((sum(i.values()) for i in items), default=0) * 10**6 < 2**53 else np.int64
    level = []
    for first in range(0, len(items), LEAF_ITEMS):
        part = items[first : first + LEAF_ITEMS]
        terms = np.array(sorted(set().union(*part)), np.int64)
        weights = np.array([[item.get(int(t), 0) for item in part] for t in terms], number).reshape(-1, len(part))
        level.append(ItemNode(first, first + len(part), terms, weights.max(1, initial=0), weights=weights))
    while len(level) > 1:
        above = []
        for pair in (tuple(level[i : i + 2]) for i in range(0, len(level), 2)):
            terms, place = np.unique(np.concatenate([p.terms for p in pair]), return_inverse=True)
            highest = np.zeros(len(terms), number)
            np.maximum.at(highest, place, np.concatenate([p.highest for p in pair]))
            above.append(ItemNode(pair[0].first, pair[-1].last, terms, highest, pair))
        level = above
    return level[0]


class BestDocuments:
    """The best ``k`` documents of each item so far, and the score that a further one has to reach."""

    def __init__(self, items: int, k: int):
        self.scores = np.zeros((items, k), np.int64)
        self.ids = np.full((items, k), np.iinfo(np.int64).max)
        self.pairs_scored = 0

    def offer(self, items: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Take in documents (rows of ``scores``) for some items (columns)."""
        k = self.scores.shape[1]
        self.pairs_scored += scores.size
        reach = (scores > 0) & (scores >= self.scores[items, -1])
        for column in np.flatnonzero(reach.any(0)):
            rows, item = np.flatnonzero(reach[:, column]), items[column]
            all_scores = np.concatenate([self.scores[item], scores[rows, column].astype(np.int64)])
            all_ids = np.concatenate([self.ids[item], ids[rows]])
            order = np.lexsort((all_ids, -all_scores))[:k]
            self.scores[item], self.ids[item] = all_scores[order], all_ids[order]


def search_group(
    tree: ItemNode, best: BestDocuments, ids: np.ndarray, ends: np.ndarray, terms: np.ndarray, earned: np.ndarray, width: int
) -> None:
    """Offer the documents of a group to the items, as far as the bounds of the two trees allow.

    Document ``i`` has the ``terms`` and what each of them has ``earned`` up to ``ends[i]``.
    """
    levels = [np.zeros((-(-len(ids) // LEAF_DOCUMENTS), width), tree.highest.dtype)]
    document = np.repeat(np.arange(len(ids)), np.diff(ends, prepend=0))
    np.maximum.at(levels[0], (document // LEAF_DOCUMENTS, terms), earned)
    while len(levels[-1]) > 1:
        levels.append(np.maximum.reduceat(levels[-1], np.arange(0, len(levels[-1]), 2)))
    leaves: dict[int, np.ndarray] = {}

    def rows_of(leaf: int) -> np.ndarray:
        if leaf not in leaves:
            leaves.clear()
            own = slice(ends[leaf * LEAF_DOCUMENTS - 1] if leaf else 0, ends[min((leaf + 1) * LEAF_DOCUMENTS, len(ids)) - 1])
            leaves[leaf] = np.zeros((min(LEAF_DOCUMENTS, len(ids) - leaf * LEAF_DOCUMENTS), width), tree.highest.dtype)
            leaves[leaf][document[own] - leaf * LEAF_DOCUMENTS, terms[own]] = earned[own]
        return leaves[leaf]

    def compare(node: ItemNode, level: int, place: int) -> None:
        bound = node.highest @ levels[level][place, node.terms]
        if bound <= 0 or bound < best.scores[node.first : node.last, -1].min():
            return
        if level:
            below = [p for p in (2 * place, 2 * place + 1) if p < len(levels[level - 1])]
            for part in below:
                compare(node, level - 1, part)
        elif node.parts:
            for part in node.parts:
                compare(part, level, place)
        else:
            # The same bound for each item of the leaf alone.
            bounds = levels[0][place, node.terms] @ node.weights
            open_ = np.flatnonzero((bounds > 0) & (bounds >= best.scores[node.first : node.last, -1]))
            if len(open_):
                scores = rows_of(place)[:, node.terms] @ node.weights[:, open_]
                best.offer(node.first + open_, scores, ids[place * LEAF_DOCUMENTS : (place + 1) * LEAF_DOCUMENTS])

    compare(tree, len(levels) - 1, 0)


def _reduced(documents: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Documents with a term: ``id``, ``length`` in terms, the ``terms`` of the vocabulary and their ``counts``."""
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def reduce(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number = shared.value.get
        for batch in (b[i : i + 1_000] for b in batches for i in range(0, len(b), 1_000)):
            found = []
            for doc_id, text in zip(batch["id"], batch["text"], strict=True):
                if terms := terms_of(text):
                    counts = Counter(map(number, terms))
                    counts.pop(None, None)
                    found.append((doc_id, len(terms), sorted(counts), [counts[t] for t in sorted(counts)]))
            yield pd.DataFrame(found, columns=["id", "length", "terms", "counts"])

    return stored(documents.mapInPandas(reduce, "id long, length long, terms array<int>, counts array<int>"))


def _search(documents: DataFrame, items: list, k: int) -> DataFrame:
    """The best documents for a list of items (``id``, ``text``) that fits into every task."""
    item_terms = [Counter(terms_of(item["text"])) for item in items]
    vocabulary = {term: i for i, term in enumerate(sorted(set().union(*item_terms)))}
    reduced = _reduced(documents, vocabulary)
    count, length = reduced.agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(0))).first()
    held = {row[0]: row[1] for row in reduced.select(F.explode("terms").alias("term")).groupBy("term").count().collect()}
    weight = {
        term: math.floor(1000 * math.log((2 * count + 2) / (2 * held.get(number, 0) + 1)))
        for term, number in vocabulary.items()
    }
    weights = [{vocabulary[t]: weight[t] * times for t, times in terms.items() if weight[t]} for terms in item_terms]
    # Items stand by their weightiest common terms, so that neighbours share some.
    common = sorted(range(len(items)), key=lambda i: sorted(weights[i], key=lambda t: -held.get(t, 0))[:8])
    shared = documents.sparkSession.sparkContext.broadcast(
        (item_tree([weights[i] for i in common]), np.array([items[i]["id"] for i in common], np.int64))
    )
    width = len(vocabulary)

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tree, item_ids = shared.value
        best = BestDocuments(len(item_ids), k)
        for batch in (b[i : i + GROUP_DOCUMENTS] for b in batches for i in range(0, len(b), GROUP_DOCUMENTS)):
            batch = batch[batch["terms"].map(len) > 0]
            if batch.empty:
                continue
            batch = batch.iloc[np.argsort([t[-1] for t in batch["terms"]], kind="stable")]
            sizes = batch["terms"].map(len).to_numpy()
            terms = np.concatenate(batch["terms"].to_list())
            counts = np.concatenate(batch["counts"].to_list()).astype(np.int64)
            longer = 25 + 75 * batch["length"].to_numpy(np.int64) * count // length
            earned = 10**9 * counts // (1000 * counts + 8 * np.repeat(longer, sizes))
            search_group(tree, best, batch["id"].to_numpy(np.int64), np.cumsum(sizes), terms, earned, width)
        item, place = np.nonzero(best.scores > 0)
        yield pd.DataFrame({"item_id": item_ids[item], "doc_id": best.ids[item, place], "score": best.scores[item, place]})

    return reduced.mapInPandas(search, "item_id long, doc_id long, score long")


def rank_documents(documents: DataFrame, items: DataFrame, k: int = 10, item_characters: int = 2_000_000) -> DataFrame:
    """The ``k`` documents that match each item's terms best, out of all documents.

    Both tables have ``id`` (long) and ``text``. Returns ``item_id``, ``rank`` (from 1),
    ``doc_id`` and ``score``; equal scores go to the smaller id. Rare terms weigh more, and
    repeats of a term in a long document less. Documents without any of the item's terms
    are not ranked, so an item may have fewer than ``k`` rows or none.

    Null texts have no terms. Rows with a null id take no part. Repeated documents are
    ranked each; repeated item ids are one item with the terms of all its rows. Extra
    columns are ignored.

    Items go to every task, so they are searched in batches of about ``item_characters``.
    """
    texts = documents.where("id is not null").select(F.col("id").cast("long").alias("id"), F.col("text").cast("binary").alias("text"))
    asked = (
        items.where("id is not null and text is not null")
        .groupBy(F.col("id").cast("long").alias("id"))
        .agg(F.array_join(F.sort_array(F.collect_list("text")), " ").cast("binary").alias("text"))
    )
    size = asked.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    batches = max(1, -(-size // item_characters))
    found = None
    for number in range(batches):
        batch = asked.where(F.pmod(F.xxhash64("id"), F.lit(batches)) == number).collect()
        if batch:
            part = _search(texts, batch, k)
            found = part if found is None else found.union(part)
    if found is None:
        return documents.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("item_id", "rank", "doc_id", "score")
