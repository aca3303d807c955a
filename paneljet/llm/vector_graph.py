"""Near-duplicate vectors by robust-pruned neighbour graphs.

1. Equal vectors are merged. Each of the rest is a member of one cell, that of its
   nearest pivot. Pivots are a bounded sample of the vectors.
2. A vector also visits every cell that may hold a vector in range of it: those whose
   pivots are hardly farther from it than its nearest one. Close vectors with many
   pivots among them visit all of each other's cells.
3. The members of a cell are linked to near neighbours; a neighbour is pruned when a
   closer one already leads towards it. Each visitor is searched for in this graph
   from the medoid: the search always goes on from the closest member not yet
   visited, and while it is inside the wanted range it keeps expanding until nothing
   in range is left. What it finds is checked by cosine in double precision. Where
   visitors have so many members in range that the search would see most of the
   cell, all of them are compared instead.
4. Cells are compared in blocks of bounded size, so no task holds a whole large one.
   A pair is decided in one place and counts for both its vectors, so counts are summed
   per vector and pairs are never gathered; for the components, a forest of links is enough.
5. ``audit_recall`` compares a sample of vectors with all others to measure what share
   of their links the graphs found.

Null vectors, zero vectors and vectors with null or non-finite components link
with nothing, and neither do vectors of different lengths. Extra columns are
ignored. Rows that repeat an id are counted as one vector each.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paneljet.llm.components import connected_components
from paneljet.llm.tables import stored

CANDIDATES = 48
NEIGHBOURS = 20
# How many standard deviations of a random step to the edge of the range may lead into another cell.
STEP = 2.0


def unit_rows(vectors) -> np.ndarray:
    """The vectors as rows of length 1."""
    x = np.stack(list(vectors)).astype(np.float64)
    x /= np.abs(x).max(1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def pruned_neighbours(x: np.ndarray, slack: float = 1.2) -> np.ndarray:
    """For each row the positions of its pruned neighbours, nearest first, padded with -1.

    A candidate is dropped once a chosen neighbour is ``slack`` times closer to it
    than the row itself is.
    """
    n = len(x)
    if n < 2:
        return np.full((n, 1), -1)
    near = x @ x.T
    np.fill_diagonal(near, -2)
    size = min(CANDIDATES, n - 1)
    candidates = np.argpartition(-near, size - 1, axis=1)[:, :size]
    closeness = np.take_along_axis(near, candidates, 1)
    order = np.argsort(-closeness, axis=1)
    candidates, closeness = np.take_along_axis(candidates, order, 1), np.take_along_axis(closeness, order, 1)
    np.fill_diagonal(near, 1)
    distance = np.sqrt(np.maximum(2 - 2 * closeness, 0))
    alive = np.ones((n, size), bool)
    chosen = np.full((n, NEIGHBOURS), -1)
    rows = np.arange(n)
    for step in range(min(NEIGHBOURS, size)):
        first = alive.argmax(1)
        some = alive[rows, first]
        if not some.any():
            break
        picked = candidates[rows, first]
        chosen[some, step] = picked[some]
        between = np.sqrt(np.maximum(2 - 2 * near[picked[:, None], candidates], 0))
        alive &= slack * between > distance
        alive[rows, first] = False
    return chosen


def range_search(
    x: np.ndarray, queries: np.ndarray, graph: np.ndarray, least: float, width: int = 24, slack: float = 0.15
) -> np.ndarray:
    """For each query (row) and row of ``x`` (column), whether the graph search finds it in range.

    ``graph`` has a row of neighbours for each row of ``x``, padded with -1. All
    searches start at the medoid and advance together, one visit at a time.
    """
    medoid = int((x @ x.sum(0)).argmax())
    found = np.full((len(queries), len(x)), -2, np.float32)
    open_ = found.copy()
    found[:, medoid] = open_[:, medoid] = queries @ x[medoid]
    small, wanted = x.astype(np.float32), queries.astype(np.float32)
    active = np.arange(len(queries))
    while len(active):
        best = open_[active].argmax(1)
        value = open_[active, best]
        better = (found[active] > value[:, None]).sum(1)
        go_on = (value > -2) & ((better < width) | (value >= least - slack))
        active, best = active[go_on], best[go_on]
        open_[active, best] = -2
        for query, nodes in ((active[i : i + 512], graph[best[i : i + 512]]) for i in range(0, len(active), 512)):
            near = np.einsum("qd,qkd->qk", wanted[query], small[nodes])
            row, column = np.nonzero((nodes >= 0) & (found[query[:, None], nodes] == -2))
            at = query[row], nodes[row, column]
            found[at] = open_[at] = near[row, column]
    return found >= least - 1e-4


def in_range(x: np.ndarray, queries: np.ndarray, least: float) -> np.ndarray:
    """For each query (row) and row of ``x`` (column), whether their cosine is found to be ``least`` or more."""
    some = queries[:: -(-len(queries) // 64)]
    if (some @ x.T >= least).sum(1).mean() > CANDIDATES:
        return queries @ x.T >= least
    found = range_search(x, queries, pruned_neighbours(x), least)
    row, column = np.nonzero(found)
    for at in (slice(i, i + 20_000) for i in range(0, len(row), 20_000)):
        found[row[at], column[at]] = np.einsum("nd,nd->n", queries[row[at]], x[column[at]]) >= least
    return found


def forest(linked: np.ndarray) -> list[tuple[int, int]]:
    """Positions of as many true entries as it takes to connect the rows and columns that all of them connect."""
    links = []
    rows, columns = linked.any(1), linked.any(0)
    for start in np.flatnonzero(rows):
        reached = [start] if rows[start] else []
        rows[start] = False
        while reached:
            row = reached.pop()
            for column in np.flatnonzero(linked[row] & columns):
                columns[column] = False
                others = np.flatnonzero(linked[:, column] & rows)
                rows[others] = False
                links += [(row, column), *((other, column) for other in others)]
                reached += others.tolist()
    return links


def _cells(vectors: DataFrame, least: float, cell_rows: int, max_pivots: int) -> DataFrame:
    """``vectors`` (``id``, ``vector``, ``copies``) once as ``member`` of a ``cell`` and once for each cell they visit.

    ``home`` is the number of the cell that a vector is a member of; members also list their ``visits``.
    """
    count = vectors.count()
    wanted = min(max_pivots, -(-count // cell_rows))
    sample = vectors.orderBy(F.xxhash64("id"), "id").limit(wanted).select("vector").collect()
    pivots: dict[int, list] = {}
    for row in sample:
        pivots.setdefault(len(row["vector"]), []).append(row["vector"])
    shared = vectors.sparkSession.sparkContext.broadcast({size: unit_rows(v) for size, v in pivots.items()})
    step = STEP * np.sqrt(max(1 - least**2, 0)) / max(least, 1e-6)

    def deal(batches):
        parts = (batch[i : i + 1_000] for batch in batches for i in range(0, len(batch), 1_000))
        for size, rows in (group for part in parts for group in part.groupby(part["vector"].map(len))):
            centres = shared.value.get(size, np.zeros((1, size)))
            near = unit_rows(rows["vector"]) @ centres.T
            home = near.argmax(1)
            apart = np.sqrt(np.maximum(2 - 2 * centres[home] @ centres.T, 0))
            visits = near >= near.max(1, keepdims=True) - step / np.sqrt(size) * apart
            lists = [np.flatnonzero(v) for v in visits]
            yield rows.assign(cell=[f"{size}/{c}" for c in home], member=True, home=home, visits=lists)
            row, cell = np.nonzero(visits)
            for at in (slice(i, i + 20_000) for i in range(0, len(row), 20_000)):
                names = [f"{size}/{c}" for c in cell[at]]
                yield rows.iloc[row[at]].assign(cell=names, member=False, home=home[row[at]], visits=None)

    schema = "id long, vector array<float>, copies long, cell string, member boolean, home int, visits array<int>"
    return stored(vectors.select("id", "vector", "copies").mapInPandas(deal, schema))


def _search(least: float):
    """Counts and links between the members and the visitors of a block."""

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("id")
        members, visitors = rows[rows["member"]], rows[~rows["member"]]
        if members.empty or visitors.empty:
            return pd.DataFrame({"id": [], "near": [], "other": []})
        ids, others = visitors["id"].to_numpy(), members["id"].to_numpy()
        linked = in_range(unit_rows(members["vector"]), unit_rows(visitors["vector"]), least)
        # If the member visits the visitor's cell too, the pair comes up twice. One place decides it for
        # both sides: the cell with the smaller number or, within a cell, the smaller id's search.
        homes, home = np.unique(visitors["home"], return_inverse=True)
        twice = np.stack([np.isin(homes, visits) for visits in members["visits"]], axis=1)[home]
        of_visitor, of_member = visitors["home"].to_numpy()[:, None], members["home"].to_numpy()
        linked &= ~twice | (of_member < of_visitor) | ((of_member == of_visitor) & (ids[:, None] < others))
        counts = pd.DataFrame(
            {
                "id": np.concatenate([ids, others]),
                "near": np.concatenate([linked @ members["copies"].to_numpy(), visitors["copies"].to_numpy() @ linked]),
                "other": None,
            }
        )
        row, column = np.array(forest(linked), np.int64).reshape(-1, 2).T
        links = pd.DataFrame({"id": ids[row], "near": 0, "other": others[column]})
        return pd.concat([counts[counts["near"] > 0].astype({"other": "Int64"}), links.astype({"other": "Int64"})])

    return search


def _blocks(cells: DataFrame, block: int) -> DataFrame:
    """``cells`` with ``i`` and ``j``: every part of a cell's members meets every part of its visitors once."""
    parts = [F.greatest(F.ceil(F.count_if(side) / block), F.lit(1)) for side in (F.col("member"), ~F.col("member"))]
    sizes = cells.groupBy("cell").agg(parts[0].alias("of_members"), parts[1].alias("of_visitors"))
    own, across = (F.when(F.col("member"), F.col(a)).otherwise(F.col(b)) for a, b in (("of_members", "of_visitors"), ("of_visitors", "of_members")))
    placed = cells.join(F.broadcast(sizes), "cell").select(
        *cells.columns, F.pmod(F.xxhash64("id"), own).alias("part"), F.explode(F.sequence(F.lit(0).cast("long"), across - 1)).alias("meets")
    )
    return placed.select(
        *cells.columns,
        F.when(F.col("member"), F.col("part")).otherwise(F.col("meets")).alias("i"),
        F.when(F.col("member"), F.col("meets")).otherwise(F.col("part")).alias("j"),
    )


def vector_links(
    vectors: DataFrame, least: float, cell_rows: int = 500, max_pivots: int = 4_096, block: int = 2_000
) -> DataFrame:
    """What distinct vectors (``id``, ``vector``, ``copies``) have in range, a cosine of ``least`` or more.

    The sum of ``near`` over the rows of an ``id`` is the number of copies of other
    vectors in range. The rows with an ``other`` link enough pairs to connect all
    vectors that links connect.
    """
    blocks = _blocks(_cells(vectors, least, cell_rows, max_pivots), block)
    return blocks.groupBy("cell", "i", "j").applyInPandas(_search(least), "id long, near long, other long")


def audit_recall(
    table: DataFrame, linked: DataFrame, least: float = 0.95, id_column: str = "vec_id", vector_column: str = "embedding", sample: int = 256
) -> float | None:
    """Share of the links of ``sample`` vectors, picked by a hash, that ``linked`` has.

    ``linked`` is the result of :func:`link_vectors`. As it has no pair below ``least``, counting is
    enough. Half of the sample has links there, the other half may have missed all of theirs.
    None if the sample has no links at all.
    """
    rows = table.select(F.col(id_column).cast("long").alias("id"), F.when(usable(F.col(vector_column)), F.col(vector_column)).alias("vector"))
    rows = rows.where("vector is not null")
    found = rows.join(linked.select(F.col(id_column).alias("id"), "n_links"), "id")
    halves = [found.where(side).orderBy(F.xxhash64("id"), "id").limit(sample // 2).collect() for side in ("n_links > 0", "n_links = 0")]
    picked = [row for half in halves for row in half]
    groups: dict[int, list] = {}
    for row in picked:
        groups.setdefault(len(row["vector"]), []).append(row["vector"])
    shared = table.sparkSession.sparkContext.broadcast({size: unit_rows(v) for size, v in groups.items()})

    def count(batches):
        for batch in batches:
            for size, part in batch.groupby(batch["vector"].map(len)):
                if size in shared.value:
                    yield pd.DataFrame({"links": [int((unit_rows(part["vector"]) @ shared.value[size].T >= least).sum())]})

    total = rows.select("vector").mapInPandas(count, "links long").agg(F.coalesce(F.sum("links"), F.lit(0))).first()[0] - len(picked)
    return sum(row["n_links"] for row in picked) / total if total > 0 else None


def usable(vector: Column) -> Column:
    """Whether a vector can be compared: not null, not zero, all components finite."""
    finite = F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))
    return F.coalesce(finite, F.lit(False)) & F.exists(vector, lambda v: v != 0)


def link_vectors(
    table: DataFrame, least: float = 0.95, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """One row per row of ``table``: its id, ``n_links`` (other vectors linked directly),
    ``component_id`` (the smallest id reachable by links) and ``kept`` (whether that is its own)."""
    vector = F.col(vector_column)
    rows = stored(
        table.select(F.col(id_column).cast("long").alias("id"), F.when(usable(vector), vector.cast("array<float>")).alias("vector"))
    )
    classes = stored(
        rows.where("vector is not null and id is not null")
        .groupBy("vector")
        .agg(F.min("id").alias("class"), F.count("*").alias("copies"))
    )
    found = stored(vector_links(classes.select(F.col("class").alias("id"), "vector", "copies"), least))
    linked = found.groupBy(F.col("id").alias("class")).agg(F.sum("near").alias("near"))
    links = found.where("other is not null").select(F.col("id").alias("a"), F.col("other").alias("b"))
    components = connected_components(links).withColumnRenamed("id", "class")
    described = classes.join(linked, "class", "left").join(components, "class", "left").select(
        F.col("vector").alias("of_vector"),
        (F.coalesce("near", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "class").alias("component_id"),
    )
    return (
        rows.join(described, F.col("vector") == F.col("of_vector"), "left")
        .select(
            F.col("id").alias(id_column),
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
            F.coalesce("component_id", "id").alias("component_id"),
        )
        .withColumn("kept", F.col(id_column) == F.col("component_id"))
    )
