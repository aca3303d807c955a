"""Mixing sources to target weights with the pivotal method.

Each source gets a share of the corpus by its weight, up to a multiple of its
own size; what a capped source can't take is shared out again. A document of a
source whose target is 1.4 times its size is wanted 1.4 times: once for certain
and once more with probability 0.4. The pivotal method settles these fractions:
two documents are paired and one's fraction moves to the other at random, so
that one of them becomes whole and both expectations stay as they were.

All documents of a source start with the same fraction. In groups of bounded size
each document in turn, the longest first, has the rest of its group as the partner, and
what moves is counted in words. So a long document that is taken leaves fewer words to
the others, and the group's total stays on its target. A group hands on at most one
fraction, usually of a short document. Those meet in pairs in the next level of a tree
until one per source is left, which a last draw rounds. All draws follow from the seed and the ids, so a
rerun gives the same mix.

Null texts and texts without words have size 0, null sources form a source of
their own, and an empty table gives an empty mix. Rows that repeat an id are
settled each on its own.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paneljet.llm.tables import stored

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of runs without ASCII white space (null: 0)."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), max_repeats: float = 3.0) -> DataFrame:
    """Per source: ``source_size``, ``documents`` and ``target``, in the unit of ``size``.

    Sources take the weights in turn, in code-point order with null last. Their
    targets add up to the size of all documents and never exceed
    ``max_repeats`` times the source's own size. With sources in order of how soon
    they reach that cap, each one gives a price per unit of weight that would use
    up the rest; the highest price is the one at which all targets fit.
    """
    in_order = Window.orderBy(F.col("source").isNull(), "source")
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").isNull(), "source")
    earlier = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    later = by_cap.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    return (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
        .withColumn("place", F.row_number().over(in_order) - 1)
        .withColumn("weight", F.get(F.array(*map(F.lit, map(float, weights))), F.col("place") % len(weights)))
        .withColumn("cap", max_repeats * F.col("source_size"))
        .withColumn("left", F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(earlier), F.lit(0.0)))
        .withColumn("price", F.col("left") / F.sum("weight").over(later))
        .withColumn("target", F.least("cap", F.col("weight") * F.max("price").over(everything)))
        .select("source", "source_size", "documents", "target")
    )


def settle(fractions: np.ndarray, draws: np.ndarray) -> tuple[np.ndarray, int]:
    """Move probability between neighbours until all but at most one value are 0 or 1.

    Returns the settled values and the position of the one left over, or -1.
    """
    settled = fractions.copy()
    open_at = -1
    for i, b in enumerate(fractions.tolist()):
        if b < 1e-9 or b > 1 - 1e-9:
            settled[i] = round(b)
            continue
        if open_at < 0:
            open_at = i
            continue
        a = settled[open_at]
        total = a + b
        whole = 0.0 if total < 1 else 1.0
        # One of the two becomes 0 (or 1), the other keeps what is left of the total.
        first_keeps = draws[i] * (total if total < 1 else 2 - total) < (a if total < 1 else 1 - a)
        rest = total - whole
        settled[open_at], settled[i] = (rest, whole) if first_keeps else (whole, rest)
        open_at = open_at if first_keeps else i
        if rest < 1e-9 or rest > 1 - 1e-9:
            settled[open_at] = round(rest)
            open_at = -1
    return settled, open_at


def settle_equals(fraction: float, sizes: np.ndarray, draws: np.ndarray) -> tuple[np.ndarray, int]:
    """Settle documents that all have the same fraction, so that the words taken stay the same.

    ``sizes`` are in falling order. Each document is paired with all that follow it. Returns
    the settled values and the position of the one left over, or -1.
    """
    settled = np.zeros(len(sizes))
    rest = float(sizes.sum())
    for i, size in enumerate(sizes.tolist()):
        if fraction < 1e-9 or fraction > 1 - 1e-9:
            settled[i:] = round(fraction)
            return settled, -1
        rest -= size
        if rest <= 0:
            # Only documents without words follow, which each draw for themselves.
            settled[i], settled[i + 1 :] = fraction, draws[i + 1 : len(sizes)] < fraction
            return settled, i
        gain = min((1 - fraction) * size, fraction * rest)
        loss = min(fraction * size, (1 - fraction) * rest)
        words = gain if draws[i] * (gain + loss) < loss else -loss
        own, fraction = fraction + words / size, fraction - words / rest
        settled[i] = own
        if 1e-9 < own < 1 - 1e-9:
            settled[i + 1 :] = round(fraction)
            return settled, i
        settled[i] = round(own)
    return settled, -1


def mix_documents(
    sizes: DataFrame,
    targets: DataFrame,
    id_column: str = "doc_id",
    group_rows: int = 50_000,
    fan_in: int = 64,
    seed: int = 0,
) -> DataFrame:
    """How often the mix takes each document.

    ``sizes`` has the id, ``source`` and ``size``; ``targets`` comes from
    ``source_targets``. Returns these columns with ``source_size``, ``target``
    and ``copies``.
    """
    targets = stored(targets.withColumnRenamed("source", "of_source"))
    largest = targets.agg(F.max("documents")).first()[0] or 0
    wanted = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    rows = (
        sizes.select(F.col(id_column).alias("id"), "source", "size")
        .join(targets, F.col("source").eqNullSafe(F.col("of_source")))
        .select("id", "source", "size", "source_size", "target", "documents", wanted.alias("wanted"))
        .withColumn("copies", F.floor("wanted"))
        .withColumn("fraction", F.col("wanted") - F.col("copies"))
        .withColumn("branch", F.pmod(F.xxhash64("id", F.lit(seed)), F.ceil(F.col("documents") / group_rows)))
        .drop("wanted", "documents")
    )
    schema = rows.schema

    def settle_group(last: bool, level: int):
        def run(group: pd.DataFrame) -> pd.DataFrame:
            # From large to small, so that the last draws, which nothing evens out, are about few words.
            group = group.sort_values(["size", "id"], ascending=[False, True], kind="stable", ignore_index=True)
            name = f"{seed}/{level}/{group['source'].iloc[0]}/{group['branch'].iloc[0]}"
            draws = np.random.default_rng(zlib.crc32(name.encode())).random(len(group) + 1)
            if level:
                settled, open_at = settle(group["fraction"].to_numpy(), draws)
            else:
                settled, open_at = settle_equals(group["fraction"].iloc[0], group["size"].to_numpy(), draws)
            if last and open_at >= 0:
                settled[open_at], open_at = float(draws[-1] < settled[open_at]), -1
            whole = np.arange(len(group)) != open_at
            group["copies"] += np.where(whole, settled, 0).astype(np.int64)
            group["fraction"] = np.where(whole, 0.0, settled)
            return group

        return run

    done = None
    branches, level = -(-largest // group_rows), 0
    while True:
        last = branches <= 1
        rows = stored(rows.groupBy("source", "branch").applyInPandas(settle_group(last, level), schema))
        finished = rows if last else rows.where("fraction = 0")
        done = finished if done is None else done.unionByName(finished)
        if last:
            return done.drop("branch", "fraction").withColumnRenamed("id", id_column)
        rows = rows.where("fraction > 0").withColumn("branch", F.floor(F.col("branch") / fan_in))
        branches, level = -(-branches // fan_in), level + 1


def draw_mix(docs: DataFrame, mix: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """The rows of ``docs``, each as often as the mix takes it (ids that repeat: as often as the most taken)."""
    copies = mix.groupBy(F.col(id_column).alias("_id")).agg(F.max("copies").alias("_copies")).where("_copies > 0")
    every = F.struct(*(F.col(c) for c in docs.columns)).alias("row")
    rows = docs.select(F.col(id_column).alias("_id"), every).join(copies, "_id")
    return rows.select("row", F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int")))).select("row.*")
