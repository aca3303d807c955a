"""Stratified splits and folds by hash order, computed without a per-class window.

Each row gets a 64-bit hash of (seed, key). Within a class, rows are ranked by
that hash: the rank decides the fold (rank mod k) or the test part (rank below
the class's test count). A window partitioned by a binary label would put all
rows in two tasks, so the rank is built in two levels instead: the hash's top
bits pick one of ``buckets`` ranges (monotone in the hash, so ranges are
ordered), rows are numbered within a (class, bucket), and a tiny table of
per-bucket counts supplies each bucket's offset.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paneljet.session import checkpoint_dir

ROWS_PER_PARTITION = 10_000


def ready_to_fit(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``df`` computed once and stored in key order, in as many partitions as its rows need.

    A learner passes over its rows hundreds of times. Every pass starts a task for each
    partition, and each task carries all steps since the rows were last stored.
    """
    checkpoint_dir(df.sparkSession)
    rows = df.checkpoint()
    partitions = max(1, math.ceil(rows.count() / ROWS_PER_PARTITION))
    return rows.repartition(partitions, *keys).sortWithinPartitions(*keys).checkpoint()


def _buckets(df: DataFrame) -> int:
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "8")))


def class_rank(
    df: DataFrame,
    label: str,
    keys: Sequence[str],
    seed: int | Column,
    out: str = "__rank",
    buckets: int | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add ``out``: the 0-based rank of the row within its class in hash order,
    and ``__class_n``: the class's row count.

    The columns ``by`` (never null) tell tables apart that are ranked together, each on its
    own; ``seed`` may then be an int column."""
    nb = buckets or _buckets(df)
    h = F.xxhash64(seed if isinstance(seed, Column) else F.lit(int(seed)), *[F.col(k) for k in keys])
    # Map the signed hash to [0, nb) monotonically (non-decreasing in h), so the
    # buckets are consecutive ranges of the hash order.
    unit = (h.cast("double") / F.lit(9.223372036854775808e18) + F.lit(1.0)) / F.lit(2.0)
    bucket = F.least(F.floor(unit * F.lit(nb)).cast("int"), F.lit(nb - 1))
    with_h = df.withColumns({"__h": h, "__b": bucket})
    within = Window.partitionBy(*by, label, "__b").orderBy("__h", *keys)
    numbered = with_h.withColumn("__i", F.row_number().over(within) - 1)
    counts = with_h.groupBy(*by, label, "__b").agg(F.count(F.lit(1)).alias("__cnt"))
    before = Window.partitionBy(*by, label).orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*by, label)
    offsets = counts.select(
        *by,
        label,
        "__b",
        F.coalesce(F.sum("__cnt").over(before), F.lit(0)).alias("__off"),
        F.sum("__cnt").over(whole).alias("__class_n"),
    )
    ranked = numbered.join(offsets, [*by, label, "__b"])
    return ranked.withColumn(out, F.col("__off") + F.col("__i")).drop("__h", "__b", "__i", "__off")


def stratified_kfold(
    df: DataFrame, label: str, keys: Sequence[str], k: int = 5, seed: int | Column = 0, out: str = "fold", by: Sequence[str] = ()
) -> DataFrame:
    """Assign each row a fold 0..k-1; within a class fold sizes differ by at most one.

    ``by`` and a ``seed`` column serve several tables at once, see :func:`class_rank`."""
    ranked = class_rank(df, label, keys, seed, by=by)
    return ranked.withColumn(out, (F.col("__rank") % k).cast("int")).drop("__rank", "__class_n")


def stratified_split(
    df: DataFrame, label: str, keys: Sequence[str], test_fraction: float = 0.3, seed: int = 42, out: str = "part"
) -> DataFrame:
    """'train' / 'test' parts; the test part holds round(test_fraction x class count)
    rows of each class (half up), chosen in hash order."""
    ranked = class_rank(df, label, keys, seed)
    n_test = F.floor(F.col("__class_n") * F.lit(test_fraction) + F.lit(0.5))
    part = F.when(F.col("__rank") < n_test, F.lit("test")).otherwise(F.lit("train"))
    return ranked.withColumn(out, part).drop("__rank", "__class_n")


def fold_table(df: DataFrame, label: str, keys: Sequence[str], seeds: Sequence[int], k: int = 5) -> DataFrame:
    """One row per (seed, row) with its fold, for several seeds at once."""
    out = None
    for s in seeds:
        part = stratified_kfold(df.select(*keys, label), label, keys, k, s).withColumn("seed", F.lit(int(s)))
        out = part if out is None else out.unionByName(part)
    return out
