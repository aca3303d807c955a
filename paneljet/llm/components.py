"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paneljet.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id can reach: columns ``id`` and ``component``.

    ``links`` has the columns ``a`` and ``b``. Each step hangs a node's larger
    neighbours on its smallest one, then its smaller neighbours, until only stars
    around the smallest ids are left; the number of steps grows with the
    logarithm of the component size. Links are only ever joined and reduced, so a
    node with very many links doesn't gather in one task. Ids without a link to
    another id are not returned.
    """
    edges = stored(
        links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    )
    state = None
    while True:
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low"))
        hung = (
            both.join(lowest, F.col("a") == F.col("node"))
            .where("b > a")
            .select(F.col("b").alias("a"), F.least("a", "low").alias("b"))
            .distinct()
        )
        lowest = hung.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low"))
        edges = stored(
            hung.join(lowest, F.col("a") == F.col("node"))
            .select(F.explode(F.array(F.struct("a", "low"), F.struct(F.col("b").alias("a"), "low"))).alias("e"))
            .select(F.col("e.a").alias("a"), F.col("e.low").alias("b"))
            .where("a <> b")
            .distinct()
        )
        new_state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if new_state == state:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
        state = new_state
