"""Entities, the monthly calendar and the joins that align sources on it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paneljet.operators.spec import PanelSpec


def entity_union(frames: Sequence[DataFrame], entity: str = "province") -> DataFrame:
    """Distinct non-null entities across sources (one partial distinct per source)."""
    out = None
    for df in frames:
        part = df.select(entity).where(F.col(entity).isNotNull()).distinct()
        out = part if out is None else out.unionByName(part)
    return out.distinct()


def calendar_spine(entities: DataFrame, first_year: int, last_year: int, entity: str = "province") -> DataFrame:
    """Every entity x every month of ``first_year``..``last_year`` (inclusive).

    Other columns of ``entities`` (entity attributes) are carried along.

    Months are generated per entity row with ``explode(sequence(...))``, so the
    spine is produced where the entities are, without a join.
    """
    months = F.sequence(
        F.make_date(F.lit(first_year), F.lit(1), F.lit(1)),
        F.make_date(F.lit(last_year), F.lit(12), F.lit(1)),
        F.expr("INTERVAL 1 MONTH"),
    )
    others = [c for c in entities.columns if c != entity]
    return (
        entities.select(entity, *others, F.explode(months).alias("month_start"))
        .select(
            entity,
            *others,
            F.year("month_start").alias("year"),
            F.month("month_start").alias("month"),
            "month_start",
        )
    )


def join_panel(spine: DataFrame, sources: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Chained left equi-joins on ``keys``; duplicate keys in a source fan out,
    and source rows outside the spine are lost."""
    out = spine
    for src in sources:
        out = out.join(src, list(keys), "left")
    return out


def event_flags(events: DataFrame, keys: Sequence[str], out: str = "cyclone_exposure") -> DataFrame:
    """One row per distinct non-null key with flag 1; other attributes are dropped."""
    return events.select(*keys).dropna().distinct().withColumn(out, F.lit(1))


def attach_exposure(panel: DataFrame, flags: DataFrame, keys: Sequence[str], flag: str = "cyclone_exposure") -> DataFrame:
    """Mark panel rows that have an event for their key; no match means 0.

    ``flags`` holds one row per key, so the join never adds rows.
    """
    return panel.join(flags.select(*keys, flag), list(keys), "left").withColumn(
        flag, F.coalesce(F.col(flag), F.lit(0)).cast("int")
    )


def sort_panel(df: DataFrame, spec: PanelSpec) -> DataFrame:
    """Ascending sort by entity and time, nulls last (for exports)."""
    return df.orderBy(*[F.col(c).asc_nulls_last() for c in spec.entity], *spec.order)
