"""Column-level operators: renames, resolution, defaults, casts, fills and flags.

All choices that depend on which columns exist are made while the plan is
built, from ``df.columns``; nothing here runs a Spark job.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename source headers; names that are absent are ignored."""
    present = {old: new for old, new in mapping.items() if old in df.columns}
    return df.withColumnsRenamed(present) if present else df


def resolve_column(df: DataFrame, candidates: Sequence[str], name: str) -> DataFrame:
    """Rename the first candidate present to ``name``; raise if none is present.

    A single candidate is the required-column check.
    """
    for cand in candidates:
        if cand in df.columns:
            return df if cand == name else df.withColumnRenamed(cand, name)
    raise ValueError(f"none of the columns {list(candidates)} is present (needed as {name!r})")


def ensure_columns(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Add absent columns as constants and fill the nulls of present ones."""
    out = {}
    for name, value in defaults.items():
        if name in df.columns:
            out[name] = F.coalesce(F.col(name), F.lit(value))
        else:
            out[name] = F.lit(value)
    return df.withColumns(out)


def select_features(columns: Iterable[str], wanted: Sequence[str]) -> list[str]:
    """The wanted names that exist among ``columns``, in the wanted order."""
    present = set(columns)
    return [c for c in wanted if c in present]


def cast_keys(df: DataFrame, cols: Sequence[str], strict: bool = True, to: str = "int") -> DataFrame:
    """Cast key columns to integers.

    ``strict`` raises at run time on a null or unparseable value (the job fails
    instead of silently losing rows); the lenient form yields null instead.
    """
    out = {}
    for c in cols:
        if strict:
            cast = F.col(c).cast(to)
            out[c] = F.when(cast.isNull(), F.raise_error(F.lit(f"invalid value in key column {c}"))).otherwise(cast)
        else:
            out[c] = F.col(c).try_cast(to)
    return df.withColumns(out)


def drop_null_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop rows in which any of ``cols`` is null."""
    return df.dropna(subset=list(cols))


def fill_constant(df: DataFrame, cols: Sequence[str], value: float | int = 0) -> DataFrame:
    """Replace nulls in ``cols`` with a constant."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(value)) for c in cols})


def any_null(cols: Sequence[str]) -> Column:
    """1 when any listed column is null, else 0."""
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    return cond.cast("int")


def flag_any_null(df: DataFrame, cols: Sequence[str], out: str) -> DataFrame:
    """Add ``out`` = 1 when any of ``cols`` is null; run it before filling."""
    return df.withColumn(out, any_null(cols))


def drop_contemporaneous(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Remove same-month measures (exact, case-sensitive names) so only lags remain."""
    return df.select([c for c in df.columns if c not in set(cols)])


def missing_flag(
    df: DataFrame,
    flag: str = "rota_data_missing",
    fallback: str = "completion_rate",
    prefix: str = "rota",
    out: str = "vaccine_missing_flag",
) -> DataFrame:
    """The missing-data flag of the association test, with its fallbacks.

    Uses ``flag`` (null as 0) when present; else 1 where ``fallback`` is null;
    else 1 where any column starting with ``prefix`` (case-insensitive) is
    null; else 0.
    """
    if flag in df.columns:
        expr = F.coalesce(F.col(flag).cast("int"), F.lit(0))
    elif fallback in df.columns:
        expr = F.col(fallback).isNull().cast("int")
    else:
        prefixed = [c for c in df.columns if c.lower().startswith(prefix.lower())]
        expr = any_null(prefixed) if prefixed else F.lit(0)
    return df.withColumn(out, expr)
