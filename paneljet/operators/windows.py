"""Series operators over a panel window: lags, ratios, changes, labels,
event lags and leads, exposure windows.

All of them move by rows of the entity's series in time order (see
:class:`~paneljet.operators.spec.PanelSpec`). Operators that share one window
specification are planned by Spark as a single sort within one shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paneljet.functions.arith import ieee_divide
from paneljet.operators.spec import PanelSpec

# Drop thresholds of the analysis: the primary 10% label and three alternatives.
DROP_THRESHOLDS = {"drop_5": 0.05, "drop_10": 0.10, "drop_15": 0.15, "drop_20": 0.20}


def add_lags(df: DataFrame, spec: PanelSpec, lags: Mapping[str, Sequence[int]]) -> DataFrame:
    """Add ``{col}_lag{k}`` = ``col`` k rows earlier in the series (null at the head)."""
    w = spec.window()
    return df.withColumns({f"{c}_lag{k}": F.lag(c, k).over(w) for c, ks in lags.items() for k in ks})


def completion_rate(
    df: DataFrame,
    spec: PanelSpec,
    first: str = "rota1",
    second: str = "rota2",
    gap: int = 2,
    out: str = "completion_rate",
) -> DataFrame:
    """Second doses divided by first doses ``gap`` rows earlier (IEEE division)."""
    return df.withColumn(out, ieee_divide(F.col(second), F.lag(first, gap).over(spec.window())))


def pct_change(df: DataFrame, spec: PanelSpec, col: str, out: str | None = None) -> DataFrame:
    """``x / previous - 1`` with IEEE division; no filling across nulls."""
    prev = F.lag(col, 1).over(spec.window())
    return df.withColumn(out or f"{col}_pct_change", ieee_divide(F.col(col), prev) - F.lit(1.0))


def drop_label(change: str, threshold: float):
    """1 when the change is at or below ``-threshold`` in doubles, else 0 (null is 0)."""
    return F.when(F.col(change) <= F.lit(-float(threshold)), 1).otherwise(0)


def drop_labels(df: DataFrame, change: str, thresholds: Mapping[str, float]) -> DataFrame:
    """One 0/1 label column per threshold."""
    return df.withColumns({name: drop_label(change, t) for name, t in thresholds.items()})


def event_lags(df: DataFrame, spec: PanelSpec, flag: str = "cyclone_exposure", n: int = 4, prefix: str = "cyclone") -> DataFrame:
    """``{prefix}_lag1..n``: the flag k rows earlier, 0 at the head of a series."""
    w = spec.window()
    return df.withColumns({f"{prefix}_lag{k}": F.coalesce(F.lag(flag, k).over(w), F.lit(0)) for k in range(1, n + 1)})


def event_lead(df: DataFrame, spec: PanelSpec, flag: str = "cyclone_exposure", out: str = "cyclone_lead1") -> DataFrame:
    """The next row's flag, 0 at the end of a series."""
    return df.withColumn(out, F.coalesce(F.lead(flag, 1).over(spec.window()), F.lit(0)))


def exposure_windows(
    df: DataFrame,
    spec: PanelSpec,
    flag: str = "cyclone_exposure",
    lag_col: str | None = None,
    lead_col: str | None = None,
    prefix: str = "cyclone",
) -> DataFrame:
    """``{prefix}_conc_or_lag1`` and ``{prefix}_pm1`` exposure windows.

    ``lag_col`` / ``lead_col`` name columns computed earlier; when absent the
    lag or lead is taken over the window here.
    """
    w = spec.window()
    lag1 = F.col(lag_col) if lag_col else F.coalesce(F.lag(flag, 1).over(w), F.lit(0))
    lead1 = F.col(lead_col) if lead_col else F.coalesce(F.lead(flag, 1).over(w), F.lit(0))
    cur = F.coalesce(F.col(flag), F.lit(0))
    conc = F.greatest(cur, F.coalesce(lag1, F.lit(0)))
    return df.withColumns(
        {
            f"{prefix}_conc_or_lag1": (conc >= 1).cast("int"),
            f"{prefix}_pm1": (F.greatest(conc, F.coalesce(lead1, F.lit(0))) >= 1).cast("int"),
        }
    )


def neighbor_mean(col: str, spec: PanelSpec):
    """Mean of the non-null previous and next original values (one if only one exists)."""
    w = spec.window()
    prev, nxt = F.lag(col, 1).over(w), F.lead(col, 1).over(w)
    both = (prev + nxt) / 2.0
    return F.coalesce(both, prev, nxt)


def neighbor_impute(df: DataFrame, spec: PanelSpec, cols: Sequence[str]) -> DataFrame:
    """Fill each null with the mean of its adjacent rows' original values.

    One pass: filled values never feed other fills, because every lag and lead
    reads the input column.
    """
    return df.withColumns({c: F.coalesce(F.col(c), neighbor_mean(c, spec)) for c in cols})


def group_mean_impute(df: DataFrame, spec: PanelSpec, cols: Sequence[str]) -> DataFrame:
    """Fill nulls with the entity's mean of the column (as it is now)."""
    w = spec.whole_series()
    return df.withColumns({c: F.coalesce(F.col(c), F.avg(c).over(w)) for c in cols})


def global_mean_impute(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Fill nulls with the whole table's mean of the column.

    The means come from one global aggregate that Spark evaluates once as a
    scalar subquery; the rows themselves are not moved to one partition.
    """
    means = df.agg(F.struct(*[F.avg(c).alias(c) for c in cols]).alias("means")).scalar()
    return df.withColumns({c: F.coalesce(F.col(c), means[c]) for c in cols})


def past_mean_impute(df: DataFrame, spec: PanelSpec, cols: Sequence[str]) -> DataFrame:
    """Fill nulls from earlier rows only, so that no value depends on what came after it.

    A null takes the mean of the entity's earlier values as they were given, else the mean of
    all entities' values at earlier times, else it stays null. The second mean is computed on
    one row per time, so only the calendar passes through one task.
    """
    own = spec.window().rowsBetween(Window.unboundedPreceding, -1)
    before = Window.orderBy(*spec.time).rowsBetween(Window.unboundedPreceding, -1)
    sums = df.groupBy(*spec.time).agg(
        *(F.sum(c).alias(f"__sum_{c}") for c in cols), *(F.count(c).alias(f"__count_{c}") for c in cols)
    )
    past = [F.sum(f"__sum_{c}").over(before) / F.nullif(F.sum(f"__count_{c}").over(before), F.lit(0)) for c in cols]
    known = sums.select(*spec.time, *(mean.alias(f"__past_{c}") for c, mean in zip(cols, past, strict=True)))
    filled = {c: F.coalesce(F.col(c), F.avg(c).over(own), F.col(f"__past_{c}")) for c in cols}
    return df.join(known, list(spec.time)).withColumns(filled).drop(*(f"__past_{c}" for c in cols))
