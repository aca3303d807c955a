"""Aggregations and the statistics of the association tests."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paneljet.functions.arith import chi_square_p_value, round_half_even, round_percent


def monthly_rollup(df: DataFrame, keys: Sequence[str], sums: Sequence[str], means: Sequence[str]) -> DataFrame:
    """Sum some measures (0 when all are null) and average others (null when all are null)."""
    aggs = [F.coalesce(F.sum(c), F.lit(0.0)).alias(c) for c in sums] + [F.avg(c).alias(c) for c in means]
    return df.groupBy(*keys).agg(*aggs)


def panel_summary(df: DataFrame, entity: str, flags: Mapping[str, str]) -> DataFrame:
    """One row: sorted distinct entities, row count and the total of each flag.

    The entity list is a set aggregate; its size is the number of distinct
    entities, not the number of rows.
    """
    return df.agg(
        F.sort_array(F.collect_set(entity)).alias("provinces"),
        F.count(F.lit(1)).alias("rows"),
        *[F.coalesce(F.sum(src), F.lit(0)).cast("bigint").alias(name) for name, src in flags.items()],
    )


def crosstab_counts(flag: Column, exposure: Column) -> list[Column]:
    """The four cells a (0,0), b (0,1), c (1,0), d (1,1) of flag x exposure as aggregates."""
    f, e = F.coalesce(flag, F.lit(0)), F.coalesce(exposure, F.lit(0))
    return [
        F.count_if((f == 0) & (e == 0)).alias("a"),
        F.count_if((f == 0) & (e == 1)).alias("b"),
        F.count_if((f == 1) & (e == 0)).alias("c"),
        F.count_if((f == 1) & (e == 1)).alias("d"),
    ]


def crosstab_2x2(df: DataFrame, flag: str, exposure: str, by: Sequence[str] = ()) -> DataFrame:
    """2x2 contingency counts (columns a, b, c, d), all four cells present."""
    return df.groupBy(*by).agg(*crosstab_counts(F.col(flag), F.col(exposure)))


def exposure_rates(counts: DataFrame) -> DataFrame:
    """Group sizes, missing rates among exposed and unexposed (percent, half-even to 2
    decimals, null for an empty group) and their difference, rounded after subtracting."""
    a, b, c, d = (F.col(x).cast("double") for x in "abcd")
    exposed = F.when((b + d) > 0, d / (b + d))
    unexposed = F.when((a + c) > 0, c / (a + c))
    return counts.withColumns(
        {
            "n_exposed": (F.col("b") + F.col("d")).cast("bigint"),
            "n_unexposed": (F.col("a") + F.col("c")).cast("bigint"),
            "missing_rate_exposed_pct": round_percent(d, b + d),
            "missing_rate_unexposed_pct": round_percent(c, a + c),
            "diff_pct": round_half_even((exposed - unexposed) * 100.0, 2),
        }
    )


def yates_chi_square(a: Column, b: Column, c: Column, d: Column) -> Column:
    """Yates-corrected chi-square of a 2x2 table; null when any margin is 0."""
    a, b, c, d = (x.cast("double") for x in (a, b, c, d))
    n = a + b + c + d
    margins = (a + b) * (c + d) * (a + c) * (b + d)
    corrected = F.greatest(F.abs(a * d - b * c) - n / 2.0, F.lit(0.0))
    return F.when(margins > 0, n * corrected * corrected / margins)


def chi_square_2x2(counts: DataFrame) -> DataFrame:
    """Add ``chi2`` and ``p_value`` (one degree of freedom) to a frame of a, b, c, d."""
    chi2 = yates_chi_square(F.col("a"), F.col("b"), F.col("c"), F.col("d"))
    return counts.withColumn("chi2", chi2).withColumn("p_value", chi_square_p_value(F.col("chi2")))


def stratified_2x2(strata: DataFrame, by: Sequence[str]) -> DataFrame:
    """Merge 2x2 counts (columns a, b, c, d) of strata into one association test per group of ``by``.

    ``odds_ratio`` is the strata's common odds ratio, ``chi2`` the statistic of Mantel and
    Haenszel with continuity correction, and ``p_value`` its upper tail. They compare rows within a
    stratum only; strata of one row tell nothing and are left out. A zero denominator gives null.
    a, b, c and d become the sums over all strata.
    """
    a, b, c, d = (F.col(x).cast("double") for x in "abcd")
    n = a + b + c + d
    expected = (c + d) * (b + d) / n

    def total(value: Column) -> Column:
        return F.sum(F.when(n > 1, value))

    merged = strata.groupBy(*by).agg(
        *(F.sum(x).alias(x) for x in "abcd"),
        total(a * d / n).alias("__concordant"),
        total(b * c / n).alias("__discordant"),
        total(d - expected).alias("__apart"),
        total(expected * (a + b) * (a + c) / (n * (n - 1))).alias("__variance"),
    )
    corrected = F.greatest(F.abs("__apart") - 0.5, F.lit(0.0))
    chi2 = F.when(F.col("__variance") != 0, corrected * corrected / F.col("__variance"))
    odds = F.when(F.col("__discordant") != 0, F.col("__concordant") / F.col("__discordant"))
    tested = merged.withColumns({"odds_ratio": odds, "chi2": chi2, "p_value": chi_square_p_value(chi2)})
    return tested.drop("__concordant", "__discordant", "__apart", "__variance")


def metric_table(df: DataFrame, ids: Sequence[str], measures: Sequence[str], name: str = "measure", value: str = "value") -> DataFrame:
    """Reshape wide measures to long (id..., name, value) rows, values as double."""
    casted = df.select(*ids, *[F.col(m).cast("double").alias(m) for m in measures])
    return casted.unpivot(list(ids), list(measures), name, value)
