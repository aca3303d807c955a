"""Forecast of facility drops from what was known before each month.

Every feature of a row is computed from earlier months: the facility's own reports,
and the weather and storms of its province. Each test year has a model of its own that
was trained on all rows of the years before it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paneljet.functions.arith import finite_or_zero, is_finite
from paneljet.functions.names import with_canonical_province
from paneljet.models.features import LABEL, training_frame
from paneljet.models.logistic import added_up, loss_sums, minimise
from paneljet.operators.columns import any_null
from paneljet.operators.joins import attach_exposure, calendar_spine
from paneljet.operators.spec import FACILITY_MONTH, PROVINCE_MONTH
from paneljet.operators.windows import add_lags, event_lags, past_mean_impute
from paneljet.plans.panel import FIRST_YEAR, LAST_YEAR, WEATHER_COLUMNS

FACILITY_KEY = ("facility_id", "year", "month")
RECENT_ROWS = 6
SERIES_FEATURES = ("last_rate", "last_label", "last_missing", "expected_rate", "expected_change", "first_doses", "no_history")
PROVINCE_FEATURES = ("tp_lag1", "temperature_avg_lag1", "rh_lag1", "no_weather_lag1", "cyclone_lag1", "cyclone_lag2", "cyclone_lag3")
FEATURES = (*SERIES_FEATURES, *PROVINCE_FEATURES, "season_sin", "season_cos")


def series_before(series: DataFrame) -> DataFrame:
    """What a facility's earlier reports say about the next one.

    The next completion rate will be second doses over the first doses of two reports ago.
    The latter are known, and the former will be near those of recent reports, so the rate
    and its change from the last one can be expected before the report arrives.
    """
    w = FACILITY_MONTH.window()
    recent = w.rowsBetween(-RECENT_ROWS, -1)
    given = F.avg(F.when(F.col("rota_data_missing") == 0, F.col("rota2"))).over(recent)
    usual = F.avg(F.when(is_finite("completion_rate"), F.col("completion_rate"))).over(recent)
    rate = finite_or_zero(F.lag("completion_rate", 1).over(w))
    expected = F.coalesce((given + 1) / (F.greatest(F.col("rota1_lag2"), F.lit(0.0)) + 1), usual, F.lit(1.0))

    def log(value):
        return F.log(F.least(F.greatest(value, F.lit(0.0)), F.lit(50.0)) + 0.1)

    return series.select(
        *FACILITY_KEY,
        LABEL,
        log(rate).alias("last_rate"),
        F.coalesce(F.lag(LABEL, 1).over(w), F.lit(0)).alias("last_label"),
        F.coalesce(F.lag("rota_data_missing", 1).over(w), F.lit(0)).alias("last_missing"),
        log(expected).alias("expected_rate"),
        (log(expected) - log(rate)).alias("expected_change"),
        F.log1p(F.greatest(F.coalesce("rota1_lag2", F.lit(0.0)), F.lit(0.0))).alias("first_doses"),
        F.when(F.lag("completion_rate", 1).over(w).isNull(), 1).otherwise(0).alias("no_history"),
        F.sin(F.col("month") * math.pi / 6).alias("season_sin"),
        F.cos(F.col("month") * math.pi / 6).alias("season_cos"),
    )


def provinces_before(provinces: DataFrame, weather: DataFrame, storms: DataFrame) -> DataFrame:
    """Weather of the month before and storms of the three months before, per province and month.

    ``weather`` may have several rows for a province-month, which are averaged. Gaps are
    filled from earlier months only.
    """
    keys = ["province", "year", "month"]
    monthly = weather.groupBy(*keys).agg(*(F.avg(c).alias(c) for c in WEATHER_COLUMNS))
    calendar = calendar_spine(provinces, FIRST_YEAR, LAST_YEAR).drop("month_start")
    panel = calendar.join(monthly, keys, "left").withColumn("no_weather", any_null(WEATHER_COLUMNS))
    filled = past_mean_impute(panel, PROVINCE_MONTH, WEATHER_COLUMNS)
    lagged = add_lags(filled, PROVINCE_MONTH, {c: [1] for c in (*WEATHER_COLUMNS, "no_weather")})
    return event_lags(attach_exposure(lagged, storms, keys), PROVINCE_MONTH, n=3).select(*keys, *PROVINCE_FEATURES)


def features_before(series: DataFrame, facilities: DataFrame, weather: DataFrame, storms: DataFrame) -> DataFrame:
    """Each row of ``series`` with the features that were known before its month."""
    places = with_canonical_province(facilities.select("facility_id", "province"))
    around = provinces_before(places.select("province").distinct(), weather, storms)
    return series_before(series).join(places, "facility_id", "left").join(around, ["province", "year", "month"], "left")


def _sums(rows: DataFrame, years: list[int], weights: np.ndarray) -> np.ndarray:
    """Per test year the log-loss of its earlier rows under its weights, with gradient and Hessian, as one flat row.

    One pass over the rows serves all years; only sums leave the tasks.
    """
    size = weights.shape[1]

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((len(years), 1 + size + size * size))
        for batch in batches:
            x = np.column_stack([batch[list(FEATURES)].to_numpy(float), np.ones(len(batch))])
            y, year = batch["label"].to_numpy(float), batch["year"].to_numpy()
            for i, test_year in enumerate(years):
                known = year < test_year
                total[i] += loss_sums(x[known], y[known], weights[i])
        yield pd.DataFrame({"i": range(len(years)), "sums": list(total)})

    parts = rows.select("year", "label", *FEATURES).mapInPandas(add, "i int, sums array<double>")
    return added_up(parts, len(years), size)


def fit_years(rows: DataFrame, years: list[int], spread: np.ndarray, tolerance: float = 1e-8, passes: int = 100) -> np.ndarray:
    """Logistic regression for each year on all rows of earlier years: its weights, the intercept last.

    The penalty is half the sum of squared weights, each times its feature's ``spread``
    (standard deviation, one row per year). Every pass over the rows serves all years.
    """
    # A constant feature says nothing: its weight goes to 0.
    penalty = np.column_stack([np.where(spread > 0, spread, 1.0) ** 2, np.zeros(len(years))])
    return minimise(lambda weights: _sums(rows, years, weights), penalty, tolerance, passes)


def forecast_by_year(features: DataFrame, first_year: int = 2018, last_year: int = LAST_YEAR) -> DataFrame:
    """``actual`` and ``proba`` for every row from ``first_year`` on, each year by a model of the years before.

    ``proba`` is null for a year whose earlier rows lack either class.
    """
    rows = training_frame(features, FEATURES, keys=FACILITY_KEY).select(*FACILITY_KEY, "label", *FEATURES).persist()
    try:
        moments = [f(c).alias(f"{name}_{c}") for c in FEATURES for name, f in (("mean", F.avg), ("variance", F.var_pop))]
        found = rows.groupBy("year").agg(F.count("*").alias("n"), F.sum("label").alias("drops"), *moments).collect()
        years, spread = [], []
        for year in range(first_year, last_year + 1):
            before = [r for r in found if r["year"] < year]
            n = np.array([r["n"] for r in before], float)
            if 0 < sum(r["drops"] for r in before) < n.sum():
                mean, variance = (np.array([[r[f"{m}_{c}"] for c in FEATURES] for r in before]) for m in ("mean", "variance"))
                centre = n @ mean / n.sum()
                years.append(year)
                spread.append(np.sqrt(n @ (variance + (mean - centre) ** 2) / (n.sum() - 1)))
        proba = F.lit(None).cast("double")
        if years:
            for year, weights in zip(years, fit_years(rows, years, np.array(spread)).tolist(), strict=True):
                odds = reduce(Column.__add__, (F.col(c) * w for c, w in zip(FEATURES, weights[:-1], strict=True)), F.lit(weights[-1]))
                proba = F.when(F.col("year") == year, 1 / (1 + F.exp(-odds))).otherwise(proba)
        tested = rows.where(F.col("year").between(first_year, last_year))
        return tested.select(*FACILITY_KEY, F.col("label").cast("int").alias("actual"), proba.alias("proba")).checkpoint()
    finally:
        rows.unpersist()
