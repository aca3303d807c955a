"""The facility forecast knows nothing of the month it forecasts, nor of later ones."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from paneljet.models.features import LABEL
from paneljet.models.forecast import FACILITY_KEY, FEATURES, features_before, forecast_by_year
from paneljet.plans.doses import clean_dose_series
from paneljet.plans.panel import canonical_weather_monthly
from paneljet.plans.storms import storm_flags
from paneljet.sources.tables import read_table

CHANGED_FROM = 2021 * 12 + 6


@pytest.fixture(scope="module")
def inputs(spark, sf0001):
    names = ("dose_reports", "facilities", "weather_readings", "storm_events")
    doses, facilities, weather, storms = (read_table(spark, sf0001, name) for name in names)
    return clean_dose_series(doses).cache(), facilities, canonical_weather_monthly(weather).cache(), storm_flags(storms).cache()


def by_key(df, *columns) -> dict:
    return {tuple(r[k] for k in FACILITY_KEY): tuple(r[c] for c in columns) for r in df.collect()}


def test_later_months_change_no_earlier_forecast(spark, inputs):
    series, facilities, weather, storms = inputs
    later = F.col("year") * 12 + F.col("month") >= CHANGED_FROM
    # Other doses, weather and storms from June 2021 on, made up for the test.
    doses = {c: F.when(later, F.col(c) * F.rand(1) * 3).otherwise(F.col(c)) for c in ("rota1", "rota2", "completion_rate")}
    changed = series.withColumns(doses | {LABEL: F.when(later, 1 - F.col(LABEL)).otherwise(F.col(LABEL))})
    wet = weather.withColumns({c: F.when(later, F.lit(None)).otherwise(F.col(c)) for c in ("tp", "rh")})
    hit = storms.where(~later).union(storms.select("province", F.lit(2021), F.lit(7), F.lit(1)).distinct())
    before, after = (features_before(*tables) for tables in (inputs, (changed, facilities, wet, hit)))

    plain, other = by_key(before, *FEATURES), by_key(after, *FEATURES)
    assert all(plain[k] == pytest.approx(other[k]) for k in plain if k[1] * 12 + k[2] <= CHANGED_FROM)
    assert any(plain[k] != other[k] for k in plain if k[1] * 12 + k[2] > CHANGED_FROM)

    plain, other = (by_key(forecast_by_year(f, 2021, 2021), "proba") for f in (before, after))
    early = [k for k in plain if k[2] <= 6]
    assert early and all(plain[k][0] == pytest.approx(other[k][0], abs=1e-5) for k in early)
