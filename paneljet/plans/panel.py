"""The dense province-by-month panel and the features built on it.

Scale notes. All inputs of the panel are already reduced to one row per
province-month (or a few, for colliding weather spellings), so the panel has
entities x months rows whatever the size of the raw tables. Its windows are
partitioned by province; every window of one plan shares a single
specification so Spark sorts each province's series once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paneljet.functions.names import canonical_name_sql, canonical_province_map, normalize_name
from paneljet.operators.columns import any_null, drop_contemporaneous
from paneljet.operators.joins import attach_exposure, calendar_spine, entity_union, join_panel
from paneljet.operators.spec import PROVINCE_MONTH
from paneljet.operators.windows import (
    add_lags,
    event_lags,
    event_lead,
    exposure_windows,
    global_mean_impute,
    group_mean_impute,
    neighbor_impute,
)
from paneljet.plans.doses import PROVINCE_TOTALS_SQL_CTE, series_select_sql, series_sql_ctes, province_dose_series
from paneljet.plans.storms import STORM_FLAGS_SQL_CTE, storm_flags
from paneljet.plans.weather import CLEAN_WEATHER_MONTHLY_SQL_CTE, clean_weather_monthly

FIRST_YEAR = 2015
LAST_YEAR = 2024
WEATHER_COLUMNS = ("tp", "temperature_avg", "rh")
STORM_LAG_COLUMNS = ("cyclone_lag1", "cyclone_lag2", "cyclone_lag3", "cyclone_lag4")

PANEL_COLUMNS = [
    "province", "year", "month", "date", "rota1", "rota2", "rota1_lag2", "rota2_lag1",
    "completion_rate", "completion_rate_pct_change", "vaccine_drop_flag", "rota_data_missing",
    "tp", "temperature_avg", "rh", "weather_data_missing", "cyclone_exposure", *STORM_LAG_COLUMNS,
]

FEATURE_COLUMNS = [
    "province", "year", "month", "date", "rota1", "rota2", "rota1_lag2", "rota2_lag1",
    "completion_rate", "completion_rate_pct_change", "vaccine_drop_flag", "rota_data_missing",
    "weather_data_missing", "cyclone_exposure", *STORM_LAG_COLUMNS,
    "tp_lag1", "tp_lag2", "temperature_avg_lag1", "temperature_avg_lag2", "rh_lag1", "rh_lag2",
]


def canonical_weather_monthly(weather_raw: DataFrame) -> DataFrame:
    """Monthly weather with canonical province names (no re-aggregation: spellings
    that collide after normalisation stay separate rows)."""
    monthly = clean_weather_monthly(weather_raw)
    return monthly.withColumn("province", normalize_name("province"))


def panel_inputs(doses_raw: DataFrame, weather_raw: DataFrame, storms_raw: DataFrame):
    """The three reduced inputs of the panel."""
    return province_dose_series(doses_raw), canonical_weather_monthly(weather_raw), storm_flags(storms_raw)


def build_panel(
    doses_raw: DataFrame,
    weather_raw: DataFrame,
    storms_raw: DataFrame,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
) -> DataFrame:
    """Entities x every month, with dose series, weather and storm flags left-joined
    on (province, year, month) and storm lags 1..4."""
    doses, weather, storms = panel_inputs(doses_raw, weather_raw, storms_raw)
    entities = entity_union([doses, weather, storms])
    spine = calendar_spine(entities, first_year, last_year).drop("month_start")
    keys = ["province", "year", "month"]
    panel = join_panel(spine, [doses, weather], keys)
    panel = attach_exposure(panel, storms, keys)
    panel = event_lags(panel, PROVINCE_MONTH)
    return panel.select(*PANEL_COLUMNS)


def recompute_weather_flag(panel: DataFrame, cols: Sequence[str] = WEATHER_COLUMNS) -> DataFrame:
    return panel.withColumn("weather_data_missing", any_null(cols))


def impute_weather(panel: DataFrame, cols: Sequence[str] = WEATHER_COLUMNS) -> DataFrame:
    """Neighbour mean, then province mean, then table mean, each on the previous step."""
    step1 = neighbor_impute(panel, PROVINCE_MONTH, cols)
    step2 = group_mean_impute(step1, PROVINCE_MONTH, cols)
    return global_mean_impute(step2, cols)


def imputed_with_lags(panel: DataFrame) -> DataFrame:
    """Weather flag, three-step imputation, and weather lags 1 and 2 filled from
    their own province and table means; same-month weather still present."""
    flagged = recompute_weather_flag(panel)
    imputed = impute_weather(flagged)
    lagged = add_lags(imputed, PROVINCE_MONTH, {c: [1, 2] for c in WEATHER_COLUMNS})
    lag_cols = [f"{c}_lag{k}" for c in WEATHER_COLUMNS for k in (1, 2)]
    return global_mean_impute(group_mean_impute(lagged, PROVINCE_MONTH, lag_cols), lag_cols)


def build_features(panel: DataFrame) -> DataFrame:
    """:func:`imputed_with_lags` with same-month weather removed, so that only
    lagged weather reaches the models."""
    return drop_contemporaneous(imputed_with_lags(panel), list(WEATHER_COLUMNS)).select(*FEATURE_COLUMNS)


def weather_gap_report(panel: DataFrame, col: str = "tp") -> DataFrame:
    """Per province: months, months missing weather, and how ``col``'s gaps were filled."""
    flagged = recompute_weather_flag(panel)
    step1 = neighbor_impute(flagged.withColumn("__orig", F.col(col)), PROVINCE_MONTH, [col])
    step1 = step1.withColumn("__after1", F.col(col))
    step2 = group_mean_impute(step1, PROVINCE_MONTH, [col]).withColumn("__after2", F.col(col))
    step3 = global_mean_impute(step2, [col])
    missing = F.col("__orig").isNull()
    return step3.groupBy("province").agg(
        F.count(F.lit(1)).alias("months"),
        F.count_if(F.col("weather_data_missing") == 1).alias("missing_weather"),
        F.count_if(missing & F.col("__after1").isNotNull()).alias("filled_by_neighbour"),
        F.count_if(missing & F.col("__after1").isNull() & F.col("__after2").isNotNull()).alias("filled_by_province"),
        F.count_if(missing & F.col("__after2").isNull() & F.col(col).isNotNull()).alias("filled_by_global"),
    )


def calendar_with_storms(storms_raw: DataFrame, entities: DataFrame) -> DataFrame:
    """Dense spine of the given entities with the storm flag attached (0 where none)."""
    spine = calendar_spine(entities, FIRST_YEAR, LAST_YEAR).drop("month_start")
    return attach_exposure(spine, storm_flags(storms_raw), ["province", "year", "month"])


def storm_windows(panel: DataFrame) -> DataFrame:
    """Storm lags 1..4, lead 1 and the two exposure windows on a dense panel."""
    out = event_lags(panel, PROVINCE_MONTH)
    out = event_lead(out, PROVINCE_MONTH)
    return exposure_windows(out, PROVINCE_MONTH, lag_col="cyclone_lag1", lead_col="cyclone_lead1")


def entity_sources(doses_raw: DataFrame, weather_raw: DataFrame, storms_raw: DataFrame) -> DataFrame:
    """Distinct canonical provinces over all raw rows, with the sources they occur in."""
    spellings = [
        doses_raw.select(F.col("province").alias("raw")).withColumn("src", F.lit(0)),
        weather_raw.select(F.col("province").alias("raw")).withColumn("src", F.lit(1)),
        storms_raw.select(F.col("affected_area").alias("raw")).withColumn("src", F.lit(2)),
    ]
    union = spellings[0].unionByName(spellings[1]).unionByName(spellings[2]).where(F.col("raw").isNotNull())
    distinct = union.distinct()
    canonical = distinct.withColumn("province", normalize_name("raw"))
    return canonical.groupBy("province").agg(
        F.max((F.col("src") == 0).cast("int")).alias("in_doses"),
        F.max((F.col("src") == 1).cast("int")).alias("in_weather"),
        F.max((F.col("src") == 2).cast("int")).alias("in_storms"),
    )


def name_map(doses_raw: DataFrame, weather_raw: DataFrame, storms_raw: DataFrame) -> DataFrame:
    """Every distinct raw province spelling of the three tables and its canonical form."""
    return canonical_province_map(
        [doses_raw.select("province"), weather_raw.select("province"), storms_raw.select("affected_area")]
    )


# --- DuckDB SQL of the same rules (raw tables as views), to cross-check the plans ---

NAME_MAP_SQL = f"""
SELECT raw, {canonical_name_sql('raw')} AS canonical FROM (
  SELECT province AS raw FROM dose_reports UNION SELECT province FROM weather_readings
  UNION SELECT affected_area FROM storm_events
) WHERE raw IS NOT NULL"""

ENTITY_SOURCES_SQL = f"""
WITH src AS (
  SELECT DISTINCT province AS raw, 0 AS s FROM dose_reports
  UNION SELECT DISTINCT province, 1 FROM weather_readings
  UNION SELECT DISTINCT affected_area, 2 FROM storm_events
)
SELECT {canonical_name_sql('raw')} AS province, max(CASE WHEN s = 0 THEN 1 ELSE 0 END) AS in_doses,
       max(CASE WHEN s = 1 THEN 1 ELSE 0 END) AS in_weather, max(CASE WHEN s = 2 THEN 1 ELSE 0 END) AS in_storms
FROM src WHERE raw IS NOT NULL GROUP BY 1"""

CALENDAR_SPINE_SQL = f"""
WITH ents AS (SELECT province FROM ({ENTITY_SOURCES_SQL}))
SELECT province, CAST(y AS INTEGER) AS year, CAST(m AS INTEGER) AS month, make_date(y, m, 1) AS month_start
FROM ents, range({FIRST_YEAR}, {LAST_YEAR + 1}) AS ty(y), range(1, 13) AS tm(m)"""

_PANEL_CTES = f"""
{PROVINCE_TOTALS_SQL_CTE},
{series_sql_ctes('ptotals', 'province')},
doses AS ({series_select_sql('province', 'missing')}),
{CLEAN_WEATHER_MONTHLY_SQL_CTE},
weather AS (
  SELECT {canonical_name_sql('province')} AS province, year, month, tp, temperature_avg, rh, weather_data_missing
  FROM weather_monthly
),
{STORM_FLAGS_SQL_CTE},
ents AS (
  SELECT province FROM doses UNION SELECT province FROM weather UNION SELECT province FROM storms
),
spine AS (
  SELECT province, CAST(y AS INTEGER) AS year, CAST(m AS INTEGER) AS month
  FROM ents, range({FIRST_YEAR}, {LAST_YEAR + 1}) AS ty(y), range(1, 13) AS tm(m)
),
joined AS (
  SELECT sp.province, sp.year, sp.month, d.date, d.rota1, d.rota2, d.rota1_lag2, d.rota2_lag1, d.completion_rate,
         d.completion_rate_pct_change, d.vaccine_drop_flag, d.rota_data_missing,
         w.tp, w.temperature_avg, w.rh, w.weather_data_missing, coalesce(st.cyclone_exposure, 0) AS cyclone_exposure
  FROM spine sp
  LEFT JOIN doses d ON d.province = sp.province AND d.year = sp.year AND d.month = sp.month
  LEFT JOIN weather w ON w.province = sp.province AND w.year = sp.year AND w.month = sp.month
  LEFT JOIN storms st ON st.province = sp.province AND st.year = sp.year AND st.month = sp.month
),
panel AS (
  SELECT *, {", ".join(f"coalesce(lag(cyclone_exposure, {k}) OVER (PARTITION BY province ORDER BY year, month), 0) AS cyclone_lag{k}" for k in range(1, 5))}
  FROM joined
)"""

BUILD_PANEL_SQL = f"""
WITH {_PANEL_CTES}
SELECT {", ".join(PANEL_COLUMNS)} FROM panel"""

_PW = "PARTITION BY province ORDER BY year, month"


def _impute_sql(src: str, cols, tag: str) -> str:
    """Neighbour, province-mean and table-mean steps of each column, as CTEs."""
    nb = ", ".join(
        f"coalesce({c}, CASE WHEN lag({c}) OVER (w) IS NOT NULL AND lead({c}) OVER (w) IS NOT NULL "
        f"THEN (lag({c}) OVER (w) + lead({c}) OVER (w)) / 2 ELSE coalesce(lag({c}) OVER (w), lead({c}) OVER (w)) END) AS {c}_n"
        for c in cols
    )
    gm = ", ".join(f"coalesce({c}_n, avg({c}_n) OVER (PARTITION BY province)) AS {c}_g" for c in cols)
    tm = ", ".join(f"coalesce({c}_g, avg({c}_g) OVER ()) AS {c}_t" for c in cols)
    return f"""
{tag}1 AS (SELECT *, {nb} FROM {src} WINDOW w AS ({_PW})),
{tag}2 AS (SELECT *, {gm} FROM {tag}1),
{tag}3 AS (SELECT *, {tm} FROM {tag}2)"""


_FEATURE_CTES = f"""
{_PANEL_CTES},
flagged AS (
  SELECT * REPLACE (CASE WHEN tp IS NULL OR temperature_avg IS NULL OR rh IS NULL THEN 1 ELSE 0 END
                    AS weather_data_missing)
  FROM panel
),
{_impute_sql('flagged', WEATHER_COLUMNS, 'imp')},
lagged AS (
  SELECT *, {", ".join(f"lag({c}_t, {k}) OVER (w) AS {c}_lag{k}" for c in WEATHER_COLUMNS for k in (1, 2))}
  FROM imp3 WINDOW w AS ({_PW})
),
lagfill AS (
  SELECT * REPLACE ({", ".join(f"coalesce({c}_lag{k}, avg({c}_lag{k}) OVER (PARTITION BY province)) AS {c}_lag{k}" for c in WEATHER_COLUMNS for k in (1, 2))})
  FROM lagged
),
features AS (
  SELECT * REPLACE ({", ".join(f"coalesce({c}_lag{k}, avg({c}_lag{k}) OVER ()) AS {c}_lag{k}" for c in WEATHER_COLUMNS for k in (1, 2))})
  FROM lagfill
)"""

BUILD_FEATURES_SQL = f"""
WITH {_FEATURE_CTES}
SELECT {", ".join(FEATURE_COLUMNS)} FROM features"""

PANEL_RUN_SUMMARY_SQL = f"""
WITH {_PANEL_CTES}
SELECT list_sort(list(DISTINCT province)) AS provinces, count(*) AS rows,
       sum(cyclone_exposure) AS cyclone_months, sum(cyclone_lag1) AS cyclone_months_lag1
FROM panel"""

PROVINCE_DROP_ALERTS_SQL = f"""
WITH {_PANEL_CTES}
SELECT province, year, month, completion_rate_pct_change, cyclone_exposure, cyclone_lag1 FROM panel
WHERE vaccine_drop_flag = 1 AND (cyclone_exposure = 1 OR cyclone_lag1 = 1)"""

NEIGHBOR_IMPUTE_WEATHER_SQL = f"""
WITH {_PANEL_CTES}, {_impute_sql('panel', WEATHER_COLUMNS, 'imp')}
SELECT province, year, month, tp_n AS tp, temperature_avg_n AS temperature_avg, rh_n AS rh FROM imp3"""

GROUP_MEAN_IMPUTE_SQL = f"""
WITH {_PANEL_CTES}, {_impute_sql('panel', WEATHER_COLUMNS, 'imp')}
SELECT province, year, month, tp_g AS tp, temperature_avg_g AS temperature_avg, rh_g AS rh FROM imp3"""

GLOBAL_MEAN_IMPUTE_SQL = f"""
WITH {_PANEL_CTES}, {_impute_sql('panel', WEATHER_COLUMNS, 'imp')}
SELECT province, year, month, tp_t AS tp, temperature_avg_t AS temperature_avg, rh_t AS rh FROM imp3"""

WEATHER_GAP_REPORT_SQL = f"""
WITH {_PANEL_CTES}, {_impute_sql('panel', WEATHER_COLUMNS, 'imp')}
SELECT province, count(*) AS months,
       count_if(tp IS NULL OR temperature_avg IS NULL OR rh IS NULL) AS missing_weather,
       count_if(tp IS NULL AND tp_n IS NOT NULL) AS filled_by_neighbour,
       count_if(tp_n IS NULL AND tp_g IS NOT NULL) AS filled_by_province,
       count_if(tp_g IS NULL AND tp_t IS NOT NULL) AS filled_by_global
FROM imp3 GROUP BY province"""

_STORM_PANEL_CTES = f"""
{STORM_FLAGS_SQL_CTE},
ents AS (SELECT province FROM ({ENTITY_SOURCES_SQL})),
spine AS (
  SELECT province, CAST(y AS INTEGER) AS year, CAST(m AS INTEGER) AS month
  FROM ents, range({FIRST_YEAR}, {LAST_YEAR + 1}) AS ty(y), range(1, 13) AS tm(m)
),
sp AS (
  SELECT s.province, s.year, s.month, coalesce(st.cyclone_exposure, 0) AS cyclone_exposure
  FROM spine s LEFT JOIN storms st ON st.province = s.province AND st.year = s.year AND st.month = s.month
),
sw AS (
  SELECT *, {", ".join(f"coalesce(lag(cyclone_exposure, {k}) OVER (w), 0) AS cyclone_lag{k}" for k in range(1, 5))},
         coalesce(lead(cyclone_exposure, 1) OVER (w), 0) AS cyclone_lead1
  FROM sp WINDOW w AS ({_PW})
)"""

EVENT_LAGS_SQL = f"""
WITH {_STORM_PANEL_CTES}
SELECT province, year, month, cyclone_exposure, cyclone_lag1, cyclone_lag2, cyclone_lag3, cyclone_lag4 FROM sw"""

EVENT_LEAD_SQL = f"""
WITH {_STORM_PANEL_CTES}
SELECT province, year, month, cyclone_lead1 FROM sw"""

EXPOSURE_WINDOWS_SQL = f"""
WITH {_STORM_PANEL_CTES}
SELECT province, year, month, greatest(cyclone_exposure, cyclone_lag1) AS cyclone_conc_or_lag1,
       greatest(cyclone_exposure, cyclone_lag1, cyclone_lead1) AS cyclone_pm1 FROM sw"""

ATTACH_EXPOSURE_SQL = f"""
WITH {PROVINCE_TOTALS_SQL_CTE}, {STORM_FLAGS_SQL_CTE}
SELECT t.province, t.year, t.month, coalesce(s.cyclone_exposure, 0) AS cyclone_exposure
FROM ptotals t LEFT JOIN storms s ON s.province = t.province AND s.year = t.year AND s.month = t.month"""

FEATURE_TABLE_SQL_CTES = _FEATURE_CTES
