"""Weekly weather readings: validation, Monday dates and the monthly rollup."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paneljet.functions.arith import midpoint
from paneljet.functions.dates import week_monday, week_monday_sql
from paneljet.functions.names import lower_trim, lower_trim_sql
from paneljet.operators.aggregates import monthly_rollup
from paneljet.operators.columns import any_null


def dated_readings(raw: DataFrame) -> DataFrame:
    """Every reading with ``week_start`` (null for an invalid week) and its calendar
    year and month."""
    ws = week_monday("year", "week")
    return raw.withColumn("week_start", ws).withColumns(
        {"cal_year": F.year("week_start"), "cal_month": F.month("week_start")}
    )


def load_weekly(raw: DataFrame) -> DataFrame:
    """Distinct readings with a valid week, typed, province lower-cased and trimmed."""
    # Rows that share a reading_id are identical copies.
    dated = dated_readings(raw.distinct())
    return dated.where(F.col("week_start").isNotNull()).select(
        "reading_id",
        "station_code",
        lower_trim("province").alias("province"),
        "week_start",
        "tmin",
        "tmax",
        "tp",
        "rh",
    )


def quarantined_weeks(raw: DataFrame) -> DataFrame:
    """Distinct readings whose year-week gives no date, with the reason."""
    dated = dated_readings(raw.distinct())
    return dated.where(F.col("week_start").isNull()).select(
        *raw.columns,
        F.when(F.col("week").isNull(), F.lit("week_null")).otherwise(F.lit("week_out_of_range")).alias("reason"),
    )


def clean_weather_monthly(raw: DataFrame) -> DataFrame:
    """Province-month rollup: total rainfall, mean temperature midpoint, mean humidity,
    missing flag. Each week belongs to the month of its Monday."""
    weekly = load_weekly(raw).select(
        "province",
        F.year("week_start").alias("year"),
        F.month("week_start").alias("month"),
        "tp",
        midpoint("tmin", "tmax").alias("temperature_avg"),
        "rh",
    )
    monthly = monthly_rollup(weekly, ["province", "year", "month"], sums=["tp"], means=["temperature_avg", "rh"])
    return monthly.withColumn("weather_data_missing", any_null(["tp", "temperature_avg", "rh"])).select(
        "province", "year", "month", "tp", "temperature_avg", "rh", "weather_data_missing"
    )


def week_monday_dates(raw: DataFrame) -> DataFrame:
    """Monday of each reading's week and its calendar year and month (copies kept)."""
    return dated_readings(raw).select("reading_id", "year", "week", "week_start", "cal_year", "cal_month")


def weekly_temperature_midpoint(raw: DataFrame) -> DataFrame:
    """Temperature midpoint of each reading (copies kept, no range check)."""
    return raw.select("reading_id", midpoint("tmin", "tmax").alias("temperature_avg"))


# --- DuckDB SQL of the same rules (raw tables as views), to cross-check the plans ---

_WEEK_START = week_monday_sql("year", "week")

WEEK_MONDAY_DATES_SQL = f"""
SELECT reading_id, year, week, {_WEEK_START} AS week_start,
       CAST(year({_WEEK_START}) AS INTEGER) AS cal_year, CAST(month({_WEEK_START}) AS INTEGER) AS cal_month
FROM weather_readings"""

WEEKLY_TEMPERATURE_MIDPOINT_SQL = """
SELECT reading_id, (tmin + tmax) / 2 AS temperature_avg FROM weather_readings"""

WEEKLY_READINGS_SQL = f"""
SELECT reading_id, station_code, {lower_trim_sql("province")} AS province, {_WEEK_START} AS week_start,
       tmin, tmax, tp, rh
FROM (SELECT DISTINCT * FROM weather_readings)
WHERE {_WEEK_START} IS NOT NULL"""

CLEAN_WEATHER_MONTHLY_SQL_CTE = f"""
wk AS (
  SELECT {lower_trim_sql("province")} AS province, {_WEEK_START} AS ws, tp, (tmin + tmax) / 2 AS t, rh
  FROM (SELECT DISTINCT * FROM weather_readings)
),
wm AS (
  SELECT province, CAST(year(ws) AS INTEGER) AS year, CAST(month(ws) AS INTEGER) AS month,
         coalesce(sum(tp), 0.0) AS tp, avg(t) AS temperature_avg, avg(rh) AS rh
  FROM wk WHERE ws IS NOT NULL GROUP BY 1, 2, 3
),
weather_monthly AS (
  SELECT *, CASE WHEN tp IS NULL OR temperature_avg IS NULL OR rh IS NULL THEN 1 ELSE 0 END AS weather_data_missing
  FROM wm
)"""

CLEAN_WEATHER_MONTHLY_SQL = f"""
WITH {CLEAN_WEATHER_MONTHLY_SQL_CTE}
SELECT province, year, month, tp, temperature_avg, rh, weather_data_missing FROM weather_monthly"""
