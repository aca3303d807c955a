"""Storm list: one exposure flag per canonical province, year and month."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paneljet.functions.dates import month_number, month_number_sql
from paneljet.functions.names import canonical_name_sql, normalize_name
from paneljet.operators.columns import resolve_column
from paneljet.operators.joins import event_flags

# Header names under which the affected area may appear, in order of preference.
AREA_COLUMNS = ("affected_area", "province")


def storm_flags(events: DataFrame) -> DataFrame:
    """Distinct (province, year, month) with ``cyclone_exposure`` = 1.

    The area column is ``affected_area`` or ``province``; neither is an error.
    Rows whose area, year or month is null or unparseable are dropped.
    """
    df = resolve_column(events, AREA_COLUMNS, "__area")
    keyed = df.select(
        F.col("__area").alias("province"),
        F.col("year").try_cast("int").alias("year"),
        month_number(F.col("month").cast("string"), allow_numeric=True).alias("month"),
    ).dropna()
    # Reduce to distinct spellings per month before the Python-side normalisation.
    canonical = keyed.distinct().withColumn("province", normalize_name("province"))
    return event_flags(canonical, ["province", "year", "month"]).withColumn(
        "cyclone_exposure", F.col("cyclone_exposure").cast("int")
    )


# --- DuckDB SQL of the same rules (raw tables as views), to cross-check the plans ---

_STORM_MONTH = (
    f"coalesce({month_number_sql('month')}, CASE WHEN regexp_full_match(month, '[0-9]+') "
    "AND TRY_CAST(month AS INTEGER) BETWEEN 1 AND 12 THEN TRY_CAST(month AS INTEGER) END)"
)

STORM_FLAGS_SQL_CTE = f"""
storm_keys AS (
  SELECT affected_area, CAST(year AS INTEGER) AS year, {_STORM_MONTH} AS month FROM storm_events
),
storms AS (
  SELECT DISTINCT {canonical_name_sql('affected_area')} AS province, year, month, 1 AS cyclone_exposure
  FROM storm_keys WHERE affected_area IS NOT NULL AND year IS NOT NULL AND month IS NOT NULL
)"""

STORM_FLAGS_SQL = f"""
WITH {STORM_FLAGS_SQL_CTE}
SELECT province, year, month, cyclone_exposure FROM storms"""
