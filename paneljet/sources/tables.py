"""Declared schemas of the raw input tables and a reader that enforces them.

Reading with a declared schema (rather than inferring one) keeps the plan's
types stable across loads and lets Spark prune columns and push filters into
the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

DOSE_REPORTS_SCHEMA = T.StructType(
    [
        T.StructField("report_id", T.LongType()),
        T.StructField("facility_id", T.LongType()),
        T.StructField("province", T.StringType()),
        T.StructField("district", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.StringType()),
        T.StructField("rota1", T.DoubleType()),
        T.StructField("rota2", T.DoubleType()),
        T.StructField("reported_at", T.TimestampNTZType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("notes", T.StringType()),
    ]
)

FACILITIES_SCHEMA = T.StructType(
    [
        T.StructField("facility_id", T.LongType()),
        T.StructField("facility_name", T.StringType()),
        T.StructField("district", T.StringType()),
        T.StructField("province", T.StringType()),
        T.StructField("target_population", T.LongType()),
        T.StructField("opened_on", T.DateType()),
    ]
)

FACILITY_TARGETS_SCHEMA = T.StructType(
    [
        T.StructField("target_id", T.LongType()),
        T.StructField("facility_id", T.LongType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("target_population", T.LongType()),
        T.StructField("issued_on", T.DateType()),
    ]
)

WEATHER_READINGS_SCHEMA = T.StructType(
    [
        T.StructField("reading_id", T.LongType()),
        T.StructField("station_code", T.StringType()),
        T.StructField("province", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("week", T.IntegerType()),
        T.StructField("tmin", T.DoubleType()),
        T.StructField("tmax", T.DoubleType()),
        T.StructField("tp", T.DoubleType()),
        T.StructField("rh", T.DoubleType()),
    ]
)

STORM_EVENTS_SCHEMA = T.StructType(
    [
        T.StructField("storm_id", T.IntegerType()),
        T.StructField("event_name", T.StringType()),
        T.StructField("period_text", T.StringType()),
        T.StructField("affected_area", T.StringType()),
        T.StructField("gravity", T.StringType()),
        T.StructField("wind_max_kmh", T.IntegerType()),
        T.StructField("diameter_max_km", T.IntegerType()),
        T.StructField("pressure_min_mbar", T.IntegerType()),
        T.StructField("month", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("landfall", T.StringType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "dose_reports": DOSE_REPORTS_SCHEMA,
    "facilities": FACILITIES_SCHEMA,
    "facility_targets": FACILITY_TARGETS_SCHEMA,
    "weather_readings": WEATHER_READINGS_SCHEMA,
    "storm_events": STORM_EVENTS_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_any(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table that may carry a schema other than the declared one.

    Used for hand-kept lists whose headers vary (an area column may be called
    ``province``); the caller resolves the columns it needs.
    """
    return spark.read.parquet(table_path(data_dir, name))
