"""Incremental and streaming jobs over the raw tables.

Each job runs its stream to completion over what the table folder holds
(``availableNow`` trigger), with progress and state below the folder for kept
state, so that the next process goes on where it stopped, and returns the table the stream maintains.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paneljet.jobs.common import input_version, job_dir, kept_dir, tables, write_parquet
from paneljet.plans.incremental import CurrentSubmissionTable, arrival_year_batches
from paneljet.streaming import doses as SD
from paneljet.streaming import weather as SW
from paneljet.streaming.sources import table_stream


def incremental_dose_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge dose reports, one calendar year of arrival after the other, into the
    stored current-submission table and compact it.

    Years that were applied from the same files are skipped. New files may hold reports of
    any year, so they make all years due again.
    """
    (raw,) = tables(spark, data_dir, "dose_reports")
    bounds = raw.agg(F.min(F.year("reported_at")).alias("lo"), F.max(F.year("reported_at")).alias("hi")).first()
    table = CurrentSubmissionTable(spark, kept_dir(spark, "current_submissions", data_dir, "dose_reports"))
    if bounds["lo"] is None:
        return spark.createDataFrame([], "facility_id bigint, year int, month int, report_id bigint, rota1 double, rota2 double, reported_at timestamp_ntz")
    source = input_version(spark, data_dir, ("dose_reports",))
    due = sorted(set(range(bounds["lo"], bounds["hi"] + 1)) - table.applied(source))
    for year, batch in arrival_year_batches(raw, due):
        table.apply(batch, year, source)
    if due:
        table.compact()
    return table.read()


def stream_dose_monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running canonical province-month totals of current submissions, by stream."""
    work = kept_dir(spark, "stream_dose_totals", data_dir, "dose_reports")
    query = SD.run_dose_totals_stream(table_stream(spark, data_dir, "dose_reports"), work)
    query.awaitTermination()
    path = write_parquet(SD.dose_totals(spark, work), job_dir(spark, "stream_dose_totals_result", data_dir))
    return spark.read.parquet(path)


def stream_weather_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly weather rollup maintained by stream."""
    work = kept_dir(spark, "stream_weather_monthly", data_dir, "weather_readings")
    query = SW.run_weather_stream(table_stream(spark, data_dir, "weather_readings"), work)
    query.awaitTermination()
    return SW.weather_rollup(spark, work)


def stream_facility_drop_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current 10% drop alerts of facilities, maintained by a stateful stream."""
    work = kept_dir(spark, "stream_drop_alerts", data_dir, "dose_reports")
    query = SD.run_drop_alert_stream(table_stream(spark, data_dir, "dose_reports"), work)
    query.awaitTermination()
    path = write_parquet(SD.drop_alerts(spark, work), job_dir(spark, "stream_drop_alerts_result", data_dir))
    return spark.read.parquet(path)
