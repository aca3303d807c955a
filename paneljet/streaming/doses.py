"""Streaming dose jobs: running province-month totals and facility drop alerts.

Both keep Structured Streaming state keyed by facility and write every
micro-batch's changes to an append-only table through ``foreachBatch``.
Readers merge those changes with a ``max`` per key, so a batch that is
replayed after a failure (same epoch, same rows) changes nothing, and a stop
and restart from the checkpoint resumes where the stream left off. Late
reports are never dropped: there is no watermark, and a late resubmission
simply wins its key when its (reported_at, report_id) is greater.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paneljet.operators.spec import FACILITY_MONTH
from paneljet.plans.doses import canonical_province_totals, derive_series, valid_reports

_KEY = ["facility_id", "year", "month", "__solo"]


def latest_per_key_stream(reports: DataFrame, require_facility: bool = False, require_province: bool = True) -> DataFrame:
    """Streaming aggregation: the current submission of each facility-month
    (reports without a facility are their own key)."""
    valid = valid_reports(reports, require_facility=require_facility, require_province=require_province)
    keyed = valid.withColumn("__solo", F.when(F.col("facility_id").isNull(), F.col("report_id")))
    return keyed.groupBy(*_KEY).agg(
        F.max(F.struct("reported_at", "report_id", "province", "rota1", "rota2")).alias("latest")
    )


def run_dose_totals_stream(
    reports: DataFrame,
    work_dir: str,
    available_now: bool = True,
    require_facility: bool = False,
    require_province: bool = True,
):
    """Start (or resume) the stream; changed keys are appended to ``work_dir/changes``."""
    changes = os.path.join(work_dir, "changes")

    def append(batch: DataFrame, epoch_id: int) -> None:
        batch.withColumn("epoch", F.lit(int(epoch_id))).write.mode("append").parquet(changes)

    writer = (
        latest_per_key_stream(reports, require_facility, require_province)
        .writeStream.outputMode("update")
        .option("checkpointLocation", os.path.join(work_dir, "checkpoint"))
        .foreachBatch(append)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def current_submissions(spark: SparkSession, work_dir: str) -> DataFrame:
    """The current submission of every key recorded so far."""
    changes = spark.read.parquet(os.path.join(work_dir, "changes"))
    return changes.groupBy(*_KEY).agg(F.max("latest").alias("latest")).select("facility_id", "year", "month", "latest.*")


def dose_totals(spark: SparkSession, work_dir: str) -> DataFrame:
    """Province-month totals of the current submissions recorded so far."""
    current = current_submissions(spark, work_dir).select("year", "month", "province", "rota1", "rota2")
    totals = canonical_province_totals(current)
    return totals.select("province", "year", "month", F.col("reports").cast("bigint"), "rota1", "rota2")


# --- facility drop alerts -------------------------------------------------------------


def run_drop_alert_stream(reports: DataFrame, work_dir: str, available_now: bool = True):
    """Keep every facility-month's current submission; changed ones are appended to ``work_dir/changes``."""
    return run_dose_totals_stream(reports, work_dir, available_now, require_facility=True, require_province=False)


def current_labels(spark: SparkSession, work_dir: str) -> DataFrame:
    """Completion rate, its change and the 10% drop label of the current submissions recorded so far."""
    current = current_submissions(spark, work_dir).select("facility_id", "year", "month", "rota1", "rota2")
    return derive_series(current, FACILITY_MONTH).select(
        "facility_id", "year", "month", "completion_rate", "completion_rate_pct_change", "vaccine_drop_flag"
    )


def drop_alerts(spark: SparkSession, work_dir: str) -> DataFrame:
    """Facility-months whose completion rate currently shows a 10% drop."""
    return current_labels(spark, work_dir).where(F.col("vaccine_drop_flag") == 1)
