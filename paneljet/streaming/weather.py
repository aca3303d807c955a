"""Streaming monthly weather rollup.

Re-delivered readings are dropped with streaming de-duplication on
``reading_id`` (state kept in the checkpoint), invalid weeks are filtered,
and every micro-batch appends mergeable partial aggregates (sums and counts)
per province-month. The rollup is the merge of all partials, so it equals the
batch rollup over the whole table and survives stops and restarts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paneljet.functions.arith import midpoint
from paneljet.functions.dates import week_monday
from paneljet.functions.names import lower_trim
from paneljet.operators.columns import any_null


def weekly_partials(readings: DataFrame) -> DataFrame:
    """Sums and counts per province-month of distinct, validly dated readings."""
    ws = week_monday("year", "week")
    rows = readings.withColumn("__ws", ws).where(F.col("__ws").isNotNull()).select(
        lower_trim("province").alias("province"),
        F.year("__ws").alias("year"),
        F.month("__ws").alias("month"),
        "tp",
        midpoint("tmin", "tmax").alias("t"),
        "rh",
    )
    return rows.groupBy("province", "year", "month").agg(
        F.sum("tp").alias("tp_sum"),
        F.sum("t").alias("t_sum"),
        F.count("t").alias("t_n"),
        F.sum("rh").alias("rh_sum"),
        F.count("rh").alias("rh_n"),
    )


def run_weather_stream(readings: DataFrame, work_dir: str, available_now: bool = True):
    partials_path = os.path.join(work_dir, "partials")

    def append(batch: DataFrame, epoch_id: int) -> None:
        weekly_partials(batch).withColumn("epoch", F.lit(int(epoch_id))).write.mode("append").parquet(partials_path)

    distinct = readings.dropDuplicates(["reading_id"])
    writer = (
        distinct.writeStream.outputMode("append")
        .option("checkpointLocation", os.path.join(work_dir, "checkpoint"))
        .foreachBatch(append)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def weather_rollup(spark: SparkSession, work_dir: str) -> DataFrame:
    """Monthly rollup from the recorded partials (one partial per epoch counts once)."""
    partials = spark.read.parquet(os.path.join(work_dir, "partials")).dropDuplicates(
        ["epoch", "province", "year", "month"]
    )
    merged = partials.groupBy("province", "year", "month").agg(
        F.coalesce(F.sum("tp_sum"), F.lit(0.0)).alias("tp"),
        (F.sum("t_sum") / F.when(F.sum("t_n") > 0, F.sum("t_n"))).alias("temperature_avg"),
        (F.sum("rh_sum") / F.when(F.sum("rh_n") > 0, F.sum("rh_n"))).alias("rh"),
    )
    return merged.withColumn("weather_data_missing", any_null(["tp", "temperature_avg", "rh"])).select(
        "province", F.col("year").cast("int"), F.col("month").cast("int"), "tp", "temperature_avg", "rh", "weather_data_missing"
    )
