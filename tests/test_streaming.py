"""Streams that stop and resume give the batch result, with no row counted twice."""

from __future__ import annotations

import os
import tempfile

import pyarrow.compute as pc
import pyarrow.parquet as pq

from compare import assert_same_rows, duck
from paneljet.plans import doses as D
from paneljet.streaming import doses as SD
from paneljet.streaming import weather as SW
from paneljet.streaming.sources import table_stream


def _split_by_arrival(src_dir: str, name: str, column: str, cut) -> str:
    """A new folder whose table is itself a folder, holding the rows before ``cut``; the other rows.

    A neighbour with a similar name must be ignored."""
    table = pq.read_table(os.path.join(src_dir, f"{name}.parquet"))
    out = tempfile.mkdtemp(prefix="paneljet-test-arrivals-")
    early = pc.less(table[column], cut)
    os.mkdir(os.path.join(out, f"{name}.parquet"))
    pq.write_table(table.filter(early), os.path.join(out, f"{name}.parquet", "part1.parquet"))
    pq.write_table(table, os.path.join(out, f"{name}_old.parquet"))
    late = table.filter(pc.invert(early))
    return out, late


def test_dose_totals_stream_resumes(spark, sf001):
    import datetime as dt

    folder, late = _split_by_arrival(sf001, "dose_reports", "reported_at", dt.datetime(2020, 1, 1))
    work = tempfile.mkdtemp(prefix="paneljet-test-stream-")
    SD.run_dose_totals_stream(table_stream(spark, folder, "dose_reports", 1), work).awaitTermination()
    partial = SD.dose_totals(spark, work).count()
    pq.write_table(late, os.path.join(folder, "dose_reports.parquet", "part2.parquet"))
    SD.run_dose_totals_stream(table_stream(spark, folder, "dose_reports", 1), work).awaitTermination()
    # A third start finds nothing new and must not change the result.
    SD.run_dose_totals_stream(table_stream(spark, folder, "dose_reports", 1), work).awaitTermination()
    assert partial > 0
    assert_same_rows(SD.dose_totals(spark, work), duck(sf001), D.PROVINCE_MONTH_TOTALS_SQL, ["province", "year", "month"])


def test_weather_stream_resumes(spark, sf001):
    folder, late = _split_by_arrival(sf001, "weather_readings", "year", 2020)
    work = tempfile.mkdtemp(prefix="paneljet-test-stream-")
    SW.run_weather_stream(table_stream(spark, folder, "weather_readings"), work).awaitTermination()
    pq.write_table(late, os.path.join(folder, "weather_readings.parquet", "part2.parquet"))
    SW.run_weather_stream(table_stream(spark, folder, "weather_readings"), work).awaitTermination()
    from paneljet.plans.weather import CLEAN_WEATHER_MONTHLY_SQL

    assert_same_rows(SW.weather_rollup(spark, work), duck(sf001), CLEAN_WEATHER_MONTHLY_SQL, ["province", "year", "month"], rel=1e-9)


def test_drop_alert_stream_matches_batch_labels(spark, sf001):
    import datetime as dt

    folder, late = _split_by_arrival(sf001, "dose_reports", "reported_at", dt.datetime(2019, 6, 1))
    work = tempfile.mkdtemp(prefix="paneljet-test-stream-")
    SD.run_drop_alert_stream(table_stream(spark, folder, "dose_reports"), work).awaitTermination()
    pq.write_table(late, os.path.join(folder, "dose_reports.parquet", "part2.parquet"))
    SD.run_drop_alert_stream(table_stream(spark, folder, "dose_reports"), work).awaitTermination()
    labels = SD.current_labels(spark, work).select(
        "facility_id", "year", "month", "completion_rate", "completion_rate_pct_change", "vaccine_drop_flag"
    )
    sql = (
        "SELECT facility_id, year, month, completion_rate, completion_rate_pct_change, vaccine_drop_flag "
        f"FROM ({D.CLEAN_DOSE_SERIES_SQL})"
    )
    assert_same_rows(labels, duck(sf001), sql, ["facility_id", "year", "month"], rel=1e-12)


def test_drop_alert_stream_on_odd_rows(spark, odd_dir):
    work = tempfile.mkdtemp(prefix="paneljet-test-stream-")
    SD.run_drop_alert_stream(table_stream(spark, odd_dir, "dose_reports"), work).awaitTermination()
    labels = SD.current_labels(spark, work).select(
        "facility_id", "year", "month", "completion_rate", "completion_rate_pct_change", "vaccine_drop_flag"
    )
    sql = (
        "SELECT facility_id, year, month, completion_rate, completion_rate_pct_change, vaccine_drop_flag "
        f"FROM ({D.CLEAN_DOSE_SERIES_SQL})"
    )
    assert_same_rows(labels, duck(odd_dir), sql, ["facility_id", "year", "month"], rel=1e-12)
