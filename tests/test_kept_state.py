"""Stored tables follow their inputs, and models and rounding keep their rules."""

from __future__ import annotations

import os
import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from paneljet.functions.arith import round_percent
from paneljet.jobs import data as jd
from paneljet.jobs.common import kept_dir
from paneljet.jobs.models import overlap_shares, with_threshold_labels
from paneljet.jobs.streams import incremental_dose_upsert
from paneljet.plans.incremental import CurrentSubmissionTable
from paneljet.sources.csv import read_csv_table, write_csv_table


def test_appended_files_reach_stored_tables(spark, sf0001, tmp_path):
    folder = tmp_path / "dose_reports.parquet"
    folder.mkdir()
    table = pq.read_table(os.path.join(sf0001, "dose_reports.parquet"))
    half = table.num_rows // 2
    pq.write_table(table.slice(0, half), folder / "a.parquet")
    before, place = jd.dedupe_dose_reports(spark, str(tmp_path)).count(), kept_dir(spark, "x", str(tmp_path), "dose_reports")
    pq.write_table(table.slice(half), folder / "b.parquet")
    assert before < jd.dedupe_dose_reports(spark, str(tmp_path)).count() == jd.dedupe_dose_reports(spark, sf0001).count()
    assert kept_dir(spark, "x", str(tmp_path), "dose_reports") == place
    shutil.copy(os.path.join(sf0001, "dose_reports.parquet"), folder / "a.parquet")
    assert kept_dir(spark, "x", str(tmp_path), "dose_reports") != place


def test_applied_batches_are_skipped_until_files_are_added(spark, sf0001, tmp_path, monkeypatch):
    folder = tmp_path / "dose_reports.parquet"
    folder.mkdir()
    table = pq.read_table(os.path.join(sf0001, "dose_reports.parquet"))
    half = table.num_rows // 2
    pq.write_table(table.slice(0, half), folder / "a.parquet")
    applied, apply = [], CurrentSubmissionTable.apply

    def counted(self, batch, number=None, source=""):
        if len(applied) == 3:
            raise RuntimeError("the run is stopped here")
        applied.append(number)
        apply(self, batch, number, source)

    monkeypatch.setattr(CurrentSubmissionTable, "apply", counted)
    with pytest.raises(RuntimeError):
        incremental_dose_upsert(spark, str(tmp_path))
    first = applied.copy()
    monkeypatch.setattr(CurrentSubmissionTable, "apply", lambda *a: (applied.append(a[2]), apply(*a)))
    applied.clear()
    rows = incremental_dose_upsert(spark, str(tmp_path)).count()
    assert applied and not set(applied) & set(first)
    applied.clear()
    assert incremental_dose_upsert(spark, str(tmp_path)).count() == rows and not applied
    pq.write_table(table.slice(half), folder / "b.parquet")
    found = incremental_dose_upsert(spark, str(tmp_path))
    current = jd.dedupe_dose_reports(spark, sf0001).select(found.columns)
    assert applied and found.exceptAll(current).count() == current.exceptAll(found).count() == 0


def test_percent_keeps_ties(spark):
    row = spark.range(1).select(round_percent(F.lit(23), F.lit(160)), round_percent(F.lit(1), F.lit(0))).first()
    assert tuple(row) == (14.38, None)


def test_overlap_shares(spark):
    # Made-up scored rows: 160 true positives, 23 of them with a storm, and one miss.
    rows = [(1, 1, int(i < 23)) for i in range(160)] + [(1, 0, 1)]
    flags = ["cyclone_exposure", "cyclone_lag1", "cyclone_conc_or_lag1", "cyclone_pm1"]
    preds = spark.createDataFrame(rows, "actual int, predicted int, flag int").select("actual", "predicted", *[F.col("flag").alias(f) for f in flags])
    found = overlap_shares(preds).first()
    assert (found["tp_total"], found["tp_with_lag1_pct"], found["exposure_pm1_rate_pct"]) == (160, 14.38, 14.91)


def test_threshold_labels(spark):
    rows = [("a", 2020, m, rate, flag) for m, rate, flag in [(1, 1.0, 0), (2, 0.94, 0), (3, 0.8, 1), (4, None, None)]]
    feats = spark.createDataFrame(rows, "province string, year int, month int, completion_rate double, vaccine_drop_flag int")
    found = with_threshold_labels(feats).orderBy("month").select("drop_5", "drop_10", "drop_15", "drop_20").collect()
    assert [tuple(r) for r in found] == [(0, 0, 0, 0), (1, 0, 0, 0), (1, 1, 0, 0), (None, None, None, None)]


def test_csv_keeps_values(spark, tmp_path):
    values = [" Gondare ", "", None, "two\nlines", 'a "quote", comma', "back\\slash"]
    df = spark.createDataFrame(list(enumerate(values)), "id int, text string")
    write_csv_table(df, str(tmp_path / "csv"))
    back = read_csv_table(spark, str(tmp_path / "csv"), df.schema)
    assert [r["text"] for r in back.orderBy("id").collect()] == values
