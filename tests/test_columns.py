"""Plan-time column choices: fallbacks, defaults, strict casts."""

from __future__ import annotations

import pytest

from paneljet.operators.columns import cast_keys, ensure_columns, missing_flag, rename_columns, resolve_column, select_features


def test_missing_flag_fallbacks(spark):
    base = spark.createDataFrame([(1, None, 0.5, None), (2, 1, None, 3.0)], "k int, rota_data_missing int, completion_rate double, Rota2 double")
    first = missing_flag(base).orderBy("k").select("vaccine_missing_flag").collect()
    assert [r[0] for r in first] == [0, 1]
    second = missing_flag(base.drop("rota_data_missing")).orderBy("k").select("vaccine_missing_flag").collect()
    assert [r[0] for r in second] == [0, 1]
    third = missing_flag(base.drop("rota_data_missing", "completion_rate")).orderBy("k").select("vaccine_missing_flag").collect()
    assert [r[0] for r in third] == [1, 0]
    none = missing_flag(base.select("k")).select("vaccine_missing_flag").collect()
    assert [r[0] for r in none] == [0, 0]


def test_ensure_columns_adds_and_fills(spark):
    df = spark.createDataFrame([(1, None), (2, 1)], "k int, cyclone_exposure int")
    out = ensure_columns(df, {"cyclone_exposure": 0, "cyclone_lag1": 0}).orderBy("k").collect()
    assert [(r.cyclone_exposure, r.cyclone_lag1) for r in out] == [(0, 0), (1, 0)]


def test_strict_and_lenient_key_casts(spark):
    df = spark.createDataFrame([("2019",), ("x",)], "year string")
    assert [r[0] for r in cast_keys(df, ["year"], strict=False).collect()] == [2019, None]
    with pytest.raises(Exception):
        cast_keys(df, ["year"], strict=True).collect()


def test_resolve_and_rename(spark):
    df = spark.createDataFrame([(1, "a")], "k int, province string")
    assert "area" in resolve_column(df, ["affected_area", "province"], "area").columns
    with pytest.raises(ValueError):
        resolve_column(df, ["affected_area"], "area")
    assert rename_columns(df, {"province": "p", "absent": "z"}).columns == ["k", "p"]
    assert select_features(["b", "a", "c"], ["a", "x", "b"]) == ["a", "b"]


def test_feature_table_keeps_only_lagged_weather(spark, sf001):
    from paneljet.jobs import data as jd
    from paneljet.plans.panel import FEATURE_COLUMNS

    rows = jd.drop_contemporaneous(spark, sf001).orderBy("position").collect()
    names = [r.column_name for r in rows]
    assert [r.position for r in rows] == list(range(1, len(names) + 1))
    assert names == FEATURE_COLUMNS and not {"tp", "temperature_avg", "rh"} & set(names)
    assert jd.build_features(spark, sf001).columns == names


def test_facility_panel_lags_are_calendar_months(spark):
    import datetime as dt
    import os
    import tempfile

    from paneljet.jobs import data as jd
    from paneljet.sources.tables import DOSE_REPORTS_SCHEMA, FACILITIES_SCHEMA

    # One made-up facility reporting January, February and April 2016 (March missing),
    # with a later resubmission of February that replaces the first one.
    folder = tempfile.mkdtemp(prefix="paneljet-test-tables-")
    t0 = dt.datetime(2016, 6, 1)
    reports = [
        (1, 7, "Alvora", "D", 2016, "Jan", 10.0, 5.0, t0, "f.xlsx", None),
        (2, 7, "Alvora", "D", 2016, "Feb", 20.0, 6.0, t0, "f.xlsx", None),
        (3, 7, "Alvora", "D", 2016, "Feb", 21.0, 7.0, t0 + dt.timedelta(days=1), "f.xlsx", None),
        (4, 7, "Alvora", "D", 2016, "Apr", 40.0, 8.0, t0, "f.xlsx", None),
    ]
    spark.createDataFrame(reports, DOSE_REPORTS_SCHEMA).write.parquet(os.path.join(folder, "dose_reports.parquet"))
    facilities = [(7, "Posto", "D", "alvora", 100, dt.date(2000, 1, 1))]
    spark.createDataFrame(facilities, FACILITIES_SCHEMA).write.parquet(os.path.join(folder, "facilities.parquet"))
    rows = {(r.year, r.month): r for r in jd.facility_monthly_panel(spark, folder).collect()}
    assert len(rows) == 120
    assert (rows[(2016, 3)].reported, rows[(2016, 3)].rota1) == (0, None)
    assert rows[(2016, 2)].rota1 == 21.0  # the later resubmission wins
    assert rows[(2016, 4)].rota1_lag2 == 21.0 and rows[(2016, 4)].rota2_lag1 is None
    assert rows[(2016, 5)].rota2_lag1 == 8.0 and rows[(2016, 5)].rota1_lag2 is None
    assert rows[(2016, 3)].completion_rate is None and rows[(2016, 4)].completion_rate == 8.0 / 21.0


def test_load_dose_reports_quarantines_with_reasons(spark):
    import datetime as dt
    import os
    import tempfile

    from paneljet.jobs import data as jd
    from paneljet.jobs.common import job_dir
    from paneljet.sources.tables import DOSE_REPORTS_SCHEMA

    # Made-up reports: one valid row delivered twice, and rows breaking each rule.
    folder = tempfile.mkdtemp(prefix="paneljet-test-tables-")
    t = dt.datetime(2020, 3, 1)
    reports = [
        (1, 7, " Gondaré ", "D", 2020, "Jan", 10.0, 5.0, t, "f.xlsx", None),
        (1, 7, " Gondaré ", "D", 2020, "Jan", 10.0, 5.0, t, "f.xlsx", None),
        (2, 7, "Gondare", "D", None, "Jan", 1.0, 1.0, t, "f.xlsx", None),
        (3, None, None, "D", 2020, "jan", 1.0, 1.0, t, "f.xlsx", None),
        (4, 7, "Gondare", "D", 2020, None, 1.0, 1.0, t, "f.xlsx", None),
    ]
    spark.createDataFrame(reports, DOSE_REPORTS_SCHEMA).write.parquet(os.path.join(folder, "dose_reports.parquet"))
    clean = jd.load_dose_reports(spark, folder).collect()
    assert [(r.report_id, r.province, r.month, r.period) for r in clean] == [(1, "gondare", 1, dt.date(2020, 1, 1))]
    quarantine = spark.read.parquet(job_dir(spark, "dose_reports_quarantine", folder))
    reasons = {r.report_id: r.reason for r in quarantine.collect()}
    assert reasons == {2: "year_null", 3: "month_invalid;facility_null;province_null", 4: "month_null"}
    counts = spark.read.parquet(job_dir(spark, "dose_reports_load_counts", folder)).first()
    assert (counts.rows_read, counts.rows_kept, counts.rows_quarantined) == (5, 1, 3)


def test_incremental_table_ledger_and_replay(spark):
    import datetime as dt
    import os
    import tempfile

    from paneljet.plans.incremental import CurrentSubmissionTable
    from paneljet.sources.tables import DOSE_REPORTS_SCHEMA

    def batch(rows):
        return spark.createDataFrame(rows, DOSE_REPORTS_SCHEMA)

    t = dt.datetime(2020, 3, 1)
    first = batch([(1, 7, "p", "D", 2020, "Jan", 10.0, 5.0, t, "f", None)])
    # A late resubmission for the same facility-month, and an older copy that must not win.
    second = batch(
        [
            (2, 7, "p", "D", 2020, "Jan", 11.0, 6.0, t + dt.timedelta(days=30), "f", None),
            (0, 7, "p", "D", 2020, "Jan", 9.0, 4.0, t - dt.timedelta(days=30), "f", None),
        ]
    )
    table = CurrentSubmissionTable(spark, os.path.join(tempfile.mkdtemp(prefix="paneljet-test-upsert-"), "current"))
    assert table.read() is None
    other = batch([(9, 8, "p", "D", 2020, "Jan", 1.0, 1.0, t, "f", None)])
    for step in (second, first, table.compact, second, other, table.compact, first):
        step() if callable(step) else table.apply(step)
    # Late, repeated and older batches give what one rebuild gives.
    assert sorted(tuple(r) for r in table.read().select("report_id", "rota1").collect()) == [(2, 11.0), (9, 1.0)]
    assert table.version() == 2
