"""Each deterministic job equals its DuckDB query of the same rules, on the sf0.01 tables
and on the small copy with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from compare import assert_same_rows, duck
from paneljet.plans import doses as D
from paneljet.plans import weather as W

PKM = ["province", "year", "month"]
FKM = ["facility_id", "year", "month"]


ODD_CASES = [
    "dose_reporting_triangle",
    "unreported_months_vs_storms",
    "storm_event_study",
    "storm_timing_test",
    "district_coverage",
    "implausible_dose_counts",
    "dedupe_dose_reports",
    "province_dose_series",
    "clean_dose_series",
    "load_dose_reports",
    "clean_weather_monthly",
    "load_storm_events",
    "build_panel",
    "build_features",
    "missingness_report",
    "data_quality_profile",
    "strict_key_validation",
]


STREAM_CASES = {
    "stream_weather_monthly": ("stream_weather_monthly", W.CLEAN_WEATHER_MONTHLY_SQL, PKM, 1e-9),
    "stream_dose_monthly_totals": ("stream_dose_monthly_totals", D.PROVINCE_MONTH_TOTALS_SQL, PKM, 1e-12),
    "incremental_dose_upsert": ("incremental_dose_upsert", D.CURRENT_SUBMISSIONS_SQL, FKM, 1e-12),
}


@pytest.mark.parametrize("name", sorted(STREAM_CASES))
def test_incremental_jobs_match_batch_sql(spark, sf001, name):
    from paneljet.jobs import streams as js

    job_name, sql, keys, rel = STREAM_CASES[name]
    assert_same_rows(getattr(js, job_name)(spark, sf001), duck(sf001), sql, keys, rel=rel)


@pytest.mark.parametrize("name", sorted(STREAM_CASES))
def test_incremental_jobs_match_batch_sql_on_odd_rows(spark, odd_dir, name):
    from paneljet.jobs import streams as js

    job_name, sql, keys, rel = STREAM_CASES[name]
    assert_same_rows(getattr(js, job_name)(spark, odd_dir), duck(odd_dir), sql, keys, rel=rel)
