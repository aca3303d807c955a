"""The facilities behind a province's drop: a small case by hand and the sums on whole tables."""

from __future__ import annotations

import os

import pytest

from paneljet.plans.doses import province_dose_series
from paneljet.plans.drop_causes import province_drop_breakdown


def test_drop_by_hand(spark):
    # Made-up reports: facility 2 stops reporting in April, facility 1 goes on, one report names no facility.
    rows = [(1, m, 10.0, 10.0) for m in ("Jan", "Feb", "Mar", "Apr")] + [(2, m, 10.0, 10.0) for m in ("Jan", "Feb", "Mar")]
    rows.append((None, "Apr", None, 1.0))
    raw = spark.createDataFrame(
        [(i, f, "Nessara", 2020, m, a, b) for i, (f, m, a, b) in enumerate(rows)],
        "report_id long, facility_id long, province string, year int, month string, rota1 double, rota2 double",
    ).selectExpr("*", "TIMESTAMP_NTZ'2020-06-01 00:00:00' AS reported_at")
    found = {r["facility_id"]: r for r in province_drop_breakdown(raw).collect()}
    assert {f: (r["reported"], r["first_doses"], r["second_doses"]) for f, r in found.items()} == {
        1: (1, 10.0, 10.0),
        2: (0, 10.0, 0.0),
        None: (1, 0.0, 1.0),
    }
    assert [found[f]["contribution"] for f in (1, 2, None)] == pytest.approx([0.0, -0.5, 0.05])
    assert {(r["year"], r["month"]) for r in found.values()} == {(2020, 4)}
    assert found[1]["rate_change"] == pytest.approx(-0.45)
    assert province_drop_breakdown(raw.limit(0)).count() == 0


def test_contributions_sum_to_the_change(spark, sf0001):
    raw = spark.read.parquet(os.path.join(sf0001, "dose_reports.parquet"))
    sums: dict = {}
    for r in province_drop_breakdown(raw).collect():
        key = r["province"], r["year"], r["month"]
        sums.setdefault(key, [0.0, r["rate_change"]])[0] += r["contribution"]
    assert all(total == pytest.approx(change, abs=1e-9) for total, change in sums.values())
    series = sorted(province_dose_series(raw).collect(), key=lambda r: (r["province"], r["year"], r["month"]))
    finite = [r["completion_rate"] is not None and abs(r["completion_rate"]) < float("inf") for r in series]
    expected = {
        (b["province"], b["year"], b["month"])
        for a, b, known, now in zip(series, series[1:], finite, finite[1:])
        if known and now and a["province"] == b["province"] and b["vaccine_drop_flag"] == 1
    }
    assert set(sums) == expected and expected
