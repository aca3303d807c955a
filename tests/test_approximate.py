"""The approximate jobs stay within their stated error bounds of exact answers."""

from __future__ import annotations

import math

from compare import duck
from paneljet.functions.names import canonical_name_sql
from paneljet.jobs import data as jd
from paneljet.plans.doses import CLEAN_DOSE_SERIES_SQL


def test_facility_counts_within_bounds(spark, sf001):
    exact_sql = f"""
    SELECT {canonical_name_sql('province')} AS province, year, count(DISTINCT facility_id) AS n
    FROM dose_reports WHERE province IS NOT NULL AND year IS NOT NULL AND facility_id IS NOT NULL
    GROUP BY 1, 2"""
    exact = {(p, y): n for p, y, n in duck(sf001).sql(exact_sql).fetchall()}
    got = {(r.province, r.year): r.facilities for r in jd.approx_facility_counts(spark, sf001).collect()}
    assert set(got) == set(exact)
    close = 0
    for key, n in exact.items():
        err = abs(got[key] - n)
        if n < 100:
            assert err <= 2
        else:
            assert err <= 0.10 * n
        close += err <= max(2, 0.05 * n)
    assert close >= 0.95 * len(exact)


def test_completion_quantiles_are_values_near_their_rank(spark, sf001):
    sql = f"""
    SELECT f.province, s.year, s.completion_rate
    FROM ({CLEAN_DOSE_SERIES_SQL}) s JOIN facilities f USING (facility_id)
    WHERE isfinite(s.completion_rate)"""
    groups: dict = {}
    for p, y, v in duck(sf001).sql(sql).fetchall():
        groups.setdefault((p, y), []).append(v)
    rows = jd.approx_completion_quantiles(spark, sf001).collect()
    assert {(r.province, r.year) for r in rows} == set(groups)
    for r in rows:
        values = sorted(groups[(r.province, r.year)])
        n = len(values)
        assert r.q25 <= r.q50 <= r.q75 <= r.q90
        for q, got in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75), (0.9, r.q90)):
            assert got in values
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert min(abs(rank - target) for rank in ranks) <= 0.01 * n
