"""Physical-plan properties that matter at scale: pushdown, pruning, where Python runs."""

from __future__ import annotations

import contextlib
import io

from paneljet.plans import doses
from paneljet.plans.doses import data_quality_profile, dedupe_dose_reports, province_dose_series
from paneljet.sources.tables import read_table


def _plan(df) -> str:
    """The physical plan as ``explain()`` prints it."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_province_series_pushes_filters_and_prunes_columns(spark, sf001):
    plan = _plan(province_dose_series(read_table(spark, sf001, "dose_reports")))
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line or "Scan parquet" in line)
    assert "IsNotNull(year)" in scan and "IsNotNull(province)" in scan and "In(month" in scan
    for unused in ("notes", "district", "source_file"):
        assert unused not in scan
    # The Python name normalisation runs above the map-side (partial) aggregates.
    lines = plan.splitlines()
    python_at = next(i for i, line in enumerate(lines) if "ArrowEvalPython" in line)
    assert any("partial_max(struct" in line for line in lines[python_at:])


def test_dedupe_combines_before_the_shuffle(spark, sf001):
    plan = _plan(dedupe_dose_reports(read_table(spark, sf001, "dose_reports")))
    lines = plan.splitlines()
    first_exchange = max(i for i, line in enumerate(lines) if "Exchange hashpartitioning" in line)
    assert any("partial_max" in line for line in lines[first_exchange:])
    assert "notes" not in next(line for line in lines if "FileScan parquet" in line or "Scan parquet" in line)


def test_profile_counts_distinct_values_without_copies_of_the_rows(spark, sf001):
    assert "Expand" not in _plan(data_quality_profile(read_table(spark, sf001, "dose_reports")))


def test_profile_deals_many_distinct_values_to_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(doses, "VALUES_PER_TASK", 100)
    raw = spark.range(3000).selectExpr("id", "IF(id % 3 = 0, NULL, CAST(id % 7 AS STRING)) AS text")
    profile = data_quality_profile(raw)
    assert {r.column_name: (r.rows, r.nulls, r.distinct_values) for r in profile.collect()} == {"id": (3000, 0, 3000), "text": (3000, 1000, 7)}
    assert doses.distinct_values(raw, "id", 3000).rdd.getNumPartitions() == 30
