"""Small hand-computed cases for the column functions and series operators."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from paneljet.functions.arith import chi_square_p_value, ieee_divide, round_half_even
from paneljet.functions.dates import month_number, week_monday
from paneljet.functions.names import canonical_name, lower_trim, normalize_name
from paneljet.operators.aggregates import monthly_rollup, stratified_2x2
from paneljet.operators.spec import PanelSpec
from paneljet.operators.windows import (
    completion_rate,
    drop_labels,
    global_mean_impute,
    group_mean_impute,
    neighbor_impute,
    past_mean_impute,
    pct_change,
)
from paneljet.plans.doses import derive_series

ONE = PanelSpec(("e",), ("t",))


def test_week_monday_examples(spark):
    rows = [(2017, 0), (2017, 1), (2018, 0), (2018, 1), (2021, 53), (2019, 54), (2019, -1), (2019, None)]
    df = spark.createDataFrame(rows, "year int, week int")
    got = [r[0] for r in df.select(week_monday("year", "week")).collect()]
    assert got == [
        dt.date(2016, 12, 26),
        dt.date(2017, 1, 2),
        dt.date(2018, 1, 1),
        dt.date(2018, 1, 1),
        dt.date(2022, 1, 3),
        None,
        None,
        None,
    ]


def test_month_number_is_exact_and_case_sensitive(spark):
    df = spark.createDataFrame([("Jan",), ("Dec",), ("jan",), ("Sept",), (" Mar",), ("3",), ("",), (None,)], "m string")
    assert [r[0] for r in df.select(month_number("m")).collect()] == [1, 12, None, None, None, None, None, None]
    numeric = [r[0] for r in df.select(month_number("m", allow_numeric=True)).collect()]
    assert numeric == [1, 12, None, None, None, 3, None, None]


def test_province_names(spark):
    raw = [" Zambézia ", "Cidade de Nessara", "NESSARA CIDADE", "Nessara Província", "Gondaré ", "\tCassuba", None]
    df = spark.createDataFrame([(x,) for x in raw], "p string")
    got = [r[0] for r in df.select(normalize_name("p")).collect()]
    assert got == ["zambezia", "nessara city", "nessara city", "nessara province", "gondare", "cassuba", None]
    for name in got[:-1]:
        assert canonical_name(name) == name  # the rule is idempotent
    kept = [r[0] for r in df.select(lower_trim("p")).collect()]
    assert kept[0] == "zambézia" and kept[4] == "gondaré"


def test_ieee_division(spark):
    rows = [(1.0, 0.0), (-2.0, 0.0), (0.0, 0.0), (None, 1.0), (1.0, None), (3.0, 4.0)]
    df = spark.createDataFrame(rows, "n double, d double")
    got = [r[0] for r in df.select(ieee_divide("n", "d")).collect()]
    assert got == [math.inf, -math.inf, None, None, None, 0.75]
    inf = spark.createDataFrame([(math.inf, math.inf)], "n double, d double")
    assert inf.select(ieee_divide("n", "d")).first()[0] is None


def test_series_labels_hand_case(spark):
    # first, second doses of one entity; rate uses first doses two rows back
    first = [100, 100, 100, 0, 100, 100, None, 100]
    second = [80, 80, 100, 90, 85, 50, 40, 40]
    rows = [("a", i, float(f) if f is not None else None, float(s)) for i, (f, s) in enumerate(zip(first, second))]
    df = spark.createDataFrame(rows, "e string, t int, rota1 double, rota2 double")
    out = derive_series(df.withColumnRenamed("t", "year").withColumn("month", F.lit(1)), PanelSpec(("e",), ("year", "month")))
    out = drop_labels(out, "completion_rate_pct_change", {"drop_5": 0.05})
    got = out.orderBy("year").select("completion_rate", "completion_rate_pct_change", "vaccine_drop_flag", "drop_5", "rota_data_missing", "rota1").collect()
    rates = [r[0] for r in got]
    assert rates[:2] == [None, None] and rates[2] == 1.0 and rates[3] == 0.9 and rates[5] == math.inf
    assert rates[6] == 0.4 and rates[7] == 0.4
    change = [r[1] for r in got]
    assert change[2] is None and change[3] == 0.9 / 1.0 - 1 and change[5] == math.inf
    assert change[6] == -1.0 and change[7] == 0.0
    assert [r[2] for r in got] == [0, 0, 0, 0, 0, 0, 1, 0]
    assert [r[3] for r in got] == [0, 0, 0, 1, 1, 0, 1, 0]
    assert [r[4] for r in got] == [0, 0, 0, 0, 0, 0, 1, 0]
    assert got[6][5] == 0.0  # zero-filled after the rate read the null


def test_three_step_imputation(spark):
    a = [10, None, 30, None, None, None, 50]
    rows = [("a", i, float(v) if v is not None else None) for i, v in enumerate(a)]
    rows += [("b", 0, None), ("b", 1, None), ("c", 0, 100.0)]
    df = spark.createDataFrame(rows, "e string, t int, x double")
    step1 = neighbor_impute(df, ONE, ["x"])
    got1 = {(r.e, r.t): r.x for r in step1.collect()}
    assert [got1[("a", i)] for i in range(7)] == [10, 20, 30, 30, None, 50, 50]
    step3 = global_mean_impute(group_mean_impute(step1, ONE, ["x"]), ["x"])
    got3 = {(r.e, r.t): r.x for r in step3.collect()}
    assert got3[("a", 4)] == pytest.approx(31.6667, abs=1e-4)
    assert got3[("b", 0)] == pytest.approx(40.2083, abs=1e-4) and got3[("c", 0)] == 100.0


def test_rollup_sum_of_all_null_is_zero(spark):
    df = spark.createDataFrame([("a", None, 1.0), ("a", None, None), ("b", 2.0, None)], "k string, tp double, rh double")
    got = {r.k: (r.tp, r.rh) for r in monthly_rollup(df, ["k"], ["tp"], ["rh"]).collect()}
    assert got == {"a": (0.0, 1.0), "b": (2.0, None)}


def test_half_even_rounding(spark):
    df = spark.createDataFrame([(0.125,), (0.135,), (2.675,), (-0.245,)], "x double")
    assert [r[0] for r in df.select(round_half_even("x", 2)).collect()] == [0.12, 0.14, 2.68, -0.24]


def test_yates_p_value_matches_saved_report(spark):
    from paneljet.operators.aggregates import chi_square_2x2

    counts = spark.createDataFrame([(6809, 259, 70, 2), (6845, 223, 70, 2), (5, 0, 3, 0)], "a long, b long, c long, d long")
    got = chi_square_2x2(counts).select(round_half_even("chi2", 3), round_half_even("p_value", 4), "chi2").collect()
    assert (got[0][0], got[0][1]) == (0.007, 0.9336)
    assert (got[1][0], got[1][1]) == (0.0, 1.0)
    assert got[2][2] is None  # a zero margin gives no statistic
    p = spark.createDataFrame([(3.841458820694124,)], "c double").select(chi_square_p_value("c")).first()[0]
    assert p == pytest.approx(0.05, rel=1e-12)


def test_completion_rate_and_change_on_own_spec(spark):
    df = spark.createDataFrame([("a", 0, 10.0, 1.0), ("a", 1, 10.0, 1.0), ("a", 2, 10.0, 5.0)], "e string, t int, rota1 double, rota2 double")
    out = pct_change(completion_rate(df, ONE), ONE, "completion_rate")
    assert [r.completion_rate for r in out.orderBy("t").collect()] == [None, None, 0.5]


def test_storm_list_with_province_header(spark):
    from paneljet.plans.storms import storm_flags

    # A hand-kept list whose area column is headed "province"; values made up for the test.
    rows = [("Cassuba\t", "Feb", 2019), ("cassuba", "2", 2019), ("Dunavó", "13", 2019), (None, "Mar", 2019), ("Lurimbo", None, 2020)]
    df = spark.createDataFrame(rows, "province string, month string, year int")
    got = sorted(tuple(r) for r in storm_flags(df).collect())
    assert got == [("cassuba", 2019, 2, 1)]
    with pytest.raises(ValueError):
        storm_flags(df.withColumnRenamed("province", "area"))


def test_exposure_rates_match_saved_report(spark):
    from paneljet.operators.aggregates import exposure_rates

    counts = spark.createDataFrame([(6845, 223, 70, 2), (6809, 259, 70, 2)], "a long, b long, c long, d long")
    got = [
        (r.n_exposed, r.n_unexposed, r.missing_rate_exposed_pct, r.missing_rate_unexposed_pct, r.diff_pct)
        for r in exposure_rates(counts).collect()
    ]
    assert got == [(225, 6915, 0.89, 1.01, -0.12), (261, 6879, 0.77, 1.02, -0.25)]


def test_series_survive_repartitioning(spark, sf001):
    from paneljet.plans.doses import province_dose_series
    from paneljet.sources.tables import read_table

    raw = read_table(spark, sf001, "dose_reports")
    a = province_dose_series(raw)
    b = province_dose_series(raw.repartition(13, "report_id"))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_late_report_delay_bands(spark):
    from paneljet.plans.doses import late_report_audit

    # Reports for January 2020 (the period ends at 2020-02-01 00:00); arrival times made up for the test.
    arrivals = [
        "2020-01-31 23:59:59.999999",  # a microsecond early: delay -1
        "2020-02-01 00:00:00",  # 0
        "2020-04-01 00:00:00",  # 60 (leap year)
        "2020-04-02 00:00:00",  # 61
        "2020-05-01 00:00:00",  # 90
        "2020-05-02 12:00:00",  # 91
    ]
    rows = [(i, 1, "p", 2020, "Jan", 1.0, 1.0, ts) for i, ts in enumerate(arrivals)]
    schema = "report_id long, facility_id long, province string, year int, month string, rota1 double, rota2 double, reported_at string"
    df = spark.createDataFrame(rows, schema).withColumn("reported_at", F.col("reported_at").cast("timestamp_ntz"))
    r = late_report_audit(df).first()
    assert (r.n, r.early, r.on_time, r.late, r.very_late, r.max_delay_days) == (6, 1, 2, 2, 1, 91)
    assert r.very_late_pct == 16.67


def test_stratified_test_hand_case(spark):
    # Two strata worked by hand, and one of a single row, which tells nothing.
    rows = [("x", 10, 5, 2, 3), ("x", 20, 10, 1, 4), ("x", 1, 0, 0, 0), ("flat", 5, 0, 3, 0)]
    strata = spark.createDataFrame(rows, "g string, a long, b long, c long, d long")
    got = {r["g"]: r for r in stratified_2x2(strata, ["g"]).collect()}
    assert [got["x"][c] for c in "abcd"] == [31, 15, 3, 7]
    assert math.isclose(got["x"]["odds_ratio"], (30 / 20 + 80 / 35) / (10 / 20 + 10 / 35))
    assert math.isclose(got["x"]["chi2"], 2.5**2 / (360 / 380 + 1260 / 1190))
    assert math.isclose(got["x"]["p_value"], math.erfc(math.sqrt(got["x"]["chi2"] / 2)))
    # Nobody was exposed, so there is nothing to compare.
    assert [got["flat"][c] for c in ("odds_ratio", "chi2", "p_value")] == [None] * 3


def test_past_mean_fills_from_earlier_rows_only(spark):
    rows = [("a", 1, None), ("a", 2, 4.0), ("a", 3, None), ("a", 4, 8.0), ("a", 5, None), ("b", 1, None), ("b", 2, None), ("b", 3, None), ("b", 4, 1.0)]
    df = spark.createDataFrame(rows, "e string, t int, v double")
    got = {(r["e"], r["t"]): r["v"] for r in past_mean_impute(df, ONE, ["v"]).collect()}
    assert got == {("a", 1): None, ("a", 2): 4, ("a", 3): 4, ("a", 4): 8, ("a", 5): 6, ("b", 1): None, ("b", 2): None, ("b", 3): 4, ("b", 4): 1}
