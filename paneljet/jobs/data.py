"""Data jobs over the raw tables: loading, cleaning, series, panel and features.

Each job has the signature ``job(spark, data_dir) -> DataFrame`` where
``data_dir`` holds one Parquet table per raw input (``dose_reports``,
``facilities``, ``weather_readings``, ``storm_events``).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paneljet.functions.arith import ieee_divide, is_finite
from paneljet.functions.names import normalize_name
from paneljet.jobs.common import job_dir, materialized, tables, write_parquet
from paneljet.operators import columns as C
from paneljet.operators import joins as J
from paneljet.operators import windows as Wn
from paneljet.operators.aggregates import panel_summary
from paneljet.operators.spec import PROVINCE_MONTH, PanelSpec
from paneljet.plans import arrivals as Ar
from paneljet.plans import doses as D
from paneljet.plans import drop_causes
from paneljet.plans import facilities as Fa
from paneljet.plans import panel as P
from paneljet.plans import weather as W
from paneljet.plans.storms import AREA_COLUMNS, storm_flags
from paneljet.sources.exports import read_exports
from paneljet.sources.tables import DOSE_REPORTS_SCHEMA, read_any

# Headers of the dose workbooks and the columns they stand for.
RAW_DOSE_HEADERS = {
    "Mês": "month",
    "Total Rota 1ª Dose  (0-11 meses)": "rota1",
    "Total Rota 2ª Dose  (0-11 meses)": "rota2",
}


# --- dose reports -----------------------------------------------------------------


def load_dose_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate dose reports, write the clean table and the quarantine (with reasons),
    record read/kept/quarantined counts, and return the clean table."""
    (raw,) = tables(spark, data_dir, "dose_reports")
    return _load_reports(spark, raw, "dose_reports", data_dir)


def load_dose_exports(spark: SparkSession, paths: Sequence[str], headers: Mapping[str, str] = RAW_DOSE_HEADERS) -> DataFrame:
    """Load Parquet exports of dose reports as ``load_dose_reports`` does, whichever headers each one has."""
    raw = read_exports(spark, paths, headers, DOSE_REPORTS_SCHEMA, optional=("district", "notes"))
    return _load_reports(spark, raw, "dose_exports", "|".join(paths))


def _load_reports(spark: SparkSession, raw: DataFrame, name: str, source: str) -> DataFrame:
    clean_path = write_parquet(D.load_clean_reports(raw), job_dir(spark, f"{name}_clean", source))
    quarantine_path = write_parquet(D.quarantined_reports(raw), job_dir(spark, f"{name}_quarantine", source))
    clean = spark.read.parquet(clean_path)
    quarantine = spark.read.parquet(quarantine_path)
    counts = raw.agg(F.count(F.lit(1)).alias("rows_read")).select(
        "rows_read",
        clean.agg(F.count(F.lit(1))).scalar().alias("rows_kept"),
        quarantine.agg(F.count(F.lit(1))).scalar().alias("rows_quarantined"),
    )
    write_parquet(counts, job_dir(spark, f"{name}_load_counts", source))
    return clean


def dedupe_dose_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the current submission per facility-month."""
    (raw,) = tables(spark, data_dir, "dose_reports")
    return materialized(spark, data_dir, "current_submissions", lambda: D.dedupe_dose_reports(raw), ("dose_reports",))


def clean_dose_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-facility series of current submissions: lags, completion rate, change, 10% drop label, missing flag."""
    (raw,) = tables(spark, data_dir, "dose_reports")
    return D.clean_dose_series(raw)


def province_dose_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical province-month sums of current submissions, then the same series columns per province."""
    (raw,) = tables(spark, data_dir, "dose_reports")
    return D.province_dose_series(raw)


def province_drop_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each facility adds to the drops in its province's completion rate."""
    (raw,) = tables(spark, data_dir, "dose_reports")
    return drop_causes.province_drop_breakdown(raw)


def month_number_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct month text with its month number (exact abbreviations only) and row count."""
    (raw,) = tables(spark, data_dir, "dose_reports")
    return D.month_number_parse(raw)


def month_start_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """First day of each report's period (null when year or month text is unusable)."""
    (raw,) = tables(spark, data_dir, "dose_reports")
    return D.month_start_dates(raw)


def ieee_completion_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """rota2 / rota1 per report with IEEE results (signed infinity, null for 0/0) and an infinity flag."""
    (raw,) = tables(spark, data_dir, "dose_reports")
    return D.ieee_completion_ratio(raw)


def flag_missing_doses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing-count flag per report before zero-filling, with the zero-filled counts."""
    (raw,) = tables(spark, data_dir, "dose_reports")
    return D.flag_missing_doses(raw)


def strict_key_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per report and violated key rule, instead of a late cast failure."""
    (raw,) = tables(spark, data_dir, "dose_reports")
    return D.strict_key_validation(raw)


def round_percent_half_even(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of rows per raw province value in percent, rounded half to even."""
    (raw,) = tables(spark, data_dir, "dose_reports")
    return D.province_share(raw)


def dose_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """First doses two reports back and second doses one report back per facility."""
    (raw,) = tables(spark, data_dir, "dose_reports")
    return D.facility_series_lags(raw)


def completion_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Second doses over first doses two reports earlier, per facility-month."""
    (raw,) = tables(spark, data_dir, "dose_reports")
    return D.facility_completion(raw).select("facility_id", "year", "month", "completion_rate")


def completion_pct_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relative change of the completion rate from the previous report, per facility-month."""
    (raw,) = tables(spark, data_dir, "dose_reports")
    return D.facility_completion(raw).select("facility_id", "year", "month", "pct_change")


def drop_labels_multi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop labels at 5, 10, 15 and 20 percent per facility-month."""
    (raw,) = tables(spark, data_dir, "dose_reports")
    return D.facility_completion(raw).select("facility_id", "year", "month", "drop_5", "drop_10", "drop_15", "drop_20")


def late_report_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrival delay of reports per period: counts by delay band, share very late, maximum delay."""
    (raw,) = tables(spark, data_dir, "dose_reports")
    return D.late_report_audit(raw)


def data_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per column of the dose reports: rows, nulls, distinct values, negatives and blanks."""
    (raw,) = tables(spark, data_dir, "dose_reports")
    return D.data_quality_profile(raw)


def approx_facility_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct facilities per canonical province and year.

    Sketches are built per raw spelling and year (map-side, mergeable), the
    spellings are made canonical on that reduced table, and the sketches of
    one canonical province are unioned.
    """
    (raw,) = tables(spark, data_dir, "dose_reports")
    rows = raw.where(F.col("province").isNotNull() & F.col("year").isNotNull() & F.col("facility_id").isNotNull())
    per_spelling = rows.groupBy("province", "year").agg(F.hll_sketch_agg("facility_id", 14).alias("sketch"))
    canonical = per_spelling.withColumn("province", normalize_name("province"))
    merged = canonical.groupBy("province", "year").agg(F.hll_union_agg("sketch").alias("sketch"))
    return merged.select("province", "year", F.hll_sketch_estimate("sketch").cast("bigint").alias("facilities"))


def approx_completion_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles and 90th percentile of facility completion rates per
    facility province and year (Greenwald-Khanna sketches, rank error 1/10000)."""
    raw, facilities = tables(spark, data_dir, "dose_reports", "facilities")
    series = D.clean_dose_series(raw).where(is_finite("completion_rate"))
    joined = series.join(facilities.select("facility_id", "province"), "facility_id")
    q = F.percentile_approx("completion_rate", [0.25, 0.5, 0.75, 0.9], 10000)
    out = joined.groupBy("province", "year").agg(q.alias("q"))
    return out.select("province", "year", *[F.col("q")[i].alias(n) for i, n in enumerate(["q25", "q50", "q75", "q90"])])


def facility_monthly_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every facility x every month 2015-2024 with its current submission and true
    monthly lags (the spine is dense, so one row back is one month back)."""
    raw, facilities = tables(spark, data_dir, "dose_reports", "facilities")
    current = D.dedupe_dose_reports(raw).select("facility_id", "year", "month", "rota1", "rota2", F.lit(1).alias("reported"))
    spine = J.calendar_spine(facilities.select("facility_id", "province"), P.FIRST_YEAR, P.LAST_YEAR, entity="facility_id")
    spine = spine.drop("month_start")
    panel = spine.join(current, ["facility_id", "year", "month"], "left")
    w = PanelSpec(("facility_id",), ("year", "month")).window()
    lag2 = F.lag("rota1", 2).over(w)
    return panel.select(
        "facility_id",
        "province",
        "year",
        "month",
        F.coalesce("reported", F.lit(0)).alias("reported"),
        "rota1",
        "rota2",
        lag2.alias("rota1_lag2"),
        F.lag("rota2", 1).over(w).alias("rota2_lag1"),
        ieee_divide(F.col("rota2"), lag2).alias("completion_rate"),
    )


def dose_reporting_triangle(spark: SparkSession, data_dir: str) -> DataFrame:
    """How complete each month's reports and doses were 0 to 12 months after it ended."""
    (raw,) = tables(spark, data_dir, "dose_reports")
    return Ar.dose_reporting_triangle(raw)


# --- weather and storms -------------------------------------------------------------


def load_weather_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the typed weekly table and the quarantine of invalid weeks; return the table."""
    (raw,) = tables(spark, data_dir, "weather_readings")
    weekly_path = write_parquet(W.load_weekly(raw), job_dir(spark, "weather_weekly", data_dir))
    write_parquet(W.quarantined_weeks(raw), job_dir(spark, "weather_quarantine", data_dir))
    return spark.read.parquet(weekly_path)


def clean_weather_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Province-month weather rollup: rainfall total, mean temperature midpoint, mean humidity, missing flag."""
    (raw,) = tables(spark, data_dir, "weather_readings")
    return W.clean_weather_monthly(raw)


def week_monday_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monday of each reading's %W week and its calendar year and month."""
    (raw,) = tables(spark, data_dir, "weather_readings")
    return W.week_monday_dates(raw)


def weekly_temperature_midpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Temperature midpoint of each weekly reading."""
    (raw,) = tables(spark, data_dir, "weather_readings")
    return W.weekly_temperature_midpoint(raw)


def load_storm_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """One exposure flag per canonical province-month of the storm list."""
    return storm_flags(read_any(spark, data_dir, "storm_events"))


# --- names, entities, calendar ---------------------------------------------------------


def _three(spark: SparkSession, data_dir: str):
    """Dose reports, weather readings and the storm list (area column resolved)."""
    doses, weather = tables(spark, data_dir, "dose_reports", "weather_readings")
    storms = C.resolve_column(read_any(spark, data_dir, "storm_events"), AREA_COLUMNS, "affected_area")
    return doses, weather, storms


def normalize_province_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw province spelling of the three tables with its canonical name."""
    return P.name_map(*_three(spark, data_dir))


def entity_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical provinces of all three tables, with the sources each appears in."""
    return P.entity_sources(*_three(spark, data_dir))


def calendar_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every canonical province crossed with every month of the calendar range."""
    entities = P.entity_sources(*_three(spark, data_dir)).select("province")
    return J.calendar_spine(entities, P.FIRST_YEAR, P.LAST_YEAR)


def attach_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Province dose series rows marked with the storm flag of their month."""
    doses, _, storms = _three(spark, data_dir)
    series = D.province_dose_series(doses).select("province", "year", "month")
    return J.attach_exposure(series, storm_flags(storms), ["province", "year", "month"])


# --- panel and features -----------------------------------------------------------------


def panel_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The built panel, written once per process for the jobs that read it."""
    return materialized(spark, data_dir, "panel", lambda: P.build_panel(*_three(spark, data_dir)))


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table, written once per process for every later job."""
    return materialized(spark, data_dir, "features", lambda: P.build_features(panel_table(spark, data_dir)))


def build_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dense province x month panel (written once per process)."""
    return panel_table(spark, data_dir)


def build_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table (written once per process)."""
    return feature_table(spark, data_dir)


def panel_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Provinces present, row count and storm months (concurrent and lag 1) of the panel."""
    return panel_summary(
        panel_table(spark, data_dir), "province", {"cyclone_months": "cyclone_exposure", "cyclone_months_lag1": "cyclone_lag1"}
    )


def province_drop_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Province-months with a 10% completion drop while a storm hit that or the previous month."""
    panel = panel_table(spark, data_dir)
    hit = (F.col("vaccine_drop_flag") == 1) & ((F.col("cyclone_exposure") == 1) | (F.col("cyclone_lag1") == 1))
    return panel.where(hit).select("province", "year", "month", "completion_rate_pct_change", "cyclone_exposure", "cyclone_lag1")


def weather_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per province: months, months missing weather, and which step filled rainfall gaps."""
    return P.weather_gap_report(panel_table(spark, data_dir))


def neighbor_impute_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly weather with gaps filled from adjacent months (one pass over original values)."""
    panel = panel_table(spark, data_dir).select("province", "year", "month", *P.WEATHER_COLUMNS)
    return Wn.neighbor_impute(panel, PROVINCE_MONTH, P.WEATHER_COLUMNS)


def group_mean_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weather after neighbour filling, remaining gaps filled with the province mean."""
    panel = panel_table(spark, data_dir).select("province", "year", "month", *P.WEATHER_COLUMNS)
    filled = Wn.neighbor_impute(panel, PROVINCE_MONTH, P.WEATHER_COLUMNS)
    return Wn.group_mean_impute(filled, PROVINCE_MONTH, P.WEATHER_COLUMNS)


def global_mean_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weather after province means, remaining gaps filled with the table mean."""
    panel = panel_table(spark, data_dir).select("province", "year", "month", *P.WEATHER_COLUMNS)
    return P.impute_weather(panel)


def _storm_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    doses, weather, storms = _three(spark, data_dir)
    entities = P.entity_sources(doses, weather, storms).select("province")
    return P.storm_windows(P.calendar_with_storms(storms, entities))


def event_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Storm flag one to four months earlier on the dense calendar."""
    return _storm_panel(spark, data_dir).select("province", "year", "month", "cyclone_exposure", *P.STORM_LAG_COLUMNS)


def event_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Storm flag of the following month on the dense calendar."""
    return _storm_panel(spark, data_dir).select("province", "year", "month", "cyclone_lead1")


def exposure_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current-or-previous and previous-current-or-next storm windows on the dense calendar."""
    return _storm_panel(spark, data_dir).select("province", "year", "month", "cyclone_conc_or_lag1", "cyclone_pm1")


def drop_contemporaneous(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column names left after same-month weather is dropped, with their positions."""
    before = P.imputed_with_lags(panel_table(spark, data_dir))
    names = C.drop_contemporaneous(before, list(P.WEATHER_COLUMNS)).columns
    rows = F.array(*[F.struct(F.lit(i + 1).alias("position"), F.lit(n).alias("column_name")) for i, n in enumerate(names)])
    # One row per remaining column; the names come from the imputed plan's schema.
    return spark.range(1).select(F.explode(rows).alias("c")).select("c.*")


def ensure_feature_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The storm flags the evaluation needs, added as 0 when absent and null-filled."""
    feats = feature_table(spark, data_dir)
    flags = {"cyclone_exposure": 0, "cyclone_lag1": 0, "cyclone_lag2": 0}
    return C.ensure_columns(feats, flags).select(
        "province", "year", "month", *[F.col(c).cast("int").alias(c) for c in flags]
    )


def missing_flag_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """The missing-data flag of the association test, with its fallbacks."""
    return C.missing_flag(feature_table(spark, data_dir)).select("province", "year", "month", "vaccine_missing_flag")


def drop_unlabelled_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows that carry the 10% drop label, with the storm flags null-filled."""
    feats = feature_table(spark, data_dir).where(F.col("vaccine_drop_flag").isNotNull())
    return feats.select(
        "province",
        "year",
        "month",
        F.col("vaccine_drop_flag").cast("int").alias("vaccine_drop_flag"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("int").alias(c) for c in ("cyclone_exposure", "cyclone_lag1", "cyclone_lag2")],
    )


def export_features_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feature table as sorted CSV with a header, then read it back."""
    from paneljet.sources.csv import read_features_csv, write_csv_table

    feats = feature_table(spark, data_dir)
    path = job_dir(spark, "features_csv", data_dir)
    # The folder belongs to this run; a repeated export replaces it, never appends.
    write_csv_table(feats, path, sort_by=["province", "year", "month"], mode="overwrite")
    back = read_features_csv(spark, path, feats.schema)
    return back.select(
        "province", "year", "month", "vaccine_drop_flag", "completion_rate", "weather_data_missing", "cyclone_exposure", "tp_lag1"
    )



def facility_reporting_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months reported, months missing and the longest unreported run per facility-year."""
    raw, facilities = tables(spark, data_dir, "dose_reports", "facilities")
    current = D.dedupe_dose_reports(raw)
    return D.facility_reporting_completeness(current, facilities, P.FIRST_YEAR, P.LAST_YEAR)


def district_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly coverage of the target population per district, with the dropout between doses."""
    raw, facilities, targets = tables(spark, data_dir, "dose_reports", "facilities", "facility_targets")
    return Fa.district_coverage(D.dedupe_dose_reports(raw), facilities, targets)


def implausible_dose_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dose counts that are negative or far from the facility's usual level."""
    (raw,) = tables(spark, data_dir, "dose_reports")
    return Fa.implausible_dose_counts(D.dedupe_dose_reports(raw))


def province_completion_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per province: least-squares slope of the completion rate per year, mean rate,
    months rated and months with missing dose counts."""
    (raw,) = tables(spark, data_dir, "dose_reports")
    return D.province_completion_trend(D.province_dose_series(raw), P.FIRST_YEAR)
