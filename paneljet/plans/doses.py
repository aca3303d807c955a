"""Dose report plans: validation, current submissions, facility and province
series with completion rate, change, drop label and missing flag.

Scale notes. ``dose_reports`` is the fact table (one row per facility-month
report). Every plan here reduces it with an aggregation that combines rows
map-side before the shuffle (``max`` of a struct for "latest submission",
``sum``/``max`` for province totals), so a province that holds a large share
of the rows never lands in one task as raw rows. Province names are made
canonical only after that reduction, on (spelling x month) rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paneljet.functions.arith import ieee_divide, ieee_divide_sql, is_finite
from paneljet.functions.dates import (
    VALID_MONTH_SQL,
    is_valid_month_text,
    month_end_exclusive,
    month_number,
    month_number_sql,
    month_start,
)
from paneljet.functions.names import (
    WHITESPACE_CLASS,
    WHITESPACE_SQL,
    canonical_name_sql,
    normalize_name,
    with_canonical_province,
)
from paneljet.operators.spec import FACILITY_MONTH, PROVINCE_MONTH, PanelSpec
from paneljet.operators.windows import add_lags, completion_rate, drop_label, pct_change

SERIES_COLUMNS = [
    "date",
    "rota1",
    "rota2",
    "rota1_lag2",
    "rota2_lag1",
    "completion_rate",
    "completion_rate_pct_change",
    "vaccine_drop_flag",
    "rota_data_missing",
]

# Distinct values that one task holds in memory while it counts them.
VALUES_PER_TASK = 500_000


def rule_violations(df: DataFrame) -> Column:
    """Array of reasons why a raw dose report row is not usable (empty when valid)."""
    checks = [
        (F.col("year").isNull(), "year_null"),
        (F.col("month").isNull(), "month_null"),
        (F.col("month").isNotNull() & ~is_valid_month_text("month"), "month_invalid"),
        (F.col("facility_id").isNull(), "facility_null"),
        (F.col("province").isNull(), "province_null"),
    ]
    return F.filter(
        F.array(*[F.when(cond, F.lit(reason)) for cond, reason in checks]),
        lambda x: x.isNotNull(),
    )


def valid_reports(
    raw: DataFrame, require_facility: bool = True, require_province: bool = False
) -> DataFrame:
    """Rows with a year and an exact month abbreviation (plus facility/province if
    required), with ``month`` turned into 1..12. The predicates reach the scan."""
    cond = F.col("year").isNotNull() & is_valid_month_text("month")
    if require_facility:
        cond = cond & F.col("facility_id").isNotNull()
    if require_province:
        cond = cond & F.col("province").isNotNull()
    return raw.where(cond).withColumn("month", month_number("month"))


def latest_submissions(
    valid: DataFrame,
    payload: Sequence[str] = ("rota1", "rota2"),
    with_superseded: bool = False,
    keep_unkeyed: bool = False,
) -> DataFrame:
    """One current submission per (facility_id, year, month).

    The kept row has the greatest ``reported_at``, ties to the greatest
    ``report_id``; exact re-deliveries (same report_id) count once. With
    ``keep_unkeyed`` rows without a facility stay, one per report_id.
    ``superseded`` counts the other distinct report_ids of the key.
    """
    order = ["reported_at", "report_id"]
    cols = order + [c for c in payload if c not in order]
    keys: list[Column] = [F.col("facility_id"), F.col("year"), F.col("month")]
    if keep_unkeyed:
        keys.append(F.when(F.col("facility_id").isNull(), F.col("report_id")).alias("__solo"))
    aggs = [F.max(F.struct(*cols)).alias("__latest")]
    if with_superseded:
        aggs.append(F.count_distinct("report_id").alias("__ids"))
    grouped = valid.groupBy(*keys).agg(*aggs)
    out = [F.col("facility_id"), F.col("year"), F.col("month")] + [F.col(f"__latest.{c}").alias(c) for c in cols]
    if with_superseded:
        out.append((F.col("__ids") - 1).cast("int").alias("superseded"))
    return grouped.select(*out)


def dedupe_dose_reports(raw: DataFrame) -> DataFrame:
    """Current submission per facility-month with the count of superseded reports."""
    valid = valid_reports(raw)
    latest = latest_submissions(valid, payload=("rota1", "rota2"), with_superseded=True)
    return latest.select(
        "facility_id", "year", "month", "report_id", "rota1", "rota2", "reported_at", "superseded"
    )


def derive_series(df: DataFrame, spec: PanelSpec) -> DataFrame:
    """Lags, completion rate, its change, the 10% drop label and the missing flag.

    ``df`` holds one row per key with ``rota1``/``rota2`` and, optionally, a
    precomputed ``rota_data_missing``. The zero-fill of the counts comes last,
    after every derived column has read the original values.
    """
    out = add_lags(df, spec, {"rota1": [2], "rota2": [1]})
    out = completion_rate(out, spec)
    out = pct_change(out, spec, "completion_rate", "completion_rate_pct_change")
    out = out.withColumn("vaccine_drop_flag", drop_label("completion_rate_pct_change", 0.10))
    if "rota_data_missing" not in df.columns:
        out = out.withColumn("rota_data_missing", (F.col("rota1").isNull() | F.col("rota2").isNull()).cast("int"))
    return out.withColumns(
        {
            "date": month_start("year", "month"),
            "rota1": F.coalesce(F.col("rota1"), F.lit(0.0)),
            "rota2": F.coalesce(F.col("rota2"), F.lit(0.0)),
        }
    )


def clean_dose_series(raw: DataFrame) -> DataFrame:
    """Per facility series of the current submissions (lags move by reports)."""
    latest = latest_submissions(valid_reports(raw))
    series = derive_series(latest.select("facility_id", "year", "month", "rota1", "rota2"), FACILITY_MONTH)
    return series.select("facility_id", "year", "month", *SERIES_COLUMNS)


def province_month_totals(raw: DataFrame) -> DataFrame:
    """Canonical province-month sums of the current submissions.

    rota1/rota2 are sums of non-null values (null if none); ``rota_data_missing``
    is 1 when any counted row lacked a count; ``reports`` counts the rows.
    """
    valid = valid_reports(raw, require_facility=False, require_province=True)
    latest = latest_submissions(valid, payload=("province", "rota1", "rota2"), keep_unkeyed=True)
    return canonical_province_totals(latest)


def canonical_province_totals(latest: DataFrame) -> DataFrame:
    """Canonical province-month totals of current submissions (province, year,
    month, rota1, rota2 per row): sums by raw spelling first, then names made
    canonical on that small table, then sums by canonical name."""
    per_spelling = latest.groupBy("province", "year", "month").agg(
        F.sum("rota1").alias("rota1"),
        F.sum("rota2").alias("rota2"),
        F.max((F.col("rota1").isNull() | F.col("rota2").isNull()).cast("int")).alias("rota_data_missing"),
        F.count(F.lit(1)).alias("reports"),
    )
    canonical = per_spelling.withColumn("province", normalize_name("province"))
    return canonical.groupBy("province", "year", "month").agg(
        F.sum("rota1").alias("rota1"),
        F.sum("rota2").alias("rota2"),
        F.max("rota_data_missing").alias("rota_data_missing"),
        F.sum("reports").alias("reports"),
    )


def province_dose_series(raw: DataFrame) -> DataFrame:
    """Province series: canonical province-month totals, then the series columns."""
    totals = province_month_totals(raw).drop("reports")
    series = derive_series(totals, PROVINCE_MONTH)
    return series.select("province", "year", "month", *SERIES_COLUMNS)


def quarantine_reason(raw: DataFrame) -> DataFrame:
    """Raw rows with their violated rules joined into one reason string."""
    return raw.withColumn("reason", F.array_join(rule_violations(raw), ";"))


def load_clean_reports(raw: DataFrame) -> DataFrame:
    """Valid rows, one per report_id, typed, with canonical province and period."""
    valid = valid_reports(raw, require_facility=True, require_province=True)
    # Rows that share a report_id are identical copies, so a distinct over the
    # kept columns (a hash aggregate, combined map-side) removes them.
    cols = ["report_id", "facility_id", "province", "year", "month", "rota1", "rota2", "reported_at"]
    distinct = valid.select(*cols).distinct()
    canonical = with_canonical_province(distinct, spellings=raw.select("province"))
    return canonical.select(
        "report_id",
        "facility_id",
        "province",
        "year",
        "month",
        month_start("year", "month").alias("period"),
        "rota1",
        "rota2",
        "reported_at",
    )


def quarantined_reports(raw: DataFrame) -> DataFrame:
    """Rows that fail validation, with the reasons."""
    flagged = quarantine_reason(raw)
    return flagged.where(F.col("reason") != "")


def month_number_parse(raw: DataFrame) -> DataFrame:
    """Every distinct month text (null included) with its month number and row count."""
    return raw.groupBy(F.col("month").alias("month_text")).agg(F.count(F.lit(1)).alias("rows")).select(
        "month_text", month_number("month_text").alias("month_num"), "rows"
    )


def month_start_dates(raw: DataFrame) -> DataFrame:
    """First day of each report's period (null if year or month is unusable)."""
    distinct = raw.select("report_id", "year", "month").distinct()
    return distinct.select("report_id", month_start("year", month_number("month")).alias("date"))


def ieee_completion_ratio(raw: DataFrame) -> DataFrame:
    """rota2 / rota1 per report with IEEE semantics and an infinity flag."""
    distinct = raw.select("report_id", "rota1", "rota2").distinct()
    ratio = ieee_divide("rota2", "rota1")
    return distinct.select(
        "report_id",
        ratio.alias("ratio"),
        F.coalesce((F.abs(ratio) == F.lit(float("inf"))).cast("int"), F.lit(0)).alias("is_infinite"),
    )


def flag_missing_doses(raw: DataFrame) -> DataFrame:
    """Missing first/second dose flag before zero-filling, and the filled counts."""
    distinct = raw.select("report_id", "rota1", "rota2").distinct()
    return distinct.select(
        "report_id",
        (F.col("rota1").isNull() | F.col("rota2").isNull()).cast("int").alias("rota_data_missing"),
        F.coalesce("rota1", F.lit(0.0)).alias("rota1_filled"),
        F.coalesce("rota2", F.lit(0.0)).alias("rota2_filled"),
    )


def strict_key_validation(raw: DataFrame) -> DataFrame:
    """One row per (report, violated rule); a clean table gives no rows."""
    return raw.select("report_id", F.explode(rule_violations(raw)).alias("reason"))


def province_share(raw: DataFrame) -> DataFrame:
    """Rows per raw province value and the share of all rows in percent (half-even)."""
    counts = raw.groupBy("province").agg(F.count(F.lit(1)).alias("rows"))
    total = raw.agg(F.count(F.lit(1)).alias("n"))
    share = F.bround(F.col("rows") * 100.0 / total.select("n").scalar(), 2)
    return counts.select("province", "rows", share.alias("share_pct"))


def facility_series_lags(raw: DataFrame) -> DataFrame:
    """rota1 two reports back and rota2 one report back per facility (no filling)."""
    latest = latest_submissions(valid_reports(raw))
    return add_lags(latest, FACILITY_MONTH, {"rota1": [2], "rota2": [1]}).select(
        "facility_id", "year", "month", "rota1_lag2", "rota2_lag1"
    )


def facility_completion(raw: DataFrame) -> DataFrame:
    """Completion rate and its change per facility-month, and the four drop labels."""
    latest = latest_submissions(valid_reports(raw))
    out = completion_rate(latest, FACILITY_MONTH)
    out = pct_change(out, FACILITY_MONTH, "completion_rate", "pct_change")
    for name, t in (("drop_5", 0.05), ("drop_10", 0.10), ("drop_15", 0.15), ("drop_20", 0.20)):
        out = out.withColumn(name, drop_label("pct_change", t))
    return out


def late_report_audit(raw: DataFrame) -> DataFrame:
    """Arrival delay of reports per period: counts by band, share very late, maximum.

    delay_days is the floor of whole days from midnight after the period's last
    day to ``reported_at`` (negative when early).
    """
    rows = (
        raw.where(F.col("year").isNotNull() & is_valid_month_text("month"))
        .select("report_id", "year", month_number("month").alias("month"), "reported_at")
        .distinct()
    )
    micros = F.timestamp_diff("MICROSECOND", month_end_exclusive("year", "month"), F.col("reported_at"))
    delay = F.floor(micros / F.lit(86_400_000_000)).cast("int")
    d = rows.withColumn("delay_days", delay)
    agg = d.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("delay_days") < 0).alias("early"),
        F.count_if(F.col("delay_days").between(0, 60)).alias("on_time"),
        F.count_if(F.col("delay_days").between(61, 90)).alias("late"),
        F.count_if(F.col("delay_days") > 90).alias("very_late"),
        F.max("delay_days").alias("max_delay_days"),
    )
    return agg.select(
        "year",
        "month",
        "n",
        "early",
        "on_time",
        "late",
        "very_late",
        F.bround(F.col("very_late") * 100.0 / F.col("n"), 2).alias("very_late_pct"),
        F.col("max_delay_days").cast("int"),
    )


def distinct_values(raw: DataFrame, name: str, estimate: int) -> DataFrame:
    """The distinct non-null values of a column that has about ``estimate`` of them.

    A task keeps its values in memory until it has read all its rows. Many values are
    dealt to as many tasks as they need before any are kept, so that no task holds more
    of them in a larger table.
    """
    values = raw.select(name).where(F.col(name).isNotNull())
    tasks = math.ceil(estimate / VALUES_PER_TASK)
    return (values.repartition(tasks, name) if tasks > 1 else values).distinct()


def data_quality_profile(raw: DataFrame) -> DataFrame:
    """Per column: rows, nulls, distinct non-null values, negatives (numeric) and
    blanks (text).

    One aggregation has the row, null, negative and blank counts. Distinct values
    are counted column by column, each in a scan of that column alone: counting them
    together makes every task hold a copy of its rows for each column. An estimate
    of each column's values decides how many tasks share them.
    """
    numeric = {"byte", "short", "int", "bigint", "long", "float", "double", "decimal"}
    blank_pattern = f"^[{WHITESPACE_CLASS}]*$"
    aggs = [F.count(F.lit(1)).alias("__rows")]
    specs = []
    for name, dtype in raw.dtypes:
        c = F.col(name)
        aggs.append(F.count_if(c.isNull()).alias(f"{name}__nulls"))
        is_num = dtype.split("(")[0] in numeric
        is_text = dtype == "string"
        if is_num:
            aggs.append(F.count_if(c < 0).alias(f"{name}__neg"))
        if is_text:
            aggs.append(F.count_if(c.rlike(blank_pattern)).alias(f"{name}__blank"))
        specs.append((name, is_num, is_text))
    estimates = raw.agg(*(F.approx_count_distinct(name) for name, _, _ in specs)).first()
    distinct = {
        name: distinct_values(raw, name, estimate).agg(F.count(name)).scalar() for (name, _, _), estimate in zip(specs, estimates, strict=True)
    }
    wide = raw.agg(*aggs).withColumns({f"{name}__distinct": count for name, count in distinct.items()})
    rows = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.col("__rows").alias("rows"),
            F.col(f"{name}__nulls").cast("bigint").alias("nulls"),
            F.col(f"{name}__distinct").cast("bigint").alias("distinct_values"),
            (F.col(f"{name}__neg") if is_num else F.lit(None)).cast("bigint").alias("negatives"),
            (F.col(f"{name}__blank") if is_text else F.lit(None)).cast("bigint").alias("blank"),
        )
        for name, is_num, is_text in specs
    ]
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


# --- DuckDB SQL of the same rules (raw tables as views), to cross-check the plans ---

_MONTH = month_number_sql("month")

# Current submission per facility-month (latest reported_at, then report_id).
CURRENT_SUBMISSIONS_SQL_CTE = f"""
valid AS (
  SELECT DISTINCT report_id, facility_id, province, year, {_MONTH} AS month, rota1, rota2, reported_at
  FROM dose_reports
  WHERE year IS NOT NULL AND facility_id IS NOT NULL AND month IN {VALID_MONTH_SQL}
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY facility_id, year, month ORDER BY reported_at DESC, report_id DESC) AS rn,
         count(*) OVER (PARTITION BY facility_id, year, month) AS ids
  FROM valid
),
current AS (SELECT * FROM ranked WHERE rn = 1)"""

DEDUPE_DOSE_REPORTS_SQL = f"""
WITH {CURRENT_SUBMISSIONS_SQL_CTE}
SELECT facility_id, year, month, report_id, rota1, rota2, reported_at, CAST(ids - 1 AS INTEGER) AS superseded
FROM current"""


def series_sql_ctes(source: str, entity: str) -> str:
    """Lags, rate, change, label and missing flag over rows of ``source``."""
    w = f"PARTITION BY {entity} ORDER BY year, month"
    return f"""
s1 AS (
  SELECT *, lag(rota1, 2) OVER (w) AS rota1_lag2, lag(rota2, 1) OVER (w) AS rota2_lag1
  FROM {source} WINDOW w AS ({w})
),
s2 AS (SELECT *, {ieee_divide_sql('rota2', 'rota1_lag2')} AS completion_rate FROM s1),
s3 AS (SELECT *, lag(completion_rate, 1) OVER (w) AS prev_rate FROM s2 WINDOW w AS ({w})),
s4 AS (SELECT *, {ieee_divide_sql('completion_rate', 'prev_rate')} - 1.0 AS completion_rate_pct_change FROM s3)"""


def series_select_sql(entity: str, missing: str) -> str:
    return f"""
SELECT {entity}, year, month, make_date(year, month, 1) AS date,
       coalesce(rota1, 0.0) AS rota1, coalesce(rota2, 0.0) AS rota2, rota1_lag2, rota2_lag1,
       completion_rate, completion_rate_pct_change,
       CASE WHEN completion_rate_pct_change <= -0.10 THEN 1 ELSE 0 END AS vaccine_drop_flag,
       {missing} AS rota_data_missing
FROM s4"""


CURRENT_SUBMISSIONS_SQL = f"""
WITH {CURRENT_SUBMISSIONS_SQL_CTE}
SELECT facility_id, year, month, report_id, rota1, rota2, reported_at FROM current"""

CLEAN_DOSE_SERIES_SQL = f"""
WITH {CURRENT_SUBMISSIONS_SQL_CTE},
{series_sql_ctes('current', 'facility_id')}
{series_select_sql('facility_id', 'CASE WHEN rota1 IS NULL OR rota2 IS NULL THEN 1 ELSE 0 END')}"""

_FACILITY_CHANGE_SQL = f"""
WITH {CURRENT_SUBMISSIONS_SQL_CTE},
{series_sql_ctes('current', 'facility_id')}"""

DOSE_LAGS_SQL = _FACILITY_CHANGE_SQL + "\nSELECT facility_id, year, month, rota1_lag2, rota2_lag1 FROM s4"
COMPLETION_RATE_SQL = _FACILITY_CHANGE_SQL + "\nSELECT facility_id, year, month, completion_rate FROM s4"
COMPLETION_PCT_CHANGE_SQL = (
    _FACILITY_CHANGE_SQL + "\nSELECT facility_id, year, month, completion_rate_pct_change AS pct_change FROM s4"
)
DROP_LABELS_MULTI_SQL = _FACILITY_CHANGE_SQL + "\nSELECT facility_id, year, month, " + ", ".join(
    f"CASE WHEN completion_rate_pct_change <= -{t} THEN 1 ELSE 0 END AS drop_{n}"
    for n, t in (("5", "0.05"), ("10", "0.10"), ("15", "0.15"), ("20", "0.20"))
) + " FROM s4"

# Canonical province-month totals of current submissions (rows without a
# facility count once per report_id).
PROVINCE_TOTALS_SQL_CTE = f"""
pvalid AS (
  SELECT DISTINCT report_id, facility_id, province, year, {_MONTH} AS month, rota1, rota2, reported_at
  FROM dose_reports
  WHERE year IS NOT NULL AND province IS NOT NULL AND month IN {VALID_MONTH_SQL}
),
pranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY facility_id, year, month, CASE WHEN facility_id IS NULL THEN report_id END
    ORDER BY reported_at DESC, report_id DESC) AS rn
  FROM pvalid
),
ptotals AS (
  SELECT {canonical_name_sql('province')} AS province, year, month,
         sum(rota1) AS rota1, sum(rota2) AS rota2,
         max(CASE WHEN rota1 IS NULL OR rota2 IS NULL THEN 1 ELSE 0 END) AS missing,
         count(*) AS reports
  FROM pranked WHERE rn = 1
  GROUP BY 1, 2, 3
)"""

PROVINCE_MONTH_TOTALS_SQL = f"""
WITH {PROVINCE_TOTALS_SQL_CTE}
SELECT province, year, month, reports, rota1, rota2 FROM ptotals"""

PROVINCE_DOSE_SERIES_SQL = f"""
WITH {PROVINCE_TOTALS_SQL_CTE},
{series_sql_ctes('ptotals', 'province')}
{series_select_sql('province', 'missing')}"""

LOAD_CLEAN_REPORTS_SQL = f"""
SELECT DISTINCT report_id, facility_id, {canonical_name_sql('province')} AS province, year, {_MONTH} AS month,
       make_date(year, {_MONTH}, 1) AS period, rota1, rota2, reported_at
FROM dose_reports
WHERE year IS NOT NULL AND month IN {VALID_MONTH_SQL} AND province IS NOT NULL AND facility_id IS NOT NULL"""

MONTH_NUMBER_PARSE_SQL = f"""
SELECT month AS month_text, {_MONTH} AS month_num, count(*) AS rows FROM dose_reports GROUP BY month"""

MONTH_START_DATES_SQL = f"""
SELECT report_id, make_date(year, {_MONTH}, 1) AS date
FROM (SELECT DISTINCT report_id, year, month FROM dose_reports)"""

IEEE_COMPLETION_RATIO_SQL = f"""
SELECT report_id, {ieee_divide_sql('rota2', 'rota1')} AS ratio,
       CASE WHEN isinf({ieee_divide_sql('rota2', 'rota1')}) THEN 1 ELSE 0 END AS is_infinite
FROM (SELECT DISTINCT report_id, rota1, rota2 FROM dose_reports)"""

FLAG_MISSING_DOSES_SQL = """
SELECT report_id, CASE WHEN rota1 IS NULL OR rota2 IS NULL THEN 1 ELSE 0 END AS rota_data_missing,
       coalesce(rota1, 0.0) AS rota1_filled, coalesce(rota2, 0.0) AS rota2_filled
FROM (SELECT DISTINCT report_id, rota1, rota2 FROM dose_reports)"""

STRICT_KEY_VALIDATION_SQL = f"""
SELECT report_id, 'year_null' AS reason FROM dose_reports WHERE year IS NULL
UNION ALL SELECT report_id, 'month_null' FROM dose_reports WHERE month IS NULL
UNION ALL SELECT report_id, 'month_invalid' FROM dose_reports WHERE month IS NOT NULL AND month NOT IN {VALID_MONTH_SQL}
UNION ALL SELECT report_id, 'facility_null' FROM dose_reports WHERE facility_id IS NULL
UNION ALL SELECT report_id, 'province_null' FROM dose_reports WHERE province IS NULL"""

PROVINCE_SHARE_SQL = """
SELECT province, count(*) AS rows,
       CAST(round_even(CAST(100.0 * count(*) / (SELECT count(*) FROM dose_reports) AS DECIMAL(18, 12)), 2) AS DOUBLE)
         AS share_pct
FROM dose_reports GROUP BY province"""

LATE_REPORT_AUDIT_SQL = f"""
WITH r AS (
  SELECT DISTINCT report_id, year, {_MONTH} AS month, reported_at FROM dose_reports
  WHERE year IS NOT NULL AND month IN {VALID_MONTH_SQL}
),
d AS (
  SELECT year, month, CAST(floor((epoch_us(reported_at)
         - epoch_us(CAST(make_date(year, month, 1) + INTERVAL 1 MONTH AS TIMESTAMP))) / 86400000000.0) AS INTEGER)
         AS delay_days
  FROM r
)
SELECT year, month, count(*) AS n, count_if(delay_days < 0) AS early,
       count_if(delay_days BETWEEN 0 AND 60) AS on_time, count_if(delay_days BETWEEN 61 AND 90) AS late,
       count_if(delay_days > 90) AS very_late,
       CAST(round_even(CAST(100.0 * count_if(delay_days > 90) / count(*) AS DECIMAL(18, 12)), 2) AS DOUBLE)
         AS very_late_pct,
       max(delay_days) AS max_delay_days
FROM d GROUP BY year, month"""


def _profile_sql() -> str:
    numeric = ["report_id", "facility_id", "year", "rota1", "rota2"]
    text = ["province", "district", "month", "source_file", "notes"]
    parts = []
    for col in ["report_id", "facility_id", "province", "district", "year", "month", "rota1", "rota2",
                "reported_at", "source_file", "notes"]:
        neg = f"count_if({col} < 0)" if col in numeric else "CAST(NULL AS BIGINT)"
        blank = f"count_if(trim({col}, {WHITESPACE_SQL}) = '')" if col in text else "CAST(NULL AS BIGINT)"
        parts.append(
            f"SELECT '{col}' AS column_name, count(*) AS rows, count(*) - count({col}) AS nulls, "
            f"count(DISTINCT {col}) AS distinct_values, {neg} AS negatives, {blank} AS blank FROM dose_reports"
        )
    return "\nUNION ALL ".join(parts)

DATA_QUALITY_PROFILE_SQL = _profile_sql()


def facility_reporting_completeness(current: DataFrame, facilities: DataFrame, first_year: int, last_year: int) -> DataFrame:
    """Per facility and calendar year: months with a current submission, months
    without one, and the longest run of consecutive unreported months.

    ``current`` holds one row per reported facility-month. Every facility gets
    every year of the range, so a silent year shows 0 reported and a run of 12.
    Runs are computed per facility-year from the reported months alone (gaps
    between consecutive reports and at both ends of the year), so no dense
    calendar is materialised.
    """
    years = F.sequence(F.lit(first_year), F.lit(last_year))
    spine = facilities.select("facility_id", "province", F.explode(years).alias("year"))
    reported = current.where(F.col("year").between(first_year, last_year)).select("facility_id", "year", "month")
    within_year = PanelSpec(("facility_id", "year"), ("month",)).window()
    gaps = reported.select(
        "facility_id",
        "year",
        "month",
        (F.col("month") - F.coalesce(F.lag("month", 1).over(within_year), F.lit(0)) - 1).alias("gap_before"),
        F.when(F.lead("month", 1).over(within_year).isNull(), 12 - F.col("month")).otherwise(0).alias("gap_after"),
    )
    per_year = gaps.groupBy("facility_id", "year").agg(
        F.count(F.lit(1)).alias("months_reported"),
        F.greatest(F.max("gap_before"), F.max("gap_after")).alias("longest_gap"),
    )
    out = spine.join(per_year, ["facility_id", "year"], "left")
    reported_n = F.coalesce(F.col("months_reported"), F.lit(0))
    return out.select(
        "facility_id",
        "province",
        F.col("year").cast("int"),
        reported_n.cast("int").alias("months_reported"),
        (F.lit(12) - reported_n).cast("int").alias("months_missing"),
        F.coalesce(F.col("longest_gap"), F.lit(12)).cast("int").alias("longest_gap"),
    )


FACILITY_REPORTING_COMPLETENESS_SQL = f"""
WITH {CURRENT_SUBMISSIONS_SQL_CTE},
rep AS (SELECT DISTINCT facility_id, year, month FROM current WHERE year BETWEEN 2015 AND 2024),
g AS (
  SELECT facility_id, year,
         month - coalesce(lag(month) OVER (PARTITION BY facility_id, year ORDER BY month), 0) - 1 AS gap_before,
         CASE WHEN lead(month) OVER (PARTITION BY facility_id, year ORDER BY month) IS NULL THEN 12 - month ELSE 0 END
           AS gap_after
  FROM rep
),
py AS (SELECT facility_id, year, count(*) AS n, greatest(max(gap_before), max(gap_after)) AS longest FROM g GROUP BY 1, 2),
spine AS (SELECT facility_id, province, CAST(y AS INTEGER) AS year FROM facilities, range(2015, 2025) AS t(y))
SELECT s.facility_id, s.province, s.year, CAST(coalesce(py.n, 0) AS INTEGER) AS months_reported,
       CAST(12 - coalesce(py.n, 0) AS INTEGER) AS months_missing, CAST(coalesce(py.longest, 12) AS INTEGER) AS longest_gap
FROM spine s LEFT JOIN py ON py.facility_id = s.facility_id AND py.year = s.year"""


def province_completion_trend(series: DataFrame, first_year: int) -> DataFrame:
    """Long-run trend of each province's completion rate.

    ``series`` is the province dose series. Over the months with a finite
    rate: the least-squares slope of the rate per year of calendar time, the
    mean rate and their count; plus the months in the series and those with
    missing dose counts. Slopes come from one aggregation of regression sums,
    so no province's series is gathered in one place.
    """
    t = (F.col("year") - F.lit(first_year)) + (F.col("month") - F.lit(1)) / F.lit(12.0)
    rate = F.when(is_finite("completion_rate"), F.col("completion_rate"))
    return series.groupBy("province").agg(
        F.count(F.lit(1)).alias("months"),
        F.count(rate).alias("rated_months"),
        F.avg(rate).alias("mean_rate"),
        F.regr_slope(rate, F.when(rate.isNotNull(), t)).alias("slope_per_year"),
        F.sum("rota_data_missing").cast("bigint").alias("missing_months"),
    )


PROVINCE_COMPLETION_TREND_SQL = f"""
WITH {PROVINCE_TOTALS_SQL_CTE},
{series_sql_ctes('ptotals', 'province')},
series AS ({series_select_sql('province', 'missing')}),
r AS (
  SELECT province, rota_data_missing,
         CASE WHEN isfinite(completion_rate) THEN completion_rate END AS rate,
         (year - 2015) + (month - 1) / 12.0 AS t
  FROM series
)
SELECT province, count(*) AS months, count(rate) AS rated_months, avg(rate) AS mean_rate,
       regr_slope(rate, CASE WHEN rate IS NOT NULL THEN t END) AS slope_per_year,
       CAST(sum(rota_data_missing) AS BIGINT) AS missing_months
FROM r GROUP BY province"""
