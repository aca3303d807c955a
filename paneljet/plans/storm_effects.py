"""What happens to reporting and dose completion around storms.

All studies start from the facility-by-month panel and reduce it to province-months
first, so the joins with storms see entities x months rows only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paneljet.functions.arith import erfc_sql, round_half_even
from paneljet.functions.names import canonical_name_sql, normalize_name
from paneljet.operators.aggregates import exposure_rates, stratified_2x2
from paneljet.plans.doses import CURRENT_SUBMISSIONS_SQL_CTE, series_sql_ctes
from paneljet.plans.panel import FIRST_YEAR, LAST_YEAR, calendar_with_storms, storm_windows
from paneljet.plans.storms import STORM_FLAGS_SQL_CTE

STORM_WINDOWS = {"concurrent": "cyclone_exposure", "lag1": "cyclone_lag1", "pm1": "cyclone_pm1"}
MONTHS = (LAST_YEAR - FIRST_YEAR + 1) * 12
STUDY_MONTHS = 6


def month_index():
    """Months since the start of the calendar, from 0."""
    return (F.col("year") - FIRST_YEAR) * 12 + F.col("month") - 1


def province_months(panel: DataFrame) -> DataFrame:
    """The facility-by-month panel summed to canonical provinces and months.

    ``expected`` counts the facilities that have reported before or in the month and
    ``missing`` those of them without a report. ``second_doses`` and ``first_doses`` (two
    months earlier) are sums over facilities that have both.
    """
    started = F.min(F.when(F.col("reported") == 1, month_index())).over(Window.partitionBy("facility_id"))
    paired = F.col("rota2").isNotNull() & F.col("rota1_lag2").isNotNull()
    by_spelling = (
        panel.withColumn("expected", month_index() >= started)
        .groupBy("province", "year", "month")
        .agg(
            F.count("*").alias("facilities"),
            F.sum("reported").alias("reported"),
            F.count_if("expected").alias("expected"),
            F.count_if(F.col("expected") & (F.col("reported") == 0)).alias("missing"),
            F.sum(F.when(paired, F.col("rota2"))).alias("second_doses"),
            F.sum(F.when(paired, F.col("rota1_lag2"))).alias("first_doses"),
        )
    )
    keys = ["province", "year", "month"]
    sums = [F.sum(c).alias(c) for c in by_spelling.columns if c not in keys]
    return by_spelling.withColumn("province", normalize_name("province")).groupBy(*keys).agg(*sums)


def with_storm_windows(months: DataFrame, storms_raw: DataFrame) -> DataFrame:
    """Province-months with the three exposure windows; 0 where the province has no storms."""
    keys = ["province", "year", "month"]
    windows = storm_windows(calendar_with_storms(storms_raw, months.select("province").distinct()))
    return months.join(windows.select(*keys, *STORM_WINDOWS.values()), keys)


def unreported_months_vs_storms(panel: DataFrame, storms_raw: DataFrame) -> DataFrame:
    """Do facilities stop reporting when storms hit? One row per exposure window.

    The test compares months within province and calendar month only, so provinces that
    report badly and seasons with many storms don't look like an effect.
    """
    months = with_storm_windows(province_months(panel), storms_raw).where("expected > 0")
    flags = F.explode(F.array(*(F.struct(F.lit(name).alias("window"), F.col(c).alias("exposed")) for name, c in STORM_WINDOWS.items())))
    rows = months.select("province", "month", (F.col("expected") - F.col("missing")).alias("present"), "missing", flags.alias("w"))
    cells = {"a": ("present", 0), "b": ("present", 1), "c": ("missing", 0), "d": ("missing", 1)}
    strata = rows.select("*", "w.*").groupBy("window", "province", "month").agg(
        *(F.sum(F.when(F.col("exposed") == exposed, F.col(count)).otherwise(0)).alias(cell) for cell, (count, exposed) in cells.items())
    )
    return exposure_rates(stratified_2x2(strata, ["window"])).select(
        "window", "n_exposed", "n_unexposed", "missing_rate_exposed_pct", "missing_rate_unexposed_pct",
        "odds_ratio", round_half_even("chi2", 3).alias("chi2"), round_half_even("p_value", 4).alias("p_value"),
    )


def storm_event_study(panel: DataFrame, flags: DataFrame, span: int = STUDY_MONTHS) -> DataFrame:
    """Reporting and completion from ``span`` months before to ``span`` after each storm.

    ``flags`` has one row per province and month hit. The province is compared with those that
    no storm hit in all these months. Rows without a province hold the mean over all storms.
    """
    months = province_months(panel).withColumn("at", month_index()).drop("year", "month")
    events = flags.select("province", "year", "month", month_index().alias("hit_at"))
    offsets = F.explode(F.sequence(F.lit(-span), F.lit(span)))
    picked = events.select("*", offsets.alias("months_after")).withColumn("at", F.col("hit_at") + F.col("months_after")).where(F.col("at").between(0, MONTHS - 1))
    near = events.select(F.col("province").alias("other"), "hit_at", offsets.alias("apart"))
    near = near.select("other", (F.col("hit_at") + F.col("apart")).alias("hit_at")).distinct()
    hit = F.col("other") == F.col("province")
    spared = F.col("touched").isNull()
    joined = (
        picked.join(months.withColumnRenamed("province", "other"), "at", "left")
        .join(near.withColumn("touched", F.lit(True)), ["other", "hit_at"], "left")
    )

    def total(group, column: str):
        return F.sum(F.when(group, F.col(column)))

    def rate(group, part: str, whole: str):
        return F.when(total(group, whole) != 0, total(group, part) / total(group, whole))

    keys = ["province", "year", "month", "months_after"]
    by_event = joined.groupBy(*keys).agg(
        (100 * rate(hit, "reported", "facilities")).alias("hit_reporting_pct"),
        (100 * rate(spared, "reported", "facilities")).alias("spared_reporting_pct"),
        rate(hit, "second_doses", "first_doses").alias("hit_completion"),
        rate(spared, "second_doses", "first_doses").alias("spared_completion"),
    )
    by_event = by_event.withColumn("completion_gap", F.col("hit_completion") - F.col("spared_completion"))
    measures = [c for c in by_event.columns if c not in keys]
    sets = [[F.col(k) for k in keys], [F.col("months_after")]]
    return by_event.groupingSets(sets, *keys).agg(*(F.avg(c).alias(c) for c in measures))


def storm_timing_test(panel: DataFrame, series: DataFrame, storms_raw: DataFrame) -> DataFrame:
    """Do completion drops and missing reports gather around storms? One row per outcome and window.

    ``series`` has the drop label of each facility's reports. A month counts by how far it is
    from the mean of its province and calendar month. The storms of all provinces are moved
    together through the whole calendar, which keeps whatever ties months and provinces to
    each other; ``p_value`` is the share of these shifts with at least the effect observed.
    """
    keys = ["province", "year", "month"]
    places = panel.select("facility_id", "province").distinct()
    labels = series.where(F.col("year").between(FIRST_YEAR, LAST_YEAR)).join(places, "facility_id")
    drops = labels.groupBy(*keys).agg(F.sum("vaccine_drop_flag").alias("cases"), F.count("*").alias("of"))
    drops = drops.withColumn("province", normalize_name("province")).groupBy(*keys).agg(F.sum("cases").alias("cases"), F.sum("of").alias("of"))
    months = province_months(panel)
    unreported = months.where("expected > 0").select(*keys, F.col("missing").alias("cases"), F.col("expected").alias("of"))
    shares = drops.withColumn("outcome", F.lit("drop")).unionByName(unreported.withColumn("outcome", F.lit("unreported")))
    season = Window.partitionBy("outcome", "province", "month")
    excess = shares.withColumn("share", F.col("cases") / F.col("of")).select(
        "outcome", "province", month_index().alias("at"), (F.col("share") - F.avg("share").over(season)).alias("excess")
    )
    flags = storm_windows(calendar_with_storms(storms_raw, months.select("province").distinct()))
    names = F.array(*(F.when(F.col(c) == 1, F.lit(name)) for name, c in STORM_WINDOWS.items()))
    shifted = (
        flags.select("province", month_index().alias("hit_at"), F.explode(names).alias("window"))
        .where("window IS NOT NULL")
        .select("province", "window", "hit_at", F.explode(F.sequence(F.lit(0), F.lit(MONTHS - 1))).alias("shift"))
        .withColumn("at", (F.col("hit_at") + F.col("shift")) % MONTHS)
    )
    effects = excess.join(shifted, ["province", "at"]).groupBy("outcome", "window", "shift").agg(
        F.avg("excess").alias("effect"), F.count("*").alias("n")
    )
    observed = F.max(F.when(F.col("shift") == 0, F.col("effect"))).over(Window.partitionBy("outcome", "window"))
    tested = effects.withColumn("observed", observed).groupBy("outcome", "window").agg(
        F.coalesce(F.max(F.when(F.col("shift") == 0, F.col("n"))), F.lit(0)).alias("n_exposed"),
        F.max("observed").alias("effect"),
        F.when(F.max("observed").isNotNull(), F.count_if(F.col("effect") >= F.col("observed") - 1e-9) / MONTHS).alias("p_value"),
    )
    wanted = storms_raw.sparkSession.range(1).select(F.explode(F.array(F.lit("drop"), F.lit("unreported"))).alias("outcome"))
    wanted = wanted.select("outcome", F.explode(F.array(*map(F.lit, STORM_WINDOWS))).alias("window"))
    return wanted.join(tested, ["outcome", "window"], "left").select(
        "outcome", "window", F.coalesce("n_exposed", F.lit(0)).alias("n_exposed"), "effect", "p_value"
    )


FACILITY_PANEL_SQL_CTE = f"""
{CURRENT_SUBMISSIONS_SQL_CTE},
{STORM_FLAGS_SQL_CTE},
calendar AS (
  SELECT i AS slot, CAST({FIRST_YEAR} + i // 12 AS INTEGER) AS year, CAST(i % 12 + 1 AS INTEGER) AS month FROM range(0, {MONTHS}) r(i)
),
panel AS (
  SELECT f.facility_id, {canonical_name_sql('f.province')} AS province, slot, year, month, rota1, rota2,
         CASE WHEN c.report_id IS NULL THEN 0 ELSE 1 END AS reported,
         lag(rota1, 2) OVER (PARTITION BY f.facility_id ORDER BY slot) AS rota1_lag2,
         min(CASE WHEN c.report_id IS NOT NULL THEN slot END) OVER (PARTITION BY f.facility_id) AS started
  FROM facilities f CROSS JOIN calendar LEFT JOIN current c USING (facility_id, year, month)
),
hits AS (SELECT province, year, month, (year - {FIRST_YEAR}) * 12 + month - 1 AS slot FROM storms),
windows AS (
  SELECT province, slot, w.window AS window,
         CASE WHEN EXISTS (SELECT 1 FROM hits h WHERE h.province = p.province AND h.slot BETWEEN 0 AND {MONTHS - 1}
                           AND h.slot BETWEEN p.slot - w.before AND p.slot + w.after) THEN 1 ELSE 0 END AS exposed
  FROM (SELECT DISTINCT province, slot FROM panel) p,
       (VALUES ('concurrent', 0, 0), ('lag1', 1, -1), ('pm1', 1, 1)) w("window", before, after)
)"""

UNREPORTED_MONTHS_VS_STORMS_SQL = f"""
WITH {FACILITY_PANEL_SQL_CTE},
strata AS (
  SELECT w.window, p.province, p.month, count(*) AS n,
         count(*) FILTER (reported = 1 AND exposed = 0) AS a, count(*) FILTER (reported = 1 AND exposed = 1) AS b,
         count(*) FILTER (reported = 0 AND exposed = 0) AS c, count(*) FILTER (reported = 0 AND exposed = 1) AS d
  FROM panel p JOIN windows w USING (province, slot) WHERE slot >= started GROUP BY ALL
),
expected AS (SELECT *, CAST(c + d AS DOUBLE) * (b + d) / n AS e FROM strata),
merged AS (
  SELECT "window", sum(a) AS a, sum(b) AS b, sum(c) AS c, sum(d) AS d,
         sum(CAST(a AS DOUBLE) * d / n) FILTER (n > 1) AS ad, sum(CAST(b AS DOUBLE) * c / n) FILTER (n > 1) AS bc,
         greatest(abs(sum(d - e) FILTER (n > 1)) - 0.5, 0) AS apart,
         sum(e * (a + b) * (a + c) / (CAST(n AS DOUBLE) * (n - 1))) FILTER (n > 1) AS v
  FROM expected GROUP BY "window"
),
tested AS (SELECT *, apart * apart / nullif(v, 0) AS chi2 FROM merged)
SELECT "window", CAST(b + d AS BIGINT) AS n_exposed, CAST(a + c AS BIGINT) AS n_unexposed,
       round_even(CAST(100.0 * d / nullif(b + d, 0) AS DECIMAL(38, 17)), 2)::DOUBLE AS missing_rate_exposed_pct,
       round_even(CAST(100.0 * c / nullif(a + c, 0) AS DECIMAL(38, 17)), 2)::DOUBLE AS missing_rate_unexposed_pct,
       ad / nullif(bc, 0) AS odds_ratio, round_even(CAST(chi2 AS DECIMAL(38, 17)), 3)::DOUBLE AS chi2,
       round_even(CAST({erfc_sql('sqrt(chi2 / 2)')} AS DECIMAL(38, 17)), 4)::DOUBLE AS p_value
FROM tested"""

STORM_EVENT_STUDY_SQL = f"""
WITH {FACILITY_PANEL_SQL_CTE},
picked AS (
  SELECT h.*, CAST(o AS INTEGER) AS months_after, h.slot + o AS pick FROM hits h, range(-{STUDY_MONTHS}, {STUDY_MONTHS + 1}) r(o)
  WHERE h.slot + o BETWEEN 0 AND {MONTHS - 1}
),
grouped AS (
  SELECT k.province, k.year, k.month, k.months_after, p.reported, p.rota2, p.rota1_lag2, p.province = k.province AS hit,
         NOT EXISTS (SELECT 1 FROM hits h WHERE h.province = p.province AND abs(h.slot - k.slot) <= {STUDY_MONTHS}) AS spared
  FROM picked k LEFT JOIN panel p ON p.slot = k.pick
),
studied AS (
  SELECT province, year, month, months_after,
         100 * avg(reported) FILTER (hit) AS hit_reporting_pct, 100 * avg(reported) FILTER (spared) AS spared_reporting_pct,
         sum(rota2) FILTER (hit AND rota1_lag2 IS NOT NULL)
           / nullif(sum(rota1_lag2) FILTER (hit AND rota2 IS NOT NULL), 0) AS hit_completion,
         sum(rota2) FILTER (spared AND rota1_lag2 IS NOT NULL)
           / nullif(sum(rota1_lag2) FILTER (spared AND rota2 IS NOT NULL), 0) AS spared_completion
  FROM grouped GROUP BY ALL
),
gaps AS (SELECT *, hit_completion - spared_completion AS completion_gap FROM studied)
SELECT * FROM gaps
UNION ALL
SELECT NULL, NULL, NULL, months_after, avg(hit_reporting_pct), avg(spared_reporting_pct), avg(hit_completion),
       avg(spared_completion), avg(completion_gap)
FROM gaps GROUP BY months_after"""

STORM_TIMING_TEST_SQL = f"""
WITH {FACILITY_PANEL_SQL_CTE},
{series_sql_ctes('current', 'facility_id')},
shares AS (
  SELECT 'drop' AS outcome, {canonical_name_sql('f.province')} AS province, (year - {FIRST_YEAR}) * 12 + month - 1 AS slot, month,
         avg(CASE WHEN completion_rate_pct_change <= -0.10 THEN 1.0 ELSE 0.0 END) AS share
  FROM s4 JOIN facilities f USING (facility_id) WHERE year BETWEEN {FIRST_YEAR} AND {LAST_YEAR} GROUP BY ALL
  UNION ALL
  SELECT 'unreported', province, slot, month, avg(1.0 - reported) FROM panel WHERE slot >= started GROUP BY ALL
),
excesses AS (SELECT *, share - avg(share) OVER (PARTITION BY outcome, province, month) AS excess FROM shares),
shifts AS (
  SELECT outcome, "window", shift, avg(excess) AS effect, count(*) AS n
  FROM windows w, range(0, {MONTHS}) s(shift), excesses e
  WHERE exposed = 1 AND e.province = w.province AND e.slot = (w.slot + shift) % {MONTHS} GROUP BY ALL
),
wanted AS (SELECT * FROM (VALUES ('drop'), ('unreported')) o(outcome), (VALUES ('concurrent'), ('lag1'), ('pm1')) w("window"))
SELECT outcome, "window", coalesce(n, 0) AS n_exposed, effect,
       (SELECT count(*) FROM shifts s WHERE s.outcome = w.outcome AND s.window = w.window AND s.effect >= o.effect - 1e-9)
         / CASE WHEN effect IS NOT NULL THEN {MONTHS}.0 END AS p_value
FROM wanted w LEFT JOIN (SELECT * FROM shifts WHERE shift = 0) o USING (outcome, "window")"""
