"""How complete a month's doses were at each point after it ended."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paneljet.functions.dates import VALID_MONTH_SQL, month_number_sql
from paneljet.plans.doses import valid_reports

LAST_DELAY = 12


def months_until_known(last: int = LAST_DELAY):
    """Whole months from a report's period to its arrival, 0 if it came early; ``last + 1`` stands for any later one."""
    arrived = F.year("reported_at") * 12 + F.month("reported_at")
    return F.least(F.greatest(arrived - F.col("year") * 12 - F.col("month"), F.lit(0)), F.lit(last + 1))


def latest_known_spans(raw: DataFrame, last: int = LAST_DELAY) -> DataFrame:
    """Submissions with the delays at which each is its facility-month's latest known one.

    That is so from ``known`` to before ``replaced``; delay ``last + 1`` stands for
    everything that ever arrived. Submissions are first reduced to the latest of each
    delay, map-side, so a facility-month has a few rows at most however often it was
    delivered again.
    """
    rows = valid_reports(raw).withColumn("known", months_until_known(last))
    latest = rows.groupBy("facility_id", "year", "month", "known").agg(
        F.max(F.struct("reported_at", "report_id", "rota1", "rota2")).alias("latest")
    )
    later = Window.partitionBy("facility_id", "year", "month").orderBy("known")
    return latest.select(
        "facility_id", "year", "month", "known", F.lead("known", 1, last + 2).over(later).alias("replaced"),
        "latest.rota1", "latest.rota2",
    )


def dose_reporting_triangle(raw: DataFrame, last: int = LAST_DELAY) -> DataFrame:
    """Reports and doses of each month as they were known 0 to ``last`` months after it ended.

    A month has at most ``(last + 2)**2 / 2`` different spans. They are summed first, so the
    delays are counted from those sums and not from the submissions.
    """
    spans = latest_known_spans(raw, last).groupBy("year", "month", "known", "replaced").agg(
        F.count("*").alias("reports"), F.sum("rota1").alias("rota1"), F.sum("rota2").alias("rota2")
    )
    measures = ("reports", "rota1", "rota2")
    holds = (F.col("known") <= F.col("delay")) & (F.col("delay") < F.col("replaced"))
    by_delay = (
        spans.withColumn("delay", F.explode(F.sequence(F.lit(0), F.lit(last + 1))))
        .groupBy("year", "month", "delay")
        .agg(*(F.coalesce(F.sum(F.when(holds, F.col(m))), F.lit(0).cast("bigint" if m == "reports" else "double")).alias(m) for m in measures))
    )
    month = Window.partitionBy("year", "month")
    final = [F.max(F.when(F.col("delay") == last + 1, F.col(m))).over(month).alias(f"final_{m}") for m in ("reports", "rota1")]
    percent = [
        F.when(F.col(f"final_{m}") != 0, 100 * F.col(m) / F.col(f"final_{m}")).alias(f"{m}_pct") for m in ("reports", "rota1")
    ]
    return by_delay.select("*", *final).where(F.col("delay") <= last).select("*", *percent)


DOSE_REPORTING_TRIANGLE_SQL = f"""
WITH submissions AS (
  SELECT DISTINCT report_id, facility_id, year, {month_number_sql('month')} AS month, rota1, rota2, reported_at
  FROM dose_reports WHERE facility_id IS NOT NULL AND year IS NOT NULL AND month IN {VALID_MONTH_SQL}
),
known AS (
  SELECT s.*, delay, row_number() OVER (
    PARTITION BY delay, facility_id, year, month ORDER BY reported_at DESC, report_id DESC) AS place
  FROM submissions s, range(0, 14) delays(delay)
  WHERE delay = 13 OR reported_at < make_date(year, month, 1) + to_months(CAST(delay + 1 AS INTEGER))
),
counted AS (
  SELECT year, month, delay, count(*) AS reports, coalesce(sum(rota1), 0) AS rota1, coalesce(sum(rota2), 0) AS rota2
  FROM known WHERE place = 1 GROUP BY ALL
)
SELECT f.year, f.month, CAST(d.delay AS INTEGER) AS delay, coalesce(c.reports, 0) AS reports, coalesce(c.rota1, 0.0) AS rota1,
       coalesce(c.rota2, 0.0) AS rota2, f.reports AS final_reports, f.rota1 AS final_rota1,
       100 * coalesce(c.reports, 0) / f.reports AS reports_pct, 100 * coalesce(c.rota1, 0) / nullif(f.rota1, 0) AS rota1_pct
FROM counted f CROSS JOIN range(0, 13) d(delay)
LEFT JOIN counted c ON c.year = f.year AND c.month = f.month AND c.delay = d.delay
WHERE f.delay = 13"""
