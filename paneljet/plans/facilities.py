"""Reports on health facilities: coverage of their target population, implausible counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paneljet.plans.doses import CURRENT_SUBMISSIONS_SQL_CTE

# A normal distribution's median absolute deviation is this share of its standard deviation.
MAD_OF_SIGMA = 0.6745


def _percent(part: str, whole: str):
    return F.when(F.col(whole) != 0, 100 * F.col(part) / F.col(whole))


def district_coverage(current: DataFrame, facilities: DataFrame, facility_targets: DataFrame) -> DataFrame:
    """Doses given per district and year, over the infants that its facilities were to reach.

    ``current`` has one submission per facility-month. Only facilities with a
    target in the year count; of revised targets the latest issued one holds.
    Facilities with a target and no report add their target and no doses.
    """
    given = current.groupBy("facility_id", "year").agg(*(F.coalesce(F.sum(d), F.lit(0.0)).alias(d) for d in ("rota1", "rota2")))
    targets = (
        facility_targets.groupBy("facility_id", "year")
        .agg(F.max(F.struct("issued_on", "target_id", "target_population")).alias("latest"))
        .select("facility_id", "year", F.col("latest.target_population").alias("target"))
        .where("target IS NOT NULL")
    )
    places = facilities.select("facility_id", "province", "district")
    all_facilities = places.groupBy("province", "district").agg(F.count("*").alias("all_facilities"))
    return (
        targets.join(given, ["facility_id", "year"], "left")
        .join(places, "facility_id")
        .groupBy("province", "district", "year")
        .agg(
            F.count("*").alias("facilities"),
            F.sum("target").alias("target"),
            *(F.coalesce(F.sum(d), F.lit(0.0)).alias(d) for d in ("rota1", "rota2")),
        )
        .join(all_facilities, ["province", "district"])
        .withColumn("dropped_out", F.col("rota1") - F.col("rota2"))
        .select(
            "province",
            "district",
            "year",
            "facilities",
            (F.col("all_facilities") - F.col("facilities")).alias("facilities_without_target"),
            "target",
            "rota1",
            "rota2",
            _percent("rota1", "target").alias("rota1_coverage_pct"),
            _percent("rota2", "target").alias("rota2_coverage_pct"),
            _percent("dropped_out", "rota1").alias("dropout_pct"),
        )
    )


def implausible_dose_counts(current: DataFrame, limit: float = 3.5) -> DataFrame:
    """Dose counts below zero or far from the facility's median, in robust standard deviations.

    ``current`` has one submission per facility-month, so a facility's series is
    no longer than the calendar. Where half of a series or more equals its median,
    there is no scale to judge by and only negative counts are listed.
    """
    series = Window.partitionBy("facility_id", "dose")
    return (
        current.select("facility_id", "year", "month", "rota1", "rota2")
        .unpivot(["facility_id", "year", "month"], ["rota1", "rota2"], "dose", "value")
        .where("value IS NOT NULL")
        .withColumn("median", F.median("value").over(series))
        .withColumn("mad", F.median(F.abs(F.col("value") - F.col("median"))).over(series))
        .withColumn("score", F.when(F.col("mad") != 0, MAD_OF_SIGMA * (F.col("value") - F.col("median")) / F.col("mad")))
        .where((F.col("value") < 0) | (F.abs("score") > limit))
        .withColumn("reason", F.when(F.col("value") < 0, "negative").when(F.col("score") > 0, "high").otherwise("low"))
        .select("facility_id", "year", "month", "dose", "value", "median", "score", "reason")
    )


DISTRICT_COVERAGE_SQL = f"""
WITH {CURRENT_SUBMISSIONS_SQL_CTE},
given AS (SELECT facility_id, year, sum(rota1) AS rota1, sum(rota2) AS rota2 FROM current GROUP BY ALL),
revisions AS (
  SELECT *, row_number() OVER (PARTITION BY facility_id, year ORDER BY issued_on DESC, target_id DESC) AS place
  FROM facility_targets
),
sums AS (
  SELECT f.province, f.district, t.year, count(*) AS facilities, CAST(sum(t.target_population) AS BIGINT) AS target,
         coalesce(sum(g.rota1), 0.0) AS rota1, coalesce(sum(g.rota2), 0.0) AS rota2
  FROM revisions t JOIN facilities f USING (facility_id)
  LEFT JOIN given g ON g.facility_id = t.facility_id AND g.year = t.year
  WHERE t.place = 1 AND t.target_population IS NOT NULL
  GROUP BY ALL
)
SELECT province, district, year, facilities,
       (SELECT count(*) FROM facilities f WHERE f.province = s.province AND f.district = s.district) - facilities
         AS facilities_without_target,
       target, rota1, rota2,
       100 * rota1 / nullif(target, 0) AS rota1_coverage_pct, 100 * rota2 / nullif(target, 0) AS rota2_coverage_pct,
       100 * (rota1 - rota2) / nullif(rota1, 0) AS dropout_pct
FROM sums s"""

IMPLAUSIBLE_DOSE_COUNTS_SQL = f"""
WITH {CURRENT_SUBMISSIONS_SQL_CTE},
counts AS (
  SELECT facility_id, year, month, 'rota1' AS dose, rota1 AS value FROM current WHERE rota1 IS NOT NULL
  UNION ALL SELECT facility_id, year, month, 'rota2', rota2 FROM current WHERE rota2 IS NOT NULL
),
centred AS (SELECT *, median(value) OVER (PARTITION BY facility_id, dose) AS median FROM counts),
spread AS (SELECT *, median(abs(value - median)) OVER (PARTITION BY facility_id, dose) AS mad FROM centred),
scored AS (SELECT *, {MAD_OF_SIGMA} * (value - median) / nullif(mad, 0) AS score FROM spread)
SELECT facility_id, year, month, dose, value, median, score,
       CASE WHEN value < 0 THEN 'negative' WHEN score > 0 THEN 'high' ELSE 'low' END AS reason
FROM scored WHERE value < 0 OR abs(score) > 3.5"""
