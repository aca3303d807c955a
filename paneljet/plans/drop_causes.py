"""Which facilities cause a province's fall in dose completion."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paneljet.functions.arith import is_finite
from paneljet.functions.names import with_canonical_province
from paneljet.operators.spec import PROVINCE_MONTH
from paneljet.plans.doses import (
    canonical_province_totals,
    derive_series,
    latest_submissions,
    valid_reports,
)


def province_drop_breakdown(raw: DataFrame) -> DataFrame:
    """What each facility adds to every 10% drop of its province's completion rate.

    The rate divides second doses by the first doses two rows earlier in the province's
    series. A facility's ``contribution`` is what its own doses of these two months add to
    the change since the row before; those of a drop sum to ``rate_change``. Facilities
    that reported in one of the months only count with 0 doses in the other. Reports
    without a facility are summed into one row.
    """
    valid = valid_reports(raw, require_facility=False, require_province=True)
    latest = latest_submissions(valid, payload=("province", "rota1", "rota2"), keep_unkeyed=True)

    w = PROVINCE_MONTH.window()
    previous = F.lag("completion_rate").over(w)
    drops = (
        derive_series(canonical_province_totals(latest).drop("reports"), PROVINCE_MONTH)
        .select(
            "province",
            F.struct("year", "month").alias("drop"),
            F.lag(F.struct("year", "month"), 2).over(w).alias("start"),
            "rota1_lag2",
            "vaccine_drop_flag",
            "completion_rate",
            previous.alias("previous_rate"),
        )
        .where((F.col("vaccine_drop_flag") == 1) & is_finite("completion_rate") & is_finite("previous_rate"))
        .withColumn("rate_change", F.col("completion_rate") - F.col("previous_rate"))
    )
    # Each drop asks for the reports of two months: its own and the one that it is measured against.
    asked = drops.withColumn("period", F.explode(F.array("drop", "start"))).select(
        "*", "period.year", "period.month", (F.col("period") == F.col("drop")).alias("own")
    )
    given = with_canonical_province(latest, spellings=raw.select("province")).select(
        "facility_id", "province", "year", "month", "rota1", "rota2"
    )
    doses = {"first_doses": F.when(~F.col("own"), F.col("rota1")), "second_doses": F.when(F.col("own"), F.col("rota2"))}
    return (
        given.join(asked, ["province", "year", "month"])
        .groupBy("province", "drop", "facility_id", "previous_rate", "rota1_lag2", "rate_change")
        .agg(
            F.max(F.col("own").cast("int")).alias("reported"),
            *(F.coalesce(F.sum(value), F.lit(0.0)).alias(name) for name, value in doses.items()),
        )
        .select(
            "province",
            "drop.year",
            "drop.month",
            "facility_id",
            "reported",
            "first_doses",
            "second_doses",
            ((F.col("second_doses") - F.col("previous_rate") * F.col("first_doses")) / F.col("rota1_lag2")).alias("contribution"),
            "rate_change",
        )
    )
