"""Report jobs over the feature table: missingness tests and model-free scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paneljet.jobs.common import job_dir, tables, write_parquet
from paneljet.jobs.data import clean_dose_series, facility_monthly_panel, feature_table
from paneljet.plans import reports as R
from paneljet.plans import storm_effects as Se
from paneljet.plans.storms import storm_flags


def missingness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the missingness-vs-storm report table and return it."""
    path = write_parquet(R.missingness_report(feature_table(spark, data_dir)), job_dir(spark, "missingness_report", data_dir))
    return spark.read.parquet(path)


def crosstab_missing_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """2x2 counts of missing data against each storm flag and lag."""
    return R.crosstab_missing_exposure(feature_table(spark, data_dir))


def exposure_rates_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing-data rates among exposed and unexposed months per province."""
    return R.exposure_rates_by_province(feature_table(spark, data_dir))


def chi_square_yates_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yates chi-square test of missing data against concurrent exposure per province."""
    return R.chi_square_yates_by_province(feature_table(spark, data_dir))


def metric_table_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The missingness report as long (window, measure, value) rows."""
    return R.metric_table_pivot(R.missingness_report(feature_table(spark, data_dir)))


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts of the fixed completion-rate score per province."""
    return R.confusion_counts_by_province(feature_table(spark, data_dir))


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-1 metrics of the fixed score per province and overall."""
    return R.classification_metrics_by_province(feature_table(spark, data_dir))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC AUC of the fixed score per province and overall."""
    return R.roc_auc_by_province(feature_table(spark, data_dir))


def unreported_months_vs_storms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test over all facility-months whether reports fail when storms hit, within province and season."""
    (storms,) = tables(spark, data_dir, "storm_events")
    return Se.unreported_months_vs_storms(facility_monthly_panel(spark, data_dir), storms)


def storm_event_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reporting and completion six months before to six after each storm, against spared provinces."""
    (storms,) = tables(spark, data_dir, "storm_events")
    return Se.storm_event_study(facility_monthly_panel(spark, data_dir), storm_flags(storms))


def storm_timing_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Permutation test whether completion drops and missing reports gather around storms."""
    (storms,) = tables(spark, data_dir, "storm_events")
    return Se.storm_timing_test(facility_monthly_panel(spark, data_dir), clean_dose_series(spark, data_dir), storms)
