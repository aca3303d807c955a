"""Incremental maintenance of the current-submission table.

Batches of newly arrived dose reports are reduced to one row per (facility_id,
year, month) and appended to the stored table; readers take the row with the
greatest (reported_at, report_id) of each key. So batches may come in any order
and be applied again, and the table equals one full rebuild.

A batch is recorded once its rows are stored, together with the state of the source it
was read from. A later run skips what is recorded; if it stopped between the two steps, it
applies the batch again, which changes nothing.

``compact`` writes the current rows as a new version, so that storage and reads
don't grow with the number of batches. Versions are numbered upwards and listed
in a small table; nothing is overwritten or deleted.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paneljet.plans.doses import latest_submissions, valid_reports

CURRENT_COLUMNS = ["facility_id", "year", "month", "report_id", "rota1", "rota2", "reported_at"]


class CurrentSubmissionTable:
    """A stored current-submission table below ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def _read(self, name: str) -> DataFrame | None:
        """A table below the path, or ``None`` if it was never written."""
        try:
            return self.spark.read.parquet(os.path.join(self.path, name))
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def version(self) -> int:
        """The version that batches go to; 0 until the table is first compacted."""
        versions = self._read("versions")
        return 0 if versions is None else versions.agg(F.max("version")).first()[0]

    def read(self) -> DataFrame | None:
        """The current submissions, or ``None`` before the first batch."""
        rows = self._read(f"rows-{self.version():06d}")
        return None if rows is None else latest_submissions(rows).select(*CURRENT_COLUMNS)

    def applied(self, source: str) -> set[int]:
        """Numbers of the batches of ``source`` that are recorded."""
        batches = self._read("batches")
        return set() if batches is None else {r["batch"] for r in batches.where(F.col("source") == source).collect()}

    def apply(self, batch: DataFrame, number: int | None = None, source: str = "") -> None:
        """Append a batch of raw reports; with a ``number``, record it as applied from ``source``."""
        rows = latest_submissions(valid_reports(batch)).select(*CURRENT_COLUMNS)
        rows.write.mode("append").parquet(os.path.join(self.path, f"rows-{self.version():06d}"))
        if number is not None:
            entry = self.spark.range(1).select(F.lit(number).alias("batch"), F.lit(source).alias("source"), F.now().alias("applied_at"))
            entry.write.mode("append").parquet(os.path.join(self.path, "batches"))

    def compact(self) -> None:
        """Write the current rows as the next version. No batch may be applied meanwhile."""
        rows, following = self.read(), self.version() + 1
        if rows is not None:
            rows.write.mode("overwrite").parquet(os.path.join(self.path, f"rows-{following:06d}"))
            entry = self.spark.range(1).select(F.lit(following).alias("version"))
            entry.write.mode("append").parquet(os.path.join(self.path, "versions"))


def arrival_year_batches(reports: DataFrame, years) -> list[tuple[int, DataFrame]]:
    """Reports split by calendar year of arrival; the range predicate reaches the scan."""
    out = []
    for y in years:
        lo = F.make_timestamp_ntz(F.lit(y), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
        hi = F.make_timestamp_ntz(F.lit(y + 1), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
        out.append((int(y), reports.where((F.col("reported_at") >= lo) & (F.col("reported_at") < hi))))
    return out
