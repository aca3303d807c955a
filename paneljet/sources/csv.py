"""CSV sources and sinks with a header row.

Numbers are written so that they read back equal: Spark writes doubles with
their shortest round-trip form and infinity as ``Infinity``. Nulls are empty
fields and empty strings are quoted; spaces around a value and line breaks in it
are kept.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_OPTIONS = {
    "header": "true",
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "escape": '"',
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "positiveInf": "Infinity",
    "negativeInf": "-Infinity",
    "nanValue": "NaN",
}


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a folder (or file) of CSV with a header; an empty field is null.

    Pass ``schema`` in production; without it every column is a string.
    """
    # An unquoted empty field becomes the null value, a quoted one the empty value;
    # they must differ to tell null from an empty string.
    apart = {"nullValue": "\0", "emptyValue": "", "multiLine": "true", "mode": "FAILFAST"}
    reader = spark.read.options(**_OPTIONS | apart)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def write_csv_table(df: DataFrame, path: str, sort_by: Sequence[str] = (), mode: str = "errorifexists") -> str:
    """Write ``df`` as CSV with a header.

    ``mode`` is Spark's save mode; the default refuses an existing folder, and
    ``"overwrite"`` replaces it (for folders the caller's own run created).
    With ``sort_by`` the rows are range-partitioned and sorted, so the part
    files, read in name order, list the rows in ascending key order; the sort
    is distributed and no single task holds the whole table.
    """
    out = df
    if sort_by:
        out = df.orderBy(*[F.col(c).asc_nulls_last() for c in sort_by])
    out.write.mode(mode).options(**_OPTIONS).csv(path)
    return path


def read_features_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read back a written CSV folder with the schema it was written with."""
    return read_csv_table(spark, path, schema)
