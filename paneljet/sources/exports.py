"""Exports of one table whose headers differ from file to file."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def with_library_headers(export: DataFrame, headers: Mapping[str, str], schema: T.StructType, optional: Sequence[str] = ()) -> DataFrame:
    """``export`` with the columns of ``schema``, found by their own or a mapped header.

    ``headers`` gives the column name for a raw header, which must match exactly.
    Entries that the export lacks are ignored. Absent ``optional`` columns are
    null; any other absent column, and one that two headers stand for, is an error.
    """
    names = [headers.get(header, header) for header in export.columns]
    for column in schema.names:
        if names.count(column) > 1:
            raise ValueError(f"several headers of the export stand for the column {column!r}")
        if column not in names and column not in optional:
            raise ValueError(f"the export has no column {column!r}")
    # Places stand in for names, so that unmapped headers can't clash with each other.
    placed = export.toDF(*(f"c{i}" for i in range(len(names))))
    return placed.select(
        *((F.col(f"c{names.index(f.name)}") if f.name in names else F.lit(None)).cast(f.dataType).alias(f.name) for f in schema)
    )


def read_exports(
    spark: SparkSession, paths: Sequence[str], headers: Mapping[str, str], schema: T.StructType, optional: Sequence[str] = ()
) -> DataFrame:
    """All rows of several Parquet exports as one table with the columns of ``schema``."""
    return reduce(DataFrame.unionByName, (with_library_headers(spark.read.parquet(p), headers, schema, optional) for p in paths))
