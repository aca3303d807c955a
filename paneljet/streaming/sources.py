"""Streaming reads of the raw tables.

A stream follows exactly the path that the batch reader reads: one Parquet file
or a folder of part files, where new files arrive as new micro-batches. Streams
cannot infer schemas, so the declared one is used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paneljet.sources.tables import SCHEMAS, table_path


def table_stream(spark: SparkSession, folder: str, name: str, files_per_trigger: int | None = None) -> DataFrame:
    """Stream table ``name`` of ``folder``."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(files_per_trigger))
    # Braces make it a pattern of one name: a stream's plain path can't be a single file.
    return reader.parquet(table_path(folder, f"{{{name}}}"))
