"""Helpers shared by the jobs: table access, written intermediate tables."""

from __future__ import annotations

import hashlib
import os
import threading

from pyspark.sql import DataFrame, SparkSession

from paneljet.session import run_dir, state_dir
from paneljet.sources.tables import read_table, table_path

INPUTS = ("dose_reports", "weather_readings", "storm_events")

_LOCK = threading.Lock()
_BUILDING: dict[tuple[str, str], threading.Lock] = {}
_WRITTEN: dict[tuple[str, str], str] = {}


def input_files(spark: SparkSession, data_dir: str, names: tuple[str, ...] = INPUTS) -> list[tuple]:
    """Time, path and size of the tables' files, oldest first (their contents are not read)."""
    paths = [table_path(data_dir, name) for name in names]
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
    return sorted(tuple(f) for f in files.select("modificationTime", "path", "length").collect())


def digest(value: object) -> str:
    """A short name for a value that is printed alike in every process."""
    return hashlib.sha1(repr(value).encode("utf-8")).hexdigest()[:16]


def input_version(spark: SparkSession, data_dir: str, names: tuple[str, ...] = INPUTS) -> str:
    """A name for the tables as they are now; any added, removed or changed file gives another."""
    return digest(input_files(spark, data_dir, names))


def kept_dir(spark: SparkSession, name: str, data_dir: str, table: str) -> str:
    """Folder of state that follows ``table`` from run to run.

    It stays the same while files are added. A table that no longer has its
    oldest file is another table and starts anew.
    """
    return state_dir(spark, f"{name}-{digest(input_files(spark, data_dir, (table,))[:1])}")


def job_dir(spark: SparkSession, name: str, data_dir: str) -> str:
    """This process's work folder for job output ``name`` computed from ``data_dir``.

    Keyed by the data folder, so the same job run on two folders in one
    process never shares a table, a checkpoint or a ledger.
    """
    digest = hashlib.sha1(os.path.abspath(data_dir).encode("utf-8")).hexdigest()[:10]
    return run_dir(spark, f"{name}-{digest}")


def tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, n) for n in names]


def write_parquet(df: DataFrame, path: str) -> str:
    """Write a table (replacing a folder this process wrote before) and return its path."""
    df.write.mode("overwrite").parquet(path)
    return path


def materialized(spark: SparkSession, data_dir: str, name: str, build, inputs: tuple[str, ...] = INPUTS) -> DataFrame:
    """Build a table once per process and version of its input files, write it to the
    shared work folder and return it read back.

    Writing cuts the lineage: later jobs read the stored table instead of
    re-running its plan, and a lost executor only loses work since the write.
    Each version has a folder of its own, and threads that ask for the same one
    wait for the first to build it.
    """
    key = (spark.sparkContext.applicationId, f"{name}-{input_version(spark, data_dir, inputs)}")
    with _LOCK:
        building = _BUILDING.setdefault(key, threading.Lock())
    with building:
        if key not in _WRITTEN:
            _WRITTEN[key] = write_parquet(build(), run_dir(spark, key[1]))
    return spark.read.parquet(_WRITTEN[key])
