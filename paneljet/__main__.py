"""Run one job from the command line and write its result.

    python -m paneljet JOB DATA_DIR OUTPUT [--format parquet|csv]
    spark-submit paneljet/__main__.py JOB DATA_DIR OUTPUT
    python -m paneljet --list

The session comes from the launcher's settings (``spark-submit`` options or
``spark-defaults.conf``); set ``spark.checkpoint.dir`` to shared storage on a
cluster. OUTPUT must not exist yet; the runner never replaces existing data.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from paneljet.jobs import data, models, reports, streams

MODULES = (data, reports, models, streams)


def available_jobs() -> dict:
    """Public functions of the job modules that take (spark, data_dir)."""
    out = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            sig = inspect.signature(fn)
            params = list(sig.parameters)
            returns_frame = sig.return_annotation in ("DataFrame", "pyspark.sql.DataFrame")
            if params == ["spark", "data_dir"] and returns_frame:
                out[name] = fn
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="paneljet", description="Run a paneljet job and write its result.")
    parser.add_argument("job", nargs="?", help="job name, e.g. build_features")
    parser.add_argument("data_dir", nargs="?", help="folder with the raw Parquet tables")
    parser.add_argument("output", nargs="?", help="where to write the result")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list or not args.job:
        for name in sorted(jobs):
            doc = (inspect.getdoc(jobs[name]) or "").splitlines()
            print(f"{name:36s} {doc[0] if doc else ''}")
        return 0
    if args.job not in jobs or not args.data_dir or not args.output:
        parser.error("give a known job, a data folder and an output path (see --list)")
    spark = SparkSession.builder.appName(f"paneljet-{args.job}").getOrCreate()
    result = jobs[args.job](spark, args.data_dir)
    writer = result.write.mode("errorifexists")
    if args.format == "csv":
        writer.option("header", "true").csv(args.output)
    else:
        writer.parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
