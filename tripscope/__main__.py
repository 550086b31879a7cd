"""Run one job from the command line and write its result.

    python -m tripscope window_metrics --tables /data/landed --out /data/out/window_metrics
    python -m tripscope --list

Jobs are the functions of ``tripscope.plans`` that take a session and the
folder of landed tables. The result is written with the chosen format
(Parquet by default); the session comes from ``spark-submit`` or a local
default.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from tripscope.plans import capacity_jobs, csv_jobs, monitoring_jobs, store_jobs, topic_jobs

MODULES = [topic_jobs, csv_jobs, store_jobs, monitoring_jobs, capacity_jobs]
HELPERS = {"parsed_messages", "topic_trips", "csv_rows", "validated_rows", "valid_trips", "samples",
           "stored_windows", "backfill", "store_partials", "encode_trips", "encode_metrics", "merge_into_snapshot"}


def jobs() -> dict:
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_") or name in HELPERS:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "folder"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tripscope", description="Run a trip analytics job.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("--tables", help="folder holding the landed Parquet tables")
    parser.add_argument("--out", help="where to write the result")
    parser.add_argument("--format", default="parquet", help="output format (default parquet)")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--ui", action="store_true", help="serve the Spark web UI while the job runs")
    parser.add_argument("--overwrite", action="store_true", help="replace an existing output")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(available)))
        return 0
    if args.job not in available or not args.tables or not args.out:
        parser.error("give a known job, --tables and --out")
    builder = SparkSession.builder.appName(f"tripscope-{args.job}")
    if not args.ui:
        builder = builder.config("spark.ui.enabled", "false")
    spark = builder.getOrCreate()
    result = available[args.job](spark, args.tables)
    result.write.mode("overwrite" if args.overwrite else "errorifexists").format(args.format).save(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
